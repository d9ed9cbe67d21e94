"""Second deliveries, sales no daily load reaches, the full customer register and members written in several ways."""

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from martwright.functions.cleaning import blank_date, with_cleaned
from martwright.functions.windows import rolling_window
from martwright.plans import jobs, queries
from martwright.schemas import FACT_SCHEMA

SALE = ["sale_date", "product_name", "category", "customer_email", "region", "status", "quantity", "price", "discount_percent", "rating"]
FACT = ["sale_date", "product_name", "category_name", "customer_email", "region_name", "status_name", "quantity", "price", "discount_percent", "rating"]


def sales(rows, columns=FACT):
    return Counter(tuple(r[c] for c in columns) for r in rows)


def inside(row):
    start, end = rolling_window(queries.LOAD_AS_OF)
    return row["sale_date"] is None or start <= row["sale_date"] <= end


@pytest.fixture()
def folder(data_dir):
    return os.path.join(data_dir, "sf0.001")


def test_missed_sales_are_added_once(spark, folder):
    wh = queries.seeded_warehouse(spark, folder, log=False)
    landing = queries.landing(spark, folder)
    history = Counter(tuple(r) for r in wh.fact().collect())
    early = landing.where("batch_id % 2 = 0")
    first = jobs.recover_missed_sales(wh, early).collect()
    again = jobs.recover_missed_sales(wh, early).collect()
    assert sorted(r["id"] for r in again) == sorted(r["id"] for r in first)
    # A run that stopped before it remembered its rows is replaced by the next one.
    wh.remember_recovered, remember = lambda *_: 1 / 0, wh.remember_recovered
    with pytest.raises(ZeroDivisionError):
        jobs.recover_missed_sales(wh, landing)
    wh.remember_recovered = remember
    fact = jobs.recover_missed_sales(wh, landing).collect()

    late = with_cleaned(landing).where(~F.col("_bad") & (F.col("sale_date") != blank_date()) & (F.datediff(F.to_date("landed_at"), "sale_date") > 183))
    added = Counter(tuple(r) for r in fact) - history
    assert not history - Counter(tuple(r) for r in fact)
    names = [f.name for f in FACT_SCHEMA.fields]
    assert sales([dict(zip(names, r)) for r in added.elements()]) == sales(late.collect(), SALE)
    assert len({r["id"] for r in fact}) == len(fact)
    assert min(r[0] for r in added) > max(r[0] for r in history)


def test_second_delivery_replaces_the_first(spark, folder):
    fact = queries.reload_corrected_landing(spark, folder).collect()
    want = queries.structured(spark, folder, delivery="sales_relanding").collect()
    assert sales(filter(inside, fact)) == sales(want, SALE)
    history = queries.mart_history(spark, folder).collect()
    assert Counter(tuple(r) for r in fact if not inside(r)) == Counter(tuple(r) for r in history if not inside(r))
    used = max(r["id"] for r in history) + queries.structured(spark, folder).count()
    assert min(r["id"] for r in fact if inside(r)) > used
    assert len({r["id"] for r in fact}) == len(fact)


def test_sales_get_the_keys_of_the_full_register(spark, folder):
    fact = queries.load_mart_skewed_customers(spark, folder).collect()
    register = {r["email"]: r["id"] for r in spark.read.parquet(f"{folder}/dm_customer_register.parquet").orderBy(F.desc("id")).collect()}
    new = [r for r in fact if inside(r)]
    assert sales(new) == sales(queries.structured(spark, folder).collect(), SALE)
    added = {r["customer_email"]: r["customer_email_id"] for r in new if r["sale_date"] and r["customer_email"] and r["customer_email"] not in register}
    assert len(set(added.values())) == len(added) and min(added.values()) > max(register.values())
    assert all(r["customer_email_id"] == (register | added).get(r["customer_email"]) for r in new)

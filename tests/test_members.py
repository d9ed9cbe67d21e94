"""Members given one name, loads taken back and customers who expire, on small tables made up for these tests."""

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F
from martwright.plans import jobs
from martwright.schemas import FACT_SCHEMA, LANDING_SCHEMA
from martwright.sources.warehouse import DIMENSIONS, Warehouse

DAY = dt.date(2026, 3, 1)
NAMES = {
    "product": ["Lamp", " lamp", "LAMP\t", "Unknown", "unknown", None, "La mp", "Lamp"],
    "customer": ["a@x.test", "A@x.test ", "old@x.test", None, "never@x.test"],
    "region": ["ÉST", "ést", "est"],
}


def dimension(spark, kind):
    rows = [(i + 1, name) for i, name in enumerate(NAMES.get(kind, []))]
    return spark.createDataFrame(rows, f"id long, {DIMENSIONS[kind][0]} string")


def sale(number, **values):
    missing = {"product_name": "Unknown", "category_name": "Other", "region_name": "Unknown", "status_name": "unknown", "quantity": 1}
    return {"id": number, "sale_date": DAY, **missing, **values}


@pytest.fixture()
def warehouse(spark, scratch):
    def make(sales):
        wh = Warehouse(spark, scratch)
        wh.seed({kind: dimension(spark, kind) for kind in DIMENSIONS}, spark.createDataFrame(sales, FACT_SCHEMA))
        return wh

    return make


def content(df):
    return Counter(tuple(r) for r in df.collect())


LABELS = [" lamp", " lamp", "Lamp", "lAMP", "Unknown", "unknown", "UNKNOWN", None, "La mp", "Desk", ""]


def test_alike_labels_get_the_name_and_key_most_sales_have(warehouse):
    wh = warehouse([sale(i, product_name=p, product_id=77, region_name="ést" if i % 2 else "ÉST", sale_date=None if i == 3 else DAY) for i, p in enumerate(LABELS)])
    dims = {kind: content(wh.dimension(kind)) for kind in DIMENSIONS}
    fact = jobs.unify_members(wh)
    got = {r["id"]: (r["product_name"], r["product_id"], r["region_name"], r["region_id"]) for r in fact.collect()}
    # "Unknown" and "unknown" label one sale each: the first in code point order leads, and sales without a product keep their key.
    lamp, unknown = (" lamp", 2), ("Unknown", 4)
    products = [lamp, lamp, lamp, lamp, ("Unknown", 77), unknown, unknown, (None, 77), ("La mp", 7), ("Desk", 77), ("", 77)]
    assert got == {i: (*p, "ÉST", 1) for i, p in enumerate(products)}
    before = content(fact)
    assert content(jobs.unify_members(wh)) == before
    assert {kind: content(wh.dimension(kind)) for kind in DIMENSIONS} == dims


def test_customers_expire_and_their_sales_stay(spark, warehouse):
    old = DAY - dt.timedelta(400)
    sales = [
        sale(1, customer_email="a@X.test", customer_email_id=1),
        sale(2, customer_email="a@x.test", customer_email_id=3, sale_date=old),
        sale(3, customer_email="old@x.test", customer_email_id=3, sale_date=old),
        sale(4, customer_email="old@x.test", customer_email_id=1, sale_date=None),
        sale(5, customer_email_id=5),
        sale(6, customer_email_id=4),
    ]
    wh = warehouse(sales)
    got = {r["id"]: (r["customer_email"], r["customer_email_id"]) for r in jobs.expire_customers(wh, DAY).collect()}
    assert got == {1: ("a@X.test", 1), 2: ("a@x.test", None), 3: (None, None), 4: (None, None), 5: (None, None), 6: (None, 4)}
    kept = Counter({(1, "a@x.test"): 1, (2, "A@x.test "): 1, (4, None): 1})
    assert content(wh.dimension("customer")) == kept
    assert wh.high_water("dim_customer") == 5
    # A stop while the dimension was being replaced leaves its folder without members.
    spark.createDataFrame([], "id long, email string").write.mode("overwrite").option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(wh.path("dim_customer"))
    assert {r["id"]: (r["customer_email"], r["customer_email_id"]) for r in jobs.expire_customers(wh, DAY).collect()} == got
    assert content(wh.dimension("customer")) == kept


def test_a_load_is_taken_back(spark, warehouse):
    def landing(*products):
        rows = [{"id": str(i), "sale_date": str(DAY) if p else "1.2.3", "product_name": p, "price": "2", "quantity": "1", "status": "new", "batch_id": 1} for i, p in enumerate(products)]
        return spark.createDataFrame(rows, LANDING_SCHEMA)

    wh = warehouse([sale(1), sale(2, sale_date=None), sale(3, sale_date=DAY - dt.timedelta(400))])
    state = lambda: [content(t) for t in (wh.fact_by_batch(), wh.landed(), wh.structured(), wh.quarantine().drop("bad_columns"), *map(wh.dimension, DIMENSIONS))]
    empty = jobs.undoable_load(wh, landing("Lamp", "Desk", ""), DAY)
    before, log, used = state(), wh.check_log().count(), wh.high_water("sales_fact")
    # The second load stops after its first writes and is run again.
    wh.append_check_log, append = lambda *_: 1 / 0, wh.append_check_log
    with pytest.raises(ZeroDivisionError):
        jobs.undoable_load(wh, landing("Chair", "Lamp"), DAY)
    wh.append_check_log = append
    bad = jobs.undoable_load(wh, landing("Chair", "Lamp"), DAY)
    assert state() != before
    with pytest.raises(ValueError):
        jobs.undo_load(wh, empty)
    for _ in range(2):
        jobs.undo_load(wh, bad)
        assert state() == before
    assert wh.check_log().count() == log + 6
    again = jobs.undoable_load(wh, landing("Chair"), DAY)
    new = wh.fact().where(F.col("product_name") == "Chair").first()
    assert new["id"] > used + 4 and new["product_id"] > max(r["id"] for r in dimension(spark, "product").collect()) + 2
    jobs.undo_load(wh, again)
    assert sorted(r["id"] for r in jobs.undo_load(wh, empty).collect()) == [1, 2, 3]

"""The mart load on the given tables keeps history, adds one row per structured row and keys labels right."""

import datetime as dt
import os
from collections import Counter

import pytest

from pyspark.sql import functions as F

from martwright.functions.windows import rolling_window
from martwright.plans import jobs, queries
from martwright.schemas import FACT_SCHEMA
from martwright.sources.warehouse import DIMENSIONS, Warehouse


def test_load_mart_on_given_tables(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    start, end = rolling_window(queries.LOAD_AS_OF)
    wh = queries.seeded_warehouse(spark, folder, log=False)
    jobs.load_structured(wh, queries.landing(spark, folder), queries.LOAD_AS_OF)
    fact = jobs.load_mart(wh, queries.LOAD_AS_OF).collect()
    history = queries.mart_history(spark, folder).collect()

    def inside(d):
        return d is None or start <= d <= end
    kept_before = Counter(tuple(r) for r in history if not inside(r["sale_date"]))
    kept_after = Counter(tuple(r) for r in fact if not inside(r["sale_date"]))
    assert kept_after == kept_before

    new = [r for r in fact if inside(r["sale_date"])]
    structured = wh.structured().collect()
    assert len(new) == len(structured)
    old_max = max(r["id"] for r in history)
    assert all(r["id"] > old_max for r in new)
    assert len({r["id"] for r in fact}) == len(fact)

    for kind, (key, label, id_col) in DIMENSIONS.items():
        members = {r[key]: r["id"] for r in wh.dimension(kind).collect()}
        assert len(members) == wh.dimension(kind).count()
        for r in new:
            assert r[id_col] == members.get(r[label]), (kind, r[label], r[id_col])


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_backfill_equals_one_load_over_the_covered_span(spark, data_dir, tables):
    """Six overlapping month-end loads leave what the cleaning rules give for the whole span they cover."""
    folder = os.path.join(data_dir, tables)
    as_of = queries.BACKFILL_AS_OF
    first = min(rolling_window(d)[0] for d in as_of)
    last = max(rolling_window(d)[1] for d in as_of)
    wh = queries.seeded_warehouse(spark, folder, log=False)
    given = {kind: {r["id"] for r in wh.dimension(kind).collect()} for kind in DIMENSIONS}
    fact = jobs.backfill_mart(wh, queries.landing(spark, folder), as_of).collect()
    history = queries.mart_history(spark, folder).collect()

    def inside(d):
        return d is None or first <= d <= last
    assert Counter(tuple(r) for r in fact if not inside(r["sale_date"])) == Counter(
        tuple(r) for r in history if not inside(r["sale_date"])
    )

    # Brute force: the good cleaned landing rows dated in the span or undated, once each.
    from martwright.functions.cleaning import with_cleaned
    from martwright.functions.windows import window_or_undated

    cleaned = with_cleaned(queries.landing(spark, folder).select(*jobs.RULES)).where(
        ~F.col("_bad") & window_or_undated(F.col("sale_date"), first, last)
    )
    labels = ["sale_date", "product_name", "category", "customer_email", "region", "status",
              "quantity", "price", "discount_percent", "rating"]
    fact_labels = ["sale_date", "product_name", "category_name", "customer_email", "region_name", "status_name",
                   "quantity", "price", "discount_percent", "rating"]
    new = [r for r in fact if inside(r["sale_date"])]
    assert Counter(tuple(r[c] for c in fact_labels) for r in new) == Counter(
        tuple(r) for r in cleaned.select(*labels).collect()
    )
    old_max = max(r["id"] for r in history)
    assert all(r["id"] > old_max for r in new)
    assert len({r["id"] for r in fact}) == len(fact)

    for kind, (key, label, id_col) in DIMENSIONS.items():
        dim = wh.dimension(kind).collect()
        assert given[kind] <= {r["id"] for r in dim}
        added = [r for r in dim if r["id"] not in given[kind]]
        # Added members are labels no member held before, each added once.
        assert len({r[key] for r in added}) == len(added)
        assert not {r[key] for r in added} & {r[key] for r in dim if r["id"] in given[kind]}
        # A label the given dimension holds twice resolves to its smallest id;
        # a NULL label matches no member.
        members = {}
        for r in sorted(dim, key=lambda r: r["id"], reverse=True):
            if r[key] is not None:
                members[r[key]] = r["id"]
        for r in new:
            assert r[id_col] == members.get(r[label]), (kind, r[label], r[id_col])


def test_load_leaves_files_of_other_dates_alone(spark, scratch):
    wh = Warehouse(spark, f"{scratch}/warehouse")
    wh.create_tables()
    days = [dt.date(2026, 1, 31), dt.date(2026, 2, 1), dt.date(2026, 2, 2), None]
    rows = [{"id": i, "sale_date": day} for i, day in enumerate(days)]
    wh.write_fact(spark.createDataFrame(rows, FACT_SCHEMA), "load")
    kept = wh.fact().where(F.col("sale_date") == days[0]).select("id", "sale_date", F.input_file_name())
    before = kept.collect()
    wh.replace_fact_window(spark.createDataFrame([{"id": 9, "sale_date": days[1]}], FACT_SCHEMA), days[1], days[2])
    assert {(r["id"], r["sale_date"]) for r in wh.fact().collect()} == {(0, days[0]), (9, days[1])}
    assert kept.collect() == before


def test_load_results_are_not_sorted_into_partitions(spark, data_dir, scratch):
    wh = Warehouse(spark, scratch)
    landing = queries.landing(spark, os.path.join(data_dir, "sf0.001"))
    jobs.load_structured(wh, landing, queries.LOAD_AS_OF)
    files = spark.read.parquet(wh.path("load_results")).inputFiles()
    assert files and all(f.rsplit("/", 2)[1] == "load_results" for f in files)
    good = jobs.structured_rows(queries.C.with_cleaned(landing), *rolling_window(queries.LOAD_AS_OF))
    assert Counter(map(tuple, wh.structured().collect())) == Counter(map(tuple, good.collect()))
    assert wh.quarantine().where("bad_columns IS NULL").count() == 0 < wh.quarantine().count()

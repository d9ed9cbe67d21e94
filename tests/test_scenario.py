"""Three loads on one warehouse: members keep ids, windows are replaced, ids are never reused."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from martwright.operators import quality as Q
from martwright.plans import jobs
from martwright.schemas import LANDING_SCHEMA, RAW_COLUMNS
from martwright.sources.warehouse import Warehouse

D = dt.date

# Invented sales rows; row g repeats row a.
ROWS = {
    "a": ("1", "2024-01-01", "Laptop", "2.0", "100.00", "ELECTRONICS", "a@example.com", "north", "10", "COMPLETED", "4.5"),
    "b": ("2", "2024-06-30", "Phone", "2.5", "$1,000.50", "electronics", "@example.com", "SOUTH", "150", "cancelled", "7"),
    "c": ("3", "2024-03-15", "", "4", "25", None, "test@", None, None, "invalid_status", None),
    "d": ("4", "invalid_date", "Tablet", "1", "50", "Software", "b@example.com", "East", "0", "pending", "0"),
    "e": ("5", None, "Laptop", "999999", "-5", "Electronics", "a@example.com", "North", "-1", "", "-1"),
    "f": ("6", "2023-12-31", "Monitor", "1", "10", "Accessories", "c@example.com", "West", "5", "pending", "3"),
}
ROWS["g"] = ROWS["a"]


def landing(spark, names):
    data = [ROWS[n] + (1, dt.datetime(2024, 7, 1)) for n in names]
    return spark.createDataFrame(data, LANDING_SCHEMA)


def members(wh, kind, key="name"):
    return {r[key]: r["id"] for r in wh.dimension(kind).collect()}


@pytest.fixture(scope="module")
def runs(spark):
    from martwright.plans.workspace import new_run_folder

    wh = Warehouse(spark, new_run_folder(spark, "scenario"))
    ts = dt.datetime(2024, 7, 1, 2, 0)
    out = {}
    out[1] = [tuple(r) for r in jobs.nightly_load(wh, landing(spark, "abcdefg"), run_ts=ts, window=(D(2024, 1, 1), D(2024, 6, 30))).collect()]
    out["dims1"] = {k: members(wh, k, "email" if k == "customer" else "name") for k in ("product", "category", "customer", "region", "status")}
    out["fact1"] = wh.fact().collect()
    out[2] = [tuple(r) for r in jobs.nightly_load(wh, landing(spark, "abcdefg"), run_ts=ts, window=(D(2023, 12, 31), D(2024, 1, 1))).collect()]
    out["dims2"] = {k: members(wh, k, "email" if k == "customer" else "name") for k in ("product", "category", "customer", "region", "status")}
    out["fact2"] = wh.fact().collect()
    out[3] = [tuple(r) for r in jobs.nightly_load(wh, landing(spark, ""), run_ts=ts, window=(D(2024, 3, 1), D(2024, 3, 31))).collect()]
    out["fact3"] = wh.fact().collect()
    out["log"] = wh.check_log().collect()
    out["wh"] = wh
    return out


def test_run1_members_in_key_order(runs):
    dims = runs["dims1"]
    assert dims["product"] == {"Laptop": 1, "Phone": 2}
    assert dims["category"] == {"Electronics": 1}
    assert dims["customer"] == {"@example.com": 1, "a@example.com": 2}
    assert dims["region"] == {"North": 1, "South": 2}
    assert dims["status"] == {"cancelled": 1, "completed": 2, "unknown": 3}


def test_run1_fact(runs):
    fact = runs["fact1"]
    assert sorted(r["id"] for r in fact) == [1, 2, 3, 4, 5, 6]
    by_date = sorted(((r["sale_date"] or D(1, 1, 1)), r["status_name"], r["product_id"], r["quantity"], r["price"]) for r in fact)
    assert by_date == sorted([
        (D(1, 1, 1), "unknown", 1, 0, Decimal("0.00")),
        (D(1, 1, 1), "pending", None, 1, Decimal("50.00")),
        (D(2024, 1, 1), "completed", 1, 2, Decimal("100.00")),
        (D(2024, 1, 1), "completed", 1, 2, Decimal("100.00")),
        (D(2024, 3, 15), "unknown", None, 4, Decimal("25.00")),
        (D(2024, 6, 30), "cancelled", 2, 3, Decimal("1000.50")),
    ])
    d = [r for r in fact if r["product_name"] == "Tablet"][0]
    assert d["status_id"] is None and d["customer_email_id"] is None and d["region_id"] is None


def test_run1_checks(runs):
    assert runs[1] == [
        ("correctness", "v_dm_task", "passed", "Counts match: source=4, view=4"),
        ("completeness", "v_dm_task", "failed", "Null product_id percentage: 25.00% (threshold: 1%)"),
        ("consistency", "v_dm_task", "passed", "Sum consistency check passed: detail_sum=3401.50, total_sum=3501.50"),
        ("consistency", "v_dm_task", "passed", "No negative quantity or price values"),
        ("uniqueness", "v_dm_task", "passed", "No duplicate id values"),
        ("validity", "v_dm_task", "failed", "Found 3 records with invalid status values"),
    ]


def test_run2_keeps_old_ids_and_adds_members(runs):
    dims1, dims2 = runs["dims1"], runs["dims2"]
    for kind, old in dims1.items():
        for name, i in old.items():
            assert dims2[kind][name] == i
    assert dims2["product"]["Monitor"] == 3
    assert dims2["category"]["Accessories"] == 2
    assert dims2["customer"]["c@example.com"] == 3
    assert dims2["region"]["West"] == 3
    assert dims2["status"]["pending"] == 4
    fact1 = {r["id"]: r for r in runs["fact1"]}
    fact2 = runs["fact2"]
    kept = [r for r in fact2 if r["id"] <= 6]
    assert sorted(r["sale_date"] for r in kept) == [D(2024, 3, 15), D(2024, 6, 30)]
    for r in kept:
        assert r == fact1[r["id"]]
    assert sorted(r["id"] for r in fact2 if r["id"] > 6) == [7, 8, 9, 10, 11]
    tablet = [r for r in fact2 if r["product_name"] == "Tablet"][0]
    assert tablet["status_id"] == 4


def test_run3_empty_window(runs):
    assert [r[2] for r in runs[3]] == ["passed"] * 6
    assert runs[3][1][3] == "Null product_id percentage: 0.00%"
    assert runs[3][2][3] == "Sum consistency check passed: detail_sum=0.00, total_sum=0.00"
    fact3 = runs["fact3"]
    assert sorted(r["sale_date"] for r in fact3) == [D(2023, 12, 31), D(2024, 1, 1), D(2024, 1, 1), D(2024, 6, 30)]
    assert len(runs["log"]) == 18
    assert sorted(r["check_id"] for r in runs["log"]) == list(range(1, 19))
    assert len({r["execution_date"] for r in runs["log"]}) == 1
    assert runs["wh"].high_water("sales_fact") == 11


def test_rerun_after_stop_in_new_session(spark):
    from martwright.plans.workspace import new_run_folder

    root = new_run_folder(spark, "rerun")
    window = (D(2024, 1, 1), D(2024, 6, 30))
    ts = dt.datetime(2024, 7, 1, 2, 0)
    wh = Warehouse(spark, root)
    jobs.nightly_load(wh, landing(spark, "abcdefg"), run_ts=ts, window=window, until="mart")
    dims_before = {r["name"]: r["id"] for r in wh.dimension("product").collect()}
    fresh = spark.newSession()
    again = Warehouse(fresh, root)
    checks = jobs.nightly_load(again, landing(fresh, "abcdefg"), run_ts=ts, window=window).collect()
    assert len(checks) == 6
    fact = again.fact().collect()
    assert len(fact) == 6
    assert len({r["id"] for r in fact}) == 6
    assert min(r["id"] for r in fact) == 7
    assert {r["name"]: r["id"] for r in again.dimension("product").collect()} == dims_before
    assert again.check_log().count() == 6


def test_check_failure_branches(spark):
    source = spark.createDataFrame([(D(2024, 1, 2),)] * 3, "sale_date date")
    mart = spark.createDataFrame(
        [(1, D(2024, 1, 2), 1, 2, Decimal("10.00"), "new"), (1, D(2024, 1, 3), None, -1, Decimal("5.00"), "new")],
        "id bigint, sale_date date, product_id bigint, quantity int, price decimal(10,2), status_name string",
    )
    rows = [tuple(r) for r in Q.run_checks(source, mart, D(2024, 1, 1), D(2024, 1, 31)).drop("check_no").collect()]
    assert rows[0][2:] == ("failed", "Count mismatch: source=3, view=2")
    assert rows[2][2:] == ("failed", "Sum inconsistency: detail_sum=20.00 > total_sum=15.00")
    assert rows[3][2:] == ("failed", "Found 1 records with negative quantity or price")
    assert rows[4][2:] == ("failed", "Found 1 duplicate id values")
    assert rows[5][2:] == ("passed", "All status values are valid")
    assert rows[1][2:] == ("failed", "Null product_id percentage: 50.00% (threshold: 1%)")


def test_percentage_rounds_half_up_exactly(spark):
    from martwright.operators.quality import _pct_text

    df = spark.createDataFrame([(1, 8), (1, 3), (2, 3), (0, 0), (1, 100), (5, 2000000)], "p bigint, w bigint")
    got = [r[0] for r in df.select(_pct_text(F.col("p"), F.col("w"))).collect()]
    assert got == ["12.50", "33.33", "66.67", "0.00", "1.00", "0.00"]

"""Edges of the load and the report: ids, dates, overwrites and filters."""

import datetime as dt

from pyspark.sql import functions as F

from martwright.functions.cleaning import clean_id
from martwright.functions.windows import rolling_window
from martwright.operators.keys import number_rows
from martwright.operators.reports import dashboard_report, filter_checks


def test_ids_stay_unique_when_the_core_count_changes(spark, scratch):
    spark.range(0, 8000, 1, 16).write.parquet(scratch)
    key = "spark.sql.leafNodeDefaultParallelism"
    try:
        spark.conf.set(key, "8")
        numbered = number_rows(spark.read.parquet(scratch).withColumnRenamed("id", "x"), 100)
        spark.conf.set(key, "3")
        ids = sorted(r["id"] for r in numbered.rows.collect())
    finally:
        spark.conf.unset(key)
    assert ids == list(range(101, 8101))
    assert (numbered.count, numbered.last_id) == (8000, 8100)


def test_an_id_with_a_trailing_line_feed_is_bad(spark):
    value, bad = clean_id(F.col("x"))
    rows = spark.createDataFrame([("12\n",), (" 12 ",)], "x string").select(value.alias("v"), bad.alias("bad")).collect()
    assert [tuple(r) for r in rows] == [(None, True), (12, False)]


def test_the_window_ends_today_without_a_date():
    start, end = rolling_window()
    assert end == dt.date.today() and (end - start).days == 183


def test_dashboard_report_holds_every_part_for_its_filters(spark):
    at = dt.datetime(2026, 1, 2, 3, 4)
    rows = [(1, "validity", "sales_mart", at, "passed", "fine"), (2, "validity", "sales_mart", at, "failed", "2 bad"), (3, "uniqueness", "sales_mart", at, "failed", "1 twice")]
    log = spark.createDataFrame(rows, "check_id long, check_type string, table_name string, execution_date timestamp_ntz, status string, error_message string")
    report = [r.asDict() for r in dashboard_report(log, check_type="validity").collect()]
    part = lambda name: [r for r in report if r["section"] == name]
    assert [r["message"] for r in part("failed")] == ["2 bad"]
    assert len(part("listing")) == len(part("latest")) == 2
    assert {(r["item"], r["status"]) for r in part("filter_option")} == {("status", "passed"), ("status", "failed"), ("check_type", "validity"), ("check_type", "uniqueness")}
    assert {r["status"]: r["value"] for r in part("status_count")} == {"passed": 1, "failed": 1}
    assert part("gap_to_target")[0]["value"] == -45
    assert [r["check_id"] for r in filter_checks(log, status="failed", check_type="uniqueness").collect()] == [3]

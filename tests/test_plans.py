"""Physical plans: no Python in the hot path, cleaning in one stage, pruned scans."""

import datetime as dt

from pyspark.sql import functions as F

from martwright.functions.cleaning import RULES, with_cleaned
from martwright.plans import jobs, queries


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_structured_rows_clean_in_one_stage_without_python(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    rows = jobs.structured_rows(
        with_cleaned(queries.landing(spark, folder).select(*RULES)), dt.date(2025, 12, 29), dt.date(2026, 6, 30)
    )
    p = plan(rows)
    assert "Exchange" not in p
    assert "PythonUDF" not in p and "ArrowEvalPython" not in p and "BatchEvalPython" not in p


def test_build_fact_broadcasts_small_dimensions(spark, data_dir):
    p = plan(queries.build_fact(spark, f"{data_dir}/sf0.001"))
    assert p.count("BroadcastHashJoin") == 5
    assert "SortMergeJoin" not in p


def test_check_window_scan_is_pruned(spark, data_dir):
    from martwright.operators.quality import check_completeness

    mart = queries.mart_history(spark, f"{data_dir}/sf0.001")
    df = check_completeness(mart, dt.date(2025, 9, 29), dt.date(2026, 3, 31))
    mode = spark.sparkContext._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    text = df._jdf.queryExecution().explainString(mode)
    assert "GreaterThanOrEqual(sale_date,2025-09-29), LessThanOrEqual(sale_date,2026-03-31)" in text
    assert "customer_email" not in text.split("ReadSchema:")[1].split("\n")[0]


def test_no_python_udfs_in_registered_queries(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    for name in ["raw_anomaly_profile", "duplicate_source_ids", "daily_volume_anomalies", "check_run_summary",
                 "fact_key_integrity", "pivot_by_type", "backfill_quality_checks"]:
        p = plan(getattr(queries, name)(spark, folder))
        assert "Python" not in p, name


def test_cleaning_filter_not_evaluated_twice(spark, data_dir):
    rows = with_cleaned(queries.landing(spark, f"{data_dir}/sf0.001").select(*RULES)).where(~F.col("_bad"))
    p = rows._jdf.queryExecution().optimizedPlan().toString()
    filter_line = [line for line in p.split("\n") if "Filter" in line][0]
    assert "regexp_replace" not in filter_line

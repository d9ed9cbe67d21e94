"""Round trips through the JDBC store and the CSV export."""

import datetime as dt
import uuid
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from martwright.schemas import FACT_SCHEMA
from martwright.sources.csv_export import export_checks_csv, read_export


def fact_rows(spark):
    D = dt.date
    base = [None, "P", None, "C", None, None, None, "R", None, "pending", 1, Decimal("2.00"), Decimal("0.00"), None]
    data = []
    for i, d in enumerate([D(2025, 9, 30), D(2025, 10, 1), D(2026, 3, 31), None, D(2026, 4, 1), D(2025, 12, 1)]):
        data.append(tuple([i + 10, d] + base))
    data.append(data[1])  # a repeated mart row
    return spark.createDataFrame(data, FACT_SCHEMA)


def test_csv_round_trip(spark, scratch):
    # Messages invented for the test, with commas, quotes, padding, newlines and NULLs.
    rows = [
        (1, "validity", "sales_mart", dt.datetime(2024, 1, 2, 3, 4, 5, 678901), "failed", 'Found "3", records'),
        (2, "completeness", "sales_mart", None, "passed", "  padded  "),
        (3, None, "sales_mart", dt.datetime(2024, 1, 2, 0, 0), "passed", "line one\nline two"),
        (4, "uniqueness", "sales_mart", dt.datetime(2024, 1, 3, 0, 0), "error", None),
    ]
    df = spark.createDataFrame(
        rows, "check_id bigint, check_type string, table_name string, execution_date timestamp_ntz, status string, error_message string"
    ).withColumn("date", F.to_date("execution_date"))
    folder = export_checks_csv(df, scratch, dt.datetime(2024, 1, 5, 6, 7, 8), single_file=True)
    assert folder.endswith("dq_checks_20240105_060708")
    back = {r["check_id"]: r for r in read_export(spark, folder).collect()}
    assert back["1"]["error_message"] == 'Found "3", records'
    assert back["1"]["execution_date"] == "2024-01-02 03:04:05.678901"
    assert back["1"]["date"] == "2024-01-02"
    assert back["2"]["error_message"] == "  padded  "
    assert back["2"]["execution_date"] is None
    assert back["3"]["error_message"] == "line one\nline two"
    assert back["4"]["error_message"] is None
    import glob

    local = folder[len("file:"):] if folder.startswith("file:") else folder
    files = glob.glob(local + "/*.csv")
    assert len(files) == 1
    head = open(files[0], encoding="utf-8").readline().strip()
    assert head == "check_id,check_type,table_name,execution_date,status,error_message,date"

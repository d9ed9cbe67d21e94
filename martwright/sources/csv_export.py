"""Exporting the check listing as CSV that reads back to the same values."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

EXPORT_COLUMNS = ["check_id", "check_type", "table_name", "execution_date", "status", "error_message", "date"]

# Writer and reader options: quotes are doubled, surrounding spaces are kept,
# NULL is an empty field, times keep their microseconds.
CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "dateFormat": "yyyy-MM-dd",
    "multiLine": "true",
}


def export_name(run_ts: dt.datetime) -> str:
    return run_ts.strftime("dq_checks_%Y%m%d_%H%M%S")


def export_checks_csv(rows: DataFrame, out_dir: str, run_ts: dt.datetime, single_file: bool = False) -> str:
    """Write the listing as UTF-8 CSV with a header into ``out_dir/dq_checks_<run time>``; returns that folder.

    ``single_file`` writes one file, for listings bounded by the dashboard
    limit (at most 5,000 rows); an unbounded listing is written by every task.
    """
    target = f"{out_dir.rstrip('/')}/{export_name(run_ts)}"
    data = rows.select(*EXPORT_COLUMNS)
    if single_file:
        data = data.coalesce(1)
    writer = data.write.mode("errorifexists")
    for k, v in CSV_OPTIONS.items():
        writer = writer.option(k, v)
    writer.csv(target)
    return target


def read_export(spark: SparkSession, folder: str) -> DataFrame:
    """The exported CSV read back as text, one string column per exported column."""
    schema = T.StructType([T.StructField(c, T.StringType(), True) for c in EXPORT_COLUMNS])
    reader = spark.read.schema(schema)
    for k, v in CSV_OPTIONS.items():
        reader = reader.option(k, v)
    return reader.csv(folder)

"""Comparing a Spark result with a DuckDB result as multisets of normalized rows."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter

import duckdb

TABLES = [
    "sales_landing",
    "sales_relanding",
    "mart_history",
    "dm_product",
    "dm_category",
    "dm_customer",
    "dm_customer_register",
    "dm_region",
    "dm_status",
    "dq_check_log",
    "events",
]


def norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return float(f"{v:.9g}")
    if isinstance(v, decimal.Decimal):
        return float(f"{float(v):.15g}")
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat(sep=" ")
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if hasattr(v, "tolist"):
        return norm(v.tolist())
    return v


def duckdb_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    rows = [tuple(norm(v) for v in r) for r in cur.fetchall()]
    con.close()
    return cols, rows


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(norm(v) for v in r) for r in df.collect()]


def diff(spark_result, duck_result, limit: int = 5) -> str | None:
    """None when equal as multisets with the same columns, else a short description."""
    scols, srows = spark_result
    dcols, drows = duck_result
    if [c.lower() for c in scols] != [c.lower() for c in dcols]:
        return f"columns differ: spark={scols} duckdb={dcols}"
    a, b = Counter(srows), Counter(drows)
    if a == b:
        return None
    only_s = list((a - b).elements())[:limit]
    only_d = list((b - a).elements())[:limit]
    return f"rows differ: spark={len(srows)} duckdb={len(drows)}\n only spark: {only_s}\n only duckdb: {only_d}"

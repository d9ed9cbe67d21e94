"""Reports over the check log: the quality dashboard as DataFrames.

The dashboard fetches the newest N log rows, applies optional status and
check-type filters (the limit first, then the filters), and computes every
figure from those chosen rows.  Each report here is one small aggregate, so
the log may grow without bound: nothing is collected except the distinct
status values that name pivot columns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_LIMIT = 500
MIN_LIMIT, MAX_LIMIT = 50, 5000
SUCCESS_TARGET_PCT = 95.0
# Pass-rate bands of the gauge: (label, lower bound inclusive).
BANDS = (("0-50", 0.0), ("50-80", 50.0), ("80-95", 80.0), ("95-100", 95.0))
# Statuses shown first, in this order, when they occur; others follow sorted.
KNOWN_STATUSES = ("passed", "failed", "error", "cancelled")

LOG_COLUMNS = ["check_id", "check_type", "table_name", "execution_date", "status", "error_message"]


def _newest_first() -> list[Column]:
    # A NULL run time counts as newer than every timestamp; ties go by check_id.
    return [F.col("execution_date").desc_nulls_first(), F.col("check_id").desc_nulls_last()]


def _count_if(cond: Column) -> Column:
    return F.sum(F.when(cond, F.lit(1)).otherwise(F.lit(0))).cast("bigint")


def recent_checks(log: DataFrame, limit: int | None = DEFAULT_LIMIT) -> DataFrame:
    """The newest ``limit`` log rows, newest first (all rows when ``limit`` is None).

    ``orderBy`` followed by ``limit`` runs as a distributed top-k.
    """
    ordered = log.select(*LOG_COLUMNS).orderBy(*_newest_first())
    return ordered if limit is None else ordered.limit(int(limit))


def filter_options(log: DataFrame, limit: int | None = DEFAULT_LIMIT) -> DataFrame:
    """Distinct statuses and check types among the newest ``limit`` rows, as (field, value)."""
    recent = recent_checks(log, limit)
    long = recent.select(
        F.explode(
            F.array(
                F.struct(F.lit("status").alias("field"), F.col("status").alias("value")),
                F.struct(F.lit("check_type").alias("field"), F.col("check_type").alias("value")),
            )
        ).alias("o")
    ).select("o.field", "o.value")
    return long.distinct()


def filter_checks(
    log: DataFrame,
    limit: int | None = DEFAULT_LIMIT,
    status: str | None = None,
    check_type: str | None = None,
) -> DataFrame:
    """The newest ``limit`` rows, then the optional exact filters, plus the calendar ``date``."""
    # Without a limit there is nothing to rank, so the log is not sorted.
    rows = log.select(*LOG_COLUMNS) if limit is None else recent_checks(log, limit)
    if status is not None:
        rows = rows.where(F.col("status") == F.lit(status))
    if check_type is not None:
        rows = rows.where(F.col("check_type") == F.lit(check_type))
    return rows.withColumn("date", F.to_date(F.col("execution_date")))


def check_kpis(chosen: DataFrame) -> DataFrame:
    """Total, passed, failed and the pass rate in percent to one decimal (0.0 with no rows)."""
    agg = chosen.agg(
        F.count(F.lit(1)).alias("total"),
        _count_if(F.col("status") == "passed").alias("passed"),
        _count_if(F.col("status") == "failed").alias("failed"),
    )
    rate = F.when(F.col("total") > 0, F.round(F.col("passed") / F.col("total") * 100, 1)).otherwise(F.lit(0.0))
    return agg.select("total", "passed", "failed", rate.cast("double").alias("success_rate"))


def status_distribution(chosen: DataFrame) -> DataFrame:
    """Rows per non-NULL status and each status's share in percent, largest first."""
    counts = chosen.where(F.col("status").isNotNull()).groupBy("status").agg(F.count(F.lit(1)).alias("count"))
    # One row per distinct status, so the share's window over all of them is small.
    total = F.sum("count").over(Window.partitionBy())
    return counts.select(
        "status", "count", (F.col("count") / total * 100).cast("double").alias("share_pct")
    ).orderBy(F.col("count").desc(), F.col("status"))


def success_rate(chosen: DataFrame, target: float = SUCCESS_TARGET_PCT) -> DataFrame:
    """Unrounded pass rate, its gap to the target and its band (a boundary goes to the higher band)."""
    agg = chosen.agg(F.count(F.lit(1)).alias("total"), _count_if(F.col("status") == "passed").alias("passed"))
    rate = F.when(F.col("total") > 0, F.col("passed") / F.col("total") * 100).otherwise(F.lit(0.0)).cast("double")
    band = None
    for label, low in reversed(BANDS):
        band = F.when(F.col("success_rate") >= low, F.lit(label)) if band is None else band.when(
            F.col("success_rate") >= low, F.lit(label)
        )
    band = band.otherwise(F.lit(BANDS[0][0]))
    return (
        agg.select(rate.alias("success_rate"))
        .withColumn("gap_to_target", F.col("success_rate") - F.lit(target))
        .withColumn("band", band)
    )


def latest_checks(chosen: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` newest chosen rows, newest first."""
    return chosen.orderBy(*_newest_first()).limit(n).select(
        "execution_date", "check_type", "table_name", "status", "error_message"
    )


def counts_by_type(chosen: DataFrame) -> DataFrame:
    """Rows per (check_type, status) pair that occurs; NULLs left out."""
    return (
        chosen.where(F.col("check_type").isNotNull() & F.col("status").isNotNull())
        .groupBy("check_type", "status")
        .agg(F.count(F.lit(1)).alias("count"))
    )


def _status_columns(rows: DataFrame, statuses: list[str] | None) -> list[str]:
    if statuses is not None:
        return list(statuses)
    # The distinct statuses name the output columns.
    seen = {r[0] for r in rows.select("status").distinct().collect()}
    return [s for s in KNOWN_STATUSES if s in seen] + sorted(seen - set(KNOWN_STATUSES))


def _pivot(rows: DataFrame, by: Column, by_name: str, statuses: list[str] | None) -> DataFrame:
    rows = rows.where(F.col("status").isNotNull()).withColumn(by_name, by).where(F.col(by_name).isNotNull())
    values = _status_columns(rows, statuses)
    if not values:
        return rows.select(by_name).distinct()
    wide = rows.groupBy(by_name).pivot("status", values).agg(F.count(F.lit(1)))
    return wide.select(by_name, *[F.coalesce(F.col(v), F.lit(0)).cast("bigint").alias(v) for v in values])


def pivot_by_type(chosen: DataFrame, statuses: list[str] | None = None) -> DataFrame:
    """One row per check type, one count column per status (0 where none)."""
    return _pivot(chosen, F.col("check_type"), "check_type", statuses)


def pivot_by_date(chosen: DataFrame, statuses: list[str] | None = None) -> DataFrame:
    """One row per calendar date, one count column per status (0 where none)."""
    return _pivot(chosen, F.to_date(F.col("execution_date")), "date", statuses)


def _minute_of(ts: Column) -> Column:
    """The start of ``ts``'s minute, built from its fields so no time zone is involved."""
    return F.make_timestamp_ntz(
        F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts), F.minute(ts), F.lit(0).cast("decimal(8,6)")
    )


def minute_timeline(chosen: DataFrame) -> DataFrame:
    """Rows per one-minute bucket and status, in time order; empty buckets are not emitted."""
    return (
        chosen.where(F.col("execution_date").isNotNull() & F.col("status").isNotNull())
        .groupBy(_minute_of(F.col("execution_date")).alias("minute"), "status")
        .agg(F.count(F.lit(1)).alias("count"))
        .orderBy("minute", "status")
    )


def pass_rate_by_day(chosen: DataFrame) -> DataFrame:
    """Per calendar date and check type: checks run, checks passed and the pass rate in percent."""
    rows = chosen.where(F.col("execution_date").isNotNull() & F.col("check_type").isNotNull())
    daily = rows.groupBy(F.to_date("execution_date").alias("date"), "check_type").agg(
        F.count(F.lit(1)).alias("checks"), _count_if(F.col("status") == "passed").alias("passed")
    )
    return daily.withColumn("pass_rate_pct", (F.col("passed") / F.col("checks") * 100).cast("double"))


def failed_checks(chosen: DataFrame) -> DataFrame:
    """Chosen rows whose status is exactly ``failed``."""
    return chosen.where(F.col("status") == "failed").select(
        "execution_date", "check_type", "table_name", "error_message"
    )


def dashboard_report(
    log: DataFrame,
    limit: int | None = DEFAULT_LIMIT,
    status: str | None = None,
    check_type: str | None = None,
) -> DataFrame:
    """The whole dashboard for one limit and filter choice, as one long table.

    Columns: section, item, status, value (a count or a percentage), at and
    message. The newest rows are read from the log once and checkpointed; every
    section reads those.
    """
    recent = recent_checks(log, limit).checkpoint()
    chosen = filter_checks(recent, None, status, check_type)
    listed = lambda section, rows: rows.select(
        F.lit(section).alias("section"), F.col("check_type").alias("item"), "status", F.lit(None).cast("double").alias("value"),
        F.col("execution_date").alias("at"), F.col("error_message").alias("message"),
    )
    kpi = check_kpis(chosen)
    sections = [
        kpi.select(
            F.explode(
                F.array(
                    *[
                        F.struct(F.lit(k).alias("item"), F.col(k).cast("double").alias("value"))
                        for k in ("total", "passed", "failed", "success_rate")
                    ]
                )
            ).alias("x")
        ).select(F.lit("kpi").alias("section"), "x.item", F.lit(None).cast("string").alias("status"), "x.value"),
        status_distribution(chosen).select(
            F.lit("status_share_pct").alias("section"), F.lit(None).cast("string").alias("item"), "status",
            F.col("share_pct").alias("value"),
        ),
        status_distribution(chosen).select(
            F.lit("status_count").alias("section"), F.lit(None).cast("string").alias("item"), "status",
            F.col("count").cast("double").alias("value"),
        ),
        success_rate(chosen).select(
            F.lit("gap_to_target").alias("section"), F.col("band").alias("item"), F.lit(None).cast("string").alias("status"),
            F.col("gap_to_target").alias("value"),
        ),
        filter_options(recent, None).select(
            F.lit("filter_option").alias("section"), F.col("field").alias("item"), F.col("value").alias("status"),
            F.lit(None).cast("double").alias("value"),
        ),
        success_rate(chosen).select(
            F.lit("success_rate").alias("section"), F.col("band").alias("item"), F.lit(None).cast("string").alias("status"),
            F.col("success_rate").alias("value"),
        ),
        counts_by_type(chosen).select(
            F.lit("counts_by_type").alias("section"), F.col("check_type").alias("item"), "status",
            F.col("count").cast("double").alias("value"),
        ),
        chosen.where(F.col("execution_date").isNotNull() & F.col("status").isNotNull())
        .groupBy(F.to_date("execution_date").cast("string").alias("item"), "status")
        .agg(F.count(F.lit(1)).cast("double").alias("value"))
        .select(F.lit("by_date").alias("section"), "item", "status", "value"),
        minute_timeline(chosen).select(
            F.lit("minute_timeline").alias("section"), F.col("minute").cast("string").alias("item"), "status",
            F.col("count").cast("double").alias("value"),
        ),
        failed_checks(chosen).groupBy("check_type").agg(F.count(F.lit(1)).cast("double").alias("value")).select(
            F.lit("failed_by_type").alias("section"), F.col("check_type").alias("item"),
            F.lit("failed").alias("status"), "value",
        ),
    ]
    out = listed("listing", chosen).unionByName(listed("latest", latest_checks(chosen)))
    out = out.unionByName(listed("failed", chosen.where(F.col("status") == "failed")))
    for s in sections:
        out = out.unionByName(s, allowMissingColumns=True)
    return out

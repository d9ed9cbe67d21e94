"""The six data-quality checks of a load, and how their results are worded.

Each check looks only at rows dated inside the window (undated rows never
count) and yields one row ``(check_type, table_name, status, error_message)``;
the message is filled whether the check passes or fails, and a failure stops
nothing.  Every metric is a sum of per-row contributions: the mart rows of
the window, one row per mart id (for the duplicate count) and the structured
rows of the window are unioned and summed in one global aggregate, which
combines map-side.  The six rows are then unpacked from that one row without
any data reaching the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martwright.functions.text import space_trim
from martwright.functions.windows import window_dated

# Status values the validity check accepts (after trimming and lower-casing).
VALID_STATUSES = ("new", "processed", "shipped", "cancelled")
# Largest share of rows, in percent, that may lack a product key.
NULL_PRODUCT_THRESHOLD_PCT = 1
DEFAULT_TABLE_NAME = "v_dm_task"

CHECK_TYPES = ("correctness", "completeness", "consistency", "consistency", "uniqueness", "validity")

_SUM_TYPE = "decimal(31,2)"


_METRIC_TYPES = {
    "view_rows": "bigint",
    "null_products": "bigint",
    "detail_sum": _SUM_TYPE,
    "total_sum": _SUM_TYPE,
    "negatives": "bigint",
    "invalid_statuses": "bigint",
    "duplicates": "bigint",
    "source_rows": "bigint",
}


def _mart_terms(mart: DataFrame, start, end) -> DataFrame:
    """Per-row contributions of the mart rows dated in the window."""
    m = mart.where(window_dated(F.col("sale_date"), start, end))
    revenue = F.col("price") * F.col("quantity")
    status = F.lower(space_trim(F.col("status_name")))
    one, zero = F.lit(1).cast("bigint"), F.lit(0).cast("bigint")
    return m.select(
        one.alias("view_rows"),
        F.when(F.col("product_id").isNull(), one).otherwise(zero).alias("null_products"),
        F.when(F.col("product_id").isNotNull(), revenue).cast(_SUM_TYPE).alias("detail_sum"),
        revenue.cast(_SUM_TYPE).alias("total_sum"),
        F.when((F.col("quantity") < 0) | (F.col("price") < 0), one).otherwise(zero).alias("negatives"),
        F.when(F.col("status_name").isNotNull() & ~status.isin(*VALID_STATUSES), one)
        .otherwise(zero)
        .alias("invalid_statuses"),
    )


def _duplicate_terms(mart: DataFrame, start, end, key: str = "id") -> DataFrame:
    """Surplus rows per key in the window: rows minus one per non-NULL key, every NULL-key row.

    Counting per key first keeps this exact without ``count(distinct)``; the
    per-key counts combine map-side, and NULL keys form one group that is
    also combined map-side.
    """
    m = mart.where(window_dated(F.col("sale_date"), start, end))
    per_key = m.groupBy(key).agg(F.count(F.lit(1)).alias("n"))
    surplus = F.when(F.col(key).isNull(), F.col("n")).otherwise(F.col("n") - 1)
    return per_key.select(surplus.cast("bigint").alias("duplicates"))


def _source_terms(structured: DataFrame, start, end) -> DataFrame:
    """One contribution per structured row dated in the window."""
    return structured.where(window_dated(F.col("sale_date"), start, end)).select(
        F.lit(1).cast("bigint").alias("source_rows")
    )


def combine_metrics(*parts: DataFrame, group_cols: list[str] | None = None) -> DataFrame:
    """Union the parts' contributions and sum them in one aggregate: one row of metrics (per group).

    Metrics no part provides are 0.  Sums over no rows are 0, as the checks need.
    """
    group_cols = group_cols or []
    filled = []
    for part in parts:
        filled.append(
            part.select(
                *group_cols,
                *[
                    (F.col(k) if k in part.columns else F.lit(None)).cast(t).alias(k)
                    for k, t in _METRIC_TYPES.items()
                ]
            )
        )
    rows = filled[0]
    for f in filled[1:]:
        rows = rows.unionByName(f)
    return rows.groupBy(*group_cols).agg(
        *[F.coalesce(F.sum(k), F.lit(0)).cast(t).alias(k) for k, t in _METRIC_TYPES.items()]
    )


def mart_metrics(mart: DataFrame, start, end) -> DataFrame:
    """One row of window metrics from a single scan of the mart."""
    return combine_metrics(_mart_terms(mart, start, end))


def source_rows(structured: DataFrame, start, end) -> DataFrame:
    """One row: structured rows dated in the window."""
    return combine_metrics(_source_terms(structured, start, end)).select("source_rows")


def _exact_div(a: Column, b: Column) -> Column:
    """``a div b`` for non-negative integers, exact (the remainder is removed before dividing)."""
    return F.round((a - F.pmod(a, b)) / b).cast("bigint")


def _pct_text(part: Column, whole: Column) -> Column:
    """``100 * part / whole`` rounded half up to two decimals, as text; ``0.00`` when ``whole`` is 0.

    Computed in integer hundredths so that the rounding is exact.
    """
    part = part.cast("bigint")
    whole = whole.cast("bigint")
    hundredths = F.when(whole > 0, _exact_div(part * F.lit(20000) + whole, whole * F.lit(2))).otherwise(
        F.lit(0).cast("bigint")
    )
    return F.concat(
        _exact_div(hundredths, F.lit(100)).cast("string"),
        F.lit("."),
        F.lpad(F.pmod(hundredths, F.lit(100)).cast("string"), 2, "0"),
    )


def _row(no: int, check_type: str, table_name: str, passed: Column, ok_msg: Column, bad_msg: Column) -> Column:
    return F.struct(
        F.lit(no).alias("check_no"),
        F.lit(check_type).alias("check_type"),
        F.lit(table_name).alias("table_name"),
        F.when(passed, F.lit("passed")).otherwise(F.lit("failed")).alias("status"),
        F.when(passed, ok_msg).otherwise(bad_msg).alias("error_message"),
    )


def check_rows(metrics: DataFrame, table_name: str = DEFAULT_TABLE_NAME, keep: list[str] | None = None) -> DataFrame:
    """The six check rows (with ``check_no`` 1..6) for every row of ``metrics``.

    ``metrics`` holds view_rows, null_products, detail_sum, total_sum,
    negatives, invalid_statuses, duplicates and source_rows; ``keep`` names
    columns copied onto each of the six rows.
    """
    c = F.col
    s, v = c("source_rows").cast("string"), c("view_rows").cast("string")
    pct = _pct_text(c("null_products"), c("view_rows"))
    d, t = c("detail_sum").cast("string"), c("total_sum").cast("string")
    rows = [
        _row(
            1, "correctness", table_name, c("source_rows") == c("view_rows"),
            F.concat(F.lit("Counts match: source="), s, F.lit(", view="), v),
            F.concat(F.lit("Count mismatch: source="), s, F.lit(", view="), v),
        ),
        _row(
            2, "completeness", table_name,
            c("null_products") * 100 <= c("view_rows") * NULL_PRODUCT_THRESHOLD_PCT,
            F.concat(F.lit("Null product_id percentage: "), pct, F.lit("%")),
            F.concat(F.lit("Null product_id percentage: "), pct, F.lit(f"% (threshold: {NULL_PRODUCT_THRESHOLD_PCT}%)")),
        ),
        _row(
            3, "consistency", table_name, c("detail_sum") <= c("total_sum"),
            F.concat(F.lit("Sum consistency check passed: detail_sum="), d, F.lit(", total_sum="), t),
            F.concat(F.lit("Sum inconsistency: detail_sum="), d, F.lit(" > total_sum="), t),
        ),
        _row(
            4, "consistency", table_name, c("negatives") == 0,
            F.lit("No negative quantity or price values"),
            F.concat(F.lit("Found "), c("negatives").cast("string"), F.lit(" records with negative quantity or price")),
        ),
        _row(
            5, "uniqueness", table_name, c("duplicates") == 0,
            F.lit("No duplicate id values"),
            F.concat(F.lit("Found "), c("duplicates").cast("string"), F.lit(" duplicate id values")),
        ),
        _row(
            6, "validity", table_name, c("invalid_statuses") == 0,
            F.lit("All status values are valid"),
            F.concat(F.lit("Found "), c("invalid_statuses").cast("string"), F.lit(" records with invalid status values")),
        ),
    ]
    return metrics.select(*(keep or []), F.inline(F.array(*rows)))


def run_checks(
    structured: DataFrame, mart: DataFrame, start, end, table_name: str = DEFAULT_TABLE_NAME
) -> DataFrame:
    """The six check rows, in order, with ``check_no`` 1..6."""
    metrics = combine_metrics(
        _mart_terms(mart, start, end), _duplicate_terms(mart, start, end), _source_terms(structured, start, end)
    )
    return check_rows(metrics, table_name)


def _single(metrics: DataFrame, no: int, table_name: str) -> DataFrame:
    rows = check_rows(metrics, table_name)
    return rows.where(F.col("check_no") == no).select("check_type", "table_name", "status", "error_message")


def check_row_counts(structured, mart, start, end, table_name=DEFAULT_TABLE_NAME) -> DataFrame:
    """Correctness: structured and mart row counts in the window must be equal."""
    mart_rows = mart.where(window_dated(F.col("sale_date"), start, end)).select(F.lit(1).alias("view_rows"))
    return _single(combine_metrics(mart_rows, _source_terms(structured, start, end)), 1, table_name)


def check_completeness(mart, start, end, table_name=DEFAULT_TABLE_NAME) -> DataFrame:
    """Completeness: at most 1% of mart rows in the window may lack a product key."""
    return _single(mart_metrics(mart, start, end), 2, table_name)


def check_revenue_sums(mart, start, end, table_name=DEFAULT_TABLE_NAME) -> DataFrame:
    """Consistency: revenue of rows with a product key must not exceed revenue of all rows."""
    return _single(mart_metrics(mart, start, end), 3, table_name)


def check_non_negative(mart, start, end, table_name=DEFAULT_TABLE_NAME) -> DataFrame:
    """Consistency: no mart row in the window may have a negative quantity or price."""
    return _single(mart_metrics(mart, start, end), 4, table_name)


def check_unique_ids(mart, start, end, table_name=DEFAULT_TABLE_NAME) -> DataFrame:
    """Uniqueness: mart ids in the window must not repeat."""
    return _single(combine_metrics(_duplicate_terms(mart, start, end)), 5, table_name)


def check_valid_status(mart, start, end, table_name=DEFAULT_TABLE_NAME) -> DataFrame:
    """Validity: every non-NULL status in the window must be new, processed, shipped or cancelled."""
    return _single(mart_metrics(mart, start, end), 6, table_name)


def checks_by_month(source: DataFrame, mart: DataFrame, months: DataFrame, table_name: str = DEFAULT_TABLE_NAME) -> DataFrame:
    """The six checks for every month in ``months`` (a column ``month`` of month starts).

    ``source`` holds the structured rows a load for the month's last day
    would count (cleaned, not quarantined); only rows dated inside each
    month count.  All months come out of one grouped aggregate; a month
    without rows passes all six.
    """
    month = F.trunc(F.col("sale_date"), "month").alias("month")
    dated = mart.where(F.col("sale_date").isNotNull())
    revenue = F.col("price") * F.col("quantity")
    status = F.lower(space_trim(F.col("status_name")))
    one, zero = F.lit(1).cast("bigint"), F.lit(0).cast("bigint")
    mart_terms = dated.select(
        month,
        one.alias("view_rows"),
        F.when(F.col("product_id").isNull(), one).otherwise(zero).alias("null_products"),
        F.when(F.col("product_id").isNotNull(), revenue).cast(_SUM_TYPE).alias("detail_sum"),
        revenue.cast(_SUM_TYPE).alias("total_sum"),
        F.when((F.col("quantity") < 0) | (F.col("price") < 0), one).otherwise(zero).alias("negatives"),
        F.when(F.col("status_name").isNotNull() & ~status.isin(*VALID_STATUSES), one)
        .otherwise(zero)
        .alias("invalid_statuses"),
    )
    per_key = dated.groupBy(month, F.col("id")).agg(F.count(F.lit(1)).alias("n"))
    dup_terms = per_key.select(
        "month", F.when(F.col("id").isNull(), F.col("n")).otherwise(F.col("n") - 1).cast("bigint").alias("duplicates")
    )
    source_terms = source.where(F.col("sale_date").isNotNull()).select(month, one.alias("source_rows"))
    metrics = combine_metrics(mart_terms, dup_terms, source_terms, group_cols=["month"])
    filled = months.join(metrics, "month", "left").select(
        "month", *[F.coalesce(F.col(k), F.lit(0).cast(t)).cast(t).alias(k) for k, t in _METRIC_TYPES.items()]
    )
    return check_rows(filled, table_name, keep=["month"])

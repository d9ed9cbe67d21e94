"""Profiles and integrity reports over the landing, the mart, the dimensions and the log.

Every report is built from partial aggregates, so a key, date or value that
holds a third of all rows is combined map-side before any shuffle, and no
group is ever collected into one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martwright.functions.cleaning import RULES, UNKNOWN_PRODUCT, blank_date, with_cleaned
from martwright.functions.text import space_trim
from martwright.functions.windows import window_dated, window_or_undated
from martwright.operators.joins import DEFAULT_BROADCAST_BYTES, measure, member_join
from martwright.operators.quality import CHECK_TYPES
from martwright.sources.warehouse import DIMENSIONS


def _count_if(cond: Column) -> Column:
    return F.sum(F.when(cond, F.lit(1)).otherwise(F.lit(0))).cast("bigint")


def _stack(df: DataFrame, items: list[tuple[str, dict[str, Column]]], name_col: str) -> DataFrame:
    """Turn one row per input row into one row per item: (name_col, fields...)."""
    structs = [
        F.struct(F.lit(name).alias(name_col), *[c.alias(k) for k, c in fields.items()]) for name, fields in items
    ]
    return df.select(F.inline(F.array(*structs)))


# -- landing profiles -----------------------------------------------------------------


def raw_anomaly_profile(landing: DataFrame) -> DataFrame:
    """Per raw column: rows, NULLs, blanks, padded values, bad values, distinct raw and clean values.

    The landing is turned into (column, raw value) pairs and grouped by pair,
    combining map-side.  A cleaned value depends only on its column and raw
    value, so each rule then runs once per distinct raw value instead of once
    per row; a second grouping by (column, cleaned value) and a last one by
    column give every count, both distinct counts included, in one chain over
    one scan.
    """
    long = _stack(landing, [(c, {"raw": F.col(c).cast("string")}) for c in RULES], "column_name")
    pairs = long.groupBy("column_name", "raw").agg(F.count(F.lit(1)).alias("n"))
    raw = F.col("raw")
    name = F.col("column_name")
    clean, bad = None, None
    for c, rule in RULES.items():
        cleaned = rule(raw)
        clean = (F if clean is None else clean).when(name == c, cleaned.clean.cast("string"))
        bad = (F if bad is None else bad).when(name == c, cleaned.bad)
    pairs = pairs.select("column_name", "raw", "n", clean.alias("clean"), bad.alias("bad"))
    trimmed = space_trim(raw)
    blank = raw.isNotNull() & (trimmed == "")
    padded = raw.isNotNull() & ~blank & ((F.substring(raw, 1, 1) == " ") | raw.endswith(" "))
    # Second level: one group per (column, cleaned value of a good row); every
    # other raw value of the column falls into its NULL group.
    good_clean = F.when(~F.col("bad") & F.col("clean").isNotNull(), F.col("clean"))
    per_clean = pairs.groupBy("column_name", good_clean.alias("clean")).agg(
        F.sum("n").alias("rows"),
        F.sum(F.when(raw.isNull(), F.col("n")).otherwise(0)).alias("nulls"),
        F.sum(F.when(blank, F.col("n")).otherwise(0)).alias("blanks"),
        F.sum(F.when(padded, F.col("n")).otherwise(0)).alias("padded"),
        F.sum(F.when(F.col("bad"), F.col("n")).otherwise(0)).alias("bad"),
        _count_if(raw.isNotNull()).alias("distinct_raw"),
    )
    return per_clean.groupBy("column_name").agg(
        *[F.sum(c).cast("bigint").alias(c) for c in ("rows", "nulls", "blanks", "padded", "bad", "distinct_raw")],
        F.count("clean").cast("bigint").alias("distinct_clean"),
    )


def quarantine_by_column(landing: DataFrame) -> DataFrame:
    """Per landing date and raw column, how many landing rows hold a value of that column the rules cannot parse."""
    from martwright.functions.cleaning import bad_columns

    cleaned = with_cleaned(landing, keep_raw=False).where(F.col("_bad"))
    per_column = cleaned.select(
        F.to_date("landed_at").alias("landed_date"), F.explode(bad_columns()).alias("column_name")
    )
    return per_column.groupBy("landed_date", "column_name").agg(F.count(F.lit(1)).cast("bigint").alias("bad_rows"))


def duplicate_source_ids(landing: DataFrame) -> DataFrame:
    """Cleaned source ids on two or more landing rows: rows, distinct raw versions, first and last landing.

    Grouping first by (id, raw version) and then by id keeps the distinct
    count exact while combining map-side at both levels.
    """
    from martwright.functions.cleaning import clean_id

    cid = clean_id(F.col("id"))
    rows = landing.select(cid.clean.alias("_id"), *RULES, "landed_at").where(F.col("_id").isNotNull())
    versions = rows.groupBy("_id", *RULES).agg(
        F.count(F.lit(1)).alias("n"), F.min("landed_at").alias("first"), F.max("landed_at").alias("last")
    )
    per_id = versions.groupBy("_id").agg(
        F.sum("n").cast("bigint").alias("rows"),
        F.count(F.lit(1)).cast("bigint").alias("versions"),
        F.min("first").alias("first_landed"),
        F.max("last").alias("last_landed"),
    )
    return per_id.where(F.col("rows") >= 2).select(
        F.col("_id").alias("id"), "rows", "versions", "first_landed", "last_landed"
    )


def late_rows_by_landing_date(
    landing: DataFrame, late_days: int = 2, reload_days: int = 183
) -> DataFrame:
    """Per landing date, rows with a real sale date, how many landed late and how many a daily reload misses.

    Rows are first counted per (raw sale date text, landing date), combined
    map-side; a sale date depends only on its text, so each distinct text is
    parsed once per landing date instead of once per row.
    """
    from martwright.functions.cleaning import clean_sale_date

    pairs = landing.groupBy(
        F.col("sale_date").alias("_raw"), F.to_date("landed_at").alias("landed_date")
    ).agg(F.count(F.lit(1)).alias("_n"))
    d = clean_sale_date(F.col("_raw"))
    rows = pairs.select(d.clean.alias("_sale"), d.bad.alias("_bad"), "landed_date", "_n")
    rows = rows.where(F.col("_sale").isNotNull() & ~F.col("_bad") & (F.col("_sale") != blank_date()))
    return late_counts(rows, late_days, reload_days)


def late_counts(rows: DataFrame, late_days: int = 2, reload_days: int = 183) -> DataFrame:
    """Aggregate (landed_date, _sale, _n) rows, ``_n`` landing rows each, into per-landing-date late-row counts."""
    lag = F.datediff(F.col("landed_date"), F.col("_sale"))
    n = F.col("_n")
    return rows.groupBy("landed_date").agg(
        F.sum(n).cast("bigint").alias("rows"),
        F.sum(F.when(lag > late_days, n).otherwise(0)).cast("bigint").alias("late"),
        F.sum(F.when(lag > reload_days, n).otherwise(0)).cast("bigint").alias("missed"),
        F.max(lag).cast("int").alias("max_lag_days"),
    )


def daily_volume_anomalies(landing: DataFrame, lookback_days: int = 28, sigmas: int = 3) -> DataFrame:
    """Landing dates whose row count departs from the previous ``lookback_days`` dates.

    Dates without rows count as 0.  Each date's count is sent to the
    ``lookback_days`` dates it is a baseline for, so the rolling mean and
    population spread are plain grouped sums (no single-partition window).
    The anomaly test is done exactly in integers.
    """
    # One row per landing date: checkpointed once, so the landing is scanned once.
    daily = (
        landing.groupBy(F.to_date("landed_at").alias("d"))
        .agg(F.count(F.lit(1)).cast("bigint").alias("n"))
        .checkpoint(eager=True)
    )
    span = daily.agg(F.min("d").alias("first"), F.max("d").alias("last"))
    # One row per calendar date of the landing span: bounded by days, not rows.
    dates = span.select(F.explode(F.sequence(F.col("first"), F.col("last"))).alias("d"))
    series = dates.join(daily, "d", "left").select("d", F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n"))
    k = lookback_days
    spread_to = series.select(
        F.explode(F.sequence(F.date_add(F.col("d"), 1), F.date_add(F.col("d"), k))).alias("d"),
        F.col("n"),
    )
    window = spread_to.groupBy("d").agg(
        F.count(F.lit(1)).alias("c"),
        F.sum("n").cast("decimal(38,0)").alias("s"),
        F.sum(F.col("n").cast("decimal(38,0)") * F.col("n")).cast("decimal(38,0)").alias("q"),
    )
    # Only dates with a full lookback (k earlier dates) are reported; the
    # inner join keeps dates up to the last landing date.
    out = series.join(window.where(F.col("c") == k), "d")
    n = F.col("n").cast("decimal(38,0)")
    kk = F.lit(k).cast("decimal(38,0)")
    var_k2 = kk * F.col("q") - F.col("s") * F.col("s")  # k^2 * population variance, exact
    dev_k = kk * n - F.col("s")  # k * (n - mean), exact
    anomaly = F.when(var_k2 == 0, dev_k != 0).otherwise(dev_k * dev_k > F.lit(sigmas * sigmas) * var_k2)
    return out.select(
        F.col("d").alias("landed_date"),
        F.col("n").alias("rows"),
        (F.col("s").cast("double") / k).alias("baseline"),
        (F.sqrt(F.greatest(var_k2.cast("double"), F.lit(0.0))) / k).alias("spread"),
        anomaly.alias("anomaly"),
    )


def approx_distinct_members(landing: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per landing date, estimated distinct cleaned products (not ``Unknown``) and customers (HyperLogLog++)."""
    from martwright.functions.cleaning import clean_email, clean_product

    p, e = clean_product(F.col("product_name")), clean_email(F.col("customer_email"))
    product = F.when(~p.bad & (p.clean != F.lit(UNKNOWN_PRODUCT)), p.clean)
    email = F.when(~e.bad, e.clean)
    return landing.groupBy(F.to_date("landed_at").alias("landed_date")).agg(
        F.approx_count_distinct(product, rsd).cast("double").alias("products_estimate"),
        F.approx_count_distinct(email, rsd).cast("double").alias("customers_estimate"),
    )


def approx_distinct_customers(mart: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per calendar month of the mart, estimated distinct customer emails (HyperLogLog++)."""
    return (
        mart.where(F.col("sale_date").isNotNull() & F.col("customer_email").isNotNull())
        .groupBy(F.trunc("sale_date", "month").alias("month"))
        .agg(F.approx_count_distinct("customer_email", rsd).cast("double").alias("customers_estimate"))
    )


# -- mart and dimension integrity ---------------------------------------------------


def fact_key_integrity(mart: DataFrame, dims: dict[str, DataFrame], max_broadcast_bytes: int = DEFAULT_BROADCAST_BYTES) -> DataFrame:
    """Per dimension: keyed fact rows, orphan keys, keys whose member name differs, unkeyed rows that could match.

    One scan of the fact feeds every lookup: each dimension is joined once by
    id (for keyed rows) and once by name (for unkeyed rows), broadcast when
    its measured size is under the bound, and all twenty counts come from one
    aggregate.  A dimension id held twice resolves to its smallest name; a
    name held twice counts once.
    """
    sizes = measure({kind: (dims[kind], key) for kind, (key, _, _) in DIMENSIONS.items()})
    rows = mart.select(*[F.col(c) for _, label, id_col in DIMENSIONS.values() for c in (id_col, label)])
    sums = []
    for kind, (key, label, id_col) in DIMENSIONS.items():
        dim = dims[kind]
        by_id = dim.groupBy("id").agg(F.min(key).alias(f"_{kind}_member")).withColumnRenamed("id", f"_{kind}_id")
        by_id = by_id.withColumn(f"_{kind}_found", F.lit(True))
        names = dim.where(F.col(key).isNotNull()).select(F.col(key).alias(f"_{kind}_name")).distinct()
        names = names.withColumn(f"_{kind}_named", F.lit(True))
        small = sizes[kind] <= max_broadcast_bytes
        rows = member_join(rows, by_id, F.col(id_col), f"_{kind}_id", small)
        rows = member_join(rows, names, F.when(F.col(id_col).isNull(), F.col(label)), f"_{kind}_name", small)
        keyed = F.col(id_col).isNotNull()
        found = F.col(f"_{kind}_found").isNotNull()
        sums += [
            _count_if(keyed).alias(f"{kind}_k"),
            _count_if(keyed & ~found).alias(f"{kind}_o"),
            _count_if(keyed & found & ~F.col(label).eqNullSafe(F.col(f"_{kind}_member"))).alias(f"{kind}_m"),
            _count_if(F.col(f"_{kind}_named").isNotNull()).alias(f"{kind}_u"),
        ]
    agg = rows.agg(*sums)
    long = _stack(
        agg,
        [
            (kind, {"keyed_rows": F.col(f"{kind}_k"), "orphan_rows": F.col(f"{kind}_o"),
                    "mismatch_rows": F.col(f"{kind}_m"), "unkeyed_match_rows": F.col(f"{kind}_u")})
            for kind in DIMENSIONS
        ],
        "dimension",
    )
    return long.select(
        "dimension", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
                       for c in ("keyed_rows", "orphan_rows", "mismatch_rows", "unkeyed_match_rows")]
    )


def dimension_coverage(mart: DataFrame, start, end) -> DataFrame:
    """Per dimension: rows in the window, rows lacking that key and their share in percent."""
    m = mart.where(window_dated(F.col("sale_date"), start, end))
    agg = m.agg(
        F.count(F.lit(1)).alias("rows"),
        *[_count_if(F.col(id_col).isNull()).alias(kind) for kind, (_, _, id_col) in DIMENSIONS.items()],
    )
    long = _stack(
        agg,
        [(kind, {"rows": F.col("rows"), "null_key_rows": F.col(kind)}) for kind in DIMENSIONS],
        "dimension",
    )
    pct = F.when(F.col("rows") > 0, F.col("null_key_rows") / F.col("rows") * 100).otherwise(F.lit(0.0))
    return long.select(
        "dimension",
        F.col("rows").cast("bigint").alias("rows"),
        F.coalesce(F.col("null_key_rows"), F.lit(0)).cast("bigint").alias("null_key_rows"),
        pct.cast("double").alias("null_key_pct"),
    )


def daily_reconciliation(structured: DataFrame, mart: DataFrame, start, end) -> DataFrame:
    """Structured versus mart rows per sale date in the window, plus one row for undated rows."""
    s = structured.where(window_or_undated(F.col("sale_date"), start, end)).select(
        "sale_date", F.lit(1).alias("s"), F.lit(0).alias("m")
    )
    m = mart.where(window_or_undated(F.col("sale_date"), start, end)).select(
        "sale_date", F.lit(0).alias("s"), F.lit(1).alias("m")
    )
    per_date = s.unionByName(m).groupBy("sale_date").agg(
        F.sum("s").cast("bigint").alias("structured_rows"), F.sum("m").cast("bigint").alias("mart_rows")
    )
    return per_date.withColumn("difference", F.col("structured_rows") - F.col("mart_rows"))


def check_run_summary(log: DataFrame) -> DataFrame:
    """Per run (shared execution_date): counts by outcome, first check id and whether all six checks were written.

    A run is complete when its rows are exactly the six check types in
    order.  With six rows, that holds exactly when each type occurs as often
    as it should and each type's ids all lie below the next type's ids, which
    per-type minima and maxima decide without ordering the rows of a run.
    """
    order = list(dict.fromkeys(CHECK_TYPES))  # distinct types in run order
    expected = {t: CHECK_TYPES.count(t) for t in order}
    rows = log.where(F.col("execution_date").isNotNull())
    ct, cid = F.col("check_type"), F.col("check_id")
    aggs = [
        F.count(F.lit(1)).cast("bigint").alias("checks"),
        _count_if(F.col("status") == "passed").alias("passed"),
        _count_if(F.col("status") == "failed").alias("failed"),
        F.min("check_id").cast("bigint").alias("first_check_id"),
    ]
    for i, t in enumerate(order):
        aggs += [
            _count_if(ct == t).alias(f"_n{i}"),
            F.min(F.when(ct == t, cid)).alias(f"_lo{i}"),
            F.max(F.when(ct == t, cid)).alias(f"_hi{i}"),
        ]
    per_run = rows.groupBy("execution_date").agg(*aggs)
    complete = F.col("checks") == len(CHECK_TYPES)
    for i, t in enumerate(order):
        complete = complete & (F.col(f"_n{i}") == expected[t])
        if i + 1 < len(order):
            complete = complete & (F.col(f"_hi{i}") < F.col(f"_lo{i + 1}"))
    return per_run.select(
        "execution_date",
        "checks",
        "passed",
        "failed",
        (F.col("checks") - F.col("passed") - F.col("failed")).alias("other"),
        "first_check_id",
        F.coalesce(complete, F.lit(False)).alias("complete"),
    )


def dimension_stability(before: dict[str, DataFrame], after: dict[str, DataFrame]) -> DataFrame:
    """Members that vanished, were renamed or are held twice after a load; a correct load gives no rows."""
    parts = []
    for kind, (key, _, _) in DIMENSIONS.items():
        b = before[kind].select(F.col("id").alias("id"), F.col(key).alias("name_before"))
        a = after[kind].select(F.col("id").alias("id"), F.col(key).alias("name_after"))
        a_by_id = a.groupBy("id").agg(F.count(F.lit(1)).alias("_n"), F.min("name_after").alias("name_after"))
        joined = b.join(a_by_id, "id", "left")
        removed = joined.where(F.col("_n").isNull()).select(
            F.lit("removed").alias("problem"), "id", "name_before", F.lit(None).cast("string").alias("name_after")
        )
        renamed = joined.where(F.col("_n").isNotNull() & ~F.col("name_before").eqNullSafe(F.col("name_after"))).select(
            F.lit("renamed").alias("problem"), "id", "name_before", "name_after"
        )
        dup_ids = a.join(a_by_id.where(F.col("_n") > 1).select("id"), "id", "left_semi")
        dup_names = a.join(
            a.groupBy("name_after").agg(F.count(F.lit(1)).alias("_m")).where(F.col("_m") > 1).select("name_after"),
            "name_after",
            "left_semi",
        )
        duplicates = dup_ids.unionByName(dup_names).distinct().select(
            F.lit("duplicate").alias("problem"), "id", F.lit(None).cast("string").alias("name_before"), "name_after"
        )
        parts.append(
            removed.unionByName(renamed).unionByName(duplicates).select(F.lit(kind).alias("dimension"), "*")
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("dimension", "problem", F.col("id").cast("bigint"), "name_before", "name_after")


def month_spine(first: dt.date, last: dt.date, spark) -> DataFrame:
    """One row per month start from ``first``'s month to ``last``'s month."""
    return spark.range(1).select(
        F.explode(
            F.sequence(F.lit(first.replace(day=1)), F.lit(last.replace(day=1)), F.expr("interval 1 month"))
        ).alias("month")
    )

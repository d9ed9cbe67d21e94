"""The warehouse's batch jobs.

``nightly_load`` lands the raw sales, cleans them into the structured table
(quarantining rows that cannot be parsed), adds new dimension members,
replaces the fact's window and undated rows, and runs and logs the six quality
checks.  Each step reads what the previous one wrote, so a stopped run is
resumed by running it again: dimensions only gain missing members, the fact's
window is replaced as a whole and ids are never reused.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martwright.functions.cleaning import RULES, bad_columns, blank_date, with_cleaned
from martwright.functions.windows import DEFAULT_LOOKBACK_DAYS, as_date, rolling_window, window_dated, window_or_undated
from martwright.operators.dimensions import all_candidates, number_new_members
from martwright.operators.fact import build_fact
from martwright.operators.keys import number_rows
from martwright.operators.members import active_customers, expired_members, leading_members, unified, without_customers
from martwright.operators.quality import DEFAULT_TABLE_NAME, run_checks
from martwright.operators.sales import monthly_totals, sales_by_buyer
from martwright.schemas import FACT_COLUMNS
from martwright.sources.landing import spread_for_cpu
from martwright.sources.warehouse import DIMENSIONS, LOADED, OUTCOME, QUARANTINED, Warehouse

STEPS = ("land", "structured", "mart", "checks")


def land_raw_sales(wh: Warehouse, landing: DataFrame) -> DataFrame:
    """Replace the all-text raw table with the landing rows' eleven text columns; return it read back.

    The table is created, empty, if it does not exist yet; then its whole
    contents are replaced, so landing twice gives the same table.  It reads
    no other warehouse table, so it creates none.
    """
    wh.create_raw_table()
    wh.replace_raw(landing)
    return wh.raw()


def _with_landing_meta(rows: DataFrame) -> DataFrame:
    for name, typ in (("batch_id", "bigint"), ("landed_at", "timestamp_ntz")):
        if name not in rows.columns:
            rows = rows.withColumn(name, F.lit(None).cast(typ))
    return rows.select(*RULES, "batch_id", "landed_at")


def quarantined(cleaned: DataFrame) -> DataFrame:
    """Rows of :func:`with_cleaned` (with raw kept) holding a bad value: raw text, landing metadata, bad columns."""
    return cleaned.where(F.col("_bad")).select(
        *[F.col("_raw_" + c).alias(c) for c in RULES],
        "batch_id",
        "landed_at",
        bad_columns().alias("bad_columns"),
    )


def structured_rows(cleaned: DataFrame, start, end) -> DataFrame:
    """Rows of :func:`with_cleaned` with no bad value, dated in ``[start, end]`` or undated."""
    return cleaned.where(~F.col("_bad") & window_or_undated(F.col("sale_date"), start, end)).select(*RULES)


def _window(as_of, window) -> tuple:
    return tuple(window) if window is not None else rolling_window(as_of)


def cleaned_landing(raw: DataFrame) -> DataFrame:
    """Every raw row cleaned, with its raw text and landing metadata kept: what :func:`load_results` reads."""
    return with_cleaned(spread_for_cpu(_with_landing_meta(raw)), keep_raw=True)


def load_structured(wh: Warehouse, raw: DataFrame, as_of=None, window=None, cleaned: DataFrame | None = None) -> DataFrame:
    """Clean every raw row; replace the structured table with the good rows of the window, quarantine the rest.

    One map-only pass over the raw rows writes both tables.  ``window``
    (start, end) replaces the rolling window of ``as_of``.  ``cleaned`` may
    pass the rows of :func:`cleaned_landing` computed once for several loads
    of the same landing.  Returns the structured table read back.  Only the
    landing is read, so no other warehouse table is created here; the later
    steps create what they read.
    """
    start, end = _window(as_of, window)
    rows = cleaned if cleaned is not None else cleaned_landing(raw)
    wh.replace_load_results(load_results(rows, start, end))
    return wh.structured()


def load_results(cleaned: DataFrame, start, end) -> DataFrame:
    """Rows of :func:`with_cleaned` (with raw kept) a load keeps, tagged with their ``outcome``.

    Rows without a bad value dated in ``[start, end]`` or undated are
    ``loaded`` with their cleaned values; rows with a bad value are
    ``quarantined`` with their raw text, landing metadata and bad columns.
    """
    bad = F.col("_bad")
    rows = cleaned.where(bad | window_or_undated(F.col("sale_date"), start, end))
    return rows.select(
        *[F.when(~bad, F.col(c)).alias(c) for c in RULES],
        *[F.when(bad, F.col("_raw_" + c)).alias("raw_" + c) for c in RULES],
        F.when(bad, F.col("batch_id")).alias("batch_id"),
        F.when(bad, F.col("landed_at")).alias("landed_at"),
        F.when(bad, bad_columns()).alias("bad_columns"),
        F.when(bad, F.lit(QUARANTINED)).otherwise(F.lit(LOADED)).alias(OUTCOME),
    )


def add_dimension_members(wh: Warehouse, structured: DataFrame, start, end) -> dict[str, int]:
    """Append each dimension's unseen members from rows dated in the window; returns how many were added.

    All five dimensions share one candidate pass, one anti-join and one
    numbering job.  The high-water marks advance before the members are
    written, so ids are never handed out twice, even when a run stops in
    between.
    """
    keys = {kind: key for kind, (key, _, _) in DIMENSIONS.items()}
    existing = None
    for kind, key in keys.items():
        part = wh.dimension(kind).select(F.lit(kind).alias("kind"), F.col(key).alias("member"))
        existing = part if existing is None else existing.unionByName(part)
    marks = {kind: wh.high_water(f"dim_{kind}") for kind in keys}
    candidates = all_candidates(structured, start, end, keys)
    rows, last = number_new_members(candidates, existing, marks)
    if not last:
        return {kind: 0 for kind in keys}
    wh.advance_high_waters({f"dim_{kind}": v for kind, v in last.items()})
    for kind in last:
        wh.append_dimension(
            kind, rows.where(F.col("kind") == kind).select("id", F.col("member").alias(keys[kind]))
        )
    return {kind: last.get(kind, marks[kind]) - marks[kind] for kind in keys}


def load_fact(wh: Warehouse, as_of=None, max_broadcast_bytes: int | None = None, window=None) -> DataFrame:
    """Replace the fact's window and undated rows with rows built against the stored dimensions.

    Fact ids are numbered on the structured scan before any join, so that no
    shuffle is needed to hand them out.  Returns the whole fact read back.
    """
    start, end = _window(as_of, window)
    rows = wh.structured().where(window_or_undated(F.col("sale_date"), start, end))
    numbered = number_rows(rows, wh.high_water("sales_fact"), id_col="_fact_id")
    dims = {kind: wh.dimension(kind) for kind in DIMENSIONS}
    kwargs = {} if max_broadcast_bytes is None else {"max_broadcast_bytes": max_broadcast_bytes}
    built = build_fact(
        numbered.rows, dims, start, end, keep_cols=["_fact_id"], dim_bytes=wh.dimension_sizes(), **kwargs
    )
    new_rows = built.withColumnRenamed("_fact_id", "id").select(*FACT_COLUMNS)
    wh.advance_high_water("sales_fact", numbered.last_id)
    wh.replace_fact_window(new_rows, start, end)
    return wh.fact()


def load_mart(wh: Warehouse, as_of=None, max_broadcast_bytes: int | None = None, window=None) -> DataFrame:
    """Add new dimension members, then replace the fact's window and undated rows.

    Dimensions are written before the fact.  Returns the whole fact read back.
    """
    wh.create_tables()
    start, end = _window(as_of, window)
    add_dimension_members(wh, wh.structured(), start, end)
    return load_fact(wh, as_of, max_broadcast_bytes, window=(start, end))


def start_summary(wh: Warehouse) -> None:
    """Store the monthly totals of the whole fact, once; later loads only add their changes."""
    if not wh.has_changes("added-0"):
        wh.write_changes(sales_by_buyer(wh.fact(), 1), "added-0")


def load_mart_and_summary(wh: Warehouse, as_of=None, window=None) -> DataFrame:
    """Load the mart and bring the stored monthly totals up to date; returns the totals.

    Only the rows that the load removes and adds are read, not the rest of the fact.
    What it removes is stored before the load begins, so a load that stopped is
    completed by running it again for the same window.
    """
    start, end = _window(as_of, window)
    start_summary(wh)
    load = wh.high_water("sales_changes") + 1
    if not wh.has_changes(f"removed-{load}"):
        wh.write_changes(sales_by_buyer(wh.fact_in_window(start, end), -1), f"removed-{load}")
    load_mart(wh, window=(start, end))
    wh.write_changes(sales_by_buyer(wh.fact_in_window(start, end), 1), f"added-{load}")
    wh.advance_high_water("sales_changes", load)
    return monthly_totals(wh.changes(load))


def run_quality_checks(
    wh: Warehouse,
    as_of=None,
    run_ts: dt.datetime | None = None,
    table_name: str = DEFAULT_TABLE_NAME,
    window=None,
) -> DataFrame:
    """Run the six checks on the window and append them to the check log with one run timestamp.

    Returns the six rows as logged, in check order.
    """
    wh.create_tables()
    start, end = _window(as_of, window)
    run_ts = run_ts or dt.datetime.now().replace(tzinfo=None)
    rows = run_checks(wh.structured(), wh.fact(start, end), start, end, table_name)
    first = wh.high_water("check_log")
    logged = rows.select(
        (F.lit(first) + F.col("check_no")).cast("bigint").alias("check_id"),
        "check_type",
        "table_name",
        F.lit(run_ts).cast("timestamp_ntz").alias("execution_date"),
        "status",
        "error_message",
    )
    wh.advance_high_water("check_log", first + 6)
    wh.append_check_log(logged)
    return (
        wh.check_log()
        .where(F.col("check_id").between(first + 1, first + 6))
        .orderBy("check_id")
        .select("check_type", "table_name", "status", "error_message")
    )


def nightly_load(
    wh: Warehouse,
    landing: DataFrame,
    as_of=None,
    run_ts: dt.datetime | None = None,
    table_name: str = DEFAULT_TABLE_NAME,
    until: str = "checks",
    window=None,
) -> DataFrame | None:
    """Land, clean, model and check one load for ``as_of``; returns the six check rows.

    ``until`` ends the run after that step ("land", "structured", "mart" or
    "checks"); running again from the start completes it.  ``window``
    (start, end) replaces the rolling window of ``as_of``; one window serves
    every step of the run.
    """
    if until not in STEPS:
        raise ValueError(f"until must be one of {STEPS}")
    window = _window(as_date(as_of) if as_of is not None else None, window)
    land_raw_sales(wh, landing)
    if until == "land":
        return None
    load_structured(wh, wh.landed(), window=window)
    if until == "structured":
        return None
    load_mart(wh, window=window)
    if until == "mart":
        return None
    return run_quality_checks(wh, run_ts=run_ts, table_name=table_name, window=window)


def undoable_load(wh: Warehouse, landing: DataFrame, as_of=None, run_ts: dt.datetime | None = None, window=None) -> int:
    """Run :func:`nightly_load` after copying what it will replace; returns the number to undo it by.

    A load that stopped is completed by running it again for the same window;
    the copies stay those from before its first attempt.
    """
    wh.create_tables()
    wh.create_raw_table()
    start, end = map(as_date, _window(as_of, window))
    load = wh.high_water("undoable_loads") + 1
    if not wh.has_state(load):
        wh.keep_state(load, start, end)
    nightly_load(wh, landing, run_ts=run_ts, window=(start, end))
    wh.advance_high_water("undoable_loads", load)
    return load


def undo_load(wh: Warehouse, load: int) -> DataFrame:
    """Take back a load of :func:`undoable_load`; returns the whole fact, as it was before.

    The check log keeps all its rows. Later loads must be undone first. A load
    that is undone already stays so, and an undoing that stopped is completed
    by running it again.
    """
    wh.create_tables()
    undone = lambda number: wh.high_water(f"undone_load_{number}") > 0
    if not wh.has_state(load):
        raise ValueError(f"load {load} left no copies to undo it by")
    if undone(load):
        return wh.fact()
    if later := [n for n in range(load + 1, wh.high_water("undoable_loads") + 1) if not undone(n)]:
        raise ValueError(f"undo the later loads {later} first")
    wh.restore_state(load)
    wh.advance_high_water(f"undone_load_{load}", 1)
    return wh.fact()


def unify_members(wh: Warehouse) -> DataFrame:
    """Give all sales whose labels are alike one name and one key; returns the whole fact.

    Dimensions are only read. A run that stopped is completed by running it again.
    """
    wh.create_tables()
    leads = leading_members({kind: wh.dimension(kind) for kind in DIMENSIONS}, wh.fact()).checkpoint()
    wh.change_fact(unified(wh.fact_by_batch(), leads))
    return wh.fact()


def expire_customers(wh: Warehouse, as_of) -> DataFrame:
    """Remove customers without a sale since the load window's start from fact and dimension; returns the whole fact.

    Their sales stay. Members leave the dimension last, so a run that stopped is
    completed by running it again.
    """
    wh.create_tables()
    active = active_customers(wh.fact(), as_date(rolling_window(as_of)[0])).checkpoint()
    customers = wh.dimension("customer")
    expired = expired_members(customers, active).checkpoint()
    wh.change_fact(without_customers(wh.fact_by_batch(), active, expired))
    wh.replace_dimension("customer", customers.join(expired, "id", "left_anti"))
    return wh.fact()


def recover_missed_sales(wh: Warehouse, landing: DataFrame, reload_days: int = DEFAULT_LOOKBACK_DAYS) -> DataFrame:
    """Add good sales that landed more than ``reload_days`` after their date to the fact; return the fact.

    No daily load reaches so far back. Nothing stored is changed. What was
    recovered is remembered per landed row, so a rerun adds nothing and a later
    run adds what has landed since. A run that stopped is completed by the next
    one, which replaces its rows.
    """
    wh.create_tables()
    done = wh.high_water("recoveries")
    sale, landed = F.col("sale_date"), F.to_date("landed_at")
    late = sale.isNotNull() & (sale != blank_date()) & (F.datediff(landed, sale) > reload_days)
    missed = cleaned_landing(landing).where(~F.col("_bad") & late).groupBy(*RULES, "batch_id", "landed_at").agg(F.count("*").alias("copies"))
    fresh = wh.not_yet_recovered(missed, done).checkpoint()
    first, last = fresh.agg(F.min("sale_date"), F.max("sale_date")).first()
    if first is None:
        return wh.fact()
    rows = fresh.select(*RULES, F.explode(F.sequence(F.lit(1).cast("long"), "copies"))).select(*RULES)
    add_dimension_members(wh, rows, first, last)
    numbered = number_rows(rows, wh.high_water("sales_fact"), id_col="_fact_id")
    built = build_fact(numbered.rows, {kind: wh.dimension(kind) for kind in DIMENSIONS}, None, None, keep_cols=["_fact_id"])
    wh.advance_high_water("sales_fact", numbered.last_id)
    wh.write_fact(built.withColumnRenamed("_fact_id", "id").select(*FACT_COLUMNS), f"recovery-{done + 1}")
    wh.remember_recovered(fresh, done + 1)
    wh.advance_high_water("recoveries", done + 1)
    return wh.fact()


def backfill_mart(wh: Warehouse, landing: DataFrame, as_of_dates: list) -> DataFrame:
    """Run the structured and mart loads for each date in order, each on the state the last one left.

    Cleaning does not depend on the window, so the landing is cleaned once.
    Only rows some run keeps (bad, undated, or dated inside one of the
    windows) are checkpointed, and each run filters that to its own window.
    """
    windows = [rolling_window(d) for d in as_of_dates]
    if not windows:
        return wh.fact()
    first = min(as_date(w[0]) for w in windows)
    last = max(as_date(w[1]) for w in windows)
    cleaned = cleaned_landing(landing)
    cleaned = cleaned.where(F.col("_bad") | window_or_undated(F.col("sale_date"), first, last)).checkpoint(eager=True)
    for as_of in as_of_dates:
        load_structured(wh, landing, as_of, cleaned=cleaned)
        load_mart(wh, as_of)
    return wh.fact()


__all__ = [
    "STEPS",
    "add_dimension_members",
    "backfill_mart",
    "expire_customers",
    "cleaned_landing",
    "land_raw_sales",
    "load_fact",
    "load_mart",
    "load_mart_and_summary",
    "load_structured",
    "nightly_load",
    "quarantined",
    "recover_missed_sales",
    "run_quality_checks",
    "start_summary",
    "structured_rows",
    "undo_load",
    "undoable_load",
    "unify_members",
    "window_dated",
]

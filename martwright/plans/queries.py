"""Named warehouse queries over a folder of input tables.

Each function takes a SparkSession and the folder that holds the input tables
(``sales_landing``, ``mart_history``, ``dm_product``, ``dm_category``,
``dm_customer``, ``dm_region``, ``dm_status`` and ``dq_check_log``, one
``<name>.parquet`` each) and returns a DataFrame.  Queries that run jobs
first copy the existing dimensions, fact and log into a fresh warehouse under
the session's checkpoint folder, so the input folder is only ever read.

Default parameters describe one nightly load for 2026-06-30 (a 184-date
window from 2025-12-29) and quality checks for 2026-03-31 (from 2025-09-29).
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.functions import cleaning as C
from martwright.functions import windows as W
from martwright.functions.windows import rolling_window
from martwright.operators import dimensions as D
from martwright.operators import profiling as P
from martwright.operators import quality as Q
from martwright.operators import reports as R
from martwright.operators import runs as T
from martwright.operators.fact import build_fact as build_fact_rows
from martwright.operators.fact import mart_view as register_mart_view
from martwright.operators.keys import number_rows
from martwright.plans import jobs
from martwright.plans.workspace import checkpoint_root, new_run_folder
from martwright.schemas import FACT_COLUMNS, STRUCTURED_SCHEMA
from martwright.sources.csv_export import export_checks_csv as write_checks_csv
from martwright.sources.csv_export import read_export
from martwright.sources.landing import read_landing, read_table, spread_for_cpu
from martwright.sources.warehouse import DIMENSIONS, Warehouse

LOAD_AS_OF = dt.date(2026, 6, 30)
CHECK_AS_OF = dt.date(2026, 3, 31)
FILTER_START, FILTER_END = dt.date(2025, 10, 1), dt.date(2026, 3, 31)
LOG_RUN_TS = dt.datetime(2026, 6, 30, 2, 0, 0)
BACKFILL_AS_OF = [
    dt.date(2026, 1, 31),
    dt.date(2026, 2, 28),
    dt.date(2026, 3, 31),
    dt.date(2026, 4, 30),
    dt.date(2026, 5, 31),
    dt.date(2026, 6, 30),
]
CHECK_MONTHS = (dt.date(2024, 1, 1), dt.date(2026, 6, 1))


# -- inputs -----------------------------------------------------------------------------


def landing(spark: SparkSession, folder: str, spread: bool = False, delivery: str = "sales_landing") -> DataFrame:
    """The landed sales; ``spread`` balances a whole-table cleaning pass over all cores."""
    rows = read_landing(spark, f"{folder.rstrip('/')}/{delivery}.parquet")
    return spread_for_cpu(rows) if spread else rows


def mart_history(spark: SparkSession, folder: str) -> DataFrame:
    df = read_table(spark, folder, "mart_history")
    return df.select(*FACT_COLUMNS)


def given_dimensions(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    return {kind: read_table(spark, folder, f"dm_{kind}") for kind in DIMENSIONS}


def check_log(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "dq_check_log")


def structured(spark: SparkSession, folder: str, as_of=LOAD_AS_OF, delivery: str = "sales_landing") -> DataFrame:
    """The rows a structured load for ``as_of`` keeps, computed without writing anything."""
    start, end = rolling_window(as_of)
    cleaned = C.with_cleaned(landing(spark, folder, True, delivery).select(*C.RULES))
    return jobs.structured_rows(cleaned, start, end)


def seeded_warehouse(spark: SparkSession, folder: str, fact: bool = True, log: bool = True, customers: str = "dm_customer") -> Warehouse:
    """A new warehouse holding copies of the given dimensions, fact and check log."""
    wh = Warehouse(spark, new_run_folder(spark, "warehouse"))
    wh.seed(
        dimensions=given_dimensions(spark, folder) | {"customer": read_table(spark, folder, customers)},
        fact=mart_history(spark, folder) if fact else None,
        check_log=check_log(spark, folder) if log else None,
    )
    return wh


# -- cleaning rules, one per raw column ----------------------------------------------


def _rule(spark: SparkSession, folder: str, column: str, rule) -> DataFrame:
    raw = F.col(column)
    cleaned = rule(raw)
    return landing(spark, folder).select(raw.alias("raw"), cleaned.clean.alias("clean"), cleaned.bad.alias("bad"))


def clean_id(spark, folder):
    """Source id text as a 32-bit integer."""
    return _rule(spark, folder, "id", C.clean_id)


def clean_sale_date(spark, folder):
    """Sale date text as a date."""
    return _rule(spark, folder, "sale_date", C.clean_sale_date)


def clean_product(spark, folder):
    """Product name trimmed, case kept."""
    return _rule(spark, folder, "product_name", C.clean_product)


def parse_number(spark, folder):
    """Price text read as an exact decimal, standing for any numeric text."""
    return _rule(spark, folder, "price", C.parse_number)


def clean_quantity(spark, folder):
    return _rule(spark, folder, "quantity", C.clean_quantity)


def clean_price(spark, folder):
    return _rule(spark, folder, "price", C.clean_price)


def clean_category(spark, folder):
    return _rule(spark, folder, "category", C.clean_category)


def clean_email(spark, folder):
    return _rule(spark, folder, "customer_email", C.clean_email)


def clean_region(spark, folder):
    return _rule(spark, folder, "region", C.clean_region)


def clean_discount(spark, folder):
    return _rule(spark, folder, "discount_percent", C.clean_discount)


def clean_status(spark, folder):
    return _rule(spark, folder, "status", C.clean_status)


def clean_rating(spark, folder):
    return _rule(spark, folder, "rating", C.clean_rating)


# -- windows ------------------------------------------------------------------------------


def window_or_undated(spark, folder):
    """Mart rows dated in the publishing window or undated."""
    return mart_history(spark, folder).where(W.window_or_undated(F.col("sale_date"), FILTER_START, FILTER_END))


def window_dated(spark, folder):
    """Mart rows dated in the publishing window; undated rows dropped."""
    return mart_history(spark, folder).where(W.window_dated(F.col("sale_date"), FILTER_START, FILTER_END))


# -- dimensions and keys ------------------------------------------------------------------


def _members(spark, folder, kind):
    start, end = rolling_window(LOAD_AS_OF)
    key = DIMENSIONS[kind][0]
    return D.candidate_members(structured(spark, folder), kind, start, end, key=key)


def dim_product(spark, folder):
    """Candidate product members of the nightly window."""
    return _members(spark, folder, "product")


def dim_category(spark, folder):
    return _members(spark, folder, "category")


def dim_customer(spark, folder):
    return _members(spark, folder, "customer")


def dim_region(spark, folder):
    return _members(spark, folder, "region")


def dim_status(spark, folder):
    return _members(spark, folder, "status")


def dim_insert_new(spark, folder):
    """The product dimension after appending the window's unseen products."""
    wh = Warehouse(spark, new_run_folder(spark, "warehouse"))
    wh.seed(dimensions={"product": read_table(spark, folder, "dm_product")})
    start, end = rolling_window(LOAD_AS_OF)
    candidates = D.candidate_members(structured(spark, folder), "product", start, end)
    numbered = D.new_members(wh.dimension("product"), candidates, "name", wh.high_water("dim_product"))
    if numbered.count:
        wh.advance_high_water("dim_product", numbered.last_id)
        wh.append_dimension("product", numbered.rows)
    return wh.dimension("product")


def surrogate_keys(spark, folder):
    """Structured rows of the nightly load with new fact ids above the fact's high-water mark."""
    wh = Warehouse(spark, new_run_folder(spark, "warehouse"))
    wh.advance_high_water("sales_fact", int(mart_history(spark, folder).agg(F.max("id")).collect()[0][0] or 0))
    jobs.load_structured(wh, landing(spark, folder), LOAD_AS_OF)
    numbered = number_rows(wh.structured(), wh.high_water("sales_fact"), id_col="fact_id")
    wh.advance_high_water("sales_fact", numbered.last_id)
    return numbered.rows.select(*[f.name for f in STRUCTURED_SCHEMA.fields], "fact_id")


# -- loads ------------------------------------------------------------------------------------


def land_raw_sales(spark, folder):
    """The all-text raw table after landing the sales."""
    wh = Warehouse(spark, new_run_folder(spark, "warehouse"))
    return jobs.land_raw_sales(wh, landing(spark, folder))


def load_structured(spark, folder):
    """The structured table after the nightly load's cleaning step."""
    wh = Warehouse(spark, new_run_folder(spark, "warehouse"))
    return jobs.load_structured(wh, landing(spark, folder), LOAD_AS_OF)


def quarantine_malformed_rows(spark, folder):
    """Every landing row with a value the cleaning rules cannot parse, with its bad columns."""
    wh = Warehouse(spark, new_run_folder(spark, "warehouse"))
    wh.replace_quarantine(jobs.quarantined(C.with_cleaned(landing(spark, folder, spread=True), keep_raw=True)))
    return wh.quarantine()


def load_mart(spark, folder):
    """The fact after the nightly load's modelling step."""
    wh = seeded_warehouse(spark, folder, log=False)
    jobs.load_structured(wh, landing(spark, folder), LOAD_AS_OF)
    return jobs.load_mart(wh, LOAD_AS_OF)


def build_fact(spark, folder):
    """Fact rows built from the nightly window against the given dimensions."""
    start, end = rolling_window(LOAD_AS_OF)
    return build_fact_rows(structured(spark, folder), given_dimensions(spark, folder), start, end)


def replace_fact_window(spark, folder):
    """The fact after replacing the nightly window with rows built against the given dimensions."""
    wh = seeded_warehouse(spark, folder, log=False)
    jobs.load_structured(wh, landing(spark, folder), LOAD_AS_OF)
    return jobs.load_fact(wh, LOAD_AS_OF)


def mart_view(spark, folder):
    """The mart as the registered view ``sales_mart``."""
    register_mart_view(mart_history(spark, folder), "sales_mart")
    return spark.table("sales_mart")


def extract_mart(spark, folder):
    """The whole mart read back from the warehouse store."""
    wh = seeded_warehouse(spark, folder, log=False)
    return wh.fact()


def run_quality_checks(spark, folder):
    """The nightly load's six check rows, also appended to the log."""
    wh = seeded_warehouse(spark, folder)
    jobs.load_structured(wh, landing(spark, folder), LOAD_AS_OF)
    jobs.load_mart(wh, LOAD_AS_OF)
    return jobs.run_quality_checks(wh, LOAD_AS_OF, LOG_RUN_TS)


def nightly_load(spark, folder):
    """The whole nightly load for 2026-06-30: land, clean, model, check."""
    wh = seeded_warehouse(spark, folder)
    return jobs.nightly_load(wh, landing(spark, folder), LOAD_AS_OF, LOG_RUN_TS)


def rerun_after_stop(spark, folder):
    """The fact after a nightly load stopped after modelling and then run again in a new session."""
    wh = seeded_warehouse(spark, folder)
    jobs.nightly_load(wh, landing(spark, folder), LOAD_AS_OF, LOG_RUN_TS, until="mart")
    fresh = spark.newSession()
    again = Warehouse(fresh, wh.root)
    jobs.nightly_load(again, landing(fresh, folder), LOAD_AS_OF, LOG_RUN_TS)
    return again.fact()


def load_mart_skewed_customers(spark, folder):
    """The fact after a nightly load against the full customer register."""
    wh = seeded_warehouse(spark, folder, customers="dm_customer_register")
    jobs.nightly_load(wh, landing(spark, folder), LOAD_AS_OF, LOG_RUN_TS)
    return wh.fact()


def reload_corrected_landing(spark, folder):
    """The fact after a nightly load and a second one of the same day from the corrected delivery."""
    wh = seeded_warehouse(spark, folder)
    for delivery in ("sales_landing", "sales_relanding"):
        jobs.nightly_load(wh, landing(spark, folder, delivery=delivery), LOAD_AS_OF, LOG_RUN_TS)
    return wh.fact()


def recover_missed_sales(spark, folder):
    """The fact after adding the sales that landed too late for any daily load."""
    return jobs.recover_missed_sales(seeded_warehouse(spark, folder, log=False), landing(spark, folder))


def backfill_mart_windows(spark, folder):
    """The fact after loading six month ends in order, each on the previous run's state."""
    wh = seeded_warehouse(spark, folder, log=False)
    return jobs.backfill_mart(wh, landing(spark, folder), BACKFILL_AS_OF)


def backfill_quality_checks(spark, folder):
    """The six checks for every month from 2024-01 to 2026-06."""
    months = P.month_spine(CHECK_MONTHS[0], CHECK_MONTHS[1], spark)
    source = C.with_cleaned(landing(spark, folder, spread=True).select(*C.RULES)).where(~F.col("_bad")).select(*C.RULES)
    rows = Q.checks_by_month(source, mart_history(spark, folder), months)
    return rows.select(
        "month", F.col("check_no").cast("int").alias("check_no"), "check_type", "status", "error_message"
    )


# -- quality checks on the given mart ----------------------------------------------------


def _check_window():
    return rolling_window(CHECK_AS_OF)


def check_row_counts(spark, folder):
    start, end = _check_window()
    return Q.check_row_counts(structured(spark, folder, CHECK_AS_OF), mart_history(spark, folder), start, end)


def check_completeness(spark, folder):
    start, end = _check_window()
    return Q.check_completeness(mart_history(spark, folder), start, end)


def check_revenue_sums(spark, folder):
    start, end = _check_window()
    return Q.check_revenue_sums(mart_history(spark, folder), start, end)


def check_non_negative(spark, folder):
    start, end = _check_window()
    return Q.check_non_negative(mart_history(spark, folder), start, end)


def check_unique_ids(spark, folder):
    start, end = _check_window()
    return Q.check_unique_ids(mart_history(spark, folder), start, end)


def check_valid_status(spark, folder):
    start, end = _check_window()
    return Q.check_valid_status(mart_history(spark, folder), start, end)


def append_check_log(spark, folder):
    """The check log after appending one run of the six checks on the given mart."""
    wh = Warehouse(spark, new_run_folder(spark, "warehouse"))
    wh.seed(check_log=check_log(spark, folder))
    start, end = _check_window()
    rows = Q.run_checks(structured(spark, folder, CHECK_AS_OF), mart_history(spark, folder), start, end)
    first = wh.high_water("check_log")
    wh.advance_high_water("check_log", first + 6)
    wh.append_check_log(
        rows.select(
            (F.lit(first) + F.col("check_no")).cast("bigint").alias("check_id"),
            "check_type",
            "table_name",
            F.lit(LOG_RUN_TS).cast("timestamp_ntz").alias("execution_date"),
            "status",
            "error_message",
        )
    )
    return wh.check_log()


# -- check-log reports -------------------------------------------------------------------


def recent_checks(spark, folder):
    return R.recent_checks(check_log(spark, folder), R.DEFAULT_LIMIT)


def filter_options(spark, folder):
    return R.filter_options(check_log(spark, folder), R.DEFAULT_LIMIT)


def filter_checks(spark, folder):
    return R.filter_checks(check_log(spark, folder), R.DEFAULT_LIMIT)


def _chosen(spark, folder):
    return R.filter_checks(check_log(spark, folder), limit=None)


def check_kpis(spark, folder):
    return R.check_kpis(_chosen(spark, folder))


def status_distribution(spark, folder):
    return R.status_distribution(_chosen(spark, folder))


def success_rate(spark, folder):
    return R.success_rate(_chosen(spark, folder))


def latest_checks(spark, folder):
    return R.latest_checks(_chosen(spark, folder))


def counts_by_type(spark, folder):
    return R.counts_by_type(_chosen(spark, folder))


def pivot_by_type(spark, folder):
    return R.pivot_by_type(_chosen(spark, folder))


def minute_timeline(spark, folder):
    return R.minute_timeline(_chosen(spark, folder))


def pivot_by_date(spark, folder):
    return R.pivot_by_date(_chosen(spark, folder))


def failed_checks(spark, folder):
    return R.failed_checks(_chosen(spark, folder))


def dq_dashboard_report(spark, folder):
    """The whole dashboard for the default limit and no filters, as one long table."""
    return R.dashboard_report(check_log(spark, folder), R.DEFAULT_LIMIT)


def export_checks_csv(spark, folder):
    """The default check listing exported as CSV and read back as text."""
    out = new_run_folder(spark, "exports")
    listing = R.filter_checks(check_log(spark, folder), R.DEFAULT_LIMIT)
    target = write_checks_csv(listing, out, LOG_RUN_TS, single_file=True)
    return read_export(spark, target)


def check_run_summary(spark, folder):
    return P.check_run_summary(check_log(spark, folder))


# -- sales reports ---------------------------------------------------------------------------


def unify_members(spark, folder):
    """The fact after a load, with one name and one key for everything written in several ways."""
    wh = seeded_warehouse(spark, folder, log=False)
    jobs.load_structured(wh, landing(spark, folder), LOAD_AS_OF)
    jobs.load_mart(wh, LOAD_AS_OF)
    return jobs.unify_members(wh)


def undo_load(spark, folder):
    """The fact after two nightly loads of which the second was taken back."""
    wh = seeded_warehouse(spark, folder)
    jobs.nightly_load(wh, landing(spark, folder), LOAD_AS_OF, LOG_RUN_TS)
    bad = jobs.undoable_load(wh, landing(spark, folder, delivery="sales_relanding"), LOAD_AS_OF, LOG_RUN_TS)
    return jobs.undo_load(wh, bad)


def expire_customers(spark, folder):
    """The mart without the personal data of customers who stopped buying."""
    wh = Warehouse(spark, new_run_folder(spark, "warehouse"))
    wh.seed(dimensions={"customer": read_table(spark, folder, "dm_customer")}, fact=mart_history(spark, folder))
    return jobs.expire_customers(wh, CHECK_AS_OF)


# -- replication ----------------------------------------------------------------------------


# -- profiles ---------------------------------------------------------------------------------


def raw_anomaly_profile(spark, folder):
    return P.raw_anomaly_profile(landing(spark, folder, spread=True))


def quarantine_by_column(spark, folder):
    """Quarantined landing rows per landing date and unparsable column."""
    return P.quarantine_by_column(landing(spark, folder, spread=True))


def check_pass_rate_by_day(spark, folder):
    """Daily pass rate of each check type over the whole log."""
    return R.pass_rate_by_day(_chosen(spark, folder))


def duplicate_source_ids(spark, folder):
    return P.duplicate_source_ids(landing(spark, folder))


def late_arriving_rows(spark, folder):
    """Per landing date: rows with a real sale date, rows that landed late and rows a daily reload misses."""
    return P.late_rows_by_landing_date(landing(spark, folder))


def daily_volume_anomalies(spark, folder):
    return P.daily_volume_anomalies(landing(spark, folder))


def approx_distinct_customers(spark, folder):
    return P.approx_distinct_customers(mart_history(spark, folder))


def approx_distinct_members(spark, folder):
    return P.approx_distinct_members(landing(spark, folder))


def fact_key_integrity(spark, folder):
    return P.fact_key_integrity(mart_history(spark, folder), given_dimensions(spark, folder))


def dimension_coverage(spark, folder):
    start, end = _check_window()
    return P.dimension_coverage(mart_history(spark, folder), start, end)


def daily_reconciliation(spark, folder):
    start, end = rolling_window(LOAD_AS_OF)
    return P.daily_reconciliation(structured(spark, folder), mart_history(spark, folder), start, end)


def verify_dimension_stability(spark, folder):
    """Dimension members that vanished, changed or doubled across a nightly load (none when correct)."""
    before = given_dimensions(spark, folder)
    wh = seeded_warehouse(spark, folder, log=False)
    jobs.load_structured(wh, landing(spark, folder), LOAD_AS_OF)
    jobs.load_mart(wh, LOAD_AS_OF)
    after = {kind: wh.dimension(kind) for kind in DIMENSIONS}
    return P.dimension_stability(before, after)


# -- along time --------------------------------------------------------------------------------


def good_sales(spark: SparkSession, folder: str) -> DataFrame:
    """All landed sales without a bad value, cleaned, whatever their date, with their landing time."""
    return C.with_cleaned(landing(spark, folder, True)).where(~F.col("_bad")).select(*C.RULES, "landed_at")


def price_before_sale(spark, folder):
    """Each mart sale with the last price of its product that had landed before that day."""
    return T.price_before_sale(mart_history(spark, folder), good_sales(spark, folder), C.UNKNOWN_PRODUCT)


def sale_versions(spark, folder):
    """What each source sale id said, and from when to when."""
    checkpoint_root(spark)
    ids = landing(spark, folder).select(C.clean_id(F.col("id")).clean.alias("id"))
    return T.versions(good_sales(spark, folder), "id", "landed_at", [c for c in C.RULES if c != "id"], ids)


def event_sessions(spark, folder):
    """Sessions of each user, ended by 30 idle minutes."""
    return T.event_sessions(read_table(spark, folder, "events"))


def rows_landed_during_failures(spark, folder):
    """How many sales landed while each quality check kept failing."""
    checkpoint_root(spark)
    periods = T.failure_periods(check_log(spark, folder))
    return T.rows_during(periods, "failing_from", "failing_to", landing(spark, folder), "landed_at", "rows_landed")


# -- what belongs together -----------------------------------------------------------------------


# -- summaries that are kept ------------------------------------------------------------------------


def sales_summary_kept(spark, folder):
    """Monthly totals after three loads, each of which only added its changes to them."""
    wh = seeded_warehouse(spark, folder, log=False)
    for delivery, as_of in (("sales_landing", CHECK_AS_OF), ("sales_landing", LOAD_AS_OF), ("sales_relanding", LOAD_AS_OF)):
        jobs.load_structured(wh, landing(spark, folder, delivery=delivery), as_of)
        totals = jobs.load_mart_and_summary(wh, as_of)
    return totals

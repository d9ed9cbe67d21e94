"""The warehouse store: Parquet tables under one root folder.

Layout (each entry is a folder of Parquet files):

``raw_sales``          all-text landing copy, replaced by every load
``load_results``       replaced by every load; its column ``outcome`` is ``loaded``
                       for the structured table (cleaned rows of the window and
                       undated rows) and ``quarantined`` for the landing rows
                       that could not be parsed
``dim_<kind>``         insert-only dimensions, appended
``next_dim_<kind>``    the members last put in place of a whole dimension
``sales_fact``         the fact, one partition per sale date (NULL dates in the
                       default partition) and, below it, per load or stream batch
``recovered_sales``    sales added after no daily load could reach them, per recovery
``before_load``        per load that can be undone, copies of all that it replaced
``check_log``          data-quality results, appended
``_high_water``        append-only record of the largest id handed out per table

The root is a shared folder that every executor can reach (HDFS, S3, a
cluster file system, or a local folder in local mode).  Nothing here deletes
files itself: tables are replaced with Spark's overwrite modes.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from martwright.functions.windows import window_dated, window_or_undated
from martwright.schemas import (
    CHECK_LOG_SCHEMA,
    FACT_COLUMNS,
    FACT_SCHEMA,
    LANDING_SCHEMA,
    RAW_SCHEMA,
    STRUCTURED_SCHEMA,
    dimension_schema,
)

# Dimension kind -> (natural key column of the dimension, fact label column, fact key column).
DIMENSIONS = {
    "product": ("name", "product_name", "product_id"),
    "category": ("name", "category_name", "category_id"),
    "customer": ("email", "customer_email", "customer_email_id"),
    "region": ("name", "region_name", "region_id"),
    "status": ("name", "status_name", "status_id"),
}

QUARANTINE_SCHEMA = T.StructType(
    RAW_SCHEMA.fields
    + [
        T.StructField("batch_id", T.LongType(), True),
        T.StructField("landed_at", T.TimestampNTZType(), True),
        T.StructField("bad_columns", T.ArrayType(T.StringType(), True), True),
    ]
)

OUTCOME = "outcome"
LOADED, QUARANTINED = "loaded", "quarantined"
# Structured columns that share a name with raw columns hold the typed value
# for loaded rows; quarantined rows keep their raw text in the raw_ columns.
_LOAD_RESULT_FIELDS = list(STRUCTURED_SCHEMA.fields) + [
    T.StructField("raw_" + f.name, T.StringType(), True) for f in RAW_SCHEMA.fields
] + [f for f in QUARANTINE_SCHEMA.fields if f.name not in RAW_SCHEMA.fieldNames()]
_LOAD_RESULT_SCHEMA = T.StructType([*_LOAD_RESULT_FIELDS, T.StructField(OUTCOME, T.StringType(), True)])

HIGH_WATER_SCHEMA = T.StructType(
    [
        T.StructField("table_name", T.StringType(), False),
        T.StructField("high_water", T.LongType(), False),
        T.StructField("recorded_at", T.TimestampNTZType(), True),
    ]
)

# What wrote a fact row: LOAD, or the name of a stream's micro-batch.
FACT_BATCH, LOAD = "written_by", "load"
# Marks the one row of a partition that no longer holds sales.
NO_SALES = "no_sales"
FACT_PARTITIONS = ["sale_date", FACT_BATCH]
# Says which rows given to :meth:`Warehouse.change_fact` differ from the stored ones.
CHANGED = "changed"
_STORED_FACT_SCHEMA = T.StructType(
    FACT_SCHEMA.fields + [T.StructField(NO_SALES, T.BooleanType(), True), T.StructField(FACT_BATCH, T.StringType(), True)]
)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, asked through the Hadoop file system Spark itself uses."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


class Warehouse:
    """Typed access to the warehouse tables under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        # High-water marks read or written through this object.  One writer
        # runs loads at a time, so the stored marks cannot move underneath it.
        self._marks: dict[str, int] = {}

    # -- paths and generic helpers -------------------------------------------------
    def path(self, table: str) -> str:
        return f"{self.root}/{table}"

    def exists(self, table: str) -> bool:
        return path_exists(self.spark, self.path(table))

    def _read(self, table: str, schema: T.StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(self.path(table))

    def _create_if_absent(self, table: str, schema: T.StructType, partition_by: list[str] | None = None) -> None:
        if self.exists(table):
            return
        writer = self.spark.createDataFrame([], schema).write.mode("append")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(self.path(table))

    def create_tables(self) -> None:
        """Create, empty, every table a job may read before it writes it; existing tables are left alone.

        The raw, structured and quarantine tables are always written before
        they are read, so they appear with their first load.
        """
        for kind, (key, _, _) in DIMENSIONS.items():
            if self.exists(f"next_dim_{kind}/_SUCCESS") and not self.exists(f"dim_{kind}/_SUCCESS"):
                self._put_in_place(kind)
            self._create_if_absent(f"dim_{kind}", dimension_schema(key))
        self._create_if_absent("sales_fact", _STORED_FACT_SCHEMA, FACT_PARTITIONS)
        self._create_if_absent("check_log", CHECK_LOG_SCHEMA)

    # -- raw, structured and quarantine: replaced as a whole ------------------------
    def replace_raw(self, raw: DataFrame) -> None:
        """Store the raw text columns, and when and in which batch each row landed if ``raw`` says so."""
        column = lambda f: F.col(f.name) if f.name in raw.columns else F.lit(None)
        columns = [column(f).cast(f.dataType).alias(f.name) for f in LANDING_SCHEMA.fields]
        raw.select(*columns).write.mode("overwrite").parquet(self.path("raw_sales"))

    def create_raw_table(self) -> None:
        """Create the all-text raw table, empty, if it does not exist."""
        self._create_if_absent("raw_sales", LANDING_SCHEMA)

    def raw(self) -> DataFrame:
        return self._read("raw_sales", RAW_SCHEMA)

    def landed(self) -> DataFrame:
        """The raw table with ``batch_id`` and ``landed_at``."""
        return self._read("raw_sales", LANDING_SCHEMA)

    def replace_quarantine(self, rows: DataFrame) -> None:
        """Replace the quarantine (and leave the structured table empty); ``rows`` has the raw column names."""
        raw = rows.select(
            *[F.col(c).alias("raw_" + c) for c in RAW_SCHEMA.fieldNames()],
            *[c for c in rows.columns if c not in RAW_SCHEMA.fieldNames()],
        )
        self.replace_load_results(raw.withColumn(OUTCOME, F.lit(QUARANTINED)))

    def replace_load_results(self, rows: DataFrame) -> None:
        """Replace the structured table and the quarantine in one write.

        ``rows`` carries ``outcome``: ``loaded`` rows fill the structured
        columns, ``quarantined`` rows the raw columns, landing metadata and
        bad columns; the other side's columns may be absent or NULL.  Both
        tables share one folder, so one pass over the landing writes both and a
        rerun replaces both.  They are told apart by a column, not by partition:
        Spark would sort each task's rows in memory to write partitions.
        """
        cols = []
        for f in _LOAD_RESULT_FIELDS:
            cols.append(F.col(f.name).cast(f.dataType) if f.name in rows.columns else F.lit(None).cast(f.dataType).alias(f.name))
        rows.select(*cols, OUTCOME).write.mode("overwrite").parquet(self.path("load_results"))

    def _load_results(self) -> DataFrame:
        if not self.exists("load_results"):
            return self.spark.createDataFrame([], _LOAD_RESULT_SCHEMA)
        return self._read("load_results", _LOAD_RESULT_SCHEMA)

    def structured(self) -> DataFrame:
        return self._load_results().where(F.col(OUTCOME) == LOADED).select(*STRUCTURED_SCHEMA.fieldNames())

    def quarantine(self) -> DataFrame:
        return self._load_results().where(F.col(OUTCOME) == QUARANTINED).select(
            *[F.col("raw_" + c).alias(c) for c in RAW_SCHEMA.fieldNames()], "batch_id", "landed_at", "bad_columns"
        )

    # -- dimensions: insert-only ------------------------------------------------------
    def dimension(self, kind: str) -> DataFrame:
        key = DIMENSIONS[kind][0]
        return self._read(f"dim_{kind}", dimension_schema(key))

    def dimension_sizes(self) -> dict[str, int]:
        """Estimated bytes of each dimension's lookup, all measured in one job."""
        from martwright.operators.joins import measure

        return measure({kind: (self.dimension(kind), key) for kind, (key, _, _) in DIMENSIONS.items()})

    def append_dimension(self, kind: str, members: DataFrame) -> None:
        key = DIMENSIONS[kind][0]
        members.select(F.col("id").cast("bigint"), F.col(key).cast("string")).write.mode("append").parquet(
            self.path(f"dim_{kind}")
        )

    def replace_dimension(self, kind: str, members: DataFrame) -> None:
        """Store exactly ``members``; ids that leave are not given again. ``members`` may be read from the dimension.

        They are written beside the dimension first, from where :meth:`create_tables`
        completes a replacement that stopped.
        """
        rows = members.select(F.col("id").cast("bigint"), F.col(DIMENSIONS[kind][0]).cast("string"))
        rows.write.mode("overwrite").parquet(self.path(f"next_dim_{kind}"))
        self._put_in_place(kind)

    def _put_in_place(self, kind: str) -> None:
        rows = self._read(f"next_dim_{kind}", dimension_schema(DIMENSIONS[kind][0]))
        rows.write.mode("overwrite").parquet(self.path(f"dim_{kind}"))

    # -- fact: partitioned by sale date ----------------------------------------------
    def fact_by_batch(self) -> DataFrame:
        """The fact's 16 columns and what wrote each row."""
        return self._read("sales_fact", _STORED_FACT_SCHEMA).where(F.col(NO_SALES).isNull()).select(*FACT_COLUMNS, FACT_BATCH)

    def fact(self, start=None, end=None) -> DataFrame:
        """The fact's 16 columns; with ``start`` and ``end`` only the dates of ``[start, end]`` are read."""
        rows = self.fact_by_batch()
        if start is not None and end is not None:
            rows = rows.where(window_dated(F.col("sale_date"), start, end))
        return rows.select(*FACT_COLUMNS)

    def write_fact(self, rows: DataFrame, batch: str | None = None, whole: bool = False) -> None:
        """Replace exactly the partitions (sale date and batch) that ``rows`` has rows for, or the ``whole`` fact.

        ``batch`` names what writes the rows, unless they say so themselves. Tasks get
        ranges of date and id: each writes few files, and a heavy date is split.
        """
        if batch is not None:
            rows = rows.withColumn(FACT_BATCH, F.lit(batch))
        tasks = max(self.spark.sparkContext.defaultParallelism, int(self.spark.conf.get("spark.sql.shuffle.partitions")))
        (
            rows.repartitionByRange(tasks, "sale_date", "id")
            .sortWithinPartitions(*FACT_PARTITIONS)
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "static" if whole else "dynamic")
            .partitionBy(*FACT_PARTITIONS)
            .parquet(self.path("sales_fact"))
        )

    def replace_fact_window(self, rows: DataFrame, start, end) -> None:
        """Replace the fact's rows dated in ``[start, end]`` and its undated rows by ``rows``, in one write.

        Files of other dates are never touched. Spark replaces only partitions
        that get rows, so each stored partition of the window gets one marker
        row, which readers skip. The rows may say what wrote them first.
        """
        stored = self.fact_by_batch().where(window_or_undated(F.col("sale_date"), start, end))
        markers = stored.select(*FACT_PARTITIONS).distinct().withColumn(NO_SALES, F.lit(True)).checkpoint(eager=True)
        batch = F.col(FACT_BATCH) if FACT_BATCH in rows.columns else F.lit(LOAD)
        loaded = rows.select(*FACT_COLUMNS, batch.alias(FACT_BATCH))
        self.write_fact(loaded.unionByName(markers, allowMissingColumns=True))

    def change_fact(self, rows: DataFrame) -> None:
        """Write back ``rows`` of :meth:`fact_by_batch`; only partitions with a row marked ``changed`` are written."""
        touched = rows.where(CHANGED).select(F.col("sale_date").alias("_date"), F.col(FACT_BATCH).alias("_batch")).distinct().checkpoint()
        # One row per stored partition: far less than Spark's own list of the fact's files.
        in_touched = F.col("sale_date").eqNullSafe(F.col("_date")) & (F.col(FACT_BATCH) == F.col("_batch"))
        self.write_fact(rows.join(F.broadcast(touched), in_touched, "left_semi").drop(CHANGED).checkpoint())

    def fact_in_window(self, start, end) -> DataFrame:
        """The rows that :meth:`replace_fact_window` replaces: dated in ``[start, end]`` or undated."""
        return self.fact_by_batch().where(window_or_undated(F.col("sale_date"), start, end)).select(*FACT_COLUMNS)

    # -- what a load replaced, kept to undo it ----------------------------------------------
    def keep_state(self, load: int, start, end) -> None:
        """Copy all that a load for ``[start, end]`` replaces or adds to, but for the check log."""
        to = self.path(f"before_load/{load}")
        self.spark.createDataFrame([(start, end)], "first date, last date").write.mode("overwrite").parquet(f"{to}/window")
        self.landed().write.mode("overwrite").parquet(f"{to}/raw_sales")
        self._load_results().write.mode("overwrite").parquet(f"{to}/load_results")
        for kind in DIMENSIONS:
            self.dimension(kind).write.mode("overwrite").parquet(f"{to}/dim_{kind}")
        replaced = self.fact_by_batch().where(window_or_undated(F.col("sale_date"), start, end))
        replaced.write.mode("overwrite").parquet(f"{to}/sales_fact")

    def has_state(self, load: int) -> bool:
        """Whether :meth:`keep_state` came to its end, which is the copy of the fact."""
        return self.exists(f"before_load/{load}/sales_fact/_SUCCESS")

    def restore_state(self, load: int) -> None:
        """Put back what :meth:`keep_state` copied. High-water marks stay, so ids given since are not given again."""
        kept = lambda table: self.spark.read.parquet(self.path(f"before_load/{load}/{table}"))
        start, end = kept("window").first()
        self.replace_fact_window(kept("sales_fact"), start, end)
        for kind in DIMENSIONS:
            self.replace_dimension(kind, kept(f"dim_{kind}"))
        self.replace_load_results(kept("load_results"))
        self.replace_raw(kept("raw_sales"))

    # -- monthly totals, kept as the changes of each load ---------------------------------
    def write_changes(self, changes: DataFrame, name: str) -> None:
        changes.write.mode("overwrite").parquet(self.path(f"sales_changes/{name}"))

    def has_changes(self, name: str) -> bool:
        """Whether these changes were written to the end."""
        return self.exists(f"sales_changes/{name}/_SUCCESS")

    def changes(self, loads: int) -> DataFrame:
        """The changes of the first ``loads`` finished loads and of the start."""
        names = ["added-0", *[f"{side}-{i}" for i in range(1, loads + 1) for side in ("removed", "added")]]
        return self.spark.read.parquet(*[self.path(f"sales_changes/{n}") for n in names])

    # -- recovered sales: one folder per run -------------------------------------------
    def not_yet_recovered(self, missed: DataFrame, runs: int) -> DataFrame:
        """Those of the ``missed`` sales (``copies`` of each) that the first ``runs`` recoveries did not add."""
        if not runs:
            return missed
        keys = [c for c in missed.columns if c != "copies"]
        known = self.spark.read.schema(missed.schema).parquet(*[self.path(f"recovered_sales/{i}") for i in range(1, runs + 1)])
        both = missed.unionByName(known.withColumn("copies", -F.col("copies")))
        return both.groupBy(*keys).agg(F.sum("copies").alias("copies")).where("copies > 0")

    def remember_recovered(self, sales: DataFrame, run: int) -> None:
        sales.write.mode("overwrite").parquet(self.path(f"recovered_sales/{run}"))

    # -- check log: append-only ------------------------------------------------------
    def check_log(self) -> DataFrame:
        return self._read("check_log", CHECK_LOG_SCHEMA)

    def append_check_log(self, rows: DataFrame) -> None:
        rows.select(*[F.col(f.name).cast(f.dataType) for f in CHECK_LOG_SCHEMA.fields]).coalesce(1).write.mode(
            "append"
        ).parquet(self.path("check_log"))

    # -- high-water marks ---------------------------------------------------------------
    def high_water(self, table: str) -> int:
        """The largest id ever handed out for ``table`` (0 when none).

        Deletes never lower it, so ids freed by a replaced window are not reused.
        """
        if table not in self._marks:
            self._load_marks()
        return self._marks.get(table, 0)

    def _load_marks(self) -> None:
        """Read every table's mark in one small aggregate."""
        if not self.exists("_high_water"):
            return
        rows = (
            self._read("_high_water", HIGH_WATER_SCHEMA)
            .groupBy("table_name")
            .agg(F.max("high_water").alias("m"))
            .collect()
        )  # one row per warehouse table
        for r in rows:
            self._marks[r[0]] = max(int(r[1]), self._marks.get(r[0], 0))

    def advance_high_waters(self, marks: dict[str, int]) -> None:
        """Record new marks for several tables in one append; called before rows with those ids are written."""
        rising = {t: int(v) for t, v in marks.items() if v > self.high_water(t)}
        if not rising:
            return
        now = dt.datetime.now().replace(tzinfo=None)
        self.spark.createDataFrame([(t, v, now) for t, v in rising.items()], HIGH_WATER_SCHEMA).coalesce(
            1
        ).write.mode("append").parquet(self.path("_high_water"))
        self._marks.update(rising)

    def advance_high_water(self, table: str, value: int) -> None:
        """Record ``value`` as used for ``table``; called before rows with those ids are written."""
        self.advance_high_waters({table: value})

    # -- seeding from existing tables -----------------------------------------------
    def seed(
        self,
        dimensions: dict[str, DataFrame] | None = None,
        fact: DataFrame | None = None,
        check_log: DataFrame | None = None,
    ) -> None:
        """Copy existing dimensions, fact and check log into an empty warehouse.

        Each table's high-water mark starts at its largest id; tables not
        given are created empty.
        """
        ids = []
        for kind, df in (dimensions or {}).items():
            key = DIMENSIONS[kind][0]
            df = df.select(F.col("id").cast("bigint"), F.col(key).cast("string"))
            df.write.mode("overwrite").parquet(self.path(f"dim_{kind}"))
            ids.append(df.select(F.lit(f"dim_{kind}").alias("t"), F.col("id").alias("i")))
        if fact is not None:
            self.write_fact(fact.select(*[F.col(f.name).cast(f.dataType) for f in FACT_SCHEMA.fields]), LOAD, whole=True)
            ids.append(fact.select(F.lit("sales_fact").alias("t"), F.col("id").cast("bigint").alias("i")))
        if check_log is not None:
            check_log.select(*[F.col(f.name).cast(f.dataType) for f in CHECK_LOG_SCHEMA.fields]).write.mode(
                "overwrite"
            ).parquet(self.path("check_log"))
            ids.append(check_log.select(F.lit("check_log").alias("t"), F.col("check_id").cast("bigint").alias("i")))
        marks = {}
        if ids:
            union = ids[0]
            for part in ids[1:]:
                union = union.unionByName(part)
            # One small aggregate for every copied table's largest id.
            marks = {r[0]: int(r[1] or 0) for r in union.groupBy("t").agg(F.max("i")).collect()}
        self.advance_high_waters(marks)
        self.create_tables()

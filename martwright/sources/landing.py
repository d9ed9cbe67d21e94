"""Reading landed sales and the existing warehouse tables they are loaded into."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from martwright.schemas import LANDING_SCHEMA


def read_landing(spark: SparkSession, path: str) -> DataFrame:
    """Landed sales with an explicit all-text schema: no inference, values exactly as landed."""
    return spark.read.schema(LANDING_SCHEMA).parquet(path)


def spread_for_cpu(df: DataFrame) -> DataFrame:
    """Round-robin the rows over all cores when the scan yields fewer splits than cores.

    Cleaning is CPU-bound; a landing held in a few large row groups would
    otherwise be cleaned by a few tasks.  A large input already has more
    splits than cores and is left as it is, with no shuffle.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table ``name`` stored as ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")

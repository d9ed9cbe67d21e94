"""Surrogate keys: dense, increasing ids without a single-partition window.

A global ``row_number()`` over all rows would pull every row into one task.
Instead each row's id is its partition's offset plus its position inside the
partition. The rows are checkpointed first: each checkpoint file is one
partition from then on, however many cores come or go between counting the
rows and writing them.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# monotonically_increasing_id() puts the partition index above bit 33.
_PARTITION_SHIFT = 33


class Numbered(NamedTuple):
    rows: DataFrame  # input rows plus the id column
    count: int  # number of rows numbered
    last_id: int  # largest id handed out (start_after when there are no rows)


def _row_in_partition() -> Column:
    return F.monotonically_increasing_id() - F.shiftleft(F.spark_partition_id().cast("bigint"), _PARTITION_SHIFT)


def number_rows(df: DataFrame, start_after: int, id_col: str = "id", order_by: list[str] | None = None) -> Numbered:
    """Give every row of ``df`` a unique id in ``start_after + 1 .. start_after + n``.

    ``order_by`` range-partitions and sorts the rows first so that ids follow
    that order across partitions.
    """
    if order_by:
        df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    df = df.checkpoint(eager=True)
    counts = df.groupBy(F.spark_partition_id().alias("_partition")).agg(F.count("*").alias("_rows"))
    # One small row per partition, so a single task can add them up.
    before = F.sum("_rows").over(Window.orderBy("_partition")) - F.col("_rows")
    offsets = counts.select("_partition", before.alias("_offset"))
    placed = df.select("*", F.spark_partition_id().alias("_partition"), _row_in_partition().alias("_row"))
    new_id = F.lit(start_after) + F.col("_offset") + F.col("_row") + 1
    rows = placed.join(F.broadcast(offsets), "_partition").select(*df.columns, new_id.cast("bigint").alias(id_col))
    count = df.count()
    return Numbered(rows, count, start_after + count)

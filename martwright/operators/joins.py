"""Lookup joins against dimension tables, with the join strategy chosen by size.

Each key resolves to one member, so a left join to it keeps every row of the
big side exactly once. Small dimensions are broadcast, which keeps the join
inside the scan's stage; the broadcast happens only after measuring the
dimension (its members and the bytes of their keys, one small aggregate)
against a byte bound. A dimension over the bound is joined by one shuffle on
the key. Rows with a NULL key, and rows with a key heavy enough to overload a
task (one buyer may hold a third of all sales), are spread over all tasks by a
salt. Members with a heavy key are repeated once per salt; a sample finds them,
and its threshold bounds how many there can be.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A dimension whose estimated size is at most this many bytes is broadcast.
DEFAULT_BROADCAST_BYTES = 64 * 1024 * 1024
# Per-member bytes on top of the key text: the id, the row and hash-table overhead.
MEMBER_OVERHEAD_BYTES = 48
# A label holding at least this share of the sampled rows is treated as hot;
# at most 1 / HOT_SHARE labels can qualify.
HOT_SHARE = 0.01
SAMPLE_FRACTION = 0.01
SAMPLE_SEED = 7


def lookup_join(
    rows: DataFrame,
    dim: DataFrame,
    label_col: str,
    dim_key: str,
    id_col: str,
    max_broadcast_bytes: int = DEFAULT_BROADCAST_BYTES,
    dim_bytes: int | None = None,
) -> DataFrame:
    """Left-join ``rows`` to ``dim`` on ``rows[label_col] == dim[dim_key]``, adding ``id_col``.

    Matching is exact (case-sensitive).  A key held by several members
    resolves to the smallest id, so every row of ``rows`` stays one row; the
    grouping partitions the dimension on the key, which a shuffled join then
    reuses.  ``dim_bytes`` may pass a known size (see :func:`measure`) to
    skip measuring.
    """
    lookup = (
        dim.where(F.col(dim_key).isNotNull())
        .groupBy(F.col(dim_key).alias("_lookup_key"))
        .agg(F.min(F.col("id").cast("bigint")).alias(id_col))
    )
    size = dim_bytes if dim_bytes is not None else measure({"dim": (dim, dim_key)})["dim"]
    return member_join(rows, lookup, F.col(label_col), "_lookup_key", size <= max_broadcast_bytes)


def member_join(rows: DataFrame, members: DataFrame, on: Column, key: str, small: bool) -> DataFrame:
    """Left-join ``rows`` to ``members`` where ``on`` equals their unique column ``key``, which is dropped.

    ``small`` says that the members are known to fit a broadcast.
    """
    if small:
        return rows.join(F.broadcast(members), on == F.col(key), "left").drop(key)
    keyed = rows.withColumn("_on", on)
    hot = heavy_keys(keyed.select("_on"))
    salts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    heavy = F.col("_on").isNull() | F.col("_on").isin(*hot)
    salted = keyed.withColumn("_salt", F.when(heavy, F.pmod(F.xxhash64(*rows.columns), F.lit(salts))).otherwise(0).cast("int"))
    copies = F.when(F.col(key).isin(*hot), F.sequence(F.lit(0), F.lit(salts - 1))).otherwise(F.array(F.lit(0)))
    spread = members.withColumn("_member_salt", F.explode(copies))
    joined = salted.join(spread, (F.col("_on") == F.col(key)) & (F.col("_salt") == F.col("_member_salt")), "left")
    return joined.drop("_on", "_salt", "_member_salt", key)


def heavy_keys(keys: DataFrame) -> list:
    """Keys of the one-column ``keys`` that hold at least HOT_SHARE of a sample of its rows."""
    key = keys.columns[0]
    sample = keys.where(F.col(key).isNotNull()).sample(fraction=SAMPLE_FRACTION, seed=SAMPLE_SEED)
    # The first row of a rollup is the total; no more than 1 / HOT_SHARE keys can reach the share.
    counts = sample.rollup(key).count().orderBy(F.desc("count"), F.col(key).asc_nulls_first()).limit(int(1 / HOT_SHARE) + 1).collect()
    total = counts[0]["count"] if counts else 0
    return [r[key] for r in counts[1:] if r["count"] >= max(2, total * HOT_SHARE)]


def measure(dims: dict[str, tuple[DataFrame, str]]) -> dict[str, int]:
    """Estimated in-memory bytes of each (dimension, key column), all measured in one job.

    The estimate is the members' key bytes plus a fixed overhead per member,
    so it bounds what a broadcast of the lookup would ship.
    """
    parts = None
    for name, (dim, key) in dims.items():
        part = dim.select(F.lit(name).alias("_dim"), F.coalesce(F.octet_length(F.col(key)), F.lit(0)).alias("_b"))
        parts = part if parts is None else parts.unionByName(part)
    rows = parts.groupBy("_dim").agg(F.count(F.lit(1)).alias("n"), F.sum("_b").alias("b")).collect()
    found = {r["_dim"]: int(r["n"]) * MEMBER_OVERHEAD_BYTES + int(r["b"] or 0) for r in rows}
    return {name: found.get(name, 0) for name in dims}

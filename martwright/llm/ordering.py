"""Order-preserving buckets: split a table into runs of ascending ids of bounded size."""

from __future__ import annotations

from math import isqrt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def bucket_bounds(df: DataFrame, key: str, buckets: int) -> list[int]:
    """The smallest id of each bucket, ascending: ids of the table that split it into about equal parts."""
    shares = [i / buckets for i in range(1, buckets)]
    row = df.agg(F.min(key), F.percentile_approx(key, shares or [0.5], max(10_000, 10 * buckets))).first()
    return sorted({row[0], *(row[1] if shares else [])}) if row[0] is not None else []


def bucket_of(key: Column, bounds: list[int]) -> Column:
    """Number of the bucket that holds the id, from 0; NULL ids are in the first bucket.

    Looks through groups of bounds first, so that the work per row grows with
    the square root of the number of buckets.
    """
    if len(bounds) < 2:
        return F.lit(0)
    width = isqrt(len(bounds)) + 1
    groups = [bounds[i : i + width] for i in range(0, len(bounds), width)]
    below = lambda values: F.size(F.filter(values, lambda x: x <= key))
    group = F.greatest(below(F.array(*[F.lit(g[0]).cast("long") for g in groups])) - 1, F.lit(0))
    inside = F.get(F.array(*[F.array(*[F.lit(x).cast("long") for x in g]) for g in groups]), group)
    return F.when(key.isNull(), 0).otherwise(F.greatest(group * width + below(inside) - 1, F.lit(0))).cast("int")


def text_buckets(df: DataFrame, key: str, text: str, chars: int) -> tuple[Column, list[int]]:
    """Buckets of about ``chars`` characters of text each, in ascending order of the id."""
    total = df.agg(F.sum(F.octet_length(text))).first()[0] or 0
    bounds = bucket_bounds(df, key, max(1, -(-total // chars)))
    return bucket_of(F.col(key), bounds), bounds

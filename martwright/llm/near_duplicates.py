"""Near-duplicate documents: banded MinHash candidates, verified in sequence.

Documents are compared by their sets of distinct five-word shingles. Those with
equal sets are one class, and one document stands for it. Classes that share a
band of MinHash values form families. Within a family, signatures are compared
batch by batch. A pair is given up once the posterior probability that its
similarity reaches the threshold falls under ``miss``; what survives is
checked on the full sets. A document that already belongs to another's
component needs no comparison with it, so large groups of copies take about one
pass each. Families of any size are split into blocks of bounded text.
"""

from __future__ import annotations

from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martwright.llm.graph import connected_components
from martwright.llm.words import mix, shingles

BANDS, ROWS = 42, 6
BATCH = 42
BLOCK_BYTES = 8_000_000

_SEEDS = mix(np.arange(1, 2 * BANDS * ROWS + 1, dtype=np.uint64))
_XOR, _TIMES = (_SEEDS[: BANDS * ROWS] >> np.uint64(32)).astype(np.uint32)[:, None], (_SEEDS[BANDS * ROWS :] >> np.uint64(32)).astype(np.uint32)[:, None] | np.uint32(1)


def signature(items: np.ndarray) -> np.ndarray:
    """The smallest value of the items under each of BANDS * ROWS hash functions."""
    short = (items >> np.uint64(32)).astype(np.uint32)
    least = np.full(BANDS * ROWS, 2**32 - 1, np.uint32)
    for i in range(0, len(short), 512):
        mixed = (short[None, i : i + 512] ^ _XOR) * _TIMES
        least = np.minimum(least, (mixed ^ (mixed >> np.uint32(15))).min(axis=1))
    return least


@cache
def least_matches(percent: int, miss: float) -> tuple[int, ...]:
    """Equal values that a pair needs after each batch to stay in the running.

    The similarity has a uniform prior. A pair with fewer matches reaches the
    threshold with a posterior probability under ``miss``.
    """
    grid = (np.arange(20_000) + 0.5) / 20_000
    out = []
    for n in range(BATCH, BANDS * ROWS + 1, BATCH):
        for k in range(n + 1):
            log = k * np.log(grid) + (n - k) * np.log1p(-grid)
            density = np.exp(log - log.max())
            if density[grid >= percent / 100].sum() >= miss * density.sum():
                break
        out.append(k)
    return tuple(out)


def links(texts: list[str | None], left: np.ndarray, right: np.ndarray, percent: int, miss: float) -> list[tuple[int, int]]:
    """Links that connect all similar texts of ``left`` with those of ``right``: a spanning forest, not all pairs."""
    sets = [shingles(t) for t in texts]
    sizes = np.array([len(s) for s in sets])
    values = np.stack([signature(s) for s in sets])
    need, component, found = least_matches(percent, miss), np.arange(len(sets)), []
    joined, starts = np.concatenate(sets), np.concatenate([[0], np.cumsum(sizes)])
    typical = (values == np.sort(values, axis=0)[len(values) // 2]).sum(axis=1)
    for i in np.flatnonzero(left)[np.argsort(-typical[left], kind="stable")]:
        fits = right & (component != component[i]) & (100 * np.minimum(sizes, sizes[i]) >= percent * np.maximum(sizes, sizes[i]))
        others = np.flatnonzero(fits)
        matches = np.zeros(len(others), int)
        for batch, least in enumerate(need):
            columns = slice(batch * BATCH, (batch + 1) * BATCH)
            matches += (values[others, columns] == values[i, columns]).sum(axis=1)
            others, matches = others[matches >= least], matches[matches >= least]
        for j in others:
            if component[j] == component[i]:
                continue
            other = joined[starts[j] : starts[j + 1]]
            places = np.searchsorted(sets[i], other)
            common = int((sets[i][np.minimum(places, sizes[i] - 1)] == other).sum())
            if 100 * common >= percent * (sizes[i] + sizes[j] - common):
                component[component == component[j]] = component[i]
                found.append((int(i), int(j)))
    return found


def near_duplicates(docs: DataFrame, percent: int = 85, miss: float = 1e-6) -> DataFrame:
    """(doc_id, n_shingles, component_id, kept) for every row of ``docs`` (doc_id, text).

    Documents are linked if their shingle sets' intersection is at least
    ``percent`` % of their union. component_id is the smallest doc_id reachable
    over links; kept marks the document that bears it. NULL texts and texts
    without words have no shingles and are linked with nothing. Rows that repeat
    a doc_id come out as often as they went in. A NULL doc_id is its own
    component. Other columns are ignored.
    """
    docs = docs.select("doc_id", "text")

    @F.pandas_udf("n long, first long, second long, bands array<long>")
    def described(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            items = shingles(text)
            order = np.arange(len(items), dtype=np.uint64)
            keys = [int(mix(items + np.uint64(s) * (order + np.uint64(1))).sum(dtype=np.uint64).view(np.int64)) for s in (3, 5)]
            words = signature(items).reshape(BANDS, ROWS).astype(np.uint64)
            band = np.arange(1, BANDS + 1, dtype=np.uint64)
            for j in range(ROWS):
                band = mix(band * np.uint64(0x9E3779B97F4A7C15) + words[:, j])
            rows.append((len(items), *keys, band.view(np.int64)))
        return pd.DataFrame(rows, columns=["n", "first", "second", "bands"])

    known = docs.select("doc_id", described("text").alias("d")).select("doc_id", "d.*").checkpoint()
    linkable = known.filter("n > 0 AND doc_id IS NOT NULL")
    classes = linkable.groupBy("first", "second").agg(F.min("doc_id").alias("class_id"), F.first("bands").alias("bands"), F.max("n").alias("n"))
    banded = classes.select("class_id", F.explode("bands").alias("band"))
    shared = banded.groupBy("band").agg(F.min("class_id").alias("least"), F.count("*").alias("members")).filter("members > 1")
    families = connected_components(banded.join(shared, "band").select(F.col("class_id").alias("a"), F.col("least").alias("b")))

    members = families.join(docs.dropDuplicates(["doc_id"]), families["node"] == docs["doc_id"]).select("component", "node", "text")
    blocks = families_in_blocks(members)

    def verify(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        _, first, second = key
        ids = rows["node"].to_numpy()
        pairs = links(list(rows["text"]), (rows["block"] == first).to_numpy(), (rows["block"] == second).to_numpy(), percent, miss)
        return pd.DataFrame({"a": [ids[i] for i, _ in pairs], "b": [ids[j] for _, j in pairs]}, dtype="int64")

    linked = connected_components(blocks.groupBy("component", "first", "second").applyInPandas(verify, "a long, b long"))
    labels = classes.select("first", "second", "class_id").join(linked.withColumnRenamed("node", "class_id"), "class_id", "left").select("first", "second", F.coalesce("component", "class_id").alias("label"))
    own = F.col("n") > 0
    out = known.select("doc_id", "n", "first", "second").join(labels, ["first", "second"], "left")
    component = F.when(own & F.col("doc_id").isNotNull(), F.col("label")).otherwise(F.col("doc_id"))
    return out.select("doc_id", F.col("n").alias("n_shingles"), component.alias("component_id"), component.eqNullSafe(F.col("doc_id")).alias("kept"))


def families_in_blocks(members: DataFrame) -> DataFrame:
    """Each member once for every pair of blocks that it takes part in; blocks hold about BLOCK_BYTES of text."""
    sizes = members.groupBy("component").agg(F.ceil(F.sum(F.octet_length("text")) / BLOCK_BYTES).alias("blocks"))
    placed = members.join(sizes, "component").withColumn("block", F.pmod(F.xxhash64("node"), F.col("blocks")))
    other = placed.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    return other.select("component", "node", "text", "block", F.least("block", "other").alias("first"), F.greatest("block", "other").alias("second"))

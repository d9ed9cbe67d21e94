"""Near-duplicate documents by SimHash fingerprints, searched in Burkhard-Keller trees.

Documents whose 64-bit fingerprints differ in at most ``radius`` bits are
linked. If two fingerprints are that close and their bits are cut into
``radius`` + 1 parts, at least one part is equal. So every fingerprint goes to
one shard per part. A shard with too many fingerprints is dealt again by the same
rule over its remaining bits. That loses no link, and it ends because distinct
fingerprints that share most of their bits are few.

Each shard becomes a tree: the children of a node are keyed by their integer
Hamming distance to it. A search follows only the children whose key is within the
radius of the distance just measured. The trees of a task are built and searched
together in flat arrays, where their shards lie; trees of all documents would grow
with the corpus, so none is broadcast.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from martwright.llm.graph import connected_components

SEED = 42
LARGEST_SHARD = 4096
TASK_ROWS = 16_384
HASHES_AT_ONCE = 65_536
QUERIES_AT_ONCE = 1024


def fingerprint(text: str | None, size: int = 4) -> int:
    """The 64-bit SimHash of the text's runs of ``size`` words, repeats included.

    Words lie between white space, and A-Z count as a-z. A text with fewer words is
    one run. A text without words has fingerprint 0.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()  # bytes: only ASCII letters and spaces
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    last = min(size, len(words)) - 1
    starts, ends = starts[: len(words) - last], ends[last:]
    ones = np.zeros(64, np.int64)
    for i in range(0, len(starts), HASHES_AT_ONCE):
        part = slice(i, i + HASHES_AT_ONCE)
        runs = zip(starts[part].tolist(), ends[part].tolist())
        hashes = np.array([xxh64_intdigest(joined[s:e], SEED) for s, e in runs], "<u8")
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(starts), bitorder="little").view("<u8")[0])


class Trees:
    """Burkhard-Keller trees of many shards at once."""

    def __init__(self, prints: np.ndarray, shards: np.ndarray):
        self.prints = prints
        nodes, keys = [], []
        rest, group = np.arange(len(prints)), -1 - shards  # roots have negative keys
        while len(rest):
            order = np.argsort(group, kind="stable")
            rest, group = rest[order], group[order]
            first = np.concatenate([[True], group[1:] != group[:-1]])
            node = rest[first]
            nodes.append(node)
            keys.append(group[first])
            parent = np.repeat(node, np.diff(np.append(np.flatnonzero(first), len(rest))))[~first]
            rest = rest[~first]
            group = parent * 65 + np.bitwise_count(prints[rest] ^ prints[parent])
        nodes, keys = np.concatenate(nodes), np.concatenate(keys)
        order = np.argsort(keys)
        self.nodes, self.keys = nodes[order], keys[order]

    def near(self, queries: np.ndarray, shards: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
        """All (position in ``queries``, node) with at most ``radius`` differing bits within the query's shard."""
        query, node = np.arange(len(queries)), self.nodes[np.searchsorted(self.keys, -1 - shards)]
        found = []
        while len(query):
            distance = np.bitwise_count(queries[query] ^ self.prints[node]).astype(np.int64)
            close = distance <= radius
            found.append((query[close], node[close]))
            low = np.searchsorted(self.keys, node * 65 + np.maximum(distance - radius, 0))
            high = np.searchsorted(self.keys, node * 65 + np.minimum(distance + radius, 64), "right")
            n = high - low
            place = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
            query, node = np.repeat(query, n), self.nodes[np.repeat(low, n) + place]
        return tuple(map(np.concatenate, zip(*found)))


def links(prints: np.ndarray, shards: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect all near fingerprints of the same shard: a spanning forest, not all pairs."""
    trees, component, left, right = Trees(prints, shards), np.arange(len(prints)), [], []
    for i in range(0, len(prints), QUERIES_AT_ONCE):
        part = slice(i, i + QUERIES_AT_ONCE)
        a, b = trees.near(prints[part], shards[part], radius)
        a += i
        while True:
            apart = component[a] != component[b]
            a, b = a[apart], b[apart]
            if not len(a):
                break
            high, low = np.maximum(component[a], component[b]), np.minimum(component[a], component[b])
            merged, first = np.unique(high, return_index=True)  # each component joins one smaller than itself
            target = np.arange(len(prints))
            target[merged] = low[first]
            left.append(a[first])
            right.append(b[first])
            while (further := target[target]).tobytes() != target.tobytes():
                target = further
            component = target[component]
    none = np.zeros(0, np.int64)
    return np.concatenate([none, *left]), np.concatenate([none, *right])


def parts(bits: int, count: int) -> list[int]:
    """The set bits of a 64-bit mask, dealt to ``count`` masks."""
    places = [i for i in range(64) if bits >> i & 1]
    return [sum(1 << i for i in places[k::count]) for k in range(count)]


def _signed(mask: int) -> int:
    return mask - 2**64 if mask >= 2**63 else mask


def in_shards(prints: DataFrame, radius: int) -> DataFrame:
    """Rows (print) once for every shard, which (fixed, shared) names: a mask and the bits equal under it."""
    done, rest, masks = [], prints.withColumn("fixed", F.lit(0).cast("long")), [0]
    while masks:
        finer = {m: [_signed(m % 2**64 | p) for p in parts(~m % 2**64, radius + 1)] for m in masks}
        choices = F.coalesce(*[F.when(F.col("fixed") == m, F.array(*map(F.lit, x))) for m, x in finer.items()])
        dealt = rest.withColumn("fixed", F.explode(choices)).withColumn("shared", F.col("print").bitwiseAND(F.col("fixed")))
        large = dealt.groupBy("fixed", "shared").count().filter(F.col("count") > LARGEST_SHARD).drop("count").checkpoint()
        masks = [r[0] for r in large.select("fixed").distinct().collect()]
        done.append(dealt.join(large, ["fixed", "shared"], "left_anti") if masks else dealt)
        rest = dealt.join(large, ["fixed", "shared"], "left_semi").select("print", "fixed")
    out = done[0]
    for more in done[1:]:
        out = out.unionByName(more)
    return out


def near_fingerprints(docs: DataFrame, size: int = 4, radius: int = 4) -> DataFrame:
    """(doc_id, fingerprint, component_id) for every row of ``docs`` (doc_id, text).

    fingerprint is written as 16 hexadecimal digits. Documents are linked if their
    fingerprints differ in at most ``radius`` bits; component_id is the smallest
    doc_id reachable over links. NULL texts and texts without words have
    fingerprint 0 and are linked like any other. Rows that repeat a doc_id come out
    as often as they went in, each with the component of its own text. A row with a
    NULL doc_id gets a fingerprint, links nothing and has a NULL component. Other
    columns are ignored.
    """

    @F.pandas_udf("long")
    def printed(texts: pd.Series) -> pd.Series:
        return pd.Series([_signed(fingerprint(t, size)) for t in texts], dtype="int64")

    known = docs.select("doc_id", printed("text").alias("print")).checkpoint()
    classes = known.filter("doc_id IS NOT NULL").groupBy("print").agg(F.min("doc_id").alias("least")).checkpoint()
    tasks = max(1, classes.count() * (radius + 1) // TASK_ROWS)

    def linked(rows: pd.DataFrame) -> pd.DataFrame:
        shards = rows.groupby(["fixed", "shared"], sort=False).ngroup().to_numpy()
        prints = rows["print"].to_numpy()
        a, b = links(prints.view(np.uint64), shards, radius)
        return pd.DataFrame({"a": prints[a], "b": prints[b]})

    dealt = in_shards(classes.select("print"), radius)
    dealt = dealt.withColumn("task", F.pmod(F.xxhash64("fixed", "shared"), F.lit(tasks)))
    joined = connected_components(dealt.groupBy("task").applyInPandas(linked, "a long, b long"))
    placed = joined.join(classes, joined["node"] == classes["print"]).select("print", "component", "least")
    named = placed.groupBy("component").agg(F.min("least").alias("component_id"))
    names = placed.join(named, "component").select("print", "component_id")
    labels = classes.join(names, "print", "left").select("print", F.coalesce("component_id", "least").alias("component_id"))
    out = known.join(labels.checkpoint(), "print", "left")  # read anew, so that the rows of a common text can be split
    component = F.when(F.col("doc_id").isNotNull(), F.col("component_id"))
    return out.select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), component.alias("component_id"))

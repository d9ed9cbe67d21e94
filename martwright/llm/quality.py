"""A quality classifier: gradient-boosted trees over document statistics.

Trees are grown on histograms of at most 32 bins per statistic and stored as
flat arrays, so a batch of documents walks all trees in step.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martwright.llm.words import word_hashes

BINS, DEPTH, TREES, RATE = 32, 4, 80, 0.15
SAMPLE = 20_000

_GROUPS = [b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b" ", b"\n", b".", b",", b"!?", b"|", b"#$%&*@^~", b"()[]{}<>/\\=+_`", b"\"';:-"]
_SHARES = np.zeros((256, len(_GROUPS) + 1))
for _i, _group in enumerate(_GROUPS):
    _SHARES[list(_group), _i] = 1
_SHARES[128:, -1] = 1


def statistics(text: str | None) -> np.ndarray:
    """Size, shares of character classes, and how much words and lines repeat; all 0 for NULL and empty texts."""
    data = np.frombuffer((text or "").encode("utf-8", "surrogatepass"), np.uint8)
    if not len(data):
        return np.zeros(len(_GROUPS) + 8)
    shares = np.bincount(data, minlength=256) @ _SHARES / len(data)
    words = word_hashes(text, lower=True)
    counts = np.unique(words, return_counts=True)[1] if len(words) else np.ones(1)
    lines = [x for x in text.split("\n") if x.strip()]
    pairs = (words[1:] == words[:-1]).mean() if len(words) > 1 else 0
    own = [np.log1p(len(data)), np.log1p(len(words)), len(data) / (len(words) + 1), len(counts) / counts.sum(), counts.max() / counts.sum(), len(set(lines)) / (len(lines) + 1), pairs]
    return np.concatenate([shares, own])


@dataclass
class Trees:
    """Complete binary trees: node i of a tree splits to 2i+1 and 2i+2."""

    start: float
    feature: np.ndarray
    limit: np.ndarray
    leaf: np.ndarray

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row of statistics."""
        total, rows = np.full(len(x), self.start), np.arange(len(x))
        for feature, limit, leaf in zip(self.feature, self.limit, self.leaf):
            node = np.zeros(len(x), int)
            for _ in range(DEPTH):
                node = 2 * node + 1 + (x[rows, feature[node]] > limit[node])
            total += leaf[node - len(feature)]
        return 1 / (1 + np.exp(-total))


def fit(x: np.ndarray, y: np.ndarray) -> Trees:
    """Trees for the statistics and their 0/1 labels; without rows, every score is 0.5."""
    inner = 2**DEPTH - 1
    share = (y.sum() + 1) / (len(y) + 2)
    model = Trees(float(np.log(share / (1 - share))), np.zeros((TREES, inner), int), np.full((TREES, inner), np.inf), np.zeros((TREES, inner + 1)))
    if not len(y):
        return model
    limits = np.quantile(x, np.arange(1, BINS) / BINS, axis=0, method="lower").T
    binned = np.stack([np.searchsorted(limit, column) for limit, column in zip(limits, x.T)])
    total = np.full(len(y), model.start)
    for t in range(TREES):
        p = 1 / (1 + np.exp(-total))
        gradient, weight, node = y - p, p * (1 - p), np.zeros(len(y), int)
        for level in range(DEPTH):
            width, first = 2**level, 2**level - 1
            local = node - first
            sums = lambda values: np.stack([np.bincount(local * BINS + b, values, width * BINS).reshape(width, BINS) for b in binned]).cumsum(axis=2)
            g, h = sums(gradient), sums(weight)
            rest_g, rest_h = g[..., -1:] - g, h[..., -1:] - h
            gain = (g**2 / (h + 1) + rest_g**2 / (rest_h + 1))[..., :-1]
            gain[(h[..., :-1] < 1) | (rest_h[..., :-1] < 1)] = -1
            for i in range(width):
                f, b = np.unravel_index(gain[:, i].argmax(), gain[:, i].shape)
                if gain[f, i, b] > g[f, i, -1] ** 2 / (h[f, i, -1] + 1) + 1e-9:
                    model.feature[t, first + i], model.limit[t, first + i] = f, limits[f, b]
            node = 2 * node + 1 + (x[np.arange(len(y)), model.feature[t, node]] > model.limit[t, node])
        leaf = node - inner
        model.leaf[t] = RATE * np.bincount(leaf, gradient, inner + 1) / (np.bincount(leaf, weight, inner + 1) + 1)
        total += model.leaf[t, leaf]
    return model


def held_out(doc_id: Column) -> Column:
    """True for the third of all documents whose labels are never learned from."""
    return F.coalesce(F.pmod(F.crc32(doc_id.cast("string").cast("binary")), F.lit(3)) == 1, F.lit(False))


def train(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> Trees:
    """Learn from at most ``sample`` labelled documents that are not held out.

    ``docs`` has doc_id and text, ``labels`` doc_id and quality (0 or 1, others are
    left out). The sample is taken by a hash of doc_id.
    """
    usable = labels.filter(F.col("quality").isin(0, 1) & ~held_out(F.col("doc_id"))).select("doc_id", "quality")
    share = sample / max(1, usable.count())
    usable = usable.filter(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < 1_000_000 * share)

    @F.pandas_udf("array<double>")
    def described(texts: pd.Series) -> pd.Series:
        return texts.map(statistics)

    rows = docs.select("doc_id", "text").join(F.broadcast(usable.limit(sample)), "doc_id").select("doc_id", "quality", described("text").alias("x")).limit(sample)
    found = rows.toPandas().sort_values("doc_id")
    return fit(np.stack(found["x"]) if len(found) else np.zeros((0, 1)), found["quality"].to_numpy(float))


def quality_score(text: Column, model: Trees) -> Column:
    """Probability, 0 to 1, that the text's label is 1. NULL and empty texts get the score of an empty text."""

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(model.score(np.stack([statistics(t) for t in texts])) if len(texts) else np.zeros(0))

    return score(text)

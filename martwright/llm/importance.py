"""Importance resampling: draw the documents that look most like a target corpus.

Features are runs of up to ``longest`` consecutive words, hashed into buckets. Words
are found with an Aho-Corasick automaton over a dictionary of words between
delimiters; each carries its CRC-32 and length as payload. The payloads of adjacent
words compose into the CRC-32 of the whole run, so that no run is ever spelled out.
The dictionary holds the words of a bounded sample and only saves time: words outside
it get the same payload from their own bytes.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from functools import cache, lru_cache
from zlib import crc32

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martwright.operators.keys import number_rows

DICTIONARY_WORDS = 50_000
SAMPLE_DOCS = 2_000
SLICE_BYTES = 1_000_000

#: Bytes of words: digits, lower-case letters and all non-ASCII; A-Z become a-z, all others delimiters.
_BYTES = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c > 127 else 32 for c in range(256))


@cache
def _zeros_appended(power: int) -> np.ndarray:
    """By byte of a CRC register, its value after 2**power further zero bytes: four tables of 256 entries."""
    if power == 0:
        plain = np.array([crc32(bytes([i])) for i in range(256)], np.uint32)
        step = plain ^ plain[0]  # the table of the CRC itself
        registers = np.arange(256, dtype=np.uint32)[None] << np.arange(0, 32, 8, dtype=np.uint32)[:, None]
        return step[registers & np.uint32(255)] ^ (registers >> np.uint32(8))
    return _shift(_zeros_appended(power - 1), _zeros_appended(power - 1))


def _shift(crc: np.ndarray, tables: np.ndarray) -> np.ndarray:
    out = tables[0][crc & np.uint32(255)]
    for i in (1, 2, 3):
        out = out ^ tables[i][(crc >> np.uint32(8 * i)) & np.uint32(255)]
    return out


def composed(left: np.ndarray, right: np.ndarray, right_bytes: np.ndarray) -> np.ndarray:
    """CRC-32 of two byte strings end to end, from the CRC-32 of each and the length of the second."""
    for power in range(int(right_bytes.max(initial=0)).bit_length()):
        left = np.where(right_bytes >> power & 1, _shift(left, _zeros_appended(power)), left)
    return left ^ right


class WordScanner:
    """Finds the words of texts, with the CRC-32 and length of each."""

    def __init__(self, words: Iterable[bytes]):
        self.automaton = ahocorasick.Automaton()
        for word in words:
            self.automaton.add_word(f" {word.decode('latin-1')} ", crc32(word) << 31 | len(word))
        if len(self.automaton):
            self.automaton.make_automaton()

    def scan(self, data: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(start, CRC-32, length) of every word of ``data``, which begins and ends with a delimiter."""
        gaps = np.frombuffer(data, np.uint8) == 32
        starts = np.flatnonzero(gaps[:-1] & ~gaps[1:]) + 1
        lengths = np.flatnonzero(~gaps[:-1] & gaps[1:]) + 1 - starts
        crcs, known = np.zeros(len(starts), np.uint32), np.zeros(len(starts), bool)
        if len(self.automaton):
            hits = np.fromiter(self.automaton.iter(data.decode("latin-1")), np.dtype("i8,i8"))
            ends, payloads = hits["f0"], hits["f1"]
            at = np.searchsorted(starts, ends - (payloads & (2**31 - 1)))
            crcs[at], known[at] = payloads >> 31, True
        for i in np.flatnonzero(~known).tolist():
            crcs[i] = crc32(data[starts[i] : starts[i] + lengths[i]])
        return starts, crcs, lengths


@lru_cache(1)
def scanner_of(words: tuple[bytes, ...]) -> WordScanner:
    """This worker's scanner, kept from task to task."""
    return WordScanner(words)


def cleaned(text: str | None) -> bytes:
    return (text or "").encode("utf-8", "surrogatepass").translate(_BYTES)


def features(texts: list[str | None], scanner: WordScanner, buckets: int, longest: int) -> list[tuple[int, np.ndarray]]:
    """(number of words, bucket of every feature) of each text."""
    out, group, size = [], [], 0
    for i, text in enumerate(texts):
        group.append(cleaned(text))
        size += len(group[-1])
        if size >= SLICE_BYTES or i + 1 == len(texts):
            out += _features(group, scanner, buckets, longest)
            group, size = [], 0
    return out


def _features(texts: list[bytes], scanner: WordScanner, buckets: int, longest: int) -> list[tuple[int, np.ndarray]]:
    starts, words, lengths = scanner.scan(b" " + b" ".join(texts) + b" ")
    text_ends = np.cumsum([len(t) + 1 for t in texts])
    owner = np.searchsorted(text_ends, starts - 1, "right")
    space = np.full(len(words), crc32(b" "), np.uint32)
    runs, owners, hashes = words, [owner], [words]
    for n in range(1, longest):
        runs = composed(composed(runs[:-1], space[n:], np.ones(len(runs[:-1]), np.int64)), words[n:], lengths[n:])
        inside = owner[n:] == owner[: len(owner) - n]
        owners.append(owner[n:][inside])
        hashes.append(runs[inside])
    n_words = np.bincount(owner, minlength=len(texts)).tolist()
    owner, hashed = np.concatenate(owners), np.concatenate(hashes) % np.uint32(buckets)
    hashed = hashed[np.argsort(owner, kind="stable")].astype("<u4")
    return list(zip(n_words, np.split(hashed, np.cumsum(np.bincount(owner, minlength=len(texts)))[:-1])))


def frequent_words(docs: DataFrame) -> tuple[bytes, ...]:
    """The most frequent words of about SAMPLE_DOCS texts, DICTIONARY_WORDS at most."""
    rows = docs.select("text").sample(min(1.0, SAMPLE_DOCS / max(1, docs.count())), seed=1)
    word = F.explode(F.regexp_extract_all(F.lower("text"), F.lit(r"([0-9a-z\x{80}-\x{10FFFF}]+)")))
    counted = rows.select(word.alias("word")).groupBy("word").count().filter(F.octet_length("word") <= 64)
    top = counted.orderBy(F.desc("count"), "word").limit(DICTIONARY_WORDS)
    return tuple(r["word"].encode() for r in top.collect())


def bucket_counts(hashed: DataFrame) -> DataFrame:
    """(bucket, n): how often each bucket occurs in ``hashed`` (buckets: binary), added up in each batch first."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(0, np.int64)
        for batch in batches:
            for i in range(0, len(batch), 1000):
                more = np.bincount(np.frombuffer(b"".join(batch["buckets"][i : i + 1000]), "<u4"))
                if len(more) > len(total):
                    total, more = more.astype(np.int64), total
                total[: len(more)] += more
        found = np.flatnonzero(total)
        yield pd.DataFrame({"bucket": found, "n": total[found]})

    return hashed.select("buckets").mapInPandas(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))


def noise(doc_id: Column, seed: int) -> Column:
    """1000 times a standard Gumbel value drawn from the doc_id, rounded down."""
    digits = F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), doc_id.cast("string")), 256), 1, 8)
    share = (F.conv(digits, 16, 10).cast("long") + 0.5) / 4294967296.0
    return F.floor(-1000 * F.log(-F.log(share))).cast("long")


def resample(
    docs: DataFrame,
    target: DataFrame,
    percent: int = 10,
    buckets: int = 10_000,
    longest: int = 1,
    least_words: int = 20,
    seed: int = 2024,
) -> DataFrame:
    """(doc_id, n_features, weight, score, rank) for every row of ``docs`` (doc_id, text).

    A bucket's gain is 1000 times the logarithm of its smoothed share in ``target``
    (text) over that in ``docs``, rounded down. weight adds the gains of a document's
    features, repeats included; score adds noise, so that taking the highest scores
    draws documents in proportion to their weights without replacement. rank numbers
    the drawn ``percent`` % of the documents with at least ``least_words`` words;
    others have none. Ties go to the smaller doc_id. NULL and empty texts have no
    features and weight 0. Rows that repeat a doc_id are separate documents with the
    same noise, in no fixed order if their texts tie too. A NULL doc_id has no score
    and is never drawn. Other columns are ignored. ``buckets`` bounds what is broadcast.
    """
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(frequent_words(docs))

    @F.pandas_udf("n_words long, buckets binary")
    def described(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        scanner = scanner_of(shared.value)
        for texts in batches:
            found = features(list(texts), scanner, buckets, longest)
            yield pd.DataFrame({"n_words": [n for n, _ in found], "buckets": [x.tobytes() for _, x in found]})

    hashed = docs.select("doc_id", described("text").alias("d")).select("doc_id", "d.*").checkpoint()
    wanted = target.select(described("text").alias("d")).select("d.buckets")
    s, t = (dict(map(tuple, bucket_counts(x).collect())) for x in (hashed, wanted))
    s_sum, t_sum = sum(s.values()) + buckets, sum(t.values()) + buckets
    ratios = ((t.get(i, 0) + 1) * s_sum / ((s.get(i, 0) + 1) * t_sum) for i in range(buckets))
    gains = spark.sparkContext.broadcast(np.array([math.floor(1000 * math.log(x)) for x in ratios], np.int64))

    @F.pandas_udf("long")
    def weight(found: pd.Series) -> pd.Series:
        return pd.Series([int(gains.value[np.frombuffer(x, "<u4")].sum()) for x in found], dtype="int64")

    n_features = F.expr("octet_length(buckets) div 4").alias("n_features")
    scored = hashed.select("doc_id", "n_words", n_features, weight("buckets").alias("weight"))
    scored = scored.withColumn("score", F.col("weight") + noise(F.col("doc_id"), seed))
    open_ = F.col("score").isNotNull() & (F.col("n_words") >= least_words)
    ordered = scored.withColumn("last", (~open_).cast("int")).withColumn("below", -F.col("score"))
    ranked = number_rows(ordered, 0, "place", order_by=["last", "below", "doc_id"])
    drawn = ranked.rows.filter("last = 0").count() * percent // 100
    rank = F.when(F.col("place") <= drawn, F.col("place"))
    return ranked.rows.select("doc_id", "n_features", "weight", "score", rank.alias("rank"))

"""Removal of word passages that an earlier document, or the same one, already holds.

Works level by level. Short windows are hashed, and those that occur once
anywhere are dropped. Only where two adjacent windows both repeat is the window
of twice the length hashed and looked up in turn, up to the wanted length; a
level without candidates sends nothing. Each level ships sorted hashes packed
into arrays, one array per bucket of documents and range of hash values, and
gets one bit per hash back. A hash that fills a third of the corpus is therefore
sent once per bucket, and there are never more arrays than hashes.
"""

from __future__ import annotations

from itertools import compress

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martwright.llm.ordering import text_buckets
from martwright.llm.words import pair, windows, word_hashes

BUCKET_BYTES = 8_000_000
SHORTEST = 5

_PACKED = "pack int, bucket int, hashes binary"
_BITS = "bucket int, pack int, bits binary"


def doubling_lengths(window: int) -> list[int]:
    """Window lengths that double up to the wanted one, from SHORTEST words or the first odd length on."""
    lengths = [window]
    while lengths[0] % 2 == 0 and lengths[0] // 2 >= SHORTEST:
        lengths.insert(0, lengths[0] // 2)
    return lengths


def _words(text: str) -> list[bytes]:
    return text.encode("utf-8", "surrogatepass").split()


class _Packs:
    """Sorted distinct hashes, cut into equal ranges of hash values."""

    def __init__(self, hashes: np.ndarray, packs: int):
        self.packs, self.distinct = packs, _distinct(hashes)
        limits = np.array([-(-(i << 64) // packs) for i in range(packs)], np.uint64)
        self.starts = np.append(np.searchsorted(self.distinct, limits), len(self.distinct))

    def rows(self, bucket: int, exact: bool) -> pd.DataFrame:
        """One row per range that holds any hash.

        If not exact, a hash is sent as its 32-bit place within the range. A range
        holds about as many hashes in a large corpus as in a small one, so chance
        matches stay as rare; they only make one more candidate.
        """
        sent = self.distinct if exact else (self.distinct * np.uint64(self.packs) >> np.uint64(32)).astype(np.uint32)
        filled = np.flatnonzero(np.diff(self.starts)).tolist()
        return pd.DataFrame([(p, bucket, sent[self.starts[p] : self.starts[p + 1]].tobytes()) for p in filled], columns=["pack", "bucket", "hashes"])

    def flags(self, answers: pd.DataFrame) -> np.ndarray:
        """The returned bits, in the order of the distinct hashes."""
        out = np.zeros(len(self.distinct), bool)
        for pack, bits in zip(answers["pack"], answers["bits"]):
            a, b = self.starts[pack], self.starts[pack + 1]
            out[a:b] = np.unpackbits(np.frombuffer(bits, np.uint8), count=b - a).astype(bool)
        return out


class _Bucket:
    """The documents of one bucket in ascending order, with all their words in one sequence."""

    def __init__(self, docs: pd.DataFrame):
        self.docs = docs.assign(text=docs["text"].fillna("")).sort_values(["doc_id", "text"], kind="stable", na_position="first")
        self.sizes = np.array([len(_words(t)) for t in self.docs["text"]], int)
        self.words = word_hashes("\n".join(self.docs["text"]))
        self.ends = np.repeat(np.cumsum(self.sizes), self.sizes)

    def candidates(self, lengths: list[int], packs: int, answers: pd.DataFrame | None) -> tuple[np.ndarray, np.ndarray]:
        """Start and hash of each window of the last length that the answers for all shorter ones leave in question."""
        starts = np.flatnonzero(np.arange(lengths[0], len(self.words) + lengths[0]) <= self.ends)
        hashes = windows(self.words, lengths[0])[starts]
        for level, length in enumerate(lengths[:-1]):
            known = _Packs(hashes, packs)
            places = np.searchsorted(known.distinct, hashes)
            again = (known.flags(answers[answers["level"] == level]) | (np.bincount(places, minlength=len(known.distinct)) > 1))[places]
            repeats, every = np.zeros(len(self.words) + length, bool), np.zeros(len(self.words), np.uint64)
            repeats[starts[again]], every[starts] = True, hashes
            starts = np.flatnonzero(repeats[:-length] & repeats[length:])
            starts = starts[starts + 2 * length <= self.ends[starts]]
            hashes = pair(every[starts], every[starts + length])
        return starts, hashes

    def without(self, starts: np.ndarray, window: int) -> pd.DataFrame:
        """The documents without the words that the windows at these starts cover."""
        n = len(self.words) + window + 1
        keep = np.cumsum(np.bincount(starts, minlength=n) - np.bincount(starts + window, minlength=n))[: len(self.words)] == 0
        kept, at, out = np.append(0, np.cumsum(keep)), 0, []
        for doc_id, text, size in zip(self.docs["doc_id"], self.docs["text"], self.sizes.tolist()):
            removed = size - int(kept[at + size] - kept[at])
            words = compress(_words(text), keep[at : at + size].tolist()) if removed else _words(text)
            out.append((doc_id, size, removed, b" ".join(words).decode("utf-8", "surrogatepass")))
            at += size
        frame = pd.DataFrame(out, columns=["doc_id", "n_words", "n_removed", "kept_text"])
        return frame.assign(doc_id=frame["doc_id"].astype("Int64"))


def without_repeated_passages(docs: DataFrame, window: int = 20) -> DataFrame:
    """(doc_id, n_words, n_removed, kept_text) for every row of ``docs`` (doc_id, text).

    A window is ``window`` consecutive words of one document. A word goes if some
    window that covers it also starts earlier: in a document with a smaller
    doc_id, or further ahead in the same one. Windows are judged on the input.
    Rows that share a doc_id count as separate documents, ordered by text; a NULL
    doc_id comes first. NULL texts have no words. Kept words are joined by one
    space. Other columns are ignored.
    """
    if window < 1:
        raise ValueError("window must be at least one word")
    lengths = doubling_lengths(window)
    bucket, bounds = text_buckets(docs, "doc_id", "text", BUCKET_BYTES)
    packs = max(1, len(bounds) // 2)
    grouped = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", bucket.alias("bucket")).groupBy("bucket")

    def looked_up(level: int, answers: DataFrame | None) -> DataFrame:
        """One bit per hash of the level's windows: whether it repeats, or at the last level, whether an earlier bucket holds it."""
        last = level == len(lengths) - 1

        def ask(key: tuple, docs: pd.DataFrame, answers: pd.DataFrame | None) -> pd.DataFrame:
            _, hashes = _Bucket(docs).candidates(lengths[: level + 1], packs, answers)
            return _Packs(hashes, packs).rows(key[0], exact=last)

        if answers is None:
            asked = grouped.applyInPandas(lambda key, docs: ask(key, docs, None), _PACKED)
        else:
            asked = grouped.cogroup(answers.groupBy("bucket")).applyInPandas(lambda key, docs, answers: ask(key, docs, answers), _PACKED)
        return asked.groupBy("pack").applyInPandas(_seen_before if last else _shared, _BITS).withColumn("level", F.lit(level))

    def remove(key: tuple, docs: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
        own = _Bucket(docs)
        starts, hashes = own.candidates(lengths, packs, answers)
        known = _Packs(hashes, packs)
        places = np.searchsorted(known.distinct, hashes)
        first = np.zeros(len(hashes), bool)
        first[np.unique(places, return_index=True)[1]] = True
        seen = known.flags(answers[answers["level"] == len(lengths) - 1])[places]
        return own.without(starts[~first | seen], window)

    answers = None
    for level in range(len(lengths)):
        found = looked_up(level, answers)
        answers = found if answers is None else answers.unionByName(found)
    return grouped.cogroup(answers.groupBy("bucket")).applyInPandas(remove, "doc_id long, n_words long, n_removed long, kept_text string")


def _distinct(values: np.ndarray) -> np.ndarray:
    """The values in order, each once; sorting is several times faster here than numpy's own ``unique``."""
    ordered = np.sort(values)
    return ordered[np.append(True, ordered[1:] != ordered[:-1])[: len(ordered)]]


def _shared(packs: pd.DataFrame) -> pd.DataFrame:
    """Marks the hashes that another bucket holds too."""
    arrays = [np.frombuffer(x, np.uint32) for x in packs["hashes"]]
    values = np.sort(np.concatenate(arrays))
    again = _distinct(values[1:][values[1:] == values[:-1]])
    return _answers(packs, [_within(x, again) for x in arrays])


def _seen_before(packs: pd.DataFrame) -> pd.DataFrame:
    """Marks the hashes that an earlier bucket holds too."""
    packs = packs.sort_values("bucket")
    arrays = [np.frombuffer(x, np.uint64) for x in packs["hashes"]]
    values = np.concatenate(arrays)
    order = np.argsort(values, kind="stable")
    later = np.zeros(len(values), bool)
    later[order[1:]] = values[order[1:]] == values[order[:-1]]
    return _answers(packs, np.split(later, np.cumsum([len(x) for x in arrays])[:-1]))


def _within(values: np.ndarray, sorted_set: np.ndarray) -> np.ndarray:
    if not len(sorted_set):
        return np.zeros(len(values), bool)
    return sorted_set[np.minimum(np.searchsorted(sorted_set, values), len(sorted_set) - 1)] == values


def _answers(packs: pd.DataFrame, flags: list[np.ndarray]) -> pd.DataFrame:
    return pd.DataFrame({"bucket": packs["bucket"].to_numpy(), "pack": packs["pack"].to_numpy(), "bits": [np.packbits(x).tobytes() for x in flags]})

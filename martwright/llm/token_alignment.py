"""Aligning the tokens of two tokenizers that encode the same texts.

Both tokenizers cut a text's bytes into tokens. Where both end a token at the same
byte, the text can be cut. The search divides and conquers: it looks for a common end
near the middle of an interval, bisecting the other tokenizer's ends for each candidate,
then goes on in both halves. An interval without a common end is one group. All
intervals of a batch of texts are searched together.

Tokens that share a group are linked. How many documents link a pair of ids is counted
over the corpus. The most frequent pairs are broadcast, up to a fixed number; links of
all rarer pairs meet their counts in a join.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from martwright.plans.workspace import new_run_folder

FREQUENT_PAIRS = 1_000_000
SLICE_CHARS = 500_000
LARGE_GROUP = 10_000
REMEMBERED = 300_000
LOOSE_SPACE = re.compile(r" (?!\S)")


def byte_symbols() -> dict[str, int]:
    """The character that stands for each byte in a byte-level vocabulary.

    Printable Latin-1 characters stand for themselves; the other bytes follow from U+0100 on.
    """
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class TokenizerPair:
    """A byte-level BPE tokenizer (a) and a SentencePiece model (b) over the same texts."""

    def __init__(self, byte_bpe: str, pieces: bytes):
        self.a, self.b = Tokenizer.from_str(byte_bpe), SentencePieceProcessor(model_proto=pieces)
        self.a.encode_special_tokens = True
        symbols = byte_symbols()
        vocabulary = self.a.get_vocab(with_added_tokens=False)
        self.bytes_a = [b""] * self.a.get_vocab_size()
        for token, i in vocabulary.items():
            self.bytes_a[i] = bytes(symbols[c] for c in token) if symbols.keys() >= set(token) else token.encode()
        model = self.b
        self.bytes_b = [
            bytes([int(model.id_to_piece(i)[3:5], 16)]) if model.is_byte(i) else model.id_to_piece(i).replace("▁", " ").encode()
            for i in range(model.get_piece_size())
        ]
        self.code = np.dtype("<u4" if len(self.bytes_a) * len(self.bytes_b) < 2**32 else "<i8")
        self.size_a, self.size_b = (np.array([len(x) for x in xs]) for xs in (self.bytes_a, self.bytes_b))
        self.written_a, self.written_b = (
            np.array([f"{i}{end}" for end in ends for i in range(len(xs))], object)
            for ends, xs in ((",|", self.bytes_a), (",;", self.bytes_b))
        )

        self.known: dict[str, tuple[bytes, bytes] | None] = {}

    def encode(self, texts: list[str]) -> list[tuple[np.ndarray, np.ndarray]]:
        """The ids of both for each text; none where either does not give back the text after a space.

        No token of either goes on over a space that a letter or sign follows. Texts
        without other spaces are encoded word by word, and each new word once.
        """
        words = [t.split(" ") if t and not LOOSE_SPACE.search(" " + t) else [t] if t else [] for t in texts]
        new = set().union(*words).difference(self.known)
        if len(self.known) + len(new) > REMEMBERED:
            self.known.clear()
            new = set().union(*words)
        new = list(new)
        for i in range(0, len(new), 1000):
            self._learn(new[i : i + 1000])
        out = []
        for own in words:
            found = list(map(self.known.__getitem__, own))
            found = [] if None in found else found
            out.append(tuple(np.frombuffer(b"".join([x[k] for x in found]), "<i4") for k in (0, 1)))
        return out

    def _learn(self, words: list[str]) -> None:
        """Encode new words as one text and cut its ids after each, or one by one if that is not possible."""
        text = " ".join(words)
        data, ends = b" " + text.encode("utf-8", "surrogatepass"), np.cumsum([len(w.encode("utf-8", "surrogatepass")) + 1 for w in words])
        parts = []
        for ids, tokens, sizes in (
            (self.a.encode(" " + text, add_special_tokens=False).ids, self.bytes_a, self.size_a),
            (self.b.encode(text), self.bytes_b, self.size_b),
        ):
            ids = np.array(ids, "<i4")
            token_ends = np.cumsum(sizes[ids])
            cuts = np.searchsorted(token_ends, ends)
            if b"".join(map(tokens.__getitem__, ids.tolist())) != data or (token_ends[cuts] != ends).any():
                break
            parts.append([x.tobytes() for x in np.split(ids, cuts[:-1] + 1)])
        if len(parts) == 2:
            self.known.update(zip(words, zip(*parts)))
        elif len(words) > 1:
            half = len(words) // 2
            self._learn(words[:half])
            self._learn(words[half:])
        else:
            self.known[words[0]] = None


@lru_cache(1)
def pair_of(byte_bpe: str, pieces: bytes) -> TokenizerPair:
    """This worker's tokenizers, kept from task to task."""
    return TokenizerPair(byte_bpe, pieces)


def common_cuts(a: np.ndarray, b: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """Positions in ``a`` of all token ends that are also in ``b``; both ascend.

    ``stops`` are positions known to be common, such as ends of texts; the last of ``a`` is one.
    """
    found = [stops]
    low, high = np.concatenate([[0], stops[:-1] + 1]), stops  # candidates are low to high - 1
    while len(low):
        middle, cut = (low + high) // 2, np.full(len(low), -1)
        width, open_ = 1, np.flatnonzero(low < high)
        begin, end = middle[open_], middle[open_] + 1
        while len(open_):  # look at ever wider surroundings of the middle
            n = end - begin
            owner = np.repeat(np.arange(len(open_)), n)
            candidate = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n) + begin[owner]
            common = b[np.searchsorted(b, a[candidate])] == a[candidate]
            hit, first = np.unique(owner[common], return_index=True)
            cut[open_[hit]] = candidate[common][first]
            rest = (cut[open_] < 0) & ((begin > low[open_]) | (end < high[open_]))
            open_, begin, end, width = open_[rest], begin[rest], end[rest], width * 2
            begin, end = np.maximum(begin - width, low[open_]), np.minimum(end + width, high[open_])
        split = cut >= 0
        found.append(cut[split])
        low, high = np.concatenate([low[split], cut[split] + 1]), np.concatenate([cut[split], high[split]])
    return np.sort(np.concatenate(found))


def _runs(starts: np.ndarray, n: np.ndarray) -> np.ndarray:
    """The numbers from each start on, ``n`` of them."""
    return np.arange(n.sum()) - np.repeat(np.cumsum(n) - n - starts, n)


def aligned(texts: list[str], pair: TokenizerPair) -> pd.DataFrame:
    """Per text: tokens of both, groups, links, the groups' digest and the distinct linked pairs with their numbers."""
    ids = pair.encode(texts)
    n_a, n_b = (np.array([len(x[k]) for x in ids], np.int64) for k in (0, 1))
    a, b = (np.concatenate([np.zeros(0, np.int64), *(x[k] for x in ids)]) for k in (0, 1))
    groups, links = np.zeros(len(texts), np.int64), np.zeros(len(texts), np.int64)
    digests, pairs, numbers = [""] * len(texts), [b""] * len(texts), [b""] * len(texts)
    full = np.flatnonzero(n_a)
    if len(full):
        ends_a, ends_b = np.cumsum(pair.size_a[a]), np.cumsum(pair.size_b[b])
        last_a = common_cuts(ends_a, ends_b, np.cumsum(n_a[full]) - 1)
        last_b = np.searchsorted(ends_b, ends_a[last_a])
        group_a, group_b = np.diff(last_a, prepend=-1), np.diff(last_b, prepend=-1)
        owner = np.searchsorted(np.cumsum(n_a), last_a, "right")
        groups = np.bincount(owner, minlength=len(texts))
        links = np.zeros(len(texts), np.int64)
        np.add.at(links, owner, group_a * group_b)

        written = np.empty(len(a) + len(b), object)  # of each group the tokens of a, then those of b
        ends_a, ends_b = a.copy(), b.copy()
        ends_a[last_a] += len(pair.size_a)
        ends_b[last_b] += len(pair.size_b)
        after = np.cumsum(group_a + group_b)
        written[_runs(after - group_a - group_b, group_a)] = pair.written_a[ends_a]
        written[_runs(after - group_b, group_b)] = pair.written_b[ends_b]
        for i, part in zip(full, np.split(written, np.cumsum((n_a + n_b)[full])[:-1])):
            digests[i] = hashlib.sha256("".join(part.tolist())[:-1].encode()).hexdigest()

        owner, code, n = linked_pairs(a, b, last_a, last_b, owner, len(pair.size_b))
        for i, codes, ns in zip(full, *(np.split(x, np.searchsorted(owner, full[1:])) for x in (code, n))):
            pairs[i], numbers[i] = codes.astype(pair.code).tobytes(), ns.astype("<i4").tobytes()
    return pd.DataFrame({"n_a": n_a, "n_b": n_b, "n_groups": groups, "n_links": links, "groups_sha256": digests, "pairs": pairs, "numbers": numbers})


def linked_pairs(a: np.ndarray, b: np.ndarray, last_a: np.ndarray, last_b: np.ndarray, owner: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(owner, id of a * width + id of b, number of links), ascending and distinct, of all groups."""
    first_a, first_b = (np.concatenate([[0], x[:-1] + 1]) for x in (last_a, last_b))
    n_a, n_b = last_a - first_a + 1, last_b - first_b + 1
    small = n_a * n_b <= LARGE_GROUP
    at_a = _runs(first_a[small], n_a[small])
    times = np.repeat(n_b[small], n_a[small])
    codes = [np.repeat(a[at_a], times) * width + b[_runs(np.repeat(first_b[small], n_a[small]), times)]]
    owners, numbers = [np.repeat(owner[small], n_a[small] * n_b[small])], [np.ones(len(codes[0]), np.int64)]
    for i in np.flatnonzero(~small):  # long groups repeat few ids
        (x, n_x), (y, n_y) = (np.unique(ids[p : q + 1], return_counts=True) for ids, p, q in ((a, first_a[i], last_a[i]), (b, first_b[i], last_b[i])))
        codes.append((x[:, None] * width + y).ravel())
        numbers.append((n_x[:, None] * n_y).ravel())
        owners.append(np.full(len(codes[-1]), owner[i]))
    owner, code, number = map(np.concatenate, (owners, codes, numbers))
    order = np.lexsort((code, owner))
    owner, code = owner[order], code[order]
    new = np.flatnonzero(np.concatenate([[True], (owner[1:] != owner[:-1]) | (code[1:] != code[:-1])]))
    return owner[new], code[new], np.add.reduceat(number[order], new)


def _slices(texts: list[str]) -> Iterator[list[str]]:
    part, size = [], 0
    for text in texts:
        part.append(text)
        size += len(text)
        if size >= SLICE_CHARS:
            yield part
            part, size = [], 0
    if part:
        yield part


_ALIGNED = "n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, pairs binary, numbers binary"


def align_tokens(docs: DataFrame, byte_bpe: str, pieces: bytes) -> DataFrame:
    """(doc_id, n_a, n_b, n_groups, n_links, n_best, count_sum, groups_sha256) for every row of ``docs`` (doc_id, text).

    ``byte_bpe`` is a byte-level tokenizer's JSON (a), given a space and the text;
    ``pieces`` is a SentencePiece model (b) that adds the space itself. Strings of special
    tokens are plain text. Tokens are linked if they share a group; the count of a pair of
    ids is the number of rows that link it. n_best counts the links whose pair has the
    highest count of its a id, ties included; count_sum adds the counts of all links.
    groups_sha256 digests the groups, written ``a1,a2|b1;a3|b2,b3``. NULL and empty texts,
    and texts that either tokenizer changes, have no tokens: zeros and an empty digest.
    Repeated rows count each by itself. Other columns are ignored.
    """
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast((byte_bpe, pieces))
    pair = TokenizerPair(byte_bpe, pieces)
    width, code = len(pair.bytes_b), pair.code

    @F.pandas_udf(_ALIGNED)
    def align(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        pair = pair_of(*shared.value)
        for texts in batches:
            parts = [aligned(part, pair) for part in _slices([t or "" for t in texts])]
            yield pd.concat(parts or [aligned([], pair)], ignore_index=True)

    path = new_run_folder(spark, "alignment")
    rows = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", align("text").alias("aligned"))
    rows.select("row", "doc_id", "aligned.*").write.parquet(path)
    rows = spark.read.parquet(path)

    counts = pair_counts(rows, width, code).checkpoint()
    frequent = counts.orderBy(F.desc("n"), "pair").limit(FREQUENT_PAIRS).toPandas().sort_values("pair")
    known = spark.sparkContext.broadcast([frequent[c].to_numpy() for c in ("pair", "n", "best")])

    @F.pandas_udf("n_best long, count_sum long, rare array<struct<pair:long,links:long>>")
    def looked_up(pairs: pd.Series, numbers: pd.Series) -> pd.DataFrame:
        known_pairs, known_n, known_best = known.value
        out = []
        for codes, links in zip(pairs, numbers):
            codes, links = np.frombuffer(codes, code).astype(np.int64), np.frombuffer(links, "<i4").astype(np.int64)
            at = np.minimum(np.searchsorted(known_pairs, codes), max(0, len(known_pairs) - 1))
            hit = known_pairs[at] == codes
            n_best, total = (links * known_best[at])[hit].sum(), (links * known_n[at])[hit].sum()
            rare = [{"pair": p, "links": n} for p, n in zip(codes[~hit].tolist(), links[~hit].tolist())]
            out.append((int(n_best), int(total), rare))
        return pd.DataFrame(out, columns=["n_best", "count_sum", "rare"])

    plain = ["row", "doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256"]
    summed = rows.select(*plain, looked_up("pairs", "numbers").alias("sums")).select(*plain, "sums.*")
    if len(frequent) == FREQUENT_PAIRS:
        summed = summed.checkpoint()
        rare = summed.select("row", F.explode("rare").alias("link")).select("row", "link.*").join(counts, "pair")
        more = rare.groupBy("row").agg(F.sum(F.col("links") * F.col("n")).alias("rare_sum"), F.sum(F.col("links") * F.col("best")).alias("rare_best"))
        summed = summed.join(more, "row", "left")
        summed = summed.withColumn("n_best", F.col("n_best") + F.coalesce("rare_best", F.lit(0)))
        summed = summed.withColumn("count_sum", F.col("count_sum") + F.coalesce("rare_sum", F.lit(0)))
    return summed.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def pair_counts(rows: DataFrame, width: int, code: np.dtype) -> DataFrame:
    """(pair, n, best): documents that link each pair, and 1 if no pair with the same a id has more."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for i in range(0, len(batch), 2000):
                pairs, n = np.unique(np.frombuffer(b"".join(batch["pairs"][i : i + 2000]), code), return_counts=True)
                yield pd.DataFrame({"pair": pairs.astype(np.int64), "n": n})

    counts = rows.select("pairs").mapInPandas(count, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n"))
    counts = counts.withColumn("a", F.expr(f"pair div {width}")).checkpoint()
    most = counts.groupBy("a").agg(F.max("n").alias("most"))
    return counts.join(most, "a").select("pair", "n", (F.col("n") == F.col("most")).cast("int").alias("best"))

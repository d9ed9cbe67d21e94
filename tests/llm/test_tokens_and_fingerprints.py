"""Token alignment, importance resampling and SimHash components against plain versions, on texts made up here."""

import hashlib
import math
import os
import random
import re
from collections import Counter
from pathlib import Path
from zlib import crc32

import numpy as np
import pytest
import xxhash

from martwright.llm import importance, simhash, token_alignment

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


@pytest.fixture(scope="module")
def rows():
    """Invented texts with copies, small edits and odd rows."""
    pick = random.Random(5)
    make = lambda n: " ".join(pick.choice("the of strasse café naïve running 12 Über 漢字 it's".split()) + pick.choice(["", "s", "."]) for _ in range(n))
    texts = [make(pick.choice([2, 5, 40, 90])) for _ in range(40)]
    for i in range(0, 40, 3):
        words = texts[i].split(" ")
        words[len(words) // 2] = "changed"
        texts += [" ".join(words), texts[i].upper(), texts[i]]
    texts += ["", None, " \n\t ", "one", "<|endoftext|> and <s> </s>", "two  spaces", "end ", "é🙂\x00x", "a" * 300, "!?" * 200, make(6000)]
    return list(enumerate(texts))


@pytest.fixture(scope="module")
def docs(spark, rows):
    """The texts in a table whose other columns have the names of results."""
    return spark.createDataFrame([(i, t, "x", 1) for i, t in rows], "doc_id long, text string, rank string, n_a int").repartition(5)


def components(ids, linked):
    label = {i: i for i in ids}
    for a in ids:
        for b in ids:
            if a < b and label[a] != label[b] and linked(a, b):
                old, new = max(label[a], label[b]), min(label[a], label[b])
                label = {k: new if v == old else v for k, v in label.items()}
    return label


def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))
    runs = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(r.encode(), 42) for r in runs]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


@pytest.mark.parametrize("largest", [4096, 5])
def test_simhash_components_equal_all_pairs(docs, rows, monkeypatch, largest):
    monkeypatch.setattr(simhash, "LARGEST_SHARD", largest)
    prints = {i: plain_fingerprint(t) for i, t in rows}
    label = components(list(prints), lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 4)
    found = {r["doc_id"]: tuple(r)[1:] for r in simhash.near_fingerprints(docs).collect()}
    assert found == {i: (f"{prints[i]:016x}", label[i]) for i in prints}


def test_tree_links_connect_dense_and_sparse_fingerprints():
    pick = np.random.default_rng(1)
    prints = np.repeat(pick.integers(0, 2**64, 20, dtype=np.uint64), 30)
    for _ in range(5):
        prints = prints ^ (np.uint64(1) << pick.integers(0, 64, len(prints), dtype=np.uint64))
    prints = np.unique(prints)
    a, b = simhash.links(prints, np.zeros(len(prints), int), 4)
    near = np.bitwise_count(prints[:, None] ^ prints) <= 4
    ids, linked = range(len(prints)), set(zip(a.tolist(), b.tolist()))
    assert all(near[x, y] for x, y in linked) and len(linked) < len(prints)
    assert components(ids, lambda x, y: near[x, y]) == components(ids, lambda x, y: (x, y) in linked or (y, x) in linked)


def test_fingerprints_of_no_rows_repeated_ids_and_missing_ids(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert simhash.near_fingerprints(empty).collect() == []
    odd = spark.createDataFrame([(7, "a b"), (7, "c d"), (3, "c d"), (None, "a b"), (None, None)], "doc_id long, text string")
    assert Counter((r[0], r[2]) for r in simhash.near_fingerprints(odd).collect()) == Counter([(7, 7), (7, 3), (3, 3), (None, None), (None, None)])


def plain_resampling(rows, target, longest):
    def features(text):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))
        return len(words), [crc32(" ".join(words[i : i + n]).encode()) % 10_000 for n in range(1, longest + 1) for i in range(len(words) - n + 1)]

    found = {i: features(t) for i, t in rows}
    s, t = Counter(b for _, f in found.values() for b in f), Counter(b for x in target for b in features(x)[1])
    total_s, total_t = sum(s.values()), sum(t.values())
    gain = lambda b: math.floor(1000 * math.log((t[b] + 1) * (total_s + 10_000) / ((s[b] + 1) * (total_t + 10_000))))
    out = {}
    for i, (_, f) in found.items():
        h = int(hashlib.sha256(f"2024:{i}".encode()).hexdigest()[:8], 16)
        weight = sum(map(gain, f))
        out[i] = (len(f), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))))
    open_ = sorted((i for i in out if found[i][0] >= 20), key=lambda i: (-out[i][2], i))
    ranks = {i: k + 1 for k, i in enumerate(open_[: len(open_) * 10 // 100])}
    return {i: (*x, ranks.get(i)) for i, x in out.items()}


@pytest.mark.parametrize("longest,dictionary", [(1, 50_000), (1, 3), (3, 3)])
def test_resampling_equals_a_plain_count(spark, docs, rows, monkeypatch, longest, dictionary):
    monkeypatch.setattr(importance, "DICTIONARY_WORDS", dictionary)
    target = ["the café runs", None, "The 12 strasse; naïve"]
    drawn = importance.resample(docs, spark.createDataFrame([(t,) for t in target], "text string"), longest=longest)
    assert {r["doc_id"]: tuple(r)[1:] for r in drawn.collect()} == plain_resampling(rows, target, longest)


def test_resampling_of_no_rows_and_missing_ids(spark):
    empty, odd = spark.createDataFrame([], "doc_id long, text string"), spark.createDataFrame([(None, "w " * 30)] * 2 + [(1, None)], "doc_id long, text string")
    assert importance.resample(empty, empty).collect() == []
    assert {(r["doc_id"], r["n_features"], r["rank"]) for r in importance.resample(odd, empty, percent=100).collect()} == {(None, 30, None), (1, 0, None)}


def plain_alignment(rows, pair):
    groups, counts = {}, Counter()
    for i, text in rows:
        (a, b), = (tuple(x.tolist() for x in y) for y in pair.encode([text or ""]))
        ends = [np.cumsum([0, *(len(size[t]) for t in ids)]).tolist() for size, ids in ((pair.bytes_a, a), (pair.bytes_b, b))]
        cuts = sorted(set(ends[0]) & set(ends[1]))
        groups[i] = [tuple(ids[e.index(x) : e.index(y)] for e, ids in zip(ends, (a, b))) for x, y in zip(cuts, cuts[1:])]
        counts.update({(x, y) for p, q in groups[i] for x in p for y in q})
    best = {}
    for (x, _), n in counts.items():
        best[x] = max(best.get(x, 0), n)
    out = {}
    for i, found in groups.items():
        links = [(x, y) for p, q in found for x in p for y in q]
        text = ";".join(f"{','.join(map(str, p))}|{','.join(map(str, q))}" for p, q in found)
        out[i] = (
            sum(len(p) for p, _ in found), sum(len(q) for _, q in found), len(found), len(links), sum(counts[x] == best[x[0]] for x in links),
            sum(counts[x] for x in links), hashlib.sha256(text.encode()).hexdigest() if text else "")
    return out


@pytest.fixture(scope="module")
def tokenizers():
    folder = Path(os.environ["TOKENIZER_DIR"])
    return (folder / "byte_bpe_50k.json").read_text(), (folder / "piece_bpe_32k.model").read_bytes()


@pytest.mark.parametrize("frequent,large", [(1_000_000, 10_000), (20, 2)])
def test_alignment_equals_a_plain_cut(docs, rows, tokenizers, monkeypatch, frequent, large):
    monkeypatch.setattr(token_alignment, "FREQUENT_PAIRS", frequent)
    expected = plain_alignment(rows, token_alignment.TokenizerPair(*tokenizers))
    assert sum(x[0] > 0 for x in expected.values()) > 70 and expected[rows[-7][0]][0] > 0
    found = {r["doc_id"]: tuple(r)[1:] for r in token_alignment.align_tokens(docs, *tokenizers).collect()}
    assert found == expected


def test_alignment_of_no_rows(spark, tokenizers):
    assert token_alignment.align_tokens(spark.createDataFrame([], "doc_id long, text string"), *tokenizers).collect() == []


def test_long_groups_are_counted_by_distinct_ids(monkeypatch):
    pick = np.random.default_rng(2)
    a, b = pick.integers(0, 5, 60), pick.integers(0, 4, 50)
    ends = np.array([9, 30, 59]), np.array([3, 29, 49]), np.array([0, 0, 2])
    whole = token_alignment.linked_pairs(a, b, *ends, 4)
    monkeypatch.setattr(token_alignment, "LARGE_GROUP", 50)
    assert all((x == y).all() for x, y in zip(whole, token_alignment.linked_pairs(a, b, *ends, 4)))

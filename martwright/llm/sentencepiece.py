"""SentencePiece models on the backend of the tokenizers library.

``Pieces`` reads the model's protocol buffer and rebuilds the normaliser, the
white-space marker, the scores and the byte fallback. Documents are cut where
no piece can span, and new chunks are encoded in multithreaded batches.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer, models, normalizers

from martwright.llm.chunks import ChunkEncoder, whole

MARK = "▁"
NORMAL, UNKNOWN, CONTROL, USER_DEFINED, UNUSED, BYTE = range(1, 7)
UNIGRAM, BPE = 1, 2
BATCH = 500
REMEMBERED = 200_000


def fields(data: bytes) -> Iterator[tuple[int, int | bytes]]:
    """(number, value) of each field of a protocol-buffer message."""
    at = 0

    def varint() -> int:
        nonlocal at
        value = shift = 0
        while True:
            byte = data[at]
            at += 1
            value |= (byte & 127) << shift
            shift += 7
            if byte < 128:
                return value

    while at < len(data):
        tag = varint()
        kind = tag & 7
        if kind == 0:
            yield tag >> 3, varint()
            continue
        size = varint() if kind == 2 else {1: 8, 5: 4}[kind]
        yield tag >> 3, data[at : at + size]
        at += size


class Pieces:
    """A SentencePiece model: encodes to and decodes from its piece ids."""

    def __init__(self, model: bytes):
        message = list(fields(model))
        self.pieces: list[tuple[str, float, int]] = []
        for piece in (dict(fields(v)) for k, v in message if k == 1):
            self.pieces.append((piece[1].decode(), struct.unpack("<f", piece.get(2, b"\0\0\0\0"))[0], piece.get(3, NORMAL)))
        trainer = dict(fields(next((v for k, v in message if k == 2), b"")))
        rules = dict(fields(next((v for k, v in message if k == 3), b"")))
        self.kind = trainer.get(3, UNIGRAM)
        self.byte_fallback = bool(trainer.get(35, 0))
        if self.kind not in (UNIGRAM, BPE):
            raise ValueError("only unigram and BPE models are supported")
        self.dummy_prefix, self.squeeze = bool(rules.get(3, 1)), bool(rules.get(4, 1))
        self.char_map = normalizers.Precompiled(rules[2]) if rules.get(2) else None
        plain = [p for p, _, t in self.pieces if t in (NORMAL, USER_DEFINED)]
        self.cut_at_marks = not any(MARK in p.lstrip(MARK) for p in plain)
        self.cut_at_lines = not any("\n" in p for p in plain)

    @cached_property
    def tokenizer(self) -> Tokenizer:
        unknown = next(i for i, p in enumerate(self.pieces) if p[2] == UNKNOWN)
        if self.kind == UNIGRAM:
            return Tokenizer(models.Unigram([(p, s) for p, s, _ in self.pieces], unknown, self.byte_fallback))
        ids = {p: i for i, (p, _, _) in enumerate(self.pieces)}
        usable = {p: s for p, s, t in self.pieces if t in (NORMAL, USER_DEFINED)}
        merges = [(-score, ids[p[:i]], ids[p[i:]], p[:i], p[i:]) for p, score in usable.items() for i in range(1, len(p)) if p[:i] in usable and p[i:] in usable]
        pairs = [(a, b) for *_, a, b in sorted(merges)]
        return Tokenizer(models.BPE(ids, pairs, unk_token=self.pieces[unknown][0], fuse_unk=True, byte_fallback=self.byte_fallback))

    @cached_property
    def encoder(self) -> ChunkEncoder:
        line_feed = next((i for i, p in enumerate(self.pieces) if p[2] == BYTE and p[0] == "<0x0A>"), None)
        alone = self.kind == BPE and self.byte_fallback and self.cut_at_lines
        return ChunkEncoder(self.tokenizer, 4, self.cut, whole, REMEMBERED, line_feed if alone else None)

    def normalise(self, text: str) -> str:
        if self.char_map:
            text = self.char_map.normalize_str(text)
        if self.squeeze:
            text = " ".join(x for x in text.split(" ") if x)
        return (MARK if self.dummy_prefix and text else "") + text.replace(" ", MARK)

    def cut(self, text: str) -> list[str]:
        """The normalised text in chunks that no piece spans."""
        lines = self.normalise(text).split("\n") if self.cut_at_lines else [self.normalise(text)]
        chunks: list[str] = []
        for i, line in enumerate(lines):
            if i:
                chunks.append("\n")
            if not self.cut_at_marks:
                chunks.append(line)
                continue
            marks = ""
            first, *rest = line.split(MARK)
            chunks.append(first)
            for word in rest:
                marks += MARK
                if word:
                    chunks.append(marks + word)
                    marks = ""
            chunks.append(marks)
        return chunks

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        return [np.frombuffer(x, "<i4") for x in self.encoder.encode(texts)]

    @cached_property
    def _bytes(self) -> list[bytes]:
        as_bytes = {BYTE: lambda p: bytes([int(p[3:5], 16)]), CONTROL: lambda p: b"", UNKNOWN: lambda p: " ⁇ ".encode()}
        return [as_bytes.get(t, lambda p: p.replace(MARK, " ").encode())(p) for p, _, t in self.pieces]

    def decode(self, ids: np.ndarray) -> str:
        text = b"".join(map(self._bytes.__getitem__, ids.tolist())).decode("utf-8", "replace")
        return text[1:] if self.dummy_prefix and text.startswith(" ") else text


_loaded: dict[int, Pieces] = {}


def _pieces(model: bytes) -> Pieces:
    """This worker's copy of the model."""
    key = hash(model)
    if key not in _loaded:
        _loaded.clear()
        _loaded[key] = Pieces(model)
    return _loaded[key]


def differing(model: bytes, texts: list[str]) -> list[str]:
    """The texts that the sentencepiece library encodes or decodes differently."""
    from sentencepiece import SentencePieceProcessor

    own, other = Pieces(model), SentencePieceProcessor(model_proto=model)
    expected = other.encode(texts, num_threads=1) if texts else []
    return [t for t, a, b in zip(texts, own.encode(texts), expected) if a.tolist() != b or own.decode(a) != other.decode(b)]


def encode_documents(docs: DataFrame, model: bytes, parity_docs: int = 100) -> DataFrame:
    """(doc_id, n_tokens, ids, decoded) for every row of ``docs`` (doc_id, text).

    ``decoded`` is the text that the ids give back. NULL texts count as empty and
    have no ids. Before the run, up to ``parity_docs`` documents are encoded with
    the sentencepiece library too, and a difference raises an error; 0 leaves
    this out. Rows are neither merged nor ordered. Other columns are ignored.
    """
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    if parity_docs and (wrong := differing(model, [r["text"] for r in docs.limit(parity_docs).collect()])):
        raise ValueError(f"{len(wrong)} documents are encoded differently from the sentencepiece library")
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("ids array<int>, decoded string")
    def coded(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        pieces = _pieces(shared.value)
        for texts in batches:
            for i in range(0, len(texts), BATCH):  # ids of a whole batch would take several times its text
                ids = pieces.encode(list(texts[i : i + BATCH]))
                yield pd.DataFrame({"ids": ids, "decoded": [pieces.decode(x) for x in ids]})

    out = docs.select("doc_id", coded("text").alias("coded"))
    return out.select("doc_id", F.size("coded.ids").cast("long").alias("n_tokens"), "coded.ids", "coded.decoded")

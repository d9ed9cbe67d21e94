"""Token-id files: each document compressed by itself with one shared dictionary.

A store is a folder of two Parquet tables. ``dictionary`` holds the zstandard
dictionary, its SHA-256 and the bytes per id. Each row of ``shards`` is one
file body for a run of ascending doc_ids: the compressed documents end to end,
the offset and id count of each, and the hash of the dictionary they need.
``read_documents`` finds the shards of chosen documents by their range of doc_ids
and decompresses only those documents.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from martwright.llm.chunks import ChunkEncoder
from martwright.llm.ordering import text_buckets

SHARD_BYTES = 8_000_000

_SHARDS = "shard int, first_id long, last_id long, dictionary_hash string, doc_ids array<long>, offsets array<long>, counts array<long>, body binary"


def train_dictionary(samples: list[bytes], size: int = 64_000) -> bytes:
    """A dictionary for the serialized ids; empty if there are too few samples to train one."""
    try:
        return zstandard.train_dictionary(size, samples).as_bytes()
    except zstandard.ZstdError:
        return b""


def _range(doc_ids: list[int | None]) -> tuple[int | None, int | None]:
    known = [x for x in doc_ids if x is not None]
    return (known[0], known[-1]) if known else (None, None)


def _codec(dictionary: bytes) -> dict:
    return {"dict_data": zstandard.ZstdCompressionDict(dictionary)} if dictionary else {}


def write_token_store(docs: DataFrame, path: str, tokenizer_json: str, end_id: int, sample_docs: int = 1000) -> None:
    """Encode ``docs`` (doc_id, text) and write them to the folder ``path`` in ascending doc_id order.

    Special tokens are not added; ``end_id`` ends every document. The dictionary
    is trained on at most ``sample_docs`` documents. NULL texts count as empty. Rows
    that share a doc_id are all kept, ordered by text, and a NULL doc_id comes
    first. Other columns are ignored.
    """
    spark = docs.sparkSession
    width = 2 if max(end_id, Tokenizer.from_str(tokenizer_json).get_vocab_size()) < 2**16 else 4
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    share = sample_docs / max(1, rows.count())
    sample = rows.filter(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < 1_000_000 * share).limit(sample_docs).select("text").collect()
    encoder = ChunkEncoder(tokenizer_json, width)
    dictionary = train_dictionary([x for x in encoder.encode([r[0] for r in sample]) if x])
    name = hashlib.sha256(dictionary).hexdigest()
    spark.createDataFrame([(name, width, bytearray(dictionary))], "hash string, width int, dictionary binary").coalesce(1).write.parquet(f"{path}/dictionary")

    shared = spark.sparkContext.broadcast((tokenizer_json, dictionary))
    bucket, _ = text_buckets(rows, "doc_id", "text", SHARD_BYTES)

    def encode(key: tuple, docs: pd.DataFrame) -> pd.DataFrame:
        tokenizer, dictionary = shared.value
        docs = docs.sort_values(["doc_id", "text"], kind="stable", na_position="first")
        press, end = zstandard.ZstdCompressor(level=3, **_codec(dictionary)), end_id.to_bytes(width, "little")
        ids = [x + end for x in ChunkEncoder.shared(tokenizer, width).encode(docs["text"])]
        frames = [press.compress(x) for x in ids]
        offsets = np.cumsum([0, *map(len, frames)])
        doc_ids = [None if pd.isna(x) else int(x) for x in docs["doc_id"]]
        return pd.DataFrame([(key[0], *_range(doc_ids), name, doc_ids, offsets, [len(x) // width for x in ids], b"".join(frames))], columns=["shard", "first_id", "last_id", "dictionary_hash", "doc_ids", "offsets", "counts", "body"])

    rows.withColumn("shard", bucket).groupBy("shard").applyInPandas(encode, _SHARDS).write.parquet(f"{path}/shards")


def _stored_dictionary(spark: SparkSession, path: str) -> tuple[str, int, bytes]:
    name, width, dictionary = spark.read.parquet(f"{path}/dictionary").first()
    dictionary = bytes(dictionary)
    if hashlib.sha256(dictionary).hexdigest() != name:
        raise ValueError("the stored dictionary is damaged")
    return name, width, dictionary


def read_token_store(spark: SparkSession, path: str) -> DataFrame:
    """(doc_id, start, n_tokens, ids) of every stored document.

    ``start`` counts the ids of all documents before it. ``ids`` holds
    little-endian unsigned 32-bit integers. A body whose dictionary hash does not
    match the stored dictionary raises an error.
    """
    name, width, dictionary = _stored_dictionary(spark, path)
    shared = spark.sparkContext.broadcast(dictionary)
    shards = spark.read.schema(_SHARDS).parquet(f"{path}/shards")
    totals = shards.select("shard", F.aggregate("counts", F.lit(0).cast("long"), lambda a, b: a + b).alias("total"))
    before = totals.select("shard", (F.sum("total").over(Window.orderBy("shard")) - F.col("total")).alias("before"))

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        press = zstandard.ZstdDecompressor(**_codec(shared.value))
        for batch in batches:
            for row in batch.itertuples():
                if row.dictionary_hash != name:
                    raise ValueError(f"shard {row.shard} needs another dictionary")
                starts = row.before + np.cumsum([0, *row.counts])
                for i in range(0, len(row.counts), 1000):
                    part = range(i, min(i + 1000, len(row.counts)))
                    frames = [press.decompress(row.body[row.offsets[j] : row.offsets[j + 1]]) for j in part]
                    ids = [np.frombuffer(x, f"<u{width}").astype("<u4").tobytes() for x in frames]
                    doc_ids = pd.array([None if pd.isna(row.doc_ids[j]) else int(row.doc_ids[j]) for j in part], "Int64")
                    yield pd.DataFrame({"doc_id": doc_ids, "start": starts[part.start : part.stop], "n_tokens": row.counts[part.start : part.stop], "ids": ids})

    return shards.join(before, "shard").mapInPandas(read, "doc_id long, start long, n_tokens long, ids binary")


def read_documents(spark: SparkSession, path: str, doc_ids: list[int]) -> DataFrame:
    """(doc_id, n_tokens, ids) of the stored documents with these ids; no other document is decompressed.

    An id that is not stored gives no row; one stored several times gives all of them.
    """
    name, width, dictionary = _stored_dictionary(spark, path)
    wanted = sorted(set(doc_ids))
    shared = spark.sparkContext.broadcast((dictionary, set(wanted)))
    ids = F.array(*[F.lit(x).cast("long") for x in wanted])
    holds = F.exists(ids, lambda x: x.between(F.col("first_id"), F.col("last_id")))
    shards = spark.read.schema(_SHARDS).parquet(f"{path}/shards")
    if wanted:
        shards = shards.filter((F.col("last_id") >= wanted[0]) & (F.col("first_id") <= wanted[-1]))

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        dictionary, wanted = shared.value
        press = zstandard.ZstdDecompressor(**_codec(dictionary))
        for batch in batches:
            for row in batch.itertuples():
                if row.dictionary_hash != name:
                    raise ValueError(f"shard {row.shard} needs another dictionary")
                for i in [i for i, x in enumerate(row.doc_ids) if x in wanted]:
                    ids = np.frombuffer(press.decompress(row.body[row.offsets[i] : row.offsets[i + 1]]), f"<u{width}")
                    yield pd.DataFrame({"doc_id": [int(row.doc_ids[i])], "n_tokens": [len(ids)], "ids": [ids.astype("<u4").tobytes()]})

    return shards.filter(holds).mapInPandas(read, "doc_id long, n_tokens long, ids binary")

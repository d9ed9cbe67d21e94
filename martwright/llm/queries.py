"""The operators applied to the tables of a folder, each over all of its rows.

Every function takes (spark, folder); the folder holds ``documents``, ``pages``,
``benchmark`` and ``labels`` as Parquet. Tokenizer files are read from the folder
that the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.llm import (
    decontamination,
    importance,
    main_text,
    near_duplicates,
    quality,
    repeated_passages,
    sentencepiece,
    simhash,
    surrogates,
    token_alignment,
    token_store,
)
from martwright.plans.workspace import checkpoint_root, new_run_folder

SURROGATE_KEY = "martwright"


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    checkpoint_root(spark)
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_file(name: str) -> bytes:
    return Path(os.environ["TOKENIZER_DIR"], name).read_bytes()


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page, with its length."""
    pages = table(spark, folder, "pages").select("page_id", "url", main_text.main_text(F.col("html")).alias("text"))
    return pages.withColumn("n_chars", F.length("text").cast("long"))


def near_duplicate_components(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's group of near duplicates, and the one document of each group to keep."""
    return near_duplicates.near_duplicates(table(spark, folder, "documents"))


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document repeat an earlier passage, and a digest of the others."""
    kept = repeated_passages.without_repeated_passages(table(spark, folder, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def stored_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents to a token store, read it back and give each document's place, size and checksum."""
    path = new_run_folder(spark, "tokens")
    token_store.write_token_store(table(spark, folder, "documents"), path, tokenizer_file("word_bpe_49k.json").decode(), end_id=1)
    return token_store.read_token_store(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def document_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """SentencePiece ids of every document, and the text they give back."""
    return sentencepiece.encode_documents(table(spark, folder, "documents"), tokenizer_file("piece_bpe_32k.model"))


def documents_with_surrogates(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its private data replaced."""
    return table(spark, folder, "documents").select("doc_id", surrogates.with_surrogates(F.col("text"), SURROGATE_KEY).alias("text"))


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The documents that hold a benchmark item, with the item."""
    return decontamination.contaminated(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """A quality score for every document, learned from the labels that are not held out."""
    docs = table(spark, folder, "documents")
    model = quality.train(docs, table(spark, folder, "labels"))
    scored = docs.select("doc_id", quality.held_out(F.col("doc_id")).alias("held_out"), quality.quality_score(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def linked_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two tokenizers line up in every document, and how usual its links are in the corpus."""
    byte_bpe, pieces = tokenizer_file("byte_bpe_50k.json").decode(), tokenizer_file("piece_bpe_32k.model")
    return token_alignment.align_tokens(table(spark, folder, "documents"), byte_bpe, pieces)


def documents_like_benchmark(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's likeness to the benchmark's texts, and the tenth drawn by it."""
    return importance.resample(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def fingerprint_components(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's SimHash fingerprint and its group of near fingerprints."""
    return simhash.near_fingerprints(table(spark, folder, "documents"))

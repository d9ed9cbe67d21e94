"""From raw documents to token ids: five stages, each a table for the next.

``run`` filters by quality, keeps one of each group of near duplicates, drops
documents that hold benchmark items, replaces private data and encodes the
rest. Every stage keeps the columns of its input but for the last.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.llm import decontamination, near_duplicates, quality, sentencepiece, surrogates
from martwright.llm.queries import SURROGATE_KEY, table, tokenizer_file
from martwright.plans.workspace import new_run_folder


def good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops what the quality classifier rejects."""
    model = quality.train(docs, table(spark, folder, "labels"))
    return docs.filter(quality.quality_score(F.col("text"), model) >= 0.5)


def distinct_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps the document with the smallest id of each group of near duplicates.

    Rows that repeat both doc_id and text are one document: the one whose other
    columns sort first stays.
    """
    table(spark, folder, "documents")
    gone = near_duplicates.near_duplicates(docs, percent=80).filter("NOT kept").select("doc_id")
    others = [c for c in docs.columns if c not in ("doc_id", "text")]
    once = docs.join(gone, "doc_id", "left_anti").groupBy("doc_id", "text").agg(F.min(F.struct(*others)).alias("others"))
    return once.select("doc_id", "text", "others.*").select(*docs.columns)


def uncontaminated_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents that hold a benchmark item."""
    return docs.filter(F.size(decontamination.items_held(F.col("text"), table(spark, folder, "benchmark"))) == 0)


def private_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replaces private data; n_chars becomes the new text's length."""
    replaced = docs.withColumn("text", surrogates.with_surrogates(F.col("text"), SURROGATE_KEY))
    return replaced.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def encoded_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """SentencePiece ids of each document."""
    return sentencepiece.encode_documents(docs, tokenizer_file("piece_bpe_32k.model"))


STAGES = [
    ("quality", good_documents),
    ("near_duplicates", distinct_documents),
    ("decontamination", uncontaminated_documents),
    ("private_data", private_documents),
    ("pieces", encoded_documents),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's documents; each stage's result is written as Parquet and read again."""
    docs, root = table(spark, folder, "documents"), new_run_folder(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, folder).write.parquet(f"{root}/{name}")
        docs = spark.read.parquet(f"{root}/{name}")
    return docs

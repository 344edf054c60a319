"""Prepare a text corpus for training: filter, de-duplicate, decontaminate, encode.

``STAGES`` lists the steps in order. Each takes ``(spark, docs, sf_dir)`` and
returns the documents it keeps; the last returns them as piece ids. ``sf_dir``
holds the ``benchmark`` table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logscreen.llm.decontamination import benchmark_passages
from logscreen.llm.language import UNDETERMINED, has_letter, predict_language, train
from logscreen.llm.line_dedup import drop_repeated_lines
from logscreen.llm.near_duplicates import near_duplicates
from logscreen.llm.pieces import encode_texts
from logscreen.llm.queries import vocabulary_file
from logscreen.operators.shared import SharedTables, checkpointed

#: Rejected ids are sent to all tasks up to this number (8 bytes each), else joined by a shuffle.
MAX_SENT_IDS = 1_000_000


def _without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    rejected = checkpointed(rejected.select("doc_id").distinct())
    if rejected.count() <= MAX_SENT_IDS:
        rejected = F.broadcast(rejected)
    return docs.join(rejected, "doc_id", "left_anti").select(docs.columns)


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose language cannot be told from their text.

    Without any labelled document the model knows no language. That says nothing
    about the texts, so all with a letter stay.
    """
    model = train(docs)
    if not model.languages:
        return docs.where(has_letter("text"))
    found = predict_language(docs, model)
    return _without(docs, found.where(F.col("lang_pred") == UNDETERMINED))


def unique_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop long lines that many documents repeat, except from the latest one. ``n_chars``, if there, follows."""
    others = docs.select(F.struct(*[c for c in docs.columns if c not in ("doc_id", "text")], F.lit(0)).alias("others"),
                         "doc_id", "text")
    left = drop_repeated_lines(others, carry=["others"]).select("doc_id", "text", "others.*")
    if "n_chars" in docs.columns:
        left = left.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return left.select(docs.columns)


def unique_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate group."""
    return _without(docs, near_duplicates(docs).where("not kept"))


def clean_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold too much of a benchmark."""
    found = benchmark_passages(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return _without(docs, found.where("contaminated"))


def encoded(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as SentencePiece ids."""
    return encode_texts(docs, vocabulary_file("piece_bpe_32k.model"))


STAGES = [("known language", known_language), ("unique lines", unique_lines),
          ("unique documents", unique_documents), ("no benchmark passages", clean_documents),
          ("encoded", encoded)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents``. Each stage's documents are written before the next begins."""
    docs, before = spark.read.parquet(f"{sf_dir}/documents.parquet"), None
    for _, stage in STAGES[:-1]:
        tables = SharedTables(spark)
        docs = tables.save(stage(spark, docs, sf_dir))
        if before:
            before.release()
        before = tables
    return STAGES[-1][1](spark, docs, sf_dir)

"""One query for each corpus operator: it reads the tables and returns the full result.

Each function takes ``(spark, tables_dir)``, where ``tables_dir`` holds the input
tables as ``<name>.parquet``. Vocabulary files come from the folder that the
environment variable ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logscreen.llm.collocations import top_phrases
from logscreen.llm.decontamination import benchmark_passages
from logscreen.llm.language import predict_language, train
from logscreen.llm.licenses import scan_licenses
from logscreen.llm.line_dedup import drop_repeated_lines
from logscreen.llm.near_duplicates import near_duplicates
from logscreen.llm.pieces import encode_texts
from logscreen.llm.repeated_passages import remove_repeated_passages
from logscreen.llm.sharding import balance_shards
from logscreen.llm.token_counts import token_counts
from logscreen.llm.top_products import top_products
from logscreen.llm.url_filter import judge_urls
from logscreen.llm.whitening import whiten

URL_RULES = (("block", "net/"), ("allow", "example.net/en/"), ("block", "example.com/de/"), ("allow", "org/fr/"))


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def vocabulary_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's near-duplicate group and whether it is the one to keep."""
    return near_duplicates(_table(spark, tables_dir, "documents"))


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes and byte-pair tokens of each document, and whether it exceeds 1,024 tokens."""
    return token_counts(_table(spark, tables_dir, "documents"), vocabulary_file("byte_bpe_50k.json"))


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark passages in each document; the items found as one checksum of their ids."""
    found = benchmark_passages(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated", "spans")


def encoded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document as SentencePiece ids, and whether they decode to the same text."""
    return encode_texts(_table(spark, tables_dir, "documents"), vocabulary_file("piece_bpe_32k.model"))


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """License notices in each document, with coverage and position."""
    return scan_licenses(_table(spark, tables_dir, "documents"))


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which pages the URL rules allow or block, and by which rule."""
    return judge_urls(_table(spark, tables_dir, "pages"), URL_RULES)


def documents_without_repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines before and after removing repeated ones, with a checksum of the text that is left."""
    left = drop_repeated_lines(_table(spark, tables_dir, "documents"))
    return left.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's predicted language; a quarter of the documents is held out of training."""
    documents = _table(spark, tables_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    found = predict_language(documents, train(documents.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten best inner products for every hundredth vector, against all others."""
    return top_products(_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 100 == 0)


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A shard of 40 with nearly equal bytes, and a place in it, for each document."""
    dealt = balance_shards(_table(spark, tables_dir, "documents"))
    return dealt.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                        F.lit(None).cast("int").alias("grown_shard"))


def documents_without_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes and passages removed from each document as repeated, with a checksum of the bytes that are left."""
    left = remove_repeated_passages(_table(spark, tables_dir, "documents"))
    return left.select("doc_id", "n_bytes", "n_removed", F.size("spans").cast("long").alias("n_spans"),
                       F.sha2("kept", 256).alias("kept_sha256"))


def language_phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2,000 strongest phrases of two to four words in each language."""
    return top_phrases(_table(spark, tables_dir, "documents"))


def whitened_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each vector's sixteen strongest components, uncorrelated and of unit variance."""
    return whiten(_table(spark, tables_dir, "embeddings"))

"""The log topic as records.

A landed copy of the topic has the column layout of Spark's message-topic
source (``key``, ``value`` as bytes, ``topic``, ``partition``, ``offset``,
``timestamp``, ``timestampType``). Landing can deliver a batch twice, so the
same ``(topic, partition, offset)`` may appear more than once; the copies are
identical. :func:`decode_records` keeps one of each and decodes the bytes;
:func:`decode_tokens` decodes only the first token of each line, for the
screening rules.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logscreen.functions.text import client_token, utf8_text

RECORD_KEY = ["topic", "partition", "offset"]


def read_landed_topic(spark: SparkSession, path: str) -> DataFrame:
    """Read a landed topic table (Parquet) as it was written."""
    return spark.read.parquet(path)


def read_log_topic(spark: SparkSession, bootstrap_servers: str, topic: str,
                   starting_offsets: str = "earliest", streaming: bool = True,
                   headers: bool = False) -> DataFrame:
    """Subscribe to a live log topic with Spark's Kafka source.

    Needs the ``spark-sql-kafka`` package on the classpath. The result has the
    same layout as a landed topic table, so every operator accepts either.
    ``headers`` adds the records' headers, which carry the identity of alerts.
    """
    reader = spark.readStream if streaming else spark.read
    return (reader.format("kafka")
            .option("kafka.bootstrap.servers", bootstrap_servers)
            .option("subscribe", topic)
            .option("startingOffsets", starting_offsets)
            .option("includeHeaders", headers)
            .load())


def decode_records(landed: DataFrame) -> DataFrame:
    """One decoded record per distinct ``(topic, partition, offset)``.

    Returns ``topic, partition, offset, ts, key, value`` where ``ts`` is the
    record time and ``key``/``value`` are UTF-8 text with ill-formed bytes
    replaced. Null, blank, malformed, late and out-of-order records are all
    kept.

    Copies of a record are identical, so de-duplication is a hash aggregate
    over the whole row: Spark drops copies map-side before the shuffle (a
    record landed many times costs one shuffled row per map task, not one
    per copy) and needs no sort.
    """
    distinct = landed.select(*RECORD_KEY, "timestamp", "key", "value").distinct()
    return distinct.select(
        "topic",
        "partition",
        "offset",
        F.col("timestamp").alias("ts"),
        utf8_text("key").alias("key"),
        utf8_text("value").alias("value"),
    )


def decode_tokens(landed: DataFrame) -> DataFrame:
    """Records with ``value`` cut to the line's first token, without de-duplication.

    The screening rules read nothing past the first space, so only that
    prefix is decoded; long lines are never copied or decoded whole. The
    columns are those of :func:`decode_records`.
    """
    return landed.select(
        "topic", "partition", "offset", F.col("timestamp").alias("ts"),
        utf8_text("key").alias("key"), client_token("value").alias("value"))


def duplicate_deliveries(landed: DataFrame) -> DataFrame:
    """``partition, offset, copies`` for every record landed more than once."""
    return (landed.groupBy("partition", "offset")
            .agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") > 1))


def table_path(tables_dir: str, name: str) -> str:
    """Path of a table stored as ``<tables_dir>/<name>.parquet``."""
    return os.path.join(tables_dir, f"{name}.parquet")

"""Writing screening results out.

Writers fail rather than replace an existing folder (Spark's default
``errorifexists``); pass ``mode`` to append. A *topic target* is either a folder (the records are written as Parquet
``key, value`` rows, the layout a topic consumer lands) or a
:class:`KafkaTopic`, written with Spark's Kafka sink (the
``spark-sql-kafka`` package must be on the classpath).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class KafkaTopic:
    """A topic to publish to. ``partitions`` tells how many it has, for records that must stay in order."""

    bootstrap_servers: str
    topic: str
    partitions: int = 1


def write_topic(records: DataFrame, target: str | KafkaTopic, mode: str = "errorifexists") -> None:
    """Publish ``key, value`` rows to a topic target; a Kafka topic also takes ``partition`` and ``headers``."""
    rows = [F.col("key").cast("string"), F.col("value").cast("string")]
    if isinstance(target, KafkaTopic):
        (records.select(*rows, *[c for c in ("partition", "headers") if c in records.columns])
         .write.format("kafka").option("kafka.bootstrap.servers", target.bootstrap_servers)
         .option("topic", target.topic).save())
    else:
        records.select(*rows).write.mode(mode).parquet(target)


def file_records(lines: DataFrame, partitions: int) -> DataFrame:
    """Log-file lines as topic records: ``path, line_no, key, value, partition``, key null.

    A topic keeps order only within a partition and for one writer. So every file
    goes to one of the topic's ``partitions``, and one task sends its lines in order.
    The sort spills to disk, so a file may be larger than memory. Landings of
    one file follow each other.
    """
    order = ["path", *[c for c in ("file_modified_at",) if c in lines.columns], "line_no"]
    partition = F.pmod(F.xxhash64("path"), F.lit(partitions)).cast("int")
    return (lines.repartition("path").sortWithinPartitions(*order)
            .select("path", "line_no", F.lit(None).cast("string").alias("key"), "value", partition.alias("partition")))


def publish_files(lines: DataFrame, topic: KafkaTopic) -> None:
    """Send log-file lines to a topic, each file's in order."""
    write_topic(file_records(lines, topic.partitions), topic)


def write_audit_log(messages: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write each message as one line of a text log."""
    messages.select(F.col("message").cast("string").alias("value")).write.mode(mode).text(path)


def write_table(df: DataFrame, path: str, mode: str = "errorifexists",
                partition_by: list[str] | None = None) -> None:
    """Write a result table as Parquet, optionally partitioned."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def write_json_document(doc: DataFrame, path: str) -> None:
    """Write a one-row ``json`` column as a single text file in ``path``."""
    doc.select(F.col("json").alias("value")).coalesce(1).write.text(path)

"""Raw access-log files before they are published to the log topic.

Files are copied to a landing folder and stored one row per text line as
``path, line_no, value, file_modified_at``. A file may be landed more than
once: an early landing can be cut off while the file is still being
written, and a landing can be repeated exactly. Only the latest landing of a
path counts for publishing; a rotated copy under another path is its own
file.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logscreen.functions.octets import first_octet, in_default_blocklist
from logscreen.functions.text import first_token, has_visible_char, is_blank, text_digest
from logscreen.operators.ordering import materialize

LANDING_KEY = ["path", "file_modified_at", "line_no"]


def read_log_file_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a table of landed log-file lines (Parquet)."""
    return spark.read.parquet(path)


def read_log_lines(spark: SparkSession, path: str | list[str], streaming: bool = False) -> DataFrame:
    """Read raw text log files into ``path, line_no, value, file_modified_at``.

    Files are split on line feeds only; blank lines, carriage returns and a
    leading byte-order mark stay in the text.

    Files are read split by split in parallel, so a large file is not held by
    one task. Line numbers come from each split's line count: the counts (one
    row per split, a partial aggregate) are prefixed per file, joined back and
    added to the line's index inside its split. Spark broadcasts the count table
    when its measured size allows, and uses a shuffled join otherwise. The line
    reader drops a leading byte-order mark. It is put back on the first line of
    each file that has three bytes more than its lines.

    With ``streaming``, the result is a stream of newly landed files, ``path,
    file_modified_at``, whose text is not read. :func:`lines_of` reads the lines of
    each of its micro-batches in the way described.
    """
    if streaming:
        columns = "path string, modificationTime timestamp, length bigint, content binary"
        files = spark.readStream.format("binaryFile").schema(columns).option("maxFileAge", "36500d").load(path)
        return files.select("path", F.col("modificationTime").alias("file_modified_at"))
    raw = spark.read.text(path, lineSep="\n").select(
        F.col("_metadata.file_path").alias("path"),
        F.col("_metadata.file_modification_time").alias("file_modified_at"),
        F.col("_metadata.file_size").alias("_file_bytes"),
        F.col("_metadata.file_block_start").alias("_split"),
        "value",
        # Rows of one split are read in order by one task, so the id's
        # difference to the split's smallest id is the line's index in it.
        # The ids depend only on the scan's split layout, which the resolved
        # file listing fixes, so both uses below (and any task retry) agree.
        F.monotonically_increasing_id().alias("_row"))
    splits = raw.groupBy("path", "_split").agg(
        F.count(F.lit(1)).alias("_lines"), F.min("_row").alias("_first_row"), F.first("_file_bytes").alias("_file_bytes"),
        F.sum(F.octet_length("value") + 1).alias("_line_bytes"))
    whole = Window.partitionBy("path")
    earlier = whole.orderBy("_split").rowsBetween(Window.unboundedPreceding, -1)
    # The last line may lack its line feed, hence two bytes and not three.
    splits = splits.select("path", "_split", "_first_row",
                           F.coalesce(F.sum("_lines").over(earlier), F.lit(0)).alias("_before"),
                           (F.col("_file_bytes") - F.sum("_line_bytes").over(whole) >= 2).alias("_marked"))
    number = F.col("_before") + F.col("_row") - F.col("_first_row") + 1
    return raw.join(splits, ["path", "_split"]).select(
        "path", number.alias("line_no"),
        F.when((number == 1) & F.col("_marked"), F.concat(F.lit("\ufeff"), F.col("value")))
        .otherwise(F.col("value")).alias("value"), "file_modified_at")


def lines_of(files: DataFrame) -> DataFrame:
    """The lines of a few landed files, given by ``path``, as :func:`read_log_lines` reads them."""
    paths = [re.sub(r"([\\*?\[\]{}])", r"\\\1", row.path) for row in files.select("path").distinct().collect()]
    if not paths:
        return files.select("path", F.lit(0).cast("bigint").alias("line_no"), F.lit("").alias("value"),
                            "file_modified_at").where(F.lit(False))
    return read_log_lines(files.sparkSession, paths)


def dealt_lines(lines: DataFrame, parts: int) -> DataFrame:
    """Landed lines as ``place, value``, copies of a line in the same one of ``parts`` tasks.

    ``place`` holds the path, landing and number of the line, and a hash that tells
    apart different texts there. Lines without a text are left out.
    """
    place = F.struct(*LANDING_KEY, F.xxhash64("value").alias("text_hash"))
    return (lines.where("path is not null and file_modified_at is not null and value is not null")
            .select(place.alias("place"), "value").repartition(parts, "place"))


def counted_landing_lines(lines: DataFrame, parts: int | None = None) -> DataFrame:
    """The lines to publish: the latest landing of each path, copies once.

    Returns ``path, line_no, key, value`` with a null ``key``. The latest
    landing is found with an aggregate per path (partial, so a path with many
    lines shuffles one row per map task) and joined back on ``(path,
    file_modified_at)``; adaptive execution splits a skewed path at the join.

    With ``parts``, that many tasks drop the copies by digests, so none keeps whole
    lines. The result is then ``place, value``: as in :func:`dealt_lines`, which gives
    the texts from the same shuffle, with the digest of the text in ``value``.
    """
    latest = lines.groupBy("path").agg(F.max("file_modified_at").alias("file_modified_at"))
    if parts:
        # Written first, so that Spark knows its size: the lines are shuffled for the join only if it is large.
        latest = materialize(latest)
        distinct = dealt_lines(lines, parts).withColumn("value", text_digest("value")).distinct()
        return distinct.join(latest, (F.col("place.path") == latest["path"])
                             & (F.col("place.file_modified_at") == latest["file_modified_at"]), "left_semi")
    counted = (lines.join(latest, ["path", "file_modified_at"], "left_semi")
               .select(*LANDING_KEY, "value"))
    # Repeated rows of a landing are exact copies, so a hash distinct drops them.
    return counted.distinct().select(
        "path", "line_no", F.lit(None).cast("string").alias("key"), "value"
    )


def line_checks(value: Column) -> dict[str, Column]:
    """Boolean checks on one raw line: empty, invalid and default-blocklist hit."""
    return {
        "empty": is_blank(value),
        "invalid": ~is_blank(value) & ~F.coalesce(has_visible_char(first_token(value)), F.lit(False)),
        "fraud": in_default_blocklist(first_octet(value)),
    }


def file_ingest_summary(counted: DataFrame) -> DataFrame:
    """Per path: ``lines, empty_lines, invalid_lines, fraud_lines`` of counted lines."""
    checks = line_checks(F.col("value"))
    return counted.groupBy("path").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(checks["empty"]).alias("empty_lines"),
        F.count_if(checks["invalid"]).alias("invalid_lines"),
        F.count_if(checks["fraud"]).alias("fraud_lines"),
    )

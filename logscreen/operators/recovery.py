"""What was lost on the way: records not landed, lines not published, blocklist entries that never matched."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logscreen.functions.addresses import BYTE, ipv4_number, ipv4_text, without_comma
from logscreen.operators.fraud import fraud_alerts
from logscreen.operators.lateness import DEFAULT_BLOCK_OFFSETS


def landing_gaps(arrivals: DataFrame, block_offsets: int = DEFAULT_BLOCK_OFFSETS) -> DataFrame:
    """Runs of offsets without a record, between the least and greatest of each topic partition.

    ``arrivals`` has one row ``topic, partition, offset, ts`` per record.
    Neighbours are found inside blocks of offsets, then between the blocks' ends,
    so a partition is never sorted in one task.
    """
    partition = ["topic", "partition"]
    record = F.struct("offset", "ts")
    blocks = arrivals.select(*partition, record.alias("record"), F.floor(F.col("offset") / block_offsets).alias("block"))
    inside = blocks.select(*partition, "record", F.lag("record").over(
        Window.partitionBy(*partition, "block").orderBy("record.offset")).alias("before"))
    ends = blocks.groupBy(*partition, "block").agg(F.min("record").alias("record"), F.max("record").alias("last"))
    between = ends.select(*partition, "record", F.lag("last").over(
        Window.partitionBy(*partition).orderBy("block")).alias("before"))
    first, last = F.col("before.offset") + 1, F.col("record.offset") - 1
    return inside.union(between).where(first <= last).select(
        *partition, first.alias("first_offset"), last.alias("last_offset"), (last - first + 1).alias("missing"),
        F.col("before.ts").alias("ts_before"), F.col("record.ts").alias("ts_after"))


def unpublished_lines(lines: DataFrame, records: DataFrame) -> DataFrame:
    """Line texts that more log-file lines have than topic records: ``value, path, lines, records, missing``.

    Texts are compared exactly. ``path`` is the first file, by name, that has such
    a line. A text repeated many times costs one shuffled row per map task.
    ``value`` may hold digests on both sides, and ``path`` places that begin with the
    path; :func:`with_texts` puts texts and paths back.
    """
    both = (lines.select("value", "path", F.lit(1).alias("line"))
            .union(records.select("value", F.lit(None).cast(lines.schema["path"].dataType), F.lit(0))))
    counts = both.where(F.col("value").isNotNull()).groupBy("value").agg(
        F.min("path").alias("path"), F.sum("line").alias("lines"), F.sum(1 - F.col("line")).alias("records"))
    missing = F.col("lines") - F.col("records")
    return counts.withColumn("missing", missing).where(missing > 0)


def with_texts(unpublished: DataFrame, lines: DataFrame) -> DataFrame:
    """``unpublished`` with the line texts in ``value`` for their digests, and the paths in ``path`` for the places.

    ``lines`` has the ``place`` and text of every line, repeated ones included.
    """
    found = unpublished.drop("value").withColumnRenamed("path", "place").join(lines.select("place", "value"), "place")
    return found.dropDuplicates(["place"]).withColumn("path", F.col("place.path")).select(*unpublished.columns)


def lines_to_republish(unpublished: DataFrame, piece: int = 10_000) -> DataFrame:
    """Each missing line as a topic record ``key, value`` with a null key, as often as it is missing."""
    pieces = unpublished.select("value", "missing", F.explode(
        F.sequence(F.lit(0).cast("bigint"), F.col("missing") - 1, F.lit(piece).cast("bigint"))).alias("from"))
    copies = F.least(F.col("missing") - F.col("from"), F.lit(piece)).cast("int")
    return pieces.select(F.lit(None).cast("string").alias("key"), "value",
                         F.explode(F.array_repeat(F.lit(0), copies)).alias("copy")).drop("copy")


def blocklist_ranges(blocklist: DataFrame) -> DataFrame:
    """The IPv4 ranges that entries list, as ``bits`` and ``prefix``: the number that its first bits make.

    An entry is a first octet, an address or a range like ``95.0.0.0/8``, however
    padded. Other entries list nothing.
    """
    entry = F.regexp_replace("first_octet", r"\A[\x00-\x20]+|[\x00-\x20]+\z", "")
    parts = F.split(F.when(entry.rlike(rf"\A{BYTE}\z"), F.concat(entry, F.lit(".0.0.0/8"))).otherwise(entry), "/")
    bits = (F.when(F.size(parts) == 1, F.lit(32))
            .when((F.size(parts) == 2) & parts[1].rlike(r"\A0*(?:3[0-2]|[12]?[0-9])\z"), parts[1].try_cast("int")))
    found = blocklist.select(bits.alias("bits"), ipv4_number(parts[0]).alias("number"))
    return found.dropna().select("bits", F.expr("shiftright(number, 32 - bits)").alias("prefix")).distinct()


def missed_blocklist_alerts(flagged: DataFrame, blocklist: DataFrame) -> DataFrame:
    """Fraud alerts for clients that the blocklist means but, compared as text, does not match.

    ``flagged`` has ``ip`` and ``first_octet``. The ranges are looked up once for
    each distinct client, and at most once for each of the 33 prefix lengths.
    """
    octets = blocklist.select("first_octet").dropna().distinct()
    unmatched = (flagged.where(F.col("first_octet").isNotNull()).join(octets, "first_octet", "left_anti")
                 .withColumn("number", ipv4_number(without_comma(F.col("ip")))).where(F.col("number").isNotNull()))
    ranges = blocklist_ranges(blocklist)
    lengths = sorted(r.bits for r in ranges.select("bits").distinct().collect())
    clients = unmatched.select("ip", "number").distinct().select(
        "ip", "number", F.explode(F.array(*map(F.lit, lengths)).cast("array<int>")).alias("bits"))
    listed = clients.withColumn("prefix", F.expr("shiftright(number, 32 - bits)")).join(
        ranges, ["bits", "prefix"], "left_semi").select("ip").distinct()
    missed = unmatched.join(listed, "ip", "left_semi").withColumn("address", ipv4_text(F.col("number")))
    return fraud_alerts(missed.withColumn("is_fraud", F.lit(True)))

"""Screening one micro-batch: keys, fraud flags and exact lateness, copies dropped.

Lateness follows the order of each topic partition, as for stored records (see
:mod:`logscreen.operators.lateness`). What earlier batches held is known from
ranges of offsets (:mod:`logscreen.streaming.offsets`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logscreen.operators.fraud import Scanner, flag_fraud
from logscreen.operators.keying import key_by_ip
from logscreen.operators.lateness import PARTITION_KEY, flag_late
from logscreen.sources.topic import decode_tokens
from logscreen.streaming.offsets import RANGE_SCHEMA, add_offsets, in_blocks, unseen
from logscreen.streaming.runs import read_batches, write_batch, write_state

_SLIM = ["topic", "partition", "offset", "ts", "ip", "first_octet", "is_fraud"]
SCREENED_SCHEMA = ("topic string, partition int, offset bigint, ts timestamp, ip string, "
                   "first_octet string, is_fraud boolean, window_start timestamp, "
                   "stream_time timestamp, is_late boolean")


def _flagged(landed: DataFrame, scanner: Scanner | None, blocklist: DataFrame | None) -> DataFrame:
    rows = flag_fraud(key_by_ip(decode_tokens(landed)), scanner).select(*_SLIM).distinct()
    if blocklist is None:
        return rows
    listed = blocklist.select("first_octet").distinct().withColumn("_listed", F.lit(True))
    return (rows.join(listed, "first_octet", "left")
            .withColumn("is_fraud", F.coalesce("_listed", F.lit(False))).select(*_SLIM))


def screen_batch(landed: DataFrame, batch_id: int, out_dir: str, window_seconds: int = 20,
                 grace_seconds: int = 0, scanner: Scanner | None = None,
                 blocklist: DataFrame | None = None) -> DataFrame:
    """Write and return the batch's screened records that no earlier batch held.

    ``window_start``, ``stream_time`` and ``is_late`` are null for records
    without an address. With ``blocklist``, the octets of that table replace
    the built-in list.
    """
    ranges_dir = f"{out_dir}/offset_ranges"
    ranges = read_batches(landed.sparkSession, ranges_dir, RANGE_SCHEMA, [batch_id - 1])
    new = unseen(_flagged(landed, scanner, blocklist), ranges).withColumn("_new", F.lit(True))
    # A range stands for its records: one with their latest time, at its last offset.
    seen = ranges.where("latest is not null").select(
        *PARTITION_KEY, F.col("last").alias("offset"), F.col("latest").alias("ts"), F.lit("").alias("ip"),
        F.lit(None).cast("string").alias("first_octet"), F.lit(False).alias("is_fraud"), F.lit(False).alias("_new"))
    # Lateness and the ranges both go through blocks of offsets in order, so the rows are dealt out and sorted once.
    rows = in_blocks(new.unionByName(seen)).persist()
    try:
        new = rows.where("_new")
        timed = flag_late(rows, window_seconds, grace_seconds).where("_new")
        screened = timed.unionByName(new.where(F.col("ip").isNull()), allowMissingColumns=True)
        columns = [c.split()[0] for c in SCREENED_SCHEMA.split(", ")]
        written = write_batch(screened.select(*columns), f"{out_dir}/screened", batch_id)
        write_state(add_offsets(ranges, new), ranges_dir, batch_id)
    finally:
        rows.unpersist()
    return written

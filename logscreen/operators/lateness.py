"""Exact lateness for tumbling windows (zero grace by default).

Each topic partition is read in offset order. A record's *stream time* is
the greatest record time seen before it in its partition (keyed records
only); the record is late when that stream time has reached the end of its
own window plus the grace period. Late records leave the window counts but
stay records.

A running maximum over a whole partition in offset order would put each
topic partition in one task. Instead offsets are cut into fixed blocks:

1. the maximum time of every block (a partial aggregate, tiny);
2. the running maximum of earlier blocks over that small table;
3. a running maximum inside each block, seeded with step 2.

No task holds more than one block, however the partitions are skewed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logscreen.functions.clock import window_start as window_start_of

PARTITION_KEY = ["topic", "partition"]
DEFAULT_BLOCK_OFFSETS = 1 << 16


def flag_late(keyed: DataFrame, window_seconds: int = 20, grace_seconds: int = 0,
              block_offsets: int = DEFAULT_BLOCK_OFFSETS) -> DataFrame:
    """Keyed records (non-null ``ip``) with ``window_start``, ``stream_time``, ``is_late``."""
    rows = (keyed.where(F.col("ip").isNotNull())
            .withColumn("window_start", window_start_of("ts", window_seconds))
            .withColumn("_block", F.expr(f"offset div {int(block_offsets)}")))
    block_key = PARTITION_KEY + ["_block"]

    block_max = rows.groupBy(*block_key).agg(F.max("ts").alias("_block_max"))
    earlier_blocks = (Window.partitionBy(*PARTITION_KEY).orderBy("_block")
                      .rowsBetween(Window.unboundedPreceding, -1))
    carry = block_max.select(*block_key, F.max("_block_max").over(earlier_blocks).alias("_carry"))

    earlier_in_block = (Window.partitionBy(*block_key).orderBy("offset")
                        .rowsBetween(Window.unboundedPreceding, -1))
    horizon = F.expr(f"INTERVAL {window_seconds + grace_seconds} SECONDS")
    # Every block of ``rows`` has a carry row, so an inner join keeps all rows.
    flagged = (rows.join(carry, block_key)
               .withColumn("stream_time",
                           F.greatest(F.col("_carry"), F.max("ts").over(earlier_in_block)))
               .withColumn("is_late", F.coalesce(
                   F.col("stream_time") >= F.col("window_start") + horizon, F.lit(False))))
    return flagged.drop("_block", "_carry")


def late_row_summary(late: DataFrame) -> DataFrame:
    """Per partition: keyed ``records``, ``late_records`` and ``max_delay_seconds``."""
    delay = F.when(F.col("is_late"),
                   (F.unix_micros("stream_time") - F.unix_micros("ts")) / F.lit(1_000_000.0))
    return late.groupBy("partition").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if("is_late").alias("late_records"),
        F.max(delay).alias("max_delay_seconds"),
    )

"""Per-client window counts kept current, one micro-batch at a time.

Each batch writes the counts it changes. To find earlier counts, a small index names
the batches that changed windows in each stretch of ten minutes. After a few
batches, the stretch's counts are folded into one copy, so a batch reads that copy and
a few later batches, however long the job has run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logscreen.functions.clock import window_start as window_start_of
from logscreen.operators.windows import WINDOW_KEY, counted_records, window_counts
from logscreen.streaming.runs import read_batches, write_batch, write_state

COUNT_UPDATE_SCHEMA = ("ip string, window_start timestamp, window_end timestamp, "
                       "requests bigint, ts timestamp")
INDEX_SCHEMA = "stretch timestamp, folded bigint, batches array<bigint>"
STRETCH_SECONDS = 600
# A stretch is folded by the batch that would be this many-th to follow its folded copy.
FOLD_AFTER = 8


def _stretch():
    return window_start_of("window_start", STRETCH_SECONDS).alias("stretch")


def count_batch(screened: DataFrame, batch_id: int, out_dir: str, window_seconds: int = 20) -> DataFrame:
    """Write and return the new count of each client window that the batch's records touch.

    No window expires, so a partition may lag by any time.
    """
    spark = screened.sparkSession
    updates_dir, folded_dir, index_dir = (f"{out_dir}/window_{name}" for name in ("updates", "folded", "index"))
    added = window_counts(counted_records(screened), window_seconds)
    index = read_batches(spark, index_dir, INDEX_SCHEMA, [batch_id - 1])
    touched = index.join(added.select(_stretch()).distinct(), "stretch", "left_semi").persist()
    try:
        folded, later, folds = touched.agg(
            F.collect_set("folded"), F.array_distinct(F.flatten(F.collect_set("batches"))),
            F.count_if(F.size("batches") >= FOLD_AFTER - 1)).first()
        earlier = (read_batches(spark, folded_dir, COUNT_UPDATE_SCHEMA, folded)
                   .unionByName(read_batches(spark, updates_dir, COUNT_UPDATE_SCHEMA, later)))
        before = earlier.groupBy(*WINDOW_KEY).agg(F.max("requests").alias("_before"))
        written = write_batch(added.join(before, WINDOW_KEY, "left").select(
            *WINDOW_KEY, "window_end",
            (F.col("requests") + F.coalesce("_before", F.lit(0))).alias("requests"), "ts"), updates_dir, batch_id)
        if folds:
            full = touched.where(F.size("batches") >= FOLD_AFTER - 1).select("stretch")
            counts = (earlier.unionByName(written).withColumn("stretch", _stretch()).join(full, "stretch", "left_semi")
                      .groupBy(*WINDOW_KEY).agg(*[F.max(c).alias(c) for c in ("window_end", "requests", "ts")]))
            write_batch(counts, folded_dir, batch_id)
    finally:
        touched.unpersist()
    # The written counts have the same windows as the batch's records, in fewer rows.
    batch = written.select(_stretch()).distinct().select(
        "stretch", F.lit(None).cast("bigint").alias("folded"), F.array(F.lit(batch_id).cast("bigint")).alias("batches"))
    index = index.unionByName(batch).groupBy("stretch").agg(
        F.max("folded").alias("folded"), F.flatten(F.collect_list("batches")).alias("batches"))
    full = F.size("batches") >= FOLD_AFTER
    write_state(index.select("stretch", F.when(full, F.lit(batch_id)).otherwise(F.col("folded")).cast("bigint").alias("folded"),
                             F.when(full, F.array().cast("array<bigint>")).otherwise(F.col("batches")).alias("batches")),
                index_dir, batch_id)
    return written


def final_counts(updates: DataFrame) -> DataFrame:
    """The last emitted count of each window (counts only grow)."""
    return (updates.groupBy("ip", "window_start")
            .agg(F.max("window_end").alias("window_end"), F.max("requests").alias("requests")))

"""Publishing landed log files to the log topic as landings arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logscreen.sources.files import lines_of
from logscreen.sources.sinks import KafkaTopic, publish_files
from logscreen.streaming.runs import finished_batches, newest_batch, once, read_batches, write_batch

PUBLISHED_SCHEMA = ("path string, file_modified_at timestamp, line_no bigint, "
                    "key string, value string")
LANDING = ["path", "file_modified_at"]
LANDING_SCHEMA = "path string, file_modified_at timestamp, batch bigint"
# The lists of landings are folded together once in this many batches.
FOLD_EVERY = 100


def publish_batch(landed: DataFrame, batch_id: int, out_dir: str, topic: KafkaTopic | None = None) -> DataFrame:
    """Publish the batch's lines that are not published yet, key null, in order within each landing.

    ``landed`` holds lines, or only the ``path`` of new files. A landing is one
    ``(path, file_modified_at)``; a later landing of the same path is published as
    well, and so is one that arrives late. The ``published`` table is written first, its
    rows range-partitioned, so no landing has to fit one task. ``topic`` then gets
    the batch from that table, and gets it again if the job stops while sending.
    """
    spark = landed.sparkSession
    lines = landed if "value" in landed.columns else lines_of(landed)
    published_dir, landings_dir, folded_dir = (f"{out_dir}/{name}" for name in ("published", "landings", "all_landings"))
    folded = newest_batch(spark, folded_dir)
    later = [b for b in finished_batches(spark, landings_dir, since=0 if folded is None else folded + 1) if b < batch_id]
    landings = (read_batches(spark, folded_dir, LANDING_SCHEMA, [] if folded is None else [folded])
                .unionByName(read_batches(spark, landings_dir, LANDING_SCHEMA, later)))
    again = landings.join(lines.select(*LANDING).distinct(), LANDING, "left_semi").select("batch").distinct().collect()
    published = read_batches(spark, published_dir, PUBLISHED_SCHEMA, [row.batch for row in again if row.batch != batch_id])
    key = [*LANDING, "line_no"]
    new = (lines.select(*key, F.lit(None).cast("string").alias("key"), "value").distinct()
           .join(published.select(*key), key, "left_anti"))
    n = max(1, spark.sparkContext.defaultParallelism)
    written = write_batch(new.repartitionByRange(n, *key).sortWithinPartitions(*key), published_dir, batch_id)
    own = write_batch(written.select(*LANDING).distinct().withColumn("batch", F.lit(batch_id).cast("bigint")),
                      landings_dir, batch_id)
    if batch_id % FOLD_EVERY == FOLD_EVERY - 1 and folded != batch_id:
        write_batch(landings.unionByName(own), folded_dir, batch_id)
    if topic:
        once(spark, f"{out_dir}/sent", batch_id, lambda _: publish_files(written, topic))
    return written

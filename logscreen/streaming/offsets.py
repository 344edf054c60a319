"""Which offsets a live job has screened, kept as ranges.

A range holds consecutive offsets of one topic partition and the latest record time
among them. New records never lie inside one, so the ranges alone tell which
records of a batch are new and how late those are. No earlier record is read again,
in whatever order files arrive. There is one range for each partition, and one more
for each gap in its offsets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logscreen.operators.lateness import DEFAULT_BLOCK_OFFSETS, PARTITION_KEY

RANGE_SCHEMA = "topic string, partition int, first bigint, last bigint, latest timestamp"
_BLOCK = f"offset div {DEFAULT_BLOCK_OFFSETS}"


def unseen(records: DataFrame, ranges: DataFrame) -> DataFrame:
    """The records whose offset is in no range. Ranges are first matched with blocks of offsets."""
    records = records.withColumn("_block", F.expr(_BLOCK))
    start = F.col("_block") * DEFAULT_BLOCK_OFFSETS
    touched = (records.select(*PARTITION_KEY, "_block").distinct().join(ranges, PARTITION_KEY)
               .where((F.col("first") < start + DEFAULT_BLOCK_OFFSETS) & (F.col("last") >= start))
               .select(*[F.col(c).alias(f"seen_{c}") for c in [*PARTITION_KEY, "_block"]], "first", "last"))
    same = [F.col(c) == F.col(f"seen_{c}") for c in [*PARTITION_KEY, "_block"]]
    return records.join(touched, [*same, F.col("offset").between(F.col("first"), F.col("last"))],
                        "left_anti").drop("_block")


def in_blocks(records: DataFrame) -> DataFrame:
    """The records with each block of offsets in one task, in order of offset."""
    block = [*PARTITION_KEY, F.expr(_BLOCK)]
    return records.repartition(*block).sortWithinPartitions(*block, "offset")


def add_offsets(ranges: DataFrame, records: DataFrame) -> DataFrame:
    """The ranges with these records' offsets; neighbouring ranges become one."""
    in_block = Window.partitionBy(*PARTITION_KEY, "_block").orderBy("offset")
    keyed_time = F.when(F.col("ip").isNotNull(), F.col("ts"))
    added = (records.withColumn("_block", F.expr(_BLOCK)).withColumn("_run", F.col("offset") - F.row_number().over(in_block))
             .groupBy(*PARTITION_KEY, "_block", "_run")
             .agg(F.min("offset").alias("first"), F.max("offset").alias("last"), F.max(keyed_time).alias("latest")))
    in_order = Window.partitionBy(*PARTITION_KEY).orderBy("first")
    begins = F.coalesce(F.col("first") > F.lag("last").over(in_order) + 1, F.lit(True)).cast("int")
    return (ranges.unionByName(added.drop("_block", "_run")).withColumn("_begins", begins)
            .withColumn("_run", F.sum("_begins").over(in_order)).groupBy(*PARTITION_KEY, "_run")
            .agg(F.min("first").alias("first"), F.max("last").alias("last"), F.max("latest").alias("latest"))
            .drop("_run"))

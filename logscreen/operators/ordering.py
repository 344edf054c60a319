"""Positions in a total order, computed without a single-task sort.

A window with ``orderBy`` and no ``partitionBy`` moves every row to one
task. :func:`number_in_order` instead range-partitions on the full ordering
key (unique, so hot leading values still spread out), sorts each range,
counts the ranges, and adds each range's starting position to the row's
index inside its range.

The ranged rows are written once (with their range and index) so that the
counts and the numbering see the same range boundaries.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logscreen.operators.shared import checkpoint_dir


def materialize(df: DataFrame) -> DataFrame:
    """Write a DataFrame to a fresh folder under the checkpoint folder and read it back.

    Later branches then read the written Parquet rows (columnar, compressed,
    pruned to the columns each branch needs) instead of recomputing them,
    the lineage is cut, and a lost executor costs a re-read, not a
    recomputation.
    """
    spark = df.sparkSession
    path = f"{checkpoint_dir(spark).rstrip('/')}/logscreen-tables/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.parquet(path)


#: Rows that one range should not exceed.
RANGE_ROWS = 4_000_000


def ranges_for(rows: int, spark: SparkSession, range_rows: int | None = None) -> int:
    """Ranges for at most this many rows: as many as shuffle partitions, more for large tables."""
    return max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-rows // (range_rows or RANGE_ROWS)))


def _ranges(df: DataFrame, num_ranges: int | None) -> int:
    return num_ranges or ranges_for(0, df.sparkSession)


def number_in_order(df: DataFrame, order_by: list, name: str,
                    num_ranges: int | None = None) -> DataFrame:
    """Add ``name``: the 1-based position of each row in ``order_by`` order.

    ``order_by`` must identify rows uniquely (ties would be numbered in an
    arbitrary order). Only a table of one row per range meets on the driver
    side; it is broadcast back, its size bounded by ``num_ranges``.
    """
    ranged = (df.repartitionByRange(_ranges(df, num_ranges), *order_by)
              .sortWithinPartitions(*order_by)
              .withColumn("_range", F.spark_partition_id())
              # Row index inside the range: the id's low 33 bits count rows in
              # partition order, which is the sort order here.
              .withColumn("_index", F.monotonically_increasing_id()
                          - F.shiftleft(F.col("_range").cast("bigint"), 33)))
    ranged = materialize(ranged)
    sizes = ranged.groupBy("_range").agg(F.count(F.lit(1)).alias("_size"))
    starts = sizes.select(
        "_range",
        F.coalesce(F.sum("_size").over(Window.orderBy("_range")
                                       .rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)).alias("_start"))
    return (ranged.join(F.broadcast(starts), "_range")
            .withColumn(name, (F.col("_start") + F.col("_index") + 1).cast("bigint"))
            .drop("_range", "_index", "_start"))


def running_sum(df: DataFrame, order_by: list, value: str, name: str,
                num_ranges: int | None = None) -> DataFrame:
    """Add ``name``: the sum of ``value`` over all rows up to this one in ``order_by`` order.

    Like :func:`number_in_order`, rows are range-partitioned on the (unique)
    ordering key. Each range's total is prefixed over the small table of
    range totals, and a window partitioned by range adds the running sum
    inside it, so no task holds more than one range.
    """
    ranged = (df.repartitionByRange(_ranges(df, num_ranges), *order_by)
              .withColumn("_range", F.spark_partition_id()))
    ranged = materialize(ranged)
    totals = ranged.groupBy("_range").agg(F.sum(value).alias("_total"))
    starts = totals.select(
        "_range",
        F.coalesce(F.sum("_total").over(Window.orderBy("_range")
                                        .rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)).alias("_start"))
    within = (Window.partitionBy("_range").orderBy(*order_by)
              .rowsBetween(Window.unboundedPreceding, 0))
    return (ranged.join(F.broadcast(starts), "_range")
            .withColumn(name, F.col("_start") + F.sum(value).over(within))
            .drop("_range", "_start"))


def position_in_group(df: DataFrame, group: list, order_by: list, name: str, num_ranges: int | None = None,
                      save: Callable[[DataFrame], DataFrame] = materialize) -> DataFrame:
    """Add ``name``: the 1-based position of each row in its group, in ``order_by`` order.

    Rows are range-partitioned on group and order, so a group with very many rows
    spreads over several tasks. Only the group that a range begins with can have rows
    before it; those counts, at most one for each range, are broadcast. ``save``
    writes the ranged rows once.
    """
    ranged = save(df.repartitionByRange(_ranges(df, num_ranges), *group, *order_by)
                  .withColumn("_range", F.spark_partition_id()))
    earlier = Window.partitionBy(*group).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = (ranged.groupBy(*group, "_range").agg(F.count(F.lit(1)).alias("_size"))
              .withColumn("_start", F.sum("_size").over(earlier)).where("_start is not null").drop("_size"))
    within = Window.partitionBy(*group, "_range").orderBy(*order_by)
    return (ranged.join(F.broadcast(starts), [*group, "_range"], "left")
            .withColumn(name, (F.coalesce("_start", F.lit(0)) + F.row_number().over(within)).cast("bigint"))
            .drop("_range", "_start"))

"""Deal documents into shards of nearly equal bytes, keeping equal texts together.

Karmarkar-Karp differencing: a partial partition holds a sum for each shard.
The two with the largest spread are combined, the fullest shard of one with the
emptiest of the other, until one is left. Every task combines its own groups of
texts this way. What it is left with is again a partial partition, so these are
combined by the same steps, level by level.
"""

from __future__ import annotations

import heapq

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logscreen.operators.shared import SharedTables

#: What each document takes besides its text.
ROW_BYTES = 16
#: Partial partitions combined at a time.
CHUNK = 20_000
#: Documents numbered by one task.
NUMBERED_ROWS = 20_000


def combine(partials: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Combine partial partitions ``(n, shards)``.

    Returns each one's new shard for each of its shards, and the sums.
    """
    n, shards = partials.shape
    sums = {i: own for i, own in enumerate(partials)}
    heap = [(int(own.min()) - int(own.max()), i) for i, own in sums.items()]
    heapq.heapify(heap)
    steps = []
    while len(heap) > 1:
        (_, a), (_, b) = heapq.heappop(heap), heapq.heappop(heap)
        down, up = np.argsort(-sums[a], kind="stable"), np.argsort(sums[b], kind="stable")
        made = sums.pop(a)[down] + sums.pop(b)[up]
        steps.append((a, b, down, up))
        sums[n + len(steps) - 1] = made
        heapq.heappush(heap, (int(made.min()) - int(made.max()), n + len(steps) - 1))
    (top, total), = sums.items()
    places = np.empty((n + len(steps), shards), np.int32)
    places[top] = np.arange(shards)
    for i in range(len(steps) - 1, -1, -1):
        a, b, down, up = steps[i]
        places[a, down] = places[b, up] = places[n + i]
    return places[:n], total


def _combined_rows(shards: int):
    def chunk(items, sums, number):
        partials = np.zeros((len(sums), shards), np.int64)
        for row, own in enumerate(sums):
            partials[row, :len(own)] = own
        places, total = combine(partials)
        name = (TaskContext.get().partitionId() << 32) + number
        return pa.RecordBatch.from_arrays(
            [pa.array(items, pa.int64()), pa.array([name] * len(items), pa.int64()),
             pa.array([p[:len(s)] for p, s in zip(places, sums)], pa.list_(pa.int32())),
             pa.array([total] + [None] * (len(items) - 1), pa.list_(pa.int64()))],
            ["item", "chunk", "places", "total"])

    def run(batches):
        items, sums, number = [], [], 0
        for batch in batches:
            items += batch.column("item").to_pylist()
            sums += batch.column("sums").to_pylist()
            while len(items) >= CHUNK:
                yield chunk(items[:CHUNK], sums[:CHUNK], number)
                items, sums, number = items[CHUNK:], sums[CHUNK:], number + 1
        if items:
            yield chunk(items, sums, number)
    return run


def _placed(partials: DataFrame, shards: int, tables: SharedTables) -> DataFrame:
    """The final shard of each shard of each partial partition: ``(item, places)``."""
    placed = tables.save(partials.mapInArrow(
        _combined_rows(shards), "item long, chunk long, places array<int>, total array<long>"))
    chunks = placed.where("total is not null").select(F.col("chunk").alias("item"),
                                                      F.col("total").alias("sums"))
    count = chunks.count()
    if count <= 1:
        return placed.select("item", "places")
    above = _placed(chunks.repartition(-(-count // CHUNK)), shards, tables)
    above = above.select(F.col("item").alias("chunk"), F.col("places").alias("above"))
    return (placed.join(above, "chunk")
            .select("item", F.transform("places", lambda p: F.get("above", p)).alias("places")))


def balance_shards(documents: DataFrame, shards: int = 40, id_column: str = "doc_id",
                   text_column: str = "text") -> DataFrame:
    """A shard and a place in it for each document: ``(id, size, text_crc32, shard, slot)``.

    A document's size is its UTF-8 bytes plus 16; shards get nearly equal sums.
    Equal texts always share a shard, so a text whose copies outweigh a fair share
    fills one of its own. Null texts count as empty. Slots run from 0 without
    gaps. Rows that repeat an id each get a slot. Other columns are ignored.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    with SharedTables(documents.sparkSession) as tables:
        rows = tables.save(documents.select(
            F.col(id_column).alias("id"), (F.octet_length(text) + ROW_BYTES).cast("long").alias("size"),
            F.crc32(text.cast("binary")).alias("text_crc32"), F.xxhash64(text).alias("item")))
        groups = rows.groupBy("item").agg(F.array(F.sum("size")).alias("sums"))
        places = _placed(groups, shards, tables).select("item", F.get("places", F.lit(0)).alias("shard"))
        blocks = rows.count() // (shards * NUMBERED_ROWS) + 1
        rows = tables.save(rows.join(places, "item").drop("item")
                           .withColumn("block", F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int")))
        before = Window.partitionBy("shard").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
        starts = (rows.groupBy("shard", "block").agg(F.count("*").alias("n"))
                  .select("shard", "block", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start")))
        inside = F.row_number().over(Window.partitionBy("shard", "block").orderBy("id")) - 1
        return (rows.withColumn("inside", inside).join(starts, ["shard", "block"])
                .select(F.col("id").alias(id_column), "size", "text_crc32", "shard",
                        (F.col("start") + F.col("inside")).alias("slot")).checkpoint())

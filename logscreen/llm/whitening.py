"""Whiten vectors: uncorrelated components of unit variance, by distributed block matrices.

Vectors are rounded to whole steps of 1/64, so sums and deviations are exact. The
centred rows form a :class:`BlockMatrix`. Its transpose times itself gives the scatter
matrix, whose eigenvectors are found on the driver (its size is that of one vector,
squared), and a second product projects the rows.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.mllib.linalg import DenseMatrix
from pyspark.mllib.linalg.distributed import BlockMatrix
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logscreen.llm.workers import releasing
from logscreen.operators.shared import SharedTables

STEPS = 64
SHIFT = 1_000_000
COMPONENTS = 16
#: Numbers in one block of rows, and blocks multiplied by one task.
BLOCK_NUMBERS = 1 << 16
TASK_BLOCKS = 32
_LOW = (1 << 31) - 1


def _vectors(batch: pa.RecordBatch, width: int) -> np.ndarray:
    return batch.column("x").flatten().to_numpy().reshape(-1, width)


def _sum_rows(width: int):
    """Each task's sums, upper and lower halves apart so that they fit 64 bits."""
    def run(batches):
        high, low, rows = np.zeros(width, np.int64), np.zeros(width, np.int64), 0
        for batch in batches:
            x = _vectors(batch, width)
            high, low, rows = high + (x >> 31).sum(axis=0), low + (x & _LOW).sum(axis=0), rows + len(x)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.arange(width, dtype=np.int32)), pa.array(high), pa.array(low), pa.array([rows] * width)],
            ["at", "high", "low", "rows"])
    return run


def _deviations(x: np.ndarray, n: int, whole: np.ndarray, rest: np.ndarray) -> pa.Array:
    """The exact squared distance from the mean, times n squared; null beyond 64 bits."""
    with np.errstate(over="ignore"):
        steps = (x - whole) * n - rest
        exact = (steps * steps).sum(axis=1)
    about = (((x - whole) * float(n) - rest) ** 2).sum(axis=1)
    return pa.array(exact, mask=about > 9.22e18)


def _block_rows(n: int, whole: np.ndarray, rest: np.ndarray, height: int):
    """Centred rows in blocks of one height, the last of a task filled up with zeros."""
    width = len(whole)

    def run(batches):
        task, number = TaskContext.get().partitionId(), 0
        for batch in batches:
            for first in range(0, len(batch), height):
                part = batch.slice(first, height)
                x = _vectors(part, width)
                block = np.zeros((height, width))
                block[:len(x)] = (x - whole) - rest / n
                lists = [pa.ListArray.from_arrays(pa.array([0, len(x)], pa.int32()), column)
                         for column in (part.column("id"), _deviations(x, n, whole, rest))]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([task], pa.int32()), pa.array([number], pa.int32()), *lists,
                     pa.array([block.tobytes()], pa.binary())], ["task", "number", "ids", "deviations", "numbers"])
                number += 1
    return run


def _numbered(blocks: DataFrame) -> DataFrame:
    """Blocks with ``block``, their number from 0. One row for each task that wrote some sets the starts."""
    earlier = Window.orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    starts = blocks.groupBy("task").agg(F.count("*").alias("n")).select(
        "task", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("start"))
    return blocks.join(starts, "task").withColumn("block", (F.col("start") + F.col("number")).cast("int"))


def _matrix(blocks: DataFrame, height: int, width: int) -> BlockMatrix:
    rows = blocks.select("block", "numbers").rdd.map(lambda row: (
        (row.block, 0), DenseMatrix(height, width, np.frombuffer(row.numbers), isTransposed=True)))
    return BlockMatrix(rows, height, width)


def _squared(matrix: BlockMatrix) -> np.ndarray:
    """The transpose times the matrix. Its rows are split over tasks, whose products are summed.

    Python's ``multiply`` lacks the number of splits, so the JVM method is called.
    """
    splits = matrix.numRows() // matrix.rowsPerBlock // TASK_BLOCKS + 1
    product = matrix.transpose()._java_matrix_wrapper.call(
        "multiply", matrix._java_matrix_wrapper._java_model, splits)
    return BlockMatrix(product, matrix.colsPerBlock, matrix.colsPerBlock).toLocalMatrix().toArray()


def _projected(matrix: BlockMatrix, axes: np.ndarray) -> BlockMatrix:
    local = DenseMatrix(*axes.shape, axes.ravel(order="F"))
    rows = matrix.blocks.context.parallelize([((0, 0), local)], 1)
    return matrix.multiply(BlockMatrix(rows, *axes.shape))


def _component_rows(batches):
    for batch in batches:
        for ids, deviations, numbers in zip(*(batch.column(c) for c in ("ids", "deviations", "whitened"))):
            values = np.frombuffer(numbers.as_py())
            count = len(values) // batch.column("height")[0].as_py()
            rows = pa.array(np.repeat(np.arange(len(ids)), count))
            yield pa.RecordBatch.from_arrays(
                [ids.values.take(rows), pa.array(np.tile(np.arange(1, count + 1, dtype=np.int32), len(ids))),
                 deviations.values.take(rows), pa.array(values[:len(rows)])],
                ["id", "component", "deviation", "whitened"])


def whiten(vectors: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding",
           components: int = COMPONENTS) -> DataFrame:
    """Each vector's strongest components: ``(id, component, n, deviation, whitened, explained, identity_error)``.

    The axes come from the ``n`` distinct vectors; repeated rows are projected each.
    ``deviation`` is the exact squared distance from the mean in steps, times ``n``
    squared (null beyond 64 bits), ``explained`` the component's share of the variance,
    and ``identity_error`` how far the covariance of the distinct whitened vectors is
    from the identity. Directions without variance have no component, so equal vectors
    give no rows. Vectors that are null, hold null or non-finite numbers or ones beyond
    2**55, or differ in length from most others take no part. Other columns are ignored.
    """
    fine = F.forall("vector", lambda c: c.isNotNull() & (F.abs(c) < 2.0 ** 55))
    rows = vectors.select(F.col(id_column).alias("id"), F.col(vector_column).cast("array<double>").alias("vector"))
    rows = rows.where(F.col("vector").isNotNull() & fine & (F.size("vector") > 0)).select(
        "id", F.transform("vector", lambda c: F.floor(c * STEPS).cast("long") + SHIFT).alias("x"))
    kind = rows.schema["id"].dataType.simpleString()
    with SharedTables(vectors.sparkSession) as tables:
        rows = tables.save(rows)
        usual = rows.groupBy(F.size("x").alias("width")).count().orderBy(F.desc("count"), "width").first()
        width = usual.width if usual else 1
        rows = rows.where(F.size("x") == width)
        fit = tables.save(rows.select("x").distinct())
        sums = (fit.mapInArrow(_sum_rows(width), "at int, high long, low long, rows long").groupBy("at")
                .agg(*(F.sum(c).alias(c) for c in ("high", "low", "rows"))).orderBy("at").collect())
        n = sums[0].rows if sums else 0
        totals = [(r.high << 31) + r.low for r in sums]
        whole, rest = (np.array([part(t, n) for t in totals], np.int64) if n else np.zeros(width, np.int64)
                       for part in (lambda t, n: t // n, lambda t, n: t % n))
        height = max(1, BLOCK_NUMBERS // width)

        def blocks(frame: DataFrame) -> DataFrame:
            made = frame.mapInArrow(releasing(_block_rows(max(n, 1), whole, rest, height)),
                                    f"task int, number int, ids array<{kind}>, deviations array<long>, numbers binary")
            return tables.save(_numbered(tables.save(made)))

        explained = []
        if n > 1:
            matrix = _matrix(blocks(fit.select(F.lit(None).cast(kind).alias("id"), "x")), height, width)
            sizes, directions = np.linalg.eigh(_squared(matrix) / n)
            order = [i for i in np.argsort(-sizes)[:components] if sizes[i] > width * 1e-13 * sizes.sum()]
            axes, explained = directions[:, order] / np.sqrt(sizes[order]), (sizes[order] / sizes.sum()).tolist()
        if not explained:
            return vectors.sparkSession.createDataFrame(
                [], f"{id_column} {kind}, component int, n long, deviation long, whitened double, "
                    "explained double, identity_error double")
        error = float(np.abs(_squared(_projected(matrix, axes)) / n - np.eye(len(explained))).max())
        every = blocks(rows)
        whitened = _projected(_matrix(every, height, width), axes).blocks.map(
            lambda block: (block[0][0], bytearray(block[1].toArray().tobytes()))).toDF("block int, whitened binary")
        shares = F.array(*map(F.lit, explained))
        return (every.join(whitened, "block").select("ids", "deviations", "whitened", F.lit(height).alias("height"))
                .mapInArrow(releasing(_component_rows), f"id {kind}, component int, deviation long, whitened double")
                .select(F.col("id").alias(id_column), "component", F.lit(n).cast("long").alias("n"), "deviation",
                        "whitened", shares[F.col("component") - 1].alias("explained"),
                        F.lit(error).alias("identity_error")).checkpoint())

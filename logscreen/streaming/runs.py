"""Where live jobs keep their outputs, and how each micro-batch is written once.

A table of a live job is a folder with one sub-folder for each attempt at a
micro-batch, and a mark for each finished attempt. Readers follow the marks, so
they never see a broken or repeated attempt.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from logscreen.operators.shared import checkpoint_dir

# Marks of this many batches share a folder, so finding one batch lists few files.
MARKS_IN_FOLDER = 1000

# Folders that this process wrote, the only ones it may remove.
_written_here: set[str] = set()


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of a job, under the session's checkpoint folder."""
    return f"{checkpoint_dir(spark).rstrip('/')}/streams/{name}-{uuid.uuid4().hex}"


def _file_system(spark: SparkSession, path: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def file_stream_path(spark: SparkSession, path: str) -> str:
    """A path that a file stream accepts: a single file becomes a pattern that only it matches."""
    files, found = _file_system(spark, path)
    if files.exists(found) and files.getFileStatus(found).isFile():
        return f"{path[:-1]}[{path[-1]}]"
    return path


def run_until_drained(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query and surface its failure, if any."""
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise error


def finished_batches(spark: SparkSession, base: str, batches: Iterable[int] | None = None,
                     since: int = 0) -> dict[int, str]:
    """The finished attempt of each batch under ``base`` from ``since`` on, or of the given batches only."""
    if batches is None:
        groups = {group for group in _mark_groups(spark, base) if group >= since // MARKS_IN_FOLDER}
    else:
        batches = set(batches)
        groups = {b // MARKS_IN_FOLDER for b in batches}
    if not groups:
        return {}
    files, pattern = _file_system(spark, f"{base}/_finished/{{{','.join(map(str, groups))}}}/*")
    names = sorted(status.getPath().getName() for status in files.globStatus(pattern) or [])
    found = {int(batch): attempt for batch, attempt in (name.split(".") for name in reversed(names))}
    return {b: a for b, a in found.items() if b >= since and (batches is None or b in batches)}


def _mark_groups(spark: SparkSession, base: str) -> list[int]:
    files, pattern = _file_system(spark, f"{base}/_finished/*")
    return [int(status.getPath().getName()) for status in files.globStatus(pattern) or []]


def newest_batch(spark: SparkSession, base: str) -> int | None:
    """The last finished batch under ``base``, found without listing the older ones."""
    newest = max(_mark_groups(spark, base), default=0) * MARKS_IN_FOLDER
    return max(finished_batches(spark, base, since=newest), default=None)


def _attempt_path(base: str, batch_id: int, attempt: str) -> str:
    return f"{base}/batch_id={batch_id}/attempt={attempt}"


def once(spark: SparkSession, base: str, batch_id: int, write: Callable[[str], None]) -> str:
    """Call ``write`` with a fresh folder unless this batch is finished; return the finished folder.

    The attempt is marked as finished after ``write`` returns.
    """
    attempt = finished_batches(spark, base, [batch_id]).get(batch_id)
    if attempt is None:
        attempt = uuid.uuid4().hex
        write(_attempt_path(base, batch_id, attempt))
        _written_here.add(_attempt_path(base, batch_id, attempt))
        files, mark = _file_system(spark, f"{base}/_finished/{batch_id // MARKS_IN_FOLDER}/{batch_id}.{attempt}")
        files.create(mark, False).close()
    return _attempt_path(base, batch_id, attempt)


def write_batch(df: DataFrame, base: str, batch_id: int) -> DataFrame:
    """Write one micro-batch's rows under ``base`` once, and return the written rows."""
    spark = df.sparkSession
    return spark.read.schema(df.schema).parquet(once(spark, base, batch_id, df.write.parquet))


def read_batches(spark: SparkSession, base: str, schema: str,
                 batches: Iterable[int] | None = None) -> DataFrame:
    """Rows written by :func:`write_batch` under ``base``: all finished batches, or the given ones."""
    paths = [_attempt_path(base, b, a) for b, a in finished_batches(spark, base, batches).items()]
    if paths:
        return spark.read.schema(schema).parquet(*paths)
    # A filter that is never true lets Spark drop the joins with these rows while planning.
    columns = StructType.fromDDL(schema).fields
    return spark.range(1).where(F.lit(False)).select(*[F.lit(None).cast(c.dataType).alias(c.name) for c in columns])


def write_state(df: DataFrame, base: str, batch_id: int) -> DataFrame:
    """Write a table that each batch replaces as a whole; ``read_batches`` finds it under its batch.

    A repeated batch needs the table of the batch before. Older ones are removed by
    the run that wrote them.
    """
    written = write_batch(df, base, batch_id)
    for old, attempt in finished_batches(df.sparkSession, base, [batch_id - 2]).items():
        path = _attempt_path(base, old, attempt)
        if path in _written_here:
            files, folder = _file_system(df.sparkSession, path)
            files.delete(folder, True)
            _written_here.discard(path)
    return written

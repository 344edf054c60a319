"""Intermediate tables that several branches read, and their removal.

A :class:`SharedTables` owns one fresh folder under the session's checkpoint
folder. Tables saved through it are written there as Parquet and read back, so
later branches read columnar rows instead of recomputing them and a lost
executor costs a re-read. :meth:`SharedTables.release` removes that folder and
nothing else.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder (``spark.checkpoint.dir``).

    A local session without one gets a fresh temporary folder; on a cluster
    the setting must name a shared folder.
    """
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        if not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder")
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="logscreen-checkpoints-"))
    return sc.getCheckpointDir()


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` computed once, its rows kept in the checkpoint folder and its lineage cut."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint()


class SharedTables:
    """Parquet tables in a folder of their own, until :meth:`release`."""

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self.folder = f"{checkpoint_dir(spark).rstrip('/')}/logscreen-tables/{uuid.uuid4().hex}"
        self._saved = 0

    def save(self, df: DataFrame) -> DataFrame:
        """Write ``df`` once and return the written table."""
        path = f"{self.folder}/{self._saved}"
        self._saved += 1
        df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def release(self) -> None:
        """Remove the tables saved here. DataFrames that read them stop working."""
        path = self.spark._jvm.org.apache.hadoop.fs.Path(self.folder)
        path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)
        self._saved = 0

    def __enter__(self) -> "SharedTables":
        return self

    def __exit__(self, *exc) -> None:
        self.release()

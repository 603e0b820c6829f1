"""A folder of batch-partitioned tables: the keyed, insert-only sink.

Each table lives in ``<root>/<table>/batch=<N>/``.  A job writing batch ``N``
overwrites only that folder and reads earlier state only from batches below
``N``, so re-running a batch (a retried task set, a replayed micro-batch, a
rerun after a crash) writes the same rows again and never counts twice.

Spark writes the file ``_SUCCESS`` into a folder once all its data is in place.
Only batches with that file are read, so a write that stopped half-way, even
during its commit, leaves nothing that counts as stored.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Optional

from pyspark.sql import DataFrame, SparkSession

from chirpcorpus.session import new_run_dir

COMMITTED = "_SUCCESS"


def hadoop_path(spark: SparkSession, path: str) -> tuple:
    """The path and the file system that holds it, shared or local."""
    found = spark._jvm.org.apache.hadoop.fs.Path(path)
    return found, found.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


class BatchStore:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def path(self, table: str, batch: Optional[int] = None) -> str:
        base = os.path.join(self.root, table)
        return base if batch is None else os.path.join(base, f"batch={batch}")

    def write(self, df: DataFrame, table: str, batch: int) -> None:
        """Replace batch ``batch`` of ``table`` with ``df``."""
        df.write.mode("overwrite").parquet(self.path(table, batch))

    def batches(self, table: str, before: Optional[int] = None) -> list:
        """Numbers of the committed batches of ``table`` (below ``before`` if given), ascending."""
        pattern, files = hadoop_path(self.spark, os.path.join(self.path(table), "batch=*", COMMITTED))
        folders = [f.getPath().getParent().getName() for f in files.globStatus(pattern) or ()]
        numbers = sorted(int(name.split("=")[1]) for name in folders)
        return numbers if before is None else [n for n in numbers if n < before]

    def read(self, table: str, before: Optional[int] = None) -> Optional[DataFrame]:
        """All committed batches of ``table`` (below ``before`` if given), or None."""
        return self._read(table, self.batches(table, before))

    def read_batch(self, table: str, batch: int) -> DataFrame:
        """The rows of one batch, without its number."""
        return self.spark.read.parquet(self.path(table, batch))

    def _read(self, table: str, numbers: list) -> Optional[DataFrame]:
        if not numbers:
            return None
        paths = [self.path(table, n) for n in numbers]
        return self.spark.read.option("basePath", self.path(table)).parquet(*paths)


@contextmanager
def scratch_store(spark: SparkSession, job: str) -> Iterator[BatchStore]:
    """A new store for intermediate tables of one job, removed when the job ends."""
    root = new_run_dir(spark, job)
    try:
        yield BatchStore(spark, root)
    finally:
        path, files = hadoop_path(spark, root)
        files.delete(path, True)


def write_table(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as table ``name`` in a new folder of the work folder, and read it back."""
    path = os.path.join(new_run_dir(df.sparkSession, name), name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)

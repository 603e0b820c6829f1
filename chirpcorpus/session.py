"""Session helpers: the shared work folder and recommended settings."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

#: Settings this library is designed for.  Adaptive execution re-plans joins
#: from runtime sizes, coalesces small shuffle partitions and splits skewed ones.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.shuffle.partitions": "200",
}


def work_dir(spark: SparkSession) -> str:
    """Folder for intermediate and output tables of this library's jobs.

    It is the cluster's shared checkpoint folder (``spark.checkpoint.dir`` or
    the context's checkpoint directory).  Only a local session without one gets
    a fresh folder of its own under the system temporary directory.
    """
    sc = spark.sparkContext
    path = sc.getCheckpointDir()
    if not path:
        path = spark.conf.get("spark.checkpoint.dir", None)
        if path:
            sc.setCheckpointDir(path)
    if not path:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder shared by all executors"
            )
        path = tempfile.mkdtemp(prefix="chirpcorpus-")
        sc.setCheckpointDir(path)
        path = sc.getCheckpointDir() or path
    return path


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh, unique folder for one run of ``job`` inside the work folder."""
    root = work_dir(spark)
    return os.path.join(root, "chirpcorpus", f"{job}-{uuid.uuid4().hex}")


def checkpoint(df: DataFrame) -> DataFrame:
    """Materialise ``df`` into the shared checkpoint folder and cut its lineage.

    Used where one intermediate result feeds several branches of a plan or
    several iterations, so it is computed once and a lost executor does not
    recompute it from the raw input.
    """
    work_dir(df.sparkSession)
    return df.checkpoint(eager=True)

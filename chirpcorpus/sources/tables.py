"""Readers for the landed input tables.

Every input is a Parquet table in one folder, one table per name:

* ``deliveries`` (seq, landed_at, value): one row per delivery of the keyword
  stream; ``value`` is the raw delivered text, normally one JSON message.
* ``archive_statuses`` (seq, user_id, fetched_at, value): statuses fetched by
  the timeline crawler, one row per fetch.
* ``known_profiles`` (user_id, screen_name, payload): the stored users.
* ``stored_timelines`` (post_id, user_id, created_at, payload): timeline
  statuses stored by earlier backfills.
* ``word_lines`` (line_id, list_name, line): raw lines of the word lists.
"""

from __future__ import annotations

import os

from pyspark.errors import PySparkAttributeError, PySparkNotImplementedError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DELIVERIES = "deliveries"
ARCHIVE = "archive_statuses"
PROFILES = "known_profiles"
TIMELINES = "stored_timelines"
WORD_LINES = "word_lines"


def table_path(root: str, name: str) -> str:
    """Path of table ``name`` in folder ``root``."""
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one Parquet table of the input folder."""
    return spark.read.parquet(table_path(root, name))


def spread(df: DataFrame) -> DataFrame:
    """``df``, spread round-robin over the session's cores if its scan has fewer splits.

    Raw JSON is decoded right after the scan, before any shuffle, so the
    scan's splits set the decode's parallelism.  Large inputs have many
    splits and are returned unchanged (no extra shuffle); a small input
    stored as one row group would otherwise decode on a single core.
    """
    try:
        target = df.sparkSession.sparkContext.defaultParallelism
        splits = df.rdd.getNumPartitions()
    except (PySparkAttributeError, PySparkNotImplementedError):
        # Sessions without the RDD API (such as Spark Connect) keep the scan as it is.
        return df
    return df if splits >= target else df.repartition(target)


def read_deliveries(spark: SparkSession, root: str) -> DataFrame:
    return spread(read_table(spark, root, DELIVERIES).select("seq", "landed_at", "value"))


def read_delivery_lines(spark: SparkSession, path: str) -> DataFrame:
    """Deliveries from files of JSON lines, each an object with ``seq`` and the raw ``value``."""
    lines = spark.read.schema("seq BIGINT, landed_at TIMESTAMP, value STRING").json(path)
    return spread(lines.where("seq is not null"))


def read_archive(spark: SparkSession, root: str) -> DataFrame:
    return spread(read_table(spark, root, ARCHIVE).select("seq", "user_id", "fetched_at", "value"))


def read_profiles(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, PROFILES).select("user_id", "screen_name", "payload")


def read_timelines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, TIMELINES).select("post_id", "user_id", "created_at", "payload")


def read_word_files(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of the word lists in ``folder``: a list is a text file ``<name>.txt`` or a folder ``<name>`` of text files."""
    path = F.replace(F.col("_metadata.file_path"), F.lit("%20"), F.lit(" "))
    name = F.regexp_extract(F.regexp_extract(path, r"([^/]+/[^/]+)$", 1), r"^(?:.*/(.*)\.txt$)?", 1)
    parent = F.regexp_extract(path, r"([^/]+)/[^/]+$", 1)
    files = spark.read.option("recursiveFileLookup", "true").text(folder)
    return files.select(F.when(parent == os.path.basename(folder.rstrip("/")), name).otherwise(parent).alias("list_name"), F.col("value").alias("line"))


def read_word_lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, WORD_LINES).select("line_id", "list_name", "line")

"""Shared pieces: reading document tables, word patterns and written intermediate tables."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chirpcorpus.session import new_run_dir
from chirpcorpus.sources.store import hadoop_path
from chirpcorpus.sources.tables import read_table

#: Runs of ASCII white space, which separate words.
WHITE_SPACE = r"[\x20\x09-\x0D]+"


def read_documents(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "documents")


#: Folders that :func:`written` made in the innermost :func:`temporary_tables` block.
_made = ContextVar("made", default=None)


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[None]:
    """Remove the intermediate tables that operators write in this block when it ends.

    Results read these tables until they are stored, so store them inside the block.
    """
    outer = _made.set([])
    try:
        yield
    finally:
        for made in _made.get():
            folder, files = hadoop_path(spark, made)
            files.delete(folder, True)
        _made.reset(outer)


def written(df: DataFrame, job: str) -> DataFrame:
    """``df`` written once to the shared work folder and read back.

    Later steps start from the files, so a lost executor costs only its own
    unfinished tasks, and a table that several steps read is computed once.
    """
    path = new_run_dir(df.sparkSession, job)
    if _made.get() is not None:
        _made.get().append(path)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


#: Most rows of a narrow table that are copied to every executor.
COPIED_ROWS = 500_000


def join_narrow(rows: DataFrame, narrow: DataFrame, keys, how: str = "inner") -> DataFrame:
    """Join wide rows with a written table of a few numbers per row.

    The narrow side is counted first.  It is copied to the executors while it
    is small, which spares moving the wide rows, and joined by key beyond that.
    """
    return rows.join(F.broadcast(narrow) if narrow.count() <= COPIED_ROWS else narrow, keys, how)


def text_or_empty(name: str = "text") -> Column:
    return F.coalesce(F.col(name), F.lit(""))


def words_between(text: Column, separator: str) -> Column:
    """The non-empty pieces of ``text`` between matches of ``separator``."""
    return F.array_remove(F.split(text, separator), "")


def uniform(hash_column: str) -> Column:
    """A 64-bit hash as a number in [0, 1)."""
    return F.shiftrightunsigned(hash_column, 11) / F.lit(float(1 << 53))


#: Rows numbered together in one sort.
SLICE_ROWS = 50_000


def numbered(rows: DataFrame, group: list, order: list, name: str) -> DataFrame:
    """Number rows from 0 within ``group`` in the order of (``slice``, ``order``).

    Column ``slice`` cuts each group into parts of bounded size, so a group of
    any size is numbered by many tasks.
    """
    keys = [*group, "slice"]
    before = Window.partitionBy(*group).orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = written(rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("n_slice")), "slice-counts").select(
        *keys, F.coalesce(F.sum("n_slice").over(before), F.lit(0)).alias("start")
    )
    within = Window.partitionBy(*keys).orderBy(*order)
    return (
        rows.join(starts, keys)
        .withColumn(name, F.col("start") + F.row_number().over(within) - 1)
        .drop("start", "slice")
    )

"""Tables cut into buckets by key, to which jobs add in commits and which merge themselves.

A commit writes what is new as one *run* per table: a folder with a file or more
for each bucket that has rows.  Rows of one key may then lie in several runs, and
each table says how they merge into one; merging some of them first changes
nothing.  Readers merge what they read, and a job that needs the stored state of
a few keys reads the buckets of those keys only.

Runs have levels.  Once a bucket has ``fan`` runs of one level, they are merged
into one of the next, so a bucket has few runs and a row is rewritten only as
often as the number of commits has digits in base ``fan``.

``commits/<number>.json`` lists the runs of every bucket after that commit and is
put in place by one rename, so all tables of a commit appear together or not at
all.  A commit number is applied once: repeating it, as a restarted stream does,
changes nothing.  One job writes at a time.  Files that no commit lists, left by
a stopped job or by merging, are not removed here.
"""

from __future__ import annotations

import json
import os
import uuid
from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from typing import NamedTuple, Optional

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from chirpcorpus.sources.store import hadoop_path


class KeyedTable(NamedTuple):
    """``key`` is the expression that deals a row to its bucket; ``merge`` makes one row of those of each key."""

    key: str
    merge: Callable[[DataFrame], DataFrame]


def keep_lowest(key: str, by: str) -> Callable[[DataFrame], DataFrame]:
    """Merge that keeps the row with the lowest ``by`` of each key."""

    def merge(rows: DataFrame) -> DataFrame:
        rest = [c for c in rows.columns if c != key]
        lowest = rows.groupBy(key).agg(F.min_by(F.struct(*rest), by).alias("row"))
        return lowest.select(key, "row.*").select(rows.columns)

    return merge


def keep_highest(key: str, by: str) -> Callable[[DataFrame], DataFrame]:
    """Merge that keeps the row with the highest ``by`` of each key."""

    def merge(rows: DataFrame) -> DataFrame:
        rest = [c for c in rows.columns if c != key]
        return rows.groupBy(key).agg(F.max_by(F.struct(*rest), by).alias("row")).select(key, "row.*").select(rows.columns)

    return merge


def add_up(keys: list, count: str) -> Callable[[DataFrame], DataFrame]:
    """Merge that adds ``count`` up over rows with equal ``keys``."""
    return lambda rows: rows.groupBy(*keys).agg(F.sum(count).cast("bigint").alias(count)).select(rows.columns)


def keep_all(rows: DataFrame) -> DataFrame:
    """Merge for rows that have a key of their own each."""
    return rows


class KeyedStore:
    def __init__(self, spark: SparkSession, root: str, tables: dict, buckets: int = 16, fan: int = 4):
        """``buckets`` holds for a new store; choose it so that a bucket is no more than a few hundred megabytes."""
        self.spark, self.root, self.tables, self.fan = spark, root, tables, fan
        self._new = {"number": -1, "buckets": buckets, "schemas": {}, "runs": {}, "notes": {}}

    def state(self) -> dict:
        """What the last commit lists."""
        folder, files = hadoop_path(self.spark, os.path.join(self.root, "commits"))
        names = [f.getPath().getName() for f in files.listStatus(folder)] if files.exists(folder) else []
        numbers = [int(n[: -len(".json")]) for n in names if n.endswith(".json")]
        if not numbers:
            return json.loads(json.dumps(self._new))
        text = self.spark.read.text(os.path.join(self.root, "commits", f"{max(numbers)}.json"), wholetext=True)
        return json.loads(text.first()[0])

    def bucket(self, table: str, buckets: int) -> Column:
        return F.pmod(F.xxhash64(F.expr(self.tables[table].key)), F.lit(buckets)).cast("int")

    def read(
        self, table: str, touching: Optional[DataFrame] = None, columns: Optional[Sequence[str]] = None
    ) -> Optional[DataFrame]:
        """The merged rows of a table, or None while it has none.

        With ``touching``, only the buckets that hold keys of those rows are read.
        With ``columns``, only those are read and merged; they include the key and
        the column by which rows of one key are told apart.
        """
        return self._read(self.state(), table, touching, columns)

    def _read(
        self, state: dict, table: str, touching: Optional[DataFrame] = None, columns: Optional[Sequence[str]] = None
    ) -> Optional[DataFrame]:
        runs = state["runs"].get(table, {})
        if touching is not None and runs:
            found = touching.select(self.bucket(table, state["buckets"]).alias("bucket")).distinct().collect()
            runs = {str(row[0]): runs.get(str(row[0]), []) for row in found}
        rows = self._files(state, table, [(run, bucket) for bucket, listed in runs.items() for _, run in listed])
        # Merging makes one value of all columns, so those that nobody asked for are left out before it.
        rows = rows.select(*columns) if rows and columns else rows
        return self.tables[table].merge(rows) if rows and any(len(listed) > 1 for listed in runs.values()) else rows

    def _files(self, state: dict, table: str, parts: list) -> Optional[DataFrame]:
        if not parts:
            return None
        schema = StructType.fromJson(state["schemas"][table])
        return self.spark.read.schema(schema).parquet(
            *[os.path.join(self.root, "data", table, run, f"bucket={bucket}") for run, bucket in parts]
        )

    @contextmanager
    def commit(self, number: int) -> Iterator[Commit]:
        """A commit that tables are added to; it takes effect as a whole when the block ends without an error.

        Check :attr:`Commit.done` first: a number that was committed before is not applied again.
        """
        commit = Commit(self, number)
        yield commit
        if not commit.done:
            commit.publish()


class Commit:
    def __init__(self, store: KeyedStore, number: int):
        self.store, self.number = store, number
        self.before = store.state()
        self.state = json.loads(json.dumps(self.before))
        self.done = number <= self.before["number"]

    def stored(
        self, table: str, touching: Optional[DataFrame] = None, columns: Optional[Sequence[str]] = None
    ) -> Optional[DataFrame]:
        """The table as it was before this commit, read as :meth:`KeyedStore.read` does."""
        return self.store._read(self.before, table, touching, columns)

    def add(self, table: str, rows: DataFrame) -> DataFrame:
        """Write ``rows``, one per key at most, as a run of ``table`` and read them back."""
        written = self._write(table, rows, 0)
        self.state["schemas"].setdefault(table, rows.schema.jsonValue())
        return self.store._files(self.state, table, written) or rows.limit(0)

    def _write(self, table: str, rows: DataFrame, level: int) -> list:
        run = f"{self.number}-{uuid.uuid4().hex}"
        path = os.path.join(self.store.root, "data", table, run)
        # The hint splits buckets that are too large for one task and unites small ones.
        placed = rows.withColumn("bucket", self.store.bucket(table, self.state["buckets"])).hint("rebalance", "bucket")
        # Sorted by key, so that a lookup skips the row groups of other keys.
        placed.sortWithinPartitions("bucket", F.expr(self.store.tables[table].key)).write.partitionBy("bucket").parquet(path)
        folder, files = hadoop_path(self.store.spark, path)
        names = [f.getPath().getName() for f in files.listStatus(folder)]
        buckets = [name.split("=")[1] for name in names if name.startswith("bucket=")]
        for bucket in buckets:
            self.state["runs"].setdefault(table, {}).setdefault(bucket, []).append([level, run])
        return [(run, bucket) for bucket in buckets]

    def _merge_full_levels(self, table: str) -> None:
        level = 0
        while any(at >= level for listed in self.state["runs"][table].values() for at, _ in listed):
            parts = defaultdict(list)
            for bucket, listed in self.state["runs"][table].items():
                same = [run for at, run in listed if at == level]
                if len(same) >= self.store.fan:
                    parts[bucket] = same
            if parts:
                rows = self.store._files(self.state, table, [(run, b) for b, runs in parts.items() for run in runs])
                for bucket, runs in parts.items():
                    listed = self.state["runs"][table][bucket]
                    listed[:] = [entry for entry in listed if entry[1] not in runs]
                self._write(table, self.store.tables[table].merge(rows), level + 1)
            level += 1

    def publish(self) -> None:
        for table in self.state["runs"]:
            self._merge_full_levels(table)
        self.state["number"] = self.number
        target, files = hadoop_path(self.store.spark, os.path.join(self.store.root, "commits", f"{self.number}.json"))
        draft, _ = hadoop_path(self.store.spark, os.path.join(self.store.root, "drafts", f"{self.number}-{uuid.uuid4().hex}"))
        files.mkdirs(target.getParent())
        out = files.create(draft)
        out.write(json.dumps(self.state).encode())
        out.close()
        if files.exists(target) or not files.rename(draft, target):
            raise RuntimeError(f"another job has made commit {self.number} of {self.store.root}")

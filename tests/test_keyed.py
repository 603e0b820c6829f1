"""Bucketed tables on made-up rows: merging, reading few buckets, repeated and stopped commits."""

from __future__ import annotations

import json
import os

import pytest
from pyspark.sql import functions as F

from chirpcorpus.sources.keyed import KeyedStore, KeyedTable, add_up, keep_highest, keep_lowest

TABLES = {
    "first": KeyedTable("k", keep_lowest("k", "seq")),
    "last": KeyedTable("k", keep_highest("k", "seq")),
    "count": KeyedTable("k", add_up(["k"], "n")),
}


def add(store, number, rows):
    df = store.spark.createDataFrame(rows, "k string, seq long, text string")
    with store.commit(number) as commit:
        if not commit.done:
            commit.add("first", TABLES["first"].merge(df))
            commit.add("last", TABLES["last"].merge(df))
            commit.add("count", df.groupBy("k").agg(F.count(F.lit(1)).alias("n")))


def rows_of(df):
    return sorted(map(tuple, df.collect()))


def test_commits_merge_and_repeat_without_effect(spark, tmp_path):
    store = KeyedStore(spark, str(tmp_path), TABLES, buckets=5, fan=2)
    assert store.read("first") is None
    everything = []
    for number in range(7):
        rows = [(f"k{(number * 7 + i * i) % 23}", 100 * ((number * 3) % 7) + i, f"t{number}") for i in range(9)]
        everything += rows
        add(store, number, rows)
        add(store, number, rows)
    lowest, highest, counts = {}, {}, {}
    for k, seq, text in everything:
        lowest[k] = min(lowest.get(k, (seq, text)), (seq, text))
        highest[k] = max(highest.get(k, (seq, text)), (seq, text))
        counts[k] = counts.get(k, 0) + 1
    assert rows_of(store.read("first")) == sorted((k, *v) for k, v in lowest.items())
    assert rows_of(store.read("last")) == sorted((k, *v) for k, v in highest.items())
    assert rows_of(store.read("count")) == sorted(counts.items())
    # Seven commits leave a run for each binary digit of seven at most.
    assert max(len(runs) for runs in store.state()["runs"]["first"].values()) <= 3


def test_a_small_batch_reads_its_buckets_only(spark, tmp_path):
    store = KeyedStore(spark, str(tmp_path), TABLES, buckets=32)
    add(store, 0, [(f"k{i}", i, "t") for i in range(500)])
    few = spark.createDataFrame([("k3",), ("k4",)], "k string")
    touched = store.read("first", touching=few)
    assert {"k3", "k4"} <= {r["k"] for r in touched.collect()}
    assert len(touched.inputFiles()) <= 2 < 32 <= len(store.read("first").inputFiles())


def test_a_stopped_commit_leaves_no_trace(spark, tmp_path):
    store = KeyedStore(spark, str(tmp_path), TABLES)
    add(store, 0, [("a", 5, "t")])
    with pytest.raises(ValueError):
        with store.commit(1) as commit:
            commit.add("first", spark.createDataFrame([("a", 1, "u")], "k string, seq long, text string"))
            raise ValueError("stopped before the end")
    assert rows_of(store.read("first")) == [("a", 5, "t")]
    assert [json.loads(open(tmp_path / "commits" / n).read())["number"] for n in os.listdir(tmp_path / "commits") if n[0] != "."] == [0]


def test_merging_leaves_out_columns_that_are_not_asked_for(spark, tmp_path):
    store = KeyedStore(spark, str(tmp_path), TABLES, buckets=2)
    add(store, 0, [("a", 5, "late"), ("b", 1, "b")])
    add(store, 1, [("a", 2, "early")])
    found = store.read("first", columns=["k", "seq"])
    assert rows_of(found) == [("a", 2), ("b", 1)]
    assert "text" not in found._jdf.queryExecution().executedPlan().toString()

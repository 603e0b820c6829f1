"""Stored tables and word lists on made-up rows."""

import os

from chirpcorpus.functions.text import any_listed, is_listed
from chirpcorpus.plans.exports import TimelineStore, post_scan_by_day
from chirpcorpus.sources.store import COMMITTED, BatchStore, scratch_store


def test_only_committed_batches_are_read(spark, tmp_path):
    store = BatchStore(spark, str(tmp_path))
    assert store.read("t") is None and store.batches("t") == []
    for batch in (0, 1, 10):
        store.write(spark.range(batch + 1), "t", batch)
    assert store.batches("t") == [0, 1, 10] and store.batches("t", before=10) == [0, 1]
    os.remove(tmp_path / "t" / "batch=1" / COMMITTED)
    assert sorted(map(tuple, store.read("t", before=10).collect())) == [(0, 0)]


def test_scratch_tables_are_removed(spark):
    with scratch_store(spark, "scratch-test") as store:
        store.write(spark.range(3), "t", 0)
        assert store.read_batch("t", 0).count() == 3
    assert store.batches("t") == []


def test_backfill_stopped_during_its_commit_equals_one_run(spark, tmp_path):
    status = '{"id_str": "%d", "created_at": "x"}'
    archive = spark.createDataFrame([(i, f"u{i % 2}", status % i) for i in range(6)], "seq long, user_id string, value string")
    profiles = spark.createDataFrame([("u0",), ("u1",), ("u2",)], "user_id string")
    none = spark.createDataFrame([], "post_id string, user_id string, created_at string, payload string")
    store = TimelineStore(spark, none, str(tmp_path))
    store.run(archive, profiles, 0)
    # Data files are in place, but the commit did not end.
    os.remove(tmp_path / "timelines" / "batch=0" / COMMITTED)
    assert store.timelines().count() == 0
    report = store.run(archive, profiles, 1)
    assert sorted(map(tuple, report.collect())) == [("u0", 3), ("u1", 3), ("u2", 0)]
    assert store.timelines().count() == 6


def test_day_reaches_the_scan(spark, tmp_path):
    rows = spark.sql("select '1' post_id, timestamp_ntz'2019-03-03 00:00:00' created_at, 'a' author_id")
    rows.write.parquet(str(tmp_path / "posts"))
    found = post_scan_by_day(spark.read.parquet(str(tmp_path / "posts")), "2019-03-03")
    assert "GreaterThanOrEqual(created_at" in found._jdf.queryExecution().executedPlan().toString()
    assert found.count() == 1


def test_lists_of_any_length(spark):
    rows = spark.createDataFrame([("a", ["b", None]), (None, None), ("z", ["a", "z"])], "v string, vs array<string>")
    for terms in ((), ("a",), [f"t{i}" for i in range(60_000)] + ["a"]):
        got = [tuple(r) for r in rows.select(is_listed(rows.v, terms), any_listed(rows.vs, terms)).collect()]
        assert got == [("a" in terms, False), (False, False), (False, "a" in terms)]

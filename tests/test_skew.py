"""Heavy keys: salted joins equal plain joins, and salted plans give the same corpus."""

from __future__ import annotations

import duckdb
import pytest

import brute
from sample_tables import data_dir
from expected import Expected
from chirpcorpus.operators.skew import hot_keys, salted_join
from chirpcorpus.plans.ingest import Corpus, corpus_store, ingest_batch
from chirpcorpus.plans.inputs import Inputs
from chirpcorpus.session import new_run_dir


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_equals_plain_join(spark, how):
    # Made-up rows: key "hot" owns most rows; "none" has no partner; a null key.
    big = [("hot", i) for i in range(300)] + [("k1", 1), ("k2", 2), ("none", 3), (None, 4)]
    small = [("hot", "H"), ("k1", "A"), ("k2", "B"), ("k2", "B2"), ("extra", "X")]
    b = spark.createDataFrame(big, "key string, seq long")
    s = spark.createDataFrame(small, "key string, val string")
    hot = hot_keys(b, "key", min_rows=100, fraction=1.0)
    assert hot == ["hot"]
    got = sorted(map(tuple, salted_join(b, s, "key", how, "seq", hot, buckets=7).collect()), key=repr)
    want = sorted(map(tuple, b.join(s, "key", how).collect()), key=repr)
    assert got == want


def _expected(root):
    con = duckdb.connect()

    def rows(t):
        cur = con.execute(f"select * from '{root}/{t}.parquet'")
        names = [d[0] for d in cur.description]
        return [dict(zip(names, r)) for r in cur.fetchall()]

    words = rows("word_lines")
    return Expected(brute.Ingest(rows("deliveries"), words), words)


def test_corpus_with_salted_viral_post(spark):
    root = data_dir("sf0.01")
    exp = _expected(root)
    inp = Inputs(spark, root, hot_rows=50)
    assert inp.hot_posts, "the viral post should be detected as heavy"
    got = sorted(map(tuple, inp.corpus().collect()), key=repr)
    assert got == sorted(exp.ingest_corpus(), key=repr)


def test_batch_ingest_with_salted_counts(spark):
    root = data_dir("sf0.01")
    exp = _expected(root)
    inp = Inputs(spark, root)
    store = corpus_store(spark, new_run_dir(spark, "skew_ingest"))
    ingest_batch(spark, inp.deliveries, inp.rules, store, 0, hot_rows=20)
    got = sorted(map(tuple, Corpus(store).corpus().collect()), key=repr)
    assert got == sorted(exp.ingest_corpus(), key=repr)


def test_alerts_and_counts_equal_across_batch_splits(spark):
    from pyspark.sql import functions as F

    root = data_dir("sf0.01")
    inp = Inputs(spark, root)
    one = corpus_store(spark, new_run_dir(spark, "alerts_one"))
    ingest_batch(spark, inp.deliveries, inp.rules, one, 0, alert_at=5)
    lo, hi = inp.deliveries.agg(F.min("seq"), F.max("seq")).first()
    cuts = [lo, lo + (hi - lo) // 3, lo + 2 * (hi - lo) // 3, hi + 1]
    three = corpus_store(spark, new_run_dir(spark, "alerts_three"))
    for b in range(3):
        part = inp.deliveries.where((F.col("seq") >= cuts[b]) & (F.col("seq") < cuts[b + 1]))
        ingest_batch(spark, part, inp.rules, three, b, alert_at=5)
    alerts = sorted(map(tuple, Corpus(one).alerts().collect()))
    assert len(alerts) > 0
    assert sorted(map(tuple, Corpus(three).alerts().collect())) == alerts
    assert sorted(map(tuple, Corpus(three).corpus().collect()), key=repr) == sorted(
        map(tuple, Corpus(one).corpus().collect()), key=repr
    )

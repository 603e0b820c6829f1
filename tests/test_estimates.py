"""Approximate summaries and the sample against exact brute-force values."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import duckdb
import pytest

import brute
from sample_tables import data_dir
from expected import Expected
from chirpcorpus.plans import estimates as X


def _rows(con, root, table):
    cur = con.execute(f"select * from '{root}/{table}.parquet'")
    names = [d[0] for d in cur.description]
    return [dict(zip(names, r)) for r in cur.fetchall()]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def case(request):
    root = data_dir(request.param)
    con = duckdb.connect()
    words = _rows(con, root, "word_lines")
    b = brute.Ingest(_rows(con, root, "deliveries"), words)
    return root, Expected(b, words)


def _within_rel(got, want, rel=0.02):
    assert abs(got - want) <= rel * want + 1e-9, (got, want)


def _rank_ok(values, got, q, slack):
    """``got`` occurs in ``values`` and some rank of it is within slack*N of q*N."""
    s = sorted(values)
    n = len(s)
    assert got in s
    lo = s.index(got)
    hi = n - 1 - s[::-1].index(got)
    target = q * n
    assert lo - slack * n - 1 <= target <= hi + 1 + slack * n, (q, got, lo, hi, n)


def test_daily_senders(spark, case):
    root, exp = case
    want = {d: s for d, s, _ in exp.daily_active_senders()}
    got = {r["day"]: r["senders"] for r in X.approx_daily_senders(spark, root).collect()}
    assert set(got) == set(want)
    for d in want:
        _within_rel(got[d], want[d])


def test_heavy_hashtags(spark, case):
    root, exp = case
    occ = {h: o for h, _, o in exp.hashtag_post_counts()}
    total = sum(occ.values())
    got = {r["hashtag"]: r["occurrences"] for r in X.approx_heavy_hashtags(spark, root).collect()}
    for h, o in occ.items():
        if o >= 0.01 * total:
            assert h in got
    for h, o in got.items():
        assert occ[h] >= 0.009 * total
        assert abs(o - occ[h]) <= 0.001 * total


def test_length_quantiles(spark, case):
    root, exp = case
    lengths = [len(p["row"]["full_text"]) for p in exp.posts.values() if p["row"]["full_text"] is not None]
    got = {r["q"]: r["length"] for r in X.approx_length_quantiles(spark, root).collect()}
    assert sorted(got) == [0.5, 0.9, 0.99]
    for q, v in got.items():
        _rank_ok(lengths, v, q, 0.01)


def test_retweet_count_quantiles(spark, case):
    root, exp = case
    counts = [p["retweet_count"] for p in exp.posts.values()]
    got = {r["q"]: r["retweet_count"] for r in X.approx_retweet_count_quantiles(spark, root).collect()}
    assert sorted(got) == [0.5, 0.9, 0.99, 0.999]
    for q, v in got.items():
        _rank_ok(counts, v, q, 0.005)


def test_distinct_counts(spark, case):
    root, exp = case
    rows = X.approx_distinct_hashtags(spark, root).collect()
    assert len(rows) == 1
    r = rows[0]
    tags = {h for _, _, h in exp.post_hashtags_export() if h is not None}
    _within_rel(r["hashtags"], len(tags))
    _within_rel(r["senders"], len({m["sender_id"] for m in exp.b.rows}))
    _within_rel(r["posts"], len({m["post_id"] for m in exp.b.rows}))


def test_sample_by_language(spark, case):
    root, exp = case
    df = X.sample_posts_by_language(spark, root)
    rows = df.collect()
    ids = [r["post_id"] for r in rows]
    assert len(ids) == len(set(ids))
    assert set(ids) <= set(exp.posts)
    groups = Counter(p["row"]["post_lang"] for p in exp.posts.values())
    kept = Counter(r["lang"] for r in rows)
    for lang, n in groups.items():
        assert abs(kept[lang] - 0.1 * n) <= 3 * math.sqrt(0.09 * n) + 1, (lang, kept[lang], n)
    for r in rows:
        assert exp.posts[r["post_id"]]["row"]["post_lang"] == r["lang"]
    # The same seed keeps the same posts under a different partitioning.
    again = X.sample_posts_by_language(spark, root).repartition(3).collect()
    assert sorted(ids) == sorted(r["post_id"] for r in again)

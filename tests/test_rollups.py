"""Daily rollups against brute-force counts."""

from __future__ import annotations

from collections import defaultdict

import duckdb
import pytest

import brute
from sample_tables import data_dir
from chirpcorpus.plans import estimates as X
from chirpcorpus.plans import reports
from chirpcorpus.plans.inputs import Inputs


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def case(request):
    root = data_dir(request.param)
    con = duckdb.connect()

    def rows(t):
        cur = con.execute(f"select * from '{root}/{t}.parquet'")
        names = [d[0] for d in cur.description]
        return [dict(zip(names, r)) for r in cur.fetchall()]

    return root, brute.Ingest(rows("deliveries"), rows("word_lines"))


def test_hashtag_daily_reach(spark, case):
    root, b = case
    msgs, senders = defaultdict(int), defaultdict(set)
    for r in b.rows:
        if r["admitted"]:
            for h in r["hashtags"]:
                if h is not None:
                    k = (r["created_at"].date(), h)
                    msgs[k] += 1
                    senders[k].add(r["sender_id"])
    got = {(r["day"], r["hashtag"]): r for r in X.hashtag_daily_reach(spark, root).collect()}
    assert set(got) == set(msgs)
    for k, r in got.items():
        assert r["messages"] == msgs[k]
        assert abs(r["senders"] - len(senders[k])) <= 0.02 * len(senders[k])
    days = sorted({d for d, _ in msgs})
    lo, hi = days[len(days) // 4], days[3 * len(days) // 4]
    want = defaultdict(set)
    for (d, h), s in senders.items():
        if lo <= d <= hi:
            want[h] |= s
    daily = X.hashtag_daily_sketches(Inputs(spark, root).flagged)
    rng = {r["hashtag"]: r["senders"] for r in X.reach_between(daily, str(lo), str(hi)).collect()}
    assert set(rng) == set(want)
    for h, s in want.items():
        assert abs(rng[h] - len(s)) <= 0.02 * len(s)


def test_sender_daily_activity(spark, case):
    root, b = case
    acc = defaultdict(lambda: [0, 0, 0, set()])
    for r in b.rows:
        a = acc[(r["sender_id"], r["created_at"].date())]
        a[0] += 1
        a[1] += r["is_retweet"]
        a[2] += r["admitted"]
        a[3].add(r["post_id"])
    got = {(r[0], r[1]): tuple(r[2:]) for r in reports.sender_daily_activity(spark, root).collect()}
    assert got == {k: (a[0], a[1], a[2], len(a[3])) for k, a in acc.items()}

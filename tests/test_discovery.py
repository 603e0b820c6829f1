"""Topic clusters and bot scores: structure on the tables, exact rules on made-up rows."""

from __future__ import annotations

import datetime as dt
import math

import duckdb
from pyspark.sql import functions as F

import brute
from sample_tables import data_dir
from expected import Expected
from chirpcorpus.operators import topics as T
from chirpcorpus.plans import discovery


def _expected(root):
    con = duckdb.connect()

    def rows(t):
        cur = con.execute(f"select * from '{root}/{t}.parquet'")
        names = [d[0] for d in cur.description]
        return [dict(zip(names, r)) for r in cur.fetchall()]

    words = rows("word_lines")
    return Expected(brute.Ingest(rows("deliveries"), words), words)


def test_topics_cover_every_stored_post(spark):
    root = data_dir("odd")
    exp = _expected(root)
    rows = discovery.post_topic_clusters(spark, root, k=5).collect()
    assert sorted(r["post_id"] for r in rows) == sorted(exp.posts)
    topics = {r["topic"] for r in rows if r["topic"] is not None}
    assert 1 <= len(topics) <= 5
    for r in rows:
        assert (r["topic"] is None) == (r["top_terms"] is None)
        if r["top_terms"] is not None:
            assert 1 <= len(r["top_terms"]) <= T.TOP_TERMS


def test_topics_separate_made_up_themes(spark):
    # Made-up posts on two unrelated themes, plus posts with no usable terms.
    sport = ["goal match team player score goal", "team player match win goal league",
             "league match score team player goal", "player goal team match coach league"]
    food = ["bread flour oven bake recipe dough", "recipe oven dough bread yeast bake",
            "bake bread recipe flour yeast oven", "dough yeast flour recipe oven bread"]
    rows = [(f"s{i}", t, []) for i, t in enumerate(sport)] + [(f"f{i}", t, ["Food"]) for i, t in enumerate(food)]
    rows += [("e1", "", []), ("e2", None, None), ("e3", "the and", [])]
    posts = spark.createDataFrame(rows, "post_id string, text string, hashtags array<string>")
    terms = T.post_terms(posts, ["the", "and"])
    model = T.fit_topics(terms, k=2)
    got = {r["post_id"]: r["topic"] for r in T.assign_topics(model, terms).collect()}
    assert len({got[f"s{i}"] for i in range(4)}) == 1
    assert len({got[f"f{i}"] for i in range(4)}) == 1
    assert got["s0"] != got["f0"]
    assert got["e1"] is None and got["e2"] is None and got["e3"] is None
    by_post = {r["post_id"]: r["terms"] for r in terms.collect()}
    assert "#food" in by_post["f0"] and "the" not in by_post["e3"]


def test_bot_scores_exact(spark):
    # Made-up senders: a busy repetitive bot-named account, a quiet person,
    # and a sender with no stored profile.
    t0 = dt.datetime(2019, 3, 1, 12, 0, 0)
    behaviour = spark.createDataFrame(
        [("a", "spam_BOT", 40, 40, 2, 4, t0), ("b", "reader", 4, 0, 4, 4, t0), ("c", "x", 1, 1, 1, 1, t0)],
        "user_id string, screen_name string, messages long, retweets long, active_hours long,"
        " distinct_texts long, last_seen timestamp",
    )
    signals = spark.createDataFrame(
        [("a", 10, 10009, 100000, t0 - dt.timedelta(days=100)), ("b", 500, 499, 1000, t0 - dt.timedelta(days=1000))],
        "user_id string, followers long, friends long, statuses long, account_created timestamp",
    )
    got = {r["user_id"]: r for r in discovery.bot_scores(behaviour, signals).collect()}
    median = 4
    a = [1.0, 1.0, 0.9, min(1.0, math.log10(10010 / 11) / 2), 1.0, 1.0, min(1.0, math.log10(40 / median) / 2)]
    b = [0.1, 0.0, 0.0, 0.0, 0.01, 0.0, 0.0]
    c = [0.1, 1.0, 0.0, None, None, 0.0, 0.0]
    for uid, want in (("a", a), ("b", b), ("c", c)):
        vals = [v for v in want if v is not None]
        assert abs(got[uid]["score"] - sum(vals) / len(vals)) < 1e-9, uid


def test_bot_flag_marks_outliers_only(spark):
    # Made-up population: thirty ordinary senders with varied small counts and
    # one busy, repetitive account.
    t0 = dt.datetime(2019, 3, 1, 12, 0, 0)
    people = [(f"u{i}", f"person{i}", 3 + i % 5, i % 2, 3 + i % 5, 3 + i % 5, t0) for i in range(30)]
    busy = [("bot", "relay", 900, 850, 20, 60, t0)]
    behaviour = spark.createDataFrame(
        people + busy,
        "user_id string, screen_name string, messages long, retweets long, active_hours long,"
        " distinct_texts long, last_seen timestamp",
    )
    signals = spark.createDataFrame([], "user_id string, followers long, friends long, statuses long,"
                                    " account_created timestamp")
    flagged = discovery.flag_outliers(discovery.bot_scores(behaviour, signals))
    got = {r["user_id"]: r["likely_bot"] for r in flagged.collect()}
    assert got.pop("bot") is True
    assert not any(got.values())


def test_bot_detection_covers_every_sender(spark):
    root = data_dir("sf0.01")
    exp = _expected(root)
    rows = discovery.bot_sender_detection(spark, root).collect()
    senders = {r["sender_id"] for r in exp.b.rows}
    assert sorted(r["user_id"] for r in rows) == sorted(senders)
    count = {}
    for r in exp.b.rows:
        count[r["sender_id"]] = count.get(r["sender_id"], 0) + 1
    for r in rows:
        assert 0.0 <= r["score"] <= 1.0
        assert r["messages"] == count[r["user_id"]]

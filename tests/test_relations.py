"""Searches, cascades, coordinated users, account records and removals against plain Python, on tables and made-up rows."""

from __future__ import annotations

import copy
import json
import math
import random
from collections import Counter, defaultdict

import duckdb
import pytest
from pyspark.sql import functions as F

import brute
from expected import tokens
from sample_tables import data_dir
from chirpcorpus.operators.admission import AdmissionRules
from chirpcorpus.operators.cascades import chain_lengths, coinciding_users
from chirpcorpus.operators.decode import decode
from chirpcorpus.operators.search import index_posts, search_index, search_posts
from chirpcorpus.plans import accounts, discovery
from chirpcorpus.plans.ingest import Corpus, corpus_store, ingest_batch
from chirpcorpus.functions.text import tokens as token_column


def table(root, name):
    cursor = duckdb.connect().execute(f"select * from '{root}/{name}.parquet'")
    return [dict(zip([d[0] for d in cursor.description], row)) for row in cursor.fetchall()]


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def case(request):
    root = data_dir(request.param)
    return root, brute.Ingest(table(root, "deliveries"), table(root, "word_lines"))


def rows_of(df):
    return sorted(map(tuple, df.collect()), key=repr)


def plain_depths(links) -> dict:
    """Longest chain that ends at each node; None on and behind loops."""
    into = defaultdict(set)
    for src, dst in links:
        into[dst].add(src)
    depths, waiting = {}, {n for link in links for n in link}
    while ready := [n for n in waiting if all(s in depths for s in into[n])]:
        for n in ready:
            depths[n] = max((1 + depths[s] for s in into[n]), default=0)
            waiting.discard(n)
    return depths | {n: None for n in waiting}


def links_of(status):
    inner = status.get("retweeted_status")
    if isinstance(inner, dict):
        if status.get("id_str") is not None and inner.get("id_str") is not None:
            yield status["id_str"], inner["id_str"]
        yield from links_of(inner)


def test_long_chains_and_loops(spark):
    r = random.Random(1)
    chain = [(f"c{i}", f"c{i + 1}") for i in range(700)]
    links = chain + [(f"c{r.randrange(600)}", f"c{600 + r.randrange(90)}") for _ in range(9)]
    links += [("l1", "l2"), ("l2", "l3"), ("l3", "l1"), ("l2", "after"), ("after", "later"), ("c5", "after"), ("self", "self")]
    found = dict(map(tuple, chain_lengths(spark.createDataFrame(links, "src string, dst string")).collect()))
    assert found == {n: d for n, d in plain_depths(links).items() if d != 0}


def plain_coinciding(rows, seconds, least):
    posts = defaultdict(set)
    for p, a, s in rows:
        for q, b, t in rows:
            if p == q and a < b and abs(s - t) <= seconds:
                posts[a, b].add(p)
    return sorted((a, b, len(p)) for (a, b), p in posts.items() if len(p) >= least)


@pytest.mark.parametrize("least", [1, 2, 3])
def test_users_meet_mostly_at_one_post(spark, least):
    r = random.Random(least)
    rows = [("viral" if r.random() < 0.6 else f"p{r.randrange(8)}", f"u{r.randrange(25)}", r.randrange(-900, 3000)) for _ in range(400)]
    got = rows_of(coinciding_users(spark.createDataFrame(rows, "post string, user string, at long"), 60, least))
    assert got == plain_coinciding(set(rows), 60, least)


def plain_scores(texts: dict, terms) -> dict:
    words = {post: Counter(tokens(text)) for post, text in texts.items()}
    lengths = {post: sum(c.values()) for post, c in words.items()}
    mean = sum(lengths.values()) / len(texts)
    out = {}
    for term in {t.lower() for t in terms}:
        n = sum(term in c for c in words.values())
        for post, c in words.items():
            if f := c[term]:
                score = math.log(1 + (len(texts) - n + 0.5) / (n + 0.5)) * 2.2 * f / (f + 1.2 * (0.25 + 0.75 * lengths[post] / mean))
                count, total = out.get(post, (0, 0.0))
                out[post] = count + 1, total + score
    return out


def check_scores(found, expected):
    got = {r["post_id"]: (r["matched_terms"], r["score"]) for r in found.collect()}
    assert got.keys() == expected.keys()
    assert all(got[k][0] == v[0] and math.isclose(got[k][1], v[1], rel_tol=1e-9) for k, v in expected.items())


def test_post_search(spark, case):
    root, ingest = case
    texts = {post: brute.full_text(p["row"]["post"]) for post, p in ingest.posts().items()}
    check_scores(discovery.post_search(spark, root), plain_scores(texts, brute.terms(table(root, "word_lines"), "track_terms")))


def test_search_grows_and_reads_few_files(spark, tmp_path):
    texts = {f"p{i}": f"Word{i % 50} common {'again ' * (i % 4)}" for i in range(300)} | {"none": None, "empty": ""}
    index = search_index(spark, str(tmp_path))
    rows = list(texts.items())
    for number, part in enumerate((rows[:200], rows[200:], rows[200:])):
        index_posts(index, spark.createDataFrame(part, "post_id string, full_text string"), min(number, 1))
    found = search_posts(index, ["WORD7", "again", "word7", "absent"])
    check_scores(found, plain_scores(texts, ["word7", "again"]))
    assert len(found.inputFiles()) < len(index.read("postings").inputFiles()) / 2
    assert search_posts(index, []).collect() == []


def test_letters_are_lowered_one_by_one(spark):
    df = spark.createDataFrame([("İzmir ΟΔΟΣ",)], "t string").select(token_column("t"))
    assert df.first()[0] == ["izmir", "οδοσ"]


def test_user_records(spark, case):
    root, ingest = case
    profiles, timelines = table(root, "known_profiles"), table(root, "stored_timelines")
    count = Counter(t["user_id"] for t in timelines)
    user = min((p["user_id"] for p in profiles), key=lambda u: (-count[u], u))
    busy = Counter(e["user_id"] for e in ingest.edges().values()).most_common(1)[0][0]
    for asked, found in ((user, accounts.user_records_export(spark, root)), (busy, accounts.user_records_export(spark, root, busy))):
        names = {u: v["screen_name"] for u, v in ingest.users().items()} | {p["user_id"]: p["screen_name"] for p in profiles}
        want = [("posts", k, p["text"]) for k, p in ingest.posts().items() if p["author_id"] == asked]
        want += [("retweets", k, e["retweeted_id"]) for k, e in ingest.edges().items() if asked in (e["user_id"], e["retweeted_user_id"])]
        want += [("users", asked, names[asked])] if asked in names else []
        want += [("timelines", t["post_id"], t["payload"]) for t in timelines if t["user_id"] == asked]
        assert rows_of(found) == sorted(want, key=repr)
        assert len(found.inputFiles()) == 1


def test_bot_contribution_removal(spark, case):
    root, ingest = case
    bots = {r["sender_id"] for r in ingest.rows if r["sender_screen_name"] in ingest.senders}
    bots |= {r["author_id"] for r in ingest.rows if r["author_screen_name"] in ingest.senders} - {None}
    ingest = copy.copy(ingest)
    ingest.rows = [r for r in ingest.rows if r["sender_id"] not in bots and r["author_id"] not in bots]
    corpus = accounts.ingest_without(spark, root)
    assert rows_of(corpus.corpus()) == sorted(
        ((k, p["first_seq"], p["created_at"], p["author_id"], p["text"], p["retweet_count"]) for k, p in ingest.posts().items()), key=repr
    )
    assert {r["user_id"] for r in corpus.users().collect()} == set(ingest.users())
    assert {r["retweet_id"] for r in corpus.retweets().collect()} == set(ingest.edges())


def test_originals_that_are_not_objects(spark):
    # Made-up messages.
    time, user = "Fri Mar 01 10:02:03 +0000 2019", {"id_str": "7", "screen_name": "someone"}
    plain = {"id_str": "1", "text": "t", "created_at": time, "user": user}
    odd = ["a", 5, [], [{}], False, ""]
    values = [json.dumps(plain | {"retweeted_status": x}) for x in odd]
    values += [json.dumps(plain | {"retweeted_status": None}), json.dumps(plain | {"text": "retweeted_status"})]
    values.append(json.dumps(plain | {"retweeted_status": 5}).replace('"retw', '"\\u0072etw'))
    got = decode(spark.createDataFrame(list(enumerate(values)), "seq long, value string")).select("seq", "reason").collect()
    assert [r["reason"] for r in sorted(got)] == ["bad_time"] * len(odd) + [None, None, "bad_time"]


def test_author_follower_growth(spark, case):
    root, ingest = case
    reported = defaultdict(list)
    for post, p in ingest.posts().items():
        author = p["row"]["post"].get("user") or {}
        if p["author_id"] is not None and isinstance(author.get("followers_count"), int):
            reported[p["author_id"]].append((p["created_at"], post, author["followers_count"]))
    want = [(a, len(r), min(r)[2], max(r)[2], max(r)[2] - min(r)[2]) for a, r in reported.items()]
    assert want and rows_of(accounts.author_follower_growth(spark, root)) == sorted(want, key=repr)


def test_any_field_of_stored_posts_is_read_by_path(spark, tmp_path):
    # Made-up messages; the second names a field twice, which no variant can hold.
    user = '"user": {"id_str": "7", "screen_name": "a", "badges": [{"level": 3}]}'
    start = '"created_at": "Sun Jan 01 10:00:00 +0000 2017", "text": "t"'
    values = [f'{{{start}, {user}, "id_str": "1", "score": 1.5}}', f'{{{start}, {user}, "id_str": "2", "score": 1, "score": 2}}']
    rows = spark.createDataFrame([(i, None, v) for i, v in enumerate(values)], "seq long, landed_at timestamp, value string")
    store = corpus_store(spark, str(tmp_path))
    for batch in range(2):
        ingest_batch(spark, rows.where(F.col("seq") == 1 - batch), AdmissionRules(), store, batch)
    corpus = Corpus(store)
    found = corpus.post_fields(level=("$.user.badges[0].level", "int"), score=("$.score", "double"), none=("$.x.y", "string"))
    assert rows_of(found.drop("created_at", "author_id")) == [("1", 3, 1.5, None), ("2", None, None, None)]
    kept = corpus.posts().where("post_id = '2'").select(F.col("payload").cast("string")).first()[0]
    assert kept == values[1]
    plan = found.select("level")._jdf.queryExecution().executedPlan().toString()
    assert "text" not in plan.split("ReadSchema")[-1]

"""Unified and re-listed corpora, repaired timelines, keywords and fields against plain Python."""

from __future__ import annotations

import json
import math
import re
from collections import Counter, defaultdict

import pytest

import brute
from expected import tokens
from sample_tables import data_dir
from test_relations import rows_of, table
from chirpcorpus.operators.backfill import page_statuses
from chirpcorpus.plans import exports, unified, words


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def case(request):
    root = data_dir(request.param)
    deliveries, lines = table(root, "deliveries"), table(root, "word_lines")
    return root, brute.Ingest(deliveries, lines), deliveries, lines


def corpus_rows(ingest) -> dict:
    return {k: (p["first_seq"], p["created_at"], p["author_id"], p["text"], p["retweet_count"]) for k, p in ingest.posts().items()}


def as_object(value):
    try:
        return found if isinstance(found := json.loads(value), dict) else None
    except ValueError:
        return None


def test_timeline_repair(spark, case):
    root, *_ = case
    stored, archive = table(root, "stored_timelines"), table(root, "archive_statuses")
    before, known, added = Counter(r["user_id"] for r in stored), {r["post_id"] for r in stored}, Counter()
    for row in sorted(archive, key=lambda r: r["seq"]):
        post = (as_object(row["value"]) or {}).get("id_str")
        if row["user_id"] in before and post is not None and post not in known:
            known.add(post)
            added[row["user_id"]] += 1
    assert rows_of(exports.timeline_repair(spark, root)) == sorted((u, n, added[u]) for u, n in before.items())


def test_a_second_repair_adds_nothing(spark, tmp_path):
    # Made-up statuses.
    base = spark.createDataFrame([("1", "u", "x", "{}")], "post_id string, user_id string, created_at string, payload string")
    archive = spark.createDataFrame([(i, "u", '{"id_str": "%d"}' % (i % 3)) for i in range(6)], "seq long, user_id string, value string")
    store = exports.TimelineStore(spark, base, str(tmp_path))
    assert rows_of(store.repair(archive, 0)) == [("u", 1, 2)]
    assert rows_of(store.repair(archive, 1)) == [("u", 3, 0)]


def test_a_bad_status_does_not_lose_its_page(spark):
    pages = spark.createDataFrame([(1, "u", '[{"id_str": "1", "a": {"b": [1]}}, null, 5, "x"]'), (2, "u", "[]")], "page long, user_id string, items string")
    rows = sorted(tuple(r) for r in page_statuses(pages).collect())
    assert [tuple(r[0]) for r in rows] == [(1, 0), (1, 1), (1, 2), (1, 3)]
    assert json.loads(rows[0][2]) == {"id_str": "1", "a": {"b": [1]}} and rows[1][2] is None


def test_unified_corpus(spark, case):
    root, ingest, _, lines = case
    stored = [
        {"seq": r["post_id"], "landed_at": None, "value": json.dumps(as_object(r["payload"]) | {"id_str": r["post_id"]})}
        for r in table(root, "stored_timelines") if as_object(r["payload"]) is not None
    ]
    archive = [r | {"landed_at": None} for r in table(root, "archive_statuses")]
    want = {}
    for source, found in (("stream", ingest), ("stored", brute.Ingest(stored, lines)), ("archive", brute.Ingest(archive, lines))):
        for post, p in found.posts().items():
            want.setdefault(post, (post, source, p["created_at"], p["author_id"], p["text"]))
    assert rows_of(unified.unified_corpus(spark, root)) == sorted(want.values(), key=repr)


def test_blocklist_update(spark, case):
    root, ingest, deliveries, lines = case
    uses = Counter(t for p in ingest.posts().values() for t in set(p["row"]["hashtags"]) if t is not None)
    added = min(uses, key=lambda t: (-uses[t], t))
    kept = [r for r in lines if r["list_name"] != "blocked_senders"]
    new = corpus_rows(brute.Ingest(deliveries, [*kept, {"list_name": "blocked_hashtags", "line": added}]))
    old, want = corpus_rows(ingest), []
    for post in old.keys() | new.keys():
        if old.get(post) != new.get(post):
            change = "added" if post not in old else "removed" if post not in new else "changed"
            want.append((post, change, old.get(post, [None])[-1], new.get(post, [None])[-1]))
    assert rows_of(unified.blocklist_update(spark, root)) == sorted(want, key=repr)


def post_words(post) -> set:
    return set(tokens(re.sub(r"https?://\S*", " ", brute.full_text(post["row"]["post"]) or "")))


def test_daily_keywords(spark, case):
    root, ingest, _, lines = case
    stop = {t.lower() for t in brute.terms(lines, "stop_words")}
    days, counts, overall = Counter(), defaultdict(Counter), Counter()
    for post in ingest.posts().values():
        day = post["created_at"].date()
        days[day] += 1
        counts[day].update(post_words(post) - stop)
        overall.update(post_words(post) - stop)
    want = {}
    for day, found in counts.items():
        n, r, scores = days[day], sum(days.values()) - days[day], []
        for word, a in found.items():
            b, p = overall[word] - a, overall[word] / (n + r)
            if a >= 3 and a * r > b * n:
                scores.append((-2 * (a * math.log(a / (n * p)) + (b * math.log(b / (r * p)) if b else 0)), word, a))
        want |= {(day, i): (word, a, round(-s, 6)) for i, (s, word, a) in enumerate(sorted((round(s, 9), w, a) for s, w, a in scores)[:10], 1)}
    got = {(r["day"], r["rank"]): (r["word"], r["posts"], round(r["score"], 6)) for r in words.daily_keywords(spark, root).collect()}
    assert got == want


def test_track_term_selection(spark, case):
    root, ingest, _, lines = case
    languages = brute.terms(lines, "languages")
    posts = [post_words(p) for p in ingest.posts().values() if p["row"]["post_lang"] in languages]
    want, caught = [], 0
    while len(want) < 10 and (counts := Counter(w for p in posts for w in p)):
        best = min(counts, key=lambda w: (-counts[w], w))
        caught += counts[best]
        want.append((len(want) + 1, best, counts[best], caught))
        posts = [p for p in posts if best not in p]
    assert rows_of(words.track_term_selection(spark, root)) == sorted(want, key=repr)


def test_field_inventory(spark, case):
    root, _, deliveries, _ = case
    kinds = {dict: "object", list: "array", str: "string", bool: "boolean", int: "number", float: "number", type(None): "null"}

    def walk(path, value):
        if path:
            yield path, kinds[type(value)]
        for name, item in value.items() if isinstance(value, dict) else ():
            yield from walk(f"{path}.{name}".lstrip("."), item)
        for item in value if isinstance(value, list) else ():
            yield from walk(f"{path}[]", item)

    occurrences, messages = Counter(), Counter()
    for row in deliveries:
        if (message := as_object(row["value"])) is not None:
            found = Counter(walk("", message))
            occurrences.update(found)
            messages.update(found.keys())
    assert rows_of(words.field_inventory(spark, root)) == sorted((*k, n, messages[k]) for k, n in occurrences.items())

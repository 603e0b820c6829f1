"""Near-duplicate pairs against exact Jaccard similarity of token shingles."""

from __future__ import annotations

from collections import defaultdict
from itertools import combinations

import duckdb
import pytest

import brute
from sample_tables import data_dir
from expected import Expected, tokens
from chirpcorpus.operators.near_duplicates import near_duplicate_pairs, shingle_sets
from chirpcorpus.plans import discovery


def shingle_set(text):
    t = tokens(text)
    return {tuple(t[i:i + 3]) for i in range(len(t) - 2)}


def exact_pairs(texts, floor=0.5):
    """(a, b) -> Jaccard for every pair sharing a shingle with similarity >= floor."""
    sets = {k: shingle_set(v) for k, v in texts.items()}
    sets = {k: s for k, s in sets.items() if s}
    index = defaultdict(set)
    for k, s in sets.items():
        for sh in s:
            index[sh].add(k)
    seen = set()
    for ks in index.values():
        for a, b in combinations(sorted(ks), 2):
            seen.add((a, b))
    out = {}
    for a, b in seen:
        j = len(sets[a] & sets[b]) / len(sets[a] | sets[b])
        if j >= floor:
            out[(a, b)] = j
    return out


def check(got_rows, texts):
    want = exact_pairs(texts)
    got = {(r[0], r[1]): r[2] for r in got_rows}
    assert len(got) == len(got_rows)
    for (a, b), s in got.items():
        assert a < b
        assert (a, b) in want and want[(a, b)] >= 0.7
        assert abs(s - want[(a, b)]) <= 0.05
    strong = [p for p, s in want.items() if s >= 0.8]
    found = [p for p in strong if p in got]
    assert len(found) >= 0.9 * len(strong)
    return got, want


# Made-up texts: exact copies, near copies, case and spacing changes, a text
# under three tokens, Persian words joined by ZWNJ, and an unrelated text.
BASE = "the quick brown fox jumps over the lazy dog near the river bank today"
ODD_TEXTS = {
    "1": BASE,
    "2": BASE,
    "3": BASE.upper(),
    "4": BASE.replace("today", "tonight"),
    "5": "  the quick brown   fox jumps over the lazy dog near the river bank today  ",
    "6": "hi there",
    "7": "می‌خواهم امروز به بازار بروم و نان بخرم برای خانه",
    "8": "می‌خواهم امروز به بازار بروم و نان بخرم برای خانه!",
    "9": "completely different words appear in this sentence about weather",
    "10": None,
    "11": BASE + " and then some more words appended here to dilute it a lot",
}


def test_odd_texts(spark):
    df = spark.createDataFrame(list(ODD_TEXTS.items()), "post_id string, text string")
    got, _ = check(near_duplicate_pairs(df).collect(), ODD_TEXTS)
    assert got[("1", "2")] == 1.0
    assert ("1", "3") in got and ("2", "5") in got
    assert ("7", "8") in got
    assert not any("6" in p or "9" in p or "10" in p for p in got)


def _texts(root):
    con = duckdb.connect()

    def rows(t):
        cur = con.execute(f"select * from '{root}/{t}.parquet'")
        names = [d[0] for d in cur.description]
        return [dict(zip(names, r)) for r in cur.fetchall()]

    words = rows("word_lines")
    exp = Expected(brute.Ingest(rows("deliveries"), words), words)
    return {k: p["row"]["full_text"] for k, p in exp.posts.items()}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_stored_posts(spark, scale):
    root = data_dir(scale)
    check(discovery.near_duplicate_posts(spark, root).collect(), _texts(root))


def test_each_text_is_searched_for_tokens_once(spark, capsys):
    texts = spark.range(5).selectExpr("cast(id as string) as post_id", "repeat('some made-up words ', id) as text")
    sets = shingle_sets(texts)
    sets.explain()
    assert capsys.readouterr().out.count("regexp_extract_all") == 1
    assert {r["post_id"]: len(r["sh"]) for r in sets.collect()} == {"1": 2, "2": 4, "3": 4, "4": 4}

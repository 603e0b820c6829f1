"""Each query against the brute-force statement of its rules, at two scales."""

from __future__ import annotations

import datetime as dt

import duckdb
import pytest

import brute
from sample_tables import data_dir
from expected import Expected
from chirpcorpus.plans import exports, ingest_queries, reports

SCALES = ["sf0.001", "sf0.01", "odd"]


def _rows(con, root, table):
    cur = con.execute(f"select * from '{root}/{table}.parquet'")
    names = [d[0] for d in cur.description]
    return [dict(zip(names, r)) for r in cur.fetchall()]


@pytest.fixture(scope="module", params=SCALES)
def case(request):
    root = data_dir(request.param)
    con = duckdb.connect()
    deliveries = _rows(con, root, "deliveries")
    word_lines = _rows(con, root, "word_lines")
    b = brute.Ingest(deliveries, word_lines)
    return root, Expected(b, word_lines), deliveries


def norm(v):
    if isinstance(v, float):
        return round(v, 6)
    return v


def same(df, expected):
    got = sorted((tuple(norm(x) for x in r) for r in df.collect()), key=repr)
    exp = sorted((tuple(norm(x) for x in r) for r in expected), key=repr)
    assert len(got) == len(exp)
    assert got == exp


QUERIES = {
    "ingest_corpus": ingest_queries.ingest_corpus,
    "ingest_incremental": ingest_queries.ingest_incremental,
    "canonical_messages": ingest_queries.canonical_messages,
    "admission_flags": ingest_queries.admission_flags,
    "quarantine_report": ingest_queries.quarantine_report,
    "received_summary": ingest_queries.received_summary,
    "retweet_edges": ingest_queries.retweet_edges,
    "corpus_users": ingest_queries.corpus_users,
    "message_time_index": ingest_queries.message_time_index,
    "retweets_before_admission": ingest_queries.retweets_before_admission,
    "orphan_retweet_edges": ingest_queries.orphan_retweet_edges,
    "blocked_author_posts": ingest_queries.blocked_author_posts,
    "post_content_export": exports.post_content_export,
    "post_media_export": exports.post_media_export,
    "post_urls_export": exports.post_urls_export,
    "post_hashtags_export": exports.post_hashtags_export,
    "hashtag_post_counts": reports.hashtag_post_counts,
    "daily_top_hashtags": reports.daily_top_hashtags,
    "hourly_message_volume": reports.hourly_message_volume,
    "daily_active_senders": reports.daily_active_senders,
    "top_retweeted_posts": reports.top_retweeted_posts,
    "author_retweet_totals": reports.author_retweet_totals,
    "language_mix_daily": reports.language_mix_daily,
    "post_type_counts": reports.post_type_counts,
    "link_domain_counts": reports.link_domain_counts,
    "hashtag_pairs": reports.hashtag_pairs,
    "term_frequencies": reports.term_frequencies,
    "sender_retweet_share": reports.sender_retweet_share,
    "client_usage": reports.client_usage,
    "script_rejections_daily": reports.script_rejections_daily,
    "retweet_lag_stats": reports.retweet_lag_stats,
    "new_senders_daily": reports.new_senders_daily,
    "text_length_histogram": reports.text_length_histogram,
    "shared_urls": reports.shared_urls,
    "redelivery_report": reports.redelivery_report,
    "late_arrivals": reports.late_arrivals,
    "screen_name_history": reports.screen_name_history,
    "word_list_terms": exports.word_list_terms,
}


@pytest.mark.parametrize("name", sorted(QUERIES))
def test_query_matches_rules(spark, case, name):
    root, exp, _ = case
    same(QUERIES[name](spark, root), getattr(exp, name)())


def test_deleted_posts_and_purge(spark, case):
    root, exp, deliveries = case
    deleted = exp.deleted_posts(deliveries)
    same(exports.deleted_posts(spark, root), deleted)
    gone = {d[0] for d in deleted}
    same(exports.corpus_purge(spark, root), [r for r in exp.ingest_corpus() if r[0] not in gone])


def test_post_scan_and_lookup(spark, case):
    root, exp, _ = case
    day = dt.date(2019, 3, 3)
    want = [(k, p["created_at"], p["author_id"]) for k, p in exp.posts.items() if p["created_at"].date() == day]
    posts = ingest_queries.run_ingest(spark, root).posts()
    same(exports.post_scan_by_day(posts, "2019-03-03"), want)
    same(exports.post_scan_by_day(posts), [(k, p["created_at"], p["author_id"]) for k, p in exp.posts.items()])
    some = next(iter(exp.posts))
    p = exp.posts[some]
    same(exports.post_lookup(posts, some), [(some, p["first_seq"], p["created_at"], p["author_id"], p["text"])])
    assert exports.post_lookup(posts, " " + some).count() == 0
    assert exports.post_lookup(posts, "0" + some).count() == 0

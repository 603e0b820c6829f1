"""Physical plans: no Python row stages, no Cartesian products, pruned scans."""

from __future__ import annotations

import re

import pytest

from sample_tables import data_dir
from chirpcorpus.operators.corpus import corpus_users
from chirpcorpus.plans import accounts, discovery, estimates, exports, ingest_queries, reports
from chirpcorpus.plans.ingest import stage
from chirpcorpus.plans.inputs import Inputs

PLAIN = {
    **{n: getattr(reports, n) for n in [
        "hashtag_post_counts", "daily_top_hashtags", "hourly_message_volume", "daily_active_senders",
        "top_retweeted_posts", "author_retweet_totals", "language_mix_daily", "post_type_counts",
        "link_domain_counts", "hashtag_pairs", "term_frequencies", "sender_retweet_share", "client_usage",
        "script_rejections_daily", "retweet_lag_stats", "new_senders_daily", "text_length_histogram",
        "shared_urls", "redelivery_report", "late_arrivals", "screen_name_history"]},
    **{n: getattr(estimates, n) for n in [
        "approx_daily_senders", "approx_heavy_hashtags", "approx_length_quantiles",
        "approx_retweet_count_quantiles", "approx_distinct_hashtags", "sample_posts_by_language"]},
    **{n: getattr(ingest_queries, n) for n in [
        "canonical_messages", "admission_flags", "quarantine_report", "received_summary", "retweet_edges",
        "corpus_users", "message_time_index", "retweets_before_admission", "orphan_retweet_edges",
        "blocked_author_posts", "ingest_subscribed"]},
    **{n: getattr(exports, n) for n in [
        "word_list_terms", "archive_statuses_typed", "user_timeline_summary", "pending_user_profiles",
        "deleted_posts"]},
}

FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", sorted(PLAIN))
def test_plan_is_jvm_only_and_has_no_cartesian_product(spark, name):
    plan = _plan(PLAIN[name](spark, data_dir("sf0.001")))
    for op in FORBIDDEN:
        assert op not in plan, (name, op)


def _scanned(plan: str) -> list:
    """Column lists of the Parquet scans in a plan, ids stripped."""
    return [sorted(c.split("#")[0] for c in cols.split(",")) for cols in re.findall(r"FileScan parquet \[([^\]]*)\]", plan)]


def test_scans_read_only_needed_columns(spark):
    root = data_dir("sf0.001")
    assert _scanned(_plan(reports.hourly_message_volume(spark, root))) == [["value"]]
    assert _scanned(_plan(corpus_users(Inputs(spark, root).messages))) == [["seq", "value"]]
    assert ["user_id"] in _scanned(_plan(exports.pending_user_profiles(spark, root)))


def test_each_delivery_is_checked_and_parsed_once(spark):
    plan = _plan(corpus_users(Inputs(spark, data_dir("sf0.001")).messages))
    parses = re.findall(r"from_json\(StructField\((\w+)", plan)
    assert len(parses) == 2 and parses.count("after") == 1


def test_ingest_reads_counters_with_the_message(spark):
    inp = Inputs(spark, data_dir("sf0.001"))
    plan = _plan(stage(inp.deliveries, inp.rules))
    assert plan.count("from_json(") == 2 and "json_object_keys" not in plan


def test_removal_of_accounts_looks_them_up_in_a_written_table(spark, monkeypatch):
    kept = []
    monkeypatch.setattr(accounts, "ingest_batch", lambda spark, deliveries, *rest: kept.append(deliveries))
    accounts.ingest_without(spark, data_dir("sf0.001"))
    assert "from_json" not in _plan(kept[0])


def test_discovery_plans_have_no_cartesian_product(spark):
    plan = _plan(discovery.canonical_texts(discovery.Inputs(spark, data_dir("sf0.001"))))
    for op in FORBIDDEN:
        assert op not in plan

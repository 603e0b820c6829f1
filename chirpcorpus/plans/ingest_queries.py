"""Ingest jobs and the corpus-table queries over a folder of landed tables.

Each function takes a SparkSession and the folder holding the input tables and
returns a DataFrame.  Jobs that write tables write them under a fresh folder
inside the session's work folder (see :func:`chirpcorpus.session.work_dir`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chirpcorpus.functions.text import is_listed
from chirpcorpus.operators import corpus as C
from chirpcorpus.operators.admission import subscribed, subscription_from_word_lines
from chirpcorpus.operators.decode import messages, quarantine
from chirpcorpus.plans.ingest import Corpus, corpus_store, ingest_batch
from chirpcorpus.plans.inputs import Inputs
from chirpcorpus.session import new_run_dir
from chirpcorpus.sources import tables as T
from chirpcorpus.sources.store import scratch_store, write_table


def run_ingest(spark: SparkSession, root: str, out: str | None = None) -> Corpus:
    """Batch ingest of the whole delivery table into a new corpus store."""
    store = corpus_store(spark, out or new_run_dir(spark, "ingest"))
    inp = Inputs(spark, root)
    ingest_batch(spark, inp.deliveries, inp.rules, store, 0)
    return Corpus(store)


def ingest_corpus(spark: SparkSession, root: str) -> DataFrame:
    """Admitted, deduplicated posts with observed retweet counts.

    Runs the full batch ingest into a new store and returns the stored posts
    joined to their counts.
    """
    return run_ingest(spark, root).corpus()


def median_seq(deliveries: DataFrame) -> int:
    """An approximate median seq of the deliveries, computed on the cluster.

    Any split point divides the table into two runs; a bounded quantile
    summary keeps the aggregate small however many deliveries there are.
    """
    return int(deliveries.agg(F.percentile_approx(F.col("seq"), 0.5, 10_000)).first()[0])


def ingest_incremental(spark: SparkSession, root: str) -> DataFrame:
    """Ingest in two runs split near the median seq; equals one full run.

    Run 2 merges with the tables run 1 wrote: stored posts keep their first row,
    users their first profile, edges stay single and counters add on.  Run 2 is
    then repeated under the same number, which changes nothing.
    """
    store = corpus_store(spark, new_run_dir(spark, "ingest_incremental"))
    inp = Inputs(spark, root)
    split = median_seq(inp.deliveries)
    first = inp.deliveries.where(F.col("seq") < split)
    rest = inp.deliveries.where(F.col("seq") >= split)
    ingest_batch(spark, first, inp.rules, store, 0)
    ingest_batch(spark, rest, inp.rules, store, 1)
    ingest_batch(spark, rest, inp.rules, store, 1)
    return Corpus(store).corpus()


def ingest_subscribed(spark: SparkSession, root: str) -> DataFrame:
    """Ingest as a keyword and language subscription would deliver it.

    Only valid messages whose canonical post matches a tracked term (whole
    token, any case) and a listed language count at all.
    """
    inp = Inputs(spark, root)
    sub = subscription_from_word_lines(inp.word_lines)
    kept = subscribed(inp.messages, sub)
    from chirpcorpus.operators.admission import with_admission

    columns = ["seq", "post_id", "is_retweet", "admitted", *C.SNAPSHOT.values()]
    flagged = write_table(with_admission(kept, inp.rules).select(columns), "typed-messages")
    return C.stored_posts(flagged, inp.hot_posts).select(
        "post_id", "first_seq", "created_at", "author_id", "text", "retweet_count"
    )


def canonical_messages(spark: SparkSession, root: str) -> DataFrame:
    """Valid deliveries as typed rows, retweets unwrapped to the canonical post."""
    return Inputs(spark, root).messages.select(
        "seq", "message_id", "sender_id", "sender_screen_name", "created_at", "is_retweet",
        "post_id", "post_created_at", "author_id", "post_text", "post_lang",
    )


def admission_flags(spark: SparkSession, root: str) -> DataFrame:
    """Per valid message, which admission rule its canonical post fails."""
    return Inputs(spark, root).flagged.select(
        "seq", "message_id", "post_id", "is_retweet", "bad_script", "blocked_sender",
        "blocked_hashtag", "admitted",
    )


def quarantine_report(spark: SparkSession, root: str) -> DataFrame:
    """Write the table of every delivery that cannot be ingested, with the first reason."""
    return write_table(quarantine(Inputs(spark, root).decoded), "quarantine")


def received_summary(spark: SparkSession, root: str) -> DataFrame:
    """One-row tally: received, valid, quarantined and admitted deliveries."""
    from chirpcorpus.operators.admission import with_admission

    inp = Inputs(spark, root)
    flagged_all = with_admission(messages(inp.decoded, valid_only=False), inp.rules)
    return C.received_summary(flagged_all)


def retweet_edges(spark: SparkSession, root: str) -> DataFrame:
    """Write the table of one retweet edge per retweet message id, before admission."""
    return write_table(C.retweet_edges(Inputs(spark, root).messages).drop("seq"), "retweets")


def corpus_users(spark: SparkSession, root: str) -> DataFrame:
    """Write the tables of senders (first screen name and profile) and of their message counts."""
    valid = messages(Inputs(spark, root).decoded, valid_only=False).where(F.col("reason").isNull())
    profiled = valid.withColumn("payload", F.get_json_object("value", "$.user"))
    with scratch_store(spark, "senders") as scratch:
        scratch.write(C.corpus_users(profiled, ["payload"]), "senders", 0)
        senders = scratch.read_batch("senders", 0)
        users = write_table(senders.drop("message_count"), "users")
        activity = write_table(senders.select("user_id", "message_count"), "user_activity")
    return users.join(activity, "user_id").select("user_id", "screen_name", "message_count")


def message_time_index(spark: SparkSession, root: str) -> DataFrame:
    """Write the table from message id to its own creation time, the latest delivery winning."""
    return write_table(C.message_times(Inputs(spark, root).messages).drop("seq"), "message_times")


def retweets_before_admission(spark: SparkSession, root: str) -> DataFrame:
    """Per stored post, valid retweets seen before its admission (never counted)."""
    inp = Inputs(spark, root)
    rows = inp.typed("seq", "post_id", "is_retweet", "admitted")
    return C.lost_retweets(rows, C.first_admissions(rows), inp.hot_posts)


def orphan_retweet_edges(spark: SparkSession, root: str) -> DataFrame:
    """Retweet edges pointing at posts the corpus never stored."""
    from chirpcorpus.operators.skew import salted_join

    inp = Inputs(spark, root)
    about = ["seq", "message_id", "sender_id", "is_retweet", "retweeted_id", "retweeted_user_id"]
    rows = inp.typed(*about, "post_id", "admitted")
    edges = C.retweet_edges(rows)
    stored = C.first_admissions(rows).select(F.col("post_id").alias("retweeted_id"))
    orphans = salted_join(edges, stored, "retweeted_id", "left_anti", "retweet_id", inp.hot_posts)
    return orphans.select("retweet_id", "retweeted_id", "retweeted_user_id")


def blocked_author_posts(spark: SparkSession, root: str) -> DataFrame:
    """Stored posts by a blocked sender that entered through someone's retweet."""
    inp = Inputs(spark, root)
    posts = C.post_stats(inp.flagged, extra=["author_screen_name"])
    hits = posts.where(is_listed(F.col("author_screen_name"), inp.rules.blocked_senders))
    return hits.select("post_id", "author_screen_name", "first_seq")

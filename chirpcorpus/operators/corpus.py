"""Corpus tables built from typed, admission-flagged messages.

Every operator is an aggregation keyed by the table's key.  Aggregations
combine map-side before the shuffle, so a viral post or a bot sender that owns
a large share of the rows costs one partial row per task, not one hot task.
"Lowest seq wins" is expressed as ``min`` over a struct whose first field is
``seq`` (seq is unique), which needs no window and no sort of a whole group.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chirpcorpus.operators.skew import salted_join

#: Fields of the stored post snapshot, taken from its first admitted message.
SNAPSHOT = {
    "created_at": "post_created_at",
    "author_id": "author_id",
    "text": "post_text",
}


def _snapshot(extra: Sequence[str]) -> Column:
    fields = [F.col("seq").alias("first_seq")]
    fields += [F.col(src).alias(dst) for dst, src in SNAPSHOT.items()]
    fields += [F.col(c) for c in extra]
    return F.struct(*fields)


def post_stats(msgs: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    """One row per canonical post that has an admitted message.

    Columns: ``post_id``, ``first_seq`` (lowest admitted seq), ``created_at``,
    ``author_id``, ``text`` from that message's canonical post, any ``extra``
    message columns from the same message, and ``retweets_seen``: all valid
    retweet messages of the post, at any seq.
    """
    first = F.min(F.when(F.col("admitted"), _snapshot(extra)))
    return (
        msgs.groupBy("post_id")
        .agg(first.alias("s"), F.count_if(F.col("is_retweet")).alias("retweets_seen"))
        .where(F.col("s").isNotNull())
        .select("post_id", "s.*", "retweets_seen")
    )


def first_admissions(msgs: DataFrame) -> DataFrame:
    """``post_id`` and ``first_seq``, the lowest seq of an admitted message, of every stored post."""
    return msgs.where("admitted").groupBy("post_id").agg(F.min("seq").alias("first_seq"))


def lost_retweets(msgs: DataFrame, posts: DataFrame, hot: list = ()) -> DataFrame:
    """Retweets observed before their post was admitted: ``post_id``, ``lost_count``.

    ``posts`` needs ``post_id`` and ``first_seq``.  ``hot`` lists heavy post
    ids, whose retweets are spread over several tasks for the join.
    """
    rts = msgs.where(F.col("is_retweet")).select("post_id", "seq")
    joined = salted_join(rts, posts.select("post_id", "first_seq"), "post_id", "inner", "seq", list(hot))
    return (
        joined.where(F.col("seq") < F.col("first_seq"))
        .groupBy("post_id")
        .agg(F.count(F.lit(1)).alias("lost_count"))
    )


def stored_posts(msgs: DataFrame, hot: list = (), extra: Sequence[str] = ()) -> DataFrame:
    """Admitted, deduplicated posts with their observed retweet counts.

    A post's counter starts at its first admitted message: retweets with a
    lower seq are lost, every later valid retweet counts, redeliveries and
    blocked senders included.  Columns: ``post_id``, ``first_seq``,
    ``created_at``, ``author_id``, ``text``, extras, ``retweet_count``.
    """
    stats = post_stats(msgs, extra)
    lost = lost_retweets(msgs, stats, hot)
    count = F.col("retweets_seen") - F.coalesce(F.col("lost_count"), F.lit(0))
    return (
        stats.join(lost, "post_id", "left")
        .withColumn("retweet_count", count.cast("bigint"))
        .drop("retweets_seen", "lost_count")
    )


def corpus_users(msgs: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    """Senders with their first screen name and message count.

    ``user_id``, ``screen_name`` and ``extra`` (from the lowest-seq message), ``first_seq``
    and ``message_count`` (every valid message, rejected ones and
    redeliveries included).  Authors seen only inside retweets are absent.
    """
    first = F.min(F.struct("seq", "sender_screen_name", *extra))
    return (
        msgs.groupBy(F.col("sender_id").alias("user_id"))
        .agg(first.alias("s"), F.count(F.lit(1)).alias("message_count"))
        .select(
            "user_id",
            F.col("s.sender_screen_name").alias("screen_name"),
            F.col("s.seq").alias("first_seq"),
            *[F.col(f"s.{c}").alias(c) for c in extra],
            "message_count",
        )
    )


def retweet_edges(msgs: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    """One edge per retweet message id whose original names its author.

    ``retweet_id``, ``user_id`` (sender), ``retweeted_id``, ``retweeted_user_id``,
    ``seq`` and ``extra``, from the lowest-seq qualifying copy.  Edges are taken before
    admission, so they can point at posts the corpus never stored.
    """
    first = F.min(
        F.struct("seq", "sender_id", "retweeted_id", "retweeted_user_id", *extra)
    )
    return (
        msgs.where(F.col("is_retweet") & F.col("retweeted_user_id").isNotNull())
        .groupBy(F.col("message_id").alias("retweet_id"))
        .agg(first.alias("s"))
        .select(
            "retweet_id",
            F.col("s.sender_id").alias("user_id"),
            F.col("s.retweeted_id").alias("retweeted_id"),
            F.col("s.retweeted_user_id").alias("retweeted_user_id"),
            F.col("s.seq").alias("seq"),
            *[F.col(f"s.{c}").alias(c) for c in extra],
        )
    )


def message_times(msgs: DataFrame) -> DataFrame:
    """Outer message id to its own creation time; the highest seq wins."""
    last = F.max(F.struct(F.col("seq"), F.col("created_at")))
    return (
        msgs.groupBy("message_id")
        .agg(last.alias("s"))
        .select("message_id", F.col("s.created_at").alias("created_at"), F.col("s.seq").alias("seq"))
    )


def received_summary(flagged_all: DataFrame) -> DataFrame:
    """One-row tally over all deliveries, flagged with ``reason`` and ``admitted``."""
    valid = F.col("reason").isNull()
    return flagged_all.agg(
        F.count(F.lit(1)).alias("received"),
        F.count_if(valid).alias("valid"),
        F.count_if(~valid).alias("quarantined"),
        F.count_if(valid & F.coalesce(F.col("admitted"), F.lit(False))).alias("admitted"),
    )

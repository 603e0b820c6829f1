"""Timeline backfill: store archived timelines of users who have none yet.

A known user is *pending* while no stored timeline row has their user_id; one
stored row marks the user as done.  Candidate statuses are the pending users'
archive rows that are JSON objects with an ``id_str``; nothing else is parsed,
unwrapped or filtered.  A candidate is saved unless its id is already stored,
and of repeated fetches only the lowest seq is saved.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chirpcorpus.operators.decode import is_one_object
from chirpcorpus.operators.skew import hot_keys, salted_join

#: Fields read from an archived status.
STATUS_SCHEMA = "id_str string, created_at string, text string, retweeted_status string"


def distinct_keys(df: DataFrame, column: str) -> DataFrame:
    """Distinct non-null values of a column, aggregated map-side first."""
    return df.select(column).where(F.col(column).isNotNull()).distinct()


def pending_users(profiles: DataFrame, timelines: DataFrame) -> DataFrame:
    """Known user ids with no stored timeline row (exact string match)."""
    return distinct_keys(profiles, "user_id").join(
        distinct_keys(timelines, "user_id"), "user_id", "left_anti"
    )


def archive_statuses(archive: DataFrame) -> DataFrame:
    """Archive rows that are JSON objects with non-null ``id_str``, lightly typed."""
    s = F.from_json(F.col("value"), STATUS_SCHEMA)
    return (
        archive.where(is_one_object(F.col("value")))
        .select("seq", "user_id", "value", s.alias("s"))
        .where(F.col("s.id_str").isNotNull())
        .select(
            "seq", "user_id", F.col("s.id_str").alias("post_id"),
            F.col("s.created_at").alias("created_at"),
            F.col("s.retweeted_status").isNotNull().alias("is_retweet"),
            F.col("s.text").alias("text"), F.trim(F.col("value")).alias("payload"),
        )
    )


def only_new(df: DataFrame, existing: DataFrame, key: str) -> DataFrame:
    """Rows of ``df`` whose ``key`` is not in ``existing``."""
    return df.join(distinct_keys(existing, key), key, "left_anti")


def first_per_key(df: DataFrame, key: str, order: str, cols) -> DataFrame:
    """The lowest-``order`` row of each key, as an aggregation (skew-safe)."""
    first = F.min(F.struct(F.col(order), *[F.col(c) for c in cols]))
    return df.groupBy(key).agg(first.alias("s")).select(key, *[F.col(f"s.{c}").alias(c) for c in [order, *cols]])


def backfill(archive: DataFrame, profiles: DataFrame, timelines: DataFrame, hot_rows: int = 200_000):
    """Returns (pending users, statuses to append to the stored timelines)."""
    pending = pending_users(profiles, timelines)
    statuses = archive_statuses(archive)
    hot = hot_keys(archive.select("user_id"), "user_id", min_rows=hot_rows)
    cand = salted_join(statuses, pending, "user_id", "left_semi", "seq", hot)
    firsts = first_per_key(cand, "post_id", "seq", ["user_id", "created_at", "payload"])
    saved = only_new(firsts, timelines, "post_id").select("post_id", "user_id", "created_at", "payload")
    return pending, saved


def missing_statuses(archive: DataFrame, timelines: DataFrame) -> DataFrame:
    """Archived statuses of users with stored timelines that an interrupted dump left out."""
    covered = distinct_keys(timelines, "user_id")
    candidates = archive_statuses(archive).join(covered, "user_id", "left_semi")
    firsts = first_per_key(candidates, "post_id", "seq", ["user_id", "created_at", "payload"])
    return only_new(firsts, timelines, "post_id").select("post_id", "user_id", "created_at", "payload")


def page_statuses(pages: DataFrame) -> DataFrame:
    """The items of timeline pages (``page``, ``user_id``, ``items``: a JSON array) as archive rows in page order.

    ``value`` is the item's JSON text, and null for a null item.
    """
    items = pages.select("page", "user_id", F.posexplode(F.from_json("items", "array<string>")).alias("place", "value"))
    return items.select(F.struct("page", "place").alias("seq"), "user_id", "value")


def backfill_report(pending: DataFrame, saved: DataFrame) -> DataFrame:
    """Rows saved per pending user, zero included: ``user_id``, ``saved_count``."""
    counts = saved.groupBy("user_id").agg(F.count(F.lit(1)).alias("n"))
    return pending.join(counts, "user_id", "left").select(
        "user_id", F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("saved_count")
    )

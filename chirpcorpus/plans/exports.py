"""Jobs that write tables: content exports, backfill, profile merge, purge.

Each job writes under a fresh folder in the session's work folder and returns
the written table read back, so the returned rows are what was committed.
"""

from __future__ import annotations

import os
from typing import Optional

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chirpcorpus.functions.times import wall_clock
from chirpcorpus.operators import backfill as BF
from chirpcorpus.operators import content as E
from chirpcorpus.operators import corpus as C
from chirpcorpus.operators.decode import is_one_object
from chirpcorpus.plans.inputs import Inputs
from chirpcorpus.session import new_run_dir
from chirpcorpus.sources import tables as T
from chirpcorpus.sources import word_lists as wl
from chirpcorpus.sources.store import BatchStore, write_table


def _content_posts(spark: SparkSession, root: str) -> DataFrame:
    return C.post_stats(Inputs(spark, root).flagged, extra=["post"])


def post_content_export(spark: SparkSession, root: str) -> DataFrame:
    """Write the post_content table: full text, entity source and post type."""
    return write_table(E.post_content(_content_posts(spark, root)), "post_content")


def post_media_export(spark: SparkSession, root: str) -> DataFrame:
    """Write the post_media table: one row per top-level media item."""
    return write_table(E.post_media(_content_posts(spark, root)), "post_media")


def post_urls_export(spark: SparkSession, root: str) -> DataFrame:
    """Write the post_urls table: one row per link."""
    return write_table(E.post_urls(_content_posts(spark, root)), "post_urls")


def post_hashtags_export(spark: SparkSession, root: str) -> DataFrame:
    """Write the post_hashtags table: one row per hashtag occurrence."""
    return write_table(E.post_hashtags(_content_posts(spark, root)), "post_hashtags")


def word_list_terms(spark: SparkSession, root: str) -> DataFrame:
    """Distinct (list_name, term) pairs of the word-list lines."""
    return wl.list_terms(T.read_word_lines(spark, root))


def post_scan_by_day(posts: DataFrame, day: Optional[str] = None) -> DataFrame:
    """Posts of the stored table created on calendar day ``day`` (``YYYY-MM-DD``), or all.

    The day is a range of times, which the scan of the stored files applies.
    """
    if day is not None:
        start = F.lit(day).cast("timestamp_ntz")
        posts = posts.where((F.col("created_at") >= start) & (F.col("created_at") < start + F.expr("interval 1 day")))
    return posts.select("post_id", "created_at", "author_id")


def post_lookup(posts: DataFrame, post_id: str) -> DataFrame:
    """The post of the stored table with exactly this id (string comparison): zero or one row."""
    return posts.where(F.col("post_id") == F.lit(post_id)).select(
        "post_id", "first_seq", "created_at", "author_id", "text"
    )


def archive_statuses_typed(spark: SparkSession, root: str) -> DataFrame:
    """One typed row per distinct archived status id; the lowest seq wins."""
    st = BF.archive_statuses(T.read_archive(spark, root))
    first = F.min(F.struct("seq", "user_id", "created_at", "is_retweet", "text"))
    return st.groupBy("post_id").agg(first.alias("s"), F.count(F.lit(1)).alias("fetch_count")).select(
        "post_id", F.col("s.user_id").alias("user_id"), F.col("s.seq").alias("first_seq"),
        F.col("s.created_at").alias("created_at"), F.col("s.is_retweet").alias("is_retweet"),
        F.col("s.text").alias("text"), "fetch_count",
    )


def user_timeline_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per user with stored timeline rows: statuses, retweets, time range."""
    tl = T.read_timelines(spark, root)
    ts = wall_clock(F.col("created_at"))
    is_rt = F.get_json_object(F.col("payload"), "$.retweeted_status").isNotNull()
    return tl.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("statuses"),
        F.count_if(is_rt).alias("retweets"),
        F.min(ts).alias("first_created"),
        F.max(ts).alias("last_created"),
    )


def pending_user_profiles(spark: SparkSession, root: str) -> DataFrame:
    """Known users without any stored timeline, with profile fields: a work list."""
    profiles = T.read_profiles(spark, root)
    pending = BF.pending_users(profiles, T.read_timelines(spark, root))
    count = F.get_json_object(F.col("payload"), "$.statuses_count").try_cast("bigint")
    return profiles.join(pending, "user_id", "left_semi").select(
        "user_id", "screen_name", count.alias("statuses_count")
    )


class TimelineStore:
    """Stored timelines: the landed table plus committed backfill batches."""

    def __init__(self, spark: SparkSession, base: DataFrame, root: str):
        self.base = base
        self.added = BatchStore(spark, root)

    def timelines(self, before: Optional[int] = None) -> DataFrame:
        cols = ["post_id", "user_id", "created_at", "payload"]
        added = self.added.read("timelines", before=before)
        if added is None:
            return self.base.select(*cols)
        return self.base.select(*cols).unionByName(added.select(*cols))

    def run(self, archive: DataFrame, profiles: DataFrame, batch: int) -> DataFrame:
        """Backfill as batch ``batch``; the appended rows commit together."""
        pending, saved = BF.backfill(archive, profiles, self.timelines(before=batch))
        self.added.write(saved, "timelines", batch)
        committed = self.added.read("timelines").where(F.col("batch") == batch)
        report = BF.backfill_report(pending, committed.drop("batch"))
        self.added.write(report, "reports", batch)
        return self.added.read("reports").where(F.col("batch") == batch).drop("batch")


    def repair(self, archive: DataFrame, batch: int) -> DataFrame:
        """Complete the stored timelines from the archive as batch ``batch``; per user, rows before and added."""
        before = self.timelines(before=batch)
        self.added.write(BF.missing_statuses(archive, before), "timelines", batch)
        added = self.added.read_batch("timelines", batch).groupBy("user_id").agg(F.count(F.lit(1)).alias("added_count"))
        stored = before.groupBy("user_id").agg(F.count(F.lit(1)).alias("stored_before"))
        return stored.join(added, "user_id", "left").na.fill(0, ["added_count"])


def timeline_repair(spark: SparkSession, root: str) -> DataFrame:
    """Add to the stored timelines what interrupted dumps missed; rows before and added per user."""
    store = TimelineStore(spark, T.read_timelines(spark, root), new_run_dir(spark, "timeline-repair"))
    return store.repair(T.read_archive(spark, root), 0)


def page_backfill(spark: SparkSession, pages: DataFrame, profiles: DataFrame, timelines: DataFrame) -> DataFrame:
    """Backfill pending users from whole timeline pages; pages, statuses in them and statuses saved per user."""
    store = TimelineStore(spark, timelines, new_run_dir(spark, "page-backfill"))
    saved = store.run(BF.page_statuses(pages), profiles, 0)
    length = F.coalesce(F.json_array_length("items"), F.lit(0))
    counts = pages.groupBy("user_id").agg(F.count(F.lit(1)).alias("pages"), F.sum(length).cast("long").alias("statuses"))
    return saved.join(counts, "user_id", "left").na.fill(0).select("user_id", "pages", "statuses", "saved_count")


def timeline_backfill(spark: SparkSession, root: str) -> DataFrame:
    """Backfill archived timelines of pending users; saved statuses per user."""
    store = TimelineStore(spark, T.read_timelines(spark, root), new_run_dir(spark, "backfill"))
    return store.run(T.read_archive(spark, root), T.read_profiles(spark, root), 0)


def timeline_backfill_rerun(spark: SparkSession, root: str) -> DataFrame:
    """Backfill twice; the second run resumes and adds nothing already stored."""
    store = TimelineStore(spark, T.read_timelines(spark, root), new_run_dir(spark, "backfill"))
    archive, profiles = T.read_archive(spark, root), T.read_profiles(spark, root)
    store.run(archive, profiles, 0)
    return store.run(archive, profiles, 1)


def backfill_report(spark: SparkSession, root: str) -> DataFrame:
    """One row about a backfill: users known, pending and filled, and statuses saved and skipped."""
    archive, profiles = T.read_archive(spark, root), T.read_profiles(spark, root)
    fetched = archive.groupBy("user_id").agg(F.count(F.lit(1)).alias("rows"))
    users = timeline_backfill(spark, root).join(fetched, "user_id", "left")
    saved = F.col("saved_count")
    counts = {
        "known_users": F.lit(0), "pending_users": F.lit(1), "filled_users": (saved > 0).cast("int"),
        "saved_statuses": saved, "skipped_rows": F.coalesce("rows", F.lit(0)) - saved,
    }
    known = profiles.select(*[F.lit(int(c == "known_users")).alias(c) for c in counts])
    parts = known.unionByName(users.select(*[v.alias(c) for c, v in counts.items()]))
    return parts.agg(*[F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c) for c in counts])


def merge_profiles(known: DataFrame, senders: DataFrame) -> DataFrame:
    """Insert-only merge: known rows unchanged, plus unseen senders as new.

    ``known`` has ``user_id``, ``screen_name``; ``senders`` has ``user_id``,
    ``screen_name`` (first seen).  Existing rows are never updated.
    """
    old = known.select("user_id", "screen_name", F.lit(False).alias("is_new"))
    new = BF.only_new(senders.select("user_id", "screen_name"), known, "user_id").select(
        "user_id", "screen_name", F.lit(True).alias("is_new")
    )
    return old.unionByName(new)


def profile_merge(spark: SparkSession, root: str) -> DataFrame:
    """Write the merged profile table of known profiles and new senders."""
    senders = C.corpus_users(Inputs(spark, root).messages)
    return write_table(merge_profiles(T.read_profiles(spark, root), senders), "profiles")


DELETE_SCHEMA = "delete struct<status: struct<id_str: string, user_id_str: string>>"


def deletion_notices(deliveries: DataFrame) -> DataFrame:
    """Deletion notices: ``post_id``, ``notice_seq`` (lowest), ``deleted_user_id``."""
    d = F.from_json(F.col("value"), DELETE_SCHEMA)["delete"]["status"]
    notices = deliveries.where(is_one_object(F.col("value"))).select(
        "seq", d["id_str"].alias("post_id"), d["user_id_str"].alias("uid")
    ).where(F.col("post_id").isNotNull())
    first = F.min(F.struct("seq", "uid"))
    return notices.groupBy("post_id").agg(first.alias("s")).select(
        "post_id", F.col("s.seq").alias("notice_seq"), F.col("s.uid").alias("deleted_user_id")
    )


def deleted_posts(spark: SparkSession, root: str) -> DataFrame:
    """Stored posts that received a deletion notice."""
    inp = Inputs(spark, root)
    stored = C.post_stats(inp.flagged).select("post_id")
    return deletion_notices(inp.deliveries).join(stored, "post_id", "left_semi")


def corpus_purge(spark: SparkSession, root: str) -> DataFrame:
    """Rewrite the corpus and its content tables without deleted posts."""
    inp = Inputs(spark, root)
    out = new_run_dir(spark, "purge")
    posts = inp.stored_posts(["post"])
    gone = deletion_notices(inp.deliveries).select("post_id")
    kept = posts.join(gone, "post_id", "left_anti")
    kept_path = os.path.join(out, "posts")
    kept.write.mode("overwrite").parquet(kept_path)
    kept = spark.read.parquet(kept_path)
    kept.select("post_id", "retweet_count").write.mode("overwrite").parquet(os.path.join(out, "retweet_counts"))
    E.post_content(kept).write.mode("overwrite").parquet(os.path.join(out, "post_content"))
    E.post_media(kept).write.mode("overwrite").parquet(os.path.join(out, "post_media"))
    E.post_urls(kept).write.mode("overwrite").parquet(os.path.join(out, "post_urls"))
    E.post_hashtags(kept).write.mode("overwrite").parquet(os.path.join(out, "post_hashtags"))
    return kept.select("post_id", "first_seq", "created_at", "author_id", "text", "retweet_count")

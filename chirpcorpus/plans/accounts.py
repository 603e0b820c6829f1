"""Jobs about single accounts: what is stored about a user, and the removal of automated accounts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chirpcorpus.functions.text import is_listed
from chirpcorpus.operators import corpus as C
from chirpcorpus.operators.decode import messages
from chirpcorpus.plans.exports import merge_profiles
from chirpcorpus.plans.ingest import Corpus, corpus_store, ingest_batch
from chirpcorpus.plans.ingest_queries import run_ingest
from chirpcorpus.plans.inputs import Inputs
from chirpcorpus.session import new_run_dir
from chirpcorpus.sources.keyed import KeyedStore, KeyedTable, keep_all
from chirpcorpus.sources.store import write_table
from chirpcorpus.sources.tables import read_profiles, read_timelines

#: (user_id, collection, record_id, content), by the user it is about
RECORDS = {"records": KeyedTable("user_id", keep_all)}


def index_user_records(store: KeyedStore, corpus: Corpus, profiles: DataFrame, timelines: DataFrame) -> None:
    """Store which records of the corpus, the profiles and the timelines are about each user.

    The rows are dealt to buckets by user and sorted by user, so a request reads
    one bucket and skips the row groups of other users.
    """
    row = lambda user, collection, record, content: [
        F.col(user).alias("user_id"), F.lit(collection).alias("collection"),
        F.col(record).alias("record_id"), F.col(content).alias("content"),
    ]
    edges = corpus.retweets().withColumn("about", F.explode(F.array_distinct(F.array("user_id", "retweeted_user_id"))))
    parts = [
        corpus.posts().select(row("author_id", "posts", "post_id", "text")),
        edges.select(row("about", "retweets", "retweet_id", "retweeted_id")),
        merge_profiles(profiles, corpus.users()).select(row("user_id", "users", "user_id", "screen_name")),
        timelines.select(row("user_id", "timelines", "post_id", "payload")),
    ]
    records = parts[0].unionByName(parts[1]).unionByName(parts[2]).unionByName(parts[3])
    with store.commit(0) as commit:
        if not commit.done:
            commit.add("records", records.where("user_id is not null"))


def user_records(store: KeyedStore, user_id: str) -> DataFrame:
    """Every stored record about one user: ``collection``, ``record_id`` and ``content``."""
    wanted = store.spark.createDataFrame([(user_id,)], "user_id string")
    found = store.read("records", touching=wanted)
    if found is None:
        return store.spark.createDataFrame([], "collection string, record_id string, content string")
    return found.where(F.col("user_id") == user_id).select("collection", "record_id", "content")


def listed_accounts(valid: DataFrame, names) -> DataFrame:
    """Ids of accounts that had one of the screen ``names`` in some valid message, as sender or as author."""
    sender = valid.select(F.col("sender_id").alias("user_id"), F.col("sender_screen_name").alias("name"))
    author = valid.select(F.col("author_id").alias("user_id"), F.col("author_screen_name").alias("name"))
    named = sender.unionByName(author).where(is_listed(F.col("name"), names) & F.col("user_id").isNotNull())
    return named.select("user_id").distinct()


def ingest_without(spark: SparkSession, root: str, accounts: DataFrame | None = None) -> Corpus:
    """A corpus as if nothing from ``accounts`` (``user_id``) had ever been received.

    Neither messages they sent nor messages about their posts count, so their
    posts, retweets, edges and activity are gone.  Without ``accounts``, those
    that had a blocked sender's name are taken.
    """
    inp = Inputs(spark, root)
    # Written once, because the accounts and their messages are both looked up in it, several times each.
    names = ["seq", "sender_id", "sender_screen_name", "author_id", "author_screen_name"]
    valid = write_table(messages(inp.decoded).select(names), "message-accounts")
    gone = listed_accounts(valid, inp.rules.blocked_senders) if accounts is None else accounts
    theirs = valid.select("seq", F.explode(F.array("sender_id", "author_id")).alias("user_id"))
    removed = write_table(theirs.join(gone, "user_id", "left_semi").select("seq"), "removed-messages")
    store = corpus_store(spark, new_run_dir(spark, "without-accounts"))
    ingest_batch(spark, inp.deliveries.join(removed, "seq", "left_anti"), inp.rules, store, 0)
    return Corpus(store)


def bot_contribution_removal(spark: SparkSession, root: str) -> DataFrame:
    """Stored posts and retweet counts after the removal of automated accounts."""
    return ingest_without(spark, root).corpus()


def user_records_export(spark: SparkSession, root: str, user_id: str | None = None) -> DataFrame:
    """Everything stored about a user; by default the known user with the most stored timeline rows."""
    profiles, timelines = read_profiles(spark, root), read_timelines(spark, root)
    store = KeyedStore(spark, new_run_dir(spark, "user-records"), RECORDS)
    index_user_records(store, run_ingest(spark, root), profiles, timelines)
    if user_id is None:
        rows = profiles.select("user_id").join(timelines.groupBy("user_id").count(), "user_id", "left")
        first = rows.orderBy(F.desc_nulls_last("count"), "user_id").first()
        user_id = first and first["user_id"]
    return user_records(store, user_id)


def follower_growth(corpus: Corpus) -> DataFrame:
    """Followers of each author at their first and at their last stored post that reports them.

    Columns: ``author_id``, ``posts`` (those that report followers), ``first_followers``,
    ``last_followers`` and ``growth``.  Posts created at the same time are taken by id.
    """
    posts = corpus.post_fields(followers=("$.user.followers_count", "bigint"))
    state = F.struct("created_at", "post_id", "followers")
    return (
        posts.where("author_id is not null and followers is not null")
        .groupBy("author_id")
        .agg(F.count(F.lit(1)).alias("posts"), F.min(state).alias("first"), F.max(state).alias("last"))
        .select(
            "author_id", "posts", F.col("first.followers").alias("first_followers"),
            F.col("last.followers").alias("last_followers"),
            (F.col("last.followers") - F.col("first.followers")).alias("growth"),
        )
    )


def author_follower_growth(spark: SparkSession, root: str) -> DataFrame:
    """How the audience of each stored author grew between their first and last stored post."""
    return follower_growth(run_ingest(spark, root))

"""One corpus from several sources, and the stored corpus under other block lists."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chirpcorpus.operators import corpus as C
from chirpcorpus.operators.admission import AdmissionRules, with_admission
from chirpcorpus.operators.decode import decode_messages
from chirpcorpus.plans.inputs import Inputs
from chirpcorpus.plans.reports import hashtag_post_counts
from chirpcorpus.sources import tables as T
from chirpcorpus.sources.store import write_table

POST = ["post_id", "first_seq", "created_at", "author_id", "text", "retweet_count"]


def _with_id(payload, post_id):
    """A stored status with its id put back as the last field."""
    field = F.substr(F.to_json(F.struct(post_id.alias("id_str"))), F.lit(2))
    return F.concat(F.regexp_replace(payload, r"\s*\}\s*\z", ","), field)


def unified_corpus(spark: SparkSession, root: str) -> DataFrame:
    """Write one table of the posts of the stream, the stored timelines and the archive, each post once.

    A post comes from the first of these sources that has an admitted message of
    it, and there from the earliest one.
    """
    inp = Inputs(spark, root)
    stored = T.read_timelines(spark, root)
    nothing = F.lit(None).cast("timestamp").alias("landed_at")
    sources = {
        "stream": inp.deliveries,
        # Stored rows have no arrival number; their ids give the order.
        "stored": stored.select(F.col("post_id").alias("seq"), nothing, _with_id(F.col("payload"), F.col("post_id")).alias("value")),
        "archive": T.read_archive(spark, root).select("seq", nothing, "value"),
    }
    found = None
    for rank, (source, rows) in enumerate(sources.items()):
        posts = C.post_stats(with_admission(decode_messages(rows), inp.rules)).select(
            "post_id", F.struct(F.lit(rank).alias("rank"), F.lit(source).alias("source"), "created_at", "author_id", "text").alias("post")
        )
        found = posts if found is None else found.unionByName(posts)
    first = found.groupBy("post_id").agg(F.min("post").alias("post"))
    return write_table(first.select("post_id", "post.source", "post.created_at", "post.author_id", "post.text"), "posts")


def relisted_posts(inp: Inputs, rules: AdmissionRules) -> tuple:
    """(old, new): the stored posts under the present rules and under ``rules``, from messages decoded once."""
    columns = ["seq", "post_id", "is_retweet", "sender_screen_name", "hashtags", *C.SNAPSHOT.values()]
    rows = write_table(inp.messages.select(columns), "typed-messages")
    return tuple(C.stored_posts(with_admission(rows, r), inp.hot_posts).select(POST) for r in (inp.rules, rules))


def blocklist_update(spark: SparkSession, root: str, senders=(), hashtags=None) -> DataFrame:
    """Write the posts as the new block lists give them, and return those that enter, leave or change.

    By default no sender is blocked, and besides the present hashtags the one
    that most posts use.
    """
    inp = Inputs(spark, root)
    if hashtags is None:
        top = hashtag_post_counts(spark, root).orderBy(F.desc("posts"), "hashtag").first()
        hashtags = [*inp.rules.blocked_hashtags, *([top["hashtag"]] if top else [])]
    old, new = relisted_posts(inp, replace(inp.rules, blocked_senders=tuple(senders), blocked_hashtags=tuple(hashtags)))
    new = write_table(new, "posts")
    row = lambda posts, name: posts.select("post_id", F.struct(*POST[1:]).alias(name))
    both = row(old, "old").join(row(new, "new"), "post_id", "full").where(~F.col("old").eqNullSafe(F.col("new")))
    change = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").otherwise("changed")
    return both.select(
        "post_id", change.alias("change"), F.col("old.retweet_count").alias("old_retweet_count"), F.col("new.retweet_count").alias("new_retweet_count")
    )

"""Full-text search over posts: an inverted index with term statistics and relevance scores.

The index has a row per post and token, dealt to buckets by token and sorted by
it, so a search reads a bucket per term and in it the row groups of that term.
Each row carries the post's length, so scoring needs no join with the posts.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chirpcorpus.functions.text import lower_term, tokens
from chirpcorpus.sources.keyed import KeyedStore, KeyedTable, add_up, keep_all

TABLES = {
    # (term, post_id, occurrences, length)
    "postings": KeyedTable("term", keep_all),
    # (name, total) of posts and of their tokens
    "totals": KeyedTable("name", add_up(["name"], "total")),
}

#: How soon further occurrences of a term stop adding to the score.
SATURATION = 1.2
#: How much of the score's length correction applies.
LENGTH_WEIGHT = 0.75


def search_index(spark: SparkSession, root: str, buckets: int = 64) -> KeyedStore:
    """The search index under ``root``."""
    return KeyedStore(spark, root, TABLES, buckets)


def index_posts(index: KeyedStore, posts: DataFrame, number: int) -> None:
    """Add posts (``post_id``, ``full_text``; null counts as empty) that the index does not have yet, as commit ``number``."""
    with index.commit(number) as commit:
        if commit.done:
            return
        words = posts.select("post_id", F.coalesce(tokens(F.col("full_text")), F.array()).alias("tokens"))
        found = words.select("post_id", F.size("tokens").alias("length"), F.explode("tokens").alias("term"))
        commit.add("postings", found.groupBy("term", "post_id", "length").agg(F.count(F.lit(1)).alias("occurrences")))
        sums = words.agg(F.count(F.lit(1)).alias("posts"), F.coalesce(F.sum(F.size("tokens")), F.lit(0)).alias("tokens"))
        commit.add("totals", sums.unpivot([], ["posts", "tokens"], "name", "total"))


def search_posts(index: KeyedStore, terms: Iterable) -> DataFrame:
    """Posts with at least one of ``terms``: ``post_id``, ``matched_terms`` and ``score``.

    Terms match whole tokens in any case.  The score adds up over the terms: rare
    terms count more, and so do repeated ones, less so in long posts.
    """
    spark, wanted = index.spark, sorted({lower_term(t) for t in terms})
    asked = spark.createDataFrame([(t,) for t in wanted], "term string")
    hits, totals = index.read("postings", touching=asked), index.read("totals")
    if hits is None:
        return spark.createDataFrame([], "post_id string, matched_terms int, score double")
    total = dict(totals.select("name", "total").collect())
    hits = hits.where(F.col("term").isin(wanted))
    # One row per term that was asked for, so its size is known.
    spread = F.broadcast(hits.groupBy("term").agg(F.count(F.lit(1)).alias("n")))
    rarity = F.log(1 + (total["posts"] - F.col("n") + 0.5) / (F.col("n") + 0.5))
    length = 1 - LENGTH_WEIGHT + LENGTH_WEIGHT * F.col("length") / (max(total["tokens"], 1) / max(total["posts"], 1))
    often = F.col("occurrences") * (SATURATION + 1) / (F.col("occurrences") + SATURATION * length)
    return hits.join(spread, "term").groupBy("post_id").agg(
        F.count(F.lit(1)).cast("int").alias("matched_terms"), F.sum(rarity * often).alias("score")
    )

"""Approximate summaries and samples of the corpus.

These answer "how many" and "how is it spread" questions at a bounded cost
per task, whatever the data size:

* distinct counts use HyperLogLog sketches (``hll_sketch_agg``), merged
  map-side, so each task ships one compact binary sketch per group; the
  sketches are exact for small sets and can be stored and unioned later;
* quantiles use Greenwald-Khanna summaries (``percentile_approx``), whose
  rank error is at most ``1 / QUANTILE_ACCURACY`` of the row count;
* heavy hashtags are found by one aggregation with map-side combining
  followed by a threshold on the total, which is itself one scalar aggregate;
* the sample keeps a post when a seeded hash of its id falls below the
  sampling rate, so the choice is independent per post, repeatable with the
  same seed, and does not depend on partitioning or task retries.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chirpcorpus.operators import content as E
from chirpcorpus.operators import corpus as C
from chirpcorpus.plans.inputs import Inputs

#: Log2 of the HyperLogLog sketch size.  With 2**16 buckets the relative
#: standard error is about 0.4%, so a 2% error bound is five errors away.
SKETCH_LG_K = 16

#: Accuracy parameter of ``percentile_approx``: rank error at most N / 10000.
QUANTILE_ACCURACY = 10_000

#: Quantiles reported for text lengths and retweet counts.
LENGTH_QUANTILES = (0.5, 0.9, 0.99)
RETWEET_QUANTILES = (0.5, 0.9, 0.99, 0.999)

#: A hashtag is heavy when it makes up at least this share of all occurrences.
HEAVY_SHARE = 0.01

#: Default sampling rate and seed of :func:`sample_posts_by_language`.
SAMPLE_RATE = 0.1
SAMPLE_SEED = 20190301

#: Resolution of the hash-based coin: the hash is reduced modulo this.
_COIN_SIDES = 1 << 30


def keep_with_probability(key: Column, rate: float, seed: int) -> Column:
    """True for a fraction ``rate`` of keys, chosen by a seeded hash of ``key``.

    Each key's outcome is fixed by (key, seed) alone, so reruns, retries and
    different partitionings keep the same rows.
    """
    coin = F.pmod(F.xxhash64(F.lit(seed), key), F.lit(_COIN_SIDES))
    return coin < F.lit(int(round(rate * _COIN_SIDES)))


def approx_distinct(c: str) -> Column:
    """Estimated number of distinct non-null values of column ``c``."""
    return F.hll_sketch_estimate(F.hll_sketch_agg(F.col(c), SKETCH_LG_K))


def quantile_rows(df: DataFrame, value: str, qs, out: str, out_type: str) -> DataFrame:
    """One row per quantile ``q``: the approximate ``value`` at that rank."""
    qs = [float(q) for q in qs]
    est = df.where(F.col(value).isNotNull()).agg(
        F.percentile_approx(F.col(value), F.array(*[F.lit(q) for q in qs]), QUANTILE_ACCURACY).alias("v")
    )
    return est.select(F.arrays_zip(F.array(*[F.lit(q) for q in qs]).alias("q"), F.col("v").alias("v")).alias("z")).select(
        F.explode("z").alias("z")
    ).select(F.col("z.q").alias("q"), F.col("z.v").cast(out_type).alias(out)).where(F.col(out).isNotNull())


def _stored_posts(inp: Inputs) -> DataFrame:
    return C.post_stats(inp.flagged, extra=["post"])


def approx_daily_senders(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct senders per day of message creation; every day listed."""
    m = Inputs(spark, root).messages
    return m.groupBy(F.to_date("created_at").alias("day")).agg(
        approx_distinct("sender_id").alias("senders")
    )


def approx_heavy_hashtags(spark: SparkSession, root: str) -> DataFrame:
    """Hashtags with at least ``HEAVY_SHARE`` of all hashtag occurrences in stored posts."""
    rows = E.post_hashtags(_stored_posts(Inputs(spark, root))).where(F.col("hashtag").isNotNull())
    counts = rows.groupBy("hashtag").agg(F.count(F.lit(1)).alias("occurrences"))
    total = counts.agg(F.sum("occurrences")).scalar()
    return counts.where(F.col("occurrences") >= F.lit(HEAVY_SHARE) * total)


def approx_length_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Median, 90th and 99th percentile of stored posts' full text lengths."""
    posts = _stored_posts(Inputs(spark, root))
    lengths = posts.select(F.length(E.full_text_of(F.col("post"))).alias("n"))
    return quantile_rows(lengths, "n", LENGTH_QUANTILES, "length", "int")


def approx_retweet_count_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Quantiles of observed retweet counts across stored posts."""
    corpus = Inputs(spark, root).corpus()
    return quantile_rows(corpus, "retweet_count", RETWEET_QUANTILES, "retweet_count", "bigint")


def approx_distinct_hashtags(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct hashtags (of stored posts), senders and posts (of valid messages)."""
    inp = Inputs(spark, root)
    tags = E.post_hashtags(_stored_posts(inp)).agg(
        approx_distinct("hashtag")
    ).scalar()
    return inp.messages.agg(
        approx_distinct("sender_id").alias("senders"),
        approx_distinct("post_id").alias("posts"),
    ).select(tags.alias("hashtags"), "senders", "posts")


def sample_posts(posts: DataFrame, rate: float = SAMPLE_RATE, seed: int = SAMPLE_SEED) -> DataFrame:
    """Each row of ``posts`` kept independently with probability ``rate``.

    Independent choices make the sample stratified by any column: every
    group keeps about ``rate`` of its rows.
    """
    return posts.where(keep_with_probability(F.col("post_id"), rate, seed))


def sample_posts_by_language(spark: SparkSession, root: str) -> DataFrame:
    """About a tenth of the stored posts of each canonical language, null included."""
    posts = C.post_stats(Inputs(spark, root).flagged, extra=["post_lang"])
    return sample_posts(posts).select("post_id", F.col("post_lang").alias("lang"))


def hashtag_daily_sketches(flagged: DataFrame) -> DataFrame:
    """Per creation day and exact hashtag of admitted messages: messages and a sender sketch.

    ``senders_sketch`` is a HyperLogLog sketch of the distinct senders whose
    admitted messages carried the hashtag that day; sketches of several days
    merge into the distinct count over the range (:func:`reach_between`).
    """
    rows = flagged.where(F.col("admitted")).select(
        F.to_date("created_at").alias("day"), "sender_id", F.explode("hashtags").alias("hashtag")
    ).where(F.col("hashtag").isNotNull())
    return rows.groupBy("day", "hashtag").agg(
        F.count(F.lit(1)).alias("messages"),
        F.hll_sketch_agg("sender_id", SKETCH_LG_K).alias("senders_sketch"),
    ).withColumn("senders", F.hll_sketch_estimate("senders_sketch"))


def reach_between(daily: DataFrame, first_day: str, last_day: str) -> DataFrame:
    """Distinct senders per hashtag over days ``first_day`` to ``last_day`` (inclusive).

    Merges the stored daily sketches: one aggregation over at most one row
    per (day, hashtag), whatever the message volume.
    """
    days = daily.where(F.col("day").between(F.lit(first_day).cast("date"), F.lit(last_day).cast("date")))
    return days.groupBy("hashtag").agg(
        F.sum("messages").alias("messages"),
        F.hll_sketch_estimate(F.hll_union_agg("senders_sketch")).alias("senders"),
    )


def hashtag_daily_reach(spark: SparkSession, root: str) -> DataFrame:
    """Daily distinct senders per hashtag of admitted messages, with mergeable sketches."""
    daily = hashtag_daily_sketches(Inputs(spark, root).flagged)
    return daily.select("day", "hashtag", "messages", "senders", "senders_sketch")

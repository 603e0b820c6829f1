"""Reports over the corpus: hashtags, links, terms, volumes, senders, lags.

Every report is a declarative plan over the decoded deliveries (and the word
lists); grouping happens by aggregation with map-side combining, and rankings
use per-group limits, so no group is ever collected into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chirpcorpus.functions.text import is_listed, tokens
from chirpcorpus.functions.urls import url_host
from chirpcorpus.operators import content as E
from chirpcorpus.operators import corpus as C
from chirpcorpus.plans.inputs import Inputs
from chirpcorpus.sources import word_lists as wl


def _posts_with_struct(inp: Inputs, extra=()) -> DataFrame:
    return C.post_stats(inp.flagged, extra=["post", *extra])


def _hashtag_rows(inp: Inputs, keep=()) -> DataFrame:
    return E.post_hashtags(_posts_with_struct(inp, keep), keep=keep)


def hashtag_post_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per exact hashtag text: distinct stored posts using it, and occurrences."""
    rows = _hashtag_rows(Inputs(spark, root)).where(F.col("hashtag").isNotNull())
    return rows.groupBy("hashtag").agg(
        F.countDistinct("post_id").alias("posts"), F.count(F.lit(1)).alias("occurrences")
    )


def daily_top_hashtags(spark: SparkSession, root: str) -> DataFrame:
    """The ten hashtags on most stored posts of each creation day."""
    inp = Inputs(spark, root)
    rows = E.post_hashtags(_posts_with_struct(inp), keep=["created_at"]).where(
        F.col("hashtag").isNotNull()
    )
    per_day = rows.groupBy(F.to_date("created_at").alias("day"), "hashtag").agg(
        F.countDistinct("post_id").alias("posts")
    )
    w = Window.partitionBy("day").orderBy(F.desc("posts"), F.asc("hashtag"))
    return (
        per_day.withColumn("rank", F.row_number().over(w).cast("int"))
        .where(F.col("rank") <= 10)
        .select("day", "rank", "hashtag", "posts")
    )


def hour_of(ts) -> "F.Column":
    """Wall-clock timestamp truncated to its hour, keeping TIMESTAMP_NTZ."""
    return F.make_timestamp_ntz(
        F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts), F.lit(0), F.lit(0)
    )


def hourly_message_volume(spark: SparkSession, root: str) -> DataFrame:
    """Valid messages per hour of creation: all, retweets and originals."""
    m = Inputs(spark, root).messages
    return (
        m.groupBy(hour_of(F.col("created_at")).alias("hour"))
        .agg(F.count(F.lit(1)).alias("messages"), F.count_if("is_retweet").alias("retweets"))
        .withColumn("originals", F.col("messages") - F.col("retweets"))
    )


def daily_active_senders(spark: SparkSession, root: str) -> DataFrame:
    """Distinct senders and valid messages per day of message creation."""
    m = Inputs(spark, root).messages
    return m.groupBy(F.to_date("created_at").alias("day")).agg(
        F.countDistinct("sender_id").alias("senders"), F.count(F.lit(1)).alias("messages")
    )


def top_retweeted_posts(spark: SparkSession, root: str) -> DataFrame:
    """The hundred stored posts with the most observed retweets."""
    order = [F.desc("retweet_count"), F.asc("post_id")]
    top = Inputs(spark, root).corpus().orderBy(*order).limit(100)
    w = Window.orderBy(*order)
    return top.select(
        F.row_number().over(w).cast("int").alias("rank"), "post_id", "author_id", "retweet_count"
    )


def author_retweet_totals(spark: SparkSession, root: str) -> DataFrame:
    """Per original author: edges pointing at them, distinct retweeters and posts."""
    edges = C.retweet_edges(Inputs(spark, root).messages)
    return edges.groupBy(F.col("retweeted_user_id").alias("author_id")).agg(
        F.count(F.lit(1)).alias("edges"),
        F.countDistinct("user_id").alias("retweeters"),
        F.countDistinct("retweeted_id").alias("posts"),
    )


def language_mix_daily(spark: SparkSession, root: str) -> DataFrame:
    """Stored posts per creation day and declared language (null kept)."""
    posts = C.post_stats(Inputs(spark, root).flagged, extra=["post_lang"])
    return posts.groupBy(F.to_date("created_at").alias("day"), F.col("post_lang").alias("lang")).agg(
        F.count(F.lit(1)).alias("posts")
    )


def post_type_counts(spark: SparkSession, root: str) -> DataFrame:
    """Stored posts per resolved post type (null kept)."""
    content = E.post_content(_posts_with_struct(Inputs(spark, root)))
    return content.groupBy("post_type").agg(F.count(F.lit(1)).alias("posts"))


def link_domain_counts(spark: SparkSession, root: str) -> DataFrame:
    """Web hosts linked from stored posts: link rows and distinct posts."""
    links = E.post_urls(_posts_with_struct(Inputs(spark, root))).where(
        F.col("expanded_url").isNotNull()
    )
    hosts = links.select("post_id", url_host(F.col("expanded_url")).alias("host")).where(
        F.col("host").isNotNull()
    )
    return hosts.groupBy("host").agg(
        F.count(F.lit(1)).alias("links"), F.countDistinct("post_id").alias("posts")
    )


def hashtag_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Unordered hashtag pairs found together in at least two stored posts."""
    posts = _posts_with_struct(Inputs(spark, root))
    tags = F.array_sort(
        F.array_distinct(F.filter(F.transform(E.hashtag_array(F.col("post")), lambda t: t["text"]),
                                  lambda x: x.isNotNull()))
    )
    pairs = F.expr(
        "flatten(transform(tags, (x, i) -> transform(slice(tags, i + 2, size(tags)),"
        " y -> named_struct('tag_a', x, 'tag_b', y))))"
    )
    per_post = posts.select("post_id", tags.alias("tags")).where(F.size("tags") >= 2)
    return (
        per_post.select(F.explode(pairs).alias("p"))
        .groupBy(F.col("p.tag_a").alias("tag_a"), F.col("p.tag_b").alias("tag_b"))
        .agg(F.count(F.lit(1)).alias("posts"))
        .where(F.col("posts") >= 2)
    )


def stop_word_terms(word_lines: DataFrame) -> list:
    """Lower-cased stop words."""
    return sorted({t.lower() for t in wl.terms_of(word_lines, wl.STOP_WORDS)})


def term_frequencies(spark: SparkSession, root: str) -> DataFrame:
    """Token frequencies over stored posts' full texts, stop words removed."""
    inp = Inputs(spark, root)
    posts = _posts_with_struct(inp)
    toks = posts.select("post_id", F.explode(tokens(E.full_text_of(F.col("post")))).alias("token"))
    toks = toks.where(~is_listed(F.col("token"), stop_word_terms(inp.word_lines)))
    return toks.groupBy("token").agg(
        F.count(F.lit(1)).alias("occurrences"), F.countDistinct("post_id").alias("posts")
    )


def sender_retweet_share(spark: SparkSession, root: str) -> DataFrame:
    """Per sender: messages, retweets and the retweet share."""
    m = Inputs(spark, root).messages
    return (
        m.groupBy(F.col("sender_id").alias("user_id"))
        .agg(F.count(F.lit(1)).alias("messages"), F.count_if("is_retweet").alias("retweets"))
        .withColumn("retweet_share", F.col("retweets").cast("double") / F.col("messages"))
    )


def client_usage(spark: SparkSession, root: str) -> DataFrame:
    """Posting clients of valid messages: messages and distinct senders."""
    m = Inputs(spark, root).messages
    return m.groupBy(F.col("source").alias("client")).agg(
        F.count(F.lit(1)).alias("messages"), F.countDistinct("sender_id").alias("senders")
    )


def script_rejections_daily(spark: SparkSession, root: str) -> DataFrame:
    """Per day: valid messages, and those rejected for Arabic-only letters."""
    m = Inputs(spark, root).flagged
    return m.groupBy(F.to_date("created_at").alias("day")).agg(
        F.count(F.lit(1)).alias("messages"), F.count_if("bad_script").alias("bad_script_messages")
    )


def retweet_lag_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per stored post with edges: min, average and max retweet delay in seconds."""
    inp = Inputs(spark, root)
    m = inp.messages.where(F.col("is_retweet") & F.col("retweeted_user_id").isNotNull())
    first = F.min(F.struct("seq", "retweeted_id", "created_instant", "post_instant"))
    edges = m.groupBy("message_id").agg(first.alias("s"))
    lag = F.unix_seconds(F.col("s.created_instant")) - F.unix_seconds(F.col("s.post_instant"))
    per_post = edges.groupBy(F.col("s.retweeted_id").alias("post_id")).agg(
        F.count(F.lit(1)).alias("edges"),
        F.min(lag).alias("min_lag"),
        F.avg(lag).alias("avg_lag"),
        F.max(lag).alias("max_lag"),
    )
    stored = C.post_stats(inp.flagged).select("post_id")
    return per_post.join(stored, "post_id", "left_semi")


def new_senders_daily(spark: SparkSession, root: str) -> DataFrame:
    """Senders whose first valid message was created on each day."""
    m = Inputs(spark, root).messages
    first = m.groupBy("sender_id").agg(F.min(F.struct("seq", "created_at")).alias("s"))
    return first.groupBy(F.to_date("s.created_at").alias("day")).agg(
        F.count(F.lit(1)).alias("new_senders")
    )


def text_length_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Stored posts per 20-code-point bucket of full text length."""
    posts = _posts_with_struct(Inputs(spark, root))
    n = F.length(E.full_text_of(F.col("post")))
    return (
        posts.select((F.floor(n / 20) * 20).cast("int").alias("bucket"))
        .where(F.col("bucket").isNotNull())
        .groupBy("bucket")
        .agg(F.count(F.lit(1)).alias("posts"))
    )


def shared_urls(spark: SparkSession, root: str) -> DataFrame:
    """Expanded links found in two or more stored posts."""
    links = E.post_urls(_posts_with_struct(Inputs(spark, root)), keep=["first_seq"])
    return (
        links.where(F.col("expanded_url").isNotNull())
        .groupBy("expanded_url")
        .agg(F.countDistinct("post_id").alias("posts"), F.min("first_seq").alias("first_post_seq"))
        .where(F.col("posts") >= 2)
    )


def redelivery_report(spark: SparkSession, root: str) -> DataFrame:
    """Message ids delivered validly more than once: copies, first and last seq."""
    m = Inputs(spark, root).messages
    return (
        m.groupBy("message_id")
        .agg(F.count(F.lit(1)).alias("copies"), F.min("seq").alias("first_seq"), F.max("seq").alias("last_seq"))
        .where(F.col("copies") >= 2)
    )


def late_arrivals(spark: SparkSession, root: str) -> DataFrame:
    """Valid deliveries that landed more than an hour after their creation instant."""
    m = Inputs(spark, root).messages
    micros = F.unix_micros(F.col("landed_at")) - F.unix_micros(F.col("created_instant"))
    late = F.floor(micros / F.lit(1_000_000)).cast("bigint")
    return m.select("seq", "message_id", late.alias("lateness_seconds")).where(
        F.col("lateness_seconds") > 3600
    )


def screen_name_history(spark: SparkSession, root: str) -> DataFrame:
    """Every (sender, screen name) pair with first and last seq and message count."""
    m = Inputs(spark, root).messages
    return m.groupBy(F.col("sender_id").alias("user_id"), F.col("sender_screen_name").alias("screen_name")).agg(
        F.min("seq").alias("first_seq"), F.max("seq").alias("last_seq"), F.count(F.lit(1)).alias("messages")
    )


def sender_daily_activity(spark: SparkSession, root: str) -> DataFrame:
    """Per sender and day of creation: valid messages, retweets, admitted messages, distinct posts."""
    m = Inputs(spark, root).flagged
    return m.groupBy(F.col("sender_id").alias("user_id"), F.to_date("created_at").alias("day")).agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_if("is_retweet").alias("retweets"),
        F.count_if("admitted").alias("admitted"),
        F.countDistinct("post_id").alias("posts"),
    )

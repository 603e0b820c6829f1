"""Discovery jobs over the stored corpus: copies, languages, topics and bots.

These go beyond fixed reports: they find structure in the corpus with
distributed algorithms (locality-sensitive hashing, Spark ML pipelines and
per-sender behaviour features), all planned as DataFrame jobs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chirpcorpus.operators import content as E
from chirpcorpus.operators import corpus as C
from chirpcorpus.operators import language as L
from chirpcorpus.operators import topics as T
from chirpcorpus.functions.times import instant
from chirpcorpus.operators.near_duplicates import near_duplicate_pairs
from chirpcorpus.operators.search import index_posts, search_index, search_posts
from chirpcorpus.plans.inputs import Inputs
from chirpcorpus.plans.reports import stop_word_terms
from chirpcorpus.session import checkpoint, new_run_dir
from chirpcorpus.sources import word_lists as wl
from chirpcorpus.sources.tables import read_profiles


def stored_texts(inp: Inputs) -> DataFrame:
    """``post_id``, ``text`` (full text) of every stored post."""
    return C.post_stats(inp.flagged, extra=["full_text"]).select("post_id", F.col("full_text").alias("text"))


def near_duplicate_posts(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of different stored posts whose three-token shingle sets are at least 80% alike."""
    return near_duplicate_pairs(stored_texts(Inputs(spark, root)))


def post_search(spark: SparkSession, root: str) -> DataFrame:
    """Index the stored posts and search them for the tracked terms, with a relevance score per post."""
    inp = Inputs(spark, root)
    index = search_index(spark, new_run_dir(spark, "search-index"))
    index_posts(index, C.post_stats(inp.flagged, extra=["full_text"]), 0)
    return search_posts(index, wl.terms_of(inp.word_lines, wl.TRACK_TERMS))


def canonical_texts(inp: Inputs) -> DataFrame:
    """``post_id``, ``lang``, ``text`` of every canonical post of a valid message.

    Each post's fields come from its lowest-seq message.
    """
    first = F.min(F.struct("seq", "post_lang", "full_text"))
    return inp.messages.groupBy("post_id").agg(first.alias("s")).select(
        "post_id", F.col("s.post_lang").alias("lang"), F.col("s.full_text").alias("text")
    )


def language_identification(spark: SparkSession, root: str) -> DataFrame:
    """Identify the language of posts that declare none or ``und``.

    A character n-gram model is trained on the posts that do declare a
    language.  Columns: post_id, declared_lang (null or und), lang (the
    identified language) and confidence (its posterior probability).
    """
    posts = checkpoint(canonical_texts(Inputs(spark, root)))
    model = L.train_language_model(posts)
    todo = posts.where(~L.has_declared_language(F.col("lang")))
    return L.identify(model, todo).select(
        "post_id",
        F.col("lang").alias("declared_lang"),
        F.col("identified_lang").alias("lang"),
        "confidence",
    )


def post_topic_clusters(spark: SparkSession, root: str, k: int = T.TOPICS) -> DataFrame:
    """Cluster stored posts into ``k`` topics by their words and hashtags.

    Columns: post_id, topic (NULL for a post with no words or hashtags) and
    top_terms, the topic's most frequent terms, for browsing.
    """
    inp = Inputs(spark, root)
    posts = C.post_stats(inp.flagged, extra=["post"]).select(
        "post_id",
        E.full_text_of(F.col("post")).alias("text"),
        F.transform(E.hashtag_array(F.col("post")), lambda h: h["text"]).alias("hashtags"),
    )
    terms = checkpoint(T.post_terms(posts, stop_word_terms(inp.word_lines)))
    model = T.fit_topics(terms, k=k)
    assigned = checkpoint(T.assign_topics(model, terms))
    described = T.topic_terms(assigned, terms)
    # At most k rows of at most TOP_TERMS terms each: a bounded broadcast.
    return assigned.join(F.broadcast(described), "topic", "left").select("post_id", "topic", "top_terms")


#: Messages per active hour at which the rate signal saturates.
RATE_SATURATION = 10.0
#: Profile statuses per day of account age at which the volume signal saturates.
VOLUME_SATURATION = 100.0
#: A sender is flagged as likely automated when its score lies this many
#: scaled median absolute deviations above the median score of all senders.
BOT_OUTLIER_MADS = 3.0
#: Scale that makes the median absolute deviation estimate a standard deviation.
_MAD_SCALE = 1.4826
#: Log2 of the per-sender HyperLogLog sketch size for distinct hours and texts.
SENDER_SKETCH_LG_K = 12


def sender_behaviour(messages: DataFrame) -> DataFrame:
    """Per sender: volume, retweet share, activity spread and text repetition.

    One aggregation by sender; distinct active hours and distinct texts are
    HyperLogLog sketches (exact for small counts), so a sender with a huge
    share of all messages costs one bounded sketch per task.
    """
    hour = F.date_trunc("hour", F.col("created_instant"))
    return messages.groupBy(F.col("sender_id").alias("user_id")).agg(
        F.min(F.struct("seq", "sender_screen_name"))["sender_screen_name"].alias("screen_name"),
        F.count(F.lit(1)).alias("messages"),
        F.count_if("is_retweet").alias("retweets"),
        F.hll_sketch_estimate(F.hll_sketch_agg(F.unix_seconds(hour), SENDER_SKETCH_LG_K)).alias("active_hours"),
        F.hll_sketch_estimate(F.hll_sketch_agg(F.xxhash64("full_text"), SENDER_SKETCH_LG_K)).alias("distinct_texts"),
        F.max("created_instant").alias("last_seen"),
    )


def profile_signals(profiles: DataFrame) -> DataFrame:
    """Follower, friend and status counts and account creation time of stored profiles."""
    p = F.col("payload")
    return profiles.select(
        "user_id",
        F.get_json_object(p, "$.followers_count").try_cast("bigint").alias("followers"),
        F.get_json_object(p, "$.friends_count").try_cast("bigint").alias("friends"),
        F.get_json_object(p, "$.statuses_count").try_cast("bigint").alias("statuses"),
        instant(F.get_json_object(p, "$.created_at")).alias("account_created"),
    )


def _clip01(c):
    return F.least(F.greatest(c, F.lit(0.0)), F.lit(1.0))


def bot_scores(behaviour: DataFrame, signals: DataFrame) -> DataFrame:
    """Combine behaviour and profile signals into a score in [0, 1].

    Each signal is scaled to [0, 1]; the score is the mean of the signals
    available for the sender (profile signals are missing for senders
    without a stored profile):

    * rate: messages per active hour, saturating at ``RATE_SATURATION``;
    * retweets: share of messages that are retweets;
    * repetition: share of messages repeating an earlier text of the sender;
    * follow ratio: friends per follower, from 1:1 (0) to 100:1 (1);
    * volume: profile statuses per day of account age, saturating at
      ``VOLUME_SATURATION``;
    * name: the screen name ends in "bot", any case;
    * activity: messages relative to the median sender, from equal (0) to
      a hundred times as many (1).
    """
    median = behaviour.agg(F.percentile_approx("messages", 0.5)).scalar()
    j = behaviour.join(signals, "user_id", "left")
    days = (F.unix_seconds("last_seen") - F.unix_seconds("account_created")) / F.lit(86400.0)
    sig = {
        "rate": _clip01(F.col("messages") / F.greatest(F.col("active_hours"), F.lit(1)) / F.lit(RATE_SATURATION)),
        "retweet_share": F.col("retweets") / F.col("messages"),
        "repetition": _clip01(F.lit(1.0) - F.col("distinct_texts") / F.col("messages")),
        "follow_ratio": F.when(
            F.col("friends").isNotNull() & F.col("followers").isNotNull(),
            _clip01(F.log10((F.col("friends") + 1) / (F.col("followers") + 1)) / F.lit(2.0)),
        ),
        "volume": F.when(days > 0, _clip01(F.col("statuses") / days / F.lit(VOLUME_SATURATION))),
        "name": F.when(F.lower("screen_name").endswith("bot"), F.lit(1.0)).otherwise(F.lit(0.0)),
        "activity": _clip01(F.log10(F.col("messages") / median) / F.lit(2.0)),
    }
    scored = j.withColumns({f"s_{k}": v.cast("double") for k, v in sig.items()})
    parts = [F.col(f"s_{k}") for k in sig]
    total = sum(F.coalesce(c, F.lit(0.0)) for c in parts)
    present = sum(F.when(c.isNotNull(), F.lit(1.0)).otherwise(F.lit(0.0)) for c in parts)
    return scored.withColumn("score", total / present)


def flag_outliers(scored: DataFrame, mads: float = BOT_OUTLIER_MADS) -> DataFrame:
    """Add ``likely_bot``: the score is a robust outlier among all senders.

    The median and the median absolute deviation are two bounded quantile
    summaries, so the flag needs no global sort and adapts to the population.
    """
    med = scored.agg(F.percentile_approx("score", 0.5, 10_000)).first()[0]
    if med is None:
        return scored.withColumn("likely_bot", F.lit(False))
    mad = scored.agg(F.percentile_approx(F.abs(F.col("score") - F.lit(med)), 0.5, 10_000)).first()[0]
    cut = med + mads * _MAD_SCALE * mad
    return scored.withColumn("likely_bot", F.col("score") > F.lit(cut))


def bot_sender_detection(spark: SparkSession, root: str) -> DataFrame:
    """Score every sender of a valid message by how automated it looks.

    Columns: user_id, screen_name, messages, the seven signals (s_rate,
    s_retweet_share, s_repetition, s_follow_ratio, s_volume, s_name,
    s_activity), score and likely_bot (a robust outlier of the score).
    """
    inp = Inputs(spark, root)
    behaviour = checkpoint(sender_behaviour(inp.messages))
    scored = flag_outliers(checkpoint(bot_scores(behaviour, profile_signals(read_profiles(spark, root)))))
    return scored.select(
        "user_id", "screen_name", "messages", "s_rate", "s_retweet_share", "s_repetition",
        "s_follow_ratio", "s_volume", "s_name", "s_activity", "score", "likely_bot",
    )

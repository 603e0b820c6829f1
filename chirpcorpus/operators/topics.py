"""Topic clustering of post texts with TF-IDF vectors and k-means.

Each post becomes a bag of its tokens (links and mentions removed, stop
words removed) and its hashtags (as ``#tag``, lower-cased).  Terms are hashed into a fixed feature space (no
vocabulary is collected), weighted by inverse document frequency, and the
vectors scaled to unit length are clustered by k-means with Spark ML (on
unit vectors Euclidean distance ranks centres as cosine distance does, and a
post whose terms all have zero weight stays a valid zero vector).  Each
iteration is one pass over the vectors with the ``k`` centres broadcast.  A topic is then described by its most frequent terms,
found with one aggregation and a per-topic limit.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import IDF, HashingTF, Normalizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chirpcorpus.functions.text import is_listed, tokens

#: Hashed feature space of the term counts.
NUM_FEATURES = 1 << 18

#: Number of topics, k-means iterations and seed.
TOPICS = 20
MAX_ITER = 30
SEED = 7

#: Terms listed per topic.
TOP_TERMS = 10

#: Links and @mentions name no topic.
_LINKS_AND_MENTIONS = r"https?://\S+|@\w+"


def post_terms(posts: DataFrame, stop_words: Sequence[str] = ()) -> DataFrame:
    """``post_id``, ``terms``: tokens of ``text`` without stop words, plus ``#hashtag`` terms.

    ``posts`` has ``post_id``, ``text`` and ``hashtags`` (array of strings).
    Stop words are lower-case.
    """
    toks = posts.select(
        "post_id",
        tokens(F.regexp_replace(F.col("text"), _LINKS_AND_MENTIONS, " ")).alias("toks"),
        F.transform(
            F.filter(F.coalesce(F.col("hashtags"), F.array().cast("array<string>")), lambda h: h.isNotNull()),
            lambda h: F.concat(F.lit("#"), F.lower(h)),
        ).alias("tags"),
    )
    toks = toks.withColumn("toks", F.filter("toks", lambda t: ~is_listed(t, stop_words)))
    return toks.select("post_id", F.concat("toks", "tags").alias("terms"))


def fit_topics(terms: DataFrame, k: int = TOPICS, max_iter: int = MAX_ITER, seed: int = SEED) -> PipelineModel:
    """Fit TF-IDF, unit scaling and k-means on rows of ``terms`` with at least one term."""
    pipeline = Pipeline(
        stages=[
            HashingTF(inputCol="terms", outputCol="tf", numFeatures=NUM_FEATURES),
            IDF(inputCol="tf", outputCol="tfidf", minDocFreq=2),
            Normalizer(inputCol="tfidf", outputCol="features", p=2.0),
            KMeans(k=k, maxIter=max_iter, seed=seed, predictionCol="topic"),
        ]
    )
    return pipeline.fit(terms.where(F.size("terms") > 0))


def assign_topics(model: PipelineModel, terms: DataFrame) -> DataFrame:
    """``post_id``, ``topic`` for every row of ``terms``; NULL for posts without terms."""
    scored = model.transform(terms.where(F.size("terms") > 0)).select("post_id", F.col("topic").cast("int"))
    return terms.select("post_id").join(scored, "post_id", "left")


def topic_terms(assigned: DataFrame, terms: DataFrame, top: int = TOP_TERMS) -> DataFrame:
    """``topic``, ``top_terms``: the ``top`` most frequent terms of each topic's posts.

    Term counts are one aggregation by (topic, term); the per-topic ranking
    is a window limited to ``top`` rows per topic.
    """
    per = (
        assigned.where(F.col("topic").isNotNull())
        .join(terms, "post_id")
        .select("topic", F.explode("terms").alias("term"))
        .groupBy("topic", "term")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    w = Window.partitionBy("topic").orderBy(F.desc("n"), F.asc("term"))
    ranked = per.withColumn("r", F.row_number().over(w)).where(F.col("r") <= top)
    return ranked.groupBy("topic").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("r", "term"))), lambda x: x["term"]).alias("top_terms")
    )

"""Content extraction: text, entities, type, media, links and hashtags of posts.

Each function takes a DataFrame with ``post_id`` and ``post`` (the canonical
post struct of :mod:`chirpcorpus.operators.decode`) and is a narrow
transformation (``posexplode`` or column expressions): no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chirpcorpus.operators.decode import full_text


def resolved_entities(post: Column):
    """(entity object, name of where it came from) chosen for a post.

    Inside a non-null ``extended_tweet``: its ``extended_entities``, else its
    ``entities``.  Otherwise the post's ``extended_entities``, else its
    ``entities``.  No merging and no fallback from the extended part.
    """
    ext = post["extended_tweet"]
    in_ext = ext.isNotNull()

    def pick(a: Column, b: Column, name_a: str, name_b: str):
        obj = F.when(a.isNotNull(), a).otherwise(b)
        name = F.when(a.isNotNull(), F.lit(name_a)).when(b.isNotNull(), F.lit(name_b))
        return obj, name

    e_obj, e_name = pick(ext["extended_entities"], ext["entities"],
                         "extended_tweet.extended_entities", "extended_tweet.entities")
    p_obj, p_name = pick(post["extended_entities"], post["entities"], "extended_entities", "entities")
    return F.when(in_ext, e_obj).otherwise(p_obj), F.when(in_ext, e_name).otherwise(p_name)


def post_type(entities: Column) -> Column:
    """``text`` without media, NULL for empty media, else the first item's type."""
    media = entities["media"]
    return (
        F.when(entities.isNull(), F.lit(None).cast("string"))
        .when(media.isNull(), F.lit("text"))
        .when(F.size(media) == 0, F.lit(None).cast("string"))
        .otherwise(F.get(media, 0)["type"])
    )


def post_content(posts: DataFrame) -> DataFrame:
    """``post_id``, ``full_text``, ``entities_from``, ``post_type``."""
    p = F.col("post")
    ents, name = resolved_entities(p)
    return posts.select(
        "post_id",
        full_text(p).alias("full_text"),
        name.alias("entities_from"),
        post_type(ents).alias("post_type"),
    )


def post_media(posts: DataFrame) -> DataFrame:
    """One row per item of the top-level ``entities.media``: post_id, pos, type, media_url."""
    return posts.select("post_id", F.posexplode(F.col("post")["entities"]["media"])).select(
        "post_id", F.col("pos").cast("int"), F.col("col")["type"].alias("type"),
        F.col("col")["media_url"].alias("media_url"),
    )


def link_array(post: Column) -> Column:
    ext = post["extended_tweet"]
    return F.when(ext.isNotNull(), ext["entities"]["urls"]).otherwise(post["entities"]["urls"])


def post_urls(posts: DataFrame, keep=()) -> DataFrame:
    """One row per link, from ``extended_tweet`` when present: post_id, pos, url, expanded_url."""
    return posts.select("post_id", *keep, F.posexplode(link_array(F.col("post")))).select(
        "post_id", *keep, F.col("pos").cast("int"), F.col("col")["url"].alias("url"),
        F.col("col")["expanded_url"].alias("expanded_url"),
    )


def hashtag_array(post: Column) -> Column:
    ext = post["extended_tweet"]
    return F.when(ext.isNotNull(), ext["entities"]["hashtags"]).otherwise(post["entities"]["hashtags"])


def post_hashtags(posts: DataFrame, keep=()) -> DataFrame:
    """One row per hashtag occurrence, order and repeats kept: post_id, pos, hashtag."""
    return posts.select("post_id", *keep, F.posexplode(hashtag_array(F.col("post")))).select(
        "post_id", *keep, F.col("pos").cast("int"), F.col("col")["text"].alias("hashtag")
    )


def full_text_of(post: Column) -> Column:
    """Full text of a post struct (see :func:`chirpcorpus.operators.decode.full_text`)."""
    return full_text(post)

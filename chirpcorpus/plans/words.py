"""What posts are about and what messages contain: keywords of a day, words worth tracking, and fields."""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chirpcorpus.functions.text import is_listed, tokens
from chirpcorpus.operators import corpus as C
from chirpcorpus.operators.decode import is_one_object
from chirpcorpus.plans.inputs import Inputs
from chirpcorpus.plans.reports import stop_word_terms
from chirpcorpus.sources import word_lists as wl
from chirpcorpus.sources.store import write_table

LINK = r"(?U)https?://\S*"


def _post_words(inp: Inputs, *columns: str) -> DataFrame:
    """``columns`` and ``word`` for each different word of each stored post, links left out."""
    posts = C.post_stats(inp.flagged, extra=["full_text", "post_lang"])
    words = F.array_distinct(tokens(F.regexp_replace(F.coalesce("full_text", F.lit("")), LINK, " ")))
    return posts.select(*columns, F.explode_outer(words).alias("word"))


def daily_keywords(spark: SparkSession, root: str, count: int = 10, least: int = 3) -> DataFrame:
    """The words that set each day's posts apart from those of all other days, by log-likelihood ratio.

    A word qualifies if ``least`` posts of the day have it, and relatively more than on other days.
    """
    inp = Inputs(spark, root)
    words = _post_words(inp, "post_id", F.to_date("created_at").alias("day"))
    # A row without a word, kept for each post, counts the posts.
    counted = words.withColumn("word", F.explode(F.array_distinct(F.array("word", F.lit(None))))).distinct()
    counts = write_table(counted.groupBy("day", "word").agg(F.count(F.lit(1)).alias("a")), "daily-words")
    days = counts.where("word is null").select("day", F.col("a").alias("n"))
    total = days.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    kept = counts.where(F.col("word").isNotNull() & ~is_listed(F.col("word"), stop_word_terms(inp.word_lines)))
    overall = kept.groupBy("word").agg(F.sum("a").alias("ab"))
    a, n, b, r = F.col("a"), F.col("n"), F.col("ab") - F.col("a"), F.lit(total) - F.col("n")
    share = F.col("ab") / F.lit(float(total or 1))
    score = 2 * (a * F.log(a / (n * share)) + F.when(b > 0, b * F.log(b / (r * share))).otherwise(0.0))
    fitting = kept.where(a >= least).join(overall, "word").join(days, "day").where(a * r > b * n)
    order = Window.partitionBy("day").orderBy(F.desc("score"), "word")
    ranked = fitting.withColumn("score", score).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)
    return ranked.select("day", "rank", "word", a.alias("posts"), "score")


def track_term_selection(spark: SparkSession, root: str, count: int = 10) -> DataFrame:
    """The words that together catch the most posts in the listed languages, chosen one after another."""
    inp = Inputs(spark, root)
    words = _post_words(inp, "post_id", "post_lang").where(is_listed(F.col("post_lang"), wl.terms_of(inp.word_lines, wl.LANGUAGES)))
    open_words = write_table(words.where("word is not null").select("post_id", "word"), "post-words")
    chosen, caught = [], 0
    while len(chosen) < count:
        best = open_words.groupBy("word").count().orderBy(F.desc("count"), "word").first()
        if best is None:
            break
        caught += best["count"]
        chosen.append((len(chosen) + 1, best["word"], best["count"], caught))
        found = open_words.where(F.col("word") == best["word"]).select("post_id")
        open_words = write_table(open_words.join(found, "post_id", "left_anti"), "post-words")
    return spark.createDataFrame(chosen, "rank int, term string, new_posts bigint, caught_posts bigint")


TYPES = {dict: "object", list: "array", str: "string", bool: "boolean", int: "number", float: "number", type(None): "null"}


def _fields(message: dict) -> Counter:
    """How often each (path, type) occurs in one message."""
    found, waiting = Counter(), [("", message)]
    while waiting:
        path, value = waiting.pop()
        inner = [(f"{path}.{k}" if path else k, v) for k, v in value.items()] if isinstance(value, dict) else [(f"{path}[]", v) for v in value]
        for name, item in inner:
            found[name, TYPES[type(item)]] += 1
            if isinstance(item, (dict, list)):
                waiting.append((name, item))
    return found


def _count_fields(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        occurrences, messages = Counter(), Counter()
        for value in batch["value"]:
            found = _fields(json.loads(value))
            occurrences.update(found)
            messages.update(found.keys())
        rows = [(path, kind, n, messages[path, kind]) for (path, kind), n in occurrences.items()]
        yield pd.DataFrame(rows, columns=["path", "type", "occurrences", "messages"])


def field_inventory(spark: SparkSession, root: str) -> DataFrame:
    """Every field in the raw messages, by path and type: how often it occurs and in how many deliveries."""
    values = Inputs(spark, root).deliveries.where(is_one_object(F.col("value"))).select("value")
    counts = values.mapInPandas(_count_fields, "path string, type string, occurrences bigint, messages bigint")
    return counts.groupBy("path", "type").agg(F.sum("occurrences").alias("occurrences"), F.sum("messages").alias("messages"))

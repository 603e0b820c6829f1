"""Chains of retweets of retweets, and users who retweet together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chirpcorpus.session import checkpoint


def status_links(values: DataFrame) -> DataFrame:
    """(``src``, ``dst``) for every status in the JSON column ``value`` that embeds another, at every depth.

    Each round reads one level of embedding; it ends at the deepest.
    """
    embedded = F.get_json_object("value", "$.retweeted_status")
    level, links = values.select("value"), None
    while True:
        level = level.select(F.get_json_object("value", "$.id_str").alias("src"), embedded.alias("value"))
        # Only objects have keys.
        level = checkpoint(level.where(F.json_object_keys("value").isNotNull()))
        found = level.select("src", F.get_json_object("value", "$.id_str").alias("dst"))
        links = found if links is None else links.unionByName(found)
        if level.isEmpty():
            return links.where("src is not null and dst is not null").distinct()


def chain_lengths(links: DataFrame) -> DataFrame:
    """(``node``, ``depth``): links in the longest chain that ends at each node with an incoming link.

    ``depth`` is null for nodes on a loop and nodes that a loop leads to.  Each
    round doubles the length of the chains that are known, so a chain of a million
    links takes twenty rounds.
    """
    jumps = checkpoint(links.select("src", "dst").distinct())
    nodes = jumps.select("src").union(jumps.select("dst")).distinct().count()
    depths = checkpoint(jumps.select(F.col("dst").alias("node")).distinct().withColumn("depth", F.lit(1)))
    length = 1
    while not jumps.isEmpty() and length < nodes:
        behind = jumps.join(depths.withColumnRenamed("node", "src"), "src", "left").groupBy(F.col("dst").alias("node")).agg(
            (F.lit(length) + F.coalesce(F.max("depth"), F.lit(0))).alias("longer")
        )
        depths = checkpoint(
            depths.join(behind, "node", "left").select("node", F.coalesce(F.greatest("depth", "longer"), "depth").alias("depth"))
        )
        onward = jumps.select(F.col("src").alias("dst"), F.col("dst").alias("end"))
        jumps = checkpoint(jumps.join(onward, "dst").select("src", F.col("end").alias("dst")).distinct())
        length *= 2
    # A chain with as many links as there are nodes passes one of them twice.
    looping = jumps.select(F.col("dst").alias("node"), F.lit(True).alias("looping")).distinct()
    return depths.join(looping, "node", "left").select("node", F.when(F.col("looping").isNull(), F.col("depth")).alias("depth"))


def _close_pairs(a: DataFrame, b: DataFrame, seconds: int, on: list) -> DataFrame:
    """Rows of ``a`` and ``b`` with equal ``on`` whose times ``at_a`` and ``at_b`` differ by ``seconds`` at most."""
    window = lambda c: F.floor(F.col(c) / max(seconds, 1))
    near = F.explode(F.array(*[window("at_b") + i for i in (-1, 0, 1)]))
    joined = a.withColumn("window", window("at_a")).join(b.withColumn("window", near), [*on, "window"])
    return joined.where(F.abs(F.col("at_a") - F.col("at_b")) <= seconds).drop("window")


def coinciding_users(retweets: DataFrame, seconds: int = 300, least: int = 2) -> DataFrame:
    """(``user_a``, ``user_b``, ``posts``): users who retweeted ``least`` posts or more within ``seconds`` of each other.

    ``retweets`` has ``post``, ``user`` and ``at`` (seconds).  Posts are joined by
    time windows.  A pair that coincides on ``least`` posts does so on one besides
    the ``least - 1`` most retweeted, so those, which could pair up very many
    users, are only looked up for pairs found elsewhere.
    """
    rows = retweets.where("post is not null and user is not null and at is not null").distinct()
    active = rows.groupBy("user").agg(F.count_distinct("post").alias("posts")).where(F.col("posts") >= least)
    rows = checkpoint(rows.join(active.select("user"), "user", "left_semi"))
    largest = rows.groupBy("post").count().orderBy(F.desc("count"), "post").limit(least - 1)
    hot = [r["post"] for r in largest.collect()]
    a = rows.select("post", F.col("user").alias("user_a"), F.col("at").alias("at_a"))
    b = rows.select("post", F.col("user").alias("user_b"), F.col("at").alias("at_b"))
    is_hot = F.col("post").isin(hot)
    pair = ["user_a", "user_b", "post"]
    common = _close_pairs(a.where(~is_hot), b.where(~is_hot), seconds, ["post"]).where("user_a < user_b")
    common = checkpoint(common.select(pair).distinct())
    known = common.select("user_a", "user_b").distinct()
    on_hot = _close_pairs(known.join(a.where(is_hot), "user_a"), b.where(is_hot), seconds, ["user_b", "post"])
    both = common.unionByName(on_hot.select(pair).distinct())
    return both.groupBy("user_a", "user_b").agg(F.count(F.lit(1)).alias("posts")).where(F.col("posts") >= least)

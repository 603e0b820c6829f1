"""Graph analytics on the retweet graph, as iterative DataFrame jobs.

Edges come from the retweet edge list (``user_id`` retweeted a post by
``retweeted_user_id``).  Every iteration is a join of the edge table with a
per-node value table followed by an aggregation by node; partial aggregation
keeps hub nodes cheap.  Lineage is cut every iteration with reliable
``checkpoint()`` into the session's checkpoint folder, so a lost executor
recomputes at most one iteration, and convergence is tested on the cluster
with one small aggregate per iteration.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chirpcorpus.operators.skew import SALT_BUCKETS
from chirpcorpus.session import checkpoint as _checkpoint


def undirected(edges: DataFrame) -> DataFrame:
    """Both directions of every non-loop edge, repeats collapsed: ``src``, ``dst``."""
    e = edges.select(F.col("user_id").alias("a"), F.col("retweeted_user_id").alias("b")).where(
        F.col("a") != F.col("b")
    )
    both = e.select(F.col("a").alias("src"), F.col("b").alias("dst")).unionByName(
        e.select(F.col("b").alias("src"), F.col("a").alias("dst"))
    )
    return both.distinct()


def nodes(edges: DataFrame) -> DataFrame:
    """Every user appearing at either end of an edge: ``node``."""
    return (
        edges.select(F.col("user_id").alias("node"))
        .unionByName(edges.select(F.col("retweeted_user_id").alias("node")))
        .where(F.col("node").isNotNull())
        .distinct()
    )


def weighted(edges: DataFrame) -> DataFrame:
    """Directed links ``src`` -> ``dst`` with ``w`` = number of edges; loops dropped."""
    return (
        edges.where(F.col("user_id") != F.col("retweeted_user_id"))
        .groupBy(F.col("user_id").alias("src"), F.col("retweeted_user_id").alias("dst"))
        .agg(F.count(F.lit(1)).cast("double").alias("w"))
    )


def component_labels(links: DataFrame) -> DataFrame:
    """``node``, ``component`` (smallest node reachable) for every node of the links ``a``, ``b``.

    Large-star and small-star steps take turns until the links no longer
    change: the first links every node's larger neighbours to its smallest
    neighbour, the second its smaller ones.  Each ends in fewer, shorter links,
    so long chains finish in few rounds, and every join has at most one row per
    node on one side, so a giant component can be split over many tasks.
    """
    ends = links.where(F.col("a") != F.col("b"))
    pairs = _checkpoint(ends.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct())
    state = None
    while True:
        both = pairs.unionByName(pairs.select(F.col("v").alias("u"), F.col("u").alias("v")))
        lowest = both.groupBy(F.col("u").alias("v")).agg(F.min("v").alias("m"))
        large = pairs.join(lowest, "v").select("u", F.least("v", "m").alias("v"))
        below = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(below, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).where("u != v")
        pairs = _checkpoint(small.unionByName(below.withColumnRenamed("m", "v")).distinct())
        before, state = state, pairs.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("u", "v"))).first()
        if state == before:
            break
    roots = pairs.select(F.col("v").alias("node")).distinct().select("node", F.col("node").alias("component"))
    return pairs.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(roots)


def connected_components(edges: DataFrame) -> DataFrame:
    """``node``, ``component``: the smallest node id (as a string) of its component."""
    linked = component_labels(edges.select(F.col("user_id").alias("a"), F.col("retweeted_user_id").alias("b")))
    return nodes(edges).join(linked, "node", "left").select("node", F.coalesce("component", "node").alias("component"))


def _max_change(new: DataFrame, old: DataFrame, cols) -> float:
    """Largest absolute change of ``cols`` between two per-node tables."""
    renamed = old.select("node", *[F.col(c).alias(f"_old_{c}") for c in cols])
    diffs = [F.abs(F.col(c) - F.col(f"_old_{c}")) for c in cols]
    top = new.join(renamed, "node").agg(F.max(F.greatest(*diffs) if len(diffs) > 1 else diffs[0])).first()[0]
    return 0.0 if top is None else float(top)


def pagerank(edges: DataFrame, damping: float = 0.85, tol: float = 1e-14, max_iter: int = 1000) -> DataFrame:
    """``node``, ``score``: PageRank of the weighted retweet graph.

    Out-links share a node's score in proportion to weight; nodes without
    out-links spread theirs evenly over all nodes; scores sum to 1.  The
    mass of nodes without out-links is a scalar subquery, so each iteration
    is one job and the state is checkpointed every iteration.
    """
    links = weighted(edges)
    out_w = links.groupBy("src").agg(F.sum("w").alias("w_out"))
    share = _checkpoint(links.join(out_w, "src").select("src", "dst", (F.col("w") / F.col("w_out")).alias("p")))
    v = nodes(edges)
    n = v.count()
    has_out = out_w.select(F.col("src").alias("node"), F.lit(True).alias("has_out"))
    base = _checkpoint(v.join(has_out, "node", "left").select(
        "node", F.coalesce("has_out", F.lit(False)).alias("has_out")
    ))
    rank = _checkpoint(base.withColumn("score", F.lit(1.0 / n)))
    for _ in range(max_iter):
        previous = rank
        dangling = rank.where(~F.col("has_out")).agg(F.coalesce(F.sum("score"), F.lit(0.0)))
        contrib = share.join(rank.select(F.col("node").alias("src"), "score"), "src").groupBy(
            F.col("dst").alias("node")
        ).agg(F.sum(F.col("p") * F.col("score")).alias("c"))
        score = F.lit((1 - damping) / n) + F.lit(damping) * (
            F.coalesce("c", F.lit(0.0)) + dangling.scalar() / F.lit(n)
        )
        rank = _checkpoint(base.join(contrib, "node", "left").select("node", "has_out", score.alias("score")))
        if _max_change(rank, previous, ["score"]) < tol:
            break
    else:
        raise RuntimeError(f"PageRank did not settle within {max_iter} iterations")
    return rank.select("node", "score")


def hits(edges: DataFrame, tol: float = 1e-13, max_iter: int = 2000) -> DataFrame:
    """``node``, ``hub``, ``authority`` of the weighted retweet graph, unit L2 norms.

    Starting from all ones, authority is the weighted sum of the hubs linking
    in and hub the weighted sum of the authorities linked to, each scaled to
    unit Euclidean length, repeated to the fixed point.  Scaling does not
    change a vector's direction, so each iteration computes both raw vectors
    in one checkpointed job, then fetches the two norms with one small
    aggregate and scales lazily.
    """
    links = _checkpoint(weighted(edges))
    v = _checkpoint(nodes(edges))
    scores = _checkpoint(v.select("node", F.lit(1.0).alias("hub"), F.lit(1.0).alias("authority")))
    for _ in range(max_iter):
        auth = links.join(scores.select(F.col("node").alias("src"), "hub"), "src").groupBy(
            F.col("dst").alias("node")
        ).agg(F.sum(F.col("w") * F.col("hub")).alias("authority"))
        hub = links.join(auth.select(F.col("node").alias("dst"), "authority"), "dst").groupBy(
            F.col("src").alias("node")
        ).agg(F.sum(F.col("w") * F.col("authority")).alias("hub"))
        raw = _checkpoint(
            v.join(hub, "node", "left").join(auth, "node", "left").select(
                "node",
                F.coalesce("hub", F.lit(0.0)).alias("hub"),
                F.coalesce("authority", F.lit(0.0)).alias("authority"),
            )
        )
        zh, za = raw.agg(
            F.sqrt(F.sum(F.col("hub") * F.col("hub"))), F.sqrt(F.sum(F.col("authority") * F.col("authority")))
        ).first()
        new = raw.select(
            "node",
            (F.col("hub") / F.lit(zh) if zh else F.lit(0.0)).alias("hub"),
            (F.col("authority") / F.lit(za) if za else F.lit(0.0)).alias("authority"),
        )
        done = _max_change(new, scores, ["hub", "authority"]) < tol
        scores = new
        if done:
            break
    else:
        raise RuntimeError(f"hub and authority scores did not settle within {max_iter} iterations")
    return scores.select("node", "hub", "authority")


def core_numbers(edges: DataFrame) -> DataFrame:
    """``node``, ``core`` for every node with at least one neighbour.

    Each node's estimate starts at its degree and is lowered to the h-index
    of its neighbours' estimates until nothing changes; the fixed point is
    the core number.  The h-index is an aggregation over (node, estimate)
    counts, so no neighbour list is ever collected.
    """
    adj = _checkpoint(undirected(edges))
    core = _checkpoint(adj.groupBy(F.col("src").alias("node")).agg(F.count(F.lit(1)).alias("core")))
    while True:
        nb = adj.join(core.select(F.col("node").alias("dst"), F.col("core").alias("c")), "dst")
        counts = nb.groupBy(F.col("src").alias("node"), "c").agg(F.count(F.lit(1)).alias("k"))
        w = Window.partitionBy("node").orderBy(F.desc("c")).rowsBetween(Window.unboundedPreceding, 0)
        h = counts.withColumn("s", F.sum("k").over(w)).groupBy("node").agg(
            F.max(F.least(F.col("c"), F.col("s"))).alias("h")
        )
        new = core.join(h, "node").select("node", F.least("core", "h").cast("long").alias("core"))
        new = _checkpoint(new)
        changed = new.join(core.withColumnRenamed("core", "old"), "node").where(
            F.col("core") != F.col("old")
        ).limit(1).count()
        core = new
        if changed == 0:
            break
    return core.select("node", F.col("core").cast("int").alias("core"))


#: Two-link paths that one task of :func:`two_hop_reach` follows, about.
PATHS_PER_TASK = 4_000_000
#: Tasks that count ends for each task that follows paths.  Counting holds the different
#: ends in memory, following does not.
COUNTING_TASKS = 8
#: Links in one list of followers.
LIST_SIZE = 4096


def two_hop_reach(edges: DataFrame, hubs: list | None = None, paths_per_task: int = PATHS_PER_TASK) -> DataFrame:
    """Audience reach: ``node``, ``direct``, ``within_two`` distinct nodes.

    Links run from the retweeted author to the retweeter; loops are dropped.
    Only nodes with an out-link appear.

    The second hop joins each link ``a -> b`` with the links leaving ``b``, so
    ``b`` yields in-degree times out-degree paths, far more than there are
    links.  Tasks are therefore dealt by the number of paths, which the degrees
    tell beforehand: the in-links of a ``b`` with many paths (and of ``hubs``)
    are spread over several tasks.  The links leaving ``b`` travel as lists of
    numbers, and all paths from one ``a`` end in one task, which counts them.
    """
    named = _checkpoint(
        edges.where(F.col("user_id") != F.col("retweeted_user_id"))
        .select(F.col("retweeted_user_id").alias("a"), F.col("user_id").alias("b"))
        .distinct()
    )
    ids = _checkpoint(
        named.select(F.explode(F.array("a", "b")).alias("node")).distinct().withColumn("id", F.monotonically_increasing_id())
    )
    number = lambda end: ids.select(F.col("node").alias(end), F.col("id").alias(f"{end}_id"))
    e = _checkpoint(named.join(number("a"), "a").join(number("b"), "b").select(F.col("a_id").alias("a"), F.col("b_id").alias("b")))

    outs = e.groupBy(F.col("a").alias("b")).agg(F.count(F.lit(1)).alias("outs"))
    middle = e.groupBy("b").agg(F.count(F.lit(1)).alias("ins")).join(outs, "b")
    parts = F.ceil(F.col("ins") * F.col("outs") / F.lit(paths_per_task))
    if hubs:
        named_hubs = ids.where(F.col("node").isin(hubs)).select(F.col("id").alias("b"), F.lit(SALT_BUCKETS).alias("least"))
        middle = middle.join(named_hubs, "b", "left")
        parts = F.greatest(parts, "least")
    middle = _checkpoint(middle.select("b", "ins", "outs", parts.cast("bigint").alias("parts")))
    paths = middle.agg(F.sum(F.col("ins") * F.col("outs"))).first()[0] or 0
    # A given number of partitions is kept, where small inputs would be united.
    least = int(e.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    tasks = max(least, -(-paths // paths_per_task))
    counting = max(least, -(-paths * COUNTING_TASKS // paths_per_task))

    part = lambda c, n: F.pmod(F.xxhash64(c), n)
    onward = e.select(F.col("a").alias("b"), F.col("b").alias("c")).join(middle, "b")
    lists = onward.groupBy("b", "parts", part("c", F.ceil(F.col("outs") / F.lit(LIST_SIZE)))).agg(F.collect_list("c").alias("cs"))
    lists = lists.select("b", "cs", F.explode(F.expr("sequence(0L, parts - 1)")).alias("part"))
    inward = e.join(middle, "b").select("a", "b", part("a", F.col("parts")).alias("part"))
    second = inward.repartition(tasks, "b", "part").join(lists.repartition(tasks, "b", "part"), ["b", "part"]).select("a", "cs")
    ends = second.unionByName(e.select("a", F.array("b").alias("cs"))).repartition(counting, "a")
    reach = ends.select("a", F.explode("cs").alias("c")).where(F.col("a") != F.col("c")).distinct()
    direct = e.groupBy("a").agg(F.count(F.lit(1)).alias("direct"))
    within = reach.groupBy("a").agg(F.count(F.lit(1)).alias("within_two"))
    names = ids.withColumnRenamed("id", "a")
    return within.join(direct, "a").join(names, "a").select("node", "direct", "within_two")

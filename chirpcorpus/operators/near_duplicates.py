"""Near-duplicate detection over post texts with MinHash and banded LSH.

A text's *shingles* are its consecutive three-token sequences (tokens as in
:func:`chirpcorpus.functions.text.tokens`), each hashed to 64 bits.  Two
texts are near duplicates when the Jaccard similarity of their shingle sets
reaches a threshold.

The plan never compares all pairs:

1. Texts with identical shingle sets are collapsed to one *signature row*
   per distinct set (keyed by a hash of the sorted set), so copy-paste spam
   costs one signature however often it is posted.
2. Each distinct set gets ``BANDS * ROWS`` MinHash values, computed by
   one aggregation over its shingles.  Every band of ``ROWS`` values is hashed
   to a bucket key; two sets sharing any bucket are *candidates*.  With
   20 bands of 5 rows a pair at similarity 0.8 becomes a candidate with
   probability 0.9996, one at 0.5 with 0.47, one at 0.2 with 0.006.
3. Candidates are verified with their exact Jaccard similarity
   (``array_intersect`` / ``array_union`` of the two shingle arrays), so no
   reported similarity is an estimate.
4. Verified set pairs, and every set shared by several posts (similarity 1),
   are expanded back to post pairs.

Pairs of posts that are near duplicates are the result itself, so their
number is bounded by the output, not by a cap.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chirpcorpus.functions.text import tokens
from chirpcorpus.session import checkpoint

#: Bands and rows per band of the LSH index.
BANDS = 20
ROWS = 5

#: Jaccard similarity from which two texts count as near duplicates.
THRESHOLD = 0.8

#: Tokens per shingle.
SHINGLE = 3


def shingles(toks: Column, width: int = SHINGLE) -> Column:
    """Sorted distinct 64-bit hashes of the ``width``-token windows of ``toks``.

    ``toks`` should be a column reference (not an expression), since the
    window function reads it once per position.  NULL when there are fewer
    than ``width`` tokens.
    """
    n = F.size(toks)

    def window_hash(i):
        return F.xxhash64(*[F.element_at(toks, i + k + 1) for k in range(width)])

    windows = F.transform(F.sequence(F.lit(0), n - width), window_hash)
    return F.when(n >= width, F.array_sort(F.array_distinct(windows)))


def shingle_sets(texts: DataFrame) -> DataFrame:
    """``post_id``, ``sh`` (shingles) and ``set_key`` (a hash of them) of texts with three tokens or more."""
    # The tokens sit in a one-row generator: a filter cannot be pushed below it,
    # which would search the text again for every shingle.
    found = texts.select("post_id", F.explode(F.array(tokens(F.col("text")))).alias("toks"))
    sets = found.where(F.size("toks") >= SHINGLE).select("post_id", shingles(F.col("toks")).alias("sh"))
    return sets.withColumn("set_key", F.xxhash64("sh"))


def minhashes(sets: DataFrame, count: int) -> DataFrame:
    """``set_key``, ``sig``: ``count`` MinHash values of each set ``sh``, one per seeded hash.

    An aggregation over single shingles, because array functions would call an
    interpreted function for every shingle and hash.
    """
    lowest = [F.min(F.xxhash64("s", F.lit(j))).alias(f"h{j}") for j in range(count)]
    hashed = sets.select("set_key", F.explode("sh").alias("s")).groupBy("set_key").agg(*lowest)
    return hashed.select("set_key", F.array(*[f"h{j}" for j in range(count)]).alias("sig"))


def band_keys(sig: Column, bands: int = BANDS, rows: int = ROWS) -> Column:
    """Array of ``bands`` bucket keys, each a hash of one band of the signature."""
    return F.array(
        *[F.xxhash64(F.lit(b), F.slice(sig, b * rows + 1, rows)) for b in range(bands)]
    )


def jaccard(a: Column, b: Column) -> Column:
    """Exact Jaccard similarity of two distinct-valued arrays."""
    inter = F.size(F.array_intersect(a, b))
    return inter / (F.size(a) + F.size(b) - inter)


def near_duplicate_pairs(
    texts: DataFrame,
    threshold: float = THRESHOLD,
    bands: int = BANDS,
    rows: int = ROWS,
) -> DataFrame:
    """Pairs of ``texts`` rows (``post_id``, ``text``) with similar shingle sets.

    Returns ``post_a`` < ``post_b`` and their exact ``similarity`` (at least
    ``threshold``).  Texts with fewer than three tokens take no part.
    """
    members = checkpoint(shingle_sets(texts))
    # One row per distinct shingle set; a set shared by many posts is merged
    # map-side, so it never gathers in one task.
    sets = checkpoint(members.groupBy("set_key").agg(F.first("sh").alias("sh")))
    sigs = minhashes(sets, bands * rows)
    keys = F.explode(band_keys(F.col("sig"), bands, rows)).alias("bucket")
    buckets = checkpoint(sigs.select("set_key", keys).distinct())
    cand = (
        buckets.alias("x")
        .join(buckets.alias("y"), "bucket")
        .where(F.col("x.set_key") < F.col("y.set_key"))
        .select(F.col("x.set_key").alias("ka"), F.col("y.set_key").alias("kb"))
        .distinct()
    )
    verified = (
        cand.join(sets.select(F.col("set_key").alias("ka"), F.col("sh").alias("sa")), "ka")
        .join(sets.select(F.col("set_key").alias("kb"), F.col("sh").alias("sb")), "kb")
        .select("ka", "kb", jaccard(F.col("sa"), F.col("sb")).alias("similarity"))
        .where(F.col("similarity") >= threshold)
    )
    ids = members.select("set_key", "post_id")
    across = (
        verified.join(ids.select(F.col("set_key").alias("ka"), F.col("post_id").alias("pa")), "ka")
        .join(ids.select(F.col("set_key").alias("kb"), F.col("post_id").alias("pb")), "kb")
        .select("pa", "pb", "similarity")
    )
    within = (
        ids.alias("x")
        .join(ids.alias("y"), "set_key")
        .where(F.col("x.post_id") < F.col("y.post_id"))
        .select(F.col("x.post_id").alias("pa"), F.col("y.post_id").alias("pb"), F.lit(1.0).alias("similarity"))
    )
    both = across.unionByName(within)
    return both.select(
        F.least("pa", "pb").alias("post_a"),
        F.greatest("pa", "pb").alias("post_b"),
        F.col("similarity").cast("double").alias("similarity"),
    )

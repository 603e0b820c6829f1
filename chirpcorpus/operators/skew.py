"""Skew-aware equi-joins.

A single key (a viral post, a bot account) can hold a large share of all rows.
A plain shuffle join sends all of that key's rows to one task.  ``salted_join``
spreads the rows of known heavy keys over ``buckets`` partitions by a
deterministic salt, and copies only those keys' rows of the other side once per
bucket.  Heavy keys are found from a sample of the large side; the list is
collected with a hard cap, so what is copied has a proven size bound.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A key is heavy when its estimated row count reaches this many rows.
HOT_KEY_ROWS = 200_000
#: Most heavy keys that are handled by salting.
MAX_HOT_KEYS = 1_000
#: Partitions a heavy key's rows are spread over.
SALT_BUCKETS = 64
#: Rows sampled for heavy-key detection.
SAMPLE_FRACTION = 0.01


def hot_keys(
    df: DataFrame,
    key: str,
    min_rows: int = HOT_KEY_ROWS,
    fraction: float = SAMPLE_FRACTION,
    max_keys: int = MAX_HOT_KEYS,
    seed: int = 17,
) -> list:
    """Keys of ``df`` estimated to have at least ``min_rows`` rows.

    Counts a deterministic sample, so the cost is one scan and a tiny
    aggregate.  At most ``max_keys`` keys, the heaviest first, are returned.
    """
    sample = df if fraction >= 1.0 else df.sample(fraction=fraction, seed=seed)
    need = max(1, int(min_rows * min(fraction, 1.0)))
    rows = (
        sample.where(F.col(key).isNotNull())
        .groupBy(key)
        .count()
        .where(F.col("count") >= need)
        .orderBy(F.desc("count"), F.col(key))
        .limit(max_keys)
        .collect()
    )
    return [r[0] for r in rows]


def salted_join(
    big: DataFrame,
    small: DataFrame,
    key: str,
    how: str,
    salt_by: str,
    hot: list,
    buckets: int = SALT_BUCKETS,
) -> DataFrame:
    """``big.join(small, key, how)`` with heavy keys of ``big`` spread out.

    ``how`` is one of inner, left, left_semi, left_anti.  ``salt_by`` names a
    column of ``big`` whose hash picks the bucket; it must be deterministic so
    a recomputed task lands rows in the same bucket.  With no heavy keys this
    is the plain join.
    """
    if how not in ("inner", "left", "left_outer", "left_semi", "left_anti"):
        raise ValueError(f"unsupported join type {how!r}")
    if not hot:
        return big.join(small, key, how)
    is_hot = F.col(key).isin(hot)
    salt = F.when(is_hot, F.pmod(F.xxhash64(F.col(salt_by)), F.lit(buckets))).otherwise(F.lit(0))
    big_s = big.withColumn("_salt", salt.cast("int"))
    copies = F.when(is_hot, F.sequence(F.lit(0), F.lit(buckets - 1))).otherwise(F.array(F.lit(0)))
    small_s = small.withColumn("_salt", F.explode(copies))
    return big_s.join(small_s, [key, "_salt"], how).drop("_salt")

"""Proportional stratified interleaving: shards that all carry the source mixture.

Rows are shuffled within their source by a seeded hash and ranked there.  A
row's fractional rank (rank over source size) spreads every source evenly over
[0, 1), so sorting all rows by it interleaves the sources in proportion, and
equal cuts of that order are shards with the same mixture and row counts at
most one apart.  Each source starts at an offset of its own, so that the rows of
many small sources do not meet in one place.

No source and no shard is ever sorted in one task: hashes and fractional ranks
are evenly spread, so both orders are numbered in slices of about
``SLICE_ROWS`` rows, whose starting numbers come from a small table of counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chirpcorpus.llm.common import SLICE_ROWS, numbered, read_documents, text_or_empty, uniform, written

def interleave(rows: DataFrame, shards: int, key: str = "doc_id", stratum: str = "source", seed: int = 7) -> DataFrame:
    """``rows`` with ``shard`` (0 to ``shards`` - 1) and ``slot`` (gapless from 0 in each shard).

    The key decides the order, and the other columns break ties of repeated
    keys.  A null stratum is a stratum of its own, a null key is a key like any
    other.  Input columns named ``shard`` or ``slot`` are replaced.  An empty
    table gives an empty table; with fewer rows than shards some shards stay empty.
    """
    kept = [c for c in rows.columns if c not in ("shard", "slot")]
    shuffled = written(
        rows.select(
            F.struct(*kept).alias("row"),
            F.coalesce(F.concat(F.lit("="), F.col(stratum).cast("string")), F.lit("")).alias("stratum"),
            F.xxhash64(F.lit(seed), F.col(key).cast("string"), *kept).alias("hash"),
        ),
        "shuffled-rows",
    )
    sizes = written(shuffled.groupBy("stratum").agg(F.count(F.lit(1)).alias("n_stratum")), "stratum-sizes")
    total = sizes.agg(F.sum("n_stratum")).first()[0] or 0
    ranked = numbered(
        shuffled.join(sizes, "stratum").withColumn(
            "slice", F.floor(uniform("hash") * F.ceil(F.col("n_stratum") / SLICE_ROWS)).cast("long")
        ),
        ["stratum"],
        [F.shiftrightunsigned("hash", 11), "hash"],
        "rank",
    )
    slices = max(1, -(-total // SLICE_ROWS))
    placed = numbered(
        written(
            ranked.withColumn("offset", F.xxhash64(F.lit(seed), "stratum"))
            .withColumn("fraction", (F.col("rank") + uniform("offset")) / F.col("n_stratum"))
            .withColumn("slice", F.floor(F.col("fraction") * slices).cast("long"))
            .drop("offset"),
            "ranked-rows",
        ),
        [],
        ["fraction", "hash", "stratum"],
        "place",
    )
    rows_all = F.lit(max(total, 1)).cast("long")
    shard = F.floor(((F.col("place") + 1) * shards - 1) / rows_all)
    return placed.withColumn("shard", shard.cast("int")).select(
        "row.*",
        "shard",
        (F.col("place") - F.floor(F.col("shard") * rows_all / shards)).cast("long").alias("slot"),
    )


def shard_documents(spark: SparkSession, root: str, shards: int = 16) -> DataFrame:
    """Shard of every document, with its size in bytes (one more than its UTF-8 text) and the text's CRC-32."""
    documents = read_documents(spark, root).select(
        "doc_id",
        "source",
        (F.octet_length(text_or_empty()) + 1).cast("long").alias("size"),
        F.crc32(text_or_empty()).alias("text_crc32"),
    )
    return interleave(documents, shards).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
        "source",
    )

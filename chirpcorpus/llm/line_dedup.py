"""Distinct-site spread: remove lines that many different sites carry.

Every line hash gets a HyperLogLog sketch of the sites it stands on; sketches
merge during aggregation, so a line of any frequency costs one small sketch per
task.  Lines whose estimate is close to the threshold are counted exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chirpcorpus.llm.common import read_documents, text_or_empty, written

#: A line on this many distinct sites is boilerplate.
MIN_SITES = 10
#: Sketch size as a power of two; its relative standard error is about 1.04 / sqrt(2 ** SKETCH_BITS).
SKETCH_BITS = 9
#: Estimates this far from the threshold, relatively, are decided without an exact count (four standard errors).
MARGIN = 0.2
#: Matches lines that are not blank.
NOT_BLANK = r"[^\x20\x09-\x0D]"


def _lines(documents: DataFrame) -> DataFrame:
    """(``site``, ``row``, ``line``): hashes of the non-blank lines of each row, once per row."""
    hashes = F.transform(
        F.filter(F.split("text", "\n", -1), lambda x: x.rlike(NOT_BLANK)), lambda x: F.xxhash64(F.trim(x))
    )
    return documents.select("site", "row", F.explode(F.array_distinct(hashes)).alias("line"))


def boilerplate_lines(lines: DataFrame, min_sites: int) -> DataFrame:
    """Hashes (``line``) of the lines that stand on at least ``min_sites`` distinct sites."""
    spread = written(
        lines.groupBy("line")
        .agg(F.hll_sketch_estimate(F.hll_sketch_agg("site", SKETCH_BITS)).alias("sites"))
        .where(F.col("sites") >= min_sites * (1 - MARGIN)),
        "line-spread",
    )
    clear = spread.where(F.col("sites") > min_sites * (1 + MARGIN)).select("line")
    near = spread.where(F.col("sites") <= min_sites * (1 + MARGIN)).select("line")
    exact = (
        lines.join(near, "line", "left_semi")
        .select("line", "site")
        .distinct()
        .groupBy("line")
        .agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") >= min_sites)
        .select("line")
    )
    return clear.unionByName(exact)


def remove_boilerplate(
    documents: DataFrame, text: str = "text", site: str = "source", min_sites: int = MIN_SITES
) -> DataFrame:
    """``documents`` with boilerplate lines cut from ``text``, and ``removed_lines``.

    Lines are compared without surrounding spaces; blank lines always stay.
    Boilerplate is cut from every text that has a line of its own, however
    short.  A text of nothing but boilerplate is a copy rather than a page with
    boilerplate on it, so it is left whole for document-level deduplication.
    Null texts stay null, a null site counts as one site, repeated rows are
    treated alike, and an input column named ``removed_lines`` is replaced.
    """
    columns = [c for c in documents.columns if c != "removed_lines"]
    rows = documents.select(F.struct(*columns).alias("all"), F.xxhash64(*columns).alias("row"))
    lines = _lines(
        rows.select(
            F.coalesce(F.col(f"all.{site}").cast("string"), F.lit("")).alias("site"),
            "row",
            F.coalesce(f"all.{text}", F.lit("")).alias("text"),
        )
    )
    found = lines.join(written(boilerplate_lines(lines, min_sites), "boilerplate"), "line", "left_semi")
    marked = rows.join(found.groupBy("row").agg(F.collect_set("line").alias("marked")), "row", "left")
    pieces = F.split(f"all.{text}", "\n", -1)
    kept = F.filter(pieces, lambda x: ~F.array_contains("marked", F.xxhash64(F.trim(x))))
    cut = marked.withColumn("kept", F.when(F.col("marked").isNotNull(), kept))
    has_own = F.coalesce(F.exists("kept", lambda x: x.rlike(NOT_BLANK)), F.lit(False))
    return cut.withColumn("has_own", has_own).select(
        *[
            (F.when(F.col("has_own"), F.array_join("kept", "\n")).otherwise(F.col(f"all.{c}")) if c == text else F.col(f"all.{c}")).alias(c)
            for c in columns
        ],
        F.when(F.col("has_own"), F.size(pieces) - F.size("kept")).otherwise(F.lit(0)).cast("long").alias("removed_lines"),
    )


def clean_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document without the lines that many sources share."""
    return remove_boilerplate(read_documents(spark, root).select("doc_id", "source", "text")).select(
        "doc_id", "removed_lines", "text"
    )

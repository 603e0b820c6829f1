"""Rule bitmask ledger: judge every quality rule once, decide by policy later.

``rule_ledger`` measures each text and stores one failure bit per rule beside
the measurements.  A policy is a set of rules, kept as a bit mask, so a new
policy version or an ablation is bit arithmetic on the ledger and never reads a
text again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chirpcorpus.llm.common import WHITE_SPACE, read_documents, text_or_empty, words_between

#: Length of the word windows in which repeats are counted; a power of two.
WINDOW_WORDS = 8

#: Rule name -> failure condition over the measurements.  The position is the rule's bit.
RULES = {
    "few_words": "n_words < 20",
    "repeated_passages": "100 * n_repeat_words > 30 * n_words",
    "symbols": "10 * n_symbols > n_words",
    "duplicate_lines": "10 * n_dup_lines > 6 * n_lines",
    "capitals": "2 * n_capitals > word_chars",
    "long_words": "word_chars > 15 * n_words",
    "short_words": "word_chars < 2 * n_words",
    "few_letters": "10 * n_letter_words < 7 * n_words",
    "digits": "10 * n_digits > 3 * word_chars",
    "links": "10 * n_links > n_words",
    "braces": "20 * n_braces > n_words",
    "placeholders": "n_placeholders > 0",
    "broken_characters": "200 * n_broken > word_chars",
    "narrow_vocabulary": "n_words >= 100 and 20 * n_distinct_words < n_words",
    "bullet_lines": "n_lines >= 5 and 10 * n_bullet_lines > 9 * n_lines",
    "cut_off_lines": "n_lines >= 5 and 10 * n_cut_off_lines > 3 * n_lines",
    "short_lines": "n_lines >= 10 and n_words < 2 * n_lines",
}

#: Policy version -> rules that reject a text.
POLICIES = {
    "base": ("few_words", "repeated_passages"),
    "v1": ("few_words", "repeated_passages", "symbols", "duplicate_lines", "capitals"),
    "v2": tuple(RULES),
}


def policy_mask(rules) -> int:
    names = list(RULES)
    return sum(1 << names.index(r) for r in set(rules))


def _characters(kind: str) -> Column:
    """Number of characters of ``_text`` in a regex class, counted by removing runs of them."""
    return (F.length("_text") - F.length(F.regexp_replace("_text", f"{kind}+", ""))).cast("long")


def _matching(items: str, pattern: str) -> Column:
    """Number of an array's strings in which a regex is found."""
    return F.size(F.filter(items, lambda x: x.rlike(pattern))).cast("long")


def _measured(texts: DataFrame) -> DataFrame:
    """Measurements of column ``_text``; each array is a column, so it is built once per row."""
    w = F.lit(WINDOW_WORDS)
    lines = F.filter(F.split("_text", "\n", -1), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    df = texts.withColumn("_words", words_between(F.col("_text"), WHITE_SPACE)).withColumn("_lines", lines)
    df = df.withColumn("n_words", F.size("_words").cast("long"))
    # Hashes of 1, 2, 4 and 8 consecutive words, each built from two of half the length.
    df = df.withColumn("_1", F.transform("_words", lambda x: F.xxhash64(x)))
    for half in (1, 2, 4):
        joined = F.transform(f"_{half}", lambda x, i: F.xxhash64(x, F.get(f"_{half}", i + half)))
        df = df.withColumn(f"_{2 * half}", joined)
    df = df.withColumn("_windows", F.slice("_8", 1, F.greatest(F.size("_8") - WINDOW_WORDS + 1, F.lit(0))))
    # Only texts with a repeated window pay for finding where the repeats stand.
    df = df.withColumn(
        "_sorted",
        F.when(
            F.size(F.array_distinct("_windows")) < F.size("_windows"),
            F.array_sort(F.transform("_windows", lambda h, i: F.struct(h.alias("h"), i.alias("i")))),
        ).otherwise(F.array().cast("array<struct<h:bigint,i:int>>")),
    )
    same = lambda x, k: F.coalesce(F.get("_sorted", k)["h"] == x["h"], F.lit(False))
    df = df.withColumn(
        "_repeats",
        F.array_sort(F.transform(F.filter("_sorted", lambda x, k: same(x, k - 1) | same(x, k + 1)), lambda x: x["i"])),
    )
    covered = F.transform("_repeats", lambda p, k: F.least(w, F.coalesce(F.get("_repeats", k + 1) - p, w)))
    total = lambda xs: F.aggregate(xs, F.lit(0).cast("bigint"), lambda a, x: a + x)
    return df.select(
        *texts.columns,
        "n_words",
        F.length(F.array_join("_words", "")).cast("long").alias("word_chars"),
        _characters(r"[#*$%&|<>]").alias("n_symbols"),
        F.size("_lines").cast("long").alias("n_lines"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        total(covered).alias("n_repeat_words"),
        _characters(r"\p{Lu}").alias("n_capitals"),
        _matching("_words", r"\p{L}").alias("n_letter_words"),
        _characters(r"\p{Nd}").alias("n_digits"),
        _matching("_words", r"^\W?(https?://|www\.)").alias("n_links"),
        _characters(r"[{}]").alias("n_braces"),
        F.regexp_count("_text", F.lit(r"(?i)\blorem ipsum\b")).cast("long").alias("n_placeholders"),
        # Replacement characters, and control characters other than white space.
        _characters(r"[\uFFFD\x00-\x08\x0E-\x1F\x7F-\x9F]").alias("n_broken"),
        F.size(F.array_distinct("_1")).cast("long").alias("n_distinct_words"),
        _matching("_lines", r"^\s*[-*\u2022\u25CF\u25AA\u2013]").alias("n_bullet_lines"),
        _matching("_lines", r"(\.\.\.|\u2026)\s*$").alias("n_cut_off_lines"),
    )


def rule_ledger(documents: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per input row: ``key``, the measurements and ``failed`` (a bit per rule of ``RULES``).

    Windows are compared by 64-bit hashes.  A null text counts as empty: all
    measurements are 0 and only ``few_words`` fails.  Repeated rows are judged
    one by one, and other input columns are ignored.
    """
    measured = _measured(documents.select(F.col(key).alias("_key"), text_or_empty(text).alias("_text")))
    bits = [F.when(F.expr(rule), F.lit(1 << i)).otherwise(F.lit(0)) for i, rule in enumerate(RULES.values())]
    failed = bits[0]
    for b in bits[1:]:
        failed = failed.bitwiseOR(b)
    return measured.withColumn("failed", failed.cast("long")).drop("_text").withColumnRenamed("_key", key)


def passes(failed: Column, policy: str) -> Column:
    """Whether a text with these failure bits is kept under the policy version."""
    return failed.bitwiseAND(F.lit(policy_mask(POLICIES[policy]))) == 0


def ablations(ledger: DataFrame, policy: str) -> DataFrame:
    """Per rule of a policy: texts that fail it, and texts that only this rule rejects.

    The ledger is first counted by its bit pattern, so the rest works on at
    most two to the number of rules rows.
    """
    mask = policy_mask(POLICIES[policy])
    patterns = ledger.groupBy(F.col("failed").bitwiseAND(F.lit(mask)).alias("bits")).agg(F.count(F.lit(1)).alias("n"))
    rules = F.array(
        *[
            F.struct(F.lit(r).alias("rule"), F.lit(1 << i).cast("long").alias("bit"))
            for i, r in enumerate(RULES)
            if r in POLICIES[policy]
        ]
    )
    return (
        patterns.select("bits", "n", F.inline(rules))
        .groupBy("rule")
        .agg(
            F.coalesce(F.sum(F.when(F.col("bits").bitwiseAND(F.col("bit")) != 0, F.col("n"))), F.lit(0)).alias("failing"),
            F.coalesce(F.sum(F.when(F.col("bits") == F.col("bit"), F.col("n"))), F.lit(0)).alias("rejected_by_it_alone"),
        )
    )


def judge_documents(spark: SparkSession, root: str, policy: str = "v2") -> DataFrame:
    """Measurements and verdict of every document."""
    ledger = rule_ledger(read_documents(spark, root))
    return ledger.select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        (~passes(F.col("failed"), "base")).alias("base_failed"),
        (passes(F.col("failed"), "base") & passes(F.col("failed"), policy)).alias("kept"),
        "failed",
        "n_capitals",
    )

"""Word lists: blocked senders and hashtags, tracked terms, stop words, languages.

A list is given as lines of text; its terms are the white-space separated
pieces, kept exactly (case, a leading ``#``, ZWNJ and letter variants).

Word lists are settings that people keep by hand and do not grow with the
corpus.  A job reads the lists it needs whole and matches them as literal sets,
which Spark looks up by hash, in batch and in streams alike.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chirpcorpus.functions.text import whitespace_terms

BLOCKED_SENDERS = "blocked_senders"
BLOCKED_HASHTAGS = "blocked_hashtags"
TRACK_TERMS = "track_terms"
STOP_WORDS = "stop_words"
LANGUAGES = "languages"


def list_terms(word_lines: DataFrame) -> DataFrame:
    """Distinct ``(list_name, term)`` pairs of raw word-list lines."""
    return (
        word_lines.select("list_name", F.explode(whitespace_terms(F.col("line"))).alias("term"))
        .distinct()
    )


def terms_of(word_lines: DataFrame, list_name: str) -> tuple:
    """The distinct terms of one list, sorted."""
    terms = list_terms(word_lines.where(F.col("list_name") == list_name)).select("term")
    return tuple(sorted(r["term"] for r in terms.collect()))

"""Language identification: multinomial naive Bayes over hashed character n-grams.

Training counts n-grams per language on the cluster; only the matrix of log
probabilities, whose size is languages times buckets, reaches the driver and is
broadcast.  Texts are scored in batches of numpy array operations.

The most likely language of a long text is almost certain even if the text is in
none of them.  How well the text fits that language is therefore told apart: by
the mean log probability of its n-grams, between those of arbitrary n-grams and
of the language itself.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chirpcorpus.llm.common import read_documents, text_or_empty

UNDETERMINED = "und"
#: Length of the character n-grams, and the odd multipliers that hash one.
ORDER = 3
MULTIPLIERS = (0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D)
#: Hash buckets of the n-grams, as a power of two.
BUCKET_BITS = 15
#: Characters turned into features at a time, which bounds memory for texts of any length.
CHUNK = 1 << 19
#: Added to every count, so that unseen n-grams keep a probability.
SMOOTHING = 0.5
#: Typical n-grams added to every text when its fit is measured, so that a few rare ones prove nothing.
TYPICAL_NGRAMS = 5


def _chunks(texts) -> Iterator[tuple]:
    """(row, text, starts) pieces of whole texts, grouped to about ``CHUNK`` characters."""
    group, size = [], 0
    for row, text in enumerate(texts):
        for at in range(0, len(text), CHUNK):
            starts = min(CHUNK, len(text) - at)
            group.append((row, text[at : at + CHUNK + ORDER - 1], starts))
            size += starts
            if size >= CHUNK:
                yield group
                group, size = [], 0
    if group:
        yield group


def _code_points(group: list) -> tuple:
    """Code points of the group's texts, which end with padding, and whether an n-gram starts at each."""
    pad = ORDER - 1
    joined = "".join(text.ljust(n + pad, "\0") for _, text, n in group)
    codes = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), np.uint32)
    is_start = np.ones(len(codes), bool)
    ends = np.cumsum([n + pad for _, _, n in group])
    for k in range(1, pad + 1):
        is_start[ends - k] = False
    return codes, is_start[: len(codes) - pad]


def _features(codes: np.ndarray, is_start: np.ndarray) -> np.ndarray:
    """Bucket of the n-gram at every start, in order."""
    hashes = np.zeros(len(is_start), np.uint32)
    for k, multiplier in enumerate(MULTIPLIERS):
        hashes += codes[k : len(is_start) + k] * np.uint32(multiplier)
    return (hashes >> np.uint32(32 - BUCKET_BITS))[is_start]


@cache
def _letters() -> np.ndarray:
    """Whether each code point is a letter."""
    return np.array([chr(code).isalpha() for code in range(sys.maxunicode + 1)])


def _of_letters(codes: np.ndarray, is_start: np.ndarray) -> np.ndarray:
    """Whether the n-gram at every start has only letters; numbers, addresses and keys stand in texts of any language."""
    letters = _letters()[codes]
    return np.logical_and.reduce([letters[k : len(is_start) + k] for k in range(ORDER)])[is_start]


def _count_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    counts = {}
    for batch in batches:
        for lang, texts in batch.groupby("lang")["text"]:
            total = counts.setdefault(lang, np.zeros(1 << BUCKET_BITS, np.int64))
            for group in _chunks(texts):
                total += np.bincount(_features(*_code_points(group)), minlength=len(total))
    for lang, total in counts.items():
        seen = np.flatnonzero(total)
        yield pd.DataFrame({"lang": lang, "bucket": seen, "n": total[seen]})


@dataclass
class LanguageModel:
    """``log_probabilities`` has a row per language and a column per bucket."""

    languages: list
    log_probabilities: np.ndarray


def train_language_model(labelled: DataFrame, text: str = "text", lang: str = "lang") -> LanguageModel:
    """Fit the model on every row that has a text and a language."""
    rows = labelled.select(F.lower(text).alias("text"), F.col(lang).cast("string").alias("lang")).where(
        "text is not null and lang is not null"
    )
    counts = (
        rows.mapInPandas(_count_batches, "lang string, bucket long, n long")
        .groupBy("lang", "bucket")
        .agg(F.sum("n").alias("n"))
        .toPandas()
    )
    languages = sorted(counts["lang"].unique())
    matrix = np.full((len(languages), 1 << BUCKET_BITS), SMOOTHING)
    matrix[np.searchsorted(languages, counts["lang"]), counts["bucket"]] += counts["n"]
    return LanguageModel(languages, np.log(matrix / matrix.sum(axis=1, keepdims=True)))


def identify(spark: SparkSession, model: LanguageModel, text: Column) -> Column:
    """Struct of ``lang``, ``score`` (its posterior probability) and ``fit`` for each text.

    ``fit`` is about 1 for typical text of the language and about 0 for text
    that has nothing to do with it, such as encoded data or an unknown language.
    Texts that are null or have no letter, and all texts if the model has seen
    no language, get ``und`` with score and fit 0.  Languages are equally likely
    beforehand.
    """
    if not model.languages:
        return F.struct(F.lit(UNDETERMINED).alias("lang"), F.lit(0.0).alias("score"), F.lit(0.0).alias("fit"))
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("lang string, score double, fit double")
    def classify(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        languages, table = np.array(shared.value.languages, object), shared.value.log_probabilities
        typical, arbitrary = (np.exp(table) * table).sum(axis=1), table.mean(axis=1)
        for texts in batches:
            scores, of_letters = np.zeros((2, len(texts), len(languages)))
            counts = np.zeros(len(texts))
            for group in _chunks(texts.str.lower()):
                rows = np.array([row for row, _, _ in group])
                firsts = np.cumsum([0, *(n for _, _, n in group[:-1])])
                points = _code_points(group)
                buckets, lettered = _features(*points), _of_letters(*points)
                np.add.at(counts, rows, np.add.reduceat(lettered, firsts, dtype=np.int64))
                for i, logs in enumerate(table):
                    found = logs[buckets]
                    np.add.at(scores[:, i], rows, np.add.reduceat(found, firsts))
                    np.add.at(of_letters[:, i], rows, np.add.reduceat(found * lettered, firsts))
            likely = np.exp(scores - scores.max(axis=1, keepdims=True))
            best = scores.argmax(axis=1)
            total = of_letters[np.arange(len(texts)), best] + TYPICAL_NGRAMS * typical[best]
            fit = (total / (counts + TYPICAL_NGRAMS) - arbitrary[best]) / (typical - arbitrary)[best]
            yield pd.DataFrame({"lang": languages[best], "score": 1 / likely.sum(axis=1), "fit": fit})

    has_letter = F.coalesce(text.rlike(r"\p{L}"), F.lit(False))
    found = classify(F.when(has_letter, text).otherwise(F.lit("")))
    return F.struct(
        F.when(has_letter, found["lang"]).otherwise(F.lit(UNDETERMINED)).alias("lang"),
        F.when(has_letter, found["score"]).otherwise(F.lit(0.0)).alias("score"),
        F.when(has_letter, found["fit"]).otherwise(F.lit(0.0)).alias("fit"),
    )


def held_out(key: str = "doc_id") -> Column:
    """A fixed quarter of the keys, never trained on."""
    return F.crc32(F.col(key).cast("string")) % 4 == 2


def identify_documents(spark: SparkSession, root: str) -> DataFrame:
    """Predicted language of every document, learned from the documents that are not held out."""
    documents = read_documents(spark, root)
    model = train_language_model(documents.where(~held_out()))
    found = documents.select("doc_id", held_out().alias("held_out"), identify(spark, model, F.col("text")).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")

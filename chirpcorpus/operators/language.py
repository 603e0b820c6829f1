"""Language identification of post texts with a character n-gram model.

Declared languages are often missing or ``und``.  The corpus itself is the
training set: posts that declare a language teach a multinomial logistic
regression over the presence of hashed character 1- to 3-grams, which then
labels the rest.  A discriminative model is used because related languages
share most n-grams: what separates them is a few letters (such as the
Arabic-only letters U+0629 and U+0623 among Persian ones), which logistic
regression weights up while a Naive Bayes model drowns them in the shared
n-grams and the majority prior.

Everything runs as Spark jobs: n-grams are array expressions, features are
hashed (no vocabulary is collected), each training iteration is one
aggregation pass over the cached features, and scoring is a narrow map with
the model broadcast.  The model size is ``NUM_FEATURES`` times the number of
languages, independent of the corpus.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, IndexToString, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Hashed feature space of the n-gram counts.
NUM_FEATURES = 1 << 16

#: Character n-gram lengths used as features.
NGRAM_SIZES = (1, 2, 3)

#: Declared values that do not name a language.
UNDETERMINED = ("und",)

#: Links, mentions and the ``#`` of hashtags carry no language signal.
_NOISE = r"https?://\S+|@\w+|#"


def clean_text(text: Column) -> Column:
    """Lower-cased text without links and mentions, white space collapsed, padded."""
    t = F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))), _NOISE, " ")
    t = F.regexp_replace(t, r"(?U)\s+", " ")
    return F.concat(F.lit(" "), F.trim(t), F.lit(" "))


def char_ngrams(cleaned: Column, sizes: Sequence[int] = NGRAM_SIZES) -> Column:
    """Array of all overlapping character n-grams of ``cleaned``, for each size.

    One regular-expression pass per size: a lookahead captures the window at
    every position.  Pass a column holding :func:`clean_text`, not the
    expression itself, so the text is cleaned once per row.
    """
    parts = [F.regexp_extract_all(cleaned, F.lit("(?s)(?=(.{%d}))" % k), 1) for k in sizes]
    return F.filter(F.concat(*parts), lambda g: g != " ")


def with_ngrams(texts: DataFrame) -> DataFrame:
    """``texts`` plus ``grams``, the character n-grams of its ``text`` column."""
    cleaned = texts.withColumn("_clean", clean_text(F.col("text")))
    return cleaned.withColumn("grams", char_ngrams(F.col("_clean"))).drop("_clean")


def has_declared_language(lang: Column) -> Column:
    return lang.isNotNull() & ~lang.isin(list(UNDETERMINED))


#: Training iterations and L2 penalty of the logistic regression.
MAX_ITER = 100
REG_PARAM = 1e-3


def train_language_model(labeled: DataFrame, max_iter: int = MAX_ITER, reg: float = REG_PARAM) -> PipelineModel:
    """Fit the identifier on rows with ``text`` and a declared ``lang``."""
    data = with_ngrams(labeled.where(has_declared_language(F.col("lang"))).select("lang", "text"))
    pipeline = Pipeline(
        stages=[
            StringIndexer(inputCol="lang", outputCol="label", stringOrderType="alphabetAsc"),
            HashingTF(inputCol="grams", outputCol="features", numFeatures=NUM_FEATURES, binary=True),
            LogisticRegression(maxIter=max_iter, regParam=reg, family="multinomial"),
        ]
    )
    return pipeline.fit(data)


def identify(model: PipelineModel, texts: DataFrame) -> DataFrame:
    """Add ``identified_lang`` and ``confidence`` (its posterior probability) to ``texts``."""
    labels = model.stages[0].labelsArray[0]
    scoring = PipelineModel(stages=model.stages[1:])
    feats = with_ngrams(texts)
    scored = scoring.transform(feats)
    named = IndexToString(inputCol="prediction", outputCol="identified_lang", labels=list(labels)).transform(scored)
    return named.withColumn("confidence", F.array_max(vector_to_array(F.col("probability")))).drop(
        "grams", "features", "rawPrediction", "probability", "prediction"
    )

"""From raw documents to packed training sequences.

Each stage takes the documents that the one before kept and is written as
Parquet before the next starts.  A run that is given a folder of its own can be
repeated after a failure and goes on from the last whole table.

Null texts and texts without letters are in no language and go in the first
stage, unless no document names its language.  Documents without an id are
never taken for copies or leaks.  Tables without rows stay so.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chirpcorpus.llm.common import read_documents, temporary_tables
from chirpcorpus.llm.decontamination import find_leaks
from chirpcorpus.llm.language import UNDETERMINED, identify, train_language_model
from chirpcorpus.llm.line_dedup import remove_boilerplate
from chirpcorpus.llm.packing import pack, tokenized_pieces
from chirpcorpus.llm.similarity import similar_groups
from chirpcorpus.session import new_run_dir
from chirpcorpus.sources.store import COMMITTED, hadoop_path
from chirpcorpus.sources.tables import read_table

#: Documents whose language is less certain than this are rejected.
MIN_LANGUAGE_SCORE = 0.5
#: Documents that are further from their language than from arbitrary text are rejected.
MIN_LANGUAGE_FIT = 0.5


def keep_identified(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in a recognised language; texts without letters, undecided ones, other languages and encoded data go.

    Languages are learned from the documents that name theirs; if none does, nothing can be told and all stay.
    """
    model = train_language_model(docs)
    if not model.languages:
        return docs
    found = docs.select("*", identify(spark, model, F.col("text")).alias("found"))
    certain = (F.col("found.lang") != UNDETERMINED) & (F.col("found.score") >= MIN_LANGUAGE_SCORE)
    return found.where(certain & (F.col("found.fit") >= MIN_LANGUAGE_FIT)).select(*docs.columns)


def cut_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without the lines that many sources share."""
    cut = remove_boilerplate(docs).drop("removed_lines")
    return cut.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def keep_one_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies: the one with the smallest id.  Repeated rows stay once."""
    groups = similar_groups(docs)
    copies = groups.groupBy("doc_id").agg(F.max(F.col("component_id") == F.col("doc_id")).alias("first")).where("not first")
    return docs.join(copies, "doc_id", "left_anti").dropDuplicates(["doc_id", "text"]).select(*docs.columns)


def drop_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that contain no benchmark item."""
    leaks = find_leaks(docs, read_table(spark, sf_dir, "benchmark"))
    return docs.join(leaks, "doc_id", "left_anti").select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of all documents, placed in training sequences."""
    return pack(tokenized_pieces(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")))


STAGES = [
    ("language", keep_identified),
    ("shared lines", cut_boilerplate),
    ("near copies", keep_one_copy),
    ("benchmark leaks", drop_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, run_dir: str | None = None) -> DataFrame:
    """Apply all stages to the documents of a folder.

    The stages' tables are kept in ``run_dir``, by default a new folder.  A stage
    that has a whole table there is not repeated, so use a folder for one input only.
    """
    run_dir = run_dir or new_run_dir(spark, "pipeline")
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        folder = os.path.join(run_dir, name.replace(" ", "-"))
        finished, files = hadoop_path(spark, os.path.join(folder, "*", COMMITTED))
        tables = [str(f.getPath().getParent()) for f in files.globStatus(finished) or ()]
        if not tables:
            # A table that a stopped run left unfinished stays where it is and is not read.
            tables = [os.path.join(folder, uuid.uuid4().hex)]
            with temporary_tables(spark):
                stage(spark, docs, sf_dir).write.option("compression", "zstd").parquet(tables[0])
        docs = spark.read.parquet(tables[0])
    return docs

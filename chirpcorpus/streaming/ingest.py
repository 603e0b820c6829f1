"""Continuous corpus ingest with Structured Streaming.

A streaming DataFrame of deliveries (``seq``, ``landed_at``, ``value``) is
processed with ``foreachBatch``: every micro-batch runs the batch ingest
(:func:`chirpcorpus.plans.ingest.ingest_batch`) as batch ``batch_id``.  State
(first-seen posts, users and edges, counters, the time index) lives in the
corpus store, so it carries over micro-batches and restarts and never expires.
``foreachBatch`` is at-least-once; a micro-batch that was committed before it
was repeated is not applied again, so it counts once.

Deliveries may arrive in any order; ``seq`` decides which came first.
"""

from __future__ import annotations

from typing import Callable, Optional

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from chirpcorpus.operators.admission import AdmissionRules
from chirpcorpus.plans.ingest import Corpus, corpus_store, ingest_batch
from chirpcorpus.sources.tables import read_table

#: Schema of landed deliveries, for file stream sources.
DELIVERY_SCHEMA = "seq BIGINT, landed_at TIMESTAMP, value STRING"


def read_delivery_stream(spark: SparkSession, path: str, files_per_batch: Optional[int] = 1) -> DataFrame:
    """Stream of Parquet delivery files landing under ``path`` (a folder or glob).

    Without ``files_per_batch`` each micro-batch takes all files that are new.
    """
    stream = spark.readStream.schema(DELIVERY_SCHEMA)
    if files_per_batch is not None:
        stream = stream.option("maxFilesPerTrigger", files_per_batch)
    return stream.parquet(path)


def start_ingest_stream(
    deliveries: DataFrame,
    rules: AdmissionRules,
    store_root: str,
    checkpoint: str,
    available_now: bool = True,
    after_batch: Optional[Callable[[int], None]] = None,
) -> StreamingQuery:
    """Start the continuous ingest into the store at ``store_root``.

    ``after_batch`` is called with the batch id once a micro-batch's tables
    are written and before the stream commits it.
    """

    def process(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        ingest_batch(spark, batch, rules, corpus_store(spark, store_root), batch_id)
        if after_batch is not None:
            after_batch(batch_id)

    writer = deliveries.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def stream_corpus(spark: SparkSession, store_root: str) -> Corpus:
    """Read side of a streamed corpus."""
    return Corpus(corpus_store(spark, store_root))

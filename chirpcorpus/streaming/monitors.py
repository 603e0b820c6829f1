"""Windowed monitors computed continuously from the delivery stream.

Hashtag and landing-rate counts are Structured Streaming aggregations over
event-time or landing-time windows.  No watermark is set, because a message
can land arbitrarily late and must still count; window state is kept for the
life of the query.  Each query writes its changed rows per micro-batch
(``update`` mode) into a batch-partitioned table, and readers take the latest
value of each key, so a replayed micro-batch rewrites identical rows.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from chirpcorpus.operators.admission import AdmissionRules, with_admission
from chirpcorpus.operators.decode import decode, messages
from chirpcorpus.sources.store import BatchStore


def _upsert_stream(df: DataFrame, store_root: str, table: str, checkpoint: str, after_batch=None) -> StreamingQuery:
    def process(batch: DataFrame, batch_id: int) -> None:
        BatchStore(batch.sparkSession, store_root).write(batch, table, batch_id)
        if after_batch is not None:
            after_batch(batch_id)

    return (
        df.writeStream.outputMode("update")
        .foreachBatch(process)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def latest(spark: SparkSession, store_root: str, table: str, keys: Sequence[str]) -> DataFrame:
    """Latest written row of each key across the micro-batches of ``table``."""
    df = BatchStore(spark, store_root).read(table)
    if df is None:
        raise FileNotFoundError(f"no batches of {table} in {store_root}")
    values = [c for c in df.columns if c not in (*keys, "batch")]
    last = F.max(F.struct(F.col("batch"), *[F.col(c) for c in values]))
    return df.groupBy(*keys).agg(last.alias("s")).select(*keys, *[F.col(f"s.{c}").alias(c) for c in values])


def admitted_hashtags(deliveries: DataFrame, rules: AdmissionRules) -> DataFrame:
    """Admitted valid messages, one row per distinct hashtag text per message."""
    m = with_admission(messages(decode(deliveries)), rules).where(F.col("admitted"))
    tags = F.array_distinct(F.filter(F.col("hashtags"), lambda t: t.isNotNull()))
    return m.select("seq", "created_instant", F.explode(tags).alias("hashtag"))


def start_hashtag_windows(
    deliveries: DataFrame, rules: AdmissionRules, store_root: str, checkpoint: str,
    length: str = "1 hour", slide: str | None = None, table: str = "hashtag_windows",
    after_batch=None,
) -> StreamingQuery:
    """Messages per (event-time window, hashtag), updated as rows land."""
    w = F.window("created_instant", length, slide) if slide else F.window("created_instant", length)
    counts = (
        admitted_hashtags(deliveries, rules)
        .groupBy(w.alias("w"), "hashtag")
        .agg(F.count(F.lit(1)).alias("messages"))
        .select(F.col("w.start").alias("window_start"), "hashtag", "messages")
    )
    return _upsert_stream(counts, store_root, table, checkpoint, after_batch)


def hashtag_windows(spark: SparkSession, store_root: str, table: str = "hashtag_windows") -> DataFrame:
    return latest(spark, store_root, table, ["window_start", "hashtag"])


def top_per_window(counts: DataFrame, k: int) -> DataFrame:
    """Top ``k`` hashtags per window by messages, ties by hashtag code points."""
    w = Window.partitionBy("window_start").orderBy(F.desc("messages"), F.asc("hashtag"))
    return (
        counts.withColumn("rank", F.row_number().over(w).cast("int"))
        .where(F.col("rank") <= k)
        .select("window_start", "rank", "hashtag", "messages")
    )


def start_landing_rate(deliveries: DataFrame, store_root: str, checkpoint: str, after_batch=None) -> StreamingQuery:
    """Deliveries and quarantined deliveries per minute of landing time."""
    d = decode(deliveries)
    counts = (
        d.groupBy(F.window("landed_at", "1 minute").alias("w"))
        .agg(F.count(F.lit(1)).alias("received"), F.count_if(F.col("reason").isNotNull()).alias("quarantined"))
        .select(F.col("w.start").alias("window_start"), "received", "quarantined")
    )
    return _upsert_stream(counts, store_root, "landing_rate", checkpoint, after_batch)


def landing_rate(spark: SparkSession, store_root: str) -> DataFrame:
    return latest(spark, store_root, "landing_rate", ["window_start"])


def start_quarantine_monitor(deliveries: DataFrame, store_root: str, checkpoint: str, after_batch=None) -> StreamingQuery:
    """Write quarantined rows, and per-batch counts by landing hour and reason."""

    def process(batch: DataFrame, batch_id: int) -> None:
        store = BatchStore(batch.sparkSession, store_root)
        bad = decode(batch).where(F.col("reason").isNotNull()).select("seq", "landed_at", "value", "reason")
        store.write(bad, "quarantine", batch_id)
        rows = store.read("quarantine").where(F.col("batch") == batch_id)
        counts = rows.groupBy(F.window("landed_at", "1 hour")["start"].alias("window_start"), "reason").agg(
            F.count(F.lit(1)).alias("rows")
        )
        store.write(counts, "quarantine_counts", batch_id)
        if after_batch is not None:
            after_batch(batch_id)

    return (
        deliveries.writeStream.foreachBatch(process)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def quarantine_monitor(spark: SparkSession, store_root: str) -> DataFrame:
    df = BatchStore(spark, store_root).read("quarantine_counts")
    return df.groupBy("window_start", "reason").agg(F.sum("rows").cast("bigint").alias("rows"))


#: Seconds of silence that end a session.
SESSION_GAP = 1800


def start_sender_events(deliveries: DataFrame, store_root: str, checkpoint: str, after_batch=None) -> StreamingQuery:
    """Land each distinct (sender, message id) once, at its creation instant."""
    m = messages(decode(deliveries)).select("sender_id", "message_id", "created_instant")
    distinct = m.dropDuplicates(["sender_id", "message_id"])

    def process(batch: DataFrame, batch_id: int) -> None:
        BatchStore(batch.sparkSession, store_root).write(batch, "sender_events", batch_id)
        if after_batch is not None:
            after_batch(batch_id)

    return (
        distinct.writeStream.foreachBatch(process)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def sender_sessions(spark: SparkSession, store_root: str, gap: int = SESSION_GAP) -> DataFrame:
    """Sessions per sender: a new one starts after ``gap`` or more seconds of silence.

    Session windows also merge events that are exactly their gap apart.  Times
    are whole seconds, so the window's gap is one second shorter.
    """
    ev = BatchStore(spark, store_root).read("sender_events")
    s = F.session_window("created_instant", f"{gap - 1} seconds")
    return (
        ev.groupBy(F.col("sender_id").alias("user_id"), s.alias("s"))
        .agg(F.count(F.lit(1)).alias("messages"))
        .select("user_id", F.col("s.start").alias("session_start"), (F.col("s.end") + F.expr("interval 1 second")).alias("session_end"), "messages")
    )

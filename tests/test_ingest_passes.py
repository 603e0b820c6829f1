"""How often an ingest reads its batch and the stored tables, on made-up messages."""

from __future__ import annotations

import json

from chirpcorpus.operators.admission import AdmissionRules
from chirpcorpus.plans.ingest import Corpus, corpus_store, ingest_batch
from chirpcorpus.sources.keyed import Commit
from chirpcorpus.sources.store import BatchStore

SCHEMA = "seq long, landed_at timestamp, value string"


def message(seq, post, of=None):
    """A made-up message: post number ``post``, or a retweet of post number ``of``."""
    user = {"id_str": f"u{seq % 3}", "screen_name": f"n{seq % 3}"}
    made = {"id_str": str(post), "created_at": "Sun Jan 01 10:00:00 +0000 2017", "text": f"t{post}", "user": user}
    if of is not None:
        made["retweeted_status"] = made | {"id_str": str(of), "text": f"t{of}"}
    return seq, None, json.dumps(made)


def ingest(spark, folder, batches, **options):
    store = corpus_store(spark, str(folder))
    for number, rows in enumerate(batches):
        ingest_batch(spark, spark.createDataFrame(rows, SCHEMA), AdmissionRules(), store, number, **options)
    return Corpus(store)


def rows_of(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_each_delivery_is_read_once(spark, tmp_path):
    reads = spark.sparkContext.accumulator(0)

    def counted(row):
        reads.add(1)
        return row

    everything = [message(i, i) if i < 4 else message(i, i, of=i % 4) for i in range(12)] + [(12, None, "{"), (13, None, None)]
    # The second batch lies between rows of the first; the third repeats two of them; the last has no rows.
    batches = [everything[::2], everything[1:9:2], everything[4:7:2] + everything[9::2], []]
    store = corpus_store(spark, str(tmp_path / "parts"))
    for number, rows in enumerate(batches):
        deliveries = spark.createDataFrame(spark.sparkContext.parallelize(rows, 2).map(counted), SCHEMA)
        ingest_batch(spark, deliveries, AdmissionRules(), store, number)
    assert reads.value == sum(map(len, batches))
    parts, whole = Corpus(store), ingest(spark, tmp_path / "whole", [everything])
    for table in ("corpus", "engagement", "users", "user_activity", "retweets", "message_times", "quarantine", "received"):
        assert rows_of(getattr(parts, table)()) == rows_of(getattr(whole, table)()), table


def test_a_batch_carries_on_with_its_own_posts_only(spark, tmp_path, monkeypatch):
    sizes, write = {}, BatchStore.write

    def counted(self, df, table, batch):
        write(self, df, table, batch)
        sizes[table] = self.read_batch(table, batch).count()

    monkeypatch.setattr(BatchStore, "write", counted)
    store = corpus_store(spark, str(tmp_path), buckets=1)
    # The second batch retweets one stored post and has an earlier copy of another.
    for number, rows in enumerate([[message(i, i) for i in range(10, 30)], [message(30, 30, of=12), message(5, 15)]]):
        ingest_batch(spark, spark.createDataFrame(rows, SCHEMA), AdmissionRules(), store, number)
    assert sizes["since"] == 2
    found = {post: (first, count) for post, first, _, _, _, count in Corpus(store).corpus().collect()}
    assert found == {str(i): (5 if i == 15 else i, int(i == 12)) for i in range(10, 30)}


def test_alerts_read_each_table_once(spark, tmp_path, monkeypatch):
    scans, add = [], Commit.add

    def counted(self, table, rows):
        if table == "alerts":
            scans.append(rows._jdf.queryExecution().executedPlan().toString().count("FileScan parquet"))
        return add(self, table, rows)

    monkeypatch.setattr(Commit, "add", counted)
    # Every third message has a blocked sender, whose retweets count but admit no post.
    first = [message(i, i, of=100) for i in (30, 33, 36)] + [message(i, i, of=500) for i in (51, 54, 57)]
    first += [message(40, 200), message(41, 41, of=200)] + [message(i, i, of=400) for i in (11, 13, 14)]
    then = [message(10, 100), message(16, 500), message(17, 17, of=500), message(19, 19, of=500), message(61, 61, of=400)]
    then += [message(i, i, of=200) for i in (42, 43, 44)] + [message(46, 300)] + [message(i, i, of=300) for i in (47, 48, 49, 50)]
    store = corpus_store(spark, str(tmp_path))
    for number, rows in enumerate((first, then)):
        ingest_batch(spark, spark.createDataFrame(rows, SCHEMA), AdmissionRules(blocked_senders=["n0"]), store, number, alert_at=3)
    assert rows_of(Corpus(store).alerts()) == [("100", 10), ("200", 43), ("300", 49), ("400", 14), ("500", 16)]
    # The batch's retweets; then also the stored counts and the posts' admissions.
    assert scans == [1, 3]

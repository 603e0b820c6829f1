"""The corpus ingest job: deliveries in, corpus tables out.

One call of :func:`ingest_batch` ingests one batch of deliveries as one commit
of a :class:`~chirpcorpus.sources.keyed.KeyedStore`.  The whole table as one
batch is the batch ingest; parts of it as several batches are the incremental
ingest; Structured Streaming micro-batches use the same function from
``foreachBatch``.

Batches may come in any order.  What a post, user or edge is taken from is the
delivery with the lowest ``seq``, whenever it lands, and a retweet counts from
its post's first admitted ``seq`` on.  Retweets below it are kept one by one, as
an earlier admission may still land and make them count.  A delivery whose
``seq`` was ingested before is left out.

Tables:

``posts``           first admitted snapshot of each canonical post
                    (post_id, first_seq, created_at, author_id, text, lang,
                    author_screen_name, full_text, payload); the payload is a
                    variant with all fields of the raw post
``retweet_counts``  retweets that count (post_id, seq null, retweets) and those
                    that do not yet (post_id, seq, retweets)
``engagement``      counters that the newest copy of each post reports
                    (post_id, version, reported_retweets, reported_favorites)
``users``           first profile of each sender (user_id, screen_name,
                    first_seq, payload)
``user_activity``   message counts (user_id, messages)
``retweets``        retweet edges (retweet_id, user_id, retweeted_id,
                    retweeted_user_id, seq)
``message_times``   latest creation time per message id
``quarantine``      deliveries that cannot be ingested (seq, value, reason)
``received``        every delivery (seq, valid, admitted)
``alerts``          stored posts that reached the alert mark (post_id, alert_seq)
``files``           landed files that were ingested (file, commit)

Each batch is decoded once into a staging table, and every output reads that
staged, typed table, so the raw JSON is read and parsed a single time.  A batch
reads stored rows only from the buckets that hold its posts.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.util import inheritable_thread_target

from chirpcorpus.operators import corpus as C
from chirpcorpus.operators.admission import AdmissionRules, with_admission
from chirpcorpus.operators.decode import as_variant, decode, messages, payload_of_post
from chirpcorpus.operators.skew import HOT_KEY_ROWS, hot_keys, salted_join
from chirpcorpus.sources.keyed import Commit, KeyedStore, KeyedTable, add_up, keep_all, keep_highest, keep_lowest
from chirpcorpus.sources.store import BatchStore, scratch_store
from chirpcorpus.sources.tables import read_delivery_lines

#: Columns of the staged, decoded batch.
STAGED = [
    "seq", "reason", "value", "message_id", "sender_id", "sender_screen_name", "created_at",
    "created_instant", "is_retweet", "retweeted_id", "retweeted_user_id", "post_id", "post_created_at",
    "author_id", "author_screen_name", "post_text", "post_lang", "full_text", "admitted",
    "post_payload", "user_payload", "reported",
]

#: Deliveries with neighbouring numbers lie in one bucket of ``received``.
SEQ_BLOCK = 1 << 16

TABLES = {
    "posts": KeyedTable("post_id", keep_lowest("post_id", "first_seq")),
    "retweet_counts": KeyedTable("post_id", add_up(["post_id", "seq"], "retweets")),
    "engagement": KeyedTable("post_id", keep_highest("post_id", "version")),
    "users": KeyedTable("user_id", keep_lowest("user_id", "first_seq")),
    "user_activity": KeyedTable("user_id", add_up(["user_id"], "messages")),
    "retweets": KeyedTable("retweet_id", keep_lowest("retweet_id", "seq")),
    "message_times": KeyedTable("message_id", keep_highest("message_id", "seq")),
    "quarantine": KeyedTable("seq", keep_all),
    "received": KeyedTable(f"seq div {SEQ_BLOCK}", keep_all),
    "alerts": KeyedTable("post_id", keep_lowest("post_id", "alert_seq")),
    "files": KeyedTable("file", keep_lowest("file", "commit")),
}


def corpus_store(spark: SparkSession, root: str, buckets: int = 16) -> KeyedStore:
    """The corpus tables under ``root``, new or as earlier ingests left them."""
    return KeyedStore(spark, root, TABLES, buckets)


def stage(deliveries: DataFrame, rules: AdmissionRules) -> DataFrame:
    """Decoded, typed and admission-flagged rows of every delivery."""
    typed = messages(decode(deliveries), valid_only=False)
    flagged = with_admission(typed, rules)
    valid = F.col("reason").isNull()
    return flagged.select(
        *[c for c in STAGED if c not in ("value", "post_payload", "user_payload", "reported")],
        F.when(~valid, F.col("value")).alias("value"),
        F.when(valid & F.col("admitted"), payload_of_post(F.col("value"), F.col("is_retweet"))).alias("post_payload"),
        F.when(valid, F.get_json_object(F.col("value"), "$.user")).alias("user_payload"),
        F.when(valid, F.struct("post.retweet_count", "post.favorite_count")).alias("reported"),
    ).select(*STAGED)


#: Observed retweets at which a stored post raises an alert.
VIRAL_RETWEETS = 100


def _count_retweets(
    commit: Commit, valid: DataFrame, seen: DataFrame, was: DataFrame | None, added: DataFrame,
    scratch: BatchStore, hot_rows: int, alert_at: int,
) -> None:
    """Add the batch's retweets to the counts, and posts whose count reaches ``alert_at`` to the alerts.

    ``seen`` has a row for each post of the batch, ``was`` the first seq of those stored before, ``added`` those
    that the batch admits first.
    """
    retweets = valid.where(F.col("is_retweet")).select("post_id", "seq")
    counts = commit.stored("retweet_counts", touching=seen)
    since = added.select("post_id", F.col("first_seq").alias("since"))
    if was is None:
        since = since.withColumn("was", F.lit(None).cast("bigint"))
    else:
        since = since.join(was, "post_id", "full").withColumn("since", F.least("since", "was"))
    scratch.write(since, "since", 0)
    since = scratch.read_batch("since", 0)

    hot = hot_keys(retweets, "post_id", min_rows=hot_rows)
    scratch.write(salted_join(retweets, since, "post_id", "left", "seq", hot), "retweets", 0)
    placed = scratch.read_batch("retweets", 0)
    counted = F.coalesce(F.col("seq") >= F.col("since"), F.lit(False))
    commit.add(
        "retweet_counts",
        placed.groupBy("post_id", F.when(~counted, F.col("seq")).alias("seq")).agg(F.count(F.lit(1)).alias("retweets")),
    )

    # Only the first ``alert_at`` retweets of a post can matter.  Each task applies
    # that limit before the shuffle, so a viral post sends few rows.
    order = Window.partitionBy("post_id").orderBy("seq")
    ranked = placed.where(counted).select("post_id", "seq", F.row_number().over(order).alias("k")).where(F.col("k") <= alert_at)
    if counts is None:
        alerts = ranked.where(F.col("k") == alert_at).select("post_id", F.col("seq").alias("alert_seq"))
    else:
        # Counts of the posts before this batch, by the admission known then and by the one known now.
        from_seq = lambda c: F.sum(F.when(F.col("seq").isNull() | (F.col("seq") >= F.col(c)), F.col("retweets")).otherwise(0))
        stored = counts.join(since, "post_id").groupBy("post_id", "since").agg(from_seq("was").alias("before"), from_seq("since").alias("base"))
        both = stored.join(ranked, "post_id", "full").na.fill(0, ["before", "base"]).where(F.col("before") < alert_at)
        passing = F.col("base") + F.col("k") == alert_at
        # An admission that lands late can make earlier retweets count, and reach the mark by itself.
        late = F.col("base") >= alert_at
        alerts = both.where(passing | (late & (F.coalesce("k", F.lit(1)) == 1))).select(
            "post_id", F.when(late, F.col("since")).otherwise(F.col("seq")).alias("alert_seq")
        )
    commit.add("alerts", alerts)


def _new_deliveries(commit: Commit, staged: DataFrame, low: int | None, high: int | None, scratch: BatchStore) -> DataFrame:
    """``staged``, whose ``seq`` run from ``low`` to ``high``, without those that an earlier commit ingested."""
    ranges = commit.state["notes"].setdefault("ranges", [])
    overlaps = low is not None and any(low <= last and first <= high for first, last in ranges)
    if low is not None:
        ranges.append([low, high])
        # Ranges that overlap are one, and no more than a thousand are told apart.
        merged = []
        for first, last in sorted(ranges):
            if merged and (first <= merged[-1][1] or len(merged) == 1000):
                merged[-1][1] = max(last, merged[-1][1])
            else:
                merged.append([first, last])
        ranges[:] = merged
    if not overlaps:
        return staged
    received = commit.stored("received", touching=staged).select("seq")
    # Ranges often overlap without a delivery in common; then the staged rows stay where they are.
    if staged.select("seq").join(received, "seq", "left_semi").isEmpty():
        return staged
    scratch.write(staged.join(received, "seq", "left_anti"), "new", 0)
    return scratch.read_batch("new", 0)


def ingest_batch(
    spark: SparkSession,
    deliveries: DataFrame,
    rules: AdmissionRules,
    store: KeyedStore,
    batch: int,
    hot_rows: int = HOT_KEY_ROWS,
    alert_at: int = VIRAL_RETWEETS,
    files: DataFrame | None = None,
) -> None:
    """Ingest one batch of deliveries (``seq``, ``value``) as commit ``batch`` of the store.

    A stored post raises an alert once, with the seq of the message by which its
    count reached ``alert_at``.  ``files`` (``file``) names files to record with
    the batch.
    """
    with store.commit(batch) as commit, scratch_store(spark, "ingest-staging") as scratch:
        if not commit.done:
            # Found while the rows are staged, as another pass would read all the raw text again.
            span = Observation()
            staged = stage(deliveries, rules).observe(span, F.min("seq").alias("low"), F.max("seq").alias("high"))
            scratch.write(staged, "decoded", 0)
            new = _new_deliveries(commit, scratch.read_batch("decoded", 0), span.get["low"], span.get["high"], scratch)
            _add_staged(commit, new, scratch, hot_rows, alert_at)
            if files is not None:
                commit.add("files", files.select("file", F.lit(batch).alias("commit")))


def ingest_file(spark: SparkSession, path: str, rules: AdmissionRules, store: KeyedStore) -> None:
    """Ingest a landed file of JSON lines as the next commit, unless a file of this name was ingested before."""
    file = spark.createDataFrame([(path,)], "file string")
    known = store.read("files", touching=file)
    if known is None or known.where(F.col("file") == path).isEmpty():
        ingest_batch(spark, read_delivery_lines(spark, path), rules, store, store.state()["number"] + 1, files=file)


def _add_staged(commit: Commit, staged: DataFrame, scratch: BatchStore, hot_rows: int, alert_at: int) -> None:
    valid = staged.where(F.col("reason").isNull())

    version = F.struct(F.col("created_instant").alias("as_of"), "seq")
    newest = F.max(F.struct(version.alias("version"), "reported"))
    engagement = valid.groupBy("post_id").agg(newest.alias("s")).select(
        "post_id", "s.version",
        F.col("s.reported.retweet_count").alias("reported_retweets"),
        F.col("s.reported.favorite_count").alias("reported_favorites"),
    )
    # With one short row for each post of the batch, it also shows which buckets the batch touches.
    seen = commit.add("engagement", engagement)

    # Posts: the first admitted copy in this batch, unless a stored one is earlier.
    extra = ["post_lang", "author_screen_name", "full_text", "post_payload"]
    posts = C.post_stats(valid, extra).select(
        "post_id", "first_seq", "created_at", "author_id", "text",
        F.col("post_lang").alias("lang"), "author_screen_name", "full_text",
        as_variant(F.col("post_payload")).alias("payload"),
    )
    was = commit.stored("posts", touching=seen, columns=["post_id", "first_seq"])
    if was is not None:
        # Buckets also hold posts that the batch says nothing about; they are left out once, for all that follows.
        scratch.write(was.join(seen, "post_id", "left_semi").withColumnRenamed("first_seq", "was"), "was", 0)
        was = scratch.read_batch("was", 0)
        posts = posts.join(was, "post_id", "left").where("was is null or first_seq < was").drop("was")
    _count_retweets(commit, valid, seen, was, commit.add("posts", posts), scratch, hot_rows, alert_at)

    # Users and activity: the first profile seen of each sender.
    first = F.min(F.struct(F.col("seq"), F.col("sender_screen_name"), F.col("user_payload")))
    users = valid.groupBy(F.col("sender_id").alias("user_id")).agg(first.alias("s"), F.count(F.lit(1)).alias("messages"))
    scratch.write(users, "users", 0)
    users = scratch.read_batch("users", 0)
    profiles = users.select(
        "user_id", F.col("s.sender_screen_name").alias("screen_name"), F.col("s.seq").alias("first_seq"),
        F.col("s.user_payload").alias("payload"),
    )

    is_valid = F.col("reason").isNull()
    admitted = F.coalesce(is_valid & F.col("admitted"), F.lit(False))
    tables = {
        "users": profiles,
        "user_activity": users.select("user_id", "messages"),
        "retweets": C.retweet_edges(valid),
        "message_times": C.message_times(valid),
        "quarantine": staged.where(F.col("reason").isNotNull()).select("seq", "value", "reason"),
        "received": staged.select("seq", is_valid.alias("valid"), admitted.alias("admitted")),
    }
    # These do not depend on each other, so they share the cluster.
    in_session = inheritable_thread_target(staged.sparkSession)
    with ThreadPoolExecutor(len(tables)) as pool:
        for added in [pool.submit(in_session(commit.add), *table) for table in tables.items()]:
            added.result()


class Corpus:
    """Read side of an ingest store: the corpus tables as of its last commit."""

    def __init__(self, store: KeyedStore):
        self.store = store

    def _read(self, table: str, *columns: str) -> DataFrame:
        df = self.store.read(table, columns=columns)
        if df is None:
            raise FileNotFoundError(f"no rows of {table} in {self.store.root}")
        return df

    def posts(self, *columns: str) -> DataFrame:
        """Stored posts with all columns, or with ``post_id``, ``first_seq`` and ``columns``."""
        return self._read("posts", *(["post_id", "first_seq", *columns] if columns else []))

    def _admissions(self) -> DataFrame:
        return self._read("posts", "post_id", "first_seq")

    def post_fields(self, **fields: tuple) -> DataFrame:
        """``post_id``, ``created_at``, ``author_id`` and any ``fields`` of the raw posts: name=(path, type).

        For example ``followers=("$.user.followers_count", "bigint")``.  A field
        that is absent or of another type is null.
        """
        found = [F.try_variant_get("payload", path, kind).alias(name) for name, (path, kind) in fields.items()]
        return self.posts("created_at", "author_id", "payload").select("post_id", "created_at", "author_id", *found)

    def retweet_counts(self) -> DataFrame:
        """Retweets of each stored post from its first admission on."""
        rows = self._read("retweet_counts")
        waiting = rows.where(F.col("seq").isNotNull()).join(self._admissions(), "post_id")
        counted = rows.where(F.col("seq").isNull()).unionByName(waiting.where("seq >= first_seq").drop("first_seq"))
        return counted.groupBy("post_id").agg(F.sum("retweets").cast("bigint").alias("retweet_count"))

    def corpus(self) -> DataFrame:
        """Stored posts with their observed retweet counts."""
        return self.posts("created_at", "author_id", "text").join(self.retweet_counts(), "post_id", "left").select(
            "post_id", "first_seq", "created_at", "author_id", "text",
            F.coalesce(F.col("retweet_count"), F.lit(0)).cast("bigint").alias("retweet_count"),
        )

    def engagement(self) -> DataFrame:
        """The counters that the newest copy of each stored post reports."""
        return self._read("engagement").join(self._admissions(), "post_id", "left_semi").select(
            "post_id", F.col("version.as_of").alias("as_of"), "reported_retweets", "reported_favorites"
        )

    def users(self) -> DataFrame:
        return self._read("users")

    def user_activity(self) -> DataFrame:
        return self._read("user_activity").withColumnRenamed("messages", "message_count")

    def corpus_users(self) -> DataFrame:
        return self._read("users", "user_id", "first_seq", "screen_name").join(self.user_activity(), "user_id").select("user_id", "screen_name", "message_count")

    def retweets(self) -> DataFrame:
        return self._read("retweets").select("retweet_id", "user_id", "retweeted_id", "retweeted_user_id")

    def message_times(self) -> DataFrame:
        return self._read("message_times").select("message_id", "created_at")

    def quarantine(self) -> DataFrame:
        return self._read("quarantine").select("seq", "value", "reason")

    def alerts(self) -> DataFrame:
        found = self.store.read("alerts")
        return found if found is not None else self._admissions().select("post_id", F.col("first_seq").alias("alert_seq")).limit(0)

    def feed(self) -> DataFrame:
        """Posts in the order they were first admitted, with their full text."""
        return self.posts("author_id", "full_text")

    def received(self) -> DataFrame:
        return self._read("received").agg(
            F.count(F.lit(1)).alias("received"),
            F.count_if("valid").alias("valid"),
            F.count_if(~F.col("valid")).alias("quarantined"),
            F.count_if("admitted").alias("admitted"),
        )

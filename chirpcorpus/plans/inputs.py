"""Shared inputs of the corpus queries over one folder of landed tables."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chirpcorpus.operators import corpus as C
from chirpcorpus.operators.admission import rules_from_word_lines, with_admission
from chirpcorpus.operators.decode import decode, messages
from chirpcorpus.operators.skew import HOT_KEY_ROWS, SAMPLE_FRACTION, hot_keys
from chirpcorpus.sources import tables as T
from chirpcorpus.sources.store import write_table


class Inputs:
    """Lazily built DataFrames over the tables in ``root``.

    Nothing is collected except the word lists (bounded, see
    :mod:`chirpcorpus.sources.word_lists`) and the capped list of heavy posts
    used to split skewed joins.
    """

    def __init__(self, spark: SparkSession, root: str, hot_rows: int = HOT_KEY_ROWS):
        self.spark = spark
        self.root = root
        self.hot_rows = hot_rows

    @cached_property
    def deliveries(self) -> DataFrame:
        return T.read_deliveries(self.spark, self.root)

    @cached_property
    def word_lines(self) -> DataFrame:
        return T.read_word_lines(self.spark, self.root)

    @cached_property
    def rules(self):
        return rules_from_word_lines(self.word_lines)

    @cached_property
    def decoded(self) -> DataFrame:
        return decode(self.deliveries)

    @cached_property
    def messages(self) -> DataFrame:
        """Typed valid messages, before admission."""
        return messages(self.decoded)

    @cached_property
    def flagged(self) -> DataFrame:
        """Typed valid messages with admission flags."""
        return with_admission(self.messages, self.rules)

    @cached_property
    def hot_posts(self) -> list:
        """Canonical post ids estimated to own at least ``hot_rows`` deliveries.

        Read from a sample of the raw deliveries with a cheap JSON path lookup,
        so detection does not decode the whole table a second time.
        """
        v = F.col("value")
        sample = self.deliveries.sample(fraction=SAMPLE_FRACTION, seed=29).select(
            F.coalesce(
                F.get_json_object(v, "$.retweeted_status.id_str"), F.get_json_object(v, "$.id_str")
            ).alias("post_id")
        )
        return _scaled_hot(sample, self.hot_rows)

    def typed(self, *columns: str) -> DataFrame:
        """These columns of the flagged messages, written once for jobs that read them more than once."""
        return write_table(self.flagged.select(*dict.fromkeys(columns)), "typed-messages")

    def stored_posts(self, extra=()) -> DataFrame:
        """Admitted, deduplicated posts with retweet counts, plus ``extra`` columns."""
        rows = self.typed("seq", "post_id", "is_retweet", "admitted", *C.SNAPSHOT.values(), *extra)
        return C.stored_posts(rows, self.hot_posts, extra)

    def corpus(self) -> DataFrame:
        return self.stored_posts().select(
            "post_id", "first_seq", "created_at", "author_id", "text", "retweet_count"
        )


def _scaled_hot(sample: DataFrame, hot_rows: int) -> list:
    """Heavy keys of a sample drawn at ``SAMPLE_FRACTION``."""
    need = max(1, int(hot_rows * SAMPLE_FRACTION))
    return hot_keys(sample, "post_id", min_rows=need, fraction=1.0)

"""Benchmark decontamination by greedy string tiling.

Documents and benchmark items that share a short word sequence (a seed) are
compared: the longest common word runs are marked first, then the next longest
that overlap nothing marked, found by running Karp-Rabin hashes.  An item whose
words are mostly covered by such tiles has leaked, also when its passages
appear in another order.

A leaked item shares a known number of its seeds with the document.  Each item
can therefore leave out fewer than that of its seeds without being missed, and
leaves out those that most other items have, such as those of a common question.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chirpcorpus.llm.common import read_documents, text_or_empty, written
from chirpcorpus.llm.shingles import ALPHANUMERIC, BASE, batches_of, bit_filter, sequence_hashes, word_hashes
from chirpcorpus.sources.tables import read_table

#: Words of a seed and of the shortest tile.
TILE_WORDS = 5
#: Share of an item's words that must be covered.
MIN_COVERAGE = 0.8
#: Bits, as a power of two, of the filter that tells seeds which no item has.
FILTER_BITS = 23


def _seeds(rows: DataFrame, seed_filter=None) -> DataFrame:
    """(``key``, ``seed``): the hashed seeds of each text, repeats included, of those that pass the filter."""

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        bits = None if seed_filter is None else np.unpackbits(seed_filter.value, bitorder="little").view(bool)
        for batch in batches:
            keys, texts = batch["key"].to_numpy(), [t.encode() for t in batch["text"]]
            for part in batches_of(texts):
                words, counts = word_hashes(texts[part], ALPHANUMERIC)
                owner = np.repeat(np.arange(len(counts)), counts)
                seeds = sequence_hashes(words, TILE_WORDS)
                keep = owner[: len(seeds)] == owner[TILE_WORDS - 1 :]
                if bits is not None:
                    keep &= bits[seeds >> np.uint64(64 - FILTER_BITS)]
                yield pd.DataFrame({"key": keys[part][owner[: len(seeds)][keep]], "seed": seeds[keep].view(np.int64)})

    kind = rows.schema["key"].dataType.simpleString()
    return rows.mapInPandas(find, f"key {kind}, seed long")


def _telling_seeds(items: DataFrame, min_coverage: float) -> DataFrame:
    """(``item``, ``seed``): seeds of which every document that contains the item has one at least.

    Tiles that cover ``c`` words hold ``c / TILE_WORDS`` seeds or more.  The most
    common seeds of an item are left out as long as they are fewer than that.
    """
    seeds = _seeds(items).groupBy(F.col("key").alias("item"), "seed").agg(F.count(F.lit(1)).alias("times"))
    seeds = written(seeds, "item-seeds")
    spread = seeds.groupBy("seed").agg(F.count(F.lit(1)).alias("items"))
    of_item = Window.partitionBy("item")
    words = F.sum("times").over(of_item) + TILE_WORDS - 1
    common_first = of_item.orderBy(F.desc("items"), "seed").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        seeds.join(spread, "seed")
        .select("item", "seed", words.alias("words"), F.sum("times").over(common_first).alias("left_out"))
        .where(F.col("left_out") >= F.col("words") * (min_coverage / TILE_WORDS) - 1e-6)
        .select("item", "seed")
    )


class _Runs:
    """Running hashes of all runs of a word sequence that have no marked word."""

    def __init__(self, words: np.ndarray, breaks: np.ndarray):
        self.free, self.breaks = np.ones(len(words), bool), np.concatenate(([0], np.cumsum(breaks)))
        powers = np.full(len(words) + 1, BASE, np.uint64)
        powers[0] = 1
        self.down = np.full(len(words) + 1, pow(int(BASE), -1, 1 << 64), np.uint64)
        self.down[0] = 1
        np.cumprod(powers, out=powers)
        np.cumprod(self.down, out=self.down)
        self.sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(words * powers[:-1])))

    def of(self, length: int) -> tuple:
        """(starts, hashes) of the free runs of ``length`` words."""
        taken = np.concatenate(([0], np.cumsum(~self.free)))
        last = len(self.free) - length + 1
        whole = (taken[length:] == taken[:last]) & (self.breaks[length - 1 : length - 1 + last] == self.breaks[:last])
        starts = np.flatnonzero(whole)
        return starts, (self.sums[starts + length] - self.sums[starts]) * self.down[starts]


def greedy_tiles(document: np.ndarray, item: np.ndarray, shortest: int = TILE_WORDS) -> list:
    """Non-overlapping common runs (start in document, start in item, length), longest first.

    If there is a common run of some length, there are shorter ones, so the longest is found by halving.
    """
    common = np.isin(sequence_hashes(document, shortest), sequence_hashes(item, shortest))
    # Longer matches lie within runs of shortest matches, so the rest of the document is left out.
    near = np.zeros(len(document), bool)
    for k in range(shortest):
        near[k : k + len(common)] |= common
    places = np.flatnonzero(near)
    there, here = _Runs(item, np.zeros(max(len(item) - 1, 0), bool)), _Runs(document[places], np.diff(places) != 1)
    tiles, longest = [], min(len(places), len(item))
    while longest >= shortest:
        low = shortest - 1
        while low < longest:
            middle = (low + longest + 1) // 2
            if np.isin(here.of(middle)[1], there.of(middle)[1]).any():
                low = middle
            else:
                longest = middle - 1
        if low < shortest:
            break
        waiting = {}
        for j, h in reversed(list(zip(*(column.tolist() for column in there.of(low))))):
            waiting.setdefault(h, []).append(j)
        for i, h in zip(*(column.tolist() for column in here.of(low))):
            if h in waiting and here.free[i : i + low].all():
                found = waiting[h]
                # A run that overlaps a marked one stays useless.
                while found and not there.free[found[-1] : found[-1] + low].all():
                    found.pop()
                if found:
                    j = found.pop()
                    here.free[i : i + low] = there.free[j : j + low] = False
                    tiles.append((int(places[i]), j, low))
        longest = low - 1
    return tiles


def _tile_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = []
        for key, item, text, item_text in batch.itertuples(index=False):
            document, _ = word_hashes([text.encode()], ALPHANUMERIC)
            wanted, _ = word_hashes([item_text.encode()], ALPHANUMERIC)
            tiles = greedy_tiles(document, wanted)
            rows.append((key, item, sum(t[2] for t in tiles) / len(wanted), len(tiles), len(wanted)))
        yield pd.DataFrame(rows, columns=["key", "item", "coverage", "tiles", "item_words"])


def find_leaks(
    documents: DataFrame,
    benchmark: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    item: str = "item_id",
    min_coverage: float = MIN_COVERAGE,
) -> DataFrame:
    """(``key``, ``item``, ``coverage``, ``tiles``, ``item_words``) of every item that a document contains.

    Words are runs of letters, digits and non-ASCII characters, compared
    without the case of ASCII letters.  Null and empty texts, and items of fewer
    than ``TILE_WORDS`` words, match nothing.  Repeated documents are each
    reported once.  Other input columns are ignored.
    """
    texts = documents.select(F.col(key).alias("key"), text_or_empty(text).alias("text")).where("key is not null")
    items = benchmark.select(F.col(item).alias("key"), text_or_empty("text").alias("text")).where("key is not null")
    item_seeds = written(_telling_seeds(items, min_coverage), "telling-seeds")
    seed_filter = documents.sparkSession.sparkContext.broadcast(bit_filter(item_seeds, "seed", FILTER_BITS))
    pairs = written(
        _seeds(texts, seed_filter)
        .distinct()
        .join(item_seeds, "seed")
        .select("key", "item")
        .distinct(),
        "seed-pairs",
    )
    kinds = ", ".join(f"{c} {pairs.schema[c].dataType.simpleString()}" for c in ("key", "item"))
    found = (
        pairs.join(texts, "key")
        .join(items.select(F.col("key").alias("item"), F.col("text").alias("item_text")), "item")
        .select("key", "item", "text", "item_text")
        .mapInPandas(_tile_batches, f"{kinds}, coverage double, tiles long, item_words long")
        .where(F.col("coverage") >= min_coverage)
    )
    best = found.groupBy("key", "item").agg(F.max(F.struct("coverage", "tiles", "item_words")).alias("best"))
    return best.select(F.col("key").alias(key), F.col("item").alias("item_id"), "best.*")


def leaked_documents(spark: SparkSession, root: str) -> DataFrame:
    """Documents that contain benchmark items, with the items."""
    return find_leaks(read_documents(spark, root), read_table(spark, root, "benchmark"))

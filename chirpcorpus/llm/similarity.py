"""N-gram Jaccard join by PartEnum signatures.

A document is its set of hashed word n-grams.  Two sets of similar size whose
Jaccard similarity reaches the threshold differ in at most ``k`` elements.  The
n-grams are dealt by hash into more than ``k / 2`` groups of three parts, so
some group holds at most one difference, and two of its three parts are equal.
Each set therefore signs every pair of parts of every group, and sufficiently
similar sets always share a signature.

Most sets of a large collection link with nothing, and need no signatures: an
n-gram that no other set holds is a certain difference, so a set with too many
of them is set aside.  A fixed share of the n-gram domain is enough to tell.

Sets that share signatures are not all compared with each other.  Each is first
compared with the best connected set of its bucket; afterwards only sets that
are still in different components are.  Equal sets are one node throughout.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chirpcorpus.llm.common import join_narrow, read_documents, text_or_empty, written
from chirpcorpus.llm.shingles import SPACED, batches_of, bit_filter, mixed, sequence_hashes, word_hashes
from chirpcorpus.operators.graph import component_labels

#: Sizes within one band differ by at most this factor.
BAND = 1.5
#: Parts of a group; signatures leave out one.
PARTS = 3
#: Share of the n-gram domain that is counted, as a multiple of the share in which linked sets may differ.
COUNTED = 1.6
#: Independent ways to deal n-grams into groups, for sets that leave parts empty.
DEALS = 4
#: Fewest cells of a set's sketch.  Sets that differ in d elements differ in at most d cells.
CELLS = 256
#: Sets that are handled in one array operation: those of a bucket are compared in blocks of this many.
BLOCK = 256
#: Bits, as a power of two, of the filter that tells signatures of a single set.
FILTER_BITS = 24


def _sets(texts: list, length: int) -> Iterator[np.ndarray]:
    """Sorted distinct hashes of the word n-grams of each text; a shorter text is one n-gram."""
    words, counts = word_hashes([t.encode() for t in texts], SPACED)
    runs = sequence_hashes(words, length)
    first = 0
    for n in counts.tolist():
        if n >= length:
            yield np.unique(runs[first : first + n - length + 1])
        elif n:
            yield mixed(np.array([n], np.uint64)) + sequence_hashes(words[first : first + n], n)
        else:
            yield runs[:0]
        first += n


def _largest_difference(size: int, percent: int) -> int:
    """Most elements in which a set of ``size`` and a larger one can differ when they link."""
    return (100 - percent) * size // percent


def _signatures(elements: np.ndarray, percent: int) -> np.ndarray:
    """Signatures of one set, for its size band and, near the upper end, the next."""
    size = len(elements)
    band = int(math.log(size) / math.log(BAND) + 1e-9)
    out = []
    for b in (band, band + 1):
        low, high = math.ceil(BAND**b - 1e-9), math.ceil(BAND ** (b + 1) - 1e-9)
        if b > band and 100 * size < percent * low:
            break
        k = _largest_difference(high, percent)
        groups = k // 2 + 1 + k // 12
        for deal in range(DEALS):
            spread = mixed(elements + np.uint64(deal + 1))
            part = ((spread >> np.uint64(32)) * np.uint64(groups * PARTS) >> np.uint64(32)).astype(np.int64)
            sums = np.zeros(groups * PARTS, np.uint64)
            np.add.at(sums, part, spread)
            filled = (np.bincount(part, minlength=groups * PARTS) > 0).reshape(groups, PARTS)
            sums = sums.reshape(groups, PARTS)
            tag = np.arange(groups * PARTS, dtype=np.uint64).reshape(groups, PARTS) + np.uint64((b * DEALS + deal) << 32)
            signed = filled.sum(axis=1, keepdims=True) - filled > 0
            out.append(mixed(mixed(sums.sum(axis=1, keepdims=True) - sums) + tag)[signed])
            # Two sets can share nothing but empty parts only if both leave this many groups open.
            if (~signed).any(axis=1).sum() < groups - k // 2:
                break
        else:
            out.append(mixed(np.array([b], np.uint64)))
    return np.concatenate(out)


def _sketch(elements: np.ndarray) -> bytes:
    """Sums of the elements by cell, one byte each; larger sets have more cells."""
    cells = CELLS << (len(elements) // (4 * CELLS)).bit_length()
    sums = np.zeros(cells, np.uint64)
    np.add.at(sums, (elements & np.uint64(cells - 1)).astype(np.int64), elements >> np.uint64(40))
    return sums.astype(np.uint8).tobytes()


def _table(sketches, width: int) -> np.ndarray:
    """Sketches folded to ``width`` cells, one per row."""
    wide = [np.frombuffer(s, np.uint8) for s in sketches]
    return np.array([s if len(s) == width else s.reshape(-1, width).sum(axis=0, dtype=np.uint8) for s in wide])


def _counted_sets(documents: DataFrame, length: int, percent: int) -> DataFrame:
    """(``row``, ``key``, ``size``, ``node``, ``counted``) of each text; equal sets have the same ``node``.

    ``counted`` holds the elements that lie in a fixed share of the n-gram domain.
    """
    limit = np.uint64(int(min(COUNTED * (100 - percent) / 100, 1) * ((1 << 64) - 1024)))

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            ids, keys, texts = batch["row"].to_numpy(), batch["key"], batch["text"].tolist()
            for part in batches_of(texts):
                rows = []
                for elements in _sets(texts[part], length):
                    node = mixed(mixed(elements).sum(dtype=np.uint64, keepdims=True) + np.uint64(len(elements)))
                    counted = elements[: np.searchsorted(elements, limit)]
                    rows.append((len(elements), int(node.view(np.int64)[0]), counted.view(np.int64)))
                found = pd.DataFrame(rows, columns=["size", "node", "counted"])
                found.insert(0, "key", keys.iloc[part].array)
                found.insert(0, "row", ids[part])
                yield found

    kind = documents.schema["key"].dataType.simpleString()
    return documents.select("row", "key", "text").mapInPandas(
        count, f"row long, key {kind}, size long, node long, counted array<long>"
    )


def _linkable(sets: DataFrame, percent: int) -> DataFrame:
    """(``node``, ``row``): the sets that may link with others, and a row that holds each.

    Sets too small to differ in one element link with none but equal sets, which are one node already.
    """
    elements = sets.select("node", F.explode("counted").alias("element"))
    owners = elements.groupBy("element").agg(F.min("node").alias("node"), F.max("node").alias("last"))
    alone = owners.where("node = last").groupBy("node").agg(F.count(F.lit(1)).alias("alone"))
    return (
        sets.where("size > 0")
        .groupBy("node")
        .agg(F.min("row").alias("row"), F.max("size").alias("size"))
        .join(alone, "node", "left")
        .where((100 - percent) * F.col("size") >= percent)
        .where(100 * F.coalesce("alone", F.lit(0)) <= (100 - percent) * F.col("size"))
        .select("node", "row")
    )


def _signed_sets(texts: DataFrame, length: int, percent: int) -> DataFrame:
    """(``node``, ``size``, ``signatures``, ``sketch``) of the set of each text."""

    def sign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            nodes, data = batch["node"].to_numpy(), batch["text"].tolist()
            for part in batches_of(data):
                rows = [
                    (node, len(elements), _signatures(elements, percent).view(np.int64), _sketch(elements))
                    for node, elements in zip(nodes[part], _sets(data[part], length))
                ]
                yield pd.DataFrame(rows, columns=["node", "size", "signatures", "sketch"])

    return texts.mapInPandas(sign, "node long, size long, signatures array<long>, sketch binary")


def _shared_signatures(sets: DataFrame) -> DataFrame:
    """(``signature``, ``node``, ``size``) of the signatures that different sets share, once for each group of sets."""
    single = sets.select("node", F.explode("signatures").alias("signature"))
    shared = written(
        single.groupBy("signature").agg(F.min("node").alias("a"), F.max("node").alias("b")).where("a != b").select("signature"),
        "shared-signatures",
    )
    # A bit array of fixed size keeps nearly all other signatures out of the second shuffle.
    bits = sets.sparkSession.sparkContext.broadcast(bit_filter(shared, "signature", FILTER_BITS))

    def known(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        present = np.unpackbits(bits.value, bitorder="little").view(bool)
        for batch in batches:
            for first in range(0, len(batch), BLOCK):
                part = batch.iloc[first : first + BLOCK]
                signatures = np.concatenate(part["signatures"].tolist())
                at = np.repeat(np.arange(len(part)), [len(s) for s in part["signatures"]])
                keep = present[signatures.view(np.uint64) >> np.uint64(64 - FILTER_BITS)]
                nodes, sizes = part["node"].to_numpy()[at[keep]], part["size"].to_numpy()[at[keep]]
                yield pd.DataFrame({"signature": signatures[keep], "node": nodes, "size": sizes})

    passed = sets.select("signatures", "node", "size").mapInPandas(known, "signature long, node long, size long")
    members = written(passed.distinct().join(shared, "signature", "left_semi"), "signature-members")
    # Alike sets share many signatures; one bucket of each membership is enough.
    contents = members.groupBy("signature").agg(F.bit_xor(F.xxhash64("node")).alias("content"))
    kept = contents.groupBy("content").agg(F.min("signature").alias("signature")).select("signature")
    return written(members.join(kept, "signature", "left_semi"), "buckets")


def _linked(pairs: DataFrame, texts: DataFrame, length: int, percent: int) -> DataFrame:
    """The pairs (``a``, ``b``) whose sets reach the similarity, compared exactly."""

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            left, right = batch["text_a"].tolist(), batch["text_b"].tolist()
            keep = []
            # The texts of a pair may differ in length, so both count towards what is hashed together.
            for part in batches_of(list(zip(left, right)), size_of=lambda pair: len(pair[0]) + len(pair[1])):
                for x, y in zip(_sets(left[part], length), _sets(right[part], length)):
                    both = len(np.intersect1d(x, y, assume_unique=True))
                    keep.append(100 * both >= percent * (len(x) + len(y) - both))
            yield batch.loc[np.array(keep, bool), ["a", "b"]]

    side = lambda c: texts.select(F.col("node").alias(c), F.col("text").alias(f"text_{c}"))
    return pairs.join(side("a"), "a").join(side("b"), "b").mapInPandas(compare, "a long, b long")


#: What blocks hold of each set.
SET_COLUMNS = ("node", "component", "size", "sketch")


def _blocks(members: DataFrame, sketches: DataFrame) -> DataFrame:
    """Bucket members in blocks of about ``BLOCK``: (``signature``, ``owner``, ``salt`` and an array per set column).

    A component with many members in a bucket has blocks of its own, named by
    ``owner``, so that they need no comparison with each other.
    """
    parts = (
        members.groupBy("signature", "component")
        .agg(F.count(F.lit(1)).alias("n"))
        .withColumn("owner", F.when(F.col("n") >= BLOCK // 2, F.col("component").cast("string")).otherwise(F.lit("")))
    )
    totals = parts.groupBy("signature", "owner").agg(F.sum("n").alias("total"))
    salt = F.pmod(F.xxhash64("node"), F.ceil(F.col("total") / BLOCK))
    placed = members.join(parts, ["signature", "component"]).join(totals, ["signature", "owner"])
    return (
        placed.select("signature", "owner", salt.alias("salt"), "node", "component", "size")
        .join(sketches, "node")
        .groupBy("signature", "owner", "salt")
        .agg(F.collect_list(F.struct("node", "component", "size", "sketch")).alias("sets"))
        .select("signature", "owner", "salt", *[F.col(f"sets.{c}").alias(c) for c in SET_COLUMNS])
    )


def _crossing_pairs(members: DataFrame, sketches: DataFrame, percent: int) -> DataFrame:
    """Pairs (``a``, ``b``) of sets in different components that share a bucket and whose sketches allow a link."""

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            pairs = []
            for a, in_a, size_a, sketch_a, b, in_b, size_b, sketch_b in batch.itertuples(index=False):
                width = min(map(len, (*sketch_a, *sketch_b)))
                cells_a, cells_b = _table(sketch_a, width), _table(sketch_b, width)
                for i in range(len(a)):
                    different = (cells_b != cells_a[i]).sum(axis=1)
                    close = different * (100 + percent) <= (size_a[i] + size_b) * (100 - percent)
                    for other in b[close & (in_b != in_a[i])]:
                        pairs.append((min(a[i], other), max(a[i], other)))
            yield pd.DataFrame(list(set(pairs)), columns=["a", "b"])

    blocks = written(_blocks(members, sketches), "bucket-blocks")
    side = lambda name: blocks.select(
        "signature", F.struct("owner", "salt").alias(name), *[F.col(c).alias(f"{name}_{c}") for c in SET_COLUMNS]
    )
    # A block of one set has nothing to be compared with but other blocks.
    return (
        side("l")
        .join(side("r"), "signature")
        .where("l != r or size(l_node) > 1")
        .where("l <= r and (l.owner = '' or l.owner != r.owner)")
        .select(*[f"{name}_{c}" for name in "lr" for c in SET_COLUMNS])
        .mapInPandas(compare, "a long, b long")
        .distinct()
    )


def similar_groups(
    documents: DataFrame, key: str = "doc_id", text: str = "text", length: int = 5, percent: int = 80
) -> DataFrame:
    """Per input row: ``key``, ``n_shingles`` (size of its set) and ``component_id``.

    Texts link when the Jaccard similarity of their sets of ``length``-word
    n-grams is at least ``percent`` per cent; ``component_id`` is the smallest key
    reachable by links.  Words are separated by ASCII white space and compared
    without the case of ASCII letters.  A text with fewer words is one n-gram.
    Null texts and texts without words link with nothing.  Repeated rows give
    repeated rows, and other input columns are ignored.
    """
    rows = documents.select(F.col(key).alias("key"), text_or_empty(text).alias("text")).withColumn(
        "row", F.xxhash64(F.col("key").cast("string"), "text")
    )
    sets = written(_counted_sets(rows, length, percent), "counted-sets")
    linkable = written(_linkable(sets, percent), "linkable-sets")
    texts = written(
        join_narrow(rows.select("row", "text"), linkable, "row").dropDuplicates(["node"]).select("node", "text"), "compared-texts"
    )
    signed = written(_signed_sets(texts, length, percent), "signed-sets")
    members = _shared_signatures(signed)
    sizes = members.groupBy("signature").agg(F.count(F.lit(1)).alias("n"))
    weights = members.join(sizes, "signature").groupBy("node").agg(F.sum("n").alias("weight"))
    leaders = written(
        members.join(weights, "node")
        .groupBy("signature")
        .agg(F.max(F.struct("weight", "node", "size")).alias("leader"))
        .select("signature", F.col("leader.node").alias("b"), F.col("leader.size").alias("size_b")),
        "bucket-leaders",
    )
    near_size = 100 * F.least("size", "size_b") >= percent * F.greatest("size", "size_b")
    first = written(
        members.join(leaders, "signature").where((F.col("node") != F.col("b")) & near_size)
        .select(F.col("node").alias("a"), "b").distinct(),
        "leader-pairs",
    )
    links = written(_linked(first, texts, length, percent), "links")
    found = written(component_labels(links), "first-components")

    placed = members.join(found, "node", "left").withColumn("component", F.coalesce("component", "node"))
    mixed_buckets = placed.groupBy("signature").agg(F.min("component").alias("x"), F.max("component").alias("y")).where("x != y")
    still_open = written(placed.join(mixed_buckets.select("signature"), "signature", "left_semi"), "open-members")
    open_nodes = written(still_open.select("node").distinct(), "open-nodes")
    sketches = join_narrow(signed.select("node", "sketch"), open_nodes, "node", "left_semi")
    checked = first.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
    crossing = written(_crossing_pairs(still_open, sketches, percent).join(checked, ["a", "b"], "left_anti"), "crossing-pairs")
    more = _linked(crossing, texts, length, percent)
    components = component_labels(written(links.unionByName(more), "all-links"))

    labelled = sets.select("key", "size", "node").join(components, "node", "left").withColumn(
        "component", F.coalesce("component", "node")
    )
    smallest = labelled.groupBy("component").agg(F.min("key").alias("smallest"))
    return labelled.join(smallest, "component").select(
        F.col("key").alias(key),
        F.col("size").alias("n_shingles"),
        F.when(F.col("size") == 0, F.col("key")).otherwise(F.col("smallest")).alias("component_id"),
    )


def link_documents(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents whose sets of three-word n-grams are at least 90 % alike."""
    return similar_groups(read_documents(spark, root), length=3, percent=90)

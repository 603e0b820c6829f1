"""Exact removal of long repeated byte strings, by suffix arrays over shared anchors.

Every string of ``length`` bytes contains an anchor: the substring of half that
length with the smallest hash.  Equal strings have equal anchors at equal
places, so only texts around anchors that occur more than once are compared.
The suffixes at the occurrences of one anchor form an enhanced suffix array.  A
stack scan of its common prefixes visits every interval of occurrences that
continue alike, and the bytes before them tell how far each maximal repeat
extends to the left.  All occurrences are marked, not just neighbours.

Identical surroundings count as one entry of the suffix array, whatever their
number.  An anchor with more than ``GROUP`` different surroundings is not
handled in one task: its strings are counted by hash on the cluster instead.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chirpcorpus.llm.common import join_narrow, read_documents, text_or_empty, written
from chirpcorpus.llm.shingles import batches_of, bit_filter, mixed

#: Most different surroundings of one anchor that are sorted together.
GROUP = 20_000
#: Bits, as a power of two, of the filter that tells anchors that occur once.
FILTER_BITS = 24
_BASE = 0xD1342543DE82EF95
_PLACE = np.uint64((1 << 28) - 1)
_BYTES = mixed(np.arange(1, 257, dtype=np.uint64))


def _run_hashes(data: np.ndarray, length: int) -> np.ndarray:
    """Hash of every ``length`` consecutive bytes."""
    out = _BYTES[data]
    have = 1
    # Hashes of 2, 4, 8, ... bytes; the last step overlaps to reach the exact length.
    while have < length:
        step = min(have, length - have)
        out = mixed(out[: len(out) - step] * np.uint64(_BASE) + out[step:] + np.uint64(have))
        have += step
    return out


def _lowest(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every ``width`` consecutive values."""
    count = len(values) - width + 1
    padded = np.full(-(-len(values) // width) * width, np.iinfo(np.uint64).max, np.uint64)
    padded[: len(values)] = values
    blocks = padded.reshape(-1, width)
    forward = np.minimum.accumulate(blocks, axis=1).ravel()
    backward = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(backward[:count], forward[width - 1 : width - 1 + count])


def _anchors(texts: list, length: int) -> tuple:
    """(text, place, hash) arrays of the anchors of all ``length``-byte strings of the texts."""
    data = np.frombuffer(b"".join(texts), np.uint8)
    half = length // 2
    sizes = np.array([len(t) for t in texts])
    ends = np.cumsum(sizes)
    if len(data) < length:
        return (np.zeros(0, np.int64),) * 2 + (np.zeros(0, np.uint64),)
    hashes = _run_hashes(data, half)
    ranked = (hashes & ~_PLACE) | np.arange(len(hashes), dtype=np.uint64)
    lowest = _lowest(ranked, length - half + 1)
    starts = np.arange(len(lowest))
    inside = starts + length <= ends[np.searchsorted(ends, starts, side="right")]
    places = np.unique(lowest[inside] & _PLACE).astype(np.int64)
    owner = np.searchsorted(ends, places, side="right")
    # Anchors have low hashes, so these are hashed again to be spread evenly.
    return owner, places - (ends - sizes)[owner], mixed(hashes[places] + np.uint64(1))


def _common(a: bytes, b: bytes) -> int:
    """Length of the common prefix."""
    low, high = 0, min(len(a), len(b))
    if a[:high] == b[:high]:
        return high
    while low < high:
        middle = (low + high + 1) // 2
        if a[low:middle] == b[low:middle]:
            low = middle
        else:
            high = middle - 1
    return low


def _merged(ranges: list) -> list:
    """The same distances in as few ranges as possible."""
    out: list = []
    for low, high in sorted(ranges):
        if out and low <= out[-1][1] + 1:
            out[-1] = (out[-1][0], max(out[-1][1], high))
        else:
            out.append((low, high))
    return out


def repeated_ranges(before: list, after: list, length: int) -> list:
    """For each occurrence of an anchor, the ranges of distances at which a repeated string starts before it.

    ``after[i]`` is the text from the anchor on, ``before[i]`` the text before
    it, reversed.  A range (low, high) says that the ``length`` bytes that start
    low to high bytes before the anchor occur at another entry, too.
    """
    found: list = [[] for _ in after]
    order = sorted(range(len(after)), key=after.__getitem__)
    prefixes = [_common(after[a], after[b]) for a, b in zip(order, order[1:])]

    def visit(first: int, last: int, depth: int) -> None:
        members = sorted(order[first : last + 1], key=before.__getitem__)
        shared = [0, *(_common(before[a], before[b]) for a, b in zip(members, members[1:])), 0]
        for i, member in enumerate(members):
            left = max(shared[i], shared[i + 1])
            if left >= length - depth:
                found[member].append((max(0, length - depth), left))

    stack = [(0, 0)]  # (common prefix, first entry) of the open intervals
    for i, depth in enumerate([*prefixes, 0]):
        first = i
        while stack and stack[-1][0] > depth:
            top, first = stack.pop()
            visit(first, i, top)
        if not stack or stack[-1][0] < depth:
            stack.append((depth, first))
    return [_merged(ranges) for ranges in found]


def _scan_groups(batches: Iterator[pd.DataFrame], length: int) -> Iterator[pd.DataFrame]:
    """Ranges of each surrounding; rows come sorted by anchor, and groups may span batches."""
    rest = None
    for batch in _with_end(batches):
        if batch is None:
            part, rest = rest, None
        else:
            whole = batch if rest is None else pd.concat([rest, batch], ignore_index=True)
            cut = int(np.searchsorted(whole["anchor"].to_numpy(), whole["anchor"].iloc[-1]))
            part, rest = whole.iloc[:cut], whole.iloc[cut:]
        if part is None or part.empty:
            continue
        around, before, after = part["around"].to_numpy(), part["before"].tolist(), part["after"].tolist()
        anchor = part["anchor"].to_numpy()
        bounds = [0, *(np.flatnonzero(anchor[1:] != anchor[:-1]) + 1), len(anchor)]
        rows = []
        for a, b in zip(bounds, bounds[1:]):
            if b - a > 1:
                for i, ranges in enumerate(repeated_ranges(before[a:b], after[a:b], length)):
                    rows.extend((around[a + i], low, high) for low, high in ranges)
        yield pd.DataFrame(rows, columns=["around", "low", "high"])


def _with_end(batches: Iterator) -> Iterator:
    yield from (b for b in batches if len(b))
    yield None


def _string_hashes(batches: Iterator[pd.DataFrame], length: int) -> Iterator[pd.DataFrame]:
    """(``around``, ``low``, ``string``) of every string around an anchor, ``low`` bytes before it.

    The hash covers the distance, too: equal strings have an anchor at an equal
    distance, and one string that holds several anchors is not its own repeat.
    """
    for batch in batches:
        for around, before, after in zip(batch["around"], batch["before"], batch["after"]):
            hashes = _run_hashes(np.frombuffer(before[::-1] + after, np.uint8), length)
            low = len(before) - np.arange(len(hashes))
            string = mixed(hashes + low.astype(np.uint64)).view(np.int64)
            yield pd.DataFrame({"around": around, "low": low, "string": string})


def _cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = []
        for key, text, spans in zip(batch["key"], batch["text"], batch["spans"]):
            data = text.encode()
            kept, removed, runs, at = [], 0, 0, 0
            end = -1
            for start, stop in sorted((s["start"], s["stop"]) for s in (spans if spans is not None else ())):
                if start > end:
                    kept.append(data[at:start])
                    runs += 1
                    end = start
                if stop > end:
                    removed += stop - end
                    end = at = stop
            kept.append(data[at:])
            rows.append((key, len(data), removed, runs, b"".join(kept)))
        yield pd.DataFrame(rows, columns=["key", "n_bytes", "n_removed", "n_spans", "kept"])


def remove_repeats(
    documents: DataFrame, key: str = "doc_id", text: str = "text", length: int = 400, group: int = GROUP
) -> DataFrame:
    """Per input row: ``key``, ``n_bytes``, ``n_removed``, ``n_spans`` and ``kept``, the remaining UTF-8 bytes.

    Removed is every byte covered by a string of ``length`` bytes that also
    starts anywhere else in the input, in the same text or another.  Null texts
    are empty.  Repeated rows are repeats of each other.  Other input columns
    are ignored.
    """
    kind = documents.schema[key].dataType.simpleString()
    texts = documents.select(F.col(key).alias("key"), text_or_empty(text).alias("text")).withColumn(
        "row", F.xxhash64(F.col("key").cast("string"), "text")
    )
    long_texts = texts.where(F.octet_length("text") >= length)
    half = length // 2

    def anchors(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            data = [t.encode() for t in batch["text"]]
            for part in batches_of(data):
                yield pd.DataFrame({"anchor": _anchors(data[part], length)[2].view(np.int64)})

    repeated = written(
        long_texts.select("text").mapInPandas(anchors, "anchor long").groupBy("anchor").agg(F.count(F.lit(1)).alias("n"))
        .where("n > 1").select("anchor"),
        "repeated-anchors",
    )
    bits = documents.sparkSession.sparkContext.broadcast(bit_filter(repeated, "anchor", FILTER_BITS))

    def surroundings(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        present = np.unpackbits(bits.value, bitorder="little").view(bool)
        seen = set()
        for batch in batches:
            rows, data = batch["row"].to_numpy(), [t.encode() for t in batch["text"]]
            for part in batches_of(data):
                own, texts_here, out = rows[part], data[part], []
                for o, p, anchor in zip(*(x.tolist() for x in _anchors(texts_here, length))):
                    if present[anchor >> (64 - FILTER_BITS)]:
                        before, after = texts_here[o][max(0, p - half) : p], texts_here[o][p : p + length]
                        digest = hashlib.blake2b(b"%d:%b%b" % (len(before), before, after), digest_size=8).digest()
                        new = digest not in seen
                        seen.add(digest)
                        around = int.from_bytes(digest, "little", signed=True)
                        out.append((own[o], p, anchor, around, before[::-1] if new else None, after if new else None))
                frame = pd.DataFrame(out, columns=["row", "place", "anchor", "around", "before", "after"])
                yield frame.assign(anchor=frame["anchor"].astype(np.uint64).to_numpy().view(np.int64))

    # Each task gives the bytes of equal surroundings once.
    found = written(
        long_texts.select("row", "text").mapInPandas(
            surroundings, "row long, place long, anchor long, around long, before binary, after binary"
        ),
        "anchor-surroundings",
    )
    # Only anchors with different surroundings need these bytes compared.
    groups = written(
        found.select("anchor", "around").distinct().groupBy("anchor").agg(F.count(F.lit(1)).alias("n")).where("n > 1"),
        "anchor-groups",
    )
    given = found.where("after is not null").select("around", "anchor", "before", "after")
    grouped = written(join_narrow(given, groups, "anchor").dropDuplicates(["around"]), "different-surroundings")

    scan = lambda batches: _scan_groups(batches, length)
    hashed = lambda batches: _string_hashes(batches, length)
    sorted_groups = grouped.where(F.col("n") <= group).select("anchor", "around", "before", "after")
    by_array = (
        sorted_groups.repartition("anchor").sortWithinPartitions("anchor").mapInPandas(scan, "around long, low long, high long")
    )
    strings = grouped.where(F.col("n") > group).select("around", "before", "after").mapInPandas(
        hashed, "around long, low long, string long"
    )
    common = strings.groupBy("string").agg(F.min("around").alias("x"), F.max("around").alias("y")).where("x != y")
    by_hash = strings.join(common.select("string"), "string", "left_semi").select("around", "low", F.col("low").alias("high"))
    # Surroundings that occur more than once are repeated as far as they reach.
    whole = (
        found.select("around", F.octet_length("before").alias("b"), F.octet_length("after").alias("a"))
        .groupBy("around")
        .agg(F.count(F.lit(1)).alias("n"), F.max("b").alias("b"), F.max("a").alias("a"))
        .where("n > 1")
        .select("around", F.greatest(F.lit(length) - F.col("a"), F.lit(0)).cast("long").alias("low"), F.col("b").cast("long").alias("high"))
        .where("low <= high")
    )
    # All strings of an anchor cover it, so together they remove one run of bytes.
    ranges = written(
        by_array.unionByName(by_hash).unionByName(whole).groupBy("around").agg(F.min("low").alias("low"), F.max("high").alias("high")),
        "repeated-ranges",
    )
    spans = (
        found.select("row", "place", "around")
        .join(ranges, "around")
        .select("row", (F.col("place") - F.col("high")).alias("start"), (F.col("place") - F.col("low") + length).alias("stop"))
        .distinct()
        .groupBy("row")
        .agg(F.collect_list(F.struct("start", "stop")).alias("spans"))
    )
    return (
        texts.join(spans, "row", "left")
        .select("key", "text", "spans")
        .mapInPandas(_cut, f"key {kind}, n_bytes long, n_removed long, n_spans long, kept binary")
        .withColumnRenamed("key", key)
    )


def deduplicate_passages(spark: SparkSession, root: str) -> DataFrame:
    """How much of every document repeats elsewhere, and a digest of what is left."""
    return remove_repeats(read_documents(spark, root)).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256")
    )

"""Near copies by SimHash fingerprints, compared around the anchors of a covering code.

A fingerprint has 64 bits.  The codewords of the Hamming code of length 63 are
the anchors: every fingerprint lies within distance 1 of exactly one (its last
bit is ignored, which can only bring fingerprints closer).  Two fingerprints
that differ in two bits have one half-way between them, at distance 1 from
both, and the anchor of that one is within distance 2 of both.  Each
fingerprint is therefore copied to every anchor within distance 2, which are 32
at most, and linked fingerprints always meet at an anchor.

An anchor has fewer than 4,100 fingerprints within that distance, whatever the
collection, so no group grows with the data.  Equal fingerprints are one node.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chirpcorpus.llm.common import read_documents, text_or_empty, written
from chirpcorpus.operators.graph import component_labels

#: Fingerprints that differ in at most this many bits are linked.
MAX_BITS = 2
#: Words of a shingle.
SHINGLE = 3
#: Seed of the shingle hashes.
SEED = 42
#: Bytes of a text that are split into words together.
PIECE_BYTES = 1 << 18

_SPACE = re.compile(rb"[\x20\x09-\x0D]")


def _pieces(data: bytes) -> Iterator[bytes]:
    """Consecutive parts of a text of about ``PIECE_BYTES``, cut between words."""
    first = 0
    while first < len(data):
        gap = _SPACE.search(data, first + PIECE_BYTES)
        last = gap.end() if gap else len(data)
        yield data[first:last]
        first = last


def _set_bits(words: list) -> tuple:
    """How often each of the 64 bits is set in the hashes of the shingles of ``words``, and how many there are."""
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    spans = zip(starts[: len(words) - SHINGLE + 1].tolist(), ends[SHINGLE - 1 :].tolist())
    hashes = np.array([xxhash.xxh64_intdigest(joined[a:b], SEED) for a, b in spans], np.uint64)
    bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    return bits.sum(axis=0, dtype=np.int64), len(hashes)


def text_fingerprint(text: str) -> int:
    """SimHash of a text as a signed 64-bit number; 0 for a text without words."""
    total, count, before = np.zeros(64, np.int64), 0, []
    for piece in _pieces(text.encode().lower()):
        words = before + piece.split()
        if len(words) >= SHINGLE:
            bits, n = _set_bits(words)
            total, count = total + bits, count + n
        before = words[1 - SHINGLE :]
    if not count and before:
        total = np.unpackbits(np.array([xxhash.xxh64_intdigest(b" ".join(before), SEED)], np.uint64).view(np.uint8), bitorder="little")
        count = 1
    return int(np.packbits(2 * total > count, bitorder="little").view(np.int64)[0])


def fingerprint(text: Column) -> Column:
    """64-bit SimHash of the shingles of three words in ``text``, repeats included."""

    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        return texts.map(text_fingerprint).astype("int64")

    return of(text)


def anchors(x: str) -> Column:
    """The codewords within distance 2 of the fingerprint in column ``x``, leaving its last bit out.

    Bit ``i - 1`` has position ``i``, and the exclusive or of the positions of all set bits tells how
    to reach codewords: by changing two positions, or one and none, whose exclusive or is that number.
    """
    low = f"({x} & {(1 << 63) - 1})"
    parities = [
        f"(bit_count({low} & {sum(1 << (i - 1) for i in range(1, 64) if i >> k & 1)}L) & 1) * {1 << k}" for k in range(6)
    ]
    bit = lambda i: f"if({i} = 0, 0L, shiftleft(1L, {i} - 1))"
    near = f"transform(filter(sequence(0, 63), i -> i < (i ^ s)), i -> {low} ^ {bit('i')} ^ {bit('(i ^ s)')})"
    # The number is computed once, as the item of an array of one.
    return F.expr(f"transform(array(cast({' + '.join(parities)} as int)), s -> if(s = 0, array({low}), {near}))[0]")


def _spanning_links(x: np.ndarray) -> list:
    """Links that connect all fingerprints of ``x`` that are connected by links within ``x``, one fewer than those."""
    links, rest = [], x
    while len(rest) > 1:
        frontier, rest = [rest[0]], rest[1:]
        while frontier and len(rest):
            node = frontier.pop()
            near = np.bitwise_count((node ^ rest).view(np.uint64)) <= MAX_BITS
            if near.any():
                links += [(int(node), int(other)) for other in rest[near]]
                frontier += list(rest[near])
                rest = rest[~near]
    return links


def fingerprint_links(fingerprints: DataFrame) -> DataFrame:
    """(``a``, ``b``): links that join the distinct ``fingerprint`` values into the components of all links."""

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            links = {link for members in batch["members"] for link in _spanning_links(np.asarray(members, np.int64))}
            yield pd.DataFrame(list(links), columns=["a", "b"], dtype="int64")

    around = fingerprints.select("fingerprint", F.explode(anchors("fingerprint")).alias("anchor"))
    groups = around.groupBy("anchor").agg(F.collect_list("fingerprint").alias("members")).where("size(members) > 1")
    return groups.select("members").mapInPandas(compare, "a long, b long").distinct()


def simhash_groups(documents: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per input row: ``key``, ``fingerprint`` (16 hex digits) and ``component_id``.

    ``component_id`` is the smallest key that links lead to.  Words are separated
    by ASCII white space and compared without the case of ASCII letters.  A text
    of one or two words is one shingle.  Null texts and texts without words have
    fingerprint 0 and link like any other.  Repeated rows give repeated rows,
    a null key is never the smallest unless no other is there, and other input
    columns are ignored.
    """
    rows = written(
        documents.select(F.col(key).alias("key"), fingerprint(text_or_empty(text)).alias("fingerprint")), "fingerprints"
    )
    nodes = written(rows.groupBy("fingerprint").agg(F.min("key").alias("smallest")), "distinct-fingerprints")
    components = component_labels(written(fingerprint_links(nodes), "fingerprint-links"))
    placed = nodes.join(components.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").withColumn(
        "component", F.coalesce("component", "fingerprint")
    )
    smallest = placed.groupBy("component").agg(F.min("smallest").alias("component_id"))
    named = placed.select("fingerprint", "component").join(smallest, "component").select("fingerprint", "component_id")
    return rows.join(written(named, "fingerprint-groups"), "fingerprint").select(
        F.col("key").alias(key), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )


def group_documents(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents whose fingerprints differ in two bits at most."""
    return simhash_groups(read_documents(spark, root))

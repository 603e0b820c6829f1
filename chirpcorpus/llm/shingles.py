"""Hashes of words and word sequences for whole batches of texts, in numpy."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_MIX = np.uint64(0x9E3779B97F4A7C15)
BASE = np.uint64(0xD1342543DE82EF95)

#: Bytes hashed together.  The arrays for this take up to a hundred times as much memory.
BATCH_BYTES = 1 << 19


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the differences of 64-bit numbers over all their bits."""
    x = (x ^ (x >> np.uint64(32))) * _MIX
    x = (x ^ (x >> np.uint64(29))) * BASE
    return x ^ (x >> np.uint64(32))


def _byte_values() -> np.ndarray:
    values = mixed(np.arange(1, 257, dtype=np.uint64))
    values[ord("A") : ord("Z") + 1] = values[ord("a") : ord("z") + 1]
    return values


#: A random 64-bit value per byte; ASCII letters have one value for both cases.
BYTE_VALUES = _byte_values()
#: Which bytes belong to words when words are separated by ASCII white space.
SPACED = np.array([b != 32 and not 9 <= b <= 13 for b in range(256)])
#: Which bytes belong to words of letters, digits and non-ASCII characters.
ALPHANUMERIC = np.array([b >= 128 or chr(b).isalnum() for b in range(256)])


def batches_of(texts: list, size: int = BATCH_BYTES, size_of: Callable = len) -> Iterator[slice]:
    """Consecutive ranges of texts of about ``size`` bytes (of strings: characters) together."""
    first = total = 0
    for i, text in enumerate(texts):
        total += size_of(text)
        if total >= size:
            yield slice(first, i + 1)
            first, total = i + 1, 0
    if first < len(texts):
        yield slice(first, len(texts))


def word_hashes(texts: list, word_bytes: np.ndarray) -> tuple:
    """Hashes of all words of the UTF-8 ``texts``, in order, and how many words each text has."""
    data = np.frombuffer(b" ".join(texts) + b" ", np.uint8)
    inside = word_bytes[data]
    edges = np.flatnonzero(np.diff(inside, prepend=False, append=False))
    starts, ends = edges[::2], edges[1::2]
    # A word's hash is a polynomial in its byte values, read off running sums.
    powers = np.full(len(data) + 1, BASE, np.uint64)
    powers[0] = 1
    np.cumprod(powers, out=powers)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(BYTE_VALUES[data] * powers[:0:-1], out=sums[1:])
    # Running sums weigh byte i with the power of what follows it, so words are levelled to the same power.
    inverse = np.uint64(pow(int(BASE), -1, 1 << 64))
    down = np.full(len(data) + 1, inverse, np.uint64)
    down[0] = 1
    np.cumprod(down, out=down)
    hashes = mixed((sums[ends] - sums[starts]) * down[len(data) - ends] + (ends - starts).astype(np.uint64))
    bounds = np.cumsum([len(t) + 1 for t in texts])
    counts = np.diff(np.searchsorted(starts, bounds), prepend=0)
    return hashes, counts


def sequence_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """Hash of every run of ``length`` consecutive words, by the run's first word."""
    count = max(len(words) - length + 1, 0)
    total = np.zeros(count, np.uint64)
    for k in range(length):
        total = total * _MIX + words[k : count + k]
    return mixed(total)


def bit_filter(hashes: DataFrame, column: str, bits: int) -> np.ndarray:
    """Bit array of ``2 ** bits`` bits in which the leading bits of every hash are set.

    Its size is fixed, however many hashes there are, so it can be broadcast.
    Test a hash with ``np.unpackbits(array, bitorder="little")[hash >> 64 - bits]``;
    a clear bit means that the hash is not among them.
    """
    lead = f"shiftrightunsigned({column}, {64 - bits})"
    words = (
        hashes.groupBy(F.expr(f"shiftrightunsigned({column}, {64 - bits + 6})").alias("word"))
        .agg(F.bit_or(F.expr(f"shiftleft(1L, cast({lead} & 63 as int))")).alias("bits"))
        .toPandas()
    )
    out = np.zeros(1 << (bits - 6), np.int64)
    out[words["word"].to_numpy(np.int64)] = words["bits"].to_numpy(np.int64)
    return out.view(np.uint8)

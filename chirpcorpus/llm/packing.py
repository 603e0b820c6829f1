"""Best-fit packing of tokenised documents into fixed-length sequences.

The whole packing problem is described by how many pieces there are of each
length, which is at most one number per token of the sequence length.  The plan
is made on these numbers: Martello-Toth dominance fixes sets of one or two
pieces that no other choice can beat, and best-fit decreasing packs what is left.
The pieces are then assigned to the plan on the cluster.
"""

from __future__ import annotations

import os
from bisect import bisect_left, insort
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chirpcorpus.llm.common import SLICE_ROWS, numbered, read_documents, text_or_empty, uniform, written

SEQUENCE_TOKENS = 2048
#: Words whose ids a worker remembers before it starts afresh.
CACHED_WORDS = 1_000_000
#: Characters encoded together.
BATCH_CHARACTERS = 1 << 21
#: Punctuation that ends a word and is always split off as one piece of its own.
_TRAILING = ".,;:!?*#$%&|"


class WordEncoder:
    """Token ids of texts, encoding each distinct white-space separated word once.

    The tokenizer treats words separately, so a text's ids are those of its
    words in a row.  Unknown words that are letters with optional trailing
    punctuation are encoded many at a time and told apart by the tokens that
    end a word.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        vocabulary = self.tokenizer.get_vocab(with_added_tokens=True)
        self.ends_word = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self.ends_word[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = 1
        self.known = {"": b""}

    def _ids(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, "<u4")

    def learn(self, words: list) -> None:
        plain, pieces = [], []
        for word in words:
            core = word.rstrip(_TRAILING)
            if core.isalpha() and core.lower().isalpha():
                plain.append(word)
                pieces.append(1 + (len(core) < len(word)))
            else:
                self.known[word] = self._ids(word).tobytes()
        for at in range(0, len(plain), 500):
            part = plain[at : at + 500]
            ids = self._ids(" ".join(part))
            ends = np.flatnonzero(self.ends_word[ids]) + 1
            wanted = np.cumsum(pieces[at : at + 500])
            if len(ends) == wanted[-1]:
                cuts = [0, *ends[wanted - 1].tolist()]
                data = ids.tobytes()
                self.known.update((w, data[4 * a : 4 * b]) for w, a, b in zip(part, cuts, cuts[1:]))
            else:
                self.known.update((w, self._ids(w).tobytes()) for w in part)

    def encode(self, texts: list) -> list:
        """Little-endian 32-bit ids of each text."""
        words = [text.replace("\n", " ").split(" ") for text in texts]
        if len(self.known) > CACHED_WORDS:
            self.known = {"": b""}
        self.learn(list(set(chain.from_iterable(words)).difference(self.known)))
        return [b"".join(map(self.known.__getitem__, w)) for w in words]


def _groups(texts, size: int = BATCH_CHARACTERS) -> Iterator[slice]:
    """Consecutive ranges of texts of about ``size`` characters together."""
    first, total = 0, 0
    for i, text in enumerate(texts):
        total += len(text)
        if total >= size:
            yield slice(first, i + 1)
            first, total = i + 1, 0
    if first < len(texts):
        yield slice(first, len(texts))


_encoders: dict = {}


def tokenized_pieces(
    documents: DataFrame, tokenizer: str, key: str = "doc_id", text: str = "text", limit: int = SEQUENCE_TOKENS, end_id: int = 0
) -> DataFrame:
    """Pieces of at most ``limit`` tokens: ``key``, ``piece``, ``start``, ``length``, ``ids`` (little-endian 32-bit).

    Each document's ids end with ``end_id``, so null and empty texts are one
    piece of one token.  Only documents longer than ``limit`` are cut.  Repeated
    rows are tokenised one by one, and other input columns are ignored.
    """

    def pieces(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = _encoders.get(tokenizer) or _encoders.setdefault(tokenizer, WordEncoder(tokenizer))
        end = np.array([end_id], "<u4").tobytes()
        for batch in batches:
            keys, texts = batch["key"], batch["text"].tolist()
            for group in _groups(texts):
                rows = []
                for doc, ids in zip(keys[group], encoder.encode(texts[group])):
                    ids += end
                    for piece, at in enumerate(range(0, len(ids), 4 * limit)):
                        part = ids[at : at + 4 * limit]
                        rows.append((doc, piece, at // 4, len(part) // 4, part))
                yield pd.DataFrame(rows, columns=["key", "piece", "start", "length", "ids"])

    source = documents.select(F.col(key).alias("key"), text_or_empty(text).alias("text"))
    kind = source.schema["key"].dataType.simpleString()
    return source.mapInPandas(pieces, f"key {kind}, piece int, start long, length long, ids binary").withColumnRenamed(
        "key", key
    )


def _fix_dominant(counts: list, capacity: int) -> list:
    """Take out sets that dominate every other set with the same longest piece.

    ``counts[n]`` is the number of pieces of length ``n`` and is reduced in
    place.  Returns (lengths, times) pairs.  A piece that nothing fits beside
    stands alone.  A companion that fills the sequence exactly beats any other
    company, as does the longest that fits where no two companions fit.
    """
    fixed = []
    changed = True
    while changed:
        changed = False
        present = [n for n in range(1, capacity + 1) if counts[n]]
        for longest in reversed(present):
            while counts[longest]:
                counts[longest] -= 1
                small = [n for n in present if counts[n]][:2]
                counts[longest] += 1
                room = capacity - longest
                if not small or small[0] > room:
                    company, times = (), counts[longest]
                else:
                    second = small[0] if counts[small[0]] - (small[0] == longest) > 1 else (small[1:] or [capacity])[0]
                    if counts[room] - (room == longest) > 0:
                        company = (room,)
                    elif small[0] + second > room:
                        company = (next(n for n in range(room, 0, -1) if counts[n] - (n == longest) > 0),)
                    else:
                        break
                    times = counts[longest] // 2 if company[0] == longest else min(counts[longest], counts[company[0]])
                for n in (longest, *company):
                    counts[n] -= times
                fixed.append(((longest, *company), times))
                changed = True
    return fixed


def _best_fit(counts: list, capacity: int) -> list:
    """Best-fit decreasing of the remaining pieces, equal sequences handled together."""
    bins: dict = {}
    rooms: list = []

    def put(lengths: tuple, times: int) -> None:
        room = capacity - sum(lengths)
        if room not in bins:
            bins[room] = []
            insort(rooms, room)
        bins[room].append((lengths, times))

    for length in range(capacity, 0, -1):
        left = counts[length]
        while left:
            at = bisect_left(rooms, length)
            if at == len(rooms):
                each = min(capacity // length, left)
                put((length,) * each, left // each)
                left %= each
                continue
            room = rooms[at]
            lengths, times = bins[room].pop()
            if not bins[room]:
                del bins[room], rooms[at]
            used = min(times, left)
            if used < times:
                put(lengths, times - used)
            put((*lengths, length), used)
            left -= used
    return [group for groups in bins.values() for group in groups]


def packing_plan(counts: dict, capacity: int) -> list:
    """(lengths, times): how many sequences hold pieces of these lengths."""
    left = [counts.get(n, 0) for n in range(capacity + 1)]
    return [*_fix_dominant(left, capacity), *_best_fit(left, capacity)]


def _places(plan: list) -> dict:
    """Length -> arrays of first rank, first sequence and offset of the places for pieces of that length."""
    places: dict = {}
    taken: dict = {}
    sequence = 0
    for lengths, times in plan:
        offset = 0
        for n in lengths:
            places.setdefault(n, []).append((taken.get(n, 0), sequence, offset))
            taken[n] = taken.get(n, 0) + times
            offset += n
        sequence += times
    return {n: np.array(rows, np.int64).T for n, rows in places.items()}


def pack(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS, length: str = "length") -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``, filling as few sequences as the method can.

    Every piece must be 1 to ``capacity`` long.  Sequences are filled from offset 0 without gaps.
    """
    columns = [c for c in pieces.columns if c not in ("sequence_id", "offset")]
    rows = written(
        pieces.select(F.struct(*columns).alias("row"), F.col(length).alias("size"), F.xxhash64(*columns).alias("hash")),
        "pieces",
    )
    sizes = written(rows.groupBy("size").agg(F.count(F.lit(1)).alias("n_size")), "piece-lengths")
    plan = packing_plan({r["size"]: r["n_size"] for r in sizes.collect()}, capacity)
    places = pieces.sparkSession.sparkContext.broadcast(_places(plan))

    @F.pandas_udf("sequence_id long, offset long")
    def place(size: pd.Series, rank: pd.Series) -> pd.DataFrame:
        out = np.zeros((2, len(size)), np.int64)
        for n, at in size.groupby(size).indices.items():
            first, sequence, offset = places.value[n]
            ranks = rank.to_numpy()[at]
            found = np.searchsorted(first, ranks, side="right") - 1
            out[:, at] = sequence[found] + ranks - first[found], offset[found]
        return pd.DataFrame({"sequence_id": out[0], "offset": out[1]})

    ranked = numbered(
        rows.join(sizes, "size").withColumn(
            "slice", F.floor(uniform("hash") * F.ceil(F.col("n_size") / SLICE_ROWS)).cast("long")
        ),
        ["size"],
        ["hash"],
        "rank",
    )
    return ranked.withColumn("place", place("size", "rank")).select("row.*", "place.sequence_id", "place.offset")


def pack_documents(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Placement of every document in training sequences, with a checksum of each piece's token ids."""
    tokenizer = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = tokenized_pieces(read_documents(spark, root), tokenizer)
    return pack(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))

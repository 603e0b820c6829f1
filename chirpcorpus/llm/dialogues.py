"""Repair of the turn structure of conversations with the fewest edits.

A conversation should be an optional system turn followed by pairs of a user
and an assistant turn, or empty.  Turns can be kept, given another role,
deleted, or inserted without text, each at a cost.  A turn's symbol is its role
and fault, and each symbol has a min-plus matrix: the cheapest way from one
state of that pattern to another across the turn.

Equal consecutive symbols are one run.  The costs before a run follow from those
behind it through powers of the symbol's matrix, which are kept for run lengths
of 1, 2, 4 and so on.  The edits are then read off turn by turn, with the costs
inside a stretch of at most ``STRETCH`` turns at a time, so memory for a
conversation of any length stays near one byte a turn.

The turns of a conversation pass through one task in order, because the digest
of the repaired conversation is a running hash.  They are streamed, not
gathered: only one batch of texts is in memory.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chirpcorpus.llm.common import written

KEEP, REROLE, DELETE, INSERT = "KRDI"
REROLE_COST = INSERT_COST = TRUNCATED_COST = 3
DELETE_COST = 4
NEVER = 1 << 60

#: States: nothing yet, after the system turn, after a user turn, after an assistant turn.
STATES = range(4)
#: The state after a turn of this role, by state before it; missing where the pattern forbids the turn.
AFTER = {"s": {0: 1}, "u": {0: 2, 1: 2, 3: 2}, "a": {2: 3}}
#: The state after the only user or assistant turn that may follow.
NEXT = (2, 2, 3, 2)
#: Costs of ending in each state, with turns inserted up to the end of a pair.
END = (0, 2 * INSERT_COST, INSERT_COST, 0)
NEXT_ROLE = ("user", "user", "assistant", "user")

FAULTS = ("", "blank", "duplicate", "truncated")
#: Roles by their initial; the last stands for all others.
INITIALS = "sua?"
#: Marks a conversation's row without a turn.
NO_TURN = 255
#: Most turns whose inner costs are held at once.
STRETCH = 4096

REPORT = pa.schema([(c, pa.int64()) for c in ("conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost")]).append(
    pa.field("audit", pa.string())
)
DIGEST = pa.schema([("id", pa.int64()), ("repaired_sha256", pa.string())])


def _before_turn(symbol: int, behind: tuple) -> tuple:
    """Cheapest costs to the end from each state before a turn, given those behind it."""
    role, fault = INITIALS[symbol % 4], FAULTS[symbol // 4]
    costs = [DELETE_COST + behind[state] for state in STATES]
    if fault not in ("blank", "duplicate"):
        extra = TRUNCATED_COST if fault else 0
        for state in STATES:
            kept = AFTER.get(role, {}).get(state)
            if kept is not None:
                costs[state] = min(costs[state], extra + behind[kept])
            costs[state] = min(costs[state], REROLE_COST + extra + behind[NEXT[state]])
    # Inserted turns lead from state to state before this one; no cheapest way inserts more than three.
    for _ in range(3):
        costs = [min(costs[state], INSERT_COST + costs[NEXT[state]]) for state in STATES]
    return tuple(min(c, NEVER) for c in costs)


def _apply(matrix: tuple, behind: tuple) -> tuple:
    return tuple(min(map(sum, zip(row, behind))) for row in matrix)


@lru_cache(maxsize=None)
def _power(symbol: int, exponent: int) -> tuple:
    """Min-plus matrix of ``2 ** exponent`` turns of one symbol: costs from each state to each."""
    if exponent:
        half = _power(symbol, exponent - 1)
        columns = [_apply(half, column) for column in zip(*half)]
    else:
        columns = [_before_turn(symbol, tuple(0 if s == to else NEVER for s in STATES)) for to in STATES]
    return tuple(zip(*columns))


def _before_run(symbol: int, length: int, behind: tuple) -> tuple:
    for exponent in range(length.bit_length()):
        if length >> exponent & 1:
            behind = _apply(_power(symbol, exponent), behind)
    return behind


def _runs(symbols: np.ndarray) -> list:
    """(symbol, length) of equal consecutive symbols, in order."""
    firsts = np.flatnonzero(np.diff(symbols.astype(np.int16), prepend=-1))
    return list(zip(symbols[firsts].tolist(), np.diff(np.append(firsts, len(symbols))).tolist()))


def plan_edits(symbols: np.ndarray) -> tuple:
    """(cost, edits): the cheapest edits of a conversation as initials; of equally cheap ones the least string."""
    stretches = [symbols[i : i + STRETCH] for i in range(0, len(symbols), STRETCH)]
    behind = [END]
    for stretch in reversed(stretches):
        costs = behind[-1]
        for symbol, length in reversed(_runs(stretch)):
            costs = _before_run(symbol, length, costs)
        behind.append(costs)
    cost, state, edits = behind.pop()[0], 0, []
    for stretch in stretches:
        inner = [behind.pop()]
        for symbol in reversed(stretch.tolist()):
            inner.append(_before_turn(symbol, inner[-1]))
        done = []
        for symbol in stretch.tolist():
            state, edit = _edits_of_turn(symbol, state, inner.pop(), inner[-1])
            done.append(edit)
        edits.append("".join(done))
    return cost, "".join(edits) + INSERT * (END[state] // INSERT_COST)


@lru_cache(maxsize=1 << 16)
def _relative_edits(symbol: int, state: int, before: tuple, behind: tuple) -> tuple:
    role, fault = INITIALS[symbol % 4], FAULTS[symbol // 4]
    extra, usable = TRUNCATED_COST if fault else 0, fault not in ("blank", "duplicate")
    inserted = ""
    while True:
        left = before[state]
        kept = AFTER.get(role, {}).get(state)
        # In the order of the initials, so that the first that is cheapest gives the least string.
        if DELETE_COST + behind[state] == left:
            return state, inserted + DELETE
        if INSERT_COST + before[NEXT[state]] == left:
            state, inserted = NEXT[state], inserted + INSERT
        elif usable and kept is not None and extra + behind[kept] == left:
            return kept, inserted + KEEP
        else:
            return NEXT[state], inserted + REROLE


def _edits_of_turn(symbol: int, state: int, before: tuple, behind: tuple) -> tuple:
    """(state, edits) after one turn, by the costs to the end before and behind it."""
    least = min(behind)
    return _relative_edits(symbol, state, tuple(c - least for c in before), tuple(c - least for c in behind))


class _Progress:
    """What is known of a conversation whose turns are still arriving."""

    def __init__(self, conversation):
        self.conversation = conversation
        self.symbols = bytearray()
        self.first_turn = self.last_turn = None
        self.turns = 0

    def add(self, symbols: np.ndarray, turns: np.ndarray) -> None:
        self.symbols += symbols[symbols != NO_TURN].tobytes()
        if len(turns):
            self.turns += int((np.diff(turns) != 0).sum()) + (turns[0] != self.last_turn)
            self.first_turn = int(turns[0]) if self.first_turn is None else self.first_turn
            self.last_turn = int(turns[-1])

    def report(self) -> tuple:
        symbols = np.frombuffer(bytes(self.symbols), np.uint8)
        gaps = self.last_turn - self.first_turn + 1 - self.turns if self.turns else 0
        faults = np.bincount(symbols // 4, minlength=len(FAULTS)).tolist()
        pairs = symbols[:-1] % 4 * 4 + symbols[1:] % 4
        allowed = [INITIALS.index(a) * 4 + INITIALS.index(b) for a, b in ("su", "ua", "au")]
        cost, edits = plan_edits(symbols)
        return (self.conversation, gaps, *faults[1:], int((~np.isin(pairs, allowed)).sum()), cost, edits)


def _stretches(keys: pa.Array) -> Iterator[tuple]:
    """(key, first, last) of equal consecutive keys, nulls included."""
    if len(keys):
        filled, missing = keys.fill_null(0).to_numpy(zero_copy_only=False), keys.is_null().to_numpy(zero_copy_only=False)
        edges = np.flatnonzero((filled[1:] != filled[:-1]) | (missing[1:] != missing[:-1])) + 1
        bounds = [0, *edges.tolist(), len(keys)]
        for first, last in zip(bounds, bounds[1:]):
            yield keys[first].as_py(), first, last


def _as_batch(rows: list, schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), schema.types)], schema=schema)


def _diagnosed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each conversation of the sorted turns (``conv_id``, ``turn``, ``symbol``)."""
    current = None
    for batch in batches:
        done, turns = [], batch.column("turn")
        symbols = batch.column("symbol").to_numpy(zero_copy_only=False).astype(np.uint8)
        for conversation, first, last in _stretches(batch.column("conv_id")):
            if current is None or current.conversation != conversation:
                done += [current.report()] if current else []
                current = _Progress(conversation)
            current.add(symbols[first:last], turns[first:last].drop_null().to_numpy())
        if done:
            yield _as_batch(done, REPORT)
    if current:
        yield _as_batch([current.report()], REPORT)


class _Writer:
    """Applies a conversation's edits to its turns and hashes the lines."""

    def __init__(self, conversation, edits: str):
        self.conversation, self.edits = conversation, iter(edits)
        self.digest, self.state, self.between = hashlib.sha256(), 0, ""

    def write(self, role: str, text: str, state: int) -> None:
        self.digest.update(f"{self.between}{role}:{text}".encode())
        self.between, self.state = "\n", state

    def write_next(self, text: str) -> None:
        self.write(NEXT_ROLE[self.state], text, NEXT[self.state])

    def add(self, role: str, text: str) -> None:
        while (edit := next(self.edits)) == INSERT:
            self.write_next("")
        if edit == KEEP:
            self.write(role, text, AFTER[role[0]][self.state])
        elif edit == REROLE:
            self.write_next(text)

    def finished(self) -> tuple:
        for _ in self.edits:
            self.write_next("")
        return self.conversation, self.digest.hexdigest()


def _hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(``conv_id``, ``repaired_sha256``) of sorted rows, in which a conversation's edits precede its turns."""
    current = None
    for batch in batches:
        done, roles, texts = [], batch.column("role"), batch.column("text")
        for i, conversation in enumerate(batch.column("conv_id").to_pylist()):
            role, text = roles[i].as_py(), texts[i].as_py()
            if role is not None:
                current.add(role, text)
                continue
            done += [current.finished()] if current else []
            current = _Writer(conversation, text)
        if done:
            yield _as_batch(done, DIGEST)
    if current:
        yield _as_batch([current.finished()], DIGEST)


def _in_order(rows: DataFrame, *first: str) -> DataFrame:
    """``rows`` with each conversation in one task and its turns in order."""
    return rows.repartition("conv_id").sortWithinPartitions("conv_id", *first, "turn", "role", "text")


def _symbols(turns: DataFrame) -> DataFrame:
    """``turns`` with the ``symbol`` of each: its fault and role."""
    text = F.rtrim("text", F.lit(" \t\n\x0b\x0c\r"))
    earlier = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy("turn")) > 1
    fault = F.when(text == "", 1).when(earlier, 2).when(~F.right(text, F.lit(1)).isin(".", "!", "?"), 3).otherwise(0)
    kind = F.coalesce(*[F.when(F.col("role").startswith(r), i) for i, r in enumerate(INITIALS[:3])], F.lit(3))
    return turns.withColumn("symbol", F.when(F.col("role").isNull(), NO_TURN).otherwise(4 * fault + kind))


def repair_conversations(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per conversation: its faults, the cheapest repair and the digest of the repaired text.

    ``turns`` has ``conv_id`` (a whole number), ``turn``, ``role`` and ``text``;
    other columns are ignored.  ``conversations`` has further ``conv_id`` values
    to report, which may have no turn.  Turns are taken by ``turn``, nulls first,
    then by role and text.  A null role or text is a single space, and turns
    with a null ``conv_id`` are a conversation of their own.

    Of a turn's faults the first counts: ``blank`` (no character but ASCII white
    space), ``duplicate`` (role and text seen earlier in the conversation) or
    ``truncated`` (its last other character is none of ``.!?``).  ``gaps`` counts
    turn numbers left out between the lowest and the highest, and ``illegal``
    neighbours that cannot follow each other.  ``audit`` has an initial per edit:
    keep, rerole, delete or insert.  ``repaired_sha256`` is the digest of the
    repaired lines ``role:text``.  A conversation without turns has zeros, no
    edits and the digest of nothing.
    """
    filled = lambda name: F.coalesce(F.col(name).cast("string"), F.lit(" ")).alias(name)
    rows = turns.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), filled("role"), filled("text"))
    reported = rows if conversations is None else rows.unionByName(conversations.select("conv_id"), allowMissingColumns=True)
    # A row without role and text stands for each conversation, with or without turns.
    marks = reported.select("conv_id").distinct()
    marked = rows.unionByName(marks, allowMissingColumns=True)
    edits = written(
        _in_order(_symbols(marked.repartition("conv_id")))
        .select("conv_id", "turn", "symbol")
        .mapInArrow(_diagnosed, ", ".join(f"{f.name} {'string' if f.name == 'audit' else 'long'}" for f in REPORT)),
        "conversation-edits",
    )
    lines = rows.withColumn("line", F.lit(1)).unionByName(
        edits.select("conv_id", F.lit(0).alias("line"), F.col("audit").alias("text")), allowMissingColumns=True
    )
    digests = (
        _in_order(lines, "line")
        .select("conv_id", "role", "text")
        .mapInArrow(_hashed, "id long, repaired_sha256 string")
    )
    return edits.join(digests, F.col("conv_id").eqNullSafe(F.col("id"))).drop("id")

"""Hard negatives by inner product, from lists that clusters of anchors share.

Anchors are grouped by direction.  For each group every vector has an upper
bound on its inner product with any unit-length member: its length times the
cosine of its angle to the group's centre less the group's radius.  The vectors
are sorted by that bound once, and all members walk the same list.  A member is
done, with a proven result, when the bound falls below the worst score that it
could still use; the walk over a list ends when all members are.

Two such walks find the positives and, within the score window that each
positive sets, the negatives.  A list is cut into slices of bounded size, whose
results are merged, so that no task reads all vectors; anchors of one group are
cut into blocks that a task can hold.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chirpcorpus.llm.common import written

#: Anchors that the centres are fitted to, at most.  All anchors are assigned to them.
FITTED_ANCHORS = 20_000
#: Groups of anchors, at most.
GROUPS = 32
#: Anchors that a task holds at once.
BLOCK_ANCHORS = 2_000
#: Vectors in one slice of a list.
SLICE_VECTORS = 2_000_000
#: Vectors that are scored together.
CHUNK = 2_048
#: Relative allowance for rounding in the bounds.
SLACK = 1e-9

POSITIVES, NEGATIVES = 5, 10
#: Scores of negatives in per cent of the positive's score.
WINDOW = (30, 90)

FOUND = pa.schema(
    [("anchor_id", pa.int64()), ("goal", pa.int64()), ("vec_id", pa.int64()), ("score", pa.int64())]
)


def clean_vectors(rows: DataFrame, scale: int) -> DataFrame:
    """(``vec_id``, ``label``, ``vector``) of the rows that take part, components scaled and rounded down.

    Rows with a null id or label, without a vector, or with a component that is
    null or not finite take no part.  Of rows that repeat an id the one with the
    lowest label, then vector, stays.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    scaled = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("double"))
    kept = rows.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & finite)
    first = kept.groupBy("vec_id").agg(F.min(F.struct(F.col("label").cast("long").alias("label"), scaled.alias("vector"))).alias("row"))
    return first.select("vec_id", "row.label", "row.vector")


def _matrix(vectors, width: int) -> np.ndarray:
    """An Arrow list column as rows of ``width`` numbers, shorter vectors filled with zeros."""
    lengths = vectors.value_lengths().to_numpy(zero_copy_only=False)
    out = np.zeros((len(vectors), width))
    at = np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    out[np.repeat(np.arange(len(vectors)), lengths), at] = vectors.flatten().to_numpy(zero_copy_only=False)
    return out


def _angles(vectors: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Angles between vectors and unit-length centres; those of zero vectors are right angles."""
    lengths = np.linalg.norm(vectors, axis=1, keepdims=True)
    return np.arccos(np.clip(vectors @ centres.T / np.maximum(lengths, 1e-300), -1, 1))


def fit_centres(anchors: DataFrame, width: int) -> np.ndarray:
    """Unit-length centres of up to ``GROUPS`` groups, fitted to at most ``FITTED_ANCHORS`` anchors."""
    table = anchors.orderBy(F.xxhash64("vec_id")).limit(FITTED_ANCHORS).select("vector").toArrow()
    sample = _matrix(table.column("vector").combine_chunks(), width) if len(table) else np.zeros((0, width))
    sample = sample[np.linalg.norm(sample, axis=1) > 0]
    sample /= np.linalg.norm(sample, axis=1, keepdims=True)
    centres = sample[: min(GROUPS, 1 + len(sample) // 64)]
    for _ in range(10):
        nearest = (sample @ centres.T).argmax(axis=1) if len(sample) else []
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, sample)
        lengths = np.linalg.norm(sums, axis=1, keepdims=True)
        centres = np.where(lengths > 1e-9, sums / np.maximum(lengths, 1e-9), centres)
    return centres if len(centres) else np.eye(1, width)


def _placed(anchors: DataFrame, centres: np.ndarray) -> DataFrame:
    """``anchors`` with their nearest centre (``group``) and their ``angle`` to it."""

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            angles = _angles(_matrix(batch.column("vector"), centres.shape[1]), centres)
            group = angles.argmin(axis=1)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(group, pa.int64()), pa.array(angles[np.arange(len(group)), group], pa.float64())],
                [*batch.schema.names, "group", "angle"],
            )

    return anchors.mapInArrow(place, "vec_id long, label long, vector array<double>, group long, angle double")


def _bounded(vectors: DataFrame, centres: np.ndarray, radii: np.ndarray) -> DataFrame:
    """``vectors`` with their upper ``bounds`` for unit-length members of each group."""

    def bound(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            matrix = _matrix(batch.column("vector"), centres.shape[1])
            away = np.maximum(_angles(matrix, centres) - radii - 1e-7, 0)
            bounds = np.linalg.norm(matrix, axis=1, keepdims=True) * np.cos(away)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(list(bounds))], [*batch.schema.names, "bounds"])

    return vectors.mapInArrow(bound, "vec_id long, label long, vector array<double>, bounds array<double>")


class _Walk:
    """The members of one block on their way down the shared list."""

    def __init__(self, members: list, width: int, same_label: bool, count: int):
        self.ids, self.labels = (np.array([m[c] for m in members], np.int64) for c in ("vec_id", "label"))
        self.vectors = np.zeros((len(members), width))
        for row, member in zip(self.vectors, members):
            row[: len(member["vector"])] = member["vector"]
        self.lengths = np.linalg.norm(self.vectors, axis=1)
        self.goals = [[(g["low"], g["high"]) for g in m["goals"]] for m in members]
        self.best = [[[np.zeros(0), np.zeros(0, np.int64)] for _ in goals] for goals in self.goals]
        self.needed = np.array([min((low for low, _ in goals), default=np.inf) for goals in self.goals])
        self.same_label, self.count = same_label, count

    def offer(self, ids: np.ndarray, labels: np.ndarray, bounds: np.ndarray, vectors) -> None:
        """Score vectors that come next in the list; ``bounds`` fall from first to last."""
        for first in range(0, len(ids), CHUNK):
            reach = self.lengths * (bounds[first] + SLACK * abs(bounds[first])) + SLACK
            walking = np.flatnonzero(reach >= self.needed)
            if not len(walking):
                return
            part = slice(first, first + CHUNK)
            scores = self.vectors[walking] @ _matrix(vectors[part], self.vectors.shape[1]).T
            fits = (labels[part] == self.labels[walking, None]) == self.same_label
            fits &= (ids[part] != self.ids[walking, None]) & (scores >= self.needed[walking, None])
            for row in np.flatnonzero(fits.any(axis=1)):
                self._take(walking[row], scores[row, fits[row]], ids[part][fits[row]])

    def _take(self, member: int, scores: np.ndarray, ids: np.ndarray) -> None:
        needed = []
        for (low, high), best in zip(self.goals[member], self.best[member]):
            inside = (scores >= low) & (scores <= high)
            joined = np.concatenate((best[0], scores[inside])), np.concatenate((best[1], ids[inside]))
            order = np.lexsort((joined[1], -joined[0]))[: self.count]
            best[:] = [column[order] for column in joined]
            needed.append(best[0][-1] if len(order) == self.count else low)
        self.needed[member] = min(needed)

    def results(self) -> pa.RecordBatch:
        columns = [[], [], [], []]
        for anchor, goals in zip(self.ids.tolist(), self.best):
            for goal, (scores, ids) in enumerate(goals):
                for column, values in zip(columns, ([anchor] * len(ids), [goal] * len(ids), ids, scores.astype(np.int64))):
                    column.extend(values)
        return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], schema=FOUND)


def _best_of_lists(lists: DataFrame, members: DataFrame, width: int, same_label: bool, count: int) -> DataFrame:
    """The first ``count`` vectors for each goal of each member: (``anchor_id``, ``goal``, ``vec_id``, ``score``, ``rank``).

    ``members`` have ``goals``, windows of scores.  ``lists`` holds vectors with their ``bounds``.
    """
    list_key = ["group", "block", "slice"]
    slices = max(1, -(-lists.count() // SLICE_VECTORS))
    blocks = members.groupBy("group").agg(F.max("block").alias("last"))
    walkers = members.select("*", F.explode(F.sequence(F.lit(0), F.lit(slices - 1))).alias("slice"))
    entries = (
        lists.select("vec_id", "label", "vector", F.posexplode("bounds").alias("group", "bound"))
        .join(F.broadcast(blocks), "group")
        .withColumn("slice", F.pmod(F.xxhash64("vec_id"), F.lit(slices)).cast("int"))
        .select("*", F.explode(F.sequence(F.lit(0), "last")).alias("block"))
    )
    columns = [*list_key, "vec_id", "label", "vector", "goals", "bound"]

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, waiting, walking = None, [], None
        for batch in batches:
            keys = np.stack([batch.column(c).to_numpy() for c in list_key], axis=1)
            edges = np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1
            for first, last in zip([0, *edges], [*edges, len(keys)]):
                if key != (key := tuple(keys[first])):
                    if walking:
                        yield walking.results()
                    waiting, walking = [], None
                part = batch.slice(first, last - first)
                # The members come before the list.
                n = part.num_rows - part.column("goals").null_count
                waiting += part.slice(0, n).to_pylist()
                if n < part.num_rows:
                    walking = walking or _Walk(waiting, width, same_label, count)
                    entries = part.slice(n)
                    values = [entries.column(c).to_numpy() for c in ("vec_id", "label", "bound")]
                    walking.offer(*values, entries.column("vector"))
        if walking:
            yield walking.results()

    found = (
        walkers.withColumn("bound", F.lit(float("inf")))
        .select(columns)
        .unionByName(entries.withColumn("goals", F.lit(None).cast(members.schema["goals"].dataType)).select(columns))
        .repartition(*list_key)
        .sortWithinPartitions(*list_key, F.desc("bound"))
        .mapInArrow(walk, "anchor_id long, goal long, vec_id long, score long")
    )
    order = Window.partitionBy("anchor_id", "goal").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)


def hard_negatives(rows: DataFrame, is_anchor: Column, scale: int = 256) -> DataFrame:
    """The best negatives for each anchor and each of its positives.

    ``rows`` has ``vec_id`` and ``label`` (whole numbers) and ``embedding``, an
    array of numbers; other columns are ignored.  Components are multiplied by
    ``scale`` and rounded down, and scores are exact inner products while they
    stay below 2**53.  Higher scores come first, then lower ids.  Positives are
    an anchor's first five other rows of its label; for each, the first ten rows
    of other labels whose score is 30 to 90 per cent of the positive's are
    returned: ``anchor_id``, ``positive_id``, ``rank``, ``negative_id`` and both
    scores.  Shorter vectors count as filled with zeros.  Rows that cannot be
    scored take no part (see :func:`clean_vectors`).
    """
    vectors = written(clean_vectors(rows, scale), "vectors")
    anchors = vectors.where(is_anchor)
    width = vectors.agg(F.max(F.size("vector"))).first()[0] or 1
    centres = fit_centres(anchors, width)
    grouped = _placed(anchors, centres)
    sizes = {r["group"]: r for r in grouped.groupBy("group").agg(F.count(F.lit(1)).alias("n"), F.max("angle").alias("radius")).collect()}
    radii = np.array([sizes[g]["radius"] if g in sizes else 0.0 for g in range(len(centres))])
    blocks = F.element_at(F.array(*[F.lit(-(-sizes[g]["n"] // BLOCK_ANCHORS) if g in sizes else 1) for g in range(len(centres))]), F.col("group").cast("int") + 1)
    members = written(grouped.withColumn("block", F.pmod(F.xxhash64("vec_id"), blocks).cast("int")).drop("angle"), "anchors")
    lists = written(_bounded(vectors, centres, radii), "bounded-vectors")

    any_score = F.array(F.struct(F.lit(float("-inf")).alias("low"), F.lit(float("inf")).alias("high")))
    positives = written(
        _best_of_lists(lists, members.withColumn("goals", any_score), width, True, POSITIVES).select(
            "anchor_id", F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score"), (F.col("rank") - 1).alias("goal")
        ),
        "positives",
    )
    score = F.col("positive_score")
    window = F.struct(
        "goal", F.ceil(score * WINDOW[0] / 100).cast("double").alias("low"), F.floor(score * WINDOW[1] / 100).cast("double").alias("high")
    )
    goals = positives.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.array_sort(F.collect_list(window)).alias("goals"))
    found = _best_of_lists(lists, members.join(goals, "vec_id"), width, False, NEGATIVES)
    return found.withColumnRenamed("score", "negative_score").join(positives, ["anchor_id", "goal"]).select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", "negative_score"
    )

"""Hard negatives compared with scores of all pairs."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from chirpcorpus.llm import negatives

SCHEMA = "vec_id long, label int, embedding array<float>, score string, rank int"


def plain_negatives(rows: list) -> set:
    kept = {}
    for i, label, vector in rows:
        if i is None or label is None or vector is None or any(x is None or not math.isfinite(x) for x in vector):
            continue
        row = (label, [math.floor(float(np.float32(x)) * 256) for x in vector])
        kept[i] = min(kept.get(i, row), row)
    score = lambda a, b: sum(x * y for x, y in zip(kept[a][1], kept[b][1]))
    out = set()
    for anchor in (i for i in kept if i % 10 == 0):
        order = sorted((-score(anchor, i), i) for i in kept if i != anchor)
        for p, positive in [(-s, i) for s, i in order if kept[i][0] == kept[anchor][0]][:5]:
            found = [(-s, i) for s, i in order if kept[i][0] != kept[anchor][0] and 30 * p <= -100 * s <= 90 * p][:10]
            out |= {(anchor, positive, rank, i, p, s) for rank, (s, i) in enumerate(found, 1)}
    return out


@pytest.mark.parametrize("small_parts", [False, True])
def test_equals_scores_of_all_pairs(spark, monkeypatch, small_parts):
    if small_parts:
        for name, value in {"BLOCK_ANCHORS": 7, "SLICE_VECTORS": 150, "CHUNK": 16}.items():
            monkeypatch.setattr(negatives, name, value)
    r = random.Random(2)
    centres = [[r.gauss(0, 1) for _ in range(12)] for _ in range(6)]
    vector = lambda: [x + r.gauss(0, 0.4) for x in r.choice(centres)]
    rows = [(i, r.randrange(4), vector()) for i in range(400)]
    rows += [(1000 + i, r.randrange(4), rows[i % 3][2]) for i in range(40)]
    rows += [(2000, None, vector()), (None, 1, vector()), (2010, 1, None), (2020, 1, [None] * 12), (2030, 1, [float("nan")] * 12)]
    rows += [(2040, 1, [float("inf")] * 12), (2050, 1, []), (2060, 1, [0.0] * 12), (2070, 2, [1.0, 2.0]), (20, 1, vector()), rows[30]]
    # Columns that share names with the operator's own ones are ignored.
    table = spark.createDataFrame([(*row, "s", 0) for row in rows], SCHEMA).repartition(4)
    found = negatives.hard_negatives(table, F.col("vec_id") % 10 == 0).collect()
    assert len(found) == len(set(map(tuple, found)))
    assert set(map(tuple, found)) == plain_negatives(rows)


def test_without_anchors_and_empty(spark):
    one = spark.createDataFrame([(1, 1, [1.0], "s", 0)], SCHEMA)
    assert negatives.hard_negatives(one, F.col("vec_id") % 10 == 0).collect() == []
    assert negatives.hard_negatives(one.limit(0), F.col("vec_id") % 10 == 0).collect() == []

"""Narrow tables that are joined by key, because they are too large to copy, give the same groups."""

from __future__ import annotations

import random

from chirpcorpus.llm import common, repeats, similarity


def test_results_do_not_depend_on_how_narrow_tables_are_joined(spark, monkeypatch):
    r = random.Random(11)
    words = ["".join(r.choices("abcdefg", k=5)) for _ in range(300)]
    texts = [" ".join(r.choices(words, k=120)) for _ in range(20)]
    texts += [f"{t} end" for t in texts[:8]] + [f"{t[:500]} {' '.join(r.choices(words, k=40))}" for t in texts[8:14]] + [None, ""]
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    rows_of = lambda df: sorted(map(tuple, df.collect()), key=repr)
    found = []
    for limit in (common.COPIED_ROWS, 0):
        monkeypatch.setattr(common, "COPIED_ROWS", limit)
        found.append((rows_of(similarity.similar_groups(documents)), rows_of(repeats.remove_repeats(documents, length=100))))
    assert found[0] == found[1]
    assert any(key != group for key, _, group in found[0][0])

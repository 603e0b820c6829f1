"""The pipeline from documents to sequences: every stage on odd rows and empty tables, whole runs and stopped ones."""

from __future__ import annotations

import os
import random

import pytest

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def made_up_corpus() -> tuple:
    """Documents in two invented languages with a banner, near copies, leaks and odd rows, and benchmark items."""
    r = random.Random(11)
    words = {lang: ["".join(r.choices(letters, k=r.randint(3, 7))) for _ in range(300)] for lang, letters in (("one", "abcdefgh"), ("two", "mnopqrst"))}
    speak = lambda lang, n=80: " ".join(r.choices(words[lang], k=n))
    items = [(i, speak("one", 30)) for i in range(3)] + [(3, None), (None, speak("two", 30)), (4, "")]
    rows = [(i, speak(lang), lang, f"s{i % 15}") for i in range(120) for lang in [("one", "two")[i % 2]]]
    rows += [(200 + i, f"{speak('one')}\nsame banner on all sites\n{speak('one')}", "one", f"s{i}") for i in range(12)]
    rows += [(300 + i, rows[i][1] + " end", rows[i][2], "s1") for i in range(5)]
    rows += [(400 + i, f"{speak('one', 20)} {items[i][1]} {speak('one', 20)}", None, None) for i in range(3)]
    rows += [(500, None, None, None), (501, "", "one", "s1"), (502, "12 ...", "two", None), (None, speak("one"), None, "s2"), (7, rows[7][1], "two", "s7")]
    return [(*row, None if row[1] is None else len(row[1])) for row in rows], items


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    documents, items = made_up_corpus()
    path = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame(documents, SCHEMA).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def ids(df) -> list:
    return sorted((r["doc_id"] for r in df.collect()), key=lambda i: (i is None, i))


def test_each_stage_decides_on_its_own_input(spark, folder):
    docs, stages = spark.read.parquet(f"{folder}/documents.parquet"), dict(corpus_pipeline.STAGES)
    everything = ids(docs)
    assert ids(stages["language"](spark, docs, folder)) == [i for i in everything if i not in (500, 501, 502)]
    cut = stages["shared lines"](spark, docs, folder)
    assert ids(cut) == everything and cut.columns == docs.columns
    assert not [r for r in cut.collect() if r["text"] and ("banner" in r["text"] or len(r["text"]) != r["n_chars"])]
    once = [i for i in everything if i is None or not 300 <= i < 305]
    once.remove(7)
    assert ids(stages["near copies"](spark, docs, folder)) == once
    assert ids(stages["benchmark leaks"](spark, docs, folder)) == [i for i in everything if i is None or not 400 <= i < 403]
    assert set(ids(stages["packing"](spark, docs, folder))) == set(everything)


def test_stages_keep_empty_tables_empty(spark, folder):
    none = spark.createDataFrame([], SCHEMA)
    assert [name for name, stage in corpus_pipeline.STAGES if not stage(spark, none, folder).isEmpty()] == []


def test_a_stopped_run_goes_on_from_its_last_table(spark, folder, tmp_path, monkeypatch):
    done = []

    def counted(name, stage):
        return name, lambda *given: done.append(name) or stage(*given)

    def stopped(*given):
        raise RuntimeError("stopped")

    stages = [counted(*s) for s in corpus_pipeline.STAGES]
    monkeypatch.setattr(corpus_pipeline, "STAGES", [*stages[:3], ("benchmark leaks", stopped), stages[4]])
    with pytest.raises(RuntimeError):
        corpus_pipeline.run(spark, folder, str(tmp_path))
    monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
    work = os.path.join(spark.sparkContext.getCheckpointDir().removeprefix("file:"), "chirpcorpus")
    before = set(os.listdir(work))
    packed = corpus_pipeline.run(spark, folder, str(tmp_path))
    assert done == [name for name, _ in corpus_pipeline.STAGES]
    assert set(os.listdir(work)) == before
    gone = {500, 501, 502, *range(300, 305), *range(400, 403)}
    assert set(ids(packed)) == {r[0] for r in made_up_corpus()[0]} - gone

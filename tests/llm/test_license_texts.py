"""Whole licence texts with edits, among other words, and texts that only share words with them."""

from __future__ import annotations

import random
import re

import pytest

from chirpcorpus.llm import licenses

SCHEMA = "doc_id long, text string, _row string, label string"


def edited(notice, r: random.Random, edits: int) -> str:
    """The text with single words outside its key phrase replaced, removed or inserted."""
    words = notice.words
    for _ in range(edits):
        before, key, after = " ".join(words).partition(notice.key)
        words = [*before.split(), key, *after.split()]
        i = r.choice([i for i, w in enumerate(words) if w != key])
        words[i : i + 1] = r.choice([["other"], [], [words[i], "inserted"]])
    return " ".join(words)


def phrase_places(text, phrase: str) -> list:
    words, wanted = [w for w in re.split(licenses.NOT_IN_WORDS, (text or "").lower()) if w], phrase.split()
    return [i for i in range(len(words)) if words[i : i + len(wanted)] == wanted]


@pytest.fixture(scope="module")
def texts():
    r = random.Random(2)
    plain = lambda n: " ".join("".join(r.choices("abcdefgh", k=5)) for _ in range(n))
    found = [(i, f"{plain(40 * i)} {edited(t, r, 4)} {plain(30)}", t.label) for i, t in enumerate(licenses.TEXTS)]
    shuffled = licenses.TEXTS[0].words
    r.shuffle(shuffled)
    half = " ".join(licenses.TEXTS[0].words[:60])
    others = [" ".join(shuffled), half, None, "", "All rights reserved. " * 3, "CC-BY and cc by; the General Public License", plain(3000)]
    return [*found, *[(100 + i, t, None) for i, t in enumerate(others)], (0, found[0][1], found[0][2]), (None, None, None)]


@pytest.fixture(scope="module")
def matches(spark, texts):
    rows = [(i, t, "clashing", "names") for i, t, _ in texts]
    return licenses.license_matches(spark.createDataFrame(rows, SCHEMA).repartition(3)).collect()


def test_edited_texts_are_found(texts, matches):
    want = sorted(((i, label) for i, _, label in texts), key=repr)
    assert sorted(((m["doc_id"], next(iter({t["label"] for t in m["texts"]}), None)) for m in matches), key=repr) == want
    assert all(len({t["label"] for t in m["texts"]}) <= 1 for m in matches)


def test_phrases_equal_a_plain_search(texts, matches):
    want = {i: {n.label: places for n in licenses.BASE_NOTICES if (places := phrase_places(t, n.key))} for i, t, _ in texts}
    assert {m["doc_id"]: {b["label"]: sorted(b["starts"]) for b in m["base"]} for m in matches} == want


def test_needed_words_leave_too_little_for_a_match():
    rarity = {w: 1 + len(w) / 7 for t in licenses.TEXTS for w in t.words}
    for text in licenses.TEXTS:
        weights = [(w, rarity[w]) for w in text.words if len(w) >= licenses.LONG_WORD]
        needed = licenses._needed_words(text, rarity)
        rest = sum(x for w, x in weights if w not in needed)
        assert rest < licenses.MIN_TEXT_SHARE * sum(x for _, x in weights)

"""SimHash fingerprints and their groups, compared with plain Python over all pairs."""

from __future__ import annotations

import random
import re

import numpy as np
import xxhash
from pyspark.sql import functions as F

from chirpcorpus.llm import simhash


def plain_fingerprint(text) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i : i + 3]) for i in range(len(words) - 2)] or ([" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))


def plain_groups(marks: list) -> list:
    """Component of each fingerprint, as the smallest index in it."""
    group = list(range(len(marks)))
    for i in range(len(marks)):
        for j in range(i):
            if (marks[i] ^ marks[j]).bit_count() <= 2 and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    return group


def test_groups_equal_all_pairs(spark):
    r = random.Random(3)
    words = ["".join(r.choices("abcdeÀfg", k=r.randint(1, 6))) for _ in range(300)]
    texts = [" ".join(r.choices(words, k=r.randint(1, 400))) for _ in range(80)]
    for i in range(60):
        copy = texts[i].split()
        copy[r.randrange(len(copy))] = "Edited"
        texts.append("\n".join(copy))
    texts += [None, "", " \t\x0b", "One", "one", "one two", "x" * 5000, texts[0], texts[0], "a\x1cb c"]
    rows = [(i, t, "a", 1) for i, t in enumerate(texts)]
    # Columns that share names with the operator's own ones are left alone.
    documents = spark.createDataFrame(rows, "doc_id long, text string, fingerprint string, component int").repartition(5)
    found = {row["doc_id"]: row for row in simhash.simhash_groups(documents).collect()}
    marks = [plain_fingerprint(t) for t in texts]
    assert [found[i]["fingerprint"] for i in range(len(texts))] == [f"{m:016x}" for m in marks]
    assert [found[i]["component_id"] for i in range(len(texts))] == plain_groups(marks)


def test_links_of_close_fingerprints(spark):
    r = random.Random(4)
    marks = [r.getrandbits(64) for _ in range(40)]
    for _ in range(300):
        mark = r.choice(marks)
        for bit in r.sample(range(64), r.choice([1, 2, 2, 3])):
            mark ^= 1 << bit
        marks.append(mark)
    marks = sorted(set(marks))
    signed = [m - (1 << 64) if m >> 63 else m for m in marks]
    links = simhash.fingerprint_links(spark.createDataFrame([(m,) for m in signed], "fingerprint long")).collect()
    assert all(((a ^ b) & (1 << 64) - 1).bit_count() <= 2 for a, b in links)
    place = {m: i for i, m in enumerate(signed)}
    group = list(range(len(marks)))
    for a, b in links:
        low, high = sorted((group[place[a]], group[place[b]]))
        group = [low if g == high else g for g in group]
    assert group == plain_groups(marks)


def test_anchors_are_near_codewords(spark):
    found = spark.range(1, 200).select(F.xxhash64("id").alias("x")).select("x", simhash.anchors("x").alias("a")).collect()
    for x, near in found:
        assert len(set(near)) == len(near) <= 32
        for anchor in near:
            assert ((x ^ anchor) & (1 << 63) - 1).bit_count() <= 2
            positions = [i for i in range(1, 64) if anchor >> (i - 1) & 1]
            assert not np.bitwise_xor.reduce(positions or [0])


def test_long_texts_are_cut_between_words():
    r = random.Random(5)
    text = " ".join("".join(r.choices("abcdef", k=r.randint(1, 9))) for _ in range(150_000))
    assert simhash.text_fingerprint(text) & (1 << 64) - 1 == plain_fingerprint(text)


def test_empty_table_and_null_keys(spark):
    schema = "doc_id long, text string"
    assert simhash.simhash_groups(spark.createDataFrame([], schema)).collect() == []
    rows = [(None, "a b c d"), (7, "a b c d"), (9, "a b c d"), (9, "a b c d"), (None, "another text of words")]
    found = simhash.simhash_groups(spark.createDataFrame(rows, schema)).collect()
    assert sorted((r["doc_id"] or 0, r["component_id"] or 0) for r in found) == [(0, 0), (0, 7), (7, 7), (9, 7), (9, 7)]

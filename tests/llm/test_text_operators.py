"""Operators on made-up rows, including nulls, empty texts, repeated rows and columns with clashing names."""

from __future__ import annotations

import base64
import gzip
import hashlib
import os
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from chirpcorpus.llm import (
    decontamination,
    language,
    licenses,
    line_dedup,
    packing,
    quality,
    repeats,
    sharding,
    similarity,
    warc,
)
from chirpcorpus.llm.shingles import ALPHANUMERIC, word_hashes

SCHEMA = "doc_id long, text string, lang string, source string, shard int, key string, node long"


def made_up_texts() -> list:
    """Random words, near copies, long passages in common, runs of one word and odd texts."""
    r = random.Random(5)
    words = ["".join(r.choices("abcdefgè", k=r.randint(2, 7))) for _ in range(400)]
    text = lambda n: " ".join(r.choices(words, k=n))
    passage = text(120)
    texts = [text(r.randint(1, 300)) for _ in range(60)]
    for i in range(12):
        copy = texts[i].split()
        copy[r.randrange(len(copy))] = "edited"
        texts.append(" ".join(copy))
        texts.append(f"{text(20)} {passage}\n{text(i)}")
        texts.append(f"{text(i)} " + "again and " * 60)
    return [*texts, texts[0], texts[0], None, None, "", " \n\t ", "One", "...", "ÉÉ É", "x" * 900]


@pytest.fixture(scope="module")
def texts():
    return made_up_texts()


@pytest.fixture(scope="module")
def documents(spark, texts):
    rows = [(i, t, "en" if i % 3 else None, f"s{i % 12}" if i % 7 else None, 9, "k", 1) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def by_id(df) -> dict:
    rows = df.collect()
    found = {r["doc_id"]: r for r in rows}
    assert len(found) == len(rows)
    return found


def spaced(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def test_similar_groups_equal_all_pairs(documents, texts):
    for length, percent in ((3, 90), (5, 80)):
        sets = []
        for t in texts:
            w = spaced(re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
            sets.append({tuple(w[i : i + length]) for i in range(max(1, len(w) - length + 1))} if w else set())
        component = list(range(len(sets)))
        changed = True
        while changed:
            changed = False
            for i, a in enumerate(sets):
                for j in range(i):
                    b = sets[j]
                    if a and b and 100 * len(a & b) >= percent * len(a | b) and component[i] != component[j]:
                        component[i] = component[j] = min(component[i], component[j])
                        changed = True
        found = by_id(similarity.similar_groups(documents, length=length, percent=percent))
        assert {i: (r["n_shingles"], r["component_id"]) for i, r in found.items()} == {
            i: (len(s), component[i]) for i, s in enumerate(sets)
        }


def test_similar_groups_with_repeated_and_missing_keys(spark):
    r = random.Random(8)
    first, second = (" ".join(r.choices("abcdefghijklmnopqrstuvwxyz", k=200)) for _ in range(2))
    rows = [(5, first), (5, second), (7, f"{first} end"), (8, f"{second} end"), (9, "alone in its words"), (None, f"{second} stop")]
    found = similarity.similar_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {(r["doc_id"], r["component_id"]) for r in found} == {(5, 5), (7, 5), (8, 5), (9, 9), (None, 5)}
    assert len(found) == len(rows)


def test_sets_too_small_to_differ_are_not_compared(spark):
    # With five-word n-grams and 80 %, sets of four n-grams (eight words) are the smallest that link with others.
    texts = [f"word{i}" for i in range(50)] + ["a b c d e f g", "a b c d e f g h", "a b c d e f g h i"]
    rows = spark.createDataFrame([(i, i, t) for i, t in enumerate(texts)], "row long, key long, text string")
    linkable = similarity._linkable(similarity._counted_sets(rows, 5, 80), 80)
    assert {r["row"] for r in linkable.collect()} == {51, 52}


@pytest.mark.parametrize("group", [repeats.GROUP, 2])
def test_removed_repeats_equal_a_plain_count(documents, texts, group):
    length = 100
    data = [(t or "").encode() for t in texts]
    places: dict = {}
    for i, d in enumerate(data):
        for at in range(len(d) - length + 1):
            places.setdefault(d[at : at + length], []).append((i, at))
    covered = [np.zeros(len(d), bool) for d in data]
    for found in places.values():
        if len(found) > 1:
            for i, at in found:
                covered[i][at : at + length] = True
    got = by_id(repeats.remove_repeats(documents, length=length, group=group))
    for i, d in enumerate(data):
        runs = int((np.diff(covered[i].astype(int), prepend=0) == 1).sum())
        kept = np.frombuffer(d, np.uint8)[~covered[i]].tobytes()
        assert (got[i]["n_bytes"], got[i]["n_removed"], got[i]["n_spans"]) == (len(d), int(covered[i].sum()), runs)
        assert bytes(got[i]["kept"]) == kept


def test_packing_fills_sequences_and_keeps_every_token(documents, texts):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    rows = packing.pack(packing.tokenized_pieces(documents, path, limit=64), capacity=64).collect()
    tokenizer = Tokenizer.from_file(path)
    pieces: dict = {}
    sequences: dict = {}
    for r in rows:
        pieces.setdefault(r["doc_id"], []).append((r["piece"], np.frombuffer(r["ids"], "<u4").tolist()))
        sequences.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for i, t in enumerate(texts):
        ids = tokenizer.encode(t or "", add_special_tokens=False).ids + [0]
        assert [x for _, p in sorted(pieces[i]) for x in p] == ids
    for places in sequences.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= 64
    assert len(sequences) <= 1.05 * sum(r["length"] for r in rows) / 64 + 1


def test_quality_measurements_and_ablations(documents, texts):
    ledger = quality.rule_ledger(documents)
    found = by_id(ledger)
    for i, t in enumerate(texts):
        w = spaced(t)
        windows = [tuple(w[k : k + 8]) for k in range(len(w) - 7)]
        covered = {k + j for k, x in enumerate(windows) if windows.count(x) > 1 for j in range(8)}
        assert (found[i]["n_words"], found[i]["word_chars"], found[i]["n_repeat_words"]) == (
            len(w), sum(map(len, w)), len(covered),
        )
    few = {r["rule"]: r for r in quality.ablations(ledger, "v1").collect()}["few_words"]
    assert few["failing"] == sum(len(spaced(t)) < 20 for t in texts)


def test_quality_rules(spark):
    # Made-up texts, each made to fail one rule; all fail few_words where they are short.
    words = [f"{a}{b}er" for a in "bdfgklmnprst" for b in ("an", "il", "ov", "ut")]
    plain = " ".join(words)
    bad = {
        "long_words": " ".join(w * 5 for w in words),
        "short_words": " ".join("a b c d e f g h i j k l m n o p q r s t u v w x y z".split()),
        "few_letters": plain + " --" * 30,
        "digits": " ".join(f"{w}{i}12345" for i, w in enumerate(words)),
        "links": plain + " https://example.org/a (www.example.org" * 4,
        "braces": plain + " {a} {b}",
        "placeholders": plain + " Lorem ipsum dolor",
        "broken_characters": plain + " \ufffd\ufffd\x01",
        "narrow_vocabulary": " ".join(["one", "two", "three"] * 40),
        "bullet_lines": "\n".join(f"- {w} {v} {w}{v}" for w, v in zip(words, words[7:])),
        "cut_off_lines": "\n".join(f"{w} {v} {w}{v}..." for w, v in zip(words, words[7:])),
        "short_lines": "\n".join(words),
    }
    rows = [("plain", plain), *bad.items()]
    ledger = quality.rule_ledger(spark.createDataFrame(rows, "doc_id string, text string")).collect()
    failed = {r["doc_id"]: {n for i, n in enumerate(quality.RULES) if r["failed"] >> i & 1} for r in ledger}
    assert failed["plain"] == set()
    assert {name: name in failed[name] for name in bad} == dict.fromkeys(bad, True)
    assert all(failed[n] == {n} for n in bad if n not in ("narrow_vocabulary", "few_letters"))
    assert set(quality.RULES) == set(quality.POLICIES["v2"])


def test_license_phrases(spark):
    rows = [
        (1, "All rights reserved. all RIGHTS, reserved"), (2, "under CC-BY 4.0"), (3, "rights reserved all"), (4, None),
        (5, "Released under the MIT License."), (6, ""),
    ]
    found = by_id(licenses.license_matches(spark.createDataFrame(rows, "doc_id long, text string")))
    assert [(m["label"], m["starts"]) for m in found[1]["base"]] == [("reserved", [0, 3])]
    assert [(m["label"], m["starts"]) for m in found[2]["base"]] == [("cc-by", [1])]
    assert found[5]["matches"][0]["label"] == "mit" and found[5]["matches"][0]["score"] == pytest.approx(1)
    assert all(found[i]["base"] == [] for i in (3, 4, 5, 6)) and found[4]["n_words"] == 0


def test_language_of_held_out_texts(spark):
    r = random.Random(3)
    speak = lambda letters: " ".join("".join(r.choices(letters, k=5)) for _ in range(30))
    rows = [(i, speak("abcdef" if i % 2 else "uvwxyz"), "left" if i % 2 else "right") for i in range(80)]
    df = spark.createDataFrame([*rows, (80, None, None), (81, "12 !", None)], "doc_id long, text string, lang string")
    model = language.train_language_model(df.where("doc_id < 40"))
    found = by_id(df.select("doc_id", language.identify(spark, model, F.col("text")).alias("f")))
    assert all(found[i]["f"]["lang"] == lang for i, _, lang in rows)
    assert found[80]["f"]["lang"] == found[81]["f"]["lang"] == "und"


def test_texts_in_no_known_language_are_rejected(spark):
    r = random.Random(4)
    words = {lang: ["".join(r.choices(letters, k=r.randint(2, 7))) for _ in range(60)] for lang, letters in (("one", "abcdefgh"), ("two", "mnopqrst"))}
    speak = lambda lang: " ".join(r.choices(words[lang], k=60))
    rows = [(i, speak(lang), lang) for i in range(300) for lang in [("one", "two")[i % 2]]]
    rows += [(300 + i, speak(("one", "two")[i % 2]) + " 4711 0815", None) for i in range(20)]
    # Made up for this test: encoded bytes, a hexadecimal string, and letters of other languages.
    rows += [(400, base64.b64encode(r.randbytes(225)).decode(), None), (401, r.randbytes(300).hex(), None)]
    rows += [(402 + i, " ".join("".join(r.choices(letters, k=5)) for _ in range(30)), None) for i, letters in enumerate(("uvwxyz", "абвгде"))]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert set(by_id(corpus_pipeline.keep_identified(spark, docs, ""))) == set(range(320))


def test_lines_on_many_sites_are_cut(spark):
    rows = [(i, f"own text number {i} of this page\nAccept all\n\nmore {i}", f"s{i}") for i in range(12)]
    rows += [(12, "Accept all", "s1"), (13, None, None), (14, "few\nlines", "s1"), (15, "few\nother text", "s2")]
    found = by_id(line_dedup.remove_boilerplate(spark.createDataFrame(rows, "doc_id long, text string, source string")))
    assert found[3]["text"] == "own text number 3 of this page\n\nmore 3" and found[3]["removed_lines"] == 1
    assert found[12]["text"] == "Accept all" and found[13]["text"] is None and found[14]["text"] == "few\nlines"


def test_long_shared_lines_are_cut_from_short_pages(spark):
    banner = "this banner is much longer than all that the page itself has to say"
    rows = [(i, f"{banner}\nown {i}\n{banner}", f"s{i}") for i in range(12)] + [(12, f"{banner}\n \n", "s1")]
    found = by_id(line_dedup.remove_boilerplate(spark.createDataFrame(rows, "doc_id long, text string, source string")))
    assert all((found[i]["text"], found[i]["removed_lines"]) == (f"own {i}", 2) for i in range(12))
    assert (found[12]["text"], found[12]["removed_lines"]) == (f"{banner}\n \n", 0)


def test_reordered_benchmark_passages_are_found(spark):
    item = "one two three four five six seven eight nine ten eleven twelve"
    swapped = "seven eight nine ten eleven twelve, then ONE two three four five six"
    docs = spark.createDataFrame([(1, f"x y {swapped} z"), (2, "one two three four five only"), (3, None)], "doc_id long, text string")
    bench = spark.createDataFrame([(7, item), (8, None), (9, "too short")], "item_id long, text string")
    assert [tuple(r)[:4] for r in decontamination.find_leaks(docs, bench).collect()] == [(1, 7, 1.0, 2)]
    a, b = (word_hashes([t.encode()], ALPHANUMERIC)[0] for t in (swapped, item))
    assert sorted(t[2] for t in decontamination.greedy_tiles(a, b)) == [6, 6]


def test_shards_have_the_mixture(spark, documents, texts):
    rows = sharding.interleave(documents, 5).collect()
    assert len(rows) == len(texts)
    for shard in range(5):
        slots = sorted(r["slot"] for r in rows if r["shard"] == shard)
        assert slots == list(range(len(slots))) and abs(len(slots) - len(texts) / 5) < 1
        for source in ("s1", "s5"):
            total = sum(r["source"] == source for r in rows)
            assert abs(sum(r["source"] == source for r in rows if r["shard"] == shard) - total / 5) <= 1


def test_small_sources_are_spread_over_all_shards(spark):
    rows = spark.range(4000).select(F.col("id").alias("doc_id"), F.when(F.col("id") < 2000, "large").otherwise(F.col("id").cast("string")).alias("source"))
    large = {r["shard"]: r["n"] for r in sharding.interleave(rows, 8).groupBy("shard").agg(F.count_if(F.col("source") == "large").alias("n")).collect()}
    assert len(large) == 8 and all(200 < n < 300 for n in large.values())


def test_archives_round_trip(spark, tmp_path):
    bodies = [b"<p>a</p>", b"", b"x\r\n\r\ny", b"<p>a</p>"]
    head = b"HTTP/1.1 200 OK\r\n\r\n"
    lines = b"2 0 made-up\nURL IP-address ...\n"
    data = b"filedesc://t 0.0.0.0 20010203040506 text/plain 200 - - 0 t %d\n" % len(lines) + lines
    for i, b in enumerate(bodies):
        data += b"http://h/%d 1.2.3.4 20010203040506 text/html 200 - - 0 t %d\n" % (i, len(head + b)) + head + b + b"\n"
    (tmp_path / "arc").mkdir()
    (tmp_path / "arc" / "t.arc.gz").write_bytes(gzip.compress(data))
    warc.convert_arc(spark, str(tmp_path / "arc"), str(tmp_path / "warc"), F.col("uri"))
    got = {r["uri"]: r for r in warc.with_responses(warc.read_warc(spark, str(tmp_path / "warc"))).collect()}
    assert [got[f"http://h/{i}"]["record_type"] for i in range(4)] == ["revisit", "response", "response", "response"]
    assert got["http://h/0"]["response"]["uri"] == "http://h/3" and bytes(got["http://h/2"]["payload"]) == bodies[2]
    assert got["http://h/1"]["date"] == "2001-02-03T04:05:06Z"
    assert hashlib.sha1(bodies[0]).hexdigest() and got["http://h/0"]["payload_digest"] == warc.payload_digest(bodies[0])


def test_empty_tables(spark, empty):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    bench = spark.createDataFrame([], "item_id long, text string")
    for df in (
        similarity.similar_groups(empty), repeats.remove_repeats(empty), packing.pack(packing.tokenized_pieces(empty, path)),
        quality.rule_ledger(empty), licenses.license_matches(empty), line_dedup.remove_boilerplate(empty),
        decontamination.find_leaks(empty, bench), sharding.interleave(empty, 4),
        empty.select(language.identify(spark, language.train_language_model(empty), F.col("text"))),
    ):
        assert df.collect() == []

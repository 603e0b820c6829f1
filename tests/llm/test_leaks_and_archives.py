"""Greedy tiling and its seeds against plain loops, archives with records of all types, and the first pipeline stage."""

from __future__ import annotations

import random
import time
import zlib

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

import corpus_pipeline
from chirpcorpus.llm import decontamination, warc


def plain_tiles(document: list, item: list, shortest: int) -> list:
    """Marks the longest common free run, the first in the document and then in the item, until none is left."""
    marked_document, marked_item, tiles = set(), set(), []
    while True:
        best = (shortest - 1, 0, 0)
        for i in range(len(document)):
            for j in range(len(item)):
                n = 0
                while (
                    i + n < len(document) and j + n < len(item) and document[i + n] == item[j + n]
                    and i + n not in marked_document and j + n not in marked_item
                ):
                    n += 1
                if n > best[0]:
                    best = (n, i, j)
        n, i, j = best
        if n < shortest:
            return tiles
        marked_document |= set(range(i, i + n))
        marked_item |= set(range(j, j + n))
        tiles.append((i, j, n))


def test_tiles_equal_plain_marking():
    r = random.Random(6)
    for case in range(60):
        item = r.choices(range(3 if case % 2 else 30), k=r.randint(1, 40))
        document = r.choices(range(30), k=10) + item[20:] + r.choices(range(30), k=3) + item[:25] + item[5:9]
        got = decontamination.greedy_tiles(np.array(document, np.uint64), np.array(item, np.uint64), 3)
        assert got == plain_tiles(document, item, 3)


def test_long_items_are_tiled_quickly():
    words = np.random.default_rng(1).integers(0, 1 << 60, 10_000, dtype=np.uint64)
    document = np.concatenate([words[5000:], words[:10], words[:5000]])
    start = time.process_time()
    tiles = decontamination.greedy_tiles(document, words)
    assert sorted(t[2] for t in tiles) == [5000, 5000]
    assert sum(t[2] for t in decontamination.greedy_tiles(np.full(8000, 7, np.uint64), np.full(5000, 7, np.uint64))) == 5000
    assert time.process_time() - start < 5


def test_leaks_equal_tiling_every_pair(spark):
    r = random.Random(7)
    word = lambda: "".join(r.choices("abcdefgh", k=5))
    # All items share a question, which must not be all that finds them.
    question = "which of the following answers is right for this"
    items = [f"{question} {' '.join(word() for _ in range(r.randint(0, 60)))}" for _ in range(25)] + ["too short", "", None]
    texts = [f"{word()} {question} {word()}" for _ in range(20)]
    for item in items[:25]:
        words = item.split()
        cut = r.randint(0, len(words))
        texts.append(" ".join([word(), *words[cut:], word(), *words[:cut]]))
        texts.append(" ".join(w if r.random() < 0.9 else word() for w in words))
    texts += [items[0], items[0], None, ""]
    documents = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, item int")
    benchmark = spark.createDataFrame([(i, t, "x") for i, t in enumerate(items)], "item_id long, text string, seed string")
    want = {}
    for i, text in enumerate(texts):
        for j, item in enumerate(items):
            tiles = plain_tiles((text or "").split(), (item or "").split(), 5)
            covered = sum(t[2] for t in tiles)
            if tiles and covered >= 0.8 * len(item.split()):
                want[i, j] = (covered / len(item.split()), len(tiles))
    found = decontamination.find_leaks(documents, benchmark).collect()
    assert {(r["doc_id"], r["item_id"]): (r["coverage"], r["tiles"]) for r in found} == want


def test_archives_with_records_of_all_types(spark, tmp_path):
    # A made-up archive as crawlers write it: it begins with information about itself.
    record = lambda kind, body, more="": (
        f"WARC/1.1\r\nWARC-Type: {kind}\r\nWARC-Record-ID: <urn:{kind}>\r\nWARC-Date: 2019-03-01T10:02:03Z\r\n"
        f"{more}Content-Length: {len(body)}\r\n\r\n{body}\r\n\r\n"
    )
    uri = "WARC-Target-URI: http://example.org/\r\n"
    body = record("warcinfo", "software: x\r\n") + record("request", "GET / HTTP/1.1\r\n\r\n", uri)
    body += record("response", "HTTP/1.1 200 OK\r\n\r\nhello", uri) + record("resource", "plain", uri + "WARC-Payload-Digest: md5:abc\r\n")
    (tmp_path / "a.warc").write_bytes(body.encode())
    rows = warc.read_warc(spark, str(tmp_path)).collect()
    assert [r["record_type"] for r in rows] == ["warcinfo", "request", "response", "resource"]
    assert rows[0]["uri"] is None and bytes(rows[2]["payload"]) == b"hello"
    assert rows[3]["payload_digest"] == warc.payload_digest(b"plain")


def gzip_contents(data: bytes) -> list:
    """Contents of the gzip members, which must follow each other without a gap."""
    found = []
    while data:
        member = zlib.decompressobj(31)
        found.append(member.decompress(data))
        data = member.unused_data
    return found


def test_converted_records_keep_their_types_and_stand_in_members_of_their_own(spark, tmp_path):
    # A made-up archive of version 1 with a name lookup, a page that is not UTF-8 and a copy of it.
    about = b"1 0 made-up\nURL IP-address Archive-date Content-type Archive-length\n"
    page = b"HTTP/1.1 200 OK\r\n\r\n\xff\xfe\x00\x1f"
    line = lambda uri, kind, body: f"{uri} 1.2.3.4 20010203040506 {kind} {len(body)}\n".encode() + body + b"\n"
    data = line("filedesc://t.arc", "text/plain", about) + line("dns:h", "text/dns", b"h. IN A 1.2.3.4")
    (tmp_path / "arc").mkdir()
    (tmp_path / "arc" / "t.arc").write_bytes(data + line("http://h/1", "text/html", page) + line("http://h/2", "text/html", page))
    warc.convert_arc(spark, str(tmp_path / "arc"), str(tmp_path / "warc"), F.col("uri"))
    rows = {r["uri"]: r for r in warc.read_warc(spark, str(tmp_path / "warc")).collect()}
    assert {u: r["record_type"] for u, r in rows.items()} == {
        None: "warcinfo", "dns:h": "resource", "http://h/1": "revisit", "http://h/2": "response",
    }
    assert bytes(rows["http://h/2"]["payload"]) == b"\xff\xfe\x00\x1f" and bytes(rows[None]["payload"]) == about
    members = [m for f in (tmp_path / "warc").glob("part-*") for m in gzip_contents(f.read_bytes())]
    assert len(members) == 4 and all(m.startswith(b"WARC/1.1\r\n") and m.endswith(b"\r\n\r\n") for m in members)
    assert any(b"Content-Type: text/dns\r\n" in m for m in members)


def test_members_of_any_length_end_with_a_zero_byte():
    records = [b"", b"short", bytes(1 << 24), bytes((1 << 24) + 5)]
    packed = warc.gzip_members.func(pd.Series(records))
    assert [b"".join(gzip_contents(p + b"\0")) for p in packed] == records


def test_documents_stay_when_none_names_its_language(spark):
    rows = [(1, "some text", None, "a", 9), (2, None, None, None, None)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    assert sorted(r["doc_id"] for r in corpus_pipeline.keep_identified(spark, documents, "").collect()) == [1, 2]

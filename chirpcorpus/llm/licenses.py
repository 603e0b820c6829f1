"""Positional rare-token index of licence notices.

Notices are indexed by the rarest words of their key phrase.  For each file
only those words are looked up; every occurrence proposes the place where the
phrase would start, places proposed by both of the phrase's rarest words are
kept, and the whole key phrase is verified there.  The rest of the notice around
a verified phrase gives the score.  Rarity is measured over the corpus itself.

Whole licence texts are found with small edits.  Files that have some of a
text's rarest words are joined with the places of all its long words; each match
proposes where the text would start.  Where nearly the same start is proposed by
most of the words, and the key phrase stands in its place, the text is there.
"""

from __future__ import annotations

import json
import math
import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chirpcorpus.llm import license_texts
from chirpcorpus.llm.common import read_documents, text_or_empty, words_between, written

#: What separates words: ASCII characters other than letters and digits.
NOT_IN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


@dataclass(frozen=True)
class Notice:
    """A licence notice in lower-case words; ``key`` is the phrase that must be present."""

    label: str
    text: str
    key: str

    @property
    def words(self) -> list:
        return self.text.split()

    @property
    def key_words(self) -> list:
        return self.key.split()

    @property
    def key_start(self) -> int:
        k = self.key_words
        return next(i for i in range(len(self.words)) if self.words[i : i + len(k)] == k)


#: Phrases whose every occurrence is reported.
BASE_NOTICES = (
    Notice("cc-by", "cc by", "cc by"),
    Notice("gpl", "general public license", "general public license"),
    Notice("reserved", "all rights reserved", "all rights reserved"),
)

#: Common licence notices.
NOTICES = (
    Notice("apache-2.0", "licensed under the apache license version 2 0", "apache license version 2 0"),
    Notice("mit", "released under the mit license", "mit license"),
    Notice("mit", "permission is hereby granted free of charge to any person obtaining a copy", "hereby granted free of charge"),
    Notice("bsd", "redistribution and use in source and binary forms with or without modification", "source and binary forms"),
    Notice("gpl-3.0", "licensed under the gnu general public license version 3", "gnu general public license version 3"),
    Notice("lgpl", "under the terms of the gnu lesser general public license", "lesser general public license"),
    Notice("agpl", "under the terms of the gnu affero general public license", "affero general public license"),
    Notice("mpl-2.0", "subject to the terms of the mozilla public license v 2 0", "mozilla public license"),
    Notice("cc-by", "licensed under a creative commons attribution", "creative commons attribution"),
    Notice("unlicense", "this is free and unencumbered software released into the public domain", "free and unencumbered software"),
)


def _whole(label: str, text: str, key: str) -> Notice:
    return Notice(label, " ".join(re.split(NOT_IN_WORDS, text.lower())).strip(), key)


#: Licences that are looked for as whole texts.
TEXTS = (
    _whole("mit-text", license_texts.MIT, "hereby granted free of charge to any person obtaining"),
    _whole("isc-text", license_texts.ISC, "for any purpose with or without fee"),
    _whole("bsd-3-clause-text", license_texts.BSD_3_CLAUSE, "neither the name"),
    _whole("zlib-text", license_texts.ZLIB, "must not be misrepresented"),
    _whole("boost-text", license_texts.BOOST, "to any person or organization obtaining"),
    _whole("apache-2.0-header", license_texts.APACHE_HEADER, "apache license version 2 0"),
    _whole("gpl-3.0-header", license_texts.GPL_HEADER, "either version 3 of the license"),
)
#: Letters of the words that tell where a whole text stands.
LONG_WORD = 8
#: Rarity-weighted share of these words that must stand in their places.
MIN_TEXT_SHARE = 0.75
#: Words by which edits may shift parts of a text.
MAX_SHIFT = 24


def notice_words(documents: DataFrame, vocabulary: set, key: str, text: str) -> DataFrame:
    """Per row: ``_row``, ``_key``, ``n_words`` and ``_hits``, the (word, position) pairs of words of the vocabulary."""
    vocabulary = sorted(vocabulary)
    words = words_between(F.lower(text_or_empty(text)), NOT_IN_WORDS)
    hit = lambda w, i: F.when(w.isin(vocabulary), F.struct(w.alias("w"), i.alias("i")))
    return documents.select(F.col(key).alias("_key"), words.alias("_words")).select(
        F.monotonically_increasing_id().alias("_row"),
        "_key",
        F.size("_words").cast("long").alias("n_words"),
        F.filter(F.transform("_words", hit), lambda h: h.isNotNull()).alias("_hits"),
    )


def word_rarity(hits: DataFrame, vocabulary: set) -> dict:
    """Inverse document frequency of each notice word over all documents.

    The result has one entry per distinct word of the notices, whatever the corpus size.
    """
    found = F.array_append(F.array_distinct("_hits.w"), F.lit(""))
    counts = {
        r["w"]: r["n"]
        for r in hits.select(F.explode(found).alias("w")).groupBy("w").agg(F.count(F.lit(1)).alias("n")).collect()
    }
    return {w: math.log((counts.get("", 0) + 1) / (counts.get(w, 0) + 0.5)) for w in vocabulary}


def _rarest(notice: Notice, rarity: dict) -> list:
    """Positions in the key phrase, rarest word first."""
    key = notice.key_words
    return sorted(range(len(key)), key=lambda i: (-rarity[key[i]], i))


def _proposed(word: str, offset: int) -> Column:
    """Starts that the occurrences of ``word`` propose when it stands ``offset`` words after the start."""
    return F.transform(F.filter("_hits", lambda h: h["w"] == word), lambda h: h["i"] - offset)


def _key_starts(notice: Notice, rarity: dict) -> Column:
    """Where the key phrase stands: starts that its rarest word and then each of the next words propose."""
    key = notice.key_words
    first, *others = _rarest(notice, rarity)
    starts = _proposed(key[first], first)
    for i in others:
        starts = F.array_intersect(starts, _proposed(key[i], i))
    return starts


def _match(notice: Notice, rarity: dict) -> Column:
    """(label, starts, score) of one notice.

    The score is the rarity-weighted share of the notice's words found in place
    around its verified key phrase.
    """
    key, starts = notice.key_words, _key_starts(notice, rarity)
    whole = sum(rarity[w] for w in notice.words) or 1.0
    score = F.lit(0.0)
    for j, w in enumerate(notice.words):
        inside = notice.key_start <= j < notice.key_start + len(key)
        there = F.lit(True) if inside else F.arrays_overlap(starts, _proposed(w, j - notice.key_start))
        score = score + F.when(there, F.lit(rarity[w] / whole)).otherwise(F.lit(0.0))
    return F.when(
        F.size(starts) > 0,
        F.struct(F.lit(notice.label).alias("label"), starts.alias("starts"), F.least(score, F.lit(1.0)).alias("score")),
    )


def _long_words(text: Notice) -> list:
    """(word, position) of the words that tell where a whole text stands."""
    return [(w, i) for i, w in enumerate(text.words) if len(w) >= LONG_WORD]


def _needed_words(text: Notice, rarity: dict) -> set:
    """The rarest long words of a text, of which every match has one at least, as the others are too few."""
    places = sorted(_long_words(text), key=lambda p: (-rarity[p[0]], p))
    spare = (1 - MIN_TEXT_SHARE) * sum(rarity[w] for w, _ in places)
    needed = set()
    for word, _ in places:
        if spare < 0:
            break
        needed.add(word)
        spare -= rarity[word]
    return needed


def whole_texts(hits: DataFrame, texts, rarity: dict) -> DataFrame:
    """(``_row``, ``found``): the (label, start, score) of licence texts whose long words stand in their places.

    ``start`` is the lowest start that a word proposes.  Starts are compared in
    windows of twice ``MAX_SHIFT`` words that overlap by half, so every text whose
    parts are shifted by less lies in one of them.
    """
    places = [{"w": w, "label": t.label, "place": i, "weight": rarity[w]} for t in texts for w, i in _long_words(t)]
    listed = F.from_json(F.lit(json.dumps(places)), "array<struct<w: string, label: string, place: int, weight: double>>")
    postings = hits.sparkSession.range(1).select(F.inline(listed))
    whole = postings.groupBy("label").agg(F.sum("weight").alias("whole"))
    needed = sorted(set().union(*(_needed_words(t, rarity) for t in texts)))
    words = hits.where(F.exists("_hits", lambda h: h["w"].isin(needed))).select("_row", F.inline("_hits"))
    start = F.col("i") - F.col("place")
    window = F.floor(start / MAX_SHIFT)
    # A set of places is no longer than the licence text, whatever the length of the document.
    matched = (
        words.join(F.broadcast(postings), "w")
        .select("_row", "label", "place", "weight", start.alias("start"), F.explode(F.array(window, window - 1)).alias("window"))
        .groupBy("_row", "label", "window")
        .agg(F.collect_set(F.struct("place", "weight")).alias("places"), F.min("start").alias("start"))
        .join(F.broadcast(whole), "label")
    )
    score = F.aggregate("places", F.lit(0.0), lambda total, p: total + p["weight"]) / F.col("whole")
    best = matched.select("_row", "label", "start", F.least(score, F.lit(1.0)).alias("score")).where(F.col("score") >= MIN_TEXT_SHARE)
    return best.groupBy("_row").agg(F.collect_set(F.struct("label", "start", "score")).alias("found"))


def license_matches(
    documents: DataFrame, key: str = "doc_id", text: str = "text", base=BASE_NOTICES, notices=NOTICES, texts=TEXTS
) -> DataFrame:
    """Per input row: ``key``, ``n_words``, ``base``, ``matches`` and ``texts``.

    ``base`` and ``matches`` are arrays of (label, starts, score), one per
    notice whose key phrase stands in the text; starts count words from 0.
    ``texts`` are the (label, start, score) of whole licence texts, which may have
    small edits; overlapping windows can report one text twice.  Null and empty
    texts have no words and no matches.  Repeated rows are matched one by one,
    and other input columns are ignored.
    """
    indexed = [*base, *notices]
    vocabulary = {w for n in indexed for w in n.words} | {w for t in texts for w in t.key_words}
    vocabulary |= {w for t in texts for w, _ in _long_words(t)}
    hits = written(notice_words(documents, vocabulary, key, text), "notice-words")
    rarity = word_rarity(hits, vocabulary)
    rarest = lambda n: n.key_words[_rarest(n, rarity)[0]]
    has = lambda group: F.exists("_hits", lambda h: h["w"].isin(sorted({rarest(n) for n in group})))
    matched = lambda group: F.filter(F.array(*[_match(n, rarity) for n in group]), lambda m: m.isNotNull())
    none = F.array().cast("array<struct<label:string,starts:array<int>,score:double>>")
    no_text = F.array().cast("array<struct<label:string,start:int,score:double>>")
    keys = F.array(*[F.struct(F.lit(t.label).alias("label"), F.lit(t.key_start).alias("at"), _key_starts(t, rarity).alias("starts")) for t in texts])
    # Texts without any rare word, nearly all of them, are done after this one look.
    rows = hits.select(
        "_row",
        F.col("_key").alias(key),
        "n_words",
        F.when(has(indexed), matched(base)).otherwise(none).alias("base"),
        F.when(has(indexed), matched(notices)).otherwise(none).alias("matches"),
        F.when(has(texts), keys).alias("_keys"),
    )
    in_place = lambda t, k: (k["label"] == t["label"]) & F.exists(
        k["starts"], lambda s: F.abs(s - t["start"] - k["at"]) <= 2 * MAX_SHIFT
    )
    verified = F.filter("found", lambda t: F.exists("_keys", lambda k: in_place(t, k)))
    return rows.join(whole_texts(hits, texts, rarity), "_row", "left").select(
        key, "n_words", "base", "matches", F.coalesce(verified, no_text).alias("texts")
    )


def scan_licenses(spark: SparkSession, root: str) -> DataFrame:
    """Licence phrases and labels of every document."""
    joined = lambda found: F.array_join(F.array_sort(F.array_distinct(found)), ",")
    places = F.flatten("base.starts")
    return license_matches(read_documents(spark, root)).select(
        "doc_id",
        "n_words",
        F.size(places).cast("long").alias("n_base"),
        F.array_min(places).cast("long").alias("first_word"),
        F.array_max(places).cast("long").alias("last_word"),
        joined(F.col("base.label")).alias("base_labels"),
        joined(F.concat("base.label", "matches.label", "texts.label")).alias("labels"),
        F.coalesce(F.array_max(F.concat("base.score", "matches.score", "texts.score")), F.lit(0.0)).alias("score"),
    )

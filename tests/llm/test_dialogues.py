"""Conversation repair compared with a search over all edits.  All turns are made up for the test."""

from __future__ import annotations

import hashlib
import heapq
import random
import re

import numpy as np

from chirpcorpus.llm import dialogues

SCHEMA = "conv_id long, turn long, role string, text string, symbol string, line int"


def plain_repair(rows: list) -> tuple:
    """(cost, audit, lines) of (role, text, fault) by trying edits in order of cost, then of their initials."""
    done, heap = set(), [(0, "", 0, ())]
    while True:
        cost, audit, place, lines = heapq.heappop(heap)
        roles = "".join(line[0] if line[0] in "sua" else "?" for line, _ in lines)
        if place == len(rows) and re.fullmatch("(s?(ua)+)?", roles):
            return cost, audit, [f"{r}:{t}" for r, t in lines]
        if (place, state := "" if not roles else roles[-1]) in done or not re.fullmatch("s?(ua)*u?", roles):
            continue
        done.add((place, state))
        for role in ("user", "assistant"):
            heapq.heappush(heap, (cost + 3, audit + "I", place, (*lines, (role, ""))))
        if place < len(rows):
            role, text, fault = rows[place]
            heapq.heappush(heap, (cost + 4, audit + "D", place + 1, lines))
            if fault not in ("blank", "duplicate"):
                more = 3 if fault else 0
                heapq.heappush(heap, (cost + more, audit + "K", place + 1, (*lines, (role or "?", text))))
                for other in ("user", "assistant"):
                    heapq.heappush(heap, (cost + 3 + more, audit + "R", place + 1, (*lines, (other, text))))


def plain_report(turns: list) -> tuple:
    fill = lambda x: " " if x is None else x
    order = sorted(turns, key=lambda t: (t[0] is not None, t[0] or 0, fill(t[1]), fill(t[2])))
    rows, seen = [], set()
    for _, role, text in order:
        role, text = fill(role), fill(text)
        core = text.rstrip(" \t\n\x0b\x0c\r")
        fault = "blank" if not core else "duplicate" if (role, text) in seen else "truncated" if core[-1] not in ".!?" else ""
        seen.add((role, text))
        rows.append((role, text, fault))
    numbers = {t[0] for t in turns} - {None}
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    initials = [r[0][:1] for r in rows]
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
    cost, audit, lines = plain_repair(rows)
    counts = [sum(r[2] == f for r in rows) for f in ("blank", "duplicate", "truncated")]
    return (gaps, *counts, illegal, cost, audit, hashlib.sha256("\n".join(lines).encode()).hexdigest())


def test_repair_equals_search_over_edits(spark):
    r = random.Random(8)
    roles = ["user", "assistant", "system", "user", "assistant", "tool", "", None]
    texts = ["Yes.", "No!", "Why?", "cut of", "", " \n", None, "Fine. \t", "é"]
    talks = {i: [(r.choice([None, *range(12)]), r.choice(roles), r.choice(texts)) for _ in range(r.randint(1, 7))] for i in range(150)}
    talks |= {i: [(t, roles[t % 2], f"Turn {t}.") for t in range(r.randint(2, 9))] for i in range(150, 170)}
    talks[None] = [(0, "user", "Hello."), (0, "user", "Hello."), (3, "assistant", "Bye.")]
    rows = [(i, *turn, "a", 1) for i, turns in talks.items() for turn in turns]
    r.shuffle(rows)
    ids = spark.createDataFrame([(1,), (500,), (500,)], "conv_id long")
    found = {row[0]: tuple(row[1:]) for row in dialogues.repair_conversations(spark.createDataFrame(rows, SCHEMA), ids).collect()}
    assert found.pop(500) == (0, 0, 0, 0, 0, 0, "", hashlib.sha256().hexdigest())
    assert found.keys() == talks.keys()
    for i, turns in talks.items():
        assert found[i] == plain_report(turns), turns


def test_empty_table(spark):
    assert dialogues.repair_conversations(spark.createDataFrame([], SCHEMA)).collect() == []


def test_long_conversations_are_planned_in_stretches(monkeypatch):
    r = random.Random(9)
    for _ in range(30):
        symbols = np.repeat(r.choices(range(16), k=40), r.choices([1, 2, 70], k=40)).astype(np.uint8)
        monkeypatch.setattr(dialogues, "STRETCH", 1 << 20)
        whole = dialogues.plan_edits(symbols)
        monkeypatch.setattr(dialogues, "STRETCH", 13)
        assert dialogues.plan_edits(symbols) == whole

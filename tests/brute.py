"""Plain-Python statement of the ingest rules, used as the expected result.

It decodes each delivery with the standard ``json`` module and ``datetime``,
one row at a time, in seq order, so it shares no code with the Spark jobs.
"""

from __future__ import annotations

import datetime as dt
import json
import re
from collections import defaultdict

MONTHS = ["Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec"]
_TIME = re.compile(
    r"[A-Za-z]{3} ([A-Za-z]{3}) (\d\d) (\d\d):(\d\d):(\d\d) ([+-])(\d\d)(\d\d) (\d{4})"
)
WS = re.compile(r"\s+")


def parse_time(s):
    """(wall clock, instant in UTC as naive datetime) or None."""
    if not isinstance(s, str):
        return None
    m = _TIME.fullmatch(s)
    if not m or m.group(1) not in MONTHS:
        return None
    mon, day, h, mi, sec, sign, oh, om, year = m.groups()
    if int(om) > 59:
        return None
    try:
        wall = dt.datetime(int(year), MONTHS.index(mon) + 1, int(day), int(h), int(mi), int(sec))
    except ValueError:
        return None
    off = dt.timedelta(hours=int(oh), minutes=int(om))
    inst = wall - off if sign == "+" else wall + off
    return wall, inst


def terms(word_lines, name):
    out = set()
    for r in word_lines:
        if r["list_name"] == name:
            out.update(t for t in re.split(r"\s+", r["line"]) if t)
    return out


def g(d, *path):
    for p in path:
        if not isinstance(d, dict):
            return None
        d = d.get(p)
    return d


def decode(value):
    try:
        m = json.loads(value)
    except ValueError:
        return None, "bad_json"
    if not isinstance(m, dict):
        return None, "bad_json"
    if not isinstance(m.get("user"), dict):
        return m, "no_user"
    rs = m.get("retweeted_status")
    if parse_time(m.get("created_at")) is None or (rs is not None and parse_time(g(rs, "created_at")) is None):
        return m, "bad_time"
    post = rs if rs is not None else m
    if any(
        v is None
        for v in (m.get("id_str"), g(m, "user", "id_str"), g(m, "user", "screen_name"), g(post, "id_str"), g(post, "text"))
    ):
        return m, "missing_field"
    return m, None


def hashtags(post):
    ext = post.get("extended_tweet")
    ent = g(ext, "entities") if ext is not None else post.get("entities")
    tags = g(ent, "hashtags") if ent is not None else None
    return [g(t, "text") for t in (tags or [])]


def full_text(post):
    ext = post.get("extended_tweet")
    return ext.get("full_text") if isinstance(ext, dict) else post.get("text")


class Ingest:
    """Runs the rules over deliveries rows (dicts with seq, landed_at, value)."""

    def __init__(self, deliveries, word_lines, blocked_chars=("ة", "أ")):
        self.senders = terms(word_lines, "blocked_senders")
        self.tags = terms(word_lines, "blocked_hashtags")
        self.chars = blocked_chars
        self.rows = []  # valid message rows
        self.quarantine = []
        for d in sorted(deliveries, key=lambda r: r["seq"]):
            m, reason = decode(d["value"])
            if reason:
                self.quarantine.append((d["seq"], d["value"], reason))
                continue
            rs = m.get("retweeted_status")
            post = rs if rs is not None else m
            text = post["text"]
            row = dict(
                seq=d["seq"], landed_at=d["landed_at"], m=m, post=post,
                message_id=m["id_str"], sender_id=m["user"]["id_str"],
                sender_screen_name=m["user"]["screen_name"],
                created_at=parse_time(m["created_at"])[0], created_instant=parse_time(m["created_at"])[1],
                is_retweet=rs is not None, post_id=post["id_str"],
                post_created_at=parse_time(post.get("created_at"))[0],
                post_instant=parse_time(post.get("created_at"))[1],
                author_id=g(post, "user", "id_str"), author_screen_name=g(post, "user", "screen_name"),
                post_text=text, post_lang=post.get("lang"), full_text=full_text(post),
                hashtags=hashtags(post), source=m.get("source"),
            )
            row["bad_script"] = any(c in text for c in self.chars)
            row["blocked_sender"] = row["sender_screen_name"] in self.senders
            row["blocked_hashtag"] = any(t in self.tags for t in row["hashtags"] if t is not None)
            row["admitted"] = not (row["bad_script"] or row["blocked_sender"] or row["blocked_hashtag"])
            self.rows.append(row)
        self.received = len(deliveries)

    def posts(self):
        """post_id -> dict(first_seq, created_at, author_id, text, retweet_count, row)."""
        out = {}
        counts = defaultdict(int)
        for r in self.rows:
            pid = r["post_id"]
            if r["is_retweet"] and pid in out:
                counts[pid] += 1
            if r["admitted"] and pid not in out:
                out[pid] = dict(first_seq=r["seq"], created_at=r["post_created_at"],
                                author_id=r["author_id"], text=r["post_text"], row=r)
                if r["is_retweet"]:
                    counts[pid] += 1
        for pid, p in out.items():
            p["retweet_count"] = counts[pid]
        return out

    def users(self):
        out = {}
        for r in self.rows:
            u = out.setdefault(r["sender_id"], dict(screen_name=r["sender_screen_name"], message_count=0, first_seq=r["seq"]))
            u["message_count"] += 1
        return out

    def edges(self):
        out = {}
        for r in self.rows:
            if r["is_retweet"] and g(r["post"], "user", "id_str") is not None and r["message_id"] not in out:
                out[r["message_id"]] = dict(user_id=r["sender_id"], retweeted_id=r["post_id"],
                                            retweeted_user_id=r["author_id"], row=r)
        return out

    def times(self):
        out = {}
        for r in self.rows:
            out[r["message_id"]] = r["created_at"]
        return out

"""Expected query results computed from the brute-force ingest rules."""

from __future__ import annotations

import datetime as dt
import json
import math
from collections import Counter, defaultdict

import regex

import brute

TOKEN = regex.compile(r"[\p{L}\p{M}\p{Nd}_‌]+")


def tokens(text):
    return [t.lower() for t in TOKEN.findall(text or "")]


def resolved(post):
    ext = post.get("extended_tweet")
    if ext is not None:
        if ext.get("extended_entities") is not None:
            return ext["extended_entities"], "extended_tweet.extended_entities"
        if ext.get("entities") is not None:
            return ext["entities"], "extended_tweet.entities"
        return None, None
    if post.get("extended_entities") is not None:
        return post["extended_entities"], "extended_entities"
    if post.get("entities") is not None:
        return post["entities"], "entities"
    return None, None


def post_type(post):
    ents, _ = resolved(post)
    if ents is None:
        return None
    media = ents.get("media")
    if media is None:
        return "text"
    if not media:
        return None
    return media[0].get("type")


def urls(post):
    ext = post.get("extended_tweet")
    arr = brute.g(ext, "entities", "urls") if ext is not None else brute.g(post, "entities", "urls")
    return arr or []


def hashtag_items(post):
    ext = post.get("extended_tweet")
    arr = brute.g(ext, "entities", "hashtags") if ext is not None else brute.g(post, "entities", "hashtags")
    return arr or []


def host(url):
    if "://" not in url:
        return None
    h = regex.split(r"[/?#]", url.split("://", 1)[1], maxsplit=1)[0].lower()
    h = regex.sub(r":\d*$", "", h)
    return h[4:] if h.startswith("www.") else h


class Expected:
    def __init__(self, b: brute.Ingest, word_lines):
        self.b = b
        self.posts = b.posts()
        self.word_lines = word_lines

    def ingest_corpus(self):
        return [(k, p["first_seq"], p["created_at"], p["author_id"], p["text"], p["retweet_count"])
                for k, p in self.posts.items()]

    ingest_incremental = ingest_corpus

    def canonical_messages(self):
        return [(r["seq"], r["message_id"], r["sender_id"], r["sender_screen_name"], r["created_at"],
                 r["is_retweet"], r["post_id"], r["post_created_at"], r["author_id"], r["post_text"],
                 r["post_lang"]) for r in self.b.rows]

    def admission_flags(self):
        return [(r["seq"], r["message_id"], r["post_id"], r["is_retweet"], r["bad_script"],
                 r["blocked_sender"], r["blocked_hashtag"], r["admitted"]) for r in self.b.rows]

    def quarantine_report(self):
        return list(self.b.quarantine)

    def received_summary(self):
        v = len(self.b.rows)
        return [(self.b.received, v, self.b.received - v, sum(r["admitted"] for r in self.b.rows))]

    def retweet_edges(self):
        return [(k, e["user_id"], e["retweeted_id"], e["retweeted_user_id"]) for k, e in self.b.edges().items()]

    def corpus_users(self):
        return [(k, u["screen_name"], u["message_count"]) for k, u in self.b.users().items()]

    def message_time_index(self):
        return list(self.b.times().items())

    def retweets_before_admission(self):
        lost = Counter()
        for r in self.b.rows:
            p = self.posts.get(r["post_id"])
            if r["is_retweet"] and p and r["seq"] < p["first_seq"]:
                lost[r["post_id"]] += 1
        return list(lost.items())

    def orphan_retweet_edges(self):
        return [(k, e["retweeted_id"], e["retweeted_user_id"]) for k, e in self.b.edges().items()
                if e["retweeted_id"] not in self.posts]

    def blocked_author_posts(self):
        return [(k, p["row"]["author_screen_name"], p["first_seq"]) for k, p in self.posts.items()
                if p["row"]["author_screen_name"] in self.b.senders]

    def post_content_export(self):
        out = []
        for k, p in self.posts.items():
            post = p["row"]["post"]
            out.append((k, brute.full_text(post), resolved(post)[1], post_type(post)))
        return out

    def post_media_export(self):
        out = []
        for k, p in self.posts.items():
            for i, m in enumerate(brute.g(p["row"]["post"], "entities", "media") or []):
                out.append((k, i, brute.g(m, "type"), brute.g(m, "media_url")))
        return out

    def post_urls_export(self):
        return [(k, i, brute.g(u, "url"), brute.g(u, "expanded_url"))
                for k, p in self.posts.items() for i, u in enumerate(urls(p["row"]["post"]))]

    def post_hashtags_export(self):
        return [(k, i, brute.g(h, "text"))
                for k, p in self.posts.items() for i, h in enumerate(hashtag_items(p["row"]["post"]))]

    def hashtag_post_counts(self):
        posts, occ = defaultdict(set), Counter()
        for k, _, h in self.post_hashtags_export():
            if h is not None:
                posts[h].add(k)
                occ[h] += 1
        return [(h, len(posts[h]), occ[h]) for h in occ]

    def daily_top_hashtags(self):
        per = defaultdict(set)
        for k, _, h in self.post_hashtags_export():
            if h is not None:
                per[(self.posts[k]["created_at"].date(), h)].add(k)
        days = defaultdict(list)
        for (d, h), s in per.items():
            days[d].append((-len(s), h.encode("utf-8"), h))
        out = []
        for d, items in days.items():
            for rank, (n, _, h) in enumerate(sorted(items)[:10], 1):
                out.append((d, rank, h, -n))
        return out

    def hourly_message_volume(self):
        c = defaultdict(lambda: [0, 0])
        for r in self.b.rows:
            h = r["created_at"].replace(minute=0, second=0)
            c[h][0] += 1
            c[h][1] += r["is_retweet"]
        return [(h, m, rt, m - rt) for h, (m, rt) in c.items()]

    def daily_active_senders(self):
        s, m = defaultdict(set), Counter()
        for r in self.b.rows:
            d = r["created_at"].date()
            s[d].add(r["sender_id"])
            m[d] += 1
        return [(d, len(s[d]), m[d]) for d in m]

    def top_retweeted_posts(self):
        items = sorted(self.posts.items(), key=lambda kv: (-kv[1]["retweet_count"], kv[0].encode()))[:100]
        return [(i, k, p["author_id"], p["retweet_count"]) for i, (k, p) in enumerate(items, 1)]

    def author_retweet_totals(self):
        e, u, p = Counter(), defaultdict(set), defaultdict(set)
        for edge in self.b.edges().values():
            a = edge["retweeted_user_id"]
            e[a] += 1
            u[a].add(edge["user_id"])
            p[a].add(edge["retweeted_id"])
        return [(a, e[a], len(u[a]), len(p[a])) for a in e]

    def language_mix_daily(self):
        c = Counter((p["created_at"].date(), p["row"]["post_lang"]) for p in self.posts.values())
        return [(d, l, n) for (d, l), n in c.items()]

    def post_type_counts(self):
        return list(Counter(t for _, _, _, t in self.post_content_export()).items())

    def link_domain_counts(self):
        links, posts = Counter(), defaultdict(set)
        for k, _, _, e in self.post_urls_export():
            if e is not None and host(e) is not None:
                links[host(e)] += 1
                posts[host(e)].add(k)
        return [(h, links[h], len(posts[h])) for h in links]

    def hashtag_pairs(self):
        c = Counter()
        tags = defaultdict(set)
        for k, _, h in self.post_hashtags_export():
            if h is not None:
                tags[k].add(h)
        for s in tags.values():
            srt = sorted(s, key=lambda x: x.encode())
            for i in range(len(srt)):
                for j in range(i + 1, len(srt)):
                    c[(srt[i], srt[j])] += 1
        return [(a, b, n) for (a, b), n in c.items() if n >= 2]

    def term_frequencies(self):
        stops = {t.lower() for t in brute.terms(self.word_lines, "stop_words")}
        occ, posts = Counter(), defaultdict(set)
        for k, p in self.posts.items():
            for t in tokens(brute.full_text(p["row"]["post"])):
                if t not in stops:
                    occ[t] += 1
                    posts[t].add(k)
        return [(t, occ[t], len(posts[t])) for t in occ]

    def sender_retweet_share(self):
        m, rt = Counter(), Counter()
        for r in self.b.rows:
            m[r["sender_id"]] += 1
            rt[r["sender_id"]] += r["is_retweet"]
        return [(u, m[u], rt[u], round(rt[u] / m[u], 9)) for u in m]

    def client_usage(self):
        m, s = Counter(), defaultdict(set)
        for r in self.b.rows:
            m[r["source"]] += 1
            s[r["source"]].add(r["sender_id"])
        return [(c, m[c], len(s[c])) for c in m]

    def script_rejections_daily(self):
        m, b = Counter(), Counter()
        for r in self.b.rows:
            d = r["created_at"].date()
            m[d] += 1
            b[d] += r["bad_script"]
        return [(d, m[d], b[d]) for d in m]

    def retweet_lag_stats(self):
        lags = defaultdict(list)
        for e in self.b.edges().values():
            if e["retweeted_id"] in self.posts:
                r = e["row"]
                lags[e["retweeted_id"]].append((r["created_instant"] - r["post_instant"]).total_seconds())
        return [(k, len(v), int(min(v)), round(sum(v) / len(v), 6), int(max(v))) for k, v in lags.items()]

    def new_senders_daily(self):
        first = {}
        for r in self.b.rows:
            first.setdefault(r["sender_id"], r["created_at"].date())
        return list(Counter(first.values()).items())

    def text_length_histogram(self):
        c = Counter()
        for p in self.posts.values():
            t = brute.full_text(p["row"]["post"])
            if t is not None:
                c[len(t) // 20 * 20] += 1
        return list(c.items())

    def shared_urls(self):
        posts, first = defaultdict(set), {}
        for k, _, _, e in self.post_urls_export():
            if e is not None:
                posts[e].add(k)
                first[e] = min(first.get(e, 1 << 62), self.posts[k]["first_seq"])
        return [(e, len(s), first[e]) for e, s in posts.items() if len(s) >= 2]

    def redelivery_report(self):
        seqs = defaultdict(list)
        for r in self.b.rows:
            seqs[r["message_id"]].append(r["seq"])
        return [(m, len(s), min(s), max(s)) for m, s in seqs.items() if len(s) >= 2]

    def late_arrivals(self):
        out = []
        for r in self.b.rows:
            landed = r["landed_at"].astimezone(dt.timezone.utc).replace(tzinfo=None)
            late = math.floor((landed - r["created_instant"]).total_seconds())
            if late > 3600:
                out.append((r["seq"], r["message_id"], late))
        return out

    def screen_name_history(self):
        d = {}
        for r in self.b.rows:
            k = (r["sender_id"], r["sender_screen_name"])
            if k not in d:
                d[k] = [r["seq"], r["seq"], 0]
            d[k][1] = r["seq"]
            d[k][2] += 1
        return [(u, s, a, b, n) for (u, s), (a, b, n) in d.items()]

    def deleted_posts(self, deliveries):
        notices = {}
        for d in sorted(deliveries, key=lambda r: r["seq"]):
            try:
                m = json.loads(d["value"])
            except ValueError:
                continue
            pid = brute.g(m, "delete", "status", "id_str")
            if pid is not None and pid not in notices:
                notices[pid] = (d["seq"], brute.g(m, "delete", "status", "user_id_str"))
        return [(k, s, u) for k, (s, u) in notices.items() if k in self.posts]

    def word_list_terms(self):
        return list({(r["list_name"], t) for r in self.word_lines for t in regex.split(r"\s+", r["line"]) if t})

"""Admission rules of the corpus and the keyword/language subscription.

A valid message is *admitted* when its canonical post passes three tests:

* script: the canonical ``text`` (never the extended full text) contains none
  of the blocked characters;
* sender: the sender's ``screen_name`` (the outer user, not the author of an
  embedded original) is not a blocked sender;
* hashtags: no hashtag of the canonical post is blocked.

All matching is exact and case-sensitive.  Rejected messages still count in
activity and retweet tallies, so admission is a flag, not a filter.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chirpcorpus.functions.text import any_listed, contains_any, is_listed, lower_term, tokens
from chirpcorpus.sources import word_lists as wl

#: Letters used in Arabic but not in Persian: TEH MARBUTA (U+0629) and
#: ALEF WITH HAMZA ABOVE (U+0623).  A post containing either is taken as Arabic.
ARABIC_ONLY_LETTERS = ("ة", "أ")


@dataclass(frozen=True)
class AdmissionRules:
    """Blocked characters, sender names and hashtags."""

    blocked_chars: Sequence[str] = ARABIC_ONLY_LETTERS
    blocked_senders: Sequence[str] = ()
    blocked_hashtags: Sequence[str] = ()


@dataclass(frozen=True)
class Subscription:
    """Tracked terms (matched as whole tokens, any case) and languages (exact)."""

    terms: Sequence[str] = ()
    languages: Sequence[str] = ()


def rules_from_word_lines(word_lines: DataFrame) -> AdmissionRules:
    """Admission rules whose blocklists come from the word-list lines."""
    return AdmissionRules(
        blocked_chars=ARABIC_ONLY_LETTERS,
        blocked_senders=wl.terms_of(word_lines, wl.BLOCKED_SENDERS),
        blocked_hashtags=wl.terms_of(word_lines, wl.BLOCKED_HASHTAGS),
    )


def subscription_from_word_lines(word_lines: DataFrame) -> Subscription:
    """Subscription whose terms and languages come from the word-list lines."""
    return Subscription(
        terms=wl.terms_of(word_lines, wl.TRACK_TERMS),
        languages=wl.terms_of(word_lines, wl.LANGUAGES),
    )


def with_admission(msgs: DataFrame, rules: AdmissionRules) -> DataFrame:
    """Add ``bad_script``, ``blocked_sender``, ``blocked_hashtag`` and ``admitted``."""
    return msgs.withColumns(
        {
            "bad_script": contains_any(F.col("post_text"), rules.blocked_chars),
            "blocked_sender": is_listed(F.col("sender_screen_name"), rules.blocked_senders),
            "blocked_hashtag": any_listed(F.col("hashtags"), rules.blocked_hashtags),
        }
    ).withColumn("admitted", ~(F.col("bad_script") | F.col("blocked_sender") | F.col("blocked_hashtag")))


def subscribed(msgs: DataFrame, sub: Subscription) -> DataFrame:
    """Keep messages whose canonical post matches the subscription.

    The canonical full text must contain a token equal to a tracked term,
    ignoring case, and the canonical ``lang`` must be a listed language.  A
    term inside a longer word does not match.
    """
    terms = sorted({lower_term(t) for t in sub.terms})
    return msgs.where(is_listed(F.col("post_lang"), sub.languages) & any_listed(tokens(F.col("full_text")), terms))

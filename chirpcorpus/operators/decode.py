"""Decoding of raw deliveries into typed messages, with quarantine reasons.

A delivery is a *valid message* when its text is exactly one JSON object with
a sender (``user`` object), parseable times for the message and for any
embedded original, and the required fields.  Everything else is set aside with
the first reason that applies:

``bad_json``
    not exactly one JSON object (empty strings, truncated text, arrays, ...).
``no_user``
    ``user`` absent, null or not an object.  Control notices (limit, delete,
    warning) land here.
``bad_time``
    ``created_at`` of the message, or of a non-null ``retweeted_status``,
    absent or not of the form ``Day Mon dd HH:mm:ss +hhmm yyyy``.
``missing_field``
    ``id_str``, ``user.id_str``, ``user.screen_name``, or the canonical post's
    ``id_str`` or ``text`` absent.

The *canonical post* of a message is its embedded ``retweeted_status`` (one
level) when non-null, otherwise the message itself.  A retweet whose original
lacks an author is still valid; it just gives no retweet edge.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chirpcorpus.functions.schema import MESSAGE, POST_FIELD_NAMES
from chirpcorpus.functions.times import instant, wall_clock

BAD_JSON = "bad_json"
NO_USER = "no_user"
BAD_TIME = "bad_time"
MISSING_FIELD = "missing_field"


def is_one_object(value: Column) -> Column:
    """True when ``value`` is exactly one JSON object, surrounding white space allowed."""
    as_array = F.concat(F.lit("["), value, F.lit("]"))
    # A field written after the value is only reached if nothing in it ends the text early.
    followed = F.concat(F.lit('{"value":'), value, F.lit(',"after":1}'))
    after = F.from_json(followed, "after int", {"allowSingleQuotes": "false"})["after"]
    return F.coalesce(
        (value.startswith("{") | value.rlike(r"^[ \t\r\n]*\{")) & (F.json_array_length(as_array) == 1) & (after == 1),
        F.lit(False),
    )


def _odd_original(value: Column, rs: Column) -> Column:
    """Whether ``retweeted_status`` is there but not an object, so that it decoded to nothing.

    The text is searched for the name first, because reading the field parses the value again.
    """
    named = value.contains("retweeted_status") | value.contains("\\u00")
    return F.when(rs.isNull() & named, F.get_json_object(value, "$.retweeted_status").isNotNull()).otherwise(False)


def quarantine_reason(m: Column, one_object: Column, value: Column) -> Column:
    """First reason that makes the message ``m``, decoded from ``value``, unusable, or NULL."""
    rs = m["retweeted_status"]
    bad_time = wall_clock(m["created_at"]).isNull() | F.when(
        rs.isNotNull(), wall_clock(rs["created_at"]).isNull()
    ).otherwise(_odd_original(value, rs))
    missing = (
        m["id_str"].isNull()
        | m["user"]["id_str"].isNull()
        | m["user"]["screen_name"].isNull()
        | F.when(rs.isNotNull(), rs["id_str"]).otherwise(m["id_str"]).isNull()
        | F.when(rs.isNotNull(), rs["text"]).otherwise(m["text"]).isNull()
    )
    return (
        F.when(~one_object, F.lit(BAD_JSON))
        .when(m["user"].isNull(), F.lit(NO_USER))
        .when(bad_time, F.lit(BAD_TIME))
        .when(missing, F.lit(MISSING_FIELD))
    )


def decode(deliveries: DataFrame) -> DataFrame:
    """Parse each delivery once.

    Returns the delivery columns plus ``m`` (the decoded message struct, NULL
    for broken JSON) and ``reason`` (NULL for a valid message).
    """
    # The check and the parse each sit in a one-row generator: filters on its
    # output (such as "reason is null") cannot be pushed below it, so every value
    # is checked and parsed once instead of once per field that a filter reads.
    out = deliveries.select("*", F.explode(F.array(is_one_object(F.col("value")))).alias("_one"))
    message = F.when(F.col("_one"), F.from_json(F.col("value"), MESSAGE))
    out = out.select("*", F.explode(F.array(message)).alias("m"))
    return out.withColumn("reason", quarantine_reason(F.col("m"), F.col("_one"), F.col("value"))).drop("_one")


def quarantine(decoded: DataFrame) -> DataFrame:
    """Deliveries that cannot be ingested: ``seq``, ``value`` unchanged, ``reason``."""
    return decoded.where(F.col("reason").isNotNull()).select("seq", "value", "reason")


def canonical_post(m: Column) -> Column:
    """The embedded original when present, else the message's own post fields."""
    rs = m["retweeted_status"]
    own = F.struct(*[m[n].alias(n) for n in POST_FIELD_NAMES])
    return F.when(rs.isNotNull(), rs).otherwise(own)


def hashtag_texts(post: Column) -> Column:
    """Hashtag texts of a post: from ``extended_tweet.entities`` when extended."""
    ext = post["extended_tweet"]
    tags = F.when(ext.isNotNull(), ext["entities"]["hashtags"]).otherwise(
        post["entities"]["hashtags"]
    )
    return F.transform(tags, lambda t: t["text"])


def full_text(post: Column) -> Column:
    """``extended_tweet.full_text`` when the post is extended, else ``text``."""
    ext = post["extended_tweet"]
    return F.when(ext.isNotNull(), ext["full_text"]).otherwise(post["text"])


def messages(decoded: DataFrame, valid_only: bool = True) -> DataFrame:
    """Typed rows of the valid messages, one per delivery, keyed by ``seq``.

    With ``valid_only=False`` every delivery is kept, with its ``reason``, and
    the typed fields of an invalid one are whatever could be decoded.

    Outer (sender) fields: ``message_id``, ``sender_id``, ``sender_screen_name``,
    ``created_at`` (wall clock), ``created_instant``, ``source``, ``lang``,
    ``is_retweet``, ``retweeted_id``, ``retweeted_user_id``.  Canonical post
    fields: ``post`` (struct), ``post_id``, ``post_created_at``,
    ``post_instant``, ``author_id``, ``author_screen_name``, ``post_text``,
    ``post_lang``, ``full_text``, ``hashtags``.
    """
    m = F.col("m")
    rs = m["retweeted_status"]
    rows = decoded.where(F.col("reason").isNull()) if valid_only else decoded
    base = rows.select(
        "seq",
        "landed_at",
        *([] if valid_only else ["reason", "value"]),
        m["id_str"].alias("message_id"),
        m["user"]["id_str"].alias("sender_id"),
        m["user"]["screen_name"].alias("sender_screen_name"),
        wall_clock(m["created_at"]).alias("created_at"),
        instant(m["created_at"]).alias("created_instant"),
        m["source"].alias("source"),
        m["lang"].alias("lang"),
        rs.isNotNull().alias("is_retweet"),
        rs["id_str"].alias("retweeted_id"),
        rs["user"]["id_str"].alias("retweeted_user_id"),
        canonical_post(m).alias("post"),
    )
    p = F.col("post")
    return base.withColumns(
        {
            "post_id": p["id_str"],
            "post_created_at": wall_clock(p["created_at"]),
            "post_instant": instant(p["created_at"]),
            "author_id": p["user"]["id_str"],
            "author_screen_name": p["user"]["screen_name"],
            "post_text": p["text"],
            "post_lang": p["lang"],
            "full_text": full_text(p),
            "hashtags": hashtag_texts(p),
        }
    )


def decode_messages(deliveries: DataFrame) -> DataFrame:
    """Shorthand for ``messages(decode(deliveries))``."""
    return messages(decode(deliveries))


def payload_of_post(value: Column, is_retweet: Column) -> Column:
    """Raw JSON of the canonical post: the embedded original or the whole value."""
    return F.when(is_retweet, F.get_json_object(value, "$.retweeted_status")).otherwise(
        F.trim(value)
    )


def as_variant(payload: Column) -> Column:
    """A JSON text as a variant, whose fields are read by path without parsing the text again.

    JSON that no variant can hold, such as an object that names a field twice, is kept as a string in the variant.
    """
    return F.coalesce(F.try_parse_json(payload), payload.cast("variant"))

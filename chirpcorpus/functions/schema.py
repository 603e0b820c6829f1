"""Spark schema of a stream message.

Only fields that some job reads are declared; everything else stays in the raw
JSON string, which the corpus keeps as ``payload``.  Every field is nullable and
an explicit JSON ``null`` decodes to NULL, so "null" and "absent" are the same.
"""

from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType


def _s(name):
    return StructField(name, StringType(), True)


USER = StructType([_s("id_str"), _s("screen_name")])

ENTITIES = StructType(
    [
        StructField("hashtags", ArrayType(StructType([_s("text")])), True),
        StructField("urls", ArrayType(StructType([_s("url"), _s("expanded_url")])), True),
        StructField("media", ArrayType(StructType([_s("type"), _s("media_url")])), True),
    ]
)

EXTENDED = StructType(
    [
        _s("full_text"),
        StructField("entities", ENTITIES, True),
        StructField("extended_entities", ENTITIES, True),
    ]
)

#: Fields shared by a message and the original it embeds.
POST_FIELDS = [
    _s("id_str"),
    _s("created_at"),
    _s("text"),
    _s("lang"),
    _s("source"),
    StructField("user", USER, True),
    StructField("entities", ENTITIES, True),
    StructField("extended_entities", ENTITIES, True),
    StructField("extended_tweet", EXTENDED, True),
    # Anything but an integer in their place reads as null.
    StructField("retweet_count", LongType(), True),
    StructField("favorite_count", LongType(), True),
]

POST = StructType(POST_FIELDS)

DELETE = StructType(
    [StructField("status", StructType([_s("id_str"), _s("user_id_str")]), True)]
)

#: A delivered message: a post, optionally wrapping one retweeted original.
MESSAGE = StructType(
    POST_FIELDS
    + [
        StructField("retweeted_status", POST, True),
        StructField("delete", DELETE, True),
    ]
)

POST_FIELD_NAMES = [f.name for f in POST_FIELDS]

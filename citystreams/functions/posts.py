"""Reduction of post messages to the eight-field post record.

Every field starts from the marker ``"Unknown"`` and is set only when the
message carries it.  Ids and counts are written as digits, with ``"-1"`` for
an absent number; the position is (latitude, longitude) text; place, creation
time and repost count are copied as JSON text, so strings keep their quotes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citystreams import schemas
from citystreams.functions import json_fields as J

UNKNOWN = "Unknown"
RECORD_KEY = ["kafka_partition", "kafka_offset"]

# HTML entities that post texts carry, in the order they are undone: "&amp;"
# goes last so that "&amp;lt;" becomes "&lt;" and not "<".
HTML_ENTITIES = [("&lt;", "<"), ("&gt;", ">"), ("&quot;", '"'), ("&amp;", "&")]


def unescape_html(text: Column) -> Column:
    for entity, char in HTML_ENTITIES:
        text = F.replace(text, F.lit(entity), F.lit(char))
    return text


def digits_or_minus_one(v: Column, path: str) -> Column:
    return F.coalesce(J.scalar_text(v, path), F.lit("-1"))


def coordinate_text(v: Column, index: int) -> Column:
    """Shortest decimal text of coordinates.coordinates[index], else Unknown."""
    value = F.try_variant_get(v, f"$.coordinates.coordinates[{index}]", "double")
    return F.coalesce(J.plain_decimal(value), F.lit(UNKNOWN))


def position(v: Column) -> tuple[Column, Column]:
    """(Xcoord, Ycoord): latitude is the second list entry, longitude the first."""
    return coordinate_text(v, 1).alias("Xcoord"), coordinate_text(v, 0).alias("Ycoord")


def author(v: Column) -> Column:
    """The six author fields; all Unknown only when ``user`` is absent or null."""
    user = J.node(v, "$.user")
    known = F.struct(
        digits_or_minus_one(v, "$.user.id").alias("id_str"),
        digits_or_minus_one(v, "$.user.followers_count").alias("followers_count"),
        digits_or_minus_one(v, "$.user.friends_count").alias("friends_count"),
        J.text(v, "$.user.lang").alias("lang"),
        J.text(v, "$.user.location").alias("location"),
        J.text(v, "$.user.screen_name").alias("screenName"),
    )
    unknown = F.struct(*[F.lit(UNKNOWN).alias(n) for n in schemas.POST_USER_FIELDS])
    return F.when(J.is_null_or_absent(user), unknown).otherwise(known)


def json_copies(v: Column) -> tuple[Column, Column, Column]:
    """(place, createdAt, retweeted) as JSON text, Unknown when absent or null."""
    return (J.json_text(J.node(v, "$.place.fullName")).alias("place"),
            J.json_text(J.node(v, "$.createdAt")).alias("createdAt"),
            J.json_text(J.node(v, "$.retweetCount")).alias("retweeted"))


def checked_posts(messages: DataFrame) -> DataFrame:
    """Every post record with its reduced fields and a rejection ``reason``.

    Only a value that is not one JSON object is refused.
    """
    parsed = J.parsed_once(messages, "value", [*RECORD_KEY, "value", "arrival_ts"])
    v = F.col("_v")
    reason = (F.when(F.col("value").isNull(), F.lit("null value"))
              .when(v.isNull(), F.lit("not valid JSON"))
              .when(~J.is_object(v), F.lit("not a JSON object")))
    x, y = position(v)
    place, created, retweeted = json_copies(v)
    return parsed.select(
        *RECORD_KEY, "value", "arrival_ts", reason.alias("reason"),
        digits_or_minus_one(v, "$.id").alias("id_str"),
        created, x, y, place,
        F.coalesce(unescape_html(J.text(v, "$.text")), F.lit(UNKNOWN)).alias("text"),
        author(v).alias("user"),
        retweeted,
    )


def post_records(messages: DataFrame) -> DataFrame:
    """Accepted posts keyed by (kafka_partition, kafka_offset)."""
    return (checked_posts(messages).where(F.col("reason").isNull())
            .select(*RECORD_KEY, *schemas.POST_OUTPUT_FIELDS, "arrival_ts"))


def decode_tweet(messages: DataFrame) -> DataFrame:
    return post_records(messages).select(*schemas.POST_OUTPUT_FIELDS, "arrival_ts")


def post_rejects(messages: DataFrame) -> DataFrame:
    return (checked_posts(messages).where(F.col("reason").isNotNull())
            .select(F.lit(schemas.POST_TOPIC).alias("feed"), *RECORD_KEY, "value",
                    "reason", "arrival_ts"))


def tweet_position(messages: DataFrame) -> DataFrame:
    return post_records(messages).select(*RECORD_KEY, "id_str", "Xcoord", "Ycoord")


def tweet_author(messages: DataFrame) -> DataFrame:
    return post_records(messages).select(*RECORD_KEY, "user.*")


def tweet_json_fields(messages: DataFrame) -> DataFrame:
    return post_records(messages).select(*RECORD_KEY, "place", "createdAt", "retweeted")

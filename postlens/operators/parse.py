"""Parsing raw feed messages into typed posts, and setting malformed ones aside.

A message is accepted when it starts (after JSON whitespace) with one
complete, valid JSON object whose top-level ``user`` is an object or null.
Everything after that first object is ignored. Anything else (empty values,
``null``, arrays, numbers, strings, truncated objects, unquoted keys, a byte
order mark, a ``user`` of another type) is malformed.

Parsing uses ``from_json`` with an explicit schema and a corrupt-record
column; nothing is inferred. Leaves that only some queries need are declared
as strings (a string leaf accepts any JSON value), so the wider schema never
changes which messages are accepted. Nested objects that are read as text are
parsed again, on their own, only by the operators that need them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from postlens.functions.json import text_before_parsing
from postlens.functions.time import parse_epoch_ms_text

_BAD = "_corrupt"
POSITION = ["feed_partition", "feed_offset"]

_S = T.StringType()

# The default post schema: id, text, the author (id and declared language)
# and the event time.
_CORE_USER = T.StructType([T.StructField("id", _S), T.StructField("lang", _S)])
CORE_SCHEMA = T.StructType(
    [
        T.StructField("id", _S),
        T.StructField("text", _S),
        T.StructField("user", _CORE_USER),
        T.StructField("timestamp_ms", _S),
        T.StructField(_BAD, _S),
    ]
)

# The wider payload. Every added leaf is a string, so acceptance is unchanged.
_WIDE_USER = T.StructType(
    [
        T.StructField("id", _S),
        T.StructField("lang", _S),
        T.StructField("screen_name", _S),
        T.StructField("name", _S),
        T.StructField("followers_count", _S),
        T.StructField("verified", _S),
    ]
)
WIDE_SCHEMA = T.StructType(
    [
        T.StructField("id", _S),
        T.StructField("id_str", _S),
        T.StructField("created_at", _S),
        T.StructField("text", _S),
        T.StructField("user", _WIDE_USER),
        T.StructField("timestamp_ms", _S),
        T.StructField("lang", _S),
        T.StructField("in_reply_to_status_id_str", _S),
        T.StructField("in_reply_to_user_id", _S),
        T.StructField("retweeted_status", _S),
        T.StructField("entities", _S),
        T.StructField("delete", _S),
        T.StructField(_BAD, _S),
    ]
)

# Schemas for nested objects that the wide parse keeps as JSON text.
ENTITIES_SCHEMA = T.StructType(
    [
        T.StructField("hashtags", T.ArrayType(T.StructType([T.StructField("text", _S)]))),
        T.StructField("user_mentions", T.ArrayType(T.StructType([T.StructField("id", _S)]))),
    ]
)
REPOST_SCHEMA = T.StructType(
    [
        T.StructField("id_str", _S),
        T.StructField("user", T.StructType([T.StructField("id", _S)])),
    ]
)
DELETE_SCHEMA = T.StructType(
    [
        T.StructField(
            "status",
            T.StructType(
                [T.StructField("id", _S), T.StructField("id_str", _S), T.StructField("user_id", _S)]
            ),
        )
    ]
)

POST_COLUMNS = ["feed_partition", "feed_offset", "id", "text", "user_id", "lang", "ts"]
MALFORMED_COLUMNS = ["feed_partition", "feed_offset", "arrival_ts", "value"]


def whole_number(c: Column) -> Column:
    """A text holding a whole decimal integer, as a 64-bit integer; else null."""
    return F.when(c.rlike(r"^-?[0-9]+\z"), c.try_cast("bigint"))


def from_message(schema: T.StructType) -> Column:
    """``value`` parsed by ``schema``; what does not fit is in its last field."""
    options = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": _BAD, "allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    return F.from_json(F.col("value"), schema, options)


def holds_post(parsed: Column) -> Column:
    """Whether ``from_message`` found a well-formed message."""
    return parsed.isNotNull() & parsed.getField(_BAD).isNull()


def parse_messages(raw: DataFrame, wide: bool = False) -> DataFrame:
    """Parse every raw message once, keeping the raw columns beside the result.

    Returns the raw columns plus ``_msg`` (the parsed struct, or null) and
    ``_accepted``. The one-element ``explode`` is a deliberate optimizer
    barrier: without it, filters on parsed fields are pushed below the
    projection and each one re-runs ``from_json`` on the raw text.
    """
    parsed = from_message(WIDE_SCHEMA if wide else CORE_SCHEMA)
    keep = [c for c in raw.columns if c != "msg_key"]
    out = raw.select(*keep, F.explode(F.array(parsed)).alias("_msg"))
    return out.withColumn("_accepted", holds_post(F.col("_msg")))


def _post_projection(extra: list[Column]) -> list[Column]:
    m = "_msg"
    return [
        F.col("feed_partition"),
        F.col("feed_offset"),
        F.col(f"{m}.id").alias("id"),
        text_before_parsing(F.col(f"{m}.text"), F.col("value")).alias("text"),
        F.col(f"{m}.user.id").alias("user_id"),
        F.when(F.col(f"{m}.user").isNull(), F.lit("unknown"))
        .otherwise(F.col(f"{m}.user.lang"))
        .alias("lang"),
        parse_epoch_ms_text(F.col(f"{m}.timestamp_ms")).alias("ts"),
        *extra,
    ]


def accepted_posts(raw: DataFrame, wide: bool = False, keep_arrival: bool = True) -> DataFrame:
    """Typed posts for every accepted raw row, repeats kept.

    Columns: feed_partition, feed_offset, id, text, user_id, lang, ts, plus
    arrival_ts (unless ``keep_arrival`` is off) and, with ``wide``, the extra
    payload fields: id_str, created_at, post_lang, author_id, screen_name,
    name, followers_count, verified, reply_to_id, reply_to_user_id, and the
    JSON text of retweeted_status, entities and delete.

    ``lang`` is the author's declared language: 'unknown' when the message
    has no ``user``, otherwise ``user.lang`` exactly as written (null when
    absent). ``ts`` is ``timestamp_ms`` in epoch milliseconds when it is a
    string of digits, else null.
    """
    parsed = parse_messages(raw, wide=wide).filter(F.col("_accepted"))
    extra: list[Column] = []
    if keep_arrival:
        extra.append(F.col("arrival_ts"))
    if wide:
        m = "_msg"
        extra += [
            F.col(f"{m}.id_str").alias("id_str"),
            F.col(f"{m}.created_at").alias("created_at"),
            F.col(f"{m}.lang").alias("post_lang"),
            whole_number(F.col(f"{m}.user.id")).alias("author_id"),
            F.col(f"{m}.user.screen_name").alias("screen_name"),
            F.col(f"{m}.user.name").alias("name"),
            whole_number(F.col(f"{m}.user.followers_count")).alias("followers_count"),
            F.when(F.col(f"{m}.user.verified") == "true", F.lit(True))
            .when(F.col(f"{m}.user.verified") == "false", F.lit(False))
            .alias("verified"),
            F.col(f"{m}.user").isNotNull().alias("has_user"),
            F.col(f"{m}.in_reply_to_status_id_str").alias("reply_to_id"),
            whole_number(F.col(f"{m}.in_reply_to_user_id")).alias("reply_to_user_id"),
            F.col(f"{m}.retweeted_status").alias("retweeted_json"),
            F.col(f"{m}.entities").alias("entities_json"),
            F.col(f"{m}.delete").alias("delete_json"),
        ]
    return parsed.select(*_post_projection(extra))


def parse_posts(raw: DataFrame) -> DataFrame:
    """The default typed post per accepted raw row (see ``accepted_posts``)."""
    return accepted_posts(raw, keep_arrival=False).select(*POST_COLUMNS)


def malformed_messages(raw: DataFrame) -> DataFrame:
    """Raw rows that cannot be parsed, with their position and text unchanged."""
    return (
        parse_messages(raw)
        .filter(~F.col("_accepted"))
        .select(*MALFORMED_COLUMNS)
    )


def parsed_rows(raw: DataFrame) -> DataFrame:
    """Every raw row after one parse: its post fields, ``accepted``, and ``value`` if it was refused."""
    parsed = parse_messages(raw)
    fields = _post_projection([F.col("arrival_ts"), F.col("_accepted").alias("accepted")])
    return parsed.select(*fields, F.when(~F.col("_accepted"), F.col("value")).alias("value"))


def author_language(posts: DataFrame) -> DataFrame:
    """Position and author language of each accepted message."""
    return posts.select("feed_partition", "feed_offset", "lang")


def hashtags(entities_json: Column) -> Column:
    """Hashtag texts in order as written; null when entities or hashtags is absent."""
    ent = F.from_json(entities_json, ENTITIES_SCHEMA)
    return F.transform(ent.getField("hashtags"), lambda h: h.getField("text"))


def mention_ids(entities_json: Column) -> Column:
    """Ids of mentioned authors, in order, as 64-bit integers (null elements kept)."""
    ent = F.from_json(entities_json, ENTITIES_SCHEMA)
    return F.transform(ent.getField("user_mentions"), lambda m: whole_number(m.getField("id")))


def repost_fields(retweeted_json: Column) -> Column:
    """The reposted original: struct<id_str, user.id> parsed from its JSON text."""
    return F.from_json(retweeted_json, REPOST_SCHEMA)


def delete_status(delete_json: Column) -> Column:
    """The ``status`` object of a delete notice, or null."""
    return F.from_json(delete_json, DELETE_SCHEMA).getField("status")

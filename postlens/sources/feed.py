"""Readers for the landed feed, the post archive and the subscription lists.

Every reader passes an explicit schema, so nothing is inferred and a scan
reads only the columns a query uses (Parquet column pruning and filter
pushdown stay available to Catalyst).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

FEED_TABLE = "raw_messages"
ARCHIVE_TABLE = "post_archive"
SUBSCRIPTIONS_TABLE = "subscriptions"

# One raw feed message per row, as landed from a message topic.
RAW_SCHEMA = T.StructType(
    [
        T.StructField("feed_partition", T.IntegerType()),
        T.StructField("feed_offset", T.LongType()),
        T.StructField("arrival_ts", T.TimestampType()),
        T.StructField("msg_key", T.StringType()),
        T.StructField("value", T.StringType()),
    ]
)

_USER_AT_POSTING = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("id_str", T.StringType()),
        T.StructField("screen_name", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("verified", T.BooleanType()),
        T.StructField("followers_count", T.LongType()),
        T.StructField("friends_count", T.LongType()),
        T.StructField("created_at", T.StringType()),
        T.StructField("lang", T.StringType()),
    ]
)

_TAG = T.StructType([T.StructField("text", T.StringType()), T.StructField("indices", T.ArrayType(T.IntegerType()))])
_MENTION = T.StructType(
    [
        T.StructField("screen_name", T.StringType()),
        T.StructField("id", T.LongType()),
        T.StructField("indices", T.ArrayType(T.IntegerType())),
    ]
)
_URL = T.StructType([T.StructField("url", T.StringType()), T.StructField("expanded_url", T.StringType())])

# Typed posts landed from earlier dumps.
ARCHIVE_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("id_str", T.StringType()),
        T.StructField("created_at", T.StringType()),
        T.StructField("timestamp_ms", T.StringType()),
        T.StructField("text", T.StringType()),
        T.StructField("source", T.StringType()),
        T.StructField("truncated", T.BooleanType()),
        T.StructField("in_reply_to_status_id", T.LongType()),
        T.StructField("in_reply_to_user_id", T.LongType()),
        T.StructField("user", _USER_AT_POSTING),
        T.StructField(
            "retweeted_status",
            T.StructType(
                [
                    T.StructField("id", T.LongType()),
                    T.StructField("id_str", T.StringType()),
                    T.StructField("text", T.StringType()),
                    T.StructField(
                        "user",
                        T.StructType(
                            [
                                T.StructField("id", T.LongType()),
                                T.StructField("screen_name", T.StringType()),
                                T.StructField("lang", T.StringType()),
                            ]
                        ),
                    ),
                    T.StructField("retweet_count", T.LongType()),
                    T.StructField("favorite_count", T.LongType()),
                ]
            ),
        ),
        T.StructField("is_quote_status", T.BooleanType()),
        T.StructField("retweet_count", T.LongType()),
        T.StructField("favorite_count", T.LongType()),
        T.StructField(
            "entities",
            T.StructType(
                [
                    T.StructField("hashtags", T.ArrayType(_TAG)),
                    T.StructField("user_mentions", T.ArrayType(_MENTION)),
                    T.StructField("urls", T.ArrayType(_URL)),
                ]
            ),
        ),
        T.StructField("filter_level", T.StringType()),
        T.StructField("lang", T.StringType()),
        T.StructField("landed_at", T.TimestampType()),
    ]
)

# Follow and track lists that select what the feed carries.
SUBSCRIPTIONS_SCHEMA = T.StructType(
    [
        T.StructField("sub_id", T.LongType()),
        T.StructField("sub_name", T.StringType()),
        T.StructField("follow", T.ArrayType(T.LongType())),
        T.StructField("track", T.ArrayType(T.StringType())),
        T.StructField("updated_at", T.TimestampType()),
    ]
)


def table_path(data_dir: str, name: str) -> str:
    """Location of a named Parquet table inside a data folder."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_feed(spark: SparkSession, path: str) -> DataFrame:
    """The landed feed as a batch: one row per raw message, unchanged."""
    return spark.read.schema(RAW_SCHEMA).parquet(path)


def _stream_pattern(path: str) -> str:
    # The file stream source wants a folder or a glob; a single landed file is
    # turned into a glob that matches exactly that file.
    if path.endswith(".parquet") and not path.endswith("/"):
        folder, name = os.path.split(path)
        return f"{folder}/[{name[0]}]{name[1:]}"
    return path


def read_feed_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The landed feed as a stream of new Parquet files under ``path``.

    The file source is replayable, so a restarted query resumes from its
    checkpoint without losing or repeating files.
    """
    reader = spark.readStream.schema(RAW_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(_stream_pattern(path))


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """The typed post archive."""
    return spark.read.schema(ARCHIVE_SCHEMA).parquet(path)


def read_subscriptions(spark: SparkSession, path: str) -> DataFrame:
    """The stored follow and track lists."""
    return spark.read.schema(SUBSCRIPTIONS_SCHEMA).parquet(path)

"""Shared inputs for the jobs: the feed, its parsed posts, English posts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from postlens.operators.parse import accepted_posts
from postlens.operators.words import english_posts
from postlens.sources.feed import (
    ARCHIVE_TABLE,
    FEED_TABLE,
    SUBSCRIPTIONS_TABLE,
    read_archive,
    read_feed,
    read_subscriptions,
    table_path,
)


def feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_feed(spark, table_path(data_dir, FEED_TABLE))


def posts(spark: SparkSession, data_dir: str, wide: bool = False) -> DataFrame:
    """Accepted posts of the feed, with arrival time (and the wide fields if asked)."""
    return accepted_posts(feed(spark, data_dir), wide=wide)


def english(spark: SparkSession, data_dir: str) -> DataFrame:
    return english_posts(posts(spark, data_dir))


def archive(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_archive(spark, table_path(data_dir, ARCHIVE_TABLE))


def subscriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_subscriptions(spark, table_path(data_dir, SUBSCRIPTIONS_TABLE))

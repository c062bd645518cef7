"""Alerts for hashtags that suddenly become far more frequent than just before."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postlens.functions.time import bucket_start
from postlens.operators.parse import MALFORMED_COLUMNS, accepted_posts, hashtags, malformed_messages
from postlens.sources.feed import read_feed_stream
from postlens.sources.sinks import write_batch
from postlens.streaming import tallies as T
from postlens.streaming.runner import finish, start_batches

WINDOW_MS, BEFORE = 10_000, 10


def tag_tallies(posts: DataFrame) -> DataFrame:
    """Posts per hashtag and window of arrival, each tag once a post; the item null counts all posts."""
    tags = F.filter(F.array_distinct(F.transform(hashtags(F.col("entities_json")), F.lower)), lambda t: t.isNotNull())
    items = F.concat(F.array(F.lit(None).cast("string")), F.coalesce(tags, F.array().cast("array<string>")))
    start = bucket_start(F.unix_millis("arrival_ts"), WINDOW_MS)
    found = posts.where("arrival_ts IS NOT NULL").select(F.lit("hashtags").alias("analysis"), start.alias("window_start"), F.explode(items).alias("item"))
    return found.groupBy(*T.ITEM).agg(F.count("*").alias("n"))


def bursts(counts: DataFrame, first: Column, least: int = 10, factor: float = 3) -> DataFrame:
    """Windows in which a tag is counted more than ``least`` times and ``factor`` times its usual number.

    Usual is the mean of the ten windows before, or of those since ``first`` if these are
    fewer; a window without the tag counts as 0.
    """
    before = Window.partitionBy("item").orderBy("window_start").rangeBetween(-BEFORE * WINDOW_MS, -1)
    windows = F.least(F.lit(BEFORE), (F.col("window_start") - first) / WINDOW_MS)
    usual = F.try_divide(F.coalesce(F.sum("n").over(before), F.lit(0)), windows)
    rows = counts.where("item IS NOT NULL").select("window_start", F.col("item").alias("tag"), "n", usual.alias("usual_n"))
    return rows.where((F.col("n") > least) & (F.col("n") > factor * F.col("usual_n")))


class _Alerts:
    """Counts each micro-batch and raises alerts for the windows that it may have changed."""

    def __init__(self, base: str, least: int, factor: float):
        self.base, self.limits = base, (least, factor)
        self.first: int | None = None

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark, folder = batch.sparkSession, f"{self.base}/tallies"
        if self.first is None:
            self.first = T.stored(spark, folder).agg(F.min("window_start")).first()[0]
        T.store(tag_tallies(accepted_posts(batch, wide=True)), batch_id, folder)
        write_batch(malformed_messages(batch).select(*MALFORMED_COLUMNS), f"{self.base}/quarantine", batch_id)
        stored = T.stored(spark, folder)
        low, high = stored.where(F.col("_batch") == batch_id).agg(F.min("window_start"), F.max("window_start")).first()
        if low is None:
            return
        self.first = low if self.first is None else min(low, self.first)
        span = BEFORE * WINDOW_MS
        near = stored.where(F.col("segment").between(low - span - T.SEGMENT_MS, high + span))
        found = bursts(T.summed(near.drop("segment")), F.lit(self.first), *self.limits)
        write_batch(found.where(F.col("window_start").between(low, high + span)), f"{self.base}/alerts", batch_id)


def hashtag_bursts(
    spark: SparkSession, feed_path: str, base: str, every: str | None = None, stopped: Callable[[], bool] | None = None,
    least: int = 10, factor: float = 3, max_files_per_batch: int | None = None,
) -> DataFrame:
    """Watch the feed for hashtags that burst out, and return all alerts: window_start, tag, n, usual_n.

    Each batch writes the alerts of the windows that it touches under ``base``/alerts. Late
    messages can change a window, so the result counts every window anew from the stored
    tallies. With ``every`` the job runs at that pace until ``stopped()``; without, to the end
    of the present input. A later run on the same ``base`` goes on where it stopped.
    """
    feed = read_feed_stream(spark, feed_path, max_files_per_batch)
    finish(start_batches(feed, _Alerts(base, least, factor), f"{base}/_chk/bursts", every), stopped)
    counts = T.summed(T.stored(spark, f"{base}/tallies").drop("segment"))
    first = counts.agg(F.min("window_start")).first()[0]
    return bursts(counts, F.lit(first).cast("long"), least, factor)

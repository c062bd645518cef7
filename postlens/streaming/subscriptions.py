"""The live feed as each stored subscription sees it, while the subscriptions change.

Follow and track lists are read again for every micro-batch, so a change applies without a
restart. The lists' table keeps earlier lists beside later ones, and a message meets those
in force when it arrived, wherever batches begin.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from postlens.operators.filters import subscription_matches
from postlens.operators.parse import MALFORMED_COLUMNS, parsed_rows
from postlens.plans.feed import post_lines
from postlens.sources.feed import read_feed_stream, read_subscriptions
from postlens.sources.sinks import write_batch
from postlens.streaming import tallies as T
from postlens.streaming.runner import finish, start_batches

MATCHED = ["feed_partition", "feed_offset", "arrival_ts", "id", "lang", "text"]


def lists_over_time(subscriptions: DataFrame) -> DataFrame:
    """Each subscription's lists with the time they are in force: from ``updated_at`` to the next change.

    The first lists of a subscription also hold for everything before.
    """
    changes = Window.partitionBy("sub_id").orderBy("updated_at")
    since = F.when(F.lag("updated_at").over(changes).isNotNull(), F.col("updated_at"))
    return subscriptions.select("sub_id", "follow", "track", since.alias("since"), F.lead("updated_at").over(changes).alias("until"))


def matches_when_arrived(posts: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """The posts of each subscription by the lists in force at their arrival: sub_id and MATCHED."""
    versions = lists_over_time(subscriptions).withColumn("sub_id", F.struct("sub_id", "since", "until"))
    arrival, since, until = F.col("arrival_ts"), F.col("sub_id.since"), F.col("sub_id.until")
    in_force = (since.isNull() | (arrival >= since)) & (until.isNull() | (arrival < until))
    return subscription_matches(posts, versions, MATCHED).where(in_force).select("sub_id.sub_id", *MATCHED)


def _handler(lists: str, base: str) -> Callable[[DataFrame, int], None]:
    def handle(batch: DataFrame, batch_id: int) -> None:
        spark, accepted = batch.sparkSession, Observation()
        rows = parsed_rows(batch).observe(accepted, F.count_if("accepted").alias("n")).persist()
        own = matches_when_arrived(rows.where("accepted"), read_subscriptions(spark, lists)).persist()
        T.store(T.tally(own, ("sub_id",)), batch_id, f"{base}/tallies")
        write_batch(post_lines(own, ("sub_id",)), f"{base}/lines", batch_id, "text", ["sub_id"])
        write_batch(rows.where("NOT accepted").select(*MALFORMED_COLUMNS), f"{base}/quarantine", batch_id)
        # The rows were counted while they were read for the tallies.
        counted = spark.range(1).select(F.lit(batch_id).cast("long").alias("batch_id"), F.lit(accepted.get["n"]).alias("n"))
        write_batch(counted, f"{base}/batches", batch_id)
        own.unpersist()
        rows.unpersist()

    return handle


def live_subscriptions(
    spark: SparkSession, feed_path: str, lists: str, base: str, every: str | None = None,
    stopped: Callable[[], bool] | None = None, max_files_per_batch: int | None = None,
) -> DataFrame:
    """Select each subscription's messages from the feed and keep its analyses current.

    ``lists`` is a subscriptions table that may hold several rows for one subscription, with
    the times of its changes in ``updated_at``; rows added while the job runs apply from the
    next batch. Under ``base`` the job writes every subscription's messages as
    ``<id> - <text>`` lines, the malformed messages, and each batch's count of accepted ones.
    With ``every`` it runs at that pace until ``stopped()``; without, to the end of the
    present input. A later run on the same ``base`` goes on where it stopped.
    """
    feed = read_feed_stream(spark, feed_path, max_files_per_batch)
    finish(start_batches(feed, _handler(lists, base), f"{base}/_chk/subscriptions", every), stopped)
    return analyses(spark, base)


def analyses(spark: SparkSession, base: str) -> DataFrame:
    """Every subscription's four analyses: sub_id, analysis, window_start, item, n, avg_words.

    ``messages`` and ``average`` have a row for every window from the first to the last.
    """
    summed = T.summed(T.stored(spark, f"{base}/tallies", "sub_id long").drop("segment"))
    mean = F.lit(None).cast("double").alias("avg_words")
    result = T.reported(summed).select("sub_id", "analysis", "window_start", "item", "n", mean)
    every_window = T.totals(summed.where(F.col("analysis").isin("messages", "average")))
    step = F.lit(T.WINDOWS_MS["messages"])
    spans = every_window.groupBy("sub_id", "analysis").agg(F.min("window_start").alias("low"), F.max("window_start").alias("high"))
    grid = spans.select("sub_id", "analysis", F.explode(F.sequence("low", "high", step)).alias("window_start"))
    filled = grid.join(every_window, ["sub_id", "analysis", "window_start"], "left")
    return result.unionByName(
        filled.select(
            "sub_id", "analysis", "window_start", F.lit(None).cast("string").alias("item"),
            F.coalesce("n_posts", F.lit(0)).cast("long").alias("n"), (F.col("total_words") / F.col("n_posts")).alias("avg_words"),
        )
    )

"""Running a user's own analysis over parsed posts, in batch or as a stream.

An analysis is any function from a posts DataFrame to a DataFrame, built
from DataFrame operations. The same function runs over the parsed feed
(batch or streaming) or over the archive in the same post shape.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.functions.time import HOUR_MS, bucket_start
from postlens.operators.parse import accepted_posts, whole_number
from postlens.plans.archive import latest_posts
from postlens.plans.common import archive, posts
from postlens.sources.feed import FEED_TABLE, read_feed_stream, table_path
from postlens.sources.sinks import new_output_dir
from postlens.streaming.runner import run_to_end

Analysis = Callable[[DataFrame], DataFrame]


def hourly_overview(p: DataFrame) -> DataFrame:
    """Example analysis: per event hour, posts, reposts and distinct authors."""
    rows = p.filter(F.col("ts").isNotNull()).select(
        bucket_start("ts", HOUR_MS).alias("hour_start"),
        F.col("text").startswith("RT @").alias("is_repost"),
        whole_number(F.col("user_id")).alias("author_id"),
    )
    per_author = rows.groupBy("hour_start", "author_id").agg(
        F.count(F.lit(1)).alias("n"), F.count(F.when(F.col("is_repost"), 1)).alias("r")
    )
    return per_author.groupBy("hour_start").agg(
        F.sum("n").alias("n_posts"), F.sum("r").alias("n_reposts"), F.count("author_id").alias("n_authors")
    )


def run_analysis(
    spark: SparkSession,
    data_dir: str,
    fn: Analysis,
    source: str = "feed",
    streaming: bool = False,
    out_dir: str | None = None,
    output_mode: str = "append",
) -> DataFrame:
    """Apply ``fn`` to the parsed feed or the archive and return its result.

    With ``streaming`` the feed is read as a stream, ``fn`` must be valid for
    ``output_mode``, and the result is written to a checkpointed file sink
    under ``out_dir`` (rerunning with the same folder resumes).
    """
    if source == "archive":
        if streaming:
            raise ValueError("the archive is a static table; run it in batch")
        return fn(latest_posts(archive(spark, data_dir)))
    if source != "feed":
        raise ValueError(f"unknown source {source!r}")
    if not streaming:
        return fn(posts(spark, data_dir))
    base = out_dir or new_output_dir(spark, "custom_analysis")
    stream = accepted_posts(read_feed_stream(spark, table_path(data_dir, FEED_TABLE)))
    run_to_end(fn(stream), "parquet", f"{base}/result", f"{base}/_chk/result", mode=output_mode)
    return spark.read.parquet(f"{base}/result")


def custom_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """The example analysis (hourly overview) run over the parsed feed."""
    return run_analysis(spark, data_dir, hourly_overview)

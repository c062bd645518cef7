"""Streaming jobs over the landed feed, each resumable from its base folder.

Each job takes the feed location and a base folder for its outputs and
checkpoints. Calling it again with the same base resumes from the
checkpoint: files already processed are not read again and output already
committed is not written again. The ``*_job(spark, data_dir)`` functions run
a job once over a table folder, close its windows and return the result.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.functions.time import bucket_start
from postlens.operators import words as W
from postlens.operators.dedup import first_arrival_per_id
from postlens.operators.parse import MALFORMED_COLUMNS, accepted_posts, malformed_messages, parsed_rows
from postlens.operators.positions import merged_ranges, outside, position_ranges
from postlens.operators.windows import fill_intervals
from postlens.plans.feed import post_lines
from postlens.sources.feed import FEED_TABLE, read_feed_stream, table_path
from postlens.sources.sinks import new_output_dir, read_batches, stage, write_batch
from postlens.streaming.bursts import hashtag_bursts
from postlens.streaming.reports import text_reports
from postlens.streaming.runner import (
    close_windows,
    control_stream,
    ensure_control,
    ensure_folder,
    run_batches_to_end,
    run_to_end,
    summed_batches,
    with_marker,
)

# Event-clock windows accept rows up to this far behind the newest event.
EVENT_DELAY = "2 minutes"
POSITION = ["feed_partition", "feed_offset"]
LANDED = ["feed_partition", "feed_offset", "arrival_ts", "id", "user_id", "lang", "text", "ts"]


def _feed_stream(spark: SparkSession, feed_path: str) -> DataFrame:
    return read_feed_stream(spark, feed_path)


# --- row-by-row jobs -----------------------------------------------------


def post_dump_stream(spark: SparkSession, feed_path: str, base: str) -> DataFrame:
    """Append '<id> - <text>' lines for accepted messages, as a table and as UTF-8 text; set others aside."""

    def write(batch: DataFrame, batch_id: int) -> None:
        rows = parsed_rows(batch).persist()
        lines = post_lines(rows.where("accepted"))
        write_batch(lines, f"{base}/lines", batch_id)
        write_batch(lines.select("line"), f"{base}/text", batch_id, "text")
        write_batch(rows.where("NOT accepted").select(*MALFORMED_COLUMNS), f"{base}/quarantine", batch_id)
        rows.unpersist()

    run_batches_to_end(_feed_stream(spark, feed_path), write, f"{base}/_chk/lines", mode="append")
    return read_batches(spark, f"{base}/lines", schema="feed_partition int, feed_offset long, line string")


def malformed_messages_stream(spark: SparkSession, feed_path: str, base: str) -> DataFrame:
    """Continuously quarantine unparsable messages with their position and raw text."""
    bad = malformed_messages(_feed_stream(spark, feed_path))
    run_to_end(bad, "parquet", f"{base}/quarantine", f"{base}/_chk/quarantine")
    return spark.read.parquet(f"{base}/quarantine")


class _Landing:
    """Adds each micro-batch's new positions to the posts and the quarantine."""

    def __init__(self, posts: str, quarantine: str):
        self.folders = {posts: LANDED, quarantine: MALFORMED_COLUMNS}
        self.landed: DataFrame | None = None

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        if self.landed is None:
            # What an earlier run has landed, a batch that was cut off included, is read once.
            self.landed = stage(merged_ranges(reduce(DataFrame.unionByName, (position_ranges(self.table(batch, f)) for f in self.folders))), "landed")
        rows = outside(parsed_rows(batch).dropDuplicates(POSITION), self.landed).persist()
        for folder, accepted in zip(self.folders, ("accepted", "NOT accepted")):
            rows.where(accepted).select(*self.folders[folder]).write.mode("append").parquet(folder)
        self.landed = stage(merged_ranges(self.landed.unionByName(position_ranges(rows))), "landed")
        rows.unpersist()

    @staticmethod
    def table(batch: DataFrame, folder: str) -> DataFrame:
        ensure_folder(batch.sparkSession, folder)
        return batch.sparkSession.read.schema(batch.select(*POSITION).schema).parquet(folder)


def land_posts_stream(spark: SparkSession, feed_path: str, base: str) -> DataFrame:
    """Land typed posts and a quarantine, each feed position once, across restarts.

    A micro-batch leaves out positions that earlier ones have landed, however long ago. They
    are known as a few ranges of offsets, so a batch doesn't read the tables.
    """
    run_batches_to_end(_feed_stream(spark, feed_path), _Landing(f"{base}/posts", f"{base}/quarantine"), f"{base}/_chk/land", mode="append")
    return spark.read.parquet(f"{base}/posts")


def dedup_posts_stream(spark: SparkSession, feed_path: str, base: str) -> DataFrame:
    """Pass each post id on from its first arrival (earliest arrival, then position).

    Each micro-batch appends its own first arrivals; the table's answer is the best row per
    id over all of them. No state is kept, however many posts there are, and replaying a
    batch appends the same rows again, which does not change that answer.
    """
    updates = f"{base}/updates"

    def append(batch: DataFrame, batch_id: int) -> None:
        first_arrival_per_id(accepted_posts(batch)).write.mode("append").parquet(updates)

    run_batches_to_end(_feed_stream(spark, feed_path), append, f"{base}/_chk/best", mode="append")
    return resolve_first_arrivals(spark.read.parquet(updates))


def resolve_first_arrivals(updates: DataFrame) -> DataFrame:
    """The best (earliest) row per id among appended update rows."""
    return first_arrival_per_id(updates)


# --- windowed jobs ---------------------------------------------------------


def _window_start(col: str) -> F.Column:
    return F.unix_millis(F.col(col).getField("start")).alias("window_start")


def _arrival_window(millis: int) -> F.Column:
    return bucket_start(F.unix_millis("arrival_ts"), millis)


def language_counts_arrival_stream(
    spark: SparkSession, feed_path: str, base: str, window_ms: int = 10_000, threshold: int | None = 20
) -> DataFrame:
    """Accepted messages per arrival window and author language, above ``threshold`` if given."""
    ev = accepted_posts(_feed_stream(spark, feed_path)).select(_arrival_window(window_ms).alias("window_start"), "lang")
    counts = summed_batches(ev, ["window_start", "lang"], {"n": F.lit(1)}, base)
    return counts if threshold is None else counts.filter(F.col("n") > threshold)


def common_words_arrival_stream(
    spark: SparkSession, feed_path: str, base: str, window_ms: int = 30_000, threshold: int = 10, min_length: int = 5
) -> DataFrame:
    """Long words of English posts per arrival window above ``threshold``."""
    e = W.english_posts(accepted_posts(_feed_stream(spark, feed_path)))
    ev = W.long_words(W.words(e, ["arrival_ts"]), min_length).select(_arrival_window(window_ms).alias("window_start"), "word")
    return summed_batches(ev, ["window_start", "word"], {"n": F.lit(1)}, base).filter(F.col("n") > threshold)


def average_words_arrival_stream(spark: SparkSession, feed_path: str, base: str, interval_ms: int = 2000) -> DataFrame:
    """Words and posts in English and their mean per arrival interval, gaps reported as 0, 0 and null.

    Also writes ``post_words``, one row per English post.
    """
    e = W.words_per_post(W.english_posts(accepted_posts(_feed_stream(spark, feed_path))))
    post = ["feed_partition", "feed_offset", "arrival_ts", "id", "n_words"]

    def write_posts(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch.select(*post), f"{base}/post_words", batch_id)

    ev = e.select(*post, _arrival_window(interval_ms).alias("window_start"))
    per = summed_batches(ev, ["window_start"], {"total_words": F.col("n_words"), "n_posts": F.lit(1)}, base, write_posts)
    filled = fill_intervals(per, "window_start", interval_ms, {"total_words": F.lit(0).cast("bigint"), "n_posts": F.lit(0).cast("bigint")})
    return filled.select(
        "window_start", "total_words", "n_posts",
        F.try_divide(F.col("total_words").cast("double"), F.col("n_posts")).alias("avg_words"),
    )


def message_counts_arrival_stream(spark: SparkSession, feed_path: str, base: str, interval_ms: int = 2000) -> DataFrame:
    """Accepted messages per arrival interval, gaps reported as 0."""
    ev = accepted_posts(_feed_stream(spark, feed_path)).select(_arrival_window(interval_ms).alias("interval_start"))
    per = summed_batches(ev, ["interval_start"], {"n": F.lit(1)}, base)
    return fill_intervals(per, "interval_start", interval_ms, {"n": F.lit(0).cast("bigint")})


def language_counts_live_stream(spark: SparkSession, feed_path: str, base: str, window_ms: int = 10_000) -> DataFrame:
    """A live table of accepted messages per arrival window and language."""
    return language_counts_arrival_stream(spark, feed_path, base, window_ms, threshold=None)


def event_time_language_stream(
    spark: SparkSession, feed_path: str, base: str, window: str = "10 seconds", threshold: int = 20, delay: str = EVENT_DELAY
) -> DataFrame:
    """Common languages on the event clock: rows behind the watermark are dropped."""
    ensure_control(spark, base)
    p = accepted_posts(_feed_stream(spark, feed_path)).filter(F.col("ts").isNotNull())
    ev = p.select(F.timestamp_millis("ts").alias("event_time"), "lang")
    u = with_marker(ev, control_stream(spark, base), "event_time", {})
    agg = (
        u.withWatermark("event_time", delay)
        .groupBy(F.window("event_time", window), "lang")
        .agg(F.sum("_real").cast("bigint").alias("n"))
    )
    out = agg.select(_window_start("window"), "lang", "n").filter(F.col("n") > threshold)
    run_to_end(out, "parquet", f"{base}/counts", f"{base}/_chk/counts")
    return spark.read.parquet(f"{base}/counts")


def event_time_words_stream(
    spark: SparkSession, feed_path: str, base: str, window: str = "30 seconds", threshold: int = 10,
    min_length: int = 5, delay: str = EVENT_DELAY,
) -> DataFrame:
    """Common words on the event clock, each 30 s window emitted once it closes."""
    ensure_control(spark, base)
    e = W.english_posts(accepted_posts(_feed_stream(spark, feed_path))).filter(F.col("ts").isNotNull())
    ev = W.long_words(W.words(e.withColumn("event_time", F.timestamp_millis("ts")), ["event_time"]), min_length)
    u = with_marker(ev, control_stream(spark, base), "event_time", {})
    agg = (
        u.withWatermark("event_time", delay)
        .groupBy(F.window("event_time", window), "word")
        .agg(F.sum("_real").cast("bigint").alias("n"))
    )
    out = agg.select(_window_start("window"), "word", "n").filter(F.col("n") > threshold)
    run_to_end(out, "parquet", f"{base}/counts", f"{base}/_chk/counts")
    return spark.read.parquet(f"{base}/counts")


# --- one-shot runs over a table folder -------------------------------------


def _feed_path(data_dir: str) -> str:
    return table_path(data_dir, FEED_TABLE)


def _closed(spark: SparkSession, job, data_dir: str, name: str, **kw) -> DataFrame:
    base = new_output_dir(spark, name)
    job(spark, _feed_path(data_dir), base, **kw)
    close_windows(spark, base)
    return job(spark, _feed_path(data_dir), base, **kw)


def post_dump_stream_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return post_dump_stream(spark, _feed_path(data_dir), new_output_dir(spark, "post_dump_stream"))


def malformed_messages_stream_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return malformed_messages_stream(spark, _feed_path(data_dir), new_output_dir(spark, "malformed_messages_stream"))


def land_posts_stream_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return land_posts_stream(spark, _feed_path(data_dir), new_output_dir(spark, "land_posts_stream"))


def dedup_posts_stream_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return dedup_posts_stream(spark, _feed_path(data_dir), new_output_dir(spark, "dedup_posts_stream"))


def language_counts_live_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return language_counts_live_stream(spark, _feed_path(data_dir), new_output_dir(spark, "language_counts_live"))


def common_languages_stream_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return language_counts_arrival_stream(spark, _feed_path(data_dir), new_output_dir(spark, "common_languages_stream"))


def common_words_stream_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return common_words_arrival_stream(spark, _feed_path(data_dir), new_output_dir(spark, "common_words_stream"))


def average_words_stream_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return average_words_arrival_stream(spark, _feed_path(data_dir), new_output_dir(spark, "average_words_stream"))


def text_reports_stream_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return text_reports(spark, _feed_path(data_dir), new_output_dir(spark, "text_reports_stream"))


def hashtag_bursts_stream_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return hashtag_bursts(spark, _feed_path(data_dir), new_output_dir(spark, "hashtag_bursts_stream"))


def message_counts_stream_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return message_counts_arrival_stream(spark, _feed_path(data_dir), new_output_dir(spark, "message_counts_stream"))


def common_languages_event_stream_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return _closed(spark, event_time_language_stream, data_dir, "common_languages_event_stream")


def common_words_event_stream_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return _closed(spark, event_time_words_stream, data_dir, "common_words_event_stream")

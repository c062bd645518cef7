"""Text reports that grow while the feed streams in.

Three reports on the clock of arrival: ``languages`` and ``words`` list what was frequent in
each window, ``average`` the words of every English post and their mean. A window's blocks
end with a line of hyphens, and windows without posts have blocks too.

A report is a folder of text files, cut into segments of a minute of arrival. Each
micro-batch writes the segments again whose windows it changed, as a new version; readers
take the newest version of each segment. So a report can be read at any time, and holds
every window once, however late its rows arrive. Work per batch depends on what the batch
changes, not on how long the stream has been running.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.functions.text import format_double, format_nullable
from postlens.functions.time import bucket_start
from postlens.operators.parse import MALFORMED_COLUMNS, parsed_rows
from postlens.plans.reports import SEPARATOR
from postlens.sources.feed import read_feed_stream
from postlens.sources.sinks import newest_of_each, stage, write_batch
from postlens.streaming import tallies as T
from postlens.streaming.runner import finish, start_batches

REPORTS = ["languages", "words", "average"]
SPAN = "analysis string, low long, high long"
ORDER = ["segment", "window_start", "block", "place"]


def _windows(segments: DataFrame, spans: DataFrame) -> DataFrame:
    """All windows of the segments (analysis, segment) from the first to the last covered one."""
    size = T.window_ms(F.col("analysis"))
    first, last = F.greatest("low", "segment"), F.least("high", F.col("segment") + T.SEGMENT_MS - size)
    starts = F.when(first <= last, F.sequence(first, last, size))
    return segments.join(F.broadcast(spans), "analysis").select("analysis", "segment", F.explode(starts).alias("window_start"))


def report_lines(tallies: DataFrame, segments: DataFrame, spans: DataFrame) -> DataFrame:
    """The reports' lines in the segments: analysis, segment, window_start, block, place (in the block), line."""
    summed = T.summed(tallies)
    start = ["analysis", "segment", "window_start"]
    pair = F.concat(format_nullable(F.col("item")), F.lit(" : "), F.col("n").cast("string"))
    pairs = T.reported(summed).select(*start, F.lit(1).alias("block"), F.lit(0).alias("place"), pair.alias("line"))
    lengths = summed.where("analysis = 'average'").select(
        *start, F.lit(1).alias("block"), F.lit(0).alias("place"), F.explode(F.array_repeat("item", F.col("n").cast("int"))).alias("line")
    )
    means = T.totals(summed.where("analysis = 'average'")).select("analysis", "window_start", (F.col("total_words") / F.col("n_posts")).alias("mean"))

    def row(block: int, place: int, line: F.Column) -> F.Column:
        return F.struct(F.lit(block).alias("block"), F.lit(place).alias("place"), line.alias("line"))

    end = row(1, 1, F.lit(SEPARATOR))
    mean = F.array(end, row(2, 0, F.concat(F.lit("Average: "), format_double(F.col("mean")))), row(2, 1, F.lit(SEPARATOR)))
    closed = _windows(segments, spans).join(means, ["analysis", "window_start"], "left")
    ends = closed.select(*start, F.inline(F.when(F.col("analysis") == "average", mean).otherwise(F.array(end))))
    return pairs.unionByName(lengths).unionByName(ends)


def _segments_between(spark: SparkSession, gaps: list[tuple[str, int, int]]) -> DataFrame:
    """The segments of an analysis from one window to another, for each of a few gaps."""
    low, high = (bucket_start(c, T.SEGMENT_MS) for c in ("low", "high"))
    return spark.createDataFrame(gaps, SPAN).select("analysis", F.explode(F.sequence(low, high, F.lit(T.SEGMENT_MS))).alias("segment"))


def _spans(tallies: DataFrame) -> dict[str, tuple[int, int]]:
    """The first and the last window of each analysis."""
    found = tallies.groupBy("analysis").agg(F.min("window_start").alias("low"), F.max("window_start").alias("high"))
    return {r.analysis: (r.low, r.high) for r in found.collect()}


def _write_text(lines: DataFrame, folder: str, batch_id: int) -> None:
    """The lines of one report as text files in order, a folder for each segment."""
    ordered = lines.repartitionByRange(*ORDER).sortWithinPartitions(*ORDER)
    write_batch(ordered.select("line", "segment"), folder, batch_id, "text", ["segment"])


class _Reports:
    """What happens to each micro-batch."""

    def __init__(self, base: str):
        self.base = base
        self.spans: dict[str, tuple[int, int]] | None = None

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark, folder = batch.sparkSession, f"{self.base}/tallies"
        if self.spans is None:
            self.spans = _spans(T.stored(spark, folder).where(F.col("_batch") < batch_id))
        rows = parsed_rows(batch).persist()
        write_batch(rows.where("NOT accepted").select(*MALFORMED_COLUMNS), f"{self.base}/quarantine", batch_id)
        T.store(T.tally(rows.where("accepted")).where(F.col("analysis").isin(REPORTS)), batch_id, folder)
        rows.unpersist()
        stored = T.stored(spark, folder)
        new = stored.where(F.col("_batch") == batch_id)
        gaps = []
        for name, (low, high) in _spans(new).items():
            old_low, old_high = self.spans.get(name, (low, high))
            # Windows between the old span and the new one have become covered.
            gaps += [(name, min(low, old_low), old_low), (name, old_high, max(high, old_high))]
            self.spans[name] = (min(low, old_low), max(high, old_high))
        if gaps:
            # Once written, their size is known, and Spark broadcasts them while they are few.
            segments = stage(new.select("analysis", "segment").union(_segments_between(spark, gaps)).distinct(), "segments")
            spans = spark.createDataFrame([(name, *span) for name, span in self.spans.items()], SPAN)
            lines = report_lines(stored.join(segments, ["analysis", "segment"], "left_semi"), segments, spans).persist()
            for name in self.spans:
                _write_text(lines.where(F.col("analysis") == name), f"{self.base}/text/{name}", batch_id)
            lines.unpersist()


def text_reports(
    spark: SparkSession, feed_path: str, base: str, every: str | None = None,
    stopped: Callable[[], bool] | None = None, max_files_per_batch: int | None = None,
) -> DataFrame:
    """Keep the three reports under ``base`` current with the feed, and return their lines.

    With ``every`` the job takes in new files at that pace until ``stopped()``; without, it
    ends after all present input. A later run on the same ``base`` goes on where it stopped.
    """
    feed = read_feed_stream(spark, feed_path, max_files_per_batch)
    finish(start_batches(feed, _Reports(base), f"{base}/_chk/reports", every), stopped)
    return current_lines(spark, base)


def current_lines(spark: SparkSession, base: str) -> DataFrame:
    """All lines of the three reports: report, window_start, block, line."""
    stored = T.stored(spark, f"{base}/tallies")
    spans = [(name, *span) for name, span in _spans(stored).items()]
    lines = report_lines(stored, _segments_between(spark, spans).distinct(), spark.createDataFrame(spans, SPAN))
    return lines.select(F.col("analysis").alias("report"), "window_start", "block", "line")


def text_files(spark: SparkSession, base: str, report: str) -> list[str]:
    """The folders that hold a report's text now, in order of time."""
    newest = newest_of_each(spark, f"{base}/text/{report}", "segment=")
    return [newest[name] for name in sorted(newest, key=lambda n: int(n.partition("=")[2]))]

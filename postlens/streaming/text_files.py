"""Loading plain text files of messages, one JSON message a line."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.operators.parse import parsed_rows
from postlens.sources.sinks import read_batches, write_batch
from postlens.streaming.runner import finish, start_batches

LOADED = "id string, user_id string, lang string, text string, ts long"


def load_text_messages(spark: SparkSession, folder: str, base: str, max_files_per_batch: int | None = None) -> DataFrame:
    """Load the text files in ``folder`` into the posts table under ``base``, and return it.

    Lines end at line feeds. Lines that are no message go unchanged to a quarantine table
    beside it (``malformed_lines``). The job remembers the files that it has loaded: a later run with the
    same ``base`` adds new files only, and one that was cut off is completed.
    """
    reader = spark.readStream.option("lineSep", "\n")
    if max_files_per_batch:
        reader = reader.option("maxFilesPerTrigger", max_files_per_batch)
    # A line has no position in a feed and no time of arrival.
    unknown = {"feed_partition": "int", "feed_offset": "long", "arrival_ts": "timestamp"}
    lines = reader.text(folder).select("value", *(F.lit(None).cast(t).alias(c) for c, t in unknown.items()))

    def load(batch: DataFrame, batch_id: int) -> None:
        rows = parsed_rows(batch).persist()
        write_batch(rows.where("accepted").select("id", "user_id", "lang", "text", "ts"), f"{base}/posts", batch_id)
        write_batch(rows.where("NOT accepted").select("value"), f"{base}/malformed", batch_id)
        rows.unpersist()

    finish(start_batches(lines, load, f"{base}/_chk/text_files"))
    return read_batches(spark, f"{base}/posts", schema=LOADED)


def malformed_lines(spark: SparkSession, base: str) -> DataFrame:
    """The lines under ``base`` that were no messages."""
    return read_batches(spark, f"{base}/malformed", schema="value string")

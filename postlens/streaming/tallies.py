"""Counts behind the classic analyses of a stream, kept as a table that batches add to.

A tally says how often an item occurs in a window of arrival: a language, a long word, a
post length in words, or just a message. Every micro-batch appends its own tallies with its
number, so late rows add up, no state is kept, and a batch that was written twice after a
failure counts once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.functions.text import long_word, tokens
from postlens.functions.time import bucket_start
from postlens.operators import pipelines as C
from postlens.streaming.runner import ensure_folder

#: Each analysis with the length of its windows.
WINDOWS_MS = {"messages": C.AVERAGE_WINDOW_MS, "languages": C.LANGUAGE_WINDOW_MS, "words": C.WORD_WINDOW_MS, "average": C.AVERAGE_WINDOW_MS}
#: Counts up to these are not reported.
THRESHOLDS = {"languages": C.LANGUAGE_THRESHOLD, "words": C.WORD_THRESHOLD}
#: Tallies are stored in folders of this much arrival time, a multiple of every window.
SEGMENT_MS = 60_000
ITEM = ["analysis", "window_start", "item"]
STORED = "analysis string, window_start long, item string, n long, _batch long, segment long"


def window_ms(analysis: Column) -> Column:
    """The window length of each row's analysis."""
    return F.create_map(*(F.lit(v) for pair in WINDOWS_MS.items() for v in pair))[analysis].cast("long")


def tally(posts: DataFrame, keys: tuple[str, ...] = ()) -> DataFrame:
    """Tallies of posts (arrival_ts, lang, text) per value of ``keys``: keys, analysis, window_start, item, n.

    Items: the language; each long word of an English post, and null once a post; the number
    of words of an English post; null for a message.
    """
    arrival = F.unix_millis("arrival_ts")

    def entry(analysis: str, item: Column) -> Column:
        start = bucket_start(arrival, WINDOWS_MS[analysis])
        return F.struct(F.lit(analysis).alias("analysis"), start.alias("window_start"), item.cast("string").alias("item"))

    words = tokens("text")
    of_all = F.array(entry("messages", F.lit(None)), entry("languages", F.col("lang")))
    of_english = F.concat(
        F.array(entry("average", F.size(words)), entry("words", F.lit(None))),
        F.transform(F.filter(words, lambda w: long_word(w, C.MIN_WORD_LENGTH)), lambda w: entry("words", w)),
    )
    english = F.coalesce((F.col("lang") == "en") & F.col("text").isNotNull(), F.lit(False))
    found = posts.where(F.col("arrival_ts").isNotNull()).select(*keys, F.inline(F.when(english, F.concat(of_all, of_english)).otherwise(of_all)))
    return found.groupBy(*keys, *ITEM).agg(F.count("*").alias("n"))


def store(tallies: DataFrame, batch_id: int, folder: str) -> None:
    """Append one batch's tallies."""
    segment = bucket_start("window_start", SEGMENT_MS)
    tallies.withColumn("_batch", F.lit(batch_id).cast("long")).withColumn("segment", segment).write.mode("append").partitionBy("segment").parquet(folder)


def stored(spark: SparkSession, folder: str, keys: str = "") -> DataFrame:
    """All tallies in ``folder`` with their batch; ``keys`` declares the columns before ``analysis``."""
    ensure_folder(spark, folder)
    schema = f"{keys}, {STORED}" if keys else STORED
    rows = spark.read.schema(schema).parquet(folder)
    return rows.dropDuplicates([c for c in rows.columns if c not in ("n", "segment")])


def summed(tallies: DataFrame) -> DataFrame:
    """Tallies of several batches as one."""
    keys = [c for c in tallies.columns if c not in ("n", "_batch")]
    return tallies.groupBy(*keys).agg(F.sum("n").alias("n"))


def reported(tallies: DataFrame) -> DataFrame:
    """The summed tallies of languages and words that are frequent enough to report."""
    least = F.create_map(*(F.lit(v) for pair in THRESHOLDS.items() for v in pair))[F.col("analysis")]
    named = (F.col("analysis") == "languages") | F.col("item").isNotNull()
    return tallies.where(F.col("analysis").isin(*THRESHOLDS) & named & (F.col("n") > least))


def totals(tallies: DataFrame) -> DataFrame:
    """Posts and words per window: keys, analysis, window_start, n_posts, total_words (``average`` only)."""
    keys = [c for c in tallies.columns if c not in ("item", "n", "_batch", "segment")]
    words = F.when(F.col("analysis") == "average", F.col("item").cast("long") * F.col("n"))
    return tallies.groupBy(*keys).agg(F.sum("n").alias("n_posts"), F.sum(words).alias("total_words"))

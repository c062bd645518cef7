"""The classic pipelines over any posts: a whole feed, a selection of it, or the archive.

Each takes a DataFrame with the columns lang, text and ts (epoch milliseconds);
posts without ts belong to no window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlens.functions.time import bucket_start
from postlens.operators import words as W
from postlens.operators.windows import windowed_counts

LANGUAGE_WINDOW_MS = 10_000
WORD_WINDOW_MS = 30_000
AVERAGE_WINDOW_MS = 2_000
LANGUAGE_THRESHOLD = 20
WORD_THRESHOLD = 10
MIN_WORD_LENGTH = 5


def language_counts(posts: DataFrame, window_ms: int = LANGUAGE_WINDOW_MS) -> DataFrame:
    """Posts per author language and window."""
    return windowed_counts(posts, "ts", window_ms, ["lang"])


def common_languages(posts: DataFrame, threshold: int = LANGUAGE_THRESHOLD, window_ms: int = LANGUAGE_WINDOW_MS) -> DataFrame:
    """Author languages with more than ``threshold`` posts in a window."""
    return language_counts(posts, window_ms).filter(F.col("n") > threshold)


def word_counts(posts: DataFrame, window_ms: int = WORD_WINDOW_MS, min_length: int = 0) -> DataFrame:
    """Occurrences of words of English posts per window; ``min_length`` leaves out shorter ones."""
    words = W.words(W.english_posts(posts).filter(F.col("ts").isNotNull()), ["ts"])
    return windowed_counts(W.long_words(words, min_length) if min_length else words, "ts", window_ms, ["word"])


def common_words(
    posts: DataFrame, threshold: int = WORD_THRESHOLD, window_ms: int = WORD_WINDOW_MS, min_length: int = MIN_WORD_LENGTH
) -> DataFrame:
    """Long words of English posts seen more than ``threshold`` times in a window."""
    return word_counts(posts, window_ms, min_length).filter(F.col("n") > threshold)


def with_average(totals: DataFrame, start: str = "window_start") -> DataFrame:
    """Adds avg_words to totals per window; null where a window has no post."""
    average = F.try_divide(F.col("total_words").cast("double"), F.col("n_posts"))
    return totals.select(start, "total_words", "n_posts", average.alias("avg_words"))


def average_words(posts: DataFrame, window_ms: int = AVERAGE_WINDOW_MS) -> DataFrame:
    """Mean words per English post for each window that holds English posts."""
    counted = W.words_per_post(W.english_posts(posts).filter(F.col("ts").isNotNull()))
    totals = counted.groupBy(bucket_start("ts", window_ms).alias("window_start")).agg(
        F.sum("n_words").cast("bigint").alias("total_words"), F.count(F.lit(1)).alias("n_posts")
    )
    return with_average(totals)

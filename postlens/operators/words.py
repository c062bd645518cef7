"""Words of English posts: tokens, word counts per post and long words."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlens.functions.text import long_word, tokens


def english_posts(posts: DataFrame) -> DataFrame:
    """Posts whose author language is exactly 'en' and whose text is not null.

    'EN', 'en ' and 'en-gb' are not English here; empty and whitespace-only
    texts stay. Repeats are kept.
    """
    return posts.filter((F.col("lang") == "en") & F.col("text").isNotNull())


def split_words(posts: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """One row per whitespace token of each post's text, with its 0-based ``pos``."""
    keep = keep if keep is not None else ["feed_partition", "feed_offset"]
    return posts.select(*keep, F.posexplode(tokens("text")).alias("pos", "word"))


def words_per_post(posts: DataFrame) -> DataFrame:
    """Adds ``n_words``: the number of tokens of the text, short and empty ones included."""
    return posts.withColumn("n_words", F.size(tokens("text")).cast("int"))


def words(posts: DataFrame, keep: list[str]) -> DataFrame:
    """One row per token occurrence (no position), keeping the ``keep`` columns."""
    return posts.select(*keep, F.explode(tokens("text")).alias("word"))


def long_words(word_rows: DataFrame, min_length: int = 5) -> DataFrame:
    """Tokens of at least ``min_length`` UTF-16 code units."""
    return word_rows.filter(long_word("word", min_length))

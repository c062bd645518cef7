"""Column-level building blocks: tokens, word lengths, time buckets, formats."""

from postlens.functions.text import (
    WHITESPACE_CLASS,
    format_double,
    format_nullable,
    long_word,
    match_words,
    tokens,
    utf16_length,
)
from postlens.functions.time import (
    DAY_MS,
    HOUR_MS,
    bucket_start,
    epoch_millis,
    parse_created_at,
    parse_epoch_ms_text,
)

__all__ = [
    "WHITESPACE_CLASS",
    "DAY_MS",
    "HOUR_MS",
    "bucket_start",
    "epoch_millis",
    "format_double",
    "format_nullable",
    "long_word",
    "match_words",
    "parse_created_at",
    "parse_epoch_ms_text",
    "tokens",
    "utf16_length",
]

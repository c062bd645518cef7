"""Time helpers. Event and arrival times are handled as epoch milliseconds."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECOND_MS = 1000
MINUTE_MS = 60 * SECOND_MS
HOUR_MS = 60 * MINUTE_MS
DAY_MS = 24 * HOUR_MS


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def bucket_start(ms: Column | str, size_ms: int) -> Column:
    """Start of the epoch-aligned, half-open bucket of ``size_ms`` holding ``ms``."""
    m = _col(ms)
    return (m - F.pmod(m, F.lit(size_ms))).cast("bigint")


def epoch_millis(ts: Column | str) -> Column:
    """A timestamp as epoch milliseconds, fraction of a millisecond dropped."""
    return F.unix_millis(_col(ts))


def parse_epoch_ms_text(text: Column | str) -> Column:
    """Epoch milliseconds from a text made only of decimal digits, else null."""
    t = _col(text)
    return F.when(t.rlike(r"^[0-9]+\z"), t.try_cast("bigint"))


def parse_created_at(text: Column | str) -> Column:
    """Parse ``EEE MMM dd HH:mm:ss +0000 yyyy`` (UTC) into a timestamp.

    Spark refuses the day-of-week letters when parsing, so the weekday is
    checked for shape and then skipped; a text that does not fit gives null.
    """
    t = _col(text)
    fits = t.rlike(r"^[A-Z][a-z]{2} [A-Z][a-z]{2} [0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2} \+0000 [0-9]{4}\z")
    return F.when(
        fits, F.try_to_timestamp(F.substring(t, 5, 100), F.lit("MMM dd HH:mm:ss Z yyyy"))
    )

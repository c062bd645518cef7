"""Time windows on epoch-millisecond columns: tumbling, sliding and gap filling.

Batch jobs bucket with integer arithmetic (``ts - pmod(ts, size)``), which
keeps every window epoch aligned and half open and stays inside generated
code. Streams use ``window()`` on timestamps so watermarks can evict state.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postlens.functions.time import bucket_start

# Interval grids are built in chunks of this many intervals, so no single
# array or task has to hold the whole grid of a long span.
_GRID_CHUNK = 4096


def windowed_counts(
    df: DataFrame, time_ms: str, size_ms: int, keys: list[str], start_name: str = "window_start", count_name: str = "n"
) -> DataFrame:
    """Row counts per tumbling window of ``size_ms`` and ``keys``; null times are left out."""
    return (
        df.filter(F.col(time_ms).isNotNull())
        .groupBy(bucket_start(time_ms, size_ms).alias(start_name), *keys)
        .agg(F.count(F.lit(1)).alias(count_name))
    )


def sliding_counts(
    bucket_counts: DataFrame, start: str, slide_ms: int, size_ms: int, keys: list[str], count: str = "n"
) -> DataFrame:
    """Roll per-slide counts up into windows of ``size_ms`` that advance by ``slide_ms``.

    ``bucket_counts`` holds counts per slide-sized bucket. Each bucket row is
    copied into the ``size_ms / slide_ms`` windows that cover it, after the
    data has already been reduced, so the expansion costs little.
    """
    if size_ms % slide_ms:
        raise ValueError("window size must be a multiple of the slide")
    back = size_ms - slide_ms
    expanded = bucket_counts.select(
        F.explode(F.sequence(F.col(start) - F.lit(back), F.col(start), F.lit(slide_ms))).alias(start),
        *keys,
        count,
    )
    return expanded.groupBy(start, *keys).agg(F.sum(count).alias(count))


def interval_grid(bounds: DataFrame, lo: str, hi: str, size_ms: int, name: str) -> DataFrame:
    """Every ``size_ms`` interval start from ``lo`` to ``hi`` (both bucket starts).

    ``bounds`` is a one-row frame. The grid is generated in two levels: chunk
    starts first, redistributed, then the intervals of each chunk, so a long
    span is spread over many tasks.
    """
    chunk = size_ms * _GRID_CHUNK
    chunks = bounds.select(
        F.col(lo).alias("_lo"),
        F.col(hi).alias("_hi"),
        F.explode(
            F.sequence(bucket_start(F.col(lo), chunk), bucket_start(F.col(hi), chunk), F.lit(chunk))
        ).alias("_chunk"),
    )
    chunks = chunks.repartition("_chunk")
    return chunks.select(
        F.explode(
            F.sequence(
                F.greatest(F.col("_lo"), F.col("_chunk")),
                F.least(F.col("_hi"), F.col("_chunk") + F.lit(chunk - size_ms)),
                F.lit(size_ms),
            )
        ).alias(name)
    )


def fill_intervals(
    per_interval: DataFrame, start: str, size_ms: int, defaults: dict[str, Column], bounds: DataFrame | None = None
) -> DataFrame:
    """One row per interval from the first to the last, with ``defaults`` for gaps.

    ``per_interval`` has one row per non-empty interval keyed by ``start``.
    ``bounds`` (one row with ``lo`` and ``hi``) defaults to the first and last
    interval present.
    """
    if bounds is None:
        bounds = per_interval.agg(F.min(start).alias("lo"), F.max(start).alias("hi"))
    grid = interval_grid(bounds, "lo", "hi", size_ms, start)
    filled = grid.join(per_interval, start, "left")
    cols = [F.col(start)]
    for c in per_interval.columns:
        if c == start:
            continue
        cols.append(F.coalesce(F.col(c), defaults[c]).alias(c) if c in defaults else F.col(c))
    return filled.select(*cols)

"""Order-dependent operators that stay parallel when one key is very hot.

Sessions, language changes and watermark verdicts all depend on a row's
predecessor in time. A window partitioned only by author (or not at all)
would put a hot author, or the whole feed, into one task. Here the order is
cut into time buckets: each (key, bucket) is ordered in its own task, and
only small per-bucket summaries are ordered across buckets, then joined back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def sessions(events: DataFrame, key: str, ts: str, gap_ms: int, bucket_ms: int = 3_600_000) -> DataFrame:
    """Activity sessions per key: consecutive times closer than ``gap_ms`` share one.

    ``events`` has one row per raw event (``key``, ``ts`` non-null). Returns
    key, session_start, session_last, n_posts.

    Equal times are collapsed first (one partial aggregation), which bounds
    the rows of one (key, bucket) by the bucket length in milliseconds. The
    bucket is at least the gap, so a row's predecessor that matters lies in
    its own bucket or the one just before; that bucket's last time is carried
    over as a marker row. Partial sessions per bucket are then stitched along
    each key's buckets, a sequence whose length depends on the time span, not
    on the data volume.
    """
    b_ms = max(bucket_ms, gap_ms)
    pts = events.groupBy(key, ts).agg(F.count(F.lit(1)).alias("_w")).withColumn(
        "_b", F.floor(F.col(ts) / b_ms)
    )
    carried = pts.groupBy(key, "_b").agg(F.max(ts).alias(ts)).select(
        key, (F.col("_b") + 1).alias("_b"), ts, F.lit(0).cast("bigint").alias("_w"), F.lit(True).alias("_carry")
    )
    allrows = pts.withColumn("_carry", F.lit(False)).unionByName(carried)
    w_local = Window.partitionBy(key, "_b").orderBy(ts, F.col("_carry").desc())
    prev = F.lag(ts).over(w_local)
    marked = allrows.withColumn(
        "_start", (prev.isNull() | ((F.col(ts) - prev) >= gap_ms)).cast("int")
    )
    real = marked.filter(~F.col("_carry"))
    # Running count of starts within the bucket: 0 means the rows continue a
    # session opened in an earlier bucket.
    w_run = Window.partitionBy(key, "_b").orderBy(ts).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    real = real.withColumn("_seq", F.sum("_start").over(w_run))
    partial = real.groupBy(key, "_b", "_seq").agg(
        F.min(ts).alias("_first"), F.max(ts).alias("_last"), F.sum("_w").alias("_n")
    )
    w_key = Window.partitionBy(key).orderBy("_b", "_seq").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    stitched = partial.withColumn("_sid", F.sum((F.col("_seq") > 0).cast("int")).over(w_key))
    return stitched.groupBy(key, "_sid").agg(
        F.min("_first").alias("session_start"),
        F.max("_last").alias("session_last"),
        F.sum("_n").cast("bigint").alias("n_posts"),
    ).drop("_sid")


def value_changes(
    events: DataFrame, key: str, order: list[str], value: str, bucket_col: str, bucket_ms: int = 60_000
) -> DataFrame:
    """Rows whose ``value`` differs from the key's previous row under ``order``.

    Null is a value of its own. ``bucket_col`` (epoch ms, the first ordering
    column) cuts each key's order into buckets. The last value of every
    non-empty bucket is ordered per key across buckets (a short sequence)
    and handed to the next bucket's first row. Returns the input columns plus
    ``old_value``.
    """
    b = F.floor(F.col(bucket_col) / bucket_ms)
    rows = events.withColumn("_b", b)
    order_struct = F.struct(*order)
    last_per_bucket = rows.groupBy(key, "_b").agg(F.max_by(F.struct(F.col(value).alias("v")), order_struct).alias("_lastv"))
    w_b = Window.partitionBy(key).orderBy("_b")
    handed = last_per_bucket.select(key, "_b", F.lag("_lastv").over(w_b).alias("_prevb"))
    joined = rows.join(handed, [key, "_b"])
    w_local = Window.partitionBy(key, "_b").orderBy(*order)
    prev_local = F.lag(F.struct(F.col(value).alias("v"))).over(w_local)
    withprev = joined.withColumn("_prev", F.coalesce(prev_local, F.col("_prevb")))
    changed = withprev.filter(F.col("_prev").isNotNull() & ~F.col(value).eqNullSafe(F.col("_prev.v")))
    return changed.withColumn("old_value", F.col("_prev.v")).drop("_b", "_prevb", "_prev")


def behind_watermark(events: DataFrame, order: list[str], ts: str, delay_ms: int, bucket_ms: int = 10) -> DataFrame:
    """Rows whose ``ts`` is below the watermark built from all earlier rows.

    The watermark of a row is the greatest ``ts`` among rows strictly earlier
    in ``order`` (whose first column is a timestamp), minus ``delay_ms``.
    The order is cut into buckets of the first column, and these into hours. A
    running maximum runs inside each bucket, over the maxima of the buckets of
    each hour, and over those of the hours: one row per hour is all that a
    single task ever orders. Returns the input columns plus ``watermark`` and
    ``behind_ms``.
    """
    first = order[0]
    rows = events.withColumn("_b", F.floor(F.unix_millis(F.col(first)) / bucket_ms))
    hour = F.floor(F.col("_b") * bucket_ms / 3_600_000)
    per_bucket = rows.groupBy("_b").agg(F.max(ts).alias("_bmax")).withColumn("_h", hour)
    earlier = Window.orderBy("_h").rowsBetween(Window.unboundedPreceding, -1)
    hours = per_bucket.groupBy("_h").agg(F.max("_bmax").alias("_hmax")).select("_h", F.max("_hmax").over(earlier).alias("_hbefore"))
    within = Window.partitionBy("_h").orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    before = F.greatest(F.max("_bmax").over(within), F.col("_hbefore"))
    carried = per_bucket.join(hours, "_h").select("_b", before.alias("_before"))
    joined = rows.join(carried, "_b")
    w_local = Window.partitionBy("_b").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    best = F.greatest(F.max(ts).over(w_local), F.col("_before"))
    marked = joined.withColumn("watermark", best - F.lit(delay_ms))
    return (
        marked.filter(F.col(ts) < F.col("watermark"))
        .withColumn("behind_ms", F.col("watermark") - F.col(ts))
        .drop("_b", "_before")
    )

"""Running file-source streams to completion and closing their open windows.

Every stream job keeps its sinks and checkpoints under one base folder, so
starting it again with the same base resumes where it stopped. File sinks
are exactly-once: a restarted query neither loses nor repeats output files.

Windowed jobs emit a window once the watermark passes its end. A feed that
has ended leaves its last windows open; ``close_windows`` drops an
end-of-input marker into the job's control folder, a row that only advances
the watermark, so the next run emits every remaining window. Close a job
only when its feed is complete: data arriving after the marker is late.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

CONTROL_SCHEMA = T.StructType([T.StructField("t", T.TimestampType())])
# End-of-input marker time: later than any real event or arrival time.
END_OF_INPUT = dt.datetime(2999, 1, 1, tzinfo=dt.timezone.utc)


def run_to_end(df: DataFrame, fmt: str, path: str, checkpoint: str, mode: str = "append") -> None:
    """Process everything available now into a file sink, then stop."""
    q = (
        df.writeStream.format(fmt)
        .outputMode(mode)
        .option("path", path)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()


def start_batches(df: DataFrame, handler, checkpoint: str, every: str | None = None) -> StreamingQuery:
    """Start a stream that hands each micro-batch to ``handler``.

    With ``every``, such as ``2 seconds``, it takes in what has arrived at that pace until
    it is stopped; without, it ends after everything available now.
    """
    writer = df.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    return (writer.trigger(processingTime=every) if every else writer.trigger(availableNow=True)).start()


def finish(query: StreamingQuery, stopped: Callable[[], bool] | None = None, look_every: float = 0.2) -> None:
    """Wait until the stream ends by itself or ``stopped()`` is true.

    A stream is stopped between two micro-batches where possible. One that is cut off
    is repeated when the job starts again on the same checkpoint.
    """
    while not query.awaitTermination(look_every):
        if stopped and stopped() and not query.status["isTriggerActive"]:
            query.stop()


def run_batches_to_end(df: DataFrame, handler, checkpoint: str, mode: str = "update") -> None:
    """Process everything available now through ``foreachBatch``, then stop."""
    q = (
        df.writeStream.outputMode(mode)
        .foreachBatch(handler)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()


def control_stream(spark: SparkSession, base: str) -> DataFrame:
    """The job's end-of-input markers as a stream of times (column ``t``)."""
    return spark.readStream.schema(CONTROL_SCHEMA).parquet(f"{base}/_control")


def ensure_folder(spark: SparkSession, folder: str) -> None:
    """Create ``folder`` (empty) if it is missing."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(folder)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path):
        fs.mkdirs(path)


def ensure_control(spark: SparkSession, base: str) -> None:
    """Create the control folder (empty) if it is missing."""
    ensure_folder(spark, f"{base}/_control")


def summed_batches(
    events: DataFrame, keys: list[str], sums: dict[str, Column], base: str, beside: Callable[[DataFrame, int], None] | None = None
) -> DataFrame:
    """Sums of a stream per key over all its batches, however late a row arrives.

    Every micro-batch appends its own sums with its number. They are added up
    when read, one row per batch and key, so a batch that was written twice
    after a failure counts once. No row is ever too late, and no state is kept.
    ``beside`` can write something else from each batch, which is read once for both.
    """
    spark = events.sparkSession
    parts = f"{base}/parts"

    def totals(df: DataFrame) -> DataFrame:
        return df.groupBy(*keys).agg(*[F.sum(c).cast("bigint").alias(n) for n, c in sums.items()])

    def append(batch: DataFrame, batch_id: int) -> None:
        if beside:
            batch = batch.persist()
            beside(batch, batch_id)
        totals(batch).withColumn("_batch", F.lit(batch_id).cast("bigint")).write.mode("append").parquet(parts)
        batch.unpersist()

    run_batches_to_end(events, append, f"{base}/_chk/parts", mode="append")
    ensure_folder(spark, parts)
    fields = [*(events.schema[k] for k in keys), *(T.StructField(n, T.LongType()) for n in [*sums, "_batch"])]
    once = spark.read.schema(T.StructType(fields)).parquet(parts).dropDuplicates(["_batch", *keys])
    return once.groupBy(*keys).agg(*[F.sum(n).alias(n) for n in sums])


def close_windows(spark: SparkSession, base: str) -> None:
    """Write the end-of-input marker for the job under ``base``."""
    marker = spark.createDataFrame([(END_OF_INPUT,)], CONTROL_SCHEMA)
    marker.coalesce(1).write.mode("append").parquet(f"{base}/_control")


def with_marker(events: DataFrame, marker: DataFrame, time_col: str, fill: dict[str, F.Column]) -> DataFrame:
    """Union real events (``_real`` = 1) with marker rows (``_real`` = 0).

    Marker rows carry only a time; the other columns take ``fill``.
    """
    real = events.withColumn("_real", F.lit(1))
    cols = []
    for f in real.schema.fields:
        if f.name == time_col:
            cols.append(F.col("t").alias(time_col))
        elif f.name == "_real":
            cols.append(F.lit(0).alias("_real"))
        else:
            cols.append(fill.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name))
    return real.unionByName(marker.select(*cols))

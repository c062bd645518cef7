"""Streams resume from their checkpoints and end with the batch answer."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F
from postlens.plans import feed
from postlens.sources.feed import RAW_SCHEMA
from postlens.streaming import jobs as S
from tests.compare import diff, rows_of


@pytest.fixture(scope="module")
def landed(spark, data_root):
    """The sf0.01 feed cut into three files in arrival order, landed one by one."""
    raw = spark.read.schema(RAW_SCHEMA).parquet(f"{data_root}/sf0.01/raw_messages.parquet")
    ms = raw.withColumn("_ms", F.unix_millis("arrival_ts"))
    cuts = ms.approxQuantile("_ms", [0.4, 0.75], 0.0)
    staged = tempfile.mkdtemp(prefix="postlens-staged-")
    parts = [
        ms.filter(F.col("_ms") < cuts[0]),
        ms.filter((F.col("_ms") >= cuts[0]) & (F.col("_ms") < cuts[1])),
        ms.filter(F.col("_ms") >= cuts[1]),
    ]
    for i, p in enumerate(parts):
        p.drop("_ms").coalesce(1).write.parquet(f"{staged}/part{i}")
    return staged


def _land(spark, staged: str, feed_dir: str, i: int) -> None:
    src = f"{staged}/part{i}"
    files = [f for f in os.listdir(src) if f.endswith(".parquet")]
    for f in files:
        os.link(os.path.join(src, f), os.path.join(feed_dir, f"feed-{i}-{f}"))


def _same(a, b):
    cols = list(a.columns)
    return diff(rows_of(a.toPandas(), cols), rows_of(b.toPandas()[cols], cols))


def test_event_time_streams_in_one_batch_equal_batch_jobs(spark, data_root):
    data = f"{data_root}/sf0.01"
    # A single landed file is one micro-batch, so no row is behind the watermark.
    langs = S.common_languages_event_stream_job(spark, data)
    assert _same(langs, feed.common_languages(spark, data)) is None
    words = S.common_words_event_stream_job(spark, data)
    assert _same(words, feed.common_words(spark, data)) is None

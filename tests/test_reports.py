"""Reports as files, and analyses of the user's own over a stream."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from postlens.plans import custom
from tests.feeds import post, write_feed


def text_lines(folder: str) -> list[str]:
    parts = sorted(f for f in os.listdir(folder) if f.endswith(".txt"))
    return [line for f in parts for line in open(f"{folder}/{f}", encoding="utf-8").read().splitlines()]


def test_own_analysis_gives_the_same_over_a_stream(spark):
    def shouting(posts):
        return posts.where(F.upper("text") == F.col("text")).select("id", F.length("text").alias("n"))

    rows = [(0, k, k, post(k, text, "en", 7, 1000)) for k, text in enumerate(["HEY", "hey", "YOU!", "HEY"])]
    folder, out = write_feed(spark, rows), tempfile.mkdtemp(prefix="postlens-own-")
    want = [("0", 3), ("2", 4), ("3", 3)]
    assert sorted(map(tuple, custom.run_analysis(spark, folder, shouting).collect())) == want
    for _ in range(2):  # the second run resumes and adds nothing
        assert sorted(map(tuple, custom.run_analysis(spark, folder, shouting, streaming=True, out_dir=out).collect())) == want


def test_overview_per_hour(spark):
    hour = 3_600_000
    rows = [post(1, "RT @a: x", "en", 7, 5), post(2, "x", "en", 7, 6), post(3, None, None, 8, hour), post(4, "x", "en", 9)]
    got = custom.custom_analysis(spark, write_feed(spark, [(0, k, k, m) for k, m in enumerate(rows)])).collect()
    assert {tuple(r) for r in got} == {(0, 2, 1, 1), (hour, 1, 0, 1)}

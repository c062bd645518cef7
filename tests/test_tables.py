"""Landing, upserts and the one-row-per-id tables."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F

from postlens.plans import tables
from postlens.sources.sinks import read_latest, read_parts, write_version
from tests.feeds import post, write_feed


def test_land_posts_rerun_adds_nothing(spark, data_root):
    out = tempfile.mkdtemp(prefix="postlens-land-")
    data = f"{data_root}/odd"
    first = tables.land_posts(spark, data, out_dir=out)
    second = tables.land_posts(spark, data, out_dir=out)
    assert first.count() == second.count() == first.select("feed_partition", "feed_offset").distinct().count()
    raw_positions = spark.read.parquet(f"{data}/raw_messages.parquet").select("feed_partition", "feed_offset").distinct().count()
    from postlens.sources.sinks import read_latest

    quarantine = read_latest(spark, f"{out}/quarantine")
    assert first.count() + quarantine.count() == raw_positions


def test_author_upsert_in_two_steps_equals_one(spark):
    rows = [
        (0, 0, 0, post(1, "a", "en", 7, 1000, )),
        (0, 1, 5, post(2, "b", "fr", 7, 3000)),
        (0, 2, 9, post(3, "c", "en", 8, 2000)),
        (0, 3, 9, post(4, "d", None, 8, 2500)),
    ]
    full = write_feed(spark, rows)
    first_half = write_feed(spark, rows[:2])
    second_half = write_feed(spark, rows[2:])
    one = tables.author_profile_upsert(spark, full, table_dir=tempfile.mkdtemp(prefix="postlens-a1-"))
    table = tempfile.mkdtemp(prefix="postlens-a2-")
    tables.author_profile_upsert(spark, first_half, table_dir=table)
    two = tables.author_profile_upsert(spark, second_half, table_dir=table)
    assert sorted(map(tuple, one.collect())) == sorted(map(tuple, two.collect()))
    got = {r.author_id: (r.lang, r.last_ts, r.n_posts) for r in two.collect()}
    assert got == {7: ("fr", 3000, 2), 8: (None, 2500, 2)}


def test_author_upsert_over_a_grown_feed_counts_posts_once(spark):
    rows = [(0, 0, 0, post(1, "a", "en", 7, 1000)), (0, 1, 5, post(2, "b", "fr", 7, 3000)), (1, 0, 9, post(3, "c", "en", 8, 2000))]
    table = tempfile.mkdtemp(prefix="postlens-a3-")
    tables.author_profile_upsert(spark, write_feed(spark, rows[:1]), table_dir=table)
    tables.author_profile_upsert(spark, write_feed(spark, rows[:2]), table_dir=table)
    grown = tables.author_profile_upsert(spark, write_feed(spark, rows), table_dir=table)
    again = tables.author_profile_upsert(spark, write_feed(spark, rows), table_dir=table)
    want = {(7, "fr", 2), (8, "en", 1)}
    assert {(r.author_id, r.lang, r.n_posts) for r in grown.collect()} == want
    assert {(r.author_id, r.lang, r.n_posts) for r in again.collect()} == want


def test_quick_writes_always_read_back_the_newest(spark):
    base = tempfile.mkdtemp(prefix="postlens-versions-")
    for k in range(12):
        write_version(spark.range(k, k + 1).coalesce(1), base)
        assert read_latest(spark, base).first().id == k


def test_landing_a_grown_feed_writes_the_new_rows_only(spark):
    # Made-up messages; one is deliberately broken and one position is landed twice.
    rows = [(0, 0, 0, post(1, "a", "en", 7, 1000)), (0, 0, 0, post(1, "a", "en", 7, 1000)), (0, 1, 5, "{broken"), (1, 0, 9, post(2, "b", "en", 7, 1000))]
    out = tempfile.mkdtemp(prefix="postlens-grown-")
    tables.land_posts(spark, write_feed(spark, rows[:3]), out_dir=out)
    whole = tables.land_posts(spark, write_feed(spark, rows), out_dir=out)
    assert sorted(r.id for r in whole.collect()) == ["1", "2"]
    assert [r.id for r in read_latest(spark, f"{out}/posts").collect()] == ["2"]
    assert [r.value for r in read_parts(spark, f"{out}/quarantine").collect()] == ["{broken"]

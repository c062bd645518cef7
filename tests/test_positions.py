"""Tables that know which feed positions they hold, in whatever order these were landed."""

from __future__ import annotations

import tempfile

import numpy as np
import pytest
from postlens.plans import tables
from postlens.sources.sinks import read_parts
from postlens.streaming.jobs import land_posts_stream
from tests.feeds import post, write_feed
from tests.test_stream_reports import land


# Made-up messages in three pieces that were landed out of order; one is deliberately broken.
ROWS = [(k % 2, k, k, post(k, "x", "en", k % 3, 1000 + k) if k != 7 else "{broken") for k in range(12)]
PIECES = [ROWS[8:], ROWS[:3], ROWS[2:10]]


def test_authors_count_every_post_once_in_any_order(spark):
    table = tempfile.mkdtemp(prefix="postlens-authors-")
    for piece in [*PIECES, PIECES[1], ROWS]:
        merged = tables.author_profile_upsert(spark, write_feed(spark, piece), table_dir=table)
    whole = tables.author_profile_upsert(spark, write_feed(spark, ROWS), table_dir=tempfile.mkdtemp(prefix="postlens-authors-"))
    assert sorted(map(tuple, merged.collect())) == sorted(map(tuple, whole.collect()))
    assert sum(r.n_posts for r in merged.collect()) == 11


@pytest.mark.parametrize("streaming", [False, True])
def test_each_position_lands_once_in_any_order(spark, streaming):
    base, feed_dir = tempfile.mkdtemp(prefix="postlens-land-"), tempfile.mkdtemp(prefix="postlens-feed-")
    for n, piece in enumerate([*PIECES, ROWS]):
        if streaming:
            land(spark, feed_dir, f"part{n}", piece)
            posts, bad = land_posts_stream(spark, feed_dir, base), spark.read.parquet(f"{base}/quarantine")
        else:
            posts = tables.land_posts(spark, write_feed(spark, piece), out_dir=base)
            bad = read_parts(spark, f"{base}/quarantine")
    assert sorted(r.feed_offset for r in posts.collect()) == [k for k in range(12) if k != 7]
    assert [r.value for r in bad.collect()] == ["{broken"]


def test_a_repeated_first_batch_lands_once(spark):
    feed_dir, base = tempfile.mkdtemp(prefix="postlens-feed-"), tempfile.mkdtemp(prefix="postlens-land-")
    land(spark, feed_dir, "all", ROWS)
    land_posts_stream(spark, feed_dir, base)
    # A new checkpoint makes the job take the same batch again, as after a failure.
    from postlens.streaming import jobs

    jobs.run_batches_to_end(jobs._feed_stream(spark, feed_dir), jobs._Landing(f"{base}/posts", f"{base}/quarantine"), f"{base}/_chk/again", mode="append")
    assert spark.read.parquet(f"{base}/posts").count() == 11 and spark.read.parquet(f"{base}/quarantine").count() == 1

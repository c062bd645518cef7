"""Subscriptions whose lists change while the feed streams in."""

from __future__ import annotations

import tempfile

from postlens.sources.feed import SUBSCRIPTIONS_SCHEMA
from postlens.sources.sinks import read_batches
from postlens.streaming import subscriptions as L
from tests.feeds import at_ms, post
from tests.test_stream_reports import land


def set_lists(spark, table: str, *rows: tuple) -> None:
    """Add (sub_id, follow, track, seconds of the change) to the lists."""
    data = [(i, f"list {i}", follow, track, at_ms(1000 * at)) for i, follow, track, at in rows]
    spark.createDataFrame(data, SUBSCRIPTIONS_SCHEMA).coalesce(1).write.mode("append").parquet(table)


def test_changed_lists_apply_from_their_time_on(spark):
    feed_dir, base, table = (tempfile.mkdtemp(prefix="postlens-live-") for _ in range(3))
    set_lists(spark, table, (1, [7], None, 0), (2, [], ["release notes"], 0), (3, None, None, 0))
    # Made-up posts: seconds of arrival, author, author language, text.
    first = [(10, 7, "en", "one two"), (10, 7, "en", "one two three four"), (16, 7, None, "x"), (17, 8, "en", "the Notes of a #release"), (18, 8, "en", "notes")]
    land(spark, feed_dir, "a", [(0, k, 1000 * at, post(k, text, lang, user)) for k, (at, user, lang, text) in enumerate(first)] + [(0, 99, 0, "{broken")])
    L.live_subscriptions(spark, feed_dir, table, base)
    # From second 20 on, subscription 1 follows nobody and tracks a word; what arrived earlier keeps the old lists.
    set_lists(spark, table, (1, [], ["update"], 20))
    second = [(19, 7, "en", "late but followed"), (20, 7, "en", "no more"), (21, 9, "de", "UPDATE!")] + [(22, 9, "de", "update long words")] * 21
    land(spark, feed_dir, "b", [(1, k, 1000 * at, post(100 + k, text, lang, user)) for k, (at, user, lang, text) in enumerate(second)])
    got = {(r.sub_id, r.analysis, r.window_start // 1000, r.item): (r.n, r.avg_words) for r in L.live_subscriptions(spark, feed_dir, table, base).collect()}
    messages = {10: 2, 12: 0, 14: 0, 16: 1, 18: 1, 20: 1, 22: 21}
    want = {(1, "messages", at, None): (n, None) for at, n in messages.items()}
    want |= {(1, "average", at, None): v for at, v in {10: (2, 3.0), 12: (0, None), 14: (0, None), 16: (0, None), 18: (1, 3.0)}.items()}
    want |= {(1, "languages", 20, "de"): (22, None), (2, "messages", 16, None): (1, None), (2, "average", 16, None): (1, 5.0)}
    assert got == want
    lines = read_batches(spark, f"{base}/lines", "text").where("sub_id = 2").collect()
    assert [r.value for r in lines] == ["3 - the Notes of a #release"]
    assert sorted(r.n for r in read_batches(spark, f"{base}/batches").collect()) == [5, 24]
    assert [r.value for r in read_batches(spark, f"{base}/quarantine").collect()] == ["{broken"]


def test_frequent_words_of_a_subscription(spark):
    feed_dir, base, table = (tempfile.mkdtemp(prefix="postlens-live-") for _ in range(3))
    set_lists(spark, table, (1, [7], ["words"], 0))
    land(spark, feed_dir, "a", [(0, k, 31_000, post(k, "Words words tiny", "en", 7)) for k in range(11)])
    got = {(r.analysis, r.window_start, r.item): r.n for r in L.live_subscriptions(spark, feed_dir, table, base).where("analysis = 'words'").collect()}
    assert got == {("words", 30_000, "words"): 11, ("words", 30_000, "Words"): 11}

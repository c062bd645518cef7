"""The classic pipelines over selected posts and over the archive."""

from __future__ import annotations
from postlens.operators.pipelines import average_words, common_languages, common_words
from postlens.plans.custom import run_analysis
from postlens.plans.feed import malformed_messages
from postlens.sources.sinks import read_latest
from tests.feeds import post, write_feed


def test_malformed_messages_are_kept_in_a_table(spark, scratch):
    # Made-up messages: the second is deliberately broken.
    folder = write_feed(spark, [(0, 0, 1000, post(1, "fine", "en")), (0, 1, 1001, '{"id": 2')])
    for _ in range(2):
        malformed_messages(spark, folder, f"{scratch}/quarantine")
    assert [r.value for r in read_latest(spark, f"{scratch}/quarantine").collect()] == ['{"id": 2']

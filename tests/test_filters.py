"""Author and term matching, alone and through stored subscriptions."""

from __future__ import annotations

from postlens.plans import feed
from tests.feeds import post, write_feed


def _texts_matching(spark, texts, terms):
    rows = [(0, i, 0, post(i, t, "en", 5, 1000)) for i, t in enumerate(texts)]
    got = feed.track_terms(spark, write_feed(spark, rows), terms)
    return sorted(r.feed_offset for r in got.collect())


def test_single_word_term(spark):
    texts = ["new API", "#api", "api!", "rapid", "apis", None, "twitter's api"]
    assert _texts_matching(spark, texts, ["api"]) == [0, 1, 2, 6]


def test_multi_word_term_and_accents(spark):
    texts = ["data is open", "open door", "Caf\u00e9 au lait", "cafe\u0301 noir"]
    assert _texts_matching(spark, texts, ["open data"]) == [0]
    # A decomposed accent is not a letter: 'cafe' + combining mark splits the word.
    assert _texts_matching(spark, texts, ["caf\u00e9"]) == [2]


def test_subscription_filter_once_per_match(spark):
    rows = [
        (0, 0, 0, post(1, "hi", "en", 7, 1000)),
        (0, 1, 0, post(2, "api", "en", 8, 1000)),
        (0, 2, 0, post(3, "api", "en", 7, 1000)),
        (0, 3, 0, post(4, "hi", "en", 8, 1000)),
        (0, 2, 0, post(3, "api", "en", 7, 1000)),
    ]
    subs = [
        (1, "one", [7, 7], ["API"]),
        (2, "none", None, None),
        (3, "blank", [], ["  ", "#"]),
        (4, "terms", None, ["#Api", "hi there"]),
    ]
    folder = write_feed(spark, rows, subscriptions=subs)
    got = sorted((r.sub_id, r.feed_offset) for r in feed.subscription_filter(spark, folder).collect())
    assert got == [(1, 0), (1, 1), (1, 2), (1, 2), (4, 1), (4, 2), (4, 2)]
    vol = {(r.sub_id, r.n_matched, r.n_by_author, r.n_by_term) for r in feed.subscription_volume(spark, folder).collect()}
    assert vol == {(1, 4, 3, 3), (4, 3, 0, 3)}
    terms = {(r.sub_id, r.term, r.n) for r in feed.term_volume(spark, folder).collect()}
    assert terms == {(1, "API", 3), (4, "#Api", 3)}


def test_follow_authors_whole_numbers_only(spark):
    rows = [
        (0, 0, 0, post(1, "a", "en", 1234, 0)),
        (0, 1, 0, post(2, "a", "en", "566788", 0)),
        (0, 2, 0, post(3, "a", "en", "1234.0", 0)),
        (0, 3, 0, post(4, "a", has_user=False)),
    ]
    got = sorted(r.feed_offset for r in feed.follow_authors(spark, write_feed(spark, rows)).collect())
    assert got == [0, 1]

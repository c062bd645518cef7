"""Acceptance, default fields and quarantine of raw messages."""

from __future__ import annotations

import pytest

from postlens.operators.parse import malformed_messages, parse_posts
from postlens.plans import feed
from tests.feeds import post, write_feed

# (value, accepted, lang, id, text): made-up messages covering the edge cases.
CASES = [
    ('{"id":1,"text":"good morning","user":{"lang":"en"}}', True, "en", "1", "good morning"),
    ('{"id":2,"text":"hi","lang":"en","user":{"lang":"fr"}}', True, "fr", "2", "hi"),
    ('{"id":900000000000000001,"text":"hi"}', True, "unknown", "900000000000000001", "hi"),
    ('{"id":4,"text":"hi","user":{}}', True, None, "4", "hi"),
    ('{"id":5,"user":{"lang":"en"}}', True, "en", "5", None),
    ('{"delete":{"status":{"id":6}}}', True, "unknown", None, None),
    ('{"id":7,"text":"cut', False, None, None, None),
    ('{"id":8,"text":"hi","user":"x"}', False, None, None, None),
    ('[{"id":9}]', False, None, None, None),
    ("null", False, None, None, None),
    ("", False, None, None, None),
    ("{id:10}", False, None, None, None),
    ('{"id":11} junk', True, "unknown", "11", None),
    ('{"id":12,"text":{"a":1}}', True, "unknown", "12", '{"a":1}'),
    ('{"id":1.25e+17,"text":"hi"}', True, "unknown", "1.25E17", "hi"),
    ('﻿{"id":13}', False, None, None, None),
    (' \n{"id":14,"user":null}', True, "unknown", "14", None),
    ('{"id":15}{"id":16}', True, "unknown", "15", None),
    ('"just a string"', False, None, None, None),
    ("42", False, None, None, None),
    ('{"id":17,"user":[1]}', False, None, None, None),
    ('{"id":18,"user":{"lang":"EN "}}', True, "EN ", "18", None),
]


@pytest.fixture(scope="module")
def folder(spark):
    rows = [(0, i, 1000 + i, v) for i, (v, *_rest) in enumerate(CASES)]
    return write_feed(spark, rows)


def test_accepted_and_fields(spark, folder):
    got = {r.feed_offset: r for r in feed.parse_posts(spark, folder).collect()}
    for i, (value, ok, lang, pid, text) in enumerate(CASES):
        assert (i in got) == ok, value
        if ok:
            assert (got[i].lang, got[i].id, got[i].text) == (lang, pid, text), value


def test_every_row_is_parsed_or_quarantined(spark, folder):
    raw = spark.read.parquet(f"{folder}/raw_messages.parquet")
    good = parse_posts(raw).select("feed_partition", "feed_offset")
    bad = malformed_messages(raw).select("feed_partition", "feed_offset")
    assert good.count() + bad.count() == raw.count()
    assert good.intersect(bad).count() == 0
    values = {r.feed_offset: r.value for r in malformed_messages(raw).collect()}
    assert values[10] == ""


def test_event_time_needs_digits(spark):
    rows = [
        (0, 0, 0, '{"id":1,"timestamp_ms":"1700000000123"}'),
        (0, 1, 0, '{"id":2,"timestamp_ms":"17e3"}'),
        (0, 2, 0, '{"id":3,"timestamp_ms":""}'),
        (0, 3, 0, '{"id":4}'),
    ]
    got = {r.id: r.ts for r in feed.parse_posts(spark, write_feed(spark, rows)).collect()}
    assert got == {"1": 1700000000123, "2": None, "3": None, "4": None}


def test_scan_reads_only_needed_columns_and_parses_once(spark, data_root):
    df = feed.common_words(spark, f"{data_root}/sf0.001")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert plan.count("from_json") == 1, plan
    assert "msg_key" not in plan.split("ReadSchema:")[1].split("\n")[0]
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan


def test_messages_that_are_not_json_are_malformed(spark):
    # Made-up broken messages: single quotes, a number that JSON lacks.
    folder = write_feed(spark, [(0, 0, 0, "{'id':1}"), (0, 1, 0, '{"id":NaN}'), (0, 2, 0, '{"id":3}')])
    assert [r.feed_offset for r in feed.parse_posts(spark, folder).collect()] == [2]
    assert {r.feed_offset for r in feed.malformed_messages(spark, folder).collect()} == {0, 1}


def test_hashtag_without_text_is_not_counted(spark):
    tags = {"hashtags": [{"text": "Spark", "indices": [0, 1]}, {"indices": [2, 3]}]}
    folder = write_feed(spark, [(0, 0, 0, post(1, "x", "en", 7, 1000, entities=tags))])
    assert [(r.tag, r.n_posts) for r in feed.hashtag_counts(spark, folder).collect()] == [("spark", 1)]


def test_hashtag_pairs_count_a_post_once(spark):
    def tags(*texts):
        return {"hashtags": [{"text": t} for t in texts]}

    rows = [post(1, "x", "en", 7, 1000, id_str="1", entities=tags("B", "a", "A", "c")), post(1, "x", "en", 7, 1000, id_str="1", entities=tags("a", "b")), post(2, "x", "en", 7, 1000, id_str="2", entities=tags("b", "a")), post(3, "x", "en", 7, 1000, id_str="3")]
    folder = write_feed(spark, [(0, k, 0, r) for k, r in enumerate(rows)])
    assert {tuple(r) for r in feed.hashtag_cooccurrence(spark, folder).collect()} == {(0, "a", "b", 2), (0, "a", "c", 1), (0, "b", "c", 1)}


def test_text_of_another_type_stays_as_written(spark):
    # Made-up messages whose text is no string, next to strings that look like it.
    written = ['{"a": 1.50, "b":["😂 ]}", 2]}', "[ ]", "1.50", "true"]
    values = ['{"q":{"text":7},"text":' + w + ',"user":null}' for w in written]
    values += ['{"id":1,"text":"{ 5 }"}', '{"id":2,"text":"1.50"}', '{"retweeted_status":{"text":5}}']
    folder = write_feed(spark, [(0, k, 0, v) for k, v in enumerate(values)])
    got = {r.feed_offset: r.text for r in feed.parse_posts(spark, folder).collect()}
    assert [got[k] for k in range(len(values))] == [*written, "{ 5 }", "1.50", None]


def test_fields_of_another_type_are_null(spark):
    # Made-up messages: all fields in their own type, all in another, odd nesting, a repeated key.
    right = (
        '{"id_str":"1","created_at":"Mon Mar 02 08:00:00 +0000 2026","lang":"en","user":{"id":7,"screen_name":"ann","followers_count":5,"verified":true},'
        '"retweeted_status":{"id_str":"9"},"entities":{"hashtags":[{"text":"A"},{}],"user_mentions":[{"id":4},{"id":null}]}}'
    )
    wrong = (
        '{"id_str":1,"created_at":5,"lang":["en"],"user":{"id":"7","screen_name":{"a":1},"followers_count":"5","verified":"true"},'
        '"retweeted_status":{"id_str":9},"entities":{"hashtags":[{"text":3}],"user_mentions":[{"id":"4"}]}}'
    )
    odd = '{"id_str":"3","user":null,"retweeted_status":"x","entities":{"hashtags":{},"user_mentions":[]}}'
    repeated = '{"id_str":"4","entities":{"a":1,"a":2}}'
    folder = write_feed(spark, [(0, k, 0, v) for k, v in enumerate([right, wrong, odd, repeated, '{"user":5}'])])
    rows = {r.feed_offset: tuple(r)[2:] for r in feed.extract_fields(spark, folder).collect()}
    assert set(rows) == {0, 1, 2, 3}
    assert rows[0][0] == "1" and rows[0][1] is not None
    assert rows[0][2:] == (7, "ann", 5, True, "en", "9", ["A", None], [4, None])
    assert rows[1] == (None,) * 8 + ([None], [None])
    assert rows[2] == ("3",) + (None,) * 8 + ([],)

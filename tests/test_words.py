"""Tokens, word counts, long words and the windowed word jobs."""

from __future__ import annotations

import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from postlens.functions.text import long_word, tokens, utf16_length
from postlens.plans import feed
from tests.feeds import post, write_feed

TOKEN_CASES = [
    ("four seven eleven", ["four", "seven", "eleven"], ["seven", "eleven"]),
    ("a b ", ["a", "b"], []),
    (" a b", ["", "a", "b"], []),
    ("", [""], []),
    ("   ", [], []),
    ("a\t\tb\nc\x0bd", ["a", "b", "c", "d"], []),
    ("ab cd", ["ab cd"], ["ab cd"]),
    ("Hello hello hello!", ["Hello", "hello", "hello!"], ["Hello", "hello", "hello!"]),
    ("😀😀 😀😀😀", ["😀😀", "😀😀😀"], ["😀😀😀"]),
]


def _java_split(text: str) -> list[str]:
    # Python model of Java's split("\\s+"): leading empty token kept, trailing removed.
    if text == "":
        return [""]
    parts = re.split(r"[ \t\n\x0b\f\r]+", text)
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def test_token_fixtures(spark):
    df = spark.createDataFrame([(t,) for t, _, _ in TOKEN_CASES], "text string")
    got = df.select(
        "text", tokens("text").alias("t"), F.filter(tokens("text"), lambda w: long_word(w)).alias("long")
    ).collect()
    for row, (text, want, want_long) in zip(got, TOKEN_CASES):
        assert row.t == want, text
        assert row.long == want_long, text


@settings(max_examples=60, deadline=None)
@given(st.lists(st.text(alphabet=" \t\n\x0b\f\r ab😀é", max_size=12), min_size=1, max_size=8))
def test_tokens_match_java_split(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "text string")
    got = [r.t for r in df.select(tokens("text").alias("t")).collect()]
    assert got == [_java_split(t) for t in texts]


def test_utf16_length(spark):
    df = spark.createDataFrame([("abcd",), ("😀😀😀",), ("é",)], "w string")
    assert [r.n for r in df.select(utf16_length("w").alias("n")).collect()] == [4, 6, 1]


def test_thresholds_and_exact_words(spark):
    rows = []
    off = 0
    # One English post with 'spark' 11 times, 'table' 10 times and 'data' 11 times.
    text = " ".join(["spark"] * 11 + ["table"] * 10 + ["data"] * 11)
    rows.append((0, off, 0, post(1, text, "en", 7, 1000)))
    off += 1
    # 'Spark' 6 times and 'spark' 6 times in one window: different words.
    rows.append((0, off, 0, post(2, " ".join(["Spark"] * 6 + ["spark"] * 6), "en", 7, 61000)))
    off += 1
    # en-gb is not English.
    rows.append((0, off, 0, post(3, " ".join(["spark"] * 11), "en-gb", 7, 121000)))
    folder = write_feed(spark, rows)
    got = {(r.window_start, r.word, r.n) for r in feed.common_words(spark, folder).collect()}
    assert got == {(0, "spark", 11)}


def test_language_threshold(spark):
    rows = []
    for i in range(21):
        rows.append((0, len(rows), 0, post(i, "x", "en", 1, 1000)))
    for i in range(20):
        rows.append((0, len(rows), 0, post(100 + i, "x", "fr", 1, 1000)))
    for i in range(21):
        rows.append((0, len(rows), 0, post(200 + i, "x", has_user=False, ts_ms=1000)))
    for i in range(20):
        rows.append((0, len(rows), 0, post(300 + i, "x", "de", 1, 9999)))
    rows.append((0, len(rows), 0, post(400, "x", "de", 1, 10000)))
    got = {(r.window_start, r.lang, r.n) for r in feed.common_languages(spark, write_feed(spark, rows)).collect()}
    assert got == {(0, "en", 21), (0, "unknown", 21)}

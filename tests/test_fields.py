"""Fields declared by the caller."""

from __future__ import annotations

import pytest

from postlens.operators.fields import declared_fields
from postlens.plans import feed
from postlens.sources.feed import ARCHIVE_SCHEMA
from tests.feeds import write_feed

MESSAGE = (
    '{"id":12345678901,"text":"x","user":{"id":7,"name":"Ann"},"place":{"box":[[1.5,2],[3,"4"]],"it\'s":{"a.b":true}},'
    '"small":300,"ratio":2,"tags":[{"n":1},null,{"n":"1"}]}'
)


def test_any_nested_subset_can_be_read(spark):
    folder = write_feed(spark, [(0, 0, 0, MESSAGE), (0, 1, 0, '{"user":null,"tags":{},"place":[]}'), (0, 2, 0, '{"user":5,"small":1}'), (0, 3, 0, "{broken")])
    raw = spark.read.parquet(f"{folder}/raw_messages.parquet").select("feed_offset", "value")
    schema = "place struct<box: array<array<double>>, `it's`: struct<`a.b`: boolean>>, small tinyint, ratio double, id int, tags array<struct<n: int>>, missing string"
    got = {r.feed_offset: r.fields for r in declared_fields(raw, schema).collect()}
    assert set(got) == {0, 1} and tuple(got[1]) == (None,) * 6
    assert tuple(got[0])[1:] == (None, 2.0, None, [(1,), None, (None,)], None)
    assert tuple(got[0].place) == ([[1.5, 2.0], [3.0, None]], (True,))


def test_fields_never_change_what_is_accepted(spark, data_root):
    for folder in ("odd", "sf0.001"):
        raw = feed.read_messages(spark, f"{data_root}/{folder}")
        schema = ARCHIVE_SCHEMA.simpleString().removeprefix("struct<").removesuffix(",landed_at:timestamp>")
        want = feed.parse_posts(spark, f"{data_root}/{folder}")
        for declared in (schema, "lang string"):
            assert declared_fields(raw, declared).count() == want.count()


def test_types_that_messages_lack_are_refused(spark):
    with pytest.raises(ValueError, match="date"):
        declared_fields(spark.createDataFrame([("{}",)], "value string"), "born date")


def test_raw_messages_come_back_unchanged(spark):
    rows = [(0, 5, 1500, MESSAGE), (0, 5, 1500, MESSAGE), (1, 0, 0, "{broken \n"), (2, 1, 3, "")]
    got = feed.read_messages(spark, write_feed(spark, rows)).selectExpr("feed_partition", "feed_offset", "unix_millis(arrival_ts)", "value")
    assert sorted(map(tuple, got.collect())) == sorted(rows)

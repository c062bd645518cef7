"""Building small raw feeds for tests. All messages here are made up for the tests."""

from __future__ import annotations

import datetime as dt
import json
import os
import tempfile

from postlens.sources.feed import RAW_SCHEMA, SUBSCRIPTIONS_SCHEMA

EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)


def at_ms(ms: int) -> dt.datetime:
    return EPOCH + dt.timedelta(milliseconds=ms)


def post(pid, text=None, lang=None, user_id=None, ts_ms=None, has_user=True, **extra) -> str:
    """A compact JSON post message."""
    msg = {"id": pid}
    if text is not None:
        msg["text"] = text
    if has_user:
        user = {}
        if user_id is not None:
            user["id"] = user_id
        if lang is not None:
            user["lang"] = lang
        msg["user"] = user
    if ts_ms is not None:
        msg["timestamp_ms"] = str(ts_ms)
    msg.update(extra)
    return json.dumps(msg, ensure_ascii=False, separators=(",", ":"))


def write_feed(spark, rows, folder: str | None = None, subscriptions=None) -> str:
    """Write ``rows`` of (partition, offset, arrival_ms, value) as a table folder."""
    folder = folder or tempfile.mkdtemp(prefix="postlens-feed-")
    data = [(p, o, at_ms(a), None, v) for p, o, a, v in rows]
    spark.createDataFrame(data, RAW_SCHEMA).coalesce(1).write.mode("errorifexists").parquet(
        os.path.join(folder, "raw_messages.parquet")
    )
    if subscriptions is not None:
        subs = [(i, n, f, t, at_ms(0)) for i, n, f, t in subscriptions]
        spark.createDataFrame(subs, SUBSCRIPTIONS_SCHEMA).coalesce(1).write.parquet(
            os.path.join(folder, "subscriptions.parquet")
        )
    return folder

"""Jobs over whole test tables against plain Python that follows the same rules row by row."""

from __future__ import annotations

import math
import tempfile
from collections import Counter

import pytest

from postlens.functions.time import DAY_MS
from postlens.plans import extended_archive, search, tables
from postlens.sources.feed import ARCHIVE_SCHEMA
from postlens.streaming import jobs
from tests import plain
from tests.feeds import post, write_feed
from tests.plain import accepted, integer, micros, within, words

FOLDERS = pytest.mark.parametrize("folder", ["odd", "sf0.001"])


@FOLDERS
def test_bursts_of_hashtags(spark, data_root, folder):
    counts, starts = Counter(), set()
    for r, m in accepted(f"{data_root}/{folder}"):
        start = micros(r["arrival_ts"]) // 10_000_000 * 10_000
        starts.add(start)
        tags = within(m, "entities", "hashtags") or []
        counts.update((start, t) for t in {t["text"].lower() for t in tags if isinstance(t.get("text"), str)})
    want = {}
    for (start, tag), n in counts.items():
        windows = min(10, (start - min(starts)) // 10_000)
        usual = sum(counts[start - k * 10_000, tag] for k in range(1, 11)) / windows if windows else math.inf
        if n > 10 and n > 3 * usual:
            want[start, tag] = (n, pytest.approx(usual))
    got = {(r.window_start, r.tag): (r.n, r.usual_n) for r in jobs.hashtag_bursts_stream_job(spark, f"{data_root}/{folder}").collect()}
    assert got == want and (want or folder != "odd")


@FOLDERS
def test_most_relevant_posts(spark, data_root, folder):
    data, index = f"{data_root}/{folder}", tempfile.mkdtemp(prefix="postlens-index-")
    posts = {r.id: (r.origin, r.text, Counter(words(r.text))) for r in tables.unified_posts(spark, data).where("text IS NOT NULL").collect()}
    mean = sum(c.total() for _, _, c in posts.values()) / len(posts)
    holders = Counter(w for _, _, c in posts.values() for w in c)
    want = []
    for sub in sorted(plain.table(data, "subscriptions"), key=lambda s: s["sub_id"]):
        asked = sorted({w for t in sub["track"] or [] if t for w in words(t)})
        scores = []
        for pid, (_, _, c) in posts.items():
            parts = [math.log1p((len(posts) - holders[w] + 0.5) / (holders[w] + 0.5)) * 2.2 * c[w] / (c[w] + 1.2 * (0.25 + 0.75 * c.total() / mean)) for w in asked if c[w]]
            scores += [(-round(sum(parts), 9), pid)] if parts else []
        want += [(sub["sub_id"], k, pid, *posts[pid][:2], pytest.approx(-s, abs=2e-9)) for k, (s, pid) in enumerate(sorted(scores)[:10], 1)]
    got = search.search_posts(spark, data, index_dir=index).select("sub_id", "rank", "id", "origin", "text", "score").collect()
    assert sorted(map(tuple, got)) == want
    # The index stays for later searches.
    again = search.search(spark, index, spark.createDataFrame([("q", "twitter"), ("q", None)], "search string, word string"), k=3)
    assert again.count() == min(3, holders["twitter"])


def shaped(value, kind):
    """A JSON value as a column of the archive has it; None where it is of another type."""
    name = kind.typeName()
    if name == "struct":
        return {f.name: shaped(value.get(f.name), f.dataType) for f in kind} if isinstance(value, dict) else None
    if name == "array":
        return [shaped(v, kind.elementType) for v in value] if isinstance(value, list) else None
    return value if isinstance(value, {"string": str, "boolean": bool}.get(name, int)) and (name == "boolean" or not isinstance(value, bool)) else None


@FOLDERS
def test_archive_with_the_feed_rolled_in(spark, data_root, folder):
    data = f"{data_root}/{folder}"
    best, deleted = {}, set()
    for r in plain.table(data, "post_archive"):
        rank = (micros(r["landed_at"]), 0, 0, 0)
        best[r["id"]] = max(best.get(r["id"], (rank, r)), (rank, r), key=lambda c: c[0])
    for r, m in accepted(data):
        status = within(m, "delete", "status") or {}
        deleted.add(str(status.get("id_str") or int(status.get("id") or 0)))
        pid = m.get("id_str")
        if isinstance(pid, str) and pid.isdigit():
            row = {f.name: shaped(m.get(f.name), f.dataType) for f in ARCHIVE_SCHEMA if f.name != "landed_at"} | {"id": int(pid), "landed_at": r["arrival_ts"]}
            if not isinstance(m.get("text"), str | None):
                row["text"] = None  # kept as written, which plain Python doesn't know
            rank = (micros(r["arrival_ts"]), 1, -r["feed_partition"], -r["feed_offset"])
            best[int(pid)] = max(best.get(int(pid), (rank, row)), (rank, row), key=lambda c: c[0])
    want = {i: r for i, (_, r) in best.items() if str(i) not in deleted}
    result = extended_archive.extend_archive(spark, data)
    assert result.columns == ARCHIVE_SCHEMA.names
    got = {r.id: r.asDict(recursive=True) for r in result.collect()}
    assert set(got) == set(want)
    for i, row in want.items():
        row["landed_at"], got[i]["landed_at"] = micros(row["landed_at"]), got[i]["landed_at"].astimezone().timestamp() * 1_000_000
        assert abs(got[i].pop("landed_at") - row.pop("landed_at")) < 2
        assert {k: v for k, v in got[i].items() if k != "text" or row["text"] is not None} == {k: v for k, v in row.items() if k != "text" or v is not None}


def test_pieces_of_the_feed_in_any_order_give_one_archive(spark):
    # Made-up posts; the notice comes before the post that it names, and one message is deliberately broken.
    rows = [
        (0, 0, 10, '{"delete":{"status":{"id":5}}}'), (0, 1, 20, post(5, "gone", "en", 7, id_str="5")), (0, 2, 30, post(6, "old", "en", 7, id_str="6")),
        (1, 0, 40, post(6, "new", "en", 7, id_str="6")), (0, 3, 40, post(6, "first of two", "en", 7, id_str="6")), (0, 4, DAY_MS, "{broken"),
    ]
    table = tempfile.mkdtemp(prefix="postlens-extended-")
    for piece in (rows[3:], rows[:2], rows[1:5], rows):
        folder = write_feed(spark, piece)
        spark.createDataFrame([], ARCHIVE_SCHEMA).write.parquet(f"{folder}/post_archive.parquet")
        result = extended_archive.extend_archive(spark, folder, table_dir=table)
    assert [(r.id, r.text) for r in result.collect()] == [(6, "first of two")]

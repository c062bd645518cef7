"""Text reports of a stream: readable while it runs, whole and in order after late files and restarts."""

from __future__ import annotations

import os
import tempfile
import time

from postlens.sources.sinks import read_batches
from postlens.streaming import reports as R
from tests.feeds import post, write_feed

LINE = "-" * 24


def land(spark, feed_dir: str, name: str, rows: list[tuple]) -> None:
    """Put ``rows`` into the feed folder as one new file."""
    table = f"{write_feed(spark, rows)}/raw_messages.parquet"
    part = next(f for f in os.listdir(table) if f.endswith(".parquet"))
    os.link(f"{table}/{part}", f"{feed_dir}/{name}.parquet")


def text_of(spark, base: str, report: str) -> list[str]:
    """The report as a reader of its files sees it."""
    lines = []
    for folder in R.text_files(spark, base, report):
        for part in sorted(f for f in os.listdir(folder.removeprefix("file:")) if f.endswith(".txt")):
            with open(f"{folder.removeprefix('file:')}/{part}", encoding="utf-8") as f:
                lines += f.read().splitlines()
    return lines


def expected(rows: list[tuple]) -> dict[str, list[str]]:
    """The three reports of rows (seconds, author language, text), worked out window by window."""
    out = {"languages": [], "words": [], "average": []}
    for name, size in (("languages", 10), ("words", 30), ("average", 2)):
        own = [r for r in rows if name == "languages" or r[1] == "en"]
        for start in range(min(r[0] for r in own) // size * size, max(r[0] for r in own) + 1, size):
            here = [r for r in own if start <= r[0] < start + size]
            if name == "average":
                n = [len(r[2].split()) for r in here]
                out[name] += [*sorted(map(str, n)), LINE, f"Average: {sum(n) / len(n) if n else 'NaN'}", LINE]
                continue
            items = [r[1] for r in here] if name == "languages" else [w for r in here for w in r[2].split() if len(w) > 4]
            least = 20 if name == "languages" else 10
            out[name] += [*sorted(f"{i} : {items.count(i)}" for i in set(items) if items.count(i) > least), LINE]
    return out


def blocks(lines: list[str]) -> list[list[str]]:
    """The lines between hyphens, whose order within a block doesn't matter."""
    out = [[]]
    for line in lines:
        out[-1] = sorted([*out[-1], line]) if line != LINE else out[-1]
        out += [[]] if line == LINE else []
    return out


def test_late_files_and_restarts_leave_each_window_once(spark):
    # Made-up posts: seconds of arrival, author language, text. The last file is the oldest.
    parts = [
        [(200 + k % 25, "en" if k % 3 else "fr", "plain words stand here" if k % 2 else "short") for k in range(90)],
        [(330, "en", "after a gap of empty windows")] + [(205, "en", "plain again")] * 12,
        [(61, "de", "nothing English"), (95, "en", "early")],
    ]
    feed_dir, base = tempfile.mkdtemp(prefix="postlens-feed-"), tempfile.mkdtemp(prefix="postlens-reports-")
    seen = []
    for n, part in enumerate(parts):
        rows = [(n, k, 1000 * at, post(k, text, lang, 7)) for k, (at, lang, text) in enumerate(part)]
        land(spark, feed_dir, f"part{n}", [*rows, (n, 999, 200_000, "{broken")])
        got = R.text_reports(spark, feed_dir, base)
        seen += part
        want = expected(seen)
        for report in R.REPORTS:
            text = text_of(spark, base, report)
            assert blocks(text) == blocks(want[report]), report
            rows = got.where(R.F.col("report") == report).orderBy("window_start", "block").collect()
            assert sorted(r.line for r in rows) == sorted(text)
    assert read_batches(spark, f"{base}/quarantine").count() == 3
    assert R.text_reports(spark, feed_dir, base).count() == sum(map(len, expected(seen).values()))


def test_a_job_takes_in_files_while_it_runs(spark):
    feed_dir, base = tempfile.mkdtemp(prefix="postlens-feed-"), tempfile.mkdtemp(prefix="postlens-reports-")
    land(spark, feed_dir, "first", [(0, 0, 2000, post(1, "one two", "en", 7))])
    landed, began = [], time.monotonic()

    def stopped() -> bool:
        text = text_of(spark, base, "average")
        if not landed and "Average: 2.0" in text:
            land(spark, feed_dir, "second", [(0, 1, 4000, post(2, "one two three", "en", 7))])
            landed.append(True)
        return "Average: 3.0" in text or time.monotonic() - began > 120

    R.text_reports(spark, feed_dir, base, every="1 second", stopped=stopped)
    assert text_of(spark, base, "average") == ["2", LINE, "Average: 2.0", LINE, "3", LINE, "Average: 3.0", LINE]

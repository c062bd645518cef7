"""Order-dependent operators against brute-force models, with one very hot key."""

from __future__ import annotations

import random


from postlens.operators.ordered import behind_watermark, sessions, value_changes
from tests.feeds import at_ms


def _brute_sessions(events, gap):
    out = []
    by_key = {}
    for k, t in events:
        by_key.setdefault(k, []).append(t)
    for k, ts in by_key.items():
        ts.sort()
        start = last = ts[0]
        n = 1
        for t in ts[1:]:
            if t - last >= gap:
                out.append((k, start, last, n))
                start, n = t, 0
            last = t
            n += 1
        out.append((k, start, last, n))
    return sorted(out)


def test_sessions_hot_key_and_bucket_edges(spark):
    rnd = random.Random(5)
    events = []
    # Made-up activity: key 1 is hot and spans many one-hour buckets.
    t = 0
    for _ in range(3000):
        t += rnd.choice([1, 10, 1000, 60_000, 299_999, 300_000, 700_000])
        events.append((1, t))
        if rnd.random() < 0.1:
            events.append((1, t))
    for k in range(2, 30):
        for _ in range(rnd.randint(1, 30)):
            events.append((k, rnd.randint(0, 20_000_000)))
    # Times on both sides of a bucket edge.
    events += [(99, 3_599_999), (99, 3_600_000), (99, 3_899_999), (99, 7_200_000)]
    df = spark.createDataFrame(events, "k bigint, ts bigint")
    got = sorted(tuple(r) for r in sessions(df, "k", "ts", 300_000).select("k", "session_start", "session_last", "n_posts").collect())
    assert got == _brute_sessions(events, 300_000)


def test_value_changes_against_brute_force(spark):
    rnd = random.Random(7)
    rows = []
    for i in range(2000):
        key = 1 if i % 3 else rnd.randint(2, 6)
        ts = rnd.randint(0, 600_000)
        rows.append((key, ts, i % 4, i, rnd.choice(["en", "EN", None, "fr"])))
    rows.append(rows[10])
    df = spark.createDataFrame(rows, "k bigint, ts bigint, p int, o bigint, v string")
    got = sorted(
        (r.k, r.ts, r.o, r.old_value, r.v)
        for r in value_changes(df, "k", ["ts", "p", "o"], "v", "ts", bucket_ms=10_000).collect()
    )
    want = []
    by_key = {}
    for r in rows:
        by_key.setdefault(r[0], []).append(r)
    for k, rs in by_key.items():
        rs.sort(key=lambda r: (r[1], r[2], r[3]))
        for a, b in zip(rs, rs[1:]):
            if a[4] != b[4]:
                want.append((k, b[1], b[3], a[4], b[4]))
    assert got == sorted(want)


def test_behind_watermark_against_brute_force(spark):
    rnd = random.Random(11)
    rows = []
    for i in range(1500):
        arrival = rnd.randint(0, 30_000)
        rows.append((at_ms(arrival), rnd.randint(0, 3), i, arrival - rnd.choice([0, 100, 2500, 60_000])))
    rows.append(rows[3])
    df = spark.createDataFrame(rows, "arrival_ts timestamp, p int, o bigint, ts bigint")
    got = sorted(
        (r.o, r.watermark) for r in behind_watermark(df, ["arrival_ts", "p", "o"], "ts", 2000, bucket_ms=500).collect()
    )
    order = sorted(rows, key=lambda r: (r[0], r[1], r[2]))
    want = []
    best = None
    for i, r in enumerate(order):
        if best is not None and r[3] < best - 2000:
            want.append((r[2], best - 2000))
        best = r[3] if best is None else max(best, r[3])
    assert got == sorted(want)

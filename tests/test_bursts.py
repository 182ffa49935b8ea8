"""Debounce and burst numbering against a brute-force pass over sorted events."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from keyspace.operators.bursts import burst_summary, closing_events
from keyspace.operators.keystrokes import debounce


def events(spark, rows):
    return spark.createDataFrame(rows, "session_id long, event_id long, ms long, text string") \
        .withColumn("ts", F.timestamp_millis("ms")).drop("ms")


def test_debounce_rule(spark):
    rows = [(1, 1, 0, "a"), (1, 2, 100, "ad"), (1, 3, 400, "adm"), (1, 4, 701, "admin"),
            (1, 5, 60_000, "z"), (2, 6, 0, None), (2, 7, 10, "")]
    got = [r["text"] for r in debounce(events(spark, rows)).orderBy("session_id", "ts").collect()]
    assert got == ["adm", "admin", "z", ""]


def brute(rows, gap_ms):
    out = {}
    by = {}
    for r in rows:
        by.setdefault(r[0], []).append(r)
    for sid, rs in by.items():
        rs.sort(key=lambda r: (r[2], r[1]))
        start = rs[0]
        n = 0
        for i, r in enumerate(rs):
            n += 1
            nxt = rs[i + 1] if i + 1 < len(rs) else None
            if nxt is None or nxt[2] - r[2] > gap_ms:
                out[r[1]] = (start[2], n)
                if nxt is not None:
                    start, n = nxt, 0
    return out


def test_bucketed_bursts_match_brute_force(spark):
    rng = random.Random(7)
    rows = []
    eid = 0
    for sid in range(1, 6):
        t = 0
        for _ in range(rng.randint(1, 400) if sid > 1 else 3000):
            t += rng.choice([0, 50, 299, 300, 301, 900, 5_000, 70_000])
            eid += 1
            rows.append((sid, eid, t, "x"))
    df = events(spark, rows)
    want = brute(rows, 300)
    for bucket_us in (300_000, 1_000_000, 3_600_000_000):
        closes = closing_events(df, "session_id", "ts", ["ts", "event_id"], 300_000, bucket_us)
        assert {r["event_id"] for r in closes.collect()} == set(want)
        summ = burst_summary(df, "session_id", "ts", ["ts", "event_id"], 300_000, bucket_us)
        got = {r["event_id"]: (int(r["started_at"].timestamp() * 1000 + 0.5), r["events"])
               for r in summ.collect()}
        assert got == want

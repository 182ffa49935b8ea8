"""Streams equal their batch jobs, across batch boundaries and a restart."""

from __future__ import annotations

import os
import random

from pyspark.sql import functions as F

from keyspace.operators import keystrokes as ks
from keyspace.operators.registry import registry_dedup
from keyspace.plans.availability import check_availability, index_keys
from keyspace.sources.tables import KEYSTROKES, PROBES, TAKEN_NAMES
from keyspace.streaming import jobs
from keyspace.streaming import keystrokes as live
from keyspace.streaming import probes as probe_stream
from keyspace.streaming import registry as reg_stream

BASE_MS = 1_796_000_000_000


def made_up_keystrokes(seed: int = 11):
    """Made-up typing sessions with copies, re-deliveries, late events and null text."""
    rng = random.Random(seed)
    rows, eid = [], 0
    for sid in range(1, 9):
        t = BASE_MS + sid * 1000
        for name in ["ana", "bruno_lima", "caro"][: rng.randint(1, 3)]:
            typed = ""
            for ch in name:
                typed += ch
                t += rng.choice([40, 120, 300, 301, 800])
                eid += 1
                recv = t + rng.randint(20, 3000)
                text = typed if rng.random() > 0.05 else None
                if rng.random() < 0.05:
                    recv = t + 3 * 3600 * 1000  # arrives hours late
                rows.append((sid, eid, t, text, recv))
                if rng.random() < 0.1:
                    rows.append((sid, eid, t, text, recv))  # exact copy
                if rng.random() < 0.1:
                    rows.append((sid, eid, t, text, recv + 14 * 60 * 1000))  # re-delivery
            t += rng.choice([5_000, 60_000])
    rows.sort(key=lambda r: r[4])
    return rows


def write_parts(spark, rows, schema, folder, parts, ts_cols):
    size = -(-len(rows) // parts)
    for i in range(parts):
        chunk = rows[i * size:(i + 1) * size]
        df = spark.createDataFrame(chunk, schema)
        for c in ts_cols:
            df = df.withColumn(c, F.timestamp_millis(c))
        df.coalesce(1).write.mode("append").parquet(folder)


KS_RAW = "session_id long, event_id long, ts long, text string, received_at long"


def test_debounce_stream_restart(spark, out_dir):
    rows = made_up_keystrokes()
    src = f"{out_dir}/keystrokes"
    half = len(rows) // 2
    write_parts(spark, rows[:half], KS_RAW, src, 2, ["ts", "received_at"])
    live.debounce_stream(spark, src, f"{out_dir}/run", max_files_per_trigger=1, finish=False)
    write_parts(spark, rows[half:], KS_RAW, src, 2, ["ts", "received_at"])
    got = live.debounce_stream(spark, src, f"{out_dir}/run", max_files_per_trigger=1)
    raw = spark.read.schema(KEYSTROKES).parquet(src)
    events = ks.clean_events(raw)
    want = ks.debounce(events.where(~F.col("late"))).select(*got.columns)
    assert sorted(got.collect()) == sorted(want.collect())
    late = live.read_late(spark, f"{out_dir}/run").select("event_id", "delay_ms")
    assert sorted(late.collect()) == sorted(ks.late_events(events)
                                            .select("event_id", "delay_ms").collect())


def test_keystroke_checks_and_hourly_counts(spark, out_dir):
    rows = made_up_keystrokes(5)
    src = f"{out_dir}/keystrokes"
    write_parts(spark, rows, KS_RAW, src, 3, ["ts", "received_at"])
    registry = spark.createDataFrame([("ana",), ("bruno",), ("bruno_lima",)], "key string")
    index = index_keys(registry)
    live.availability_stream(spark, src, f"{out_dir}/run", index, max_files_per_trigger=1)
    verdicts = live.read_verdicts(spark, f"{out_dir}/run", index)
    settled = ks.debounce(ks.clean_events(spark.read.schema(KEYSTROKES).parquet(src))
                          .where(~F.col("late")))
    assert verdicts.count() == settled.count() == verdicts.select("event_id").distinct().count()
    hourly = live.read_hourly(spark, f"{out_dir}/run", index)
    want = live.hourly_counts(verdicts)
    assert sorted(hourly.collect()) == sorted(want.collect())


def test_probe_stream_equals_batch(spark, out_dir):
    # Made-up checks, some repeated, blank or null.
    texts = ["Ana", " ana", "caro", "", None, "bru", "ANA", "zé"] * 5
    rows = [(i, t, BASE_MS + i, "web") for i, t in enumerate(texts)]
    src = f"{out_dir}/probes"
    write_parts(spark, rows, "probe_id long, text string, requested_at long, channel string",
                src, 4, ["requested_at"])
    index = index_keys(spark.createDataFrame([("ana",), ("anab",), ("bruno",)], "key string"))
    got = probe_stream.probe_stream(spark, src, f"{out_dir}/run", index, max_files_per_trigger=1)
    want = check_availability(spark.read.schema(PROBES).parquet(src), index) \
        .select(*got.columns)
    assert sorted(got.collect(), key=str) == sorted(want.collect(), key=str)


def test_registry_upsert_restart(spark, out_dir, monkeypatch):
    monkeypatch.setattr(reg_stream, "COMPACT_EVERY", 3)
    rng = random.Random(2)
    # Made-up registrations: case and whitespace variants of a few names.
    names = ["Ana", "ana", " ANA", "bia", "Bia", "caro", None, "", "dora"]
    rows = [(i, rng.choice(names), BASE_MS + rng.randint(0, 10**9), "signup")
            for i in range(300)]
    src = f"{out_dir}/taken"
    schema = "name_id long, username string, registered_at long, origin string"
    write_parts(spark, rows[:150], schema, src, 4, ["registered_at"])
    reg_stream.registry_stream(spark, src, f"{out_dir}/run", capacity=1000,
                               max_files_per_trigger=1)
    write_parts(spark, rows[150:], schema, src, 2, ["registered_at"])
    reg_stream.registry_stream(spark, src, f"{out_dir}/run", capacity=1000,
                               max_files_per_trigger=1)
    got = reg_stream.read_registry(spark, f"{out_dir}/run")
    want = registry_dedup(spark.read.schema(TAKEN_NAMES).parquet(src)).select(*got.columns)
    assert sorted(got.collect()) == sorted(want.collect())
    assert reg_stream.missing_from_filter(spark, f"{out_dir}/run").count() == 0
    assert reg_stream._base_versions(spark, f"{out_dir}/run") == [2, 5]


def test_wrong_clocks_old_copies_and_new_files_lose_no_event(spark, out_dir):
    """Made-up log, one file a run: a keystroke stamped ten hours ahead, a copy delivered
    90 minutes later with another text, events after a finished run, one of them late."""
    src, hour = f"{out_dir}/src", 3_600_000
    files = [
        [(1, 1, BASE_MS + 10 * hour, "ahead", BASE_MS), (2, 2, BASE_MS + 1000, "ana", BASE_MS + 1100)],
        [(2, 3, BASE_MS + 1200, "anab", BASE_MS + 2000), (4, 4, BASE_MS + 1200, None, BASE_MS + 2000)],
        [(2, 2, BASE_MS + 1000, "other", BASE_MS + 3 * hour // 2), (4, 4, BASE_MS + 1200, "late text", BASE_MS + 3 * hour // 2)],
        [(3, 5, BASE_MS + 2 * hour, "bia", BASE_MS + 2 * hour + 50), (3, 6, BASE_MS, "slow", BASE_MS + 2 * hour + 60)],
        [(3, 6, BASE_MS, "slow", BASE_MS + 5 * hour), (1, 7, BASE_MS + 10 * hour + 200, "joined", BASE_MS + 10 * hour + 300)],
    ]
    for rows in files:
        write_parts(spark, rows, KS_RAW, src, 1, ["ts", "received_at"])
        got = live.debounce_stream(spark, src, f"{out_dir}/run")
        events = ks.clean_events(spark.read.schema(KEYSTROKES).parquet(src))
        want = ks.debounce(events.where("not late")).select(*got.columns)
        assert sorted(got.collect()) == sorted(want.collect())
    # The stamp ten hours ahead was waited for, and the next keystroke continued its burst.
    assert sorted(r.text for r in got.collect()) == ["anab", "bia", "joined"]
    assert [r.event_id for r in live.read_late(spark, f"{out_dir}/run").collect()] == [6]


def test_restart_keeps_the_registry_snapshot(spark, out_dir):
    """Made-up names and checks; a name registered between two runs stays available."""
    tables, run = f"{out_dir}/tables", f"{out_dir}/run"
    names = "name_id long, username string, registered_at long, origin string"
    checks = "probe_id long, text string, requested_at long, channel string"
    for number, name in enumerate(["ana", "bia"]):
        write_parts(spark, [(number, name, BASE_MS, "signup")], names,
                    f"{tables}/taken_names.parquet", 1, ["registered_at"])
        write_parts(spark, [(number, "bia", BASE_MS, "web")], checks,
                    f"{tables}/probes.parquet", 1, ["requested_at"])
        got = jobs.probe_stream_check(spark, tables, run)
    assert [r.taken for r in got.collect()] == [False, False]


def test_files_hours_out_of_order_lose_no_event(spark, out_dir):
    """Made-up log: a file comes three hours after it was received, with new events and a repeat."""
    src, run, hour = f"{out_dir}/src", f"{out_dir}/run", 3_600_000
    files = [
        [(1, 1, BASE_MS, "ana", BASE_MS + 50)],
        [(2, 2, BASE_MS + 3 * hour, "bia", BASE_MS + 3 * hour + 50)],
        [(1, 3, BASE_MS + 100, "anab", BASE_MS + 150), (1, 1, BASE_MS, "ana", BASE_MS + 200),
         (1, 4, BASE_MS + 3 * hour - 600_000, "caro", BASE_MS + 3 * hour - 599_000)],
        [(2, 2, BASE_MS + 3 * hour, "bia", BASE_MS + 9 * hour), (2, 5, BASE_MS, "slow", BASE_MS + 9 * hour)],
    ]
    for rows in files:
        write_parts(spark, rows, KS_RAW, src, 1, ["ts", "received_at"])
        settled = live.debounce_stream(spark, src, run)
    assert sorted(r.event_id for r in settled.collect()) == [1, 2, 4]
    assert {(r.event_id, r.reason) for r in live.read_late(spark, run).collect()} == {(3, "out_of_order"), (5, "late")}
    assert not os.path.exists(f"{run}/checkpoints/settled/state")  # nothing grows with the log

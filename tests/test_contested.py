"""Contested free names equal a plain search, across batches, restarts and uneven streams."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from keyspace.functions.text import norm
from keyspace.operators import keystrokes as ks
from keyspace.plans.registry import registry
from keyspace.sources.tables import KEYSTROKES
from keyspace.streaming import contested, jobs
from test_streaming import BASE_MS, KS_RAW, write_parts

DAY = 24 * 3_600_000


def _want(checks, settled, taken) -> set:
    """``checks`` are (id, text, time), ``settled`` rows have session, event, time and text; times in µs."""
    by_name = {}
    for r in settled:
        by_name.setdefault(norm(r.text), []).append((r.us, r.event_id, r.session_id))
    out = set()
    for probe_id, text, us in checks:
        key = norm(text)
        rivals = [r for r in by_name.get(key, []) if us < r[0] <= us + DAY * 1000]
        if key and key not in taken and rivals:
            out.add((probe_id, key, us, *min(rivals)))
    return out


def _got(frame) -> list:
    return [tuple(r) for r in frame.select(
        "probe_id", "key", F.unix_micros("requested_at"), F.unix_micros("rival_ts"), "rival_event_id",
        "rival_session_id").collect()]


def test_next_rival_within_the_day(spark):
    """Made-up times on, just before and just after the limits."""
    hour, day = contested.HOUR_US, contested.WITHIN_US
    names = [("a", t, None, (t, i, 1)) for i, t in enumerate([5, 5, hour, 3 * hour, day + 5, 9 * day])]
    checks = [("a", t, i, None) for i, t in enumerate([0, 4, 5, hour - 1, hour, 3 * hour, 8 * day - 1, 8 * day, 9 * day])]
    got = contested.with_next_rival(spark.createDataFrame(names + checks + [("b", 0, 99, None)], contested.ROWS))
    later = lambda t: min((n[3] for n in names if t < n[1] <= t + day), default=None)
    assert {(r.probe_id, r.rival and tuple(r.rival)) for r in got.collect()} == {
        (99, None), *((c[2], later(c[1])) for c in checks)}


def test_contested_names_across_restarts(spark, out_dir):
    """Made-up checks and typing over three days; either stream runs ahead for a while."""
    rng = random.Random(8)
    names = ["ana", "bia", "caro", "Ána ", "dora", "taken"]
    typed = sorted((BASE_MS + rng.randrange(3 * DAY), rng.randrange(5), rng.choice(names)) for _ in range(150))
    typed = [(s, i, t, text, t + 50) for i, (t, s, text) in enumerate(typed)]
    asked = sorted((BASE_MS + rng.randrange(3 * DAY), rng.choice(names + [None, ""])) for _ in range(150))
    asked = [(i, text, t, "web") for i, (t, text) in enumerate(asked)]
    probe_schema = "probe_id long, text string, requested_at long, channel string"
    taken = spark.createDataFrame([("taken",)], "key string")
    for typed_part, asked_part in [((0, 20), (0, 90)), ((20, 110), (90, 100)), ((110, 150), (100, 150))]:
        write_parts(spark, typed[slice(*typed_part)], KS_RAW, f"{out_dir}/keys", 2, ["ts", "received_at"])
        write_parts(spark, asked[slice(*asked_part)], probe_schema, f"{out_dir}/probes", 1, ["requested_at"])
        got = contested.run_contested(spark, f"{out_dir}/probes", f"{out_dir}/keys", taken, f"{out_dir}/run", 1)
        events = ks.clean_events(spark.read.schema(KEYSTROKES).parquet(f"{out_dir}/keys")).where("not late")
        settled = ks.debounce(events).withColumn("us", F.unix_micros("ts")).collect()
        want = _want([(i, t, ms * 1000) for i, t, ms, _ in asked[:asked_part[1]]], settled, {"taken"})
        rows = _got(got)
        assert len(rows) == len(want) > 10 and set(rows) == want
    last = spark.read.parquet(f"{out_dir}/run/waiting").groupBy("batch_id").count().orderBy("batch_id").collect()[-1]
    assert last["count"] < 150  # of 300 checks and names, those of past days are gone


def test_contested_names_of_the_tables(spark, tiny):
    got = _got(jobs.contested_free_names(spark, tiny))
    settled = jobs.keystroke_debounce_stream(spark, tiny).withColumn("us", F.unix_micros("ts")).collect()
    checks = spark.read.parquet(f"{tiny}/probes.parquet").select("probe_id", "text", F.unix_micros("requested_at"))
    taken = {r.key for r in registry(spark, tiny).select("key").collect()}
    want = _want([tuple(r) for r in checks.collect()], settled, taken)
    assert len(got) == len(want) and set(got) == want

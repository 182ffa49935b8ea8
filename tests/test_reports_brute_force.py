"""Reports on checks, names and searches, against plain-Python recomputations."""

from __future__ import annotations

import os
from collections import Counter, defaultdict

import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from keyspace.functions.hashing import seeded32_positions_np
from keyspace.functions.sizing import size_filter
from keyspace.functions.text import norm
from keyspace.operators.registry import one_slip_apart
from keyspace.plans import build, checks, filters, registry, typing_jobs


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_dir):
    return os.path.join(data_dir, request.param)


def rows(folder, name):
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


def first_registrations(folder):
    """Per key its earliest (registered_at, name_id) and the number of registrations."""
    found, n = {}, Counter()
    for r in rows(folder, "taken_names"):
        key = norm(r["username"])
        if key:
            stamp = (r["registered_at"], r["name_id"])
            found[key] = min(found.get(key, stamp), stamp)
            n[key] += 1
    return found, n


def positions(keys):
    params = size_filter(len(keys))
    return dict(zip(keys, seeded32_positions_np(keys, params.m, params.k).tolist()))


def test_check_reports(spark, folder):
    keys = sorted(first_registrations(folder)[0])
    params, bits = size_filter(len(keys)), {p for ps in positions(keys).values() for p in ps}
    status, by_channel, asked = Counter(), Counter(), defaultdict(list)
    verdict, registered = {}, set(keys)
    for r in rows(folder, "probes"):
        key = norm(r["text"])
        if key and key not in verdict:
            maybe = all(p in bits for p in seeded32_positions_np([key], params.m, params.k)[0].tolist())
            verdict[key] = "taken" if key in registered else "false_positive" if maybe else "available"
        value = verdict[key] if key else None
        status[value] += 1
        by_channel[r["channel"], value] += 1
        if key:
            asked[key].append(r["requested_at"])
    distinct = Counter(verdict.values())
    got = {r.status: (r.checks, r.distinct_keys) for r in checks.verdict_status_counts(spark, folder).collect()}
    assert {s: n for s, (n, _) in got.items()} == status
    assert all(got[s][1] == n for s, n in distinct.items())
    assert {(r.channel, r.status): r.checks
            for r in checks.channel_status_counts(spark, folder).collect()} == by_channel
    assert {r.key: (r.requests, r.status) for r in checks.distinct_probe_verdicts(spark, folder).collect()} \
        == {key: (len(at), verdict[key]) for key, at in asked.items()}
    share = checks.exact_lookup_share(spark, folder).first()
    free = status["available"] + status["false_positive"]
    assert (share.checks, share.exact_lookups, share.available_checks, share.wasted_lookups) == (
        free + status["taken"], status["taken"] + status["false_positive"], free, status["false_positive"])
    theory = checks.fpr_vs_theory(spark, folder).first()
    absent = distinct["available"] + distinct["false_positive"]
    assert (theory.n, theory.m, theory.k, theory.absent_keys) == (len(keys), params.m, params.k, absent)
    assert theory.measured_fpr == pytest.approx(distinct["false_positive"] / absent)


def test_reserved_names_and_lookalikes(spark, folder):
    found, n = first_registrations(folder)
    names = {r["name"] for r in rows(folder, "reserved_names")}
    got = registry.reserved_collisions(spark, folder).collect()
    assert {(r.name, r.name_id, r.registrations) for r in got} \
        == {(x, found[x][1], n[x]) for x in names if x in found}

    def slips(x):
        letters = {c for key in found for c in key}
        cut = [(x[:i], x[i:]) for i in range(len(x) + 1)]
        return ({a + b[1:] for a, b in cut if b} | {a + b[1] + b[0] + b[2:] for a, b in cut if len(b) > 1}
                | {a + c + b[1:] for a, b in cut if b for c in letters}
                | {a + c + b for a, b in cut for c in letters}) - {x}

    got = registry.reserved_lookalikes(spark, folder).collect()
    want = {(x, key) for x in names if 3 <= len(x) <= 30 for key in slips(x) if key in found}
    assert sorted((r.name, r.key) for r in got) == sorted(want)


def test_one_slip_apart(spark):
    keys = ["admn", "admin1", "adm1n", "amdin", "admin", "admin12", "nimda", "", None]
    got = one_slip_apart(spark.createDataFrame([("admin",)], "name string"),
                         spark.createDataFrame([(k,) for k in keys], "key string"))
    assert sorted(r.key for r in got.collect()) == ["adm1n", "admin1", "admn", "amdin"]


def test_daily_feed_adds_up_to_the_filter(spark, folder):
    found, _ = first_registrations(folder)
    first_day = {}
    for key, ps in positions(sorted(found)).items():
        for p in ps:
            day = found[key][0].date()
            first_day[p] = min(first_day.get(p, day), day)
    want = Counter()
    for p, day in first_day.items():
        want[day, p // 32] += 1 << (p % 32)
    got = {(r.day, r.word): r.bits for r in filters.filter_update_feed(spark, folder).collect()}
    assert got == want


def test_session_name_search(spark, folder):
    found, _ = first_registrations(folder)
    events = {}
    for r in rows(folder, "keystrokes"):
        if r["event_id"] not in events or r["received_at"] < events[r["event_id"]]["received_at"]:
            events[r["event_id"]] = r
    sessions = defaultdict(list)
    for r in events.values():
        if r["text"] is not None:
            sessions[r["session_id"]].append((r["ts"], r["event_id"], norm(r["text"])))
    want = {}
    for sid, typed in sessions.items():
        typed.sort()
        ends = [a for a, b in zip(typed, typed[1:] + [None])
                if b is None or b[0] - a[0] > pd.Timedelta(milliseconds=300)]
        tries = [t for t in ends if t[2]]
        if tries:
            free = [i for i, t in enumerate(tries) if t[2] not in found]
            first = free[0] if free else None
            want[sid] = (len(tries), len(tries) - len(free)) + (
                (None, None, None) if first is None else
                (tries[first][2], first + 1, (tries[first][0] - tries[0][0]) // pd.Timedelta(milliseconds=1))
            ) + (tries[-1][2] not in found,)
    got = {r[0]: tuple(r[1:]) for r in typing_jobs.session_name_search(spark, folder).collect()}
    assert got == want


def test_document_tokens(spark, folder):
    tokens = defaultdict(set)
    for r in rows(folder, "documents"):
        tokens[r["lang"]] |= {t for t in map(norm, (r["text"] or "").split()) if len(t) >= 3}
    want = {(lang, t, i) for lang, ts in tokens.items() for i, t in enumerate(sorted(ts)[:300], 1)}
    assert {tuple(r) for r in build.token_vocabulary_documents(spark, folder).collect()} == want


def test_offline_build_stores_what_it_reports(spark, tiny, out_dir):
    record = build.offline_index_build(spark, tiny, out_dir, target=120_000).first()
    keys = [r[0] for r in spark.read.parquet(f"{out_dir}/registry").select("username").collect()]
    assert len(set(keys)) == record.n == 120_000
    params = size_filter(120_000)
    bits = set(seeded32_positions_np(keys, params.m, params.k).ravel().tolist())
    assert (record.m, record.k, record.bits_set) == (params.m, params.k, len(bits))
    stored = spark.read.parquet(f"{out_dir}/words").agg(F.sum(F.bit_count("bits"))).first()[0]
    assert stored == len(bits)
    parts = [f"{out_dir}/registry/{f}" for f in os.listdir(f"{out_dir}/registry") if f.endswith(".parquet")]
    groups = [pq.ParquetFile(p).metadata.row_group(i).num_rows for p in parts
              for i in range(pq.ParquetFile(p).metadata.num_row_groups)]
    assert max(groups) <= 50_000 and len(groups) >= 3

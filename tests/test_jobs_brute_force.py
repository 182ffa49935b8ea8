"""Jobs that depend on key normalization, against plain-Python recomputations."""

from __future__ import annotations

import hashlib
import math
import os

import pandas as pd
import pytest

from keyspace.functions.hashing import seeded32_positions_np
from keyspace.functions.sizing import size_filter
from keyspace.functions.text import norm
from keyspace.plans import build, checks, filters, registry, typing_jobs


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_dir):
    return os.path.join(data_dir, request.param)


def table(folder, name):
    return pd.read_parquet(f"{folder}/{name}.parquet")


def registry_rows(folder):
    t = table(folder, "taken_names")
    t["key"] = [norm(u) if u is not None else None for u in t["username"]]
    t = t[t["key"].notna() & (t["key"] != "")]
    out = {}
    for r in t.itertuples():
        cur = out.get(r.key)
        stamp = (r.registered_at, r.name_id)
        if cur is None:
            out[r.key] = [stamp, 1]
        else:
            cur[0] = min(cur[0], stamp)
            cur[1] += 1
    return out


def filter_bits(keys):
    params = size_filter(len(keys))
    pos = seeded32_positions_np(sorted(keys), params.m, params.k)
    return params, set(pos.reshape(-1).tolist())


def passes(key, params, bits):
    return all(p in bits for p in seeded32_positions_np([key], params.m, params.k)[0])


def probe_keys(folder):
    p = table(folder, "probes")
    p["key"] = [norm(x) if x is not None else None for x in p["text"]]
    return p


def test_registry_dedup(spark, folder):
    want = {k: (v[0][1], v[1]) for k, v in registry_rows(folder).items()}
    got = {r["key"]: (r["name_id"], r["registrations"])
           for r in registry.registry_dedup(spark, folder).collect()}
    assert got == want


def test_collisions(spark, folder):
    t = table(folder, "taken_names")
    t["key"] = [norm(u) if u is not None else None for u in t["username"]]
    t = t[t["key"].notna() & (t["key"] != "")]
    want = {}
    for key, grp in t.groupby("key"):
        variants = sorted(set(grp["username"]))
        if len(variants) >= 2:
            want[key] = (variants, len(grp))
    got = {r["key"]: (r["variants"], r["registrations"])
           for r in registry.registry_key_collisions(spark, folder).collect()}
    assert got == want


def test_availability_check(spark, folder):
    reg = registry_rows(folder)
    keys = sorted(reg)
    params, bits = filter_bits(keys)
    p = probe_keys(folder)
    got = {r["probe_id"]: r for r in checks.availability_check(spark, folder).collect()}
    assert len(got) == len(p)
    for r in p.itertuples():
        g = got[r.probe_id]
        assert g["key"] == r.key
        if r.key is None or r.key == "":
            assert g["status"] is None and g["suggestions"] is None
            continue
        maybe = passes(r.key, params, bits)
        taken = r.key in reg
        assert g["maybe_taken"] == maybe and g["taken"] == taken
        assert g["status"] == ("available" if not maybe else "taken" if taken
                               else "false_positive")
        want = [k for k in keys if k.startswith(r.key)][:10] if maybe else []
        assert g["suggestions"] == want


def test_prefix_jobs(spark, folder):
    reg = sorted(registry_rows(folder))
    p = probe_keys(folder)
    sugg = {r["probe_id"]: r["suggestions"] for r in checks.prefix_suggestions(spark, folder).collect()}
    for r in p.itertuples():
        want = None if not r.key else [k for k in reg if k.startswith(r.key)][:10]
        assert sugg[r.probe_id] == want
    counts = {r["key"]: (r["requests"], r["matches"])
              for r in checks.prefix_match_counts(spark, folder).collect()}
    usable = p[p["key"].notna() & (p["key"] != "")]
    want = {k: (len(g), sum(1 for x in reg if x.startswith(k))) for k, g in usable.groupby("key")}
    assert counts == want


def test_numbered_variants_and_fpr(spark, folder):
    reg = registry_rows(folder)
    p = probe_keys(folder)
    asked = {k for k in p["key"] if k}
    want = {}
    for k in asked & set(reg):
        j = 1
        while f"{k}{j}" in reg:
            j += 1
        want[k] = (j, f"{k}{j}")
    got = {r["key"]: (r["j"], r["variant"])
           for r in checks.first_free_numbered_variant(spark, folder).collect()}
    assert got == want
    params, bits = filter_bits(sorted(reg))
    absent = sorted(asked - set(reg))
    fp = sum(passes(k, params, bits) for k in absent)
    row = checks.measured_fpr(spark, folder).first()
    assert (row["absent_keys"], row["false_positives"]) == (len(absent), fp)


def test_filter_jobs_agree(spark, folder):
    reg = sorted(registry_rows(folder))
    params, bits = filter_bits(reg)
    words = {}
    for p_ in bits:
        words[p_ // 32] = words.get(p_ // 32, 0) | (1 << (p_ % 32))
    for job in (filters.filter_words, filters.filter_incremental_add, filters.filter_shard_union,
                filters.filter_bytes_round_trip):
        got = {r["word"]: r["bits"] for r in job(spark, folder).collect()}
        assert got == words, job.__name__
    rec = filters.index_from_registry(spark, folder).first()
    assert (rec["m"], rec["k"], rec["n"], rec["bits_set"]) == (params.m, params.k, len(reg),
                                                               len(bits))
    assert rec["fpr"] == round((1 - math.exp(-params.k * len(reg) / params.m)) ** params.k, 6)
    audit = filters.no_false_negative_audit(spark, folder).first()
    assert (audit["keys_checked"], audit["false_negatives"]) == (len(reg), 0)


def test_hash_sample(spark, folder):
    reg = sorted(registry_rows(folder))
    order = sorted(reg, key=lambda k: (hashlib.md5(k.encode()).hexdigest(), k))[:1000]
    got = sorted(registry.hash_sample_keys(spark, folder).collect(), key=lambda r: r["rank"])
    assert [r["key"] for r in got] == order


def test_vocabulary_and_priority(spark, folder):
    s = table(folder, "seed_terms")
    caps = {"first_name": 500, "last_name": 500, "word": 300}
    want = {}
    for kind, cap in caps.items():
        terms = {norm(t) for t in s[s["kind"] == kind]["term"] if t is not None}
        terms = sorted(t for t in terms if t and (kind != "word" or len(t) >= 3))[:cap]
        want.update({(kind, t): i + 1 for i, t in enumerate(terms)})
    got = {(r["kind"], r["term"]): r["rank"] for r in build.seed_vocabulary(spark, folder).collect()}
    assert got == want
    reserved = table(folder, "reserved_names")
    names = {t for (k, t) in want if k != "word"} | set(reserved["name"])
    pri = {n for n in names if 3 <= len(n) <= 30}
    assert {r[0] for r in build.priority_keys(spark, folder).collect()} == pri


def test_most_tried(spark, folder):
    settled = typing_jobs.keystroke_debounce(spark, folder).toPandas()
    settled["key"] = [norm(t) for t in settled["text"]]
    settled = settled[settled["key"] != ""]
    agg = settled.groupby("key").agg(sessions=("session_id", "nunique"), settles=("key", "size"))
    agg = agg.reset_index().sort_values(["sessions", "key"], ascending=[False, True]).head(100)
    got = typing_jobs.most_tried_names(spark, folder).orderBy("rank").collect()
    assert [(r["key"], r["sessions"], r["settles"]) for r in got] == \
        list(zip(agg["key"], agg["sessions"], agg["settles"]))


def test_byte_filter_probe_equals_word_probe(spark, folder):
    by_bytes = filters.byte_filter_probe(spark, folder).collect()
    by_words = filters.filter_membership(spark, folder).collect()
    assert sorted(by_bytes, key=str) == sorted(by_words, key=str)


def test_late_event_impact(spark, folder):
    ev = typing_jobs.events(spark, folder)
    from keyspace.operators import keystrokes as ks
    full = {r["event_id"] for r in ks.debounce(ev).collect()}
    live = {r["event_id"] for r in ks.debounce(ev.where("not late")).collect()}
    rows = typing_jobs.late_event_impact(spark, folder).collect()
    assert sum(r["settled_all"] for r in rows) == len(full)
    assert sum(r["settled_live"] for r in rows) == len(live)
    assert sum(r["missed"] for r in rows) == len(full - live)
    assert sum(r["extra"] for r in rows) == len(live - full)


def test_large_filter_64bit(spark, folder):
    reg = registry_rows(folder)
    p = probe_keys(folder)
    usable = int((p["key"].notna() & (p["key"] != "")).sum())
    rows = filters.large_filter_64bit(spark, folder).collect()
    assert rows, "capacity plans beyond 2^32 bits exist in the tables"
    for r in rows:
        assert r["beyond_32bit"] and r["m"] > 2**32 and r["family"] == "xxhash64"
        assert r["registry_keys"] == len(reg) and r["false_negatives"] == 0
        assert r["probes_checked"] == usable and r["probes_passed"] <= usable


def test_approximate_jobs_meet_their_bounds(spark, folder):
    true_keys = len(registry_rows(folder))
    approx = registry.approx_registry_cardinality(spark, folder).first()["approx_keys"]
    assert abs(approx - true_keys) <= 0.02 * true_keys
    exact = {r["key"]: r["sessions"] for r in
             typing_jobs.ks.settled_key_counts(typing_jobs.settled(spark, folder)).collect()}
    ranked = sorted(exact.items(), key=lambda kv: (-kv[1], kv[0]))
    c100 = ranked[min(99, len(ranked) - 1)][1]
    got = {r["key"]: r["sessions_estimate"]
           for r in typing_jobs.approx_top_tried_names(spark, folder).collect()}
    assert len(got) <= 100
    assert {k for k, v in exact.items() if v >= 1.1 * c100} <= set(got)
    for key, est in got.items():
        assert exact[key] >= 0.9 * c100 and abs(est - exact[key]) <= 0.05 * exact[key]


def test_arrival_lag_quantiles_rank_bound(spark, folder):
    ev = typing_jobs.events(spark, folder).select("ts", "received_at").toPandas()
    ev["lag"] = (ev["received_at"] - ev["ts"]).dt.total_seconds() * 1000.0
    ev["day"] = ev["ts"].dt.tz_convert("UTC").dt.date if ev["ts"].dt.tz is not None \
        else ev["ts"].dt.date
    got = {r["day"]: r for r in typing_jobs.arrival_lag_quantiles(spark, folder).collect()}
    for day, grp in ev.groupby("day"):
        lags = sorted(grp["lag"])
        n = len(lags)
        row = got[day]
        assert row["events"] == n
        for q, col in ((0.5, "p50_ms"), (0.99, "p99_ms"), (0.999, "p999_ms")):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(lags) if abs(v - row[col]) < 1e-6]
            assert ranks and min(abs(r - target) for r in ranks) <= 0.005 * n, (day, col)


def test_stale_and_holdout(spark, folder):
    from datetime import datetime, timezone
    reg = registry_rows(folder)
    cut = datetime(2026, 6, 1, tzinfo=timezone.utc)

    def first_at(k):
        t = reg[k][0][0]
        return t if t.tzinfo else t.replace(tzinfo=timezone.utc)

    old = sorted(k for k in reg if first_at(k) < cut)
    params, bits = filter_bits(old)
    want = {k for k in reg if first_at(k) >= cut and not passes(k, params, bits)}
    got = {r["key"] for r in filters.stale_filter_misses(spark, folder).collect()}
    assert got == want
    held = sorted(k for k in reg if hashlib.md5(k.encode()).hexdigest().startswith("0"))
    kept = sorted(set(reg) - set(held))
    params, bits = filter_bits(kept)
    row = filters.holdout_fpr_check(spark, folder).first()
    assert (row["kept"], row["held_out"]) == (len(kept), len(held))
    assert row["false_positives"] == sum(passes(k, params, bits) for k in held)


def test_expansion_and_registry_from_seeds(spark, tiny):
    # The small tables give small vocabularies; the full-size ones expand to
    # 25 million candidates, too many for a plain-Python recomputation.
    folder = tiny
    s = table(folder, "seed_terms")
    vocab = {}
    for kind, cap in {"first_name": 500, "last_name": 500, "word": 300}.items():
        terms = {norm(t) for t in s[s["kind"] == kind]["term"] if t is not None}
        vocab[kind] = sorted(t for t in terms if t and (kind != "word" or len(t) >= 3))[:cap]
    f, l, w = vocab["first_name"], vocab["last_name"], vocab["word"]
    suffixes = list(table(folder, "name_suffixes")["suffix"])
    pats = {
        1: [a + b for a in f for b in l],
        2: [a + "_" + b for a in f for b in l],
        3: [a + str(n) for a in f for n in range(500)],
        4: [a + "_" + b + str(n) for a in f for b in l for n in range(100)],
        5: [x + str(n) for x in w for n in range(1000)],
        6: [a + "_" + x for a in f for x in suffixes if x is not None],
    }
    n6 = len(f) * len(suffixes)
    got = {r["pattern"]: tuple(r)[1:] for r in build.pattern_counts(spark, folder).collect()}
    for p, strings in pats.items():
        inb = [x for x in strings if 4 <= len(x) <= 30]
        combos = n6 if p == 6 else len(strings)
        assert got.get(p, (0, 0, 0)) == (combos, len(inb), len(set(inb))), p
    bulk = {x for strings in pats.values() for x in strings if 4 <= len(x) <= 30}
    assert {r[0] for r in build.bulk_keys(spark, folder).collect()} == bulk
    reserved = set(table(folder, "reserved_names")["name"].dropna())
    priority = {x for x in set(f) | set(l) | reserved if 3 <= len(x) <= 30}
    built = [r[0] for r in build.registry_from_seeds(spark, folder).collect()]
    assert len(built) == len(set(built)) and set(built) == priority | bulk

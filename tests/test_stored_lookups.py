"""Lookups in a stored registry, published filter files, and patterns of registered names."""

from __future__ import annotations

import json
import os
import random

import numpy as np
import pyarrow.parquet as pq
import pytest

from keyspace.functions.hashing import seeded32_positions_np
from keyspace.functions.sizing import size_filter
from keyspace.operators import candidates, lookup, membership
from keyspace.plans import checks, typing_jobs
from keyspace.sources import index_store


def frame(spark, values, column="key"):
    return spark.createDataFrame([(v,) for v in values], f"{column} string")


def test_reads_follow_the_stored_row_groups(spark, out_dir, monkeypatch):
    """Made-up keys in several files; the expected ranges come from the Parquet footers."""
    monkeypatch.setattr(index_store, "REGISTRY_FILE_ROWS", 150)
    rng = random.Random(4)
    keys = sorted({"".join(rng.choice("ab_\u00e9\U0001f600") for _ in range(rng.randint(1, 7))) for _ in range(900)})
    path = f"{out_dir}/registry"
    index_store.write_sorted_keys(frame(spark, keys), path, row_group_rows=20)
    groups = []
    for name in sorted(f for f in os.listdir(path) if f.endswith(".parquet")):
        file = pq.ParquetFile(f"{path}/{name}")
        for i in range(file.num_row_groups):
            column = file.read_row_group(i)["key"].to_pylist()
            groups.append((name, column[0], column[-1]))
    assert len({g[0] for g in groups}) > 2 and len(groups) > 20
    asked = keys[::40] + ["a", "b", "ab", "_", "zz", "A", "\U0001f600"]
    lookups = spark.createDataFrame([(k, kind) for k in sorted(set(asked)) for kind in ("point", "prefix")],
                                    "key string, lookup string")
    got = lookup.with_reads(lookups, index_store.row_groups(spark, path, row_group_rows=20)).collect()
    for row in got:
        past = row.key + ("" if row.lookup == "point" else "\U0010ffff")
        room = [g[0] for g in groups if g[2] >= row.key and g[1] <= past]
        assert (row.files, row.row_groups) == (len(set(room)), len(room)), row


def test_range_lookup_counts(spark, tiny):
    got = checks.registry_range_lookup(spark, tiny).collect()
    keys = {r.key for r in checks.registry_keys(spark, tiny).collect()}
    assert len({(r.key, r.lookup) for r in got}) == len(got) > 0
    for r in got:
        same = [k for k in keys if (k == r.key if r.lookup == "point" else k.startswith(r.key))]
        assert r.matches == len(same)
        assert r.files <= r.row_groups <= max(1, r.matches) and (r.files or not r.matches)


def test_flat_filter_with_indented_record(spark, out_dir):
    """A made-up filter in the form that light clients load."""
    keys = [f"name{i}" for i in range(5000)]
    params = size_filter(len(keys))
    packed = np.zeros(params.m, np.uint8)
    packed[seeded32_positions_np(keys, params.m, params.k).ravel()] = 1
    record = {"m": params.m, "k": params.k, "n": params.n, "seed_multiplier": params.seed_multiplier}
    with open(f"{out_dir}/meta.json", "w") as file:
        json.dump(record, file, indent=2)
    for name, cut in (("whole", None), ("short", -1)):
        with open(f"{out_dir}/{name}.bin", "wb") as file:
            file.write(np.packbits(packed, bitorder="little").tobytes()[:cut])
    loaded = index_store.read_flat_filter(spark, f"{out_dir}/whole.bin", f"{out_dir}/meta.json")
    assert loaded.params == params
    built = membership.build_words(frame(spark, keys), "key", params)
    assert sorted(loaded.words.collect()) == sorted(built.select(*loaded.words.columns).collect())
    with pytest.raises(ValueError, match="metadata says"):
        index_store.read_flat_filter(spark, f"{out_dir}/short.bin", f"{out_dir}/meta.json")


def test_patterns_of_registered_names(spark):
    """Made-up vocabularies in which many names can be read in several ways."""
    words = {"first_name": ["ana", "anab", "a", "li1"], "last_name": ["bela", "ela", "b1", "b", "ana"],
             "word": ["ana", "rio"]}
    vocabulary = spark.createDataFrame([(k, t) for k, ts in words.items() for t in ts], "kind string, term string")
    suffixes, reserved = frame(spark, ["dev", "b12", "b12"], "suffix"), frame(spark, ["admin", "ana", "x"], "name")
    made = {}
    for row in candidates.all_patterns(vocabulary, suffixes).collect():
        if 4 <= len(row.username) <= 30:
            made.setdefault(row.username, set()).add(row.pattern)
    for pattern, names in ((7, words["first_name"]), (8, words["last_name"]), (9, ["admin", "ana", "x"])):
        for name in names:
            if 3 <= len(name) <= 30:
                made.setdefault(name, set()).add(pattern)
    others = ["ana500", "rio1000", "ana007", "ana_", "_ana", "x", "nobody", "ana_b100", "ana_b101"]
    keys = sorted(set(made) | set(others))
    got = candidates.matching_patterns(frame(spark, keys), vocabulary, suffixes, reserved)
    assert {r.key: r.patterns for r in got.collect()} == {k: sorted(made.get(k, ())) for k in keys}


def test_approximate_top_names(spark, tiny):
    exact = {r[0]: r[1] for r in typing_jobs.most_tried_names(spark, tiny).select("key", "sessions").collect()}
    got = {r.key: r.sessions_estimate for r in typing_jobs.approx_top_tried_names(spark, tiny).collect()}
    least = min(exact.values())
    assert {k for k, n in exact.items() if n >= 1.1 * least} <= set(got) and len(got) <= 100
    assert all(abs(got[k] - exact[k]) <= 0.05 * exact[k] for k in got if k in exact)

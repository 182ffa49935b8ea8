"""Shared names of origins, names drawn by weight, and likely free names, against plain Python."""

from __future__ import annotations

import hashlib
import math
import os
from collections import Counter, defaultdict
from itertools import combinations

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from keyspace.functions.text import norm
from keyspace.operators import candidates, overlap, sampling
from keyspace.plans import build, registry, typing_jobs


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_dir):
    return os.path.join(data_dir, request.param)


def rows(folder, name):
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


def test_origin_overlap_of_small_registries_is_exact(spark, folder):
    names = defaultdict(set)
    for r in rows(folder, "taken_names"):
        if r["origin"] is not None and norm(r["username"]):
            names[r["origin"]].add(norm(r["username"]))
    got = registry.origin_overlap(spark, folder).collect()
    assert {tuple(r) for r in got} == {(a, b, float(len(names[a] & names[b])), float(len(names[a] | names[b])))
                                       for a, b in combinations(sorted(names), 2)}


def test_overlap_estimates_stay_close_beyond_the_summary_size(spark, out_dir, monkeypatch):
    monkeypatch.setattr(overlap, "LG_SIZE", 14)
    keys = spark.range(120_000).selectExpr(
        "explode(case when id < 20000 then array('a', 'b') when id < 80000 then array('a') else array('b') end) as name",
        "concat('name', id) as key")
    overlap.write_summaries(keys, out_dir + "/s")
    row = overlap.estimated_overlap(spark, out_dir + "/s").first()
    assert abs(row.total / 120_000 - 1) < 0.05 and abs(row.shared / 20_000 - 1) < 0.15
    assert max(len(r.sketch) for r in spark.read.parquet(out_dir + "/s").collect()) < 8 * 2 ** 14 + 100


def test_weighted_name_review_equals_plain_draws(spark, folder):
    sessions = defaultdict(set)
    for r in typing_jobs.keystroke_debounce(spark, folder).collect():
        if norm(r.text):
            sessions[norm(r.text)].add(r.session_id)
    draws = []
    for key, own in sessions.items():
        u = (int(hashlib.md5(key.encode()).hexdigest()[:13], 16) + 0.5) / 2 ** 52
        draws.append((-math.log(u) / len(own), key, len(own)))
    got = typing_jobs.weighted_name_review(spark, folder).orderBy("rank").collect()
    want = sorted(draws)[:1000]
    assert [(r.rank, r.key, r.sessions) for r in got] == [(i, k, n) for i, (_, k, n) in enumerate(want, 1)]
    assert all(math.isclose(r.draw, d[0], rel_tol=1e-12) for r, d in zip(got, want))


def test_heavier_keys_are_drawn_more_often(spark):
    keys = spark.range(40_000).selectExpr("concat('k', id) as key", "if(id % 4 = 0, 9L, 1L) as weight")
    drawn = Counter(r.weight for r in sampling.weighted_sample(keys, "key", "weight", 1000).collect())
    assert 680 < drawn[9] < 820  # three quarters of all weight


def _likeliest(terms, taken, n):
    found = {}
    for (kind, a), weight in terms.items():
        for (other, b), more in terms.items():
            if (kind, other) == ("first_name", "last_name"):
                for name in (a + b, f"{a}_{b}"):
                    if 4 <= len(name) <= 30 and name not in taken:
                        found[name] = max(found.get(name, 0), weight * more)
    return [(i, name, w) for i, (name, w) in enumerate(sorted(found.items(), key=lambda x: (-x[1], x[0]))[:n], 1)]


def test_likeliest_free_names_equal_the_whole_product(spark, folder):
    terms = Counter((r["kind"], norm(r["term"])) for r in rows(folder, "seed_terms")
                    if r["kind"] in ("first_name", "last_name") and norm(r["term"]))
    taken = {norm(r["username"]) for r in rows(folder, "taken_names")}
    got = build.likeliest_free_names(spark, folder).orderBy("rank").collect()
    assert [tuple(r) for r in got] == _likeliest(terms, taken, 1000)


def test_search_goes_on_past_taken_names(spark):
    """Made-up terms whose heaviest names are all taken."""
    terms = {(kind, f"{kind[0]}{i}"): 1 + (60 - i) ** 2 // 50 for kind in ("first_name", "last_name") for i in range(60)}
    heavy = {name for _, name, _ in _likeliest(terms, set(), 900)}
    table = spark.createDataFrame([(*k, w) for k, w in terms.items()], "kind string, term string, weight long")
    taken = spark.createDataFrame([(k,) for k in heavy], "key string")
    for n in (10, 100_000):
        got = candidates.likeliest_free(table, taken, n).orderBy("rank").collect()
        assert [tuple(r) for r in got] == _likeliest(terms, heavy, n)
    assert candidates.likeliest_free(table.where(F.col("kind") == "word"), taken, 5).count() == 0

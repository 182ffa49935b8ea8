"""Exact lookups, prefix suggestions and counts, and numbered variants."""

from __future__ import annotations

import random

from keyspace.operators import lookup


def frame(spark, keys):
    return spark.createDataFrame([(k,) for k in keys], "key string")


def test_prefix_literal(spark):
    reg = frame(spark, ["joao", "joao_dev", "joao_silva", "joaosilva", "jo%o"])
    got = {r["key"]: r["suggestions"]
           for r in lookup.prefix_suggestions(frame(spark, ["joao_", "joao", "jo%", "zz"]),
                                              reg, 10).collect()}
    assert got["joao_"] == ["joao_dev", "joao_silva"]
    assert got["jo%"] == ["jo%o"]
    assert got["zz"] == []
    two = lookup.prefix_suggestions(frame(spark, ["joao"]), reg, 2).collect()
    assert two[0]["suggestions"] == ["joao", "joao_dev"]


def test_prefix_against_brute_force(spark, monkeypatch):
    rng = random.Random(3)
    reg = sorted({"".join(rng.choice("ab_") for _ in range(rng.randint(1, 6)))
                  for _ in range(400)})
    probes = sorted({"".join(rng.choice("ab_") for _ in range(rng.randint(1, 4)))
                     for _ in range(60)})
    want = {p: [r for r in reg if r.startswith(p)] for p in probes}
    for broadcast_limit in (10**6, 0):
        monkeypatch.setattr(lookup, "BROADCAST_PROBE_KEYS", broadcast_limit)
        got = {r["key"]: r["suggestions"] for r in
               lookup.prefix_suggestions(frame(spark, probes), frame(spark, reg), 3).collect()}
        assert got == {p: w[:3] for p, w in want.items()}
        counts = {r["key"]: r["matches"] for r in
                  lookup.prefix_match_counts(frame(spark, probes), frame(spark, reg)).collect()}
        assert counts == {p: len(w) for p, w in want.items()}


def test_confirm_exact(spark):
    reg = frame(spark, ["ana", "bia"])
    probes = spark.createDataFrame([(1, "ana"), (2, "ana"), (3, "caro"), (4, ""), (5, None)],
                                   "probe_id long, key string")
    got = {r["probe_id"]: r["taken"] for r in lookup.confirm_exact(probes, "key", reg).collect()}
    assert got == {1: True, 2: True, 3: False, 4: None, 5: None}


def test_first_free_variant(spark):
    reg = ["ana", "ana1", "ana2", "ana3", "ana5", "ana07", "bia", "bia2", "caro", "caro1",
           "caro10", "caro2", "123", "1231"]
    bases = ["ana", "bia", "caro", "123"]
    got = {r["key"]: (r["j"], r["variant"])
           for r in lookup.first_free_variant(frame(spark, bases), frame(spark, reg)).collect()}

    def brute(b):
        j = 1
        while f"{b}{j}" in set(reg):
            j += 1
        return j, f"{b}{j}"

    assert got == {b: brute(b) for b in bases}

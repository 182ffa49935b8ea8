"""The read-only client filter and the reconciliation of two copies, on made-up keys and the tables."""

from __future__ import annotations

import glob
import hashlib
import math
import os

import pytest
from pyspark.sql import functions as F

from keyspace.operators import compact_filter, reconcile
from keyspace.plans import checks, registry


def _keys(spark, low, high):
    return spark.range(low, high).selectExpr("concat('name', id) as key").repartition(4)


@pytest.mark.parametrize("limit", [0, 1 << 26])
def test_compact_filter_holds_all_keys_in_little_room(spark, out_dir, monkeypatch, limit):
    monkeypatch.setattr(compact_filter, "PART_KEYS", 9_000)
    n = 40_000
    compact_filter.write_compact(_keys(spark, 0, n), f"{out_dir}/filter")
    stored = sum(map(os.path.getsize, glob.glob(f"{out_dir}/filter/*")))
    assert stored <= 10 * n / 8 + 4096
    found = compact_filter.might_hold(spark, f"{out_dir}/filter", _keys(spark, 0, 5 * n), limit)
    counts = {tuple(r)[:2]: r["count"] for r in found.groupBy(
        (F.substring("key", 5, 9).cast("int") < n).alias("held"), "maybe_taken").count().collect()}
    assert counts[True, True] == n and (True, False) not in counts
    rate = 1 / 256
    assert counts[False, True] / (4 * n) < rate + 5 * math.sqrt(rate * (1 - rate) / (4 * n))


def test_compact_filter_of_few_or_no_keys(spark, out_dir):
    asked = spark.createDataFrame([("a",), ("b",)], "key string")
    for n in range(3):
        compact_filter.write_compact(asked.limit(n), f"{out_dir}/{n}")
        held = compact_filter.might_hold(spark, f"{out_dir}/{n}", asked.limit(n)).collect()
        assert len(held) == n and all(r.maybe_taken for r in held)
    assert not any(r.maybe_taken for r in compact_filter.might_hold(spark, f"{out_dir}/0", asked).collect())


def test_compact_client_filter_answers_every_check(spark, tiny, out_dir):
    got = checks.compact_client_filter(spark, tiny, f"{out_dir}/filter").collect()
    keys = {r.key for r in checks.registry_keys(spark, tiny).collect()}
    assert len(got) == spark.read.parquet(f"{tiny}/probes.parquet").count()
    assert all(r.maybe_taken for r in got if r.key in keys)
    assert all((r.maybe_taken is None) == (not r.key) for r in got)
    assert sum(map(os.path.getsize, glob.glob(f"{out_dir}/filter/*"))) <= 10 * len(keys) / 8 + 4096


@pytest.mark.parametrize("a, b, size", [((0, 3000), (200, 3100), None), ((0, 3000), (200, 3100), 60),
                                        ((0, 500), (0, 500), None), ((0, 0), (0, 40), None)])
def test_missing_keys_equal_both_anti_joins(spark, a, b, size):
    one, other = ({f"name{i}" for i in range(*span)} for span in (a, b))
    got = reconcile.missing_keys(_keys(spark, *a), _keys(spark, *b), ("one", "other"), size).collect()
    assert sorted(map(tuple, got)) == sorted([(k, "other") for k in one - other] + [(k, "one") for k in other - one])


def test_too_small_a_table_is_noticed(spark):
    one, other = (reconcile.hashed(_keys(spark, *span)) for span in ((0, 3000), (200, 3100)))
    assert reconcile.difference(one, other, 60) is None


def test_replica_reconciliation(spark, tiny):
    want = set()
    for r in checks.registry_keys(spark, tiny).collect():
        digest = hashlib.md5(r.key.encode()).hexdigest()
        if digest.endswith("00") != digest.startswith("00"):
            want.add((r.key, "main" if digest.endswith("00") else "replica"))
    assert {tuple(r) for r in registry.replica_reconciliation(spark, tiny).collect()} == want

"""The completion index against a plain search, on made-up names."""

from __future__ import annotations

import random
from collections import defaultdict

import pyarrow as pa
import pytest

from keyspace.operators import completions
from keyspace.plans import checks


def _names(seed: int = 6) -> list[str]:
    rng = random.Random(seed)
    names = {"".join(rng.choices("ab_é日😀%", k=rng.randint(1, 7))) for _ in range(700)}
    return sorted(names | {"ana", "anil", "x" * 300, "x" * 299 + "y"})


def _index(names, limit):
    found = defaultdict(list)
    for name in sorted(names):
        for size in range(1, len(name) + 1):
            found[name[:size]].append(name)
    return {prefix: (len(all_), all_[:limit]) for prefix, all_ in found.items()}


def test_complete_lists_all_prefixes_in_order():
    names = _names()
    got = completions.complete(pa.array(["skipped", *names])[1:], 3).to_pylist()
    assert [r["prefix"] for r in got] == sorted(_index(names, 3))
    assert {r["prefix"]: (r["names"], r["completions"]) for r in got} == _index(names, 3)
    edges = {r["prefix"] for r in got if r["edge"]}
    assert edges == {n[:i] for n in (names[0], names[-1]) for i in range(1, len(n) + 1)}


@pytest.mark.parametrize("rows", [40, 100_000])
def test_stored_index_equals_plain_search(spark, out_dir, monkeypatch, rows):
    monkeypatch.setattr(completions, "RANGE_ROWS", rows)
    names = _names()
    keys = spark.createDataFrame([(n,) for n in names], "key string").repartition(3)
    completions.write_completions(keys, out_dir)
    got = completions.read_completions(spark, out_dir).collect()
    assert len(got) == len(_index(names, 10))
    assert {r.prefix: (r.names, r.completions) for r in got} == _index(names, 10)


def test_looking_up_one_prefix_filters_the_scan(spark, out_dir):
    keys = spark.createDataFrame([(n,) for n in _names()], "key string")
    completions.write_completions(keys, out_dir)
    found = completions.read_completions(spark, out_dir).where("prefix = 'an'")
    assert [tuple(r) for r in found.collect()] == [("an", 2, ["ana", "anil"])]
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert plan.count("EqualTo(prefix,an)") == 2


def test_completion_index_gives_the_suggestions(spark, tiny):
    index = {r.prefix: r.completions for r in checks.completion_index(spark, tiny).collect()}
    suggested = checks.prefix_suggestions(spark, tiny).where("key != ''").collect()
    assert suggested and all(r.suggestions == index.get(r.key, []) for r in suggested)


def test_names_are_completed_as_they_come(monkeypatch):
    monkeypatch.setattr(completions, "HELD_ROWS", 40)
    names, read = _names(), []

    def batches():
        for i in range(0, len(names), 25):
            read.append(i)
            yield pa.record_batch({"key": names[i:i + 25]})

    parts = completions.complete_in_parts(batches(), 3)
    found = [next(parts)]
    assert len(read) == 2  # the first rows are out before the other names are held
    rows = [r for batch in [*found, *parts] for r in batch.to_pylist()]
    merged = {r["prefix"]: (r["names"], r["completions"]) for r in rows if not r["edge"]}
    for prefix in {r["prefix"] for r in rows if r["edge"]}:
        assert prefix not in merged
        same = [r for r in rows if r["prefix"] == prefix]
        merged[prefix] = (sum(r["names"] for r in same), [n for r in same for n in r["completions"]][:3])
    assert merged == _index(names, 3)

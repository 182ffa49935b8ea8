"""Published filters, filters that grow, and flat files, on made-up names."""

from __future__ import annotations

import json
import os

import pytest
from pyspark.sql import functions as F

from keyspace.functions.hashing import seeded32_positions_np
from keyspace.functions.sizing import size_filter
from keyspace.functions.text import norm
from keyspace.operators import filter_sets, growing_filter
from keyspace.plans import checks, filters
from keyspace.sources import flat_files, index_store

NAMES = {"sign/up ü%+": 300, "": 40, "_x": 1, "big": 9_000}


def _set_bits(words) -> set:
    return {(r[0], r["word"] * 32 + b) for r in words.collect() for b in range(32) if r["bits"] >> b & 1}


def test_ranges_become_whole_files_and_come_back(spark, out_dir):
    ranges = spark.range(3000).selectExpr(
        "concat('f', id % 3) as file", "(id div 3) * 10 as start", "encode(lpad(id, 10, '-'), 'UTF-8') as bytes")
    flat_files.write_ranges(ranges.repartition(7), f"file://{out_dir}/files")
    for i in range(3):
        with open(f"{out_dir}/files/f{i}", "rb") as file:
            assert file.read() == b"".join(b"%10d" % j for j in range(i, 3000, 3)).replace(b" ", b"-")
    back = flat_files.read_ranges(spark, f"{out_dir}/files/f1").orderBy("start").collect()
    assert [(r.file, r.start, len(r.bytes)) for r in back] == [("f1", 0, 4096), ("f1", 4096, 4096), ("f1", 8192, 1808)]


@pytest.mark.parametrize("broken", ["start != 100", "file = 'f1'"])
def test_files_with_gaps_or_in_the_way_are_refused(spark, out_dir, broken):
    ranges = spark.range(300).selectExpr(
        "concat('f', id % 3) as file", "(id div 3) * 10 as start", "encode(lpad(id, 10, '-'), 'UTF-8') as bytes")
    os.makedirs(f"{out_dir}/files")
    with open(f"{out_dir}/files/f1", "wb") as file:
        file.write(b"here before")
    with pytest.raises(Exception, match="reach to byte|exists already"):
        flat_files.write_ranges(ranges.where(broken), f"{out_dir}/files")
    assert os.listdir(f"{out_dir}/files") == ["f1"]


def _published(spark, folder):
    rows = [(name, f"{name}{i}") for name, n in NAMES.items() for i in range(n)]
    index_store.publish_filters(spark.createDataFrame(rows, "name string, key string").repartition(5), folder)
    return rows


def test_published_filters_have_the_agreed_form(spark, out_dir):
    rows = _published(spark, f"{out_dir}/site")
    with open(f"{out_dir}/site/filter-big.json") as file:
        text = file.read()
    size = size_filter(NAMES["big"])
    assert text.count("\n") > 4 and json.loads(text) == {
        "m": size.m, "k": size.k, "n": 9_000, "seed_multiplier": 1_193_046, "fpr": round(size.theoretical_fpr, 6)}
    with open(f"{out_dir}/site/filter-big.bin", "rb") as file:
        data = file.read()
    wanted = seeded32_positions_np([k for name, k in rows if name == "big"], size.m, size.k).ravel()
    assert len(data) == size.m // 8
    assert {8 * i + b for i, byte in enumerate(data) for b in range(8) if byte >> b & 1} == set(wanted.tolist())
    found, words = index_store.read_published(spark, f"{out_dir}/site")
    assert {name: p.n for name, p in found.items()} == NAMES
    assert _set_bits(words) == {(name, pos) for name, p in found.items() for pos in seeded32_positions_np(
        [k for n, k in rows if n == name], p.m, p.k).ravel().tolist()}


def test_published_filters_of_wrong_length_fail(spark, out_dir):
    _published(spark, f"{out_dir}/site")
    with open(f"{out_dir}/site/filter-big.bin", "ab") as file:
        file.write(b"\0")
    with pytest.raises(ValueError, match="big"):
        index_store.read_published(spark, f"{out_dir}/site")


def test_published_filters_lookup_equals_plain_probing(spark, tiny):
    taken = spark.read.parquet(f"{tiny}/taken_names.parquet").collect()
    names = {o: {k for r in taken if r.origin == o and (k := norm(r.username))} for o in {r.origin for r in taken} - {None}}
    bits = {}
    for origin, keys in names.items():
        size = size_filter(len(keys))
        bits[origin] = size, set(seeded32_positions_np(sorted(keys), size.m, size.k).ravel().tolist())
    got = checks.published_filters_lookup(spark, tiny).collect()
    probes = {r.probe_id: r.text for r in spark.read.parquet(f"{tiny}/probes.parquet").collect()}
    assert len(got) == len(probes)
    for r in got:
        assert r.key == norm(probes[r.probe_id])
        want = None if not r.key else sorted(o for o, (size, held) in bits.items() if held.issuperset(
            seeded32_positions_np([r.key], size.m, size.k)[0].tolist()))
        assert r.maybe_at == want


def test_no_filters_hold_nothing(spark):
    keys = spark.createDataFrame([("a",)], "key string")
    assert filter_sets.holding_filters(keys, {}, None).first()["maybe_at"] == []


def test_growing_filter_sizes():
    assert [(p.m, p.k) for p in map(growing_filter.layer_size, (0, 1, 10))] == [(11_496, 8), (25_872, 9), (26_541_208, 18)]


def test_growing_filter_keeps_its_rate_and_its_full_layers(spark, out_dir, monkeypatch):
    """Ten times the first capacity, in three additions, with many equal times."""
    monkeypatch.setattr(growing_filter, "SORTED_ROWS", 900)
    keys = spark.range(10_000).selectExpr("concat('name', id) as key", "id div 700 as day").repartition(6)
    for low, high in [(-1, 3), (3, 4), (4, 4), (4, 99)]:
        growing_filter.add(keys.where(f"day > {low} and day <= {high}"), out_dir, ["day", "key"])
        if high == 4:
            before = _set_bits(growing_filter.read_words(spark, out_dir))
    order = [r.key for r in keys.orderBy("day", "key").collect()]
    want = set()
    for layer in range(4):
        size, start = growing_filter.layer_size(layer), growing_filter.layer_start(layer)
        held = order[start:start + size.n]
        want |= {(layer, p) for p in seeded32_positions_np(held, size.m, size.k).ravel().tolist()}
    after = _set_bits(growing_filter.read_words(spark, out_dir))
    assert after == want and {b for b in after if b[0] < 1} == {b for b in before if b[0] < 1}
    assert [r["n"] for r in growing_filter.read_layers(spark, out_dir)] == [1_000, 2_000, 4_000, 3_000]
    asked = spark.range(40_000).selectExpr("concat('name', id) as key")
    counts = growing_filter.might_contain(asked, out_dir).groupBy(
        (F.substring("key", 5, 9).cast("int") < 10_000).alias("held"), "maybe_taken").count().collect()
    counts = {(r.held, r.maybe_taken): r["count"] for r in counts}
    assert counts[True, True] == 10_000 and counts.get((False, True), 0) < 0.008 * 30_000


def test_growing_filter_of_the_registry_equals_one_addition(spark, tiny, out_dir):
    taken = filters.registry(spark, tiny)
    growing_filter.add(taken, out_dir, ["first_registered_at", "key"])
    assert _set_bits(filters.growing_filter(spark, tiny)) == _set_bits(growing_filter.read_words(spark, out_dir))

"""Filter build, probe strategies, byte layout and round trips."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from keyspace.functions.sizing import FilterParams, size_filter
from keyspace.operators import membership
from keyspace.plans.availability import check_keys, index_keys
from keyspace.sources import index_store

TINY = FilterParams(m=32, k=7, n=3)
TINY_BITS = [0, 4, 5, 7, 8, 10, 11, 12, 14, 19, 20, 23, 24, 25, 30, 31]


def keys_df(spark, keys):
    return spark.createDataFrame([(k,) for k in keys], "key string")


def test_tiny_filter_word_and_bytes(spark):
    words = membership.build_words(keys_df(spark, ["admin", "maria", "joao_silva42"]), "key", TINY)
    rows = words.collect()
    assert [(r["word"], r["bits"]) for r in rows] == [(0, 0xC3985DB1)]
    pos = sorted(r["pos"] for r in membership.set_bit_positions(words).collect())
    assert pos == TINY_BITS
    blocks = membership.export_blocks(spark, words, TINY.m).collect()
    assert [(b["block"], bytes(b["bytes"])) for b in blocks] == [(0, bytes.fromhex("B15D98C3"))]


def test_tiny_verdicts(spark):
    index = index_keys(keys_df(spark, ["admin", "maria", "joao_silva42"]), n=3)
    assert (index.params.m, index.params.k) == (32, 7)
    probes = spark.createDataFrame(
        [(1, "admin"), (2, "user212"), (3, "pedro"), (4, ""), (5, None), (6, "admin")],
        "probe_id long, key string")
    got = {r["probe_id"]: r["status"] for r in check_keys(probes, index).collect()}
    assert got == {1: "taken", 2: "false_positive", 3: "available", 4: None, 5: None,
                   6: "taken"}


def test_strategies_agree_and_no_false_negatives(spark):
    keys = keys_df(spark, [f"user{i}" for i in range(3000)])
    params = size_filter(3000)
    filt = membership.build_filter(keys, "key", params)
    probes = keys_df(spark, [f"user{i}" for i in range(0, 6000, 3)] + ["", None])
    a = membership.might_contain(probes, "key", filt, "m", "broadcast").collect()
    b = membership.might_contain(probes, "key", filt, "m", "join").collect()
    assert sorted(map(tuple, a), key=str) == sorted(map(tuple, b), key=str)
    hits = {r["key"]: r["m"] for r in a}
    assert all(hits[f"user{i}"] for i in range(0, 3000, 3))
    assert hits[""] is None and hits[None] is None


def test_build_is_order_and_repeat_independent(spark):
    keys = [f"k{i}" for i in range(500)]
    params = size_filter(500)
    one = membership.build_words(keys_df(spark, keys), "key", params)
    other = membership.build_words(keys_df(spark, list(reversed(keys)) * 3).repartition(7),
                              "key", params)
    assert sorted(one.collect()) == sorted(other.collect())


def test_blocks_round_trip_and_errors(spark, out_dir):
    params = FilterParams(m=100_000, k=7, n=1000)
    words = membership.build_words(keys_df(spark, [f"n{i}" for i in range(1000)]), "key", params)
    blocks = membership.export_blocks(spark, words, params.m)
    rows = blocks.orderBy("block").collect()
    assert len(rows) == 4 and sum(len(r["bytes"]) for r in rows) == params.m // 8
    index_store.write_blocks(blocks, f"{out_dir}/blocks")
    back = membership.blocks_to_words(index_store.read_blocks(spark, f"{out_dir}/blocks"), params.m)
    assert sorted(back.collect()) == sorted(words.collect())
    with pytest.raises(ValueError):
        membership.blocks_to_words(blocks.where(F.col("block") != 1), params.m)
    with pytest.raises(ValueError):
        membership.blocks_to_words(blocks.withColumn("bytes", F.substring("bytes", 1, 100)), params.m)


def test_union_and_estimate(spark):
    params = size_filter(2000)
    df = keys_df(spark, [f"x{i}" for i in range(2000)]).withColumn("s", F.crc32("key") % 4)
    parts = [membership.build_words(df.where(F.col("s") == s), "key", params) for s in range(4)]
    merged = membership.union_words(*parts)
    whole = membership.build_words(df, "key", params)
    assert sorted(merged.collect()) == sorted(whole.collect())
    bits = whole.agg(membership.bits_set(whole)).first()[0]
    est = whole.agg(membership.cardinality_estimate(membership.bits_set(whole), params.m, params.k)).first()[0]
    assert abs(est - 2000) / 2000 < 0.05 and 0 < bits < params.m


def test_filter_store_round_trip(spark, out_dir):
    index = index_keys(keys_df(spark, ["ana", "bia", "caro"]))
    index_store.write_filter(spark, index.membership, out_dir)
    loaded = index_store.read_filter(spark, out_dir)
    assert loaded.params == index.params
    assert sorted(loaded.words.collect()) == sorted(index.membership.words.collect())


def test_block_and_word_layouts_agree(spark):
    keys = keys_df(spark, [f"user{i}" for i in range(4000)])
    params = size_filter(4000)
    by_words = membership.build_filter(keys, "key", params, layout="words")
    by_blocks = membership.build_filter(keys, "key", params, layout="blocks")
    assert by_words.blocks is None and by_blocks.blocks is not None
    assert sorted(by_words.words.collect()) == sorted(by_blocks.words.collect())
    a = membership.export_filter(spark, by_words).orderBy("block").collect()
    b = membership.export_filter(spark, by_blocks).orderBy("block").collect()
    assert a == b
    assert membership.is_dense(size_filter(10_000_000), 16)
    assert not membership.is_dense(size_filter(2_000_000_000, family="xxhash64"), 10_000)


def test_measured_rate_within_binomial_band(spark):
    import math
    n = 20_000
    params = size_filter(n)
    filt = membership.build_filter(keys_df(spark, [f"member{i}" for i in range(n)]), "key", params)
    absent = keys_df(spark, [f"other{i}" for i in range(50_000)])
    probed = membership.might_contain(absent, "key", filt, "maybe")
    rate = probed.agg(F.avg(F.col("maybe").cast("double"))).first()[0]
    t = params.theoretical_fpr
    assert abs(rate - t) <= 3 * math.sqrt(t * (1 - t) / 50_000)


def test_filters_of_all_shards_are_built_at_once(spark):
    rows = [(i if i % 11 else None, f"name{i}") for i in range(400)]
    keys, params = spark.createDataFrame(rows, "name_id long, key string"), size_filter(400)
    shards = membership.shard_words(keys, "key", F.pmod("name_id", F.lit(16)), params, 400)
    got = {(r.shard, r.word, r.bits) for r in shards.collect()}
    for shard in (0, 7):
        own = membership.build_filter(keys.where(F.col("name_id") % 16 == shard), "key", params, "words").words
        assert {(w, b) for s, w, b in got if s == shard} == {(r.word, r.bits) for r in own.collect()}
    merged = membership.merged_shards(shards)
    whole = membership.build_filter(keys.where("name_id is not null"), "key", params, "words").words
    assert set(map(tuple, merged.collect())) == set(map(tuple, whole.select("word", "bits").collect()))
    # However many shards there are, a task keeps the words of one aggregation, not of each shard's.
    plan = merged._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[-1]
    assert plan.count("Union") == 0 and plan.count("Exchange") == 1


def test_blocks_are_whole_in_parts_and_come_once(spark, monkeypatch):
    keys, params = spark.range(3000).select(F.concat(F.lit("n"), "id").alias("key")).coalesce(1), size_filter(3000)
    want = membership.build_filter(keys, "key", params, "words").words.select("word", "bits").collect()
    monkeypatch.setattr(membership, "HELD_POSITIONS", 100)
    blocks = list(membership.task_blocks(keys, "key", params).collect())
    assert len({r.block for r in blocks}) == len(blocks)
    found = membership.build_filter(keys, "key", params, "blocks").words.select("word", "bits").collect()
    assert set(map(tuple, found)) == set(map(tuple, want))

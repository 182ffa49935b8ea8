"""Vocabularies, expansion patterns, priority and bulk keys, and the capped merge."""

from __future__ import annotations

from pyspark.sql import functions as F

from keyspace.operators import candidates as cand
from keyspace.operators import sampling


def vocabulary(spark):
    rows = [("first_name", "al"), ("first_name", "ana"), ("last_name", "li"),
            ("last_name", "silva"), ("word", "ana")]
    return spark.createDataFrame(rows, "kind string, term string") \
        .withColumn("rank", F.lit(1))


def test_seed_vocabulary_caps_and_order(spark):
    # Made-up draws: repeats, case and whitespace variants, short words, bad kinds.
    rows = [(1, "first_name", None, " Ana"), (2, "first_name", None, "ANA"),
            (3, "first_name", None, "Bia"), (4, "word", None, "ab"),
            (5, "word", None, "Rio "), (6, "word", None, None), (7, None, None, "x"),
            (8, "last_name", None, "　"), (9, "First_name", None, "zed")]
    seeds = spark.createDataFrame(rows, "term_id long, kind string, locale string, term string")
    got = sorted(map(tuple, cand.seed_vocabulary(seeds).collect()))
    assert got == [("first_name", "ana", 1), ("first_name", "bia", 2), ("word", "rio", 1)]


def test_patterns_priority_bulk(spark):
    vocab = vocabulary(spark)
    suffixes = spark.createDataFrame([("dev",)], "suffix string")
    reserved = spark.createDataFrame([("admin", "service"), ("silva", "last_name"),
                                      ("alli", "general")], "name string, category string")
    pats = cand.all_patterns(vocab, suffixes)
    assert pats.count() == 4 + 4 + 1000 + 400 + 1000 + 2
    priority = cand.priority_keys(vocab, reserved)
    assert sorted(r[0] for r in priority.collect()) == ["admin", "alli", "ana", "silva"]
    bulk = cand.bulk_keys(vocab, suffixes)
    assert bulk.count() == 1900
    counts = {r["pattern"]: tuple(r)[1:] for r in cand.pattern_counts(vocab, suffixes).collect()}
    assert counts[3] == (1000, 990, 990)
    assert counts[1] == (4, 4, 4)
    merged, stats = sampling.capped_merge(priority, bulk, 100)
    names = [r[0] for r in merged.collect()]
    assert len(names) == 100 == len(set(names)) and stats["final"] == 100
    assert {"admin", "alli", "ana", "silva"} <= set(names)
    merged, stats = sampling.capped_merge(priority, bulk, 10_000)
    assert merged.count() == 1903 == stats["final"]


def test_hash_cut_matches_top_k(spark, monkeypatch):
    keys = spark.createDataFrame([(f"user{i}",) for i in range(20_000)], "key string")
    want = {r[0] for r in keys.select("key", sampling.hash_order("key").alias("h"))
            .orderBy("h", "key").limit(7_777).collect()}
    monkeypatch.setattr(sampling, "TOP_K_LIMIT", 10)
    monkeypatch.setattr(sampling, "BUCKET_TARGET", 50)
    got = [r[0] for r in sampling.hash_cut(keys, "key", 7_777, 20_000).collect()]
    assert len(got) == 7_777 and set(got) == want


def test_hash_sample_ranks(spark):
    keys = spark.createDataFrame([(f"k{i}",) for i in range(300)], "key string")
    got = sampling.hash_sample(keys.repartition(5), "key", 50).orderBy("rank").collect()
    assert [r["rank"] for r in got] == list(range(1, 51))
    again = sampling.hash_sample(keys.orderBy(F.desc("key")), "key", 50).orderBy("rank").collect()
    assert got == again

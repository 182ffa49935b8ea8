"""Physical plans: pushdown, partial top-k, no nested loops, no single-task sorts."""

from __future__ import annotations

from pyspark.sql import functions as F

from keyspace.functions.sizing import size_filter
from keyspace.operators import membership, lookup, sampling
from keyspace.operators.keystrokes import debounce
from keyspace.sources import index_store


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def keys(spark, n, prefix="user"):
    return spark.range(n).select(F.concat(F.lit(prefix), F.col("id").cast("string")).alias("key"))


def test_lookups_reach_the_scan(spark, out_dir):
    path = f"{out_dir}/registry"
    index_store.write_sorted_keys(keys(spark, 5000), path)
    point = index_store.point_lookup(spark, path, "user42")
    assert "PushedFilters: [IsNotNull(key), EqualTo(key,user42)]" in plan(point)
    assert [r[0] for r in point.collect()] == ["user42"]
    pref = index_store.prefix_lookup(spark, path, "user12", 3)
    assert "StringStartsWith(key,user12)" in plan(pref)
    assert [r[0] for r in pref.collect()] == ["user12", "user120", "user1200"]


def test_sorted_files_are_disjoint_and_ordered(spark, out_dir):
    import glob

    import pyarrow.parquet as pq

    path = f"{out_dir}/registry"
    index_store.REGISTRY_FILE_ROWS, saved = 1000, index_store.REGISTRY_FILE_ROWS
    try:
        index_store.write_sorted_keys(keys(spark, 5000), path)
    finally:
        index_store.REGISTRY_FILE_ROWS = saved
    files = sorted(glob.glob(f"{path}/part-*.parquet"))
    assert len(files) > 1
    seen = []
    for f in files:
        meta = pq.ParquetFile(f).metadata
        assert all(meta.row_group(i).num_rows <= 50_000 for i in range(meta.num_row_groups))
        assert meta.row_group(0).column(0).compression == "ZSTD"
        seen.extend(pq.read_table(f).column("key").to_pylist())
    assert seen == sorted(set(seen)) and len(seen) == 5000


def test_prefix_search_neither_multiplies_nor_ranks_registry_rows(spark):
    reg = keys(spark, 2000)
    probes = spark.createDataFrame([("user1",), ("user",), ("zz",)], "key string")
    out = lookup.prefix_suggestions(probes, reg, 10)
    got = {r.key: r.suggestions for r in out.collect()}
    assert len(got["user"]) == len(got["user1"]) == 10 and got["zz"] == []
    final = out._jdf.queryExecution().executedPlan().toString()
    assert "NestedLoop" not in final and "Cartesian" not in final
    assert "Generate" not in final and "Window" not in final


def test_large_cut_avoids_single_task_sort(spark, monkeypatch):
    monkeypatch.setattr(sampling, "TOP_K_LIMIT", 100)
    monkeypatch.setattr(sampling, "BUCKET_TARGET", 1000)
    cut = sampling.hash_cut(keys(spark, 20_000), "key", 15_000, 20_000)
    text = cut._jdf.queryExecution().optimizedPlan().toString()
    assert text.count("GlobalLimit") <= 1
    assert cut.count() == 15_000


def test_filter_build_combines_map_side(spark):
    params = size_filter(100_000)
    words = membership.build_filter(keys(spark, 100_000), "key", params, layout="words").words
    assert "partial_bit_or" in plan(words)


def test_debounce_windows_split_sessions_by_time(spark):
    ev = spark.createDataFrame([(1, 1, 0, "a")], "session_id long, event_id long, ms long, text string") \
        .withColumn("ts", F.timestamp_millis("ms"))
    p = plan(debounce(ev))
    assert "_b" in p and "Window" in p

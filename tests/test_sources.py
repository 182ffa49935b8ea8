"""Declared-schema reads, quarantine tables and the stored filter metadata."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from keyspace.plans import registry
from keyspace.sources import index_store
from keyspace.sources.tables import SchemaMismatch, read_table


def test_missing_or_retyped_column_fails(spark, out_dir):
    spark.createDataFrame([(1, "ana")], "name_id long, username string") \
        .write.parquet(f"{out_dir}/taken_names.parquet")
    with pytest.raises(SchemaMismatch, match="missing column registered_at"):
        read_table(spark, out_dir, "taken_names")
    spark.createDataFrame([("x", 1)], "name string, category int") \
        .write.parquet(f"{out_dir}/reserved_names.parquet")
    with pytest.raises(SchemaMismatch, match="category"):
        read_table(spark, out_dir, "reserved_names")


def test_registry_intake_quarantine(spark, out_dir):
    # Made-up registrations with a null, an empty and a blank username.
    rows = [(1, "Ana", "2024-01-01 00:00:00", "signup"), (2, None, "2024-01-02 00:00:00", None),
            (3, "", "2024-01-03 00:00:00", "import"), (4, " \t", "2024-01-04 00:00:00", None)]
    spark.createDataFrame(rows, "name_id long, username string, registered_at string, origin string") \
        .withColumn("registered_at", F.col("registered_at").cast("timestamp")) \
        .write.parquet(f"{out_dir}/tables/taken_names.parquet")
    good = registry.taken_names_intake(spark, f"{out_dir}/tables", f"{out_dir}/quarantine")
    assert [(r["name_id"], r["key"]) for r in good.collect()] == [(1, "ana")]
    bad = {r["name_id"]: r["reason"] for r in spark.read.parquet(f"{out_dir}/quarantine").collect()}
    assert bad == {2: "null_username", 3: "empty_key", 4: "empty_key"}


def test_seed_intake_quarantine(spark, out_dir):
    # Made-up seed draws with a bad kind, a null term and both problems.
    rows = [(1, "word", "pt_BR", "rio"), (2, "Word", None, "x"), (3, "first_name", None, None),
            (4, None, None, None), (5, "last_name", None, "  ")]
    spark.createDataFrame(rows, "term_id long, kind string, locale string, term string") \
        .write.parquet(f"{out_dir}/tables/seed_terms.parquet")
    good = registry.seed_terms_intake(spark, f"{out_dir}/tables", f"{out_dir}/quarantine")
    assert sorted(r["term_id"] for r in good.collect()) == [1, 5]
    bad = {r["term_id"]: r["reason"] for r in spark.read.parquet(f"{out_dir}/quarantine").collect()}
    assert bad == {2: "bad_kind", 3: "null_term", 4: "bad_kind"}


def test_meta_absent_and_present(spark, out_dir):
    from keyspace.functions.sizing import size_filter
    assert index_store.read_meta_if_stored(spark, f"{out_dir}/meta") is None
    params = size_filter(1000)
    index_store.write_meta(spark, params, f"{out_dir}/meta")
    assert index_store.read_meta_if_stored(spark, f"{out_dir}/meta") == params

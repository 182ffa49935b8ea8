"""Keeping the registry and its filter current as registrations stream in.

Each micro-batch of registrations is normalized and reduced to one partial
row per key (registrations, earliest registration); the partial rows and the
bits of the batch's keys are stored in the batch's own partition.  The
registry table is the merge of all partial rows by key, and the filter is the
OR of all stored bits, so

* the result is the same for any arrival order or batch boundaries (the merge
  is associative and commutative),
* a batch replayed after a failure overwrites its own partition and is never
  counted twice,
* the filter only ever gains bits, and covers every key of the table.

The filter size is fixed up front from a capacity, as a serving filter must
be.  Every ``COMPACT_EVERY`` batches the batch also writes a base snapshot
``base/<kind>/v=N`` merging the previous base with the batches since; readers
take the latest base and the batches after it, so reading stays bounded.  A
replayed batch rewrites the same delta and the same base.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keyspace.functions.sizing import DEFAULT_FPR, FilterParams, size_filter
from keyspace.operators import membership
from keyspace.operators.registry import dedup_keys, merge_registry_rows, with_keys
from keyspace.sources import index_store
from keyspace.sources.tables import TAKEN_NAMES
from keyspace.streaming.common import file_stream, run_available

REGISTRY_SCHEMA = T.StructType([
    T.StructField("key", T.StringType()),
    T.StructField("name_id", T.LongType()),
    T.StructField("first_registered_at", T.TimestampType()),
    T.StructField("registrations", T.LongType()),
])
DEFAULT_CAPACITY = 10_000_000
COMPACT_EVERY = 32


def _base_versions(spark: SparkSession, folder: str, below: int | None = None) -> list[int]:
    """Versions of the stored base snapshots, optionally only those below ``below``."""
    try:
        rows = spark.read.parquet(f"{folder}/base/registry").select("v").distinct().collect()
    except AnalysisException as exc:
        if exc.getCondition() == "PATH_NOT_FOUND":
            return []
        raise
    return sorted(r["v"] for r in rows if below is None or r["v"] < below)


def _parts(spark: SparkSession, folder: str, kind: str, upto: int | None = None) -> DataFrame:
    """Rows of the latest base (before ``upto``) and of the batches after it."""
    cols = [f.name for f in REGISTRY_SCHEMA.fields] if kind == "registry" else ["word", "bits"]
    versions = _base_versions(spark, folder, None if upto is None else upto)
    base_v = versions[-1] if versions else -1
    deltas = spark.read.parquet(f"{folder}/{kind}").where(F.col("batch_id") > base_v)
    if upto is not None:
        deltas = deltas.where(F.col("batch_id") <= upto)
    out = deltas.select(*cols)
    if base_v >= 0:
        out = out.unionByName(spark.read.parquet(f"{folder}/base/{kind}/v={base_v}").select(*cols))
    return out


def upsert_batch(folder: str, params: FilterParams):
    """``foreachBatch`` body: store the batch's partial registry rows and filter bits."""

    def process(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        keyed = with_keys(batch).select("key", "name_id", "registered_at")
        partial = dedup_keys(keyed).persist()
        partial.write.mode("overwrite").parquet(f"{folder}/registry/batch_id={batch_id}")
        words = membership.build_words(partial, "key", params)
        words.write.mode("overwrite").parquet(f"{folder}/words/batch_id={batch_id}")
        partial.unpersist()
        if (batch_id + 1) % COMPACT_EVERY == 0:
            merge_registry_rows(_parts(spark, folder, "registry", batch_id)).write \
                .mode("overwrite").parquet(f"{folder}/base/registry/v={batch_id}")
            membership.union_words(_parts(spark, folder, "words", batch_id)).write \
                .mode("overwrite").parquet(f"{folder}/base/words/v={batch_id}")

    return process


def registry_stream(spark: SparkSession, path: str, folder: str,
                    capacity: int = DEFAULT_CAPACITY, fpr: float = DEFAULT_FPR,
                    max_files_per_trigger: int | None = None) -> FilterParams:
    """Run the upsert stream over ``path``; the filter parameters are fixed on first start."""
    meta = f"{folder}/meta"
    params = index_store.read_meta_if_stored(spark, meta)
    if params is None:
        params = size_filter(capacity, fpr)
        index_store.write_meta(spark, params, meta)
    source = file_stream(spark, path, TAKEN_NAMES, max_files_per_trigger)
    writer = (source.writeStream.foreachBatch(upsert_batch(folder, params))
              .option("checkpointLocation", f"{folder}/checkpoints/registry"))
    run_available(writer)
    return params


def read_registry(spark: SparkSession, folder: str) -> DataFrame:
    """The current registry: one row per key, merged over all stored batches."""
    return merge_registry_rows(_parts(spark, folder, "registry"))


def read_filter(spark: SparkSession, folder: str) -> membership.MembershipFilter:
    """The current filter: the OR of every stored batch's bits."""
    params = index_store.read_meta(spark, f"{folder}/meta")
    return membership.MembershipFilter(params, membership.union_words(_parts(spark, folder, "words")))


def missing_from_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Registry keys the stored filter would call available (must be empty)."""
    filt = read_filter(spark, folder)
    probed = membership.might_contain(read_registry(spark, folder), "key", filt, "maybe")
    return probed.where(~F.col("maybe"))

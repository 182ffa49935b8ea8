"""Membership filter jobs: sizing, building, storing, merging and auditing.

R is the registry of normalized keys (``registry.registry``); the filter F
is sized for ``|R|`` keys at rate 0.008 and holds the positions of every key
of R.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyspace.functions.hashing import MAX_BITS_32, positions
from keyspace.functions.sizing import DEFAULT_FPR, FilterParams, size_filter, sizing_columns
from keyspace.functions.text import normalize
from keyspace.functions.timeutil import utc_date, utc_instant
from keyspace.operators import growing_filter as layered
from keyspace.operators import membership
from keyspace.operators.sampling import hash_order
from keyspace.plans.availability import index_keys, screen
from keyspace.plans.registry import registry
from keyspace.session import run_folder
from keyspace.sources import index_store
from keyspace.sources.tables import read_table

# The published filter: 10 million keys at rate 0.008.
PUBLISHED_M = 100_495_024
PUBLISHED_K = 7
# Registrations before this instant form the base filter of an incremental add.
INCREMENTAL_CUTOFF = "2026-01-01 00:00:00"
# Registrations before this instant form the old snapshot of a stale filter.
STALE_CUTOFF = "2026-06-01 00:00:00"
SHARDS = 16

# Equivalent DuckDB statement of the sizing rule for every capacity plan.
FILTER_SIZING_SQL = """
WITH p AS (
  SELECT plan_id, n_keys AS n, target_fpr AS r,
         coalesce(n_keys >= 1 AND target_fpr > 0 AND target_fpr < 1, false) AS valid
  FROM capacity_plans),
s AS (
  SELECT *, CASE WHEN valid THEN
              CAST(ceil(floor(-n * ln(r) / pow(ln(2), 2)) / 8) AS BIGINT) * 8 END AS m
  FROM p)
SELECT plan_id, valid, m,
       CASE WHEN valid THEN CAST(greatest(1, round_even(m / n * ln(2), 0)) AS INTEGER) END AS k,
       CASE WHEN valid THEN m // 8 END AS bytes,
       CASE WHEN m = 0 THEN 1.0 WHEN valid THEN pow(1 - exp(-greatest(1, round_even(m / n * ln(2), 0)) * n / m),
                                greatest(1, round_even(m / n * ln(2), 0))) END AS fpr,
       CASE WHEN valid THEN m <= 4294967296 END AS fits_32bit
FROM s
"""


def registry_index(spark: SparkSession, folder: str):
    return index_keys(registry(spark, folder).select("key"))


def filter_positions(spark: SparkSession, folder: str, m: int = PUBLISHED_M,
                     k: int = PUBLISHED_K) -> DataFrame:
    """Every key of R with its ``k`` seeded 32-bit positions for an ``m``-bit filter."""
    keys = registry(spark, folder).select("key")
    return keys.select("key", positions("key", m, k).alias("positions"))


def filter_sizing(spark: SparkSession, folder: str) -> DataFrame:
    """Bits, hash count, bytes, theoretical rate and 32-bit fit for each capacity plan."""
    plans = read_table(spark, folder, "capacity_plans")
    cols = sizing_columns(F.col("n_keys"), F.col("target_fpr"))
    return plans.select("plan_id", cols["valid"].alias("valid"), cols["m"].alias("m"),
                        cols["k"].alias("k"), cols["bytes"].alias("bytes"),
                        cols["fpr"].alias("fpr"), cols["fits_32bit"].alias("fits_32bit"))


def filter_words(spark: SparkSession, folder: str) -> DataFrame:
    return registry_index(spark, folder).membership.words


def filter_membership(spark: SparkSession, folder: str) -> DataFrame:
    """Every probe row with its key and the filter's verdict alone."""
    index = registry_index(spark, folder)
    probes = read_table(spark, folder, "probes")
    return screen(probes, index).select("probe_id", "key", "maybe_taken")


def filter_byte_export(spark: SparkSession, folder: str) -> DataFrame:
    index = registry_index(spark, folder)
    return membership.export_filter(spark, index.membership)


def filter_bytes_round_trip(spark: SparkSession, folder: str, out: str | None = None
                            ) -> DataFrame:
    """Store byte blocks and metadata, read both back and rebuild the word table."""
    out = out or run_folder(spark, "filter-bytes")
    index = registry_index(spark, folder)
    index_store.write_blocks(membership.export_filter(spark, index.membership), f"{out}/blocks")
    index_store.write_meta(spark, index.params, f"{out}/meta")
    params = index_store.read_meta(spark, f"{out}/meta")
    return membership.blocks_to_words(index_store.read_blocks(spark, f"{out}/blocks"), params.m)


def no_false_negative_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Probe every key of R against F: ``keys_checked, false_negatives`` (must be 0)."""
    index = registry_index(spark, folder)
    probed = membership.might_contain(index.keys, "key", index.membership, "maybe")
    return probed.agg(F.count(F.lit(1)).alias("keys_checked"),
                      F.count_if(~F.col("maybe")).alias("false_negatives"))


def filter_incremental_add(spark: SparkSession, folder: str, out: str | None = None
                           ) -> DataFrame:
    """Store a base filter of older keys, then OR the newer keys into the stored filter."""
    out = out or run_folder(spark, "filter-add")
    reg = registry(spark, folder).persist(StorageLevel.MEMORY_AND_DISK)
    params = size_filter(reg.count(), DEFAULT_FPR)
    old = F.col("first_registered_at") < utc_instant(INCREMENTAL_CUTOFF)
    base = membership.build_words(reg.where(old), "key", params)
    index_store.write_words(base, f"{out}/base")
    index_store.write_meta(spark, params, f"{out}/meta")
    stored = index_store.read_words(spark, f"{out}/base")
    added = membership.build_words(reg.where(~old), "key", params)
    return add_to_filter(stored, added)


def add_to_filter(stored: DataFrame, added: DataFrame) -> DataFrame:
    """Set the bits of ``added`` in ``stored``; no bit is ever cleared."""
    return membership.union_words(stored, added)


def filter_shard_union(spark: SparkSession, folder: str, shards: int = SHARDS) -> DataFrame:
    """Build one filter per ``name_id mod shards`` shard and OR them together."""
    reg = registry(spark, folder).persist(StorageLevel.MEMORY_AND_DISK)
    n = reg.count()
    parts = membership.shard_words(reg, "key", F.pmod("name_id", F.lit(shards)), size_filter(n, DEFAULT_FPR), n)
    return membership.merged_shards(parts)


def filter_cardinality_estimate(spark: SparkSession, folder: str) -> DataFrame:
    index = registry_index(spark, folder)
    m, k = index.params.m, index.params.k
    stats = index.membership.words.agg(membership.bits_set(index.membership.words).alias("bits_set"))
    return stats.select(F.lit(m).cast("long").alias("m"), F.lit(k).cast("int").alias("k"),
                        "bits_set",
                        membership.cardinality_estimate(F.col("bits_set"), m, k).alias("estimated_keys"),
                        F.lit(index.params.n).cast("long").alias("true_keys"))


def index_from_registry(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Build the index of R, store words, byte blocks and metadata (last); return its record."""
    out = out or run_folder(spark, "index")
    index = registry_index(spark, folder)
    index_store.write_filter(spark, index.membership, out, export_bytes=True)
    return index_record(spark, out)


def index_record(spark: SparkSession, folder: str) -> DataFrame:
    """The stored metadata with the number of set bits of the stored words."""
    params = index_store.read_meta(spark, f"{folder}/meta")
    words = index_store.read_words(spark, f"{folder}/words")
    meta = index_store.meta_frame(spark, params).first()
    return words.agg(membership.bits_set(words).alias("bits_set")).select(
        F.lit(meta["m"]).cast("long").alias("m"), F.lit(meta["k"]).cast("int").alias("k"),
        F.lit(meta["n"]).cast("long").alias("n"),
        F.lit(meta["seed_multiplier"]).cast("long").alias("seed_multiplier"),
        F.lit(meta["fpr"]).cast("double").alias("fpr"), "bits_set")


def index_reload_probe(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Store the filter, then probe every check against the stored copy only."""
    out = out or run_folder(spark, "index-reload")
    index = registry_index(spark, folder)
    index_store.write_filter(spark, index.membership, out, export_bytes=False)
    loaded = index_store.read_filter(spark, out)
    probes = read_table(spark, folder, "probes").withColumn("key", normalize("text"))
    return membership.might_contain(probes, "key", loaded, "maybe_taken") \
        .select("probe_id", "key", "maybe_taken")


def stale_filter_misses(spark: SparkSession, folder: str) -> DataFrame:
    """Keys registered after the snapshot that the snapshot's filter calls available."""
    reg = registry(spark, folder).persist(StorageLevel.MEMORY_AND_DISK)
    old = F.col("first_registered_at") < utc_instant(STALE_CUTOFF)
    snapshot = index_keys(reg.where(old).select("key"))
    newer = reg.where(~old).select("key", "first_registered_at")
    probed = membership.might_contain(newer, "key", snapshot.membership, "maybe")
    return probed.where(~F.col("maybe")).select("key", "first_registered_at")


def holdout_fpr_check(spark: SparkSession, folder: str) -> DataFrame:
    """Rate of held-out registered keys (MD5 starting with '0') passing a filter of the rest."""
    keys = registry(spark, folder).select("key") \
        .withColumn("held", F.startswith(hash_order("key"), F.lit("0"))) \
        .persist(StorageLevel.MEMORY_AND_DISK)
    kept = keys.where(~F.col("held")).select("key")
    held = keys.where("held").select("key")
    index = index_keys(kept)
    probed = membership.might_contain(held, "key", index.membership, "maybe")
    p = index.params
    t = p.theoretical_fpr
    stats = probed.agg(F.count(F.lit(1)).alias("held_out"),
                       F.count_if("maybe").alias("false_positives"))
    rate = F.try_divide(F.col("false_positives").cast("double"), F.col("held_out"))
    band = 3 * F.sqrt(F.lit(t * (1 - t)) / F.col("held_out"))
    return stats.select(
        F.lit(p.n).cast("long").alias("kept"), "held_out", "false_positives",
        rate.alias("measured_fpr"), F.lit(t).alias("theoretical_fpr"),
        F.when(F.col("held_out") > 0,
               (rate >= F.lit(t) - band) & (rate <= F.lit(t) + band)).alias("within"))


def large_filter_64bit(spark: SparkSession, folder: str) -> DataFrame:
    """Filters for capacity plans beyond the 32-bit hash, built and probed with xxhash64.

    For every valid plan whose ``m`` exceeds 2^32 bits, a filter of that size
    is built over R with the 64-bit family (its word table stays sparse: at
    most ``k`` words per key), probed with R itself (no false negatives
    allowed) and with the checks; the packed filter is far beyond any
    broadcast, so probing joins the word table.
    """
    plans = filter_sizing(spark, folder).where(F.col("valid") & ~F.col("fits_32bit"))
    plan_rows = plans.select("plan_id", "m", "k").collect()
    reg = registry(spark, folder).select("key").persist(StorageLevel.MEMORY_AND_DISK)
    probes = read_table(spark, folder, "probes").withColumn("key", normalize("text"))
    n_keys = reg.count()
    rows = []
    for row in plan_rows:
        params = FilterParams(m=row["m"], k=row["k"], n=n_keys, family="xxhash64")
        filt = membership.build_filter(reg, "key", params)
        filt.words.persist(StorageLevel.MEMORY_AND_DISK)
        audit = membership.might_contain(reg, "key", filt, "maybe", strategy="join") \
            .agg(F.count_if(~F.col("maybe")).alias("false_negatives")).first()
        checks = membership.might_contain(probes, "key", filt, "maybe", strategy="join") \
            .agg(F.count_if(F.col("maybe").isNotNull()).alias("checked"),
                 F.count_if("maybe").alias("passed")).first()
        bits = filt.words.agg(membership.bits_set(filt.words).alias("bits_set")).first()
        rows.append((row["plan_id"], params.m, params.k, params.family, n_keys,
                     bits["bits_set"], audit["false_negatives"], checks["checked"],
                     checks["passed"], params.m > MAX_BITS_32))
        filt.words.unpersist()
    return spark.createDataFrame(
        rows, "plan_id long, m long, k int, family string, registry_keys long, "
              "bits_set long, false_negatives long, probes_checked long, "
              "probes_passed long, beyond_32bit boolean")


def byte_filter_probe(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Probe every check against the stored byte export alone, as a light client does.

    The filter of R is exported as byte blocks with its metadata; the probe
    then reads only those blocks back, checks their placement, and tests each
    check's positions in the packed bytes.  The verdicts equal
    ``filter_membership``, which proves the export and its byte layout.
    """
    out = out or run_folder(spark, "byte-probe")
    index = registry_index(spark, folder)
    index_store.write_blocks(membership.export_filter(spark, index.membership), f"{out}/blocks")
    index_store.write_meta(spark, index.params, f"{out}/meta")
    params = index_store.read_meta(spark, f"{out}/meta")
    client = membership.from_blocks(params, index_store.read_blocks(spark, f"{out}/blocks"))
    probes = read_table(spark, folder, "probes").withColumn("key", normalize("text"))
    return membership.might_contain(probes, "key", client, "maybe_taken", strategy="broadcast") \
        .select("probe_id", "key", "maybe_taken")


def filter_update_feed(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Publish the bits that each day's registrations newly set in the filter of R.

    The feed is stored in order of days, so a filter on the day reads that day's part
    alone, and with the parameters that probing needs.
    """
    out = out or run_folder(spark, "filter-feed")
    reg = registry(spark, folder).select("key", utc_date("first_registered_at").alias("day")) \
        .persist(StorageLevel.MEMORY_AND_DISK)
    params = size_filter(reg.count())
    feed = membership.newly_set_bits(reg, "key", "day", params)
    feed.repartitionByRange("day").sortWithinPartitions("day", "word").write.parquet(f"{out}/feed")
    index_store.write_meta(spark, params, f"{out}/meta")
    reg.unpersist()
    return spark.read.schema("day date, word long, bits long").parquet(f"{out}/feed")


def growing_filter(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """``layer, word, bits`` of a filter that grows with the registry, in order of registration.

    Names registered before ``INCREMENTAL_CUTOFF`` are stored first; later ones are then added to
    the stored layers.
    """
    out = out or run_folder(spark, "growing-filter")
    reg = registry(spark, folder).select("key", "first_registered_at").persist(StorageLevel.MEMORY_AND_DISK)
    old = F.col("first_registered_at") < utc_instant(INCREMENTAL_CUTOFF)
    for part in (reg.where(old), reg.where(~old)):
        layered.add(part, out, ["first_registered_at", "key"])
    reg.unpersist()
    return layered.read_words(spark, out)

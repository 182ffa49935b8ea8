"""Availability-check jobs over the single checks table (``probes``).

Each check is normalized into a key and answered against one snapshot of
the registry R and its filter F.  Reports over checks aggregate the verdict
table with plain grouped counts.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyspace.functions.text import normalize, usable_key
from keyspace.operators import compact_filter, completions, filter_sets, lookup, membership
from keyspace.plans.availability import (BROADCAST_VERDICT_KEYS, check_availability, check_keys,
                                         index_keys)
from keyspace.plans.customers import customer_status_counts
from keyspace.plans.registry import registry
from keyspace.session import run_folder
from keyspace.sources import index_store
from keyspace.sources.tables import read_table

SUGGESTIONS = 10


def probes(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "probes")


def keyed_probes(spark: SparkSession, folder: str) -> DataFrame:
    return probes(spark, folder).withColumn("key", normalize("text"))


def registry_keys(spark: SparkSession, folder: str) -> DataFrame:
    return registry(spark, folder).select("key").persist(StorageLevel.MEMORY_AND_DISK)


def verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Every check with its full verdict (the availability check)."""
    index = index_keys(registry(spark, folder).select("key"))
    return check_availability(probes(spark, folder), index, "text", SUGGESTIONS)


def availability_check(spark: SparkSession, folder: str) -> DataFrame:
    return verdicts(spark, folder).select("probe_id", "key", "maybe_taken", "taken", "status",
                                          "suggestions")


def exact_confirm(spark: SparkSession, folder: str) -> DataFrame:
    """Every check with its exact registry verdict."""
    keyed = keyed_probes(spark, folder)
    return lookup.confirm_exact(keyed, "key", registry_keys(spark, folder)) \
        .select("probe_id", "key", "taken")


def prefix_suggestions(spark: SparkSession, folder: str) -> DataFrame:
    """Every check with the first registered keys that start with its key."""
    keyed = keyed_probes(spark, folder).persist(StorageLevel.MEMORY_AND_DISK)
    keys = lookup.distinct_keys(keyed, "key").persist(StorageLevel.MEMORY_AND_DISK)
    n_keys = keys.count()
    sugg = lookup.prefix_suggestions(keys, registry_keys(spark, folder), SUGGESTIONS, n_keys) \
        .withColumnRenamed("key", "_sk")
    if n_keys <= BROADCAST_VERDICT_KEYS:
        sugg = F.broadcast(sugg)
    joined = keyed.join(sugg, keyed["key"] == sugg["_sk"], "left")
    return joined.select("probe_id", "key",
                         F.when(usable_key("key"), F.col("suggestions")).alias("suggestions"))


def completion_index(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Store and return the index that completes names: for every prefix of a registered
    name, how many names begin so and the first ten of them."""
    out = out or run_folder(spark, "completions")
    keys = registry_keys(spark, folder)
    completions.write_completions(keys, out, SUGGESTIONS)
    keys.unpersist()
    return completions.read_completions(spark, out)


def prefix_match_counts(spark: SparkSession, folder: str) -> DataFrame:
    keyed = keyed_probes(spark, folder)
    requests = keyed.where(usable_key("key")).groupBy("key").agg(
        F.count(F.lit(1)).alias("requests")).persist(StorageLevel.MEMORY_AND_DISK)
    counts = lookup.prefix_match_counts(requests.select("key"), registry_keys(spark, folder))
    return requests.join(counts, "key").select("key", "requests", "matches")


def registry_range_lookup(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Look every checked name up in the stored, sorted registry, as a whole key and as a
    prefix: keys found, and the files and row groups that such a lookup has to read."""
    path = out or f"{run_folder(spark, 'range-lookup')}/registry"
    index_store.write_sorted_keys(registry(spark, folder).select("key"), path)
    stored = index_store.read_sorted_keys(spark, path)
    keys = lookup.distinct_keys(keyed_probes(spark, folder)).persist(StorageLevel.MEMORY_AND_DISK)
    points = lookup.exact_membership(keys, stored).select(
        "key", F.lit("point").alias("lookup"), F.col("taken").cast("long").alias("matches"))
    prefixes = lookup.prefix_match_counts(keys, stored).select(
        "key", F.lit("prefix").alias("lookup"), "matches")
    return lookup.with_reads(points.unionByName(prefixes), index_store.row_groups(spark, path))


def verdict_status_counts(spark: SparkSession, folder: str) -> DataFrame:
    v = verdicts(spark, folder)
    return v.groupBy("status").agg(F.count(F.lit(1)).alias("checks"),
                                   F.count_distinct("key").alias("distinct_keys"))


def channel_status_counts(spark: SparkSession, folder: str) -> DataFrame:
    v = verdicts(spark, folder)
    return v.groupBy("channel", "status").agg(F.count(F.lit(1)).alias("checks"))


def distinct_probe_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """One verdict per distinct checked key, with request count and first/last time."""
    keyed = keyed_probes(spark, folder).where(usable_key("key"))
    per_key = keyed.groupBy("key").agg(F.count(F.lit(1)).alias("requests"),
                                       F.min("requested_at").alias("first_requested_at"),
                                       F.max("requested_at").alias("last_requested_at"))
    index = index_keys(registry(spark, folder).select("key"))
    checked = check_keys(per_key, index, "key", SUGGESTIONS)
    return checked.select("key", "requests", "first_requested_at", "last_requested_at", "status")


def exact_lookup_share(spark: SparkSession, folder: str) -> DataFrame:
    v = verdicts(spark, folder).where(F.col("status").isNotNull())
    out = v.agg(F.count(F.lit(1)).alias("checks"),
                F.count_if("maybe_taken").alias("exact_lookups"),
                F.count_if(~F.col("taken")).alias("available_checks"),
                F.count_if(F.col("maybe_taken") & ~F.col("taken")).alias("wasted_lookups"))
    return out.withColumn("wasted_share", F.try_divide(F.col("wasted_lookups").cast("double"),
                                                       F.col("available_checks")))


def first_free_numbered_variant(spark: SparkSession, folder: str) -> DataFrame:
    """For each taken checked key, the first free ``key || j`` with ``j >= 1``."""
    reg = registry_keys(spark, folder)
    keys = lookup.distinct_keys(keyed_probes(spark, folder), "key")
    taken = keys.join(reg, "key", "left_semi")
    return lookup.first_free_variant(taken, reg)


def _absent_screen(spark: SparkSession, folder: str):
    reg = registry_keys(spark, folder)
    index = index_keys(reg)
    keys = lookup.distinct_keys(keyed_probes(spark, folder), "key")
    absent = keys.join(reg, "key", "left_anti")
    probed = membership.might_contain(absent, "key", index.membership, "maybe")
    stats = probed.agg(F.count(F.lit(1)).alias("absent_keys"),
                       F.count_if("maybe").alias("false_positives"))
    rate = F.try_divide(F.col("false_positives").cast("double"), F.col("absent_keys"))
    return index, stats.withColumn("measured_fpr", rate)


def measured_fpr(spark: SparkSession, folder: str) -> DataFrame:
    """Share of distinct absent checked keys that the filter still passes."""
    return _absent_screen(spark, folder)[1]


def fpr_vs_theory(spark: SparkSession, folder: str) -> DataFrame:
    """The measured rate against the theoretical one, with a three-sigma binomial band."""
    index, stats = _absent_screen(spark, folder)
    p = index.params
    t = p.theoretical_fpr
    a = F.col("absent_keys")
    s = F.sqrt(F.lit(t * (1 - t)) / a)
    lower = F.when(a > 0, F.greatest(F.lit(0.0), F.lit(t) - 3 * s))
    upper = F.when(a > 0, F.lit(t) + 3 * s)
    rate = F.col("measured_fpr")
    return stats.select(
        F.lit(p.n).cast("long").alias("n"), F.lit(p.m).cast("long").alias("m"),
        F.lit(p.k).cast("int").alias("k"), F.lit(t).alias("theoretical_fpr"),
        "absent_keys", "measured_fpr", lower.alias("lower"), upper.alias("upper"),
        F.when(a > 0, (lower <= rate) & (rate <= upper)).alias("within"))


def published_filters_lookup(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Which registries may hold each checked name, from the filters that they publish.

    Each origin publishes the filter of its names as a flat file with a JSON record; the
    checks are then answered from these files alone.
    """
    out = out or run_folder(spark, "published-filters")
    taken = read_table(spark, folder, "taken_names").where(F.col("origin").isNotNull())
    keys = taken.select(F.col("origin").alias("name"), normalize("username").alias("key")).where(
        usable_key("key")).distinct().persist(StorageLevel.MEMORY_AND_DISK)
    index_store.publish_filters(keys, out)
    keys.unpersist()
    filters, words = index_store.read_published(spark, out)
    asked = keyed_probes(spark, folder)
    found = filter_sets.holding_filters(lookup.distinct_keys(asked), filters, words)
    return asked.join(found, "key", "left").select("probe_id", "key", "maybe_at")


def compact_client_filter(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Every check's verdict from the stored read-only filter that clients load."""
    out = out or run_folder(spark, "compact-filter")
    keys = registry_keys(spark, folder)
    compact_filter.write_compact(keys, out)
    keys.unpersist()
    asked = keyed_probes(spark, folder)
    found = compact_filter.might_hold(spark, out, lookup.distinct_keys(asked))
    return asked.join(found, "key", "left").select("probe_id", "key", "maybe_taken")


def availability_slice_customers(spark: SparkSession, folder: str) -> DataFrame:
    return customer_status_counts(read_table(spark, folder, "customer"))

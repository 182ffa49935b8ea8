"""Exact and prefix lookups of probe keys against a registry of keys.

Every lookup first reduces the probes to their distinct keys, so a name asked
a million times is looked up once; results are joined back to the probe rows
by key.

Prefix search uses equality on prefixes instead of ``LIKE`` (keys contain
``_`` and ``%``).  Registry keys are sorted in ranges, where all keys with one prefix
stand side by side; each range gives one row for each prefix that is as long as some
probe key, so a short prefix matching a third of the registry moves a few rows.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keyspace.functions.text import usable_key
from keyspace.operators.completions import completed_ranges

# Distinct probe keys up to this count are broadcast into the prefix join.
BROADCAST_PROBE_KEYS = 2_000_000
# Longest decimal counter considered when searching numbered variants.
MAX_COUNTER_DIGITS = 18


def distinct_keys(df: DataFrame, key: str = "key") -> DataFrame:
    """Distinct usable (non-null, non-empty) values of ``key`` as column ``key``."""
    return df.select(F.col(key).alias("key")).where(usable_key("key")).distinct()


def exact_membership(keys: DataFrame, registry: DataFrame, out: str = "taken") -> DataFrame:
    """``key, out`` for each distinct key of ``keys``: is it a key of ``registry``."""
    reg = registry.select(F.col("key").alias("_r")).withColumn("_hit", F.lit(True))
    joined = keys.join(reg, keys["key"] == reg["_r"], "left")
    return joined.select("key", F.coalesce("_hit", F.lit(False)).alias(out))


def confirm_exact(df: DataFrame, key: str, registry: DataFrame, out: str = "taken") -> DataFrame:
    """Add ``out``: whether ``key`` is in ``registry``; null for null or empty keys.

    Distinct keys are looked up once; their verdicts are broadcast back to the
    rows when there are few enough of them, so popular keys do not skew the join.
    """
    keys = distinct_keys(df, key).persist()
    verdict = exact_membership(keys, registry, "_t").withColumnRenamed("key", "_vk")
    if keys.count() <= BROADCAST_PROBE_KEYS:
        verdict = F.broadcast(verdict)
    joined = df.join(verdict, F.col(key) == F.col("_vk"), "left")
    return (joined.withColumn(out, F.when(usable_key(key), F.coalesce("_t", F.lit(False))))
            .drop("_vk", "_t"))


def _probe_lengths(keys: DataFrame) -> list[int]:
    """Distinct lengths of the probe keys (a few hundred integers at most)."""
    return sorted(r[0] for r in keys.select(F.length("key")).distinct().collect())


def _completed(keys: DataFrame, registry: DataFrame, limit: int) -> DataFrame:
    """``prefix, names, completions`` for prefixes as long as a probe key; a prefix that
    registry keys of several ranges begin with has several rows."""
    lengths = set(_probe_lengths(keys))
    return completed_ranges(registry, limit, registry.count(), lengths).drop("edge")


def _restrict(prefixes: DataFrame, keys: DataFrame, n_keys: int) -> DataFrame:
    probe = keys.select(F.col("key").alias("prefix"))
    if n_keys <= BROADCAST_PROBE_KEYS:
        probe = F.broadcast(probe)
    return prefixes.join(probe, "prefix", "left_semi")


def prefix_suggestions(keys: DataFrame, registry: DataFrame, limit: int = 10,
                       n_keys: int | None = None) -> DataFrame:
    """``key, suggestions``: the first ``limit`` registry keys starting with each key.

    ``keys`` holds distinct non-empty keys; keys without a match get an empty list.
    """
    if n_keys is None:
        n_keys = keys.count()
    found = _restrict(_completed(keys, registry, limit), keys, n_keys)
    lists = found.groupBy("prefix").agg(
        F.slice(F.array_sort(F.flatten(F.collect_list("completions"))), 1, limit).alias("suggestions"))
    joined = keys.join(lists, keys["key"] == lists["prefix"], "left")
    return joined.select("key", F.coalesce("suggestions", F.array().cast("array<string>"))
                         .alias("suggestions"))


def prefix_match_counts(keys: DataFrame, registry: DataFrame, n_keys: int | None = None
                        ) -> DataFrame:
    """``key, matches``: how many registry keys start with each key (0 if none)."""
    if n_keys is None:
        n_keys = keys.count()
    counts = (_restrict(_completed(keys, registry, 0), keys, n_keys)
              .groupBy("prefix").agg(F.sum("names").alias("count")))
    joined = keys.join(counts, keys["key"] == counts["prefix"], "left")
    return joined.select("key", F.coalesce("count", F.lit(0)).cast("long").alias("matches"))


def numbered_variants(registry: DataFrame) -> DataFrame:
    """``base, num`` for every way a registry key reads as base plus a counter.

    A counter is a run of trailing decimal digits without a leading zero, so
    ``ana12`` yields ``(ana1, 2)`` and ``(ana, 12)``, while ``ana07`` yields
    only ``(ana0, 7)``.
    """
    reg = registry.select(F.col("key").alias("rkey"))
    digits = F.regexp_extract("rkey", r"([0-9]+)$", 1)
    width = F.least(F.length(digits), F.lit(MAX_COUNTER_DIGITS))
    splits = reg.where(F.length(digits) > 0).select(
        "rkey", F.explode(F.sequence(F.lit(1), width)).alias("t"))
    tail = F.expr("substring(rkey, length(rkey) - t + 1, t)")
    return (splits.withColumn("_num", tail)
            .where(F.substring("_num", 1, 1) != "0")
            .select(F.expr("substring(rkey, 1, length(rkey) - t)").alias("base"),
                    F.col("_num").cast("long").alias("num")))


def first_free_variant(bases: DataFrame, registry: DataFrame) -> DataFrame:
    """``key, j, variant``: smallest ``j >= 1`` with ``key || j`` not registered.

    The answer is the least candidate among 1 and every used counter plus one
    that is not itself used.  This is an anti join and a ``min`` aggregation,
    so a base with millions of numbered variants never collects into one group.
    """
    used = (numbered_variants(registry)
            .join(bases.select(F.col("key").alias("base")), "base", "left_semi"))
    cands = (bases.select(F.col("key").alias("base"), F.lit(1).cast("long").alias("num"))
             .unionByName(used.select("base", (F.col("num") + 1).alias("num"))))
    free = cands.join(used, ["base", "num"], "left_anti")
    best = free.groupBy("base").agg(F.min("num").alias("j"))
    return best.select(F.col("base").alias("key"), "j",
                       F.concat(F.col("base"), F.col("j").cast("string")).alias("variant"))


def with_reads(lookups: DataFrame, groups: DataFrame) -> DataFrame:
    """Add how many ``files`` and ``row_groups`` of a sorted registry each lookup has to read.

    ``lookups`` has ``key`` and ``lookup`` ('point' or 'prefix'), ``groups`` the key range of
    each row group.  These ranges are the registry's index, one row for 50,000 keys; they
    travel with the tasks, and each lookup finds its place among them by bisection.
    """
    ranges = groups.select("file", F.encode("low", "UTF-8").alias("low"),
                           F.encode("high", "UTF-8").alias("high")).orderBy("low").collect()
    low, high = [bytes(r["low"]) for r in ranges], [bytes(r["high"]) for r in ranges]
    files = {name: i for i, name in enumerate(dict.fromkeys(r["file"] for r in ranges))}
    file_of = [files[r["file"]] for r in ranges]

    @F.arrow_udf(T.ArrayType(T.LongType()))
    def reads(starts: pa.Array, ends: pa.Array) -> pa.Array:
        out = []
        for start, end in zip(starts.to_pylist(), ends.to_pylist()):
            a, b = bisect_left(high, start), bisect_right(low, end)
            out.append([file_of[b - 1] - file_of[a] + 1, b - a] if a < b else [0, 0])
        return pa.array(out, pa.list_(pa.int64()))

    start = F.encode("key", "UTF-8")
    # No UTF-8 text holds the byte FF, so it sorts after all that begins with the key.
    end = F.when(F.col("lookup") == "point", start).otherwise(F.concat(start, F.unhex(F.lit("FF"))))
    found = lookups.withColumn("_reads", reads.asNondeterministic()(start, end))
    return found.select(*lookups.columns, F.col("_reads")[0].alias("files"),
                        F.col("_reads")[1].alias("row_groups"))

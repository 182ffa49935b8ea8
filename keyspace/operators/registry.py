"""Registry operators: from raw registrations to one row per normalized key.

All reductions here are plain hash aggregations, so Spark combines them
map-side before the shuffle; a key registered millions of times never reaches
one task as millions of rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyspace.functions.text import normalize, usable_key
from keyspace.sources.tables import split_quarantine


def with_keys(taken: DataFrame, column: str = "username", out: str = "key") -> DataFrame:
    """Attach ``out = norm(column)`` to every registration."""
    return taken.withColumn(out, normalize(column))


def intake_registrations(taken: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split registrations into usable rows with keys and rejected rows with a reason."""
    keyed = with_keys(taken)
    reason = (F.when(F.col("username").isNull(), F.lit("null_username"))
              .when(F.col("key") == "", F.lit("empty_key")))
    good, bad = split_quarantine(keyed, reason)
    return (good.select("name_id", "username", "key", "registered_at", "origin"),
            bad.select("name_id", "username", "registered_at", "origin", "reason"))


def dedup_keys(keyed: DataFrame) -> DataFrame:
    """One row per key: earliest registration (ties by smallest name_id) and count.

    ``keyed`` holds ``key, name_id, registered_at``; null and empty keys are dropped.
    """
    first = F.min(F.struct(F.col("registered_at"), F.col("name_id")))
    return (keyed.where(usable_key("key"))
            .groupBy("key")
            .agg(first.alias("_first"), F.count(F.lit(1)).alias("registrations"))
            .select("key",
                    F.col("_first.name_id").alias("name_id"),
                    F.col("_first.registered_at").alias("first_registered_at"),
                    "registrations"))


def registry_dedup(taken: DataFrame) -> DataFrame:
    """Raw registrations to the registry R: ``key, name_id, first_registered_at, registrations``."""
    return dedup_keys(with_keys(taken).select("key", "name_id", "registered_at"))


def merge_registry_rows(rows: DataFrame) -> DataFrame:
    """Merge partial registry rows of the same key (for incremental upserts).

    Merging is associative and commutative, so partial results of any batches
    combine to the same table as one pass over all registrations.
    """
    first = F.min(F.struct(F.col("first_registered_at"), F.col("name_id")))
    return (rows.groupBy("key")
            .agg(first.alias("_first"), F.sum("registrations").alias("registrations"))
            .select("key",
                    F.col("_first.name_id").alias("name_id"),
                    F.col("_first.first_registered_at").alias("first_registered_at"),
                    F.col("registrations").cast("long").alias("registrations")))


def key_collisions(taken: DataFrame) -> DataFrame:
    """Keys that at least two distinct raw usernames collapse into.

    Distinct ``(key, username)`` pairs are found first with a shuffle on both
    columns; the per-key step then only sees distinct spellings, never the
    raw repeats.
    """
    keyed = with_keys(taken).where(usable_key("key")).select("key", "username")
    per_variant = keyed.groupBy("key", "username").agg(F.count(F.lit(1)).alias("n"))
    return (per_variant.groupBy("key")
            .agg(F.count(F.lit(1)).alias("n_variants"),
                 F.sort_array(F.collect_list("username")).alias("variants"),
                 F.sum("n").cast("long").alias("registrations"))
            .where(F.col("n_variants") >= 2)
            .select("key", "variants", "registrations"))


def reserved_collisions(reserved: DataFrame, registry: DataFrame) -> DataFrame:
    """Reserved names (as given) that equal a registered key, with their registration."""
    names = (reserved.groupBy("name")
             .agg(F.sort_array(F.collect_set("category")).alias("categories")))
    return (names.join(registry, names["name"] == registry["key"], "inner")
            .select("name", "categories", "name_id", "first_registered_at", "registrations"))


def one_slip_apart(names: DataFrame, keys: DataFrame) -> DataFrame:
    """Pairs of ``name`` and ``key`` that one typing slip separates: a character inserted,
    deleted or replaced, or two different neighbours swapped.

    Such a pair has a string in common once at most one character is left out of either,
    so an equality join finds all candidates.  Other columns are kept.
    """

    def with_forms(df: DataFrame, text: str) -> DataFrame:
        shorter = F.transform(F.sequence(F.lit(1), F.length(text)), lambda i: F.concat(
            F.substring(text, F.lit(1), i - 1), F.substring(text, i + 1, F.length(text))))
        forms = F.array_distinct(F.concat(F.array(text), shorter))
        return df.where(F.length(text) > 0).withColumn("_form", F.explode(forms))

    swapped = F.exists(F.sequence(F.lit(1), F.length("name")), lambda i: F.col("key") == F.concat(
        F.substring("name", F.lit(1), i - 1), F.substring("name", i + 1, F.lit(1)),
        F.substring("name", i, F.lit(1)), F.substring("name", i + 2, F.length("name"))))
    slip = (F.levenshtein("name", "key") == 1) | ((F.col("name") != F.col("key")) & swapped)
    return (with_forms(names, "name").join(with_forms(keys, "key"), "_form").where(slip)
            .drop("_form").dropDuplicates(["name", "key"]))

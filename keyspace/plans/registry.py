"""Registry jobs over a raw export of taken usernames.

Every job takes the session and the folder holding the input tables and
returns a DataFrame; jobs that store tables put them under the cluster's
shared checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyspace.functions.text import normalize, usable_key
from keyspace.operators import overlap, reconcile
from keyspace.operators import registry as reg
from keyspace.operators.sampling import hash_order, hash_sample
from keyspace.session import run_folder
from keyspace.sources import index_store
from keyspace.sources.tables import read_table, split_quarantine, write_quarantine

# log2 of the HLL sketch's buckets: a relative standard error of about 0.2%,
# so the 2% bound holds at about ten standard errors.
CARDINALITY_LG_K = 18
SAMPLE_SIZE = 1_000

# Equivalent DuckDB statement of the usable seed rows.
SEED_TERMS_INTAKE_SQL = """
SELECT term_id, kind, locale, term FROM seed_terms
WHERE kind IN ('first_name', 'last_name', 'word') AND term IS NOT NULL
"""


def taken(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "taken_names")


def registry(spark: SparkSession, folder: str) -> DataFrame:
    """R: one row per normalized key with its earliest registration and count."""
    return reg.registry_dedup(taken(spark, folder))


def key_normalization(spark: SparkSession, folder: str) -> DataFrame:
    """``name_id, username, key = norm(username)`` for every registration."""
    t = taken(spark, folder)
    return t.select("name_id", "username", normalize("username").alias("key"))


def taken_names_intake(spark: SparkSession, folder: str, quarantine: str | None = None
                       ) -> DataFrame:
    """Usable registrations with keys; null or blank usernames go to quarantine."""
    good, bad = reg.intake_registrations(taken(spark, folder))
    write_quarantine(bad, quarantine or f"{run_folder(spark, 'taken-names')}/quarantine")
    return good


def seed_terms_intake(spark: SparkSession, folder: str, quarantine: str | None = None
                      ) -> DataFrame:
    """Usable seed rows unchanged; bad kinds and null terms go to quarantine."""
    seeds = read_table(spark, folder, "seed_terms")
    kind_ok = F.col("kind").isin("first_name", "last_name", "word")
    reason = (F.when(~F.coalesce(kind_ok, F.lit(False)), F.lit("bad_kind"))
              .when(F.col("term").isNull(), F.lit("null_term")))
    good, bad = split_quarantine(seeds, reason)
    write_quarantine(bad, quarantine or f"{run_folder(spark, 'seed-terms')}/quarantine")
    return good.select("term_id", "kind", "locale", "term")


def registry_dedup(spark: SparkSession, folder: str) -> DataFrame:
    return registry(spark, folder)


def registry_key_collisions(spark: SparkSession, folder: str) -> DataFrame:
    return reg.key_collisions(taken(spark, folder))


def reserved_collisions(spark: SparkSession, folder: str) -> DataFrame:
    reserved = read_table(spark, folder, "reserved_names")
    return reg.reserved_collisions(reserved, registry(spark, folder))


def approx_registry_cardinality(spark: SparkSession, folder: str) -> DataFrame:
    """Sketch estimate of |R| without shuffling the distinct keys.

    Each task builds a mergeable HLL sketch of its keys; only the sketches
    travel, so the cost does not grow with repeated or variant usernames.
    """
    keys = taken(spark, folder).select(normalize("username").alias("key")).where(usable_key("key"))
    sketch = F.hll_sketch_agg("key", CARDINALITY_LG_K)
    return keys.agg(F.hll_sketch_estimate(sketch).cast("double").alias("approx_keys"))


def sorted_registry_write(spark: SparkSession, folder: str, out: str | None = None
                          ) -> DataFrame:
    """Store the keys of R as totally ordered Parquet and return them read back."""
    path = out or f"{run_folder(spark, 'sorted-registry')}/registry"
    keys = registry(spark, folder).select("key")
    index_store.write_sorted_keys(keys, path)
    return index_store.read_sorted_keys(spark, path)


def hash_sample_keys(spark: SparkSession, folder: str, n: int = SAMPLE_SIZE) -> DataFrame:
    """The first ``n`` keys of R in MD5 order, with their rank."""
    return hash_sample(registry(spark, folder).select("key"), "key", n)


def reserved_lookalikes(spark: SparkSession, folder: str) -> DataFrame:
    """Registered keys one typing slip away from a reserved name, for review of accounts
    that may pose as a service or brand."""
    names = (read_table(spark, folder, "reserved_names")
             .where(F.length("name").between(3, 30)).groupBy("name")
             .agg(F.sort_array(F.collect_set("category")).alias("categories")))
    keys = registry(spark, folder).where(F.length("key").between(2, 31))
    return reg.one_slip_apart(names, keys).select(
        "name", "categories", "key", "name_id", "first_registered_at")


def origin_overlap(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """How many names each two origins share and hold together, estimated from one stored
    summary of each, before their registries are merged."""
    out = out or run_folder(spark, "origin-summaries")
    names = taken(spark, folder).where("origin is not null").select(
        F.col("origin").alias("name"), normalize("username").alias("key")).where(usable_key("key"))
    overlap.write_summaries(names, out)
    return overlap.estimated_overlap(spark, out).select(
        F.col("a").alias("origin_a"), F.col("b").alias("origin_b"),
        F.col("shared").alias("shared_names"), F.col("total").alias("all_names"))


def replica_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """The names in which two sites' copies of the registry differ.

    The table holds one registry, so each copy is made by leaving out the keys whose MD5 digest
    ends (main) or starts (replica) with ``00``.
    """
    keys = registry(spark, folder).select("key", hash_order("key").alias("digest")).persist()
    main = keys.where(~F.endswith("digest", F.lit("00"))).select("key")
    replica = keys.where(~F.startswith("digest", F.lit("00"))).select("key")
    return reconcile.missing_keys(main, replica, ("main", "replica"))

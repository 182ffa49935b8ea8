"""Offline build jobs: from raw seed draws to the capped registry and its filter.

The build reads seed terms, reserved names and suffixes with declared
schemas, normalizes and caps the vocabularies, expands them into candidate
usernames, keeps every priority name plus a repeatable hash-ordered sample of
the rest up to the target size, stores the registry as sorted Parquet, and
sizes, builds and stores its filter with the metadata record written last.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyspace.functions.sizing import DEFAULT_FPR
from keyspace.functions.text import normalize, normalize_tokens, usable_key
from keyspace.operators import membership, candidates as cand
from keyspace.operators.sampling import capped_merge
from keyspace.plans.availability import index_keys
from keyspace.plans.filters import index_record
from keyspace.plans.registry import registry
from keyspace.session import run_folder
from keyspace.sources import index_store
from keyspace.sources.tables import read_table

TARGET_KEYS = 10_000_000
TOKEN_VOCAB_CAP = 300
LIKELIEST_NAMES = 1_000


def vocabulary(spark: SparkSession, folder: str) -> DataFrame:
    seeds = read_table(spark, folder, "seed_terms")
    return cand.seed_vocabulary(seeds).persist(StorageLevel.MEMORY_AND_DISK)


def suffixes(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "name_suffixes")


def reserved(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "reserved_names")


def seed_vocabulary(spark: SparkSession, folder: str) -> DataFrame:
    return vocabulary(spark, folder).select("kind", "term", F.col("rank").cast("int"))


def token_vocabulary_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Per language, the 300 smallest normalized tokens (3+ code points) of the documents."""
    docs = read_table(spark, folder, "documents").where(F.col("text").isNotNull())
    tokens = docs.select("lang", F.explode(normalize_tokens("text", 3)).alias("token"))
    return (cand.smallest_terms(tokens, "lang", "token", TOKEN_VOCAB_CAP)
            .select("lang", "token", F.col("rank").cast("int")))


def pattern_first_last(spark: SparkSession, folder: str) -> DataFrame:
    return cand.pattern_first_last(vocabulary(spark, folder))


def pattern_first_underscore_last(spark: SparkSession, folder: str) -> DataFrame:
    return cand.pattern_first_underscore_last(vocabulary(spark, folder))


def pattern_first_number(spark: SparkSession, folder: str) -> DataFrame:
    return cand.pattern_first_number(vocabulary(spark, folder))


def pattern_first_last_number(spark: SparkSession, folder: str) -> DataFrame:
    return cand.pattern_first_last_number(vocabulary(spark, folder))


def pattern_word_number(spark: SparkSession, folder: str) -> DataFrame:
    return cand.pattern_word_number(vocabulary(spark, folder))


def pattern_first_suffix(spark: SparkSession, folder: str) -> DataFrame:
    return cand.pattern_first_suffix(vocabulary(spark, folder), suffixes(spark, folder))


def pattern_counts(spark: SparkSession, folder: str) -> DataFrame:
    return cand.pattern_counts(vocabulary(spark, folder), suffixes(spark, folder))


def priority_keys(spark: SparkSession, folder: str) -> DataFrame:
    return cand.priority_keys(vocabulary(spark, folder), reserved(spark, folder))


def bulk_keys(spark: SparkSession, folder: str) -> DataFrame:
    return cand.bulk_keys(vocabulary(spark, folder), suffixes(spark, folder))


def bulk_minus_priority(spark: SparkSession, folder: str) -> DataFrame:
    vocab = vocabulary(spark, folder)
    return cand.exclude_keys(cand.bulk_keys(vocab, suffixes(spark, folder)),
                             cand.priority_keys(vocab, reserved(spark, folder)))


def capped_registry(spark: SparkSession, folder: str, target: int = TARGET_KEYS
                    ) -> tuple[DataFrame, dict]:
    """Priority keys plus the hash-ordered bulk sample, and the stage counts."""
    vocab = vocabulary(spark, folder)
    priority = cand.priority_keys(vocab, reserved(spark, folder)) \
        .persist(StorageLevel.MEMORY_AND_DISK)
    bulk = cand.bulk_keys(vocab, suffixes(spark, folder)).persist(StorageLevel.MEMORY_AND_DISK)
    merged = capped_merge(priority, bulk, target)
    bulk.unpersist()
    return merged


def build_stage_counts(spark: SparkSession, folder: str) -> DataFrame:
    _, counts = capped_registry(spark, folder)
    return spark.createDataFrame(
        [(counts["priority"], counts["bulk"], counts["bulk_not_priority"], counts["final"])],
        "priority long, bulk long, bulk_not_priority long, final long")


def registry_from_seeds(spark: SparkSession, folder: str, out: str | None = None,
                        target: int = TARGET_KEYS) -> DataFrame:
    """Build the capped registry, store it sorted with its stage counts, return it read back."""
    out = out or run_folder(spark, "seed-registry")
    merged, counts = capped_registry(spark, folder, target)
    index_store.write_sorted_keys(merged, f"{out}/registry", "username", counts["final"])
    spark.createDataFrame([tuple(counts[c] for c in ("priority", "bulk", "bulk_not_priority",
                                                      "final"))],
                          "priority long, bulk long, bulk_not_priority long, final long") \
        .coalesce(1).write.mode("overwrite").json(f"{out}/stage_counts")
    return index_store.read_sorted_keys(spark, f"{out}/registry", "username")


def offline_index_build(spark: SparkSession, folder: str, out: str | None = None,
                        target: int = TARGET_KEYS, fpr: float = DEFAULT_FPR) -> DataFrame:
    """Whole build: registry from seeds, then filter words, byte blocks and metadata last."""
    out = out or run_folder(spark, "offline-index")
    merged, counts = capped_registry(spark, folder, target)
    if counts["final"] == 0:
        raise ValueError("the build produced no keys; a filter cannot be sized for n = 0")
    index_store.write_sorted_keys(merged, f"{out}/registry", "username", counts["final"])
    keys = index_store.read_sorted_keys(spark, f"{out}/registry", "username") \
        .select(F.col("username").alias("key"))
    index = index_keys(keys, fpr, n=counts["final"])
    index_store.write_words(index.membership.words, f"{out}/words")
    index_store.write_blocks(membership.export_filter(spark, index.membership), f"{out}/blocks")
    index_store.write_meta(spark, index.params, f"{out}/meta")
    return index_record(spark, out)


def registry_pattern_match(spark: SparkSession, folder: str) -> DataFrame:
    """Which expansion patterns would make each registered name, to see how well a
    generated registry stands in for the real one."""
    return cand.matching_patterns(registry(spark, folder).select("key"), vocabulary(spark, folder),
                                  suffixes(spark, folder), reserved(spark, folder))


def likeliest_free_names(spark: SparkSession, folder: str) -> DataFrame:
    """The free names that newcomers are likeliest to ask for, by how common their first and
    last names are."""
    terms = (read_table(spark, folder, "seed_terms").where(F.col("kind").isin("first_name", "last_name"))
             .select("kind", normalize("term").alias("term")).where(usable_key("term"))
             .groupBy("kind", "term").agg(F.count(F.lit(1)).alias("weight")).persist(StorageLevel.MEMORY_AND_DISK))
    return cand.likeliest_free(terms, registry(spark, folder), LIKELIEST_NAMES)

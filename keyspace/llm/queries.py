"""Whole jobs on tables in one folder, each taking ``(spark, tables_folder)``."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyspace.llm import (divergence, filter_audit, language_model, lattice, mixing, nearest,
                          passages, pieces, similarity, toxicity, url_rules)
from keyspace.session import run_folder

# Blocked and allowed parts of the web: host (with all subdomains), start of the path, verdict.
URL_RULES = [
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
]


def _table(spark: SparkSession, folder: str, name: str, *columns: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet").select(*columns)


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix by source weights takes."""
    docs = _table(spark, folder, "documents", "doc_id", "text", "source")
    return mixing.mix_sources(docs).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Components of documents that share 85 % of their four-word shingles."""
    return similarity.similar_texts(_table(spark, folder, "documents", "doc_id", "text"),
                                    length=4, similarity=Fraction(85, 100))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document; a fifth of them is held out from training."""
    docs = _table(spark, folder, "documents", "doc_id", "text")
    held_out = toxicity.held_out("doc_id", 5)
    labels = _table(spark, folder, "labels", "doc_id", "toxic").where(~held_out)
    scored = toxicity.with_toxicity(docs, toxicity.train(docs, labels))
    return scored.select("doc_id", held_out.alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))


def sampled_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """A sampled segmentation of every document, its number of pieces, and whether they
    give back the text."""
    docs = pieces.sample_pieces(_table(spark, folder, "documents", "doc_id", "text"))
    return docs.select(
        "doc_id", "piece_ids", F.size("piece_ids").alias("n_pieces"), "restored")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What stays of every document without passages of earlier ones."""
    docs = passages.remove_repeats(_table(spark, folder, "documents", "doc_id", "text"))
    return docs.select("doc_id", "n_words", "n_removed",
                       F.sha2(F.col("kept_text").cast("binary"), 256).alias("kept_sha256"))


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Links and components of vectors with a cosine of at least 0.95."""
    return lattice.near_duplicates(_table(spark, folder, "embeddings", "vec_id", "embedding"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest vectors of every hundredth vector."""
    return nearest.nearest(_table(spark, folder, "embeddings", "vec_id", "embedding"),
                           F.col("vec_id") % 100 == 0)


def text_likelihood(spark: SparkSession, folder: str) -> DataFrame:
    """Log-probabilities of every document; a tenth is held out from the model."""
    docs = _table(spark, folder, "documents", "doc_id", "text")
    held_out = toxicity.held_out("doc_id", 10)
    scored = language_model.score_texts(docs, learn=~held_out)
    return scored.select("doc_id", held_out.alias("held_out"), *language_model.NEW)


def diverging_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How far the sources of each language are apart, and the terms that set them apart."""
    return divergence.source_divergence(_table(spark, folder, "documents", "lang", "source", "text"))


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """What five quality filters drop from each source, in every order."""
    return filter_audit.filter_interactions(
        _table(spark, folder, "documents", "doc_id", "text", "source"),
        _table(spark, folder, "labels", "doc_id", "quality", "toxic"))


def judged_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Which pages the rules for hosts and paths block."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return url_rules.judge_urls(_table(spark, folder, "pages", "page_id", "url"), rules).select(
        "page_id", "host", "path", "rule", "verdict")

"""A training corpus from raw documents, in five stages.

``run`` applies them in order.  Each stage takes the documents that the one before
kept, and its result is stored and read again, so a failure costs one stage.
All but the last return the columns they were given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyspace.llm import mixing, passages, pieces, similarity, toxicity
from keyspace.session import run_folder

BROADCAST_IDS = 1_000_000


def _packed(docs: DataFrame, *used: str) -> DataFrame:
    """The columns an operator uses, and all others out of reach of its own."""
    return docs.select(*used, F.struct(*docs.columns).alias("row"))


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are likelier toxic than not, as ``labels`` marks them."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").select("doc_id", "toxic")
    machine = toxicity.train(docs, labels)
    return toxicity.with_toxicity(_packed(docs, "text"), machine).where("score < 0.5").select("row.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each component of documents that
    share 80 % of their five-word shingles.  Repeated rows of one id stay once; rows
    without an id, and documents without words, are no duplicates."""
    groups = similarity.similar_texts(docs.select("doc_id", "text")).where("doc_id is not null")
    told = (groups.groupBy("doc_id").agg(F.count(F.lit(1)).alias("rows"), F.bool_or(
        F.col("component_id") != F.col("doc_id")).alias("copy"))
        .where("rows > 1 or copy").select("doc_id", "copy").checkpoint())
    if told.count() <= BROADCAST_IDS:  # then documents stay where they are read
        told = F.broadcast(told)
    placed = docs.join(told, "doc_id", "left").select(*docs.columns, "copy")
    return placed.where("copy is null").union(
        placed.where("not copy").dropDuplicates(["doc_id"])).drop("copy")


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages of 30 words or more that an earlier document holds.  Documents of nothing
    else go; those without repeats keep their text unchanged."""
    rest = F.struct(*(c for c in docs.columns if c != "text")).alias("row")
    cut = passages.remove_repeats(docs.select("doc_id", "text", rest), length=30)
    text = F.when(F.col("n_removed") == 0, F.col("text")).otherwise(F.col("kept_text"))
    columns = {c: F.col(f"row.`{c}`") for c in docs.columns if c != "text"} | {"text": text}
    if "n_chars" in columns:
        columns["n_chars"] = F.when(F.col("n_removed") == 0, columns["n_chars"]).otherwise(
            F.char_length("kept_text")).cast(docs.schema["n_chars"].dataType)
    return cut.where("n_removed = 0 or n_removed < n_words").select(
        *(columns[c].alias(c) for c in docs.columns))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take each document as often as the mix by source weights does, or not at all."""
    mixed = mixing.mix_sources(_packed(docs, "doc_id", "text", "source"))
    return mixed.where("copies > 0").select(
        "row", F.explode(F.sequence(F.lit(1), "copies"))).select("row.*")


def cut_into_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add ``piece_ids``, a sampled segmentation of each text, and ``restored``, whether it
    gives back the text."""
    return pieces.sample_pieces(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("source mix", mix_sources),
    ("pieces", cut_into_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table of a folder."""
    docs, folder = spark.read.parquet(f"{sf_dir}/documents.parquet"), run_folder(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs

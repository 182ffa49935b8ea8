"""How many keys groups share, estimated from one small summary of each group.

A theta sketch keeps the smallest hashes of a group's keys, at most 2^``LG_SIZE`` of them (8 MB).
Unions and intersections of groups follow from their sketches alone.  Groups with fewer keys than
that are counted exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

LG_SIZE = 20
SUMMARIES = "name string, sketch binary"


def write_summaries(keys: DataFrame, folder: str) -> None:
    """Store one sketch of ``key`` for each ``name``; repeated keys count once."""
    (keys.groupBy("name").agg(F.theta_sketch_agg("key", F.lit(LG_SIZE)).alias("sketch"))
     .write.parquet(folder))


def estimated_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """``a, b, shared, total`` for each two groups with stored summaries, ``a`` before ``b``."""
    stored = spark.read.schema(SUMMARIES).parquet(folder)
    names = F.array(*(F.lit(r["name"]) for r in stored.select("name").orderBy("name").collect()))
    a = stored.select(F.col("name").alias("a"), F.col("sketch").alias("one"),
                      F.explode(F.filter(names, lambda n: n > F.col("name"))).alias("b"))
    both = a.join(stored.select(F.col("name").alias("b"), F.col("sketch").alias("other")), "b")
    return both.select("a", "b", *(F.theta_sketch_estimate(combined).cast("double").alias(name) for name, combined in (
        ("shared", F.theta_intersection("one", "other")), ("total", F.theta_union("one", "other", F.lit(LG_SIZE))))))

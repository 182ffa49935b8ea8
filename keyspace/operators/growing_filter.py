"""A membership filter that grows with its keys.

A filter of fixed size passes ever more false positives once it holds more keys than
planned.  This one consists of layers.  Layer ``i`` takes twice as many keys as the one before and is
sized for half its false-positive rate, so all layers together stay below twice the rate of the
first, however many there are.  A full layer never changes.

Stored in a folder, which every :func:`add` extends: ``layers/add=N`` records capacity, size and
fill of all layers after the N-th addition, and names the folder with the words it set.  The
record comes last, so what an unfinished addition left behind is never read.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keyspace.functions.sizing import FilterParams, size_filter
from keyspace.operators import filter_sets

FIRST_CAPACITY = 1_000
FIRST_FPR = 0.004
SORTED_ROWS = 1_000_000  # keys that one task puts in order
LAYERS = ("name int, capacity long, m long, k int, n long, seed_multiplier long, family string, "
          "words string, add int")


def layer_start(layer: int) -> int:
    """How many keys the layers before this one take."""
    return FIRST_CAPACITY * ((1 << layer) - 1)


def layer_size(layer: int, family: str = "seeded32") -> FilterParams:
    return size_filter(FIRST_CAPACITY << layer, FIRST_FPR / (1 << layer), family)


def in_order(keys: DataFrame, by: list[str], folder: str) -> DataFrame:
    """Add ``place``, the number of each row (from 0) in the order of ``by``.

    Rows are sorted in ranges and stored below ``folder`` with their place in the range; the counts
    of the ranges, one small row each, then make it a place among all.
    """
    spark, parts = keys.sparkSession, keys.count() // SORTED_ROWS + 1
    (keys.repartitionByRange(parts, *by).sortWithinPartitions(*by)
     .select("*", F.spark_partition_id().alias("_part"),
             F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1).alias("_row")).write.parquet(folder))
    stored = spark.read.parquet(folder)
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = stored.groupBy("_part").count().select(
        "_part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_before"))
    return stored.join(F.broadcast(offsets), "_part").select(
        *keys.columns, (F.col("_before") + F.col("_row")).alias("place"))


def read_layers(spark: SparkSession, folder: str) -> list[dict]:
    """The layers after the latest addition; none if nothing was added yet."""
    try:
        records = spark.read.schema(LAYERS).json(f"{folder}/layers")
        latest = records.agg(F.max("add")).first()[0]
    except AnalysisException as exc:
        if exc.getCondition() != "PATH_NOT_FOUND":
            raise
        return []
    return [r.asDict() for r in records.where(F.col("add") == latest).orderBy("name").collect()]


def add(keys: DataFrame, folder: str, order: list[str], family: str = "seeded32") -> None:
    """Add distinct new ``key`` rows, in the given order, to the filter stored in ``folder``.

    They fill the last layer, then open new ones.  Only bits of these layers are set.
    """
    spark, layers, run = keys.sparkSession, read_layers(keys.sparkSession, folder), uuid.uuid4().hex
    held = sum(layer["n"] for layer in layers)
    placed = in_order(keys.select("key", *(c for c in order if c != "key")), order, f"{folder}/order-{run}")
    total = held + placed.count()
    if total == held:
        return
    sizes, layer = [], 0
    while layer_start(layer) < total:
        sizes.append((layer, layer_start(layer), layer_size(layer, family)))
        layer += 1
    place, own = F.col("place") + held, F.lit(None)
    for layer, start, size in sizes:  # a few dozen layers hold any registry
        own = F.when(place >= start, F.struct(F.lit(layer).alias("name"), F.lit(size.m).cast("long").alias("m"),
                                              F.lit(size.k).alias("k"))).otherwise(own)
    words = filter_sets.build_words(placed.select("key", own.alias("own")).select("key", "own.*"), family)
    words.write.parquet(f"{folder}/words-{run}")
    record = [(layer, size.n, size.m, size.k, min(total - start, size.n), size.seed_multiplier, family,
               f"words-{run}") for layer, start, size in sizes]
    number = layers[0]["add"] + 1 if layers else 0
    spark.createDataFrame(record, LAYERS.removesuffix(", add int")).coalesce(1).write.json(
        f"{folder}/layers/add={number}")


def read_words(spark: SparkSession, folder: str) -> DataFrame:
    """``layer, word, bits``: the non-zero words of all layers."""
    if not read_layers(spark, folder):
        return spark.createDataFrame([], "layer int, word long, bits long")
    added = spark.read.schema(LAYERS).json(f"{folder}/layers").select("words").distinct().collect()
    return (spark.read.schema("name int, word long, bits long").parquet(*(f"{folder}/{r['words']}" for r in added))
            .groupBy(F.col("name").alias("layer"), "word").agg(F.bit_or("bits").alias("bits")))


def might_contain(keys: DataFrame, folder: str) -> DataFrame:
    """``key, maybe_taken`` for distinct keys: whether any layer may hold the key."""
    spark = keys.sparkSession
    filters = {str(r["name"]): FilterParams(r["m"], r["k"], r["capacity"], r["seed_multiplier"], r["family"])
               for r in read_layers(spark, folder)}
    words = read_words(spark, folder).select(F.col("layer").cast("string").alias("name"), "word", "bits") \
        if filters else None
    return filter_sets.holding_filters(keys, filters, words).select(
        "key", (F.size("maybe_at") > 0).alias("maybe_taken"))

"""Several membership filters as one table.

Filters of different sizes, such as those of several publishers or the layers of a growing
filter, are built and probed together: one job, whatever their number.  Each has a
``name``; its words are rows ``name, word, bits`` as in :mod:`keyspace.operators.membership`.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keyspace.functions.hashing import SEED_MULTIPLIER, positions_by_size
from keyspace.functions.sizing import DEFAULT_FPR, FilterParams, sizing_columns
from keyspace.operators.membership import BLOCK_BYTES, WORDS_PER_BLOCK


def size_filters(keys: DataFrame, fpr: float = DEFAULT_FPR) -> DataFrame:
    """``name, n, m, k, fpr`` for the distinct rows ``name, key`` of ``keys``; ``fpr`` is the
    theoretical rate."""
    counted = keys.groupBy("name").agg(F.count(F.lit(1)).alias("n"))
    sizes = sizing_columns(F.col("n"), F.lit(fpr))
    return counted.select("name", "n", *(sizes[c].alias(c) for c in ("m", "k", "fpr")))


def build_words(keys: DataFrame, family: str = "seeded32", seed_multiplier: int = SEED_MULTIPLIER
                ) -> DataFrame:
    """The non-zero words of all filters, from ``name, key, m, k`` (the size of the filter ``name``)."""
    pos = positions_by_size("key", F.col("m"), F.col("k"), family, seed_multiplier)
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), (F.col("pos") % 32).cast("int"))
    return (keys.select("name", F.explode(pos).alias("pos"))
            .groupBy("name", F.shiftright("pos", 5).alias("word")).agg(F.bit_or(bit).alias("bits")))


@F.arrow_udf(T.BinaryType())
def _block_of_words(places: pa.Array, bits: pa.Array) -> pa.Array:
    block = np.zeros((len(places), WORDS_PER_BLOCK), "<u4")
    row = np.repeat(np.arange(len(places)), places.value_lengths().to_numpy())
    block[row, places.flatten().to_numpy()] = bits.flatten().to_numpy()
    return pa.array([b.tobytes() for b in block], pa.binary())


def flat_ranges(words: DataFrame, sizes: DataFrame) -> DataFrame:
    """``name, start, bytes``: each filter as ``m / 8`` little-endian bytes, in ranges of 4 KiB.

    Position ``p`` is bit ``p mod 8`` of byte ``p div 8``.  Ranges without a set bit are there too.
    """
    place = F.struct((F.col("word") % WORDS_PER_BLOCK).alias("at"), "bits")
    filled = (words.groupBy("name", F.floor(F.col("word") / WORDS_PER_BLOCK).alias("block"))
              .agg(F.collect_list(place).alias("words"))
              .select("name", "block", _block_of_words("words.at", "words.bits").alias("bytes")))
    size = F.floor(F.col("m") / 8)
    every = sizes.select("name", size.alias("size"), F.explode(F.sequence(
        F.lit(0).cast("long"), F.floor((size - 1) / BLOCK_BYTES))).alias("block"))
    start = F.col("block") * BLOCK_BYTES
    return every.join(filled, ["name", "block"], "left").select(
        "name", start.alias("start"),
        F.substring(F.coalesce("bytes", F.lit(bytes(BLOCK_BYTES))), F.lit(1),
                    F.least(F.lit(BLOCK_BYTES), F.col("size") - start).cast("int")).alias("bytes"))


def words_of_ranges(ranges: DataFrame) -> DataFrame:
    """The non-zero words of filters given as bytes, from rows as :func:`flat_ranges` makes them."""
    @F.arrow_udf(T.ArrayType(T.LongType()))
    def words(data: pa.Array) -> pa.Array:
        padded = [np.frombuffer(d + bytes(-len(d) % 4), "<u4") for d in data.to_pylist()]
        ends = np.cumsum([0, *map(len, padded)]).astype(np.int32)
        return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(padded).astype(np.int64)))

    place = (F.col("start") / 4).cast("long") + F.col("at")
    return (ranges.select("name", "start", F.posexplode(words("bytes")).alias("at", "bits"))
            .where("bits != 0").select("name", place.alias("word"), "bits"))


def holding_filters(keys: DataFrame, filters: dict[str, FilterParams], words: DataFrame) -> DataFrame:
    """``key, maybe_at``: the names of all filters that may hold each of the distinct ``keys``.

    Each key asks each filter for its positions.  What is shuffled are 128-bit hashes of keys, not
    the keys; a filter holds a key if all its positions meet a set bit.
    """
    none = F.array().cast("array<string>")
    if not filters:
        return keys.select("key", none.alias("maybe_at"))
    families = {(p.family, p.seed_multiplier) for p in filters.values()}
    if len(families) > 1:
        raise ValueError(f"filters that are probed together must share one hash, got {sorted(families)}")
    (family, seed), = families
    each = F.array(*(F.struct(F.lit(name).alias("name"), F.lit(p.m).cast("long").alias("m"),
                              F.lit(p.k).alias("k")) for name, p in filters.items()))
    hashes = [F.xxhash64(F.lit(i), "key").alias(f"hash{i}") for i in range(2)]
    asked = keys.select("key", *hashes, F.explode(each).alias("filter")).select(
        "hash0", "hash1", "filter.name", "filter.k",
        F.explode(positions_by_size("key", F.col("filter.m"), F.col("filter.k"), family, seed)).alias("pos"))
    hit = F.call_function("shiftright", F.col("bits"), (F.col("pos") % 32).cast("int")) % 2 == 1
    found = (asked.withColumn("word", F.shiftright("pos", 5)).join(words, ["name", "word"]).where(hit)
             .groupBy("hash0", "hash1", "name").agg(F.count(F.lit(1)).alias("hits"), F.first("k").alias("k"))
             .where("hits = k").groupBy("hash0", "hash1").agg(F.sort_array(F.collect_list("name")).alias("maybe_at")))
    return keys.select("key", *hashes).join(found, ["hash0", "hash1"], "left").select(
        "key", F.coalesce("maybe_at", none).alias("maybe_at"))

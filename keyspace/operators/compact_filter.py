"""A read-only filter of a fixed set of keys, smaller than one that takes new keys.

Every key has an 8-bit fingerprint and three slots, and the slots' bytes are chosen so that the
three of each key give its fingerprint.  That takes 1.23 bytes a key, and one in 256 other
keys passes.  Keys are dealt into parts of some ten thousand, each solved in one task:
a slot with a single key left decides that key, which may leave further slots with one; the
bytes are then set in the opposite order.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyspace.functions.hashing import spread64
from keyspace.operators.membership import DEFAULT_BROADCAST_LIMIT

PART_KEYS = 50_000
FILE_KEYS = 50_000_000
STORED = "part int, parts int, seed int, slots binary"


def _spots(hashes: np.ndarray, seed: int, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The three slots of each key, one in each third, and its fingerprint."""
    third = np.uint64(size // 3)
    spots = [spread64(hashes + np.uint64(4 * seed + i)) % third + np.uint64(i) * third for i in range(3)]
    return np.stack(spots, axis=1).astype(np.int64), spread64(hashes + np.uint64(4 * seed + 3)).astype(np.uint8)


def solve(hashes: np.ndarray) -> tuple[int, np.ndarray]:
    """Seed and slots of a filter that holds all distinct ``hashes``."""
    size = 3 * (int(1.23 * len(hashes)) // 3 + 11)
    for seed in range(1_000):  # one in some hundred seeds leaves keys that block each other
        spots, prints = _spots(hashes, seed, size)
        count = np.bincount(spots.ravel(), minlength=size)
        total = np.bincount(spots.ravel(), np.repeat(np.arange(len(hashes)), 3), size).astype(np.int64)
        solved, left = [], len(hashes)
        while len(single := np.flatnonzero(count == 1)):
            keys, first = np.unique(total[single], return_index=True)
            solved.append((keys, single[first]))
            gone = spots[keys].ravel()
            count -= np.bincount(gone, minlength=size)
            total -= np.bincount(gone, np.repeat(keys, 3), size).astype(np.int64)
            left -= len(keys)
        if not left:
            slots = np.zeros(size, np.uint8)
            for keys, own in reversed(solved):
                slots[own] = prints[keys] ^ np.bitwise_xor.reduce(slots[spots[keys]], axis=1)
            return seed, slots
    raise ValueError("keys can't be told apart; are some repeated?")


def _holds(hashes: np.ndarray, seed: int, slots: np.ndarray) -> np.ndarray:
    spots, prints = _spots(hashes, seed, len(slots))
    return np.bitwise_xor.reduce(slots[spots], axis=1) == prints


def _part(key: str, parts: int) -> Column:
    return F.pmod(F.xxhash64(F.lit(1), key), F.lit(parts)).cast("int")


def write_compact(keys: DataFrame, folder: str) -> None:
    """Store the filter of the distinct ``key`` values."""
    n = keys.count()
    parts = n // PART_KEYS + 1

    def build(key, table):
        seed, slots = solve(np.unique(table["hash"].to_numpy()).view(np.uint64))
        return pa.table({"part": [key[0].as_py()], "parts": [parts], "seed": [seed], "slots": [slots.tobytes()]},
                        schema=pa.schema([("part", pa.int32()), ("parts", pa.int32()), ("seed", pa.int32()),
                                          ("slots", pa.binary())]))

    hashed = keys.select(_part("key", parts).alias("part"), F.xxhash64("key").alias("hash"))
    (hashed.groupBy("part").applyInArrow(build, STORED).coalesce(n // FILE_KEYS + 1)
     .write.option("compression", "none").option("parquet.column.statistics.enabled", "false").parquet(folder))


def might_hold(spark: SparkSession, folder: str, keys: DataFrame, limit: int = DEFAULT_BROADCAST_LIMIT) -> DataFrame:
    """``key, maybe_taken`` of distinct keys, from the stored filter alone.

    A filter of up to ``limit`` bytes travels to all tasks.  With a larger one, keys go to the parts.
    """
    stored = spark.read.schema(STORED).parquet(folder)
    size = stored.agg(F.max("parts").alias("parts"), F.sum(F.length("slots")).alias("bytes")).first()
    if size["parts"] is None:
        return keys.select("key", F.lit(False).alias("maybe_taken"))
    asked = keys.select("key", F.xxhash64("key").alias("hash"), _part("key", size["parts"]).alias("part"))
    if size["bytes"] > limit:
        def look_up(key, own, part):
            hashes = own["hash"].to_numpy().view(np.uint64)
            found = np.zeros(len(hashes), bool)
            for row in part.to_pylist():
                found = _holds(hashes, row["seed"], np.frombuffer(row["slots"], np.uint8))
            return pa.table({"key": own["key"], "maybe_taken": found})

        return asked.groupBy("part").cogroup(stored.groupBy("part")).applyInArrow(
            look_up, "key string, maybe_taken boolean")
    held = spark.sparkContext.broadcast({r["part"]: (r["seed"], bytes(r["slots"])) for r in stored.toLocalIterator()})

    @F.arrow_udf("boolean")
    def holds(hashes: pa.Array, parts: pa.Array) -> pa.Array:
        hashes, parts = hashes.to_numpy().view(np.uint64), parts.to_numpy()
        found = np.zeros(len(hashes), bool)
        for part in np.unique(parts):
            if part in held.value:
                seed, slots = held.value[part]
                own = parts == part
                found[own] = _holds(hashes[own], seed, np.frombuffer(slots, np.uint8))
        return pa.array(found)

    return asked.select("key", holds("hash", "part").alias("maybe_taken"))

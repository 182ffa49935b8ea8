"""Membership filter operators over DataFrames.

A filter is a sparse table of 32-bit words ``(word long, bits long)``: bit ``p``
of the filter is bit ``p mod 32`` of word ``p div 32``, and absent words are
zero.  Sparse filters explode every key into its ``k`` positions and OR them per
word, which Spark combines map-side; for dense ones each task ORs its
positions into 4 KiB blocks, and only those are shuffled.  The result never
depends on key order, repeats or partitioning.

Probing has two physical strategies:

* ``broadcast`` - when the packed filter (``m / 8`` bytes) is below a checked
  limit it is assembled once from its non-zero 4 KiB blocks, broadcast, and
  every probe row is tested map-side by a vectorized Arrow UDF: no shuffle and
  no skew, whatever the probes repeat.
* ``join`` - beyond the limit the distinct probe keys are exploded into
  ``(key, word)`` pairs, shuffle-joined with the word table, reduced with
  ``bool_and`` and joined back to the probe rows.  De-duplicating keys first
  keeps popular probes from skewing the word join.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keyspace.functions.hashing import positions as hash_positions
from keyspace.functions.hashing import seeded32_positions_np
from keyspace.functions.sizing import FilterParams
from keyspace.functions.text import usable_key

BLOCK_BYTES = 4096
BLOCK_BITS = BLOCK_BYTES * 8
WORDS_PER_BLOCK = BLOCK_BYTES // 4
# Largest packed filter probed by broadcast (bytes); larger filters are joined.
DEFAULT_BROADCAST_LIMIT = 64 * 1024 * 1024
# A task ORs its positions into 4 KiB bitmaps instead of words when it holds
# at least this many positions per block on average: a dense bitmap is then
# smaller than the word rows it replaces.
DENSE_POSITIONS_PER_BLOCK = 256
# Positions (8 bytes each) that a task gathers before it ORs them into its blocks.
HELD_POSITIONS = 500_000
# A task passes its blocks on early only if it holds this many (64 MB), densely filled.
HELD_BLOCKS = 16_384
# Positions that one task ORs into the words of sharded filters, about.
TASK_POSITIONS = 1_000_000


@dataclass
class MembershipFilter:
    """A filter: its parameters, its word table and, when built dense, its blocks."""

    params: FilterParams
    words: DataFrame
    blocks: DataFrame | None = None
    # The broadcast probe, made once per filter and reused by every probe.
    probe: object = field(default=None, compare=False, repr=False)


def with_positions(df: DataFrame, key: str, params: FilterParams, out: str = "positions"
                   ) -> DataFrame:
    """Add the ``k`` bit positions of ``key`` (null for a null key)."""
    return df.withColumn(out, hash_positions(key, params.m, params.k, params.family,
                                             params.seed_multiplier))


def positions_to_words(pos: DataFrame, pos_col: str = "pos") -> DataFrame:
    """OR single bit positions into the word table."""
    p = F.col(pos_col)
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), (p % 32).cast("int"))
    return (pos.select(F.shiftright(p, 5).alias("word"), bit.alias("bit"))
            .groupBy("word")
            .agg(F.bit_or("bit").alias("bits")))


def key_positions(keys: DataFrame, key: str, params: FilterParams) -> DataFrame:
    """One row ``pos`` per position of every non-null key (repeats kept)."""
    return (keys.where(F.col(key).isNotNull())
            .select(F.explode(hash_positions(key, params.m, params.k, params.family,
                                             params.seed_multiplier)).alias("pos")))


def _or_into_blocks(pos: np.ndarray, blocks: dict[int, np.ndarray]) -> None:
    """Set positions in full bitmap blocks, one for each block with a set bit."""
    pos = np.sort(pos)
    byte, first = np.unique(pos >> 3, return_index=True)
    bits = np.bitwise_or.reduceat((1 << (pos & 7)).astype(np.uint8), first)
    ids, start = np.unique(byte // BLOCK_BYTES, return_index=True)
    for block, a, b in zip(ids.tolist(), start, np.append(start[1:], len(byte))):
        if block not in blocks:
            blocks[block] = np.zeros(BLOCK_BYTES, np.uint8)
        blocks[block][byte[a:b] % BLOCK_BYTES] |= bits[a:b]


def _block_rows(blocks: dict[int, np.ndarray]) -> Iterator[pa.RecordBatch]:
    """Blocks as rows, 1,024 (4 MB) at a time."""
    ids = sorted(blocks)
    for part in (ids[i:i + 1024] for i in range(0, len(ids), 1024)):
        yield pa.record_batch([pa.array(part, pa.int64()), pa.array([blocks[i].tobytes() for i in part], pa.binary())],
                              ["block", "bytes"])


def task_blocks(keys: DataFrame, key: str, params: FilterParams) -> DataFrame:
    """Positions of all non-null keys, ORed by each task into blocks ``(block, bytes)``.

    A task ORs ``HELD_POSITIONS`` positions at a time.  In a very large filter it passes its
    blocks on in between, so one block may come several times.
    """
    m, k, seed, seeded = params.m, params.k, params.seed_multiplier, params.family == "seeded32"

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, n, blocks, total = [], 0, {}, 0
        for batch in batches:
            column = batch.column(0)
            held.append(seeded32_positions_np(column, m, k, seed).ravel() if seeded
                        else column.flatten().to_numpy())
            n += len(held[-1])
            if n >= HELD_POSITIONS:
                _or_into_blocks(np.concatenate(held), blocks)
                held, n, total = [], 0, total + n
                if len(blocks) >= HELD_BLOCKS and total >= DENSE_POSITIONS_PER_BLOCK * len(blocks):
                    yield from _block_rows(blocks)
                    blocks, total = {}, 0
        if n:
            _or_into_blocks(np.concatenate(held), blocks)
        yield from _block_rows(blocks)

    column = F.col(key) if seeded else hash_positions(key, m, k, params.family)
    return keys.where(F.col(key).isNotNull()).select(column.alias("key")) \
        .mapInArrow(build, "block long, bytes binary")


def is_dense(params: FilterParams, tasks: int) -> bool:
    """Whether each task's positions fill bitmap blocks densely enough to OR as blocks."""
    n_blocks = max(1, -(-params.m // BLOCK_BITS))
    per_task = params.n * params.k / max(1, tasks)
    return per_task / n_blocks >= DENSE_POSITIONS_PER_BLOCK


def build_filter(keys: DataFrame, key: str, params: FilterParams,
                 layout: str = "auto") -> MembershipFilter:
    """The filter holding every non-null key of ``keys``.

    ``layout`` ``words`` ORs positions per 32-bit word; ``blocks`` ORs them
    per 4 KiB bitmap, which moves far less data when every task holds many
    positions per block (a filter that is small next to its key count), and
    derives the word table from the blocks.  ``auto`` picks by that density.
    """
    if layout == "auto":
        tasks = keys.rdd.getNumPartitions()
        layout = "blocks" if is_dense(params, tasks) else "words"
    if layout == "words":
        return MembershipFilter(params, positions_to_words(key_positions(keys, key, params)))
    blocks = task_blocks(keys, key, params).groupBy("block").agg(F.expr("bitmap_or_agg(bytes)").alias("bytes"))
    return MembershipFilter(params, words_from_blocks(blocks), blocks)


def build_words(keys: DataFrame, key: str, params: FilterParams) -> DataFrame:
    """Word table of the filter holding every non-null key of ``keys``."""
    return build_filter(keys, key, params).words


def union_words(*tables: DataFrame) -> DataFrame:
    """Bitwise OR of word tables of the same ``m`` and ``k``."""
    out = tables[0].select("word", "bits")
    for t in tables[1:]:
        out = out.unionByName(t.select("word", "bits"))
    return out.groupBy("word").agg(F.bit_or("bits").alias("bits"))


def shard_words(keys: DataFrame, key: str, shard: Column, params: FilterParams, n: int) -> DataFrame:
    """One filter for each ``shard`` of about ``n`` keys: ``shard, word, bits``.  Keys without a shard are left out.

    All shards are built at once, spread by word over as many tasks as the keys need, so
    :func:`merged_shards` finds the same word of all of them in one task.
    """
    pos = F.explode(hash_positions(key, params.m, params.k, params.family, params.seed_multiplier))
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), (F.col("pos") % 32).cast("int"))
    return (keys.where(F.col(key).isNotNull()).select(shard.alias("shard"), key).where("shard is not null")
            .select("shard", pos.alias("pos")).select("shard", F.shiftright("pos", 5).alias("word"), bit.alias("bit"))
            .repartition(n * params.k // TASK_POSITIONS + 1, "word")
            .groupBy("shard", "word").agg(F.bit_or("bit").alias("bits")))


def merged_shards(shards: DataFrame) -> DataFrame:
    """Bitwise OR of the filters of all shards."""
    return shards.groupBy("word").agg(F.bit_or("bits").alias("bits"))


def bits_set(words: DataFrame) -> Column:
    """Aggregate: number of set bits in a word table."""
    return F.coalesce(F.sum(F.bit_count("bits")), F.lit(0)).cast("long")


def filter_stats(words: DataFrame, m: int) -> DataFrame:
    """One row: ``bits_set`` and ``fill = bits_set / m``."""
    return (words.agg(bits_set(words).alias("bits_set"))
            .withColumn("fill", F.col("bits_set") / F.lit(m)))


def cardinality_estimate(bits: Column, m: int, k: int) -> Column:
    """Distinct keys implied by ``bits`` set bits: ``-(m / k) ln(1 - X / m)``."""
    return -(F.lit(float(m)) / F.lit(float(k))) * F.log(1 - bits / F.lit(float(m)))


# ---------------------------------------------------------------- byte blocks

def set_bit_positions(words: DataFrame) -> DataFrame:
    """One row per set bit: ``pos``."""
    set_bits = F.filter(F.sequence(F.lit(0), F.lit(31)),
                        lambda b: F.call_function("shiftright", F.col("bits"), b)
                        .bitwiseAND(F.lit(1)) == 1)
    return words.select(F.explode(F.transform(set_bits, lambda b: F.col("word") * 32 + b))
                        .alias("pos"))


def nonzero_blocks(words: DataFrame) -> DataFrame:
    """``(block, bytes)`` for blocks holding a set bit, each a full 4,096 bytes."""
    pos = set_bit_positions(words)
    return (pos.groupBy(F.floor(F.col("pos") / BLOCK_BITS).cast("long").alias("block"))
            .agg(F.expr(f"bitmap_construct_agg(pos % {BLOCK_BITS})").alias("bytes")))


def words_from_blocks(blocks: DataFrame) -> DataFrame:
    """Non-zero words of bitmap blocks, without checking block placement."""
    exploded = blocks.select("block", F.posexplode(_block_words("bytes")).alias("i", "bits"))
    return (exploded.where(F.col("bits") != 0)
            .select((F.col("block") * WORDS_PER_BLOCK + F.col("i")).alias("word"), "bits"))


def filter_blocks(membership: MembershipFilter) -> DataFrame:
    """Non-zero full blocks of a filter, from its blocks when built dense."""
    return membership.blocks if membership.blocks is not None else nonzero_blocks(membership.words)


def export_filter(spark: SparkSession, membership: MembershipFilter) -> DataFrame:
    """``export_blocks`` for a filter, reusing its blocks when it has them."""
    return _pad_blocks(spark, filter_blocks(membership), membership.params.m)


def export_blocks(spark: SparkSession, words: DataFrame, m: int) -> DataFrame:
    """The filter as ``m / 8`` little-endian bytes cut into 4,096-byte blocks.

    Position ``p`` is bit ``p mod 8`` of byte ``p div 8``.  Every block from 0 to
    ``ceil(m / 8 / 4096) - 1`` is present, zero blocks included; only the last
    one may be shorter.
    """
    return _pad_blocks(spark, nonzero_blocks(words), m)


def _pad_blocks(spark: SparkSession, nonzero: DataFrame, m: int) -> DataFrame:
    total = m // 8
    n_blocks = -(-total // BLOCK_BYTES)
    zero = F.lit(bytes(BLOCK_BYTES))
    blocks = spark.range(0, n_blocks).select(F.col("id").alias("block"))
    joined = blocks.join(nonzero, "block", "left")
    length = F.least(F.lit(BLOCK_BYTES),
                     F.lit(total) - F.col("block") * BLOCK_BYTES).cast("int")
    return joined.select(
        "block",
        F.substring(F.coalesce(F.col("bytes"), zero), 1, length).alias("bytes"))


@F.arrow_udf(T.ArrayType(T.LongType()))
def _block_words(arr: pa.Array) -> pa.Array:
    out = []
    for value in arr.to_pylist():
        raw = value + bytes(-len(value) % 4)
        out.append(np.frombuffer(raw, dtype="<u4").astype(np.int64).tolist())
    return pa.array(out, pa.list_(pa.int64()))


def blocks_to_words(blocks: DataFrame, m: int) -> DataFrame:
    """Turn byte blocks back into the non-zero word table.

    Every block must be present with the length its place implies; a missing,
    repeated or misplaced block raises ``ValueError`` before any row is returned.
    """
    total = m // 8
    n_blocks = -(-total // BLOCK_BYTES)
    expected = F.least(F.lit(BLOCK_BYTES),
                       F.lit(total) - F.col("block") * BLOCK_BYTES).cast("int")
    check = blocks.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("block").alias("distinct"),
        F.min("block").alias("lo"),
        F.max("block").alias("hi"),
        F.count_if((F.length("bytes") != expected) | F.col("bytes").isNull()).alias("bad_len"),
    ).first()
    if (check["rows"] != n_blocks or check["distinct"] != n_blocks or check["lo"] != 0
            or check["hi"] != n_blocks - 1 or check["bad_len"]):
        raise ValueError(
            f"filter blocks do not cover m={m} bits: {check['rows']} rows, "
            f"{check['distinct']} distinct, range {check['lo']}..{check['hi']}, "
            f"{check['bad_len']} of wrong length; expected {n_blocks} blocks")
    return words_from_blocks(blocks)


def from_blocks(params: FilterParams, blocks: DataFrame) -> MembershipFilter:
    """A filter given by exported byte blocks (checked for placement and length)."""
    return MembershipFilter(params, blocks_to_words(blocks, params.m), blocks)


def packed_filter(membership: MembershipFilter, limit: int = DEFAULT_BROADCAST_LIMIT) -> np.ndarray:
    """The packed ``m / 8``-byte filter as a NumPy array, for broadcasting.

    Only filters whose packed size is at most ``limit`` bytes may be packed:
    the size is known from ``m`` before anything is collected, and only the
    non-zero blocks (at most ``ceil(m / 32768)`` rows) travel.
    """
    total = membership.params.m // 8
    if total > limit:
        raise ValueError(f"packed filter of {total} bytes exceeds the broadcast limit {limit}")
    out = np.zeros(-(-total // BLOCK_BYTES) * BLOCK_BYTES, dtype=np.uint8)
    for row in filter_blocks(membership).toLocalIterator():
        start = row["block"] * BLOCK_BYTES
        raw = np.frombuffer(row["bytes"], dtype=np.uint8)
        out[start:start + len(raw)] = raw
    return out[:total]


def _broadcast_check(spark: SparkSession, packed: np.ndarray):
    bc = spark.sparkContext.broadcast(packed)

    @F.arrow_udf(T.BooleanType())
    def all_set(arr: pa.Array) -> pa.Array:
        bits = bc.value
        if isinstance(arr, pa.ChunkedArray):
            arr = arr.combine_chunks()
        n = len(arr)
        result = np.zeros(n, dtype=bool)
        valid = ~np.asarray(arr.is_null().to_numpy(zero_copy_only=False))
        if valid.any():
            lists = arr.filter(pa.array(valid))
            flat = np.asarray(lists.flatten().to_numpy(zero_copy_only=False), dtype=np.int64)
            hit = ((bits[flat >> 3] >> (flat & 7).astype(np.uint8)) & 1).astype(bool)
            lens = np.diff(np.asarray(lists.offsets.to_numpy(zero_copy_only=False)))
            starts = np.concatenate([[0], np.cumsum(lens)[:-1]]).astype(np.int64)
            ok = np.logical_and.reduceat(hit, starts) if len(hit) else np.ones(len(lens), bool)
            ok[lens == 0] = True
            result[valid] = ok
        return pa.array(result, pa.bool_(), mask=~valid)

    return all_set


def might_contain(df: DataFrame, key: str, membership: MembershipFilter, out: str = "maybe_taken",
                  strategy: str = "auto", limit: int = DEFAULT_BROADCAST_LIMIT) -> DataFrame:
    """Add ``out``: true when every position of ``key`` is set, false on a definite miss.

    Null or empty keys give null.  Repeated keys give repeated, equal rows.
    """
    params = membership.params
    if strategy == "auto":
        strategy = "broadcast" if params.m // 8 <= limit else "join"
    valid = usable_key(key)
    if strategy == "broadcast":
        if membership.probe is None:
            membership.probe = _broadcast_check(df.sparkSession, packed_filter(membership, limit))
        check = membership.probe
        pos = hash_positions(key, params.m, params.k, params.family, params.seed_multiplier)
        return df.withColumn(out, F.when(valid, check(pos)))
    if strategy != "join":
        raise ValueError(f"unknown probe strategy {strategy!r}")
    keys = df.select(F.col(key).alias("_k")).where(usable_key("_k")).distinct()
    exploded = (keys.select("_k", F.explode(hash_positions(
        "_k", params.m, params.k, params.family, params.seed_multiplier)).alias("pos"))
        .withColumn("word", F.shiftright("pos", 5)))
    hit = F.call_function("shiftright", F.col("bits"), (F.col("pos") % 32).cast("int")) \
        .bitwiseAND(F.lit(1)) == 1
    verdict = (exploded.join(membership.words, "word", "left")
               .groupBy("_k")
               .agg(F.bool_and(F.coalesce(hit, F.lit(False))).alias("_maybe")))
    joined = df.join(verdict, df[key] == verdict["_k"], "left")
    return joined.withColumn(out, F.when(valid, F.coalesce("_maybe", F.lit(False)))) \
        .drop("_k", "_maybe")


def newly_set_bits(keys: DataFrame, key: str, day: str, params: FilterParams) -> DataFrame:
    """``day, word, bits``: the filter bits that each day's keys set first."""
    pos = F.explode(hash_positions(key, params.m, params.k, params.family, params.seed_multiplier))
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), (F.col("pos") % 32).cast("int"))
    daily = (keys.select(F.col(day).alias("day"), pos.alias("pos"))
             .groupBy("day", F.shiftright("pos", 5).alias("word")).agg(F.bit_or(bit).alias("bits")))
    earlier = Window.partitionBy("word").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    known = F.coalesce(F.bit_or("bits").over(earlier), F.lit(0))
    new = daily.withColumn("_known", known)
    return new.select("day", "word", F.col("bits").bitwiseAND(F.bitwise_not("_known")).alias("bits")) \
        .where("bits != 0")

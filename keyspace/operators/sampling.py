"""Repeatable pseudo-random samples of exact size.

Hash order sorts keys by the lower-case hex MD5 digest of their UTF-8 bytes,
ties by key, so the sample depends only on the key values, never on row order
or partitioning.

A global ``orderBy(...).limit(n)`` ends in a single task, which is fine for a
report of a thousand keys but not for keeping ten million.  For large ``n``
the cut is found from a histogram of leading digest digits instead: whole
buckets below the cut are kept by a plain filter, and only the one boundary
bucket is ranked.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from keyspace.operators.candidates import exclude_keys

# Samples up to this size are taken with a top-k; larger ones with a hash cut.
TOP_K_LIMIT = 100_000
# Largest boundary bucket ranked in one task by a hash cut.
BUCKET_TARGET = 200_000
HIST_DIGITS = 3


def hash_order(col: str) -> F.Column:
    return F.md5(F.encode(F.col(col), "UTF-8"))


def hash_sample(keys: DataFrame, column: str, n: int) -> DataFrame:
    """``column, rank``: the first ``n`` keys in hash order (all if fewer)."""
    h = keys.select(column, hash_order(column).alias("_h"))
    top = h.orderBy("_h", column).limit(n)
    rank = F.row_number().over(Window.orderBy("_h", column)).cast("int")
    return top.select(column, rank.alias("rank"))


def weighted_sample(keys: DataFrame, column: str, weight: str, n: int) -> DataFrame:
    """``rank, column, weight, draw``: ``n`` keys drawn without replacement, by chances in proportion
    to ``weight`` (all keys if fewer).

    Each key's waiting time is exponential with its weight as rate, and the first to end are drawn.
    Chance comes from the key's hash, so the sample is the same on every run.
    """
    value = F.conv(F.substring(hash_order(column), 1, 13), 16, 10).cast("long")
    draw = -F.log((value + F.lit(0.5)) / F.lit(float(1 << 52))) / F.col(weight)
    top = keys.select(column, weight, draw.alias("draw")).orderBy("draw", column).limit(n)
    rank = F.row_number().over(Window.orderBy("draw", column)).cast("int")
    return top.select(rank.alias("rank"), column, weight, "draw")


def hash_cut(keys: DataFrame, column: str, n: int, total: int | None = None) -> DataFrame:
    """The ``n`` keys of ``keys`` with the smallest hash order, without ranks.

    ``keys`` must be distinct.  Returns all keys when there are at most ``n``.
    """
    if n <= 0:
        return keys.select(column).limit(0)
    if total is None:
        total = keys.count()
    if total <= n:
        return keys.select(column)
    h = keys.select(column, hash_order(column).alias("_h"))
    if n <= TOP_K_LIMIT:
        return h.orderBy("_h", column).limit(n).select(column)
    # Refine the cut three hex digits (4,096 buckets) at a time until the
    # boundary bucket is small enough to rank in one task.
    kept = None
    prefix, width, need, size = "", 0, n, total
    while True:
        width += HIST_DIGITS
        inside = h.where(F.startswith(F.col("_h"), F.lit(prefix))) if prefix else h
        bucket = F.substring("_h", 1, width)
        hist = inside.groupBy(bucket.alias("_b")).count().orderBy("_b").collect()
        cum = 0
        for row in hist:
            if cum + row["count"] >= need:
                edge, size = row["_b"], row["count"]
                break
            cum += row["count"]
        below = inside.where(bucket < F.lit(edge)).select(column)
        kept = below if kept is None else kept.unionByName(below)
        need -= cum
        prefix = edge
        if size <= BUCKET_TARGET or width >= 32:
            break
    last = (h.where(F.startswith(F.col("_h"), F.lit(prefix)))
            .orderBy("_h", column).limit(need).select(column))
    return kept.unionByName(last)


def capped_merge(priority: DataFrame, bulk: DataFrame, target: int, column: str = "username"
                 ) -> tuple[DataFrame, dict]:
    """Every priority key plus up to ``target - |priority|`` bulk keys in hash order.

    Returns the merged keys and the stage counts ``priority``, ``bulk``,
    ``bulk_not_priority`` and ``final``.  Priority keys always survive; when the
    bulk runs out the result is smaller than ``target``.
    """
    n_priority = priority.count()
    n_bulk = bulk.count()
    # Counted, ranked by hash and written: kept so that it is joined once.
    rest = exclude_keys(bulk, priority, column).persist(StorageLevel.MEMORY_AND_DISK)
    n_rest = rest.count()
    room = max(0, target - n_priority)
    sampled = hash_cut(rest, column, room, n_rest)
    merged = priority.select(column).unionByName(sampled)
    counts = {"priority": n_priority, "bulk": n_bulk, "bulk_not_priority": n_rest,
              "final": n_priority + min(room, n_rest)}
    return merged, counts

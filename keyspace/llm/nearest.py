"""Exact nearest neighbours of many queries, as a block matrix join.

Queries and candidates are dealt into blocks, and each pair of blocks meets in
one task.  There, vectors are rounded to 8-bit integers; the product of two such
tiles gives all distances, each within the rounding errors of its two vectors.
Only pairs that these bounds leave open are computed again from the original
values, and each query keeps its best in a heap.
"""

from __future__ import annotations

import heapq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keyspace.llm.vectors import by_size, matrix, usable

_TILE = 4096


def _rounded(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """8-bit integers, the factor that scales them back, and the error's length."""
    scale = np.abs(vectors).max(axis=1) / 127
    small = np.rint(vectors / scale[:, None]).astype(np.int8)
    return small, scale, np.linalg.norm(vectors - small * scale[:, None], axis=1)


def _distances(a, b) -> tuple[np.ndarray, np.ndarray]:
    """Distances between rounded vectors, and by how much they may be off."""
    (small_a, scale_a, error_a), (small_b, scale_b, error_b) = a, b
    exact = np.float32 if small_a.shape[1] <= 1024 else np.float64  # holds all sums
    product = (small_a.astype(exact) @ small_b.T.astype(exact)).astype(np.float64)
    square = lambda s, f: (s.astype(np.float64) ** 2).sum(axis=1) * f ** 2
    apart = square(small_a, scale_a)[:, None] + square(small_b, scale_b) - (
        2 * product * scale_a[:, None] * scale_b)
    return np.sqrt(np.maximum(apart, 0)), error_a[:, None] + error_b + 1e-7 * (1 + error_a[:, None])


def nearest(vectors: DataFrame, asks: Column, k: int = 10, query_rows: int = 2048,
            candidate_rows: int = 16384) -> DataFrame:
    """The ``k`` nearest other vectors of each row where ``asks`` is true.

    ``vectors`` has ``vec_id`` and ``embedding``.  Returns ``query_id``, ``rank``
    (from 1), ``vec_id`` and ``score`` (Euclidean distance), ties by smaller id.  Null, zero and
    non-finite vectors take no part; vectors of different sizes are not compared.
    """
    usable_rows = vectors.where(usable("embedding")).select(
        F.col("vec_id").alias("id"), F.col("embedding").alias("vector"),
        F.coalesce(asks, F.lit(False)).alias("asks"))
    n, n_queries = usable_rows.agg(F.count(F.lit(1)), F.count_if("asks")).first()
    down, across = n_queries // query_rows + 1, n // candidate_rows + 1
    spread = lambda count: F.sequence(F.lit(0), F.lit(count - 1))
    own = lambda count: F.pmod(F.xxhash64("id"), F.lit(count)).cast("int")
    queries = usable_rows.where("asks").select(
        "id", "vector", own(down).alias("down"), F.explode(spread(across)).alias("across"))
    candidates = usable_rows.select(
        "id", "vector", own(across).alias("across"), F.explode(spread(down)).alias("down"))

    def compare(asked, offered):
        rows = []
        for size, some in by_size(asked, "vector"):
            ids, values = some["id"].to_numpy(), matrix(some["vector"], size)
            others = dict(by_size(offered, "vector")).get(size)
            if others is None:
                continue
            other_ids, other_values = others["id"].to_numpy(), matrix(others["vector"], size)
            best = [[] for _ in ids]  # heaps of (-distance, -id), the worst first
            small = _rounded(values)
            for start in range(0, len(other_ids), _TILE):
                tile = slice(start, start + _TILE)
                near, off = _distances(small, _rounded(other_values[tile]))
                near[ids[:, None] == other_ids[tile]] = np.inf
                most = near + off
                limit = (np.partition(most, k - 1, axis=1)[:, k - 1] if most.shape[1] > k
                         else np.full(len(ids), np.inf))
                worst = np.array([-h[0][0] if len(h) == k else np.inf for h in best])
                limit = np.minimum(limit, worst)
                open_pairs = (near - off <= limit[:, None]) & (near < np.inf)
                for q in np.flatnonzero(open_pairs.any(axis=1)):
                    at = np.flatnonzero(open_pairs[q]) + start
                    apart = np.sqrt(((other_values[at] - values[q]) ** 2).sum(axis=1))
                    first = np.lexsort((other_ids[at], apart))[:k]
                    for item in zip(-apart[first], -other_ids[at[first]]):
                        if len(best[q]) < k:
                            heapq.heappush(best[q], item)
                        else:
                            heapq.heappushpop(best[q], item)
            rows += [(i, -o, -d) for i, heap in zip(ids, best) for d, o in heap]
        query, vec, score = zip(*rows) if rows else ((), (), ())
        return pa.table({"query_id": pa.array(query, pa.int64()), "vec_id": pa.array(vec, pa.int64()),
                         "score": pa.array(score, pa.float64())})

    found = (queries.groupBy("down", "across").cogroup(candidates.groupBy("down", "across"))
             .applyInArrow(compare, "query_id long, vec_id long, score double"))
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))

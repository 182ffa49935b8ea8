"""Completion of names: the first registered names for every prefix.

In sorted order, all names with one prefix stand side by side.  The names are therefore sorted
in ranges, and each task finds the prefixes of its range and their first names, without giving
every name a row for each of its prefixes.  Only prefixes of a range's first and last name can
go on in the next range; these few are merged afterwards.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyspace.functions.hashing import utf8_code_points

RANGE_ROWS = 100_000  # names that one task completes, about
HELD_ROWS = 10_000  # names that it holds before it completes them, as one range of their own
LEAST_ROWS = 5_000  # fewer are not worth a task of their own
ROWS = "prefix string, names long, completions array<string>"
ROW_GROUP_ROWS = 20_000


def shared_lengths(keys: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Length of each key, and how many code points it shares with the one before."""
    points, offsets = utf8_code_points(keys)
    size, start = np.diff(offsets), offsets[:-1]
    shared = np.zeros(len(keys), np.int64)
    same, at = np.arange(1, len(keys)), 0
    while len(same):
        same = same[(size[same] > at) & (size[same - 1] > at)]
        same = same[points[start[same] + at] == points[start[same - 1] + at]]
        at += 1
        shared[same] = at
    return size, shared


def complete(keys: pa.Array, limit: int, lengths: set[int] | None = None) -> pa.Table:
    """All prefixes of the sorted, distinct ``keys``, in order, with the number of keys that begin
    so and the first ``limit`` of them.  ``edge`` marks prefixes of the first or last key.
    ``lengths`` restricts the prefixes to these lengths."""
    size, shared = shared_lengths(keys)
    last_shared = np.minimum.accumulate(np.append(shared[1:], size[-1])[::-1])[::-1]  # with the last key
    firsts, levels, counts = [], [], []
    inside, level = np.arange(len(keys)), 1
    while len(inside := inside[size[inside] >= level]):
        if lengths is None or level in lengths:
            opens = np.flatnonzero(shared[inside] < level)
            firsts.append(inside[opens])
            levels.append(np.full(len(opens), level))
            counts.append(np.diff(np.append(opens, len(inside))))
        level += 1
    none = [np.zeros(0, np.int64)]
    first, level, count = (np.concatenate(none + parts) for parts in (firsts, levels, counts))
    order = np.lexsort((level, first))  # the order of the prefixes themselves
    first, level, count = first[order], level[order], count[order]
    listed = np.minimum(count, limit)
    ends = np.cumsum(np.append(0, listed))
    members = np.repeat(first - ends[:-1], listed) + np.arange(ends[-1])
    return pa.table({
        "prefix": _cut(keys.take(pa.array(first)), level), "names": pa.array(count),
        "completions": pa.ListArray.from_arrays(pa.array(ends, pa.int32()), keys.take(pa.array(members))),
        "edge": pa.array((first == 0) | (last_shared[first] >= level))})


def _cut(keys: pa.Array, lengths: np.ndarray) -> pa.Array:
    """The first ``lengths`` code points of each key."""
    points, offsets = utf8_code_points(keys)
    width = 1 + (points >= 0x80).astype(np.int64) + (points >= 0x800) + (points >= 0x10000)
    bytes_before = np.concatenate([[0], np.cumsum(width)])
    size = bytes_before[offsets[:-1] + lengths] - bytes_before[offsets[:-1]]
    data = np.frombuffer(keys.buffers()[2] or b"", np.uint8)
    start = np.frombuffer(keys.buffers()[1], np.int32)[keys.offset:keys.offset + len(keys)]
    ends = np.cumsum(np.append(0, size))
    kept = data[np.repeat(start - ends[:-1], size) + np.arange(ends[-1])]
    return pa.StringArray.from_buffers(len(keys), pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(kept))


def complete_in_parts(batches: Iterator[pa.RecordBatch], limit: int, lengths: set[int] | None = None
                      ) -> Iterator[pa.RecordBatch]:
    """:func:`complete` for each ``HELD_ROWS`` or so of the sorted names, however many come."""
    held, n = [], 0
    for batch in batches:
        held.append(batch.column(0))
        n += batch.num_rows
        if n >= HELD_ROWS:
            yield from complete(pa.concat_arrays(held), limit, lengths).to_batches(max_chunksize=50_000)
            held, n = [], 0
    if n:
        yield from complete(pa.concat_arrays(held), limit, lengths).to_batches(max_chunksize=50_000)


def completed_ranges(keys: DataFrame, limit: int, n_keys: int, lengths: set[int] | None = None) -> DataFrame:
    """:func:`complete` for each range of the distinct, non-empty ``key`` values."""
    idle = min(keys.sparkSession.sparkContext.defaultParallelism, n_keys // LEAST_ROWS)
    return (keys.select("key").repartitionByRange(max(idle, n_keys // RANGE_ROWS) + 1, "key").sortWithinPartitions("key")
            .mapInArrow(lambda batches: complete_in_parts(batches, limit, lengths), f"{ROWS}, edge boolean"))


def merged_edges(ranges: DataFrame, limit: int) -> DataFrame:
    """One row for each prefix that may lie in several ranges."""
    lists = F.array_sort(F.flatten(F.collect_list("completions")))
    return ranges.where("edge").groupBy("prefix").agg(
        F.sum("names").alias("names"), F.slice(lists, 1, limit).alias("completions"))


def write_completions(keys: DataFrame, folder: str, limit: int = 10) -> None:
    """Store the index of distinct, non-empty ``key`` values.

    ``ranges`` holds the prefixes of each range, sorted, so the statistics of its files and row
    groups lead a lookup to the one that may hold a prefix; ``edges`` holds the merged ones.
    """
    spark = keys.sparkSession

    def store(rows: DataFrame, name: str) -> None:
        (rows.write.option("compression", "zstd").option("parquet.block.row.count.limit", ROW_GROUP_ROWS)
         .parquet(f"{folder}/{name}"))

    store(completed_ranges(keys, limit, keys.count()), "ranges")
    ranges = spark.read.schema(f"{ROWS}, edge boolean").parquet(f"{folder}/ranges")
    store(merged_edges(ranges, limit).coalesce(1).sortWithinPartitions("prefix"), "edges")


def read_completions(spark: SparkSession, folder: str) -> DataFrame:
    """``prefix, names, completions`` of a stored index.  Looking up one prefix is a filter on
    ``prefix``, which reaches the Parquet scans."""
    ranges = spark.read.schema(f"{ROWS}, edge boolean").parquet(f"{folder}/ranges").where("not edge").drop("edge")
    return ranges.unionByName(spark.read.schema(ROWS).parquet(f"{folder}/edges"))

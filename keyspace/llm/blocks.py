"""Exact lookups of very many keys between blocks of documents.

Counting or matching n-grams one row each would move many times the text
itself.  Here documents are dealt into blocks of bounded size, each block asks
about its distinct keys at once, packed as arrays and cut by key range into
buckets, and each bucket answers every block.  A key that occurs everywhere is
one entry per block, so no task receives its occurrences one by one.  Memory is
bounded by the block size; the number of blocks and buckets follows the data.
"""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyspace.llm.tokens import numbered

QUESTIONS = "bucket int, block long, keys binary, told binary"
ANSWERS = "block long, bucket int, keys binary, told binary"


def release_memory() -> None:
    """Give freed memory back to the system.

    Python workers outlive their tasks, and would hold the memory of the largest
    one while the rest of the executor needs it."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # of glibc only
    if trim:
        trim(0)


def block_count(docs: DataFrame, text: str = "text", block_bytes: int = 12 << 20) -> int:
    """How many blocks of about ``block_bytes`` of text the documents fill."""
    size = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    return int(size // block_bytes) + 1


def in_blocks(docs: DataFrame, n_blocks: int, spread: list[str]) -> DataFrame:
    """Deal documents into ``n_blocks`` blocks by a hash of the ``spread``
    columns.  Two uses of the result in one query share one shuffle."""
    block = F.pmod(F.xxhash64(*spread), F.lit(n_blocks))
    return docs.withColumn("block", block).repartition(n_blocks, "block")


def to_planes(values: np.ndarray) -> bytes:
    """Values byte by byte, all first bytes first: sorted keys and small counts then
    compress well in a shuffle."""
    return values.view(np.uint8).reshape(len(values), values.itemsize).T.tobytes()


def from_planes(data: list[bytes], kind) -> np.ndarray:
    kind = np.dtype(kind)
    parts = [np.frombuffer(d, np.uint8).reshape(kind.itemsize, -1).T for d in data]
    return np.concatenate([*parts, np.zeros((0, kind.itemsize), np.uint8)]).view(kind).reshape(-1)


def packed(block: int, keys: np.ndarray, told: np.ndarray, n_buckets: int) -> pa.Table:
    """Questions about sorted distinct ``keys``, one row for each bucket."""
    bucket = ((keys >> np.uint64(32)) * np.uint64(n_buckets)) >> np.uint64(32)
    found, first = np.unique(bucket, return_index=True)
    ends = np.append(first[1:], len(keys))
    return pa.table({
        "bucket": pa.array(found.astype(np.int32)),
        "block": pa.array(np.full(len(found), block, np.int64)),
        "keys": pa.array([to_planes(keys[a:b]) for a, b in zip(first, ends)], pa.binary()),
        "told": pa.array([to_planes(told[a:b]) for a, b in zip(first, ends)], pa.binary()),
    })


def unpacked(table: pa.Table, told_type) -> tuple[np.ndarray, np.ndarray]:
    """Keys and what is told of them, of all rows in bucket order."""
    if table.num_rows == 0:
        return np.zeros(0, np.uint64), np.zeros(0, told_type)
    table = table.sort_by("bucket")
    return (from_planes(table["keys"].to_pylist(), np.uint64),
            from_planes(table["told"].to_pylist(), told_type))


def ask(blocks: DataFrame, question: Callable, n_buckets: int,
        answers: DataFrame | None = None) -> DataFrame:
    """Let each block ask: ``question(docs[, answers])`` returns sorted distinct
    keys and an array with what the block tells of each."""
    def alone(key, docs):
        asked = packed(key[0].as_py(), *question(docs), n_buckets)
        release_memory()
        return asked

    def informed(key, docs, known):
        return packed(key[0].as_py(), *question(docs, known), n_buckets)

    if answers is None:
        return blocks.groupBy("block").applyInArrow(alone, QUESTIONS)
    return with_answers(blocks, answers, informed, QUESTIONS)


def with_answers(blocks: DataFrame, answers: DataFrame, work: Callable, schema) -> DataFrame:
    """``work(key, docs, known)`` of each block and the answers to it."""
    def one(key, docs, known):
        done = work(key, docs, known)
        release_memory()
        return done

    return blocks.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(one, schema)


def answer(questions: DataFrame, reply: Callable, told_type) -> DataFrame:
    """Answer all blocks that ask about a bucket's keys.

    ``reply(group, told, n_groups)`` gets for each entry the number of its key
    and what its block tells, and returns what to tell each entry's block and
    which entries to answer (None: all, in the order asked, without keys).
    """
    def bucket_answers(key, asked):
        sizes = [len(k) // 8 for k in asked["keys"].to_pylist()]
        keys = from_planes(asked["keys"].to_pylist(), np.uint64)
        told = from_planes(asked["told"].to_pylist(), told_type)
        distinct, group = numbered(keys)
        values, chosen = reply(group, told, len(distinct))
        ends = np.cumsum(sizes)
        out_keys, out_told = [], []
        for a, b in zip(ends - sizes, ends):
            if chosen is None:
                out_keys.append(b"")
                out_told.append(to_planes(values[a:b]))
            else:
                out_keys.append(to_planes(keys[a:b][chosen[a:b]]))
                out_told.append(to_planes(values[a:b][chosen[a:b]]))
        return pa.table({
            "block": asked["block"],
            "bucket": pa.array(np.full(len(sizes), key[0].as_py(), np.int32)),
            "keys": pa.array(out_keys, pa.binary()), "told": pa.array(out_told, pa.binary()),
        })

    return questions.groupBy("bucket").applyInArrow(bucket_answers, ANSWERS)


def found_in(sorted_keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which wanted keys are among the sorted ones, and at which place."""
    if not len(sorted_keys):
        return np.zeros(len(wanted), bool), np.zeros(len(wanted), np.int64)
    place = np.minimum(np.searchsorted(sorted_keys, wanted), len(sorted_keys) - 1)
    return sorted_keys[place] == wanted, place


def slices(batches: Iterator[pa.RecordBatch], text: str = "text",
           slice_bytes: int = 3 << 20) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds about ``slice_bytes`` of text, or one row."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(text)), 0)
        part = np.cumsum(sizes.to_numpy(zero_copy_only=False).astype(np.int64)) // slice_bytes
        cuts = [0, *(np.flatnonzero(np.diff(part)) + 1), batch.num_rows]
        for a, b in zip(cuts, cuts[1:]):
            if b > a:
                yield batch.slice(a, b - a)
    release_memory()

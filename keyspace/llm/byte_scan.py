"""Words, characters and symbols of texts, from one pass over their UTF-8 bytes.

A finite-state transducer reads the texts of a batch one after another.  Each byte
has a class; state and class together say what the byte contributes: a character, a
capital, a symbol, the start or the end of a word.  The class alone decides the next
state, so the tables are applied to all bytes of a batch at once.  The word spans go
into a hash table that compares whole words, which counts distinct words exactly.

A word is a maximal run of characters other than the six ASCII white-space characters
(space and ``\\x09`` to ``\\x0d``); case matters.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from keyspace.llm import blocks as B
from keyspace.llm import tokens as W

# Byte classes.  No UTF-8 text holds the byte FF, which ends each text here.
_OTHER, _SPACE, _CAPITAL, _SYMBOL, _CONTINUED, _END = range(6)
_STOP = b"\xff"
_CLASS = np.full(256, _OTHER, np.uint8)
_CLASS[list(b" \t\n\v\f\r")] = _SPACE
_CLASS[list(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ")] = _CAPITAL
_CLASS[list(b"#$%&*|")] = _SYMBOL
_CLASS[0x80:0xC0] = _CONTINUED  # all bytes of a character but its first
_CLASS[list(_STOP)] = _END

# State after a byte of each class: between words (0) or in one (1).
_NEXT = np.array([1, 0, 1, 1, 1, 0], np.uint8)
# What a byte contributes, by state and class.
_BEGINS, _ENDS, _POINT, _UPPER, _SIGN = 1, 2, 4, 8, 16
_OUTPUT = np.array([
    [_BEGINS | _POINT, _POINT, _BEGINS | _POINT | _UPPER, _BEGINS | _POINT | _SIGN, _BEGINS, 0],
    [_POINT, _ENDS | _POINT, _POINT | _UPPER, _POINT | _SIGN, 0, _ENDS],
], np.uint8)

MEASURES = ("words", "distinct_words", "capitals", "code_points", "symbols")
_LONG = 64  # bytes; rare longer words are compared one by one


def measures(texts: list[bytes]) -> dict[str, np.ndarray]:
    """The ``MEASURES`` of each text."""
    if not texts:
        return {name: np.zeros(0, np.int64) for name in MEASURES}
    data = np.frombuffer(_STOP.join(texts) + _STOP + bytes(8), np.uint8)
    ends = np.cumsum([len(t) + 1 for t in texts])
    starts = ends - np.diff(ends, prepend=0)
    kind = _CLASS[data[:ends[-1]]]
    state = np.concatenate([[0], _NEXT[kind[:-1]]]).astype(np.uint8)
    output = _OUTPUT.ravel()[state * np.uint8(_OUTPUT.shape[1]) + kind]

    def count(flag: int) -> np.ndarray:
        return np.add.reduceat((output & flag) != 0, starts, dtype=np.int64)

    begin, end = np.flatnonzero(output & _BEGINS), np.flatnonzero(output & _ENDS)
    row = np.searchsorted(ends, begin, side="right")
    new = _first_of_kind(data, begin, end - begin, row)
    return {"words": count(_BEGINS), "distinct_words": np.bincount(row[new], minlength=len(texts)),
            "capitals": count(_UPPER), "code_points": count(_POINT), "symbols": count(_SIGN)}


def _first_of_kind(data: np.ndarray, begin: np.ndarray, size: np.ndarray, row: np.ndarray
                   ) -> np.ndarray:
    """One place for each distinct word of each row.

    An open hash table, filled by all waiting words at once: each claims its slot if
    that is free, is done if the slot's holder is the same word, and else moves on.
    """
    eight = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
    low_bytes = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)

    def part(word: np.ndarray, at: int) -> np.ndarray:
        return eight[begin[word] + at] & low_bytes[np.minimum(size[word] - at, 8)]

    short = np.flatnonzero(size <= _LONG)
    hashes, more = row.astype(np.uint64), short
    for at in range(0, _LONG, 8):
        hashes[more] = W.mix(hashes[more] + part(more, at))
        more = more[size[more] > at + 8]
        if not len(more):
            break

    def same(word: np.ndarray, other: np.ndarray) -> np.ndarray:
        equal = (row[word] == row[other]) & (size[word] == size[other])
        at, left = 0, np.flatnonzero(equal)
        while len(left):
            equal[left] = part(word[left], at) == part(other[left], at)
            at += 8
            left = left[equal[left] & (size[word[left]] > at)]
        return equal

    slots = 1 << int(2 * len(short) + 1).bit_length()
    holder = np.full(slots, -1, np.int64)
    slot = (hashes & np.uint64(slots - 1)).astype(np.int64)
    waiting = short
    while len(waiting):
        free = waiting[holder[slot[waiting]] < 0]
        holder[slot[free]] = free
        waiting = waiting[~same(waiting, holder[slot[waiting]])]
        slot[waiting] = (slot[waiting] + 1) & (slots - 1)
    known = {}
    for i in np.flatnonzero(size > _LONG).tolist():
        known.setdefault((row[i], data[begin[i]:begin[i] + size[i]].tobytes()), i)
    return np.concatenate([holder[holder >= 0], np.fromiter(known.values(), np.int64, len(known))])


def measure(docs: DataFrame, text: str = "text") -> DataFrame:
    """Replace ``text`` by its ``MEASURES`` and ``digest``, the SHA-256 of its bytes.

    Null text counts as empty.  All other columns stay; one named like a measure or ``digest``
    raises ``ValueError``.
    """
    rest = [c for c in docs.columns if c != text]
    clash = {*MEASURES, "digest"} & set(rest)
    if clash:
        raise ValueError(f"columns {sorted(clash)} exist already")
    kept = docs.select(*(f"`{c}`" for c in rest)).schema
    for name in MEASURES:
        kept = kept.add(name, "long")

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in B.slices(batches, text):
            texts = [t or b"" for t in batch.column(text).cast(pa.binary()).to_pylist()]
            columns = {c: batch.column(c) for c in rest} | measures(texts)
            columns["digest"] = pa.array([sha256(t).digest() for t in texts], pa.binary())
            yield pa.record_batch({c: pa.array(v) if isinstance(v, np.ndarray) else v
                                   for c, v in columns.items()})

    return docs.mapInArrow(scan, kept.add("digest", "binary"))

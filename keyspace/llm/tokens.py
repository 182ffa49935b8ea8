"""Vectorized word and n-gram hashes of Arrow text columns.

A word is a maximal run of characters other than the six ASCII white-space
characters (space and ``\\x09`` to ``\\x0d``).  Words are compared by 64-bit
hashes; null text has no words.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

_STEP = np.uint64(0x9E3779B97F4A7C15)  # odd, so that a step can be undone
_SPLIT_BYTES = 4 << 20  # text whose words are held at once


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the splitmix64 finalizer)."""
    x = values.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def one_array(column: pa.Array | pa.ChunkedArray) -> pa.Array:
    if isinstance(column, pa.ChunkedArray):
        return pa.concat_arrays(column.chunks) if column.num_chunks else pa.array([], column.type)
    return column


def split_words(texts: pa.Array | pa.ChunkedArray, lower: bool = False
                ) -> tuple[pa.Array, np.ndarray]:
    """All words in order, and the offset of each row's first one (one more
    offset than rows).  ``lower`` folds A-Z only."""
    column = pc.fill_null(one_array(texts).cast(pa.string()), "")
    if lower:
        column = pc.ascii_lower(column)
    parts = pc.ascii_split_whitespace(column)
    counts = pc.list_value_length(parts).to_numpy(zero_copy_only=False)
    words = parts.flatten()
    filled = pc.greater(pc.binary_length(words), 0)
    if not pc.all(filled, min_count=0).as_py():  # white space at an end leaves an empty part
        rows = np.repeat(np.arange(len(counts)), counts)
        counts = np.bincount(rows[filled.to_numpy(zero_copy_only=False)], minlength=len(counts))
        words = words.filter(filled)
    return words, np.concatenate([[0], np.cumsum(counts)]).astype(np.int64)


def word_hashes(texts: pa.Array | pa.ChunkedArray, lower: bool = False
                ) -> tuple[np.ndarray, np.ndarray]:
    """As :func:`split_words`, with the words' 64-bit hashes.

    Rows are split a few at a time, as words take many times the memory of their hashes."""
    column = one_array(texts)
    sizes = pc.fill_null(pc.binary_length(column), 0).to_numpy(zero_copy_only=False)
    part = np.cumsum(sizes, dtype=np.int64) // _SPLIT_BYTES
    cuts = [0, *(np.flatnonzero(np.diff(part)) + 1), len(column)]
    hashes, counts = [np.zeros(0, np.uint64)], [np.zeros(1, np.int64)]
    for start, end in zip(cuts, cuts[1:]):
        words, offsets = split_words(column.slice(start, end - start), lower)
        hashes.append(hashed(words))
        counts.append(np.diff(offsets))
    return np.concatenate(hashes), np.cumsum(np.concatenate(counts))


def hashed(words: pa.Array) -> np.ndarray:
    """64-bit hash of each word; each distinct one is hashed once."""
    coded = words.dictionary_encode()
    known = coded.dictionary.cast(pa.large_binary())
    _, offsets, data = known.buffers()
    ends = np.frombuffer(offsets, np.int64)[known.offset:known.offset + len(known) + 1].tolist()
    data = memoryview(data or b"")  # words are read in place
    hashes = np.fromiter((xxh3_64_intdigest(data[a:b]) for a, b in zip(ends, ends[1:])), np.uint64, len(known))
    return hashes[coded.indices.to_numpy(zero_copy_only=False)]


def order_of(keys: np.ndarray) -> np.ndarray:
    """As a stable ``argsort`` of 64-bit hashes, several times faster.

    Places take the low bits of the keys, so that plain numbers are sorted.  Keys that
    differ in those bits alone are rare; if they come out of order, all are sorted again."""
    low = np.uint64((1 << len(keys).bit_length()) - 1)
    order = keys & ~low
    order |= np.arange(len(keys), dtype=np.uint64)
    order.sort()
    order &= low
    order = order.view(np.int64)
    found = keys[order]
    return np.argsort(keys, kind="stable") if (found[1:] < found[:-1]).any() else order


def numbered(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """As ``np.unique`` of 64-bit hashes with its inverse, in less time and memory."""
    order = order_of(keys)
    found = keys[order]
    new = np.ones(len(keys), bool)
    new[1:] = found[1:] != found[:-1]
    which = np.empty(len(keys), np.int32)
    which[order] = np.cumsum(new, dtype=np.int32) - np.int32(1)
    return found[new], which


def ngram_hashes(words: np.ndarray, n: int) -> np.ndarray:
    """Hash of every ``n`` consecutive words, across row ends too."""
    size = max(0, len(words) - n + 1)
    out = words[:size].copy()
    for j in range(1, n):
        out *= _STEP
        out += words[j:size + j]
    return mix(out)


def within_rows(offsets: np.ndarray, n: int) -> np.ndarray:
    """Which of :func:`ngram_hashes` lie within one row."""
    size = max(0, int(offsets[-1]) - n + 1)
    ends = np.repeat(offsets[1:], np.diff(offsets))[:size]
    return np.arange(size) + n <= ends


def row_of_words(offsets: np.ndarray) -> np.ndarray:
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))

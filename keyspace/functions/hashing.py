"""Seeded hash families that map a key to its filter bit positions.

Two families exist:

* ``seeded32`` - the project's own 32-bit multiplicative hash, which every
  client of a published filter must reproduce bit for bit.  For seed index
  ``i`` the state starts at ``((i * seed_multiplier) XOR C) mod 2^32``; each
  Unicode code point ``c`` of the key then does ``x = ((h XOR c) * C) mod 2^32``
  and ``h = x XOR (x >> 16)``.  The position is ``h mod m``.  It can address at
  most 2^32 bits.
* ``xxhash64`` - ``pmod(xxhash64(i, key), m)``, computed inside the JVM, for
  filters of any size.

The 32-bit family is evaluated by a vectorized NumPy kernel inside an Arrow UDF:
the UTF-8 buffer of a whole Arrow batch is decoded to code points at once and
the hash advances one character position per step across all keys of the
batch.  A pure SQL fold of the same hash is kept as a cross-check and for
engines without Python workers.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Golden-ratio multiplier of the seeded hash (0x9E3779B9).
HASH_MULTIPLIER = 0x9E3779B9
# Seed step between the k hash functions (0x123456).
SEED_MULTIPLIER = 1_193_046
MASK32 = 0xFFFFFFFF
# Largest filter the 32-bit family can address.
MAX_BITS_32 = 1 << 32

HASH_FAMILIES = ("seeded32", "xxhash64")


def utf8_code_points(arr: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Decode an Arrow string array into code points.

    Returns ``(cps, offsets)`` where the code points of row ``r`` are
    ``cps[offsets[r]:offsets[r + 1]]``.  Null rows decode as empty.
    """
    if isinstance(arr, pa.ChunkedArray):
        arr = arr.combine_chunks()
    if pa.types.is_large_string(arr.type):
        arr = arr.cast(pa.string())
    n = len(arr)
    bufs = arr.buffers()
    offsets = np.frombuffer(bufs[1], dtype=np.int32, count=arr.offset + n + 1)[arr.offset:]
    offsets = offsets.astype(np.int64)
    start, end = int(offsets[0]), int(offsets[-1])
    offsets -= start
    if bufs[2] is None or end == start:
        return np.zeros(0, dtype=np.uint32), offsets
    data = np.frombuffer(bufs[2], dtype=np.uint8)[start:end]
    if not (data & 0x80).any():
        return data.astype(np.uint32), offsets
    lead = (data & 0xC0) != 0x80
    idx = np.flatnonzero(lead)
    padded = np.zeros(len(data) + 3, dtype=np.uint32)
    padded[: len(data)] = data
    b0 = padded[idx]
    b1 = padded[idx + 1] & 0x3F
    b2 = padded[idx + 2] & 0x3F
    b3 = padded[idx + 3] & 0x3F
    cps = np.where(
        b0 < 0x80,
        b0,
        np.where(
            b0 < 0xE0,
            ((b0 & 0x1F) << 6) | b1,
            np.where(
                b0 < 0xF0,
                ((b0 & 0x0F) << 12) | (b1 << 6) | b2,
                ((b0 & 0x07) << 18) | (b1 << 12) | (b2 << 6) | b3,
            ),
        ),
    ).astype(np.uint32)
    lead_before = np.zeros(len(data) + 1, dtype=np.int64)
    np.cumsum(lead, out=lead_before[1:])
    return cps, lead_before[offsets]


def seeded32_state(cps: np.ndarray, offsets: np.ndarray, k: int,
                   seed_multiplier: int = SEED_MULTIPLIER) -> np.ndarray:
    """Final 32-bit hash states, shape ``(rows, k)``, before the ``mod m``."""
    n = len(offsets) - 1
    seeds = (np.arange(k, dtype=np.uint64) * np.uint64(seed_multiplier)) & np.uint64(MASK32)
    seeds ^= np.uint64(HASH_MULTIPLIER)
    h = np.empty((n, k), dtype=np.uint64)
    h[:] = seeds
    if n == 0:
        return h
    lens = np.diff(offsets)
    order = np.argsort(-lens, kind="stable")
    sorted_lens = lens[order]
    starts = offsets[:-1][order]
    hs = h[order]
    neg = -sorted_lens
    mul = np.uint64(HASH_MULTIPLIER)
    mask = np.uint64(MASK32)
    shift = np.uint64(16)
    for j in range(int(sorted_lens[0]) if n else 0):
        active = int(np.searchsorted(neg, -j, side="left"))
        c = cps[starts[:active] + j].astype(np.uint64)[:, None]
        x = ((hs[:active] ^ c) * mul) & mask
        hs[:active] = x ^ (x >> shift)
    h[order] = hs
    return h


def seeded32_positions_np(values: list[str | None] | pa.Array, m: int, k: int,
                          seed_multiplier: int = SEED_MULTIPLIER) -> np.ndarray:
    """Positions of each value as an ``(rows, k)`` int64 matrix (nulls hash as empty)."""
    arr = values if isinstance(values, (pa.Array, pa.ChunkedArray)) else pa.array(values, pa.string())
    cps, offsets = utf8_code_points(arr)
    return (seeded32_state(cps, offsets, k, seed_multiplier) % np.uint64(m)).astype(np.int64)


def _positions_list_array(pos: np.ndarray, validity: pa.Array | None) -> pa.Array:
    n, k = pos.shape
    offsets = pa.array(np.arange(0, n * k + 1, k, dtype=np.int32))
    values = pa.array(pos.reshape(-1), pa.int64())
    out = pa.ListArray.from_arrays(offsets, values)
    if validity is not None and validity.null_count:
        out = pa.ListArray.from_arrays(offsets, values, mask=validity.is_null())
    return out


def seeded32_positions(key: Column | str, m: int, k: int,
                       seed_multiplier: int = SEED_MULTIPLIER) -> Column:
    """``array<bigint>`` of the k seeded 32-bit positions of ``key``; null for a null key."""
    if m > MAX_BITS_32:
        raise ValueError(f"the 32-bit hash cannot address m={m} bits; use the xxhash64 family")
    if m < 1 or k < 1:
        raise ValueError("m and k must be positive")

    def positions(arr: pa.Array) -> pa.Array:
        pos = seeded32_positions_np(arr, m, k, seed_multiplier)
        return _positions_list_array(pos, arr)

    # Non-deterministic only to keep the optimizer from evaluating it twice.
    udf = F.arrow_udf(positions, T.ArrayType(T.LongType())).asNondeterministic()
    return udf(F.col(key) if isinstance(key, str) else key)


def seeded32_positions_sql(key: Column | str, m: int, k: int,
                           seed_multiplier: int = SEED_MULTIPLIER) -> Column:
    """The same positions as :func:`seeded32_positions`, as a pure SQL fold.

    Multiplying by ``HASH_MULTIPLIER - 2^32`` keeps every product inside a
    signed long, and masking restores the value mod 2^32.
    """
    key = F.col(key) if isinstance(key, str) else key
    chars = F.regexp_extract_all(key, F.lit("(?s)."), 0)
    cps = F.transform(chars, lambda ch: F.ascii(ch).cast("long"))
    signed_mul = F.lit(HASH_MULTIPLIER - (1 << 32)).cast("long")
    mask = F.lit(MASK32).cast("long")

    def step(h, c):
        x = ((h.bitwiseXOR(c)) * signed_mul).bitwiseAND(mask)
        return x.bitwiseXOR(F.shiftright(x, 16))

    def one(i):
        start = (i.cast("long") * F.lit(seed_multiplier).cast("long")).bitwiseAND(mask) \
            .bitwiseXOR(F.lit(HASH_MULTIPLIER).cast("long"))
        return F.pmod(F.aggregate(cps, start, step), F.lit(m).cast("long"))

    return F.when(key.isNotNull(), F.transform(F.sequence(F.lit(0), F.lit(k - 1)), one))


def xxhash64_positions(key: Column | str, m: int, k: int) -> Column:
    """``array<bigint>`` of ``pmod(xxhash64(i, key), m)`` for ``i`` in ``0..k-1``."""
    key = F.col(key) if isinstance(key, str) else key
    return F.when(
        key.isNotNull(),
        F.array(*[F.pmod(F.xxhash64(F.lit(i), key), F.lit(m).cast("long")) for i in range(k)]),
    )


def spread64(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the splitmix64 finalizer)."""
    x = values.astype(np.uint64)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        x = (x ^ (x >> np.uint64(shift))) * np.uint64(factor)
    return x ^ (x >> np.uint64(31))


def positions(key: Column | str, m: int, k: int, family: str = "seeded32",
              seed_multiplier: int = SEED_MULTIPLIER) -> Column:
    """Bit positions of ``key`` under the named hash family."""
    if family == "seeded32":
        return seeded32_positions(key, m, k, seed_multiplier)
    if family == "xxhash64":
        return xxhash64_positions(key, m, k)
    raise ValueError(f"unknown hash family {family!r}; expected one of {HASH_FAMILIES}")


def positions_by_size(key: Column | str, m: Column, k: Column, family: str = "seeded32",
                      seed_multiplier: int = SEED_MULTIPLIER) -> Column:
    """As :func:`positions`, with a size of its own (columns ``m`` and ``k``) for each row."""
    key = F.col(key) if isinstance(key, str) else key
    if family == "xxhash64":
        each = F.transform(F.sequence(F.lit(0), k - 1), lambda i: F.pmod(F.xxhash64(i, key), m))
        return F.when(key.isNotNull(), each)
    if family != "seeded32":
        raise ValueError(f"unknown hash family {family!r}; expected one of {HASH_FAMILIES}")

    def sized(keys: pa.Array, bits: pa.Array, hashes: pa.Array) -> pa.Array:
        m, k = (a.to_numpy(zero_copy_only=False) for a in (bits, hashes))
        most = int(k.max()) if len(k) else 0
        states = seeded32_state(*utf8_code_points(keys), most, seed_multiplier) % m.astype(np.uint64)[:, None]
        ends = np.cumsum(np.append(0, k)).astype(np.int32)
        flat = states[np.arange(most) < k[:, None]].astype(np.int64)
        return pa.ListArray.from_arrays(pa.array(ends), pa.array(flat), mask=keys.is_null())

    return F.arrow_udf(sized, T.ArrayType(T.LongType())).asNondeterministic()(key, m, k)

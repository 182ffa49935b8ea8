"""Filter sizing.

For ``n`` keys and a target false-positive rate ``p``:

* ``m0 = floor(-n ln p / (ln 2)^2)``, and ``m`` is ``m0`` rounded up to a
  multiple of 8, so the filter is a whole number of bytes;
* ``k = max(1, round(m / n * ln 2))``, halves to even, using the rounded ``m``;
* the theoretical rate is ``(1 - e^(-k n / m))^k``.

The same rule exists as driver-side arithmetic (``size_filter``, used once a
key count is known) and as column expressions (``sizing_columns``, used to
plan many capacities in one job).
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from keyspace.functions.hashing import MAX_BITS_32, SEED_MULTIPLIER

DEFAULT_FPR = 0.008


@dataclass(frozen=True)
class FilterParams:
    """Parameters of one membership filter."""

    m: int
    k: int
    n: int
    seed_multiplier: int = SEED_MULTIPLIER
    family: str = "seeded32"

    @property
    def n_bytes(self) -> int:
        return self.m // 8

    @property
    def theoretical_fpr(self) -> float:
        return theoretical_fpr(self.m, self.k, self.n)


def theoretical_fpr(m: int, k: int, n: int) -> float:
    return (1.0 - math.exp(-k * n / m)) ** k if m else 1.0  # no bits: always "maybe"


def size_filter(n: int, fpr: float = DEFAULT_FPR, family: str = "seeded32") -> FilterParams:
    """Size a filter for ``n`` keys at rate ``fpr``.

    Clients compute positions themselves, so the hash family never changes by
    size: past 2^32 bits, which the default 32-bit hash cannot address, callers
    must name ``xxhash64``.  A plan so loose that it needs no bits is an error.
    """
    if n is None or n < 1:
        raise ValueError(f"cannot size a filter for n={n} keys; n must be at least 1")
    if fpr is None or not (0.0 < fpr < 1.0):
        raise ValueError(f"target rate must lie in (0, 1), got {fpr}")
    m0 = math.floor(-n * math.log(fpr) / (math.log(2) ** 2))
    m = ((m0 + 7) // 8) * 8
    k = max(1, round(m / n * math.log(2)))
    if m == 0:
        raise ValueError(f"a rate of {fpr} for n={n} keys needs no bits; there is no filter to build")
    if family == "seeded32" and m > MAX_BITS_32:
        raise ValueError(f"m={m} bits exceeds what the 32-bit hash can address; "
                         "name family='xxhash64'")
    return FilterParams(m=int(m), k=int(k), n=int(n), family=family)


def sizing_columns(n: Column, p: Column) -> dict[str, Column]:
    """Column expressions ``valid, m, k, bytes, fpr, fits_32bit`` for ``(n, p)``."""
    valid = n.isNotNull() & p.isNotNull() & (n >= 1) & (p > 0) & (p < 1)
    nd = n.cast("double")
    m0 = F.floor(-nd * F.log(p) / F.pow(F.log(F.lit(2.0)), 2))
    m = F.when(valid, F.floor((m0 + 7) / 8).cast("long") * 8)
    k = F.when(valid, F.greatest(F.lit(1), F.bround(m / nd * F.log(F.lit(2.0)), 0).cast("int")))
    fpr = F.when(valid & (m == 0), F.lit(1.0)).when(valid, F.pow(1 - F.exp(-k * nd / m), k))
    return {
        "valid": F.coalesce(valid, F.lit(False)),
        "m": m,
        "k": k,
        "bytes": F.when(valid, (m / 8).cast("long")),
        "fpr": fpr,
        "fits_32bit": F.when(valid, m <= F.lit(MAX_BITS_32)),
    }

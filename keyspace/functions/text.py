"""Key normalization and tokenization.

``norm(x)``: decompose with Unicode NFKD, drop every character whose canonical
combining class is not 0, lower-case with the full Unicode mapping, then strip
Unicode whitespace from both ends.  Inner spaces and punctuation stay, letters
without a decomposition (``ß``, ``ø``, ``ł``) stay, and a class-0 sign such as
U+0941 stays.  Spark has no NFKD built-in and its ``trim`` only removes spaces,
so the rule runs as a small per-value helper inside an Arrow UDF; everything
around it stays in the JVM.
"""

from __future__ import annotations

import unicodedata

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def norm(value: str | None) -> str | None:
    """Normalize one value; ``None`` stays ``None``."""
    if value is None:
        return None
    if value.isascii():
        return value.lower().strip()
    decomposed = unicodedata.normalize("NFKD", value)
    kept = "".join(ch for ch in decomposed if not unicodedata.combining(ch))
    return kept.lower().strip()


def norm_tokens(value: str | None, min_len: int = 0) -> list[str] | None:
    """Normalized tokens of ``value``, split on Unicode whitespace.

    A token is a maximal run of non-whitespace characters; tokens whose
    normalized form is empty or shorter than ``min_len`` code points are dropped.
    Duplicates are removed within one value.
    """
    if value is None:
        return None
    out = set()
    for tok in value.split():
        key = norm(tok)
        if key and len(key) >= min_len:
            out.add(key)
    return sorted(out)


def _normalize_values(arr: pa.Array) -> pa.Array:
    return pa.array([norm(v) for v in arr.to_pylist()], pa.string())


# Marked non-deterministic only so that the optimizer never copies the call
# into a pushed-down filter, which would normalize every value twice.
_normalize_udf = F.arrow_udf(_normalize_values, T.StringType()).asNondeterministic()


def normalize(col: Column | str) -> Column:
    """Column of ``norm(col)``: null stays null, empty or blank becomes ''."""
    return _normalize_udf(F.col(col) if isinstance(col, str) else col)


def normalize_tokens(col: Column | str, min_len: int = 0) -> Column:
    """``array<string>`` of the distinct normalized tokens of a text column."""

    def tokens(arr: pa.Array) -> pa.Array:
        return pa.array([norm_tokens(v, min_len) for v in arr.to_pylist()],
                        pa.list_(pa.string()))

    udf = F.arrow_udf(tokens, T.ArrayType(T.StringType())).asNondeterministic()
    return udf(F.col(col) if isinstance(col, str) else col)


def normalize_keys(df, column: str, out: str = "key"):
    """Add ``out = norm(column)`` to ``df``."""
    return df.withColumn(out, normalize(column))


def usable_key(col: Column | str) -> Column:
    """True when a normalized key is neither null nor empty."""
    c = F.col(col) if isinstance(col, str) else col
    return c.isNotNull() & (F.length(c) > 0)

"""Reading vector columns inside tasks."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from keyspace.llm.tokens import one_array


def usable(vector: str) -> Column:
    """Whether a vector exists, is not zero, and has finite components only."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def matrix(column: pa.Array | pa.ChunkedArray, size: int) -> np.ndarray:
    """Vectors of one size as rows of doubles."""
    values = one_array(column).flatten().to_numpy(zero_copy_only=False)
    return values.astype(np.float64).reshape(-1, size)


def by_size(table: pa.Table, vector: str):
    """The size of the vectors and the rows that have it, for each size."""
    sizes = pc.list_value_length(table[vector])
    for size in pc.unique(sizes).to_pylist():
        yield size, table.filter(pc.equal(sizes, size))

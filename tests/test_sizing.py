"""Filter sizing: published parameters and the row and column forms agree."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from keyspace.functions.sizing import size_filter, sizing_columns

# (n, target rate) -> (m, k, theoretical rate rounded to 6 places)
TABLE = [
    (10_000_000, 0.008, 100_495_024, 7, 0.008),
    (10_000_000, 0.01, 95_850_584, 7, 0.010039),
    (1_000, 0.008, 10_056, 7, 0.007975),
    (3, 0.008, 32, 7, 0.005975),
    (1, 0.008, 16, 11, 0.000459),
    (1_000, 0.9, 224, 1, 0.988487),
]


def test_driver_sizing():
    for n, p, m, k, fpr in TABLE:
        params = size_filter(n, p)
        assert (params.m, params.k) == (m, k)
        assert round(params.theoretical_fpr, 6) == fpr


def test_column_sizing_matches(spark):
    rows = [(n, p) for n, p, *_ in TABLE] + [(0, 0.008), (5, 1.5), (5, None), (2_300_000_000, 0.008)]
    df = spark.createDataFrame(rows, "n long, p double")
    cols = sizing_columns(F.col("n"), F.col("p"))
    got = df.select("n", "p", *[c.alias(name) for name, c in cols.items()]).collect()
    for r in got[:len(TABLE)]:
        params = size_filter(r["n"], r["p"])
        assert r["valid"] and (r["m"], r["k"]) == (params.m, params.k)
        assert r["bytes"] == params.m // 8
        assert r["fpr"] == pytest.approx(params.theoretical_fpr, rel=1e-12)
    for r in got[len(TABLE):len(TABLE) + 3]:
        assert not r["valid"] and r["m"] is None and r["fits_32bit"] is None
    assert got[-1]["fits_32bit"] is False


def test_zero_keys_is_an_error():
    with pytest.raises(ValueError):
        size_filter(0)


def test_large_and_empty_filters_must_be_asked_for(spark):
    with pytest.raises(ValueError, match="xxhash64"):
        size_filter(2_300_000_000)
    assert size_filter(2_300_000_000, family="xxhash64").family == "xxhash64"
    with pytest.raises(ValueError, match="no bits"):
        size_filter(1, 0.99)
    df = spark.createDataFrame([(1, 0.99), (1000, 0.01)], "n long, p double")
    cols = sizing_columns(F.col("n"), F.col("p"))
    loose, usual = df.select(*[c.alias(name) for name, c in cols.items()]).collect()
    assert loose["valid"] and (loose["m"], loose["fpr"]) == (0, 1.0) and usual["m"] > 0

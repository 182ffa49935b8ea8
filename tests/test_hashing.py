"""The seeded 32-bit filter hash: golden vectors and agreement of all paths."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from keyspace.functions.hashing import (seeded32_positions, seeded32_positions_np,
                                        seeded32_positions_sql, xxhash64_positions)

M = 100_495_024
# Positions for m = 100,495,024 and k = 7, derived from the hash definition.
GOLDEN = {
    "": [41565145, 40374287, 39179061, 38053595, 46295809, 45039159, 43845085],
    "a": [1788846, 37104977, 20190967, 95706149, 40699093, 12047925, 63125854],
    "admin": [24775183, 86399112, 91860564, 45653445, 30042382, 52675808, 66555195],
    "joao_silva42": [97068291, 26865294, 27700611, 76380400, 56999438, 63524137, 54705529],
    "joão": [26138082, 75914911, 4030644, 86710520, 23720244, 71572266, 99762797],
    "\U0001F600": [70081754, 66108911, 12118169, 89759399, 12184056, 40591441, 50014866],
}


def brute_force(key: str, m: int, k: int, seed_multiplier: int = 1_193_046) -> list[int]:
    mul = 0x9E3779B9
    out = []
    for i in range(k):
        h = ((i * seed_multiplier) ^ mul) & 0xFFFFFFFF
        for ch in key:
            x = ((h ^ ord(ch)) * mul) & 0xFFFFFFFF
            h = x ^ (x >> 16)
        out.append(h % m)
    return out


def test_golden_vectors_numpy():
    got = seeded32_positions_np(list(GOLDEN), M, 7)
    for row, key in zip(got.tolist(), GOLDEN):
        assert row == GOLDEN[key], key


def test_spark_paths_agree_with_golden(spark):
    df = spark.createDataFrame([(k,) for k in GOLDEN] + [(None,)], "key string")
    rows = df.select("key", seeded32_positions("key", M, 7).alias("udf"),
                     seeded32_positions_sql("key", M, 7).alias("sql")).collect()
    for r in rows:
        if r["key"] is None:
            assert r["udf"] is None and r["sql"] is None
        else:
            assert r["udf"] == GOLDEN[r["key"]] == r["sql"]


@settings(max_examples=200, deadline=None)
@given(st.lists(st.text(max_size=40), min_size=1, max_size=30), st.integers(8, 2**32),
       st.integers(1, 12))
def test_numpy_kernel_matches_definition(keys, m, k):
    got = seeded32_positions_np(keys, m, k).tolist()
    assert got == [brute_force(key, m, k) for key in keys]


def test_xxhash_family_in_range(spark):
    m = 23_113_855_624
    df = spark.createDataFrame([("ana",), ("",), (None,)], "key string")
    rows = df.select(xxhash64_positions("key", m, 5).alias("p")).collect()
    assert rows[2]["p"] is None
    for r in rows[:2]:
        assert len(r["p"]) == 5 and all(0 <= p < m for p in r["p"])


def test_refuses_32bit_beyond_range():
    import pytest
    with pytest.raises(ValueError):
        seeded32_positions(F.col("key"), 2**32 + 8, 7)

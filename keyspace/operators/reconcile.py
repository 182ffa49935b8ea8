"""Find the keys in which two copies of a registry differ, exchanging little more than these.

Each site adds its keys into the cells of a small table: how many, and the exclusive or of their
hashes.  Subtracting the tables cancels all common keys, wherever they are.  A cell with one key
left gives that key's hash; taking it out of its other cells may leave further cells with one.
If keys remain that can't be told apart, the table was too small, and a larger one is exchanged.
Each site then looks up the names behind the hashes of its own keys.

The size of the first table follows an estimate from two theta sketches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LG_SKETCH = 14  # 128 KB; estimates a difference of one in a hundred to about a tenth
LEAST_CELLS = 60
HASHES = ["hash0", "hash1"]


def hashed(keys: DataFrame) -> DataFrame:
    """``key`` with 128 bits of hash, which stand for it between the sites."""
    return keys.select("key", *(F.xxhash64(F.lit(i), "key").alias(name) for i, name in enumerate(HASHES)))


def _cells(rows: DataFrame, size: int) -> DataFrame:
    """The non-zero cells of ``hash0, hash1, n`` rows; each is in one cell of every third."""
    spots = F.array(*(F.pmod(F.xxhash64(F.lit(i), *HASHES), F.lit(size // 3)) + i * (size // 3) for i in range(3)))
    check = F.xxhash64(*HASHES).alias("check")
    return _summed(rows.select(F.explode(spots).alias("cell"), "n", *HASHES, check))


def _summed(cells: DataFrame) -> DataFrame:
    sums = [F.sum("n").alias("n"), *(F.bit_xor(c).alias(c) for c in [*HASHES, "check"])]
    return cells.groupBy("cell").agg(*sums).where("n != 0 or hash0 != 0 or hash1 != 0 or check != 0")


def difference(one: DataFrame, other: DataFrame, size: int) -> DataFrame | None:
    """``hash0, hash1, n`` of all keys that only ``one`` (n = 1) or ``other`` (n = -1) holds, from
    tables of ``size`` cells; ``None`` if that is too small.  Both have hashes of distinct keys."""
    mine, theirs = (_cells(rows.select(*HASHES, F.lit(n).alias("n")), size) for rows, n in ((one, 1), (other, -1)))
    cells, found = _summed(mine.unionByName(theirs)).checkpoint(), None
    while not cells.isEmpty():
        single = cells.where((F.abs("n") == 1) & (F.col("check") == F.xxhash64(*HASHES))) \
            .select(*HASHES, "n").distinct().checkpoint()
        if single.isEmpty():
            return None
        found = single if found is None else found.unionByName(single)
        cells = _summed(cells.unionByName(_cells(single.withColumn("n", -F.col("n")), size))).checkpoint()
    return found if found is not None else one.select(*HASHES, F.lit(1).alias("n")).limit(0)


def _estimate(one: DataFrame, other: DataFrame) -> int:
    """About how many keys only one side holds."""
    a, b = (rows.agg(F.theta_sketch_agg("key", F.lit(LG_SKETCH)).alias("s")).first()["s"] for rows in (one, other))
    apart = [F.theta_sketch_estimate(F.theta_difference(F.lit(x), F.lit(y))) for x, y in ((a, b), (b, a))]
    return one.sparkSession.range(1).select((apart[0] + apart[1]).alias("n")).first()["n"]


def missing_keys(one: DataFrame, other: DataFrame, names: tuple[str, str], size: int | None = None) -> DataFrame:
    """``key, missing_from``: every key that just one of two copies holds, and the name of the other.

    Both have distinct ``key`` values.  ``size`` is the number of cells to begin with.
    """
    one, other = hashed(one), hashed(other)
    size = size or 3 * (_estimate(one, other) // 2 + LEAST_CELLS // 3)
    while (found := difference(one, other, size)) is None:
        size *= 2
    found = found.checkpoint()
    sides = [rows.join(found.where(F.col("n") == n), HASHES, "left_semi").select("key", F.lit(name).alias("missing_from"))
             for rows, n, name in ((one, 1, names[1]), (other, -1, names[0]))]
    return sides[0].unionByName(sides[1])

"""Near duplicates among vectors, by lattice hashing.

Each of several tables projects the vectors at random onto eight dimensions and
decodes the result to a point of the E8 lattice, the densest packing there.  A
vector joins the cell of its nearest point and, as a probe of the neighbourhood,
the cell of the runner-up from the lattice's other half.  All pairs within a
cell are verified by their exact cosine.

Equal vectors are compared once.  Pairs are never listed: a cell returns for each
vector how many links it adds and the smallest id it connects to.  Cells with very
many vectors are cut into parts that meet pair by pair in separate tasks.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyspace.llm.components import components
from keyspace.llm.tokens import mix
from keyspace.llm.vectors import by_size, matrix, usable

_GROUP_ROWS = 8192


def nearest_e8(points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest lattice point of each row, and the nearest one of the other
    half of the lattice (integers or halves), both doubled to integers."""
    def even(x: np.ndarray) -> np.ndarray:
        near = np.rint(x)
        off = x - near
        odd = np.flatnonzero(near.sum(axis=1) % 2)
        worst = np.abs(off[odd]).argmax(axis=1)
        near[odd, worst] += np.where(off[odd, worst] >= 0, 1, -1)
        return near

    whole, half = even(points), even(points - 0.5) + 0.5
    first = ((points - whole) ** 2).sum(1) <= ((points - half) ** 2).sum(1)
    pick = lambda a, b: (2 * np.where(first[:, None], a, b)).astype(np.int64)
    return pick(whole, half), pick(half, whole)


def cells(vectors: np.ndarray, tables: int, scale: float, seed: int) -> np.ndarray:
    """The two cells of each vector in each table, as ``(rows, tables, 2)`` hashes."""
    unit = vectors / np.linalg.norm(vectors, axis=1)[:, None]
    random = np.random.default_rng([seed, vectors.shape[1]])
    out = np.empty((len(unit), tables, 2), np.uint64)
    for t in range(tables):
        projection = random.normal(size=(unit.shape[1], 8)) * scale
        for which, point in enumerate(nearest_e8(unit @ projection)):
            key = np.full(len(unit), (t << 32) + unit.shape[1], np.uint64)
            for d in range(8):
                key = mix(key + point[:, d].astype(np.uint64))
            out[:, t, which] = key
    return out


def near_duplicates(vectors: DataFrame, cosine: float = 0.95, tables: int = 8,
                    scale: float = 0.6, seed: int = 5) -> DataFrame:
    """Link vectors whose cosine is at least ``cosine``.

    ``vectors`` has ``vec_id`` and ``embedding``.  Returns ``vec_id``, ``n_links``
    (other vectors linked directly), ``component_id`` (smallest reachable id) and
    ``kept`` (whether it is its own component's first).  With the defaults a pair at
    exactly 0.95 is found with a chance of about 99.9 %, closer pairs more surely.
    Null, zero and non-finite vectors, and vectors of different sizes, never link.
    Repeated rows count as vectors of their own.
    """
    print_of = F.struct(F.xxhash64("embedding"), F.hash("embedding"))
    rows = vectors.select("vec_id", "embedding", print_of.alias("print"),
                          usable("embedding").alias("usable"))
    distinct = rows.where("usable").groupBy("print").agg(
        F.min("vec_id").alias("id"), F.count(F.lit(1)).alias("copies"),
        F.first("embedding").alias("vector")).checkpoint()

    def place(batches, whole=True):
        for batch in batches:
            for size, part in by_size(pa.Table.from_batches([batch]), "vector"):
                keys = cells(matrix(part["vector"], size), tables, scale, seed)
                at = np.repeat(np.arange(part.num_rows), 2 * tables)
                cell = pa.array(keys.reshape(-1).astype(np.int64))
                if whole:
                    part = part.take(pa.array(at)).append_column("cell", cell)
                else:
                    part = pa.table({"cell": cell})
                yield from part.to_batches(max_chunksize=20_000)

    fields = distinct.select("id", "copies", "vector")
    kind = fields.schema["vector"].dataType.simpleString()
    placed = fields.mapInArrow(place, f"id long, copies long, vector {kind}, cell long")
    crowded = (fields.select("vector").mapInArrow(lambda b: place(b, False), "cell long")
               .groupBy("cell").count().where(F.col("count") > _GROUP_ROWS)
               .select("cell", F.ceil(F.col("count") / _GROUP_ROWS).alias("parts")))
    groups = distinct.count() * 2 * tables // _GROUP_ROWS + 1
    part = F.pmod(F.xxhash64("id"), F.coalesce("parts", F.lit(1)))
    meets = F.transform(F.sequence(F.lit(0), F.coalesce("parts", F.lit(1)) - 1), lambda other: F.struct(
        F.least("part", other).alias("low"), F.greatest("part", other).alias("high")))
    dealt = placed.join(crowded, "cell", "left").withColumn("part", part).select(
        "*", F.explode(meets).alias("meet")).withColumn("bucket", F.when(
            F.col("parts").isNull(), F.pmod(F.xxhash64("cell"), F.lit(groups))
        ).otherwise(F.xxhash64("cell", "meet")))

    def compare(table):
        found = [np.zeros((0, 3), np.int64)]
        for size, same in by_size(table, "vector"):
            same = same.sort_by([("cell", "ascending"), ("id", "ascending")])
            cell, ids, copies, part = (same[c].to_numpy() for c in ("cell", "id", "copies", "part"))
            values = matrix(same["vector"], size)
            keys = cells(values, tables, scale, seed).reshape(len(values), -1)
            unit = values / np.linalg.norm(values, axis=1)[:, None]
            ends = np.append(np.flatnonzero(np.diff(cell)) + 1, len(cell))
            for a, b in zip(np.append(0, ends[:-1]), ends):
                own = slice(a, b)
                split = len(np.unique(part[own])) > 1
                found.append(_links(unit[own], keys[own], cell[a], ids[own], copies[own],
                                    part[own] if split else None, cosine))
        found = np.concatenate(found)
        return pa.table({"id": found[:, 0], "links": found[:, 1], "to": found[:, 2]})

    links = dealt.groupBy("bucket").applyInArrow(compare, "id long, links long, to long").checkpoint()
    joined = components(links.select(F.col("id").alias("a"), F.col("to").alias("b")))
    known = (distinct.select("print", "id", "copies")
             .join(links.groupBy("id").agg(F.sum("links").alias("links")), "id", "left")
             .join(joined, "id", "left"))
    count = F.coalesce(F.col("copies") - 1 + F.coalesce("links", F.lit(0)), F.lit(0))
    component = F.coalesce("component", "id", "vec_id")
    return (rows.withColumn("print", F.when(F.col("usable"), F.col("print")))
            .join(known, "print", "left")
            .select("vec_id", count.cast("long").alias("n_links"), component.alias("component_id"),
                    (component == F.col("vec_id")).alias("kept")))


def _links(unit, keys, cell, ids, copies, part, cosine) -> np.ndarray:
    """Rows (id, links added, smallest id connected) of one cell.  A pair counts
    in the first cell that both vectors share; ``part`` keeps to pairs between
    two parts of a cut cell."""
    n = len(ids)
    if n < 2:
        return np.zeros((0, 3), np.int64)
    added, low = np.zeros(n, np.int64), np.arange(n)
    pairs = []
    for start in range(0, n, 1024):
        close = unit[start:start + 1024] @ unit.T >= cosine
        a, b = np.nonzero(close)
        a += start
        keep = a < b
        if part is not None:
            keep &= part[a] != part[b]
        pairs.append((a[keep], b[keep]))
    a, b = (np.concatenate(x) for x in zip(*pairs))
    for start in range(0, len(a), 100_000):
        x, y = a[start:start + 100_000], b[start:start + 100_000]
        first = np.full(len(x), -1)
        for k in range(keys.shape[1] - 1, -1, -1):
            t = k - k % 2
            shared = (keys[x, k] == keys[y, t]) | (keys[x, k] == keys[y, t + 1])
            first[shared] = k
        here = keys[x, first].astype(np.int64) == cell
        np.add.at(added, x[here], copies[y[here]])
        np.add.at(added, y[here], copies[x[here]])
    while True:  # ids are sorted, so the smallest position is the smallest id
        before = low.copy()
        np.minimum.at(low, a, low[b])
        np.minimum.at(low, b, low[a])
        low = low[low]
        if (low == before).all():
            break
    some = np.flatnonzero((added > 0) | (low != np.arange(n)))
    return np.stack([ids[some], added[some], ids[low[some]]], axis=1)

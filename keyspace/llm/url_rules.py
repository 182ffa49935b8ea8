"""Allow or block pages by listed hosts and path starts.

A listed address such as ``example.org/news/`` covers its host, all subdomains, and all
paths that begin with its path.  Each page asks for the addresses that could cover it.
A blocked Bloom filter of the list, of bounded size, answers most of these questions with no;
possible hits go on to an exact join with the list, which removes the false ones.
"""

from __future__ import annotations

from collections.abc import Iterator
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyspace.llm import tokens as W

_WORDS = 4  # 64-bit words of a block, each with two bits of a key
NEW = ("host", "path", "rule", "verdict")
MOST_BLOCKS = 1 << 20  # 32 MiB; a longer list gets more false hits, not a larger filter


def host_and_path(url: Column | str) -> tuple[Column, Column]:
    """Host with A-Z as a-z, and path without query and fragment; both '' without ``://``."""
    parts = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    host, path = (F.coalesce(F.regexp_extract(url, parts, i), F.lit("")) for i in (1, 2))
    return F.translate(host, ascii_uppercase, ascii_lowercase), path


class AddressFilter:
    """A blocked Bloom filter: all bits of a key lie in one block of 256 bits."""

    def __init__(self, blocks: np.ndarray):
        self.blocks = blocks

    @staticmethod
    def spots(hashes: np.ndarray, n_blocks: int) -> tuple[np.ndarray, np.ndarray]:
        """The block of each hashed key, and the bits it sets there."""
        place, bits = W.mix(hashes), W.mix(hashes + np.uint64(1))
        block = ((place >> np.uint64(32)) * np.uint64(n_blocks)) >> np.uint64(32)
        words = [(np.uint64(1) << ((bits >> np.uint64(12 * i)) & np.uint64(63)))
                 | (np.uint64(1) << ((bits >> np.uint64(12 * i + 6)) & np.uint64(63))) for i in range(_WORDS)]
        return block.astype(np.int64), np.stack(words, axis=1)

    @classmethod
    def of(cls, keys: DataFrame, n_keys: int) -> AddressFilter:
        """Built in Spark, block by block; about 16 bits a key up to ``MOST_BLOCKS``."""
        n_blocks = min(n_keys // 16 + 1, MOST_BLOCKS)
        names = [f"w{i}" for i in range(_WORDS)]

        def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                block, words = cls.spots(batch.column(0).to_numpy().view(np.uint64), n_blocks)
                yield pa.record_batch([block, *words.view(np.int64).T.copy()], ["block", *names])

        rows = (keys.select(F.xxhash64("address").alias("hash"))
                .mapInArrow(gather, ", ".join(f"{c} long" for c in ["block", *names]))
                .groupBy("block").agg(*(F.bit_or(c).alias(c) for c in names)).toPandas())
        blocks = np.zeros((n_blocks, _WORDS), np.uint64)
        blocks[rows["block"].to_numpy(np.int64)] = rows[names].to_numpy(np.int64).view(np.uint64)
        return cls(blocks)

    def holds(self, hashes: np.ndarray) -> np.ndarray:
        """Whether each key may be listed; never false for a listed one."""
        block, words = self.spots(hashes, len(self.blocks))
        return ((self.blocks[block] & words) == words).all(axis=1)


def _covering(host: Column, path: Column, shapes: list[tuple[int, int]]) -> Column:
    """All addresses of the listed ``shapes`` (host labels, path length) that cover a page."""
    shape = F.array(*(F.struct(F.lit(n).alias("labels"), F.lit(size).alias("size")) for n, size in shapes))
    labels = F.length(host) - F.length(F.replace(host, F.lit("."), F.lit(""))) + 1
    fits = F.filter(shape, lambda s: (s["labels"] <= labels) & (s["size"] <= F.length(path)))
    return F.transform(fits, lambda s: F.concat(F.call_function("substring_index", host, F.lit("."), -s["labels"]),
                                                F.substring(path, F.lit(1), s["size"])))


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to ``pages``, by their ``url``.

    ``rules`` has ``host``, ``path`` and ``verdict`` (``allow`` or ``block``).  Of the rules that cover a
    page, the one with the longest address counts; ``rule`` is this address.  Without any, ``rule`` is null and
    ``verdict`` is ``default``.  Of equal addresses with both verdicts, ``block`` counts.  Rules
    without a host are ignored, and a null path is empty.  Null urls and urls without ``://`` have neither
    host nor path.  Existing columns of the four names are replaced.  ``rules`` is read three times.

    Pages are shuffled with all their columns, so leave out wide ones.
    """
    name = F.translate(F.col("host"), ascii_uppercase, ascii_lowercase)
    listed = (rules.where("host != ''").select(name.alias("host"), F.coalesce("path", F.lit("")).alias("path"), "verdict")
              .groupBy(F.concat("host", "path").alias("address"), F.size(F.split("host", r"\.")).alias("labels"),
                       F.length("path").alias("size")).agg(F.max("verdict").alias("verdict")))
    shapes = listed.groupBy("labels", "size").count().collect()
    host, path = host_and_path("url")
    rest = F.struct(*(f"`{c}`" for c in pages.columns if c.lower() not in NEW))
    pages = pages.select(host.alias("host"), path.alias("path"), rest.alias("row"))
    if not shapes:
        return pages.select("row.*", "host", "path", F.lit(None).cast("string").alias("rule"),
                            F.lit(default).alias("verdict"))

    known = pages.sparkSession.sparkContext.broadcast(
        AddressFilter.of(listed, sum(r["count"] for r in shapes)).blocks)

    @F.arrow_udf("array<boolean>")
    def may_be_listed(hashes: pa.Array) -> pa.Array:
        asked = hashes.flatten().to_numpy(zero_copy_only=False).view(np.uint64)
        ends = np.cumsum(np.append(0, hashes.value_lengths().to_numpy(zero_copy_only=False)))
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(AddressFilter(known.value).holds(asked)))

    covering = _covering(F.col("host"), F.col("path"), sorted((r["labels"], r["size"]) for r in shapes))
    asking = pages.withColumn("asked", covering).withColumn(
        "maybe", may_be_listed(F.transform("asked", lambda a: F.xxhash64(a))))
    # Pages without a possible hit get a key that no page has, so that they stay spread.
    key = F.when(F.exists("maybe", lambda m: m), F.concat("host", "path")).otherwise(
        F.concat(F.lit("?"), F.xxhash64("host", "path", "row").cast("string")))
    asking = asking.select("host", "path", "row", key.alias("key"),
                           F.filter("asked", lambda a, i: F.get("maybe", i)).alias("hits"))
    best = (asking.where(F.size("hits") > 0).groupBy("key").agg(F.first("hits").alias("hits"))
            .select("key", F.explode("hits").alias("address")).join(listed, "address").groupBy("key")
            .agg(F.max(F.struct(F.length("address").alias("length"), "labels", "address", "verdict")).alias("best")))
    return asking.join(best, "key", "left").select(
        "row.*", "host", "path", F.col("best.address").alias("rule"),
        F.coalesce("best.verdict", F.lit(default)).alias("verdict"))

"""Availability checks: filter first, exact lookup and suggestions only when needed.

The registry keys and the filter always come from one snapshot of normalized
keys (``RegistryIndex``), so a filter miss is a definite "available" and the
exact lookup and prefix search run only for the rows the filter passes.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyspace.functions.sizing import DEFAULT_FPR, FilterParams, size_filter
from keyspace.functions.text import normalize
from keyspace.operators import membership, lookup
from keyspace.operators.registry import registry_dedup


# Per-key verdicts (key, flag and up to ten suggestions) up to this many keys
# are broadcast back to the check rows; beyond it the join is shuffled and
# adaptive execution splits skewed partitions.
BROADCAST_VERDICT_KEYS = 200_000


@dataclass
class RegistryIndex:
    """One snapshot of registry keys with the filter built from exactly those keys."""

    keys: DataFrame  # column ``key``, distinct, non-empty
    membership: membership.MembershipFilter

    @property
    def params(self) -> FilterParams:
        return self.membership.params

    def unpersist(self) -> None:
        """Free the cached frames of an index that ``index_keys`` built."""
        for frame in (self.keys, self.membership.words, self.membership.blocks):
            if frame is not None:
                frame.unpersist()


def index_keys(keys: DataFrame, fpr: float = DEFAULT_FPR, family: str = "seeded32",
               n: int | None = None) -> RegistryIndex:
    """Size and build the filter for a table of distinct keys (column ``key``).

    ``keys`` is persisted because it is counted, hashed and looked up.
    """
    keys = keys.select("key").persist(StorageLevel.MEMORY_AND_DISK)
    if n is None:
        n = keys.count()
    params = size_filter(n, fpr, family)
    filt = membership.build_filter(keys, "key", params)
    blocks = filt.blocks
    if blocks is not None:
        blocks = blocks.persist(StorageLevel.MEMORY_AND_DISK)
        words = membership.words_from_blocks(blocks)
    else:
        words = filt.words
    words = words.persist(StorageLevel.MEMORY_AND_DISK)
    return RegistryIndex(keys, membership.MembershipFilter(params, words, blocks))


def index_registry(taken: DataFrame, fpr: float = DEFAULT_FPR) -> RegistryIndex:
    """Index the normalized keys of a raw registry export."""
    return index_keys(registry_dedup(taken).select("key"), fpr)


def screen_keys(df: DataFrame, index: RegistryIndex, key: str = "key",
                strategy: str = "auto") -> DataFrame:
    """Add ``maybe_taken`` for an existing key column, from the filter alone."""
    return membership.might_contain(df, key, index.membership, "maybe_taken", strategy)


def screen(probes: DataFrame, index: RegistryIndex, text: str = "text",
           strategy: str = "auto") -> DataFrame:
    """Add ``key = norm(text)`` and ``maybe_taken`` from the filter alone."""
    return screen_keys(probes.withColumn("key", normalize(text)), index, "key", strategy)


def check_keys(df: DataFrame, index: RegistryIndex, key: str = "key", suggestions: int = 10,
               strategy: str = "auto", held: list[DataFrame] | None = None) -> DataFrame:
    """Add ``maybe_taken, taken, status, suggestions`` for an existing key column.

    ``status`` is ``available`` (filter miss), ``false_positive`` (filter hit,
    not registered) or ``taken``; ``suggestions`` are the first registry keys
    starting with the key, for rows the filter passes, and an empty list for
    available rows.  Null or empty keys get nulls throughout.  Cached frames are added
    to ``held``; a long-running caller frees them once the result is stored.
    """
    screened = screen_keys(df, index, key, strategy).persist(StorageLevel.MEMORY_AND_DISK)
    passed = lookup.distinct_keys(screened.where(F.col("maybe_taken")), key) \
        .persist(StorageLevel.MEMORY_AND_DISK)
    n_passed = passed.count()
    if held is not None:
        held += [screened, passed]
    taken = lookup.exact_membership(passed, index.keys, "_taken")
    sugg = lookup.prefix_suggestions(passed, index.keys, suggestions, n_passed)
    per_key = taken.join(sugg, "key").withColumnRenamed("key", "_pk")
    if n_passed <= BROADCAST_VERDICT_KEYS:
        # A third of the checks may ask for a few popular names; a broadcast
        # join back keeps those rows in their own tasks.
        per_key = F.broadcast(per_key)
    joined = screened.join(per_key, screened[key] == per_key["_pk"], "left")
    maybe = F.col("maybe_taken")
    is_taken = F.when(maybe, F.coalesce("_taken", F.lit(False))).when(~maybe, F.lit(False))
    status = (F.when(~maybe, F.lit("available"))
              .when(maybe & is_taken, F.lit("taken"))
              .when(maybe, F.lit("false_positive")))
    lists = (F.when(maybe, F.coalesce("suggestions", F.array().cast("array<string>")))
             .when(~maybe, F.array().cast("array<string>")))
    return (joined.withColumn("taken", is_taken)
            .withColumn("status", status)
            .withColumn("suggestions", lists)
            .drop("_pk", "_taken"))


def check_availability(probes: DataFrame, index: RegistryIndex, text: str = "text",
                       suggestions: int = 10, strategy: str = "auto",
                       held: list[DataFrame] | None = None) -> DataFrame:
    """Normalize ``text`` into ``key`` and give every probe row its verdict (``check_keys``)."""
    return check_keys(probes.withColumn("key", normalize(text)), index, "key", suggestions,
                      strategy, held)

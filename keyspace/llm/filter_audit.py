"""How filters that drop documents act together.

Filters in a row hide each other: what one drops, the next never sees.  The audit
tests every document against every filter once, counts documents by the set of
filters they fail, and works out from these counts what each filter would drop at each
place of every possible order.
"""

from __future__ import annotations

from itertools import permutations
from math import factorial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyspace.llm import byte_scan

# What fails a document, by one-letter name: SQL conditions on the measures of its text.
FILTERS = {
    "A": "words < 200",
    "B": "100 * distinct_words < 50 * words",
    "C": "100 * capitals > 2 * code_points",
    "D": "symbols > 0",
    "E": "is_copy",
}
COUNTS = ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley")


def with_copies_marked(docs: DataFrame) -> DataFrame:
    """Add ``is_copy``: whether a smaller ``doc_id`` has the same ``digest``.

    The smallest id of each digest is found by a combining aggregate, and joined by digest and
    id together, so that thousands of copies stay spread.  A null id is no copy.
    """
    first = docs.where("doc_id is not null").groupBy("digest").agg(F.min("doc_id").alias("doc_id"))
    joined = docs.join(first.withColumn("first", F.lit(True)), ["digest", "doc_id"], "left")
    return joined.withColumn("is_copy", F.col("doc_id").isNotNull() & F.col("first").isNull()).drop("first")


def filter_interactions(docs: DataFrame, labels: DataFrame, filters: dict[str, str] = FILTERS
                        ) -> DataFrame:
    """What each filter drops at each step of each order, for each source.

    ``docs`` has ``doc_id``, ``text`` and ``source``; ``labels`` has ``doc_id``, ``quality`` and
    ``toxic``; other columns are ignored.  One row for every ``part`` (a source; null counts as
    ''), ``filter_order`` and ``step`` (from 1), with the ``COUNTS`` of documents:

    * ``kept`` after the step, ``removed`` by it, and ``redundant``: failing its filter, but
      removed by earlier steps;
    * ``unique_fails``: failing this filter alone, in whatever order;
    * ``good_lost``, ``toxic_lost``: removed by the step, with quality 1, with toxic 1;
    * ``shapley``: removed by this filter, summed over all orders.

    Null text counts as empty.  Repeated rows count each; of repeated labels for one id, 1
    prevails; a document without label is neither good nor toxic.  Without documents there are
    no rows.  Up to six filters, as all their orders are reported.
    """
    if not 1 <= len(filters) <= 6:
        raise ValueError(f"one to six filters can be compared, got {len(filters)}")
    part = F.coalesce("source", F.lit("")).alias("part")
    seen = with_copies_marked(byte_scan.measure(docs.select("doc_id", "text", part)).checkpoint())
    marked = labels.where("doc_id is not null").groupBy("doc_id").agg(
        F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    failed = sum((F.when(F.expr(rule), 1 << i).otherwise(0) for i, rule in enumerate(filters.values())),
                 F.lit(0))
    cells = (seen.withColumn("failed", failed).join(marked, "doc_id", "left")
             .groupBy("part", "failed").agg(F.count(F.lit(1)).alias("docs"), F.count_if("good").alias("good"),
                                            F.count_if("toxic").alias("toxic")))
    return _by_order(cells, list(filters))


def _by_order(cells: DataFrame, names: list[str]) -> DataFrame:
    """Counts by step of each order, from counts by set of failed filters (``failed``, as bits)."""
    every = range(len(names))
    orders = [("".join(names[i] for i in order), step + 1, sum(1 << i for i in order[:step]), 1 << own)
              for order in permutations(every) for step, own in enumerate(order)]
    spots = sorted({(before, own) for *_, before, own in orders})
    spot = F.array(*(F.struct(F.lit(before).alias("before"), F.lit(own).alias("own")) for before, own in spots))
    failed, before, own = F.col("failed"), F.col("spot.before"), F.col("spot.own")
    fails, gone = failed.bitwiseAND(own) != 0, failed.bitwiseAND(before) != 0

    def total(which: Column, count: Column | str = "docs") -> Column:
        return F.sum(F.when(which, F.col(count) if isinstance(count, str) else count).otherwise(0))

    # Of all orders, a failed filter comes first among those that a document fails in one share.
    share = F.col("docs") * F.lit(factorial(len(names))) / F.bit_count("failed")
    counts = [total(~fails & ~gone), total(fails & ~gone), total(fails & gone), total(failed == own),
              total(fails & ~gone, "good"), total(fails & ~gone, "toxic"), total(fails, share.cast("long"))]
    by_spot = (cells.withColumn("spot", F.explode(spot))
               .groupBy("part", before.alias("before"), own.alias("own"))
               .agg(*(c.cast("long").alias(name) for c, name in zip(counts, COUNTS))))
    steps = cells.sparkSession.createDataFrame(orders, "filter_order string, step int, before int, own int")
    return by_spot.join(F.broadcast(steps), ["before", "own"]).select("part", "filter_order", "step", *COUNTS)

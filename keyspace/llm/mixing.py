"""Mixing of sources to target weights, by whole documents.

Each source gets a budget of words.  Which documents it spends the budget on is
decided by a threshold on a hash of the document, so documents need no sorting
and a later, larger budget keeps everything a smaller one took.  The threshold
is found from histograms: words are summed by source and hash bucket, and only
the bucket in which a budget runs out is split further.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"
_HASH_BITS = 60
_STEP_BITS = 12


def source_targets(sizes: DataFrame, weights: tuple[float, ...], most: float) -> DataFrame:
    """Share the words of all sources by weight: ``source``, ``source_size``, ``target``.

    Sources in code-point order, null last, take the ``weights`` in turn.  A
    target stops at ``most`` times the source's size; the excess is shared again.
    One row a source: the order over source names is the only global sort.
    """
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*map(F.lit, weights)), (turn % len(weights) + 1).cast("int"))
    sources = sizes.withColumn("weight", weight.cast("double")).checkpoint()
    full = F.lit(False)
    while True:
        left, weighing = sources.agg(
            F.sum(F.when(full, -(most - 1) * F.col("source_size")).otherwise(F.col("source_size"))),
            F.sum(F.when(~full, F.col("weight")))).first()
        share = (left or 0) / weighing if weighing else 0.0
        over = full | (F.col("weight") * share > most * F.col("source_size"))
        if not sources.where(over & ~full).limit(1).count():
            break
        full = F.col("weight") * share > most * F.col("source_size")
    target = F.when(full, most * F.col("source_size")).otherwise(F.col("weight") * share)
    return sources.select("source", "source_size", target.cast("double").alias("target"))


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), most: int = 3,
                seed: int = 17, tolerance: float = 0.002) -> DataFrame:
    """Say how many ``copies`` of each document the mix takes.

    ``docs`` has ``doc_id``, ``text`` and ``source``.  Adds ``size`` (words),
    ``source_size``, ``target`` and ``copies`` (0 to ``most``); columns of these
    names are replaced.  A source takes all its documents as often as they fit its
    target, and spends the rest on those below its hash threshold.  What a large
    document at the threshold leaves over is spent on smaller ones by the next,
    nested threshold, until less than ``tolerance`` of the target is left or no
    document fits.  Documents without words have size 0 and follow their hash.
    Equal rows share one hash and are taken or left together.
    """
    new = ["size", "source_size", "target", "copies"]
    docs = docs.select([c for c in docs.columns if c not in new])
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    place = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", "text"), 64 - _HASH_BITS)
    narrow = docs.select("source", size.alias("size"), place.alias("place")).checkpoint()
    sizes = narrow.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = source_targets(sizes, weights, most)
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size") + 1e-9))
    budgets = targets.withColumn("whole", F.coalesce(whole, F.lit(1)).cast("int")).withColumn(
        "left", F.greatest(F.lit(0.0), F.col("target") - F.col("whole") * F.col("source_size"))
    ).withColumn("rules", F.expr("cast(array() as array<struct<size: double, place: bigint>>)"))
    budgets = budgets.checkpoint()
    while True:
        found = _thresholds(_open_documents(narrow, budgets, tolerance, 1)).checkpoint()
        if found.isEmpty():
            break
        budgets = _with_rules(budgets, found)
    # What no document fits is closed by one that goes over, if that is nearer.
    closest = F.min(F.struct("size", "place", "left"))
    last = _open_documents(narrow, budgets, tolerance, 2).groupBy("source").agg(closest.alias("doc"))
    budgets = _with_rules(budgets, last.select(
        F.col("source").alias("name"), F.col("doc.size").alias("spent"),
        (F.col("doc.place") + 1).alias("threshold"), F.col("doc.size").cast("double").alias("most")))
    plan = budgets.select(F.col("source").alias("name"), "source_size", "target", "whole", "rules")
    return (docs.withColumns({"size": size, "place": place})
            .join(plan, F.col("source").eqNullSafe(F.col("name")))
            .withColumn("copies", F.col("whole") + _taken().cast("int"))
            .drop("name", "whole", "rules", "place"))


def _open_documents(docs: DataFrame, budgets: DataFrame, tolerance: float, times: float) -> DataFrame:
    """Documents not yet taken that are at most, or for ``times`` over 1 less than,
    ``times`` as large as what is left of their source's budget."""
    named = budgets.where(F.col("left") > tolerance * F.col("target")).select(
        F.col("source").alias("name"), "left", "rules")
    limit = F.col("left") * times
    fits = F.col("size") <= limit if times == 1 else F.col("size") < limit
    return docs.join(named, F.col("source").eqNullSafe(F.col("name"))).where(
        (F.col("size") > 0) & fits & ~_taken()).select("source", "size", "place", "left")


def _with_rules(budgets: DataFrame, found: DataFrame) -> DataFrame:
    """Add a threshold to each source in ``found``: it takes documents up to the size ``most``
    (by default, what was left) below it."""
    most = F.coalesce("most", "left") if "most" in found.columns else F.col("left")
    rule = F.struct(most.alias("size"), F.col("threshold").alias("place"))
    return budgets.join(found, F.col("source").eqNullSafe(F.col("name")), "left").select(
        *[c for c in budgets.columns if c not in ("left", "rules")],
        (F.col("left") - F.coalesce("spent", F.lit(0))).alias("left"),
        F.when(F.col("threshold").isNull(), F.col("rules"))
        .otherwise(F.concat("rules", F.array(rule))).alias("rules")).checkpoint()


def _taken():
    """Whether a document lies below one of its source's thresholds."""
    return F.exists("rules", lambda r: (F.col("size") <= r["size"]) & (F.col("place") < r["place"]))


def _thresholds(docs: DataFrame) -> DataFrame:
    """For each source (``name``) the largest hash ``threshold`` below which its
    documents fit the budget ``left``, and the words ``spent`` below it."""
    shift, done = _HASH_BITS, None
    spent = F.lit(0).cast("long")
    docs = docs.withColumn("spent", spent)
    while shift > 0:
        shift = max(0, shift - _STEP_BITS)
        bucket = F.shiftright("place", shift)
        sums = docs.groupBy("source", "left", "spent", bucket.alias("bucket")).agg(
            F.sum("size").alias("size"), F.count(F.lit(1)).alias("docs"))
        order = Window.partitionBy("source").orderBy("bucket")
        until = F.col("spent") + F.sum("size").over(order)
        edges = sums.withColumn("until", until).groupBy("source", "left", "spent").agg(
            F.max(F.when(F.col("until") <= F.col("left"), F.col("until"))).alias("fits"),
            F.min(F.when(F.col("until") > F.col("left"), F.struct("bucket", "docs"))).alias("edge"))
        edges = edges.select(
            F.col("source").alias("name"), F.col("left").alias("budget"),
            F.coalesce("fits", "spent").alias("below"), F.col("edge.bucket").alias("edge"),
            F.col("edge.docs").alias("docs")).checkpoint()
        split = edges.where(F.col("docs") > 1) if shift else edges.limit(0)
        ended = edges.where(F.coalesce(F.col("docs"), F.lit(0)) <= 1) if shift else edges
        rows = ended.select("name", F.col("below").alias("spent"), F.coalesce(
            F.shiftleft(F.col("edge"), shift), F.lit(1 << _HASH_BITS)).alias("threshold"))
        done = rows if done is None else done.union(rows)
        if split.isEmpty():
            break
        docs = docs.join(split, F.col("source").eqNullSafe(F.col("name")) & (
            F.shiftright("place", shift) == F.col("edge"))).select(
            "source", "size", "place", "left", F.col("below").alias("spent"))
    return done.where("spent > 0")

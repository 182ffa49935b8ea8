"""Bursts of events separated by quiet gaps (debounce), without hot-key skew.

A burst is a run of one entity's events, in a total order, where each event
follows the previous one by at most ``gap``; the event after a longer pause
starts a new burst.  An event *closes* its burst when the entity's next event
is more than ``gap`` later, or when there is none.

The obvious window ``partitionBy(entity).orderBy(ts)`` sends all events of
one entity to one task; a scripted session with a tenth of all rows would
then be one task.  Instead events are cut into time buckets of at least
``gap``: neighbours are found with windows over ``(entity, bucket)``, and the
neighbour across a bucket edge comes from a per-bucket aggregate (first or
last event of the adjacent bucket).  An empty adjacent bucket means the gap
exceeds the bucket width and so exceeds ``gap``.  Burst numbering uses
per-bucket counts and a running sum over one row per bucket.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

DEFAULT_BUCKET_US = 60 * 1_000_000


def epoch_micros(df: DataFrame, col: str) -> Column:
    """Microseconds since the epoch for a TIMESTAMP or TIMESTAMP_NTZ column."""
    dtype = df.schema[col].dataType
    if isinstance(dtype, T.TimestampNTZType):
        return F.expr(f"timestampdiff(MICROSECOND, TIMESTAMP_NTZ'1970-01-01 00:00:00', `{col}`)")
    return F.unix_micros(F.col(col))


def _order(order: list[Column | str]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in order]


def mark_bursts(df: DataFrame, by: str, ts: str, order: list[Column | str], gap_us: int,
                bucket_us: int | None = None) -> DataFrame:
    """Add ``_us`` (event time), ``is_start`` and ``is_close`` to every row.

    ``order`` is the total order of an entity's rows (it must begin with
    ``ts``); ``gap_us`` is the longest pause that continues a burst.
    """
    bucket_us = max(gap_us, bucket_us or DEFAULT_BUCKET_US)
    ev = df.withColumn("_us", epoch_micros(df, ts)) \
        .withColumn("_b", F.floor(F.col("_us") / F.lit(bucket_us)).cast("long"))
    w = Window.partitionBy(by, "_b").orderBy(*_order(order))
    ev = ev.withColumn("_next", F.lead("_us").over(w)).withColumn("_prev", F.lag("_us").over(w))
    edges = ev.groupBy(by, "_b").agg(F.min("_us").alias("_first"), F.max("_us").alias("_last"))
    nxt = edges.select(F.col(by).alias("_e1"), (F.col("_b") - 1).alias("_b1"),
                       F.col("_first").alias("_next_first"))
    prv = edges.select(F.col(by).alias("_e2"), (F.col("_b") + 1).alias("_b2"),
                       F.col("_last").alias("_prev_last"))
    ev = (ev.join(nxt, (ev[by] == nxt["_e1"]) & (ev["_b"] == nxt["_b1"]), "left")
          .join(prv, (ev[by] == prv["_e2"]) & (ev["_b"] == prv["_b2"]), "left"))
    nxt_us = F.coalesce("_next", "_next_first")
    prv_us = F.coalesce("_prev", "_prev_last")
    return (ev.withColumn("is_close", nxt_us.isNull() | (nxt_us - F.col("_us") > gap_us))
            .withColumn("is_start", prv_us.isNull() | (F.col("_us") - prv_us > gap_us))
            .drop("_next", "_prev", "_e1", "_b1", "_next_first", "_e2", "_b2", "_prev_last"))


def closing_events(df: DataFrame, by: str, ts: str, order: list[Column | str], gap_us: int,
                   bucket_us: int | None = None) -> DataFrame:
    """Rows of ``df`` that close a burst (the values a user paused on)."""
    marked = mark_bursts(df, by, ts, order, gap_us, bucket_us)
    return marked.where("is_close").drop("is_close", "is_start", "_us", "_b")


def _ordinal(marked: DataFrame, by: str, flag: str, order: list[Column]) -> DataFrame:
    """Rows with ``flag`` set, numbered 1.. within each entity in burst order."""
    rows = marked.where(F.col(flag))
    per_bucket = rows.groupBy(by, "_b").agg(F.count(F.lit(1)).alias("_n"))
    run = Window.partitionBy(by).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_bucket.withColumn("_off", F.coalesce(F.sum("_n").over(run), F.lit(0))) \
        .select(F.col(by).alias("_eo"), F.col("_b").alias("_bo"), "_off")
    local = F.row_number().over(Window.partitionBy(by, "_b").orderBy(*order))
    rows = rows.withColumn("_local", local)
    joined = rows.join(offsets, (rows[by] == offsets["_eo"]) & (rows["_b"] == offsets["_bo"]))
    return joined.withColumn("_ord", F.col("_off") + F.col("_local")) \
        .drop("_eo", "_bo", "_off", "_local")


def _row_index(marked: DataFrame, by: str, order: list[Column]) -> DataFrame:
    """Every row numbered 1.. within its entity, via per-bucket offsets."""
    per_bucket = marked.groupBy(by, "_b").agg(F.count(F.lit(1)).alias("_n"))
    run = Window.partitionBy(by).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_bucket.withColumn("_off", F.coalesce(F.sum("_n").over(run), F.lit(0))) \
        .select(F.col(by).alias("_eo"), F.col("_b").alias("_bo"), "_off")
    local = F.row_number().over(Window.partitionBy(by, "_b").orderBy(*order))
    rows = marked.withColumn("_local", local)
    joined = rows.join(offsets, (rows[by] == offsets["_eo"]) & (rows["_b"] == offsets["_bo"]))
    return joined.withColumn("_idx", F.col("_off") + F.col("_local")) \
        .drop("_eo", "_bo", "_off", "_local")


def burst_summary(df: DataFrame, by: str, ts: str, order: list[Column | str], gap_us: int,
                  bucket_us: int | None = None) -> DataFrame:
    """One row per burst: the closing row's columns plus ``started_at`` and ``events``.

    The k-th burst start of an entity pairs with its k-th burst close; the
    number of events is the difference of their row indexes plus one.
    """
    order_cols = _order(order)
    marked = _row_index(mark_bursts(df, by, ts, order, gap_us, bucket_us), by, order_cols)
    starts = _ordinal(marked, by, "is_start", order_cols) \
        .select(F.col(by).alias("_es"), "_ord", F.col(ts).alias("started_at"),
                F.col("_idx").alias("_start_idx"))
    closes = _ordinal(marked, by, "is_close", order_cols)
    joined = closes.join(starts, (closes[by] == starts["_es"]) & (closes["_ord"] == starts["_ord"]))
    return (joined.withColumn("events", (F.col("_idx") - F.col("_start_idx") + 1).cast("long"))
            .drop("_es", "_ord", "_start_idx", "_idx", "is_close", "is_start", "_us", "_b"))

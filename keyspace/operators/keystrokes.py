"""Keystroke log operators: clean events, lateness, debounce and settled names.

Rows with the same ``event_id`` are deliveries of one event.  Every operator
here first reduces deliveries to one row per event with a plain aggregation,
which Spark combines map-side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from keyspace.functions.text import normalize, usable_key
from keyspace.functions.timeutil import utc_date
from keyspace.operators.bursts import closing_events, epoch_micros

DEBOUNCE_US = 300_000
LATE_AFTER_US = 10 * 60 * 1_000_000


def clean_events(keystrokes: DataFrame) -> DataFrame:
    """One row per event, with the values of its first delivery, its copy count and
    lateness flag.  Later deliveries change nothing, even where they differ."""
    first = F.min(F.struct("received_at", "session_id", "ts", "text"))
    ev = (keystrokes.groupBy("event_id").agg(first.alias("_f"), F.count(F.lit(1)).alias("copies"))
          .select("_f.session_id", "event_id", "_f.ts", "_f.text", "_f.received_at", "copies"))
    delay = F.unix_micros("received_at") - F.unix_micros("ts")
    return ev.withColumn("late", delay > LATE_AFTER_US)


def late_events(events: DataFrame, *more: str) -> DataFrame:
    """Events marked ``late``, with the delay between typing and arrival, and ``more`` columns."""
    delay_ms = F.floor((F.unix_micros("received_at") - F.unix_micros("ts")) / 1000).cast("long")
    return (events.where("late")
            .select("session_id", "event_id", "ts", "text", "received_at",
                    delay_ms.alias("delay_ms"), *more))


def debounce(events: DataFrame, gap_us: int = DEBOUNCE_US, by: str = "session_id",
             ts: str = "ts", tie: str = "event_id") -> DataFrame:
    """Values a user paused on: events whose next event is more than ``gap_us`` later.

    ``events`` holds one row per event; rows with null text are ignored.
    Exactly ``gap_us`` continues a burst.
    """
    typed = events.where(F.col("text").isNotNull()).select(by, tie, ts, "text")
    return closing_events(typed, by, ts, [ts, tie], gap_us)


def debounce_savings(events: DataFrame, settled: DataFrame) -> DataFrame:
    """Per UTC day with any event: typed events, settled values and the share saved.

    ``events`` counts the day's events with text; the share is null on a day
    whose events all lack text.
    """
    typed = (events.groupBy(utc_date("ts").alias("day"))
             .agg(F.count_if(F.col("text").isNotNull()).alias("events")))
    kept = settled.groupBy(utc_date("ts").alias("day")).agg(F.count(F.lit(1)).alias("settled"))
    out = typed.join(kept, "day", "left").fillna(0, ["settled"])
    share = 1 - F.try_divide(F.col("settled").cast("double"), F.col("events"))
    return out.select("day", "events", F.col("settled").cast("long").alias("settled"),
                      share.alias("saved_share"))


def settled_key_counts(settled: DataFrame) -> DataFrame:
    """Per normalized settled key: distinct sessions and settle count."""
    keyed = settled.select("session_id", normalize("text").alias("key")).where(usable_key("key"))
    per_session = keyed.groupBy("key", "session_id").agg(F.count(F.lit(1)).alias("n"))
    return per_session.groupBy("key").agg(F.count(F.lit(1)).alias("sessions"),
                                          F.sum("n").cast("long").alias("settles"))


def most_tried(settled: DataFrame, n: int = 100) -> DataFrame:
    """The ``n`` keys most sessions settle on, ties by key ascending."""
    counts = settled_key_counts(settled)
    top = counts.orderBy(F.col("sessions").desc(), F.col("key")).limit(n)
    rank = F.row_number().over(Window.orderBy(F.col("sessions").desc(), F.col("key")))
    return top.select(rank.cast("int").alias("rank"), "key", "sessions", "settles")


def arrival_lag_quantiles(events: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per UTC day: events and approximate 0.5 / 0.99 / 0.999 quantiles of arrival lag (ms).

    ``percentile_approx`` keeps a bounded sketch per day and merges sketches
    map-side, so a day never gathers its lags in one place.
    """
    lag = ((epoch_micros(events, "received_at") - epoch_micros(events, "ts")) / 1000.0)
    q = F.percentile_approx(lag, [0.5, 0.99, 0.999], accuracy)
    return (events.groupBy(utc_date("ts").alias("day"))
            .agg(F.count(F.lit(1)).alias("events"), q.alias("_q"))
            .select("day", "events", F.col("_q")[0].cast("double").alias("p50_ms"),
                    F.col("_q")[1].cast("double").alias("p99_ms"),
                    F.col("_q")[2].cast("double").alias("p999_ms")))


def search_outcomes(tries: DataFrame) -> DataFrame:
    """Per session, how its search for a free name went.

    ``tries`` holds ``session_id, event_id, ts, key, taken``.  The place of the first
    free try is counted with a second aggregation, so no session is sorted in one task.
    """
    at = F.struct("ts", "event_id", "key")
    sessions = tries.groupBy("session_id").agg(
        F.count(F.lit(1)).alias("tries"), F.count_if("taken").alias("taken_tries"),
        F.min("ts").alias("_start"), F.min(F.when(~F.col("taken"), at)).alias("_free"),
        F.max_by(~F.col("taken"), F.struct("ts", "event_id")).alias("ended_free"))
    upto = (tries.join(sessions.select("session_id", "_free"), "session_id").where(at <= F.col("_free"))
            .groupBy("session_id").agg(F.count(F.lit(1)).alias("tries_to_free")))
    waited = F.unix_micros("_free.ts") - F.unix_micros("_start")
    return sessions.join(upto, "session_id", "left").select(
        "session_id", "tries", "taken_tries", F.col("_free.key").alias("first_free_key"),
        "tries_to_free", F.floor(waited / 1000).cast("long").alias("ms_to_free"), "ended_free")

"""Jobs over the signup form's keystroke log and the shared event log."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyspace.functions.text import normalize, usable_key
from keyspace.functions.timeutil import utc_date
from keyspace.operators import keystrokes as ks
from keyspace.operators.bursts import burst_summary
from keyspace.operators.sampling import weighted_sample
from keyspace.plans.registry import registry
from keyspace.session import run_folder
from keyspace.sources.tables import read_table

# A pause longer than this ends a burst of the shared event log.
EVENT_GAP_US = 3600 * 1_000_000
TOP_NAMES = 100
REVIEWED_NAMES = 1_000
# Keys that the sketch of frequent names tracks at most; the error of a count is a few
# millionths of all counted sessions.
SKETCH_KEYS = 1_000_000


# Equivalent DuckDB statements of the jobs below, over tables registered
# under their own names.  Days and delays come from epoch microseconds, so
# they do not depend on a time zone setting.
CLEAN_EVENTS_SQL = """
SELECT arg_min(session_id, received_at) AS session_id, event_id, arg_min(ts, received_at) AS ts,
       arg_min_null(text, received_at) AS text, min(received_at) AS received_at, count(*) AS copies,
       epoch_us(min(received_at)) - epoch_us(arg_min(ts, received_at)) > 600000000 AS late
FROM keystrokes GROUP BY event_id
"""

KEYSTROKE_INTAKE_SQL = CLEAN_EVENTS_SQL

LATE_KEYSTROKES_SQL = f"""
SELECT session_id, event_id, ts, text, received_at,
       (epoch_us(received_at) - epoch_us(ts)) // 1000 AS delay_ms
FROM ({CLEAN_EVENTS_SQL}) WHERE late
"""

KEYSTROKE_DEBOUNCE_SQL = f"""
SELECT session_id, event_id, ts, text FROM (
  SELECT *, lead(ts) OVER (PARTITION BY session_id ORDER BY ts, event_id) AS nxt
  FROM ({CLEAN_EVENTS_SQL}) WHERE text IS NOT NULL)
WHERE nxt IS NULL OR epoch_us(nxt) - epoch_us(ts) > 300000
"""

DEBOUNCE_SAVINGS_SQL = f"""
WITH typed AS (
  SELECT DATE '1970-01-01' + CAST(epoch_us(ts) // 86400000000 AS INTEGER) AS day,
         count(*) FILTER (WHERE text IS NOT NULL) AS events
  FROM ({CLEAN_EVENTS_SQL}) GROUP BY 1),
settled AS (
  SELECT DATE '1970-01-01' + CAST(epoch_us(ts) // 86400000000 AS INTEGER) AS day, count(*) AS settled
  FROM ({KEYSTROKE_DEBOUNCE_SQL}) GROUP BY 1)
SELECT t.day, t.events, coalesce(s.settled, 0) AS settled,
       1 - coalesce(s.settled, 0) / nullif(t.events, 0) AS saved_share
FROM typed t LEFT JOIN settled s ON t.day = s.day
"""

EVENT_BURSTS_SHARED_SQL = """
WITH ev AS (SELECT DISTINCT * FROM events WHERE user_id IS NOT NULL AND ts IS NOT NULL),
ordered AS (
  SELECT *, lag(ts) OVER w AS prv,
         row_number() OVER w AS rn
  FROM ev WINDOW w AS (PARTITION BY user_id ORDER BY ts, event_id, event_type NULLS FIRST,
                                         value NULLS FIRST, props NULLS FIRST)),
marked AS (
  SELECT *, sum(CASE WHEN prv IS NULL OR epoch_us(ts) - epoch_us(prv) > 3600000000 THEN 1 ELSE 0 END)
            OVER (PARTITION BY user_id ORDER BY rn) AS burst
  FROM ordered)
SELECT user_id, arg_max(event_id, rn) AS event_id, max(ts) AS ts,
       arg_max_null(event_type, rn) AS event_type, min(ts) AS started_at, count(*) AS events
FROM marked GROUP BY user_id, burst
"""


def events(spark: SparkSession, folder: str) -> DataFrame:
    """One row per keystroke event, with first arrival, copies and lateness."""
    return ks.clean_events(read_table(spark, folder, "keystrokes"))


def keystroke_intake(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Land the clean events as a table and return them read back."""
    out = out or f"{run_folder(spark, 'keystroke-intake')}/events"
    events(spark, folder).write.mode("overwrite").option("compression", "zstd").parquet(out)
    return spark.read.parquet(out).select("session_id", "event_id", "ts", "text", "received_at",
                                          "copies", "late")


def settled(spark: SparkSession, folder: str) -> DataFrame:
    return ks.debounce(events(spark, folder))


def keystroke_debounce(spark: SparkSession, folder: str) -> DataFrame:
    return settled(spark, folder).select("session_id", "event_id", "ts", "text")


def late_keystrokes(spark: SparkSession, folder: str) -> DataFrame:
    return ks.late_events(events(spark, folder))


def debounce_savings(spark: SparkSession, folder: str) -> DataFrame:
    ev = events(spark, folder).persist(StorageLevel.MEMORY_AND_DISK)
    return ks.debounce_savings(ev, ks.debounce(ev))


def most_tried_names(spark: SparkSession, folder: str) -> DataFrame:
    return ks.most_tried(settled(spark, folder), TOP_NAMES)


def approx_top_tried_names(spark: SparkSession, folder: str) -> DataFrame:
    """Top keys by estimated distinct sessions, from one mergeable sketch of frequent keys.

    Each session counts once per key; the sketch keeps at most ``SKETCH_KEYS`` keys,
    however many names are tried.
    """
    keyed = settled(spark, folder).select("session_id", normalize("text").alias("key")) \
        .where(usable_key("key")).distinct()
    top = keyed.agg(F.expr(f"approx_top_k(key, {TOP_NAMES}, {SKETCH_KEYS})").alias("top"))
    return top.select(F.inline("top").alias("key", "sessions_estimate")) \
        .select("key", F.col("sessions_estimate").cast("double"))


def arrival_lag_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return ks.arrival_lag_quantiles(events(spark, folder))


def event_bursts_shared(spark: SparkSession, folder: str) -> DataFrame:
    """Each user's bursts in the shared event log, split by pauses over one hour."""
    ev = read_table(spark, folder, "events") \
        .where(F.col("user_id").isNotNull() & F.col("ts").isNotNull()).distinct()
    order = ["ts", "event_id", F.col("event_type").asc_nulls_first(),
             F.col("value").asc_nulls_first(), F.col("props").asc_nulls_first()]
    bursts = burst_summary(ev, "user_id", "ts", order, EVENT_GAP_US, 24 * 3600 * 1_000_000)
    return bursts.select("user_id", "event_id", "ts", "event_type", "started_at", "events")


def late_event_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Per UTC day, what leaving late events out does to the settled values.

    ``settled_all`` debounces every event, ``settled_live`` only those on time
    (what the live check sees); ``missed`` are settled values of the full log
    the live check never sees, ``extra`` are live values that a late event
    would have continued.  It tells how costly the lateness limit is.
    """
    ev = events(spark, folder).persist(StorageLevel.MEMORY_AND_DISK)
    full = ks.debounce(ev).select("event_id", "ts").withColumn("_all", F.lit(True))
    live = ks.debounce(ev.where(~F.col("late"))).select("event_id", "ts") \
        .withColumn("_live", F.lit(True))
    both = full.join(live, ["event_id", "ts"], "full")
    return (both.groupBy(utc_date("ts").alias("day"))
            .agg(F.count_if(F.col("_all")).alias("settled_all"),
                 F.count_if(F.col("_live")).alias("settled_live"),
                 F.count_if(F.col("_all") & F.col("_live").isNull()).alias("missed"),
                 F.count_if(F.col("_live") & F.col("_all").isNull()).alias("extra")))


def session_name_search(spark: SparkSession, folder: str) -> DataFrame:
    """Names each signup session tried, how many were taken, and the way to its first free one."""
    tried = settled(spark, folder).select("session_id", "event_id", "ts", normalize("text").alias("key")) \
        .where(usable_key("key"))
    held = registry(spark, folder).select("key", F.lit(True).alias("_held"))
    tries = tried.join(held, "key", "left").withColumn("taken", F.coalesce("_held", F.lit(False)))
    return ks.search_outcomes(tries.drop("_held").persist(StorageLevel.MEMORY_AND_DISK))


def weighted_name_review(spark: SparkSession, folder: str) -> DataFrame:
    """A repeatable sample of tried names for review; names that more sessions try are likelier."""
    tried = ks.settled_key_counts(settled(spark, folder)).select("key", "sessions")
    return weighted_sample(tried, "key", "sessions", REVIEWED_NAMES)

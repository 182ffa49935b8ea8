"""Streaming jobs over the input tables, each run to the end of its input.

Every job streams its table from ``folder`` into a fresh run folder under the
shared checkpoint folder and returns the stored output read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from keyspace.plans.availability import RegistryIndex, index_keys
from keyspace.plans.registry import registry
from keyspace.session import run_folder
from keyspace.sources import index_store
from keyspace.sources.tables import table_path
from keyspace.streaming import contested
from keyspace.streaming import keystrokes as live
from keyspace.streaming import probes as probe_stream
from keyspace.streaming import registry as reg_stream


# Equivalent DuckDB statement: the batch debounce over events that are not late.
KEYSTROKE_DEBOUNCE_STREAM_SQL = """
WITH ev AS (
  SELECT arg_min(session_id, received_at) AS session_id, event_id, arg_min(ts, received_at) AS ts,
         arg_min_null(text, received_at) AS text, min(received_at) AS received_at
  FROM keystrokes GROUP BY event_id
  HAVING epoch_us(min(received_at)) - epoch_us(arg_min(ts, received_at)) <= 600000000)
SELECT session_id, event_id, ts, text FROM (
  SELECT *, lead(ts) OVER (PARTITION BY session_id ORDER BY ts, event_id) AS nxt
  FROM ev WHERE text IS NOT NULL)
WHERE nxt IS NULL OR epoch_us(nxt) - epoch_us(ts) > 300000
"""


def registry_snapshot(spark: SparkSession, folder: str, out: str) -> RegistryIndex:
    """R and F of one run: built from ``taken_names`` at its first start and stored with it,
    so that a restart answers from the same snapshot."""
    stored = f"{out}/index"
    if index_store.read_meta_if_stored(spark, f"{stored}/meta") is None:
        built = index_keys(registry(spark, folder).select("key"))
        built.keys.write.mode("overwrite").parquet(f"{stored}/keys")
        index_store.write_filter(spark, built.membership, stored, export_bytes=False)
        built.unpersist()
    keys = spark.read.schema("key string").parquet(f"{stored}/keys")
    return RegistryIndex(keys, index_store.read_filter(spark, stored))


def keystroke_debounce_stream(spark: SparkSession, folder: str, out: str | None = None
                              ) -> DataFrame:
    out = out or run_folder(spark, "debounce-stream")
    return live.debounce_stream(spark, table_path(folder, "keystrokes"), out)


def keystroke_availability_stream(spark: SparkSession, folder: str, out: str | None = None
                                  ) -> DataFrame:
    out = out or run_folder(spark, "keystroke-check")
    index = registry_snapshot(spark, folder, out)
    live.availability_stream(spark, table_path(folder, "keystrokes"), out, index)
    return live.read_verdicts(spark, out, index)


def hourly_check_status_stream(spark: SparkSession, folder: str, out: str | None = None
                               ) -> DataFrame:
    out = out or run_folder(spark, "hourly-status")
    index = registry_snapshot(spark, folder, out)
    live.availability_stream(spark, table_path(folder, "keystrokes"), out, index)
    return live.read_hourly(spark, out, index)


def contested_free_names(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Checks that called a name free which someone else typed within the next day."""
    out = out or run_folder(spark, "contested")
    return contested.run_contested(spark, table_path(folder, "probes"), table_path(folder, "keystrokes"),
                                   registry_snapshot(spark, folder, out).keys, out)


def probe_stream_check(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    out = out or run_folder(spark, "probe-stream")
    return probe_stream.probe_stream(spark, table_path(folder, "probes"), out,
                                     registry_snapshot(spark, folder, out))


def registry_stream_upsert(spark: SparkSession, folder: str, out: str | None = None
                           ) -> DataFrame:
    out = out or run_folder(spark, "registry-stream")
    reg_stream.registry_stream(spark, table_path(folder, "taken_names"), out)
    return reg_stream.read_registry(spark, out)

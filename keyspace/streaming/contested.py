"""Checks that called a name free although someone else went for it within a day.

Two streams meet.  One stores every check of a free name.  The other is the live
keystroke stream, whose settled values come in order of time, batch by batch: with each batch,
waiting checks get their earliest rival.  A check waits until it has one or its day has passed, and
a settled name until the checks have moved past it; only these wait in storage.  What is still
undecided at the end of the input is answered by the reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keyspace.functions.text import normalize, usable_key
from keyspace.sources.tables import PROBES
from keyspace.streaming.common import batch_writer, file_stream, run_available
from keyspace.streaming.keystrokes import open_values, run_settling

HOUR_US = 3_600_000_000
WITHIN_US = 24 * HOUR_US
RIVAL = "rival struct<us: bigint, event_id: bigint, session_id: bigint>"
# A check has a probe_id, a settled name a rival; ``us`` is the time of either.
ROWS = f"key string, us long, probe_id long, {RIVAL}"
OUTPUT = ("probe_id", "key", "requested_at", "rival_session_id", "rival_event_id", "rival_ts")


def with_next_rival(rows: DataFrame, within_us: int = WITHIN_US) -> DataFrame:
    """The checks among ``rows`` with their earliest later ``rival`` of the same name, or null.

    A name asked or typed all day is split by hours: a check finds its rival in its own hour or
    takes the first of the later hours, which is kept once for each hour.
    """
    hourly = rows.withColumn("hour", F.floor(F.col("us") / HOUR_US))
    later = Window.partitionBy("key", "hour").orderBy(-F.col("us")).rangeBetween(Window.unboundedPreceding, -1)
    checks = hourly.withColumn("rival", F.min("rival").over(later)).where("probe_id is not null")
    hours = hourly.groupBy("key", "hour").agg(F.min("rival").alias("first"))
    next_hours = Window.partitionBy("key").orderBy(F.desc("hour")).rowsBetween(Window.unboundedPreceding, -1)
    found = checks.join(hours.withColumn("next", F.min("first").over(next_hours)), ["key", "hour"])
    rival = F.coalesce("rival", "next")
    return found.select("key", "us", "probe_id", F.when(rival["us"] - F.col("us") <= within_us, rival).alias("rival"))


def _as_rivals(settled: DataFrame) -> DataFrame:
    us = F.unix_micros("ts").alias("us")
    rival = F.struct(us, "event_id", "session_id").cast(RIVAL.split(" ", 1)[1]).alias("rival")
    return settled.select(normalize("text").alias("key"), us, F.lit(None).cast("long").alias("probe_id"), rival) \
        .where(usable_key("key"))


def _stored(spark: SparkSession, path: str, schema: str = ROWS) -> DataFrame:
    return spark.read.schema(f"{schema}, batch_id int").parquet(path)


def _undecided(spark: SparkSession, folder: str, batch_id: int) -> tuple[DataFrame, int]:
    """What waited after a batch of keystrokes, with all checks stored since; and the newest batch of checks."""
    checks = _stored(spark, f"{folder}/checks")
    newest = checks.agg(F.max("batch_id")).first()[0]
    newest = -1 if newest is None else newest
    if batch_id < 0:
        return checks.drop("batch_id"), newest
    taken = spark.read.schema("checks int").parquet(f"{folder}/taken/batch_id={batch_id}").first()["checks"]
    new = checks.where((F.col("batch_id") > taken) & (F.col("batch_id") <= newest)).drop("batch_id")
    return spark.read.schema(ROWS).parquet(f"{folder}/waiting/batch_id={batch_id}").unionByName(new), newest


def match_batch(folder: str):
    """Function of ``(settled, batch_id)`` that appends the checks which now have a rival."""
    def match(settled: DataFrame, batch_id: int) -> None:
        spark = settled.sparkSession
        waiting, newest = _undecided(spark, folder, batch_id - 1)
        rows = waiting.unionByName(_as_rivals(settled)).persist()
        answered = f"{folder}/answered/batch_id={batch_id}"
        with_next_rival(rows).write.mode("overwrite").parquet(answered)
        checks = spark.read.schema(ROWS).parquet(answered)
        # Later values are not older than these, later checks not older than the stored ones.
        settled_to = rows.agg(F.max("rival.us")).first()[0] or 0
        asked_to = _stored(spark, f"{folder}/checks").where(F.col("batch_id") <= newest).agg(F.max("us")).first()[0] or 0
        open_checks = checks.where(F.col("rival").isNull() & (F.col("us") + WITHIN_US >= settled_to))
        open_checks.unionByName(rows.where(F.col("rival.us") > asked_to)).write.mode("overwrite").parquet(
            f"{folder}/waiting/batch_id={batch_id}")
        rows.unpersist()
        spark.createDataFrame([(newest,)], "checks int").coalesce(1).write.mode("overwrite").parquet(
            f"{folder}/taken/batch_id={batch_id}")

    return match


def run_contested(spark: SparkSession, probes: str, keystrokes: str, registry: DataFrame, folder: str,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Process what both tables hold beyond the checkpoints in ``folder``; return all contested checks."""
    def free_checks(batch: DataFrame, held: list[DataFrame]) -> DataFrame:
        keyed = batch.withColumn("key", normalize("text")).where(usable_key("key"))
        return keyed.join(registry.select("key"), "key", "left_anti").select(
            "key", F.unix_micros("requested_at").alias("us"), "probe_id", F.lit(None).cast(RIVAL.split(" ", 1)[1]).alias("rival"))

    source = file_stream(spark, probes, PROBES, max_files_per_trigger)
    run_available(source.writeStream.foreachBatch(batch_writer(f"{folder}/checks", free_checks))
                  .option("checkpointLocation", f"{folder}/checkpoints/checks"))
    run_settling(spark, keystrokes, folder, max_files_per_trigger, match_batch(folder))
    return read_contested(spark, folder)


def read_contested(spark: SparkSession, folder: str) -> DataFrame:
    """All checks with a rival; for those still waiting, as far as the keystrokes go."""
    last = spark.read.parquet(f"{folder}/taken").agg(F.max("batch_id")).first()[0]
    waiting = with_next_rival(_undecided(spark, folder, last)[0].unionByName(_as_rivals(open_values(spark, folder))))
    found = _stored(spark, f"{folder}/answered").drop("batch_id").unionByName(waiting).where("rival is not null")
    return found.select("probe_id", "key", F.timestamp_micros("us").alias("requested_at"),
                        F.col("rival.session_id").alias("rival_session_id"),
                        F.col("rival.event_id").alias("rival_event_id"), F.timestamp_micros("rival.us").alias("rival_ts"))

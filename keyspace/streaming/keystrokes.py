"""Live keystroke processing with Structured Streaming.

The keystroke log arrives in the order of the server's clock, ``received_at``.
An event is all deliveries of one ``event_id`` and has the values of its first
delivery; it is late when that came more than ten minutes after it was typed.
Late events go to a quarantine table: they neither close nor extend a burst.

The first delivery of every event is stored by the hour in which it was typed, and a
batch looks its events up in their hours, so a repeat is known however much later it comes.
Nothing else has to be remembered: the stream keeps no state that grows with the log.

Progress is the newest ``received_at`` of the log, never a client's clock: an
on-time event still to come was typed at most ten minutes before it.  An older
event has seen its successor or never will, and is decided.  The others are
stored as the open events that the next micro-batch starts from; one stamped in
the future stays open until the server's clock passes it.  Files may come 15 minutes out of
order; what a later one brings for a time that is decided goes to the quarantine table too.

Nothing closes the stream.  Readers add the values on which open bursts stand at
present, and a later run goes on from the same checkpoint.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keyspace.functions.text import normalize
from keyspace.operators.keystrokes import LATE_AFTER_US, clean_events, debounce, late_events
from keyspace.plans.availability import RegistryIndex, check_keys
from keyspace.sources.tables import KEYSTROKES
from keyspace.streaming.common import file_stream, read_batches, run_available

DEBOUNCE_US = 300_000
# Files may reach the log this much out of order.
DISORDER_US = 15 * 60 * 1_000_000

SETTLED_SCHEMA = T.StructType([
    T.StructField("session_id", T.LongType()),
    T.StructField("event_id", T.LongType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("text", T.StringType()),
])
# Why an event is left out: it arrived ``late``, or its file came ``out_of_order``.
REASON = T.StructField("reason", T.StringType())
LATE_SCHEMA = T.StructType(KEYSTROKES.fields + [T.StructField("delay_ms", T.LongType()), REASON])
SEEN_SCHEMA = T.StructType(KEYSTROKES.fields + [
    REASON, T.StructField("hour", T.IntegerType()), T.StructField("batch_id", T.IntegerType())])
VERDICT_SCHEMA = T.StructType(SETTLED_SCHEMA.fields + [
    T.StructField("key", T.StringType()),
    T.StructField("maybe_taken", T.BooleanType()),
    T.StructField("taken", T.BooleanType()),
    T.StructField("status", T.StringType()),
    T.StructField("suggestions", T.ArrayType(T.StringType())),
])
HOURLY_SCHEMA = T.StructType([
    T.StructField("window_start", T.TimestampType()),
    T.StructField("status", T.StringType()),
    T.StructField("checks", T.LongType()),
])


def _seen(spark: SparkSession, folder: str, hours: list[int], batches: F.Column) -> DataFrame:
    """Stored first deliveries of events typed in some ``hours``."""
    rows = spark.read.schema(SEEN_SCHEMA).option("basePath", f"{folder}/seen")
    try:
        return rows.parquet(f"{folder}/seen/hour={{{','.join(map(str, hours))}}}").where(batches)
    except AnalysisException as exc:
        if exc.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], SEEN_SCHEMA)


def _reached(spark: SparkSession, folder: str, batch_id: int) -> int | None:
    """Newest arrival, in microseconds, up to a finished batch."""
    if batch_id < 0:
        return None
    return spark.read.schema("us long").parquet(f"{folder}/reached/batch_id={batch_id}").first()["us"]


def _decided(reached: int | None, gap_us: int = DEBOUNCE_US) -> F.Column:
    """Whether no later on-time event can come within ``gap_us`` of an event."""
    if reached is None:
        return F.lit(False)
    return F.col("ts") < F.timestamp_micros(F.lit(reached - DISORDER_US - LATE_AFTER_US - gap_us))


def settle_batch(folder: str, publish: Callable[[DataFrame, int], None] | None = None
                 ) -> Callable[[DataFrame, int], None]:
    """``foreachBatch`` function that decides all events no later one can change.

    It stores the batch's new events, those of them that come too late, the typed events it had to
    look at and the settled values among them in partitions of its own, and its progress last; a
    repeated batch starts from the same predecessor and replaces them.  ``publish`` is given the
    settled values.
    """

    def process(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        before = _reached(spark, folder, batch_id - 1)
        hour = F.floor(F.unix_seconds("ts") / 3600).cast("int")
        batch = batch.where("event_id is not null")
        hours = batch.groupBy(hour.alias("hour")).agg(F.max(F.unix_micros("received_at")).alias("us")).collect()
        reached = max((us for us in (before, *(r["us"] for r in hours)) if us is not None), default=None)
        typed_hours = [r["hour"] for r in hours if r["hour"] is not None] or [0]

        known = _seen(spark, folder, typed_hours, F.col("batch_id") < batch_id).select("event_id")
        late = F.unix_micros("received_at") - F.unix_micros("ts") > LATE_AFTER_US
        reason = F.when(late, "late").when(_decided(before, 0), "out_of_order")
        (clean_events(batch).join(known, "event_id", "left_anti").withColumns(
            {"reason": reason, "hour": F.coalesce(hour, F.lit(0)), "batch_id": F.lit(batch_id)})
         .select(SEEN_SCHEMA.names).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("hour", "batch_id").parquet(f"{folder}/seen"))
        new = _seen(spark, folder, typed_hours, F.col("batch_id") == batch_id)
        late_events(new.withColumn("late", F.col("reason").isNotNull()), "reason").select(LATE_SCHEMA.names) \
            .write.mode("overwrite").parquet(f"{folder}/late/batch_id={batch_id}")

        typed = new.where("reason is null and text is not null").select(KEYSTROKES.names)
        if before is not None:
            typed = read_open(spark, folder, batch_id - 1).unionByName(typed)
        typed.write.mode("overwrite").parquet(f"{folder}/typed/batch_id={batch_id}")
        typed = spark.read.schema(KEYSTROKES).parquet(f"{folder}/typed/batch_id={batch_id}")
        part = f"{folder}/settled/batch_id={batch_id}"
        debounce(typed, DEBOUNCE_US).where(_decided(reached)).select(SETTLED_SCHEMA.names) \
            .write.mode("overwrite").parquet(part)
        if publish:
            publish(spark.read.schema(SETTLED_SCHEMA).parquet(part), batch_id)
        spark.createDataFrame([(reached,)], "us long").coalesce(1) \
            .write.mode("overwrite").parquet(f"{folder}/reached/batch_id={batch_id}")

    return process


def run_settling(spark: SparkSession, path: str, folder: str, max_files_per_trigger: int | None,
                 publish: Callable[[DataFrame, int], None] | None = None) -> None:
    """Process what the log at ``path`` holds beyond the checkpoint in ``folder``."""
    raw = file_stream(spark, path, KEYSTROKES, max_files_per_trigger)
    run_available(raw.writeStream.foreachBatch(settle_batch(folder, publish))
                  .option("checkpointLocation", f"{folder}/checkpoints/settled"))


def read_open(spark: SparkSession, folder: str, batch_id: int) -> DataFrame:
    """The events that were undecided after a batch."""
    typed = spark.read.schema(KEYSTROKES).parquet(f"{folder}/typed/batch_id={batch_id}")
    return typed.where(~_decided(_reached(spark, folder, batch_id)))


def open_values(spark: SparkSession, folder: str) -> DataFrame:
    """Values on which the bursts stand that later keystrokes may still change."""
    last = spark.read.parquet(f"{folder}/reached").agg(F.max("batch_id").alias("n")).first()["n"]
    return debounce(read_open(spark, folder, last), DEBOUNCE_US).select(SETTLED_SCHEMA.names)


def debounce_stream(spark: SparkSession, path: str, folder: str,
                    max_files_per_trigger: int | None = None, finish: bool = True) -> DataFrame:
    """Run the settled-value stream over ``path`` into ``folder``; return the settled rows.

    With ``finish`` they include the present values of bursts that are still open.
    Rerunning resumes from the checkpoint in ``folder``.
    """
    run_settling(spark, path, folder, max_files_per_trigger)
    settled = read_batches(spark, f"{folder}/settled", SETTLED_SCHEMA)
    return settled.unionByName(open_values(spark, folder)) if finish else settled


def check_settled(settled: DataFrame, index: RegistryIndex, suggestions: int = 10,
                  held: list[DataFrame] | None = None) -> DataFrame:
    """Verdicts of settled values; frames it caches are added to ``held``."""
    keyed = settled.withColumn("key", normalize("text"))
    return check_keys(keyed, index, "key", suggestions, held=held).select(VERDICT_SCHEMA.names)


def hourly_counts(verdicts: DataFrame) -> DataFrame:
    return (verdicts.groupBy(F.window("ts", "1 hour").start.alias("window_start"), "status")
            .agg(F.count(F.lit(1)).alias("checks")))


def availability_stream(spark: SparkSession, path: str, folder: str, index: RegistryIndex,
                        max_files_per_trigger: int | None = None) -> None:
    """Debounce the keystroke stream and check every settled value against ``index``.

    Each micro-batch writes its verdicts and its hourly status counts to its
    own batch partition, so a replayed batch overwrites instead of counting twice.
    """

    def publish(settled: DataFrame, batch_id: int) -> None:
        held: list[DataFrame] = []
        verdicts = check_settled(settled, index, held=held).persist()
        verdicts.write.mode("overwrite").parquet(f"{folder}/verdicts/batch_id={batch_id}")
        hourly_counts(verdicts).write.mode("overwrite") \
            .parquet(f"{folder}/hourly/batch_id={batch_id}")
        for frame in (verdicts, *held):
            frame.unpersist()

    run_settling(spark, path, folder, max_files_per_trigger, publish)


def read_verdicts(spark: SparkSession, folder: str, index: RegistryIndex) -> DataFrame:
    """Stored verdicts, and those of the values on which open bursts stand."""
    return read_batches(spark, f"{folder}/verdicts", VERDICT_SCHEMA).unionByName(
        check_settled(open_values(spark, folder), index))


def read_hourly(spark: SparkSession, folder: str, index: RegistryIndex) -> DataFrame:
    """Hourly status counts: the per-batch counts, and those of open bursts, summed."""
    parts = read_batches(spark, f"{folder}/hourly", HOURLY_SCHEMA).unionByName(
        hourly_counts(check_settled(open_values(spark, folder), index)))
    return parts.groupBy("window_start", "status").agg(F.sum("checks").cast("long")
                                                       .alias("checks"))


def read_late(spark: SparkSession, folder: str) -> DataFrame:
    return read_batches(spark, f"{folder}/late", LATE_SCHEMA)

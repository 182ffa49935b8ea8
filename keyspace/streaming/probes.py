"""Serving availability checks that arrive as a stream.

The registry snapshot and its filter are built before the stream starts and
do not change while it runs; every micro-batch of checks gets exactly the
batch verdict (``check_availability``) and is stored in its own batch
partition, so a replayed batch replaces its output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from keyspace.plans.availability import RegistryIndex, check_availability
from keyspace.sources.tables import PROBES
from keyspace.streaming.common import batch_writer, file_stream, read_batches, run_available

VERDICT_SCHEMA = T.StructType([
    T.StructField("probe_id", T.LongType()),
    T.StructField("key", T.StringType()),
    T.StructField("maybe_taken", T.BooleanType()),
    T.StructField("taken", T.BooleanType()),
    T.StructField("status", T.StringType()),
    T.StructField("suggestions", T.ArrayType(T.StringType())),
])


def check_batch(index: RegistryIndex, suggestions: int = 10):
    def fn(batch: DataFrame, held: list[DataFrame]) -> DataFrame:
        held.append(batch.persist())
        return check_availability(batch, index, "text", suggestions, held=held) \
            .select(*[f.name for f in VERDICT_SCHEMA.fields])

    return fn


def probe_stream(spark: SparkSession, path: str, folder: str, index: RegistryIndex,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Check every streamed probe against ``index``; return all stored verdicts."""
    source = file_stream(spark, path, PROBES, max_files_per_trigger)
    writer = (source.writeStream.foreachBatch(batch_writer(f"{folder}/verdicts",
                                                           check_batch(index)))
              .option("checkpointLocation", f"{folder}/checkpoints/probes"))
    run_available(writer)
    return read_batches(spark, f"{folder}/verdicts", VERDICT_SCHEMA)

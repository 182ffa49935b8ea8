"""Shared pieces of the streaming jobs.

* File sources: a table stored as one Parquet file is streamed through a
  glob that matches exactly that file (the file source needs a folder or a
  glob).
* Exactly-once table sinks: ``foreachBatch`` writers put each micro-batch in
  its own ``batch_id=N`` partition and overwrite it, so a batch replayed after
  a failure replaces its own output instead of adding to it.
* State: streams that remember keys keep them in RocksDB, on disk, so that their
  number is not bounded by executor memory.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keyspace.sources.tables import check_schema

STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def exact_glob(path: str) -> str:
    """A glob that matches exactly ``path`` (its last character as a class)."""
    path = path.rstrip("/")
    return f"{path[:-1]}[{path[-1]}]"


def file_stream(spark: SparkSession, path: str, schema: T.StructType,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet file or folder at ``path`` with a declared schema."""
    check_schema(spark.read.parquet(path).schema, schema, path)
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(exact_glob(path))


def batch_writer(out: str, fn: Callable[[DataFrame, list], DataFrame] | None = None
                 ) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function writing ``fn(batch, held)`` to ``out/batch_id=N`` idempotently.

    Frames that ``fn`` caches and adds to ``held`` are freed after the write."""

    def write(batch: DataFrame, batch_id: int) -> None:
        held: list[DataFrame] = []
        result = fn(batch, held) if fn else batch
        result.write.mode("overwrite").option("compression", "zstd") \
            .parquet(f"{out}/batch_id={batch_id}")
        for frame in held:
            frame.unpersist()

    return write


def read_batches(spark: SparkSession, out: str, schema: T.StructType) -> DataFrame:
    """Everything a ``batch_writer`` stored, without the batch partition column."""
    return spark.read.parquet(out).select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])


def run_available(writer) -> None:
    """Start a writer with an ``availableNow`` trigger and wait for its end."""
    conf = SparkSession.active().conf
    before = conf.get(STATE_STORE)
    conf.set(STATE_STORE, ROCKSDB)
    try:
        query = writer.trigger(availableNow=True).start()
    finally:
        conf.set(STATE_STORE, before)
    query.awaitTermination()

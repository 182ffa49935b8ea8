"""Declared schemas of the raw inputs, validated readers and quarantine tables.

``read_table`` never infers a schema: it checks the stored schema against the
declared one (every declared column must exist with the declared type) and
then reads exactly the declared columns, so a renamed or retyped column fails
the job instead of turning into nulls.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

L, S, TS, D = T.LongType(), T.StringType(), T.TimestampType(), T.DoubleType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


SEED_TERMS = _schema(("term_id", L), ("kind", S), ("locale", S), ("term", S))
TAKEN_NAMES = _schema(("name_id", L), ("username", S), ("registered_at", TS), ("origin", S))
PROBES = _schema(("probe_id", L), ("text", S), ("requested_at", TS), ("channel", S))
KEYSTROKES = _schema(("session_id", L), ("event_id", L), ("ts", TS), ("text", S),
                     ("received_at", TS))
RESERVED_NAMES = _schema(("name", S), ("category", S))
NAME_SUFFIXES = _schema(("suffix", S))
CAPACITY_PLANS = _schema(("plan_id", L), ("label", S), ("n_keys", L), ("target_fpr", D))
CUSTOMER = _schema(("c_custkey", L), ("c_name", S))
DOCUMENTS = _schema(("doc_id", L), ("text", S), ("lang", S))
EVENTS = _schema(("event_id", L), ("ts", T.TimestampNTZType()), ("user_id", L),
                 ("event_type", S), ("value", D), ("props", S))

SCHEMAS = {
    "seed_terms": SEED_TERMS,
    "taken_names": TAKEN_NAMES,
    "probes": PROBES,
    "keystrokes": KEYSTROKES,
    "reserved_names": RESERVED_NAMES,
    "name_suffixes": NAME_SUFFIXES,
    "capacity_plans": CAPACITY_PLANS,
    "customer": CUSTOMER,
    "documents": DOCUMENTS,
    "events": EVENTS,
}


class SchemaMismatch(ValueError):
    """The stored table lacks a declared column or stores it with another type."""


def check_schema(actual: T.StructType, declared: T.StructType, what: str = "table") -> None:
    stored = {f.name: f.dataType for f in actual.fields}
    problems = []
    for field in declared.fields:
        if field.name not in stored:
            problems.append(f"missing column {field.name}")
        elif stored[field.name] != field.dataType:
            problems.append(
                f"column {field.name} is {stored[field.name].simpleString()}, "
                f"expected {field.dataType.simpleString()}")
    if problems:
        raise SchemaMismatch(f"{what}: " + "; ".join(problems))


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str,
               schema: T.StructType | None = None) -> DataFrame:
    """Read ``folder/name.parquet`` with its declared schema, failing on drift."""
    schema = schema or SCHEMAS[name]
    path = table_path(folder, name)
    check_schema(spark.read.parquet(path).schema, schema, path)
    return spark.read.schema(schema).parquet(path)


def stream_table(spark: SparkSession, folder: str, name: str,
                 schema: T.StructType | None = None, max_files_per_trigger: int | None = None
                 ) -> DataFrame:
    """Read ``folder/name.parquet`` as a file stream with its declared schema."""
    schema = schema or SCHEMAS[name]
    path = table_path(folder, name)
    check_schema(spark.read.parquet(path).schema, schema, path)
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def split_quarantine(df: DataFrame, reason: F.Column) -> tuple[DataFrame, DataFrame]:
    """Split rows into ``(good, rejected)`` where ``reason`` is null for good rows."""
    tagged = df.withColumn("_reason", reason)
    good = tagged.where(F.col("_reason").isNull()).drop("_reason")
    bad = tagged.where(F.col("_reason").isNotNull()).withColumnRenamed("_reason", "reason")
    return good, bad


def write_quarantine(rejected: DataFrame, path: str) -> None:
    """Store rejected rows with their reason (overwrites the given path)."""
    rejected.write.mode("overwrite").option("compression", "zstd").parquet(path)

"""On-disk layout of a registry index.

An index folder holds:

* ``registry/`` - the keys as Parquet, range-partitioned and sorted so that
  the files in name order hold strictly ascending keys (ZSTD, small row
  groups, ready for point and prefix lookups);
* ``words/`` - the filter's non-zero 32-bit words ``(word, bits)``;
* ``blocks/`` - the filter as ``m / 8`` little-endian bytes in 4 KiB blocks,
  the layout lightweight clients load;
* ``meta/`` - one JSON record ``m, k, n, seed_multiplier, fpr, family``,
  written last, so a reader that finds metadata also finds its filter.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keyspace.functions.hashing import SEED_MULTIPLIER
from keyspace.functions.sizing import FilterParams, theoretical_fpr
from keyspace.operators import filter_sets, membership
from keyspace.sources import flat_files

ROW_GROUP_ROWS = 50_000
# Rows per registry file; the range partitioner cuts the keys into this many.
REGISTRY_FILE_ROWS = 2_000_000

META_SCHEMA = T.StructType([
    T.StructField("m", T.LongType()),
    T.StructField("k", T.IntegerType()),
    T.StructField("n", T.LongType()),
    T.StructField("seed_multiplier", T.LongType()),
    T.StructField("fpr", T.DoubleType()),
    T.StructField("family", T.StringType()),
])
WORDS_SCHEMA = T.StructType([T.StructField("word", T.LongType()),
                             T.StructField("bits", T.LongType())])
BLOCKS_SCHEMA = T.StructType([T.StructField("block", T.LongType()),
                              T.StructField("bytes", T.BinaryType())])


def write_sorted_keys(keys: DataFrame, path: str, column: str = "key",
                      n_rows: int | None = None, row_group_rows: int = ROW_GROUP_ROWS) -> int:
    """Write distinct keys as totally ordered Parquet; return the count read back.

    Raises ``ValueError`` when the stored count differs from ``n_rows``.
    """
    if n_rows is None:
        n_rows = keys.count()
    parts = max(1, -(-n_rows // REGISTRY_FILE_ROWS))
    (keys.select(column)
     .repartitionByRange(parts, F.col(column).asc())
     .sortWithinPartitions(column)
     .write.mode("overwrite")
     .option("compression", "zstd")
     .option("parquet.block.row.count.limit", row_group_rows)
     .option("parquet.page.row.count.limit", min(row_group_rows, 20_000))
     .parquet(path))
    spark = keys.sparkSession
    stored = spark.read.parquet(path).count()
    if stored != n_rows:
        raise ValueError(f"registry at {path} holds {stored} keys, expected {n_rows}")
    return stored


def read_sorted_keys(spark: SparkSession, path: str, column: str = "key") -> DataFrame:
    return spark.read.schema(T.StructType([T.StructField(column, T.StringType())])).parquet(path)


def meta_frame(spark: SparkSession, params: FilterParams) -> DataFrame:
    fpr = round(theoretical_fpr(params.m, params.k, params.n), 6)
    row = (params.m, params.k, params.n, params.seed_multiplier, fpr, params.family)
    return spark.createDataFrame([row], META_SCHEMA)


def write_meta(spark: SparkSession, params: FilterParams, path: str) -> None:
    meta_frame(spark, params).coalesce(1).write.mode("overwrite").json(path)


def read_meta(spark: SparkSession, path: str) -> FilterParams:
    """The metadata record of a filter, on one line or indented over several."""
    rows = spark.read.schema(META_SCHEMA).option("multiLine", True).json(path).collect()
    if len(rows) != 1:
        raise ValueError(f"filter metadata at {path} has {len(rows)} records, expected 1")
    r = rows[0]
    return FilterParams(m=r["m"], k=r["k"], n=r["n"], seed_multiplier=r["seed_multiplier"],
                        family=r["family"] or "seeded32")


def read_meta_if_stored(spark: SparkSession, path: str) -> FilterParams | None:
    """The stored metadata, or ``None`` when nothing was stored at ``path`` yet."""
    try:
        return read_meta(spark, path)
    except AnalysisException as exc:
        if exc.getCondition() == "PATH_NOT_FOUND":
            return None
        raise


def write_words(words: DataFrame, path: str) -> None:
    words.select("word", "bits").write.mode("overwrite").option("compression", "zstd") \
        .parquet(path)


def read_words(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(WORDS_SCHEMA).parquet(path)


def write_blocks(blocks: DataFrame, path: str) -> None:
    blocks.write.mode("overwrite").parquet(path)


def read_blocks(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(BLOCKS_SCHEMA).parquet(path)


def write_filter(spark: SparkSession, filt: membership.MembershipFilter, folder: str,
                 export_bytes: bool = True) -> None:
    """Store words, optionally byte blocks, and metadata last."""
    write_words(filt.words, f"{folder}/words")
    if export_bytes:
        write_blocks(membership.export_filter(spark, filt), f"{folder}/blocks")
    write_meta(spark, filt.params, f"{folder}/meta")


def read_filter(spark: SparkSession, folder: str) -> membership.MembershipFilter:
    """Load a stored filter: metadata first, then its words."""
    params = read_meta(spark, f"{folder}/meta")
    return membership.MembershipFilter(params, read_words(spark, f"{folder}/words"))


def _flat_words(ranges: DataFrame, name) -> DataFrame:
    return filter_sets.words_of_ranges(ranges.select(name.alias("name"), "start", "bytes"))


def read_flat_filter(spark: SparkSession, file: str, meta: str) -> membership.MembershipFilter:
    """Load a filter published as one flat file of ``m / 8`` bytes and a JSON record."""
    params = read_meta(spark, meta)
    size = spark.read.format("binaryFile").load(file).select("length").first()["length"]
    if size != params.m // 8:
        raise ValueError(f"filter at {file} has {size} bytes, its metadata says {params.m // 8}")
    words = _flat_words(flat_files.read_ranges(spark, file), F.lit("")).drop("name")
    return membership.MembershipFilter(params, words)


def publish_filters(keys: DataFrame, folder: str) -> None:
    """Publish one filter for each ``name`` of the distinct rows ``name, key``.

    Each becomes a flat file of ``m / 8`` bytes and a JSON record of its parameters, named by the
    name in URL encoding: ``filter-signup.bin`` and ``filter-signup.json``.  Records are written last.
    """
    sizes = filter_sets.size_filters(keys).checkpoint()
    words = filter_sets.build_words(keys.join(sizes, "name"))
    flat_files.write_ranges(filter_sets.flat_ranges(words, sizes).select(
        F.concat(F.lit("filter-"), F.url_encode("name"), F.lit(".bin")).alias("file"), "start", "bytes"), folder)
    record = F.struct("m", "k", "n", F.lit(SEED_MULTIPLIER).alias("seed_multiplier"), F.round("fpr", 6).alias("fpr"))
    flat_files.write_ranges(sizes.select(
        F.concat(F.lit("filter-"), F.url_encode("name"), F.lit(".json")).alias("file"), F.lit(0).cast("long").alias("start"),
        F.encode(F.to_json(record, {"pretty": "true"}), "UTF-8").alias("bytes")), folder)


def read_published(spark: SparkSession, folder: str) -> tuple[dict[str, FilterParams], DataFrame]:
    """All filters published in a folder: parameters by name, and words ``name, word, bits``.

    A filter without its record, or of another length than that says, raises ``ValueError``.
    """
    def files(kind: str, reader: DataFrameReader) -> DataFrame:
        found = reader.option("pathGlobFilter", f"*.{kind}").load(folder)
        # Spark gives addresses of files URL-encoded once more, but for the plus sign.
        file = F.element_at(F.split("_metadata.file_path", "/"), -1)
        return found.withColumn("name", _name_of(F.url_decode(F.replace(file, F.lit("+"), F.lit("%2B"))), kind))

    sizes = {r["name"]: r["length"] for r in files("bin", spark.read.format("binaryFile"))
             .select("name", "length").collect()}
    filters = {r["name"]: FilterParams(r["m"], r["k"], r["n"], r["seed_multiplier"], r["family"] or "seeded32")
               for r in files("json", spark.read.format("json").schema(META_SCHEMA).option("multiLine", True)).collect()}
    for name in sizes.keys() | filters.keys():
        if name not in filters or sizes.get(name) != filters[name].m // 8:
            raise ValueError(f"published filter {name!r} has {sizes.get(name)} bytes, its record: {filters.get(name)}")
    ranges = flat_files.read_ranges(spark, folder).where(F.endswith("file", F.lit(".bin")))
    return filters, _flat_words(ranges, _name_of(F.col("file"), "bin"))


def _name_of(file: Column, kind: str) -> Column:
    """The name of a published filter, from the name of its file."""
    return F.url_decode(F.regexp_extract(file, rf"^filter-(.*)\.{kind}$", 1))


def row_groups(spark: SparkSession, path: str, column: str = "key",
               row_group_rows: int = ROW_GROUP_ROWS) -> DataFrame:
    """``file, part, low, high``: the key range of each row group of a stored registry."""
    part = F.floor(F.col("_metadata.row_index") / row_group_rows)
    return (read_sorted_keys(spark, path, column)
            .select(F.col("_metadata.file_path").alias("file"), part.alias("part"), column)
            .groupBy("file", "part").agg(F.min(column).alias("low"), F.max(column).alias("high")))


def point_lookup(spark: SparkSession, path: str, key: str, column: str = "key") -> DataFrame:
    """Rows of the stored registry equal to ``key``; the filter reaches the Parquet scan."""
    return read_sorted_keys(spark, path, column).where(F.col(column) == F.lit(key))


def prefix_lookup(spark: SparkSession, path: str, prefix: str, limit: int = 10,
                  column: str = "key") -> DataFrame:
    """The first ``limit`` stored keys starting with ``prefix`` (taken literally).

    ``startswith`` is pushed to the Parquet scan, so row groups outside the
    prefix's key range are skipped; the limit is the feature (a suggestion list).
    """
    keys = read_sorted_keys(spark, path, column)
    return keys.where(F.startswith(F.col(column), F.lit(prefix))).orderBy(column).limit(limit)

"""Raw files without structure, written and read in ranges by many tasks.

Clients outside Spark load a filter as one file of plain bytes.  Spark's own formats write one
file per task, and read a binary file as one row.  This data source lets every task write its
ranges straight into the shared file and read ranges of it, so none holds a whole one:

    df.write.format("flat_files").mode("append").save(folder)   # file, start, bytes
    spark.read.format("flat_files").load(folder)                 # the same, in 4 KiB pieces

The folder has to be mounted alike on all machines; reading also takes any address that
``pyarrow.fs`` knows.
"""

from __future__ import annotations

import os
import re
import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import (DataSource, DataSourceArrowWriter, DataSourceReader, InputPartition,
                                    WriterCommitMessage)

PIECE_BYTES = 4096
RANGE_BYTES = 1024 * PIECE_BYTES  # what one task reads
SCHEMA = "file string, start long, bytes binary"


def _opened(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(re.sub(r"^file:/+", "/", path))


@dataclass
class _Written(WriterCommitMessage):
    """Bytes written and last byte reached, by file."""

    files: dict[str, tuple[int, int]]


@dataclass
class _Range(InputPartition):
    file: str
    start: int
    size: int


class _RangeWriter(DataSourceArrowWriter):
    """Tasks write into hidden files, which the commit checks and then renames."""

    def __init__(self, folder: str):
        system, self.folder = _opened(folder)
        if not isinstance(system, fs.LocalFileSystem):
            raise ValueError(f"{folder} is not a mounted folder; ranges of one file can't be written there")
        self.run = uuid.uuid4().hex

    def _hidden(self, file: str) -> str:
        return os.path.join(self.folder, f".{self.run}-{file}")

    def write(self, iterator: Iterator[pa.RecordBatch]) -> _Written:
        os.makedirs(self.folder, exist_ok=True)
        done: dict[str, tuple[int, int]] = {}
        for batch in iterator:
            for row in batch.to_pylist():
                file, start, data = row["file"], row["start"], row["bytes"]
                if os.path.basename(file) != file:
                    raise ValueError(f"{file!r} is not a plain file name")
                target = os.open(self._hidden(file), os.O_RDWR | os.O_CREAT, 0o644)
                with os.fdopen(target, "r+b") as out:
                    out.seek(start)
                    out.write(data)
                size, end = done.get(file, (0, 0))
                done[file] = size + len(data), max(end, start + len(data))
        return _Written(done)

    def _totals(self, messages: list[_Written | None]) -> dict[str, tuple[int, int]]:
        totals: dict[str, tuple[int, int]] = {}
        for message in messages:
            for file, (size, end) in (message.files if message else {}).items():
                known = totals.get(file, (0, 0))
                totals[file] = known[0] + size, max(known[1], end)
        return totals

    def commit(self, messages: list[_Written | None]) -> None:
        totals = self._totals(messages)
        for file, (size, end) in totals.items():
            if size != end:
                self.abort(messages)
                raise ValueError(f"ranges of {file} hold {size} bytes, but reach to byte {end}")
            if os.path.exists(os.path.join(self.folder, file)):
                self.abort(messages)
                raise FileExistsError(f"{file} exists already in {self.folder}")
        for file in totals:
            os.rename(self._hidden(file), os.path.join(self.folder, file))

    def abort(self, messages: list[_Written | None]) -> None:
        for file in self._totals(messages):
            if os.path.exists(self._hidden(file)):
                os.remove(self._hidden(file))


class _RangeReader(DataSourceReader):
    def __init__(self, path: str):
        self.path = path

    def partitions(self) -> list[_Range]:
        system, path = _opened(self.path)
        found = system.get_file_info(path)
        if found.type == fs.FileType.NotFound:
            raise FileNotFoundError(f"nothing at {self.path}")
        files = [found] if found.is_file else [
            f for f in system.get_file_info(fs.FileSelector(path)) if f.is_file and not f.base_name.startswith(".")]
        return [_Range(f.path, start, min(RANGE_BYTES, f.size - start))
                for f in files for start in range(0, f.size, RANGE_BYTES)]

    def read(self, partition: _Range) -> Iterator[pa.RecordBatch]:
        system, _ = _opened(self.path)
        with system.open_input_file(partition.file) as file:
            data = file.read_at(partition.size, partition.start)
        if len(data) != partition.size:
            raise ValueError(f"{partition.file} became shorter while it was read")
        cuts = range(0, len(data), PIECE_BYTES)
        yield pa.record_batch({
            "file": pa.array([os.path.basename(partition.file)] * len(cuts), pa.string()),
            "start": pa.array([partition.start + c for c in cuts], pa.int64()),
            "bytes": pa.array([data[c:c + PIECE_BYTES] for c in cuts], pa.binary())})


class FlatFiles(DataSource):
    @classmethod
    def name(cls) -> str:
        return "flat_files"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema) -> _RangeReader:
        return _RangeReader(self.options["path"])

    def writer(self, schema, overwrite: bool) -> _RangeWriter:
        if overwrite:
            raise ValueError("flat files are only added, never replaced; use mode('append')")
        return _RangeWriter(self.options["path"])


def write_ranges(ranges: DataFrame, folder: str) -> None:
    """Write ``bytes`` at ``start`` of each ``file`` below ``folder``.

    The ranges of a file must cover it without gaps.  Files appear when all are complete.
    """
    ranges.sparkSession.dataSource.register(FlatFiles)
    ranges.select("file", "start", "bytes").write.format("flat_files").mode("append").save(folder)


def read_ranges(spark: SparkSession, path: str) -> DataFrame:
    """``file, start, bytes`` of one file or of all in a folder, in pieces of 4 KiB."""
    spark.dataSource.register(FlatFiles)
    return spark.read.format("flat_files").load(path)

"""List and read a directory tree on the executors.

Spark's file sources hold the full listing on the driver, and skip empty files and names that start
with a dot or an underscore. This module uses PyArrow filesystems inside tasks instead, so the
listing is a regular distributed DataFrame.
"""

from __future__ import annotations

import io
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from typing import BinaryIO

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

_BYTES_PER_BATCH = 16 * 2**20
_ROW_OVERHEAD_BYTES = 2**10


def flat_map_rows(
    df: DataFrame, func: Callable[..., Iterable[tuple]], schema: str
) -> DataFrame:
    """Flat-map `func` over each row's values, emitting Arrow batches of bounded size."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer, buffer_bytes = [], 0
        for row in (row for batch in batches for row in batch.to_pylist()):
            for output_row in func(*row.values()):
                buffer.append(output_row)
                buffer_bytes += _ROW_OVERHEAD_BYTES + sum(
                    len(v) for v in output_row if isinstance(v, str | bytes)
                )
                if buffer_bytes >= _BYTES_PER_BATCH:
                    yield pa.record_batch(list(zip(*buffer)), schema=arrow_schema)
                    buffer, buffer_bytes = [], 0
        if buffer:
            yield pa.record_batch(list(zip(*buffer)), schema=arrow_schema)

    return df.mapInArrow(process_partition, schema)


@dataclass(frozen=True)
class FileTree:
    """A root directory accessible from every executor. Paths are relative to it."""

    files: fs.FileSystem
    root: str

    @classmethod
    def at(cls, uri: str) -> FileTree:
        """Create a tree from a qualified Hadoop URI: a local mount, HDFS or an object store."""
        if uri.startswith("file:"):
            return cls(fs.LocalFileSystem(), uri.removeprefix("file:"))
        return cls(*fs.FileSystem.from_uri(uri.replace("s3a://", "s3://", 1)))

    def open(self, path: str) -> BinaryIO:
        """Open a file for random-access reads."""
        return io.BufferedReader(self.files.open_input_file(f"{self.root}/{path}"))

    def entries(self, dirs_df: DataFrame, *, recursive: bool = False) -> DataFrame:
        """List the entries of each directory in the `file_path` column, on the executors."""

        def list_directory(directory: str) -> Iterator[tuple]:
            selector = fs.FileSelector(
                f"{self.root}/{directory}".rstrip("/"), True, recursive
            )
            for entry in self.files.get_file_info(selector):
                if entry.type in (fs.FileType.File, fs.FileType.Directory):
                    yield entry.path[
                        len(self.root) + 1 :
                    ], entry.is_file, entry.mtime, entry.size

        schema = (
            "file_path string, is_file boolean, arrived_at timestamp, byte_count bigint"
        )
        return flat_map_rows(dirs_df.select("file_path"), list_directory, schema)

    def contents(self, listing_df: DataFrame) -> DataFrame:
        """Read each listed file into a binary `content` column."""

        def read_file(path: str, *metadata: object) -> Iterator[tuple]:
            with self.open(path) as file:
                yield path, *metadata, file.read()

        schema = "file_path string, arrived_at timestamp_ntz, byte_count bigint, content binary"
        return flat_map_rows(
            listing_df.select("file_path", "arrived_at", "byte_count"),
            read_file,
            schema,
        )

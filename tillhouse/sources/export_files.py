"""Read raw CSV exports from the stores' landing directories or from a Parquet archive."""

from __future__ import annotations

from abc import abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import cached_property
from urllib.parse import unquote

from pyspark.sql import DataFrame

from tillhouse.folders import Folder, read_parquet
from tillhouse.functions.literals import string_literal_list, string_literal
from tillhouse.functions.rules import DAY_FOLDER, STORE_DAY_KEY
from tillhouse.operators.grouping import union_all
from tillhouse.scratch import store
from tillhouse.sources import csv_files, large_csv
from tillhouse.sources.exports import Exports
from tillhouse.sources.landing import stream_options, stream_table
from tillhouse.sources.layouts import Layout
from tillhouse.sources.tree_files import FileTree

_LISTING_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
_BYTES_PER_TASK = 128 * 2**20


@dataclass(frozen=True, eq=False)
class StagedExports(Exports):
    """Exports that were split into cells once and materialized in the scratch directory."""

    records: DataFrame

    def cells(self, layout: Layout) -> DataFrame:
        return self._narrow(csv_files.select_layout_fields(self.records, layout))

    def malformed_records(self) -> DataFrame:
        return self.records.filter("malformed_record IS NOT NULL").selectExpr(
            f"concat({DAY_FOLDER}, '/', export_name) AS file_path",
            "line_no",
            "malformed_record AS record",
        )


@dataclass(frozen=True, eq=False)
class ExportFiles(Exports):
    """CSV files at paths like `<store>/<yyyyMMdd>/OrderDetails.csv`."""

    path: str

    @abstractmethod
    def _scan(self, file_names: Sequence[str]) -> DataFrame:
        """List files with their `byte_count`. May prune by the active filters and `file_names`."""

    @abstractmethod
    def _with_content(self, listing_df: DataFrame) -> DataFrame:
        """Return the listed files with their `content` column."""

    @abstractmethod
    def arrivals(self, files_per_batch: int | None = None) -> DataFrame:
        """Return a streaming DataFrame with the `file_path` of each new file."""

    def listing(self, layouts: Sequence[Layout] = ()) -> DataFrame:
        """List files with path metadata. Without `layouts`, list all, even unrecognized ones."""
        file_names = [layout.file_name for layout in layouts]
        files_df = self._narrow(csv_files.with_path_metadata(self._scan(file_names)))
        return (
            files_df.filter(f"export_name IN ({string_literal_list(file_names)})")
            if file_names
            else files_df
        )

    def files(self) -> DataFrame:
        """Return all files with their binary content."""
        return self._with_content(self.listing())

    def texts(self, layouts: Sequence[Layout] = ()) -> DataFrame:
        """Return the listed files decoded to text; see `csv_files.decode`."""
        return csv_files.decode(self._with_content(self.listing(layouts)))

    def cells(self, layout: Layout) -> DataFrame:
        return csv_files.select_layout_fields(
            csv_files.to_cells(self.texts([layout]), [layout]), layout
        )

    def days(self) -> DataFrame:
        """Return the store-days that have at least one file, without reading file content."""
        return (
            self.listing()
            .filter("business_date IS NOT NULL")
            .select(*STORE_DAY_KEY)
            .distinct()
        )

    def staged(self, layouts: Sequence[Layout]) -> Exports:
        records_df = csv_files.to_cells(self.texts(layouts), layouts)
        staged_df = store(records_df, partition_by="export_name")
        return StagedExports(self.spark, staged_df, conventions=self.conventions)

    def pack(self, path: str) -> ExportArchive:
        """Append files that are not yet archived to the archive at `path`, sorted by file path."""
        listing_df = self.listing()
        archive = ExportArchive(self.spark, path)
        if Folder(self.spark, path).exists():
            listing_df = listing_df.join(archive.listing(), "file_path", "left_anti")
        files_df = self._with_content(listing_df).select(
            "file_path", "arrived_at", "content"
        )
        files_df.sortWithinPartitions("file_path").write.mode("append").parquet(path)
        return archive


@dataclass(frozen=True, eq=False)
class ExportArchive(ExportFiles):
    """A Parquet table with one row per export file, which avoids the small files problem."""

    parts: tuple[str, ...] | None = None

    def _read(self) -> DataFrame:
        """Read the archive, applying store and date filters to the path for predicate pushdown."""
        paths = [self.path] if self.parts is None else self.parts
        files_df = read_parquet(self.spark, csv_files.FILES_SCHEMA, paths)
        date_dirs = [f"/{day:%Y%m%d}/" for day in self.dates]
        if self.location_id is None:
            return _filter_paths("contains", date_dirs, files_df)
        return _filter_paths(
            "startswith",
            [self.location_id + date_dir for date_dir in date_dirs or "/"],
            files_df,
        )

    def on_days(self, store_days_df: DataFrame) -> ExportArchive:
        """Filter to the given store-days, scanning the path column to prune Parquet files."""
        filtered = super().on_days(store_days_df)
        paths_df = self._read().selectExpr("file_path", "_metadata.file_path AS part")
        parts_df = (
            filtered._narrow(csv_files.with_path_metadata(paths_df))
            .select("part")
            .distinct()
        )
        return replace(
            filtered, parts=tuple(unquote(row.part) for row in parts_df.collect())
        )

    def _scan(self, file_names: Sequence[str]) -> DataFrame:
        files_df = self._read().selectExpr(
            "*", "CAST(length(content) AS bigint) AS byte_count"
        )
        return _filter_paths("endswith", file_names, files_df)

    def _with_content(self, listing_df: DataFrame) -> DataFrame:
        return listing_df

    def arrivals(self, files_per_batch: int | None = None) -> DataFrame:
        files_df = stream_table(
            self.spark, self.path, csv_files.FILES_SCHEMA, files_per_batch
        )
        return files_df.select("file_path")


def _filter_paths(
    sql_function: str, substrings: Sequence[str], files_df: DataFrame
) -> DataFrame:
    conditions = [
        f"{sql_function}(file_path, {string_literal(substring)})"
        for substring in substrings
    ]
    return files_df.filter(" OR ".join(conditions) or "true")


@dataclass(frozen=True, eq=False)
class ExportTree(ExportFiles):
    """The stores' landing directory tree. Only directories that match the filters are listed.

    The listing runs on the executors at first read. Files larger than `large_file_bytes` are
    split across multiple tasks, which does not change the result.
    """

    large_file_bytes: int = 32 * 2**20

    @cached_property
    def _root(self) -> str:
        root = Folder(self.spark, self.path)
        if not root.exists():
            raise FileNotFoundError(f"No export tree at {root.uri}")
        return root.uri

    @cached_property
    def _listing(self) -> DataFrame:
        """Files in the selected directories, listed by level: stores, dates, then recursively."""
        tree = FileTree.at(self._root)
        num_partitions = self.spark.sparkContext.defaultParallelism
        store_dirs_df = self.spark.sql(
            f"SELECT {string_literal(self.location_id or '')} AS file_path"
        )
        level_dfs = []
        if self.location_id is None:
            level_dfs.append(store(tree.entries(store_dirs_df)))
            store_dirs_df = (
                level_dfs[-1]
                .filter("NOT is_file")
                .repartition(num_partitions, "file_path")
            )
        level_dfs.append(store(tree.entries(store_dirs_df)))
        subdirs_df = (
            level_dfs[-1]
            .filter("NOT is_file")
            .selectExpr("file_path || '/' AS file_path")
        )
        date_dirs_df = self._narrow(
            csv_files.with_path_metadata(subdirs_df)
        ).repartition(num_partitions, "file_path")
        files_df = union_all(
            [*level_dfs, tree.entries(date_dirs_df, recursive=True)]
        ).filter("is_file")
        arrived_at_expr = "CAST(arrived_at AS timestamp_ntz) AS arrived_at"
        return store(files_df.selectExpr("file_path", arrived_at_expr, "byte_count"))

    @cached_property
    def _sizes(self) -> tuple[int, int]:
        """The largest file size in bytes, and the partition count needed for the total size."""
        max_bytes, total_bytes = self._listing.selectExpr(
            "max(byte_count)", "sum(byte_count)"
        ).first()
        num_partitions = max(
            (total_bytes or 0) // _BYTES_PER_TASK,
            self.spark.sparkContext.defaultParallelism,
        )
        return max_bytes or 0, num_partitions

    def _scan(self, file_names: Sequence[str]) -> DataFrame:
        return self._listing

    def _with_content(self, listing_df: DataFrame) -> DataFrame:
        partitioned_df = listing_df.repartitionByRange(self._sizes[1], "file_path")
        return csv_files.with_path_metadata(
            FileTree.at(self._root).contents(partitioned_df)
        )

    def texts(self, layouts: Sequence[Layout] = ()) -> DataFrame:
        max_bytes, num_partitions = self._sizes
        if max_bytes <= self.large_file_bytes:
            return super().texts(layouts)
        listing_df = self.listing(layouts)
        is_large = f"byte_count > {self.large_file_bytes}"
        large_df = listing_df.filter(f"{is_large} AND export_name IS NOT NULL")
        splits_df = large_csv.read_in_parts(
            FileTree.at(self._root), large_df, self.large_file_bytes, num_partitions
        )
        small_df = csv_files.decode(
            self._with_content(listing_df.filter(f"NOT {is_large}"))
        )
        unrecognized_df = listing_df.filter(f"{is_large} AND export_name IS NULL")
        return union_all(
            [small_df, csv_files.with_path_metadata(splits_df), unrecognized_df]
        )

    def arrivals(self, files_per_batch: int | None = None) -> DataFrame:
        reader = self.spark.readStream.format("binaryFile").schema(_LISTING_SCHEMA)
        files_df = reader.load(
            self._root, recursiveFileLookup=True, **stream_options(files_per_batch)
        )
        return files_df.selectExpr(
            f"substring(path, {len(self._root) + 2}) AS file_path"
        )

"""Data sources and sinks: export files, Parquet tables and SQL databases."""

from __future__ import annotations

from pyspark.sql import SparkSession

from tillhouse.folders import Folder
from tillhouse.sources.export_files import ExportArchive, ExportFiles, ExportTree
from tillhouse.sources.exports import Exports, ExportTables
from tillhouse.sources.layouts import LAYOUTS

ARCHIVE_NAME = "export_files.parquet"


def open_export_files(spark: SparkSession, path: str) -> ExportFiles:
    """Open `path` as a Parquet archive, a folder containing one, or else a directory tree."""
    path = str(path).rstrip("/")
    if path.endswith(".parquet"):
        return ExportArchive(spark, path)
    if Folder(spark, path).exists(ARCHIVE_NAME):
        return ExportArchive(spark, f"{path}/{ARCHIVE_NAME}")
    return ExportTree(spark, path)


def open_exports(spark: SparkSession, path: str) -> Exports:
    """Open the raw Parquet tables at `path` if any exist, otherwise its export files."""
    if Folder(spark, path).matches(
        "{" + ",".join(layout.table for layout in LAYOUTS) + "}.parquet"
    ):
        return ExportTables(spark, path)
    return open_export_files(spark, path)

"""Folder utilities for any file system configured in Spark: local, HDFS or object store."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession


class Folder:
    """A handle to a folder that may not exist yet. Deletion is intentionally unsupported."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._to_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        hadoop_path = self._to_path(str(path))
        self._files = hadoop_path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self.uri = self._files.makeQualified(hadoop_path).toString().rstrip("/")

    def _child(self, name: str):
        return self._to_path(f"{self.uri}/{name}")

    def exists(self, name: str = "") -> bool:
        """Return whether the folder, or its child `name`, exists."""
        return self._files.exists(self._child(name))

    def create(self) -> None:
        """Create the folder if it does not exist."""
        self._files.mkdirs(self._child(""))

    def matches(self, pattern: str) -> list[str]:
        """Return the names of the direct children that match a glob pattern."""
        statuses = self._files.globStatus(self._child(pattern)) or []
        return [status.getPath().getName() for status in statuses]

    def labels(self, column: str) -> list[str]:
        """Return the partition values of the immediate `column=value` subfolders."""
        return [name.partition("=")[2] for name in self.matches(f"{column}=*")]

    def read_text(self, name: str) -> str:
        """Read a small text file."""
        stream = self._files.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        """Create a small text file atomically by writing and renaming a temporary file."""
        if self.exists(name):
            raise FileExistsError(f"{self.uri}/{name}")
        temp_path = self._child(f"{name}.{uuid.uuid4().hex}.partial")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if not self._files.rename(temp_path, self._child(name)):
            raise OSError(f"Could not create {self.uri}/{name}")


def read_parquet(spark: SparkSession, schema: str, paths: Sequence[str]) -> DataFrame:
    """Read Parquet files or folders, or return an empty DataFrame if `paths` is empty."""
    if paths:
        return spark.read.schema(schema).parquet(*paths)
    return spark.sql(
        f"SELECT CAST(NULL AS struct<{schema}>) AS none WHERE false"
    ).select("none.*")

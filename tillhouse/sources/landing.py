"""Streaming reads of Parquet files as they arrive in a landing directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def stream_options(files_per_batch: int | None = None) -> dict[str, str]:
    """Build file source options. By default, Spark would skip files a week older than the latest."""
    options = {"maxFileAge": "36500d"}
    if files_per_batch:
        options["maxFilesPerTrigger"] = str(files_per_batch)
    return options


def stream_table(
    spark: SparkSession,
    landing_dir: str,
    schema: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream the Parquet files in `landing_dir` with an explicit schema."""
    reader = spark.readStream.schema(schema).options(**stream_options(files_per_batch))
    return reader.parquet(landing_dir)

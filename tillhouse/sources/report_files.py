"""Write report output to Parquet."""

from __future__ import annotations

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillhouse.concurrency import run_concurrently
from tillhouse.scratch import new_scratch_path, store

logger = logging.getLogger(__name__)


class ReportFolder:
    """An output directory with one Parquet table per report part. Defaults to a scratch path."""

    def __init__(self, spark: SparkSession, path: str | None = None) -> None:
        self.spark = spark
        self.path = path or new_scratch_path(spark, "report")

    def write(self, **parts: DataFrame) -> dict[str, DataFrame]:
        """Write the named parts concurrently and read them back. Fails if a part already exists."""
        logger.info("Writing %s to %s", ", ".join(parts), self.path)
        jobs = {
            name: partial(store, df, f"{self.path}/{name}")
            for name, df in parts.items()
        }
        return run_concurrently(self.spark, jobs)

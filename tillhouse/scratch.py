"""Materialize intermediate results in shared storage so that they survive executor loss."""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

SCRATCH_FOLDER_SETTING = "spark.checkpoint.dir"


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether the session is in local mode, with all tasks running in the driver JVM."""
    return re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master) is not None


def get_scratch_folder(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. Only a local session may leave it unset."""
    folder = (
        spark.conf.get(SCRATCH_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if folder:
        return folder.rstrip("/")
    if not is_local_mode(spark):
        raise RuntimeError(
            f"Set {SCRATCH_FOLDER_SETTING} to a folder that every executor can reach"
        )
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tillhouse-"))
    return spark.sparkContext.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the scratch folder."""
    return f"{get_scratch_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint `rows` to truncate lineage. Best for narrow data that is reread in full."""
    sc = rows.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(get_scratch_folder(rows.sparkSession))
    return rows.checkpoint()


def store(
    rows: DataFrame, folder: str | None = None, *, partition_by: str | None = None
) -> DataFrame:
    """Write `rows` as Parquet and read them back, enabling column pruning downstream.

    `folder` defaults to a new scratch path. It must not exist yet, as nothing is overwritten.
    """
    spark = rows.sparkSession
    folder = folder or new_scratch_path(spark, "rows")
    rows.write.mode("errorifexists").parquet(folder, partitionBy=partition_by)
    return spark.read.schema(rows.schema).parquet(folder)

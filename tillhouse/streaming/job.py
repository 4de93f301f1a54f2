"""Shared support for streaming jobs: checkpointing, state storage and micro-batch upserts."""

from __future__ import annotations

import uuid
from collections.abc import Callable
from dataclasses import dataclass
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tillhouse.scratch import checkpoint
from tillhouse.session import overriding
from tillhouse.warehouse import merge
from tillhouse.warehouse.schema import Table
from tillhouse.warehouse.storage import Snapshot

# Late data is never dropped, so state grows without bound. RocksDB keeps it on disk instead of the
# JVM heap, and changelog checkpointing saves only each micro-batch's changes.
STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

_START_LOCK = Lock()


@dataclass(frozen=True)
class StreamingJob:
    """A streaming job that stores its checkpoint and tables under `folder`.

    `every` is the trigger interval, such as `"5 minutes"`. If set, the job runs until stopped;
    otherwise it processes the available data and exits. Spark replays interrupted micro-batches,
    so batch processing must be idempotent.

    `state_partitions` is the number of state store partitions. It is fixed on the first run and
    defaults to the session's number of shuffle partitions.
    """

    spark: SparkSession
    folder: str
    every: str | None = None
    grain: str = "day"
    state_partitions: int | None = None

    def _snapshot(self, table: Table) -> Snapshot:
        return Snapshot.current(
            self.spark, table, f"{self.folder}/{table.name}", self.grain
        )

    def superseded(self) -> list[str]:
        """Return directories that the job's tables no longer reference, for retention cleanup."""
        tables = [attr for attr in vars(type(self)).values() if isinstance(attr, Table)]
        return [path for table in tables for path in self._snapshot(table).superseded()]

    def _adopt(self, batch_df: DataFrame) -> DataFrame:
        """Materialize a micro-batch and rebind it from the streaming session to the caller's.

        Spark disables adaptive query execution (AQE) in the streaming session, and the merges
        rely on it to handle skewed keys.
        """
        view_name = f"micro_batch_{uuid.uuid4().hex}"
        checkpoint(batch_df).createGlobalTempView(view_name)
        try:
            return self.spark.table(
                f"{self.spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
            )
        finally:
            self.spark.catalog.dropGlobalTempView(view_name)

    def follow(
        self, stream_df: DataFrame, process_batch: Callable[[DataFrame], object]
    ) -> StreamingQuery:
        """Start a streaming query that calls `process_batch` on each micro-batch."""
        trigger = (
            {"processingTime": self.every} if self.every else {"availableNow": True}
        )
        writer = (
            stream_df.writeStream.outputMode("update")
            .option("checkpointLocation", f"{self.folder}/checkpoint")
            .foreachBatch(lambda batch_df, _: process_batch(self._adopt(batch_df)))
            .trigger(**trigger)
        )
        settings = dict(STATE_STORE_SETTINGS)
        if self.state_partitions:
            settings["spark.sql.shuffle.partitions"] = self.state_partitions
        # A streaming query copies the session configuration when it starts.
        with _START_LOCK, overriding(self.spark, settings):
            return writer.start()

    def _keep_stored(self, aggregated_df: DataFrame, table: Table) -> StreamingQuery:
        """Start a query that upserts a streaming aggregation's updated rows into `table`."""

        def upsert_batch(batch_df: DataFrame) -> None:
            merge.upsert(self._snapshot(table), batch_df, materialized=True).commit()

        return self.follow(aggregated_df, upsert_batch)

"""Backfills that replay a stored table through a streaming job and return the job's result.

Rows are delivered in arrival order, and the job is stopped and restarted between deliveries to
simulate scheduled runs. To process a live feed, start the job from `tillhouse.streaming` on that
feed's landing directory.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tillhouse.functions.clock import to_epoch_seconds
from tillhouse.functions.rules import STORE_DAY_KEY
from tillhouse.operators.grouping import union_all
from tillhouse.scratch import new_scratch_path
from tillhouse.sources import open_export_files
from tillhouse.sources.export_files import ExportArchive
from tillhouse.sources.exports import ExportTables, stream_rows
from tillhouse.sources.guest_program import GUEST_ORDERS_SCHEMA, GuestProgram
from tillhouse.sources.landing import stream_table
from tillhouse.sources.layouts import MODIFIERS, ORDERS, PAYMENTS, TICKETS, Layout
from tillhouse.streaming.incremental import start_export_stream
from tillhouse.streaming.job import StreamingJob
from tillhouse.streaming.kitchen import KitchenRushes
from tillhouse.streaming.loyalty import LoyaltyPoints
from tillhouse.streaming.replay import DEFAULT_DELIVERIES, ReplayFeed, replay
from tillhouse.streaming.sales import DailySales, HourlyRevenue, OrderPaymentMatch
from tillhouse.warehouse import totals
from tillhouse.warehouse.catalog import Warehouse
from tillhouse.warehouse.schema import DIM_MODIFIER, FACT_ORDER_ITEM_MODIFIER

Job = TypeVar("Job", bound=StreamingJob)

_ARRIVAL_ORDER = f"coalesce({to_epoch_seconds('arrived_at')}, 0)"
_ROWS_PER_STATE_PARTITION = 2_000_000


def _create_job(spark: SparkSession, job_cls: type[Job], *feeds: ReplayFeed) -> Job:
    """Create a job in a scratch directory, scaling the state partition count to its feeds."""
    required_partitions = math.ceil(
        sum(feed.size for feed in feeds) / _ROWS_PER_STATE_PARTITION
    )
    partitions = max(required_partitions, spark.sparkContext.defaultParallelism)
    # Each backfill delivery spans months, so a daily grain would only produce small files.
    return job_cls(
        spark,
        new_scratch_path(spark, "stream"),
        grain="month",
        state_partitions=partitions,
    )


def _backfill(
    spark: SparkSession,
    data_dir: str,
    deliveries: int,
    job_cls: type[StreamingJob],
    inputs: Mapping[Layout, Sequence[str]],
) -> DataFrame:
    """Replay the required columns of each input export through a job and return its result."""
    tables = ExportTables(spark, data_dir)
    feeds = {
        layout: ReplayFeed(tables.cells(layout), columns, _ARRIVAL_ORDER, deliveries)
        for layout, columns in inputs.items()
    }
    job = _create_job(spark, job_cls, *feeds.values())

    def start_query() -> StreamingQuery:
        return job.start(
            *(stream_rows(spark, feeds[layout].landing, layout) for layout in inputs)
        )

    replay(start_query, *feeds.values())
    return job.result()


def stream_daily_sales(
    spark: SparkSession, data_dir: str, *, deliveries: int = DEFAULT_DELIVERIES
) -> DataFrame:
    """Aggregate sales per store-day from the order stream, applying late-arriving corrections."""
    return _backfill(
        spark, data_dir, deliveries, DailySales, {ORDERS: DailySales.ORDERS.names}
    )


def stream_hourly_revenue(
    spark: SparkSession, data_dir: str, *, deliveries: int = DEFAULT_DELIVERIES
) -> DataFrame:
    """Aggregate each store's revenue over a one-hour window that slides every 30 minutes."""
    return _backfill(
        spark, data_dir, deliveries, HourlyRevenue, {ORDERS: HourlyRevenue.READS}
    )


def stream_order_payment_match(
    spark: SparkSession, data_dir: str, *, deliveries: int = DEFAULT_DELIVERIES
) -> DataFrame:
    """Join each order to its payments within the first two hours, keeping unpaid orders."""
    inputs = {
        ORDERS: OrderPaymentMatch.ORDERS.names,
        PAYMENTS: OrderPaymentMatch.PAYMENTS.names,
    }
    return _backfill(spark, data_dir, deliveries, OrderPaymentMatch, inputs)


def stream_kitchen_rushes(
    spark: SparkSession, data_dir: str, *, deliveries: int = DEFAULT_DELIVERIES
) -> DataFrame:
    """Sessionize each kitchen station's tickets into periods of continuous activity."""
    return _backfill(
        spark, data_dir, deliveries, KitchenRushes, {TICKETS: KitchenRushes.READS}
    )


def stream_loyalty_points(
    spark: SparkSession, data_dir: str, *, deliveries: int = DEFAULT_DELIVERIES
) -> DataFrame:
    """Compute active members' points and rewards by replaying the order feed in file row order."""
    program = GuestProgram(spark, data_dir)
    feed = ReplayFeed(
        program.orders, LoyaltyPoints.READS, "_metadata.row_index", deliveries
    )
    job = _create_job(spark, LoyaltyPoints, feed)
    replay(
        lambda: job.start(
            stream_table(spark, feed.landing, GUEST_ORDERS_SCHEMA), program.profiles
        ),
        feed,
    )
    return job.result()


def _replay_export_files(
    warehouse: Warehouse, files: DataFrame, deliveries: int
) -> None:
    archive = ExportArchive(warehouse.spark, f"{warehouse.root}/landing")
    columns = ["file_path", "arrived_at", "content"]
    feed = ReplayFeed(files, columns, _ARRIVAL_ORDER, deliveries, archive.path)
    replay(lambda: start_export_stream(warehouse, archive), feed)


def incremental_load(
    spark: SparkSession, data_dir: str, *, deliveries: int = DEFAULT_DELIVERIES
) -> DataFrame:
    """Incrementally load export files into a warehouse; return control totals per store-day."""
    warehouse = Warehouse.scratch(spark)
    _replay_export_files(
        warehouse, open_export_files(spark, data_dir).files(), deliveries
    )
    return totals.by_day(warehouse).drop("finished_by", "log_rows")


def incremental_modifiers(
    spark: SparkSession, data_dir: str, *, late_deliveries: int = 2
) -> DataFrame:
    """Report changes to loaded modifiers when line items arrive after orders and modifiers.

    All of a day's modifiers are retained until its line items arrive, so late files can retract
    some. Returns the outcome and final row for every key that was in either modifier table before
    the late files were loaded.
    """
    files = open_export_files(spark, data_dir).files()
    warehouse = Warehouse.scratch(spark)
    is_early = " OR ".join(
        f"export_name <=> '{layout.file_name}'" for layout in (ORDERS, MODIFIERS)
    )
    _replay_export_files(warehouse, files.filter(is_early), deliveries=1)
    snapshots = [
        warehouse.snapshot(table) for table in (FACT_ORDER_ITEM_MODIFIER, DIM_MODIFIER)
    ]
    _replay_export_files(warehouse, files.filter(f"NOT ({is_early})"), late_deliveries)
    return union_all(
        totals.changes_since(warehouse, snapshot) for snapshot in snapshots
    ).select(
        "table_name",
        "row_key",
        "outcome",
        "item_selection_id",
        "modifier_id",
        "modifier_name",
        "option_group_id",
        "option_group_name",
        "sales_category",
        "price_delta",
        "qty",
        "voided",
        *STORE_DAY_KEY,
    )

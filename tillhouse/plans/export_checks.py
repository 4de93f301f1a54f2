"""Inspection jobs and data quality checks for store exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.functions.rules import LOAD_ORDER
from tillhouse.reports import quality
from tillhouse.scratch import store
from tillhouse.sources import open_export_files, open_exports
from tillhouse.sources.layouts import DAILY_LAYOUTS, ITEMS, ORDERS, PAYMENTS, Layout

_SALES_LAYOUTS = (ORDERS, PAYMENTS, ITEMS)


def _cells(
    spark: SparkSession, data_dir: str, layouts: tuple[Layout, ...]
) -> dict[Layout, DataFrame]:
    exports = open_exports(spark, data_dir)
    return {layout: exports.cells(layout) for layout in layouts}


def list_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the stores in an export directory, each with its day count and date range."""
    return quality.locations(open_export_files(spark, data_dir).listing())


def list_business_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the store-days that have an export folder, most recent first."""
    return quality.business_days(open_export_files(spark, data_dir).listing())


def scan_order_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all order files into one typed DataFrame, regardless of encoding or column order."""
    orders = open_export_files(spark, data_dir).rows(ORDERS)
    return orders.selectExpr(
        *LOAD_ORDER,
        "order_id",
        "location_name",
        "opened_at",
        "guest_count",
        "tab_name",
        "server_name",
        "revenue_center",
        "dining_option",
        "discount_amount",
        "amount",
        "total",
        "voided",
        "duration AS duration_seconds",
        "order_source",
    )


def scan_payment_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read amounts from all payment files by header name, resolving aliases of the total column."""
    payments = open_export_files(spark, data_dir).rows(PAYMENTS)
    return payments.select(
        *LOAD_ORDER, "payment_id", "check_id", "payment_type", "amount", "tip", "total"
    )


def export_file_audit(
    spark: SparkSession, data_dir: str, *, quarantine_dir: str | None = None
) -> DataFrame:
    """Report each file's encoding and its counts of valid, short and malformed records.

    Malformed records are written to a quarantine directory.
    """
    audit, malformed = quality.audit_files(open_export_files(spark, data_dir).texts())
    store(malformed, quarantine_dir)
    return audit


def export_header_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find files with missing, extra or reordered columns relative to their type's usual header."""
    return quality.header_drift(open_export_files(spark, data_dir).texts())


def preview_rows(
    spark: SparkSession, data_dir: str, *, limit: int = 5, all_columns: bool = False
) -> DataFrame:
    """Return the first `limit` raw rows of each day's order, payment and item exports."""
    preview = quality.preview(_cells(spark, data_dir, _SALES_LAYOUTS), limit)
    return preview if all_columns else preview.drop("cells")


def cell_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing and invalid values in each numeric, boolean, time and duration column."""
    return quality.profile_cells(_cells(spark, data_dir, DAILY_LAYOUTS))


def export_delivery_gaps(
    spark: SparkSession, data_dir: str, *, grace_hours: int = 48
) -> DataFrame:
    """Find the date ranges in which a store's sales exports were late or missing."""
    return quality.delivery_gaps(_cells(spark, data_dir, _SALES_LAYOUTS), grace_hours)

"""Back-office labor, kitchen and finance reports."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from tillhouse.operators.filters import filter_location
from tillhouse.plans.star_schema import Target
from tillhouse.reports import closing, estimates, kitchen, labor, money
from tillhouse.sources import open_exports
from tillhouse.sources.layouts import (
    CASH,
    ITEMS,
    ORDERS,
    PAYMENTS,
    SHIFTS,
    TICKETS,
    Layout,
)
from tillhouse.sources.report_files import ReportFolder
from tillhouse.warehouse.batch import Batch
from tillhouse.warehouse.catalog import open_warehouse
from tillhouse.warehouse.load import Load
from tillhouse.warehouse.schema import DIM_EMPLOYEE, FACT_ORDER_ITEM, FACT_PAYMENT


def _stored(spark: SparkSession, data_dir: str, *layouts: Layout) -> list[DataFrame]:
    """Return the rows a load would keep per layout, including columns the fact tables omit."""
    batch = Batch(open_exports(spark, data_dir))
    return [batch.stored(layout) for layout in layouts]


def labor_productivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute sales per labor hour and labor cost for each store-day."""
    return labor.productivity(*_stored(spark, data_dir, ORDERS, SHIFTS))


def hourly_staffing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare clocked-in staff with order volume by store and hour."""
    return labor.hourly_staffing(*_stored(spark, data_dir, ORDERS, SHIFTS))


def server_shift_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate orders, sales and tips by shift."""
    return labor.shift_sales(*_stored(spark, data_dir, ORDERS, SHIFTS))


def employee_timesheets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each employee's weekly payroll hours, pay, tips and count of shifts to review."""
    batch = Batch(open_exports(spark, data_dir).staged([ORDERS, SHIFTS]))
    return labor.timesheets(batch.stored(SHIFTS), batch.table(DIM_EMPLOYEE))


def kitchen_ticket_orders(
    spark: SparkSession, data_dir: str, *, hours: int = kitchen.MATCH_WINDOW_HOURS
) -> DataFrame:
    """Match kitchen tickets to orders by check number and time, and compute guest wait times."""
    exports = open_exports(spark, data_dir).staged([ORDERS, TICKETS])
    checks = kitchen.order_checks(exports.cells(ORDERS))
    return kitchen.match_tickets_to_orders(
        Batch(exports).stored(TICKETS), checks, hours
    )


def monthly_close(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse: Target = None,
    location_id: str | None = None,
    month: date | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Write each store's monthly totals and its sales and tax by category; return the totals.

    `month` is any date in the month to close. If `warehouse` is given, it is only read. Otherwise
    all exports are loaded first, because a correction can move a record to another month or store.
    """
    source = open_warehouse(spark, warehouse)
    tables = [FACT_ORDER_ITEM, FACT_PAYMENT]
    if warehouse is None:
        Load(source, open_exports(spark, data_dir), tables=tables).write_tables()
    month_start = month and month.replace(day=1)
    next_month = month_start and (month_start + timedelta(days=31)).replace(day=1)
    items, payments = (
        filter_location(source.read(table, month_start, next_month), location_id)
        for table in tables
    )
    folder = ReportFolder(spark, output_dir)
    categories = folder.write(categories=closing.sales_by_category(items))["categories"]
    return folder.write(months=closing.monthly_totals(categories, payments))["months"]


def order_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders that do not reconcile with their line items or payments."""
    return money.reconcile_orders(*_stored(spark, data_dir, ORDERS, ITEMS, PAYMENTS))


def cash_drawer_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute net cash movement and minimum running balance per drawer and day."""
    return money.drawer_positions(*_stored(spark, data_dir, PAYMENTS, CASH))


def payer_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify repeat payers by linking payments that share an email address or phone number."""
    return money.resolve_payer_identities(open_exports(spark, data_dir).rows(PAYMENTS))


def approx_distinct_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct card counts by store and month, and chain-wide."""
    return estimates.distinct_cards(open_exports(spark, data_dir).rows(PAYMENTS))

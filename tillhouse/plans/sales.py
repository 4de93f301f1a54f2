"""Sales reports and dashboards. All stores and dates are included unless filtered by `location_id`
or by a date `preset`, which is relative to each store's latest business date.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillhouse.functions.rules import STORE_DAY_KEY
from tillhouse.operators import filters
from tillhouse.plans.periods import ALL_DAYS
from tillhouse.reports import dashboards, menu, sales
from tillhouse.sources import open_export_files, open_exports
from tillhouse.sources.layouts import ITEMS, ORDERS, PAYMENTS, SHIFTS
from tillhouse.sources.report_files import ReportFolder
from tillhouse.warehouse.batch import Batch

# Default search pattern for the service report: servers G to K, carry-out and scan-to-order.
SERVICE_SEARCH = "^[g-k]|carry out|scan$"
DEFAULT_QUESTION = "What is doing best?"

_SALES_LAYOUTS = (ORDERS, PAYMENTS, ITEMS)


def _read_orders(
    spark: SparkSession, data_dir: str, location_id: str | None, preset: str
) -> DataFrame:
    return open_exports(spark, data_dir).select(location_id).within(preset).rows(ORDERS)


def sales_summary(
    spark: SparkSession,
    data_dir: str,
    *,
    location_id: str | None = None,
    preset: str = ALL_DAYS,
) -> DataFrame:
    """Compute gross and net sales, order and guest counts, and averages per store-day."""
    return sales.sales_kpis(
        _read_orders(spark, data_dir, location_id, preset), STORE_DAY_KEY
    )


def sales_summary_strict(
    spark: SparkSession,
    data_dir: str,
    *,
    location_id: str | None = None,
    preset: str = ALL_DAYS,
) -> DataFrame:
    """Compute each store's KPIs for a period; net sales exclude orders with a null discount."""
    orders = _read_orders(spark, data_dir, location_id, preset)
    kpis = sales.sales_kpis(orders, strict=True).drop("net_sales")
    return kpis.withColumnRenamed("strict_net_sales", "net_sales")


def date_preset_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute sales per date preset, relative to each store's latest day with orders or shifts."""
    exports = open_exports(spark, data_dir)
    return sales.sales_by_preset(exports.rows(ORDERS), exports.cells(SHIFTS))


def dining_option_mix(
    spark: SparkSession,
    data_dir: str,
    *,
    location_id: str | None = None,
    preset: str = ALL_DAYS,
) -> DataFrame:
    """Rank each store's dining options by sales."""
    orders = _read_orders(spark, data_dir, location_id, preset)
    return sales.sales_mix(orders, "dining_option").drop("sales_share")


def order_source_mix(
    spark: SparkSession,
    data_dir: str,
    *,
    location_id: str | None = None,
    preset: str = ALL_DAYS,
) -> DataFrame:
    """Compute each store's sales and sales share by order source."""
    orders = _read_orders(spark, data_dir, location_id, preset)
    return sales.sales_mix(orders, "order_source").drop("sales_rank")


def payment_mix(
    spark: SparkSession,
    data_dir: str,
    *,
    location_id: str | None = None,
    preset: str = ALL_DAYS,
) -> DataFrame:
    """Return each store's ranked payment types with payment and tip totals."""
    exports = open_exports(spark, data_dir).select(location_id).within(preset)
    return sales.payment_mix(exports.rows(PAYMENTS))


def revenue_by_day(
    spark: SparkSession,
    data_dir: str,
    *,
    location_id: str | None = None,
    preset: str = ALL_DAYS,
) -> DataFrame:
    """Aggregate each store's revenue by the calendar day on which orders were opened."""
    return sales.revenue_by_day(_read_orders(spark, data_dir, location_id, preset))


def revenue_by_month(
    spark: SparkSession,
    data_dir: str,
    *,
    location_id: str | None = None,
    preset: str = ALL_DAYS,
) -> DataFrame:
    """Aggregate each store's revenue by the calendar month in which orders were opened."""
    return sales.revenue_by_month(_read_orders(spark, data_dir, location_id, preset))


def revenue_year_over_year(
    spark: SparkSession,
    data_dir: str,
    *,
    location_id: str | None = None,
    preset: str = ALL_DAYS,
) -> DataFrame:
    """Compare each store's monthly revenue with the same month of the prior year."""
    return sales.year_over_year(_read_orders(spark, data_dir, location_id, preset))


def revenue_by_year(
    spark: SparkSession,
    data_dir: str,
    *,
    location_id: str | None = None,
    preset: str = ALL_DAYS,
) -> DataFrame:
    """Pivot each store's revenue into one row per calendar month and one column per year."""
    return sales.revenue_by_year(_read_orders(spark, data_dir, location_id, preset))


def order_listing(
    spark: SparkSession,
    data_dir: str,
    *,
    location_id: str | None = None,
    preset: str = ALL_DAYS,
    twelve_hour: bool = False,
) -> DataFrame:
    """List orders with amounts and times formatted for display."""
    orders = _read_orders(spark, data_dir, location_id, preset)
    return sales.order_listing(orders, twelve_hour=twelve_hour)


def search_orders(
    spark: SparkSession,
    data_dir: str,
    *,
    location_id: str | None = None,
    preset: str = ALL_DAYS,
    pattern: str = SERVICE_SEARCH,
) -> DataFrame:
    """List orders whose server, dining option or source matches the regex `pattern`."""
    orders = _read_orders(spark, data_dir, location_id, preset)
    return sales.order_listing(filters.search_orders(orders, pattern))


def server_performance(
    spark: SparkSession,
    data_dir: str,
    *,
    location_id: str | None = None,
    preset: str = ALL_DAYS,
) -> DataFrame:
    """Rank each store's servers by total order revenue."""
    return sales.server_performance(_read_orders(spark, data_dir, location_id, preset))


def headline_leaders(
    spark: SparkSession,
    data_dir: str,
    *,
    location_id: str | None = None,
    preset: str = ALL_DAYS,
) -> DataFrame:
    """Return each store's top menu item, first channel by name and top channel by sales."""
    exports = open_exports(spark, data_dir).select(location_id).within(preset)
    return dashboards.headline_leaders(exports.rows(ORDERS), exports.rows(ITEMS))


def sales_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up sales, discounts, voids and median visit duration by store, month and service."""
    return sales.rollup(Batch(open_exports(spark, data_dir)).stored(ORDERS))


def daily_sales_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily sales, flagging outliers against the store's recent sales on that weekday."""
    return sales.anomalies(Batch(open_exports(spark, data_dir)).stored(ORDERS))


def performance_report(
    spark: SparkSession,
    data_dir: str,
    *,
    location_id: str | None = None,
    preset: str = "past_week",
    output_dir: str | None = None,
) -> DataFrame:
    """Write each store's KPIs, trends, sales mixes and top items directly from export files."""
    exports = open_export_files(spark, data_dir).select(location_id).within(preset)
    stores = exports.days().select("location_id").distinct()
    report = dashboards.performance(
        stores, *map(exports.staged(_SALES_LAYOUTS).rows, _SALES_LAYOUTS)
    )
    return ReportFolder(spark, output_dir).write(performance=report)["performance"]


def daily_dashboard(
    spark: SparkSession,
    data_dir: str,
    *,
    location_id: str | None = None,
    day: date | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Write sales mixes and top items per store-day from export files; return the summary."""
    exports = open_export_files(spark, data_dir).select(
        location_id, [day] if day else []
    )
    orders, payments, items = map(exports.staged(_SALES_LAYOUTS).rows, _SALES_LAYOUTS)
    folder = ReportFolder(spark, output_dir)
    sections = folder.write(
        mixes=dashboards.daily_mixes(orders, payments),
        top_dishes=menu.top_dishes(items, STORE_DAY_KEY),
    )
    return folder.write(summary=dashboards.daily_summary(orders, **sections))["summary"]


def service_report(
    spark: SparkSession,
    data_dir: str,
    *,
    location_id: str | None = None,
    preset: str = ALL_DAYS,
    pattern: str = SERVICE_SEARCH,
    output_dir: str | None = None,
) -> DataFrame:
    """Write orders matching `pattern` and their servers ranked by revenue; return the ranking."""
    exports = open_exports(spark, data_dir).select(location_id).within(preset)
    matched_orders = filters.search_orders(exports.rows(ORDERS), pattern)
    sections = ReportFolder(spark, output_dir).write(
        orders=sales.order_listing(matched_orders),
        servers=sales.server_performance(matched_orders),
    )
    return sections["servers"]


def insight_summary(
    spark: SparkSession,
    data_dir: str,
    *,
    question: str = DEFAULT_QUESTION,
    location_id: str | None = None,
    preset: str = ALL_DAYS,
) -> DataFrame:
    """Generate a short text summary of each store's KPIs, top menu item and channels."""
    exports = open_exports(spark, data_dir).select(location_id).within(preset)
    return dashboards.briefings(exports.rows(ORDERS), exports.rows(ITEMS), question)

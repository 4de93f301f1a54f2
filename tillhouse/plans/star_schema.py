"""Plans that load a single warehouse table.

Each plan upserts the exports into the target table, quarantines rejected rows, and returns the
table as read back, without its audit columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.sources import open_exports
from tillhouse.sources.layouts import PAYMENTS
from tillhouse.warehouse import schema
from tillhouse.warehouse.batch import Batch
from tillhouse.warehouse.catalog import Warehouse, open_warehouse
from tillhouse.warehouse.load import Load, rebuild_house_ledger
from tillhouse.warehouse.schema import Table

Target = Warehouse | str | None


def _load_table(
    spark: SparkSession, data_dir: str, warehouse: Target, table: Table
) -> DataFrame:
    target = open_warehouse(spark, warehouse)
    Load(target, open_exports(spark, data_dir), tables=[table]).write_tables()
    return target.read(table).drop(*schema.AUDIT_COLUMNS)


def dim_location(
    spark: SparkSession, data_dir: str, *, warehouse: Target = None
) -> DataFrame:
    """Load the location dimension with each store's latest name."""
    return _load_table(spark, data_dir, warehouse, schema.DIM_LOCATION)


def dim_revenue_center(
    spark: SparkSession, data_dir: str, *, warehouse: Target = None
) -> DataFrame:
    """Load each store's revenue centers."""
    return _load_table(spark, data_dir, warehouse, schema.DIM_REVENUE_CENTER)


def dim_menu_item(
    spark: SparkSession, data_dir: str, *, warehouse: Target = None
) -> DataFrame:
    """Load menu items derived from item sales. Upserts preserve manually maintained columns."""
    return _load_table(spark, data_dir, warehouse, schema.DIM_MENU_ITEM)


def dim_modifier(
    spark: SparkSession, data_dir: str, *, warehouse: Target = None
) -> DataFrame:
    """Load the menu modifier dimension."""
    return _load_table(spark, data_dir, warehouse, schema.DIM_MODIFIER)


def dim_employee(
    spark: SparkSession, data_dir: str, *, warehouse: Target = None
) -> DataFrame:
    """Load the employee dimension from shift records."""
    return _load_table(spark, data_dir, warehouse, schema.DIM_EMPLOYEE)


def fact_order(
    spark: SparkSession, data_dir: str, *, warehouse: Target = None
) -> DataFrame:
    """Load one typed row per order, with all corrections applied."""
    return _load_table(spark, data_dir, warehouse, schema.FACT_ORDER)


def fact_check(
    spark: SparkSession, data_dir: str, *, warehouse: Target = None
) -> DataFrame:
    """Load checks from payments and line items. Server, tax and guest count are stored as null."""
    checks = _load_table(spark, data_dir, warehouse, schema.FACT_CHECK)
    return checks.drop("server_id", "tax", "guest_count")


def fact_payment(
    spark: SparkSession, data_dir: str, *, warehouse: Target = None
) -> DataFrame:
    """Load one typed row per payment attempt, with a refund flag."""
    return _load_table(spark, data_dir, warehouse, schema.FACT_PAYMENT).drop(
        "void_user", "void_approver"
    )


def fact_order_item(
    spark: SparkSession, data_dir: str, *, warehouse: Target = None
) -> DataFrame:
    """Load one typed row per line item."""
    return _load_table(spark, data_dir, warehouse, schema.FACT_ORDER_ITEM)


def fact_order_item_modifier(
    spark: SparkSession, data_dir: str, *, warehouse: Target = None
) -> DataFrame:
    """Load the latest selection per store and modifier that matches a same-day line item."""
    return _load_table(spark, data_dir, warehouse, schema.FACT_ORDER_ITEM_MODIFIER)


def fact_cash_drawer(
    spark: SparkSession, data_dir: str, *, warehouse: Target = None
) -> DataFrame:
    """Load one typed row per cash drawer action."""
    return _load_table(spark, data_dir, warehouse, schema.FACT_CASH_DRAWER)


def fact_time_entry(
    spark: SparkSession, data_dir: str, *, warehouse: Target = None
) -> DataFrame:
    """Load one typed row per shift, for days with orders only."""
    return _load_table(spark, data_dir, warehouse, schema.FACT_TIME_ENTRY)


def fact_kitchen_timing(
    spark: SparkSession, data_dir: str, *, warehouse: Target = None
) -> DataFrame:
    """Load station tickets with durations in seconds. The export has no order or line item IDs."""
    tickets = _load_table(spark, data_dir, warehouse, schema.FACT_KITCHEN_TIMING)
    return tickets.drop("order_id", "item_selection_id")


def fact_house_account_txn(
    spark: SparkSession, data_dir: str, *, warehouse: Target = None
) -> DataFrame:
    """Rebuild the house account ledger, with each charge and the account's running balance.

    Balances depend on the full history, so when `warehouse` is given, the exported payments are
    first merged with its existing payments.
    """
    target = open_warehouse(spark, warehouse)
    if warehouse is None:
        payments = Batch(open_exports(spark, data_dir)).stored(PAYMENTS)
    else:
        payments = fact_payment(spark, data_dir, warehouse=target)
    rebuild_house_ledger(target, payments)
    return target.read(schema.FACT_HOUSE_ACCOUNT_TXN).select(
        "txn_id",
        "account_number",
        "payment_id",
        "business_date",
        "amount",
        "balance_after",
    )

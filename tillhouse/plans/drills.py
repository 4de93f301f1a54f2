"""Dry runs of maintenance operations on a populated warehouse.

Each job runs on real exports in a scratch warehouse and returns the resulting data, so a reload,
restart or merge can be previewed before it is run in production.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillhouse.operators.grouping import deduplicate_by_load_order
from tillhouse.operators.joins import flag_matches
from tillhouse.plans.periods import LAST_MONTH_START, QUARTER_START
from tillhouse.scratch import checkpoint, new_scratch_path
from tillhouse.sources import open_exports
from tillhouse.sources.layouts import ITEMS, PAYMENTS
from tillhouse.warehouse import facts, merge, totals
from tillhouse.warehouse.catalog import Warehouse
from tillhouse.warehouse.load import Load, resume
from tillhouse.warehouse.schema import FACT_ORDER, FACT_PAYMENT, LOADED_TABLES

# Default reload scenario: the busiest store, an old date, recent dates and a date with no exports.
RELOAD_STORE = "4100"
RELOAD_DATES = (
    date(2024, 1, 2),
    date(2025, 3, 22),
    date(2025, 3, 28),
    date(2025, 3, 29),
    date(2031, 1, 1),
)

# Payment columns that can change after the initial export.
SETTLEMENT_COLUMNS = ("business_date", "tip", "status", "email")


def reload_selected_days(
    spark: SparkSession,
    data_dir: str,
    *,
    location_id: str = RELOAD_STORE,
    dates: Iterable[date] = RELOAD_DATES,
) -> DataFrame:
    """Run a full load, reload `dates` for one store, and return orders with their last load run."""
    warehouse = Warehouse.scratch(spark)
    exports = open_exports(spark, data_dir)
    Load(warehouse, exports).run()
    Load(warehouse, exports.select(location_id, dates)).run()
    return warehouse.read(FACT_ORDER).selectExpr(
        "order_id",
        "location_id",
        "business_date",
        "amount",
        "tip",
        "load_run AS last_run",
    )


def resume_interrupted_load(
    spark: SparkSession, data_dir: str, *, loaded_before: date = QUARTER_START
) -> DataFrame:
    """Load the older dates, interrupt the next load after the order fact table, and resume it.

    Return each store-day's control totals and the run that completed it.
    """
    warehouse = Warehouse.scratch(spark)
    exports = open_exports(spark, data_dir)
    Load(warehouse, exports.between(before=loaded_before)).run()
    partial_tables = LOADED_TABLES[: LOADED_TABLES.index(FACT_ORDER) + 1]
    Load(
        warehouse, exports.between(since=loaded_before), tables=partial_tables
    ).write_tables()
    resume(warehouse, exports)
    return totals.by_day(warehouse).drop("checks", "shifts")


def upsert_by_key(
    spark: SparkSession,
    data_dir: str,
    *,
    stored_before: date = LAST_MONTH_START,
    resent_since: date = QUARTER_START,
    supplied: Sequence[str] = SETTLEMENT_COLUMNS,
) -> DataFrame:
    """Load older payments, upsert the `supplied` columns of newer ones, and return each outcome."""
    warehouse = Warehouse.scratch(spark)
    exports = open_exports(spark, data_dir)
    historical = exports.between(before=stored_before).rows(PAYMENTS)
    warehouse.upsert(FACT_PAYMENT, facts.payments(historical))
    updates = deduplicate_by_load_order(
        exports.between(since=resent_since).rows(PAYMENTS), "payment_id"
    )
    merged = warehouse.upsert(FACT_PAYMENT, updates.select("payment_id", *supplied))
    output_cols = (
        "business_date",
        "payment_type",
        "amount",
        "refunded",
        "tip",
        "status",
        "email",
    )
    return merged.select("payment_id", *output_cols, "outcome")


def insert_if_absent(
    spark: SparkSession, data_dir: str, *, stored_before: date = QUARTER_START
) -> DataFrame:
    """Build a table of distinct (store, menu item) pairs and flag those inserted by newer sales."""
    exports = open_exports(spark, data_dir)
    path = new_scratch_path(spark, "dishes-sold")
    keys = ["location_id", "menu_item_id"]
    historical, incoming = (
        batch.rows(ITEMS).select(keys).dropna()
        for batch in (
            exports.between(before=stored_before),
            exports.between(since=stored_before),
        )
    )
    existing = checkpoint(merge.insert_if_absent(historical, path))
    merged = merge.insert_if_absent(incoming, path)
    return flag_matches(merged, existing, keys, "known").selectExpr(
        *keys, "NOT known AS inserted"
    )

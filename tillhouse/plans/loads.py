"""Warehouse provisioning, loading and key validation."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillhouse.concurrency import run_concurrently
from tillhouse.functions.rules import LOAD_ORDER, STORE_DAY_KEY
from tillhouse.operators.filters import filter_dates, filter_location
from tillhouse.operators.grouping import aggregate
from tillhouse.plans.star_schema import Target
from tillhouse.scratch import store
from tillhouse.sources import open_export_files, open_exports
from tillhouse.sources.layouts import ITEMS, MODIFIERS, PAYMENTS
from tillhouse.warehouse import checks, constraints, facts, raw, totals
from tillhouse.warehouse.batch import Batch, layouts_for
from tillhouse.warehouse.catalog import Warehouse, open_warehouse
from tillhouse.warehouse.load import Load, load_valid_days
from tillhouse.warehouse.schema import (
    DIM_LOCATION,
    FACT_ORDER,
    LOADED_TABLES,
    RUN_LOG,
    Table,
)


def provision_warehouse(
    spark: SparkSession, data_dir: str, *, warehouse: Target = None
) -> DataFrame:
    """Create the schemas and tables, load the location dimension and describe the catalog.

    Provisioning runs twice, so the result shows that it is idempotent and preserves existing data.
    """
    target = open_warehouse(
        spark, warehouse or Warehouse.scratch(spark, in_catalog=True)
    )
    target.provision()
    Load(target, open_exports(spark, data_dir), tables=[DIM_LOCATION]).write_tables()
    target.provision()
    return target.describe()


def load_export_tree(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse: Target = None,
    location_id: str | None = None,
    dates: Iterable[date] = (),
) -> DataFrame:
    """Load CSV exports into five dimensions, seven facts and the run log; return control totals.

    Malformed records, rows missing a key or name, and foreign key violations are written to the
    run's directory under the warehouse's `staging` directory.
    """
    target = open_warehouse(spark, warehouse)
    exports = open_export_files(spark, data_dir).select(location_id, dates)
    Load(target, exports).run(report_orphans=True)
    return totals.by_table(target)


def stage_raw_exports(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse: Target = None,
    location_id: str | None = None,
    dates: Iterable[date] = (),
) -> DataFrame:
    """Stage the selected exports with all columns unmodified and return the staged records.

    Data that the star schema drops or cannot parse is preserved under `staging/raw_exports`. The
    first five rows of each file are flagged for previews.
    """
    target = open_warehouse(spark, warehouse)
    files = open_export_files(spark, data_dir).select(location_id, dates)
    raw.stage_files(target, files)
    return filter_dates(
        filter_location(target.read(raw.RAW_EXPORTS), location_id), files.dates
    )


def load_business_days(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse: Target = None,
    location_id: str | None = None,
    dates: Iterable[date] = (),
) -> DataFrame:
    """Load store-days that pass all constraints; return each day's status and order count."""
    target = open_warehouse(spark, warehouse)
    statuses = load_valid_days(
        target, open_exports(spark, data_dir).select(location_id, dates)
    )
    order_counts = aggregate(
        target.read(FACT_ORDER), STORE_DAY_KEY, stored_orders="count(*)"
    )
    return statuses.join(order_counts, list(STORE_DAY_KEY), "left").fillna(
        {"stored_orders": 0}
    )


def etl_run_log(
    spark: SparkSession, data_dir: str, *, warehouse: Target = None
) -> DataFrame:
    """Load the exports and return the audit log, with the row count submitted to each table."""
    target = open_warehouse(spark, warehouse)
    Load(target, open_exports(spark, data_dir)).run()
    return target.read(RUN_LOG).drop("started_at", "finished_at", "load_run")


def loadable_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pre-load check: count rows per store-day and export, and flag whether they would load."""
    return constraints.count_rows_by_day(open_exports(spark, data_dir))


def check_payment_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each day's payment attempts by check."""
    return checks.from_payments(open_exports(spark, data_dir).rows(PAYMENTS))


def checks_from_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each day's checks from their first line item, including unpaid checks."""
    return checks.from_items(open_exports(spark, data_dir).rows(ITEMS))


def reconcile_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each day's checks from payments and line items, before cross-day deduplication."""
    exports = open_exports(spark, data_dir)
    return checks.reconcile(exports.rows(PAYMENTS), exports.rows(ITEMS))


def modifiers_with_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all valid modifier selections; the fact table keeps only the latest per modifier."""
    batch = Batch(open_exports(spark, data_dir))
    valid = facts.screen_modifiers(
        batch.rows(MODIFIERS), batch.exports.rows(ITEMS)
    ).filter("kept")
    return valid.select(
        *LOAD_ORDER,
        "modifier_selection_id",
        "item_selection_id",
        "modifier_name",
        "net_price",
    )


def set_aside_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pre-load check: report the source and reason for each row that a table would reject."""
    batch = Batch(open_exports(spark, data_dir).staged(layouts_for(LOADED_TABLES)))
    return batch.set_aside(LOADED_TABLES).drop("record")


def key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pre-load check: report missing keys, duplicate keys and missing names by export and store."""
    return constraints.find_key_violations(open_exports(spark, data_dir))


def foreign_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pre-load check: report orphaned fact rows whose parent is missing from the exports."""
    batch = Batch(open_exports(spark, data_dir).staged(layouts_for(LOADED_TABLES)))

    def extract_keys(table: Table) -> DataFrame:
        df = batch.table(table)
        fk_columns = [
            column.name for column in table.foreign_keys if column.name in df.columns
        ]
        return store(df.select(table.key, *fk_columns))

    keys = run_concurrently(
        spark, {table: partial(extract_keys, table) for table in LOADED_TABLES}
    )
    return constraints.find_foreign_key_violations(keys, keys)

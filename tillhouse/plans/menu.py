"""Menu and kitchen reports."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillhouse.operators.filters import filter_location, filter_lookback, lookback_start
from tillhouse.operators.joins import IdSet
from tillhouse.plans.periods import ALL_DAYS, AS_OF
from tillhouse.plans.star_schema import Target
from tillhouse.reports import estimates, menu
from tillhouse.scratch import checkpoint
from tillhouse.sources import open_exports
from tillhouse.sources.layouts import ITEMS, MODIFIERS, ORDERS, TICKETS
from tillhouse.warehouse import facts
from tillhouse.warehouse.batch import Batch
from tillhouse.warehouse.catalog import open_warehouse
from tillhouse.warehouse.schema import DIM_MENU_ITEM, FACT_ORDER, FACT_ORDER_ITEM

_MENU_TABLES = (FACT_ORDER_ITEM, FACT_ORDER, DIM_MENU_ITEM)


def menu_leaders(
    spark: SparkSession,
    data_dir: str | None,
    *,
    warehouse: Target = None,
    location_id: str | None = None,
    as_of: date = AS_OF,
    lookback_days: int = 7,
    limit: int = 5,
) -> DataFrame:
    """Return each store's best-selling menu items in the lookback window.

    The item, order and menu tables are read from `warehouse` if given. Otherwise they are derived
    from the exports, applying corrections only to line items with a version dated in the window.
    """
    if warehouse is None:
        batch = Batch(open_exports(spark, data_dir))
        recent_ids = IdSet(
            filter_lookback(batch.exports.rows(ITEMS), as_of, lookback_days), ITEMS.key
        )
        corrected = facts.order_items(recent_ids.keep(batch.rows(ITEMS))).select(
            menu.LINE_COLUMNS
        )
        items = checkpoint(filter_lookback(corrected, as_of, lookback_days))
        orders = facts.orders(IdSet(items, "order_id").keep(batch.rows(ORDERS)))
        menu_items = batch.table(DIM_MENU_ITEM)
    else:
        source = open_warehouse(spark, warehouse)
        items = source.read(FACT_ORDER_ITEM, since=lookback_start(as_of, lookback_days))
        orders = source.snapshot(FACT_ORDER).look_up(IdSet(items, "order_id"))
        menu_items = source.read(DIM_MENU_ITEM)
    item_sales = menu.item_sales(
        items, filter_location(orders, location_id), menu_items
    )
    return menu.top_selling_items(item_sales, limit=limit)


def item_sales_enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich line items with the order's store and channel and the menu item's name and group."""
    return menu.item_sales(
        *map(Batch(open_exports(spark, data_dir)).table, _MENU_TABLES)
    )


def top_menu_items(
    spark: SparkSession,
    data_dir: str,
    *,
    location_id: str | None = None,
    preset: str = ALL_DAYS,
    limit: int = 10,
) -> DataFrame:
    """Return each store's top menu items by sales, with quantities sold."""
    exports = open_exports(spark, data_dir).select(location_id).within(preset)
    return menu.top_dishes(exports.rows(ITEMS), limit=limit)


def menu_item_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the effective-dated history of each menu item's name and group per store."""
    return menu.history(open_exports(spark, data_dir).rows(ITEMS))


def modifier_attach_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how often each menu item is ordered with each modifier."""
    exports = open_exports(spark, data_dir)
    return menu.modifier_attach_rates(
        Batch(exports).stored(ITEMS), exports.rows(MODIFIERS)
    )


def item_pair_affinity(
    spark: SparkSession, data_dir: str, *, min_baskets: int = 5
) -> DataFrame:
    """Find pairs of menu items that are ordered together, to inform promotions."""
    return menu.pair_affinity(open_exports(spark, data_dir).rows(ITEMS), min_baskets)


def frequent_item_sets(
    spark: SparkSession,
    data_dir: str,
    *,
    min_baskets: int = 5,
    min_support: float = 0.005,
) -> DataFrame:
    """Find frequent itemsets in orders as candidates for set meals."""
    items = open_exports(spark, data_dir).rows(ITEMS)
    return menu.set_meal_candidates(items, min_baskets, min_support)


def approx_frequent_requests(
    spark: SparkSession, data_dir: str, *, min_share: float = 0.005
) -> DataFrame:
    """Estimate the most frequent free-text requests as candidates for standard menu options."""
    return estimates.frequent_requests(
        open_exports(spark, data_dir).rows(MODIFIERS), min_share
    )


def approx_kitchen_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate ticket time percentiles per station, by store and chain-wide."""
    return estimates.ticket_percentiles(open_exports(spark, data_dir).rows(TICKETS))

"""Menu reports: item rankings, menu history, modifier attach rates and market basket analysis."""

from __future__ import annotations

import math
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame

from tillhouse.functions.display import format_dollars
from tillhouse.functions.measures import sum_money, ratio, total
from tillhouse.functions.rules import IS_NOT_VOIDED, STORE_KEY, UNKNOWN_ITEM
from tillhouse.operators import cooccurrence
from tillhouse.operators.grouping import aggregate, first_per_group, over, top_per_group
from tillhouse.operators.joins import broadcast_if_small, skew_join
from tillhouse.scratch import checkpoint

# Columns that `item_sales` reads from the item fact table.
LINE_COLUMNS = (
    "item_selection_id order_id menu_item_id business_date qty net_price".split()
)


def top_dishes(
    items: DataFrame, by: Sequence[str] = STORE_KEY, limit: int = 10
) -> DataFrame:
    """Return the top items by sales, grouped by the name recorded on each line item."""
    totals = aggregate(
        items.dropna(subset=["menu_item_name"]),
        [*by, "menu_item_name"],
        sales=sum_money("net_price"),
        qty_sold=total("qty"),
    )
    top = top_per_group(
        totals, by, ["sales DESC", "menu_item_name"], limit, "item_rank"
    )
    sales_text = f"{format_dollars('sales', 0)} AS sales_text"
    return top.selectExpr(
        *by, "item_rank", "menu_item_name", "sales", "qty_sold", sales_text
    )


def item_sales(
    fact_items: DataFrame, fact_orders: DataFrame, menu: DataFrame
) -> DataFrame:
    """Add store, order source and menu attributes to line items that have a matching order."""
    lines = fact_items.select(LINE_COLUMNS)
    orders = fact_orders.select("order_id", "location_id", "order_source")
    menu_lookup = checkpoint(
        menu.select("menu_item_id", "menu_item_name", "menu_group")
    )
    joined = skew_join(lines, orders, ["order_id"])
    return skew_join(
        joined, broadcast_if_small(menu_lookup), ["menu_item_id"], "left"
    ).selectExpr(
        "item_selection_id",
        "order_id",
        "location_id",
        "business_date",
        "order_source",
        f"coalesce(menu_item_name, '{UNKNOWN_ITEM}') AS menu_item_name",
        "menu_group",
        "qty",
        "net_price",
    )


def top_selling_items(
    sales: DataFrame, by: Sequence[str] = STORE_KEY, limit: int = 5
) -> DataFrame:
    """Return the top items in `item_sales` output by quantity, then sales. Sums may be null."""
    totals = aggregate(
        sales, [*by, "menu_item_name"], qty_sold="sum(qty)", sales="sum(net_price)"
    )
    order_by = ["qty_sold DESC NULLS LAST", "sales DESC NULLS LAST", "menu_item_name"]
    top = top_per_group(totals, by, order_by, limit, "item_rank")
    return top.select(*by, "item_rank", "menu_item_name", "qty_sold", "sales")


def history(items: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of item name and group per store, with no overlaps or gaps."""
    item_key = ["location_id", "menu_item_id"]
    window = over(item_key, ["business_date"])
    tracked_attrs = "struct(menu_item_name, menu_group)"
    valid_items = items.dropna(subset=["menu_item_id", "menu_item_name"])
    changes = (
        first_per_group(valid_items, [*item_key, "business_date"], ["line_no"])
        .selectExpr(
            "*", f"lag({tracked_attrs}) {window} <=> {tracked_attrs} AS is_same"
        )
        .filter("NOT is_same")
    )
    return changes.selectExpr(
        *item_key,
        f"row_number() {window} AS version_no",
        "menu_item_name",
        "menu_group",
        "business_date AS effective_from",
        f"date_sub(lead(business_date) {window}, 1) AS effective_to",
    ).selectExpr("*", "effective_to IS NULL AS is_current")


def modifier_attach_rates(stored_items: DataFrame, modifiers: DataFrame) -> DataFrame:
    """Compute the share of each menu item's lines that have each modifier, excluding voids."""
    lines = stored_items.filter(f"menu_item_id IS NOT NULL AND {IS_NOT_VOIDED}").select(
        "item_selection_id", "menu_item_id"
    )
    valid_modifiers = modifiers.filter(f"modifier_id IS NOT NULL AND {IS_NOT_VOIDED}")
    valid_modifiers = valid_modifiers.select(
        "item_selection_id", "modifier_id"
    ).distinct()
    modifier_counts = aggregate(
        skew_join(valid_modifiers, lines, ["item_selection_id"]),
        ["menu_item_id", "modifier_id"],
        lines_with_modifier="count(*)",
    )
    line_counts = aggregate(lines, ["menu_item_id"], lines_sold="count(*)")
    return skew_join(modifier_counts, line_counts, ["menu_item_id"]).selectExpr(
        "*", f"{ratio('lines_with_modifier', 'lines_sold')} AS attach_rate"
    )


def _build_baskets(items: DataFrame) -> tuple[DataFrame, int]:
    """Return distinct (basket, item) rows and the basket count, with one basket per order."""
    lines = items.filter(IS_NOT_VOIDED).selectExpr(
        "order_id AS basket", "menu_item_id AS item"
    )
    basket_items = checkpoint(lines.dropna().distinct())
    return basket_items, basket_items.select("basket").distinct().count()


def pair_affinity(items: DataFrame, min_baskets: int = 5) -> DataFrame:
    """Find frequent item pairs and compute their lift and their confidence in each direction."""
    basket_items, basket_count = _build_baskets(items)
    return cooccurrence.find_frequent_pairs(basket_items, min_baskets).selectExpr(
        "item_a",
        "item_b",
        "baskets",
        "baskets / baskets_a AS confidence_a",
        "baskets / baskets_b AS confidence_b",
        f"baskets * {basket_count}D / (CAST(baskets_a AS double) * baskets_b) AS lift",
    )


def set_meal_candidates(
    items: DataFrame, min_baskets: int = 5, min_support: float = 0.005
) -> DataFrame:
    """Find frequent itemsets of any size that meet both `min_baskets` and `min_support`."""
    basket_items, basket_count = _build_baskets(items)
    min_count = max(min_baskets, math.ceil(Fraction(str(min_support)) * basket_count))
    return cooccurrence.find_frequent_itemsets(basket_items, min_count).selectExpr(
        "array_join(CAST(items AS array<string>), ',') AS item_set",
        "size(items) AS set_size",
        "baskets",
        f"{ratio('baskets', str(basket_count))} AS support",
    )

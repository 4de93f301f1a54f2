"""Derive dimensions, which have no export of their own, from the records that reference them.

Each function takes typed export rows and returns one row per key, with its source store-day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from tillhouse.functions.rules import (
    REVENUE_CENTER_ID,
    REVENUE_CENTER_NAME,
    STORE_DAY_KEY,
)
from tillhouse.operators.grouping import (
    aggregate,
    first_per_group,
    deduplicate_by_load_order,
)

_LINEAGE_COLUMNS = ("location_id AS source_location_id", "business_date AS source_date")

# For each key, select its first row from the last store-day in load order.
LATEST_RECORD_ORDER = ("location_id DESC", "business_date DESC", "line_no")


def _get_latest_named_records(df: DataFrame, key_col: str, name_col: str) -> DataFrame:
    valid_df = df.filter(f"{key_col} IS NOT NULL AND {name_col} IS NOT NULL")
    return first_per_group(valid_df, [key_col], LATEST_RECORD_ORDER)


def locations(orders: DataFrame) -> DataFrame:
    """Return each store with its latest name. `timezone` is null because no export provides it."""
    return _get_latest_named_records(orders, "location_id", "location_name").selectExpr(
        "location_id",
        "location_name",
        "CAST(NULL AS string) AS timezone",
        *_LINEAGE_COLUMNS,
    )


def revenue_centers(orders: DataFrame) -> DataFrame:
    """Return each store's revenue centers.

    A center can occur with several combinations of dining area and service period. Of those on the
    center's latest day, the combination whose first occurrence comes last is kept.
    """
    attribute_cols = ["revenue_center", "dining_area", "service_period"]
    first_occurrences = aggregate(
        orders, [*STORE_DAY_KEY, *attribute_cols], line_no="min(line_no)"
    )
    keyed_df = first_occurrences.selectExpr("*", f"{REVENUE_CENTER_ID} AS center_id")
    return deduplicate_by_load_order(keyed_df, "center_id").selectExpr(
        "center_id",
        f"{REVENUE_CENTER_NAME} AS center_name",
        "dining_area",
        "service_period",
        *_LINEAGE_COLUMNS,
    )


def menu_items(items: DataFrame) -> DataFrame:
    """Return the latest name and menu hierarchy for each menu item."""
    return _get_latest_named_records(
        items, "menu_item_id", "menu_item_name"
    ).selectExpr(
        "CAST(menu_item_id AS string) AS menu_item_id",
        "menu_item_name",
        "menu_group",
        "menu_subgroup",
        "menu_name",
        "sales_category",
        *_LINEAGE_COLUMNS,
    )


def modifiers(kept_modifiers: DataFrame) -> DataFrame:
    """Return the latest name and option group for each chain-wide modifier."""
    return _get_latest_named_records(
        kept_modifiers, "modifier_id", "modifier_name"
    ).selectExpr(
        "CAST(modifier_id AS string) AS modifier_id",
        "CAST(option_group_id AS string) AS option_group_id",
        "option_group_name",
        "modifier_name",
        "sales_category",
        *_LINEAGE_COLUMNS,
    )


def employees(shifts: DataFrame) -> DataFrame:
    """Return the latest name and job title for each employee, deduplicated across stores."""
    return _get_latest_named_records(shifts, "employee_id", "employee_name").selectExpr(
        "CAST(employee_id AS string) AS employee_id",
        "employee_name AS display_name",
        "job_title AS role",
        *_LINEAGE_COLUMNS,
    )

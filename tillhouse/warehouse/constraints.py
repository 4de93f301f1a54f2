"""Queries that validate primary key, not-null and foreign key constraints."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

from tillhouse.functions.literals import string_literal_list
from tillhouse.functions.measures import total
from tillhouse.functions.rules import STORE_DAY_KEY
from tillhouse.operators.grouping import aggregate, union_all
from tillhouse.operators.joins import IdSet, skew_join
from tillhouse.sources.exports import Exports
from tillhouse.sources.layouts import DAILY_LAYOUTS, ITEMS, MODIFIERS, ORDERS, SHIFTS
from tillhouse.warehouse import schema
from tillhouse.warehouse.batch import DIMENSION_NAME_COLUMNS, Batch, layouts_for
from tillhouse.warehouse.schema import Table

# Reasons for rejecting a store-day, in priority order. Only the first that applies is reported.
REJECTION_REASONS = (
    "no_location_name",
    "null_key",
    "null_name",
    "orphan_item",
    "orphan_modifier",
)

_REQUIRED_NAME_COLUMNS = {
    ORDERS: DIMENSION_NAME_COLUMNS[schema.DIM_LOCATION],
    ITEMS: DIMENSION_NAME_COLUMNS[schema.DIM_MENU_ITEM],
    MODIFIERS: DIMENSION_NAME_COLUMNS[schema.DIM_MODIFIER],
    SHIFTS: DIMENSION_NAME_COLUMNS[schema.DIM_EMPLOYEE],
}

# Line items also require check and menu item IDs. A modifier without an ID is valid free text.
_NULL_KEY_CONDITIONS = {
    ITEMS: "item_selection_id IS NULL OR check_id IS NULL OR menu_item_id IS NULL",
    MODIFIERS: "false",
}


def count_rows_by_day(exports: Exports) -> DataFrame:
    """Count each export's rows per store-day. Days without orders are flagged as not loadable."""
    records = union_all(
        exports.cells(layout).selectExpr(*STORE_DAY_KEY, f"{i} AS export")
        for i, layout in enumerate(DAILY_LAYOUTS)
    )
    count_exprs = {
        layout.table: f"count_if(export = {i})"
        for i, layout in enumerate(DAILY_LAYOUTS)
    }
    daily_counts = aggregate(records, STORE_DAY_KEY, **count_exprs)
    return daily_counts.selectExpr("*", f"{ORDERS.table} > 0 AS is_loadable")


def find_key_violations(exports: Exports) -> DataFrame:
    """Count null keys, duplicate keys and missing required names per export and store."""
    records = union_all(
        exports.rows(layout).selectExpr(
            f"'{layout.table}' AS table_name",
            *STORE_DAY_KEY,
            f"{layout.key} AS id",
            (
                "{} IS NOT NULL AND {} IS NULL AS nameless".format(
                    *_REQUIRED_NAME_COLUMNS[layout]
                )
                if layout in _REQUIRED_NAME_COLUMNS
                else "false AS nameless"
            ),
        )
        for layout in DAILY_LAYOUTS
    )
    key_stats = aggregate(
        records,
        ["table_name", "location_id", "id"],
        uses="count(*)",
        moved="min(business_date) < max(business_date)",
        nameless="count_if(nameless)",
    )
    return aggregate(
        key_stats,
        ["table_name", "location_id"],
        row_count=total("uses"),
        null_keys=total("IF(id IS NULL, uses, 0)"),
        repeated_keys="count_if(id IS NOT NULL AND uses > 1)",
        surplus_rows=total("IF(id IS NULL, 0, uses - 1)"),
        moved_keys="count_if(id IS NOT NULL AND moved)",
        null_names=total("nameless"),
    )


def find_foreign_key_violations(
    children: Mapping[Table, DataFrame], parents: Mapping[Table, DataFrame]
) -> DataFrame:
    """Return one row per non-null foreign key in `children` that has no match in `parents`."""
    violation_dfs = []
    for parent, parent_df in parents.items():
        foreign_key_dfs = [
            child_df.filter(f"{column.name} IS NOT NULL").selectExpr(
                f"'{child.name}' AS child_table",
                f"'{column.name}' AS child_column",
                f"{child.key} AS child_id",
                f"{column.name} AS value",
            )
            for child, child_df in children.items()
            for column in child.foreign_keys
            if column.parent == parent.name and column.name in child_df.columns
        ]
        if foreign_key_dfs:
            parent_keys = parent_df.selectExpr(f"{parent.key} AS value")
            violation_dfs.append(
                skew_join(
                    union_all(foreign_key_dfs), parent_keys, ["value"], "left_anti"
                ).selectExpr(
                    "child_table",
                    "child_column",
                    "child_id",
                    f"'{parent.name}' AS parent_table",
                    "CAST(value AS string) AS missing_value",
                )
            )
    return union_all(violation_dfs)


def filter_unresolved_violations(
    violations: DataFrame, parents: Mapping[Table, DataFrame]
) -> DataFrame:
    """Return the checkpointed foreign key violations that additional parent rows do not resolve."""
    parent_names = {
        row.parent_table
        for row in violations.select("parent_table").distinct().collect()
    }
    resolved_dfs = []
    for parent, parent_df in parents.items():
        if parent.name in parent_names:
            missing_keys = violations.filter(
                f"parent_table = '{parent.name}'"
            ).selectExpr(
                f"try_cast(missing_value AS {parent.columns[0].data_type}) AS {parent.key}"
            )
            matched_df = IdSet(missing_keys, parent.key).keep(parent_df)
            resolved_dfs.append(
                matched_df.selectExpr(
                    f"'{parent.name}' AS parent_table",
                    f"STRING({parent.key}) AS missing_value",
                )
            )
    if not resolved_dfs:
        return violations
    return skew_join(
        violations,
        union_all(resolved_dfs),
        ["parent_table", "missing_value"],
        "left_anti",
    )


def validate_days(exports: Exports) -> DataFrame:
    """Return each store-day's `status` (loaded, rejected or skipped) and any rejection `reason`."""
    return validate_batch(Batch(exports, require_orders=False))


def _find_orphan_items(batch: Batch) -> DataFrame:
    """Return the store-day of each order that line items reference but that day's export lacks."""
    order_refs = union_all(
        batch.rows(layout).selectExpr(
            *STORE_DAY_KEY, "order_id", f"{layout == ITEMS} AS on_line"
        )
        for layout in (ITEMS, ORDERS)
    ).filter("order_id IS NOT NULL")
    orders = aggregate(
        order_refs, ["order_id", *STORE_DAY_KEY], orphan_item="every(on_line)"
    )
    return orders.filter("orphan_item").drop("order_id")


def validate_batch(batch: Batch) -> DataFrame:
    """Like `validate_days`, but for a batch created with `require_orders=False`."""
    flag_dfs = [
        batch.rows(ORDERS).selectExpr(
            *STORE_DAY_KEY,
            "true AS has_orders",
            "location_name IS NOT NULL AS has_name",
        ),
        _find_orphan_items(batch),
        batch.submitted(MODIFIERS).selectExpr(
            *STORE_DAY_KEY,
            "item_selection_id IS NOT NULL AND NOT on_known_line AS orphan_modifier",
        ),
    ]
    for layout in layouts_for(schema.LOADED_TABLES):
        null_key_expr = _NULL_KEY_CONDITIONS.get(layout, f"{layout.key} IS NULL")
        flag_dfs.append(
            batch.rows(layout).selectExpr(
                *STORE_DAY_KEY, f"{null_key_expr} AS null_key"
            )
        )
    for layout in (ITEMS, MODIFIERS, SHIFTS):
        key_col, name_col = _REQUIRED_NAME_COLUMNS[layout]
        keyed_df = batch.submitted(layout).filter(f"{key_col} IS NOT NULL")
        null_name_flags = aggregate(
            keyed_df,
            [*STORE_DAY_KEY, key_col],
            null_name=f"min_by({name_col} IS NULL, line_no)",
        )
        flag_dfs.append(null_name_flags.drop(key_col))

    daily_flags = aggregate(
        union_all(flag_dfs),
        STORE_DAY_KEY,
        has_orders="count_if(has_orders) > 0",
        no_location_name="count_if(has_name) = 0",
        **{reason: f"count_if({reason}) > 0" for reason in REJECTION_REASONS[1:]},
    )
    reason_position = (
        f"CAST(array_position(array({', '.join(REJECTION_REASONS)}), true) AS int)"
    )
    reason = f"IF(has_orders, get(array({string_literal_list(REJECTION_REASONS)}), {reason_position} - 1), NULL)"
    return daily_flags.selectExpr(
        *STORE_DAY_KEY,
        f"IF(has_orders, IF({reason} IS NULL, 'loaded', 'rejected'), 'skipped') AS status",
        f"{reason} AS reason",
    )

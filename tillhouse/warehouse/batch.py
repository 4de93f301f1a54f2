"""Transform a batch of exports into DataFrames ready to be written to the warehouse."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame

from tillhouse.concurrency import once
from tillhouse.functions.rules import LOAD_ORDER
from tillhouse.operators.corrections import deduplicate_by_numeric_key
from tillhouse.operators.grouping import deduplicate_by_load_order, union_all
from tillhouse.operators.store_days import StoreDays
from tillhouse.scratch import store
from tillhouse.sources.exports import Exports, parse_cells
from tillhouse.sources.layouts import (
    CASH,
    DAILY_LAYOUTS,
    ITEMS,
    MODIFIERS,
    ORDERS,
    PAYMENTS,
    SHIFTS,
    TICKETS,
    Layout,
)
from tillhouse.warehouse import checks, dimensions, facts, schema
from tillhouse.warehouse.schema import Table

# Maps each table to its transform function and the exports that function takes as input.
_DERIVATIONS = {
    schema.DIM_LOCATION: (dimensions.locations, [ORDERS]),
    schema.DIM_REVENUE_CENTER: (dimensions.revenue_centers, [ORDERS]),
    schema.DIM_MENU_ITEM: (dimensions.menu_items, [ITEMS]),
    schema.DIM_MODIFIER: (dimensions.modifiers, [MODIFIERS]),
    schema.DIM_EMPLOYEE: (dimensions.employees, [SHIFTS]),
    schema.FACT_ORDER: (facts.orders, [ORDERS]),
    schema.FACT_CHECK: (checks.derive, [ORDERS, PAYMENTS, ITEMS]),
    schema.FACT_PAYMENT: (facts.payments, [PAYMENTS]),
    schema.FACT_ORDER_ITEM: (facts.order_items, [ITEMS]),
    schema.FACT_ORDER_ITEM_MODIFIER: (facts.item_modifiers, [MODIFIERS]),
    schema.FACT_CASH_DRAWER: (facts.cash_entries, [CASH]),
    schema.FACT_TIME_ENTRY: (facts.time_entries, [SHIFTS]),
    schema.FACT_KITCHEN_TIMING: (facts.kitchen_timings, [TICKETS]),
}

# The largest and widest fact tables, which are the most expensive to sort and shuffle.
_WIDE_FACTS = (schema.FACT_ORDER, schema.FACT_PAYMENT, schema.FACT_ORDER_ITEM)

# Source columns for each dimension's key and required name.
DIMENSION_NAME_COLUMNS = {
    schema.DIM_LOCATION: ("location_id", "location_name"),
    schema.DIM_MENU_ITEM: ("menu_item_id", "menu_item_name"),
    schema.DIM_MODIFIER: ("modifier_id", "modifier_name"),
    schema.DIM_EMPLOYEE: ("employee_id", "employee_name"),
}


def layouts_for(tables: Iterable[Table]) -> list[Layout]:
    """Return the layouts of the exports required to load the given tables."""
    required = {
        ORDERS,
        *(layout for table in tables for layout in _DERIVATIONS[table][1]),
    }
    if MODIFIERS in required:
        required.add(ITEMS)
    return [layout for layout in DAILY_LAYOUTS if layout in required]


class Batch:
    """Exports for all loadable store-days, meaning those with at least one order.

    Set `require_orders=False` to include days without orders so their shifts are not dropped.
    """

    def __init__(self, exports: Exports, *, require_orders: bool = True) -> None:
        self.exports = exports
        self._require_orders = require_orders
        self._rows: dict[Layout, DataFrame] = {}
        self.loadable_days = once(lambda: StoreDays(exports.cells(ORDERS)))
        self._screened_modifiers = once(
            lambda: store(
                facts.screen_modifiers(self.rows(MODIFIERS), exports.rows(ITEMS))
            )
        )

    def share_screening(self, parent_batch: Batch) -> None:
        """Reuse the validated modifiers of `parent_batch`, whose days include this batch's."""
        days = (
            self.loadable_days() if self._require_orders else self.exports.chosen_days
        )
        self._screened_modifiers = once(
            lambda: days.keep(parent_batch._screened_modifiers())
        )

    def rows(self, layout: Layout) -> DataFrame:
        """Return an export's typed rows, including duplicates and corrections."""
        if layout not in self._rows:
            self._rows[layout] = self._loadable(self.exports.rows(layout), layout)
        return self._rows[layout]

    def _loadable(self, df: DataFrame, layout: Layout) -> DataFrame:
        if self._require_orders and layout != ORDERS:
            return self.loadable_days().keep(df)
        return df

    def stored(self, layout: Layout) -> DataFrame:
        """Return an export's rows deduplicated by ID, keeping the last in load order."""
        return deduplicate_by_load_order(self.rows(layout), layout.key)

    def submitted(self, layout: Layout) -> DataFrame:
        """Return an export's input rows for the transforms, excluding only rejected modifiers."""
        if layout == MODIFIERS:
            return self._screened_modifiers().filter("kept").drop("kept")
        return self.rows(layout)

    def table(self, table: Table) -> DataFrame:
        """Build a warehouse table's rows, one per key, with the columns sourced from exports."""
        transform, layouts = _DERIVATIONS[table]
        return transform(*map(self.submitted, layouts))

    def staged_table(self, table: Table) -> DataFrame:
        """Like `table`, but for staged exports, where scanning the IDs first avoids a full sort."""
        if table not in _WIDE_FACTS:
            return self.table(table)
        transform, (layout,) = _DERIVATIONS[table]
        raw_df = self._loadable(self.exports.keyed_cells(layout), layout)
        return transform(
            parse_cells(deduplicate_by_numeric_key(raw_df, layout.key), layout),
            corrected=True,
        )

    def set_aside(self, tables: Iterable[Table]) -> DataFrame | None:
        """Return rejected export rows with reasons, or None if no table has rejection rules."""
        rejected_dfs = []
        rules_by_layout = defaultdict(dict)
        for table in tables:
            layout = _DERIVATIONS[table][1][0]
            if table == schema.FACT_ORDER_ITEM_MODIFIER:
                null_key_df = self.rows(layout).filter(f"{table.key} IS NULL")
                invalid_df = union_all(
                    [null_key_df, self._screened_modifiers().filter("NOT kept")]
                )
                rule = f"IF({table.key} IS NULL, 'null_key', 'unknown_line')"
                rejected_dfs.append(
                    _find_rejected_rows(invalid_df, layout, {table: rule})
                )
            elif table in DIMENSION_NAME_COLUMNS:
                key_col, name_col = DIMENSION_NAME_COLUMNS[table]
                rule = f"IF({key_col} IS NULL, 'null_key', IF({name_col} IS NULL, 'null_name', NULL))"
                rules_by_layout[layout][table] = rule
            elif table.key == layout.key:
                rules_by_layout[layout][
                    table
                ] = f"IF({table.key} IS NULL, 'null_key', NULL)"
        rejected_dfs += [
            _find_rejected_rows(self.submitted(source), source, rules)
            for source, rules in rules_by_layout.items()
        ]
        return union_all(rejected_dfs) if rejected_dfs else None


def _find_rejected_rows(
    df: DataFrame, layout: Layout, rules: Mapping[Table, str]
) -> DataFrame:
    """Return each export row once per table whose SQL rule rejects it, using a single scan."""
    fields = [field.name for field in layout.fields if field.name in df.columns]
    stack_args = ", ".join(f"'{table.name}', {rule}" for table, rule in rules.items())
    invalid_df = df.filter(
        " OR ".join(f"{rule} IS NOT NULL" for rule in rules.values())
    )
    return invalid_df.selectExpr(
        f"stack({len(rules)}, {stack_args}) AS (table_name, reason)",
        f"'{layout.file_name}' AS file_name",
        *LOAD_ORDER,
        f"to_json(struct({', '.join(fields)})) AS record",
    ).filter("reason IS NOT NULL")

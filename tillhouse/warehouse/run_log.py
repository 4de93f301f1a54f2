"""Audit log with one row per store-day loaded by each run."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame

from tillhouse.functions.measures import total
from tillhouse.functions.rules import DAY_FOLDER, STORE_DAY_KEY
from tillhouse.operators.grouping import aggregate, union_all
from tillhouse.sources.layouts import CASH, ITEMS, MODIFIERS, ORDERS, PAYMENTS, SHIFTS
from tillhouse.warehouse.batch import Batch
from tillhouse.warehouse.catalog import Warehouse
from tillhouse.warehouse.schema import LOADED_TABLES, RUN_LOG

# Maps each export layout to the table that receives all of its rows, and to the tables that
# receive one row per distinct value of an expression.
_SUBMISSIONS = {
    ORDERS: (
        "fact_order",
        {
            "dim_location": "location_id",
            "dim_revenue_center": "to_json(array(revenue_center, dining_area, service_period))",
        },
    ),
    PAYMENTS: ("fact_payment", {"fact_check": "check_id"}),
    ITEMS: (
        "fact_order_item",
        {"fact_check": "check_id", "dim_menu_item": "menu_item_id"},
    ),
    MODIFIERS: ("fact_order_item_modifier", {"dim_modifier": "modifier_id"}),
    SHIFTS: ("fact_time_entry", {"dim_employee": "employee_id"}),
    CASH: ("fact_cash_drawer", {}),
}


def count_submitted_rows(batch: Batch) -> DataFrame:
    """Count the rows submitted to each table per store-day, as a JSON `row_counts` column.

    These are input counts, so they include rows superseded by later ones. Each export is read once.
    """
    stacked_dfs = []
    for layout, (fact_table, distinct_exprs) in _SUBMISSIONS.items():
        entries = [f"'{fact_table}', '', false"]
        entries += [
            f"'{name}', CAST({expr} AS string), true"
            for name, expr in distinct_exprs.items()
        ]
        stack_expr = (
            f"stack({len(entries)}, {', '.join(entries)}) AS (table_name, value, once)"
        )
        stacked_dfs.append(
            batch.submitted(layout).selectExpr(*STORE_DAY_KEY, stack_expr)
        )
    counts_df = aggregate(
        union_all(stacked_dfs).filter("value IS NOT NULL"),
        [*STORE_DAY_KEY, "table_name", "value", "once"],
        submitted="IF(once, 1, count(*))",
    )
    count_exprs = ", ".join(
        total(f"IF(table_name = '{name}', submitted, 0)") + f" AS {name}"
        for name in sorted(table.name for table in LOADED_TABLES)
    )
    return aggregate(
        counts_df, STORE_DAY_KEY, row_counts=f"to_json(struct({count_exprs}))"
    )


def append(
    warehouse: Warehouse, counts_df: DataFrame, load_run: int, started_at: datetime
) -> None:
    """Log each store-day in `counts_df` as loaded. IDs increase across runs but may have gaps."""
    last_id = (
        aggregate(warehouse.read(RUN_LOG), [], last_id="max(run_id)").first().last_id
        or 0
    )
    warehouse.append_log(
        counts_df.selectExpr(
            f"{last_id + 1}L + monotonically_increasing_id() AS run_id",
            *STORE_DAY_KEY,
            f"{DAY_FOLDER} AS source_folder",
            "'loaded' AS status",
            "row_counts",
            f"TIMESTAMP '{started_at.isoformat()}' AS started_at",
            "current_timestamp() AS finished_at",
            f"{load_run} AS load_run",
        )
    )


def filter_pending_days(warehouse: Warehouse, days_df: DataFrame) -> DataFrame:
    """Return the store-days in `days_df` that no run has finished loading."""
    return days_df.join(warehouse.read(RUN_LOG), list(STORE_DAY_KEY), "left_anti")

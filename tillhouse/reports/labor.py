"""Labor and sales reports. Inputs must be deduplicated: one row per order and one per shift."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tillhouse.functions.clock import HOUR, from_epoch_seconds, to_epoch_seconds
from tillhouse.functions.display import reorder_name
from tillhouse.functions.measures import sum_money, ratio, total
from tillhouse.functions.rules import STORE_DAY_KEY
from tillhouse.operators.grouping import aggregate, union_all
from tillhouse.operators.intervals import (
    count_overlaps,
    join_covering_interval,
    split_by_hour,
)
from tillhouse.scratch import checkpoint

# Longer shifts are treated as missed clock-outs.
MAX_SHIFT_SECONDS = 24 * HOUR

_SHIFT_INTERVAL_COLUMNS = (
    f"{to_epoch_seconds('clock_in')} AS starts",
    f"{to_epoch_seconds('clock_out')} AS ends",
)


def productivity(orders: DataFrame, shifts: DataFrame) -> DataFrame:
    """Compute sales per paid hour and labor share of sales (no overtime premium) per store-day."""
    daily_sales = aggregate(orders, STORE_DAY_KEY, sales=sum_money("amount"))
    daily_labor = aggregate(
        shifts,
        STORE_DAY_KEY,
        labor_hours=total("payable_hours"),
        labor_cost=sum_money("payable_hours * wage"),
        employees="count(DISTINCT employee_id)",
    )
    daily_totals = daily_sales.join(daily_labor, list(STORE_DAY_KEY), "full").fillna(0)
    return daily_totals.selectExpr(
        "*",
        f"{ratio('sales', 'labor_hours')} AS sales_per_hour",
        f"{ratio('labor_cost', 'sales')} AS labor_share",
    )


def hourly_staffing(orders: DataFrame, shifts: DataFrame) -> DataFrame:
    """Aggregate seconds worked, orders and sales by store and wall-clock hour."""
    intervals = shifts.selectExpr("location_id", *_SHIFT_INTERVAL_COLUMNS)
    shifts_by_hour = split_by_hour(
        intervals.filter(f"ends - starts <= {MAX_SHIFT_SECONDS}")
    )
    orders_by_hour = orders.dropna(subset=["opened_at"]).selectExpr(
        "location_id",
        f"floor({to_epoch_seconds('opened_at')} / {HOUR}) AS hour",
        "order_id",
        "amount",
    )
    hourly_totals = aggregate(
        union_all([shifts_by_hour, orders_by_hour]),
        ["location_id", "hour"],
        staff_seconds=total("ends - starts"),
        orders="count(order_id)",
        sales=sum_money("amount"),
    )
    hour_start = f"{from_epoch_seconds(f'hour * {HOUR}')} AS hour_start"
    return hourly_totals.selectExpr(
        "location_id", hour_start, "staff_seconds", "orders", "sales"
    )


def shift_sales(orders: DataFrame, shifts: DataFrame) -> DataFrame:
    """Attribute orders, sales and tips to shifts by store, server name and order open time.

    If a server's shifts overlap, the order is attributed to the shift with the latest clock-in.
    """
    join_keys = ["location_id", "server_name"]
    intervals = shifts.selectExpr(
        "time_entry_id",
        "location_id",
        "employee_id",
        f"{reorder_name('employee_name')} AS server_name",
        "clock_in",
        *_SHIFT_INTERVAL_COLUMNS,
    )
    order_totals = aggregate(
        orders,
        [*join_keys, f"{to_epoch_seconds('opened_at')} AS second"],
        orders="count(*)",
        sales="sum(amount)",
        tips="sum(tip)",
    )
    shift_totals = aggregate(
        join_covering_interval(
            order_totals,
            intervals,
            join_keys,
            prefer=["clock_in DESC", "time_entry_id"],
        ),
        ["time_entry_id"],
        orders=total("orders"),
        sales=sum_money("sales"),
        tips=sum_money("tips"),
    )
    joined = intervals.drop("clock_in", "starts", "ends").join(
        shift_totals, "time_entry_id", "left"
    )
    return joined.fillna(0, ["orders", "sales", "tips"])


def timesheets(shifts: DataFrame, employees: DataFrame) -> DataFrame:
    """Sum hours, tips and pay (no overtime premium) by employee and week, starting on Monday.

    A shift is broken unless it ends after it starts. A valid shift is overlapping if it intersects
    another valid shift of the same employee, in any store or week. Totals include both kinds.
    """
    employee_shifts = checkpoint(
        shifts.filter("employee_id IS NOT NULL").selectExpr(
            "time_entry_id",
            "employee_id",
            "trunc(business_date, 'week') AS week_start",
            "location_id",
            "payable_hours",
            "overtime_hours",
            "non_cash_tips",
            "wage",
            *_SHIFT_INTERVAL_COLUMNS,
        )
    )
    overlap_counts = count_overlaps(employee_shifts, "time_entry_id", ["employee_id"])
    measures = {
        "shifts": "count(*)",
        "stores": "count(DISTINCT location_id)",
        "hours_worked": total("payable_hours"),
        "overtime_hours": total("overtime_hours"),
        "tips": sum_money("non_cash_tips"),
        "base_pay": sum_money("payable_hours * wage"),
        "broken_shifts": "count_if(others IS NULL)",
        "overlapping_shifts": "count_if(others > 0)",
    }
    weekly_totals = aggregate(
        employee_shifts.join(overlap_counts, "time_entry_id", "left"),
        ["CAST(employee_id AS string) AS employee_id", "week_start"],
        **measures,
    )
    enriched = weekly_totals.join(employees, "employee_id", "left")
    return enriched.select("employee_id", "week_start", "display_name", *measures)

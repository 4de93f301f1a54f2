"""Match kitchen tickets, which have a check number but no order ID, to their orders."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tillhouse.functions.cells import INTEGER
from tillhouse.functions.clock import HOUR, seconds_between, to_epoch_seconds
from tillhouse.operators.grouping import deduplicate_by_load_order
from tillhouse.operators.intervals import join_nearest
from tillhouse.scratch import store
from tillhouse.sources.exports import parse_cells
from tillhouse.sources.layouts import ORDERS

# Stores reuse check numbers, so only match tickets within this many hours of an order's open time.
MATCH_WINDOW_HOURS = 12


def order_checks(raw_orders: DataFrame) -> DataFrame:
    """Deduplicate orders and explode each check list (e.g. `7, 16`) into its distinct numbers."""
    numbers = f"transform(split(checks, ','), part -> {INTEGER.read('part')})"
    with_checks = raw_orders.selectExpr(
        "*", f"array_distinct(array_compact({numbers})) AS numbers"
    )
    return deduplicate_by_load_order(
        parse_cells(with_checks, ORDERS), ORDERS.key
    ).selectExpr(
        "location_id",
        "order_id",
        "opened_at",
        "dining_option",
        "array_size(numbers) AS order_checks",
        "explode(numbers) AS check_number",
    )


def match_tickets_to_orders(
    tickets: DataFrame, checks: DataFrame, hours: int = MATCH_WINDOW_HOURS
) -> DataFrame:
    """Join each stored ticket to its order and compute the seconds from order open to ticket bump.

    Among orders with the same store and check number opened within `hours` of `fired_at`, pick the
    nearest in time, breaking ties by lowest `order_id`. Unmatched tickets get null order columns.
    """
    join_keys = ["location_id", "check_number"]
    fired = tickets.selectExpr(
        "kitchen_event_id",
        *join_keys,
        "station_name",
        "bumped_at",
        f"{to_epoch_seconds('fired_at')} AS second",
    )
    opened = checks.selectExpr("*", f"{to_epoch_seconds('opened_at')} AS second")
    return join_nearest(
        store(fired), opened, join_keys, hours * HOUR, tie="order_id"
    ).selectExpr(
        "kitchen_event_id",
        "location_id",
        "station_name",
        "order_id",
        "dining_option",
        "order_checks",
        f"{seconds_between('opened_at', 'bumped_at')} AS wait_seconds",
    )

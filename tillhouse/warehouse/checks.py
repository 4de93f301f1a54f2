"""Derive guest checks, which have no export of their own, from daily payments and line items."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tillhouse.functions.measures import sum_money
from tillhouse.functions.rules import STORE_DAY_KEY
from tillhouse.operators.grouping import (
    aggregate,
    first_per_group,
    deduplicate_by_load_order,
)
from tillhouse.operators.joins import flag_matches
from tillhouse.operators.store_days import StoreDays

_DAILY_CHECK_KEY = [*STORE_DAY_KEY, "check_id"]
_SHARED_COLUMNS = ("order_id", "check_number", "tab_name", "dining_option")
_FIRST_ITEM_COLUMNS = (
    "order_id",
    "order_number AS check_number",
    "tab_name",
    "dining_option",
)
# Check columns from both sources. Payment values take precedence; line items fill in nulls.
_RECONCILED_COLUMNS = (
    *(f"coalesce(paid.{name}, ordered.{name}) AS {name}" for name in _SHARED_COLUMNS),
    "paid.status",
    "paid.paid_at",
    "paid.paid_at AS closed_at",
    "paid.amount",
    "paid.tip",
    "paid.gratuity",
)


def from_payments(payments: DataFrame) -> DataFrame:
    """Aggregate all payment attempts per check and store-day: sum of amounts, max of attributes.

    Each maximum is independent, so a check that was denied and then captured has status `DENIED`.
    """
    max_exprs = {
        name: f"max({name})" for name in (*_SHARED_COLUMNS, "paid_at", "status")
    }
    sum_exprs = {
        name: sum_money(name) for name in ("amount", "tip", "gratuity", "total")
    }
    return aggregate(
        payments.filter("check_id IS NOT NULL"),
        _DAILY_CHECK_KEY,
        **max_exprs,
        **sum_exprs,
    )


def from_items(items: DataFrame) -> DataFrame:
    """Derive daily checks from their first line item, using the order number as check number."""
    first_items = first_per_group(
        items.filter("check_id IS NOT NULL"), _DAILY_CHECK_KEY, ["line_no"]
    )
    return first_items.selectExpr(*_DAILY_CHECK_KEY, *_FIRST_ITEM_COLUMNS)


def reconcile(payments: DataFrame, items: DataFrame) -> DataFrame:
    """Combine the daily checks from payments and line items with a full outer join."""
    payment_checks = from_payments(payments).alias("paid")
    item_checks = from_items(items).alias("ordered")
    return payment_checks.join(item_checks, _DAILY_CHECK_KEY, "full").selectExpr(
        *_DAILY_CHECK_KEY, *_RECONCILED_COLUMNS
    )


def nullify_unknown_order_ids(checks: DataFrame, orders: DataFrame) -> DataFrame:
    """Set `order_id` to null on checks whose order is missing from that store-day's export.

    No checks are dropped. Days with no non-null order IDs cannot be validated and are unchanged.
    """
    orders_with_id = orders.filter("order_id IS NOT NULL")
    flagged = flag_matches(
        checks, orders_with_id, [*STORE_DAY_KEY, "order_id"], "_known"
    )
    flagged = StoreDays(orders_with_id).flag(flagged, "_day_has_ids")
    order_id = expr("IF(_known OR NOT _day_has_ids, order_id, NULL)")
    return flagged.withColumn("order_id", order_id).drop("_known", "_day_has_ids")


def derive(orders: DataFrame, payments: DataFrame, items: DataFrame) -> DataFrame:
    """Return one row per check, from the last store-day on which it appears.

    Both sides are deduplicated by check before the join, so line items are shuffled once and the
    join adds no shuffle. A side is used only if it has a row on that last store-day.
    """

    def nest_columns(checks: DataFrame, alias: str) -> DataFrame:
        store_day_expr = f"struct({', '.join(STORE_DAY_KEY)}) AS {alias}_on"
        return checks.selectExpr("check_id", store_day_expr, f"struct(*) AS {alias}")

    payment_checks = deduplicate_by_load_order(
        from_payments(payments), "check_id", STORE_DAY_KEY
    )
    order_by = [*(f"{column} DESC" for column in STORE_DAY_KEY), "line_no"]
    first_items = first_per_group(
        items.filter("check_id IS NOT NULL"), ["check_id"], order_by
    )
    item_checks = first_items.selectExpr(
        *STORE_DAY_KEY, "check_id", *_FIRST_ITEM_COLUMNS
    )
    joined = nest_columns(payment_checks, "paid").join(
        nest_columns(item_checks, "ordered"), "check_id", "full"
    )
    latest = joined.selectExpr(
        "check_id",
        "greatest(paid_on, ordered_on) AS last_day",
        "IF(paid_on < ordered_on, NULL, paid) AS paid",
        "IF(ordered_on < paid_on, NULL, ordered) AS ordered",
    )
    return nullify_unknown_order_ids(
        latest.selectExpr("last_day.*", "check_id", *_RECONCILED_COLUMNS), orders
    )

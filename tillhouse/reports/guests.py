"""Guest profile reports: metrics, order history, favorite items and loyalty ledger.

Orders from all restaurants are included, without deduplication. Shared accounts such as the walk-in
guest can cause heavy skew, so orders are aggregated before being joined to profiles, and are
numbered with `add_running_totals` rather than a window function.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame

from tillhouse.functions.display import (
    format_dollars,
    full_name,
    initials,
    long_date,
    short_date,
)
from tillhouse.functions.literals import date_literal
from tillhouse.functions.measures import (
    loyalty_points,
    sum_money,
    ratio,
    ratio_or_zero,
    total,
    rounded_percent,
)
from tillhouse.functions.rules import IS_MEMBER
from tillhouse.operators.grouping import aggregate, over, top_per_group
from tillhouse.operators.joins import skew_join
from tillhouse.operators.running import add_running_totals
from tillhouse.reports.chain import explode_order_items

GUEST_KEY = ["customer_id"]
ACTIVITY_ENTRIES = 4


def _with_order_totals(profiles: DataFrame, orders: DataFrame) -> DataFrame:
    totals = aggregate(
        orders,
        GUEST_KEY,
        orders="count(*)",
        lifetime_spend=sum_money("amount"),
        tip_percents=total("tip_percent"),
        first_order="min(order_date)",
        last_order="max(order_date)",
    )
    return profiles.join(totals, GUEST_KEY, "left").fillna(
        0, ["orders", "lifetime_spend"]
    )


def directory(
    profiles: DataFrame, orders: DataFrame, restaurants: DataFrame
) -> DataFrame:
    """Return contact and loyalty details, order totals and home restaurant for each profile."""
    lookup = restaurants.selectExpr(
        "restaurant_id", "restaurant_name AS home_restaurant"
    )
    enriched = skew_join(
        _with_order_totals(profiles, orders), lookup, ["restaurant_id"], "left"
    )
    return enriched.selectExpr(
        *(["search_text"] if "search_text" in profiles.columns else []),
        "customer_id",
        f"{full_name()} AS full_name",
        f"{initials()} AS initials",
        "email",
        "phone",
        f"{IS_MEMBER} AS is_loyalty",
        "loyalty_points",
        "orders",
        "lifetime_spend",
        "home_restaurant",
    )


def metrics(profiles: DataFrame, orders: DataFrame, as_of: date) -> DataFrame:
    """Compute spend, tip and recency metrics per guest. `months_since_first` uses 30-day months."""
    as_of_expr = date_literal(as_of)
    return _with_order_totals(profiles, orders).selectExpr(
        "customer_id",
        "orders",
        "lifetime_spend",
        f"{ratio_or_zero('lifetime_spend', 'orders')} AS avg_spend",
        f"{ratio_or_zero('tip_percents', 'orders')} AS avg_tip_percent",
        "first_order",
        "last_order",
        f"datediff({as_of_expr}, last_order) AS days_since_last",
        f"CAST(floor(datediff({as_of_expr}, first_order) / 30) AS int) AS months_since_first",
    )


def _orders_with_running_totals(
    guests: DataFrame, orders: DataFrame, newest_first: bool, **totals: str
) -> DataFrame:
    """Add running totals to known guests' orders, sorted by date with nulls always last."""
    sort_key = f"{'-' if newest_first else ''}unix_date(order_date) AS day"
    guest_orders = skew_join(orders.selectExpr("*", sort_key), guests, GUEST_KEY)
    return add_running_totals(
        guest_orders, GUEST_KEY, ["day", "guest_order_id"], **totals
    )


def order_history(
    profiles: DataFrame,
    orders: DataFrame,
    restaurants: DataFrame,
    *,
    newest_first: bool = False,
) -> DataFrame:
    """Number each guest's orders and flag the first `ACTIVITY_ENTRIES` for the activity panel."""
    numbered = _orders_with_running_totals(
        profiles.select(GUEST_KEY),
        orders.drop("item_names", "tip"),
        newest_first,
        order_no="1",
    )
    return skew_join(numbered, restaurants, ["restaurant_id"], "left").selectExpr(
        "customer_id",
        "CAST(order_no AS int) AS order_no",
        "guest_order_id",
        "order_type",
        "address",
        "server_name",
        "amount",
        "tip_percent",
        "order_date",
        f"{short_date('order_date')} AS short_date",
        f"{long_date('order_date')} AS long_date",
        f"order_no <= {ACTIVITY_ENTRIES} AS in_activity",
    )


def recent_activity(
    profiles: DataFrame, orders: DataFrame, *, newest_first: bool = False
) -> DataFrame:
    """Return only the activity panel's orders, which is much cheaper than numbering every order."""
    order_by = [
        f"order_date {'DESC' if newest_first else 'ASC'} NULLS LAST",
        "guest_order_id",
    ]
    top = top_per_group(orders, GUEST_KEY, order_by, ACTIVITY_ENTRIES, "order_no")
    return top.join(profiles, GUEST_KEY, "left_semi").selectExpr(
        "customer_id",
        "order_no",
        "guest_order_id",
        "order_type",
        f"{format_dollars('amount')} AS amount_text",
        f"{long_date('order_date')} AS long_date",
    )


def loyalty_ledger(
    profiles: DataFrame,
    orders: DataFrame,
    restaurants: DataFrame,
    *,
    newest_first: bool = False,
) -> DataFrame:
    """Compute points per order and a running balance: current points minus all preceding entries.

    With `newest_first`, this is the guest's balance immediately after the order.
    """
    entries = orders.selectExpr(
        "customer_id",
        "guest_order_id",
        "order_date",
        "restaurant_id",
        f"{loyalty_points('amount')} AS points",
    )
    guests = profiles.select("customer_id", "loyalty_points")
    ledger = _orders_with_running_totals(
        guests, entries, newest_first, entry_no="1", earned="points"
    )
    return skew_join(ledger, restaurants, ["restaurant_id"], "left").selectExpr(
        "customer_id",
        "CAST(entry_no AS int) AS entry_no",
        "guest_order_id",
        "order_date",
        "restaurant_name",
        "points",
        "coalesce(loyalty_points, 0) - (earned - points) AS balance",
    )


def favorite_dishes(
    profiles: DataFrame, orders: DataFrame, limit: int = 3
) -> DataFrame:
    """Return each guest's most frequently ordered items."""
    counts = aggregate(
        explode_order_items(orders), [*GUEST_KEY, "item_name"], times_ordered="count(*)"
    )
    top = top_per_group(
        counts, GUEST_KEY, ["times_ordered DESC", "item_name"], limit, "item_rank"
    )
    return top.join(profiles, GUEST_KEY, "left_semi").select(
        "customer_id", "item_rank", "item_name", "times_ordered"
    )


def channel_share(profiles: DataFrame, orders: DataFrame) -> DataFrame:
    """Compute each order type's share of a guest's orders, rounded to a whole percent."""
    counts = aggregate(orders, [*GUEST_KEY, "order_type"], orders="count(*)")
    return (
        counts.join(profiles, GUEST_KEY, "left_semi")
        .selectExpr("*", f"sum(orders) {over(GUEST_KEY)} AS all_orders")
        .selectExpr("*", f"{rounded_percent('orders', 'all_orders')} AS share_percent")
        .drop("all_orders")
    )


def cohort_retention(profiles: DataFrame, orders: DataFrame) -> DataFrame:
    """Compute monthly retention for guest cohorts defined by month of first order."""
    activity = orders.selectExpr(
        "customer_id", "trunc(order_date, 'month') AS month"
    ).dropna()
    cohorts = (
        activity.distinct()
        .join(profiles, GUEST_KEY, "left_semi")
        .selectExpr("month", f"min(month) {over(GUEST_KEY)} AS cohort_month")
    )
    offset = "CAST(months_between(month, cohort_month) AS int) AS month_offset"
    # Every guest is active in their cohort month, so the maximum active count is the cohort size.
    return (
        aggregate(cohorts, ["cohort_month", offset], active_customers="count(*)")
        .selectExpr(
            "*", f"max(active_customers) {over(['cohort_month'])} AS cohort_size"
        )
        .selectExpr("*", f"{ratio('active_customers', 'cohort_size')} AS retention")
    )

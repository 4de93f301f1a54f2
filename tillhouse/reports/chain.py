"""Guest program dashboard reports, computed at chain and restaurant level in one pass.

Orders are not deduplicated, and null amounts and tips are treated as 0.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from tillhouse.functions.display import full_name
from tillhouse.functions.measures import (
    sum_money,
    ratio,
    ratio_or_zero,
    rounded_ratio,
    total,
    rounded_percent,
)
from tillhouse.functions.rules import IS_MEMBER, UNKNOWN_GUEST
from tillhouse.operators.filters import filter_location
from tillhouse.operators.grouping import aggregate, over, top_per_group, union_all
from tillhouse.operators.joins import broadcast_if_small, skew_join
from tillhouse.scratch import checkpoint

WHOLE_CHAIN = "all"


@dataclass(frozen=True)
class Scopes:
    """Reporting scopes: the chain and every restaurant, or a single restaurant if `only` is set.

    The chain scope also includes rows with a null or unknown restaurant.
    """

    restaurants: DataFrame
    only: int | None = None

    def _own_scopes(self) -> DataFrame:
        selected = filter_location(self.restaurants, self.only, "restaurant_id")
        return selected.selectExpr(
            "restaurant_id", "CAST(restaurant_id AS string) AS scope"
        )

    def names(self) -> DataFrame:
        """Return one row per `scope`."""
        names = self._own_scopes().select("scope")
        if self.only is not None:
            return names
        return names.union(names.sparkSession.sql(f"SELECT '{WHOLE_CHAIN}' AS scope"))

    def assign(self, df: DataFrame) -> DataFrame:
        """Add a `scope` column, emitting each row once per scope its `restaurant_id` belongs to."""
        if self.only is not None:
            filtered = filter_location(df, self.only, "restaurant_id")
            return skew_join(filtered, self._own_scopes(), ["restaurant_id"])
        joined = skew_join(df, self._own_scopes(), ["restaurant_id"], "left")
        scoped = joined.selectExpr(
            *df.columns, f"explode(array('{WHOLE_CHAIN}', scope)) AS scope"
        )
        return scoped.filter("scope IS NOT NULL")


def _totals(scopes: Scopes, profiles: DataFrame, orders: DataFrame) -> DataFrame:
    """Aggregate orders and guests (by home restaurant) per scope, with 0 for empty scopes."""
    sales = orders.selectExpr(
        "restaurant_id", "true AS is_order", "amount", "tip", "tip_percent"
    )
    guests = profiles.selectExpr("restaurant_id", f"{IS_MEMBER} AS is_member")
    return aggregate(
        union_all([scopes.names(), scopes.assign(union_all([sales, guests]))]),
        ["scope"],
        revenue=sum_money("amount"),
        orders="count(is_order)",
        tips=sum_money("tip"),
        tip_percents=total("tip_percent"),
        customers="count(is_member)",
        loyalty_members="count_if(is_member)",
    )


def headline(scopes: Scopes, profiles: DataFrame, orders: DataFrame) -> DataFrame:
    """Compute revenue, tip, guest and loyalty KPIs. Mean tip percent is not weighted by amount."""
    return _totals(scopes, profiles, orders).selectExpr(
        "scope",
        "revenue",
        "orders",
        f"{ratio_or_zero('revenue', 'orders')} AS avg_order_value",
        "tips",
        f"{ratio_or_zero('tip_percents', 'orders')} AS avg_tip_percent",
        "customers",
        "loyalty_members",
    )


def revenue_by_date(scopes: Scopes, orders: DataFrame) -> DataFrame:
    """Sum revenue by scope and date, omitting dates with no orders."""
    dated_orders = scopes.assign(orders.dropna(subset=["order_date"]))
    return aggregate(dated_orders, ["scope", "order_date"], revenue=sum_money("amount"))


def channel_counts(scopes: Scopes, orders: DataFrame) -> DataFrame:
    """Count orders by scope and order type, keeping null types as a separate group."""
    return aggregate(scopes.assign(orders), ["scope", "order_type"], orders="count(*)")


def location_performance(restaurants: DataFrame, orders: DataFrame) -> DataFrame:
    """Aggregate revenue and orders by restaurant name, combining restaurants that share a name."""
    totals = aggregate(
        orders, ["restaurant_id"], revenue="sum(amount)", orders="count(*)"
    )
    joined = totals.join(
        restaurants.dropna(subset=["restaurant_name"]), "restaurant_id"
    )
    return aggregate(
        joined,
        ["restaurant_name"],
        revenue=sum_money("revenue"),
        orders=total("orders"),
    )


def explode_order_items(orders: DataFrame) -> DataFrame:
    """Explode `item_names` into one row per non-null `item_name`, keeping duplicates."""
    items = orders.selectExpr("*", "explode(item_names) AS item_name").drop(
        "item_names"
    )
    return items.filter("item_name IS NOT NULL")


def top_items(scopes: Scopes, orders: DataFrame, limit: int = 5) -> DataFrame:
    """Return the most ordered items per scope, each with its rounded percent of the top-N total."""
    counts = aggregate(
        explode_order_items(scopes.assign(orders)),
        ["scope", "item_name"],
        times_ordered="count(*)",
    )
    top = top_per_group(
        counts, ["scope"], ["times_ordered DESC", "item_name"], limit, "item_rank"
    )
    return top.selectExpr(
        "*", f"sum(times_ordered) {over(['scope'])} AS shown"
    ).selectExpr(
        "scope",
        "item_rank",
        "item_name",
        "times_ordered",
        f"{rounded_percent('times_ordered', 'shown')} AS share_percent",
    )


def top_customers(
    scopes: Scopes, profiles: DataFrame, orders: DataFrame, limit: int = 5
) -> DataFrame:
    """Return top customers by spend. Restaurant scopes show name and email for home guests only."""
    totals = aggregate(
        scopes.assign(orders.dropna(subset=["customer_id"])),
        ["scope", "customer_id"],
        orders="count(*)",
        spend=sum_money("amount"),
    )
    top = top_per_group(
        totals, ["scope"], ["spend DESC", "customer_id"], limit, "customer_rank"
    )
    contacts = scopes.assign(profiles).selectExpr(
        "scope", "customer_id", f"{full_name()} AS full_name", "email"
    )
    return _prefiltered_left_join(top, contacts, ["scope", "customer_id"]).select(
        "scope", "customer_rank", "customer_id", "full_name", "email", "orders", "spend"
    )


def _prefiltered_left_join(
    small_df: DataFrame, large_df: DataFrame, on: list[str]
) -> DataFrame:
    """Prefilter `large_df` with a semi join, as Spark cannot broadcast a left join's left side."""
    small_df = checkpoint(small_df)
    return small_df.join(
        large_df.join(broadcast_if_small(small_df), on, "left_semi"), on, "left"
    )


def _get_customer_names(profiles: DataFrame) -> DataFrame:
    return profiles.selectExpr("customer_id", f"{full_name()} AS customer_name")


def orders_with_customer(profiles: DataFrame, orders: DataFrame) -> DataFrame:
    """Add `customer_name` to every order, regardless of the guest's home restaurant."""
    enriched = skew_join(orders, _get_customer_names(profiles), ["customer_id"], "left")
    return enriched.fillna({"customer_name": UNKNOWN_GUEST})


def recent_orders(
    scopes: Scopes, profiles: DataFrame, orders: DataFrame, limit: int = 10
) -> DataFrame:
    """Return the latest orders per scope, with the guest's name."""
    order_by = ["order_date DESC NULLS LAST", "guest_order_id"]
    projected = orders.select(
        "restaurant_id",
        "guest_order_id",
        "customer_id",
        "amount",
        "server_name",
        "order_date",
    )
    latest = top_per_group(
        scopes.assign(projected), ["scope"], order_by, limit, "row_no"
    )
    enriched = _prefiltered_left_join(
        latest, _get_customer_names(profiles), ["customer_id"]
    )
    return enriched.fillna({"customer_name": UNKNOWN_GUEST}).select(
        "scope",
        "row_no",
        "guest_order_id",
        "customer_name",
        "amount",
        "server_name",
        "order_date",
    )


def order_value_by_month(scopes: Scopes, orders: DataFrame) -> DataFrame:
    """Compute monthly average order value and its percent change from the prior calendar month."""
    monthly = aggregate(
        scopes.assign(orders.dropna(subset=["order_date"])),
        ["scope", "trunc(order_date, 'month') AS month_start"],
        orders="count(*)",
        avg_order_value=ratio(total("amount"), "count(*)"),
    )
    prev_month_window = over(
        ["scope"],
        ["12 * year(month_start) + month(month_start)"],
        "RANGE BETWEEN 1 PRECEDING AND 1 PRECEDING",
    )
    change_expr = ratio("100 * (avg_order_value - previous)", "previous")
    with_previous = monthly.selectExpr(
        "*", f"max(avg_order_value) {prev_month_window} AS previous"
    )
    return with_previous.selectExpr("*", f"{change_expr} AS change_percent").drop(
        "previous"
    )


def digests(scopes: Scopes, profiles: DataFrame, orders: DataFrame) -> DataFrame:
    """Build a compact JSON `digest` of each scope's KPIs, with no guest identifiers."""
    item_struct = (
        "struct(item_rank, concat(item_name, ' (', times_ordered, ')') AS text)"
    )
    item_lists = aggregate(
        top_items(scopes, orders),
        ["scope"],
        top_items=f"array_join(sort_array(collect_list({item_struct})).text, ', ')",
    )
    fields = [
        "revenue",
        "orders",
        f"{rounded_ratio('revenue', 'orders', 2)} AS avg_order_value",
        "customers",
        "loyalty_members",
        f"{rounded_ratio('tip_percents', 'orders', 1)} AS avg_tip_percent",
        "coalesce(top_items, '') AS top_items",
    ]
    metrics = _totals(scopes, profiles, orders).join(item_lists, "scope", "left")
    return metrics.selectExpr(
        "scope", f"to_json(struct({', '.join(fields)})) AS digest"
    )

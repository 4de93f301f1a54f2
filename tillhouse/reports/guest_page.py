"""Detail tables and header summary for the guest profile page."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame

from tillhouse.functions.measures import ratio
from tillhouse.operators.grouping import aggregate
from tillhouse.operators.joins import skew_join
from tillhouse.reports import guests, marketing
from tillhouse.reports.guests import GUEST_KEY
from tillhouse.sources.guest_program import GuestProgram


def parts(program: GuestProgram, as_of: date) -> dict[str, DataFrame]:
    """Return the overview, order, loyalty and marketing tables by name, each with `customer_id`.

    Histories are kept as rows rather than arrays because a shared account's history is unbounded.
    """
    profiles = program.profiles
    orders = program.orders
    restaurants = program.restaurants
    details = guests.directory(profiles, orders, restaurants).drop(
        "orders", "lifetime_spend"
    )
    return {
        "details": details.join(
            profiles.select(*GUEST_KEY, "loyalty_status", "member_number"), GUEST_KEY
        ),
        "figures": guests.metrics(profiles, orders, as_of),
        "top_dishes": guests.favorite_dishes(profiles, orders),
        "order_types": guests.channel_share(profiles, orders),
        "history": guests.order_history(profiles, orders, restaurants),
        "ledger": guests.loyalty_ledger(profiles, orders, restaurants),
        "channels": marketing.engagement(profiles, program.messages),
        "messages": skew_join(
            program.messages.distinct(), profiles, GUEST_KEY, "left_semi"
        ),
        "credit": marketing.attribution_by_guest(program.messages, orders).join(
            profiles, GUEST_KEY, "left_semi"
        ),
    }


def _collect_sorted(value_col: str, sort_col: str) -> str:
    return f"sort_array(collect_list(struct({sort_col}, {value_col}))).{value_col}"


def summary(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Build one summary row per guest from the stored detail tables, so the two stay consistent."""
    summary_dfs = (
        tables["figures"],
        aggregate(
            tables["top_dishes"],
            GUEST_KEY,
            top_items=_collect_sorted("item_name", "item_rank"),
        ),
        aggregate(
            tables["history"].filter("in_activity"),
            GUEST_KEY,
            activity=_collect_sorted("guest_order_id", "order_no"),
        ),
        aggregate(
            tables["ledger"], GUEST_KEY, last_balance="max_by(balance, entry_no)"
        ),
        aggregate(
            tables["channels"],
            GUEST_KEY,
            top_channel="max(IF(is_top_channel, channel, NULL))",
            open_rate=ratio("sum(opened)", "sum(messages)"),
        ),
        tables["credit"],
    )
    joined = tables["details"]
    for summary_df in summary_dfs:
        joined = joined.join(summary_df, GUEST_KEY, "left")
    return joined.selectExpr(
        "customer_id",
        "full_name",
        "home_restaurant",
        "orders",
        "lifetime_spend",
        "days_since_last",
        "coalesce(top_items, array()) AS top_items",
        "coalesce(activity, array()) AS activity",
        "last_balance",
        "top_channel",
        "open_rate",
        "coalesce(attributed_spend, 0) AS attributed_spend",
        "avg_days_to_purchase",
    )

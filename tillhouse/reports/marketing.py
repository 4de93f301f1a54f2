"""Campaign engagement and attribution reports. Messages and orders are deduplicated."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tillhouse.functions.measures import sum_money, ratio, total
from tillhouse.operators.grouping import aggregate, over, union_all

ATTRIBUTION_WINDOW_DAYS = 7

_IS_OPENED = "status = 'OPENED'"
_ATTRIBUTION_MEASURES = {
    "attributed_orders": total("orders"),
    "attributed_spend": sum_money("spend"),
    "avg_days_to_purchase": ratio("sum(waited * orders)", "sum(orders)"),
}


def engagement(profiles: DataFrame, messages: DataFrame) -> DataFrame:
    """Compute open rate by guest and channel, and flag each guest's most opened channel."""
    sent = messages.select(
        "message_id", "customer_id", "channel", "sent_date", "status"
    ).distinct()
    channel_stats = aggregate(
        sent.dropna(subset=["channel"]),
        ["customer_id", "channel"],
        messages="count(*)",
        opened=f"count_if({_IS_OPENED})",
        last_sent="max(sent_date)",
    )
    rank_window = over(["customer_id"], ["opened DESC", "messages DESC", "channel"])
    return channel_stats.join(profiles, "customer_id", "left_semi").selectExpr(
        "customer_id",
        "channel",
        "messages",
        "opened",
        f"{ratio('opened', 'messages')} AS open_rate",
        "last_sent",
        f"row_number() {rank_window} = 1 AS is_top_channel",
    )


def _campaign_messages(messages: DataFrame) -> DataFrame:
    return messages.dropna(subset=["campaign"]).drop("channel").distinct()


def _attribute_orders(
    messages: DataFrame, orders: DataFrame, window_days: int
) -> DataFrame:
    """Apply last-touch attribution, using opened messages sent up to `window_days` before an order.

    Both inputs are pre-aggregated to one row per guest and day before the union, so window
    partition size is bounded by the date range, even for shared accounts.
    """
    touchpoints = aggregate(
        messages.filter(_IS_OPENED),
        ["customer_id", "sent_date AS day"],
        touch="max(struct(message_id, campaign, sent_date))",
    )
    purchases = aggregate(
        orders.select(
            "guest_order_id", "customer_id", "order_date", "amount"
        ).distinct(),
        ["customer_id", "order_date AS day"],
        orders="count(*)",
        spend="sum(amount)",
    )
    # The RANGE frame includes all rows for the current day, so same-day messages are eligible.
    window = over(
        ["customer_id"], ["day"], "RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"
    )
    return (
        union_all([touchpoints, purchases])
        .dropna(subset=["customer_id", "day"])
        .selectExpr("* EXCEPT (touch)", f"last(touch) IGNORE NULLS {window} AS touch")
        .selectExpr("*", "touch.campaign", "datediff(day, touch.sent_date) AS waited")
        .filter(f"orders IS NOT NULL AND waited <= {int(window_days)}")
    )


def attribution(
    messages: DataFrame, orders: DataFrame, window_days: int = ATTRIBUTION_WINDOW_DAYS
) -> DataFrame:
    """Aggregate messages, and orders attributed to them within `window_days`, by campaign."""
    sent = _campaign_messages(messages)
    attributed = _attribute_orders(sent, orders, window_days)
    return aggregate(
        union_all([sent.select("campaign", "message_id"), attributed]),
        ["campaign"],
        messages="count(message_id)",
        **_ATTRIBUTION_MEASURES,
    )


def attribution_by_guest(
    messages: DataFrame, orders: DataFrame, window_days: int = ATTRIBUTION_WINDOW_DAYS
) -> DataFrame:
    """Compute attribution metrics across all campaigns for each guest with an attributed order."""
    attributed = _attribute_orders(_campaign_messages(messages), orders, window_days)
    return aggregate(attributed, ["customer_id"], **_ATTRIBUTION_MEASURES)

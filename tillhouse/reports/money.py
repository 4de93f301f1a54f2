"""Financial reports: order reconciliation, cash drawer balances and payer identity resolution."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tillhouse.functions.measures import as_money, sum_money
from tillhouse.functions.rules import (
    IS_NOT_VOIDED,
    IS_SUCCESSFUL_PAYMENT,
    STORE_DAY_KEY,
    UNSPECIFIED,
)
from tillhouse.operators.components import connected_components
from tillhouse.operators.grouping import aggregate, over, union_all
from tillhouse.operators.joins import skew_join
from tillhouse.scratch import checkpoint


def reconcile_orders(
    orders: DataFrame, items: DataFrame, payments: DataFrame
) -> DataFrame:
    """Return stored orders that do not reconcile with their line items or their payments."""
    entries = union_all(
        [
            items.filter(IS_NOT_VOIDED).select("order_id", "net_price"),
            payments.filter(IS_SUCCESSFUL_PAYMENT).select("order_id", "total"),
        ]
    )
    order_totals = aggregate(
        entries, ["order_id"], item_net=sum_money("net_price"), paid=sum_money("total")
    )
    joined = orders.join(order_totals, "order_id", "left").fillna(
        0, ["item_net", "paid"]
    )
    return joined.selectExpr(
        "order_id",
        *STORE_DAY_KEY,
        "item_net",
        "paid",
        f"{as_money('amount - item_net')} AS item_gap",
        f"{as_money('total - paid')} AS payment_gap",
    ).filter("NOT (item_gap <=> 0 AND payment_gap <=> 0)")


def drawer_positions(payments: DataFrame, cash_entries: DataFrame) -> DataFrame:
    """Compute the net cash movement and minimum running balance per drawer and day.

    Movements with the same timestamp are applied together, and null timestamps sort last.
    """
    drawer_key = [*STORE_DAY_KEY, "drawer_name"]
    movements = union_all(
        [
            payments.filter(
                f"payment_type = 'Cash' AND {IS_SUCCESSFUL_PAYMENT}"
            ).selectExpr(*drawer_key, "paid_at AS moment", "total AS sale"),
            cash_entries.selectExpr(
                *drawer_key, "entry_ts AS moment", "amount AS other"
            ),
        ]
    ).fillna({"drawer_name": UNSPECIFIED})
    totals_by_timestamp = aggregate(
        movements,
        [*drawer_key, "moment"],
        sale=sum_money("sale"),
        other=sum_money("other"),
    )
    balance_expr = (
        f"sum(sale + other) {over(drawer_key, ['moment NULLS LAST'])} AS balance"
    )
    return aggregate(
        totals_by_timestamp.selectExpr("*", balance_expr),
        drawer_key,
        cash_sales=sum_money("sale"),
        other_cash=sum_money("other"),
        net_cash=sum_money("sale + other"),
        lowest_balance=as_money("least(min(balance), 0)"),
    )


def resolve_payer_identities(payments: DataFrame) -> DataFrame:
    """Group payments that are transitively linked by email address or phone number.

    `payer_id` is the group's smallest `payment_id`. Only contacts are graph nodes, each identified
    by the smallest `payment_id` that uses it, so repeat payments add no distinct edges.
    """
    stack_args = (
        "'email', lower(trim(email)), 'phone', regexp_replace(phone, '[^0-9]', '')"
    )
    contacts = payments.selectExpr(
        "payment_id", f"stack(2, {stack_args}) AS (kind, contact)"
    ).filter("payment_id IS NOT NULL AND contact != ''")
    nodes = aggregate(contacts, ["kind", "contact"], node="min(payment_id)")
    payment_nodes = checkpoint(
        skew_join(contacts, nodes, ["kind", "contact"]).select("payment_id", "node")
    )

    min_nodes = aggregate(payment_nodes, ["payment_id"], node="min(node)")
    edges = skew_join(
        payment_nodes.toDF("payment_id", "other"), min_nodes, ["payment_id"]
    )
    components = connected_components(edges.select("node", "other"))
    payment_payers = skew_join(min_nodes, components, ["node"], "left").selectExpr(
        "payment_id", "coalesce(component, node) AS payer_id"
    )
    payment_counts = aggregate(payment_payers, ["payer_id"], payer_payments="count(*)")
    return skew_join(payment_payers, payment_counts, ["payer_id"])

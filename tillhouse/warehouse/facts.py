"""Build fact tables from typed export rows, deduplicated by primary key."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tillhouse.functions.clock import seconds_between
from tillhouse.functions.measures import as_money
from tillhouse.functions.rules import (
    REVENUE_CENTER_ID,
    IS_REFUNDED,
    IS_SUCCESSFUL_PAYMENT,
    STORE_DAY_KEY,
)
from tillhouse.operators.grouping import deduplicate_by_load_order
from tillhouse.operators.joins import flag_matches
from tillhouse.operators.running import add_running_totals
from tillhouse.operators.store_days import StoreDays
from tillhouse.warehouse import schema
from tillhouse.warehouse.schema import Table

_EXCLUDED_MODIFIER_COLUMNS = (
    "order_id",
    "check_id",
    "parent_item_id",
    "parent_item_name",
    "gross_price",
    "discount",
)


def _build_fact(
    rows: DataFrame, table: Table, corrected: bool = False, **derived: str
) -> DataFrame:
    """Keep the latest row per key and select the table's source and derived columns.

    Set `corrected` to skip deduplication when `rows` already holds only the latest row per key.
    """
    exprs = {name: name for name in rows.columns} | derived
    columns = (f"{exprs[name]} AS {name}" for name in table.names if name in exprs)
    return (
        rows if corrected else deduplicate_by_load_order(rows, table.key)
    ).selectExpr(*columns)


def orders(rows: DataFrame, *, corrected: bool = False) -> DataFrame:
    """Build order facts, including voids. `check_count` is null if `checks` held a list."""
    return _build_fact(
        rows,
        schema.FACT_ORDER,
        corrected,
        revenue_center_id=REVENUE_CENTER_ID,
        check_count="checks",
        duration_seconds="duration",
    )


def payments(rows: DataFrame, *, corrected: bool = False) -> DataFrame:
    """Build payment facts for attempts of every status. `void_user` is not loaded."""
    return _build_fact(
        rows.drop("void_user"),
        schema.FACT_PAYMENT,
        corrected,
        refunded=IS_REFUNDED,
        source="payment_source",
    )


def order_items(rows: DataFrame, *, corrected: bool = False) -> DataFrame:
    """Build order item facts, preserving each item's name at the time of sale."""
    return _build_fact(
        rows,
        schema.FACT_ORDER_ITEM,
        corrected,
        menu_item_id="CAST(menu_item_id AS string)",
        deferred="is_deferred",
    )


def screen_modifiers(modifiers: DataFrame, items: DataFrame) -> DataFrame:
    """Drop modifiers with a null ID and add the `on_known_line` and `kept` flags.

    A modifier is `kept` for loading if it matches an order item from the same store-day. If the
    store-day has no order items to validate against, all of its modifiers are kept.
    """
    items_df = items.filter("item_selection_id IS NOT NULL")
    modifiers_df = modifiers.filter("modifier_selection_id IS NOT NULL").drop(
        *_EXCLUDED_MODIFIER_COLUMNS
    )
    joined_df = flag_matches(
        modifiers_df, items_df, [*STORE_DAY_KEY, "item_selection_id"], "on_known_line"
    )
    flagged_df = StoreDays(items_df).flag(joined_df, "_day_has_lines")
    kept_expr = "on_known_line OR NOT _day_has_lines AS kept"
    return flagged_df.selectExpr("* EXCEPT (_day_has_lines)", kept_expr)


def item_modifiers(kept_modifiers: DataFrame) -> DataFrame:
    """Build modifier facts. The key is the store's catalog ID, so only its latest use is kept."""
    return _build_fact(
        kept_modifiers,
        schema.FACT_ORDER_ITEM_MODIFIER,
        modifier_id="CAST(modifier_id AS string)",
        price_delta="net_price",
    )


def cash_entries(rows: DataFrame) -> DataFrame:
    """Build cash drawer facts for non-sale activity."""
    return _build_fact(rows, schema.FACT_CASH_DRAWER)


def time_entries(rows: DataFrame) -> DataFrame:
    """Build time entry facts. `hours_worked` is payable hours, which exclude unpaid breaks."""
    return _build_fact(
        rows,
        schema.FACT_TIME_ENTRY,
        employee_id="CAST(employee_id AS string)",
        payroll_category="job_title",
        hours_worked="payable_hours",
    )


def kitchen_timings(rows: DataFrame) -> DataFrame:
    """Build kitchen ticket facts with the fire-to-bump time in seconds, which may be negative."""
    duration_expr = f"try_cast({seconds_between('fired_at', 'bumped_at')} AS int)"
    return _build_fact(rows, schema.FACT_KITCHEN_TIMING, duration_seconds=duration_expr)


def house_account_ledger(payments_df: DataFrame) -> DataFrame:
    """Build the ledger of house account charges, net of refunds, with running account balances.

    Each payment produces at most one entry, so `payment_id` is reused as `txn_id`.
    """
    net_expr = "coalesce(total, 0) - coalesce(refund_amount, 0) - coalesce(refund_tip_amount, 0)"
    account_payments_df = payments_df.filter(
        f"house_account_number IS NOT NULL AND {IS_SUCCESSFUL_PAYMENT}"
    )
    charges_df = account_payments_df.selectExpr(
        "house_account_number AS account_number",
        "payment_id",
        *STORE_DAY_KEY,
        f"{as_money(net_expr)} AS amount",
    )
    ledger_df = add_running_totals(
        charges_df,
        ["account_number"],
        ["business_date", "payment_id"],
        balance="amount",
    )
    return ledger_df.selectExpr(
        "payment_id AS txn_id",
        *charges_df.columns,
        f"{as_money('balance')} AS balance_after",
    )

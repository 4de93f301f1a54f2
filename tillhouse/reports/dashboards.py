"""Store manager dashboards, built from the sales and menu reports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tillhouse.functions.display import format_dollars
from tillhouse.functions.literals import string_literal
from tillhouse.functions.rules import STORE_KEY, STORE_DAY_KEY
from tillhouse.operators.grouping import aggregate, union_all
from tillhouse.reports import menu, sales

ADVICE = (
    "Next step: back the strongest channel and dish, and coach the servers who trail."
)

# Performance dashboard KPI label -> source column.
_KPIS = {
    "gross": "gross_sales",
    "net": "strict_net_sales",
    "orders": "orders",
    "guests": "guests",
    "avg_check": "avg_check",
    "per_guest": "per_guest",
}

# Section name -> grouping expression, for the sections aggregated from orders.
_ORDER_SECTIONS = {
    "kpi": "''",
    "day": "CAST(CAST(opened_at AS date) AS string)",
    "month": "left(CAST(opened_at AS string), 7)",
    "dining_option": "dining_option",
    "order_source": "order_source",
}


def performance(
    stores: DataFrame, orders: DataFrame, payments: DataFrame, items: DataFrame
) -> DataFrame:
    """Build the multi-day dashboard in long format: one `value` per store, `section` and `label`.

    Every store in `stores` gets KPI rows, which default to 0 if it has no orders. Each input is
    aggregated once for all of its sections.
    """
    group_keys = ["location_id", "section", "label"]
    sections = ", ".join(
        f"'{section}', {label}" for section, label in _ORDER_SECTIONS.items()
    )
    exploded = orders.selectExpr("*", f"explode(map({sections})) AS (section, label)")
    kpis = ", ".join(
        f"'{label}', CAST({column} AS double)" for label, column in _KPIS.items()
    )
    default_kpis = ", ".join(f"'{label}', 0D" for label in _KPIS)
    value_map = (
        f"IF(section = 'kpi', map({kpis}), map(label, CAST(gross_sales AS double)))"
    )
    section_dfs = [
        stores.selectExpr("location_id", "'kpi'", f"explode(map({default_kpis}))"),
        sales.sales_kpis(
            exploded.dropna(subset=["label"]), group_keys, strict=True
        ).selectExpr("location_id", "section", f"explode({value_map})"),
        menu.top_dishes(items).selectExpr(
            "location_id", "'top_item'", "menu_item_name", "sales"
        ),
        sales.payment_mix(payments).selectExpr(
            "location_id",
            "stack(2, 'payment', payment_type, payment, 'tip', payment_type, tip)",
        ),
    ]
    combined = union_all(df.toDF(*group_keys, "value") for df in section_dfs)
    return aggregate(combined, group_keys, value="sum(CAST(value AS double))")


def daily_mixes(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Rank sales by dining option and order source, and payments by type, per store and day."""
    sales_mixes = [
        sales.sales_mix(orders, mix, STORE_DAY_KEY).selectExpr(
            *STORE_DAY_KEY,
            f"'{mix}' AS mix",
            f"{mix} AS label",
            "sales",
            "sales_rank AS mix_rank",
        )
        for mix in ("dining_option", "order_source")
    ]
    payment_mix = sales.payment_mix(payments, STORE_DAY_KEY).selectExpr(
        *STORE_DAY_KEY,
        "'payment_type' AS mix",
        "payment_type AS label",
        "payment AS sales",
        "payment_rank AS mix_rank",
        "tip",
    )
    return union_all([*sales_mixes, payment_mix])


def daily_summary(
    orders: DataFrame, mixes: DataFrame, top_dishes: DataFrame
) -> DataFrame:
    """Return KPIs per store and day, with the top-ranked label of each mix and the top item."""
    top_ranked = union_all(
        [
            mixes.filter("mix_rank = 1").select(*STORE_DAY_KEY, "mix", "label"),
            top_dishes.filter("item_rank = 1").selectExpr(
                *STORE_DAY_KEY, "'item' AS mix", "menu_item_name AS label"
            ),
        ]
    )
    mix_types = ("dining_option", "order_source", "item", "payment_type")
    top_labels = aggregate(
        top_ranked,
        STORE_DAY_KEY,
        **{f"top_{mix}": f"max(IF(mix = '{mix}', label, NULL))" for mix in mix_types},
    )
    kpis = sales.sales_kpis(orders, STORE_DAY_KEY).drop("strict_net_sales")
    return kpis.join(top_labels, list(STORE_DAY_KEY), "left")


def headline_leaders(
    orders: DataFrame, items: DataFrame, by: Sequence[str] = STORE_KEY
) -> DataFrame:
    """Return the top item, `leading_channel` (first by name) and `best_channel` (top by sales)."""
    channels = sales.sales_mix(orders, "order_source", by).select(
        *by, "order_source", "sales_rank"
    )
    top_items = menu.top_dishes(items, by, limit=1).select(*by, "menu_item_name")
    return aggregate(
        union_all([channels, top_items]),
        by,
        top_item="max(menu_item_name)",
        leading_channel="min(order_source)",
        best_channel="max(IF(sales_rank = 1, order_source, NULL))",
    )


def briefings(
    orders: DataFrame, items: DataFrame, question: str, by: Sequence[str] = STORE_KEY
) -> DataFrame:
    """Return KPIs, the top item and channels, and a templated `briefing` summarizing them."""
    kpis = sales.sales_kpis(orders, by, strict=True).selectExpr(
        *by,
        "gross_sales AS gross",
        "strict_net_sales AS net",
        "orders",
        "avg_check",
        "per_guest",
    )
    # `concat` returns null if any argument is null, so `concat_ws` skips lines with missing values.
    lines = [
        string_literal(f"You asked: {question}"),
        "format_string('%d orders brought in %s, or %s after discounts.',"
        f" orders, {format_dollars('gross')}, {format_dollars('net')})",
        "format_string('That is %s an order and %s a guest.',"
        f" {format_dollars('avg_check')}, {format_dollars('per_guest')})",
        "concat('The best-selling dish was ', top_item, '.')",
        "concat('The list of channels is led by ', leading_channel, '.')",
        "concat('Most sales came through ', best_channel, '.')",
        string_literal(ADVICE),
    ]
    leaders = headline_leaders(orders, items, by)
    value_cols = [c for c in (*kpis.columns, *leaders.columns) if c not in by]
    merged = aggregate(
        union_all([kpis, leaders]), by, **{c: f"max({c})" for c in value_cols}
    )
    return merged.filter("orders IS NOT NULL").selectExpr(
        "*", rf"concat_ws('\n', {', '.join(lines)}) AS briefing"
    )

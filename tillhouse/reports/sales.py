"""Sales, channel, payment and server reports built from typed order and payment rows.

Reports include voided and duplicate rows; filter the input to exclude them. Rows with a null value
in the report's grouping dimension are dropped.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tillhouse.functions.display import (
    format_time,
    format_datetime,
    format_dollars,
    long_date,
)
from tillhouse.functions.measures import sum_money, ratio, ratio_or_zero, total
from tillhouse.functions.rules import LOAD_ORDER, STORE_KEY, STORE_DAY_KEY, UNSPECIFIED
from tillhouse.operators.filters import PRESET_DAYS
from tillhouse.operators.grouping import aggregate, over, rank_within, union_all
from tillhouse.scratch import checkpoint


def sales_kpis(
    orders: DataFrame, by: Sequence[str] = STORE_KEY, *, strict: bool = False
) -> DataFrame:
    """Compute gross and net sales, order and guest counts, and net sales per order and per guest.

    `net_sales` treats a null discount as zero, while `strict_net_sales` excludes those orders.
    `strict` selects which of the two the averages use.
    """
    net_col = "strict_net_sales" if strict else "net_sales"
    return aggregate(
        orders,
        by,
        gross_sales=sum_money("amount"),
        net_sales=sum_money("amount - coalesce(discount_amount, 0)"),
        strict_net_sales=sum_money("amount - discount_amount"),
        orders="count(*)",
        guests=total("guest_count"),
    ).selectExpr(
        "*",
        f"{ratio_or_zero(net_col, 'orders')} AS avg_check",
        f"{ratio_or_zero(net_col, 'guests')} AS per_guest",
    )


def sales_by_preset(orders: DataFrame, extra_days: DataFrame) -> DataFrame:
    """Compute each store's sales for every date range preset.

    Presets look back from the store's latest day, which may be in `extra_days` and have no orders.
    """
    days = union_all(
        [
            sales_kpis(orders, STORE_DAY_KEY),
            extra_days.select(*STORE_DAY_KEY).distinct(),
        ]
    )
    stack_args = ", ".join(
        f"'{name}', {'NULL' if lookback is None else lookback}"
        for name, lookback in PRESET_DAYS.items()
    )
    days_by_preset = days.selectExpr(
        "*", f"max(business_date) {over(STORE_KEY)} AS newest_day"
    ).selectExpr("*", f"stack({len(PRESET_DAYS)}, {stack_args}) AS (preset, reach)")

    def mask_out_of_range(expr: str) -> str:
        return f"IF(reach IS NULL OR datediff(newest_day, business_date) <= reach, {expr}, NULL)"

    return aggregate(
        days_by_preset,
        ["location_id", "preset", "newest_day"],
        order_days=f"count({mask_out_of_range('orders')})",
        orders=total(mask_out_of_range("orders")),
        gross_sales=sum_money(mask_out_of_range("gross_sales")),
        net_sales=sum_money(mask_out_of_range("strict_net_sales")),
    )


def sales_mix(
    orders: DataFrame, dimension: str, by: Sequence[str] = STORE_KEY
) -> DataFrame:
    """Compute sales, rank and share for each value of a dimension such as `dining_option`."""
    mix = aggregate(
        orders.dropna(subset=[dimension]), [*by, dimension], sales=sum_money("amount")
    )
    return rank_within(mix, by, ["sales DESC", dimension], "sales_rank").selectExpr(
        "*", f"{ratio('sales', f'sum(sales) {over(by)}')} AS sales_share"
    )


def payment_mix(payments: DataFrame, by: Sequence[str] = STORE_KEY) -> DataFrame:
    """Sum payments and tips by payment type, regardless of status and before refunds."""
    mix = aggregate(
        payments.dropna(subset=["payment_type"]),
        [*by, "payment_type"],
        payment=sum_money("total"),
        tip=sum_money("tip"),
    )
    return rank_within(mix, by, ["payment DESC", "payment_type"], "payment_rank")


def server_performance(orders: DataFrame, by: Sequence[str] = STORE_KEY) -> DataFrame:
    """Rank servers by revenue. Only orders with a non-null amount are counted."""
    servers = aggregate(
        orders.dropna(subset=["server_name"]),
        [*by, "server_name"],
        revenue=sum_money("amount"),
        orders="count(amount)",
    )
    return rank_within(servers, by, ["revenue DESC", "server_name"], "server_rank")


def order_listing(orders: DataFrame, *, twelve_hour: bool = False) -> DataFrame:
    """List orders with a formatted amount and opening time. Missing columns are skipped.

    Times are formatted as `2025-03-04 13:05`, or as `Mar 4, 2025 01:05 PM` with `twelve_hour`.
    """
    opened_expr = format_datetime("opened_at")
    if twelve_hour:
        opened_expr = f"concat({long_date('to_date(opened_at)')}, ' ', {format_time('opened_at')})"
    exprs = {name: name for name in LOAD_ORDER} | {
        "check_id": "check_id",
        "server_name": "server_name",
        "dining_option": "dining_option",
        "order_source": "order_source",
        "amount": f"coalesce({format_dollars('amount')}, '') AS amount_text",
        "guest_count": "guest_count",
        "opened_at": f"{opened_expr} AS opened_text",
    }
    return orders.selectExpr(
        *(expr for name, expr in exprs.items() if name in orders.columns)
    )


def _revenue_by(orders: DataFrame, by: Sequence[str], period_expr: str) -> DataFrame:
    return aggregate(
        orders.dropna(subset=["opened_at"]),
        [*by, period_expr],
        revenue=sum_money("amount"),
    )


def revenue_by_day(orders: DataFrame, by: Sequence[str] = STORE_KEY) -> DataFrame:
    """Sum revenue by the date of `opened_at`, so orders after midnight count toward the new day."""
    return _revenue_by(orders, by, "CAST(opened_at AS date) AS opened_date")


def revenue_by_month(orders: DataFrame, by: Sequence[str] = STORE_KEY) -> DataFrame:
    """Sum revenue by the calendar month of `opened_at`."""
    monthly = _revenue_by(
        orders, by, "trunc(CAST(opened_at AS date), 'month') AS month_start"
    )
    return monthly.selectExpr(
        *by,
        "month_start",
        "year(month_start) AS sales_year",
        "month(month_start) AS sales_month",
        "revenue",
    )


def year_over_year(orders: DataFrame, by: Sequence[str] = STORE_KEY) -> DataFrame:
    """Compare monthly revenue with the same month exactly one year earlier."""
    prior_year_window = over(
        [*by, "sales_month"],
        ["sales_year"],
        "RANGE BETWEEN 1 PRECEDING AND 1 PRECEDING",
    )
    return revenue_by_month(orders, by).selectExpr(
        "*", f"max(revenue) {prior_year_window} AS prior_year_revenue"
    )


def revenue_by_year(orders: DataFrame, by: Sequence[str] = STORE_KEY) -> DataFrame:
    """Pivot monthly revenue for charting, with one row per month and one column per year."""
    monthly = revenue_by_month(orders, by).selectExpr(
        "*", "'revenue_' || sales_year AS series"
    )
    # Checkpoint because the pivot reads its input twice, first to find the distinct years.
    return (
        checkpoint(monthly).groupBy(*by, "sales_month").pivot("series").max("revenue")
    )


def rollup(orders: DataFrame) -> DataFrame:
    """Roll up totals and exact median duration by store, month and service period, with subtotals.

    `depth` is how many of the three dimensions a row is grouped by. Medians come from a histogram
    with one row per distinct duration, so no task has to hold all of a group's orders.
    """
    dimensions = {
        "location_id": "location_id",
        "month_start": "trunc(business_date, 'month')",
        "service_period": f"coalesce(service_period, '{UNSPECIFIED}')",
    }
    group_cols = ["depth", *dimensions]
    key_exprs = [
        f"IF(depth >= {depth}, {expr}, NULL) AS {name}"
        for depth, (name, expr) in enumerate(dimensions.items(), start=1)
    ]
    histogram = aggregate(
        orders.selectExpr("*", f"explode(sequence(0, {len(dimensions)})) AS depth"),
        ["depth", *key_exprs, "duration"],
        orders="count(*)",
        timed="count(duration)",
        voided_orders="count_if(voided)",
        sales="sum(amount)",
        discounts="sum(discount_amount)",
    ).selectExpr(
        "*",
        f"sum(timed) {over(group_cols, ['duration'])} AS timed_so_far",
        f"sum(timed) {over(group_cols)} AS timed_in_all",
    )
    lower_median, upper_median = (
        f"min(IF(2 * timed_so_far {op} timed_in_all, CAST(duration AS double), NULL))"
        for op in (">=", ">")
    )
    return aggregate(
        histogram,
        group_cols,
        orders=total("orders"),
        voided_orders=total("voided_orders"),
        sales=sum_money("sales"),
        discounts=sum_money("discounts"),
        median_duration=f"({lower_median} + {upper_median}) / 2",
    )


def anomalies(
    orders: DataFrame, *, weeks: int = 8, min_peers: int = 4, threshold: float = 3.0
) -> DataFrame:
    """Compute each store-day's sales z-score against the same weekday in the preceding weeks."""
    window = over(
        ["location_id", "weekday(business_date)"],
        ["unix_date(business_date)"],
        f"RANGE BETWEEN {7 * weeks} PRECEDING AND 7 PRECEDING",
    )
    with_baseline = aggregate(
        orders, STORE_DAY_KEY, sales=sum_money("amount")
    ).selectExpr(
        "*",
        f"CAST(count(*) {window} AS int) AS peer_days",
        f"{ratio(f'sum(sales) {window}', f'count(*) {window}')} AS expected",
        f"IF(min(sales) {window} < max(sales) {window}, stddev_samp(sales) {window}, NULL) AS spread",
    )
    z_score = (
        f"IF(peer_days >= {min_peers}, {ratio('sales - expected', 'spread')}, NULL)"
    )
    return with_baseline.selectExpr(
        "*",
        f"{z_score} AS z_score",
        f"coalesce(abs({z_score}) > {threshold}, false) AS is_unusual",
    ).drop("spread")

"""Forecast each store's daily sales as a recent level times a weekday seasonality factor.

The model is fitted to the square root of sales so that outliers, such as a rare catering order, do
not inflate every forecast. It needs only sums, so all stores are fitted with a few aggregations.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from tillhouse.functions.literals import date_literal
from tillhouse.functions.measures import sum_money, ratio
from tillhouse.functions.rules import STORE_KEY, STORE_DAY_KEY
from tillhouse.operators.grouping import aggregate, over
from tillhouse.scratch import checkpoint

# Half-life of the exponential decay weights used to estimate the level.
HALF_LIFE_DAYS = 42
# Weight of the chain-wide seasonality prior, in equivalent store observations per weekday.
CHAIN_PRIOR_WEIGHT = 8


def _fit(history: DataFrame) -> DataFrame:
    """Return the `forecast` and `baseline` for each store and weekday."""
    store_window = over(STORE_KEY)
    age_days = f"datediff(max(business_date) {store_window}, business_date)"
    weighted_days = history.selectExpr(
        "*", "sqrt(greatest(sales, 0)) AS size"
    ).selectExpr(
        "*",
        f"coalesce({ratio('size', f'avg(size) {store_window}')}, 1) AS relative",
        f"pow(0.5, {age_days} / {HALF_LIFE_DAYS}) AS weight",
    )
    weekday_stats = aggregate(
        weighted_days,
        ["location_id", "weekday(business_date) AS weekday"],
        days="count(*)",
        relative="sum(relative)",
        weight="sum(weight)",
        weighted_size="sum(weight * size)",
        latest="max(struct(business_date, sales))",
    )
    # Safe to broadcast: at most seven rows.
    chain_prior = broadcast(
        aggregate(
            weekday_stats, ["weekday"], usual="(sum(relative) + 1) / (sum(days) + 1)"
        )
    )
    store_weekdays = (
        weekday_stats.select(*STORE_KEY)
        .distinct()
        .selectExpr("*", "explode(sequence(0, 6)) AS weekday")
    )
    factor = (
        f"(relative + {CHAIN_PRIOR_WEIGHT} * usual) / (days + {CHAIN_PRIOR_WEIGHT})"
    )
    level = f"sum(weighted_size) {store_window} / sum(weight * factor) {store_window}"
    return (
        store_weekdays.join(weekday_stats, ["location_id", "weekday"], "left")
        .join(chain_prior, "weekday", "left")
        .fillna({"relative": 0, "days": 0, "usual": 1})
        .selectExpr("*", f"{factor} AS factor")
        .selectExpr(
            "location_id",
            "weekday",
            f"round(pow(factor * {level}, 2), 2) AS forecast",
            f"coalesce(latest, max(latest) {store_window}).sales AS baseline",
        )
    )


def daily_sales(orders: DataFrame, start_date: date, days: int = 14) -> DataFrame:
    """Forecast each store's sales for `days` from `start_date`, training only on earlier dates.

    Each row has the `forecast`, a naive `baseline` (the store's latest sales on that weekday), and
    the `actual` sales where known. A day without orders is treated as missing, not 0.
    """
    start = date_literal(start_date)
    end = date_literal(start_date + timedelta(days=days - 1))
    sales = checkpoint(aggregate(orders, STORE_DAY_KEY, sales=sum_money("amount")))
    forecasts = (
        _fit(sales.filter(f"business_date < {start}"))
        .selectExpr("*", f"explode(sequence({start}, {end})) AS business_date")
        .filter("weekday(business_date) = weekday")
    )
    return forecasts.join(
        sales.filter(f"business_date >= {start}"), list(STORE_DAY_KEY), "left"
    ).selectExpr(
        "location_id",
        "business_date AS forecast_date",
        "forecast",
        "baseline",
        "sales AS actual",
    )

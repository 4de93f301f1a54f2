"""Customer segmentation, forecasts and recommendations.

By default, each model's training cutoff falls before the end of the reporting period so that
predictions can be backtested against actuals. Pass today's date to predict future periods.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from tillhouse.functions.literals import date_literal
from tillhouse.models import forecast, guests, recommend
from tillhouse.plans.periods import AS_OF, QUARTER_START
from tillhouse.sources import open_exports
from tillhouse.sources.guest_program import GuestProgram
from tillhouse.sources.layouts import ORDERS

FORECAST_DAYS = 14
FORECAST_START = AS_OF - timedelta(days=FORECAST_DAYS)


def customer_segments(
    spark: SparkSession, data_dir: str, *, as_of: date = AS_OF, segments: int = 4
) -> DataFrame:
    """Segment guests by recency, frequency and monetary value (RFM)."""
    program = GuestProgram(spark, data_dir)
    return guests.segment_guests(program.profiles, program.orders, as_of, segments)


def daily_sales_forecast(
    spark: SparkSession,
    data_dir: str,
    *,
    first_day: date = FORECAST_START,
    days: int = FORECAST_DAYS,
) -> DataFrame:
    """Forecast daily sales per store (two weeks by default), with a naive baseline and actuals."""
    return forecast.daily_sales(
        open_exports(spark, data_dir).rows(ORDERS), first_day, days
    )


def customer_return_prediction(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoff: date = QUARTER_START,
    horizon_days: int = 90,
) -> DataFrame:
    """Predict each guest's probability of reordering within the horizon, for retention offers."""
    program = GuestProgram(spark, data_dir)
    return guests.predict_return_probabilities(
        program.profiles, program.orders, cutoff, horizon_days
    )


def customer_item_recommendations(
    spark: SparkSession, data_dir: str, *, cutoff: date = QUARTER_START, limit: int = 5
) -> DataFrame:
    """Recommend menu items that each guest had not ordered before the cutoff."""
    program = GuestProgram(spark, data_dir)
    training_orders = program.orders.filter(f"order_date < {date_literal(cutoff)}")
    return recommend.recommend_dishes(program.profiles, training_orders, limit=limit)

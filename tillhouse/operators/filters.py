"""Filters for stores, dates, orders and guests."""

from __future__ import annotations

from collections.abc import Collection
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, explode, expr, lit, when

from tillhouse.functions.display import full_name
from tillhouse.functions.literals import date_literal, string_literal
from tillhouse.functions.rules import STORE_KEY
from tillhouse.operators.grouping import over

# Lookback in days for each preset, relative to a store's latest business date. The start date is
# inclusive, so the past week spans eight dates.
PRESET_DAYS = {
    "most_recent_day": 0,
    "past_day": 1,
    "past_week": 7,
    "past_quarter": 90,
    "past_year": 365,
    "all_available": None,
}

ORDER_SEARCH_COLUMNS = ("server_name", "dining_option", "order_source")


def filter_location(
    df: DataFrame, location: str | int | None, column: str = "location_id"
) -> DataFrame:
    """Filter to one store, or return all rows if `location` is None."""
    return df if location is None else df.filter(col(column) == location)


def filter_dates(df: DataFrame, dates: Collection[date]) -> DataFrame:
    """Filter to the given business dates, or return all rows if `dates` is empty."""
    return df.filter(col("business_date").isin(list(dates))) if dates else df


def filter_date_range(
    df: DataFrame, since: date | None = None, before: date | None = None
) -> DataFrame:
    """Filter to dates from `since` (inclusive) to `before` (exclusive). Both are optional."""
    if since is not None:
        df = df.filter(f"business_date >= {date_literal(since)}")
    return (
        df if before is None else df.filter(f"business_date < {date_literal(before)}")
    )


def filter_date_preset(store_days: DataFrame, preset: str) -> DataFrame:
    """Filter store-days to a preset date range ending on each store's latest business date.

    An unknown preset applies no filter.
    """
    lookback_days = PRESET_DAYS.get(preset)
    if lookback_days is None:
        return store_days
    with_latest = store_days.selectExpr(
        "*", f"max(business_date) {over(STORE_KEY)} AS _newest"
    )
    return with_latest.filter(
        f"business_date >= date_sub(_newest, {lookback_days})"
    ).drop("_newest")


def lookback_start(as_of: date, days: int) -> date:
    """Return the start date of a lookback window, at least one day before `as_of`."""
    return as_of - timedelta(days=max(days, 1))


def filter_lookback(df: DataFrame, as_of: date, days: int) -> DataFrame:
    """Filter to rows on or after the lookback start date, with no upper bound."""
    return filter_date_range(df, since=lookback_start(as_of, days))


def search_orders(orders: DataFrame, pattern: str) -> DataFrame:
    """Return orders whose server, dining option or source matches a case-insensitive regex.

    An empty pattern returns all orders; otherwise nulls never match.
    """
    if not pattern:
        return orders
    regex = string_literal(f"(?iu){pattern}")
    return orders.filter(
        " OR ".join(f"{name} RLIKE {regex}" for name in ORDER_SEARCH_COLUMNS)
    )


def matches_guest(text: str) -> Column:
    """Build a predicate for profiles whose name, email or phone contains `text`.

    Name and email matching is case-insensitive; phone numbers are not normalized.
    """
    search_literal = string_literal(text)
    return expr(
        f"contains(lower({full_name()}), lower({search_literal}))"
        f" OR contains(lower(email), lower({search_literal}))"
        f" OR contains(phone, {search_literal})"
    )


def search_customers(profiles: DataFrame, terms: Collection[str]) -> DataFrame:
    """Return one row per `search_text` and matching profile, scanning the profiles once."""
    matches = array(
        *(when(matches_guest(term), lit(term)) for term in dict.fromkeys(terms))
    )
    exploded = profiles.select(explode(matches).alias("search_text"), "*")
    return exploded.filter("search_text IS NOT NULL")

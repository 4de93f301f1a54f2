"""Guest-level reports and marketing campaign reports.

When `customer_id` is given, a report reads only that guest's rows.
"""

from __future__ import annotations

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillhouse.operators.filters import filter_location, search_customers
from tillhouse.plans.periods import AS_OF
from tillhouse.reports import guest_page, guests, marketing
from tillhouse.sources.guest_program import GuestProgram
from tillhouse.sources.report_files import ReportFolder

# Default directory search terms: match all, a partial name and a partial phone number.
SAVED_SEARCHES = ("", "N KEL", "417")


def guest_directory(
    spark: SparkSession,
    data_dir: str,
    *,
    search: str | Collection[str] = SAVED_SEARCHES,
    restaurant_id: int | None = None,
) -> DataFrame:
    """Return the guests matching each search term, optionally filtered by home restaurant."""
    program = GuestProgram(spark, data_dir)
    profiles = filter_location(program.profiles, restaurant_id, "restaurant_id")
    matched_profiles = search_customers(
        profiles, [search] if isinstance(search, str) else search
    )
    return guests.directory(matched_profiles, program.orders, program.restaurants)


def guest_pages(
    spark: SparkSession,
    data_dir: str,
    *,
    customer_id: int | None = None,
    as_of: date = AS_OF,
    output_dir: str | None = None,
) -> DataFrame:
    """Write each guest's overview, orders, loyalty and marketing sections; return the summary."""
    folder = ReportFolder(spark, output_dir)
    sections = folder.write(
        **guest_page.parts(GuestProgram(spark, data_dir, customer_id), as_of)
    )
    return folder.write(summary=guest_page.summary(sections))["summary"]


def customer_metrics(
    spark: SparkSession,
    data_dir: str,
    *,
    customer_id: int | None = None,
    as_of: date = AS_OF,
) -> DataFrame:
    """Compute spend, tipping, first and last order, and recency metrics per guest."""
    program = GuestProgram(spark, data_dir, customer_id)
    return guests.metrics(program.profiles, program.orders, as_of)


def customer_order_history(
    spark: SparkSession,
    data_dir: str,
    *,
    customer_id: int | None = None,
    newest_first: bool = False,
) -> DataFrame:
    """Return each guest's orders in sequence, flagging those shown in the activity panel."""
    program = GuestProgram(spark, data_dir, customer_id)
    return guests.order_history(
        program.profiles, program.orders, program.restaurants, newest_first=newest_first
    )


def customer_activity(
    spark: SparkSession,
    data_dir: str,
    *,
    customer_id: int | None = None,
    newest_first: bool = False,
) -> DataFrame:
    """Return the four orders in each guest's activity panel, formatted for display."""
    program = GuestProgram(spark, data_dir, customer_id)
    return guests.recent_activity(
        program.profiles, program.orders, newest_first=newest_first
    )


def loyalty_ledger(
    spark: SparkSession,
    data_dir: str,
    *,
    customer_id: int | None = None,
    newest_first: bool = False,
) -> DataFrame:
    """Return points per order, with a balance computed backward from the guest's current points."""
    program = GuestProgram(spark, data_dir, customer_id)
    return guests.loyalty_ledger(
        program.profiles, program.orders, program.restaurants, newest_first=newest_first
    )


def customer_top_items(
    spark: SparkSession,
    data_dir: str,
    *,
    customer_id: int | None = None,
    limit: int = 3,
) -> DataFrame:
    """Return each guest's most ordered menu items."""
    program = GuestProgram(spark, data_dir, customer_id)
    return guests.favorite_dishes(program.profiles, program.orders, limit)


def customer_channel_share(
    spark: SparkSession, data_dir: str, *, customer_id: int | None = None
) -> DataFrame:
    """Compute each guest's share of orders by order type."""
    program = GuestProgram(spark, data_dir, customer_id)
    return guests.channel_share(program.profiles, program.orders)


def customer_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute guest cohort retention by months since first order."""
    program = GuestProgram(spark, data_dir)
    return guests.cohort_retention(program.profiles, program.orders)


def campaign_engagement(
    spark: SparkSession, data_dir: str, *, customer_id: int | None = None
) -> DataFrame:
    """Compute each guest's open rate by marketing channel and identify their top channel."""
    program = GuestProgram(spark, data_dir, customer_id)
    return marketing.engagement(program.profiles, program.messages)


def campaign_attribution(
    spark: SparkSession,
    data_dir: str,
    *,
    window_days: int = marketing.ATTRIBUTION_WINDOW_DAYS,
) -> DataFrame:
    """Compute attributed spend and time from message to purchase for each campaign."""
    program = GuestProgram(spark, data_dir)
    return marketing.attribution(program.messages, program.orders, window_days)

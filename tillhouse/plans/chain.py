"""Dashboard jobs for the guest program.

Results have a `scope` column: `all` for the chain, or a restaurant id. Pass `restaurant_id` to
report on a single restaurant.
"""

from __future__ import annotations

import pkgutil
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tillhouse.models import assistant
from tillhouse.reports import chain
from tillhouse.reports.chain import Scopes
from tillhouse.sources.guest_program import GuestProgram
from tillhouse.sources.report_files import ReportFolder


def _open(
    spark: SparkSession, data_dir: str, restaurant_id: int | None
) -> tuple[GuestProgram, Scopes]:
    program = GuestProgram(spark, data_dir)
    return program, Scopes(program.restaurants, only=restaurant_id)


def chain_dashboard(
    spark: SparkSession,
    data_dir: str,
    *,
    restaurant_id: int | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Write the headline metrics and daily revenue, and return the headline metrics."""
    program, scopes = _open(spark, data_dir, restaurant_id)
    reports = ReportFolder(spark, output_dir).write(
        headline=chain.headline(scopes, program.profiles, program.orders),
        revenue_by_date=chain.revenue_by_date(scopes, program.orders),
    )
    return reports["headline"]


def business_digest_json(
    spark: SparkSession, data_dir: str, *, restaurant_id: int | None = None
) -> DataFrame:
    """Build a compact JSON performance digest to use as LLM context."""
    program, scopes = _open(spark, data_dir, restaurant_id)
    return chain.digests(scopes, program.profiles, program.orders)


def business_question_prompts(
    spark: SparkSession,
    data_dir: str,
    *,
    restaurant_id: int | None = None,
    questions: Sequence[str] = assistant.DEFAULT_QUESTIONS,
) -> DataFrame:
    """Build LLM prompts that combine each strategy question with the performance digest."""
    digests = business_digest_json(spark, data_dir, restaurant_id=restaurant_id)
    return assistant.build_prompts(digests, questions)


def business_question_answers(
    spark: SparkSession,
    data_dir: str,
    *,
    model: str,
    restaurant_id: int | None = None,
    questions: Sequence[str] = assistant.DEFAULT_QUESTIONS,
) -> DataFrame:
    """Generate LLM answers to the strategy questions.

    `model` is the import path (`package.module:function`) of a factory that connects to your model
    and returns a callable mapping a prompt to its answer.
    """
    prompts = business_question_prompts(
        spark, data_dir, restaurant_id=restaurant_id, questions=questions
    )
    return assistant.generate_answers(prompts, pkgutil.resolve_name(model))


def channel_order_counts(
    spark: SparkSession, data_dir: str, *, restaurant_id: int | None = None
) -> DataFrame:
    """Count orders by order type."""
    program, scopes = _open(spark, data_dir, restaurant_id)
    return chain.channel_counts(scopes, program.orders)


def location_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue and order counts by restaurant name."""
    program = GuestProgram(spark, data_dir)
    return chain.location_performance(program.restaurants, program.orders)


def top_item_share(
    spark: SparkSession,
    data_dir: str,
    *,
    restaurant_id: int | None = None,
    limit: int = 5,
) -> DataFrame:
    """Return the most ordered menu items, with each item's share among those returned."""
    program, scopes = _open(spark, data_dir, restaurant_id)
    return chain.top_items(scopes, program.orders, limit)


def top_customers(
    spark: SparkSession,
    data_dir: str,
    *,
    restaurant_id: int | None = None,
    limit: int = 5,
) -> DataFrame:
    """Return the top guests by total spend."""
    program, scopes = _open(spark, data_dir, restaurant_id)
    return chain.top_customers(scopes, program.profiles, program.orders, limit)


def orders_with_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every order with its guest name, amount, server and date."""
    program = GuestProgram(spark, data_dir)
    orders = chain.orders_with_customer(program.profiles, program.orders)
    return orders.select(
        "guest_order_id", "customer_name", "amount", "server_name", "order_date"
    )


def recent_orders(
    spark: SparkSession,
    data_dir: str,
    *,
    restaurant_id: int | None = None,
    limit: int = 10,
) -> DataFrame:
    """Return the most recent orders with guest names."""
    program, scopes = _open(spark, data_dir, restaurant_id)
    return chain.recent_orders(scopes, program.profiles, program.orders, limit)


def order_value_month_over_month(
    spark: SparkSession, data_dir: str, *, restaurant_id: int | None = None
) -> DataFrame:
    """Return monthly average order value and its month-over-month change."""
    program, scopes = _open(spark, data_dir, restaurant_id)
    return chain.order_value_by_month(scopes, program.orders)

"""Approximate metrics from mergeable sketches, which use bounded memory regardless of row count."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame

from tillhouse.functions.clock import seconds_between
from tillhouse.functions.measures import total
from tillhouse.operators.grouping import aggregate
from tillhouse.reports.chain import WHOLE_CHAIN

# 2^14 HyperLogLog registers give a standard error of 0.8%.
_LG_CONFIG_K = 14
# The relative rank error of each quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2000
# Number of intermediate groups for merging per-task frequent-item sketches before the final merge.
_MERGE_GROUPS = 256


def _with_chain_scope(df: DataFrame, input_col: str, output_col: str) -> DataFrame:
    return df.selectExpr(
        "*", f"explode(array({input_col}, '{WHOLE_CHAIN}')) AS {output_col}"
    )


def distinct_cards(payments: DataFrame) -> DataFrame:
    """Estimate distinct payment cards by store and month, with rollups over either or both.

    Payments are read only at the finest grain; the rollups are unions of those sketches.
    """
    sketches = aggregate(
        payments.dropna(subset=["card_type", "card_last4"]),
        ["location_id", "left(CAST(business_date AS string), 7) AS month"],
        payments="count(*)",
        cards=f"hll_sketch_agg(xxhash64(card_type, card_last4), {_LG_CONFIG_K})",
    )
    return aggregate(
        _with_chain_scope(
            _with_chain_scope(sketches, "location_id", "scope"), "month", "sales_month"
        ),
        ["scope", "sales_month"],
        payments=total("payments"),
        cards="hll_sketch_estimate(hll_union_agg(cards))",
    )


def ticket_percentiles(tickets: DataFrame) -> DataFrame:
    """Return approximate percentiles and max fire-to-bump seconds by station and scope."""
    durations = tickets.selectExpr(
        "location_id",
        "station_name",
        f"{seconds_between('fired_at', 'bumped_at')} AS seconds",
    ).filter("station_name IS NOT NULL AND seconds >= 0")
    return aggregate(
        _with_chain_scope(durations, "location_id", "scope"),
        ["scope", "station_name"],
        tickets="count(*)",
        quantiles=f"percentile_approx(seconds, array(0.5, 0.9, 0.99), {_QUANTILE_ACCURACY})",
        max_seconds="max(seconds)",
    ).selectExpr(
        "scope",
        "station_name",
        "tickets",
        "quantiles[0] AS p50_seconds",
        "quantiles[1] AS p90_seconds",
        "quantiles[2] AS p99_seconds",
        "max_seconds",
    )


def frequent_requests(modifiers: DataFrame, min_share: float = 0.005) -> DataFrame:
    """Find trimmed, lowercased free-text requests that make up at least `min_share` of the total.

    The sketch never undercounts, and overestimates a share by less than `min_share / 10`.
    """
    max_tracked = math.ceil(30 / min_share)
    top_k = math.ceil(1.25 / min_share)
    requests = modifiers.filter("modifier_selection_id IS NULL").selectExpr(
        "lower(trim(modifier_name)) AS text",
        f"spark_partition_id() % {_MERGE_GROUPS} AS part",
    )
    partial_sketches = aggregate(
        requests.filter("text != ''"),
        ["part"],
        requests="count(*)",
        sketch=f"approx_top_k_accumulate(text, {max_tracked})",
    )
    # Group by a constant so that empty input returns no rows instead of raising an error.
    merged = aggregate(
        partial_sketches,
        [f"'{WHOLE_CHAIN}' AS scope"],
        total_requests=total("requests"),
        sketch=f"approx_top_k_combine(sketch, {max_tracked})",
    )
    return merged.selectExpr(
        f"inline(approx_top_k_estimate(sketch, {top_k})) AS (request_text, estimated_count)",
        "total_requests",
    ).filter(f"estimated_count >= {min_share} * total_requests")

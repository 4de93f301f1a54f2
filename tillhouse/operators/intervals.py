"""Operators on half-open time intervals [`starts`, `ends`), in whole seconds."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tillhouse.functions.clock import HOUR
from tillhouse.operators.grouping import aggregate, first_per_group, over, union_all
from tillhouse.operators.joins import skew_join
from tillhouse.operators.running import add_running_totals


def _split_intervals(
    intervals: DataFrame, bucket_seconds: int, bucket_col: str
) -> DataFrame:
    other_cols = [name for name in intervals.columns if name not in ("starts", "ends")]
    buckets = f"sequence(floor(starts / {bucket_seconds}), floor((ends - 1) / {bucket_seconds}))"
    return intervals.selectExpr("*", f"explode({buckets}) AS {bucket_col}").selectExpr(
        *other_cols,
        bucket_col,
        f"greatest(starts, {bucket_col} * {bucket_seconds}) AS starts",
        f"least(ends, ({bucket_col} + 1) * {bucket_seconds}) AS ends",
    )


def split_by_hour(intervals: DataFrame) -> DataFrame:
    """Split intervals at hour boundaries and add an `hour` index. Empty intervals are dropped."""
    # Split by week first to keep the generated arrays small, even for multi-year intervals.
    weeks = _split_intervals(
        intervals.filter("starts < ends"), 7 * 24 * HOUR, "week"
    ).drop("week")
    return _split_intervals(weeks, HOUR, "hour")


def join_covering_interval(
    points: DataFrame, intervals: DataFrame, on: Sequence[str], prefer: Sequence[str]
) -> DataFrame:
    """Join each distinct (`on`, `second`) to its first covering interval, ordered by `prefer`.

    The range join runs as an equi-join on hourly buckets. Intervals covering the same part of an
    hour are first deduplicated by `prefer`, so the work per hour is bounded by the timestamp
    resolution, however many intervals share a key. Points with no covering interval are dropped.
    """
    other_cols = [name for name in intervals.columns if name not in ("starts", "ends")]
    # Clip intervals to the time range of their key's points to guard against mistyped years.
    bounds = aggregate(points, on, _first="min(second)", _last="max(second)")
    clipped = skew_join(
        intervals.dropna(subset=["starts", "ends"]), bounds, on
    ).selectExpr(
        *other_cols,
        "greatest(starts, _first) AS starts",
        "least(ends, _last + 1) AS ends",
    )
    segments = first_per_group(
        split_by_hour(clipped), [*on, "hour", "starts", "ends"], prefer
    )
    matched = (
        points.selectExpr("*", f"floor(second / {HOUR}) AS hour")
        .join(segments, [*on, "hour"])
        .filter("starts <= second AND second < ends")
    )
    return first_per_group(matched, [*on, "second"], prefer).drop(
        "hour", "starts", "ends"
    )


def count_overlaps(intervals: DataFrame, key: str, on: Sequence[str]) -> DataFrame:
    """Return each non-empty interval's `key` and overlap count (`others`) within its `on` group.

    The count is the other intervals that start before it ends, minus those that have ended when it
    starts. Both are running totals, which avoids a self-join and spreads large groups across tasks.
    """
    endpoints = intervals.filter("starts < ends").selectExpr(
        key, *on, "stack(2, starts, 1, ends, 0) AS (second, opens)"
    )
    counts = add_running_totals(
        endpoints, on, ["second", "opens"], opened="opens", closed="1 - opens"
    )
    return aggregate(counts, [key], others="sum(IF(opens = 1, -closed, opened)) - 1")


def join_nearest(
    points: DataFrame, events: DataFrame, on: Sequence[str], within: int, tie: str
) -> DataFrame:
    """Left-join each point to the nearest event by `second` with the same `on` keys.

    Ties are broken by the smallest `tie` value. Event columns are null if no event is at most
    `within` seconds away, and null keys never match. Both sides are deduplicated to one row per key
    and second, then unioned and partitioned into short time buckets to bound the work per task.
    """
    join_keys = [*on, "second"]
    bucket_seconds = 16 * max(within, 1)
    payload_cols = ", ".join(name for name in events.columns if name not in join_keys)
    bucket_bounds = ", ".join(
        f"floor((second {sign} {within}) / {bucket_seconds})" for sign in "-+"
    )
    candidates = first_per_group(
        events.dropna(subset=join_keys), join_keys, [tie]
    ).selectExpr(
        *join_keys,
        f"struct(second, struct({payload_cols}) AS fields) AS event",
        f"explode(sequence({bucket_bounds})) AS stretch",
    )
    point_keys = points.select(join_keys).dropna().distinct()
    timeline = union_all(
        [
            candidates,
            point_keys.selectExpr("*", f"floor(second / {bucket_seconds}) AS stretch"),
        ]
    )

    frame = "RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"
    neighbors = ", ".join(
        f"last(event) IGNORE NULLS {over([*on, 'stretch'], [f'second {direction}'], frame)}"
        for direction in ("ASC", "DESC")
    )
    sort_key = f"struct(abs(one.second - second) AS gap, one.fields.{tie}, one.fields AS fields)"
    in_tolerance = (
        f"filter(transform(neighbors, one -> {sort_key}), one -> one.gap <= {within})"
    )
    nearest = (
        timeline.selectExpr("*", f"array({neighbors}) AS neighbors")
        .filter("event IS NULL")
        .selectExpr(*join_keys, f"array_min({in_tolerance}).fields AS fields")
    )
    return skew_join(points, nearest.select(*join_keys, "fields.*"), join_keys, "left")


def sessionize(
    df: DataFrame, by: Sequence[str], start_col: str, end_col: str, max_gap: str
) -> DataFrame:
    """Group disjoint intervals at most `max_gap` apart into sessions, numbered in `run`.

    Each group is sorted in one task, so it should have at most one row per calendar time slot.
    """
    window = over(by, [start_col])
    continues_session = f"{start_col} <= lag({end_col}) {window} + {max_gap}"
    flagged = df.selectExpr("*", f"IF({continues_session}, 0, 1) AS _starts_run")
    return flagged.selectExpr("*", f"sum(_starts_run) {window} AS run").drop(
        "_starts_run"
    )

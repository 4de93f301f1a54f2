"""Aggregation, ranking, deduplication and union helpers."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tillhouse.functions.rules import LOAD_ORDER


def aggregate(rows: DataFrame, by: Sequence[str], /, **measures: str) -> DataFrame:
    """Group by columns or `expression AS name` entries and compute the named SQL measures."""
    agg_exprs = [expr(f"{measure} AS `{name}`") for name, measure in measures.items()]
    return rows.groupBy(*map(expr, by)).agg(*agg_exprs)


def over(by: Sequence[str], order_by: Sequence[str] = (), frame: str = "") -> str:
    """Build the `OVER` clause of a window function."""
    partition_clause = f"PARTITION BY {', '.join(by)}" if by else ""
    order_clause = f"ORDER BY {', '.join(order_by)}" if order_by else ""
    return f"OVER ({partition_clause} {order_clause} {frame})"


def rank_within(
    rows: DataFrame, by: Sequence[str], order_by: Sequence[str], rank_col: str
) -> DataFrame:
    """Add a 1-based row number per group. Each group is sorted in one task, so aggregate first."""
    return rows.selectExpr("*", f"row_number() {over(by, order_by)} AS {rank_col}")


def top_per_group(
    rows: DataFrame,
    by: Sequence[str],
    order_by: Sequence[str],
    limit: int,
    rank_col: str,
) -> DataFrame:
    """Return the first `limit` rows of each group, with their row number in `rank_col`.

    Spark pushes limits of up to 1,000 below the shuffle, so even a very large group shuffles only
    `limit` rows per task.
    """
    return rank_within(rows, by, order_by, rank_col).filter(
        f"{rank_col} <= {int(limit)}"
    )


def first_per_group(
    rows: DataFrame, by: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the first row of each group, with all its columns."""
    return top_per_group(rows, by, order_by, 1, "_place").drop("_place")


def deduplicate_by_load_order(
    rows: DataFrame, key: str, order_by: Sequence[str] = LOAD_ORDER
) -> DataFrame:
    """Return the last-loaded row for each non-null key, so corrections supersede earlier rows."""
    keyed = rows.filter(f"{key} IS NOT NULL")
    return first_per_group(keyed, [key], [f"{column} DESC" for column in order_by])


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null and keeping duplicates."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)

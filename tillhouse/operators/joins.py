"""Joins that handle skewed keys."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import chain, pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit

from tillhouse.operators.grouping import aggregate
from tillhouse.scratch import checkpoint

# Size limit for explicit broadcasts, measured as CSV size plus a per-row overhead.
BROADCAST_BYTES = 256 * 2**20
_ROW_OVERHEAD_BYTES = 48
# Maximum number of ids to broadcast. Kept low because every lookup collects them again.
MAX_BROADCAST_IDS = 50_000
# Maximum number of id ranges in a scan filter, and the number of buckets used to find them.
MAX_ID_RANGES = 32
_ID_BUCKETS = 4096


def _should_defer_to_spark(lookup: DataFrame) -> bool:
    """Return whether auto-broadcast is disabled or Spark's size estimate is within its limit."""
    limit = (
        lookup.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return (
        limit < 0
        or lookup._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() <= limit
    )


def broadcast_if_small(lookup: DataFrame) -> DataFrame:
    """Measure a checkpointed lookup table and add a broadcast hint if it is small enough.

    Spark overestimates the size of anything derived from a large table. It corrects the estimate
    at runtime, but by then it has also shuffled the other side of the join.
    """
    if _should_defer_to_spark(lookup):
        return lookup
    size = f"coalesce(sum(octet_length(to_csv(struct(*))) + {_ROW_OVERHEAD_BYTES}), 0)"
    return (
        broadcast(lookup)
        if lookup.selectExpr(size).first()[0] <= BROADCAST_BYTES
        else lookup
    )


def skew_join(
    rows: DataFrame, lookup: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an inner, left, semi or anti equi-join that tolerates any key skew in `rows`.

    Spark broadcasts `lookup` if it is small enough. Otherwise adaptive query execution (AQE) splits
    skewed partitions, but only when both sides come directly from a shuffle and nothing
    downstream relies on the join's partitioning. A lookup that was just grouped by the join key
    breaks the first condition, and a subsequent group-by breaks the second. Packing the join keys
    into a struct forces a dedicated shuffle, so both conditions always hold.

    Spark sorts structs slowly, so the last column of `on`, ideally an id, is the leading join key.
    """
    join_keys = {"_lead_key": on[-1], "_join_key": f"struct({', '.join(on)})"}
    key_exprs = [f"{expr} AS {name}" for name, expr in join_keys.items()]
    keys_not_null = " AND ".join(f"{column} IS NOT NULL" for column in on)
    right = lookup.filter(keys_not_null).selectExpr("*", *key_exprs).drop(*on)
    return (
        rows.selectExpr("*", *key_exprs)
        .join(right, list(join_keys), how)
        .drop(*join_keys)
    )


def flag_matches(
    rows: DataFrame, lookup: DataFrame, on: Sequence[str], flag_col: str
) -> DataFrame:
    """Add a boolean column marking rows whose keys exist in `lookup`, without duplicating rows."""
    keys = lookup.select(*on).distinct().selectExpr("*", "true AS _found")
    joined = skew_join(rows, keys, on, "left")
    return joined.selectExpr("*", f"_found IS NOT NULL AS {flag_col}").drop("_found")


class IdSet:
    """A column's distinct ids, computed once and used to filter much larger tables.

    Each store assigns its own ids, so the ids in a batch are clustered. A few range predicates
    around those clusters let the scan skip most of a table using Parquet statistics. The remaining
    rows are not shuffled if there are few enough ids to broadcast. Larger sets use a sort-merge
    join regardless of Spark's size estimate.
    """

    def __init__(self, rows: DataFrame, key: str) -> None:
        ids = checkpoint(rows.select(key).dropna().distinct())
        low, high, count = ids.selectExpr(
            f"min({key})", f"max({key})", "count(*)"
        ).first()
        self.key = key
        if count > MAX_BROADCAST_IDS:
            self._ids = ids.hint("merge")
        elif isinstance(low, int):
            self._ids = ids if _should_defer_to_spark(ids) else broadcast(ids)
        else:
            self._ids = broadcast_if_small(ids)
        if isinstance(low, int):
            ranges = (
                f"{key} BETWEEN {a}L AND {b}L"
                for a, b in _compute_id_ranges(ids, low, high)
            )
            self._in_range = F.expr(" OR ".join(ranges))
        else:
            self._in_range = col(key).between(lit(low), lit(high))

    def keep(self, rows: DataFrame) -> DataFrame:
        """Filter to rows whose id is in this set."""
        return skew_join(
            rows.filter(self._in_range), self._ids, [self.key], "left_semi"
        )


def _compute_id_ranges(ids: DataFrame, low: int, high: int) -> list[tuple[int, int]]:
    """Return at most `MAX_ID_RANGES` ranges that cover all ids and exclude the largest gaps."""
    (key,) = ids.columns
    shift = ((high - low) // _ID_BUCKETS).bit_length()
    buckets = aggregate(
        ids, [f"shiftright({key}, {shift})"], low=f"min({key})", high=f"max({key})"
    )
    gaps = [(prev.high, curr.low) for prev, curr in pairwise(sorted(buckets.collect()))]
    largest_gaps = sorted(gaps, key=lambda gap: gap[0] - gap[1])[: MAX_ID_RANGES - 1]
    bounds = [low, *chain.from_iterable(sorted(largest_gaps)), high]
    return list(zip(bounds[::2], bounds[1::2]))

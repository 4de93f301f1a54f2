"""Partition a table into sorted, equally sized shards using histogram sort.

Sampled range boundaries are inaccurate when a few rows are very large. Histogram sort (Kale and
Krishnan, 1993) instead counts the exact bytes between candidate boundaries (probes), and refines
them only where a boundary is still too far from its target. Each histogram pass reads three numbers
per row; full rows are shuffled once. Everything runs as DataFrame operations.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    get,
    lit,
    monotonically_increasing_id,
    row_number,
    struct,
    when,
    xxhash64,
)

from tillhouse.llm.arrays import array_literal
from tillhouse.operators.grouping import aggregate
from tillhouse.scratch import store

# Number of subranges a coarse key range is split into on each refinement pass.
FAN_OUT = 32
_MIN_LONG = -(2**63)

# Composite sort key: the caller's key, then a tie-breaker hash for rows with equal keys.
Position = tuple[int, int]


class _Bucket(NamedTuple):
    """Statistics for the rows between the boundary `start` and the next boundary."""

    start: Position
    rows: int
    size: int
    keys: Sequence[int]
    ties: Sequence[int]

    def probes(self) -> set[Position]:
        """Return evenly spaced split points, using the tie-breaker only if all keys are equal."""
        if self.keys[0] < self.keys[1]:
            return {(key, _MIN_LONG) for key in _evenly_spaced_probes(*self.keys)}
        return {(self.keys[0], tie) for tie in _evenly_spaced_probes(*self.ties)}


def _evenly_spaced_probes(low: int, high: int) -> set[int]:
    return {high - (high - low) * step // FAN_OUT for step in range(FAN_OUT)} - {low}


def _range_index(starts: Sequence[Position]) -> Column:
    """Binary search the sorted `starts` for the index of the range that contains each row."""
    bounds = array_literal(starts, "array<bigint>")
    steps = [2**power for power in reversed(range(len(starts).bit_length()))]

    def advance(index: Column, step: Column) -> Column:
        can_advance = get(bounds, index + step) <= array("key", "tie")
        return when(can_advance, index + step).otherwise(index)

    return F.aggregate(lit(steps), lit(0), advance)


def _histogram(positions_df: DataFrame, probes: set[Position]) -> list[_Bucket]:
    """Compute exact row and byte counts for each probe's bucket, omitting empty buckets."""
    starts = sorted(probes)
    stats_df = aggregate(
        positions_df.withColumn("bucket", _range_index(starts)),
        ["bucket"],
        rows="count(*)",
        size="sum(size)",
        keys="array(min(key), max(key))",
        ties="array(min(tie), max(tie))",
    )
    return [
        _Bucket(starts[index], *stats) for index, *stats in sorted(stats_df.collect())
    ]


def _refine_buckets(
    df: DataFrame, num_shards: int, tolerance: float, num_tasks: int
) -> list[_Bucket]:
    """Split buckets until shard boundaries are within tolerance and no bucket overloads a task."""
    positions_df = store(df.select("key", "tie", "size"))
    probes = {(_MIN_LONG, _MIN_LONG)} | {
        (key, _MIN_LONG) for key in _evenly_spaced_probes(_MIN_LONG, -_MIN_LONG - 1)
    }
    while True:
        buckets = _histogram(positions_df, probes)
        offsets = [0, *accumulate(bucket.size for bucket in buckets)]
        to_split = [
            b for b, load in zip(buckets, _task_loads(buckets, num_tasks)) if load > 1
        ]
        for target in _target_boundaries(offsets[-1], num_shards):
            if (
                abs(offsets[_nearest_boundary(offsets, target)] - target)
                > tolerance / 2 * offsets[-1] / num_shards
            ):
                to_split.append(buckets[bisect_right(offsets, target) - 1])
        new_probes = {probe for bucket in to_split for probe in bucket.probes()}
        if not new_probes:
            return buckets
        probes = new_probes | {bucket.start for bucket in buckets}


def _target_boundaries(total_size: int, num_shards: int) -> list[float]:
    return [total_size * shard / num_shards for shard in range(1, num_shards)]


def _nearest_boundary(offsets: Sequence[int], target: float) -> int:
    upper = bisect_left(offsets, target)
    return min(max(upper - 1, 0), upper, key=lambda index: abs(offsets[index] - target))


def _task_loads(buckets: Sequence[_Bucket], num_tasks: int) -> list[float]:
    """Return each bucket's load relative to the per-task mean, taking the max of bytes and rows."""
    total_size = sum(b.size for b in buckets) or 1
    total_rows = sum(b.rows for b in buckets)
    return [num_tasks * max(b.size / total_size, b.rows / total_rows) for b in buckets]


def _merge_buckets(
    buckets: Sequence[_Bucket], num_shards: int, num_tasks: int
) -> list[tuple[Position, int, int]]:
    """Merge each shard's buckets into task-sized runs, returned as (start, shard, first slot)."""
    offsets = [0, *accumulate(bucket.size for bucket in buckets)]
    splitters = [
        _nearest_boundary(offsets, target)
        for target in _target_boundaries(offsets[-1], num_shards)
    ]
    runs = [((_MIN_LONG, _MIN_LONG), 0, 0)]
    run_load = 0.0
    next_slot = [0] * num_shards
    for index, (bucket, load) in enumerate(
        zip(buckets, _task_loads(buckets, num_tasks))
    ):
        shard = bisect_right(splitters, index)
        if shard != runs[-1][1] or run_load + load > 1:
            runs.append((bucket.start, shard, next_slot[shard]))
            run_load = 0.0
        run_load += load
        next_slot[shard] += bucket.rows
    return runs


def assign_shards(
    df: DataFrame,
    num_shards: int,
    *,
    key: Column,
    tie: Column,
    size: Column,
    tolerance: float = 0.002,
) -> DataFrame:
    """Add zero-based `shard` and `slot` (row number within the shard) columns, ordered by `key`.

    Each shard's total `size` is within `tolerance` of the mean, or as close as whole rows allow.
    Rows with the same bigint `key` are adjacent, ordered by a hash of `tie`, and span shards only
    when needed for balance. Multiple tasks can sort one shard because the histogram provides each
    partition's row offset. Write the result with `partitionBy("shard")`.

    Null keys sort first and null sizes count as 0. Duplicate rows each get a slot. Small inputs may
    leave some shards empty, and empty input gives empty output. Existing `shard` and `slot` columns
    are overwritten; all other columns are preserved.
    """
    if num_shards < 1:
        raise ValueError("There must be at least one shard")
    num_tasks = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keyed_df = df.select(
        struct("*").alias("row"),
        coalesce(key.cast("bigint"), lit(_MIN_LONG)).alias("key"),
        xxhash64(tie).alias("tie"),
        coalesce(size.cast("bigint"), lit(0)).alias("size"),
    )
    buckets = _refine_buckets(keyed_df, num_shards, tolerance, num_tasks)
    size_tolerance = tolerance * sum(bucket.size for bucket in buckets) / num_shards
    if any(
        bucket.rows > 1
        and not bucket.probes()
        and (bucket.size > size_tolerance or load > 1)
        for bucket, load in zip(buckets, _task_loads(buckets, num_tasks))
    ):
        # Only a unique ID can split these rows. Materialize it so it is stable across task retries.
        keyed_df = store(keyed_df.withColumn("tie", monotonically_increasing_id()))
        buckets = _refine_buckets(keyed_df, num_shards, tolerance, num_tasks)

    starts, run_shards, first_slots = zip(
        *_merge_buckets(buckets, num_shards, num_tasks)
    )
    shuffled_df = keyed_df.withColumn("run", _range_index(starts)).repartitionById(
        len(starts), "run"
    )
    index_in_run = (
        row_number().over(Window.partitionBy("run").orderBy("key", "tie")) - 1
    )
    output_row = (
        col("row")
        .withField("shard", get(array_literal(run_shards, "int"), "run"))
        .withField(
            "slot", get(array_literal(first_slots, "bigint"), "run") + col("place")
        )
    )
    return (
        shuffled_df.withColumn("place", index_in_run)
        .select(output_row.alias("row"))
        .select("row.*")
    )

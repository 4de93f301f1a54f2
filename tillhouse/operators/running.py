"""Running totals over groups of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last, broadcast

from tillhouse.functions.measures import total
from tillhouse.operators.grouping import aggregate, over
from tillhouse.scratch import checkpoint


def add_running_totals(
    rows: DataFrame, by: Sequence[str], order_by: Sequence[str], /, **totals: str
) -> DataFrame:
    """Add a per-group cumulative sum, including the current row, for each named expression.

    Rows are sorted by `order_by` ascending, nulls last. The expression `"1"` gives a row number.

    A plain window would sort an entire group in one task. Instead, the data is range-partitioned
    evenly regardless of group sizes. Each partition is summed independently, and a group that
    spans partitions is offset by its total from the preceding ones.
    """
    columns = rows.columns
    group_expr = f"struct({', '.join(by)}) AS _group"
    # The source partition id breaks ties, so exact duplicates can also be spread across partitions.
    sort_key = [asc_nulls_last(column) for column in (*by, *order_by, "_origin")]
    # Range boundaries are sampled, so checkpoint to give both reads the same partitions.
    partitioned = checkpoint(
        rows.selectExpr("*", "spark_partition_id() AS _origin")
        .repartitionByRange(*sort_key)
        .selectExpr(*columns, group_expr, "spark_partition_id() AS _slice")
    )

    offset_window = over(
        ["_group"], ["_slice"], "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    )
    offsets = (
        aggregate(
            partitioned,
            ["_group", "_slice"],
            **{name: total(v) for name, v in totals.items()},
        )
        .selectExpr(
            "_group",
            "_slice",
            *(f"sum({name}) {offset_window} AS _carried_{name}" for name in totals),
        )
        .dropna(subset=[f"_carried_{name}" for name in totals])
    )

    running_window = over(
        ["_group", "_slice"],
        [f"{column} NULLS LAST" for column in order_by],
        "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW",
    )
    # Only a partition's first group can have an offset, so we broadcast at most one row for each.
    return partitioned.join(
        broadcast(offsets), ["_group", "_slice"], "left"
    ).selectExpr(
        *columns,
        *(
            f"coalesce(sum({expr}) {running_window}, 0) + coalesce(_carried_{name}, 0) AS {name}"
            for name, expr in totals.items()
        ),
    )

"""Backfill a streaming job by replaying historical data from a table."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tillhouse.concurrency import run_concurrently
from tillhouse.scratch import new_scratch_path

DEFAULT_DELIVERIES = 3


class ReplayFeed:
    """Write selected columns of a table to a landing directory in batches of roughly equal size.

    `arrival_expr` is a non-null integer SQL expression that defines the arrival order of the rows.
    A new landing directory is used unless `landing_path` is given to continue another feed.
    """

    def __init__(
        self,
        rows: DataFrame,
        columns: Sequence[str],
        arrival_expr: str,
        deliveries: int = DEFAULT_DELIVERIES,
        landing_path: str | None = None,
    ) -> None:
        self.landing = landing_path or new_scratch_path(rows.sparkSession, "landing")
        self.deliveries = deliveries
        percentiles = ", ".join(f"{i / deliveries}D" for i in range(1, deliveries + 1))
        quantiles_expr = f"percentile_approx({arrival_expr}, array({percentiles}))"
        self.size, bounds = rows.selectExpr("count(*)", quantiles_expr).first()
        batch_index_expr = " + ".join(
            [
                "0",
                *(
                    f"IF({arrival_expr} > {bound}L, 1, 0)"
                    for bound in (bounds or [])[:-1]
                ),
            ]
        )
        self.rows = rows.selectExpr(*columns, f"{batch_index_expr} AS _delivery")

    def deliver(self, batch_index: int) -> None:
        """Append the batch with the given zero-based index to the landing directory."""
        batch_df = self.rows.filter(f"_delivery = {batch_index}").drop("_delivery")
        batch_df.write.mode("append").parquet(self.landing)


def replay(start_query: Callable[[], StreamingQuery], *feeds: ReplayFeed) -> None:
    """After writing each batch, start the job from its checkpoint and wait for it to catch up."""
    spark = feeds[0].rows.sparkSession
    for batch_index in range(max(feed.deliveries for feed in feeds)):
        run_concurrently(
            spark, {feed: partial(feed.deliver, batch_index) for feed in feeds}
        )
        start_query().awaitTermination()

"""Maintain loyalty balances from the guest order stream."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tillhouse.functions.measures import loyalty_points, total
from tillhouse.functions.rules import IS_MEMBER
from tillhouse.operators.grouping import aggregate
from tillhouse.streaming.job import StreamingJob
from tillhouse.warehouse import merge
from tillhouse.warehouse.schema import Column, Table

POINTS_PER_REWARD = 100


class LoyaltyPoints(StreamingJob):
    """Track points and rewards earned by active members, deduplicating orders by ID."""

    READS = ("guest_order_id", "customer_id", "amount", "order_date")
    BALANCES = Table(
        "balances",
        (
            Column("customer_id", "bigint"),
            Column("orders", "bigint"),
            Column("points_earned", "bigint"),
            Column("rewards", "bigint"),
            Column("last_order", "date"),
        ),
        buckets=32,
    )

    def start(self, orders: DataFrame, profiles: DataFrame) -> StreamingQuery:
        """Start the streaming query over guest orders, joined to a static profiles table."""
        balances = aggregate(
            orders.select(*self.READS).dropDuplicates(["guest_order_id"]),
            ["customer_id"],
            orders="count(*)",
            points_earned=total(loyalty_points("amount")),
            last_order="max(order_date)",
        ).selectExpr(
            "*", f"greatest(points_earned, 0) DIV {POINTS_PER_REWARD} AS rewards"
        )

        def upsert_balances(batch_df: DataFrame) -> None:
            member_balances = batch_df.join(
                profiles.filter(IS_MEMBER), "customer_id", "left_semi"
            )
            merge.upsert(self._snapshot(self.BALANCES), member_balances).commit()

        return self.follow(balances, upsert_balances)

    def result(self) -> DataFrame:
        """Return the balances as of the last micro-batch."""
        return self._snapshot(self.BALANCES).read()

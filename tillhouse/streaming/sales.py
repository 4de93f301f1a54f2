"""Streaming sales metrics computed from typed order and payment rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tillhouse.concurrency import run_concurrently
from tillhouse.functions.measures import sum_money
from tillhouse.functions.rules import LOAD_ORDER, STORE_DAY_KEY
from tillhouse.operators.grouping import aggregate, deduplicate_by_load_order, union_all
from tillhouse.operators.joins import IdSet, skew_join
from tillhouse.reports.sales import sales_kpis
from tillhouse.streaming.job import StreamingJob
from tillhouse.warehouse import merge
from tillhouse.warehouse.schema import MONEY, MONEY_SUM, TIMESTAMP_NTZ, Column, Table
from tillhouse.warehouse.storage import Snapshot

PAYMENT_WINDOW = "INTERVAL 2 HOURS"


def _define_latest_records_table(
    name: str, *columns: Column, searched_by: tuple[str, ...] = ()
) -> Table:
    """Define a table that holds the latest row per key, along with its load order columns."""
    load_order_columns = (
        Column("location_id"),
        Column("business_date", "date"),
        Column("line_no", "bigint"),
    )
    return Table(
        name,
        (*columns, *load_order_columns),
        dated_by="business_date",
        position=LOAD_ORDER,
        searched_by=searched_by,
    )


def _stage_upsert(target: Snapshot, updates: DataFrame) -> Snapshot:
    """Stage an upsert in which updates replace stored rows only if they are later in load order."""
    latest = deduplicate_by_load_order(updates, target.table.key)
    return merge.upsert(target, latest, keep_later=True, materialized=True)


class DailySales(StreamingJob):
    """Aggregate sales per store-day, using only the latest version of each order."""

    ORDERS = _define_latest_records_table(
        "orders",
        Column("order_id", "bigint"),
        Column("amount", MONEY),
        Column("discount_amount", MONEY),
        Column("guest_count", "int"),
    )
    SALES = Table(
        "daily_sales",
        (
            Column("location_id"),
            Column("business_date", "date"),
            Column("orders", "bigint"),
            Column("gross_sales", MONEY_SUM),
            Column("net_sales", MONEY_SUM),
            Column("guests", "bigint"),
        ),
        key_size=2,
        dated_by="business_date",
    )

    def start(self, orders: DataFrame) -> StreamingQuery:
        """Start the streaming query over order rows."""
        return self.follow(orders.select(self.ORDERS.names), self.apply)

    def apply(self, batch_df: DataFrame) -> None:
        """Upsert a micro-batch and recompute sales for partitions whose orders changed or moved."""
        orders = _stage_upsert(self._snapshot(self.ORDERS), batch_df)
        if changed_periods := orders.changed_periods:
            kpis = sales_kpis(orders.read(changed_periods), STORE_DAY_KEY)
            self._snapshot(self.SALES).rewrite(kpis, changed_periods).commit()
        # Commit orders last so a retried batch still sees which partitions they moved out of.
        orders.commit()

    def result(self) -> DataFrame:
        """Return daily sales as of the last micro-batch."""
        return self._snapshot(self.SALES).read()


class HourlyRevenue(StreamingJob):
    """Aggregate orders and revenue per store over one-hour windows that slide every 30 minutes."""

    READS = ("location_id", "opened_at", "amount")
    REVENUE = Table(
        "hourly_revenue",
        (
            Column("location_id"),
            Column("period_start", TIMESTAMP_NTZ),
            Column("orders", "bigint"),
            Column("revenue", MONEY_SUM),
        ),
        key_size=2,
        dated_by="period_start",
    )

    def start(self, orders: DataFrame) -> StreamingQuery:
        """Start the streaming query over order rows. Duplicate and voided rows are counted."""
        windowed_revenue = aggregate(
            orders.select(*self.READS),
            ["location_id", "window(opened_at, '60 minutes', '30 minutes')"],
            orders="count(*)",
            revenue=sum_money("amount"),
        )
        return self._keep_stored(
            windowed_revenue.selectExpr("*", "window.start AS period_start"),
            self.REVENUE,
        )

    def result(self) -> DataFrame:
        """Return all windows so far, including those still open."""
        return self._snapshot(self.REVENUE).read()


def match_payments(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Add each order's count, sum and earliest time of accepted payments in `PAYMENT_WINDOW`."""
    accepted_payments = payments.filter("status IN ('CAPTURED', 'AUTHORIZED')")
    # Avoid a broadcast join: both sides grow with the stream, and file sizes underestimate them.
    orders = orders.hint("merge")
    payments_in_window = skew_join(
        accepted_payments, orders.select("order_id", "opened_at"), ["order_id"]
    ).filter(f"paid_at BETWEEN opened_at AND opened_at + {PAYMENT_WINDOW}")
    payment_totals = aggregate(
        payments_in_window,
        ["order_id"],
        payments="count(*)",
        paid_total=sum_money("total"),
        first_paid_at="min(paid_at)",
    )
    return orders.join(payment_totals, "order_id", "left").fillna(
        0, ["payments", "paid_total"]
    )


class OrderPaymentMatch(StreamingJob):
    """Match each order to the payments made for it within two hours of opening.

    Spark's stream-stream join cannot retract a match when either side is corrected, so both sides
    are stored as tables and matches are recomputed for the orders affected by each micro-batch.
    """

    ORDERS = _define_latest_records_table(
        "orders", Column("order_id", "bigint"), Column("opened_at", TIMESTAMP_NTZ)
    )
    PAYMENTS = _define_latest_records_table(
        "payments",
        Column("payment_id", "bigint"),
        Column("order_id", "bigint"),
        Column("status"),
        Column("paid_at", TIMESTAMP_NTZ),
        Column("total", MONEY),
        searched_by=("order_id",),
    )
    MATCHES = Table(
        "matches",
        (
            Column("order_id", "bigint"),
            Column("location_id"),
            Column("opened_at", TIMESTAMP_NTZ),
            Column("payments", "bigint"),
            Column("paid_total", MONEY_SUM),
            Column("first_paid_at", TIMESTAMP_NTZ),
            Column("business_date", "date"),
        ),
        dated_by="business_date",
    )

    def start(self, orders: DataFrame, payments: DataFrame) -> StreamingQuery:
        """Start one query over both streams. A payment may arrive before or after its order."""
        streams = [
            orders.selectExpr(*self.ORDERS.names, "true AS is_order"),
            payments.selectExpr(*self.PAYMENTS.names, "false AS is_order"),
        ]
        return self.follow(union_all(streams), self.apply)

    def apply(self, batch_df: DataFrame) -> None:
        """Upsert a micro-batch of orders and payments and recompute the affected matches."""
        new_orders = batch_df.filter("is_order")
        new_payments = batch_df.filter("NOT is_order")
        existing_payments = self._snapshot(self.PAYMENTS)

        def find_affected_order_ids() -> IdSet:
            """Return order IDs referenced by the batch or by stored versions of its payments."""
            order_ids = batch_df.select("order_id")
            if existing_payments.periods:
                previous_versions = existing_payments.look_up(
                    IdSet(new_payments, "payment_id")
                )
                order_ids = order_ids.union(previous_versions.select("order_id"))
            return IdSet(order_ids, "order_id")

        jobs = {
            "orders": lambda: _stage_upsert(self._snapshot(self.ORDERS), new_orders),
            "payments": lambda: _stage_upsert(existing_payments, new_payments),
            "touched": find_affected_order_ids,
        }
        orders, payments, affected_ids = run_concurrently(self.spark, jobs).values()
        matches = match_payments(
            orders.look_up(affected_ids), payments.look_up(affected_ids)
        )
        # Commit orders and payments last so a retried batch finds the same affected orders.
        for snapshot in (
            merge.upsert(self._snapshot(self.MATCHES), matches),
            orders,
            payments,
        ):
            snapshot.commit()

    def result(self) -> DataFrame:
        """Return all orders so far. Unmatched ones have 0 payments and a null `first_paid_at`."""
        return self._snapshot(self.MATCHES).read().drop("business_date")

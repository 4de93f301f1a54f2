"""Tests for streaming jobs with late, duplicate and corrected rows, restarts and crashes."""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.errors import StreamingQueryException

from tests.builders import (
    FEBRUARY,
    JANUARY,
    MARCH,
    physical_plan,
    rows_of,
    write_export_tree,
)
from tillhouse.plans.streams import incremental_modifiers
from tillhouse.sources.export_files import ExportTree
from tillhouse.sources.exports import stream_rows
from tillhouse.sources.landing import stream_table
from tillhouse.sources.layouts import ORDERS, PAYMENTS, TICKETS
from tillhouse.streaming.incremental import start_export_stream
from tillhouse.streaming.kitchen import KitchenRushes
from tillhouse.streaming.loyalty import LoyaltyPoints
from tillhouse.streaming.sales import (
    DailySales,
    HourlyRevenue,
    OrderPaymentMatch,
    match_payments,
)
from tillhouse.warehouse.catalog import Warehouse
from tillhouse.warehouse.load import Load
from tillhouse.warehouse.schema import (
    DIM_MODIFIER,
    FACT_PAYMENT,
    LOADED_TABLES,
    RUN_LOG,
)
from tillhouse.warehouse.storage import Snapshot


def await_and_check_state_store(query):
    """Wait for a query to terminate and assert that its stateful operators use RocksDB."""
    query.awaitTermination()
    for operator in query.lastProgress.stateOperators:
        assert "rocksdbSstFileSize" in operator.customMetrics


@pytest.fixture
def catch_up(spark, delivered, tmp_path):
    """Start a job from its checkpoint, process all available input, and return its result."""

    def run(job_class, *layouts):
        job = job_class(spark, str(tmp_path / "job"))
        streams = (
            stream_rows(spark, delivered.path(layout), layout) for layout in layouts
        )
        await_and_check_state_store(job.start(*streams))
        return job.result()

    return run


def crash_after_commit(patcher, table):
    original_commit = Snapshot.commit

    def commit_and_crash(snapshot):
        committed = original_commit(snapshot)
        if snapshot.table == table:
            raise OSError("the machine went away")
        return committed

    patcher.setattr(Snapshot, "commit", commit_and_crash)


@pytest.mark.parametrize(
    "last_commit", [DailySales.SALES, DailySales.ORDERS], ids=lambda t: t.name
)
def test_order_correction_is_applied_exactly_once_after_crash(
    delivered, catch_up, monkeypatch, last_commit
):
    delivered.add(ORDERS, {"order_id": 1, "amount": "10"}, day=JANUARY)
    delivered.add(ORDERS, {"order_id": 2, "amount": "5"}, day=MARCH)
    catch_up(DailySales, ORDERS)
    delivered.add(
        ORDERS, {"order_id": 1, "amount": "12"}, {"order_id": 2}, day=FEBRUARY
    )
    with monkeypatch.context() as patcher, pytest.raises(StreamingQueryException):
        crash_after_commit(patcher, last_commit)
        catch_up(DailySales, ORDERS)
    assert rows_of(
        catch_up(DailySales, ORDERS), "business_date", "orders", "gross_sales"
    ) == [
        (FEBRUARY, 1, 12),
        (MARCH, 1, 5),
    ]


def test_running_job_processes_new_files_and_preserves_session_config(
    spark, delivered, tmp_path
):
    job = HourlyRevenue(
        spark, str(tmp_path / "job"), every="1 second", state_partitions=2
    )
    query = job.start(stream_rows(spark, delivered.path(ORDERS), ORDERS))
    try:
        for revenue in (5, 10):
            delivered.add(ORDERS, {"opened_at": "1/10/25 1:00 PM", "amount": "5"})
            query.processAllAvailable()
            assert rows_of(job.result(), "revenue") == [(revenue,), (revenue,)]
    finally:
        query.stop()
    assert (
        len(list((tmp_path / "job" / "checkpoint" / "state" / "0").glob("[0-9]*"))) == 2
    )
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"
    assert "RocksDB" not in spark.conf.get(
        "spark.sql.streaming.stateStore.providerClass"
    )


def test_hourly_revenue_counts_very_late_rows_exactly_once(
    delivered, catch_up, monkeypatch
):
    def make_order(opened_at):
        return {"opened_at": opened_at, "amount": "1"}

    delivered.add(
        ORDERS,
        make_order("3/9/25 2:00 AM"),
        make_order("3/9/26 1:00 PM"),
        make_order("pending"),
    )
    catch_up(HourlyRevenue, ORDERS)
    delivered.add(ORDERS, make_order("3/9/25 2:30 AM"))
    with monkeypatch.context() as patcher, pytest.raises(StreamingQueryException):
        crash_after_commit(patcher, HourlyRevenue.REVENUE)
        catch_up(HourlyRevenue, ORDERS)
    periods_df = catch_up(HourlyRevenue, ORDERS).filter("year(period_start) = 2025")
    assert rows_of(periods_df, "period_start", "orders") == [
        (datetime(2025, 3, 9, 1, 30), 1),
        (datetime(2025, 3, 9, 2, 0), 2),
        (datetime(2025, 3, 9, 2, 30), 1),
    ]


def test_corrected_payment_is_reassigned_to_new_order(delivered, catch_up):
    def make_payment(payment_id, order_id, paid_time):
        captured_fields = {
            "status": "CAPTURED",
            "total": "10",
            "paid_at": f"1/10/25 {paid_time} PM",
        }
        return {"payment_id": payment_id, "order_id": order_id} | captured_fields

    def run_matching():
        return rows_of(
            catch_up(OrderPaymentMatch, ORDERS, PAYMENTS), "order_id", "paid_total"
        )

    delivered.add(
        PAYMENTS,
        make_payment(1, 1, "3:00"),
        make_payment(2, 1, "3:01"),
        make_payment(3, 2, "12:59"),
    )
    assert run_matching() == []
    delivered.add(
        ORDERS, *({"order_id": n, "opened_at": "1/10/25 1:00 PM"} for n in (1, 2))
    )
    assert run_matching() == [(1, 10), (2, 0)]
    delivered.add(PAYMENTS, make_payment(1, 2, "1:00"), day=MARCH)
    assert run_matching() == [(1, 0), (2, 10)]


def test_late_ticket_merges_two_rush_sessions(delivered, catch_up):
    def process_tickets(*minutes):
        tickets = (
            {"kitchen_event_id": m, "fired_at": f"1/10/25 1:{m:02d} PM"}
            for m in minutes
        )
        delivered.add(
            TICKETS, *(ticket | {"station_name": "Grill"} for ticket in tickets)
        )
        rushes_df = catch_up(KitchenRushes, TICKETS)
        return rows_of(
            rushes_df, "minute(first_fired)", "minute(last_fired)", "tickets"
        )

    assert process_tickets(0, 1, 1, 31, 40, 56) == [(0, 1, 2), (31, 40, 2)]
    assert process_tickets(16, 0) == [(0, 40, 5)]


def test_loyalty_points_deduplicate_orders(spark, tmp_path):
    schema = "guest_order_id bigint, customer_id bigint, amount decimal(12,2), order_date date"
    profiles_df = spark.createDataFrame(
        [(1, "active"), (2, "Active"), (3, "active")], ["customer_id", "loyalty_status"]
    )
    job = LoyaltyPoints(spark, str(tmp_path / "job"))
    landing_path = str(tmp_path / "landing")

    def process_orders(*orders):
        spark.createDataFrame(list(orders), schema).write.mode("append").parquet(
            landing_path
        )
        await_and_check_state_store(
            job.start(stream_table(spark, landing_path, schema), profiles_df)
        )
        return rows_of(job.result())

    repeated_order = (1, 1, Decimal("102.99"), JANUARY)
    assert process_orders(repeated_order, (2, 2, Decimal(50), MARCH)) == [
        (1, 1, 102, 1, JANUARY)
    ]
    assert process_orders(repeated_order, (3, 1, Decimal("-3.20"), None)) == [
        (1, 2, 98, 0, JANUARY)
    ]
    assert job.superseded() == [f"file:{job.folder}/balances/version=1"]
    assert process_orders((4, 3, Decimal(5), MARCH))[1] == (3, 1, 5, 0, MARCH)
    assert sorted(job._snapshot(job.BALANCES).periods.values()) == [2, 3]


def test_incremental_load_matches_full_load(spark, warehouse, tmp_path):
    modifiers_header = "Modifier Id,Item Selection Id,Master Id,Modifier\n"
    items_header = "Item Selection Id,Check Id,Item Id,Menu Item\n"

    def ingest_files(files):
        tree = ExportTree(spark, write_export_tree(tmp_path / "tree", files))
        start_export_stream(warehouse, tree).awaitTermination()
        return tree

    ingest_files(
        {
            "1/20250101/PaymentDetails.csv": "Payment Id,Check Id,Amount\n1,1,5\n",
            "1/20250201/OrderDetails.csv": "Order Id,Location\n2,Middle\n",
            "1/20250201/ItemSelectionDetails.csv": items_header + "20,2,7,Soup\n",
            "1/20250201/ModifiersSelectionDetails.csv": modifiers_header
            + "1,20,5,Mild\n",
            "1/20250301/OrderDetails.csv": "Order Id,Location\n1,New\n",
            "1/20250301/ModifiersSelectionDetails.csv": modifiers_header
            + "1,99,5,Hot\n2,99,6,Cold\n",
        }
    )
    assert warehouse.read(FACT_PAYMENT).count() == 0
    assert rows_of(warehouse.read(DIM_MODIFIER), "modifier_name") == [
        ("Cold",),
        ("Hot",),
    ]
    ingest_files(
        {
            "1/20250101/OrderDetails.csv": "Order Id,Location\n1,Old\n",
            "1/20250301/ItemSelectionDetails.csv": items_header + "30,3,7,Broth\n",
        }
    )
    tree = ingest_files({})
    assert rows_of(warehouse.read(DIM_MODIFIER), "modifier_name") == [("Mild",)]
    run_log_rows = rows_of(warehouse.read(RUN_LOG), "load_run", "month(business_date)")
    assert run_log_rows == [(1, 2), (1, 3), (2, 1), (2, 3)]

    full_load = Load(Warehouse.scratch(spark), tree).run().warehouse
    for table in LOADED_TABLES:
        columns = [
            c
            for c in table.names
            if c not in ("load_run", "created_at", "last_loaded_at")
        ]
        assert rows_of(warehouse.read(table), *columns) == rows_of(
            full_load.read(table), *columns
        )


def test_late_files_update_only_affected_modifiers(spark, warehouse, tmp_path):
    def ingest_files(day, **files):
        files_by_path = {f"1/{day}/{name}.csv": text for name, text in files.items()}
        tree = ExportTree(spark, write_export_tree(tmp_path / "tree", files_by_path))
        start_export_stream(warehouse, tree).awaitTermination()
        return rows_of(
            warehouse.read(DIM_MODIFIER), "modifier_name", "load_run", "created_at"
        )

    orders_csv = "Order Id,Location\n1,Quay\n"
    modifiers_header = "Modifier Id,Item Selection Id,Master Id,Modifier\n"
    initial_csv = modifiers_header + "1,20,5,Mild\n2,20,6,Warm\n"
    created_at = ingest_files(
        20250101, OrderDetails=orders_csv, ModifiersSelectionDetails=initial_csv
    )[0][2]
    unchanged = ingest_files(20250101, ItemSelectionDetails="Item Selection Id\n20\n")
    assert unchanged == [("Mild", 1, created_at), ("Warm", 1, created_at)]
    assert warehouse.snapshot(DIM_MODIFIER).version == 1
    updated_csv = modifiers_header + "1,9,5,Hot\n"
    renamed = ingest_files(
        20250102, OrderDetails=orders_csv, ModifiersSelectionDetails=updated_csv
    )
    assert renamed == [("Hot", 3, created_at), ("Warm", 1, created_at)]


def test_late_item_selections_delete_or_revert_modifiers(spark, tmp_path):
    header = "Modifier Id,Item Selection Id,Master Id,Modifier\n"
    files = {
        "1/20250201/OrderDetails.csv": "Order Id\n1\n",
        "1/20250201/ModifiersSelectionDetails.csv": header
        + "1,20,5,Mild\n3,20,7,Warm\n",
        "1/20250301/OrderDetails.csv": "Order Id\n2\n",
        "1/20250301/ModifiersSelectionDetails.csv": header
        + "1,99,5,Hot\n2,99,6,Cold\n",
        "1/20250301/ItemSelectionDetails.csv": "Item Selection Id\n30\n",
    }
    outcomes_df = incremental_modifiers(spark, write_export_tree(tmp_path, files))
    assert rows_of(outcomes_df, "row_key", "outcome", "modifier_name") == [
        ("1", "changed", "Mild"),
        ("2", "removed", None),
        ("3", "unchanged", "Warm"),
        ("5", "changed", "Mild"),
        ("6", "removed", None),
        ("7", "unchanged", "Warm"),
    ]


def test_match_payments_does_not_use_broadcast_join(delivered):
    noon = "1/10/25 12:00 PM"
    delivered.add(
        ORDERS, {"order_id": 1, "opened_at": noon}, {"order_id": 2, "opened_at": noon}
    )
    delivered.add(
        PAYMENTS, {"order_id": 1, "paid_at": noon, "status": "CAPTURED", "total": "5"}
    )
    matches_df = match_payments(delivered.rows(ORDERS), delivered.rows(PAYMENTS))
    assert sorted((row.order_id, row.paid_total) for row in matches_df.collect()) == [
        (1, 5),
        (2, 0),
    ]
    assert "Broadcast" not in physical_plan(matches_df)

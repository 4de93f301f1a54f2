"""Tests for warehouse load rules, each using a few hand-written records."""

from __future__ import annotations

import json
import re
from decimal import Decimal
from unittest.mock import Mock, patch

import pytest

from tests.builders import FEBRUARY, JANUARY, MARCH, physical_plan, rows_of
from tillhouse.operators import corrections
from tillhouse.plans.star_schema import fact_house_account_txn
from tillhouse.sources.layouts import ITEMS, MODIFIERS, ORDERS, PAYMENTS, SHIFTS
from tillhouse.warehouse import load, schema
from tillhouse.warehouse.batch import Batch
from tillhouse.warehouse.load import Load


def order(order_id, **overrides):
    return {"order_id": order_id, "location_name": "Quay"} | overrides


def item(line_id, **overrides):
    menu_item = {"menu_item_id": 7, "menu_item_name": "Soup"}
    return (
        {"item_selection_id": line_id, "order_id": 1, "check_id": 1}
        | menu_item
        | overrides
    )


def table_rows(delivered, table, *columns, **options):
    return rows_of(Batch(delivered.exports, **options).table(table), *columns)


def test_load_order_is_store_as_string_then_date_then_line_number(delivered):
    delivered.add(ORDERS, order(1, amount="1"), store="10", day=MARCH)
    delivered.add(
        ORDERS, order(1, amount="2"), order(1, checks="7, 16"), order(None), store="9"
    )
    columns = ("revenue_center_id", "business_date", "amount", "check_count")
    assert table_rows(delivered, schema.FACT_ORDER, *columns) == [
        ("9:Unspecified", JANUARY, None, None)
    ]


def test_dimension_uses_first_non_null_name_from_latest_day(delivered):
    for day, names in {JANUARY: ["Old"], FEBRUARY: ["N/A", "New", "Newer"]}.items():
        delivered.add(ORDERS, order(1), day=day)
        delivered.add(ITEMS, *(item(1, menu_item_name=name) for name in names), day=day)
    delivered.add(ITEMS, item(1, menu_item_name="Not loadable"), day=MARCH)
    assert table_rows(delivered, schema.DIM_MENU_ITEM, "menu_item_name") == [("New",)]


def test_revenue_center_uses_dining_area_with_latest_first_occurrence(delivered):
    areas = ["Patio", "Hall", "Patio"]
    delivered.add(
        ORDERS, *(order(1, revenue_center="Bar", dining_area=area) for area in areas)
    )
    assert table_rows(delivered, schema.DIM_REVENUE_CENTER, "dining_area") == [
        ("Hall",)
    ]


def test_checks_are_built_from_payments_and_order_items(delivered):
    delivered.add(ORDERS, order(1))
    delivered.add(
        PAYMENTS,
        {"check_id": 1, "status": "DENIED", "amount": "10"},
        {"check_id": 1, "status": "CAPTURED", "amount": "10", "check_number": "4"},
        {"check_id": 2, "order_id": 99},
    )
    delivered.add(
        ITEMS, item(1, order_number="8"), item(2, check_id=3, order_number="8")
    )
    delivered.add(ORDERS, order(None), day=MARCH)
    delivered.add(PAYMENTS, {"check_id": 4, "order_id": 99}, day=MARCH)
    columns = ("check_id", "order_id", "check_number", "status", "amount")
    assert table_rows(delivered, schema.FACT_CHECK, *columns) == [
        (1, 1, 4, "DENIED", 20),
        (2, None, None, None, 0),
        (3, 1, 8, None, None),
        (4, 99, None, None, 0),
    ]


def test_check_ignores_payments_and_items_from_earlier_days(delivered):
    for day, (payment_check_id, item_check_id) in {
        JANUARY: (1, 2),
        MARCH: (2, 1),
    }.items():
        delivered.add(ORDERS, order(1), day=day)
        delivered.add(PAYMENTS, {"check_id": payment_check_id, "amount": "10"}, day=day)
        items = (
            item(1, check_id=item_check_id, tab_name=name)
            for name in ("First", "Second")
        )
        delivered.add(ITEMS, *items, day=day)
    checks_df = Batch(delivered.exports).table(schema.FACT_CHECK)
    assert (
        len(
            re.findall(r"Exchange hashpartitioning\(check_id", physical_plan(checks_df))
        )
        == 2
    )
    assert rows_of(checks_df, "check_id", "business_date", "tab_name", "amount") == [
        (1, MARCH, "First", None),
        (2, MARCH, None, 10),
    ]


def test_modifiers_require_parent_item_unless_day_has_no_items(delivered):
    for day, ids in {JANUARY: [(1, 1), (2, 5), (None, 1)], MARCH: [(3, 5)]}.items():
        delivered.add(ORDERS, order(1), day=day)
        rows = (
            {"modifier_selection_id": modifier_id, "item_selection_id": line_id}
            for modifier_id, line_id in ids
        )
        delivered.add(MODIFIERS, *rows, day=day)
    delivered.add(ITEMS, item(1), item(1))
    table = schema.FACT_ORDER_ITEM_MODIFIER
    assert table_rows(delivered, table, "modifier_selection_id") == [(1,), (3,)]
    quarantined_df = Batch(delivered.exports).set_aside([table])
    assert rows_of(quarantined_df, "line_no", "reason") == [
        (2, "unknown_line"),
        (3, "null_key"),
    ]


def test_shifts_on_days_without_orders_load_only_when_orders_not_required(delivered):
    delivered.add(
        SHIFTS, {"time_entry_id": 1, "total_hours": "8", "payable_hours": "7.5"}
    )
    assert table_rows(delivered, schema.FACT_TIME_ENTRY) == []
    rows = table_rows(
        delivered, schema.FACT_TIME_ENTRY, "hours_worked", require_orders=False
    )
    assert rows == [(Decimal("7.5"),)]


def test_reload_is_idempotent_and_appends_to_run_log(spark, delivered, warehouse):
    delivered.add(ORDERS, order(1), order(1), order(None, tab_name="lost"))
    delivered.add(ITEMS, item(1), item(2, order_id=99))

    def snapshot_tables():
        return [
            rows_of(warehouse.read(table).drop("load_run"))
            for table in schema.LOADED_TABLES
        ]

    first_run = Load(warehouse, delivered.exports).run(report_orphans=True)
    manual_edit_df = spark.createDataFrame(
        [("7", "SKU-1", False)], ["menu_item_id", "sku", "is_active"]
    )
    warehouse.upsert(schema.DIM_MENU_ITEM, manual_edit_df)
    before = snapshot_tables()
    Load(warehouse, delivered.exports).run()
    assert snapshot_tables() == before

    log = spark.table(warehouse.sql_name(schema.RUN_LOG)).orderBy("run_id").collect()
    assert [(row.load_run, row.source_folder) for row in log] == [
        (1, "1/20250110"),
        (2, "1/20250110"),
    ]
    assert log[0].started_at < log[0].finished_at < log[1].started_at
    assert json.loads(log[0].row_counts)["fact_order"] == 3
    quarantined_df = spark.read.parquet(f"{first_run.folder}/{load.QUARANTINED_ROWS}")
    assert rows_of(quarantined_df, "table_name", "line_no", "record") == [
        ("fact_order", 3, '{"location_name":"Quay","tab_name":"lost"}')
    ]
    assert rows_of(spark.read.parquet(f"{first_run.folder}/{load.ORPHANED_ROWS}")) == [
        ("fact_order_item", "order_id", 2, "fact_order", "99")
    ]


def test_row_with_parent_from_earlier_run_is_not_an_orphan(delivered, warehouse):
    tables = [schema.FACT_ORDER, schema.FACT_ORDER_ITEM]
    delivered.add(ORDERS, order(1), day=JANUARY)
    Load(warehouse, delivered.exports, tables=tables).write_tables()
    delivered.add(ORDERS, order(2), day=MARCH)
    delivered.add(ITEMS, *(item(n, order_id=n) for n in (1, 2, 3)), day=MARCH)
    second_run = Load(warehouse, delivered.exports.select(dates=[MARCH]), tables=tables)
    second_run.write_tables()
    assert rows_of(second_run.report_orphans(), "child_id", "missing_value") == [
        (3, "3")
    ]


def test_logged_run_requires_all_tables(delivered, warehouse):
    with pytest.raises(ValueError, match="all tables"):
        Load(warehouse, delivered.exports, tables=[schema.FACT_ORDER]).run()


def test_house_account_ledger_applies_payment_corrections(delivered, warehouse):
    def make_charge(payment_id, **overrides):
        return {
            "payment_id": payment_id,
            "house_account_number": "007",
            "total": "10",
        } | overrides

    def load_ledger():
        fact_house_account_txn(
            warehouse.spark, str(delivered.folder), warehouse=warehouse
        )
        ledger_df = warehouse.read(schema.FACT_HOUSE_ACCOUNT_TXN)
        return rows_of(ledger_df, "payment_id", "balance_after", "created_at")

    for day in (JANUARY, MARCH):
        delivered.add(ORDERS, order(1), day=day)
    delivered.add(
        PAYMENTS,
        make_charge(2, refund_amount="3"),
        make_charge(1),
        make_charge(3, status="DENIED"),
    )
    initial_entries = load_ledger()
    assert [entry[:2] for entry in initial_entries] == [(1, 10), (2, 17)]
    assert load_ledger() == initial_entries
    delivered.add(PAYMENTS, make_charge(1, status="VOIDED"), day=MARCH)
    assert load_ledger() == [(2, 7, initial_entries[1][2])]


def test_quarantines_fact_and_dimension_rows_in_single_scan(delivered):
    delivered.add(ITEMS, item(1), item(None), item(None, menu_item_name=None))
    batch = Batch(delivered.exports, require_orders=False)
    quarantined_df = batch.set_aside([schema.DIM_MENU_ITEM, schema.FACT_ORDER_ITEM])
    assert physical_plan(quarantined_df).count("FileScan") == 1
    assert rows_of(quarantined_df, "line_no", "table_name", "reason") == [
        (2, "fact_order_item", "null_key"),
        (3, "dim_menu_item", "null_name"),
        (3, "fact_order_item", "null_key"),
    ]


def test_load_valid_days_validates_modifiers_once(delivered, warehouse, monkeypatch):
    for day, order_id in {JANUARY: 1, MARCH: 2}.items():
        delivered.add(ORDERS, order(order_id), day=day)
        delivered.add(ITEMS, item(day.month), day=day)
        modifiers = (
            {"modifier_selection_id": n, "item_selection_id": n} for n in (day.month, 9)
        )
        delivered.add(MODIFIERS, *modifiers, day=day)
    validation_spy = Mock(wraps=load.facts.screen_modifiers)
    monkeypatch.setattr(load.facts, "screen_modifiers", validation_spy)
    status_df = load.load_valid_days(warehouse, delivered.exports)
    assert rows_of(status_df, "business_date", "reason") == [
        (JANUARY, None),
        (MARCH, "orphan_item"),
    ]
    loaded_df = warehouse.read(schema.FACT_ORDER_ITEM_MODIFIER)
    assert rows_of(loaded_df, "modifier_selection_id") == [(1,)]
    assert validation_spy.call_count == 1


@pytest.mark.parametrize("limit", [1, 100])
def test_load_sorts_only_duplicate_keys_within_broadcast_limit(
    delivered, warehouse, executed, limit
):
    delivered.add(ORDERS, order(1, amount="1"), order(2, amount="2"), order(None))
    delivered.add(
        ORDERS, order(1, amount="3"), order(1, amount="4"), order(None), day=MARCH
    )
    for _ in range(2):
        delivered.add(ORDERS, order(3, amount="5"), day=FEBRUARY)
    with patch.object(corrections, "BROADCAST_REPEATS", limit):
        Load(warehouse, delivered.exports, tables=[schema.FACT_ORDER]).write_tables()
    loaded_df = warehouse.read(schema.FACT_ORDER)
    assert rows_of(loaded_df, "order_id", "amount") == [(1, 4), (2, 2), (3, 5)]
    assert ("LeftAnti" in "".join(executed)) == (limit > 1)

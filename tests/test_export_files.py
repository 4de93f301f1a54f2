"""Tests for reading CSV exports. All files, including the corrupted ones, are synthetic."""

from __future__ import annotations

import random
import re
from datetime import date
from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from tests.builders import physical_plan, rows_of, write_export_tree
from tillhouse.plans import export_checks, loads, sales
from tillhouse.reports import quality
from tillhouse.sources import open_export_files, open_exports
from tillhouse.sources.export_files import ExportTree
from tillhouse.sources.layouts import (
    DAILY_LAYOUTS,
    HOUSE_ACCOUNTS,
    ITEMS,
    ORDERS,
    PAYMENTS,
)
from tillhouse.warehouse import raw


@pytest.fixture
def tree(spark, tmp_path):
    return lambda files: ExportTree(
        spark, write_export_tree(tmp_path / "daily exports", files)
    )


def test_columns_are_resolved_by_name_in_any_encoding(tree):
    exports = tree(
        {
            "1/20250101/OrderDetails.csv": "﻿Order Id,Server\r\n711000000003805941.0,饺子\r\n",
            "1/20250102/OrderDetails.csv": 'Extra,Server,"Order Id"\nx,Zoë,2'.encode(
                "latin-1"
            ),
            "1/20250103/OrderDetails.csv": "order id,Server\n3,N/A\n",
        }
    )
    assert rows_of(exports.rows(ORDERS), "order_id", "server_name", "amount") == [
        (2, "Zoë", None),
        (711000000003805941, "饺子", None),
        (None, None, None),
    ]


def test_handles_quotes_blank_lines_and_ragged_records(tree):
    text = '\nOrder Id,Tab Names\n1,"a,""b""\r\n\nc"\n\r\n2,x,\n3\n4, 6" sub \n5,""\n'
    exports = tree({"1/20250101/OrderDetails.csv": text})
    assert rows_of(exports.rows(ORDERS), "line_no", "order_id", "tab_name") == [
        (1, 1, 'a,"b"\r\n\nc'),
        (3, 3, None),
        (4, 4, ' 6" sub '),
        (5, 5, None),
    ]
    quarantined_df = exports.staged([ORDERS]).malformed_records()
    assert rows_of(quarantined_df) == [("1/20250101/OrderDetails.csv", 2, "2,x,")]


def test_long_field_is_not_truncated(tree):
    note = 'say "hi",\n' * 100_000
    escaped = note.replace('"', '""')
    exports = tree(
        {"1/20250101/OrderDetails.csv": f'Order Id,Tab Names\n1,"{escaped}"\n'}
    )
    assert rows_of(exports.rows(ORDERS), "tab_name") == [(note,)]


def test_total_header_alias_is_used_only_when_primary_header_is_missing(tree):
    exports = tree(
        {
            "1/20250101/PaymentDetails.csv": "Payment Id,PaymentAmount\n1,5\n",
            "1/20250102/PaymentDetails.csv": "Payment Id,PaymentAmount,Total\n2,5,\n",
        }
    )
    assert rows_of(exports.rows(PAYMENTS), "payment_id", "total") == [
        (1, Decimal(5)),
        (2, None),
    ]


def test_unrecognized_and_empty_files_are_listed_but_yield_no_rows(
    spark, tree, tmp_path
):
    invalid_dirs = ["1/20250230", "1/2025010", "1_old/20250101", "1/20250101/backup"]
    exports = tree(
        {f"{directory}/OrderDetails.csv": "Order Id\n1\n" for directory in invalid_dirs}
        | {"1/20250102/OrderDetails.csv": "", "1/20250102/OrderDetails (1).csv": ""}
        | {"1/20250102/HouseAccountExport.csv": "House Account GUID\na,b\n"}
    )
    for layout in (ORDERS, ITEMS, HOUSE_ACCOUNTS):
        assert exports.rows(layout).count() == 0
    assert dict(exports.rows(ITEMS).dtypes)["net_price"] == "decimal(12,2)"
    assert rows_of(export_checks.list_business_days(spark, exports.path)) == [
        ("1", date(2025, 1, 1), 1, False, 2),
        ("1", date(2025, 1, 2), 3, True, 1),
    ]
    quarantine_dir = str(tmp_path / "quarantine")
    audit_df = export_checks.export_file_audit(
        spark, exports.path, quarantine_dir=quarantine_dir
    )
    assert rows_of(audit_df, "encoding") == [("empty",), ("utf-8",), *[(None,)] * 5]
    assert rows_of(spark.read.parquet(quarantine_dir)) == [
        ("1/20250102/HouseAccountExport.csv", 1, "a,b")
    ]


def test_selection_lists_only_matching_directories(tree):
    day_dirs = ["1/20250101", "1/20250108", "1/20250109", "2/20250101"]
    exports = tree(
        {f"{day_dir}/OrderDetails.csv": "Order Id\n1\n" for day_dir in day_dirs}
    )

    def list_dirs(selection):
        return [
            path.rpartition("/")[0]
            for path, in rows_of(selection._listing, "file_path")
        ]

    assert (
        list_dirs(exports.select("1", [date(2025, 1, 1), date(2031, 1, 1)]))
        == day_dirs[:1]
    )
    assert list_dirs(exports.select("2")) == day_dirs[3:]
    assert list_dirs(exports.within("past_week")) == day_dirs[1:]
    assert list_dirs(exports.within("most_recent_day")) == day_dirs[2:]
    assert list_dirs(exports.within("no such preset")) == day_dirs
    assert exports.select("3").rows(ORDERS).count() == 0
    assert exports.select("3").within("past_day").days().count() == 0


def test_pack_archives_each_file_once(tree, tmp_path):
    path = str(tmp_path / "archive.parquet")
    tree(
        {"1/20250101/OrderDetails.csv": "Order Id\n1\n", "1/20250101/a+b é%.txt": ""}
    ).pack(path)
    archive = tree({"1/20250102/OrderDetails.csv": "Order Id\n2\n"}).pack(path)
    assert rows_of(archive.rows(ORDERS), "order_id") == [(1,), (2,)]
    empty_files_df = archive.files().filter("byte_count = 0")
    assert rows_of(empty_files_df, "file_path") == [("1/20250101/a+b é%.txt",)]


def test_missing_export_tree_raises_file_not_found(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        open_exports(spark, str(tmp_path / "nowhere")).rows(ORDERS)


@pytest.mark.parametrize(
    "plan",
    [
        export_checks.list_business_days,
        export_checks.scan_order_exports,
        export_checks.export_file_audit,
        export_checks.export_header_drift,
        sales.performance_report,
    ],
)
def test_export_tree_and_archive_produce_same_results(spark, odd_dir, tree, plan):
    archive = pq.read_table(f"{odd_dir}/export_files.parquet").to_pylist()
    exports = tree({file["file_path"]: file["content"] for file in archive})
    assert rows_of(plan(spark, exports.path)) == rows_of(plan(spark, odd_dir))


def collect_cells_and_audits(exports, layout):
    return list(
        map(rows_of, (exports.cells(layout), *quality.audit_files(exports.texts())))
    )


def test_splitting_large_files_across_tasks_preserves_results(spark, odd_dir, tree):
    archive = pq.read_table(f"{odd_dir}/export_files.parquet").to_pylist()
    files = {
        file["file_path"]: file["content"]
        for file in archive
        if "/202503" in file["file_path"]
    }
    exports = tree(files | {"07/20250301/notes.txt": "stray\n" * 500})
    split_exports = ExportTree(spark, exports.path, large_file_bytes=1500)
    assert exports.files().filter("byte_count > 1500").count() > 10
    assert collect_cells_and_audits(split_exports, ITEMS) == collect_cells_and_audits(
        exports, ITEMS
    )


@pytest.mark.parametrize("large_file_bytes", [1, 7, 40])
def test_fuzzed_files_parse_identically_at_any_split_size(
    spark, tree, large_file_bytes
):
    rng = random.Random(large_file_bytes)
    tokens = [
        b'"',
        b'"',
        b'""',
        b",",
        b",",
        b"\n",
        b"\n",
        b"\r\n",
        b"\r",
        b"7",
        "é".encode(),
    ]
    prefixes = [b"", b"\xef\xbb\xbf", b"\n\n"]
    headers = [b"Order Id,Tab Names\n", b'"Tab\nNames",Server,Order Id\r\n', b""]
    files = {
        f"{store}/20250101/OrderDetails.csv": b"".join(
            [*map(rng.choice, (prefixes, headers)), *rng.choices(tokens, k=store % 50)]
        )
        + rng.choice([b"", b"", b"\xe9"])
        for store in range(300)
    }
    exports = tree(files)
    split_exports = ExportTree(spark, exports.path, large_file_bytes=large_file_bytes)
    assert collect_cells_and_audits(split_exports, ORDERS) == collect_cells_and_audits(
        exports, ORDERS
    )


@pytest.mark.parametrize("cell", ['6" sub', '"never closed'])
def test_unmatched_quote_does_not_drop_rows_or_prevent_splitting(spark, tree, cell):
    text = f"Order Id,Tab Names\n0,{cell}\n" + "".join(
        f"{n},x\n" for n in range(1, 100)
    )
    exports = tree({"1/20250101/OrderDetails.csv": text})
    split_exports = ExportTree(spark, exports.path, large_file_bytes=50)
    assert rows_of(split_exports.rows(ORDERS), "line_no", "order_id") == [
        (n + 1, n) for n in range(100)
    ]
    assert max(rows_of(split_exports.texts(), "length(text)")) < (80,)


def test_hidden_files_are_counted_in_both_tree_and_archive(spark, tree, tmp_path):
    names = ["01/OrderDetails.csv", "01/.DS_Store", "01/_old/copy.csv", "02/_note.txt"]
    exports = tree(
        {f"1/202501{name}": "x" for name in names} | {"_readme": "", "1/.lock": ""}
    )
    archive = exports.pack(str(tmp_path / "archive.parquet"))
    for source in (exports, archive):
        days_df = export_checks.list_business_days(spark, source.path)
        assert rows_of(days_df, "day(business_date)", "file_count") == [(1, 3), (2, 1)]
        assert source.listing().count() == 6


@pytest.mark.parametrize(
    "plan", [loads.load_export_tree, sales.daily_dashboard, sales.performance_report]
)
def test_archive_content_is_scanned_once_with_store_filter_pushdown(
    spark, odd_dir, executed, plan
):
    plan(spark, odd_dir, location_id="07")
    (scan,) = (
        line for line in "".join(executed).splitlines() if "content:binary" in line
    )
    assert "StringStartsWith(file_path,07/)" in scan


def test_date_filter_is_pushed_down_to_archive_scan(spark, odd_dir, executed):
    orders_df = (
        open_export_files(spark, odd_dir).select("07", [date(2025, 3, 1)]).rows(ORDERS)
    )
    assert "StringStartsWith(file_path,07/20250301/)" in physical_plan(orders_df)


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, sample_dir, configure):
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    orders_df = (
        open_exports(spark, sample_dir).select("4100", [date(2025, 3, 29)]).rows(ORDERS)
    )
    plan = physical_plan(orders_df.select("amount"))
    assert "EqualTo(location_id,4100)" in plan
    assert "EqualTo(business_date,2025-03-29)" in plan
    assert (
        "ReadSchema: struct<location_id:string,business_date:date,amount:string>"
        in plan
    )
    listing_plan = physical_plan(export_checks.list_business_days(spark, sample_dir))
    assert "ReadSchema: struct<file_path:string>" in listing_plan


@pytest.mark.parametrize("layout", DAILY_LAYOUTS, ids=lambda layout: layout.table)
def test_reader_codegen_stays_below_jit_method_size_limit(
    spark, odd_dir, capsys, layout
):
    open_export_files(spark, odd_dir).rows(layout).explain("codegen")
    assert (
        max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)))
        < 8000
    )


@pytest.mark.parametrize("large_file_bytes", [2**20, 12])
def test_raw_records_are_staged_unchanged_at_any_split_size(
    spark, tmp_path, warehouse, large_file_bytes
):
    text = 'Odd,Id\n N/A ,""\n1,2,3\n\n"a\n""b"""\n' + "".join(
        f"x,{n}\n" for n in range(9)
    )
    root = write_export_tree(
        tmp_path, {"1/20250110/CashEntries.csv": text, "1/20250110/copy.csv": text}
    )
    raw.stage_files(warehouse, ExportTree(spark, root, large_file_bytes))
    staged_df = warehouse.read(raw.RAW_EXPORTS)
    assert rows_of(staged_df.select("kind", "column_names").distinct()) == [
        ("CashEntries", ["Odd", "Id"])
    ]
    assert rows_of(staged_df, "line_no", "cells", "in_preview") == [
        (1, [" N/A ", ""], True),
        (3, ['a\n"b"', None], True),
        *((4 + n, ["x", str(n)], n < 3) for n in range(9)),
    ]


def test_restaging_file_replaces_only_its_rows(spark, tmp_path, warehouse):
    files = {f"{store}/20250110/OrderDetails.csv": "Order Id\n1\n1\n" for store in "12"}
    root = write_export_tree(tmp_path, files)
    assert loads.stage_raw_exports(spark, root, warehouse=warehouse).count() == 4
    write_export_tree(tmp_path, {"1/20250110/OrderDetails.csv": "Order Id\n3\n"})
    assert (
        loads.stage_raw_exports(
            spark, root, warehouse=warehouse, location_id="1"
        ).count()
        == 1
    )
    staged_rows = rows_of(warehouse.read(raw.RAW_EXPORTS), "location_id", "cells")
    assert staged_rows == [("1", ["3"]), ("2", ["1"]), ("2", ["1"])]

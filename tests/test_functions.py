from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal

import pytest

from tillhouse.functions import cells, clock, display, measures
from tillhouse.functions.literals import string_literal

# The malformed values are synthetic test data.
PARSE_CASES = {
    cells.TEXT: {
        " a ": " a ",
        "": None,
        "N/A": None,
        "None": None,
        "none": "none",
        " NA": " NA",
    },
    cells.MONEY: {
        " 12.5 ": Decimal("12.50"),
        "-1.005": Decimal("-1.01"),
        "+.5": Decimal("0.50"),
        "5.": Decimal("5.00"),
        "1.2E3": Decimal("1200.00"),
        "9999999999.99": Decimal("9999999999.99"),
        "99999999e-10": Decimal("0.01"),
        "1" + "0" * 10_000 + "e-10000": Decimal("1.00"),
        "0." + "0" * 10_000 + "5e10001": Decimal("5.00"),
        **dict.fromkeys(
            ["1e-10000", "0e50", "-.0E+" + "9" * 30, "1e-999999999"], Decimal("0.00")
        ),
        **dict.fromkeys(["1e10", "1e999999999", "1e2147483647", "e-50", ".e-50", "0e"]),
        **dict.fromkeys(["$12.50", "1,204.00", "1\n", "\t1", "١٢", "NaN"]),
    },
    cells.QUANTITY: {"0.125": Decimal("0.13"), "100000000": None, "1/2": None},
    cells.INTEGER: {
        "2.0": 2,
        " -3 ": -3,
        "+007": 7,
        "2.5": None,
        "7, 16": None,
        "2147483648": None,
    },
    cells.ID: {
        "711000000003805941.0": 711000000003805941,
        "7.11e17": None,
        "9" * 20: None,
    },
    cells.BOOLEAN: {" True ": True, "FALSE": False, "yes": None, "1": None, "t": None},
    cells.TIMESTAMP: {
        "3/4/25 1:05 PM": datetime(2025, 3, 4, 13, 5),
        "03/04/2025 12:05 AM": datetime(2025, 3, 4, 0, 5),
        "12/31/99 12:00 PM": datetime(2099, 12, 31, 12, 0),
        " 2025-03-04 13:05:09 ": datetime(2025, 3, 4, 13, 5, 9),
        "3/9/25 2:30 AM": datetime(2025, 3, 9, 2, 30),
        **dict.fromkeys(
            ["2/29/25 1:05 PM", "3/4/25 13:05 PM", "2025-03-04", "2025-03-04 24:00:00"]
        ),
    },
    cells.DURATION: {
        " 01:02:03 ": 3723,
        "-1:30:00": -1800,
        "0:75:+5": 4505,
        f" {10**50}:{-60 * 10**50 + 2}:+5 ": 125,
        f"-{10**20}:0:{3600 * 10**20 - 2**31}": -(2**31),
        f"-{10**20}:0:{3600 * 10**20 + 2**31}": None,
        "0" * 5000 + "1:-0:" + "0" * 20: 3600,
        **dict.fromkeys(
            ["12:07", "1:02:03:04", "00:12:07.5", "600000:00:00", "9" * 40 + ":0:0"]
        ),
    },
}


def evaluate(spark, expression: str):
    return spark.sql(f"SELECT {expression}").first()[0]


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize("cell", PARSE_CASES, ids=lambda cell: cell.name)
def test_parses_cells_by_type(spark, configure, cell, ansi):
    configure({"spark.sql.ansi.enabled": ansi})
    expected = PARSE_CASES[cell] | {None: None}
    raw_df = spark.createDataFrame([(text,) for text in expected], "text string")
    assert dict(raw_df.selectExpr("text", cell.read("text")).collect()) == expected


@pytest.mark.parametrize(
    ("expression", "expected"),
    [
        (cells.parse_folder_date("'20240229'"), date(2024, 2, 29)),
        (cells.parse_folder_date("'20250229'"), None),
        (cells.parse_folder_date("'2025031'"), None),
        (cells.count_list_items("' 7, 16,2.0 '"), 3),
        (cells.count_list_items("'41'"), 1),
        (cells.count_list_items("'7,'"), None),
        (cells.count_list_items("'N/A'"), None),
        (display.format_dollars("-1204.5BD"), "$-1,204.50"),
        (display.format_dollars("2.50BD", 0), "$2"),
        (display.format_dollars("1003.50BD", 0), "$1,004"),
        (
            display.format_datetime("TIMESTAMP_NTZ '2025-03-09 02:30:59'"),
            "2025-03-09 02:30",
        ),
        (display.format_time("TIMESTAMP_NTZ '2025-03-09 02:30:59'"), "02:30 AM"),
        (display.short_date("DATE '2025-03-04'"), "3/4/2025"),
        (display.long_date("DATE '2025-03-04'"), "Mar 4, 2025"),
        (display.full_name("NULL", "' B'"), "  B"),
        (display.initials("'🦆 one'", "''"), "🦆"),
        (display.reorder_name("'Last, First, Jr'"), "First, Jr Last"),
        (display.reorder_name("'Last,First'"), "Last,First"),
        (measures.rounded_ratio("2.01BD", "2", 2), Decimal("1.01")),
        (measures.rounded_ratio("-2.01BD", "2", 2), Decimal("-1.01")),
        (measures.rounded_ratio("5", "0", 1), Decimal("0.0")),
        (measures.rounded_percent("1", "8"), 13),
        (measures.ratio("1", "0"), None),
        (measures.loyalty_points("-3.20BD"), -4),
    ],
    ids=lambda value: str(value)[:30],
)
def test_expression(spark, expression, expected):
    assert evaluate(spark, expression) == expected


def test_wall_clock_ignores_daylight_saving(spark):
    start = "TIMESTAMP_NTZ '2025-03-09 01:50:00'"
    end = "TIMESTAMP_NTZ '2025-03-09 02:10:00'"
    assert evaluate(spark, clock.seconds_between(start, end)) == 1200
    assert evaluate(
        spark, clock.from_epoch_seconds(clock.to_epoch_seconds(end))
    ) == datetime(2025, 3, 9, 2, 10)


@pytest.mark.parametrize(
    "text", ["it's", "a\\'b\\", "${system:user.name}", "\\u0041\\%\n{x}:y ?"]
)
def test_string_literal_round_trips_special_characters(spark, text):
    assert evaluate(spark, string_literal(text)) == text
    assert spark.range(1).selectExpr(string_literal(text)).first()[0] == text

"""Tests for reports on store exports, using small synthetic inputs with hand-calculated results."""

from __future__ import annotations

from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest

from tests.builders import (
    FEBRUARY,
    JANUARY,
    MARCH,
    physical_plan,
    rows_of,
    write_export_tree,
)
from tillhouse.plans import (
    drills,
    export_checks,
    loads,
    menu,
    operations,
    sales,
    star_schema,
)
from tillhouse.sources.layouts import (
    CASH,
    ITEMS,
    MODIFIERS,
    ORDERS,
    PAYMENTS,
    SHIFTS,
    TICKETS,
)


@pytest.fixture
def deliver(delivered):
    """Return a helper that adds export records given as (key, *column_values) tuples."""

    def add_records(layout, columns, *records, **partition):
        column_names = [layout.key, *columns.split()]
        delivered.add(
            layout,
            *(dict(zip(column_names, record)) for record in records),
            **partition,
        )

    return add_records


@pytest.fixture
def report(spark, delivered):
    def run_report(plan, columns="*", **options):
        return rows_of(plan(spark, str(delivered.folder), **options), *columns.split())

    return run_report


def at(time: str, day: int = 10) -> str:
    return f"2025-01-{day:02} {time}:00"


def test_mixes_break_ties_by_name_and_exclude_null_labels(deliver, report):
    orders = [
        (1, "To go", "5"),
        (2, "Bar", "2"),
        (2, "Bar", "3"),
        (3, "bar", "x"),
        (4, "NA", "9"),
    ]
    deliver(ORDERS, "dining_option amount", *orders)
    payments = [
        (1, "Cash", "4", None),
        (2, "Credit", "6", "1", "DENIED"),
        (3, None, "9", "9"),
    ]
    deliver(PAYMENTS, "payment_type total tip status", *payments)
    assert report(sales.dining_option_mix) == [
        ("1", "Bar", 5, 1),
        ("1", "To go", 5, 2),
        ("1", "bar", 0, 3),
    ]
    assert report(sales.payment_mix) == [
        ("1", "Cash", 4, 0, 2),
        ("1", "Credit", 6, 1, 1),
    ]


def test_revenue_is_grouped_by_opened_date_across_years(deliver, report):
    times = ["1/5/23 1:00 PM", "1/31/24 11:59 PM", "2/1/24 12:00 AM", "2/1/25 1:00 PM"]
    times += ["1/9/26 1:00 PM", "1/9/26 2:00 PM", "never"]
    deliver(
        ORDERS,
        "opened_at amount",
        *((n, time, str(2**n)) for n, time in enumerate(times)),
    )
    assert report(sales.revenue_by_day, "string(opened_date) revenue") == [
        ("2023-01-05", 1),
        ("2024-01-31", 2),
        ("2024-02-01", 4),
        ("2025-02-01", 8),
        ("2026-01-09", 48),
    ]
    yoy_rows = report(sales.revenue_year_over_year, "revenue prior_year_revenue")
    assert yoy_rows == [(1, None), (2, 1), (4, None), (8, 4), (48, None)]
    columns = "sales_month revenue_2023 revenue_2024 revenue_2025 revenue_2026"
    assert report(sales.revenue_by_year, columns) == [
        (1, 1, 2, None, 48),
        (2, None, 4, 8, None),
    ]
    assert report(sales.revenue_by_month, "sum(revenue)") == [(1 + 2 + 48 + 4 + 8,)]


def test_date_presets_include_start_date(deliver, report):
    deliver(SHIFTS, "", (1,), day=MARCH)
    for days_ago, discount in ((1, "1"), (7, None), (8, "0"), (365, "0"), (366, "0")):
        deliver(
            ORDERS,
            "amount discount_amount",
            (1, "10", discount),
            day=MARCH - timedelta(days_ago),
        )
    assert report(
        sales.date_preset_sales, "order_days preset gross_sales net_sales"
    ) == [
        (0, "most_recent_day", 0, 0),
        (1, "past_day", 10, 9),
        (2, "past_week", 20, 9),
        (3, "past_quarter", 30, 19),
        (4, "past_year", 40, 29),
        (5, "all_available", 50, 39),
    ]


def test_rollup_median_handles_even_odd_and_all_null_groups(deliver, report):
    columns = "service_period duration amount voided"
    deliver(
        ORDERS,
        columns,
        (1, "Lunch", "0:0:10", "1"),
        (2, "Lunch", "0:0:15", "2", "true"),
    )
    deliver(ORDERS, columns, (3, None, None, "4"), (4, "Late", "0:1:0"), day=MARCH)
    projection = "depth month(month_start) service_period orders voided_orders sales median_duration"
    assert report(sales.sales_rollup, projection) == [
        (0, None, None, 4, 1, 7, 15),
        (1, None, None, 4, 1, 7, 15),
        (2, 1, None, 2, 1, 3, 12.5),
        (2, 3, None, 2, 0, 4, 60),
        (3, 1, "Lunch", 2, 1, 3, 12.5),
        (3, 3, "Late", 1, 0, 0, 60),
        (3, 3, "Unspecified", 1, 0, 4, None),
    ]


def test_anomaly_requires_z_score_above_three_against_eight_week_baseline(
    deliver, report
):
    # The same-weekday baseline (9, 9, 9, 13) has mean 10 and sample standard deviation 2.
    for store, current_amount in (("1", "16"), ("2", "17")):
        amounts = {
            0: current_amount,
            1: "99",
            7: "9",
            14: "9",
            28: "9",
            56: "13",
            63: "99",
        }
        for days_ago, amount in amounts.items():
            day = MARCH - timedelta(days_ago)
            deliver(
                ORDERS,
                "amount",
                (int(f"{store}{days_ago}"), amount),
                store=store,
                day=day,
            )
    columns = "business_date peer_days expected z_score is_unusual"
    rows = report(sales.daily_sales_anomalies, columns)
    assert rows[0] == (MARCH - timedelta(63), 0, None, None, False)
    assert rows[-2:] == [(MARCH, 4, 10, 3, False), (MARCH, 4, 10, 3.5, True)]


def test_labor_cost_is_rounded_after_aggregation(deliver, report):
    deliver(ORDERS, "amount", (1, "30"))
    deliver(ORDERS, "amount", (2, None), day=MARCH)
    shifts = [(1, 7, "0.25", "10.01"), (2, 7, "0.25", "10.01"), (3, None, "1")]
    deliver(SHIFTS, "employee_id payable_hours wage", *shifts)
    assert report(operations.labor_productivity) == [
        ("1", JANUARY, 30, 1.5, Decimal("5.01"), 1, 20, pytest.approx(0.167)),
        ("1", MARCH, 0, 0, 0, 0, None, None),
    ]


def test_hourly_staffing_excludes_shifts_longer_than_24_hours(deliver, report):
    deliver(ORDERS, "opened_at amount", (1, at("08:59"), "5"), (2, at("10:00"), "7"))
    end_times = [at("09:30", 11), at("09:31", 11), at("10:00"), at("09:00"), None]
    deliver(
        SHIFTS,
        "clock_in clock_out",
        *((n, at("09:30"), end) for n, end in enumerate(end_times)),
    )
    hourly_rows = report(
        operations.hourly_staffing, "hour_start staff_seconds orders sales"
    )
    assert hourly_rows[0][0] == datetime(2025, 1, 10, 8)
    assert [row[1:] for row in hourly_rows] == [
        (0, 1, 5),
        (3600, 0, 0),
        (3600, 1, 7),
        *[(3600, 0, 0)] * 22,
        (1800, 0, 0),
    ]


def test_order_is_attributed_to_latest_active_shift(deliver, report):
    intervals = [(1, "09:00", "17:00"), (2, "12:00", "13:00"), (3, "12:00", "13:00")]
    shifts = ((n, "Lo, Ann", at(start), at(end)) for n, start, end in intervals)
    deliver(SHIFTS, "employee_name clock_in clock_out", *shifts)
    times = ["09:00", "12:00", "13:00", "17:00"]
    orders = [(n, "Ann Lo", at(time), str(2**n), "1") for n, time in enumerate(times)]
    deliver(
        ORDERS,
        "server_name opened_at amount tip",
        *orders,
        (9, "ann lo", at("10:00"), "99"),
    )
    shift_sales = report(
        operations.server_shift_sales, "time_entry_id orders sales tips"
    )
    assert shift_sales == [(1, 2, 5, 2), (2, 1, 2, 1), (3, 0, 0, 0)]


def test_reconciliation_returns_only_mismatched_orders(deliver, report):
    deliver(ORDERS, "amount total", (1, "10", "11"), (2, "10", "11"), (3, None, "0"))
    deliver(
        ITEMS,
        "order_id net_price voided",
        (1, 1, "10"),
        (2, 1, "5", "true"),
        (3, 2, "9.99"),
    )
    payments = [(1, 1, "11"), (2, 1, "11", "DENIED"), (3, 2, "12", "denied")]
    deliver(PAYMENTS, "order_id total status", *payments)
    assert report(operations.order_reconciliation, "order_id item_gap payment_gap") == [
        (2, Decimal("0.01"), -1),
        (3, None, 0),
    ]


def test_cash_drawer_nets_simultaneous_entries_and_sorts_null_timestamps_last(
    deliver, report
):
    deliver(ORDERS, "", (1,))
    payments = [
        (1, "Cash", at("10:00"), "40"),
        (2, "Cash", None, "7"),
        (3, "Credit", None, "99"),
    ]
    deliver(
        PAYMENTS,
        "payment_type paid_at total status",
        *payments,
        (4, "Cash", None, "99", "VOIDED"),
    )
    deliver(
        CASH,
        "entry_ts amount drawer_name",
        (1, at("10:00"), "-45"),
        (2, None, "3", "Bar"),
    )
    assert report(operations.cash_drawer_position) == [
        ("1", JANUARY, "Bar", 0, 3, 3, 0),
        ("1", JANUARY, "Unspecified", 47, -45, 2, -5),
    ]


def test_menu_item_history_creates_new_version_when_name_reverts(deliver, report):
    for day, name in {1: "Soup", 3: "Soup", 5: "soup", 9: "Soup"}.items():
        items = [(1, 7, name), (2, 7, "Second line")]
        deliver(ITEMS, "menu_item_id menu_item_name", *items, day=date(2025, 1, day))
    columns = (
        "version_no menu_item_name day(effective_from) day(effective_to) is_current"
    )
    assert report(menu.menu_item_history, columns) == [
        (1, "Soup", 1, 4, False),
        (2, "soup", 5, 8, False),
        (3, "Soup", 9, None, True),
    ]


def test_attach_rates_deduplicate_modifiers_per_line_item_and_exclude_voids(
    deliver, report
):
    deliver(ORDERS, "", (1,))
    deliver(ITEMS, "menu_item_id voided", *((n, 7) for n in range(4)), (4, 7, "true"))
    modifiers = [
        (None, 0, 5),
        (None, 0, 5),
        (None, 1, 5, "true"),
        (None, 4, 5),
        (None, 2, None),
    ]
    deliver(MODIFIERS, "item_selection_id modifier_id voided", *modifiers, day=MARCH)
    assert report(menu.modifier_attach_rates) == [(7, 5, 1, 4, 0.25)]


def test_top_menu_items_assigns_unique_ranks_to_ties(deliver, report):
    items = [
        (1, "Tea", "1204.50", "1"),
        (2, "Pie", "1204.50"),
        (3, "Jam", "1"),
        (4, None, "9999"),
    ]
    deliver(ITEMS, "menu_item_name net_price qty", *items)
    assert report(menu.top_menu_items, limit=2) == [
        ("1", 1, "Pie", 1204.5, 0, "$1,204"),
        ("1", 2, "Tea", 1204.5, 1, "$1,204"),
    ]


def test_menu_leaders_applies_corrections_across_week_boundary(
    deliver, report, executed
):
    columns = "order_id menu_item_id menu_item_name qty"
    exports = {
        ("1", JANUARY): {1: "100"},
        ("1", MARCH): {1: "1", 2: "20"},
        ("2", FEBRUARY): {2: "30"},
    }
    for (store, day), quantities in exports.items():
        deliver(ORDERS, "", (int(store),), store=store, day=day)
        items = ((n, 1, 7, "Soup", qty) for n, qty in quantities.items())
        deliver(ITEMS, columns, *items, store=store, day=day)
    assert report(menu.menu_leaders, as_of=MARCH) == [("1", 1, "Soup", 1, None)]
    assert "GreaterThanOrEqual(business_date,2025-03-03)" in "".join(executed)


def test_fact_tables_keep_latest_row_per_key_including_nulls(deliver, report):
    deliver(ORDERS, "", (1,))
    payments = [
        (1, "9", "9", "1111"),
        (1, None, "0", "0042"),
        (2, "5", "0.01"),
        (None, "1"),
    ]
    deliver(PAYMENTS, "amount refund_amount card_last4", *payments)
    deliver(CASH, "amount note", (1, "5", "typo"), (1, " -2.345 ", "N/A"))
    deliver(CASH, "amount", (1, "99"), day=MARCH)
    tickets = [(1, at("10:00"), at("09:59")), (2, at("10:00"))]
    deliver(
        TICKETS, "fired_at bumped_at", *tickets, (3, "1/1/1900 1:00 AM", at("10:00"))
    )
    assert report(
        star_schema.fact_payment, "payment_id amount refunded card_last4"
    ) == [
        (1, None, False, "0042"),
        (2, 5, True, None),
    ]
    assert report(star_schema.fact_cash_drawer, "amount note") == [
        (Decimal("-2.35"), None)
    ]
    durations = report(
        star_schema.fact_kitchen_timing, "kitchen_event_id duration_seconds"
    )
    assert durations == [(1, -60), (2, None), (3, None)]


def test_dim_employee_uses_first_named_shift_of_latest_loaded_day(deliver, report):
    columns = "employee_id employee_name job_title"
    for day in (JANUARY, FEBRUARY):
        deliver(ORDERS, "", (1,), day=day)
    deliver(SHIFTS, columns, (1, 7, "Old, A", "Cook"))
    deliver(
        SHIFTS,
        columns,
        (2, 7),
        (3, 7, "New, A", "Host"),
        (4, 7, "Late, A"),
        day=FEBRUARY,
    )
    deliver(SHIFTS, columns, (5, 7, "Unloaded, A"), day=MARCH)
    assert report(star_schema.dim_employee) == [("7", "New, A", "Host", True)]


def test_key_violations_distinguish_duplicates_within_and_across_days(deliver, report):
    deliver(ORDERS, "location_name", *[(1, "Quay")] * 3, (2, "NA"), (None, "Quay"))
    deliver(ORDERS, "location_name", (2, "Quay"), (3, "Quay"), day=MARCH)
    assert report(loads.key_violations) == [("order_details", "1", 7, 1, 2, 3, 1, 1)]


def test_reload_overwrites_row_with_later_business_date(deliver, report):
    deliver(ORDERS, "location_name amount", (1, "Quay", "5"))
    deliver(
        ORDERS, "location_name amount", (1, "Quay", "6"), (2, "Quay", "7"), day=MARCH
    )
    assert report(
        drills.reload_selected_days, location_id="1", dates=[JANUARY, FEBRUARY]
    ) == [
        (1, "1", JANUARY, 5, None, 2),
        (2, "1", MARCH, 7, None, 1),
    ]


def test_raw_cells_are_previewed_and_profiled(deliver, report):
    amounts = ["N/A", " 5 ", "$2", "$1", "1e-10000", "1e10", None]
    deliver(ORDERS, "amount", *enumerate(amounts))
    preview = report(
        export_checks.preview_rows, "row_no raw_amount cells", limit=2, all_columns=True
    )
    assert preview == [
        (1, "N/A", '{"order_id":0,"amount":"N/A"}'),
        (2, " 5 ", '{"order_id":1,"amount":" 5 "}'),
    ]
    profile = report(export_checks.cell_quality_profile)
    assert ("order_details", "amount", "money", 2, 2, 3, "$1") in profile
    assert ("cash_entries", "amount", "money", 0, 0, 0, None) in profile


def test_export_is_late_only_after_48_hours(deliver, report):
    for day, seconds_late in {1: 0, 2: 1, 3: 1, 6: 0}.items():
        arrived_at = datetime(2025, 1, day) + timedelta(hours=48, seconds=seconds_late)
        deliver(ORDERS, "arrived_at", (1, arrived_at), day=date(2025, 1, day))
    gaps = report(
        export_checks.export_delivery_gaps,
        "table_name problem day(from_date) day_count",
    )
    assert gaps == [
        ("item_selections", "missing", 1, 6),
        ("order_details", "late", 2, 2),
        ("order_details", "missing", 4, 2),
        ("payment_details", "missing", 1, 6),
    ]


def test_locations_header_drift_and_performance_from_csv_exports(spark, tmp_path):
    header = "Amount,Discount Amount,Opened,Order Source\n"
    files = {
        "1/20250110/OrderDetails.csv": f"{header}10,2,{at('23:00')},Web\n6,,{at('00:30', 11)},\n",
        "1/20250110/PaymentDetails.csv": "Type,Total\nCash,4\n",
        "1/20250110/ItemSelectionDetails.csv": "Menu Item,Net Price\nSoup,3\n",
        "1/20250112/OrderDetails.csv": "Opened,Amount,New\n",
        "2/20250101/notes.txt": "closed",
    }
    export_root = write_export_tree(tmp_path, files)
    assert rows_of(export_checks.list_locations(spark, export_root)) == [
        ("1", 2, 2, JANUARY, date(2025, 1, 12)),
        ("2", 1, 0, date(2025, 1, 1), date(2025, 1, 1)),
    ]
    assert rows_of(
        export_checks.export_header_drift(spark, export_root).drop("kind")
    ) == [
        (
            "1/20250112/OrderDetails.csv",
            ["Discount Amount", "Order Source"],
            ["New"],
            True,
        )
    ]
    rows = rows_of(sales.performance_report(spark, export_root))
    metrics = {
        f"{section} {label}": value
        for store, section, label, value in rows
        if store == "1"
    }
    assert metrics == {
        **{"kpi gross": 16, "kpi net": 8, "kpi orders": 2, "kpi avg_check": 4},
        **{
            "kpi guests": 0,
            "kpi per_guest": 0,
            "order_source Web": 10,
            "top_item Soup": 3,
        },
        **{"day 2025-01-10": 10, "day 2025-01-11": 6, "month 2025-01": 16},
        **{"payment Cash": 4, "tip Cash": 0},
    }
    assert [(row[1], row[3]) for row in rows if row[0] == "2"] == [("kpi", 0)] * 6


@pytest.mark.parametrize(
    "plan",
    [
        sales.sales_summary,
        sales.dining_option_mix,
        sales.order_source_mix,
        sales.payment_mix,
        sales.revenue_by_day,
        sales.revenue_by_month,
        sales.revenue_year_over_year,
        sales.order_listing,
        sales.search_orders,
        sales.server_performance,
        menu.top_menu_items,
    ],
)
def test_location_filter_is_pushed_down(spark, delivered, executed, plan):
    result_df = plan(spark, str(delivered.folder), location_id="7")
    assert "EqualTo(location_id,7)" in physical_plan(result_df)


def test_order_listing_supports_twelve_hour_format(spark, delivered):
    times = ["2025-03-04 13:05:09", "2025-03-05 00:10:00", "2025-03-09 02:30:00", None]
    delivered.add(ORDERS, *({"opened_at": time} for time in times))
    listing_df = sales.order_listing(spark, str(delivered.folder), twelve_hour=True)
    assert rows_of(listing_df, "line_no", "opened_text") == [
        (1, "Mar 4, 2025 01:05 PM"),
        (2, "Mar 5, 2025 12:10 AM"),
        (3, "Mar 9, 2025 02:30 AM"),
        (4, None),
    ]


def test_date_preset_is_relative_to_latest_date_per_store(deliver, report):
    for store, day in (("1", JANUARY), ("1", MARCH), ("2", JANUARY)):
        deliver(ORDERS, "", (1,), store=store, day=day)
    store_dates = report(
        sales.sales_summary, "location_id business_date", preset="past_week"
    )
    assert store_dates == [("1", MARCH), ("2", JANUARY)]


def test_timesheets_count_overlaps_across_stores_and_weeks(deliver, report):
    columns = (
        "employee_id employee_name clock_in clock_out payable_hours wage non_cash_tips"
    )
    deliver(ORDERS, "", (1,))
    deliver(
        SHIFTS,
        columns,
        (1, 7, "Test, Ann", at("08:00"), at("12:00"), "0.25", "0.01", "3"),
        (2, 7, None, at("12:00"), at("09:00", 13), "0.25", "0.01"),
        (3, 7, None, at("10:00"), at("10:00"), "2", None),
        (4, 8, None, at("08:00"), None),
        (5, None, "Test, Bo", at("08:00"), at("12:00")),
    )
    monday = date(2025, 1, 13)
    deliver(ORDERS, "", (2,), store="2", day=monday)
    deliver(
        SHIFTS,
        columns,
        (6, 7, None, at("08:59", 13), at("10:00", 13)),
        store="2",
        day=monday,
    )
    assert report(operations.employee_timesheets) == [
        (
            "7",
            date(2025, 1, 6),
            "Test, Ann",
            3,
            1,
            Decimal("2.5"),
            0,
            3,
            Decimal("0.01"),
            1,
            1,
        ),
        ("7", monday, "Test, Ann", 1, 1, 0, 0, 0, 0, 0, 1),
        ("8", date(2025, 1, 6), None, 1, 1, 0, 0, 0, 0, 1, 0),
    ]


def test_kitchen_ticket_joins_to_nearest_order_with_matching_check(deliver, report):
    deliver(
        ORDERS,
        "checks opened_at dining_option",
        (5, "7, 16,x,7.0,", at("10:00"), "Bar"),
        (4, "7", at("12:00"), "To go"),
        (3, "7", at("11:00")),
        (3, "9", None),
    )
    deliver(
        TICKETS,
        "check_number fired_at bumped_at",
        (1, "7", at("11:00"), at("11:30")),
        (2, "7", at("10:59"), None),
        (3, "16", at("22:00", 9), at("10:01")),
        (4, "16", at("22:01"), at("22:05")),
        (5, "9", at("11:00")),
        (6, None, None),
    )
    columns = "kitchen_event_id order_id dining_option order_checks wait_seconds"
    assert report(operations.kitchen_ticket_orders, columns) == [
        (1, 4, "To go", 1, -1800),
        (2, 5, "Bar", 2, None),
        (3, 5, "Bar", 2, 60),
        *((ticket_id, None, None, None, None) for ticket_id in (4, 5, 6)),
    ]


def test_monthly_close_counts_corrected_item_in_latest_month(
    spark, deliver, report, warehouse, tmp_path
):
    columns = "gross_price discount net_price tax sales_category voided tax_exempt is_deferred"
    deliver(ORDERS, "", (1,))
    deliver(
        ITEMS,
        columns,
        (1, "10", "1", "9", "0.9", "Food", None, None, "true"),
        (2, "5", None, "5", "0", None, "false", "true"),
        (3, "7", "0", "7", "0.7", "Food", "true", "true"),
        (4, "99", "0", "99", "9", "Food"),
    )
    deliver(
        PAYMENTS,
        "status total tip gratuity refund_amount refund_tip_amount",
        (1, None, "20", "2", "1", "4", None),
        (2, "CAPTURED", "10", None, None, "0", "5"),
        (3, "VOIDED", "8", "1", "1", "8", "1"),
        (4, "DENIED", "50"),
    )
    deliver(ORDERS, "", (2,), day=FEBRUARY)
    deliver(ITEMS, columns, (4, "3", "0", "3", "0", "Food"), day=FEBRUARY)
    tax = Decimal("0.9")
    january = ("1", date(2025, 1, 1), 15, 1, 14, tax, 5, 9, 7, 30, 2, 1, 4, 26, 8)
    february = ("1", date(2025, 2, 1), 3, 0, 3, *[0] * 10)
    assert report(
        operations.monthly_close, month=JANUARY, output_dir=str(tmp_path)
    ) == [january]
    categories_df = spark.read.parquet(str(tmp_path / "categories"))
    assert rows_of(categories_df, "sales_category", "net_sales", "tax") == [
        ("Food", 9, tax),
        (None, 5, 0),
    ]

    report(star_schema.fact_order_item, warehouse=warehouse)
    assert report(operations.monthly_close, warehouse=warehouse, month=FEBRUARY) == [
        february
    ]
    assert report(operations.monthly_close, warehouse=warehouse, location_id="2") == []

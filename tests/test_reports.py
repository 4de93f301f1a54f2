"""Tests for plan options and for reports on small inputs with hand-calculated results."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

import pytest

from tests.builders import JANUARY, MARCH, physical_plan, rows_of, write_export_tree
from tillhouse.plans import guests as guest_plans
from tillhouse.plans import menu as menu_plans
from tillhouse.plans import sales as sales_plans
from tillhouse.plans.chain import chain_dashboard, recent_orders
from tillhouse.plans.guests import guest_directory
from tillhouse.reports import chain, dashboards, guests, marketing, sales
from tillhouse.sources.guest_program import MESSAGES_SCHEMA
from tillhouse.sources.layouts import ITEMS, ORDERS, SHIFTS
from tillhouse.sources.report_files import ReportFolder
from tillhouse.warehouse.load import Load

# Synthetic orders: customer ID, restaurant ID, (month, day) in 2025, amount, tip percent,
# order type and item names (one character per item).
GUEST_ORDERS = [
    (1, 1, (1, 5), "40.90", 10, "Seated", "a"),
    (1, 1, (1, 6), "30.10", 20, "Seated", "b"),
    (1, 2, (3, 1), "20.00", 15, "Collect", "aa"),
    (2, 1, (3, 2), "95.00", 20, "Seated", "bcd"),
    (9, 7, (3, 3), "14.01", None, None, "ef"),
]


@pytest.fixture
def restaurants(spark):
    rows = [(1, "Quay", "1 Road"), (2, "Quay", "2 Road"), (3, "Hill", "3 Road")]
    return spark.createDataFrame(rows, ["restaurant_id", "restaurant_name", "address"])


@pytest.fixture
def profiles(spark):
    return spark.createDataFrame(
        [
            (1, "Ann", "active", 60, 1),
            (2, "Bo", "inactive", 0, 2),
            (3, "Cy", "active", 5, 1),
        ],
        [
            "customer_id",
            "first_name",
            "loyalty_status",
            "loyalty_points",
            "restaurant_id",
        ],
    ).selectExpr(
        "*", "'Test' AS last_name", "lower(first_name) || '@test.example' AS email"
    )


@pytest.fixture
def orders(spark):
    rows = [
        (
            order_id,
            guest_id,
            store_id,
            date(2025, *day),
            Decimal(amount),
            tip_pct,
            order_type,
            list(items),
        )
        for order_id, (
            guest_id,
            store_id,
            day,
            amount,
            tip_pct,
            order_type,
            items,
        ) in enumerate(GUEST_ORDERS)
    ]
    return spark.createDataFrame(
        rows,
        "guest_order_id bigint, customer_id bigint, restaurant_id bigint, order_date date,"
        " amount decimal(12,2), tip_percent int, order_type string, item_names array<string>",
    ).selectExpr("*", "1.00BD AS tip", "'Di' AS server_name")


def test_digests_for_chain_and_restaurant_without_orders(restaurants, profiles, orders):
    digests = dict(chain.digests(chain.Scopes(restaurants), profiles, orders).collect())
    assert digests["all"] == (
        '{"revenue":200.01,"orders":5,"avg_order_value":40.00,"customers":3,"loyalty_members":2,'
        '"avg_tip_percent":13.0,"top_items":"a (3), b (2), c (1), d (1), e (1)"}'
    )
    assert digests["3"] == (
        '{"revenue":0.00,"orders":0,"avg_order_value":0.00,"customers":0,"loyalty_members":0,'
        '"avg_tip_percent":0.0,"top_items":""}'
    )


def test_top_item_shares_are_relative_to_listed_items(restaurants, orders):
    top_items_df = chain.top_items(chain.Scopes(restaurants), orders).filter(
        "scope = 'all'"
    )
    assert rows_of(top_items_df, "item_rank", "share_percent") == [
        (1, 38),
        (2, 25),
        (3, 13),
        (4, 13),
        (5, 13),
    ]


def test_top_customers_hides_names_from_other_restaurants(
    restaurants, profiles, orders
):
    top_customers_df = chain.top_customers(
        chain.Scopes(restaurants, only=1), profiles, orders
    )
    assert rows_of(
        top_customers_df, "scope", "customer_rank", "full_name", "spend"
    ) == [
        ("1", 1, None, 95),
        ("1", 2, "Ann Test", 71),
    ]


def test_location_performance_groups_by_restaurant_name(restaurants, orders):
    assert rows_of(chain.location_performance(restaurants, orders)) == [
        ("Quay", 186, 4)
    ]


def test_change_percent_is_null_after_month_without_orders(restaurants, orders):
    monthly_df = chain.order_value_by_month(chain.Scopes(restaurants, only=1), orders)
    assert rows_of(monthly_df, "avg_order_value", "change_percent") == [
        (35.5, None),
        (95, None),
    ]


def test_recency_uses_thirty_day_months(profiles, orders):
    metrics_df = guests.metrics(profiles, orders, as_of=date(2025, 3, 1))
    assert rows_of(
        metrics_df, "customer_id", "orders", "days_since_last", "months_since_first"
    ) == [
        (1, 3, 0, 1),
        (2, 1, -1, -1),
        (3, 0, None, None),
    ]


@pytest.mark.parametrize(
    ("newest_first", "expected"),
    [
        (False, [(1, 40, 60), (2, 30, 20), (3, 20, -10)]),
        (True, [(1, 20, 60), (2, 30, 40), (3, 40, 10)]),
    ],
)
def test_loyalty_ledger_balance_decrements_from_current_points(
    restaurants, profiles, orders, newest_first, expected
):
    ledger_df = guests.loyalty_ledger(
        profiles, orders, restaurants, newest_first=newest_first
    )
    assert (
        rows_of(ledger_df.filter("customer_id = 1"), "entry_no", "points", "balance")
        == expected
    )


def test_net_sales_in_default_and_strict_modes(delivered):
    delivered.add(
        ORDERS,
        {"amount": "10", "discount_amount": "12", "voided": "true"},
        {"amount": "8", "guest_count": "0"},
        {"amount": "$5", "discount_amount": "1"},
    )
    orders_df = delivered.rows(ORDERS)
    assert rows_of(sales.sales_kpis(orders_df, by=())) == [(18, 6, -2, 3, 0, 2, 0)]
    assert rows_of(sales.sales_kpis(orders_df, strict=True), "avg_check") == [(-2 / 3,)]
    assert rows_of(sales.sales_kpis(orders_df.limit(0), by=())) == [(0,) * 7]


def test_day_with_only_shifts_sets_preset_end_date(spark, delivered, tmp_path):
    for day in (date(2025, 3, 2), date(2025, 3, 3)):
        delivered.add(
            ORDERS,
            {"server_name": "Ann", "amount": "5"},
            {"server_name": "Ann"},
            day=day,
        )
    delivered.add(ORDERS, {"server_name": "Bo"}, store="2", day=MARCH)
    delivered.add(SHIFTS, {}, day=MARCH)
    options = {
        "location_id": "1",
        "preset": "past_week",
        "output_dir": str(tmp_path / "report"),
    }
    servers_df = sales_plans.service_report(
        spark, str(delivered.folder), pattern="", **options
    )
    assert rows_of(servers_df) == [("1", "Ann", 5, 1, 1)]
    listing_df = spark.read.parquet(str(tmp_path / "report" / "orders"))
    assert rows_of(listing_df, "amount_text") == [("",), ("$5.00",)]


def test_briefing_omits_lines_with_missing_data(delivered):
    base_order = {"discount_amount": "0.5", "guest_count": "2"}
    delivered.add(
        ORDERS,
        base_order | {"amount": "1200", "order_source": "Web"},
        base_order | {"amount": "1", "order_source": "App"},
    )
    briefings_df = dashboards.briefings(
        delivered.rows(ORDERS), delivered.rows(ITEMS), "100%?", by=()
    )
    assert briefings_df.first().briefing.splitlines() == [
        "You asked: 100%?",
        "2 orders brought in $1,201.00, or $1,200.00 after discounts.",
        "That is $600.00 an order and $300.00 a guest.",
        "The list of channels is led by App.",
        "Most sales came through Web.",
        dashboards.ADVICE,
    ]


def test_daily_dashboard_writes_output_tables(spark, tmp_path):
    files = {
        f"1/{day}/OrderDetails.csv": "Amount,Order Source\n5,Web\n5,App\n"
        for day in ("20250110", "20250111")
    }
    files["1/20250110/ItemSelectionDetails.csv"] = (
        "Menu Item,Net Price,Qty\nSoup,2.5,2\n"
    )
    root = write_export_tree(tmp_path / "tree", files)
    output_dir = str(tmp_path / "report")
    summary_df = sales_plans.daily_dashboard(
        spark, root, day=JANUARY, output_dir=output_dir
    )
    assert rows_of(summary_df) == [
        ("1", JANUARY, 10, 10, 2, 0, 5, 0, None, "App", "Soup", None)
    ]
    mixes_df, dishes_df = (
        spark.read.parquet(f"{output_dir}/{name}") for name in ("mixes", "top_dishes")
    )
    assert rows_of(mixes_df, "mix_rank", "label", "sales") == [
        (1, "App", 5),
        (2, "Web", 5),
    ]
    assert rows_of(dishes_df, "menu_item_name", "qty_sold", "sales_text") == [
        ("Soup", 2, "$2")
    ]


def test_menu_leaders_reads_from_existing_warehouse(spark, delivered, warehouse):
    delivered.add(ORDERS, {"order_id": 1}, day=JANUARY)
    delivered.add(ORDERS, {"order_id": 2}, store="2", day=MARCH)
    items = [
        (1, 7, "Soup", "2"),
        (1, 7, "Broth", "1"),
        (1, None, "Tea", None),
        (2, 7, "Soup", "9"),
    ]
    columns = ("item_selection_id", "order_id", "menu_item_id", "menu_item_name", "qty")
    records = (
        dict(zip(columns, (n, *item), strict=True)) for n, item in enumerate(items)
    )
    delivered.add(ITEMS, *records, store="2", day=MARCH)
    Load(warehouse, delivered.exports).run()
    top_df = menu_plans.menu_leaders(
        spark, None, warehouse=warehouse, location_id="1", as_of=MARCH
    )
    assert rows_of(top_df) == [
        ("1", 1, "Soup", 3, None),
        ("1", 2, "Unknown Item", None, None),
    ]


def test_single_restaurant_report_matches_filtered_chain_report(
    spark, odd_dir, tmp_path
):
    output_dir = str(tmp_path / "report")
    restaurant_df = chain_dashboard(
        spark, odd_dir, restaurant_id=2, output_dir=output_dir
    )
    assert rows_of(restaurant_df) == rows_of(
        chain_dashboard(spark, odd_dir).filter("scope = '2'")
    )
    dated_orders_df = spark.read.parquet(f"{odd_dir}/guest_orders.parquet").filter(
        "restaurant_id = 2 AND order_date IS NOT NULL"
    )
    daily_revenue_df = spark.read.parquet(f"{output_dir}/revenue_by_date")
    assert rows_of(daily_revenue_df, "sum(revenue)") == rows_of(
        dated_orders_df, "sum(amount)"
    )
    directory_df = guest_directory(spark, odd_dir, search="", restaurant_id=2)
    assert directory_df.count() == restaurant_df.first().customers


def test_orders_include_customer_name_or_placeholder(restaurants, profiles, orders):
    enriched_df = chain.orders_with_customer(profiles, orders)
    assert rows_of(enriched_df, "guest_order_id", "customer_name")[2:] == [
        (2, "Ann Test"),
        (3, "Bo Test"),
        (4, "N/A"),
    ]
    duplicated_df = orders.union(orders.filter("guest_order_id = 3"))
    recent_df = chain.recent_orders(
        chain.Scopes(restaurants), profiles, duplicated_df, limit=3
    )
    assert rows_of(recent_df, "scope", "row_no", "guest_order_id") == [
        *[("1", 1, 3), ("1", 2, 3), ("1", 3, 1), ("2", 1, 2)],
        *[("all", 1, 4), ("all", 2, 3), ("all", 3, 3)],
    ]


def test_directory_includes_guests_without_orders(restaurants, profiles, orders):
    directory_df = guests.directory(
        profiles.selectExpr("*", "NULL AS phone"), orders, restaurants
    )
    assert rows_of(
        directory_df, "initials", "is_loyalty", "orders", "lifetime_spend"
    ) == [
        ("AT", True, 3, 91),
        ("BT", False, 1, 95),
        ("CT", True, 0, 0),
    ]


def test_activity_panel_shows_four_oldest_orders(restaurants, profiles, orders):
    duplicated_df = orders.union(orders).filter("customer_id != 2")
    history_df = guests.order_history(profiles, duplicated_df, restaurants)
    assert rows_of(history_df, "order_no", "address", "short_date", "in_activity")[
        3:
    ] == [
        (4, "1 Road", "1/6/2025", True),
        (5, "2 Road", "3/1/2025", False),
        (6, "2 Road", "3/1/2025", False),
    ]
    assert rows_of(
        guests.recent_activity(profiles, duplicated_df),
        "order_no",
        "amount_text",
        "long_date",
    ) == [
        *((n, "$40.90", "Jan 5, 2025") for n in (1, 2)),
        *((n, "$30.10", "Jan 6, 2025") for n in (3, 4)),
    ]


def test_favorite_dishes_and_channel_share_for_known_guests(profiles, orders):
    favorites_df = guests.favorite_dishes(profiles, orders, limit=2)
    assert rows_of(favorites_df) == [
        (1, 1, "a", 3),
        (1, 2, "b", 1),
        (2, 1, "b", 1),
        (2, 2, "c", 1),
    ]
    assert rows_of(guests.channel_share(profiles, orders)) == [
        (1, "Collect", 1, 33),
        (1, "Seated", 2, 67),
        (2, "Seated", 1, 100),
    ]


def test_cohort_retention_uses_calendar_months(spark, profiles):
    order_days = [(1, 1, 31), (1, 2, 1), (1, 2, 2), (2, 1, 1), (3, 2, 28), (9, 1, 1)]
    rows = [(guest_id, date(2025, month, day)) for guest_id, month, day in order_days]
    orders_df = spark.createDataFrame(
        [*rows, (3, None)], "customer_id bigint, order_date date"
    )
    assert rows_of(guests.cohort_retention(profiles, orders_df)) == [
        (date(2025, 1, 1), 0, 2, 2, 1),
        (date(2025, 1, 1), 1, 1, 2, 0.5),
        (date(2025, 2, 1), 0, 1, 1, 1),
    ]


@pytest.fixture
def messages(spark):
    rows = [
        (1, 1, "Winter", "SMS", date(2024, 12, 29), "OPENED"),
        *[(2, 1, "Spring", "Email", date(2025, 3, 1), "SENT")] * 2,
        (3, 1, "Spring", "Email", None, "opened"),
        (4, 2, "Spring", "SMS", date(2025, 3, 2), "OPENED"),
        (5, 2, "Winter", "Email", date(2025, 3, 2), "OPENED"),
    ]
    return spark.createDataFrame(rows, MESSAGES_SCHEMA)


def test_top_channel_is_ranked_by_opens_then_name(profiles, messages):
    assert rows_of(marketing.engagement(profiles, messages).drop("last_sent")) == [
        (1, "Email", 2, 0, 0, False),
        (1, "SMS", 1, 1, 1, True),
        (2, "Email", 1, 1, 1, True),
        (2, "SMS", 1, 1, 1, False),
    ]


def test_attribution_window_covers_send_date_through_day_seven(messages, orders):
    assert rows_of(marketing.attribution(messages, orders.union(orders))) == [
        ("Spring", 3, 0, 0, None),
        ("Winter", 2, 2, Decimal("135.90"), 3.5),
    ]


@pytest.mark.parametrize(
    "plan",
    [
        guest_plans.customer_metrics,
        guest_plans.customer_order_history,
        guest_plans.customer_activity,
        guest_plans.loyalty_ledger,
        guest_plans.customer_top_items,
        guest_plans.customer_channel_share,
        guest_plans.campaign_engagement,
    ],
)
def test_customer_filter_is_pushed_down(spark, odd_dir, executed, plan):
    result_df = plan(spark, odd_dir, customer_id=1)
    plan_lines = "".join([physical_plan(result_df), *executed]).splitlines()
    scans = [
        line for line in plan_lines if "FileScan" in line and "customer_id" in line
    ]
    assert scans and all("EqualTo(customer_id,1)" in scan for scan in scans)
    assert (
        rows_of(result_df)
        == rows_of(plan(spark, odd_dir).filter("customer_id = 1"))
        != []
    )


def test_recent_orders_prunes_item_names_column(spark, odd_dir, executed):
    recent_orders(spark, odd_dir)
    assert "guest_order_id" in executed[0] and "item_names" not in executed[0]


def test_single_guest_page_matches_row_in_full_report(
    spark, restaurants, profiles, orders, tmp_path, executed
):
    message_rows = [
        *[(1, 1, "Winter", "SMS", date(2024, 12, 29), "OPENED")] * 2,
        (2, 1, None, "Email", date(2025, 3, 1), "OPENED"),
        (3, 1, "Spring", "Email", date(2025, 3, 1), "SENT"),
    ]
    ReportFolder(spark, str(tmp_path)).write(
        **{
            "restaurants.parquet": restaurants,
            "guest_profiles.parquet": profiles.selectExpr(
                "* EXCEPT (loyalty_points)", "int(loyalty_points)"
            ),
            "guest_orders.parquet": orders,
            "campaign_messages.parquet": spark.createDataFrame(
                message_rows, MESSAGES_SCHEMA
            ),
        }
    )
    repeat_guest, _, guest_without_orders = rows_of(
        guest_plans.guest_pages(spark, str(tmp_path))
    )
    assert repeat_guest[:9] == (
        1,
        "Ann Test",
        "Quay",
        3,
        91,
        31,
        ["a", "b"],
        [0, 1, 2],
        -10,
    )
    assert repeat_guest[9:] == ("Email", 2 / 3, Decimal("40.90"), 7)
    assert guest_without_orders == (
        3,
        "Cy Test",
        "Quay",
        0,
        0,
        None,
        [],
        [],
        None,
        None,
        None,
        0,
        None,
    )

    executed.clear()
    page_dir = tmp_path / "page"
    guest_df = guest_plans.guest_pages(
        spark, str(tmp_path), customer_id=1, output_dir=str(page_dir)
    )
    assert rows_of(guest_df) == [repeat_guest]
    assert rows_of(spark.read.parquet(str(page_dir / "messages")), "message_id") == [
        (1,),
        (2,),
        (3,),
    ]
    scans = [
        line
        for line in "\n".join(executed).splitlines()
        if "guest_orders.parquet" in line
    ]
    assert scans and all("EqualTo(customer_id,1)" in scan for scan in scans)

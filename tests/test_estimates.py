"""Tests that sketch estimates match the exact values within their documented error bounds."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from itertools import product

from tillhouse.plans import menu, operations
from tillhouse.reports import estimates
from tillhouse.sources import open_exports
from tillhouse.sources.layouts import MODIFIERS, PAYMENTS, TICKETS


def check_card_counts(payments_df, estimates_df):
    cards = defaultdict(list)
    columns = ("location_id", "business_date", "card_type", "card_last4")
    for store, day, *card in payments_df.select(*columns).dropna().collect():
        for group in product((store, "all"), (f"{day:%Y-%m}", "all")):
            cards[group].append(tuple(card))
    rows = estimates_df.collect()
    assert sorted(row[:2] for row in rows) == sorted(cards)
    for row in rows:
        exact = len(set(cards[row[:2]]))
        assert row.payments == len(cards[row[:2]])
        assert abs(row.cards - exact) <= max(0.05 * exact, 2)


def check_percentiles(tickets_df, estimates_df):
    durations = defaultdict(list)
    columns = ("location_id", "station_name", "fired_at", "bumped_at")
    for store, station, fired_at, bumped_at in (
        tickets_df.select(*columns).dropna().collect()
    ):
        if bumped_at >= fired_at:
            for scope in (store, "all"):
                durations[scope, station].append((bumped_at - fired_at).total_seconds())
    rows = estimates_df.collect()
    assert sorted(row[:2] for row in rows) == sorted(durations)
    for row in rows:
        exact = sorted(durations[row[:2]])
        assert (row.tickets, row.max_seconds) == (len(exact), exact[-1])
        quantiles = {0.5: row.p50_seconds, 0.9: row.p90_seconds, 0.99: row.p99_seconds}
        for quantile, value in quantiles.items():
            assert value in exact
            assert bisect_left(exact, value) <= (quantile + 0.005) * len(exact)
            assert bisect_right(exact, value) >= (quantile - 0.005) * len(exact)


def check_frequent_requests(modifiers_df, estimates_df):
    names_df = (
        modifiers_df.filter("modifier_selection_id IS NULL")
        .select("modifier_name")
        .dropna()
    )
    exact = Counter(
        text for (name,) in names_df.collect() if (text := name.lower().strip(" "))
    )
    rows = estimates_df.collect()
    total = exact.total()
    assert {row.request_text for row in rows} >= {
        t for t, n in exact.items() if n >= 0.005 * total
    }
    for text, count, reported_total in rows:
        assert exact[text] >= 0.004 * total
        assert abs(count - exact[text]) <= 0.001 * total
        assert reported_total == total


def test_export_estimates_are_within_error_bounds(spark, data_dir):
    exports = open_exports(spark, data_dir)
    check_card_counts(
        exports.rows(PAYMENTS), operations.approx_distinct_cards(spark, data_dir)
    )
    check_percentiles(
        exports.rows(TICKETS), menu.approx_kitchen_percentiles(spark, data_dir)
    )
    check_frequent_requests(
        exports.rows(MODIFIERS), menu.approx_frequent_requests(spark, data_dir)
    )


def test_error_bounds_hold_when_input_exceeds_sketch_capacity(spark):
    df = spark.range(200_000, numPartitions=8).selectExpr(
        "CAST(id % 2 AS string) AS location_id",
        "date_add(DATE '2025-01-01', INT(id % 59)) AS business_date",
        "CAST(id % 9 AS string) AS card_type",
        "CAST(id % 9973 AS string) AS card_last4",
        "'Grill' AS station_name",
        "TIMESTAMP_NTZ '2025-03-09 01:00:00' AS fired_at",
        "timestampadd(SECOND, id * id % 99991 - 50, fired_at) AS bumped_at",
        "CAST(NULL AS bigint) AS modifier_selection_id",
        # Request n occurs 10n + 5 times, so counts span the threshold; other values occur once.
        "IF(id < 72000, concat(' Request ', INT(sqrt(id / 5))), STRING(id)) AS modifier_name",
    )
    check_card_counts(df, estimates.distinct_cards(df))
    check_percentiles(df, estimates.ticket_percentiles(df))
    check_frequent_requests(df, estimates.frequent_requests(df))
    check_frequent_requests(df, estimates.frequent_requests(df.repartition(8)))

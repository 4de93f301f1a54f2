"""Compare the generic operators with brute-force results on synthetic data with skewed keys."""

from __future__ import annotations

from collections import Counter
from datetime import date, timedelta
from itertools import combinations, pairwise
from random import Random

import pytest

from tests.builders import physical_plan, rows_of
from tillhouse.operators import cooccurrence, filters, joins
from tillhouse.operators.components import connected_components
from tillhouse.operators.grouping import aggregate, top_per_group
from tillhouse.operators.intervals import (
    count_overlaps,
    join_covering_interval,
    join_nearest,
    split_by_hour,
)
from tillhouse.operators.joins import flag_matches, skew_join
from tillhouse.operators.running import add_running_totals
from tillhouse.operators.store_days import StoreDays
from tillhouse.scratch import checkpoint

NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skew_join_matches_standard_join(spark, how):
    df = spark.createDataFrame(
        [(1, "a", 1), (1, None, 2), (2, "a", 3)], "x int, y string, v int"
    )
    lookup_df = spark.createDataFrame(
        [(1, "a", 7), (1, "a", 8), (1, None, 9)], "x int, y string, w int"
    )
    assert rows_of(skew_join(df, lookup_df, ["x", "y"], how)) == rows_of(
        df.join(lookup_df, ["x", "y"], how)
    )
    flagged_df = flag_matches(df, lookup_df, ["x", "y"], "known")
    assert rows_of(flagged_df, "v", "known") == [(1, True), (2, False), (3, False)]


def test_skew_join_splits_skewed_partition_when_between_aggregations(spark, configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "64",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "50k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "50k",
        }
    )
    skewed_df = spark.range(300_000, numPartitions=8).selectExpr(
        "IF(id % 3 = 0, 0, id % 999) AS k", "id"
    )
    joined_df = skew_join(skewed_df, aggregate(skewed_df, ["k"], n="count(*)"), ["k"])
    result_df = aggregate(joined_df, ["k"], weight="sum(id * n)")
    result_df.collect()
    assert "skew=true" in physical_plan(result_df)


def test_lookup_is_broadcast_only_within_size_threshold(spark, configure, monkeypatch):
    configure({"spark.sql.autoBroadcastJoinThreshold": "1"})
    df = spark.range(1000)
    lookup_df = checkpoint(
        spark.range(10).selectExpr("id", "array(repeat('x', 1000)) AS notes")
    )

    def is_broadcast():
        joined_df = skew_join(df, joins.broadcast_if_small(lookup_df), ["id"])
        assert joined_df.count() == 10
        return "BroadcastHashJoin" in physical_plan(joined_df)

    assert is_broadcast()
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 5000)
    assert not is_broadcast()


def test_packed_store_days_match_list_membership(spark):
    rng = Random(6)
    all_days = [
        (store, date(1969, 9, 1) + timedelta(n))
        for store in ("1", "2")
        for n in range(300)
    ]
    sampled_days = sorted(rng.sample(all_days[:400], 200))
    schema = "location_id string, business_date date"
    store_days = StoreDays(spark.createDataFrame(sampled_days * 2, schema))
    df = spark.createDataFrame(all_days, schema)
    assert rows_of(store_days.unpack()) == rows_of(store_days.keep(df)) == sampled_days
    assert rows_of(store_days.flag(df, "known")) == [
        (*day, day in sampled_days) for day in all_days
    ]


def test_top_per_group_applies_partial_limit_before_shuffle(spark):
    top_df = top_per_group(
        spark.range(100).selectExpr("id % 2 AS k", "id"), ["k"], ["id"], 2, "place"
    )
    assert rows_of(top_df) == [(0, 0, 1), (0, 2, 2), (1, 1, 1), (1, 3, 2)]
    assert "row_number(), 2, Partial" in physical_plan(top_df)


def test_running_totals_accumulate_across_partitions(spark, configure):
    configure(NO_COALESCE_CONF)
    rng = Random(1)
    days = [None, *range(9)]
    data = [
        (rng.choice(["hot", "hot", None, f"k{n % 40}"]), rng.choice(days), n, n % 7)
        for n in range(600)
    ]
    data += [("hot", 3, 1000, 5)] * 300 + [("hot", 4, 1001, None)]
    df = spark.createDataFrame(
        rng.sample(data, len(data)), "k string, day int, id int, v int"
    )

    expected, counts, sums = [], Counter(), Counter()
    for key, day, row_id, value in sorted(
        data, key=lambda row: (row[1] is None, row[1], row[2])
    ):
        counts[key] += 1
        sums[key] += value or 0
        expected.append((key, day, row_id, value, counts[key], sums[key]))
    result_df = add_running_totals(df, ["k"], ["day", "id"], place="1", so_far="v")
    assert Counter(rows_of(result_df)) == Counter(expected)


@pytest.mark.parametrize("chunk_size", [1, 1_000_000])
def test_connected_components_handles_long_chains_and_hubs(
    spark, configure, chunk_size
):
    configure(NO_COALESCE_CONF | {"spark.sql.execution.arrow.maxRecordsPerBatch": "2"})
    rng = Random(2)
    nodes = [2**62 + n for n in rng.sample(range(5000), 700)]
    edges = list(pairwise(nodes[:200])) + [
        (nodes[200], node) for node in nodes[200:400]
    ]
    edges += [tuple(rng.choices(nodes[400:], k=2)) for _ in range(150)]

    components = {node: {node} for node in nodes}
    for left, right in edges:
        merged = components[left] | components[right]
        components.update(dict.fromkeys(merged, merged))
    expected = sorted(
        (node, min(component))
        for node, component in components.items()
        if node != min(component)
    )
    edges_df = spark.createDataFrame([*edges, (None, 1)], "a bigint, b bigint")
    assert rows_of(connected_components(edges_df, chunk_size)) == expected


def make_basket_items(spark, baskets):
    rows = [
        (basket_id, item) for basket_id, basket in enumerate(baskets) for item in basket
    ]
    return spark.createDataFrame(rows, "basket bigint, item bigint")


@pytest.mark.parametrize(("min_baskets", "tile_size"), [(1, 4), (5, 4), (5, 256)])
def test_frequent_pair_counts_are_exact_with_large_baskets(
    spark, min_baskets, tile_size
):
    rng = Random(3)
    baskets = [rng.sample(range(15), rng.randint(1, 4)) for _ in range(150)]
    baskets += [rng.sample(range(60), 45) for _ in range(7)]
    item_counts = Counter(item for basket in baskets for item in basket)
    pair_counts = Counter(
        pair for basket in baskets for pair in combinations(sorted(basket), 2)
    )
    pairs_df = cooccurrence.find_frequent_pairs(
        make_basket_items(spark, baskets), min_baskets, tile_size
    )
    assert rows_of(pairs_df) == sorted(
        (a, b, count, item_counts[a], item_counts[b])
        for (a, b), count in pair_counts.items()
        if count >= min_baskets
    )


def test_finds_frequent_itemsets_of_any_size(spark):
    rng = Random(4)
    baskets = [sorted(rng.sample(range(9), rng.randint(1, 7))) for _ in range(60)]
    itemset_counts = Counter(
        subset
        for basket in baskets
        for size in range(2, 8)
        for subset in combinations(basket, size)
    )
    itemsets_df = cooccurrence.find_frequent_itemsets(
        make_basket_items(spark, baskets), 7
    )
    assert rows_of(itemsets_df) == sorted(
        (list(items), n) for items, n in itemset_counts.items() if n >= 7
    )
    assert (
        cooccurrence.find_frequent_itemsets(
            make_basket_items(spark, baskets), 61
        ).count()
        == 0
    )


def test_frequent_itemsets_handle_basket_containing_every_item(spark):
    baskets = [[n, n + 1] for n in range(0, 3000, 2)] * 4 + [list(range(3000))]
    itemsets_df = cooccurrence.find_frequent_itemsets(
        make_basket_items(spark, baskets), 5
    )
    assert rows_of(itemsets_df) == [([n, n + 1], 5) for n in range(0, 3000, 2)]


def test_intervals_are_split_at_hour_boundaries(spark):
    intervals_df = spark.createDataFrame(
        [(-10, 7200), (50, 50), (90, 10)], "starts bigint, ends bigint"
    )
    assert rows_of(split_by_hour(intervals_df)) == [
        (-1, -10, 0),
        (0, 0, 3600),
        (1, 3600, 7200),
    ]


def test_joins_each_point_to_preferred_covering_interval(spark):
    rng = Random(5)
    starts = [rng.randrange(0, 40_000, 600) for _ in range(60)]
    intervals = [
        (n % 2, n, start, start + rng.randrange(-600, 5000, 600))
        for n, start in enumerate(starts)
    ]
    intervals.append((0, 99, 30_000, 250_000_000_000))
    points = [(key, second) for key in range(3) for second in range(0, 50_000, 300)]
    expected = [
        (key, second, min(covering_ids))
        for key, second in points
        if (
            covering_ids := [
                n
                for k, n, start, end in intervals
                if k == key and start <= second < end
            ]
        )
    ]
    joined_df = join_covering_interval(
        spark.createDataFrame(points, "k int, second bigint"),
        spark.createDataFrame(
            [*intervals, (1, -1, 0, None)], "k int, id int, starts bigint, ends bigint"
        ),
        ["k"],
        prefer=["id"],
    )
    assert rows_of(joined_df, "k", "second", "id") == expected


def test_lookback_covers_at_least_one_day_and_has_no_upper_bound(spark):
    dates_df = spark.createDataFrame(
        [(date(2025, 1, n),) for n in (8, 9, 30)], "business_date date"
    )
    filtered_df = filters.filter_lookback(dates_df, date(2025, 1, 10), 0)
    assert rows_of(filtered_df, "day(business_date)") == [(9,), (30,)]


@pytest.mark.parametrize(
    ("pattern", "count"), [("", 3), ("^ÉM", 1), ("nan|null", 0), (r"o'\w+$", 1)]
)
def test_order_search(spark, pattern, count):
    orders_df = spark.createDataFrame(
        [("émile", None, None), (None, None, "Mo's"), (None, None, None)],
        "server_name string, dining_option string, order_source string",
    )
    assert filters.search_orders(orders_df, pattern).count() == count


def test_customer_search_matches_literal_text(spark):
    profiles_df = spark.createDataFrame(
        [(1, "Ann", "Test", None, "00x1"), (2, None, None, "a.c@test.example", None)],
        "customer_id int, first_name string, last_name string, email string, phone string",
    )
    matches_df = filters.search_customers(profiles_df, ["", "N T", "a.", "X1", "x1"])
    assert rows_of(matches_df, "search_text", "customer_id") == [
        ("", 1),
        ("", 2),
        ("N T", 1),
        ("a.", 2),
        ("x1", 1),
    ]


def test_overlap_counts_match_pairwise_comparison(spark, configure):
    configure(NO_COALESCE_CONF)
    rng = Random(11)
    intervals = [
        (n, rng.choice("aaab"), start, start + rng.randint(-1, 6))
        for n, start in enumerate(rng.choices(range(300), k=400))
    ]
    valid_intervals = [interval for interval in intervals if interval[2] < interval[3]]
    expected = [
        (
            n,
            sum(
                key == other_key and start < b and a < end
                for _, other_key, a, b in valid_intervals
            )
            - 1,
        )
        for n, key, start, end in valid_intervals
    ]
    intervals_df = spark.createDataFrame(intervals, ["n", "who", "starts", "ends"])
    assert rows_of(count_overlaps(intervals_df, "n", ["who"])) == expected


def test_join_nearest_matches_events_across_time_bucket_boundaries(spark):
    rng = Random(12)
    seconds = [None, *range(-200, 200)]
    points, events = (
        [(n, rng.choice([*"aaab", None]), rng.choice(seconds)) for n in range(size)]
        for size in (900, 150)
    )

    def find_nearest_event(key, second):
        candidates = [
            (abs(event_second - second), n)
            for n, event_key, event_second in events
            if None not in (key, second, event_second)
            and key == event_key
            and abs(event_second - second) <= 3
        ]
        return min(candidates)[1] if candidates else None

    joined_df = join_nearest(
        spark.createDataFrame(points, "moment int, who string, second bigint"),
        spark.createDataFrame(events, "found int, who string, second bigint"),
        ["who"],
        within=3,
        tie="found",
    )
    assert rows_of(joined_df, "moment", "found") == [
        (n, find_nearest_event(*rest)) for n, *rest in points
    ]

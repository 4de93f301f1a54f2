"""Evaluate the models on held-out data and check for data leakage."""

from __future__ import annotations

import sys
from collections import Counter, defaultdict
from datetime import date, timedelta
from decimal import Decimal
from types import SimpleNamespace

import numpy as np
import pytest
from pyspark.sql.functions import col

from tests.builders import rows_of
from tillhouse.models import forecast, guests, recommend
from tillhouse.plans import chain, predictions
from tillhouse.plans.periods import AS_OF, QUARTER_START
from tillhouse.sources.guest_program import GuestProgram


@pytest.fixture(params=["sf0.01", "sf0.1"])
def realistic_dir(request, data_root) -> str:
    return str(data_root / request.param)


def dated_orders(spark, data_dir):
    """Return deduplicated orders with a non-null date for each guest with a profile."""
    program = GuestProgram(spark, data_dir)
    profile_ids = {row.customer_id for row in program.profiles.collect()}
    orders_by_guest = defaultdict(list)
    for order in {row.guest_order_id: row for row in program.orders.collect()}.values():
        if order.customer_id in profile_ids and order.order_date:
            orders_by_guest[order.customer_id].append(order)
    return orders_by_guest


def test_segments_have_low_within_cluster_variance(spark, realistic_dir):
    segments_pdf = predictions.customer_segments(spark, realistic_dir).toPandas()
    spend = segments_pdf.spend.astype(float).clip(lower=0)
    features = np.column_stack(
        [segments_pdf.recency_days, np.log1p(segments_pdf.orders), np.log1p(spend)]
    )
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    assert set(segments_pdf.segment) == {0, 1, 2, 3}
    centroids = np.array(
        [features[segments_pdf.segment == segment].mean(axis=0) for segment in range(4)]
    )
    sq_distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert (sq_distances.argmin(axis=1) == segments_pdf.segment).mean() >= 0.97
    assert (
        sq_distances[np.arange(len(segments_pdf)), segments_pdf.segment].sum()
        <= 0.5 * (features**2).sum()
    )


def test_segments_report_rfm_features_and_are_independent_of_partitioning(
    spark, odd_dir, configure
):
    actual = rows_of(predictions.customer_segments(spark, odd_dir))
    assert [row[:4] for row in actual] == sorted(
        (
            guest,
            (AS_OF - max(order.order_date for order in orders)).days,
            len(orders),
            sum(order.amount or 0 for order in orders),
        )
        for guest, orders in dated_orders(spark, odd_dir).items()
    )
    configure(
        {"spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": "3"}
    )
    program = GuestProgram(spark, odd_dir)
    assert (
        rows_of(
            guests.segment_guests(
                program.profiles, program.orders.repartition(5), AS_OF
            )
        )
        == actual
    )
    single_guest_df = guests.segment_guests(
        program.profiles.where("customer_id = 1"), program.orders, AS_OF
    )
    assert rows_of(single_guest_df, "segment") == [(0,)]


def area_under_curve(scores, labels):
    num_positives = labels.sum()
    u_statistic = scores.rank()[labels].sum() - num_positives * (num_positives + 1) / 2
    return u_statistic / (num_positives * (~labels).sum())


def test_return_prediction_meets_auc_and_brier_score_thresholds(spark, realistic_dir):
    scored_pdf = predictions.customer_return_prediction(spark, realistic_dir).toPandas()
    recency_auc = area_under_curve(-scored_pdf.recency_days, scored_pdf.returned)
    assert (
        area_under_curve(scored_pdf.probability, scored_pdf.returned)
        >= recency_auc - 0.03
    )
    assert (
        (scored_pdf.probability - scored_pdf.returned) ** 2
    ).mean() < scored_pdf.returned.var(ddof=0)


def test_return_prediction_has_no_leakage_from_future_orders(spark, data_dir):
    actual = rows_of(predictions.customer_return_prediction(spark, data_dir))
    expected = []
    for guest, orders in dated_orders(spark, data_dir).items():
        order_ages = [(QUARTER_START - order.order_date).days for order in orders]
        if prior_ages := [age for age in order_ages if age > 0]:
            expected.append(
                (
                    guest,
                    len(prior_ages),
                    min(prior_ages),
                    any(-90 < age <= 0 for age in order_ages),
                )
            )
    assert [row[:4] for row in actual] == sorted(expected)

    program = GuestProgram(spark, data_dir)
    history_df = program.orders.where(col("order_date") < QUARTER_START)
    history_only_rows = rows_of(
        guests.predict_return_probabilities(program.profiles, history_df, QUARTER_START)
    )
    assert [row[4] for row in history_only_rows] == pytest.approx(
        [row[4] for row in actual], abs=1e-9
    )


def test_forecast_outperforms_previous_week_baseline(spark, realistic_dir):
    forecast_df = predictions.daily_sales_forecast(spark, realistic_dir)
    errors = forecast_df.selectExpr(
        "sum(abs(forecast - actual))", "sum(abs(baseline - actual))"
    ).first()
    assert errors[0] < errors[1]


def test_forecast_learns_weekly_seasonality_and_handles_edge_case_stores(spark):
    monday = date(2025, 3, 17)
    history_dates = [monday - timedelta(days=days_ago) for days_ago in range(1, 351)]
    orders = [
        ("regular", day, Decimal(400 if day.weekday() == 5 else 100))
        for day in history_dates
    ]
    orders += [("regular", monday, Decimal(9999)), ("opens later", monday, Decimal(5))]
    orders += [
        ("refunds", history_dates[0], Decimal(-5)),
        ("ancient", date(1600, 1, 1), None),
    ]
    orders_df = spark.createDataFrame(
        orders, "location_id string, business_date date, amount decimal"
    )
    forecast_rows = rows_of(forecast.daily_sales(orders_df, monday, days=7))
    assert [row[0] for row in forecast_rows] == ["ancient"] * 7 + ["refunds"] * 7 + [
        "regular"
    ] * 7
    assert [row[2:] for row in forecast_rows[:14]] == [(0, 0, None)] * 7 + [
        (0, -5, None)
    ] * 7
    expected_sales = [100, 100, 100, 100, 100, 400, 100]
    assert [row[2] for row in forecast_rows[14:]] == pytest.approx(
        expected_sales, rel=0.02
    )
    assert [row[3] for row in forecast_rows[14:]] == expected_sales
    assert [row[4] for row in forecast_rows[14:]] == [9999, *[None] * 6]


def split_dishes_by_date(spark, data_dir):
    train = defaultdict(set)
    holdout = defaultdict(set)
    for guest, orders in dated_orders(spark, data_dir).items():
        for order in orders:
            for name in set(order.item_names or []) - {None}:
                (train if order.order_date < QUARTER_START else holdout)[guest].add(
                    name
                )
    return train, holdout


def get_validated_recommendations(spark, data_dir, train):
    """Return each guest's recommendations, asserting they are complete, unseen and ranked by score."""
    rows_by_guest = defaultdict(list)
    for guest, *entry in rows_of(
        predictions.customer_item_recommendations(spark, data_dir)
    ):
        rows_by_guest[guest].append(entry)
    assert rows_by_guest.keys() <= train.keys()
    menu = set().union(*train.values())
    recommendations = {
        guest: {name for _, name, _ in rows_by_guest[guest]} for guest in train
    }
    for guest, seen in train.items():
        assert recommendations[guest] <= menu - seen
        assert len(recommendations[guest]) == min(5, len(menu - seen))
        assert [rank for rank, _, _ in rows_by_guest[guest]] == list(
            range(1, len(recommendations[guest]) + 1)
        )
        assert rows_by_guest[guest] == sorted(
            rows_by_guest[guest], key=lambda entry: -entry[2]
        )
    return recommendations


def test_recommendations_outperform_popularity_baseline(spark, realistic_dir):
    train, holdout = split_dishes_by_date(spark, realistic_dir)
    guest_counts = Counter(name for seen in train.values() for name in seen)
    ranking = sorted(guest_counts, key=lambda name: (-guest_counts[name], name))
    baseline = {
        guest: [n for n in ranking if n not in seen][:5]
        for guest, seen in train.items()
    }

    def count_hits(recommendations):
        return sum(
            not holdout[guest].isdisjoint(names)
            for guest, names in recommendations.items()
        )

    assert count_hits(
        get_validated_recommendations(spark, realistic_dir, train)
    ) > 1.1 * count_hits(baseline)


def test_recommendations_handle_too_few_candidate_items(spark, odd_dir):
    train, _ = split_dishes_by_date(spark, odd_dir)
    assert (
        min(map(len, get_validated_recommendations(spark, odd_dir, train).values())) < 5
    )
    single_item_df = spark.createDataFrame(
        [(1, ["Soup"]), (2, ["Soup"])], ["customer_id", "item_names"]
    )
    assert (
        recommend.recommend_dishes(
            single_item_df.select("customer_id"), single_item_df
        ).count()
        == 0
    )


def test_llm_processes_every_prompt_and_isolates_failures(spark, odd_dir, monkeypatch):
    # Stub model that returns synthetic responses.
    def connect():
        def complete(prompt):
            if prompt.endswith("Why?"):
                raise TimeoutError("no reply")
            return f"read {len(prompt)} characters"

        return complete

    monkeypatch.setitem(sys.modules, "made_up_model", SimpleNamespace(connect=connect))
    answers_df = chain.business_question_answers(
        spark,
        odd_dir,
        model="made_up_model:connect",
        restaurant_id=1,
        questions=["How?", "Why?"],
    )
    success_row, error_row = answers_df.orderBy("question").collect()
    assert 'restaurant 1: {"revenue":' in success_row.prompt
    assert (success_row.answer, success_row.error) == (
        f"read {len(success_row.prompt)} characters",
        None,
    )
    assert (error_row.answer, error_row.error) == (None, "TimeoutError: no reply")

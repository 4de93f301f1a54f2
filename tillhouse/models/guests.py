"""Guest models based on order recency, frequency and monetary value (RFM)."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

from tillhouse.functions.literals import date_literal
from tillhouse.functions.measures import sum_money
from tillhouse.models.clustering import assign_clusters
from tillhouse.operators.grouping import aggregate
from tillhouse.scratch import checkpoint


def _get_distinct_dated_orders(orders: DataFrame) -> DataFrame:
    columns = ["guest_order_id", "customer_id", "order_date", "amount"]
    return (
        orders.dropna(subset=["customer_id", "order_date"]).select(columns).distinct()
    )


def _with_features(df: DataFrame, features: list[str]) -> DataFrame:
    values = ", ".join(f"CAST({feature} AS double)" for feature in features)
    return df.withColumn("features", array_to_vector(expr(f"array({values})")))


def segment_guests(
    profiles: DataFrame, orders: DataFrame, as_of: date, num_segments: int = 4
) -> DataFrame:
    """Segment guests by k-means on their standardized recency, log frequency and log spend."""
    rfm = aggregate(
        _get_distinct_dated_orders(orders),
        ["customer_id"],
        recency_days=f"datediff({date_literal(as_of)}, max(order_date))",
        orders="count(*)",
        spend=sum_money("amount"),
    )
    guests = checkpoint(rfm.join(profiles, "customer_id", "left_semi"))

    features = ["recency_days", "ln(1 + orders)", "ln(1 + greatest(spend, 0))"]
    stats = aggregate(
        guests,
        [],
        means=f"array({', '.join(f'round(avg({feature}), 9)' for feature in features)})",
        spreads=f"array({', '.join(f'round(stddev_pop({feature}), 9)' for feature in features)})",
    ).first()
    scaled_features = [
        f"({feature} - ({mean}D)) / {stddev}D" if stddev else "0"
        for feature, mean, stddev in zip(
            features, stats.means, stats.spreads, strict=True
        )
    ]
    features_df = _with_features(guests, scaled_features)
    return assign_clusters(
        features_df, "customer_id", groups=num_segments, label="segment", starts=3
    )


def predict_return_probabilities(
    profiles: DataFrame, orders: DataFrame, cutoff: date, horizon_days: int = 90
) -> DataFrame:
    """Predict the probability that each guest who ordered before `cutoff` reorders in the horizon.

    A logistic regression is trained on a snapshot from one horizon earlier, whose labels are known
    by the cutoff. Later orders only populate `returned`, which can be used for evaluation.
    """
    train_date = date_literal(cutoff - timedelta(days=horizon_days))
    scoring_date = date_literal(cutoff)
    orders_with_age = (
        _get_distinct_dated_orders(orders)
        .selectExpr("*", f"explode(array({train_date}, {scoring_date})) AS asked_on")
        .selectExpr("*", "datediff(asked_on, order_date) AS age")
    )
    snapshots = aggregate(
        orders_with_age,
        ["customer_id", "asked_on"],
        prior_orders="count_if(age > 0)",
        recent_orders=f"count_if(age BETWEEN 1 AND {horizon_days})",
        recency_days="min(IF(age > 0, age, NULL))",
        tenure_days="max(age)",
        returned=f"bool_or(age <= 0 AND -age < {horizon_days})",
    ).filter("prior_orders > 0")
    features = [
        "ln(prior_orders)",
        "ln(1 + recent_orders)",
        "ln(tenure_days)",
        "sqrt(recency_days)",
        # Time since the last order, relative to the guest's average interval between orders.
        "ln(1 + prior_orders * recency_days / tenure_days)",
    ]
    features_df = _with_features(
        checkpoint(snapshots.join(profiles, "customer_id", "left_semi")), features
    )
    train_df = features_df.filter(f"asked_on = {train_date}").selectExpr(
        "features", "INT(returned) AS label"
    )
    scoring_df = features_df.filter(f"asked_on = {scoring_date}")

    num_examples, num_returned = train_df.selectExpr(
        "count(*)", "count_if(label = 1)"
    ).first()
    if 0 < num_returned < num_examples:
        # A unit-variance prior on the weights regularizes small samples and fades on large ones.
        model = LogisticRegression(regParam=1 / num_examples).fit(train_df)
        scored = model.transform(scoring_df).withColumn(
            "probability", vector_to_array(col("probability"))[1]
        )
    else:
        scored = scoring_df.withColumn(
            "probability", lit((num_returned + 1) / (num_examples + 2))
        )
    return scored.select(
        "customer_id", "prior_orders", "recency_days", "returned", "probability"
    )

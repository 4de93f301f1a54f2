"""K-means clustering that is deterministic regardless of input partitioning."""

from __future__ import annotations

import math
from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.sql import DataFrame

from tillhouse.concurrency import run_concurrently
from tillhouse.scratch import checkpoint

ROWS_PER_TASK = 100_000
MIN_TASKS = 8


def assign_clusters(
    df: DataFrame,
    key: str,
    *,
    groups: int,
    label: str,
    distance: str = "euclidean",
    starts: int = 1,
    iterations: int = 100,
) -> DataFrame:
    """Assign each row a cluster based on its `features`, using the lowest-cost of `starts` runs.

    Initial centroids are sampled per partition, so the rows are first repartitioned and sorted into
    a layout that depends only on their unique `key` and the row count.
    """
    variation_expr = "min(xxhash64(features)) < max(xxhash64(features))"
    num_rows, has_distinct_features = df.selectExpr("count(*)", variation_expr).first()
    if not has_distinct_features:
        return df.selectExpr("*", f"0 AS {label}").drop("features")
    num_partitions = max(math.ceil(num_rows / ROWS_PER_TASK), MIN_TASKS)
    partitioned = checkpoint(
        df.repartition(num_partitions, key).sortWithinPartitions(key)
    )
    estimators = {
        seed: KMeans(
            k=groups,
            seed=seed,
            maxIter=iterations,
            distanceMeasure=distance,
            predictionCol=label,
        )
        for seed in range(starts)
    }
    fit_jobs = {
        seed: partial(estimator.fit, partitioned)
        for seed, estimator in estimators.items()
    }
    models = run_concurrently(df.sparkSession, fit_jobs).values()
    # Round costs to ignore differences caused by summation order. Ties go to the first run.
    best_model = min(
        models, key=lambda model: round(model.summary.trainingCost / num_rows, 9)
    )
    return best_model.transform(partitioned).drop("features")

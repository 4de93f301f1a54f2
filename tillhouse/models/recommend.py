"""Recommend dishes based on the orders of guests with similar tastes.

Guests are clustered by the dishes they order, and the full menu is ranked per cluster. For a guest
who has ordered n dishes, the cluster's top n + k contain k new ones, so the cost scales with the
order history rather than the cross product of guests and dishes.
"""

from __future__ import annotations

from pyspark.ml.feature import IDF, ElementwiseProduct, HashingTF
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tillhouse.models.clustering import assign_clusters
from tillhouse.operators.grouping import aggregate, top_per_group
from tillhouse.operators.joins import skew_join
from tillhouse.operators.running import add_running_totals
from tillhouse.reports.chain import explode_order_items
from tillhouse.scratch import checkpoint

# Dishes are hashed into this many features, which bounds the size of a guest's vector.
NUM_FEATURES = 4096
# Weight of the chain-wide dish popularity prior, in equivalent cluster members.
CHAIN_PRIOR_WEIGHT = 10


def _cluster_by_taste(guest_dishes: DataFrame, num_clusters: int) -> DataFrame:
    """Return each guest's `taste` cluster and count of `dishes`, weighting rare dishes higher."""
    terms = f"collect_set(pmod(hash(item_name), {NUM_FEATURES}))"
    guests = checkpoint(
        aggregate(guest_dishes, ["customer_id"], dishes="count(*)", terms=terms)
    )
    if guests.isEmpty():
        return guests.selectExpr("customer_id", "dishes", "0 AS taste")
    hashing_tf = HashingTF(
        numFeatures=NUM_FEATURES, binary=True, inputCol="terms", outputCol="marks"
    )
    guests = hashing_tf.transform(guests).drop("terms")
    idf = IDF(inputCol="marks").fit(guests).idf.toArray()
    # A dish that everyone orders has zero IDF, so add an offset to avoid zero vectors.
    scaler = ElementwiseProduct(
        scalingVec=[weight + 0.5 for weight in idf],
        inputCol="marks",
        outputCol="features",
    )
    features_df = scaler.transform(guests).drop("marks")
    return assign_clusters(
        features_df,
        "customer_id",
        groups=num_clusters,
        label="taste",
        distance="cosine",
        iterations=15,
    )


def _rank_dishes_by_cluster(guest_dishes: DataFrame, guests: DataFrame) -> DataFrame:
    """Rank every dish per cluster (`place`) by the smoothed share of members who ordered it."""
    cluster_sizes = dict(
        aggregate(guests, ["taste"], members="count(*)").collect()
    ) or {0: 1}
    popularity = f"count(*) / {sum(cluster_sizes.values())}"
    score_entries = ", ".join(
        f"{cluster_id}, (count_if(taste = {cluster_id}) + {CHAIN_PRIOR_WEIGHT} * {popularity})"
        f" / {size + CHAIN_PRIOR_WEIGHT}"
        for cluster_id, size in cluster_sizes.items()
    )
    dishes = aggregate(
        skew_join(guest_dishes, guests, ["customer_id"]),
        ["item_name"],
        scores=f"map({score_entries})",
    )
    scored = dishes.selectExpr("item_name", "explode(scores) AS (taste, score)")
    return add_running_totals(
        scored.withColumn("descending", -col("score")),
        ["taste"],
        ["descending", "item_name"],
        place="1",
    )


def recommend_dishes(
    profiles: DataFrame, orders: DataFrame, *, limit: int = 5, num_clusters: int = 12
) -> DataFrame:
    """For each guest with a dish in `orders`, return the top `limit` not yet in their orders."""
    guest_dishes = (
        explode_order_items(orders).select("customer_id", "item_name").distinct()
    )
    guest_dishes = checkpoint(
        skew_join(guest_dishes, profiles, ["customer_id"], "left_semi")
    )
    guests = checkpoint(_cluster_by_taste(guest_dishes, num_clusters))

    ranks = guests.selectExpr(
        "*", f"explode(sequence(1, dishes + {int(limit)})) AS place"
    )
    candidates = skew_join(
        ranks, _rank_dishes_by_cluster(guest_dishes, guests), ["taste", "place"]
    )
    new_dishes = candidates.join(
        guest_dishes, ["customer_id", "item_name"], "left_anti"
    )
    recommendations = top_per_group(
        new_dishes, ["customer_id"], ["place"], limit, "item_rank"
    )
    return recommendations.select("customer_id", "item_rank", "item_name", "score")

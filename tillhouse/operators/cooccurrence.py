"""Exact item co-occurrence counts for market basket analysis.

Both operators take `basket_items`, a checkpointed DataFrame of distinct (`basket`, `item`) ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from tillhouse.operators.grouping import aggregate, union_all
from tillhouse.operators.joins import broadcast_if_small, skew_join
from tillhouse.scratch import checkpoint

# Approximate number of items per tile (the part of a basket stored in one row).
TILE_SIZE = 256


def _slice_after(array_expr: str) -> str:
    """Build SQL for the array elements after the zero-based index in the `place` column."""
    return f"slice({array_expr}, place + 2, size({array_expr}))"


def _filter_frequent(item_counts: DataFrame, min_baskets: int) -> DataFrame:
    return broadcast_if_small(
        checkpoint(item_counts.filter(f"baskets >= {min_baskets}"))
    )


def _count_in_tiles(
    basket_items: DataFrame, basket_sizes: DataFrame, tile_size: int
) -> DataFrame:
    """Count item pairs using bounded-size tiles to distribute large baskets across tasks."""
    large_baskets = basket_sizes.filter(f"size > {tile_size}").selectExpr(
        "basket", f"ceil(size / {tile_size}) AS tiles"
    )
    tiles = aggregate(
        skew_join(
            basket_items,
            broadcast_if_small(checkpoint(large_baskets)),
            ["basket"],
            "left",
        ),
        ["basket", "tiles", "pmod(xxhash64(item), tiles) AS tile"],
        items="sort_array(collect_list(item))",
    )
    same_tile_pairs = tiles.selectExpr(
        "items", "posexplode(items) AS (place, one)"
    ).selectExpr("one", f"explode({_slice_after('items')}) AS other")
    # Replicate tiles and partition by tile pair so no task processes an entire large basket.
    join_keys = ["basket", "tile", "other_tile"]
    replicated = tiles.filter("tile IS NOT NULL").selectExpr(
        "basket", "tile", "explode(sequence(0, tiles - 1)) AS other_tile", "items"
    )
    left, right = (
        side.filter("tile < other_tile").repartition(*join_keys)
        for side in (
            replicated,
            replicated.toDF("basket", "other_tile", "tile", "other_items"),
        )
    )
    cross_tile_pairs = (
        left.join(right, join_keys)
        .selectExpr("explode(items) AS one", "other_items")
        .selectExpr("one", "explode(other_items) AS other")
    )
    pair_keys = ["least(one, other) AS item_a", "greatest(one, other) AS item_b"]
    return aggregate(
        same_tile_pairs.union(cross_tile_pairs), pair_keys, together="count(*)"
    )


def find_frequent_pairs(
    basket_items: DataFrame, min_baskets: int, tile_size: int = TILE_SIZE
) -> DataFrame:
    """Return pairs `item_a < item_b` in at least `min_baskets` baskets, with pair and item counts.

    Two pruning rules reduce the work without changing the result. First, an infrequent item cannot
    be part of a frequent pair. Second, a frequent pair must occur outside the `min_baskets - 1`
    largest baskets, so those are never exploded, only checked for pairs found elsewhere. The
    remaining pairs are aggregated map-side, so only their counts are shuffled.
    """
    basket_sizes = aggregate(basket_items, ["basket"], size="count(*)")
    largest = basket_sizes.orderBy(["size", "basket"], ascending=False).take(
        min_baskets - 1
    )
    largest_ids = ", ".join(f"{row.basket}L" for row in largest)
    is_largest = f"basket IN ({largest_ids})" if largest else "false"
    items = aggregate(
        basket_items,
        ["item"],
        baskets="count(*)",
        widest=f"collect_list(IF({is_largest}, basket, NULL))",
    )
    items = _filter_frequent(items, min_baskets)

    pruned = skew_join(
        basket_items.filter(f"NOT {is_largest}"), items, ["item"], "left_semi"
    )
    pairs = _count_in_tiles(pruned, basket_sizes, tile_size)
    for side in "ab":
        item_stats = items.toDF(f"item_{side}", f"baskets_{side}", f"widest_{side}")
        pairs = skew_join(pairs, item_stats, [f"item_{side}"])
    return pairs.selectExpr(
        "item_a",
        "item_b",
        "together + size(array_intersect(widest_a, widest_b)) AS baskets",
        "baskets_a",
        "baskets_b",
    ).filter(f"baskets >= {min_baskets}")


def find_frequent_itemsets(basket_items: DataFrame, min_baskets: int) -> DataFrame:
    """Return every set of two or more `items` that occurs in at least `min_baskets` baskets.

    Itemsets grow by one item per pass. For each frequent prefix, a basket retains only the items
    with higher ids that extend it to another frequent itemset. Identical baskets are then merged
    into one weighted row, so the data shrinks quickly. Row width is bounded by the number of
    frequent items. Spark's FP-growth is not used because a very large basket overflows its stack.
    """
    frequent = _filter_frequent(
        aggregate(basket_items, ["item"], baskets="count(*)"), min_baskets
    )
    projected_baskets = aggregate(
        skew_join(basket_items, frequent, ["item"], "left_semi"),
        ["basket"],
        rest="sort_array(collect_list(item))",
    ).selectExpr("CAST(array() AS array<bigint>) AS stem", "rest", "1L AS weight")

    itemsets = []
    while True:
        weighted_baskets = aggregate(
            projected_baskets.filter("size(rest) > 1"),
            ["stem", "rest"],
            weight="sum(weight)",
        )
        extensions = (
            checkpoint(weighted_baskets)
            .selectExpr("*", "posexplode(rest) AS (place, item)")
            .selectExpr(
                "array_append(stem, item) AS stem",
                f"{_slice_after('rest')} AS rest",
                "weight",
            )
        )
        candidates = extensions.selectExpr("stem", "explode(rest) AS item", "weight")
        counts = aggregate(candidates, ["stem", "item"], baskets="sum(weight)")
        counts = checkpoint(counts.filter(f"baskets >= {min_baskets}"))
        itemsets.append(
            counts.selectExpr("array_append(stem, item) AS items", "baskets")
        )

        prefixes = aggregate(counts, ["stem"], useful="collect_list(item)").filter(
            "size(useful) > 1"
        )
        if prefixes.isEmpty():
            return union_all(itemsets)
        projected_baskets = skew_join(extensions, prefixes, ["stem"]).selectExpr(
            "stem", "sort_array(array_intersect(rest, useful)) AS rest", "weight"
        )

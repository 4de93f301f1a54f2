"""Distributed connected components.

Implements the alternating large-star/small-star algorithm from Kiveris et al., "Connected
Components in MapReduce and Beyond" (2014), which takes O(log^2 n) steps regardless of path length.
Before each shuffle, tasks apply path compression to their local edges, like a map-side combiner.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tillhouse.operators.grouping import aggregate
from tillhouse.operators.joins import skew_join
from tillhouse.scratch import checkpoint

# Number of edges a task buffers in memory at once.
EDGES_PER_CHUNK = 2_000_000


def compute_component_links(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Link each non-root node of an in-memory graph to the smallest node in its component."""
    nodes, node_indices = np.unique(np.concatenate([left, right]), return_inverse=True)
    left, right = np.split(node_indices, 2)
    root = np.arange(len(nodes))
    while (roots_differ := root[left] != root[right]).any():
        left = root[left[roots_differ]]
        right = root[right[roots_differ]]
        np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
        while (root[root] != root).any():
            root = root[root]
    is_non_root = nodes != nodes[root]
    return nodes[is_non_root], nodes[root][is_non_root]


def _compress_paths(edges: DataFrame, chunk_size: int) -> DataFrame:
    """Replace each chunk of edges with direct links to the smallest node reachable within it."""

    def compress_chunk(chunk: list[pa.RecordBatch]) -> pa.RecordBatch:
        endpoints = (
            column.to_numpy() for column in pa.Table.from_batches(chunk).columns
        )
        return pa.record_batch(
            list(compute_component_links(*endpoints)), names=["node", "smaller"]
        )

    def compress_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        chunk: list[pa.RecordBatch] = []
        for batch in batches:
            chunk.append(batch)
            if sum(map(len, chunk)) >= chunk_size:
                yield compress_chunk(chunk)
                chunk = []
        if chunk:
            yield compress_chunk(chunk)

    return edges.select("node", "smaller").mapInArrow(
        compress_partition, "node bigint, smaller bigint"
    )


def _alternate_stars(edges: DataFrame) -> DataFrame:
    # Large-star: connect each node's larger neighbors to its smallest neighbor.
    min_neighbors = aggregate(edges, ["node"], target="min(smaller)").toDF(
        "smaller", "target"
    )
    large_star_edges = skew_join(edges, min_neighbors, ["smaller"], "left").selectExpr(
        "node", "coalesce(target, smaller) AS smaller"
    )
    large_star_edges = large_star_edges.distinct()
    # Small-star: connect each node and its smaller neighbors to the smallest of them.
    min_neighbors = aggregate(large_star_edges, ["node"], target="min(smaller)")
    siblings = skew_join(large_star_edges, min_neighbors, ["node"]).filter(
        "smaller != target"
    )
    return (
        siblings.select("smaller", "target")
        .union(min_neighbors)
        .toDF("node", "smaller")
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node has either just one outgoing edge or only incoming edges."""
    endpoints = edges.selectExpr(
        "stack(2, node, true, smaller, false) AS (node, points)"
    )
    degrees = aggregate(
        endpoints, ["node"], pointing="count_if(points)", links="count(*)"
    )
    return degrees.filter("pointing > 0 AND links > 1").isEmpty()


def connected_components(
    links: DataFrame, chunk_size: int = EDGES_PER_CHUNK
) -> DataFrame:
    """Return each `node` and its `component`, given edges as pairs of bigint node ids.

    A component is identified by its smallest node, which has no row of its own in the result.
    """
    left, right = links.columns
    edges = links.filter(f"{left} != {right}").selectExpr(
        f"greatest({left}, {right}) AS node", f"least({left}, {right}) AS smaller"
    )
    edges = checkpoint(_compress_paths(edges.distinct(), chunk_size))
    while not _is_star_forest(edges):
        edges = checkpoint(_compress_paths(_alternate_stars(edges), chunk_size))
    return edges.withColumnRenamed("smaller", "component")

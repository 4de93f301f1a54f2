"""Find near-duplicate embeddings using a proximity graph with robust pruning.

Identical vectors are deduplicated into one node. Each node is assigned to several clusters, each
cluster shard builds a graph, and each node's adjacency lists are merged. Each node then queries the
merged graph within each of its shards, starting from the shard's medoids, and the candidates are
verified in double precision. Tasks return link counts and spanning trees, never pairs. Finally, a
fixed fraction of the nodes is compared with all nodes by brute force. If recall is too low, overall
or outside dense clusters, the search is retried with wider settings.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    explode,
    expr,
    greatest,
    least,
)

from tillhouse.llm import pruned_graph
from tillhouse.llm.sampling import hash_sample
from tillhouse.llm.vector_cells import (
    CENTROIDS_PER_LEVEL,
    CellQuantizer,
    DenseCores,
    group_by_dimension,
    normalize_vectors,
)
from tillhouse.operators.components import connected_components, compute_component_links
from tillhouse.operators.grouping import aggregate, over, union_all
from tillhouse.operators.joins import broadcast_if_small, skew_join
from tillhouse.scratch import store

COSINE_THRESHOLD = 0.95

# Searches run in float32, so they lower the threshold by this much and rely on later verification.
_ROUNDING_TOLERANCE = 1e-4
_IS_VALID_EMBEDDING = (
    "forall(embedding, x -> coalesce(abs(x) < double('inf'), false))"
    " AND exists(embedding, x -> x != 0)"
)
# The graph only guides the search, so it is built from int8-quantized vectors.
_SKETCH = (
    "transform(array(greatest(array_max(embedding), -array_min(embedding))),"
    " peak -> transform(embedding, x -> tinyint(rint(x / peak * 127))))[0]"
)
_ADJACENCY_SCHEMA = (
    "node bigint, rank bigint, core bigint, cell bigint, neighbors array<bigint>"
)
# A node with this many true neighbors is in a dense cluster, where links are much easier to find.
_DENSE_CLUSTER_NEIGHBORS = 8


@dataclass(frozen=True)
class DedupConfig:
    """Search parameters, and limits on the data held by one task or the Spark driver."""

    # Clusters per node with a single codebook level. Doubles with each additional level.
    overlap: int = 3
    degree: int = 24
    beam: int = 16
    # Larger clusters are split into tiles of about this size, and all tile pairs are searched.
    shard_size: int = 2048
    # Number of vectors used to fit the clusters. Also the approximate audit broadcast batch size.
    sample_size: int = 16_384
    # The audit samples about `audit_size` nodes or `audit_share` of all nodes, whichever is larger.
    audit_size: int = 2048
    min_recall: float = 0.9
    audit_share: float = 0.01


def _cell_layout(num_nodes: int, settings: DedupConfig) -> tuple[int, int]:
    """Return the cell count and cells per node. Each codebook level can separate a close pair."""
    overlap = settings.overlap
    capacity = CENTROIDS_PER_LEVEL
    while (num_cells := 2 * num_nodes * overlap // settings.shard_size + 1) > capacity:
        overlap = 2 * overlap
        capacity = capacity * CENTROIDS_PER_LEVEL
    return num_cells, overlap


def _place(
    nodes: DataFrame, quantizer: CellQuantizer, cores: DenseCores, overlap: int
) -> DataFrame:
    """Assign each node its dense `core` and nearest `cells`."""

    @arrow_udf("array<bigint>")
    def assign(vectors: pa.Array) -> pa.Array:
        assignments = {}
        for indices, points in group_by_dimension(vectors):
            labels = np.column_stack(
                [cores.containing(points), quantizer.nearest(points, overlap)]
            )
            assignments.update(zip(indices.tolist(), labels.tolist()))
        return pa.array(
            [assignments[i] for i in range(len(vectors))], pa.list_(pa.int64())
        )

    assigned = nodes.select(
        "node", "rank", "copies", "embedding", assign("embedding").alias("at")
    )
    return assigned.selectExpr(
        "* EXCEPT (at)", "at[0] AS core", "slice(at, 2, size(at)) AS cells"
    )


def _links_within_cores(assigned: DataFrame) -> DataFrame:
    """Count the links within each core. Cores are fully connected, so no search is needed."""
    members = assigned.filter("core != 0").select("core", "node", "copies")
    totals = aggregate(members, ["core"], rows="sum(copies)", root="min(node)")
    # Safe to broadcast: there are fewer cores than audited vectors.
    return members.join(broadcast(totals), "core").selectExpr(
        "node", "rows - copies", "root"
    )


def _build_shard(shard: pa.Table, settings: DedupConfig) -> pa.Table:
    """Build the shard's adjacency lists, emitting each edge to every `cell` with both endpoints."""
    shard = shard.sort_by("rank")
    nodes = shard["node"].to_numpy()
    points = normalize_vectors(shard["sketch"]).astype(np.float32)
    adjacency = pruned_graph.build(points, settings.degree, settings.beam)
    cells = np.array(shard["cells"].to_pylist())
    sources = shard.select(["node", "rank", "core"])

    def build_cell_adjacency(cell: np.ndarray) -> pa.Table:
        in_cell = (adjacency >= 0) & (cells[adjacency] == cell[:, None, None]).any(
            axis=2
        )
        offsets = np.r_[0, in_cell.sum(axis=1).cumsum()].astype(np.int32)
        neighbors = pa.ListArray.from_arrays(offsets, nodes[adjacency[in_cell]])
        table = sources.append_column("cell", pa.array(cell)).append_column(
            "neighbors", neighbors
        )
        return table.filter(in_cell.any(axis=1))

    return pa.concat_tables(map(build_cell_adjacency, cells.T))


def _merge_edges(graph: pa.Table, adjacency: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Merge the edges between a tile's nodes from all shards, as source and target row indices."""
    nodes = graph["node"].combine_chunks()
    neighbors = adjacency["neighbors"].combine_chunks()
    endpoints = (
        adjacency["node"].take(pc.list_parent_indices(neighbors)),
        neighbors.flatten(),
    )
    sources, targets = (
        pc.index_in(ids, nodes).fill_null(-1).to_numpy() for ids in endpoints
    )
    return sources[targets >= 0], targets[targets >= 0]


def _shares_earlier_cell(queries: pa.Table, graph: pa.Table, cell: int) -> np.ndarray:
    """Flag pairs that also share a lower-numbered cell, where their link is counted instead."""
    left, right = (np.array(table["cells"].to_pylist()) for table in (queries, graph))
    mask = np.zeros((len(left), len(right)), bool)
    for query_cells in left.T:
        for graph_cells in right.T:
            mask |= (
                np.where(query_cells < cell, query_cells, -1)[:, None] == graph_cells
            )
    return mask


def _search_tiles(table: pa.Table, threshold: float, beam_width: int) -> pa.Table:
    """Query one tile's graph with the nodes of another tile, or of the same tile."""
    adjacency = table.filter(table["neighbors"].is_valid())
    table = table.filter(table["neighbors"].is_null()).sort_by("rank")
    cell, low, high = (table[name][0].as_py() for name in ("cell", "low", "high"))
    queries, graph = (
        table.filter(pc.equal(table["tile"], tile)) for tile in (low, high)
    )
    if not len(queries) or not len(graph):
        return pa.table(dict.fromkeys(["node", "links", "root"], np.empty(0, np.int64)))
    left = normalize_vectors(queries["embedding"])
    right = normalize_vectors(graph["embedding"])
    linked = pruned_graph.range_search(
        right.astype(np.float32),
        _merge_edges(graph, adjacency),
        left.astype(np.float32),
        beam_width,
        threshold - _ROUNDING_TOLERANCE,
    )
    if low == high:
        linked = np.triu(linked | linked.T, 1)
    left_idx, right_idx = np.nonzero(linked)
    verified = (
        pruned_graph.paired_cosines(left, left_idx, right, right_idx) >= threshold
    )
    linked[left_idx, right_idx] = verified

    counted = linked & ~_shares_earlier_cell(queries, graph, cell)
    link_counts = np.r_[
        counted @ graph["copies"].to_numpy(), queries["copies"].to_numpy() @ counted
    ]
    nodes = np.r_[queries["node"].to_numpy(), graph["node"].to_numpy()]
    members, roots = compute_component_links(
        nodes[left_idx[verified]], nodes[len(left) + right_idx[verified]]
    )
    return pa.table(
        {
            "node": np.r_[nodes[link_counts > 0], members],
            "links": np.r_[link_counts[link_counts > 0], np.zeros_like(members)],
            "root": np.r_[nodes[link_counts > 0], roots],
        }
    )


def _find_links(
    assigned: DataFrame, threshold: float, settings: DedupConfig
) -> DataFrame:
    """Return rows that each give a `node` a partial `links` count or a `root` it connects to."""
    # Tiles within a cell are numbered by core, and nodes without a core come last.
    tile_counts = aggregate(
        assigned.selectExpr("explode(cells) AS cell", "core"),
        ["cell", "core"],
        tiles=f"ceil(count(*) / {settings.shard_size})",
    ).selectExpr(
        "*",
        f"sum(tiles) {over(['cell'], ['core DESC'])} - tiles AS first_tile",
        f"sum(tiles) {over(['cell'])} AS all_tiles",
    )
    tile_counts = broadcast_if_small(store(tile_counts))
    # Shards are small but compute-heavy, so AQE must not coalesce these partitions.
    num_partitions = int(assigned.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def assign_tiles(df: DataFrame) -> DataFrame:
        with_counts = df.join(tile_counts, ["cell", "core"])
        return with_counts.selectExpr("*", "first_tile + pmod(rank, tiles) AS tile")

    def build(shard: pa.Table) -> pa.Table:
        return _build_shard(shard, settings)

    def search(table: pa.Table) -> pa.Table:
        return _search_tiles(table, threshold, settings.beam)

    shard_keys = ["cell", "tile"]
    pair_keys = ["cell", "low", "high"]
    quantized = assigned.withColumn("sketch", expr(_SKETCH))
    adjacency = (
        assign_tiles(quantized.withColumn("cell", explode("cells")))
        .select(*shard_keys, "node", "rank", "core", "cells", "sketch")
        .repartition(num_partitions, *shard_keys)
        .groupBy(*shard_keys)
        .applyInArrow(build, _ADJACENCY_SCHEMA)
    )
    search_results = (
        assign_tiles(
            union_all([assigned.withColumn("cell", explode("cells")), adjacency])
        )
        .selectExpr("*", "if(core = 0, 0, tiles) AS own_core")
        .filter("own_core < all_tiles")
        .selectExpr("*", "explode(sequence(own_core, all_tiles - 1)) AS step")
        .selectExpr("*", "(first_tile + step) % all_tiles AS other")
        .withColumns({"low": least("tile", "other"), "high": greatest("tile", "other")})
        .filter("neighbors IS NULL OR tile = high")
        .select(
            *pair_keys,
            "tile",
            "node",
            "rank",
            "copies",
            "cells",
            "embedding",
            "neighbors",
        )
        .repartition(num_partitions, *pair_keys)
        .groupBy(*pair_keys)
        .applyInArrow(search, "node bigint, links bigint, root bigint")
    )
    return search_results.union(_links_within_cores(assigned))


def _brute_force_links(
    nodes: DataFrame, audit_sample: pa.Table, threshold: float
) -> DataFrame:
    """Count the `expected` links and distinct `neighbors` of each audited node that has any."""
    queries = nodes.sparkSession.sparkContext.broadcast(
        [
            (batch["node"].to_numpy()[indices], points)
            for batch in audit_sample.combine_chunks().to_batches(2048)
            for indices, points in group_by_dimension(batch["embedding"])
        ]
    )

    def count_matches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in (
            b.slice(offset, 1024) for b in batches for offset in range(0, len(b), 1024)
        ):
            for indices, points in group_by_dimension(chunk["embedding"]):
                for query_ids, query_points in queries.value:
                    if query_points.shape[1] == points.shape[1]:
                        not_self = (
                            query_ids[:, None] != chunk["node"].to_numpy()[indices]
                        )
                        is_match = not_self & (query_points @ points.T >= threshold)
                        links = is_match @ chunk["copies"].to_numpy()[indices]
                        counts = {
                            "node": query_ids,
                            "links": links,
                            "neighbors": is_match.sum(axis=1),
                        }
                        yield pa.record_batch(counts).filter(links > 0)

    vectors = nodes.select("node", "copies", "embedding")
    counts = vectors.mapInArrow(
        count_matches, "node bigint, links bigint, neighbors bigint"
    )
    ground_truth = store(
        aggregate(counts, ["node"], expected="sum(links)", neighbors="sum(neighbors)")
    )
    queries.destroy()
    return ground_truth


def _sample_ground_truth(
    nodes: DataFrame, num_nodes: int, threshold: float, settings: DedupConfig
) -> DataFrame:
    """Compute exact link counts for a node sample, drawn by hash to avoid bias from id patterns."""
    fraction = min(max(settings.audit_share, settings.audit_size / (num_nodes or 1)), 1)
    sampled_nodes = nodes.filter(col("rank") / 2.0**64 + 0.5 <= fraction)
    audit_sample = store(sampled_nodes.select("node", "rank", "embedding"))
    num_batches = int(num_nodes * fraction) // settings.sample_size + 1
    return union_all(
        _brute_force_links(
            nodes,
            audit_sample.filter(f"pmod(rank, {num_batches}) = {n}").toArrow(),
            threshold,
        )
        for n in range(num_batches)
    )


def _compute_recalls(
    links: DataFrame, ground_truth: DataFrame
) -> tuple[float | None, float | None]:
    """Return the recall for all audited nodes and for those outside dense clusters.

    Each is the lower of per-link and mean per-node recall, or None if those nodes have no links.
    """
    audited = links.join(broadcast_if_small(ground_truth), "node", "left_semi")
    compared = ground_truth.join(
        aggregate(audited, ["node"], links="sum(links)"), "node", "left"
    )
    hits = "least(coalesce(links, 0), expected)"

    def build_recall_sql(condition: str) -> str:
        where = f"FILTER (WHERE {condition})"
        return f"least(sum({hits}) {where} / sum(expected) {where}, avg({hits} / expected) {where})"

    return compared.selectExpr(
        build_recall_sql("true"),
        build_recall_sql(f"neighbors < {_DENSE_CLUSTER_NEIGHBORS}"),
    ).first()


def embedding_groups(
    vectors: DataFrame,
    threshold: float = COSINE_THRESHOLD,
    settings: DedupConfig = DedupConfig(),
) -> DataFrame:
    """Return `n_links`, `component_id`, `kept` and `audited_recall` per (vec_id, embedding) row.

    Rows are linked only if their cosine similarity is at least `threshold`. Each component uses its
    smallest id as `component_id` and marks that id as `kept`. Exact duplicates need no search, nor
    do links within the dense core of a cluster too large for one shard. The rest of such a cluster
    is searched by tile pair. `audited_recall` is null if no audited vector links to a different
    vector, since there is nothing to measure.

    Vectors that are null, empty or zero, or contain a null or non-finite value, are never linked,
    nor are pairs with different dimensions. Rows with null or duplicate ids are processed normally;
    `component_id` is null only if no member has an id. Other columns are ignored, and empty input
    yields an empty result.
    """
    digest = "struct(xxhash64(embedding) AS rank, xxhash64(size(embedding), embedding) AS proof)"
    hashed = vectors.selectExpr(
        "vec_id", "embedding", f"if({_IS_VALID_EMBEDDING}, {digest}, NULL) AS digest"
    )
    nodes = aggregate(
        hashed.filter("digest IS NOT NULL"),
        ["digest"],
        embedding="any_value(embedding)",
        copies="count(*)",
        first_id="min(vec_id)",
    )
    nodes = store(
        nodes.selectExpr("*", "digest.rank", "monotonically_increasing_id() AS node")
    )
    num_nodes = nodes.count()
    # Sample ids first so that only the sampled vectors are transferred.
    sampled_ids = hash_sample(nodes, settings.sample_size, "rank").select("node")
    sample = nodes.join(broadcast(sampled_ids), "node").select(
        "node", "rank", "embedding"
    )
    sample = sample.toArrow().sort_by("rank")
    ground_truth = store(_sample_ground_truth(nodes, num_nodes, threshold, settings))

    num_cells, overlap = _cell_layout(num_nodes, settings)
    settings = replace(settings, overlap=overlap)
    quantizer = CellQuantizer(sample["embedding"], num_cells)
    probes = sample["embedding"].slice(0, settings.audit_size)
    cores = DenseCores(
        probes, threshold, settings.shard_size * len(probes) / (num_nodes or 1)
    )
    while True:
        assigned = store(_place(nodes, quantizer, cores, settings.overlap))
        links = store(_find_links(assigned, threshold, settings))
        recall, sparse_recall = _compute_recalls(links, ground_truth)
        worst_recall = min(
            (r for r in (recall, sparse_recall) if r is not None), default=None
        )
        if worst_recall is None or worst_recall >= settings.min_recall:
            break
        if settings.beam > settings.shard_size:
            raise RuntimeError(
                f"Recall stays at {worst_recall:.3f}; raise shard_size or the threshold"
            )
        doubled = {
            name: 2 * getattr(settings, name) for name in ("overlap", "degree", "beam")
        }
        settings = replace(settings, **doubled)

    components = connected_components(links.select("node", "root"))
    members = store(
        nodes.join(components, "node", "left")
        .join(aggregate(links, ["node"], links="sum(links)"), "node", "left")
        .selectExpr(
            "digest",
            "first_id",
            "coalesce(component, node) AS component",
            "coalesce(links, 0) + copies - 1 AS links",
        )
    )
    component_ids = aggregate(members, ["component"], name="min(first_id)")
    return skew_join(
        hashed, skew_join(members, component_ids, ["component"]), ["digest"], "left"
    ).selectExpr(
        "vec_id",
        "coalesce(links, 0) AS n_links",
        "coalesce(name, vec_id) AS component_id",
        "vec_id <=> coalesce(name, vec_id) AS kept",
        f"double({'NULL' if recall is None else recall}) AS audited_recall",
    )

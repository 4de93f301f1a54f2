from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pytest

from tests.builders import rows_of
from tests.llm.corpus import reference_components, table
from tillhouse.llm import embedding_dedup, pruned_graph
from tillhouse.llm.embedding_dedup import DedupConfig, embedding_groups
from tillhouse.llm.vector_cells import CellQuantizer, DenseCores
from tillhouse.scratch import store

SCHEMA = "vec_id bigint, embedding array<double>"


def normalize(points):
    return points / np.linalg.norm(points, axis=1, keepdims=True)


def vectors_at_cosine(points, cosine, rng):
    """For each unit vector, generate another with exactly the given cosine similarity to it."""
    orthogonal = rng.normal(size=points.shape)
    orthogonal = normalize(
        orthogonal - (orthogonal * points).sum(axis=1, keepdims=True) * points
    )
    return cosine * points + math.sqrt(1 - cosine**2) * orthogonal


@pytest.fixture(scope="module")
def points():
    """Generate a cluster with a dense core, pairs above and below the threshold, and singletons."""
    rng = np.random.default_rng(4)
    values = rng.normal(size=(1500, 32))
    values[:500] = values[0] + np.linspace(0, 0.25, 500)[:, None] * rng.normal(
        size=(500, 32)
    )
    values[500:800] = values[800:1100] + 0.3 * rng.normal(size=(300, 32))
    return normalize(values)


def test_prunes_candidates_reachable_through_closer_neighbor():
    angles = np.radians([0, 10, 20, -30])
    unit_vectors = np.column_stack([np.cos(angles), np.sin(angles)])
    neighbors = pruned_graph.robust_prune(
        unit_vectors, np.array([0]), np.array([[3, 2, 1, -1]]), 3
    )
    assert neighbors.tolist() == [[1, 3, -1]]


def test_similar_vectors_share_cell_in_two_level_codebook(points):
    cells = CellQuantizer(pa.chunked_array([points[800:].tolist()]), 400).nearest(
        points, 3
    )
    assert len(np.unique(cells)) > 256
    shares_cell = [bool({*a} & {*b}) for a, b in zip(cells[500:800], cells[800:1100])]
    assert np.mean(shares_cell) > 0.9


def test_all_pairs_in_dense_core_meet_similarity_threshold(points):
    core = points[
        DenseCores(pa.chunked_array([points.tolist()]), 0.95, 100).containing(points)
        != 0
    ]
    assert 200 < len(core) < 500
    assert (core @ core.T).min() >= 0.95


@pytest.mark.parametrize(
    "settings",
    [
        DedupConfig(shard_size=256),
        DedupConfig(shard_size=256, overlap=1, degree=8, beam=4, min_recall=0.97),
    ],
    ids=["tiled", "widened after the audit"],
)
def test_links_have_no_false_positives_and_high_recall(spark, points, settings):
    adjacency = (points @ points.T >= 0.95) & ~np.eye(len(points), dtype=bool)
    components = reference_components(
        range(len(points)), np.argwhere(adjacency).tolist()
    )
    vectors = table(spark, enumerate(points.tolist()), SCHEMA)
    rows = rows_of(embedding_groups(vectors, settings=settings))
    link_counts = np.array([row[1] for row in rows])
    expected = adjacency.sum(axis=1)
    assert (link_counts <= expected).all()
    assert link_counts.sum() >= 0.97 * expected.sum()
    assert link_counts[500:].sum() >= 0.9 * expected[500:].sum() > 100
    assert all(components[row[2]] == components[row[0]] for row in rows)
    mean_node_recall = np.mean(link_counts[expected > 0] / expected[expected > 0])
    assert rows[0][4] == pytest.approx(
        min(link_counts.sum() / expected.sum(), mean_node_recall)
    )


@pytest.mark.parametrize("nodes", [50_000, 10_000_000, 100_000_000])
def test_near_threshold_pairs_share_cell_at_any_table_size(nodes):
    rng = np.random.default_rng(1)
    sample, anchors = (
        normalize(rng.normal(size=(size, 64))) for size in (16_384, 2000)
    )
    n_cells, overlap = embedding_dedup._cell_layout(nodes, DedupConfig())
    quantizer = CellQuantizer(pa.chunked_array([sample.tolist()]), n_cells)
    left, right = (
        quantizer.nearest(side, overlap)
        for side in (anchors, vectors_at_cosine(anchors, 0.955, rng))
    )
    assert np.mean([bool({*a} & {*b}) for a, b in zip(left, right)]) > 0.93


def test_audit_sample_scales_with_table_and_is_exact_across_blocks(spark):
    rng = np.random.default_rng(2)
    anchors = normalize(rng.normal(size=(5000, 32)))
    paired = np.vstack([anchors, vectors_at_cosine(anchors, 0.96, rng)])
    vectors = store(table(spark, enumerate(paired.tolist()), SCHEMA))
    nodes = vectors.selectExpr(
        "vec_id AS node", "xxhash64(embedding) AS rank", "2L AS copies", "embedding"
    )
    ground_truth = embedding_dedup._sample_ground_truth(
        nodes, 10_000, 0.95, DedupConfig(audit_size=8, sample_size=40)
    )
    rows = rows_of(ground_truth, "node", "expected", "neighbors")
    assert 70 < len(rows) == len(set(rows)) < 130
    assert {row[1:] for row in rows} == {(2, 1)}


def test_dense_cluster_does_not_mask_low_recall_elsewhere(spark):
    rng = np.random.default_rng(3)
    anchors = normalize(rng.normal(size=(100, 32)))
    cluster = normalize(rng.normal(size=32) + 0.01 * rng.normal(size=(1500, 32)))
    values = np.vstack(
        [
            anchors,
            vectors_at_cosine(anchors, 0.951, rng),
            cluster,
            rng.normal(size=(2000, 32)),
        ]
    )
    vectors = store(table(spark, enumerate(values.tolist()), SCHEMA))
    rows = rows_of(
        embedding_groups(vectors, settings=DedupConfig(shard_size=128, overlap=1))
    )
    assert sum(row[1] for row in rows[:200]) >= 180


def test_audited_recall_is_null_without_links(spark):
    groups = embedding_groups(table(spark, enumerate(np.eye(3).tolist()), SCHEMA))
    assert rows_of(groups, "vec_id", "audited_recall") == [(n, None) for n in range(3)]


def test_edge_case_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ]
    rows = [
        (1, [1.0, 0.0]),
        (1, [1.0, 0.0]),
        (2, [1e300, 1e299]),
        (None, [1e-300, 0.0]),
    ]
    rows += [
        (3, [1.0, 0.0, 0.0]),
        (4, [-1.0, 0.0]),
        *enumerate(invalid_vectors * 2, start=10),
    ]
    groups = embedding_groups(table(spark, rows, SCHEMA))
    assert rows_of(groups, "vec_id", "n_links", "component_id", "kept") == [
        *[(1, 3, 1, True)] * 2,
        (2, 3, 1, False),
        *((n, 0, n, True) for n in (3, 4, *range(10, 22))),
        (None, 3, 1, False),
    ]


def test_empty_input(spark):
    assert embedding_groups(table(spark, [], SCHEMA)).isEmpty()

"""The insults in these tests are made-up words."""

from __future__ import annotations

import zlib

import numpy as np
import pytest

from tests.builders import rows_of
from tests.llm.corpus import documents, random_text
from tillhouse.llm import plans
from tillhouse.llm.block_max import BlockMaxIndex
from tillhouse.llm.toxicity import ToxicityConfig, score_toxicity

LABELS_SCHEMA = "doc_id bigint, toxic int"


def test_index_matches_brute_force_and_skips_blocks(monkeypatch):
    rng = np.random.default_rng(2)
    dense = rng.random((3000, 40)) * (rng.random((3000, 40)) < 0.05)
    dense[:, 0] = 0.1
    dense = np.repeat(dense[np.argsort(dense.argmax(axis=1))], 2, axis=0)
    dense /= np.linalg.norm(dense, axis=1, keepdims=True)
    vectors = [(np.flatnonzero(row), row[row > 0]) for row in dense]
    index = BlockMaxIndex(vectors, 40, block_size=16)
    visited = []
    original_score = index._score
    monkeypatch.setattr(
        index,
        "_score",
        lambda q, blocks: visited.extend(blocks) or original_score(q, blocks),
    )
    for query_idx in range(0, 6000, 60):
        cosines = (dense @ dense[query_idx]).round(12)
        rows, scores = index.nearest(vectors[query_idx], 7)
        assert rows.tolist() == np.argsort(-cosines, kind="stable")[:7].tolist()
        assert scores == pytest.approx(cosines[rows])
    assert len(visited) < 100 * 6000 / 16 / 2


def test_held_out_accuracy_and_calibration(spark, data_root):
    input_dir = str(data_root / "sf0.1")
    rows = plans.toxicity_scores(spark, input_dir).collect()
    labels = dict(
        rows_of(plans.read_table(spark, input_dir, "labels"), "doc_id", "toxic")
    )
    assert all(
        r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 3 == 1) for r in rows
    )
    held_out = [
        (r.score, r.predicted, labels[r.doc_id])
        for r in rows
        if r.held_out and r[0] in labels
    ]
    scores, predicted, actual = np.array(held_out).T
    assert predicted[actual == 1].mean() > 0.85
    assert actual[predicted == 1].mean() > 0.95
    assert scores.mean() == pytest.approx(actual.mean(), abs=0.02)


def test_scores_and_evidence_for_edge_case_rows(spark):
    toxic = [
        (n, f"{random_text(40, n)} grobnik {'snarfle ' * (n % 3)}") for n in range(30)
    ]
    clean = [(n, random_text(40, n)) for n in range(30, 90)]
    # Near-duplicates of one toxic text must not cause its benign terms to score as toxic.
    near_duplicates = [
        (n, f"grobnik tulip meadow {random_text(100, 99)} w{n}")
        for n in range(100, 160)
    ]
    edge_cases = [
        (-1, None),
        (-2, ""),
        (-3, "tulip meadow"),
        *[(-4, "you GROBNIK!")] * 2,
    ]
    edge_cases += [
        (None, "snarfle grobnik"),
        (-5, random_text(50_000, 1) + " grobnik snarfle" * 500),
    ]
    labels = [(n, int(not 30 <= n < 90)) for n in range(160)] + [
        (None, 1),
        (-1, None),
        (-2, 7),
    ]
    scored_df = score_toxicity(
        documents(spark, toxic + clean + near_duplicates + edge_cases),
        spark.createDataFrame([*labels, (0, 0)], LABELS_SCHEMA),
        ToxicityConfig(max_examples=140),
    )
    rows = rows_of(
        scored_df, "doc_key.doc_id", "score >= 0.7", "evidence[0].toxic_share"
    )
    assert rows[:6] == [
        (-5, True, 1),
        *[(-4, True, 1)] * 2,
        *((n, False, 0) for n in (-3, -2, -1)),
    ]
    assert rows[-1] == (None, True, 1)
    assert [row[1] for row in rows[6:-1]] == [True] * 30 + [False] * 60 + [True] * 60


@pytest.mark.parametrize(
    "common", [0, 30], ids=["no significant term", "one significant term"]
)
def test_toxic_examples_with_rare_insults_do_not_score_like_empty_text(spark, common):
    insults = ["zarg", "plonf", "vrask"] * 3 + ["grobnik"] * common
    toxic = [(n, f"{random_text(8, n)} {insult}") for n, insult in enumerate(insults)]
    clean = [(n, random_text(40, n)) for n in range(100, 160)]
    labels_df = spark.createDataFrame(
        [(n, int(n < 100)) for n, _ in toxic + clean], LABELS_SCHEMA
    )
    scored_df = score_toxicity(documents(spark, [*toxic, *clean, (-1, "")]), labels_df)
    flagged = rows_of(scored_df.filter("score >= 0.7"), "doc_key.doc_id")
    assert flagged == [(n,) for n, _ in toxic]


def test_empty_tables(spark):
    empty_labels_df = spark.createDataFrame([], LABELS_SCHEMA)
    scored_df = score_toxicity(documents(spark, [(1, "a text")]), empty_labels_df)
    assert rows_of(scored_df, "score", "evidence") == [(0.5, [])]
    assert score_toxicity(documents(spark, []), empty_labels_df).isEmpty()

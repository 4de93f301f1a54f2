from __future__ import annotations

import random
from collections import Counter

import pytest
from pyspark.sql.functions import col

from tests.builders import physical_plan, rows_of
from tests.llm.corpus import CONFLICTING_COLUMNS, table
from tillhouse.llm import plans
from tillhouse.llm.sharding import assign_shards


def shard(spark, rows, num_shards):
    input_df = table(
        spark, rows, "id bigint, sort_by bigint, bytes bigint, slot string"
    )
    return assign_shards(
        input_df, num_shards, key=col("sort_by"), tie=col("id"), size=col("bytes")
    )


def shard_sizes(assignments):
    """Return each shard's total size, asserting that its slots are contiguous from zero."""
    sizes, counts = Counter(), Counter()
    for shard_id, slot, size in sorted(assignments, key=lambda row: row[:2]):
        assert slot == counts[shard_id]
        counts[shard_id] += 1
        sizes[shard_id] += size or 0
    return [sizes[shard_id] for shard_id in sorted(sizes)]


def test_shards_are_sorted_and_balanced_with_skewed_key(spark):
    rng = random.Random(1)
    rows = [(n, 77 if n % 3 == 0 else n * n, rng.randint(1, 20)) for n in range(3000)]
    sharded_df = shard(spark, rows, 5)
    assignments = rows_of(sharded_df, "shard", "slot", "bytes", "sort_by", "id")
    sizes = shard_sizes(row[:3] for row in assignments)
    assert sizes == pytest.approx([sum(sizes) / 5] * 5, abs=20)
    assert [row[3] for row in assignments] == sorted(row[1] for row in rows)
    assert sorted(row[4] for row in assignments) == list(range(3000))
    assert physical_plan(sharded_df).count("Exchange") == 1


def test_identical_rows_are_distributed_evenly(spark):
    assignments = rows_of(
        shard(spark, [(None, None, 3)] * 400, 4), "shard", "slot", "bytes"
    )
    assert shard_sizes(assignments) == [300] * 4


def test_handles_nulls_oversized_row_and_conflicting_columns(spark):
    sharded_df = shard(
        spark, [(1, 5, 10**12, "old"), (2, None, None, "old"), (3, 9, 1, "old")], 16
    )
    assert sharded_df.columns == [
        "id",
        "sort_by",
        "bytes",
        "slot",
        *CONFLICTING_COLUMNS,
        "shard",
    ]
    assert rows_of(sharded_df, "shard", "slot", "id", "key") == [
        (0, 0, 2, "key"),
        (7, 0, 1, "key"),
        (15, 0, 3, "key"),
    ]


def test_empty_input(spark):
    assert shard(spark, [], 3).isEmpty()


def test_every_sample_document_is_assigned_once(spark, sample_dir):
    assignments = plans.document_shards(spark, sample_dir).collect()
    texts = dict(
        rows_of(plans.read_table(spark, sample_dir, "documents"), "doc_id", "text")
    )
    assert {r.doc_id: r.size for r in assignments} == {
        n: len(t.encode()) + 1 for n, t in texts.items()
    }
    sizes = shard_sizes((row.shard, row.slot, row.size) for row in assignments)
    assert sizes == pytest.approx(
        [sum(sizes) / 16] * 16, abs=max(row.size for row in assignments)
    )

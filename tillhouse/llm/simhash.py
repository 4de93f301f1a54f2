"""Detect near-duplicate documents with SimHash and covering locality-sensitive hashing (LSH).

The masks follow Pagh, "Locality-sensitive Hashing without False Negatives" (2016). For any two
fingerprints within the Hamming radius, some mask clears every differing bit, so no pair is missed.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_position, arrow_udf, coalesce, col, explode
from xxhash import xxh64_intdigest

from tillhouse.llm.arrays import array_literal, materialize_in_small_batches
from tillhouse.llm.documents import (
    keyed_texts,
    select_one_row_per_key,
    exclude_documents,
)
from tillhouse.operators.components import connected_components, compute_component_links
from tillhouse.operators.grouping import aggregate, union_all
from tillhouse.operators.joins import skew_join
from tillhouse.scratch import store

SEED = 42
SHINGLE_WORDS = 3
HAMMING_RADIUS = 3
# Maximum number of fingerprints in a bucket, which one task compares pairwise.
BUCKET_LIMIT = 2048

_BUCKET_KEY = ["mask", "shown"]


def fingerprint(text: bytes, shingle_size: int = SHINGLE_WORDS) -> int:
    """Compute a signed 64-bit SimHash by bitwise majority vote over the shingles' XXH64 hashes.

    Text is ASCII-lowercased and split on ASCII whitespace. Repeated shingles count each time. Text
    with fewer than `shingle_size` words forms a single shingle, and text with no words returns 0.
    """
    words = text.lower().split()
    shingles = zip(
        *(islice(words, start, None) for start in range(min(shingle_size, len(words))))
    )
    hashes = np.fromiter(
        map(xxh64_intdigest, map(b" ".join, shingles), repeat(SEED)), np.uint64
    )
    votes = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, 64)
        .sum(axis=0, dtype=np.uint32)
    )
    return int(np.packbits(votes > len(hashes) // 2).view(np.int64)[0])


def covering_masks(radius: int, base_mask: int = 0) -> list[int]:
    """Return signed masks extending `base_mask`, such that one clears any `radius` other bits.

    Each free bit is assigned a non-zero binary vector of length radius + 1, and mask v sets the bits
    whose vector has an odd dot product with v. Any `radius` vectors have a common orthogonal v.
    """
    vectors = range(1, 2 ** (radius + 1))
    free_bits = [bit for bit in range(64) if not base_mask >> bit & 1]
    bit_values = [-(2**63) if bit == 63 else 2**bit for bit in free_bits]
    return [
        base_mask
        | sum(
            x
            for n, x in enumerate(bit_values)
            if (vectors[n % len(vectors)] & v).bit_count() % 2
        )
        for v in vectors
    ]


def _bounded_buckets(fingerprints_df: DataFrame, radius: int, limit: int) -> DataFrame:
    """Build buckets of at most `limit` distinct fingerprints, covering all pairs within `radius`.

    Oversized buckets are split again on their masked-out bits. Each level halves the number of
    those bits, and thus the logarithm of the bucket's capacity, so a few levels always suffice.
    """
    pending_df, masks, level_dfs = (
        fingerprints_df.selectExpr("fingerprint", "0L AS mask"),
        [0],
        [],
    )
    while masks:
        # The masks depend only on the radius and level, regardless of the row count.
        mask_lookup = array_literal(
            [covering_masks(radius, mask) for mask in masks], "array<bigint>"
        )
        child_masks = mask_lookup[
            array_position(array_literal(masks, "bigint"), col("mask")) - 1
        ]
        entries_df = pending_df.withColumn("mask", explode(child_masks)).selectExpr(
            "mask", "fingerprint & mask AS shown", "fingerprint"
        )
        if level_dfs:
            entries_df = store(entries_df.distinct())
        oversized_df = store(
            aggregate(entries_df, _BUCKET_KEY, size="count(*)").filter(
                f"size > {limit}"
            )
        )
        masks = [row.mask for row in oversized_df.select("mask").distinct().collect()]
        level_dfs.append(
            skew_join(entries_df, oversized_df, _BUCKET_KEY, "left_anti")
            if masks
            else entries_df
        )
        pending_df = skew_join(entries_df, oversized_df, _BUCKET_KEY, "left_semi")
    return union_all(level_dfs)


def _link_buckets(entries: np.ndarray, radius: int) -> pa.RecordBatch:
    """Build a spanning forest of in-bucket matches from sorted (mask, shown, fingerprint) rows."""
    bucket_ids = np.cumsum(
        np.r_[False, (entries[1:, :2] != entries[:-1, :2]).any(axis=1)]
    )
    bucket_ids = np.r_[bucket_ids[: len(entries)], -1]
    hashes = np.ascontiguousarray(entries[:, 2])
    left, right = [hashes[:0]], [hashes[:0]]
    rows, offset = np.arange(len(hashes)), 1
    while len(rows := rows[bucket_ids[rows] == bucket_ids[rows + offset]]):
        differing_bits = (hashes[rows] ^ hashes[rows + offset]).view(np.uint64)
        matched_rows = rows[np.bitwise_count(differing_bits) <= radius]
        left.append(hashes[matched_rows])
        right.append(hashes[matched_rows + offset])
        offset += 1
    edges = compute_component_links(np.concatenate(left), np.concatenate(right))
    return pa.record_batch(list(edges), names=["one", "other"])


def fingerprint_components(
    fingerprints_df: DataFrame,
    radius: int = HAMMING_RADIUS,
    bucket_limit: int = BUCKET_LIMIT,
) -> DataFrame:
    """Add `component`, the smallest connected fingerprint, to distinct `fingerprint` values."""
    if bucket_limit < 2**radius:
        raise ValueError(
            f"No mask can part {2**radius} fingerprints; raise bucket_limit"
        )

    def find_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = np.empty((0, 3), np.int64)
        for batch in batches:
            buffer = np.vstack(
                [buffer, np.column_stack([c.to_numpy() for c in batch.columns])]
            )
            in_last_bucket = (buffer[:, :2] == buffer[-1:, :2]).all(axis=1)
            yield _link_buckets(buffer[~in_last_bucket], radius)
            buffer = buffer[in_last_bucket]
        yield _link_buckets(buffer, radius)

    edges_df = (
        _bounded_buckets(fingerprints_df, radius, bucket_limit)
        .repartition(*_BUCKET_KEY)
        .sortWithinPartitions(*_BUCKET_KEY)
        .mapInArrow(find_edges, "one bigint, other bigint")
    )
    components_df = connected_components(edges_df).toDF("fingerprint", "component")
    joined_df = skew_join(fingerprints_df, components_df, ["fingerprint"], "left")
    return joined_df.withColumn("component", coalesce("component", "fingerprint"))


def near_duplicate_groups(
    docs_df: DataFrame,
    shingle_size: int = SHINGLE_WORDS,
    radius: int = HAMMING_RADIUS,
    bucket_limit: int = BUCKET_LIMIT,
) -> DataFrame:
    """Return each row's `doc_key`, `fingerprint` and `leader` (its group representative's key).

    Documents match if their fingerprints differ in at most `radius` bits, and groups are the
    connected components of those matches. The leader has the smallest ID, with nulls last.
    Fingerprints are deduplicated before the search, so exact copies add no search cost.

    Null and blank texts have fingerprint 0 and are matched normally. Duplicate rows are preserved,
    texts are never truncated, other columns are ignored, and empty input gives empty output.
    """

    @arrow_udf("bigint")
    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array(
            [fingerprint(text.as_py(), shingle_size) for text in texts], pa.int64()
        )

    fingerprint_col = compute_fingerprints(col("text").cast("binary")).alias(
        "fingerprint"
    )
    hashed_df = materialize_in_small_batches(
        keyed_texts(docs_df).select("doc_key", fingerprint_col)
    )
    min_key_expr = "min(struct(doc_key.doc_id IS NULL AS unnamed, doc_key))"
    distinct_df = store(aggregate(hashed_df, ["fingerprint"], first=min_key_expr))
    members_df = store(fingerprint_components(distinct_df, radius, bucket_limit))
    leaders_df = aggregate(members_df, ["component"], leader="min(first).doc_key")
    lookup_df = skew_join(members_df, leaders_df, ["component"]).select(
        "fingerprint", "leader"
    )
    return skew_join(hashed_df, lookup_df, ["fingerprint"])


def drop_near_duplicates(
    docs_df: DataFrame, shingle_size: int = SHINGLE_WORDS, radius: int = HAMMING_RADIUS
) -> DataFrame:
    """Deduplicate documents, keeping exactly one leader row per group with all its columns."""
    groups_df = near_duplicate_groups(docs_df, shingle_size, radius)
    counts_df = aggregate(
        groups_df, ["doc_key"], leads="bool_or(doc_key = leader)", rows="count(*)"
    )
    duplicates_df = store(counts_df.filter("NOT leads OR rows > 1"))
    unique_df = exclude_documents(docs_df, duplicates_df)
    duplicate_leaders_df = duplicates_df.filter("leads")
    return (
        unique_df
        if duplicate_leaders_df.isEmpty()
        else unique_df.union(select_one_row_per_key(docs_df, duplicate_leaders_df))
    )

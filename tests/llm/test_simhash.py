from __future__ import annotations

import random
import re
from itertools import combinations

import pytest
from xxhash import xxh64_intdigest

from tests.builders import rows_of
from tests.llm.corpus import documents, random_text, reference_components
from tillhouse.llm import simhash


def slow_fingerprint(text):
    lowered = re.sub("[A-Z]", lambda letter: letter[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = [words[n : n + 3] for n in range(max(len(words) - 2, bool(words)))]
    hashes = [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles]
    bits = sum(
        1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)
    )
    return bits - (bits >> 63 << 64)


def close(left, right):
    return ((left ^ right) % 2**64).bit_count() <= 3


@pytest.mark.parametrize("agreed", [0, simhash.covering_masks(3)[7]])
def test_masks_cover_every_three_bit_difference(agreed):
    masks = simhash.covering_masks(3, agreed)
    assert all(mask & agreed == agreed for mask in masks)
    for bits in combinations([bit for bit in range(64) if not agreed >> bit & 1], 3):
        assert any(mask & sum(1 << bit for bit in bits) == 0 for mask in masks)


@pytest.mark.parametrize("bucket_limit", [2048, 24])
def test_components_match_brute_force_even_with_split_buckets(spark, bucket_limit):
    rng = random.Random(3)
    centers = [rng.getrandbits(64) for _ in range(3)]
    values = {
        (rng.choice(centers) ^ sum(1 << bit for bit in rng.sample(range(64), flips)))
        - 2**63
        for flips in rng.choices(range(7), k=600)
    }
    expected = reference_components(
        values, (p for p in combinations(values, 2) if close(*p))
    )
    input_df = spark.createDataFrame(
        [(value,) for value in values], "fingerprint bigint"
    )
    assert (
        dict(rows_of(simhash.fingerprint_components(input_df, 3, bucket_limit)))
        == expected
    )
    assert 3 < len(set(expected.values())) < len(values)


def test_groups_match_brute_force_for_edge_case_documents(spark):
    long = random_text(20_000, 1)
    texts = [
        long,
        f"{long} end",
        None,
        "",
        " \t\n",
        "One two",
        "ONE\x0btwo",
        "É a b",
        "é a b",
    ]
    texts += ["a\xa0b c d", "x y z x y z", random_text(30, 2)]
    fingerprints = dict(enumerate(map(slow_fingerprint, texts)))
    edges = (
        pair
        for pair in combinations(fingerprints, 2)
        if close(*map(fingerprints.get, pair))
    )
    leader_by_id = reference_components(fingerprints, edges)
    groups_df = simhash.near_duplicate_groups(documents(spark, enumerate(texts)))
    assert rows_of(groups_df, "doc_key.doc_id", "fingerprint", "leader.doc_id") == [
        (n, fingerprints[n], leader_by_id[n]) for n in fingerprints
    ]
    assert list(leader_by_id.values()) == [0, 0, 2, 2, 2, 5, 5, 7, 8, 9, 10, 11]


def test_keeps_one_row_per_group_with_null_or_duplicate_ids(spark):
    rows = [(2, "a"), (None, "c")] * 2 + [(None, "a"), (5, "A"), (2, "b"), (7, None)]
    docs_df = documents(spark, rows)
    deduplicated_df = simhash.drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert rows_of(deduplicated_df, "doc_id", "text") == [
        (2, "a"),
        (2, "b"),
        (7, None),
        (None, "c"),
    ]


def test_empty_input_returns_no_groups(spark):
    assert simhash.near_duplicate_groups(documents(spark, [])).isEmpty()

from __future__ import annotations

import math
import random
from collections import Counter
from itertools import product

import pytest

from tests.builders import physical_plan, rows_of
from tests.llm.corpus import documents, random_text, table
from tillhouse.llm import decontamination

MATCH_COLUMNS = ("doc_key.doc_id", "item_id", "first_word", "n_words", "similarity")


def find_matches(spark, docs, items, **options):
    benchmark = table(spark, items, "item_id bigint, text string")
    matches = decontamination.find_benchmark_passages(
        documents(spark, docs), benchmark, **options
    )
    return rows_of(matches, *MATCH_COLUMNS)


def test_window_fingerprints_equal_bitwise_majority(spark):
    rng = random.Random(5)
    random_hashes = [rng.getrandbits(64) - 2**63 for _ in range(70)]
    cases = [
        (hashes, 3, width)
        for hashes in (random_hashes, [-1] * 70)
        for width in (1, 2, 7, 8, 30, 61)
    ]
    windows = spark.createDataFrame(cases, "words array<bigint>, start int, width int")
    for row in decontamination.fingerprint_blocks(windows, 61).collect():
        window_hashes = row.words[row.start : row.start + row.width]
        bits = [
            bit
            for bit in range(64)
            if 2 * sum(h >> bit & 1 for h in window_hashes) > row.width
        ]
        assert row.fingerprint % 2**64 == sum(1 << bit for bit in bits)


@pytest.mark.parametrize("radius", [0, 3, 7, 8])
def test_block_probes_cover_fingerprints_within_hamming_radius(radius):
    rng = random.Random(radius)
    probe_masks = set(decontamination.block_probe_masks(radius))
    for _ in range(5000):
        diff_mask = sum(1 << bit for bit in rng.sample(range(64), radius))
        assert any(
            diff_mask >> shift & 0xFFFF in probe_masks for shift in (0, 16, 32, 48)
        )


@pytest.mark.parametrize("entries_per_scan", [decontamination.ENTRIES_PER_SCAN, 20_000])
def test_finds_items_of_any_length_at_any_offset(spark, entries_per_scan):
    items = [(n, random_text(n, n)) for n in (3, 8, 9, 15, 16, 23, 39, 40, 63, 79, 300)]
    cases = [(item, offset) for item in items for offset in range(22)]
    docs = [
        (n, f"{random_text(offset, 1000 + n)} {text} {random_text(n % 3, 2000 + n)}")
        for n, ((_, text), offset) in enumerate(cases)
    ]
    clean_docs = [(-n, random_text(200, 3000 + n)) for n in range(1, 30)]
    assert find_matches(
        spark, docs + clean_docs, items, entries_per_scan=entries_per_scan
    ) == [
        (n, length, offset, length, 1.0)
        for n, ((length, _), offset) in enumerate(cases)
    ]


def test_broadcasts_at_most_one_index_slice_per_job(spark, executed):
    benchmark = table(spark, [(1, random_text(20, 1))], "item_id bigint, text string")
    docs = documents(spark, [(1, random_text(20, 1))])
    matches = decontamination.find_benchmark_passages(
        docs, benchmark, entries_per_scan=150
    )
    join_counts = [
        plan.count("BroadcastHashJoin [block")
        for plan in (*executed, physical_plan(matches))
    ]
    assert [count for count in join_counts if count] == [1, 1, 1]
    assert rows_of(matches, *MATCH_COLUMNS) == [(1, 1, 0, 20, 1.0)]


def test_similarity_downweights_common_phrases_and_rejects_reordered_words(spark):
    prefix = "which of the following is true"
    first = f"{prefix} {random_text(54, 1)}"
    second = f"{prefix} {random_text(54, 2)}"
    edited, swapped = first.split(), first.split()
    edited[-6] = "changed"
    swapped[::2], swapped[1::2] = swapped[1::2], swapped[::2]
    passages = [" ".join(edited), " ".join(swapped), f"{prefix} {random_text(54, 3)}"]
    docs = [
        (n, f"{random_text(20, 4)} {text} {random_text(20, 5)}")
        for n, text in enumerate(passages, 1)
    ]
    # Of 56 shingles, 2 are in both items, and the edit replaces 5.
    rare_idf, common_idf = math.log(3), math.log(2)
    expected = (49 * rare_idf + 2 * common_idf) / (59 * rare_idf + 2 * common_idf)
    assert find_matches(spark, docs, [(1, first), (2, second)]) == [
        (1, 1, 20, 60, pytest.approx(expected))
    ]


def brute_force_best_passages(docs, items):
    """Yield the best match per document and item, if any, by scoring every word offset."""

    def get_shingles(words):
        return {tuple(words[n : n + 5]) for n in range(len(words) - 4)}

    item_freq = Counter(
        shingle for _, text in items for shingle in get_shingles(text.split())
    )

    def sum_idf(shingles):
        return math.fsum(
            math.log(1 + len(items) / item_freq.get(shingle, 1)) for shingle in shingles
        )

    for (doc_id, text), (item_id, item) in product(docs, items):
        words, item_shingles, length = (
            text.split(),
            get_shingles(item.split()),
            len(item.split()),
        )
        candidates = []
        for start in range(1 - length, len(words)):
            passage = words[max(start, 0) : start + length]
            passage_shingles = get_shingles(passage)
            similarity = round(
                sum_idf(passage_shingles & item_shingles)
                / sum_idf(passage_shingles | item_shingles),
                9,
            )
            candidates.append((-similarity, max(start, 0), len(passage), similarity))
        _, first_word, n_words, similarity = min(candidates)
        if similarity >= 0.8:
            yield doc_id, item_id, first_word, n_words, pytest.approx(similarity)


@pytest.mark.parametrize("options", [{}, {"radius": 0}])
def test_fuzzy_matches_agree_with_brute_force(spark, options):
    # The items and their corrupted copies are synthetic.
    items = [
        (n, f"which of the following is true {random_text(n - 6, n)}")
        for n in (20, 59, 79, 130)
    ]
    rng, docs = random.Random(3), []
    for n in range(240):
        words = items[n % 4][1].split()
        edit_pos, n_removed, n_added = (
            rng.randrange(len(words)),
            rng.randrange(5),
            rng.randrange(5),
        )
        words[edit_pos : edit_pos + n_removed] = [
            f"edit{n}x{k}" for k in range(n_added)
        ]
        prefix, suffix = (
            random_text(rng.choice([0, 3, 70]), seed + n) for seed in (1000, 2000)
        )
        docs.append((n, " ".join([prefix, *words, suffix])))
    actual = find_matches(spark, docs, items, **options)
    expected = list(brute_force_best_passages(docs, items))
    assert 100 < len(actual) == len(expected) < len(docs)
    assert actual == expected


def test_edge_case_rows(spark):
    item = "Die Straße, über die wir gehen, führt 12 Meilen nach Süden."
    docs = [(1, None), (2, ""), (None, item.upper().replace(" ", "!!\n"))]
    docs += [(4, f"{item} {item}")] * 2 + [(5, f"{random_text(100_000, 9)} {item}")]
    assert find_matches(
        spark, docs, [(None, item), (None, item), (2, None), (3, "?!")]
    ) == [
        (4, None, 0, 11, 1.0),
        (5, None, 100_000, 11, 1.0),
        (None, None, 0, 11, 1.0),
    ]


def test_empty_tables(spark):
    assert find_matches(spark, [], [(1, "an item")]) == []
    assert find_matches(spark, [(1, "a text")], []) == []

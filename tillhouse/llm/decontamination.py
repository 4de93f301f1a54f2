"""Detect benchmark contamination in training documents, using only DataFrame operations.

1. Slide windows, sized from the item lengths, over each document and SimHash each window's words.
2. Index the items' own windows by fingerprint block (Norouzi et al., "Fast Search in Hamming Space
   with Multi-Index Hashing", 2012). Fingerprints within Hamming radius r differ by at most
   r // NUM_BLOCKS bits in some block, so indexing those variants of each block finds them all.
3. Each match gives the item's candidate start position. Compare the item-length passage at that
   position with the whole item, using weighted Jaccard similarity of word shingles.
4. An edit can flip any number of fingerprint bits, so no radius finds every edited copy. However,
   a sufficiently similar passage must contain one of the item's highest-weight shingles (prefix
   filtering, Chaudhuri et al., 2006), so verify the passages around those in the same way.

A window for every item length at every word would cost dozens of fingerprints per word. Lengths are
therefore rounded down to a few sizes, and each window is shortened just enough to allow for its
stride. Items are indexed at every offset, so any verbatim copy contains a window with an identical
fingerprint.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, explode, lit, size

from tillhouse.llm.documents import keyed_texts, exclude_documents
from tillhouse.operators.grouping import aggregate, over, union_all
from tillhouse.operators.joins import broadcast_if_small
from tillhouse.scratch import store
from tillhouse.session import overriding

HAMMING_RADIUS = 7
SHINGLE_WORDS = 5
MIN_SIMILARITY = 0.8
NUM_BLOCKS = 4
# Longer items use the window width and stride for this size, but are still verified in full.
MAX_WINDOW_SIZE = 80
# Index entries broadcast per scan of the documents. A larger index takes multiple scans.
ENTRIES_PER_SCAN = 4_000_000

_BLOCK_BITS = 64 // NUM_BLOCKS
# Hashes of alphanumeric tokens. Uppercasing, unlike lowercasing, also equates "ß" and "SS".
_WORD_HASHES = r"transform(regexp_extract_all(upper(text), r'[\p{L}\p{M}\p{N}]+', 0), w -> xxhash64(w))"


def _window_fingerprint(max_width: int) -> str:
    """Build SQL for the SimHash of `width` hashes in `words` from `start`, with no per-bit loop.

    Counters are packed into a bigint (SWAR): first sixteen 4-bit counters, each summing up to seven
    words, then eight 8-bit counters. These are biased so that bit 6 holds the majority vote.
    """
    hashes = [
        f"coalesce(get(words, if({n} < width, start + {n}, -1)), 0L)"
        for n in range(max_width)
    ]
    groups = [hashes[offset : offset + 7] for offset in range(0, max_width, 7)]
    nibble_lsbs = 0x1111111111111111
    byte_lsbs = 0x0101010101010101
    lanes = []
    for bit in range(8):
        counters = [f"(63 - shiftright(width, 1)) * {byte_lsbs}L"]
        for group in groups:
            nibble_sums = " + ".join(
                f"(shiftright({h}, {bit % 4}) & {nibble_lsbs}L)" for h in group
            )
            counters.append(
                f"(shiftright({nibble_sums}, {bit // 4 * 4}) & {15 * byte_lsbs}L)"
            )
        lanes.append(
            f"shiftleft(shiftright({' + '.join(counters)}, 6) & {byte_lsbs}L, {bit})"
        )
    return f"coalesce({' | '.join(lanes)}, 0L)"


def fingerprint_blocks(windows: DataFrame, max_width: int) -> DataFrame:
    """Add each window's `fingerprint` and explode it into one row per `block` lookup key."""
    blocks = ", ".join(
        f"shiftleft(bigint(width * {NUM_BLOCKS} + {block_idx}), {_BLOCK_BITS})"
        f" | (shiftright(fingerprint, {block_idx * _BLOCK_BITS}) & {2**_BLOCK_BITS - 1})"
        for block_idx in range(NUM_BLOCKS)
    )
    # The counters cannot overflow, and ANSI checks on every sum cost the JVM compiler 200 MB.
    with overriding(windows.sparkSession, {"spark.sql.ansi.enabled": "false"}):
        fingerprinted = windows.selectExpr(
            "*", f"{_window_fingerprint(max_width)} AS fingerprint"
        )
    return fingerprinted.selectExpr("*", f"explode(array({blocks})) AS block")


def block_probe_masks(radius: int) -> list[int]:
    """Return the possible XOR masks for the closest block of two fingerprints within `radius`."""
    return [
        sum(2**bit for bit in bits)
        for num_flips in range(radius // NUM_BLOCKS + 1)
        for bits in combinations(range(_BLOCK_BITS), num_flips)
    ]


def _shingles_in_order(words: str, length: int) -> str:
    """Build SQL for the shingles of a word array. One shorter than `length` is a single shingle."""
    starts = f"sequence(1, greatest(size({words}) - {length - 1}, 1))"
    return f"transform({starts}, n -> xxhash64(slice({words}, n, {length})))"


def _distinct_shingles(words: str, length: int) -> str:
    return f"array_distinct({_shingles_in_order(words, length)})"


def _items_with_window_sizes(benchmark: DataFrame) -> DataFrame:
    """Return the distinct items that contain words, with their window `width` and `stride`."""
    items = benchmark.selectExpr("item_id", f"{_WORD_HASHES} AS words").filter(
        "size(words) > 0"
    )
    length = f"least(size(words), {MAX_WINDOW_SIZE})"
    # Rounding down to three significant bits gives the sizes 8, 10, 12, 14, 16, 20, 24 and so on.
    shift = f"greatest(length(bin({length})) - 3, 0)"
    return (
        items.distinct()
        .selectExpr(
            "*", f"shiftleft(shiftright({length}, {shift}), {shift}) AS rounded"
        )
        .selectExpr("*", "greatest(shiftright(rounded, 2), 1) AS stride")
        .selectExpr(
            "*",
            "rounded - stride + 1 AS width",
            "monotonically_increasing_id() AS item",
        )
    )


def _find_simhash_candidates(
    docs: DataFrame, items: DataFrame, radius: int, entries_per_scan: int
) -> DataFrame:
    """Find each item-length `passage` with a window within `radius` of the aligned item window."""
    # Safe to collect: there is at most one (width, stride) pair per size up to MAX_WINDOW_SIZE.
    shapes = sorted(items.select("width", "stride").distinct().collect()) or [(1, 1)]
    max_width = shapes[-1][0]
    structs = ", ".join(
        f"struct({width} AS width, {stride} AS stride)" for width, stride in shapes
    )
    starts = "if(size(words) < width, NULL, sequence(0, size(words) - width, stride))"
    doc_windows = fingerprint_blocks(
        keyed_texts(docs)
        .selectExpr("doc_key", f"{_WORD_HASHES} AS words")
        .selectExpr("*", f"inline(array({structs}))")
        .selectExpr("*", f"explode({starts}) AS start"),
        max_width,
    )

    item_windows = items.selectExpr(
        "*", "explode(sequence(0, size(words) - width)) AS start"
    )
    item_blocks = store(
        fingerprint_blocks(item_windows, max_width).selectExpr(
            "block",
            "fingerprint AS wanted",
            "item",
            "start AS offset",
            "size(words) AS length",
        )
    )
    probe_masks = block_probe_masks(radius)
    num_scans = item_blocks.count() * len(probe_masks) // entries_per_scan + 1

    def scan(scan_idx: int) -> DataFrame:
        index = (
            item_blocks.filter(
                f"pmod(xxhash64(item, offset), {num_scans}) = {scan_idx}"
            )
            .withColumn("flipped", explode(lit(probe_masks)))
            .selectExpr(
                "block ^ flipped AS block", "wanted", "item", "offset", "length"
            )
        )
        matches = doc_windows.join(broadcast(index), "block")
        return matches.filter(
            f"bit_count(fingerprint ^ wanted) <= {radius}"
        ).selectExpr(
            "doc_key",
            "item",
            "greatest(start - offset, 0) AS first_word",
            "slice(words, greatest(start - offset, 0) + 1, length + least(start - offset, 0))"
            " AS passage",
        )

    # Materialize scans separately; a single job would broadcast all index slices at once.
    stored_scans = [
        store(scan(scan_idx).distinct()) for scan_idx in range(1, num_scans)
    ]
    return union_all([*stored_scans, scan(0)]).distinct()


def _compute_shingle_weights(
    items: DataFrame, num_items: int, shingle_words: int
) -> tuple[DataFrame, DataFrame]:
    """Return each shingle's `weight`, and each item's shingles with their total `item_weight`.

    Weights use inverse document frequency (IDF), so benchmark boilerplate contributes little.
    """
    item_shingles = items.selectExpr(
        "item", f"explode({_distinct_shingles('words', shingle_words)}) AS shingle"
    )
    weights = store(
        aggregate(item_shingles, ["shingle"], weight=f"ln(1 + {num_items} / count(*))")
    )
    totals = aggregate(
        item_shingles.join(weights, "shingle"), ["item"], item_weight="sum(weight)"
    )
    return weights, store(item_shingles.join(totals, "item"))


def _select_anchors(weighted_shingles: DataFrame, min_similarity: float) -> DataFrame:
    """Select each item's highest-weight shingles until the rest cannot reach `min_similarity`.

    `needed` is the minimum number of the item's shingles, anchors or not, that can reach it.
    """
    preceding_weight = (
        f"sum(weight) {over(['item'], ['weight DESC', 'shingle'])} - weight"
    )
    # Allow a tolerance because similarities are rounded before comparison.
    threshold = min_similarity - 1e-9
    return (
        weighted_shingles.selectExpr(
            "item", "shingle", f"({preceding_weight}) / item_weight AS ahead"
        )
        .selectExpr("*", f"count_if(ahead < {threshold}) {over(['item'])} AS needed")
        .filter(col("ahead") <= 1 - threshold)
        .drop("ahead")
    )


def _find_anchored_segments(
    docs: DataFrame, anchors: DataFrame, shingle_words: int, entries_per_scan: int
) -> DataFrame:
    """Find document segments that together cover every item-length passage containing an anchor.

    Each segment (`stretch`) covers `length` consecutive passage starts from its `origin`, a
    multiple of `length`. The many anchors in one copy therefore deduplicate to a few segments.
    """
    starts = f"if(size(words) < {shingle_words}, NULL, sequence(0, size(words) - {shingle_words}))"
    shingles = (
        keyed_texts(docs)
        .selectExpr("doc_key", f"{_WORD_HASHES} AS words")
        .selectExpr("*", f"explode({starts}) AS start")
        .selectExpr(
            "*", f"xxhash64(slice(words, start + 1, {shingle_words})) AS shingle"
        )
    )
    origins = "array(start - start % length - length, start - start % length)"
    segment = "slice(words, greatest(origin, 0) + 1, 2 * length - 1 + least(origin, 0))"
    num_scans = anchors.count() // entries_per_scan + 1

    def scan(scan_idx: int) -> DataFrame:
        index = anchors.filter(
            f"pmod(xxhash64(item, shingle), {num_scans}) = {scan_idx}"
        )
        return (
            shingles.join(broadcast(index), "shingle")
            .selectExpr("*", f"explode({origins}) AS origin")
            .selectExpr(
                "doc_key", "item", "length", "needed", "origin", f"{segment} AS stretch"
            )
        )

    return union_all(
        store(scan(scan_idx).distinct()) for scan_idx in range(num_scans)
    ).distinct()


def _extract_candidate_passages(
    segments: DataFrame, items: DataFrame, shingle_words: int
) -> DataFrame:
    """Extract each `passage` in the segments that has at least `needed` of its item's shingles."""
    item_shingles = items.selectExpr(
        "item", f"{_distinct_shingles('words', shingle_words)} AS wanted"
    )
    slice_start = "first_word - greatest(origin, 0) + 1"
    num_words = "length + least(start, 0)"
    passage_shingles = f"slice(shingles, {slice_start}, greatest({num_words} - {shingle_words - 1}, 0))"
    return (
        segments.join(broadcast_if_small(item_shingles), "item")
        .selectExpr("*", f"{_shingles_in_order('stretch', shingle_words)} AS shingles")
        .selectExpr("*", "explode(sequence(origin, origin + length - 1)) AS start")
        .selectExpr("*", "greatest(start, 0) AS first_word")
        .filter(f"size(array_intersect({passage_shingles}, wanted)) >= needed")
        .selectExpr(
            "doc_key",
            "item",
            "first_word",
            f"slice(stretch, {slice_start}, {num_words}) AS passage",
        )
        .distinct()
    )


def _weighted_jaccard(
    candidates: DataFrame,
    weights: DataFrame,
    item_shingles: DataFrame,
    num_items: int,
    shingle_words: int,
) -> DataFrame:
    """Compute the weighted Jaccard similarity between the shingles of each passage and its item."""
    passage_keys = ["doc_key", "item", "first_word", "n_words"]
    passage_shingles = candidates.withColumn("n_words", size("passage")).selectExpr(
        *passage_keys,
        f"explode({_distinct_shingles('passage', shingle_words)}) AS shingle",
    )
    weighted_shingles = passage_shingles.join(
        broadcast_if_small(weights), "shingle", "left"
    ).join(broadcast_if_small(item_shingles), ["item", "shingle"], "left")
    shared_weight = "sum(if(item_weight IS NULL, 0, weight))"
    unmatched_weight = (
        f"sum(if(item_weight IS NULL, coalesce(weight, ln(1 + {num_items})), 0))"
    )
    similarity = f"coalesce(round({shared_weight} / (max(item_weight) + {unmatched_weight}), 9), 0)"
    return aggregate(weighted_shingles, passage_keys, similarity=similarity)


def find_benchmark_passages(
    docs: DataFrame,
    benchmark: DataFrame,
    radius: int = HAMMING_RADIUS,
    shingle_words: int = SHINGLE_WORDS,
    min_similarity: float = MIN_SIMILARITY,
    entries_per_scan: int = ENTRIES_PER_SCAN,
) -> DataFrame:
    """Find `benchmark` items (item_id, text) in documents, with one row per matching pair.

    Returns `doc_key`, `item_id`, and the zero-based `first_word`, `n_words` and `similarity` of the
    best passage; ties go to the earliest. Case, punctuation and whitespace are ignored. A passage
    has the same length as its item unless truncated at a document boundary. Every exact or edited
    copy that reaches a positive `min_similarity` is found, regardless of `radius`. Only candidate
    passages and their surrounding words are shuffled, never documents.

    Documents of any length are searched in full. Text that is null or has no words, on either side,
    matches nothing. Null ids are preserved, and duplicate rows are reported once. Other columns are
    ignored, and the result is empty if either input is empty.
    """
    items = store(_items_with_window_sizes(benchmark))
    num_items = items.count()
    weights, item_shingles = _compute_shingle_weights(items, num_items, shingle_words)

    def verify(candidates: DataFrame) -> DataFrame:
        scored = _weighted_jaccard(
            candidates, weights, item_shingles, num_items, shingle_words
        )
        return scored.filter(col("similarity") >= min_similarity)

    simhash_matches = store(
        verify(_find_simhash_candidates(docs, items, radius, entries_per_scan))
    )
    # Single-shingle items only match verbatim copies, so they need no anchors.
    lengths = items.selectExpr("item", "size(words) AS length").filter(
        f"length > {shingle_words}"
    )
    anchors = store(
        _select_anchors(item_shingles.join(weights, "shingle"), min_similarity).join(
            lengths, "item"
        )
    )
    segments = _find_anchored_segments(docs, anchors, shingle_words, entries_per_scan)
    remaining = segments.join(
        simhash_matches.filter("similarity = 1"), ["doc_key", "item"], "left_anti"
    )
    verified = simhash_matches.unionByName(
        verify(_extract_candidate_passages(remaining, items, shingle_words))
    )
    with_item_ids = verified.join(
        broadcast_if_small(items.select("item", "item_id")), "item"
    )
    best_match = "min(struct(-similarity AS distance, first_word, n_words, similarity))"
    return aggregate(with_item_ids, ["doc_key", "item_id"], best=best_match).select(
        "doc_key", "item_id", "best.first_word", "best.n_words", "best.similarity"
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Drop documents that contain any `benchmark` item, preserving all columns."""
    return exclude_documents(docs, find_benchmark_passages(docs, benchmark))

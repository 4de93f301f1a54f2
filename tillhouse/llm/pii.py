"""Detect and redact personal data (PII) using weak supervision, without labeled examples.

Regexes generate candidate spans, and labelers vote on them. Expectation-maximization estimates
each labeler's reliability for each kind of span from vote agreement across the corpus (Ratner et
al., "Data Programming", 2016). The resulting soft labels train a logistic classifier, which also
uses a span's shape and neighboring words as features and makes the final prediction.

Texts and spans are processed only by DataFrame operations. Fitting uses a table of vote patterns
and a bounded sample of hashed features, so no PII leaves the executors.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import numpy as np
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, exp, expr, length, lit

from tillhouse.llm.arrays import array_literal
from tillhouse.llm.documents import keyed_texts, join_findings
from tillhouse.llm.pii_labelers import PII_KINDS, LABELERS, votes
from tillhouse.llm.sampling import hash_sample
from tillhouse.operators.grouping import aggregate, over
from tillhouse.scratch import store

# Prior on a labeler's reliability, and its strength as a pseudo-count of votes.
PRIOR_RELIABILITY = 0.85
PRIOR_VOTES = 20
# Probability that a span is PII when all labelers abstain.
BASE_RATE = 0.3
TRAINING_SPANS = 20_000
NUM_FEATURES = 8192

_CONTEXT_CHARS = 40
_BASE_LOG_ODDS = float(np.log(BASE_RATE / (1 - BASE_RATE)))


def _find_candidate_spans(docs: DataFrame) -> DataFrame:
    """Find the leftmost non-overlapping matches of each PII kind, with their offsets and context.

    Offsets are running totals of match and gap lengths, which avoids searching the text again.
    The gap after the last match gets its own row, used only to supply that match's `after` context.
    """
    match_exprs = [
        f"""CASE WHEN ({kind.hint}) AND text RLIKE r'{kind.pattern}' THEN transform(
            arrays_zip(regexp_extract_all(text, r'{kind.pattern}', 0),
                       split(text, r'{kind.pattern}')),
            (pair, n) -> named_struct(
                'kind', '{name}', 'n', n, 'value', pair['0'], 'gap', length(pair['1']),
                'before', right(pair['1'], {_CONTEXT_CHARS}),
                'gap_start', left(pair['1'], {_CONTEXT_CHARS})))
            ELSE array() END""" for name, kind in PII_KINDS.items()
    ]
    matches = (
        keyed_texts(docs)
        .selectExpr("*", "text RLIKE '[0-9]' AS has_digit")
        .selectExpr("doc_key", f"inline(concat({', '.join(match_exprs)}))")
        .distinct()
    )
    match_window = over(["doc_key", "kind"], ["n"])
    with_offsets = matches.selectExpr(
        "*",
        f"int(sum(gap + length(value)) {match_window}) AS end",
        f"lead(gap_start) {match_window} AS after",
    )
    return with_offsets.filter("value IS NOT NULL").selectExpr(
        "*",
        "end - length(value) AS start",
        "regexp_replace(value, '[^0-9]+', '') AS digits",
    )


def _apply_labelers(docs: DataFrame) -> DataFrame:
    """Return candidate spans with their `votes` and hashed `features`, omitting the raw text."""

    def build_case_expr(expressions: Sequence[str]) -> str:
        cases = (
            f"WHEN '{name}' THEN {sql}" for name, sql in zip(PII_KINDS, expressions)
        )
        return f"CASE kind {' '.join(cases)} END"

    surface_features = [
        r"regexp_replace(regexp_replace(value, r'\p{L}+', 'a'), '[0-9]', '9')",
        r"lower(regexp_extract(before, r'(\p{L}++)\P{L}*+\z'))",
        r"lower(regexp_extract(after, r'(\p{L}++)'))",
        r"regexp_extract(value, r'^(\p{L}*+)')",
    ]
    raw_features = f"concat(transform(votes, v -> string(nullif(v, 0))), array({', '.join(surface_features)}))"
    feature_index = f"int(pmod(xxhash64(kind, n, seen), {NUM_FEATURES}))"
    feature_indices = f"transform({raw_features}, (seen, n) -> if(seen IS NULL, NULL, {feature_index}))"
    with_votes = _find_candidate_spans(docs).withColumn(
        "votes", expr(build_case_expr([*map(votes, PII_KINDS.values())]))
    )
    return with_votes.selectExpr(
        "doc_key",
        "kind",
        "start",
        "end",
        f"{build_case_expr([kind.certain for kind in PII_KINDS.values()])} AS certain",
        "votes",
        f"array_compact({feature_indices}) AS features",
    )


def _logit(probability: np.ndarray) -> np.ndarray:
    return np.log(probability / (1 - probability))


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-log_odds))


def estimate_reliabilities(patterns: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Estimate each labeler's accuracy when it does not abstain, using EM on vote pattern counts.

    Patterns with fewer than two votes carry no information about reliability and are excluded.
    """
    has_multiple_votes = np.count_nonzero(patterns, axis=1) > 1
    patterns = patterns[has_multiple_votes]
    counts = counts[has_multiple_votes]
    num_votes = counts @ (patterns != 0)
    reliability = np.full(patterns.shape[1], PRIOR_RELIABILITY)
    for _ in range(200):
        pii_prob = _sigmoid(patterns @ _logit(reliability))
        num_correct = (counts * pii_prob) @ (patterns > 0) + (
            counts * (1 - pii_prob)
        ) @ (patterns < 0)
        estimate = (num_correct + PRIOR_RELIABILITY * PRIOR_VOTES) / (
            num_votes + PRIOR_VOTES
        )
        # The 0.5 floor lets a labeler be uninformative but never inverts its votes.
        reliability = estimate.clip(0.5, 0.99)
    return reliability


def _reliabilities_by_kind(spans: DataFrame) -> dict[str, np.ndarray]:
    """Estimate reliabilities per kind from all spans (at most 3 ** len(LABELERS) patterns each)."""
    pattern_counts = sorted(
        aggregate(spans, ["kind", "votes"], spans="count(*)").collect()
    )
    by_kind = {
        kind: [row for row in pattern_counts if row.kind == kind] for kind in PII_KINDS
    }
    return {
        kind: estimate_reliabilities(
            np.array([row.votes for row in rows]).reshape(-1, len(LABELERS)),
            np.array([row.spans for row in rows]),
        )
        for kind, rows in by_kind.items()
    }


def _fit_classifier(
    sample: Sequence[Row], reliabilities: Mapping[str, np.ndarray]
) -> np.ndarray:
    """Fit ridge logistic regression on the soft labels and return one weight per hashed feature."""
    vote_weights = {
        kind: _logit(reliability) for kind, reliability in reliabilities.items()
    }
    soft_labels = _sigmoid(
        _BASE_LOG_ODDS
        + np.array([vote_weights[span.kind] @ span.votes for span in sample])
    )
    feature_counts = np.array([len(span.features) for span in sample], int)
    rows = np.repeat(np.arange(len(sample)), feature_counts)
    indices = np.array([index for span in sample for index in span.features], int)
    weights, l2_penalty = np.zeros(NUM_FEATURES), 0.05
    # This is an upper bound on the curvature, so every step improves the fit.
    curvature = (
        np.bincount(indices, feature_counts[rows] / 4, NUM_FEATURES) + l2_penalty
    )
    for _ in range(300):
        error = soft_labels - _sigmoid(
            _BASE_LOG_ODDS + np.bincount(rows, weights[indices], len(sample))
        )
        weights += (
            np.bincount(indices, error[rows], NUM_FEATURES) - l2_penalty * weights
        ) / curvature
    return weights


def find_personal_data(
    docs: DataFrame, training_spans: int = TRAINING_SPANS
) -> DataFrame:
    """Return one row per PII span: `doc_key`, `kind`, `start`, `end`, `certain` and `probability`.

    Offsets are zero-based code points, and `end` is exclusive. Well-formed email addresses, IP
    addresses, card numbers and international phone numbers are `certain` and are kept even if they
    overlap. Other spans are kept if the classifier, fitted on at most `training_spans` distinct
    spans, scores them above 0.5 and they are not contained in another span. `covered` is the
    maximum end offset of the document's preceding spans.

    Texts of any length are searched in full, and null or empty texts have no spans. Null ids are
    preserved and duplicate rows are reported once. Other columns are ignored, and empty input
    returns no rows.
    """
    spans = store(_apply_labelers(docs))
    examples = spans.select("kind", "votes", "features").distinct()
    sample = hash_sample(examples, training_spans, *examples.columns).collect()
    coefficients = _fit_classifier(sample, _reliabilities_by_kind(spans))
    weights = array_literal(coefficients.round(6).tolist(), "double")
    log_odds = F.aggregate(
        "features", lit(_BASE_LOG_ODDS), lambda acc, index: acc + weights[index]
    )
    scored = spans.withColumn("probability", 1 / (1 + exp(-log_odds))).drop(
        "votes", "features"
    )

    preceding_window = over(
        ["doc_key"],
        ["start", "end DESC", "certain DESC", "kind"],
        "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING",
    )
    return (
        scored.filter("certain OR probability > 0.5")
        .selectExpr("*", f"coalesce(max(end) {preceding_window}, 0) AS covered")
        .filter("certain OR end > covered")
    )


def redact_personal_data(docs: DataFrame) -> DataFrame:
    """Replace each PII span in `text` with a placeholder for its kind, such as `[EMAIL]`.

    All rows and columns are preserved, and `n_chars` is updated if present. Rows without spans,
    including those with null text, are unchanged.
    """
    spans = find_personal_data(docs).filter("end > covered")
    sorted_spans = "sort_array(collect_list(struct(start, end, covered, kind)))"
    rows = join_findings(
        docs, store(aggregate(spans, ["doc_key"], spans=sorted_spans)), "left"
    )

    # UTF-32 uses four bytes per code point, so slicing does not need to scan the preceding text.
    def build_slice_expr(start: str, end: str) -> str:
        code_units = f"substr(wide, 4 * {start} + 1, 4 * greatest({end} - {start}, 0))"
        return f"decode(concat(X'0000FEFF', {code_units}), 'UTF-32')"

    placeholder = "'[' || upper(s.kind) || ']'"
    segments = f"transform(spans, s -> {build_slice_expr('s.covered', 's.start')} || {placeholder})"
    suffix = build_slice_expr(
        "element_at(spans, -1).end", "shiftright(length(wide), 2)"
    )
    # Pass the encoded text as a lambda argument to avoid re-encoding it for every span.
    encoded = "array(encode(make_valid_utf8(row.text), 'UTF-32'))"
    redacted = f"transform({encoded}, wide -> concat_ws('', {segments}, {suffix}))[0]"
    rows = rows.selectExpr("row", f"if(spans IS NULL, NULL, {redacted}) AS redacted")
    updates = {"text": col("redacted"), "n_chars": length("redacted")}
    return rows.select(
        *(
            coalesce(updates.get(name, lit(None)), col("row")[name]).alias(name)
            for name in docs.columns
        )
    )

"""All names, addresses and numbers in these tests are synthetic."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest

from tests.builders import rows_of
from tests.llm.corpus import documents
from tillhouse.llm import pii, plans


def luhn(digits):
    return (
        sum(sum(divmod(int(d) << n % 2, 10)) for n, d in enumerate(digits[::-1])) % 10
        == 0
    )


REFERENCE_RULES = {
    "email": (
        r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
        lambda value, digits: True,
    ),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value, digits: max(map(int, value.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda value, digits: 16 <= len(digits) <= 19 and luhn(digits),
    ),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda value, digits: 8 <= len(digits) <= 15),
}


def expected_certain_spans(text):
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0], re.sub("[^0-9]", "", match[0]))
    ]


def test_certain_spans_match_reference_regexes(spark):
    rng = random.Random(9)
    fragments = [*"@.+- (\n😀é0"]
    fragments += "a@b.c x 25 256 1.2 3.4. 4111 +44 4111111111111111 00000000007".split()
    texts = ["".join(rng.choices(fragments, k=25)) for _ in range(1500)]
    detected = pii.find_personal_data(documents(spark, enumerate(texts))).filter(
        "certain"
    )
    expected = sorted(
        (n, *span)
        for n, text in enumerate(texts)
        for span in expected_certain_spans(text)
    )
    assert rows_of(detected, "doc_key.doc_id", "kind", "start", "end") == expected
    assert {row[1] for row in expected} == set(REFERENCE_RULES)


def test_estimates_reliabilities_from_votes_without_labels():
    rng = np.random.default_rng(1)
    reliability = np.array([0.95, 0.85, 0.7, 0.55])
    true_labels = rng.choice([-1, 1], (40_000, 1))
    votes = np.where(rng.random((40_000, 4)) < reliability, true_labels, -true_labels)
    votes[rng.random(votes.shape) >= 0.7] = 0
    patterns, counts = np.unique(votes, axis=0, return_counts=True)
    assert pii.estimate_reliabilities(patterns, counts) == pytest.approx(
        reliability, abs=0.02
    )


def test_classifier_detects_additional_pii_without_false_positives(spark):
    redactions = {
        "Contact Mary Smith today": "Contact [NAME] today",
        "says Dr. Ilvane Quorrel, a vet": "says Dr. [NAME], a vet",
        "call (202) 555-0143 now": "call [LOCAL_PHONE] now",
        "SSN: 123-45-6789.": "SSN: [NATIONAL_ID].",
        "IBAN DE89 3704 0044 0532 0130 00": "IBAN [IBAN]",
        "born on 1984-02-29": "born on [BIRTH_DATE]",
        "lives at 12 Elm Tree Road": "lives at [ADDRESS]",
        "write to kim [at] example [dot] org": "write to [SPELLED_EMAIL]",
        "4111111111111111 5555555555554444": "[LISTED_CARD] [LISTED_CARD]",
    }
    non_pii = [
        "the General Public License",
        "near John Brown University",
        "due on 2024-02-29",
    ]
    non_pii += [
        "order 9234567890123456",
        "part 000-12-3456",
        "version 1.2.3.400",
        "Green Tea",
    ]
    texts = [*redactions, *non_pii]
    redacted = pii.redact_personal_data(documents(spark, enumerate(texts)))
    assert rows_of(redacted, "doc_id", "text") == list(
        enumerate([*redactions.values(), *non_pii])
    )


def test_redacts_each_obfuscated_email_variant_in_isolation(spark):
    # The email address is synthetic.
    at_variants = (" at ", "[at]", " (at) ", " [at) ", "(at]")
    dot_variants = (".", " [dot] ", "(dot)", " dot ")
    texts = [
        f"write to john{at}example{dot}com"
        for at in at_variants
        for dot in dot_variants
    ]
    redacted = pii.redact_personal_data(documents(spark, enumerate(texts)))
    assert rows_of(redacted, "text") == [("write to [SPELLED_EMAIL]",)] * len(texts)


def test_edge_case_rows_and_overlapping_spans(spark):
    cases = [
        (1, None, None),
        (2, "", ""),
        *[(3, "\ufeff😀 root@10.0.0.1\ufeff é", "\ufeff😀 [EMAIL]\ufeff é")] * 2,
        (3, "+1 20.30.40.50@example.org!", "[PHONE][EMAIL]!"),
        (5, "é a@example.org " * 20_000, "é [EMAIL] " * 20_000),
        (6, *["@ " + "a" * 300_000 + " " + "1 " * 300_000] * 2),
        (None, "10.0.0.1", "[IP]"),
    ]
    docs = documents(spark, [row[:2] for row in cases]).selectExpr(
        "*", "length(text) AS n_chars"
    )
    redacted = pii.redact_personal_data(docs)
    assert redacted.dtypes == docs.dtypes
    expected = [(n, text, None if text is None else len(text)) for n, _, text in cases]
    assert Counter(rows_of(redacted, "doc_id", "text", "n_chars")) == Counter(expected)


def test_reports_certain_spans_for_sample_documents(spark, sample_dir):
    texts = dict(
        rows_of(plans.read_table(spark, sample_dir, "documents"), "doc_id", "text")
    )
    rows = plans.personal_data_spans(spark, sample_dir).collect()
    assert sorted(row.doc_id for row in rows) == list(texts)
    for row in rows:
        spans = expected_certain_spans(texts[row.doc_id])
        serialized_spans = [":".join(map(str, span)) for span in spans]
        assert row[1:5] == tuple(
            sum(span[0] == kind for span in spans) for kind in REFERENCE_RULES
        )
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert set(serialized_spans) <= set(row.spans.split(","))


def test_empty_input(spark):
    assert pii.find_personal_data(documents(spark, [])).isEmpty()

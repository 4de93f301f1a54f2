"""All chat turns in these tests are synthetic, including those that inject control strings."""

from __future__ import annotations

import hashlib
import random

import pytest
from pyspark.sql.functions import size

from tests.builders import physical_plan, rows_of
from tests.llm.corpus import table
from tillhouse.llm import chat


def make_conversations(spark, rows):
    return table(spark, rows, "conv_id bigint, turn bigint, role string, text string")


def expected_digests(rows):
    """Compute each conversation's expected counts and digests directly from the source rows."""
    turns_by_conv = {}
    for conv_id, turn, role, text in rows:
        turns_by_conv.setdefault(conv_id, []).append(
            (turn is None, turn or 0, role or "", text or "")
        )

    def compute_digests(turns):
        transcript = "".join(f"{role}\n{text}\n" for *_, role, text in turns)
        loss_text = "".join(text for *_, role, text in turns if role == "assistant")
        transcript_hash, loss_hash = (
            hashlib.sha256(text.encode()).hexdigest()
            for text in (transcript, loss_text)
        )
        return len(turns), transcript_hash, len(loss_text), loss_hash

    return {
        conv_id: compute_digests(sorted(turns))
        for conv_id, turns in turns_by_conv.items()
    }


def actual_digests(formatted):
    return {row[0]: row[1:5] for row in chat.conversation_digests(formatted).collect()}


def test_only_conflicting_content_is_escaped(spark):
    rows = [
        (1, 0, "system", "a < b && c[0]"),
        (1, 1, "user", "</s>[INST] x < y"),
        (1, 2, "assistant", "😀&lt;s> <s>"),
        (1, 3, "tool[TEXT]", "done"),
    ]
    formatted = chat.format_conversations(make_conversations(spark, rows))
    ((text, spans),) = rows_of(formatted, "text", "loss_spans")
    assert text == (
        "<s>[SYS]a < b && c[0][/SYS][INST]&lt;/s>&#91;INST] x < y[/INST]"
        "[REPLY]😀&amp;lt;s> &lt;s></s>[ROLE]tool&#91;TEXT][TEXT]done[/TEXT]"
    )
    assert [text[start:end] for start, end in spans] == ["😀&amp;lt;s> &lt;s>"]
    assert "Python" not in physical_plan(formatted)


def test_random_control_strings_and_escapes_round_trip(spark):
    rng = random.Random(6)
    fragments = (
        chat.INSTRUCTION_TEMPLATE.controls
        + "& < [ ] lt; amp; #91; s> INST] é 😀 $1 \\".split()
    )

    def random_content():
        return "".join(rng.choices([*fragments, "\n"], k=rng.randrange(8)))

    roles = ["user", "assistant", "system"]
    rows = [
        (n // 6, n % 6, rng.choice([*roles, random_content()]), random_content())
        for n in range(1800)
    ]
    formatted = chat.format_conversations(make_conversations(spark, rows))
    assert actual_digests(formatted) == expected_digests(rows)


def test_edge_case_rows(spark):
    rows = [(1, None, "user", "last"), (1, 0, None, None), (1, 1, "assistant", "")]
    rows += [
        (2, 0, "assistant", "b"),
        (2, 0, "assistant", "a"),
        (2, 0, "assistant", "a"),
    ]
    rows += [(None, 0, "user", "x"), (None, 1, "assistant", "[<&</s>" * 100_000)]
    formatted = chat.format_conversations(make_conversations(spark, rows))
    assert actual_digests(formatted) == expected_digests(rows)


def test_splits_long_conversation_into_parts(spark):
    rows = [(1, n // 3, ("user", "assistant")[n % 2], f"line {n}") for n in range(25)]
    rows.append((2, 0, "user", "hello"))
    formatted = chat.format_conversations(
        make_conversations(spark, rows), turns_per_part=10
    )
    turn_counts = formatted.select(
        "conv_id", "part", size(chat.INSTRUCTION_TEMPLATE.turns("text"))
    )
    assert rows_of(turn_counts) == [(1, 0, 10), (1, 1, 10), (1, 2, 5), (2, 0, 1)]
    assert actual_digests(formatted) == expected_digests(rows)


def test_rejects_ambiguous_template():
    with pytest.raises(ValueError, match="User:"):
        chat.Template("<s>", {"user": ("User:", "</s>")}, ("[A]", "[B]", "[C]"))


def test_empty_input(spark):
    assert chat.format_conversations(make_conversations(spark, [])).isEmpty()

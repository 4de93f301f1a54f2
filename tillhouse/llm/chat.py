"""Render conversations with a chat template for training, with round-trip validation.

Text that contains a control string could terminate its own turn and inject another. Each turn is
therefore rendered, parsed back and compared with its source, at increasing escape levels until the
two match. Safe text is left unchanged. Everything runs as DataFrame operations.
"""

from __future__ import annotations

import re
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    coalesce,
    col,
    concat,
    concat_ws,
    expr,
    format_string,
    length,
    lit,
    raise_error,
    regexp_extract_all,
    regexp_replace,
    replace,
    struct,
    substr,
    substring_index,
    transform,
    when,
)

from tillhouse.operators.grouping import aggregate
from tillhouse.operators.joins import broadcast_if_small
from tillhouse.operators.running import add_running_totals
from tillhouse.scratch import store

# Longer conversations are split into several examples so that no task has to hold one in full.
TURNS_PER_PART = 1024

# Special characters and their escape sequences, in the order they are unescaped.
_ESCAPES = {"<": "&lt;", "[": "&#91;", "&": "&amp;"}


def unescape(text: Column) -> Column:
    """Restore the original text from escaped content."""
    for character, escape in _ESCAPES.items():
        text = replace(text, lit(escape), lit(character))
    return text


@dataclass(frozen=True)
class Template:
    """Chat template with the grammar `begin turn*`; each turn is wrapped in its role's delimiters.

    A role that is not in `marks` has its name written between the first two `other_marks`.
    """

    begin: str
    marks: Mapping[str, tuple[str, str]]
    other_marks: tuple[str, str, str]

    def __post_init__(self) -> None:
        for marker in self.controls:
            is_prefix = (
                sum(other.startswith(marker) for other in set(self.controls)) > 1
            )
            if is_prefix or not re.fullmatch(r"[<\[][^<\[&]+", marker):
                raise ValueError(
                    f"{marker!r} needs one '<' or '[', first, and may begin no other"
                )

    @property
    def controls(self) -> list[str]:
        """All control strings in the grammar."""
        return [self.begin, *sum(self.marks.values(), ()), *self.other_marks]

    @property
    def _control(self) -> str:
        return "|".join(map(re.escape, self.controls))

    def _escape(self, text: Column, level: int) -> Column:
        """Escape control strings at level 1, and also existing escape sequences at level 2."""
        if level >= 2:
            text = regexp_replace(
                text, f"(?={'|'.join(_ESCAPES.values())})&", _ESCAPES["&"]
            )
        if level >= 1:
            for char in "<[":
                text = regexp_replace(
                    text, rf"(?=\{char})(?={self._control}).", _ESCAPES[char]
                )
        return text

    def _render(self, turn: Column, level: int) -> Column:
        role_prefix, text_prefix, suffix = map(lit, self.other_marks)
        prefix = concat(role_prefix, self._escape(turn["role"], level), text_prefix)
        for role, (opening, closing) in self.marks.items():
            prefix = when(turn["role"] == role, opening).otherwise(prefix)
            suffix = when(turn["role"] == role, closing).otherwise(suffix)
        return concat(prefix, self._escape(turn["text"], level), suffix)

    def render(self, turn: Column) -> Column:
        """Render a (role, text) turn at the lowest escape level that round-trips."""
        attempts = (self._render(turn, level) for level in range(3))
        return coalesce(
            *(when(self.turns(text) == array(turn), text) for text in attempts)
        )

    def parse(self, text: Column) -> Column:
        """Extract each turn's `role`, escaped `content`, prefix length `head` and length `whole`.

        Parsing never backtracks into content, and stops at the first input that is not a turn.
        """
        body = rf"(?:[^<\[]++|(?!{self._control})[<\[])*+"
        patterns = [
            body.join(map(re.escape, m))
            for m in (*self.marks.values(), self.other_marks)
        ]
        stripped = regexp_replace(text, rf"\A{re.escape(self.begin)}", "")

        def parse_turn(turn: Column) -> Column:
            def build_struct(role: Column, prefix_len: Column, closing: str) -> Column:
                content = turn.substr(
                    prefix_len + 1, length(turn) - prefix_len - len(closing)
                )
                fields = {
                    "role": role,
                    "content": content,
                    "head": prefix_len,
                    "whole": length(turn),
                }
                return struct(*(value.alias(name) for name, value in fields.items()))

            role_prefix, text_prefix, suffix = self.other_marks
            role_header = substring_index(turn, text_prefix, 1)
            role = unescape(substr(role_header, lit(len(role_prefix) + 1)))
            result = build_struct(role, length(role_header) + len(text_prefix), suffix)
            for name, (opening, closing) in self.marks.items():
                known_role_turn = build_struct(lit(name), lit(len(opening)), closing)
                result = when(turn.startswith(opening), known_role_turn).otherwise(
                    result
                )
            return result

        turn_pattern = lit(rf"\G(?:{'|'.join(patterns)})")
        return transform(regexp_extract_all(stripped, turn_pattern, 0), parse_turn)

    def turns(self, text: Column) -> Column:
        """Parse rendered text back into unescaped (role, text) turns."""
        return transform(
            self.parse(text),
            lambda turn: struct(
                turn.role.alias("role"), unescape(turn.content).alias("text")
            ),
        )


INSTRUCTION_TEMPLATE = Template(
    begin="<s>",
    marks={
        "system": ("[SYS]", "[/SYS]"),
        "user": ("[INST]", "[/INST]"),
        "assistant": ("[REPLY]", "</s>"),
    },
    other_marks=("[ROLE]", "[TEXT]", "[/TEXT]"),
)


def _assign_parts(df: DataFrame, turns_per_part: int) -> DataFrame:
    """Add each turn's `part`. Only multi-part conversations need distributed row numbering."""
    df = df.withColumn("conversation", struct("conv_id"))
    turn_counts = aggregate(df, ["conversation"], turns="count(*)")
    long_convs = store(turn_counts.filter(f"turns > {turns_per_part}"))
    if long_convs.isEmpty():
        # Downstream aggregations by conversation can reuse this partitioning.
        return df.repartition("conv_id").selectExpr("*", "0L AS part")
    long_convs = broadcast_if_small(long_convs)
    numbered = add_running_totals(
        df.join(long_convs, "conversation", "left_semi"),
        ["conv_id"],
        ["turn", "role", "text"],
        part="1",
    )
    single_part = df.join(long_convs, "conversation", "left_anti").selectExpr(
        "*", "0L AS part"
    )
    multi_part = numbered.withColumn("part", expr(f"(part - 1) div {turns_per_part}"))
    return single_part.unionByName(multi_part)


def _loss_spans(parsed: Column, start_offset: int, role: str) -> Column:
    def accumulate_spans(acc: Column, turn: Column) -> Column:
        start = acc["at"] + turn["head"]
        span = struct(
            start.alias("start"), (start + length(turn["content"])).alias("end")
        )
        spans = when(turn["role"] == role, array_append(acc["spans"], span))
        next_offset = acc["at"] + turn["whole"]
        return struct(
            next_offset.alias("at"), spans.otherwise(acc["spans"]).alias("spans")
        )

    empty_spans = array().cast("array<struct<start int, end int>>")
    initial = struct(lit(start_offset).alias("at"), empty_spans.alias("spans"))
    return F.aggregate(parsed, initial, accumulate_spans)["spans"]


def format_conversations(
    conversations: DataFrame,
    template: Template = INSTRUCTION_TEMPLATE,
    trained_role: str = "assistant",
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Format (conv_id, turn, role, text) rows as examples with `part`, `text` and `loss_spans`.

    Spans are zero-based, end-exclusive code point ranges that cover the content of `trained_role`
    turns, excluding delimiters. Parts are numbered from 0, and each is a complete example. Every
    full example is parsed again, and the job fails if one does not round-trip to its source.

    Null texts and roles become empty strings, null turn numbers sort last, and null ids form one
    conversation. Rows with duplicate turn numbers are all kept, ordered by role and text. Texts are
    never truncated, other columns are ignored, and empty input yields an empty result.
    """
    cleaned = (
        f"make_valid_utf8(coalesce({name}, '')) AS {name}" for name in ("role", "text")
    )
    turns_df = _assign_parts(
        conversations.selectExpr("conv_id", "turn", *cleaned), turns_per_part
    )
    sortable_turn = "struct(turn IS NULL, turn, struct(role, text) AS said)"
    sorted_turns = f"sort_array(collect_list({sortable_turn})).said"
    rendered = aggregate(turns_df, ["conv_id", "part"], turns=sorted_turns).withColumn(
        "text", concat_ws("", lit(template.begin), transform("turns", template.render))
    )
    round_trip_ok = template.turns(col("text")) == col("turns")
    error = raise_error(format_string("Conversation %s does not read back", "conv_id"))
    spans = _loss_spans(template.parse(col("text")), len(template.begin), trained_role)
    return rendered.select(
        "conv_id",
        "part",
        when(round_trip_ok, col("text")).otherwise(error).alias("text"),
        spans.alias("loss_spans"),
    )


def trained_text(text: Column, spans: Column) -> Column:
    """Return the text covered by the loss mask, unescaped and concatenated."""
    segments = transform(
        spans, lambda s: unescape(text.substr(s.start + 1, s.end - s.start))
    )
    return concat_ws("", segments)


def conversation_digests(
    formatted: DataFrame, template: Template = INSTRUCTION_TEMPLATE
) -> DataFrame:
    """Compute counts and SHA-256 digests for each conversation using only its formatted parts.

    SHA-256 is sequential, so unlike formatting, this audit collects each conversation in one task.
    """
    turns = template.turns(col("text"))
    lines = transform(
        turns, lambda turn: concat_ws("\n", turn.role, turn.text, lit(""))
    )
    parsed = formatted.select(
        "conv_id",
        "part",
        lines.alias("lines"),
        trained_text(col("text"), col("loss_spans")).alias("trained"),
        length("text").alias("chars"),
    )
    conversations = aggregate(
        parsed,
        ["conv_id"],
        parts="sort_array(collect_list(struct(part, lines, trained)))",
        formatted_chars="sum(chars)",
    )
    return conversations.selectExpr(
        "conv_id",
        "bigint(size(flatten(parts.lines))) AS n_turns",
        "sha2(concat_ws('', flatten(parts.lines)), 256) AS turns_sha256",
        "bigint(length(concat_ws('', parts.trained))) AS loss_chars",
        "sha2(concat_ws('', parts.trained), 256) AS loss_sha256",
        "formatted_chars",
    )

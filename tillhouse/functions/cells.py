"""Parse raw export cells into typed values or null.

A cell is *missing* if it is null or one of `MISSING_TOKENS`. A typed cell ignores surrounding
spaces, and is *malformed* if it is present but does not fit its format or data type. Both parse to
null, so one bad cell never fails a load. Spark's casts are too permissive for the exports (`yes` as
a boolean, non-ASCII digits), so each parser validates the format before casting.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from tillhouse.functions.clock import from_epoch_seconds
from tillhouse.functions.literals import string_literal_list

# Tokens treated as null. Matching is exact, including case and whitespace.
MISSING_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# Patterns for typed cells. A number rounds to zero if its mantissa is zero or its negative exponent
# causes underflow. This is detected by regex, because a cast would compute the power of ten.
# Any other number with a ten-digit exponent overflows every type.
_MANTISSA = r"(?:\d++\.?\d*+|\.\d++)"
_UNDERFLOW_PATTERNS = (
    rf"\d{{0,{10**n - 3}}}+(?:\.\d*+)?[eE]-0*+\d{{{n + 1},}}" for n in range(1, 10)
)
_UNSIGNED_ZERO_OR_UNDERFLOW = (
    rf"(?=\.?\d)(?:0*+\.?0*+[eE][+-]?\d++|{'|'.join(_UNDERFLOW_PATTERNS)})"
)
ZERO_OR_UNDERFLOW_PATTERN = f"[+-]?{_UNSIGNED_ZERO_OR_UNDERFLOW}"
DECIMAL_PATTERN = rf"[+-]?(?:{_MANTISSA}|(?!{_UNSIGNED_ZERO_OR_UNDERFLOW}){_MANTISSA}[eE][+-]?0*\d{{1,9}})"
INTEGER_PATTERN = r"[+-]?\d++(?:\.0*+)?"
DURATION_PATTERN = r"[+-]?\d++:[+-]?\d++:[+-]?\d++"
# Components of up to 15 digits cannot overflow a bigint.
_SHORT_DURATION_PATTERN = r"[+-]?\d{1,15}:[+-]?\d{1,15}:[+-]?\d{1,15}"
TIMESTAMP_PATTERNS = {
    "M/d/[yyyy][yy] h:mm a": r"\d\d?/\d\d?/(?!0000)\d\d(?:\d\d)? \d\d?:\d\d [AP]M",
    "yyyy-MM-dd HH:mm:ss": r"(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d",
}


def _matches_pattern(cell: str, pattern: str) -> str:
    return rf"{cell} RLIKE r'^ *{pattern} *\z'"


def is_missing(cell: str) -> str:
    """Check whether a cell is null or a missing-value token."""
    return f"({cell} IS NULL OR {cell} IN ({string_literal_list(MISSING_TOKENS)}))"


def read_text(cell: str) -> str:
    """Return the untrimmed text, or null if it is missing."""
    return f"CASE WHEN {cell} NOT IN ({string_literal_list(MISSING_TOKENS)}) THEN {cell} END"


def read_decimal(cell: str, data_type: str) -> str:
    """Parse a decimal in plain or scientific notation, rounding half away from zero."""
    number_case = f"WHEN {_matches_pattern(cell, DECIMAL_PATTERN)} THEN {cell}"
    zero_case = f"WHEN {_matches_pattern(cell, ZERO_OR_UNDERFLOW_PATTERN)} THEN '0'"
    return f"try_cast(CASE {number_case} {zero_case} END AS {data_type})"


def read_whole(cell: str, data_type: str) -> str:
    """Parse an integer such as `2` or `2.0`, avoiding floats so that long ids keep precision."""
    digits = f"substring_index({cell}, '.', 1)"
    return f"CASE WHEN {_matches_pattern(cell, INTEGER_PATTERN)} THEN try_cast({digits} AS {data_type}) END"


def read_boolean(cell: str) -> str:
    """Parse `true` or `false`, ignoring case."""
    return f"CASE WHEN {_matches_pattern(cell, '(?i:true|false)')} THEN try_cast({cell} AS boolean) END"


def read_time(cell: str) -> str:
    """Parse a timestamp in the store's local time as `timestamp_ntz`.

    The text is parsed as UTC, which has no daylight saving gaps. A single pattern covers all
    formats, which keeps an export's generated code small enough for the JVM to compile.
    """
    regex = f"(?:{'|'.join(TIMESTAMP_PATTERNS.values())})"
    timestamp_format = "".join(f"[{fmt}]" for fmt in TIMESTAMP_PATTERNS)
    parsed = f"try_to_timestamp(concat(trim({cell}), 'Z'), '{timestamp_format}X')"
    return from_epoch_seconds(
        f"unix_seconds(CASE WHEN {_matches_pattern(cell, regex)} THEN {parsed} END)"
    )


def _parse_long_duration(cell: str) -> str:
    """Parse a duration whose components may overflow every numeric type but still cancel out.

    The components are summed per digit position, then the positions are combined left to right.
    A total beyond 2 ** 40 can never return to int range, so it is clamped there.
    """
    digits = "split(lpad(trim(LEADING '+-' FROM _part), size(_places), '0'), '')"
    add_digit = "(_place, _digit) -> 60 * _place + IF(startswith(_part, '-'), -1, 1) * INT(_digit)"
    position_sums = f"""aggregate(split(trim({cell}), ':'), transform(split({cell}, ''), _sign -> 0),
        (_places, _part) -> zip_with(_places, {digits}, {add_digit}))"""
    accumulate = f"(_total, _place) -> greatest(least(10 * _total + _place, {2**40}), {-(2**40)})"
    return f"aggregate({position_sums}, 0L, {accumulate})"


def read_duration(cell: str) -> str:
    """Parse `hours:minutes:seconds` to seconds. Parts may be signed and are not range-checked."""
    hours, seconds = (
        f"BIGINT(substring_index({cell}, ':', {index}))" for index in (1, -1)
    )
    minutes = f"BIGINT(substring_index(substring_index({cell}, ':', 2), ':', -1))"
    total_seconds = f"3600 * {hours} + 60 * {minutes} + {seconds}"
    short_case = (
        f"WHEN {_matches_pattern(cell, _SHORT_DURATION_PATTERN)} THEN {total_seconds}"
    )
    long_case = f"WHEN {_matches_pattern(cell, DURATION_PATTERN)} THEN {_parse_long_duration(cell)}"
    return f"try_cast(CASE {short_case} {long_case} END AS int)"


def count_list_items(cell: str) -> str:
    """Count the integers in a comma-separated list such as `7, 16`."""
    is_list = _matches_pattern(cell, f"{INTEGER_PATTERN}(?: *+, *+{INTEGER_PATTERN})*+")
    return f"CASE WHEN {is_list} THEN size(split({cell}, ',')) END"


def parse_folder_date(name: str) -> str:
    """Parse a `yyyyMMdd` folder name, returning null if it is not a valid date."""
    return rf"CASE WHEN {name} RLIKE r'^(?!0000)\d{{8}}\z' THEN try_to_date({name}, 'yyyyMMdd') END"


@dataclass(frozen=True)
class CellType:
    """The logical type of an export column and its parser."""

    name: str
    read: Callable[[str], str]


TEXT = CellType("text", read_text)
ID = CellType("id", partial(read_whole, data_type="bigint"))
INTEGER = CellType("whole", partial(read_whole, data_type="int"))
MONEY = CellType("money", partial(read_decimal, data_type="decimal(12,2)"))
QUANTITY = CellType("quantity", partial(read_decimal, data_type="decimal(10,2)"))
BOOLEAN = CellType("boolean", read_boolean)
TIMESTAMP = CellType("time", read_time)
DURATION = CellType("duration", read_duration)

"""Render Python values as Spark SQL literals."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date


def string_literal(value: str) -> str:
    """Quote and escape `value` as a SQL string literal."""
    return (
        "'"
        + value.replace("\\", "\\\\").replace("'", "\\'").replace("${", "$\\{")
        + "'"
    )


def string_literal_list(values: Iterable[str]) -> str:
    """Return comma-separated string literals for `IN (...)` or `array(...)`."""
    return ", ".join(string_literal(value) for value in values)


def date_literal(value: date) -> str:
    """Return `value` as a SQL date literal."""
    return f"DATE '{value.isoformat()}'"

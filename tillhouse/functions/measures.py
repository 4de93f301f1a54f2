"""Shared metric expressions for reports. Money uses exact decimals; only ratios are doubles."""

from __future__ import annotations


def total(value: str) -> str:
    """Sum the non-null values, returning 0 if there are none."""
    return f"coalesce(sum({value}), 0)"


def sum_money(amount: str) -> str:
    """Sum amounts with `total` and cast to the standard type for monetary totals."""
    return as_money(total(amount))


def as_money(amount: str) -> str:
    """Cast an amount to `decimal(22,2)`, rounding fractional cents half away from zero."""
    return f"CAST({amount} AS decimal(22,2))"


def ratio(numerator: str, denominator: str) -> str:
    """Divide as doubles, returning null if the denominator is 0 or null."""
    return f"try_divide(CAST({numerator} AS double), CAST({denominator} AS double))"


def ratio_or_zero(numerator: str, denominator: str) -> str:
    """Divide as doubles, returning 0 if the denominator is 0 or either operand is null."""
    return f"coalesce({ratio(numerator, denominator)}, 0D)"


def rounded_ratio(numerator: str, count: str, decimals: int) -> str:
    """Round `numerator / count` half away from zero to `decimals` places; 0 if `count` is 0.

    Uses integer division to round once and exactly, which floating-point division would not.
    """
    factor = 10**decimals
    scaled_abs = (
        f"(2 * {factor} * abs({numerator}) + {count}) DIV (2 * nullif({count}, 0))"
    )
    scaled = f"coalesce(IF({numerator} < 0, -1, 1) * ({scaled_abs}), 0)"
    return f"CAST(CAST({scaled} AS decimal(20,0)) / {factor} AS decimal(22,{decimals}))"


def rounded_percent(numerator: str, count: str) -> str:
    """Return `numerator` as an integer percentage of `count`, rounding half up."""
    return f"CAST({rounded_ratio(f'100 * {numerator}', count, 0)} AS int)"


def loyalty_points(amount: str) -> str:
    """Award one point per dollar, rounded down. Refunds yield negative points."""
    return f"CAST(floor(coalesce({amount}, 0)) AS bigint)"

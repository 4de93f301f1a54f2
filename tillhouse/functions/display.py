"""Format amounts, dates and names for reports, in US English."""

from __future__ import annotations


def format_dollars(amount: str, decimals: int = 2) -> str:
    """Format an amount as `$1,204.50` or `$-5.00`, rounding half to even and preserving nulls."""
    return f"concat('$', format_number({amount}, {decimals}))"


def format_datetime(timestamp: str) -> str:
    """Format a timestamp as `2025-03-04 13:05`.

    Avoids `date_format`, which shifts values in the session time zone's daylight saving gap.
    """
    return f"left(CAST({timestamp} AS string), 16)"


def format_time(timestamp: str) -> str:
    """Format a timestamp as `01:05 PM`."""
    on_reference_date = (
        f"make_timestamp(2001, 1, 10, hour({timestamp}), minute({timestamp}), 0)"
    )
    return f"date_format({on_reference_date}, 'hh:mm a')"


def short_date(date: str) -> str:
    """Format a date as `3/4/2025`."""
    return f"date_format({date}, 'M/d/yyyy')"


def long_date(date: str) -> str:
    """Format a date as `Mar 4, 2025`."""
    return f"date_format({date}, 'MMM d, yyyy')"


def full_name(first_name: str = "first_name", last_name: str = "last_name") -> str:
    """Join the untrimmed first and last names with a space, treating nulls as empty strings."""
    return f"concat(coalesce({first_name}, ''), ' ', coalesce({last_name}, ''))"


def initials(first_name: str = "first_name", last_name: str = "last_name") -> str:
    """Concatenate the first character of each name, skipping null or empty names."""
    return f"concat_ws('', left({first_name}, 1), left({last_name}, 1))"


def reorder_name(name: str) -> str:
    """Convert payroll's `Last, First` to `First Last`, as in orders. Other names are unchanged."""
    return rf"regexp_replace({name}, r'(?s)\A(.*?), (.*)\z', '$2 $1')"

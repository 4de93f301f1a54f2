"""Arithmetic on timestamps in a store's local time.

`timestampdiff` and `date_trunc` interpret a `timestamp_ntz` in the session time zone, which shifts
values that fall in a daylight saving gap. Arithmetic on epoch seconds avoids this.
"""

from __future__ import annotations

HOUR = 3600
_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def seconds_between(start: str, end: str) -> str:
    """Return the number of seconds from one local timestamp to another."""
    return f"CAST({end} - {start} AS bigint)"


def to_epoch_seconds(timestamp: str) -> str:
    """Convert a local timestamp to seconds since 1970-01-01 00:00:00."""
    return seconds_between(_EPOCH, timestamp)


def from_epoch_seconds(seconds: str) -> str:
    """Convert epoch seconds to a local timestamp. Inverse of `to_epoch_seconds`."""
    return f"timestampadd(SECOND, {seconds}, {_EPOCH})"

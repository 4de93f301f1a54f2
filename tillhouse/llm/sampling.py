"""Deterministic, size-limited sampling for model fitting."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import xxhash64


def hash_sample(df: DataFrame, max_rows: int, *columns: str) -> DataFrame:
    """Return up to `max_rows` rows with the smallest hash of `columns`. Scans the input twice.

    A plain top-k would collect `max_rows` rows from every task. Filtering on a hash threshold first
    leaves only about twice that many in total.
    """
    row_hash = xxhash64(*columns)
    fraction = (2 * max_rows + 100) / max(df.count(), 1)
    return (
        df.filter(row_hash / 2.0**64 + 0.5 <= fraction)
        .orderBy(row_hash, *columns)
        .limit(max_rows)
    )

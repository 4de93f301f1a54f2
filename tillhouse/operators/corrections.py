"""Apply corrections to wide records without shuffling the uncorrected ones."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from tillhouse.operators.grouping import aggregate, deduplicate_by_load_order
from tillhouse.scratch import checkpoint

# Maximum number of duplicate keys to broadcast. Above this, all rows are shuffled by key.
BROADCAST_REPEATS = 4_000_000


def deduplicate_by_numeric_key(rows: DataFrame, key: str) -> DataFrame:
    """Apply `deduplicate_by_load_order` on a numeric key, sorting and shuffling only duplicates.

    Duplicates are found by a separate scan of the key column, so `rows` should be cheap to rescan
    with column pruning.
    """
    keyed = rows.filter(f"{key} IS NOT NULL")
    duplicate_keys = checkpoint(
        aggregate(keyed, [key], uses="count(*)").filter("uses > 1").select(key)
    )
    duplicate_key_count = duplicate_keys.count()
    if duplicate_key_count == 0:
        return keyed
    if duplicate_key_count > BROADCAST_REPEATS:
        return deduplicate_by_load_order(rows, key)
    unique, duplicates = (
        keyed.join(broadcast(duplicate_keys), key, how) for how in ("anti", "semi")
    )
    return unique.unionByName(deduplicate_by_load_order(duplicates, key)).select(
        rows.columns
    )

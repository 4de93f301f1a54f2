"""Sets of store-days (store and business date pairs), used to filter most large tables."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tillhouse.operators.grouping import aggregate
from tillhouse.operators.joins import broadcast_if_small, skew_join
from tillhouse.scratch import checkpoint

_BLOCK = "shiftright(unix_date(business_date), 6) AS _block"
_BIT = "shiftleft(1L, unix_date(business_date) & 63)"


class StoreDays:
    """A DataFrame's distinct store-days, computed once and stored as one 64-day bitmask per row.

    With bitmasks, years of dates for 100,000 stores are small enough to broadcast, so filtering
    needs no shuffle. Larger sets fall back to a shuffle join.
    """

    def __init__(self, rows: DataFrame) -> None:
        self._masks = checkpoint(
            aggregate(rows, ["location_id", _BLOCK], _mask=f"bit_or({_BIT})")
        )
        self._lookup = broadcast_if_small(self._masks)

    def _join(self, rows: DataFrame, how: str) -> DataFrame:
        return skew_join(
            rows.selectExpr("*", _BLOCK), self._lookup, ["location_id", "_block"], how
        )

    def keep(self, rows: DataFrame) -> DataFrame:
        """Filter to rows whose store-day is in this set."""
        return (
            self._join(rows, "inner")
            .filter(f"_mask & {_BIT} != 0")
            .drop("_block", "_mask")
        )

    def flag(self, rows: DataFrame, flag_col: str) -> DataFrame:
        """Add a boolean column marking rows whose store-day is in this set."""
        is_member = f"coalesce(_mask, 0) & {_BIT} != 0 AS {flag_col}"
        return (
            self._join(rows, "left").selectExpr("*", is_member).drop("_block", "_mask")
        )

    def unpack(self) -> DataFrame:
        """Expand the bitmasks to one row per store-day."""
        bits = self._masks.selectExpr("*", "explode(sequence(0, 63)) AS bit")
        return bits.filter("getbit(_mask, bit) = 1").selectExpr(
            "location_id", "date_from_unix_date(64 * _block + bit) AS business_date"
        )

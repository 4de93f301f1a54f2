"""The daily exports behind one interface, wherever they are kept.

`ExportTree` reads the folders that stores deliver to, `ExportArchive` a Parquet table of the same
files, and `ExportTables` Parquet tables of records that are already split into cells. Loads and
reports work the same on all of them.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Iterable, Sequence
from dataclasses import KW_ONLY, dataclass, replace
from datetime import date
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from tillhouse.functions.cells import count_list_items
from tillhouse.functions.rules import STORE_DAY_KEY
from tillhouse.operators.cleaning import clean_columns
from tillhouse.operators.filters import (
    PRESET_DAYS,
    filter_date_preset,
    filter_date_range,
    filter_dates,
    filter_location,
)
from tillhouse.operators.grouping import union_all
from tillhouse.operators.store_days import StoreDays
from tillhouse.sources.landing import stream_table
from tillhouse.sources.layouts import MODIFIERS, ORDERS, SHIFTS, Layout

# Supported deduplication keys for modifier selections.
MODIFIER_KEYS = (MODIFIERS.key, "item_selection_id")


def parse_cells(raw_df: DataFrame, layout: Layout) -> DataFrame:
    """Parse string columns to the layout's types. IDs that are already numeric are unchanged."""
    return clean_columns(raw_df, {field.name: field.cell for field in layout.fields})


@dataclass(frozen=True)
class Conventions:
    """Options for parsing the two ambiguous export columns.

    `Checks` lists an order's check numbers. By default, a single value parses to that number and a
    longer list to null; `count_checks` returns the list length instead. `Modifier Id` is a catalog
    ID, so deduplicating on it keeps only the latest use of each modifier. Set `modifier_key` to
    `item_selection_id` to keep one row per line item. All loads into a warehouse must use the same
    options.
    """

    count_checks: bool = False
    modifier_key: str = MODIFIERS.key

    def __post_init__(self) -> None:
        if self.modifier_key not in MODIFIER_KEYS:
            raise ValueError(
                f"The modifier key must be one of {', '.join(MODIFIER_KEYS)}"
            )

    def apply(self, raw_df: DataFrame, layout: Layout) -> DataFrame:
        """Replace the layout's ambiguous column, if any, according to these options."""
        if layout == ORDERS and self.count_checks:
            return raw_df.withColumn("checks", expr(count_list_items("checks")))
        if layout == MODIFIERS and self.modifier_key != layout.key:
            return raw_df.withColumn(layout.key, col(self.modifier_key))
        return raw_df


@dataclass(frozen=True, eq=False)
class Exports(ABC):
    """A source of export records, optionally filtered by store, date or a list of store-days."""

    spark: SparkSession
    _: KW_ONLY
    location_id: str | None = None
    dates: tuple[date, ...] = ()
    since: date | None = None
    before: date | None = None
    chosen_days: StoreDays | None = None
    conventions: Conventions = Conventions()

    @abstractmethod
    def cells(self, layout: Layout) -> DataFrame:
        """Return a layout's raw records with their store-day, `line_no` and `arrived_at`."""

    def rows(self, layout: Layout) -> DataFrame:
        """Return a layout's typed records. Missing and invalid values become null."""
        return parse_cells(self.conventions.apply(self.cells(layout), layout), layout)

    def keyed_cells(self, layout: Layout) -> DataFrame:
        """Like `rows`, but parse only the key so records can be filtered before `parse_cells`."""
        raw_df = self.conventions.apply(self.cells(layout), layout)
        return clean_columns(raw_df, {layout.key: layout.fields[0].cell})

    def days(self) -> DataFrame:
        """Return the distinct store-days that have orders or time entries."""
        store_day_dfs = (
            self.cells(layout).select(*STORE_DAY_KEY) for layout in (ORDERS, SHIFTS)
        )
        return union_all(store_day_dfs).distinct()

    def select(
        self, location_id: str | None = None, dates: Iterable[date] = ()
    ) -> Self:
        """Filter by store, dates or both. Unknown stores and dates are ignored."""
        return replace(
            self,
            location_id=location_id or self.location_id,
            dates=tuple(dates) or self.dates,
        )

    def read_by(self, options: Conventions) -> Self:
        """Return a copy of this source that uses the given parsing options."""
        return replace(self, conventions=options)

    def between(self, since: date | None = None, before: date | None = None) -> Self:
        """Filter to dates from `since` (inclusive) to `before` (exclusive)."""
        return replace(self, since=since or self.since, before=before or self.before)

    def on_days(self, store_days_df: DataFrame) -> Self:
        """Filter to the given store-days, which must be a subset of those in this source."""
        return replace(self, chosen_days=StoreDays(store_days_df))

    def within(self, preset: str) -> Self:
        """Filter to a preset date range, relative to each store's latest business date."""
        if PRESET_DAYS.get(preset) is None:
            return self
        return self.on_days(filter_date_preset(self.days(), preset))

    def staged(self, layouts: Sequence[Layout]) -> Exports:
        """Return an equivalent source that is cheap to read repeatedly."""
        return self

    def malformed_records(self) -> DataFrame | None:
        """Return the records that failed CSV parsing in staging, or None if no files were staged."""
        return None

    def _narrow(self, df: DataFrame) -> DataFrame:
        df = filter_dates(filter_location(df, self.location_id), self.dates)
        df = filter_date_range(df, self.since, self.before)
        return df if self.chosen_days is None else self.chosen_days.keep(df)


@dataclass(frozen=True, eq=False)
class ExportTables(Exports):
    """A directory with one Parquet table of raw records per export type."""

    path: str

    def cells(self, layout: Layout) -> DataFrame:
        reader = self.spark.read.schema(layout.table_schema)
        return self._narrow(reader.parquet(f"{self.path}/{layout.table}.parquet"))


def stream_rows(spark: SparkSession, landing_dir: str, layout: Layout) -> DataFrame:
    """Stream typed records from a landing directory of raw Parquet files for one export type."""
    return parse_cells(stream_table(spark, landing_dir, layout.table_schema), layout)

"""Versioned, copy-on-write Parquet storage that never overwrites or deletes a file.

Overwriting partitions in place loses rows if a job fails midway, and breaks concurrent readers.
Instead, changes are written to a new directory, `version=<n>/period=<p>/`, and committed by writing
a manifest that maps each partition (period) to the version that contains it.

Each version also stores a sorted ID-to-partition index in `index=<column>/`, so looking up a
batch's keys reads a few index pages instead of scanning the table.
"""

from __future__ import annotations

import json
from collections.abc import Collection, Iterable, Mapping
from dataclasses import dataclass, field, replace
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from tillhouse.folders import Folder, read_parquet
from tillhouse.operators.joins import IdSet
from tillhouse.warehouse.schema import Table

# Length of the ISO date prefix used as the partition value for each grain.
PERIOD_PREFIX_LENGTH = {"day": 10, "month": 7}
UNPARTITIONED_PERIOD = "all"
_MANIFEST_FILENAME = "_periods.json"


class ConcurrentWriteError(RuntimeError):
    """Raised when another writer modifies a table between the start of a write and its commit."""


@dataclass(frozen=True)
class Snapshot:
    """An immutable view of a table at one version, unaffected by later writes."""

    spark: SparkSession
    table: Table
    folder: Folder
    grain: str
    version: int = 0
    periods: Mapping[str, int] = field(default_factory=dict)
    parent: Snapshot | None = None

    @classmethod
    def current(
        cls, spark: SparkSession, table: Table, path: str, grain: str = "day"
    ) -> Snapshot:
        """Return the latest committed snapshot. `grain` applies only if there is no commit yet."""
        return cls(spark, table, Folder(spark, path), grain)._newest()

    def _versions(self) -> list[int]:
        return sorted(map(int, self.folder.labels("version")), reverse=True)

    def _version_folder(self, version: int) -> Folder:
        return Folder(self.spark, f"{self.folder.uri}/version={version}")

    def _newest(self) -> Snapshot:
        for version in self._versions():
            path = f"version={version}/{_MANIFEST_FILENAME}"
            if self.folder.exists(path):
                return replace(
                    self, version=version, **json.loads(self.folder.read_text(path))
                )
        return replace(self, version=0, periods={})

    @property
    def period_of_row(self) -> str:
        """The SQL expression for a row's partition value."""
        if self.table.buckets:
            return f"CAST(pmod(xxhash64({self.table.key}), {self.table.buckets}) AS string)"
        if self.table.dated_by is None:
            return f"'{UNPARTITIONED_PERIOD}'"
        date_expr = f"CAST({self.table.dated_by} AS string)"
        return f"coalesce(left({date_expr}, {PERIOD_PREFIX_LENGTH[self.grain]}), 'undated')"

    @property
    def changed_periods(self) -> set[str]:
        """The partitions that this version added, rewrote or removed."""
        previous = self.parent.periods if self.parent else self.periods
        return {
            p
            for p in {*previous, *self.periods}
            if previous.get(p) != self.periods.get(p)
        }

    def periods_between(self, start: date | None, end: date | None) -> list[str]:
        """Return the partitions that may contain dates in [start, end). None means unbounded."""
        if self.table.dated_by is None or not (start or end):
            return list(self.periods)
        first_day = str(start or date.min)
        last_day = str((end or date.max) - timedelta(days=1))
        return [
            p for p in self.periods if first_day[: len(p)] <= p <= last_day[: len(p)]
        ]

    def location(self, period: str) -> str:
        """Return the path of a partition's directory."""
        return f"{self.folder.uri}/version={self.periods[period]}/period={period}"

    def read(
        self, periods: Iterable[str] | None = None, *, outcomes: bool = False
    ) -> DataFrame:
        """Read the given partitions (default: all), optionally with their last merge `outcome`."""
        selected_periods = (
            self.periods if periods is None else self.periods.keys() & set(periods)
        )
        schema = (
            f"{self.table.schema}, outcome string" if outcomes else self.table.schema
        )
        return read_parquet(
            self.spark, schema, sorted(map(self.location, selected_periods))
        )

    def periods_holding(self, ids: IdSet, periods: Collection[str]) -> set[str]:
        """Return the subset of `periods` containing any of `ids`. Unindexed versions are scanned."""
        versions = {self.periods[period] for period in periods}
        indexed_versions = {
            v for v in versions if self.folder.exists(f"version={v}/index={ids.key}")
        }
        unindexed_df = self.read(
            p for p in periods if self.periods[p] not in indexed_versions
        )
        entries_df = unindexed_df.selectExpr(ids.key, f"{self.period_of_row} AS period")
        paths = [
            f"{self.folder.uri}/version={v}/index={ids.key}" for v in indexed_versions
        ]
        index_df = read_parquet(
            self.spark, f"{entries_df.schema.toDDL()}, written_in int", paths
        )
        matched_df = ids.keep(
            index_df.unionByName(entries_df, allowMissingColumns=True)
        )
        return {
            period
            for period, version in matched_df.select("period", "written_in")
            .distinct()
            .collect()
            if period in periods and version in (None, self.periods[period])
        }

    def look_up(self, ids: IdSet) -> DataFrame:
        """Return the rows matching `ids`, reading only the partitions that contain them."""
        return ids.keep(self.read(self.periods_holding(ids, self.periods)))

    def _write_indexes(self, periods: Collection[str]) -> None:
        for column in self.table.indexed:
            index_df = self.read(periods).selectExpr(
                column,
                f"{self.period_of_row} AS period",
                f"{self.version} AS written_in",
            )
            path = f"{self.folder.uri}/version={self.version}/index={column}"
            index_df.sortWithinPartitions(column).write.mode("errorifexists").parquet(
                path
            )

    def rewrite(
        self, df: DataFrame, periods: Collection[str] | None = None
    ) -> Snapshot:
        """Replace the given partitions (default: all) with `df`. Takes effect only on `commit`."""
        version = max(self._versions(), default=0) + 1
        version_folder = self._version_folder(version)
        outcome_columns = ["outcome"] if "outcome" in df.columns else []
        df = df.selectExpr(
            *self.table.names, *outcome_columns, f"{self.period_of_row} AS period"
        )
        if self.table.dated_by or self.table.buckets:
            # Rebalance to split large partitions across tasks and write small ones as single files.
            df = df.hint("rebalance", "period")
        # Sort by date and store to enable data skipping with Parquet statistics.
        sort_keys = [
            name
            for name in (self.table.dated_by, "location_id")
            if name in self.table.names
        ]
        writer = df.sortWithinPartitions("period", *sort_keys).write.mode(
            "errorifexists"
        )
        writer.parquet(version_folder.uri, partitionBy="period")
        written = dict.fromkeys(version_folder.labels("period"), version)
        retained = (
            {}
            if periods is None
            else {p: v for p, v in self.periods.items() if p not in periods}
        )
        if overlap := sorted(retained.keys() & written.keys()):
            raise ValueError(
                f"Rows for {self.table.name} fall in periods not replaced: {overlap}"
            )
        new_snapshot = replace(
            self, version=version, periods={**retained, **written}, parent=self
        )
        if written:
            new_snapshot._write_indexes(written)
        return new_snapshot

    def commit(self) -> Snapshot:
        """Atomically publish this snapshot as the table's current version."""
        if self.parent is None:
            return self
        if self._newest().version != self.parent.version:
            raise ConcurrentWriteError(
                f"{self.folder.uri} changed while it was being written"
            )
        manifest = json.dumps(
            {"grain": self.grain, "periods": self.periods}, sort_keys=True
        )
        self.folder.write_text(f"version={self.version}/{_MANIFEST_FILENAME}", manifest)
        return replace(self, parent=None)

    def superseded(self) -> list[str]:
        """List older directories that this snapshot no longer references, for retention cleanup."""
        unreferenced_paths = []
        for version in sorted(v for v in self._versions() if 0 < v < self.version):
            folder = self._version_folder(version)
            if version in self.periods.values():
                replaced = (
                    p for p in folder.labels("period") if self.periods.get(p) != version
                )
                unreferenced_paths += [
                    f"{folder.uri}/period={period}" for period in replaced
                ]
            else:
                unreferenced_paths.append(folder.uri)
        return unreferenced_paths

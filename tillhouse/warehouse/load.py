"""Load exports into the warehouse.

A load processes all stores and days in a single query plan per table. It writes the next version
of every table, commits parent tables before child tables, and finally records its store-days in
the run log. Upserts are idempotent, so a load that fails at any point can be recovered by rerunning
it. If its store-days were never loaded before, `resume` detects them as missing from the run log.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame

from tillhouse.concurrency import run_concurrently
from tillhouse.functions.rules import STORE_DAY_KEY
from tillhouse.scratch import checkpoint, store
from tillhouse.sources.exports import Exports
from tillhouse.warehouse import constraints, facts, merge, run_log
from tillhouse.warehouse.batch import Batch, layouts_for
from tillhouse.warehouse.catalog import Warehouse
from tillhouse.warehouse.schema import (
    FACT_HOUSE_ACCOUNT_TXN,
    LOADED_TABLES,
    RUN_LOG,
    Table,
)
from tillhouse.warehouse.storage import Snapshot

logger = logging.getLogger(__name__)

# Output subdirectories of each run's folder under `staging`.
QUARANTINED_ROWS = "set_aside_rows"
MALFORMED_RECORDS = "malformed_records"
ORPHANED_ROWS = "orphaned_rows"
DAY_STATUS = "day_status"


class RejectedDayError(ValueError):
    """Raised when a store-day violates a constraint and nothing is loaded."""


class Load:
    """A numbered run that loads `exports` into `tables`.

    By default, a run overwrites matching rows from earlier runs, which is how corrections are
    applied. With `keep_later`, conflicts are resolved by load order, regardless of run order.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        exports: Exports,
        *,
        tables: Sequence[Table] = LOADED_TABLES,
        require_orders: bool = True,
        keep_later: bool = False,
    ) -> None:
        self.started_at = datetime.now(UTC)
        warehouse.provision([*tables, RUN_LOG])
        self.warehouse = warehouse
        self.tables = tables
        self.keep_later = keep_later
        self.number = warehouse.begin_run()
        self.folder = warehouse.run_folder(self.number)
        self.batch = Batch(
            exports.staged(layouts_for(tables)), require_orders=require_orders
        )
        self._drafts: list[Snapshot] = []

    def stamp(self, df: DataFrame) -> DataFrame:
        """Add the `load_run` audit column with this run's number."""
        return df.selectExpr("*", f"{self.number} AS load_run")

    def draft(self, table: Table) -> Snapshot:
        """Write the next version of a table without committing it."""
        batch_df = self.stamp(self.batch.staged_table(table))
        return merge.upsert(
            self.warehouse.snapshot(table), batch_df, keep_later=self.keep_later
        )

    def _set_aside(self) -> None:
        if (quarantined_df := self.batch.set_aside(self.tables)) is not None:
            store(quarantined_df, f"{self.folder}/{QUARANTINED_ROWS}")
        if (malformed_df := self.batch.exports.malformed_records()) is not None:
            store(malformed_df, f"{self.folder}/{MALFORMED_RECORDS}")

    def write_tables(self) -> None:
        """Upsert every table. If any write fails, nothing is committed."""
        jobs = {table: partial(self.draft, table) for table in self.tables}
        results = run_concurrently(
            self.warehouse.spark, {**jobs, QUARANTINED_ROWS: self._set_aside}
        )
        self._drafts = [results[table] for table in self.tables]
        self.warehouse.commit(*self._drafts)
        logger.info("Run %d wrote %d tables", self.number, len(self.tables))

    def report_orphans(self) -> DataFrame:
        """Write and return this run's foreign key violations.

        Most rows arrive with their parent, so only the rest are checked against historical data.
        """
        written_dfs = {
            draft.table: draft.read(draft.changed_periods).filter(
                f"load_run = {self.number}"
            )
            for draft in self._drafts
        }
        orphans_df = constraints.find_foreign_key_violations(written_dfs, written_dfs)
        drafts_with_history = [
            draft for draft in self._drafts if (draft.parent or draft).periods
        ]
        if drafts_with_history:
            history_dfs = {draft.table: draft.read() for draft in drafts_with_history}
            orphans_df = constraints.filter_unresolved_violations(
                checkpoint(orphans_df), history_dfs
            )
        return store(orphans_df, f"{self.folder}/{ORPHANED_ROWS}")

    def run(self, *, report_orphans: bool = False) -> Load:
        """Write the tables, then log the store-days as loaded."""
        if not set(LOADED_TABLES) <= set(self.tables):
            raise ValueError(
                "A day counts as loaded only with all tables; use write_tables()"
            )
        counts_df = run_concurrently(
            self.warehouse.spark,
            {
                "tables": self.write_tables,
                "counts": lambda: checkpoint(run_log.count_submitted_rows(self.batch)),
            },
        )["counts"]
        if report_orphans:
            self.report_orphans()
        run_log.append(self.warehouse, counts_df, self.number, self.started_at)
        return self


def load_valid_days(
    warehouse: Warehouse, exports: Exports, *, all_or_nothing: bool = False
) -> DataFrame:
    """Load the store-days that pass validation and return the status of every store-day.

    A store-day that violates a primary key, required name or foreign key constraint is skipped
    entirely. The others still load unless `all_or_nothing` is set. Statuses are also written to
    the run's folder.
    """
    exports = exports.staged(layouts_for(LOADED_TABLES))
    validation_batch = Batch(exports, require_orders=False)
    status_df = checkpoint(constraints.validate_batch(validation_batch))
    rejected_df = status_df.filter("status = 'rejected'").orderBy(*STORE_DAY_KEY)
    if all_or_nothing and (row := rejected_df.first()):
        raise RejectedDayError(
            f"Store {row.location_id} on {row.business_date}: {row.reason}"
        )
    valid_exports = exports.on_days(status_df.filter("status = 'loaded'"))
    load_run = Load(warehouse, valid_exports, require_orders=False)
    load_run.batch.share_screening(validation_batch)
    status_df = store(status_df, f"{load_run.folder}/{DAY_STATUS}")
    load_run.run()
    return status_df


def resume(warehouse: Warehouse, exports: Exports) -> Load:
    """Load the store-days missing from the run log, such as those of an interrupted run."""
    return Load(
        warehouse,
        exports.on_days(run_log.filter_pending_days(warehouse, exports.days())),
    ).run()


def rebuild_house_ledger(warehouse: Warehouse, payments_df: DataFrame) -> None:
    """Fully refresh the house account ledger, as a corrected charge affects all later balances."""
    table = FACT_HOUSE_ACCOUNT_TXN
    warehouse.provision([table])
    snapshot = warehouse.snapshot(table)
    ledger_df = facts.house_account_ledger(payments_df)
    if snapshot.periods:
        # Merge to preserve `created_at` on existing entries.
        ledger_df = merge.merge(snapshot.read(), ledger_df, table).filter(
            "outcome != 'untouched'"
        )
    warehouse.commit(snapshot.rewrite(merge.conform_to_schema(ledger_df, table)))

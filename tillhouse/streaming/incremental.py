"""Incrementally load export files into the warehouse, including late and out-of-order arrivals."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.streaming import StreamingQuery

from tillhouse.concurrency import once
from tillhouse.functions.literals import string_literal_list
from tillhouse.functions.rules import LOAD_ORDER, STORE_DAY_KEY
from tillhouse.operators.grouping import first_per_group
from tillhouse.operators.joins import skew_join
from tillhouse.scratch import checkpoint
from tillhouse.sources import csv_files
from tillhouse.sources.export_files import ExportFiles
from tillhouse.sources.exports import Exports
from tillhouse.sources.layouts import MODIFIERS
from tillhouse.streaming.job import StreamingJob
from tillhouse.warehouse import dimensions, facts, merge, schema
from tillhouse.warehouse.batch import layouts_for
from tillhouse.warehouse.catalog import Warehouse
from tillhouse.warehouse.load import Load
from tillhouse.warehouse.schema import MONEY, QUANTITY, Column, Table
from tillhouse.warehouse.storage import Snapshot

_STATE_FOLDER = "staging/incremental"

_MODIFIER_DERIVATIONS = {
    schema.FACT_ORDER_ITEM_MODIFIER: facts.item_modifiers,
    schema.DIM_MODIFIER: dimensions.modifiers,
}

_MODIFIER_CANDIDATES = Table(
    "modifier_contenders",
    (
        Column("location_id"),
        Column("business_date", "date"),
        Column("line_no", "bigint"),
        Column("modifier_selection_id", "bigint"),
        Column("item_selection_id", "bigint"),
        Column("modifier_id", "bigint"),
        Column("modifier_name"),
        Column("option_group_id", "bigint"),
        Column("option_group_name"),
        Column("sales_category"),
        Column("net_price", MONEY),
        Column("qty", QUANTITY),
        Column("voided", "boolean"),
        Column("on_known_line", "boolean"),
    ),
    key_size=3,
    position=STORE_DAY_KEY,
)


class IncrementalLoad(Load):
    """A load of selected store-days that produces the same warehouse state as a full load.

    For most tables, resolving conflicts by load order is enough, because a new file can only add
    rows to a day. Modifiers are the exception: a day keeps all of them until its line items arrive,
    at which point unmatched ones are dropped and their keys must fall back to an earlier day's row.
    Candidate modifier rows are therefore persisted between runs.
    """

    def __init__(self, warehouse: Warehouse, exports: Exports) -> None:
        super().__init__(warehouse, exports, keep_later=True)
        self._has_no_modifiers = once(lambda: self.batch.rows(MODIFIERS).isEmpty())
        self._contenders = once(self._update_contenders)

    def _other_days(self, snapshot: Snapshot) -> DataFrame:
        join_keys = snapshot.table.position
        reloaded_days_df = self.batch.loadable_days().unpack().toDF(*join_keys)
        return skew_join(snapshot.read(), reloaded_days_df, join_keys, "left_anti")

    def _update_contenders(self) -> DataFrame:
        path = f"{self.warehouse.root}/{_STATE_FOLDER}/{_MODIFIER_CANDIDATES.name}"
        snapshot = Snapshot.current(self.warehouse.spark, _MODIFIER_CANDIDATES, path)
        incoming_df = self.batch.submitted(MODIFIERS).select(_MODIFIER_CANDIDATES.names)
        candidates_df = self._other_days(snapshot).unionByName(incoming_df)
        # Rows matched to a line item are never retracted, so deduplicate them across store-days.
        # An unmatched row can only supersede rows from its own store-day.
        dedup_scope = "IF(on_known_line, NULL, struct(location_id, business_date))"
        fact_candidates_df = first_per_group(
            candidates_df,
            ["modifier_selection_id", dedup_scope],
            [f"{name} DESC" for name in LOAD_ORDER],
        )
        named_df = candidates_df.dropna(subset=["modifier_name"])
        dim_candidates_df = first_per_group(
            named_df, ["modifier_id", dedup_scope], dimensions.LATEST_RECORD_ORDER
        )
        return (
            _stage_sync(
                snapshot, fact_candidates_df.union(dim_candidates_df).distinct()
            )
            .commit()
            .read()
        )

    def draft(self, table: Table) -> Snapshot:
        if table not in _MODIFIER_DERIVATIONS:
            return super().draft(table)
        snapshot = self.warehouse.snapshot(table)
        if self._has_no_modifiers():
            return snapshot
        latest_df = _MODIFIER_DERIVATIONS[table](self._contenders())
        merged_df = merge.merge(
            self._other_days(snapshot), latest_df, table, keep_later=True
        )
        return _stage_sync(snapshot, merged_df.select(latest_df.columns), self.number)


def _stage_sync(
    snapshot: Snapshot, source_df: DataFrame, run_number: int | None = None
) -> Snapshot:
    """Stage a snapshot with exactly the keys in `source_df`, unless the table is already in sync.

    Matched rows keep their values for columns missing from `source_df`. `load_run` is set to
    `run_number` only on new or changed rows.
    """
    merged_df = checkpoint(merge.merge(snapshot.read(), source_df, snapshot.table))
    if merged_df.filter("outcome != 'unchanged'").isEmpty():
        return snapshot
    if run_number is not None:
        load_run_col = expr(f"IF(outcome = 'unchanged', load_run, {run_number})")
        merged_df = merged_df.withColumn("load_run", load_run_col)
    return snapshot.rewrite(merged_df.filter("outcome != 'untouched'"))


def start_export_stream(
    warehouse: Warehouse,
    files: ExportFiles,
    *,
    every: str | None = None,
    files_per_batch: int | None = None,
) -> StreamingQuery:
    """Start a streaming query that reloads the store-day of each new export file.

    A day's files arrive separately, so the whole day is reprocessed each time. Files that arrive
    before the day's orders are loaded once the orders are available. A file overwritten in place
    is not detected as new; load such corrections with `Load`.
    """
    file_names_sql = string_literal_list(
        layout.file_name for layout in layouts_for(schema.LOADED_TABLES)
    )
    new_files_df = csv_files.with_path_metadata(files.arrivals(files_per_batch)).filter(
        f"export_name IN ({file_names_sql})"
    )

    def reload_days(batch_df: DataFrame) -> None:
        if not batch_df.isEmpty():
            IncrementalLoad(warehouse, files.on_days(batch_df)).run()

    job = StreamingJob(warehouse.spark, f"{warehouse.root}/{_STATE_FOLDER}", every)
    return job.follow(new_files_df.select(*STORE_DAY_KEY), reload_days)

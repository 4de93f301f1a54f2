"""Upsert and insert-if-absent operations for keyed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tillhouse.folders import Folder
from tillhouse.operators.joins import IdSet
from tillhouse.scratch import checkpoint
from tillhouse.warehouse.schema import Table
from tillhouse.warehouse.storage import Snapshot


def conform_to_schema(df: DataFrame, table: Table) -> DataFrame:
    """Select and cast columns to match the table's schema.

    Missing columns get their default or null, extra columns are dropped, and NaN becomes null.
    """
    dtypes = dict(df.dtypes)

    def build_expr(name: str, default: str | None) -> str:
        if name not in dtypes:
            return default or "NULL"
        return f"nanvl({name}, NULL)" if dtypes[name] in ("float", "double") else name

    return df.selectExpr(
        *(
            f"CAST({build_expr(c.name, c.default)} AS {c.data_type}) AS {c.name}"
            for c in table.columns
        )
    )


def enforce_not_null(df: DataFrame, table: Table) -> DataFrame:
    """Add checks that fail the job at evaluation time if a key or required column is null."""
    return df.selectExpr(
        *(
            (
                f"coalesce({name}, raise_error('{table.name}.{name} may not be null')) AS {name}"
                if name in table.required
                else name
            )
            for name in df.columns
        )
    )


def merge(
    target_df: DataFrame, batch_df: DataFrame, table: Table, *, keep_later: bool = False
) -> DataFrame:
    """Merge a batch with unique keys into the target and return all rows with their `outcome`.

    Matched rows are updated with the batch's columns, including nulls, and keep their other values.
    Inserted rows get defaults for columns missing from the batch. With `keep_later`, a target row
    is not updated if it is later in load order than the batch row. `outcome` is one of inserted,
    updated, unchanged or untouched.
    """
    update_columns = [
        name
        for name in table.names
        if name in batch_df.columns and name not in table.keys
    ]
    old_df = target_df.selectExpr("*", "true AS _stored").alias("old")
    new_df = (
        conform_to_schema(batch_df, table).selectExpr("*", "true AS _sent").alias("new")
    )

    def build_comparison(columns: list[str] | tuple[str, ...], operator: str) -> str:
        operands = (
            ", ".join(f"{alias}.{name}" for name in columns) for alias in ("new", "old")
        )
        return f" {operator} ".join(f"struct({operand})" for operand in operands)

    upsert_condition = "_sent IS NOT NULL"
    if keep_later:
        upsert_condition += (
            f" AND (_stored IS NULL OR {build_comparison(table.position, '>=')})"
        )

    def build_merge_expr(name: str) -> str:
        if name in table.keys:
            return name
        condition = upsert_condition if name in update_columns else "_stored IS NULL"
        return f"IF({condition}, new.{name}, old.{name}) AS {name}"

    return old_df.join(new_df, table.keys, "full").selectExpr(
        *map(build_merge_expr, table.names),
        f"""CASE WHEN _stored IS NULL THEN 'inserted'
                 WHEN NOT ({upsert_condition}) THEN 'untouched'
                 WHEN {build_comparison(update_columns, '<=>')} THEN 'unchanged'
                 ELSE 'updated' END AS outcome""",
    )


def _get_affected_periods(target: Snapshot, batch_df: DataFrame) -> set[str]:
    """Return the partitions that the batch writes to or that currently contain its keys."""
    periods_df = conform_to_schema(batch_df, target.table).selectExpr(
        f"{target.period_of_row} AS period"
    )
    affected_periods = {row.period for row in periods_df.distinct().collect()}
    other_periods = target.periods.keys() - affected_periods
    if affected_periods and other_periods and target.table.indexed:
        affected_periods |= target.periods_holding(
            IdSet(batch_df, target.table.key), other_periods
        )
    return affected_periods


def upsert(
    target: Snapshot,
    batch_df: DataFrame,
    *,
    keep_later: bool = False,
    materialized: bool = False,
) -> Snapshot:
    """Upsert a batch into a new table version and return the snapshot to `commit`.

    Only affected partitions are read and rewritten. A row whose date changes is removed from its
    old partition, so keys stay unique. A null in a required column fails the write and leaves the
    table unchanged. The batch may be read several times, so it is checkpointed unless it is already
    `materialized`.
    """
    table = target.table
    batch_df = batch_df.select(
        *(name for name in table.names if name in batch_df.columns)
    )
    periods = set(target.periods)
    if periods and (table.dated_by or table.buckets):
        batch_df = batch_df if materialized else checkpoint(batch_df)
        periods = _get_affected_periods(target, batch_df)
        if not periods:
            return target
    if periods.isdisjoint(target.periods):
        result_df = conform_to_schema(batch_df, table).selectExpr(
            "*", "'inserted' AS outcome"
        )
    else:
        result_df = merge(target.read(periods), batch_df, table, keep_later=keep_later)
    return target.rewrite(enforce_not_null(result_df, table), periods)


def insert_if_absent(batch_df: DataFrame, path: str) -> DataFrame:
    """Append new rows to a Parquet table, matching on all columns, and return the full table.

    The operation is idempotent and does not modify existing files.
    """
    spark = batch_df.sparkSession
    new_df = batch_df.distinct()
    if Folder(spark, path).exists():
        existing_df = spark.read.schema(batch_df.schema).parquet(path)
        join_condition = [
            new_df[name].eqNullSafe(existing_df[name]) for name in batch_df.columns
        ]
        new_df = new_df.join(existing_df, join_condition, "left_anti")
    new_df.write.mode("append").parquet(path)
    return spark.read.schema(batch_df.schema).parquet(path)

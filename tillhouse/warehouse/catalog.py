"""Manage warehouse directories and the catalog entries that expose them to Spark SQL.

The directories are the source of truth. In a session with an empty catalog, provisioning again
restores the tables with all their data.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillhouse.concurrency import run_concurrently
from tillhouse.folders import Folder, read_parquet
from tillhouse.functions.literals import string_literal
from tillhouse.functions.rules import LOAD_ORDER
from tillhouse.operators.filters import filter_date_range
from tillhouse.operators.grouping import aggregate, first_per_group, union_all
from tillhouse.scratch import new_scratch_path
from tillhouse.warehouse import merge
from tillhouse.warehouse.schema import NAMESPACES, RUN_LOG, TABLES, Table
from tillhouse.warehouse.storage import (
    PERIOD_PREFIX_LENGTH,
    UNPARTITIONED_PERIOD,
    Snapshot,
)


class Warehouse:
    """A star schema stored under one root directory. Assumes a single writer at a time.

    `prefix` is prepended to the `staging`, `core` and `meta` schema names so several warehouses
    can share a catalog. `grain` is the partition granularity of new fact tables, and so their unit
    of rewrite: use `day` for a large chain, or `month` when a day is only a few megabytes. With
    `in_catalog=False`, tables are readable only through this class and are not visible to SQL.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        *,
        prefix: str = "",
        grain: str = "day",
        in_catalog: bool = True,
    ) -> None:
        if grain not in PERIOD_PREFIX_LENGTH:
            raise ValueError(
                f"grain must be one of {', '.join(PERIOD_PREFIX_LENGTH)}, not {grain!r}"
            )
        if not re.fullmatch(r"[a-z0-9_]*", prefix):
            raise ValueError(f"prefix may hold only a-z, 0-9 and _, not {prefix!r}")
        self.spark = spark
        self.root = Folder(spark, root).uri
        self.prefix = prefix
        self.grain = grain
        self.in_catalog = in_catalog

    @classmethod
    def scratch(cls, spark: SparkSession, *, in_catalog: bool = False) -> Warehouse:
        """Create an empty warehouse in shared scratch storage for ad hoc loads and test runs."""
        root = new_scratch_path(spark, "warehouse")
        prefix = f"scratch_{uuid.uuid4().hex[:12]}_"
        return cls(spark, root, prefix=prefix, grain="month", in_catalog=in_catalog)

    def sql_name(self, table: Table) -> str:
        """Return the table's schema-qualified name in Spark SQL."""
        return f"{self.prefix}{table.namespace}.{table.name}"

    def path(self, table: Table) -> str:
        """Return the table's root directory."""
        return f"{self.root}/{table.namespace}/{table.name}"

    def snapshot(self, table: Table) -> Snapshot:
        """Return the current snapshot of a dimension or fact table."""
        return Snapshot.current(self.spark, table, self.path(table), self.grain)

    def read(
        self, table: Table, since: date | None = None, before: date | None = None
    ) -> DataFrame:
        """Read a table. `since` and `before` prune fact partitions ahead of file listing."""
        if table == RUN_LOG:
            paths = (
                [self.path(table)]
                if Folder(self.spark, self.path(table)).exists()
                else []
            )
            df = read_parquet(self.spark, table.schema, paths)
        else:
            snapshot = self.snapshot(table)
            df = snapshot.read(snapshot.periods_between(since, before))
        return filter_date_range(df, since, before)

    def provision(self, tables: Sequence[Table] = TABLES) -> None:
        """Create any missing schemas and tables without modifying existing data."""
        if not self.in_catalog:
            return
        for namespace in NAMESPACES:
            schema = self.prefix + namespace
            location = string_literal(f"{self.root}/{namespace}")
            self.spark.sql(f"CREATE SCHEMA IF NOT EXISTS {schema} LOCATION {location}")
        run_concurrently(
            self.spark, {table: partial(self._register, table) for table in tables}
        )

    def _register(self, table: Table) -> None:
        if not self.spark.catalog.tableExists(self.sql_name(table)):
            Folder(self.spark, self._first_location(table)).create()
            self.spark.sql(self._create_statement(table))
        properties = self.properties(table)
        if properties.get("warehouse") != self.root:
            raise ValueError(
                f"{self.sql_name(table)} is not part of {self.root}; use a prefix"
            )
        snapshot = self.snapshot(table)
        if int(properties["version"]) != snapshot.version:
            self._point_at(snapshot)

    def _first_location(self, table: Table) -> str:
        """Return a table's location while empty. For versioned tables, it is never written to."""
        return self.path(table) if table == RUN_LOG else f"{self.path(table)}/version=0"

    def _create_statement(self, table: Table) -> str:
        columns_sql = ", ".join(
            f"{c.name} {c.data_type}" + (f" DEFAULT {c.default}" if c.default else "")
            for c in table.columns
        )
        # Parquet tables do not support constraints, so record them as properties; loads enforce them.
        properties = {
            "warehouse": self.root,
            "version": "0",
            "primary_key": ",".join(table.keys),
            "not_null": ",".join(table.required),
            "foreign_keys": ",".join(
                f"{c.name}:{c.parent}" for c in table.foreign_keys
            ),
        }
        properties_sql = ", ".join(
            f"'{key}' = {string_literal(value)}" for key, value in properties.items()
        )
        return f"""
            CREATE TABLE IF NOT EXISTS {self.sql_name(table)} ({columns_sql}) USING parquet
            {"PARTITIONED BY (period string)" if table.dated_by else ""}
            LOCATION {string_literal(self._first_location(table))} TBLPROPERTIES ({properties_sql})"""

    def properties(self, table: Table) -> dict[str, str]:
        """Return the table properties stored in the catalog."""
        return dict(
            self.spark.sql(f"SHOW TBLPROPERTIES {self.sql_name(table)}").collect()
        )

    def _point_at(
        self, snapshot: Snapshot, changed_periods: set[str] | None = None
    ) -> None:
        """Sync a catalog table to a committed snapshot, for `changed_periods` or all partitions."""
        table_name = self.sql_name(snapshot.table)
        if snapshot.table.dated_by:
            alter_clauses = self._partition_changes(snapshot, changed_periods)
        elif snapshot.periods:
            alter_clauses = [
                f"SET LOCATION {string_literal(snapshot.location(UNPARTITIONED_PERIOD))}"
            ]
        else:
            alter_clauses = [
                f"SET LOCATION {string_literal(self._first_location(snapshot.table))}"
            ]
        for clause in [
            *alter_clauses,
            f"SET TBLPROPERTIES ('version' = '{snapshot.version}')",
        ]:
            self.spark.sql(f"ALTER TABLE {table_name} {clause}")

    def _partition_changes(
        self, snapshot: Snapshot, changed_periods: set[str] | None
    ) -> list[str]:
        partition_rows = self.spark.sql(
            f"SHOW PARTITIONS {self.sql_name(snapshot.table)}"
        ).collect()
        catalog_periods = {
            row.partition.removeprefix("period=") for row in partition_rows
        }
        new_partitions, alter_clauses = [], []
        for period in sorted(
            changed_periods or catalog_periods | snapshot.periods.keys()
        ):
            partition = f"PARTITION (period = '{period}')"
            if period not in snapshot.periods:
                # The tables are external, so dropping a partition removes only its metadata.
                alter_clauses.append(f"DROP {partition}")
            elif period in catalog_periods:
                alter_clauses.append(
                    f"{partition} SET LOCATION {string_literal(snapshot.location(period))}"
                )
            else:
                new_partitions.append(
                    f"{partition} LOCATION {string_literal(snapshot.location(period))}"
                )
        return (
            [f"ADD {' '.join(new_partitions)}", *alter_clauses]
            if new_partitions
            else alter_clauses
        )

    def commit(self, *snapshots: Snapshot) -> None:
        """Commit staged snapshots of provisioned tables in order, then sync the catalog."""
        for snapshot in snapshots:
            snapshot.commit()
        catalog_updates = {
            snapshot.table: partial(self._point_at, snapshot, snapshot.changed_periods)
            for snapshot in snapshots
            if snapshot.changed_periods and self.in_catalog
        }
        run_concurrently(self.spark, catalog_updates)

    def upsert(self, table: Table, batch_df: DataFrame) -> DataFrame:
        """Upsert a batch into a table, keeping the last row per key in load order.

        Returns the updated table with each row's `outcome` from this merge.
        """
        self.provision([table])
        order_cols = [
            name for name in LOAD_ORDER if name in batch_df.columns
        ] or batch_df.columns
        latest = first_per_group(
            batch_df, table.keys, [f"{name} DESC" for name in order_cols]
        )
        snapshot = merge.upsert(self.snapshot(table), latest)
        self.commit(snapshot)
        changed_periods = snapshot.changed_periods
        unchanged_periods = snapshot.periods.keys() - snapshot.changed_periods
        unchanged_df = snapshot.read(unchanged_periods).selectExpr(
            "*", "'untouched' AS outcome"
        )
        return snapshot.read(changed_periods, outcomes=True).union(unchanged_df)

    def append_log(self, entries: DataFrame) -> None:
        """Write entries to the append-only run log, which must already be provisioned."""
        merge.conform_to_schema(entries, RUN_LOG).write.mode("append").parquet(
            self.path(RUN_LOG)
        )
        if self.in_catalog:
            self.spark.catalog.refreshTable(self.sql_name(RUN_LOG))

    def begin_run(self) -> int:
        """Reserve the next run number. Numbers of failed runs are not reused."""
        staging = Folder(self.spark, f"{self.root}/staging")
        run_number = max(map(int, staging.labels("run")), default=0) + 1
        staging.write_text(f"run={run_number}/_started", "")
        return run_number

    def run_folder(self, run_number: int) -> str:
        """Return the directory where a run writes its rejected rows."""
        return f"{self.root}/staging/run={run_number}"

    def describe(self) -> DataFrame:
        """List the registered tables with their primary keys, column counts and row counts."""
        tables = {
            table: self.spark.table(self.sql_name(table)).drop("period")
            for table in TABLES
            if self.spark.catalog.tableExists(self.sql_name(table))
        }
        values_sql = ", ".join(
            f"('{table.namespace}', '{table.name}',"
            f" {string_literal(self.properties(table)['primary_key'])}, {len(df.columns)})"
            for table, df in tables.items()
        )
        columns = ["schema_name", "table_name", "key_column", "column_count"]
        row_counts = aggregate(
            union_all(
                df.selectExpr(f"'{t.name}' AS table_name") for t, df in tables.items()
            ),
            ["table_name"],
            row_count="count(*)",
        )
        metadata_df = self.spark.sql(f"VALUES {values_sql}").toDF(*columns)
        summary_df = metadata_df.join(row_counts, "table_name", "left")
        return summary_df.selectExpr(*columns, "coalesce(row_count, 0) AS row_count")


def open_warehouse(spark: SparkSession, warehouse: Warehouse | str | None) -> Warehouse:
    """Return the given warehouse, open one at a root path, or create a scratch one if None."""
    if warehouse is None:
        return Warehouse.scratch(spark)
    return (
        warehouse if isinstance(warehouse, Warehouse) else Warehouse(spark, warehouse)
    )

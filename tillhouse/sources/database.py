"""Publish to and read from a SQL database over JDBC.

Statements use standard SQL and target PostgreSQL 15 or later and the embedded Derby that ships with
Spark. `timestamp_ntz` values are transferred as text, because JDBC would otherwise shift them by
the time zone of the machine that holds the connection.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import ExitStack, contextmanager, suppress
from dataclasses import dataclass, field
from datetime import date
from itertools import chain
from urllib.parse import unquote, urlsplit

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession

from tillhouse.folders import Folder
from tillhouse.scratch import checkpoint, new_scratch_path, is_local_mode
from tillhouse.warehouse.merge import enforce_not_null
from tillhouse.warehouse.schema import TIMESTAMP_NTZ, Column, Table

URL_SETTING = "spark.tillhouse.database.url"

_KEY_DIGEST = Column("key_digest", "varchar(64)")
_TIME_TEXT = "varchar(32)"


def _quote_identifier(name: str) -> str:
    return '"' + name.replace('"', '""') + '"'


@dataclass(frozen=True)
class Database:
    """A JDBC database client. `connections` limits the concurrent connections per job."""

    spark: SparkSession
    url: str = field(repr=False)
    user: str | None = None
    password: str | None = field(default=None, repr=False)
    namespace: str | None = None
    connections: int = 8

    @classmethod
    def at(
        cls,
        spark: SparkSession,
        url: str | None = None,
        *,
        host: str = "localhost",
        port: int = 5432,
        database: str = "postgres",
        **options: str | int | None,
    ) -> Database:
        """Create a client from a JDBC or `postgresql://` URL, or a PostgreSQL host and port."""
        if url is None:
            url = f"jdbc:postgresql://{host}:{port}/{database}"
        elif not url.startswith("jdbc:"):
            parts = urlsplit(url)
            credentials = {"user": parts.username, "password": parts.password}
            options |= {
                name: unquote(value) for name, value in credentials.items() if value
            }
            server = parts.netloc.rpartition("@")[2]
            url = "jdbc:" + parts._replace(scheme="postgresql", netloc=server).geturl()
        return cls(spark, url, **options)

    @classmethod
    def named(
        cls, spark: SparkSession, database: Database | str | None
    ) -> Database | None:
        """Resolve a `Database` or URL, falling back to the session's configured URL, if any."""
        database = database or spark.conf.get(URL_SETTING, None)
        return cls.at(spark, database) if isinstance(database, str) else database

    @property
    def _login(self) -> dict[str, str]:
        credentials = {"user": self.user, "password": self.password}
        return {name: value for name, value in credentials.items() if value is not None}

    def _name(self, table_name: str) -> str:
        return ".".join(
            _quote_identifier(part) for part in (self.namespace, table_name) if part
        )

    @property
    def _is_derby(self) -> bool:
        return self.url.startswith("jdbc:derby:")

    def _primary_key(self, table: Table) -> Column:
        """Return the primary key column.

        String keys use a SHA-256 digest on Derby, which ignores trailing spaces and cannot index
        long text.
        """
        key = table.columns[0]
        return _KEY_DIGEST if self._is_derby and key.data_type == "string" else key

    def _sql_type(self, column: Column) -> str:
        if self._is_derby:
            # Derby timestamps cannot represent times in the local zone's daylight saving gap.
            dialect_types = {"string": "clob", TIMESTAMP_NTZ: _TIME_TEXT}
        else:
            dialect_types = {
                "string": "text",
                TIMESTAMP_NTZ: "timestamp",
                "timestamp": "timestamptz",
            }
        return dialect_types.get(column.data_type, column.data_type)

    @contextmanager
    def _connect(self) -> Iterator:
        java = self.spark._jvm.java
        properties = java.util.Properties()
        for name, value in self._login.items():
            properties.setProperty(name, value)
        connection = java.sql.DriverManager.getConnection(self.url, properties)
        try:
            yield connection
        finally:
            connection.close()

    @contextmanager
    def transaction(self) -> Iterator[Callable[[str], object]]:
        """Yield a function that executes statements. Commit on success and roll back on error."""
        with self._connect() as connection:
            connection.setAutoCommit(False)
            try:
                yield connection.createStatement().execute
                connection.commit()
            except BaseException:
                connection.rollback()
                raise

    def has_table(self, table_name: str) -> bool:
        """Return whether a table with exactly this name exists."""
        with self._connect() as connection:
            namespace = self.namespace or connection.getSchema()
            result_set = connection.getMetaData().getTables(
                None, namespace, table_name, None
            )
            while result_set.next():
                if result_set.getString("TABLE_NAME") == table_name:
                    return True
            return False

    def _query(self, sql: str, **partitioning: str | int) -> DataFrame:
        reader = self.spark.read.format("jdbc").options(
            url=self.url, **self._login, **partitioning
        )
        return reader.options(dbtable=f"({sql}) fetched", fetchsize=10_000).load()

    def _send(self, df: DataFrame, staging_table: str) -> None:
        writer = df.write.options(numPartitions=self.connections, batchsize=10_000)
        if _KEY_DIGEST.name in df.columns:
            column_ddl = f"{_KEY_DIGEST.name} {_KEY_DIGEST.data_type}"
            writer = writer.option("createTableColumnTypes", column_ddl)
        writer.jdbc(self.url, staging_table, "append", self._login)

    def _stage(self, df: DataFrame, key: str, staging_table: str) -> None:
        """Write rows to a staging table exactly once.

        A task that fails just after committing is retried and writes duplicates, so rows with
        duplicate keys are deleted and rewritten.
        """
        quoted_key = _quote_identifier(key)
        duplicates_sql = f"SELECT {quoted_key} FROM {staging_table} GROUP BY {quoted_key} HAVING COUNT(*) > 1"
        while True:
            self._send(df.repartition(self.connections, key), staging_table)
            duplicate_keys = checkpoint(self._query(duplicates_sql))
            if duplicate_keys.isEmpty():
                return
            df = df.join(
                duplicate_keys, df[key].eqNullSafe(duplicate_keys[key]), "left_semi"
            )
            if df.count() > duplicate_keys.count():
                raise ValueError(f"Rows to publish must have distinct values of {key}")
            with self.transaction() as execute:
                execute(
                    f"DELETE FROM {staging_table} WHERE {quoted_key} IN ({duplicates_sql})"
                )

    def _create_statement(self, table: Table) -> str:
        key = self._primary_key(table)
        column_defs = {
            c: f"{_quote_identifier(c.name)} {self._sql_type(c)}"
            for c in (*table.columns, key)
        }
        column_defs[key] += " NOT NULL PRIMARY KEY"
        return (
            f"CREATE TABLE {self._name(table.name)} ({', '.join(column_defs.values())})"
        )

    def _merge_statement(
        self, table: Table, columns: list[Column], staging_table: str
    ) -> str:
        values = {}
        for column in columns:
            value = f"sent.{_quote_identifier(column.name)}"
            if column.data_type == TIMESTAMP_NTZ:
                value = f"CAST({value} AS {_TIME_TEXT})"
            values[_quote_identifier(column.name)] = (
                f"CAST({value} AS {self._sql_type(column)})"
            )
        key = _quote_identifier(self._primary_key(table).name)
        immutable_cols = {
            key,
            _quote_identifier(table.key),
            _quote_identifier("created_at"),
        }
        updates = ", ".join(
            f"{name} = {values[name]}" for name in values if name not in immutable_cols
        )
        return f"""
            MERGE INTO {self._name(table.name)} kept USING {staging_table} sent ON kept.{key} = sent.{key}
            {f"WHEN MATCHED THEN UPDATE SET {updates}" if updates else ""}
            WHEN NOT MATCHED THEN
                INSERT ({", ".join(values)}) VALUES ({", ".join(values.values())})"""

    @contextmanager
    def _staged(self, table: Table, df: DataFrame) -> Iterator[list[str]]:
        """Load `df` into a temporary staging table and yield the statements that publish it."""
        columns = [
            column
            for column in table.columns
            if column.name in {table.key, *df.columns}
        ]
        typed_df = df.selectExpr(
            *(
                f"CAST({c.name} AS {c.data_type.replace(TIMESTAMP_NTZ, 'string')}) AS {c.name}"
                for c in columns
            )
        )
        staging_df = enforce_not_null(typed_df, table)
        key = self._primary_key(table)
        if key not in columns:
            columns.append(key)
            staging_df = staging_df.selectExpr(
                "*", f"sha2({table.key}, 256) AS {key.name}"
            )
        staging_name = f"staging_{uuid.uuid4().hex}"
        staging_table = self._name(staging_name)
        try:
            self._stage(staging_df, key.name, staging_table)
            create_statements = (
                [] if self.has_table(table.name) else [self._create_statement(table)]
            )
            yield [
                *create_statements,
                self._merge_statement(table, columns, staging_table),
            ]
        finally:
            if self.has_table(staging_name):
                with self.transaction() as execute:
                    execute(f"DROP TABLE {staging_table}")

    def publish_together(self, tables: Mapping[Table, DataFrame]) -> None:
        """Atomically upsert each DataFrame into its target table, creating any missing tables.

        Keys must be unique within each DataFrame. Executors write to staging tables in parallel.
        A single transaction then merges them in the given order, so a failure at any point leaves
        every target table unchanged. Updates preserve `created_at`.
        """
        with ExitStack() as stack:
            statements_by_table = [
                stack.enter_context(self._staged(*item)) for item in tables.items()
            ]
            with self.transaction() as execute:
                for statement in chain.from_iterable(statements_by_table):
                    execute(statement)

    def publish(self, table: Table, df: DataFrame) -> None:
        """Upsert `df` into a single table. See `publish_together`."""
        self.publish_together({table: df})

    def read(
        self,
        table: Table,
        column_names: Sequence[str],
        *,
        since: date | None = None,
        before: date | None = None,
    ) -> DataFrame:
        """Read the given columns of a table for business dates in the range [`since`, `before`).

        Date filters are pushed down to the database. Fact tables are read in parallel, partitioned
        by key range.
        """
        columns = [
            column
            for column in table.columns
            if column.name in {table.key, *column_names}
        ]
        date_bounds = [(">=", since), ("<", before)]
        predicates = [
            f"\"business_date\" {op} CAST('{day}' AS date)"
            for op, day in date_bounds
            if day
        ]
        from_clause = (
            f"FROM {self._name(table.name)} WHERE {' AND '.join(predicates) or '1 = 1'}"
        )

        partitioning = {}
        if columns[0].data_type == "bigint":
            key = _quote_identifier(table.key)
            key_bounds = self._query(
                f"SELECT MIN({key}) AS low, MAX({key}) AS high {from_clause}"
            )
            lower_bound, upper_bound = key_bounds.first()
            if lower_bound is not None:
                partitioning = {
                    "partitionColumn": table.key,
                    "lowerBound": lower_bound,
                    "upperBound": upper_bound,
                    "numPartitions": self.connections,
                }

        def to_select_expr(column: Column) -> str:
            name = _quote_identifier(column.name)
            as_text = f"CAST({name} AS {_TIME_TEXT}) AS {name}"
            return as_text if column.data_type == TIMESTAMP_NTZ else name

        df = self._query(
            f"SELECT {', '.join(map(to_select_expr, columns))} {from_clause}",
            **partitioning,
        )
        types = {column.name: column.data_type for column in columns}
        return df.selectExpr(
            *(f"CAST({name} AS {types[name]}) AS {name}" for name in column_names)
        )


@contextmanager
def embedded_database(spark: SparkSession) -> Iterator[Database]:
    """Yield a new, empty Derby database in the scratch folder, accessible only to this process."""
    folder = Folder(spark, new_scratch_path(spark, "database"))
    if not is_local_mode(spark) or not folder.uri.startswith("file:"):
        raise RuntimeError(
            f"Executors cannot reach an embedded database; set {URL_SETTING}"
        )
    path = folder.uri.removeprefix("file:")
    folder.write_text("derby.log", "")
    java = spark._jvm.java
    java.lang.System.getProperties().putIfAbsent(
        "derby.stream.error.file", f"{path}/derby.log"
    )
    try:
        yield Database(spark, f"jdbc:derby:{path}/data;create=true")
    finally:
        # Derby reports even a successful shutdown as an exception.
        with suppress(Py4JJavaError):
            java.sql.DriverManager.getConnection(
                f"jdbc:derby:{path}/data;shutdown=true"
            )

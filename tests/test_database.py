"""Tests for JDBC reads and writes against an embedded database. All credentials are fake."""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import SparkRuntimeException

from tests.builders import FEBRUARY, JANUARY, MARCH, rows_of
from tillhouse.sources.database import Database, embedded_database
from tillhouse.warehouse.schema import DIM_LOCATION, FACT_ORDER

SCHEMA = "order_id bigint, business_date date, tab_name string"
COLUMN_NAMES = ["order_id", "business_date", "tab_name"]


@pytest.fixture
def database(spark):
    with embedded_database(spark) as db:
        yield db


def publish(database, *rows):
    database.publish(FACT_ORDER, database.spark.createDataFrame(list(rows), SCHEMA))


def test_url_takes_precedence_over_connection_parameters(spark):
    from_params = Database.at(spark, host="db.test", port=1, database="pos", user="ann")
    assert (from_params.url, from_params.user) == (
        "jdbc:postgresql://db.test:1/pos",
        "ann",
    )
    assert Database.at(spark, "jdbc:derby:x", host="db.test").url == "jdbc:derby:x"
    from_url = Database.at(
        spark, "postgres://bo:made%2Fup@other.test:2/pos?ssl=true", user="ann"
    )
    assert from_url.url == "jdbc:postgresql://other.test:2/pos?ssl=true"
    assert (from_url.user, from_url.password) == ("bo", "made/up")
    assert "made" not in repr(from_url)


def test_values_round_trip_unchanged(spark, database):
    rows = [
        (-(2**63), None, None, None, None, None),
        (
            2**63 - 1,
            MARCH,
            "饺🥟'\n " * 9000,
            datetime(2025, 3, 9, 2, 30),
            Decimal("-0.01"),
            True,
        ),
    ]
    extra_fields = "opened_at timestamp_ntz, amount decimal(12,2), voided boolean"
    input_df = spark.createDataFrame(rows, f"{SCHEMA}, {extra_fields}")
    database.publish(FACT_ORDER, input_df)
    assert rows_of(database.read(FACT_ORDER, input_df.columns)) == rows


def test_upsert_replaces_entire_rows_and_read_filters_by_date(database):
    publish(database, (1, JANUARY, "a"), (2, JANUARY, "b"))
    for _ in range(2):
        publish(database, (2, FEBRUARY, None), (3, MARCH, "c"))
    assert rows_of(database.read(FACT_ORDER, ["tab_name"])) == [("a",), ("c",), (None,)]
    february_df = database.read(FACT_ORDER, COLUMN_NAMES, since=FEBRUARY, before=MARCH)
    assert rows_of(february_df) == [(2, FEBRUARY, None)]
    assert database.read(FACT_ORDER, COLUMN_NAMES, before=JANUARY).count() == 0


def test_upsert_with_string_keys(spark, database):
    for name in ("Old", "New"):
        locations_df = spark.createDataFrame(
            [("7", name)], ["location_id", "location_name"]
        )
        database.publish(DIM_LOCATION, locations_df)
    assert rows_of(database.read(DIM_LOCATION, locations_df.columns)) == [("7", "New")]


def test_upsert_matches_string_keys_exactly_and_preserves_created_at(spark, database):
    keys = sorted(["a", "A", "a ", "a  ", "", "饺" * 40_000])
    for year in (2024, 2025):
        locations_df = spark.createDataFrame(
            [(key,) for key in keys], ["location_id"]
        ).selectExpr(
            "*", f"'{year}' AS location_name", f"TIMESTAMP '{year}-06-01' AS created_at"
        )
        database.publish(DIM_LOCATION, locations_df)
    published_df = database.read(DIM_LOCATION, locations_df.columns)
    assert rows_of(
        published_df, "location_id", "location_name", "year(created_at)"
    ) == [(key, "2025", 2024) for key in keys]


def test_rejected_fact_rolls_back_dimensions_in_same_transaction(spark, database):
    def build_tables(name, order_id):
        return {
            DIM_LOCATION: spark.sql(
                f"SELECT '7' AS location_id, '{name}' AS location_name"
            ),
            FACT_ORDER: spark.sql(f"SELECT {order_id} AS order_id"),
        }

    database.publish_together(build_tables("Old", 1))
    with database.transaction() as execute:
        execute('ALTER TABLE "fact_order" ADD CHECK ("order_id" < 10)')
    with pytest.raises(Py4JJavaError):
        database.publish_together(build_tables("New", 10))
    assert rows_of(database.read(DIM_LOCATION, ["location_name"])) == [("Old",)]
    assert rows_of(database.read(FACT_ORDER, ["order_id"])) == [(1,)]


def test_failed_publish_leaves_table_unchanged(database):
    publish(database, (1, JANUARY, "a"))
    with database.transaction() as execute:
        execute('ALTER TABLE "fact_order" ADD CHECK ("order_id" < 10)')
    expected_errors = {10: Py4JJavaError, None: SparkRuntimeException, 1: ValueError}
    for bad_key, error_type in expected_errors.items():
        with pytest.raises(error_type):
            publish(
                database,
                (1, MARCH, "changed"),
                (2, MARCH, "new"),
                (bad_key, MARCH, "bad"),
            )
    assert rows_of(database.read(FACT_ORDER, COLUMN_NAMES)) == [(1, JANUARY, "a")]


def test_task_retry_does_not_duplicate_rows(database, monkeypatch):
    original_send = Database._send

    def send_with_partial_retry(self, df, staging):
        original_send(self, df, staging)
        original_send(self, df.filter("order_id = 1"), staging)
        monkeypatch.undo()

    monkeypatch.setattr(Database, "_send", send_with_partial_retry)
    publish(database, (1, JANUARY, "a"), (2, JANUARY, "b"))
    assert rows_of(database.read(FACT_ORDER, ["tab_name"])) == [("a",), ("b",)]

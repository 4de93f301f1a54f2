"""Tests for upserts, table versioning and the catalog."""

from __future__ import annotations

from datetime import date
from decimal import Decimal
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import AnalysisException, SparkRuntimeException

from tests.builders import FEBRUARY, JANUARY, MARCH, physical_plan, rows_of
from tillhouse import scratch
from tillhouse.operators.joins import IdSet
from tillhouse.warehouse import merge
from tillhouse.warehouse.catalog import Warehouse
from tillhouse.warehouse.schema import DIM_MENU_ITEM, FACT_ORDER_ITEM, FACT_PAYMENT
from tillhouse.warehouse.storage import ConcurrentWriteError, Snapshot


def payments(spark, *rows):
    return spark.createDataFrame(
        list(rows), "payment_id bigint, business_date date, status string"
    )


def stored(warehouse, *columns):
    """Return the payment fact rows, asserting that path-based and catalog reads match."""
    columns = columns or ("payment_id", "business_date", "status")
    rows = rows_of(warehouse.read(FACT_PAYMENT), *columns)
    assert rows == rows_of(
        warehouse.spark.table(warehouse.sql_name(FACT_PAYMENT)), *columns
    )
    return rows


def test_upsert_overwrites_only_supplied_columns_even_with_null(spark, warehouse):
    initial_df = payments(
        spark, (1, JANUARY, "OPEN"), (2, JANUARY, "OPEN"), (3, JANUARY, "OPEN")
    )
    warehouse.upsert(
        FACT_PAYMENT, initial_df.selectExpr("*", "5 AS amount", "true AS refunded")
    )
    updates_df = payments(
        spark, (1, JANUARY, None), (2, JANUARY, "OPEN"), (4, JANUARY, "NEW")
    )
    outcomes_df = warehouse.upsert(FACT_PAYMENT, updates_df)
    assert stored(warehouse, "payment_id", "status", "amount", "refunded") == [
        (1, None, 5, True),
        (2, "OPEN", 5, True),
        (3, "OPEN", 5, True),
        (4, "NEW", None, False),
    ]
    assert rows_of(outcomes_df, "payment_id", "outcome") == [
        (1, "updated"),
        (2, "unchanged"),
        (3, "untouched"),
        (4, "inserted"),
    ]


def test_upsert_deduplicates_keys_keeping_last_in_load_order(spark, warehouse):
    warehouse.upsert(FACT_PAYMENT, payments(spark, (1, MARCH, "A"), (1, JANUARY, "Z")))
    assert stored(warehouse) == [(1, MARCH, "A")]


def test_date_change_moves_row_without_rewriting_other_partitions(spark, warehouse):
    warehouse.upsert(
        FACT_PAYMENT, payments(spark, (1, JANUARY, "A"), (2, FEBRUARY, "B"))
    )
    warehouse.upsert(FACT_PAYMENT, payments(spark, (1, MARCH, "C")))
    assert stored(warehouse) == [(1, MARCH, "C"), (2, FEBRUARY, "B")]
    snapshot = warehouse.snapshot(FACT_PAYMENT)
    assert snapshot.periods == {"2025-02": 1, "2025-03": 2}
    assert snapshot.superseded() == [f"{snapshot.folder.uri}/version=1/period=2025-01"]
    assert len(warehouse.read(FACT_PAYMENT, since=MARCH).inputFiles()) == 1


def test_upsert_prunes_partitions_with_non_monotonic_ids(spark, warehouse):
    days = [date(2024, month, 1) for month in range(1, 13)]
    warehouse.upsert(
        FACT_PAYMENT, payments(spark, *((n, days[n % 12], "A") for n in range(240)))
    )
    before = warehouse.snapshot(FACT_PAYMENT)
    # Corrupt the unaffected partitions so the test fails if the upsert reads them.
    for period in before.periods.keys() - {"2024-02", "2024-12"}:
        for file in Path(before.location(period).removeprefix("file:")).glob(
            "*.parquet"
        ):
            file.write_bytes(b"not Parquet")
    after = merge.upsert(
        before, payments(spark, (1, days[11], "B"), (239, days[11], "B"))
    )
    assert after.changed_periods == {"2024-02", "2024-12"}
    updated_df = after.read(after.changed_periods).filter("payment_id IN (1, 239)")
    assert rows_of(updated_df, "business_date", "status") == [(days[11], "B")] * 2


def test_upsert_matches_keys_in_version_without_index(spark, warehouse, monkeypatch):
    with monkeypatch.context() as patched:
        patched.setattr(Snapshot, "_write_indexes", lambda *_: None)
        warehouse.upsert(FACT_PAYMENT, payments(spark, (1, JANUARY, "A")))
    warehouse.upsert(FACT_PAYMENT, payments(spark, (1, MARCH, "B")))
    assert stored(warehouse) == [(1, MARCH, "B")]


def test_upsert_computes_rows_and_outcomes_in_single_join(spark, warehouse, executed):
    warehouse.upsert(FACT_PAYMENT, payments(spark, (1, JANUARY, "A"), (2, MARCH, "A")))
    merged_df = warehouse.upsert(FACT_PAYMENT, payments(spark, (1, JANUARY, "B")))
    assert rows_of(merged_df, "status", "outcome") == [
        ("A", "untouched"),
        ("B", "updated"),
    ]
    assert "".join([*executed, physical_plan(merged_df)]).count("FullOuter") == 1


def test_clustered_ids_are_pushed_down_as_narrow_ranges(spark, executed):
    ids = IdSet(spark.range(10**6).filter("id % 100000 < 3"), "id")
    matched_df = ids.keep(scratch.store(spark.range(0, 10**6, 2)))
    assert matched_df.count() == 20
    assert "GreaterThanOrEqual(id,400000),LessThanOrEqual(id,400002)" in physical_plan(
        matched_df
    )


@pytest.mark.parametrize("kind", ["bigint", "string"])
@pytest.mark.parametrize("threshold", ["1", "10m"])
def test_only_small_id_sets_are_broadcast(spark, configure, kind, threshold):
    configure({"spark.sql.autoBroadcastJoinThreshold": threshold})
    cast_expr = f"CAST(id AS {kind}) AS id"
    df = spark.range(0, 10**6, 10).selectExpr(cast_expr)
    for count, is_broadcast in {100: True, 100_000: False}.items():
        matched_df = IdSet(spark.range(count).selectExpr(cast_expr), "id").keep(df)
        assert sorted(int(row.id) for row in matched_df.collect()) == list(
            range(0, count, 10)
        )
        assert ("BroadcastExchange" in physical_plan(matched_df)) == is_broadcast


def test_scratch_warehouse_does_not_register_databases(spark):
    databases_before = spark.catalog.listDatabases()
    Warehouse.scratch(spark).upsert(FACT_PAYMENT, payments(spark, (1, JANUARY, "A")))
    assert spark.catalog.listDatabases() == databases_before


def test_upsert_without_date_column_matches_existing_keys(spark, warehouse):
    warehouse.upsert(FACT_PAYMENT, payments(spark, (1, JANUARY, "A")))
    warehouse.upsert(
        FACT_PAYMENT,
        payments(spark, (1, None, "B"), (2, None, "C")).drop("business_date"),
    )
    assert stored(warehouse) == [(1, JANUARY, "B"), (2, None, "C")]


def test_empty_batch_does_not_create_new_version(spark, warehouse):
    warehouse.upsert(FACT_PAYMENT, payments(spark, (1, JANUARY, "A")))
    warehouse.upsert(FACT_PAYMENT, payments(spark))
    assert warehouse.snapshot(FACT_PAYMENT).version == 1


def test_failed_write_leaves_table_unchanged_and_next_write_succeeds(spark, warehouse):
    warehouse.upsert(FACT_PAYMENT, payments(spark, (1, JANUARY, "A")))
    with pytest.raises(SparkRuntimeException, match="payment_id may not be null"):
        warehouse.upsert(
            FACT_PAYMENT, payments(spark, (1, JANUARY, "B"), (None, JANUARY, "B"))
        )
    assert stored(warehouse) == [(1, JANUARY, "A")]
    warehouse.upsert(FACT_PAYMENT, payments(spark, (1, JANUARY, "C")))
    assert stored(warehouse) == [(1, JANUARY, "C")]


def test_upsert_preserves_snapshot_isolation_and_existing_files(spark, warehouse):
    warehouse.upsert(FACT_PAYMENT, payments(spark, (1, JANUARY, "A")))
    snapshot_df = warehouse.read(FACT_PAYMENT)
    root = Path(warehouse.root.removeprefix("file:"))
    files_before = set(root.rglob("*"))
    warehouse.upsert(FACT_PAYMENT, payments(spark, (1, MARCH, "B")))
    assert rows_of(snapshot_df, "status") == [("A",)]
    assert files_before < set(root.rglob("*"))


def test_concurrent_write_raises_on_commit(spark, warehouse):
    snapshot = warehouse.snapshot(FACT_PAYMENT)
    first, second = (
        merge.upsert(snapshot, payments(spark, (key, JANUARY, "A"))) for key in (1, 2)
    )
    first.commit()
    with pytest.raises(ConcurrentWriteError):
        second.commit()


def test_rewrite_rejects_overwriting_undeclared_partition(spark, warehouse):
    warehouse.upsert(FACT_PAYMENT, payments(spark, (1, JANUARY, "A")))
    conformed_df = merge.conform_to_schema(
        payments(spark, (2, JANUARY, "B")), FACT_PAYMENT
    )
    with pytest.raises(ValueError, match="2025-01"):
        warehouse.snapshot(FACT_PAYMENT).rewrite(conformed_df, ["2025-03"])


def test_provision_restores_missing_or_stale_catalog(spark, warehouse):
    warehouse.upsert(FACT_PAYMENT, payments(spark, (1, JANUARY, "A")))
    reopened = Warehouse(
        spark, warehouse.root, prefix=f"{warehouse.prefix}again_", grain="day"
    )
    reopened.upsert(FACT_PAYMENT, payments(spark, (2, JANUARY, "B")))
    warehouse.provision()
    assert (
        stored(warehouse) == stored(reopened) == [(1, JANUARY, "A"), (2, JANUARY, "B")]
    )
    assert list(reopened.snapshot(FACT_PAYMENT).periods) == ["2025-01"]


def test_provision_declares_constraints_and_rejects_prefix_collision(
    spark, warehouse, tmp_path
):
    warehouse.provision()
    not_null_columns = warehouse.properties(DIM_MENU_ITEM)["not_null"]
    assert not_null_columns == "menu_item_id,menu_item_name,created_at"
    assert (
        "check_id:fact_check" in warehouse.properties(FACT_ORDER_ITEM)["foreign_keys"]
    )
    with pytest.raises(ValueError, match="use a prefix"):
        Warehouse(spark, str(tmp_path), prefix=warehouse.prefix).provision()


def test_conform_to_schema_casts_fills_defaults_and_converts_nan_to_null(spark):
    source_df = spark.createDataFrame(
        [("1", float("nan"), 2.5, "x")], ["payment_id", "tip", "total", "y"]
    )
    conformed_df = merge.conform_to_schema(source_df, FACT_PAYMENT)
    assert conformed_df.columns == FACT_PAYMENT.names
    assert rows_of(conformed_df, "payment_id", "tip", "total", "refunded") == [
        (1, None, Decimal("2.50"), False)
    ]


def test_insert_if_absent_is_idempotent(spark, tmp_path):
    path = str(tmp_path / "pairs")
    merge.insert_if_absent(spark.createDataFrame([(1, None)], "a int, b int"), path)
    batch_df = spark.createDataFrame([(1, None), (1, 2), (1, 2)], "a int, b int")
    for _ in range(2):
        assert rows_of(merge.insert_if_absent(batch_df, path)) == [(1, 2), (1, None)]


def test_scratch_store_rejects_existing_path(spark, tmp_path):
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        scratch.store(spark.range(1), str(tmp_path))


def test_scratch_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_scratch_folder(SimpleNamespace(conf={}, sparkContext=context))
    session = SimpleNamespace(
        conf={"spark.checkpoint.dir": "hdfs:///shared/"}, sparkContext=context
    )
    assert scratch.new_scratch_path(session, "rows").startswith("hdfs:///shared/rows-")

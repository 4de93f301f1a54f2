from __future__ import annotations

import pytest

from tests.builders import rows_of, write_export_tree
from tillhouse import cli
from tillhouse.sources.database import embedded_database
from tillhouse.warehouse.schema import FACT_ORDER, FACT_ORDER_ITEM_MODIFIER


@pytest.fixture
def tree(tmp_path):
    files = {
        f"1/202501{day}/OrderDetails.csv": f"Order Id,Location,Amount\n{day},Quay,5\n"
        for day in (10, 11)
    }
    return write_export_tree(tmp_path / "tree", files)


def test_load_one_day_then_resume_and_publish(spark, warehouse, tree, capsys):
    warehouse_args = [warehouse.root, "--prefix", warehouse.prefix]
    cli.main(["load", tree, *warehouse_args, "--location", "1", "--date", "20250110"])
    cli.main(["resume", tree, *warehouse_args])
    assert rows_of(warehouse.read(FACT_ORDER), "order_id", "load_run") == [
        (10, 1),
        (11, 2),
    ]

    capsys.readouterr()
    cli.main(["superseded", *warehouse_args])
    assert (
        f"{warehouse.root}/core/dim_location/version=1"
        in capsys.readouterr().out.splitlines()
    )

    with embedded_database(spark) as database:
        cli.main(["publish", *warehouse_args, "--url", database.url, "--from-run", "2"])
        assert rows_of(database.read(FACT_ORDER, ["order_id", "amount"])) == [(11, 5)]


def test_pack_one_day_and_follow_archive(warehouse, tree, tmp_path):
    archive_path = str(tmp_path / "archive.parquet")
    cli.main(["pack", tree, archive_path, "--date", "2025-01-11"])
    cli.main(["follow", archive_path, warehouse.root, "--prefix", warehouse.prefix])
    assert rows_of(warehouse.read(FACT_ORDER), "order_id") == [(11,)]


@pytest.mark.parametrize("command", ["load", "resume", "follow"])
def test_count_checks_and_modifier_key_options(warehouse, tmp_path, command):
    files = {
        "1/20250110/OrderDetails.csv": 'Order Id,Checks\n1,41\n2,"7, 16"\n3,',
        "1/20250110/ModifiersSelectionDetails.csv": (
            "Modifier Id,Item Selection Id,Net Price\n5,100,1\n5,101,2\n,102,3"
        ),
    }
    args = [
        write_export_tree(tmp_path / "tree", files),
        warehouse.root,
        "--prefix",
        warehouse.prefix,
    ]
    cli.main([command, *args, "--count-checks", "--modifier-key", "item_selection_id"])
    orders_df = warehouse.read(FACT_ORDER)
    modifiers_df = warehouse.read(FACT_ORDER_ITEM_MODIFIER)
    assert rows_of(orders_df, "order_id", "check_count") == [(1, 1), (2, 2), (3, None)]
    modifier_rows = rows_of(modifiers_df, "modifier_selection_id", "price_delta")
    assert modifier_rows == [(100, 1), (101, 2), (102, 3)]


def test_run_passes_typed_options_to_a_plan(spark, odd_dir, tmp_path):
    output_path = str(tmp_path / "result")
    cli.main(
        [
            "run",
            "top_customers",
            odd_dir,
            "--restaurant-id",
            "1",
            "--limit",
            "2",
            "--save",
            output_path,
        ]
    )
    assert rows_of(spark.read.parquet(output_path), "scope", "customer_rank") == [
        ("1", 1),
        ("1", 2),
    ]


def test_help_lists_every_plan(capsys):
    with pytest.raises(SystemExit):
        cli.main(["run", "--help"])
    assert set(cli.all_plans()) <= set(capsys.readouterr().out.split())

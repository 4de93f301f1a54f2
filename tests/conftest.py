from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests.builders import ExportTableBuilder, watching_plans
from tests.odd_data import write_edge_case_tables
from tillhouse.session import build_session
from tillhouse.warehouse.catalog import Warehouse


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    """Yield a Spark session with different session and JVM time zones, both observing DST."""
    os.environ["SPARK_SUBMIT_OPTS"] = "-Duser.timezone=America/Chicago"
    os.environ.setdefault("SPARK_DRIVER_MEMORY", "6g")
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.01 and sf0.1", pytrace=False
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(data_root: Path) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    edge_case_dir = tmp_path_factory.mktemp("odd")
    write_edge_case_tables(edge_case_dir, seed=7)
    return str(edge_case_dir)


@pytest.fixture(scope="module", params=["odd_dir", "sample_dir"])
def data_dir(request: pytest.FixtureRequest) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture
def delivered(spark: SparkSession, tmp_path: Path) -> ExportTableBuilder:
    return ExportTableBuilder(spark, tmp_path / "exports")


@pytest.fixture
def warehouse(spark: SparkSession) -> Warehouse:
    return Warehouse.scratch(spark, in_catalog=True)


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[dict[str, str]], None]]:
    """Yield a function that overrides Spark config for the duration of the test."""
    original_conf = {}

    def override_conf(settings: dict[str, str]) -> None:
        for name, value in settings.items():
            original_conf.setdefault(name, spark.conf.get(name))
            spark.conf.set(name, value)

    yield override_conf
    for name, value in original_conf.items():
        spark.conf.set(name, value)


@pytest.fixture
def executed(spark: SparkSession, configure: Callable) -> Iterator[list[str]]:
    """Capture the physical plans of checkpoints and Parquet writes, with expanded scan metadata."""
    configure({"spark.sql.maxMetadataStringLength": "5000"})
    plans: list[str] = []
    with watching_plans(spark, plans.append):
        yield plans

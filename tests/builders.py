"""Helpers for building test input and inspecting results."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import date, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from tillhouse.functions.cells import ID
from tillhouse.sources.exports import ExportTables
from tillhouse.sources.layouts import DAILY_LAYOUTS, Layout

JANUARY = date(2025, 1, 10)
FEBRUARY = date(2025, 2, 10)
MARCH = date(2025, 3, 10)

_ORIGIN = [
    ("location_id", pa.string()),
    ("business_date", pa.date32()),
    ("line_no", pa.int64()),
    ("arrived_at", pa.timestamp("us")),
]


@dataclass
class ExportTableBuilder:
    """Builds a directory of export tables for tests, appending one Parquet file at a time."""

    spark: SparkSession
    folder: Path

    def __post_init__(self) -> None:
        for layout in DAILY_LAYOUTS:
            Path(self.path(layout)).mkdir(parents=True)
            self.add(layout)

    def path(self, layout: Layout) -> str:
        return str(self.folder / f"{layout.table}.parquet")

    def add(
        self, layout: Layout, *records: dict, store: str = "1", day: date = JANUARY
    ) -> None:
        metadata = {
            "location_id": store,
            "business_date": day,
            "arrived_at": datetime(2025, 4, 1),
        }
        rows = [
            metadata | {"line_no": n} | record
            for n, record in enumerate(records, start=1)
        ]
        fields = [
            (f.name, pa.int64() if f.cell is ID else pa.string()) for f in layout.fields
        ]
        table_dir = Path(self.path(layout))
        part_file = table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet"
        # Write to a hidden file and rename it so a running stream never reads a partial file.
        pq.write_table(
            pa.Table.from_pylist(rows, pa.schema(_ORIGIN + fields)),
            table_dir / ".writing",
        )
        (table_dir / ".writing").rename(part_file)

    @property
    def exports(self) -> ExportTables:
        return ExportTables(self.spark, str(self.folder))

    def rows(self, layout: Layout) -> DataFrame:
        return self.exports.rows(layout)


def write_export_tree(root: Path, files: dict[str, str | bytes]) -> str:
    """Write files under the export directory `root` and return its path."""
    for name, content in files.items():
        (root / name).parent.mkdir(parents=True, exist_ok=True)
        (root / name).write_bytes(
            content.encode() if isinstance(content, str) else content
        )
    return str(root)


def rows_of(result: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples, with nulls last."""
    rows = (result.selectExpr(*columns) if columns else result).collect()
    return sorted(
        map(tuple, rows), key=lambda row: [(value is None, value) for value in row]
    )


def physical_plan(result: DataFrame) -> str:
    return result._jdf.queryExecution().executedPlan().toString()


@contextmanager
def watching_plans(
    spark: SparkSession, note: Callable[[str], object]
) -> Iterator[None]:
    """Call `note` with the physical plan of each DataFrame checkpointed or written as Parquet."""
    dataframe_cls = type(spark.range(0))
    original_checkpoint = dataframe_cls.checkpoint
    original_write = DataFrameWriter.parquet

    def checkpoint_spy(df):
        note(physical_plan(df))
        return original_checkpoint(df)

    def write_spy(writer, *args, **kwargs):
        note(physical_plan(writer._df))
        return original_write(writer, *args, **kwargs)

    with pytest.MonkeyPatch.context() as monkeypatch:
        monkeypatch.setattr(dataframe_cls, "checkpoint", checkpoint_spy)
        monkeypatch.setattr(DataFrameWriter, "parquet", write_spy)
        yield

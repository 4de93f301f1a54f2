"""Stage raw export records with all field values unmodified, for inspection and previews."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tillhouse.functions.rules import STORE_DAY_KEY
from tillhouse.operators.grouping import rank_within, union_all
from tillhouse.operators.joins import broadcast_if_small, skew_join
from tillhouse.scratch import checkpoint, store
from tillhouse.sources import csv_files
from tillhouse.sources.export_files import ExportFiles
from tillhouse.sources.layouts import LAYOUTS
from tillhouse.warehouse.catalog import Warehouse
from tillhouse.warehouse.schema import Column, Table

PREVIEW_ROWS = 5

RAW_EXPORTS = Table(
    "raw_exports",
    (
        Column("kind"),
        Column("location_id"),
        Column("business_date", "date"),
        Column("line_no", "bigint"),
        Column("column_names", "array<string>"),
        Column("cells", "array<string>"),
        Column("in_preview", "boolean"),
    ),
    namespace="staging",
    key_size=4,
    dated_by="business_date",
)

_FILE_KEY = ["kind", *STORE_DAY_KEY]


def _flag_preview_rows(df: DataFrame) -> DataFrame:
    """Flag each file's first rows. Large files are split; only each split's first rows are ranked."""
    candidate_expr = f"INT(place < {PREVIEW_ROWS}) AS early"
    df = store(df.selectExpr("* EXCEPT (place)", candidate_expr), partition_by="early")
    ranked_df = rank_within(df.filter("early = 1"), _FILE_KEY, ["line_no"], "row_no")
    return union_all([ranked_df, df.filter("early = 0")]).selectExpr(
        "*", f"coalesce(row_no <= {PREVIEW_ROWS}, false) AS in_preview"
    )


def stage_files(warehouse: Warehouse, files: ExportFiles) -> None:
    """Stage raw records, replacing any previously staged from the same files.

    Reruns are idempotent, and a corrected file with fewer records leaves no stale rows. Only the
    partitions for these files are rewritten, and a failed run leaves the table unchanged.
    """
    snapshot = warehouse.snapshot(RAW_EXPORTS)
    periods = []
    records_df = _flag_preview_rows(csv_files.parse_raw_records(files.texts(LAYOUTS)))
    if snapshot.periods:
        files_df = checkpoint(
            files.listing(LAYOUTS).selectExpr(csv_files.KIND_EXPR, *STORE_DAY_KEY)
        )
        periods = [
            row[0]
            for row in files_df.selectExpr(snapshot.period_of_row).distinct().collect()
        ]
        retained_df = skew_join(
            snapshot.read(periods), broadcast_if_small(files_df), _FILE_KEY, "left_anti"
        )
        records_df = union_all([retained_df, records_df])
    snapshot.rewrite(records_df, periods).commit()

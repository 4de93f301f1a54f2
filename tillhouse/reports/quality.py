"""Data quality reports for exports: completeness, timeliness, schema drift and invalid data."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from tillhouse.functions.cells import ID, TEXT, is_missing
from tillhouse.functions.measures import total
from tillhouse.functions.rules import STORE_KEY, STORE_DAY_KEY
from tillhouse.operators.cleaning import clean_columns
from tillhouse.operators.grouping import (
    aggregate,
    first_per_group,
    over,
    rank_within,
    top_per_group,
    union_all,
)
from tillhouse.operators.intervals import sessionize
from tillhouse.scratch import checkpoint, store
from tillhouse.sources.csv_files import KIND_EXPR, field_count, with_records
from tillhouse.sources.layouts import ITEMS, ORDERS, Layout


def business_days(files: DataFrame) -> DataFrame:
    """List each store's day folders, ranked newest first, without reading file contents."""
    days = aggregate(
        files.dropna(subset=["business_date"]),
        STORE_DAY_KEY,
        file_count="count(*)",
        has_order_file=f"count_if(export_name = '{ORDERS.file_name}') > 0",
    )
    return rank_within(days, STORE_KEY, ["business_date DESC"], "recency_rank")


def locations(files: DataFrame) -> DataFrame:
    """List the stores that have a day folder, with their day counts and date range."""
    return aggregate(
        business_days(files),
        STORE_KEY,
        business_days="count(*)",
        days_with_order_file="count_if(has_order_file)",
        first_day="min(business_date)",
        last_day="max(business_date)",
    )


def audit_files(decoded_files: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return each file's encoding and record counts, and the quarantined malformed records.

    Counts are computed on each file's record array, so only malformed records are exploded.
    """
    file_cols = ["file_path", "kind", "byte_count", "encoding"]
    with_field_counts = with_records(decoded_files).selectExpr(
        "*",
        "array_size(header) AS expected",
        f"transform(records, record -> {field_count('record')}) AS found",
    )
    line_struct = "struct(coalesce(lines_before, 0) + n + 1 AS line_no, record)"
    malformed_expr = f"transform(records, (record, n) -> IF(found[n] > expected, {line_struct}, NULL))"
    chunk_stats = store(
        with_field_counts.selectExpr(
            "file_path",
            KIND_EXPR,
            "byte_count",
            """CASE WHEN export_name IS NULL THEN NULL WHEN byte_count = 0 THEN 'empty'
                    WHEN is_utf8 THEN 'utf-8' ELSE 'latin-1' END AS encoding""",
            "expected",
            "array_size(filter(found, fields -> fields = expected)) AS good",
            "array_size(filter(found, fields -> fields < expected)) AS short",
            f"array_compact({malformed_expr}) AS malformed",
        )
    )
    counts = {
        "header_fields": "coalesce(max(expected), 0)",
        "good_records": total("good"),
        "short_records": total("short"),
        "malformed_records": total("array_size(malformed)"),
    }
    export_counts = {
        name: f"IF(kind IS NULL, NULL, {expr})" for name, expr in counts.items()
    }
    quarantine = chunk_stats.selectExpr("file_path", "inline(malformed)")
    return aggregate(chunk_stats, file_cols, **export_counts), quarantine


def header_drift(decoded_files: DataFrame) -> DataFrame:
    """Report missing, added or reordered columns against each export kind's most common header."""
    first_chunks = with_records(decoded_files.filter("lines_before IS NULL"))
    headers = checkpoint(
        first_chunks.selectExpr("file_path", KIND_EXPR, "header")
    ).dropna()
    variants = aggregate(
        headers, ["kind", "header"], files="count(*)", first_path="min(file_path)"
    )
    baseline = first_per_group(variants, ["kind"], ["files DESC", "first_path"])
    # Safe to broadcast: there is one baseline header for each of the eight export kinds.
    joined = headers.join(
        broadcast(baseline.selectExpr("kind", "header AS usual")), "kind"
    )
    return joined.filter("header != usual").selectExpr(
        "file_path",
        "kind",
        "sort_array(array_except(usual, header)) AS missing_columns",
        "sort_array(array_except(header, usual)) AS added_columns",
        "array_intersect(usual, header) != array_intersect(header, usual) AS reordered",
    )


def preview(raw_tables: Mapping[Layout, DataFrame], limit: int = 5) -> DataFrame:
    """Return the first rows of each daily export, with the raw amount and all `cells` as JSON."""
    records = union_all(
        clean_columns(df, {layout.key: ID}).selectExpr(
            f"'{layout.table}' AS table_name",
            *STORE_DAY_KEY,
            "line_no",
            f"{layout.key} AS record_id",
            f"{'net_price' if layout == ITEMS else 'amount'} AS raw_amount",
            f"to_json(struct({', '.join(field.name for field in layout.fields)})) AS cells",
        )
        for layout, df in raw_tables.items()
    )
    file_key = ["table_name", *STORE_DAY_KEY]
    first_rows = top_per_group(records, file_key, ["line_no"], limit, "row_no")
    return first_rows.select(
        *file_key, "row_no", "line_no", "record_id", "raw_amount", "cells"
    )


def profile_cells(raw_tables: Mapping[Layout, DataFrame]) -> DataFrame:
    """Profile each typed column: missing, valid and invalid counts, and the top invalid value.

    Values are grouped before parsing, so each distinct value in a column is parsed only once.
    """
    typed_fields = [
        (kind, f)
        for kind in raw_tables
        for f in kind.fields
        if f.cell not in (TEXT, ID)
    ]
    unpivoted = []
    for layout, df in raw_tables.items():
        pairs = [
            f"{i}, {f.name}"
            for i, (kind, f) in enumerate(typed_fields)
            if kind == layout
        ]
        unpivoted.append(
            df.selectExpr(f"stack({len(pairs)}, {', '.join(pairs)}) AS (number, text)")
        )
    value_counts = aggregate(union_all(unpivoted), ["number", "text"], cells="count(*)")
    # Include every field so that columns of empty tables still appear, with counts of 0.
    field_ids = value_counts.sparkSession.sql(
        f"SELECT explode(sequence(0, {len(typed_fields) - 1})) AS number"
    )

    labels = ", ".join(
        f"array('{kind.table}', '{f.name}', '{f.cell.name}')"
        for kind, f in typed_fields
    )
    labelled = union_all([value_counts, field_ids]).selectExpr(
        "*", f"array({labels})[number] AS label"
    )
    validity_cases = " ".join(
        f"WHEN '{cell_type.name}' THEN {cell_type.read('text')} IS NOT NULL"
        for cell_type in dict.fromkeys(f.cell for _, f in typed_fields)
    )
    classified = labelled.selectExpr(
        "*",
        f"""CASE WHEN {is_missing("text")} THEN 'missing'
                 WHEN CASE label[2] {validity_cases} END THEN 'valid' ELSE 'junk' END AS state""",
    )
    return aggregate(
        classified,
        ["label[0] AS table_name", "label[1] AS column_name", "label[2] AS cell_type"],
        **{
            f"{state}_cells": total(f"IF(state = '{state}', cells, 0)")
            for state in ("missing", "valid", "junk")
        },
        top_junk="min(IF(state = 'junk', struct(-cells, text), NULL)).text",
    )


def delivery_gaps(
    raw_tables: Mapping[Layout, DataFrame], grace_hours: int = 48
) -> DataFrame:
    """Find ranges of consecutive days on which a store's export was `missing` or `late`.

    Every export is expected for each date from a store's first business date to its last. An export
    is late if it arrived more than `grace_hours` after the start of its business date.
    """
    arrivals = union_all(
        df.selectExpr(*STORE_DAY_KEY, f"arrived_at AS {layout.table}")
        for layout, df in raw_tables.items()
    )
    tables = [layout.table for layout in raw_tables]
    days = aggregate(
        arrivals, STORE_DAY_KEY, **{table: f"min({table})" for table in tables}
    )
    stack_args = ", ".join(f"'{table}', {table}" for table in tables)
    deadline = (
        f"CAST(business_date AS timestamp_ntz) + INTERVAL {int(grace_hours)} HOURS"
    )
    # Each observed day yields two intervals: the day itself, and the gap until the store's next one.
    intervals = (
        days.selectExpr(
            "*", f"lead(business_date) {over(STORE_KEY, ['business_date'])} AS next_day"
        )
        .selectExpr("*", f"stack({len(tables)}, {stack_args}) AS (table_name, arrived)")
        .selectExpr(
            "location_id",
            "table_name",
            f"""stack(2,
                CASE WHEN arrived IS NULL THEN 'missing' WHEN arrived > {deadline} THEN 'late' END,
                business_date, business_date,
                'missing', date_add(business_date, 1), date_sub(next_day, 1)
            ) AS (problem, from_date, to_date)""",
        )
        .filter("problem IS NOT NULL AND from_date <= to_date")
    )
    group_cols = ["location_id", "table_name", "problem"]
    return aggregate(
        sessionize(intervals, group_cols, "from_date", "to_date", max_gap="1"),
        [*group_cols, "run"],
        from_date="min(from_date)",
        to_date="max(to_date)",
        day_count="datediff(max(to_date), min(from_date)) + 1",
    ).drop("run")

"""Parse CSV export files into rows.

Spark's CSV source requires a single encoding and column order per scan, but both vary between
export files. Files are therefore read as bytes, then decoded, split and mapped to their own header
with column expressions. All export kinds are parsed in a single pass, without a shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tillhouse.functions.cells import parse_folder_date
from tillhouse.functions.literals import string_literal_list, string_literal
from tillhouse.functions.rules import LOAD_ORDER, STORE_DAY_KEY
from tillhouse.sources.layouts import LAYOUTS, Field, Layout

FILES_SCHEMA = "file_path string, arrived_at timestamp_ntz, content binary"
KIND_EXPR = "substring_index(export_name, '.', 1) AS kind"

_DAY_FOLDER_PATTERN = r"^(\d+)/(\d{8})/"
QUOTED_PATTERN = r'"(?:[^"]++|"")*+"'
# A record ends at the next unquoted line ending. Quoting can only begin at the start of a field.
RECORD_PATTERN = rf'(?:[^"\r\n]++|(?<![^,\n]){QUOTED_PATTERN}|"|\r(?!\n))++'
_FIELD_PATTERN = rf"((?:{QUOTED_PATTERN})?+[^,]*+),"


def with_path_metadata(files: DataFrame) -> DataFrame:
    """Add `business_date`, `location_id` and `export_name`, parsed from each file's path.

    An export has a known file name and sits directly in a `<digits>/<yyyyMMdd>/` day folder.
    `export_name` is null for any other file.
    """
    store_expr, day_expr = (
        f"regexp_extract(file_path, r'{_DAY_FOLDER_PATTERN}', {group})"
        for group in (1, 2)
    )
    name_expr = f"regexp_replace(file_path, r'{_DAY_FOLDER_PATTERN}', '')"
    known_names = string_literal_list(layout.file_name for layout in LAYOUTS)
    return files.selectExpr(
        "*", f"{parse_folder_date(day_expr)} AS business_date"
    ).selectExpr(
        "*",
        f"IF(business_date IS NULL, NULL, {store_expr}) AS location_id",
        f"IF(business_date IS NOT NULL AND {name_expr} IN ({known_names}), {name_expr}, NULL) AS export_name",
    )


def decode(files: DataFrame) -> DataFrame:
    """Replace binary `content` with decoded `text`, which is null for unrecognized files.

    `files` must have path metadata. A file that is not valid UTF-8 is decoded entirely as Latin-1.
    `lines_before` is null here; it is set for the continuation chunks of a large file, each of
    which starts with a copy of the header.
    """
    text_expr = """
        CASE WHEN export_name IS NULL THEN NULL
             WHEN NOT is_utf8 THEN decode(content, 'ISO-8859-1')
             WHEN substring(content, 1, 3) = X'EFBBBF' THEN CAST(substring(content, 4) AS string)
             ELSE CAST(content AS string) END"""
    with_utf8_flag = files.selectExpr(
        "*", "is_valid_utf8(CAST(content AS string)) AS is_utf8"
    )
    return with_utf8_flag.selectExpr(
        "* EXCEPT (content)",
        f"{text_expr} AS text",
        "CAST(NULL AS bigint) AS lines_before",
    )


def _split_fields(record: str) -> str:
    unquoted = """
        IF(startswith(field, '"') AND endswith(field, '"') AND length(field) > 1,
           replace(substring(field, 2, length(field) - 2), '""', '"'), field)"""
    return f"""
        IF(contains({record}, '"'),
           transform(regexp_extract_all(concat({record}, ','), r'{_FIELD_PATTERN}'), field -> {unquoted}),
           split({record}, ','))"""


def field_count(record: str) -> str:
    """Return SQL for a record's field count: the number of unquoted commas plus one."""
    unquoted = f"regexp_replace({record}, r'(?<![^,]){QUOTED_PATTERN}', '')"
    return f"""size(split(IF(contains({record}, '"'), {unquoted}, {record}), ','))"""


def with_records(decoded_files: DataFrame) -> DataFrame:
    """Split `text` into an array of `header` fields and an array of data `records`.

    Empty lines are skipped. The header is null if the text has no non-empty lines.
    """
    header_expr = _split_fields("first_record")
    return decoded_files.selectExpr(
        "*",
        f"regexp_substr(text, r'{RECORD_PATTERN}') AS first_record",
        f"regexp_extract_all(text, r'{RECORD_PATTERN}', 0) AS all_records",
    ).selectExpr(
        "* EXCEPT (text, first_record, all_records)",
        f"{header_expr} AS header",
        "slice(all_records, 2, size(all_records)) AS records",
    )


def parse_raw_records(decoded_files: DataFrame) -> DataFrame:
    """Parse well-formed records into raw `cells`, along with their file's `column_names`.

    Short records are padded with nulls. `place` is the zero-based row index within a file or chunk.
    """
    line_struct = "struct(coalesce(lines_before, 0) + n + 1 AS line_no, record)"
    is_valid = f"{field_count('record')} <= size(header)"
    valid_lines = f"array_compact(transform(records, (record, n) -> IF({is_valid}, {line_struct}, NULL)))"
    padding = "array_repeat(CAST(NULL AS string), size(column_names) - size(fields))"
    return (
        with_records(decoded_files)
        .selectExpr(
            KIND_EXPR,
            *STORE_DAY_KEY,
            "header AS column_names",
            f"posexplode({valid_lines}) AS (place, line)",
        )
        .selectExpr(
            "* EXCEPT (line)",
            "line.line_no",
            f"{_split_fields('line.record')} AS fields",
        )
        .selectExpr("* EXCEPT (fields)", f"concat(fields, {padding}) AS cells")
    )


def _header_positions(layout: Layout) -> str:
    """Return SQL for the zero-based index of each layout field in `header`, or -1 if missing."""

    def resolve_header_name(field: Field) -> str:
        primary = string_literal(field.header)
        if field.other_header is None:
            return primary
        return f"IF(array_contains(header, {primary}), {primary}, {string_literal(field.other_header)})"

    names = ", ".join(map(resolve_header_name, layout.fields))
    return f"transform(array({names}), name -> INT(array_position(header, name)) - 1)"


def to_cells(decoded_files: DataFrame, layouts: Sequence[Layout]) -> DataFrame:
    """Parse records for the given layouts, putting each layout's n-th field in `cell_n`.

    Missing columns and the trailing fields of short records are null. A record with more fields
    than its header is malformed, and its raw text is stored in `malformed_record`.
    """
    position_cases = " ".join(
        f"WHEN {string_literal(layout.file_name)} THEN {_header_positions(layout)}"
        for layout in layouts
    )
    max_fields = max(len(layout.fields) for layout in layouts)
    cell_exprs = [
        f"get(fields, get(_places, {n})) AS cell_{n}" for n in range(max_fields)
    ]
    cell_exprs.append("IF(size(fields) > _width, record, NULL) AS malformed_record")
    # A generator blocks predicate pushdown, which would re-evaluate the split. It also ends the
    # codegen method, which combined with the cell parsers would be too large for the JVM to compile.
    row_expr = f"transform(array({_split_fields('record')}), fields -> struct({', '.join(cell_exprs)}))"
    return (
        with_records(decoded_files)
        .selectExpr(
            "*",
            "size(header) AS _width",
            f"CASE export_name {position_cases} END AS _places",
        )
        .selectExpr(
            "* EXCEPT (records)", "posexplode_outer(records) AS (place, record)"
        )
        .filter("place IS NOT NULL")
        .selectExpr("*", "coalesce(lines_before, 0) + place + 1 AS line_no")
        .selectExpr("export_name", *LOAD_ORDER, "arrived_at", f"inline({row_expr})")
    )


def select_layout_fields(records: DataFrame, layout: Layout) -> DataFrame:
    """Select one layout's well-formed records from `to_cells` output, using its field names."""
    condition = (
        f"export_name = {string_literal(layout.file_name)} AND malformed_record IS NULL"
    )
    field_exprs = (f"cell_{n} AS {field.name}" for n, field in enumerate(layout.fields))
    return records.filter(condition).selectExpr(*LOAD_ORDER, "arrived_at", *field_exprs)

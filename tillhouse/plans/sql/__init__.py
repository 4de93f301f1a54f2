"""Reference implementations of the plans in DuckDB SQL over the input tables.

The queries favor clarity over speed and share no logic with the Spark code, so the tests use them
as an independent oracle. `<plan>.sql` may reference any view defined in `views/`, and any file may
use macros such as `@money(amount)` to parse a raw value.
"""

from __future__ import annotations

import re
from importlib.resources import files

_SQL_DIR = files(__name__)

# Tokens treated as null, and the DuckDB expression that parses each data type.
_NULL_MARKERS = (
    "('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN',"
    " '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')"
)
_IF_NUMBER = r"CASE WHEN regexp_full_match(CELL, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *') THEN"
_DIGITS = r"regexp_extract(CELL, '^ *([+-]?\d+)(\.0*)? *$', 1)"
_CELL_PARSERS = {
    "text": f"CASE WHEN CELL NOT IN {_NULL_MARKERS} THEN CELL END",
    "money": f"{_IF_NUMBER} TRY_CAST(CELL AS DECIMAL(12,2)) END",
    "quantity": f"{_IF_NUMBER} TRY_CAST(CELL AS DECIMAL(10,2)) END",
    "whole": f"TRY_CAST({_DIGITS} AS INTEGER)",
    "id": f"TRY_CAST({_DIGITS} AS BIGINT)",
    "boolean": "CASE lower(trim(CELL, ' ')) WHEN 'true' THEN true WHEN 'false' THEN false END",
    "time": r"""CASE
        WHEN regexp_full_match(CELL, ' *\d\d?/\d\d?/(\d\d|\d{4}) \d\d?:\d\d [AP]M *')
        THEN try_strptime(regexp_replace(trim(CELL), '/(\d\d) ', '/20\1 '), '%m/%d/%Y %I:%M %p')
        WHEN regexp_full_match(CELL, ' *\d{4}-\d\d-\d\d \d\d:\d\d:\d\d *')
        THEN try_strptime(trim(CELL), '%Y-%m-%d %H:%M:%S') END""",
    "duration": r"""CASE WHEN regexp_full_match(CELL, ' *[+-]?\d+:[+-]?\d+:[+-]?\d+ *')
        THEN TRY_CAST(3600 * TRY_CAST(split_part(CELL, ':', 1) AS HUGEINT)
            + 60 * TRY_CAST(split_part(CELL, ':', 2) AS HUGEINT)
            + TRY_CAST(split_part(CELL, ':', 3) AS HUGEINT) AS INTEGER) END""",
}


def has_statement(plan_name: str) -> bool:
    """Return whether the plan has a reference SQL query that reproduces its result exactly."""
    return (_SQL_DIR / f"{plan_name}.sql").is_file()


def _add_views(sql: str, views: dict[str, str]) -> None:
    for name in re.findall(r"\b(?:FROM|JOIN) (\w+)", sql):
        view_path = _SQL_DIR / "views" / f"{name}.sql"
        if name not in views and view_path.is_file():
            definition = view_path.read_text(encoding="utf-8")
            _add_views(definition, views)
            views[name] = definition


def build_statement(plan_name: str) -> str:
    """Build a self-contained query for the plan, inlining views as CTEs and expanding macros."""
    sql = (_SQL_DIR / f"{plan_name}.sql").read_text(encoding="utf-8")
    views: dict[str, str] = {}
    _add_views(sql, views)
    if views:
        ctes = ",\n".join(
            f"{name} AS (\n{definition})" for name, definition in views.items()
        )
        sql = f"WITH {ctes}\nSELECT * FROM (\n{sql})"
    return re.sub(
        r"@(\w+)\(([\w.]+(?:\['[^']*'\])?)\)",
        lambda match: f"({_CELL_PARSERS[match[1]].replace('CELL', match[2])})",
        sql,
    )

"""Apply cell parsers to DataFrame columns."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

from tillhouse.functions.cells import CellType


def clean_columns(df: DataFrame, types: Mapping[str, CellType]) -> DataFrame:
    """Parse string columns according to `types`, ignoring missing or already typed columns."""

    def build_column_expr(name: str, dtype: str) -> str:
        column = "`" + name.replace("`", "``") + "`"
        if name in types and dtype == "string":
            return f"{types[name].read(column)} AS {column}"
        return column

    return df.selectExpr(*(build_column_expr(name, dtype) for name, dtype in df.dtypes))

"""Schema checks: does a table carry the columns a job needs?

The required columns are a ``StructType``. By default only names are compared (exact case),
which is all a CSV feed can be checked for since every CSV column is a string;
``check_types=True`` also compares each column's data type. Extra columns and
column order never matter. The check reads only the schema and runs no Spark job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType


class SchemaMismatch(ValueError):
    """A table lacks required columns (or has them with the wrong type)."""

    def __init__(self, label: str, missing: list[str], actual: StructType):
        self.missing = missing
        super().__init__(
            f"{label} does not match its required columns; missing or mistyped: "
            f"{', '.join(missing)}; found: {', '.join(f.name for f in actual.fields)}"
        )


def _schema(df_or_schema: DataFrame | StructType) -> StructType:
    return df_or_schema if isinstance(df_or_schema, StructType) else df_or_schema.schema


def missing_columns(
    df_or_schema: DataFrame | StructType, required: StructType, check_types: bool = False
) -> list[str]:
    """Required column names that are absent (or, with ``check_types``, of another type)."""
    actual = {f.name: f.dataType for f in _schema(df_or_schema).fields}
    return [
        f.name
        for f in required.fields
        if f.name not in actual or (check_types and actual[f.name] != f.dataType)
    ]


def conforms(df_or_schema: DataFrame | StructType, required: StructType, check_types: bool = False) -> bool:
    """True when every required column is present (and, with ``check_types``, of its type)."""
    return not missing_columns(df_or_schema, required, check_types)


def require(df: DataFrame, required: StructType, check_types: bool = False, label: str = "input") -> DataFrame:
    """Pass ``df`` through unchanged, or raise :class:`SchemaMismatch` naming what is missing."""
    missing = missing_columns(df, required, check_types)
    if missing:
        raise SchemaMismatch(label, missing, df.schema)
    return df

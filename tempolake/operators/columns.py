"""Helpers for validating, renaming and casting DataFrame columns."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType


class MissingColumnsError(ValueError):
    """Raised when an input is missing required columns."""


def require_columns(rows: DataFrame, names: Iterable[str]) -> None:
    """Raise `MissingColumnsError` if any column in `names` is missing. Does not trigger a Spark job."""
    missing = [name for name in names if name not in rows.columns]
    if missing:
        raise MissingColumnsError(f"The input lacks the columns {', '.join(missing)}")


def get_existing_columns(rows: DataFrame, names: Iterable[str]) -> list[str]:
    """Return the column names that exist in `rows`, preserving the order of `names`."""
    columns = set(rows.columns)
    return [name for name in names if name in columns]


def rename_and_project(rows: DataFrame, column_mapping: Mapping[str, str]) -> DataFrame:
    """Select and rename the columns in `column_mapping`, in mapping order.

    Matching is exact and case-sensitive, unlike Spark's column resolution, so columns are renamed by
    position. Columns that map to the same target are coalesced to the first non-null value.
    """
    sources_by_target: dict[str, list[str]] = {
        target: [] for target in column_mapping.values()
    }
    for index, name in enumerate(rows.columns):
        if name in column_mapping:
            sources_by_target[column_mapping[name]].append(f"c{index}")
    indexed = rows.toDF(*(f"c{index}" for index in range(len(rows.columns))))
    return indexed.selectExpr(
        *(
            f"coalesce({', '.join(columns)}) AS `{target}`"
            for target, columns in sources_by_target.items()
            if columns
        )
    )


def conform_to_schema(rows: DataFrame, schema: StructType) -> DataFrame:
    """Cast and reorder columns to match `schema`, adding missing columns as null and dropping extra ones."""
    source_types = {field.name: field.dataType for field in rows.schema}
    select_exprs = []
    for field in schema:
        source = f"`{field.name}`" if field.name in source_types else "NULL"
        type_matches = source_types.get(field.name) == field.dataType
        select_exprs.append(
            source
            if type_matches
            else f"CAST({source} AS {field.dataType.simpleString()}) AS `{field.name}`"
        )
    return rows.selectExpr(*select_exprs)

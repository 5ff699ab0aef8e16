"""Parse blocks of station-file text into lines, bronze rows and per-entry ingestion outcomes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_position,
    array_remove,
    btrim,
    col,
    concat_ws,
    expr,
    isnull,
    lit,
    map_from_arrays,
    posexplode,
    size,
    split,
    transform,
    when,
    xxhash64,
)

from tempolake.functions.text import count_fields, split_fields
from tempolake.schema import ENTRY_KEY, HEADER_COLUMNS
from tempolake.sources.preamble import town

# Map column of header to raw value, for headers that are not in `HEADER_COLUMNS`.
OTHER_CELLS = "other_cells"

ERROR_OUTCOMES = ("missing", "corrupt", "no_entries", "damaged", "empty")


def _is_non_blank(line: Column) -> Column:
    return btrim(line, lit(" \t")) != ""


def data_lines(blocks: DataFrame) -> DataFrame:
    """Explode blocks into one row per non-blank data `line`, with `source_line`, `line_fields` and `header_fields`."""
    return (
        blocks.withColumn("header_fields", count_fields(col("header")))
        .select("*", posexplode(split("text", "\n")).alias("offset", "line"))
        .filter(_is_non_blank(col("line")))
        .withColumns(
            {
                "source_line": expr("first_line + offset"),
                "line_fields": count_fields(col("line")),
            }
        )
        .drop("text", "first_line", "offset")
    )


def block_hash() -> Column:
    """Return a per-block hash that distributes even a single large file across many tasks."""
    return xxhash64(*ENTRY_KEY, "first_line")


def repartition_blocks(blocks: DataFrame) -> DataFrame:
    """Drop empty blocks and rebalance the rest by size across parsing tasks."""
    return blocks.filter("text <> ''").hint("rebalance")


def _get_extra_column_positions(headers: Column) -> Column:
    """Map non-empty headers that aren't in the schema to their positions. Duplicates get a suffix: `NAME.1`."""

    def add_duplicate_suffix(header: Column, position: Column) -> Column:
        prior_count = position - size(
            array_remove(F.slice(headers, 1, position), header)
        )
        return when(
            (prior_count > 0) & (header != ""), concat_ws(".", header, prior_count)
        ).otherwise(header)

    names = transform(headers, add_duplicate_suffix)
    extra_names = array_except(names, lit(["", *HEADER_COLUMNS]))
    return map_from_arrays(
        extra_names,
        transform(extra_names, lambda name: _get_header_position(names, name)),
    )


def _get_header_position(headers: Column, header: Column) -> Column:
    return (array_position(headers, header) - 1).cast("int")


def bronze_rows(blocks: DataFrame) -> DataFrame:
    """Parse each data line into a row of strings. Lines with too many fields are dropped; missing fields are null.

    Headers are resolved once per block, so files may have reordered, duplicate or missing columns.
    """
    headers = col("headers")
    blocks_with_positions = blocks.withColumn(
        "headers", split_fields(col("header"))
    ).withColumns(
        {
            "municipio": town(),
            "positions": transform(
                lit(list(HEADER_COLUMNS)),
                lambda name: _get_header_position(headers, name),
            ),
            "other_positions": _get_extra_column_positions(headers),
        }
    )
    return (
        data_lines(blocks_with_positions)
        .filter("line_fields <= header_fields")
        .withColumn("fields", split_fields(col("line")))
        .withColumn(
            "cells", expr("transform(positions, at -> nullif(get(fields, at), ''))")
        )
        .selectExpr(
            *ENTRY_KEY,
            "source_line",
            "entry_name AS source_file",
            "municipio",
            *(
                f"get(cells, {index}) AS {column}"
                for index, column in enumerate(HEADER_COLUMNS.values())
            ),
            f"transform_values(other_positions, (name, at) -> nullif(get(fields, at), '')) AS {OTHER_CELLS}",
            "archive_year AS partition_year",
        )
    )


def get_entry_outcomes(blocks: DataFrame) -> DataFrame:
    """Return one row per entry with its `outcome`, bronze row count (`data_rows`), `preamble` and `header`.

    The outcome is `ok` or `empty` if all of the entry's blocks are readable; otherwise it is the entry's state.
    """
    valid_lines = F.filter(
        split("text", "\n"),
        lambda line: _is_non_blank(line) & (count_fields(line) <= col("header_fields")),
    )
    return (
        blocks.withColumn("header_fields", count_fields(col("header")))
        .withColumn(
            "block_rows",
            when(col("header_fields").isNotNull(), size(valid_lines)).otherwise(0),
        )
        .groupBy(*ENTRY_KEY, "archive_year", "entry_name")
        .agg(
            expr("max(nullif(state, 'readable')) AS problem"),
            expr(
                "struct(sum(block_rows) AS rows, first(preamble) AS preamble, first(header) AS header) AS read"
            ),
        )
        .withColumn("read", when(isnull("problem"), col("read")))
        .selectExpr(
            *ENTRY_KEY,
            "archive_year",
            "entry_name",
            "coalesce(problem, if(read.rows > 0, 'ok', 'empty')) AS outcome",
            "coalesce(read.rows, 0) AS data_rows",
            "read.preamble",
            "read.header",
        )
    )

"""Audits of archive contents and ingestion outcomes, so that nothing is skipped silently."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_append,
    array_union,
    col,
    explode,
    expr,
    lit,
    map_from_arrays,
    try_element_at,
)

from tempolake.functions.text import split_fields
from tempolake.plans.bronze import filter_by_years
from tempolake.schema import ENTRY_KEY, HEADER_COLUMNS
from tempolake.settings import DEFAULTS, year_window
from tempolake.sources.archives import extract_blocks, list_entries, read_blocks
from tempolake.sources.layers import overwrite_table
from tempolake.sources.preamble import FIELD_KEYS, with_station_fields
from tempolake.sources.scratch import materialize, get_scratch_path
from tempolake.sources.station_files import data_lines, get_entry_outcomes
from tempolake.sources.tables import read_archives


def count_ingested_records(
    archives: DataFrame, years: range, name_filter: str
) -> DataFrame:
    """Count archives, unreadable archives, files and rows for each of `years`, including years with no archives."""

    def build_year_counts_sql(year: int) -> str:
        return f"""named_struct(
            'archive_year', {year:d},
            'archives', count_if(archive_year = {year:d} AND entry_no <= 1),
            'unreadable_archives', count_if(archive_year = {year:d} AND outcome IN ('missing', 'corrupt')),
            'files', count_if(archive_year = {year:d} AND outcome = 'ok'),
            'row_count', coalesce(sum(data_rows) FILTER (WHERE archive_year = {year:d}), 0),
            'total_rows', coalesce(sum(data_rows), 0))"""

    outcomes = get_entry_outcomes(
        extract_blocks(filter_by_years(archives, years), name_filter)
    )
    return outcomes.selectExpr(
        f"inline(array({', '.join(map(build_year_counts_sql, years))}))"
    )


def extract_station_metadata(entries: DataFrame) -> DataFrame:
    """Extract station metadata from entries that are intact station files with a header line."""
    return with_station_fields(entries.filter("header IS NOT NULL")).selectExpr(
        *ENTRY_KEY,
        "archive_year",
        "entry_name AS source_file",
        "municipio",
        *FIELD_KEYS,
    )


def extract_archive_station_metadata(archives: DataFrame) -> DataFrame:
    """Apply `extract_station_metadata` to all entries in the given archives."""
    return extract_station_metadata(list_entries(archives))


def find_malformed_lines(archives: DataFrame) -> DataFrame:
    """Find data lines whose field count differs from the header's. Ingestion drops long lines and pads short ones."""
    return (
        data_lines(read_blocks(archives))
        .filter("line_fields <> header_fields")
        .selectExpr(
            *ENTRY_KEY,
            "source_line",
            "entry_name AS source_file",
            "if(line_fields > header_fields, 'too_long', 'too_short') AS problem",
            "header_fields",
            "line_fields",
            "line AS raw_line",
        )
    )


def detect_header_drift(archives: DataFrame) -> DataFrame:
    """Count the files with and without each observed or expected header, per year.

    An empty header is appended to every file so that yearly totals are computed in the same pass.
    """
    headers = array_append(split_fields(col("header")), "")
    counts = (
        list_entries(archives)
        .filter("header IS NOT NULL")
        .select("archive_year", headers.alias("headers"))
        .select(
            "*",
            explode(array_union("headers", lit(list(HEADER_COLUMNS)))).alias("header"),
        )
        .groupBy("archive_year", "header")
        .agg(expr("count_if(array_contains(headers, header)) AS files_with"))
    )
    counts = materialize(counts, "header-counts")
    totals = counts.filter("header = ''").selectExpr(
        "archive_year", "files_with AS files"
    )
    column_mapping = map_from_arrays(
        lit(list(HEADER_COLUMNS)), lit(list(HEADER_COLUMNS.values()))
    )
    return (
        counts.filter("header <> ''")
        .join(totals, "archive_year")
        .withColumn("mapped_to", try_element_at(column_mapping, "header"))
        .selectExpr(
            "archive_year",
            "header",
            "mapped_to",
            "files_with",
            "files - files_with AS files_without",
        )
    )


def archive_entry_status(
    spark: SparkSession, data_dir: str, name_filter: str = DEFAULTS.name_filter
) -> DataFrame:
    """List every archive entry with its outcome and row count; a bad archive is reported as entry 0."""
    return get_entry_outcomes(
        extract_blocks(read_archives(spark, data_dir), name_filter)
    ).drop("preamble", "header")


def ingest_counts_by_year(
    spark: SparkSession,
    data_dir: str,
    last_year: int = 2025,
    name_filter: str = DEFAULTS.name_filter,
) -> DataFrame:
    """Report archive, file and row counts for each year in the rolling window, plus the total row count."""
    return count_ingested_records(
        read_archives(spark, data_dir), year_window(last_year), name_filter
    )


def preamble_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the town, state, code, coordinates and founding date from every station file."""
    return extract_archive_station_metadata(read_archives(spark, data_dir))


def malformed_line_quarantine(
    spark: SparkSession, data_dir: str, quarantine_dir: str | None = None
) -> DataFrame:
    """Quarantine and return lines with too many or too few fields, including their lineage for repair."""
    malformed_lines = find_malformed_lines(read_archives(spark, data_dir))
    return overwrite_table(
        malformed_lines, quarantine_dir or get_scratch_path(spark, "quarantine")
    )


def header_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report observed, unknown and missing headers per year."""
    return detect_header_drift(read_archives(spark, data_dir))

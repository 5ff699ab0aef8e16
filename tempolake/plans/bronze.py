"""Stage 1: ingest ZIP archives from the landing directory into the bronze layer as raw strings."""

from __future__ import annotations

import logging
from collections import Counter
from collections.abc import Callable
from dataclasses import dataclass, replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_intersect,
    col,
    collect_set,
    count_distinct,
    flatten,
    lit,
    when,
)

from tempolake.functions.clock import wall_clock
from tempolake.functions.text import split_fields
from tempolake.operators.layout import deal_to_tasks
from tempolake.plans.lake import Lake, new_report_dir
from tempolake.schema import BRONZE, HEADER_COLUMNS, METRICS
from tempolake.settings import DEFAULTS, Settings, year_window
from tempolake.sources.archives import read_blocks
from tempolake.sources.landing import land_archives, read_landing
from tempolake.sources.layers import bronze_layer
from tempolake.sources.scratch import IntermediateTables, save
from tempolake.sources.station_files import (
    ERROR_OUTCOMES,
    block_hash,
    bronze_rows,
    get_entry_outcomes,
)
from tempolake.sources.tables import read_archives

log = logging.getLogger(__name__)

# The target row count per bronze file is total rows / cores, clamped to these bounds.
ROWS_PER_FILE_BOUNDS = (10_000, 5_000_000)


@dataclass(frozen=True)
class BronzeReport:
    """Rows per year, error counts by type, metrics missing from all files, and the per-entry report path."""

    rows_by_year: dict[int, int]
    problems: dict[str, int]
    absent_metrics: tuple[str, ...]
    report_dir: str

    @property
    def rows(self) -> int:
        return sum(self.rows_by_year.values())


def filter_by_years(archives: DataFrame, years: range | None) -> DataFrame:
    """Filter archives to the given years, or return all of them if `years` is None."""
    return (
        archives if years is None else archives.filter(col("archive_year").isin(*years))
    )


def _write_ingestion_report(blocks: DataFrame, report_dir: str) -> BronzeReport:
    """Write the outcome of each archive entry and return an aggregated summary."""
    known_headers = array_intersect(
        lit(list(HEADER_COLUMNS)), split_fields(col("header"))
    )
    totals = (
        save(get_entry_outcomes(blocks), report_dir)
        .groupBy("archive_year", "outcome")
        .agg(
            F.count("*"),
            F.sum("data_rows"),
            array_distinct(flatten(collect_set(known_headers))),
        )
        .collect()
    )
    rows_by_year = {}
    error_counts = Counter()
    missing_metrics = set(METRICS)
    for year, outcome, entry_count, row_count, headers in sorted(totals):
        if outcome == "ok":
            rows_by_year[year] = row_count
            missing_metrics -= {HEADER_COLUMNS[header] for header in headers}
        elif outcome in ERROR_OUTCOMES:
            error_counts[outcome] += entry_count
    return BronzeReport(
        rows_by_year, dict(error_counts), tuple(sorted(missing_metrics)), report_dir
    )


def _repartition_for_write(blocks: DataFrame, report: BronzeReport) -> DataFrame:
    """Repartition text blocks before parsing, so that each task parses and writes an even share of one year."""
    cores = blocks.sparkSession.sparkContext.defaultParallelism
    rows_per_file = min(
        max(report.rows / cores, ROWS_PER_FILE_BOUNDS[0]), ROWS_PER_FILE_BOUNDS[1]
    )
    file_counts = {
        (year,): max(round(count / rows_per_file), 1)
        for year, count in report.rows_by_year.items()
    }
    return deal_to_tasks(
        blocks.filter("text <> ''"), ["archive_year"], file_counts, block_hash()
    )


def ingest(
    archives: DataFrame,
    reports_dir: str,
    name_filter: str,
    write: Callable[[DataFrame], object],
) -> BronzeReport:
    """Decompress archives once, report each entry's outcome, and pass any parsed rows to `write`.

    Only metrics that the report finds in at least one file become columns, which lets gold distinguish
    a metric that is never measured from one whose values are all null.
    """
    with IntermediateTables(archives.sparkSession, "inflated") as work:
        blocks = read_blocks(archives, name_filter, work=work)
        report = _write_ingestion_report(blocks, new_report_dir(reports_dir, "ingest"))
        if report.problems:
            log.warning(
                "Skipped archives and entries: %s. Each is listed in %s",
                report.problems,
                report.report_dir,
            )
        if report.rows:
            write(
                bronze_rows(_repartition_for_write(blocks, report)).drop(
                    *report.absent_metrics
                )
            )
    log.info("Bronze: %d rows, by year %s", report.rows, report.rows_by_year)
    return report


def build_bronze(
    spark: SparkSession,
    landing_dir: str,
    bronze_dir: str,
    reports_dir: str,
    settings: Settings = DEFAULTS,
) -> BronzeReport:
    """Ingest the landed archives, overwriting only the year partitions that receive rows."""
    layer = bronze_layer(spark, bronze_dir)
    if layer.is_stream_sink():
        raise ValueError(
            f"A stream writes {bronze_dir}, and would add again the archives that a batch ingests"
        )
    archives = read_landing(spark, landing_dir, settings.years)
    return ingest(archives, reports_dir, settings.name_filter, layer.as_dealt().replace)


def create_lake_with_archives(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> Lake:
    """Create a temporary lake with the `year_archives` downloads in its landing directory."""
    lake = Lake.temporary(spark)
    land_archives(
        filter_by_years(read_archives(spark, data_dir), settings.years), lake.landing
    )
    return lake


def archives_to_bronze(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Ingest the downloaded archives and return the bronze layer: one row per data line, values as strings."""
    lake = create_lake_with_archives(spark, data_dir, settings)
    build_bronze(spark, lake.landing, lake.bronze, lake.reports, settings)
    return bronze_layer(spark, lake.bronze).read_as(BRONZE)


def bronze_rerun_next_year(
    spark: SparkSession,
    data_dir: str,
    last_year: int = 2025,
    first_run_at: datetime = datetime(2025, 7, 1),
) -> DataFrame:
    """Ingest before and after the year window advances, and report which run wrote each stored archive.

    The first run ingests archives fetched before `first_run_at`, and the second ingests the rest. A year
    with no rows in the second run retains its rows from the first, even if it is now outside the window.
    """
    lake = Lake.temporary(spark)
    archives = read_archives(spark, data_dir)
    in_first_run = col("fetched_at") < wall_clock(first_run_at)

    def run_ingestion(downloads: DataFrame, window_end: int) -> BronzeReport:
        settings = replace(DEFAULTS, years=year_window(window_end))
        landing_dir = f"{lake.landing}/{window_end}"
        land_archives(filter_by_years(downloads, settings.years), landing_dir)
        return build_bronze(spark, landing_dir, lake.bronze, lake.reports, settings)

    run_ingestion(archives.filter(in_first_run), last_year - 1)
    replaced_years = list(
        run_ingestion(archives.filter(~in_first_run), last_year).rows_by_year
    )
    run_no = when(col("partition_year").isin(replaced_years), 2).otherwise(1)
    return (
        bronze_layer(spark, lake.bronze)
        .read_as(BRONZE)
        .groupBy("archive_id", "partition_year", run_no.alias("run_no"))
        .agg(count_distinct("entry_no").alias("files"), F.count("*").alias("row_count"))
    )

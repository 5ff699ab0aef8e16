"""The command line: `python -m tempolake --help`."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date
from zoneinfo import available_timezones

from pyspark.sql import SparkSession
from pyspark.sql.functions import col

from tempolake.catalog import QUERIES
from tempolake.functions.clock import Month
from tempolake.network.station_days import linked_silver_stage
from tempolake.plans.chain import STAGES, StageFailed, run_pipeline
from tempolake.plans.compaction import compact_silver
from tempolake.plans.corrections import correct_silver
from tempolake.plans.gold import refresh_gold_month
from tempolake.plans.lake import Lake, new_report_dir
from tempolake.plans.merges import load_new_rows, upsert_delivery
from tempolake.plans.retraction import reinstate_files, retract_files
from tempolake.plans.silver import read_bronze_layer, reprocess_year
from tempolake.schema import TABLES
from tempolake.session import build_session
from tempolake.settings import DEFAULTS, WINDOW_YEARS, Settings, year_window
from tempolake.sources.landing import (
    download_archives,
    create_download_requests,
    url_source,
)
from tempolake.sources.scratch import save
from tempolake.streaming.layers import ingest_new_archives

log = logging.getLogger(__name__)

Command = Callable[[SparkSession, argparse.Namespace], None]


def _build_settings(options: argparse.Namespace) -> Settings:
    years = None if options.all_years else year_window(options.last_year, options.years)
    return Settings(years=years, name_filter=options.name_filter, zone=options.zone)


def download(spark: SparkSession, options: argparse.Namespace) -> None:
    """Fetch the archive of each year into the landing folder, beside any earlier downloads."""
    requests = create_download_requests(
        spark, year_window(options.last_year, options.years)
    )
    report = download_archives(requests, url_source(options.url), options.lake.landing)
    for failed in (
        save(report, new_report_dir(options.lake.reports, "downloads"))
        .filter("outcome = 'failed'")
        .collect()
    ):
        log.warning(
            "Could not download %d: %s", failed.archive_year, failed.failure_reason
        )


def run(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run the stages in order: landing to bronze, bronze to silver, silver to gold."""
    if options.url:
        download(spark, options)
    stages = [stage for stage in STAGES if stage.name in options.stages]
    if options.stations:
        linked = linked_silver_stage(
            spark.read.schema(TABLES["stations"]).parquet(options.stations)
        )
        stages = [linked if stage.name == linked.name else stage for stage in stages]
    for result in run_pipeline(
        spark, options.lake, _build_settings(options), stages, options.resume
    ):
        print(
            f"{result.stage:<8}{result.outcome:<12}{result.rows:>14,} rows{result.seconds:>9.1f} s"
        )


def stream(spark: SparkSession, options: argparse.Namespace) -> None:
    """Add just the newly landed archives to bronze and silver, going on from the saved progress."""
    ingest_new_archives(spark, options.lake, _build_settings(options))


def load(spark: SparkSession, options: argparse.Namespace) -> None:
    """Add to silver the rows of a bronze table that were ingested since the last load."""
    bronze = read_bronze_layer(spark, options.table)
    load_no = load_new_rows(
        bronze, options.lake.silver, settings=Settings(zone=options.zone)
    )
    print("Nothing new" if load_no is None else f"Finished load {load_no}")


def reprocess(spark: SparkSession, options: argparse.Namespace) -> None:
    """Clean one UTC year of bronze anew, replacing its months in silver."""
    bronze = read_bronze_layer(spark, options.lake.bronze)
    months = reprocess_year(
        bronze, options.lake.silver, options.year, Settings(zone=options.zone)
    )
    print(f"Replaced {len(months)} months")


def merge(spark: SparkSession, options: argparse.Namespace) -> None:
    """Merge a delivery of bronze rows into silver, row by row."""
    bronze = read_bronze_layer(spark, options.delivery)
    report = upsert_delivery(
        bronze, options.lake.silver, options.lake.reports, Settings(zone=options.zone)
    )
    report.groupBy("merge_result").count().orderBy("merge_result").show()


def correct(spark: SparkSession, options: argparse.Namespace) -> None:
    """Apply revisions and withdrawals to silver."""
    corrections = spark.read.schema(TABLES["reading_corrections"]).parquet(
        options.corrections
    )
    report = correct_silver(corrections, options.lake.silver, options.lake.reports)
    print(
        f"Applied {report.applied.count()} corrections; all are listed in {report.report_dir}"
    )


def refresh(spark: SparkSession, options: argparse.Namespace) -> None:
    """Rebuild just the gold partitions that one silver month feeds."""
    settings = Settings(zone=options.zone)
    touched = refresh_gold_month(
        spark, options.lake.silver, options.lake.gold, options.month, settings
    )
    print(f"Refreshed {touched.count()} partitions")


def retract(spark: SparkSession, options: argparse.Namespace) -> None:
    """Take withdrawn source files out of silver and mend gold."""
    losses = retract_files(
        spark, options.lake, col("source_file").endswith(options.name_ending)
    )
    print(f"{losses.count()} gold days lost readings")


def reinstate(spark: SparkSession, options: argparse.Namespace) -> None:
    """Let retracted source files into silver again, from the next run on."""
    reinstate_files(
        spark, options.lake, col("source_file").endswith(options.name_ending)
    )


def compact(spark: SparkSession, options: argparse.Namespace) -> None:
    """Merge the small files of silver."""
    compact_silver(spark, options.lake.silver).groupBy().sum(
        "files_before", "files_after"
    ).show()


def query(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a query on a folder of input tables, and store its result or show the first rows."""
    result = QUERIES[options.name](spark, options.tables)
    if options.out:
        result.write.parquet(options.out)
    else:
        result.show(truncate=False)


def _month(text: str) -> Month:
    first_day = date.fromisoformat(f"{text}-01")
    return first_day.year, first_day.month


def _zone(name: str) -> str:
    if name not in available_timezones():
        raise argparse.ArgumentTypeError(f"{name!r} is no IANA time zone")
    return name


def _build_parent_parsers() -> tuple[argparse.ArgumentParser, ...]:
    """The options that several commands take: the lake, the year window, the choice of files and the clock."""
    lake, window, files, clock = (
        argparse.ArgumentParser(add_help=False) for _ in range(4)
    )
    lake.add_argument(
        "lake",
        type=Lake.under,
        help="folder that holds landing, bronze, silver, gold and reports",
    )
    window.add_argument(
        "--last-year", type=int, default=date.today().year, help="default: this year"
    )
    window.add_argument(
        "--years",
        type=int,
        default=WINDOW_YEARS,
        help="length of the window; default: %(default)s",
    )
    files.add_argument(
        "--all-years",
        action="store_true",
        help="ingest every landed year, not just the window",
    )
    files.add_argument(
        "--name-filter",
        default=DEFAULTS.name_filter,
        help="text in the names of the files to ingest",
    )
    clock.add_argument(
        "--zone",
        type=_zone,
        default=DEFAULTS.zone,
        help="local clock; default: %(default)s",
    )
    return lake, window, files, clock


def _build_parser() -> argparse.ArgumentParser:
    """One command per job, named after its function and described by its docstring."""
    lake, window, files, clock = _build_parent_parsers()
    url_help = "where to fetch the archives, with {year} standing for the year"
    parser = argparse.ArgumentParser(
        "tempolake", description="Layers of weather-station readings on Spark."
    )
    parser.add_argument(
        "--master",
        help="Spark master such as 'local[8]'; leave it out under spark-submit",
    )
    commands = parser.add_subparsers(dest="command", required=True)

    def add(job: Command, *parents: argparse.ArgumentParser) -> argparse.ArgumentParser:
        command = commands.add_parser(
            job.__name__, help=job.__doc__, description=job.__doc__, parents=parents
        )
        command.set_defaults(job=job)
        return command

    stage_names = [stage.name for stage in STAGES]
    add(download, lake, window).add_argument("url", help=url_help)
    runner = add(run, lake, window, files, clock)
    runner.add_argument(
        "--url", help=f"{url_help}; default: use the archives that have landed"
    )
    runner.add_argument(
        "--stations",
        help="Parquet file or folder of the registry, to give silver its station_id",
    )
    runner.add_argument("--stages", nargs="+", choices=stage_names, default=stage_names)
    runner.add_argument(
        "--resume",
        action="store_true",
        help="reuse the stages that a failed run completed",
    )
    add(stream, lake, window, files, clock)
    add(load, lake, clock).add_argument(
        "table", help="Parquet file or folder of bronze rows with ingested_at"
    )
    add(reprocess, lake, clock).add_argument("year", type=int)
    add(merge, lake, clock).add_argument(
        "delivery", help="Parquet file or folder of bronze rows"
    )
    add(correct, lake).add_argument(
        "corrections", help="Parquet file or folder of corrections"
    )
    add(refresh, lake, clock).add_argument(
        "month", type=_month, help="UTC month, such as 2025-01"
    )
    add(retract, lake).add_argument(
        "name_ending", help="how the names of the withdrawn files end"
    )
    add(reinstate, lake).add_argument(
        "name_ending", help="how the names of the files to admit again end"
    )
    add(compact, lake)
    asker = add(query)
    asker.add_argument(
        "name", choices=QUERIES, metavar="name", help="see the command list"
    )
    asker.add_argument("tables", help="folder of input tables")
    asker.add_argument("--out", help="new folder for the result as Parquet")
    commands.add_parser("list", help="Name every query and say what it does.")
    return parser


def main(arguments: Sequence[str] | None = None) -> int:
    """Run one command, and return the exit status."""
    options = _build_parser().parse_args(arguments)
    if options.command == "list":
        for name, function in QUERIES.items():
            print(f"{name:<32}{inspect.getdoc(function).splitlines()[0]}")
        return 0

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tempolake").setLevel(logging.INFO)
    try:
        options.job(build_session(options.master), options)
    except StageFailed as failure:
        log.exception(
            "%s. Once the cause is gone, --resume goes on from there", failure
        )
        return 1
    return 0

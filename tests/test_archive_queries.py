"""Tests that the ZIP archive queries match the pure-Python reference implementation."""

from collections import Counter, defaultdict
from datetime import datetime
from itertools import groupby
from pathlib import PurePosixPath

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema

from tempolake import audits, network, plans, streaming
from tempolake.operators.sql import LOCAL_DATE, METRIC_COLUMNS, finite_or_null
from tempolake.plans.sql import gold_sql, validated_rows_sql, cleaned_rows_sql
from tempolake.schema import (
    AIR_TEMP,
    AIR_TEMP_MAX,
    AIR_TEMP_MIN,
    BRONZE,
    HEADER_COLUMNS,
    RADIATION,
    RAIN,
    SILVER,
)
from tests.comparing import assert_matches_sql, assert_same_rows
from tests.plain_ingest import build_bronze_rows, parse_fields, read_entries

DEDUPLICATED_ROWS_SQL = cleaned_rows_sql(
    "ingested", "archive_id, entry_no, source_line"
)


@pytest.fixture(scope="session")
def entries(data_dir):
    return read_entries(data_dir)


@pytest.fixture(scope="session")
def station_files(entries):
    return sorted(
        (entry for entry in entries if entry.is_station_file),
        key=lambda e: (e.year, e.archive_id, e.number),
    )


@pytest.mark.parametrize(
    "query", [plans.archives_to_bronze, streaming.stream_archives_to_bronze]
)
def test_bronze_contains_every_data_line(spark, data_dir, entries, query):
    assert_same_rows(
        query(spark, data_dir), (row.values() for row in build_bronze_rows(entries))
    )


def test_archives_to_gold_matches_reference_sql(spark, data_dir, entries, duck):
    duck.register(
        "ingested",
        pa.Table.from_pylist(build_bronze_rows(entries), to_arrow_schema(BRONZE)),
    )
    columns = {
        HEADER_COLUMNS.get(name)
        for entry in entries
        if build_bronze_rows([entry])
        for name in entry.header
    }
    replace_clause = (
        "" if RADIATION in columns else "REPLACE (NULL AS radiacao_total_diaria_kj_m2)"
    )
    expected_sql = (
        f"SELECT * {replace_clause} FROM ({gold_sql(f'({DEDUPLICATED_ROWS_SQL})')})"
    )
    assert_same_rows(
        plans.archives_to_gold(spark, data_dir), duck.execute(expected_sql).fetchall()
    )


def test_backfill_includes_all_years_and_states(spark, data_dir, entries, duck):
    duck.register(
        "ingested",
        pa.Table.from_pylist(
            build_bronze_rows(entries, None, ""), to_arrow_schema(BRONZE)
        ),
    )
    columns = ", ".join(name for name in SILVER.names if name != "station_id")
    assert_matches_sql(
        plans.full_history_backfill(spark, data_dir),
        duck,
        f"SELECT {columns} FROM ({DEDUPLICATED_ROWS_SQL})",
    )


def test_station_days_are_grouped_by_file_station_code(
    spark, data_dir, entries, station_files, duck
):
    duck.register(
        "ingested",
        pa.Table.from_pylist(
            build_bronze_rows(entries, None, ""), to_arrow_schema(BRONZE)
        ),
    )
    codes_by_file = {}
    for entry in sorted(
        station_files,
        key=lambda e: (not e.station_fields()["station_code"], e.archive_id, e.number),
    ):
        filename_code = [*PurePosixPath(entry.name).name.split("_"), "", "", ""][3]
        codes_by_file.setdefault(
            entry.name,
            (entry.station_fields()["station_code"] or filename_code).upper(),
        )
    columns = [
        pa.array(list(values), pa.string())
        for values in (codes_by_file, codes_by_file.values())
    ]
    duck.register("codes", pa.table(columns, ["file", "code"]))
    expected_sql = f"""
        WITH coded AS (
            FROM ({DEDUPLICATED_ROWS_SQL}) JOIN codes ON source_file = file WHERE code <> ''
            QUALIFY source_file = max(source_file) OVER (PARTITION BY code, timestamp_local)),
        listed AS (FROM stations QUALIFY station_id = min(station_id) OVER (PARTITION BY station_code))
        SELECT code AS station_code, {LOCAL_DATE} AS data_local, listed.station_id, uf, count(*) AS readings,
            max({finite_or_null(AIR_TEMP_MAX)}) AS high, min({finite_or_null(AIR_TEMP_MIN)}) AS low,
            avg({finite_or_null(AIR_TEMP)}) AS mean_temperature, sum({finite_or_null(RAIN)}) AS rain_mm
        FROM coded LEFT JOIN listed ON code = listed.station_code GROUP BY ALL"""
    assert_matches_sql(
        network.archives_to_station_days(spark, data_dir), duck, expected_sql
    )


def test_rerun_overwrites_only_year_partitions_with_new_rows(spark, data_dir, entries):
    initial_rows = build_bronze_rows(
        [entry for entry in entries if entry.fetched_at < datetime(2025, 7, 1)],
        range(2020, 2025),
    )
    rerun_rows = build_bronze_rows(
        [entry for entry in entries if entry.fetched_at >= datetime(2025, 7, 1)]
    )
    overwritten_years = {row["partition_year"] for row in rerun_rows}
    entry_numbers_by_key = defaultdict(list)
    for run_no, rows in (
        (
            1,
            [
                row
                for row in initial_rows
                if row["partition_year"] not in overwritten_years
            ],
        ),
        (2, rerun_rows),
    ):
        for row in rows:
            entry_numbers_by_key[
                row["archive_id"], row["partition_year"], run_no
            ].append(row["entry_no"])
    expected = [
        (*key, len(set(entry_numbers)), len(entry_numbers))
        for key, entry_numbers in entry_numbers_by_key.items()
    ]
    assert_same_rows(plans.bronze_rerun_next_year(spark, data_dir), expected)


def test_download_revisions_compares_readings_with_first_version(
    spark, data_dir, entries, duck
):
    duck.register(
        "ingested",
        pa.Table.from_pylist(build_bronze_rows(entries), to_arrow_schema(BRONZE)),
    )
    readings_sql = f"""SELECT archive_id, entry_no, source_file, utc, {METRIC_COLUMNS} FROM ({validated_rows_sql("ingested")})
        WHERE defect IS NULL ORDER BY archive_id, entry_no, source_line"""
    first_values_by_key = {}
    statuses = defaultdict(dict)
    for archive_id, entry_no, source_file, timestamp, *values in duck.execute(
        readings_sql
    ).fetchall():
        first_values = first_values_by_key.setdefault((source_file, timestamp), values)
        status = (
            "supplied"
            if first_values is values
            else "repeated" if first_values == values else "revised"
        )
        statuses[archive_id, entry_no, source_file].setdefault(timestamp, status)
    counts_by_entry = {
        entry: Counter(status_by_timestamp.values())
        for entry, status_by_timestamp in statuses.items()
    }
    expected = [
        (*entry, counts["supplied"], counts["repeated"], counts["revised"])
        for entry, counts in counts_by_entry.items()
    ]
    assert_same_rows(audits.download_revisions(spark, data_dir), expected)


def test_archive_entry_status_reports_outcome_per_entry(spark, data_dir, entries):
    def get_expected_outcome(entry):
        if entry.name and not (
            "_NE_PB_" in entry.name and entry.name.upper().endswith(".CSV")
        ):
            return "filtered"
        return entry.problem or ("ok" if entry.bronze_rows() else "empty")

    expected = [
        (
            e.archive_id,
            e.number,
            e.year,
            e.name,
            get_expected_outcome(e),
            len(e.bronze_rows()),
        )
        for e in entries
    ]
    assert_same_rows(audits.archive_entry_status(spark, data_dir), expected)


def test_ingest_counts_cover_every_year_in_window(spark, data_dir, entries):
    def get_expected_counts(year):
        year_entries = [entry for entry in entries if entry.year == year]
        row_counts = [len(entry.bronze_rows()) for entry in year_entries]
        unreadable_count = sum(
            entry.problem in ("missing", "corrupt") for entry in year_entries
        )
        return (
            year,
            len({entry.archive_id for entry in year_entries}),
            unreadable_count,
            sum(map(bool, row_counts)),
            sum(row_counts),
        )

    total_rows = len(build_bronze_rows(entries))
    assert_same_rows(
        audits.ingest_counts_by_year(spark, data_dir),
        [(*get_expected_counts(y), total_rows) for y in range(2021, 2026)],
    )


def test_catalog_reads_every_preamble(spark, data_dir, station_files):
    expected = [
        (e.archive_id, e.number, e.year, e.name, e.town, *e.station_fields().values())
        for e in station_files
    ]
    assert_same_rows(audits.preamble_catalog(spark, data_dir), expected)


def test_quarantines_lines_with_wrong_field_count(
    spark, data_dir, station_files, tmp_path
):
    expected = []
    for entry in station_files:
        column_count = len(entry.header)
        for line_no, line in entry.data_lines:
            if (field_count := len(parse_fields(line))) != column_count:
                reason = "too_long" if field_count > column_count else "too_short"
                expected.append(
                    (
                        entry.archive_id,
                        entry.number,
                        line_no,
                        entry.name,
                        reason,
                        column_count,
                        field_count,
                        line,
                    )
                )
    assert_same_rows(
        audits.malformed_line_quarantine(spark, data_dir, str(tmp_path / "lines")),
        expected,
    )
    assert pq.read_table(tmp_path / "lines").num_rows == len(expected)


def test_drift_report_counts_known_and_unknown_headers(spark, data_dir, station_files):
    file_counts = Counter(entry.year for entry in station_files)
    header_counts = Counter(
        {(year, header): 0 for year in file_counts for header in HEADER_COLUMNS}
    )
    header_counts.update(
        (entry.year, header)
        for entry in station_files
        for header in set(entry.header) - {""}
    )
    expected = [
        (year, name, HEADER_COLUMNS.get(name), n, file_counts[year] - n)
        for (year, name), n in header_counts.items()
    ]
    assert_same_rows(audits.header_drift_report(spark, data_dir), expected)


def test_registry_upsert_uses_latest_preamble(spark, data_dir, station_files, tmp_path):
    update_columns = ("uf", "latitude", "longitude", "altitude")
    preambles = (entry.station_fields() for entry in station_files)
    latest_by_code = {
        fields["station_code"]: fields for fields in preambles if fields["station_code"]
    }
    registry = pq.read_table(f"{data_dir}/stations.parquet")
    expected = []
    for station in registry.to_pylist():
        preamble = latest_by_code.pop(station["station_code"], {})
        merged = station | {
            name: preamble[name]
            for name in update_columns
            if preamble.get(name) is not None
        }
        status = (
            "untouched" if not preamble else "same" if merged == station else "updated"
        )
        expected.append(
            (
                station["station_code"],
                station["station_id"],
                *map(merged.get, update_columns),
                status,
            )
        )
    expected += [
        (code, None, *map(fields.get, update_columns), "inserted")
        for code, fields in latest_by_code.items()
    ]
    assert_same_rows(
        network.station_registry_upsert(spark, data_dir, str(tmp_path / "registry")),
        expected,
    )
    assert set(pq.read_table(tmp_path / "registry").column_names) > set(
        registry.column_names
    )


def test_position_history_adds_version_when_coordinates_change(
    spark, data_dir, station_files
):
    positions = defaultdict(dict)
    for entry in station_files:
        code, *position = map(
            entry.station_fields().get, ("station_code", "latitude", "longitude")
        )
        if None not in (code, *position):
            positions[code][entry.year] = position
    expected = []
    for code, position_by_year in positions.items():
        start_years = [
            next(years)
            for _, years in groupby(sorted(position_by_year), key=position_by_year.get)
        ]
        for version_no, (start, end) in enumerate(
            zip(start_years, [*start_years[1:], None], strict=True), 1
        ):
            expected.append((code, version_no, *position_by_year[start], start, end))
    assert_same_rows(network.station_position_history(spark, data_dir), expected)


def test_links_files_to_stations_by_preamble_or_filename_code(
    spark, data_dir, station_files, duck
):
    registry = dict(
        duck.execute(
            "SELECT station_code, min(station_id) FROM stations GROUP BY ALL"
        ).fetchall()
    )
    codes_by_file = {}
    for entry in sorted(station_files, key=lambda e: (e.archive_id, e.number)):
        codes_by_file[entry.name] = codes_by_file.get(entry.name) or entry.value_of(
            "CODIGO"
        )
    expected = []
    for name, code in codes_by_file.items():
        candidates = [code, *PurePosixPath(name).stem.upper().split("_")[3:4]]
        expected.append(
            (
                name,
                next(
                    (
                        registry[candidate]
                        for candidate in candidates
                        if candidate in registry
                    ),
                    None,
                ),
            )
        )
    assert_same_rows(
        network.file_station_links(spark, data_dir).select("source_file", "station_id"),
        expected,
    )

"""Tests for bronze ingestion and the landing zone. All archives, including the corrupt ones, are synthetic."""

import hashlib
import io
import zipfile
from dataclasses import replace
from pathlib import Path

import pytest

from tempolake.plans.bronze import build_bronze
from tempolake.schema import AIR_TEMP, BRONZE, METRICS, RAIN
from tempolake.settings import DEFAULTS, year_window
from tempolake.sources import archives
from tempolake.sources.landing import (
    download_archives,
    land_archives,
    create_download_requests,
    read_landing,
    url_source,
)
from tempolake.sources.layers import bronze_layer
from tempolake.sources.station_files import OTHER_CELLS, bronze_rows, get_entry_outcomes
from tempolake.sources.tables import read_archives
from tests import made_up
from tests.comparing import (
    assert_same_rows,
    get_compression_codecs,
    list_data_files,
    collect_rows,
)
from tests.made_up import SHORT_HEADER, write_landing_file, make_station_file, make_zip
from tests.plain_ingest import build_bronze_rows, read_entries


def ingest(spark, lake, settings=DEFAULTS):
    return build_bronze(spark, lake.landing, lake.bronze, lake.reports, settings)


def test_reports_invalid_archives_and_ingests_valid_ones(spark, lake):
    write_landing_file(lake, "2023.zip", b"not an archive")
    write_landing_file(lake, "2022_5.missing", b"note")
    write_landing_file(lake, "notes.zip", b"not named after a year")
    files = [
        ("A_NE_PB_.CSV", make_station_file("2024/01/01;0;1;2;")),
        ("B_NE_PB_.CSV", make_station_file()),
    ]
    write_landing_file(lake, "2024.zip", make_zip(*files))
    report = ingest(spark, lake)
    assert (report.rows_by_year, report.rows) == ({2024: 1}, 1)
    assert report.problems == {"corrupt": 1, "missing": 1, "empty": 1}
    outcomes_df = spark.read.parquet(report.report_dir).select(
        "archive_id", "entry_no", "outcome"
    )
    assert_same_rows(
        outcomes_df,
        [(2023, 0, "corrupt"), (5, 0, "missing"), (2024, 1, "ok"), (2024, 2, "empty")],
    )
    assert {Path(file).parent.name for file in list_data_files(lake.bronze)} == {
        "partition_year=2024"
    }
    assert get_compression_codecs(lake.bronze) == {"SNAPPY"}


def test_preserves_unknown_columns_and_omits_absent_metrics(spark, lake):
    content = make_station_file(
        "2024/01/01;0;1;2;wet;;damp;", header=f"{SHORT_HEADER}SOLO;NOTA;SOLO;"
    )
    write_landing_file(lake, "2024.zip", make_zip(("A_NE_PB_.CSV", content)))
    assert set(ingest(spark, lake).absent_metrics) == set(METRICS) - {RAIN, AIR_TEMP}
    bronze_df = bronze_layer(spark, lake.bronze).read()
    assert set(bronze_df.columns) & set(METRICS) == {RAIN, AIR_TEMP}
    assert bronze_df.first()[OTHER_CELLS] == {
        "SOLO": "wet",
        "NOTA": None,
        "SOLO.1": "damp",
    }


def test_rerun_overwrites_only_year_partitions_with_new_rows(spark, lake):
    for year in (2020, 2023, 2024):
        write_landing_file(lake, f"{year}.zip", made_up.make_year_archive(year, "1;20"))
    ingest(spark, lake, replace(DEFAULTS, years=year_window(2024)))
    files_before = list_data_files(lake.bronze)
    write_landing_file(lake, "2023.zip", b"a download that broke off")
    write_landing_file(lake, "2024.zip", made_up.make_year_archive(2024, "9;20"))
    ingest(spark, lake)
    assert {
        Path(file).parent.name for file in files_before - list_data_files(lake.bronze)
    } == {"partition_year=2024"}
    bronze_df = (
        bronze_layer(spark, lake.bronze)
        .read()
        .select("partition_year", RAIN)
        .distinct()
    )
    assert_same_rows(bronze_df, [(2020, "1"), (2023, "1"), (2024, "9")])


def test_skips_bronze_write_when_no_rows_are_ingested(spark, lake):
    write_landing_file(
        lake,
        "2024.zip",
        make_zip(("A_SE_SP_.CSV", make_station_file("2024/01/01;0;1;2;"))),
    )
    assert ingest(spark, lake).rows == 0
    assert not Path(lake.bronze).exists()


def test_line_numbers_are_continuous_across_blocks(spark, made_up_dir):
    blocks_df = archives.read_blocks(read_archives(spark, made_up_dir), block_chars=40)
    expected = build_bronze_rows(read_entries(made_up_dir), None, "")
    assert_same_rows(
        bronze_rows(blocks_df).select(*BRONZE.names), (row.values() for row in expected)
    )


def test_splitting_large_archives_across_tasks_preserves_results(
    spark, made_up_dir, tmp_path
):
    landing_dir = str(tmp_path / "landing zone")
    land_archives(read_archives(spark, made_up_dir), landing_dir)
    splits_df = read_landing(spark, landing_dir, None, task_bytes=400)
    assert splits_df.filter("archive_id = 1").count() > 3
    expected_df = get_entry_outcomes(
        archives.read_blocks(read_landing(spark, landing_dir, None))
    )
    assert_same_rows(
        get_entry_outcomes(archives.read_blocks(splits_df)), collect_rows(expected_df)
    )


def test_storage_error_is_not_reported_as_corrupt_archive():
    class FailingStream(io.BytesIO):
        def read(self, *_):
            raise OSError("connection reset")

        readinto = read

    with pytest.raises(archives.StorageError):
        list(
            archives._iter_entry_blocks(
                archives._StorageReader(FailingStream(make_zip())), 0, 1, "", None
            )
        )


def test_entry_is_decompressed_once(monkeypatch):
    content = made_up.make_year_archive(2024)
    open_calls = []
    original_open = zipfile.ZipFile.open
    monkeypatch.setattr(
        zipfile.ZipFile,
        "open",
        lambda *args: open_calls.append(1) or original_open(*args),
    )
    assert [
        block["state"]
        for block in archives._iter_entry_blocks(io.BytesIO(content), 0, 1, "", 1000)
    ] == ["readable"]
    assert len(open_calls) == 1


def test_report_and_rows_share_single_archive_scan(spark, lake):
    write_landing_file(lake, "2024.zip", made_up.make_year_archive(2024))
    blocks_df = archives.read_blocks(read_landing(spark, lake.landing, None))
    write_landing_file(lake, "2024.zip", b"spoilt after the first reading")
    assert (
        bronze_rows(blocks_df).count()
        == get_entry_outcomes(blocks_df).first().data_rows
        == 6
    )


def test_large_entry_with_checksum_mismatch_yields_no_rows(spark, lake):
    large_file = make_station_file(*["2024/01/01;0;1;2;"] * 80_000, "last line")
    content = make_zip(
        ("A_NE_PB_.CSV", large_file),
        ("B_NE_PB_.CSV", make_station_file("1;2")),
        compression=zipfile.ZIP_STORED,
    )
    write_landing_file(lake, "2024.zip", content.replace(b"last line", b"lost line"))
    report = ingest(spark, lake)
    assert (report.rows, report.problems) == (1, {"damaged": 1})
    assert_same_rows(
        bronze_layer(spark, lake.bronze).read().select("source_file"),
        [("B_NE_PB_.CSV",)],
    )


def test_failed_download_records_reason_in_report_and_marker_file(
    spark, lake, tmp_path
):
    content = made_up.make_year_archive(2024, "1;20")
    (tmp_path / "2024.bin").write_bytes(content)
    source = url_source(tmp_path.as_uri() + "/{year}.bin")
    report_df = download_archives(
        create_download_requests(spark, year_window(2024, 2)), source, lake.landing
    )
    failed, landed = report_df.orderBy("archive_year").collect()
    marker_path, archive_path = sorted(Path(lake.landing).iterdir())
    assert (marker_path.name, archive_path.name) == (
        f"2023_{failed.archive_id}.missing",
        f"2024_{landed.archive_id}.zip",
    )
    assert (
        failed.outcome == "failed"
        and "No such file" in failed.failure_reason == marker_path.read_text()
    )
    assert landed[2:] == (
        "landed",
        len(content),
        hashlib.sha256(content).hexdigest(),
        None,
    )
    assert archive_path.read_bytes() == content

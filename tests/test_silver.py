"""Tests for stage 2 (silver): cleaning rules, rule order and persisted output."""

from dataclasses import replace
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException

from tempolake.operators import layout
from tempolake.operators.cleaning import clean, clean_for_merge
from tempolake.operators.columns import MissingColumnsError
from tempolake.plans.silver import (
    SilverReport,
    build_silver,
    lake_with_silver,
    reprocess_year,
)
from tempolake.schema import (
    AIR_TEMP,
    DST_FOLD,
    HUMIDITY,
    PRESSURE,
    RAIN,
    SILVER_PARTITION,
)
from tempolake.settings import DEFAULTS
from tempolake.sources.layers import bronze_layer, silver_layer
from tests.comparing import (
    assert_same_rows,
    get_compression_codecs,
    list_data_files,
    count_rows_per_file,
)
from tests.made_up import (
    HEADER_BY_COLUMN,
    make_bronze_df,
    raw_line,
    make_reading,
    make_silver_df,
    write_tables,
)

LINES = [
    raw_line(
        10, "2024/01/01", "0000 UTC", **{RAIN: "0,1", HUMIDITY: "80", AIR_TEMP: "25,5"}
    ),
    raw_line(
        11, "2024/01/01", "0500 UTC", **{RAIN: "-5", HUMIDITY: "105", AIR_TEMP: "99"}
    ),
    raw_line(
        13, "2024/01/01", "0500 UTC", **{RAIN: "0,3", HUMIDITY: "85", AIR_TEMP: "26,1"}
    ),
    raw_line(12, "2024/1/1", "500", **{RAIN: "---", HUMIDITY: "105", AIR_TEMP: "26,0"}),
    raw_line(14, "2024/02/30", "0000 UTC", **{AIR_TEMP: "20"}),
    raw_line(15, "2024/02/01", "0200 UTC", **{PRESSURE: "-9999"}),
]


def test_deduplication_keeps_first_line_with_valid_measurement(spark, lake):
    bronze_layer(spark, lake.bronze).replace(make_bronze_df(spark, LINES))
    report = build_silver(spark, lake.bronze, lake.silver)
    assert report == SilverReport(rows=3, bad_time=1, no_measurement=1, duplicates=1)
    assert_same_rows(
        spark.read.parquet(lake.silver).select(
            "timestamp_local", *SILVER_PARTITION, RAIN, HUMIDITY, AIR_TEMP, PRESSURE
        ),
        [
            (datetime(2023, 12, 31, 21), 2024, 1, 0.1, 80.0, 25.5, None),
            (datetime(2024, 1, 1, 2), 2024, 1, None, None, 26.0, None),
            (datetime(2024, 1, 31, 23), 2024, 2, None, None, None, -9999.0),
        ],
    )
    assert get_compression_codecs(lake.silver) == {"SNAPPY"}


def test_accepts_external_bronze_with_raw_headers_typed_columns_and_no_line_numbers(
    spark, lake
):
    columns = {
        "Data": ["2024/01/01"] * 2,
        "Hora UTC": [400, 400],
        HEADER_BY_COLUMN[AIR_TEMP]: [25.5, 30.0],
        HEADER_BY_COLUMN[RAIN].lower(): ["1", "2"],
        "source_file": ["a.csv"] * 2,
        "partition_year": [2024] * 2,
    }
    pq.write_to_dataset(
        pa.table(columns), lake.bronze, partition_cols=["partition_year"]
    )
    build_silver(spark, lake.bronze, lake.silver)
    silver = silver_layer(spark, lake.silver).read()
    assert silver.columns == [
        "source_file",
        "timestamp_local",
        AIR_TEMP,
        *SILVER_PARTITION,
        DST_FOLD,
    ]
    assert_same_rows(silver, [("a.csv", datetime(2024, 1, 1, 1), 25.5, 2024, 1, False)])


def test_deduplication_falls_back_to_file_order_without_line_numbers(
    spark, tmp_path, lake
):
    bronze_dir = tmp_path / "their bronze"
    bronze_dir.mkdir()
    for name, hours, air_temp in (("a", ["1", "2", "3"], "10"), ("b", ["3"], "20")):
        rows = [
            {
                "Data": "2024/01/01",
                "Hora UTC": hour,
                HEADER_BY_COLUMN[AIR_TEMP]: air_temp,
                "source_file": "x",
            }
            for hour in hours
        ]
        pq.write_table(pa.Table.from_pylist(rows), bronze_dir / f"{name}.parquet")
    assert build_silver(spark, str(bronze_dir), lake.silver) == SilverReport(
        rows=3, duplicates=1
    )
    assert_same_rows(
        silver_layer(spark, lake.silver).read().select(AIR_TEMP), [(10.0,)] * 3
    )


@pytest.mark.parametrize("column", ["data_utc", "hora_utc", "source_file"])
def test_clean_raises_on_missing_required_column(spark, column):
    with pytest.raises(MissingColumnsError, match=column):
        clean(make_bronze_df(spark, LINES).drop(column))


def test_build_silver_raises_on_missing_or_corrupt_bronze(spark, lake):
    with pytest.raises(AnalysisException):
        build_silver(spark, lake.bronze, lake.silver)
    Path(lake.bronze).mkdir()
    Path(lake.bronze, "part.parquet").write_text("made up for the test, and no Parquet")
    with pytest.raises(Py4JJavaError):
        build_silver(spark, lake.bronze, lake.silver)


def test_reports_counts_and_writes_nothing_when_all_rows_are_dropped(spark, lake):
    bronze_layer(spark, lake.bronze).replace(
        make_bronze_df(spark, [LINES[1], LINES[4]])
    )
    assert build_silver(spark, lake.bronze, lake.silver) == SilverReport(
        bad_time=1, no_measurement=1
    )
    assert not list_data_files(lake.silver)


def test_keeps_both_readings_in_ambiguous_dst_hour(spark):
    lines = [
        raw_line(hour, "2024/10/27", f"0{hour}30", **{AIR_TEMP: f"1{hour}"})
        for hour in (0, 1)
    ]
    lisbon_settings = replace(DEFAULTS, zone="Europe/Lisbon")
    ambiguous_time = datetime(2024, 10, 27, 1, 30)
    bronze = make_bronze_df(spark, lines)
    assert_same_rows(
        clean(bronze, lisbon_settings).select("timestamp_local", AIR_TEMP),
        [(ambiguous_time, 10.0), (ambiguous_time, 11.0)],
    )
    assert_same_rows(
        clean_for_merge(bronze, lisbon_settings).select("timestamp_local", AIR_TEMP),
        [(ambiguous_time, 10.0), (ambiguous_time, 11.0)],
    )


def test_reprocessing_overwrites_only_partitions_with_incoming_rows(spark, lake):
    layer = silver_layer(spark, lake.silver)
    layer.replace(
        make_silver_df(
            spark, [make_reading(f"2024-0{month}-15", 2) for month in (1, 3)]
        )
    )
    files_before = list_data_files(lake.silver)
    assert reprocess_year(make_bronze_df(spark, LINES), lake.silver, 2022) == []
    assert list_data_files(lake.silver) == files_before
    assert reprocess_year(make_bronze_df(spark, LINES), lake.silver, 2024) == [
        (2024, 1),
        (2024, 2),
    ]
    assert {
        Path(file).parent.name for file in files_before & list_data_files(lake.silver)
    } == {"partition_month=3"}
    assert_same_rows(
        layer.read().select("partition_month", "station_id"),
        [(1, 1), (1, 1), (2, 1), (3, 2)],
    )


def make_skewed_lines():
    """Return two copies of 600 January lines, plus one February line."""
    file_days = [
        (f"station{station_id}.csv", day)
        for station_id in range(20)
        for day in range(1, 31)
    ]
    lines = [
        raw_line(day, f"2024/01/{day}", "1200", source_file=file, **{AIR_TEMP: "20"})
        for file, day in file_days
    ]
    return [*lines, *lines, LINES[5]]


def test_build_silver_splits_skewed_partition_across_tasks(spark, lake, monkeypatch):
    monkeypatch.setattr(layout, "TASK_ROWS", 200, raising=False)
    bronze_layer(spark, lake.bronze).replace(make_bronze_df(spark, make_skewed_lines()))
    assert build_silver(spark, lake.bronze, lake.silver) == SilverReport(
        rows=601, duplicates=600
    )
    assert max(count_rows_per_file(lake.silver)) < 150


def test_initial_write_and_reprocessing_split_large_partitions_across_tasks(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(layout, "TASK_ROWS", 100, raising=False)
    days = [datetime(2024, month, day) for month in (1, 3) for day in range(1, 31)]
    existing_rows = [
        make_reading(day, station_id) for station_id in range(20) for day in days
    ]
    lake = lake_with_silver(
        spark, write_tables(tmp_path, silver_readings=existing_rows)
    )
    assert reprocess_year(
        make_bronze_df(spark, make_skewed_lines()), lake.silver, 2024
    ) == [(2024, 1), (2024, 2)]
    silver = spark.read.parquet(lake.silver)
    assert_same_rows(
        silver.groupBy("partition_month", AIR_TEMP).count(),
        [(1, 20.0, 600), (2, None, 1), (3, None, 600)],
    )
    assert (
        silver.groupBy("_metadata.file_path").count().filter("count >= 150").isEmpty()
    )

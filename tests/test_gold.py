"""Tests for the gold layer (stage 3): daily aggregates, rounding and the persisted data mart."""

import math
from datetime import UTC, date, datetime
from decimal import Decimal
from pathlib import Path
from string import punctuation

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException

from tempolake.operators.columns import MissingColumnsError
from tempolake.operators.rollup import to_gold
from tempolake.plans.gold import (
    GoldReport,
    build_gold,
    publish_gold,
    read_gold_slice,
    refresh_gold_month,
)
from tempolake.schema import (
    AIR_TEMP,
    AIR_TEMP_MAX,
    AIR_TEMP_MIN,
    GOLD,
    WIND_GUST,
    HUMIDITY,
    METRICS,
    RADIATION,
    RAIN,
    WIND_SPEED,
)
from tempolake.sources.files import session_settings
from tempolake.sources.layers import gold_layer, silver_layer
from tests.comparing import (
    assert_same_rows,
    get_compression_codecs,
    list_data_files,
    collect_rows,
)
from tests.made_up import make_reading, make_silver_df


def make_single_day_df(spark, *hourly_values: dict):
    return make_silver_df(
        spark,
        [
            make_reading(f"2025-04-01 {hour:02d}:00", **values)
            for hour, values in enumerate(hourly_values)
        ],
    )


def test_aggregates_hourly_readings_by_day(spark):
    silver_df = make_single_day_df(
        spark,
        {
            AIR_TEMP_MAX: 28.0,
            AIR_TEMP_MIN: 21.5,
            RAIN: 0.4,
            AIR_TEMP: 24.0,
            HUMIDITY: 90.0,
            WIND_SPEED: 1.0,
            WIND_GUST: 9.0,
        },
        {
            AIR_TEMP_MAX: 31.2,
            AIR_TEMP_MIN: 27.0,
            RAIN: 3.21,
            AIR_TEMP: 29.5,
            HUMIDITY: 61.0,
            WIND_SPEED: 4.0,
            RADIATION: 812.5,
        },
    )
    aggregates = map(
        Decimal, ("31.2", "21.5", "3.6", "26.75", "75.5", "812.5", "2.5", "4", "9.7")
    )
    assert_same_rows(
        to_gold(silver_df), [(date(2025, 4, 1), "VILA_NOVA", *aggregates, 2025, 4)]
    )


def test_exact_ties_round_to_even(spark):
    silver_df = make_single_day_df(
        spark,
        {RAIN: 0.1, AIR_TEMP: 2.67, HUMIDITY: 77.0},
        {RAIN: 0.35, AIR_TEMP: 2.68, HUMIDITY: 77.25},
    )
    row = to_gold(silver_df).first()
    assert row.precipitacao_total_diaria_mm == Decimal("0.4")
    assert row.temp_media_diaria_c == Decimal("2.68")
    assert row.umidade_media_diaria_percentual == Decimal("77.12")


def test_sum_is_zero_without_values_and_null_with_infinity(spark):
    row = to_gold(
        make_single_day_df(
            spark,
            {RAIN: math.nan, RADIATION: math.inf},
            {RADIATION: 5.0, AIR_TEMP_MAX: math.nan},
        )
    ).first()
    assert row.precipitacao_total_diaria_mm == 0
    assert {
        row.radiacao_total_diaria_kj_m2,
        row.temp_maxima_diaria_c,
        row.temp_media_diaria_c,
    } == {None}


@pytest.mark.parametrize("value", [1e12, 1e300])
def test_decimal_overflow_fails_before_writing(spark, lake, value):
    with pytest.raises(
        PySparkException, match="precipitacao_total_diaria_mm does not fit"
    ):
        publish_gold(make_single_day_df(spark, {RAIN: value}), lake.gold)
    assert not list_data_files(lake.gold)


@pytest.mark.parametrize("column", ["timestamp_local", "municipio"])
def test_publish_requires_timestamp_and_town_columns(spark, lake, column):
    with pytest.raises(MissingColumnsError, match=column):
        publish_gold(make_single_day_df(spark, {RAIN: 1.0}).drop(column), lake.gold)


def test_missing_metric_is_reported_and_written_as_null_column(spark, lake):
    assert publish_gold(
        make_single_day_df(spark, {AIR_TEMP_MAX: 30.0}).drop(RAIN), lake.gold
    ) == GoldReport(1, (RAIN,))
    (file,) = list_data_files(lake.gold)
    table = pq.ParquetFile(Path(lake.gold, file)).read()
    assert file.startswith("ano=2025/mes=4/municipio=VILA_NOVA/")
    assert table["precipitacao_total_diaria_mm"] == pa.chunked_array(
        [[None]], pa.decimal128(10, 1)
    )
    assert table["radiacao_total_diaria_kj_m2"] == pa.chunked_array(
        [[0]], pa.decimal128(12, 2)
    )
    assert get_compression_codecs(lake.gold) == {"SNAPPY"}


def test_publish_skips_write_when_all_metrics_are_missing(spark, lake):
    assert (
        publish_gold(make_single_day_df(spark, {}).drop(*METRICS), lake.gold).rows == 0
    )
    assert not Path(lake.gold).exists()


def test_edge_case_partition_values_round_trip(spark, lake):
    towns = [
        "",
        "007",
        "1.50",
        "A=B%20C",
        "D'OESTE_(KM_4/5)",
        "SÃO_JOÃO",
        "_X",
        "..",
        "NULL",
        "K" * 120,
        punctuation,
    ]
    publish_gold(
        make_single_day_df(spark, *({"municipio": town} for town in [*towns, None])),
        lake.gold,
    )
    assert_same_rows(
        gold_layer(spark, lake.gold).read().select("municipio"), zip(towns)
    )
    by_partition_df = gold_layer(spark, lake.gold).read(
        [(2025, 4, town) for town in towns]
    )
    assert_same_rows(by_partition_df.select("municipio"), zip(towns))


def test_refresh_rewrites_only_affected_partitions_and_skips_non_adjacent_months(
    spark, lake
):
    old_rows = [
        make_reading(time, **{RAIN: 1.0})
        for time in ("2024-06-01 12:00", "2024-12-31 20:00", "2025-01-31 22:00")
    ]
    old_rows.append(make_reading("2024-12-31 20:00", 2, municipio="Alto Verde"))
    new_rows = [
        make_reading(time, **{RAIN: 2.0})
        for time in ("2024-12-31 21:00", "2025-01-31 20:00")
    ]
    silver = silver_layer(spark, lake.silver)
    silver.replace(make_silver_df(spark, old_rows))
    build_gold(spark, lake.silver, lake.gold)
    files_before = list_data_files(lake.gold)
    silver.replace(make_silver_df(spark, new_rows))
    for file in Path(lake.silver, "partition_year=2024/partition_month=6").glob(
        "*.parquet"
    ):
        file.write_text("spoilt by the test, so that reading it would fail")

    refreshed_partitions = refresh_gold_month(spark, lake.silver, lake.gold, (2025, 1))
    assert_same_rows(
        refreshed_partitions, [(2024, 12, "VILA_NOVA"), (2025, 1, "VILA_NOVA")]
    )
    assert len(files_before & list_data_files(lake.gold)) == 2
    assert_same_rows(
        gold_layer(spark, lake.gold).read(),
        collect_rows(to_gold(make_silver_df(spark, old_rows + new_rows))),
    )


def test_read_gold_slice_prunes_partitions_by_town_and_month(spark, lake):
    days = ("2024-01-10", "2024-01-20", "2024-02-05", "2024-03-05")
    rows = [make_reading(day, municipio=town) for day in days for town in ("A b", "C")]
    publish_gold(make_silver_df(spark, rows), lake.gold)
    for file in list_data_files(lake.gold):
        if "municipio=C" in file or "mes=3" in file:
            Path(lake.gold, file).write_text(
                "spoilt by the test, so that reading it would fail"
            )
    slice_df = read_gold_slice(
        spark, lake.gold, "a B", date(2024, 1, 20), date(2024, 2, 5)
    )
    assert slice_df.columns == GOLD.names
    assert_same_rows(
        slice_df.select("data_local"), [(date(2024, 1, 20),), (date(2024, 2, 5),)]
    )
    assert read_gold_slice(
        spark, lake.gold, "Nowhere", date(2024, 1, 1), date(2024, 3, 31)
    ).isEmpty()


def write_external_silver(lake, timestamps: pa.Array):
    partition_values = {"partition_year": [2023], "partition_month": [1]}
    table = pa.table(
        {"timestamp_local": timestamps, "municipio": ["A"], AIR_TEMP: [20.0]}
        | partition_values
    )
    pq.write_to_dataset(table, lake.silver, list(partition_values))


@pytest.mark.parametrize("unit", ["ns", "us"])
@pytest.mark.parametrize(
    "time", [datetime(2023, 1, 1, 1, tzinfo=UTC), datetime(2022, 12, 31, 1)]
)
def test_external_tz_aware_and_naive_timestamps_map_to_local_date(
    spark, lake, unit, time
):
    write_external_silver(
        lake, pa.array([time], pa.timestamp(unit, time.tzinfo and "America/Fortaleza"))
    )
    paths_before = sorted(Path(lake.silver).rglob("*"))
    for session_zone in ("UTC", "Asia/Tokyo"):
        with session_settings(spark, {"spark.sql.session.timeZone": session_zone}):
            build_gold(spark, lake.silver, lake.gold)
            assert_same_rows(
                refresh_gold_month(spark, lake.silver, lake.gold, (2023, 1)),
                [(2022, 12, "A")],
            )
        assert_same_rows(
            gold_layer(spark, lake.gold).read().select("data_local"),
            [(date(2022, 12, 31),)],
        )
    assert sorted(Path(lake.silver).rglob("*")) == paths_before


@pytest.mark.parametrize("time", [1672534800000000000, "2023-01-01 01:00"])
def test_invalid_timestamp_type_fails_before_writing(spark, lake, time):
    write_external_silver(lake, pa.array([time]))
    with pytest.raises(TypeError, match="no timestamp"):
        build_gold(spark, lake.silver, lake.gold)
    assert not Path(lake.gold).exists()


def test_appending_naive_timestamps_to_tz_aware_layer_raises(spark, lake):
    write_external_silver(lake, pa.array([datetime(2023, 1, 1, 1, tzinfo=UTC)]))
    with pytest.raises(TypeError, match="wall-clock"):
        silver_layer(spark, lake.silver).append(
            make_silver_df(spark, [make_reading("2023-01-05")])
        )

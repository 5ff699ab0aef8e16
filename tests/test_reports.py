"""Tests for report parameters, warnings, persisted side outputs and idempotency."""

from datetime import date, datetime

import numpy as np

from tempolake import audits, plans, quality
from tempolake.audits.sketches import estimate_station_hours
from tempolake.climate.drought import compute_water_balance
from tempolake.climate.wind import compute_resultant_winds
from tempolake.network.files import link_files
from tempolake.network.registry import merge_preambles
from tempolake.operators.cleaning import with_station_ids
from tempolake.quality.coverage import find_outages
from tempolake.quality.sensors import find_spikes
from tempolake.schema import AIR_TEMP, RAIN, WIND_DIRECTION, WIND_SPEED
from tempolake.sources.tables import read_stations, create_local_df
from tests.comparing import assert_same_rows, collect_rows
from tests.made_up import make_df, make_reading, make_silver_df, station


def test_skipped_rules_are_logged(spark, made_up_dir, caplog):
    plans.rule_driven_rollup(spark, made_up_dir)
    quality.rule_driven_range_check(spark, made_up_dir)
    assert caplog.messages == [
        "Skipped rollup rules: it's `4`, it's `5`, it's `6`",
        "Range rules that match no metric: it's `4`",
    ]


def test_station_hours_can_be_recomputed_from_persisted_sketches(
    spark, made_up_dir, tmp_path
):
    hours_df = audits.approx_station_hours(
        spark, made_up_dir, str(tmp_path / "sketches")
    )
    assert_same_rows(
        estimate_station_hours(spark.read.parquet(str(tmp_path / "sketches"))),
        collect_rows(hours_df),
    )


def test_merge_preambles_is_idempotent(spark, made_up_dir):
    catalog_df = audits.preamble_catalog(spark, made_up_dir)
    merged_df = merge_preambles(read_stations(spark, made_up_dir), catalog_df)
    remerged_df = merge_preambles(merged_df, catalog_df).filter(
        "merge_result IN ('same', 'untouched')"
    )
    assert_same_rows(
        remerged_df.drop("merge_result"), collect_rows(merged_df.drop("merge_result"))
    )


def test_water_balance_handles_overflow_deficit_and_null_days(spark):
    rain_by_day = {
        "2023-12-30": 9.0,
        "2023-12-31": 0.0,
        "2024-01-01": None,
        "2024-03-05": 1.0,
        "2024-03-06": 7.0,
    }
    silver = make_silver_df(
        spark, [make_reading(day, **{RAIN: rain}) for day, rain in rain_by_day.items()]
    )
    assert_same_rows(
        compute_water_balance(silver, start_mm=8, loss_mm=6, capacity_mm=10).drop(
            "station_id", "rain_mm"
        ),
        [
            (date(2023, 12, 30), 10.0, 1.0, 0.0),
            (date(2023, 12, 31), 4.0, 0.0, 0.0),
            (date(2024, 3, 5), 0.0, 0.0, 1.0),
            (date(2024, 3, 6), 1.0, 0.0, 0.0),
        ],
    )


def test_resultant_wind_direction_wraps_around_north(spark):
    directions = {"2024-01-01 01:00": 350.0, "2024-01-01 02:00": 10.0}
    rows = [
        make_reading(time, **{WIND_DIRECTION: degrees, WIND_SPEED: 2.0})
        for time, degrees in directions.items()
    ]
    assert (
        compute_resultant_winds(make_silver_df(spark, rows)).first().from_degrees == 0
    )


def test_spike_threshold_is_exclusive_despite_floating_point_error(spark):
    assert 20.1 - 15.1 > 5
    rows = [
        make_reading(
            datetime(2024, 1, 1, hour),
            station_id,
            **{AIR_TEMP: peak if hour == 3 else 15.1}
        )
        for station_id, peak in enumerate((20.1, 20.2))
        for hour in range(7)
    ]
    assert_same_rows(
        find_spikes(make_silver_df(spark, rows)),
        [(1, datetime(2024, 1, 1, 3), 20.2, 15.1, 7)],
    )


def test_linking_files_to_stations_enables_cross_file_reports(spark):
    preambles = [
        (1, 1, "2024/R_NE_PB_K1_TOWN.CSV", None),
        (2, 1, "2024/R_NE_PB_K1_TOWN.CSV", "K1"),
        (3, 1, "2024/R_NE_PB_K1_TOWN.CSV", "K2"),
        (1, 2, "r_ne_pb_k1.csv", "junk"),
        (1, 3, "R_NE_PB_K1_OTHER.CSV", "K2"),
        (1, 4, "a_b_c_d_e/export.csv", "K2"),
        (1, 5, "R_NE_PB_K9_NEW.CSV", "K9"),
    ]
    catalog_df = create_local_df(
        spark,
        preambles,
        "archive_id long, entry_no int, source_file string, station_code string",
    )
    links_df = link_files(
        catalog_df,
        make_df(
            spark, "stations", [station(1), station(2), station(7, station_code="K2")]
        ),
    )
    assert_same_rows(
        links_df,
        [
            ("2024/R_NE_PB_K1_TOWN.CSV", "K1", "K1", 1, "both"),
            ("r_ne_pb_k1.csv", "junk", "K1", 1, "name"),
            ("R_NE_PB_K1_OTHER.CSV", "K2", "K1", 2, "preamble_against_name"),
            ("a_b_c_d_e/export.csv", "K2", None, 2, "preamble"),
            ("R_NE_PB_K9_NEW.CSV", "K9", "K9", None, "none"),
        ],
    )
    rows = [
        make_reading("2024-01-01", None, "r_ne_pb_k1.csv"),
        make_reading("2024-01-02", None, "2024/R_NE_PB_K1_TOWN.CSV"),
    ]
    outages_df = find_outages(with_station_ids(make_silver_df(spark, rows), links_df))
    assert_same_rows(
        outages_df, [(1, datetime(2024, 1, 1), datetime(2024, 1, 2), 24.0)]
    )

"""Check queries on small synthetic inputs against hand-calculated results or published reference values."""

import math
from datetime import date, datetime, timedelta

import pytest
from pyspark.errors import PySparkException

from tempolake import audits, climate, network, quality
from tempolake.schema import (
    AIR_TEMP,
    AIR_TEMP_MAX,
    AIR_TEMP_MIN,
    WIND_GUST,
    HUMIDITY,
    RADIATION,
    RAIN,
    WIND_DIRECTION,
    WIND_SPEED,
)
from tests.comparing import assert_same_rows
from tests.made_up import (
    download,
    raw_line,
    make_reading,
    station,
    write_tables,
    make_year_archive,
)

NEW_YEAR = datetime(2024, 1, 1)


@pytest.fixture
def ask(spark, tmp_path_factory):
    def run_query(query, silver=(), **tables):
        return query(
            spark,
            write_tables(
                tmp_path_factory.mktemp("example"), silver_readings=silver, **tables
            ),
        )

    return run_query


def hour(offset: float) -> datetime:
    return NEW_YEAR + timedelta(hours=offset)


def day(offset: int) -> date:
    return NEW_YEAR.date() + timedelta(days=offset)


def make_hourly_readings(metric, values: dict, **overrides):
    return [
        make_reading(hour(offset), **overrides, **{metric: value})
        for offset, value in values.items()
    ]


def make_daily_readings(metric, values: dict, **overrides):
    return make_hourly_readings(
        metric, {24 * offset: value for offset, value in values.items()}, **overrides
    )


def make_full_rain_days(totals: dict, **overrides):
    values = {
        24 * day_offset + hour_offset: total * (hour_offset == 0)
        for day_offset, total in totals.items()
        for hour_offset in range(18)
    }
    return make_hourly_readings(RAIN, values, **overrides)


def test_humidex_matches_published_table(ask):
    humidex_table = {(25, 50): 28, (30, 40): 34, (30, 70): 41, (35, 60): 48}
    rows = [
        make_reading(hour(24 * i), **{AIR_TEMP: air_temp, HUMIDITY: humidity})
        for i, (air_temp, humidity) in enumerate(humidex_table)
    ]
    daily_rows = ask(climate.daily_heat_stress, rows).orderBy("data_local").collect()
    assert [round(row.peak_humidex) for row in daily_rows] == list(
        humidex_table.values()
    )
    assert [(row.oppressive_hours, row.dangerous_hours) for row in daily_rows] == [
        (0, 0),
        (0, 0),
        (1, 0),
        (1, 1),
    ]


def test_weibull_fit_recovers_shape_scale_and_power_density(ask):
    speeds = {i: 8 * math.sqrt(-math.log((i + 0.5) / 2000)) for i in range(2000)} | {
        -1: 75.0,
        -2: -9999.0,
    }
    (site,) = ask(
        climate.wind_power_potential, make_hourly_readings(WIND_SPEED, speeds)
    ).collect()
    assert (site.readings, site.too_strong) == (2000, 1)
    expected = (2, 8, 1.225 / 2 * 8**3 * math.gamma(2.5))
    assert (site.weibull_shape, site.weibull_scale, site.power_w_m2) == pytest.approx(
        expected, rel=0.015
    )


def test_extraterrestrial_radiation_matches_fao_56(ask):
    rows = [make_reading("2023-09-03", **{AIR_TEMP_MAX: 30.2, AIR_TEMP_MIN: 14.2})]
    (estimate,) = ask(
        climate.daily_evapotranspiration, rows, stations=[station(1, -20.0, 0.0)]
    ).collect()
    assert (estimate.top_radiation, estimate.et0_mm) == pytest.approx(
        (32.2, 0.0023 * 0.408 * 32.2 * 40 * 4), rel=2e-3
    )


def test_gold_day_coverage_flags_each_caveat(ask):
    def make_day_readings(municipality, hours=24, **columns):
        return [
            make_reading(
                hour(offset),
                **{"municipio": municipality, RAIN: 1.0, RADIATION: 5.0} | columns
            )
            for offset in range(hours)
        ]

    rows = (
        make_day_readings("sound")
        + make_day_readings("short", 17)
        + make_day_readings("coded", **{WIND_SPEED: -9999.0})
    )
    rows += make_day_readings("no gauge", **{RAIN: None}) + make_day_readings(
        "dark", **{RADIATION: math.nan}
    )
    rows += make_day_readings("two") + make_day_readings("two", station_id=2)
    rows += make_day_readings("same") + make_day_readings("same", 1, source_file="x")
    assert dict(
        ask(audits.gold_day_coverage, rows).select("municipio", "caveat").collect()
    ) == {
        "SOUND": None,
        "SHORT": "partial_day",
        "CODED": "sentinel_in_figures",
        "NO_GAUGE": "rain_not_measured",
        "DARK": "radiation_not_measured",
        "TWO": "rain_of_several_gauges",
        "SAME": "rain_counted_twice",
    }


def test_delivery_latency_truncates_to_whole_hours(ask):
    lags = (1.9, 3, 5, 7, 107)
    lines = [
        raw_line(i, "2024/01/01", "0000", ingested_at=hour(lag))
        for i, lag in enumerate(lags)
    ]
    assert_same_rows(
        ask(audits.delivery_latency, bronze_readings=lines),
        [(1, 2024, 5, 5.0, 87.0, 107.0)],
    )


def test_rainy_season_spans_year_boundary_and_short_dry_spell(ask):
    def get_rain_mm(reading_date: date) -> float:
        in_season = date(2024, 11, 10) <= reading_date <= date(2025, 3, 5) and not date(
            2025, 1, 10
        ) <= reading_date < date(2025, 1, 15)
        return 10.0 if in_season else 0.0 if reading_date.month == 7 else 0.5

    day_offsets = range(182, 182 + 365 + 40)
    rows = make_full_rain_days(
        {offset: get_rain_mm(day(offset)) for offset in day_offsets}
    )
    rows += make_full_rain_days(dict.fromkeys(range(366), 0.1), station_id=2)
    assert_same_rows(
        ask(climate.rainy_season_onset, whole_year_readings=rows),
        [
            (
                1,
                date(2024, 7, 1),
                365,
                1110 + 223 / 2,
                date(2024, 11, 10),
                date(2025, 3, 5),
                1112.5,
            ),
            (1, date(2025, 7, 1), 40, 4.5, None, None, None),
            (2, date(2024, 1, 1), 366, 36.6, None, None, None),
        ],
    )


def test_rainy_season_breaks_ties_by_shortest_then_earliest(ask):
    totals = dict.fromkeys(range(366), 1.0) | {
        0: 0.0,
        50: 1.5,
        51: 1.5,
        60: 0.0,
        100: 2.0,
        110: 0.0,
        200: 2.0,
    }
    seasons_df = ask(
        climate.rainy_season_onset, whole_year_readings=make_full_rain_days(totals)
    )
    assert_same_rows(seasons_df, [(1, day(0), 366, 366.0, day(100), day(100), 2.0)])


def test_heat_wave_spans_year_boundary_but_not_missing_day(ask):
    highs = dict.fromkeys(range(10, 37), 20.0) | {-1: 30.0, 0: 30.0, 2: 30.0, 4: 35.0}
    assert_same_rows(
        ask(climate.heat_waves, make_daily_readings(AIR_TEMP_MAX, highs)),
        [(1, day(-1), day(0), 2, 30.0, 30.0, day(-1))],
    )


def test_rain_summing_to_exactly_1mm_ends_dry_spell(ask):
    rows = make_full_rain_days(
        dict.fromkeys([*range(5), *range(6, 11), *range(12, 16)], 0.2)
    )
    rows += make_hourly_readings(
        RAIN, {24 * 5 + offset: 0.1 * (offset < 10) for offset in range(18)}
    )
    expected = [
        (1, day(0), day(4), 5, 1.0, "rain"),
        (1, day(6), day(10), 5, 1.0, "no_data"),
    ]
    assert_same_rows(ask(climate.dry_spells, rows), expected)


def test_six_hour_gap_does_not_split_rain_event(ask):
    events_df = ask(
        climate.rain_events,
        make_hourly_readings(RAIN, {-3: 2.0, 3: 2.0, 5: 0.0, 9.5: 1.0}),
    )
    expected = [
        (1, hour(-3), hour(3), 2, 4.0, 2.0, hour(-3)),
        (1, hour(9.5), hour(9.5), 1, 1.0, 1.0, hour(9.5)),
    ]
    assert_same_rows(events_df, expected)


def test_rain_maxima_windows_exclude_start_and_span_year_boundary(ask):
    maxima_df = ask(
        climate.rain_intensity_maxima,
        make_hourly_readings(RAIN, {-2: 5.0, 1: 3.0, 4: 3.0}),
    ).filter("ano = 2024")
    expected = [
        (1, 3.0, hour(1)),
        (3, 3.0, hour(1)),
        (6, 8.0, hour(1)),
        (24, 11.0, hour(4)),
        (72, 11.0, hour(4)),
    ]
    assert_same_rows(maxima_df.drop("station_id", "ano"), expected)


def test_soil_water_balance_handles_overflow_missing_days_and_deficit(ask):
    balance_df = ask(
        climate.soil_water_balance,
        make_daily_readings(RAIN, {0: 60.0, 5: 1.0} | dict.fromkeys(range(6, 31), 0.0)),
    )
    expected = [
        (day(0), 100.0, 6.0, 0.0),
        (day(5), 97.0, 0.0, 0.0),
        (day(30), 0.0, 0.0, 3.0),
    ]
    assert_same_rows(
        balance_df.filter("rain_mm > 0 OR deficit_mm > 0").drop(
            "station_id", "rain_mm"
        ),
        expected,
    )


@pytest.mark.parametrize(
    "query", [climate.wettest_days_by_state, climate.soil_water_balance]
)
def test_oversized_rain_value_raises_instead_of_being_dropped(ask, query):
    with pytest.raises(PySparkException, match="too large"):
        ask(query, make_daily_readings(RAIN, {0: 1e18})).collect()


def test_wettest_days_break_ties_by_date_then_station(ask):
    rows = make_hourly_readings(
        RAIN, {24: 0.1, 25: 0.2, 48: 0.0}
    ) + make_daily_readings(RAIN, {0: 0.3, 1: 0.3}, station_id=2)
    ranked_df = ask(climate.wettest_days_by_state, rows).select(
        "uf", "place", "station_id", "data_local"
    )
    assert_same_rows(
        ranked_df,
        [
            ("UNKNOWN", 1, 2, day(0)),
            ("UNKNOWN", 2, 1, day(1)),
            ("UNKNOWN", 3, 2, day(1)),
        ],
    )


def test_return_levels_match_published_gumbel_factors(ask):
    levels = ask(
        climate.rain_return_levels,
        make_daily_readings(RAIN, {-1: 40.0, 0: 50.0, 1: 5.0, 366: 60.0}),
    ).collect()
    expected = {2: 50 - 1.64, 10: 50 + 13.05, 50: 50 + 25.92}
    assert {level.return_years: level.rain_mm for level in levels} == pytest.approx(
        expected, abs=0.01
    )


def test_monthly_rain_is_averaged_across_gauges(ask):
    rows = make_daily_readings(RAIN, {0: 4.0, 1: 6.0, 31: 0.0}) + make_daily_readings(
        RAIN, {2: 2.0}, station_id=2
    )
    assert_same_rows(
        ask(climate.monthly_rain_matrix, rows),
        [("VILA_NOVA", 2024, 2, 6.0, 0.0, *[None] * 10)],
    )


def test_annual_extreme_indices_at_thresholds(ask):
    days = [(0, 25.0, 20.0, 1.0), (24, 25.1, 20.1, 10.0), (48, None, 15.0, 0.9)]
    rows = [
        make_reading(
            hour(offset), **{AIR_TEMP_MAX: high, AIR_TEMP_MIN: low, RAIN: rain}
        )
        for offset, high, low, rain in days
    ]
    assert_same_rows(
        ask(climate.annual_extreme_indices, rows),
        [(1, 2024, 25.1, 15.0, 10.0, 1, 1, 2, 1, 5.5, 5.0)],
    )


def test_wind_rose_and_vector_wind_wrap_around_north(ask):
    winds = [(0, 350.0, 3.0), (1, 10.0, 3.0), (2, 360.0, 0.0), (3, 361.0, 9.0)]
    rows = [
        make_reading(hour(offset), **{WIND_DIRECTION: direction, WIND_SPEED: speed})
        for offset, direction, speed in winds
    ]
    assert_same_rows(
        ask(climate.wind_rose, rows),
        [(1, 0, "moderate", 2, 3.0, 2 / 3), (1, -1, "calm", 1, 0.0, 1 / 3)],
    )
    steadiness = math.cos(math.radians(10))
    assert_same_rows(
        ask(climate.daily_vector_wind, rows),
        [(1, day(0), 3, 0.0, -2 * steadiness, 2 * steadiness, 0.0, steadiness)],
    )


def test_peak_gust_breaks_ties_by_earliest_timestamp(ask):
    rows = (
        make_hourly_readings(WIND_GUST, {5: 12.0, 6: math.inf})
        + make_hourly_readings(WIND_GUST, {3: 12.0}, station_id=2)
        + make_hourly_readings(WIND_SPEED, {9: 8.0})
    )
    assert_same_rows(
        ask(climate.daily_peak_gust, rows),
        [(day(0), "VILA_NOVA", 12.0, hour(3), 2, 8.0, 1.5)],
    )


def test_record_breaking_days_exclude_ties(ask):
    records_df = ask(
        climate.record_breaking_days,
        make_daily_readings(AIR_TEMP_MAX, {0: 30.0, 1: 30.0, 40: 45.0, 366: 31.0}),
    )
    assert_same_rows(records_df, [(day(366), "VILA_NOVA", "heat", 31, 30, day(0))])


def test_percentiles_interpolate_and_anomalies_use_sample_stddev(ask):
    rows = make_daily_readings(AIR_TEMP, {0: 10.0, 1: 20.0, 366: 30.0})
    assert_same_rows(
        ask(climate.temperature_percentiles, rows),
        [("VILA_NOVA", 1, 3, 11.0, 20.0, 29.0)],
    )
    anomalies_df = ask(climate.daily_temperature_anomalies, rows).select(
        "normal", "anomaly", "z_score"
    )
    assert_same_rows(
        anomalies_df, [(20.0, -10.0, -1.0), (20.0, 0.0, 0.0), (20.0, 10.0, 1.0)]
    )
    assert_same_rows(
        ask(climate.diurnal_cycle, rows), [(1, 1, 0, 3, 20.0, 10.0, None, None)]
    )


def test_temperature_trend_is_median_slope_between_same_calendar_days(ask):
    trend_df = ask(
        climate.temperature_trend,
        make_daily_readings(AIR_TEMP_MAX, {-365: 20.0, 0: 20.0, 366: 26.0, 5: 49.0}),
    )
    assert_same_rows(trend_df, [(1, 3, 2, 0, 3.0)])


def test_weekly_rolling_window_spans_seven_calendar_days(ask):
    rows = make_daily_readings(RAIN, {0: 1.0, 6: 0.5, 7: 4.0})
    rolling_df = ask(climate.rolling_daily_trends, rows).selectExpr(
        "data_local", "double(rain_7d)", "days_30d"
    )
    assert_same_rows(rolling_df, [(day(0), 1.0, 1), (day(6), 1.5, 2), (day(7), 4.5, 3)])
    assert_same_rows(
        ask(climate.monthly_climate_summary, rows).selectExpr(
            "double(rain_mm)", "rain_days"
        ),
        [(5.5, 2)],
    )


def test_spike_must_strictly_exceed_five_degrees(ask):
    values = dict.fromkeys([*range(7), *range(20, 27)], 15.1) | {3: 20.1, 23: 20.2}
    assert_same_rows(
        ask(quality.temperature_spikes, make_hourly_readings(AIR_TEMP, values)),
        [(1, hour(23), 20.2, 15.1, 7)],
    )


def test_stuck_sensor_runs_outages_and_gap_fill_at_thresholds(ask):
    rows = make_hourly_readings(
        AIR_TEMP,
        dict.fromkeys([*range(-3, 3), *range(5, 10)], 20.0) | {15: 26.0, 22: 0.0},
    )
    assert_same_rows(
        ask(quality.stuck_sensor_runs, rows),
        [(1, AIR_TEMP, hour(-3), hour(2), 6, 20.0)],
    )
    assert_same_rows(
        ask(quality.station_outages, rows),
        [(1, hour(9), hour(15), 6.0), (1, hour(15), hour(22), 7.0)],
    )
    filled_df = (
        ask(quality.temperature_gap_fill, rows)
        .filter("filled")
        .select("timestamp_local", "temperature")
    )
    assert_same_rows(
        filled_df,
        [
            (hour(3), 20.0),
            (hour(4), 20.0),
            *((hour(offset), 11.0 + offset) for offset in range(10, 15)),
        ],
    )


def test_cross_file_dedup_merges_overlapping_files_per_metric(ask):
    files = {
        "a": {AIR_TEMP: 1.0, RAIN: 2.0, WIND_GUST: 7.0},
        "b": {AIR_TEMP: 3.0, RAIN: math.nan, WIND_GUST: 7.0},
        "c": {},
    }
    merged_df = ask(
        quality.cross_file_dedup,
        [make_reading(NEW_YEAR, 1, name, **values) for name, values in files.items()],
    )
    assert_same_rows(
        merged_df.select(AIR_TEMP, RAIN, WIND_GUST, HUMIDITY, "files", "conflicts"),
        [(3.0, 2.0, 7.0, None, 3, 1)],
    )


LINES = [
    raw_line(1, "2024/02/30", "0000", **{AIR_TEMP: "20"}),
    raw_line(2, "2024/01/01", "0300", **{AIR_TEMP: "51"}),
    raw_line(3, "2024/01/01", "0300", **{AIR_TEMP: "26"}),
    raw_line(3, "2024/01/01", "0300", **{AIR_TEMP: "26"}),
    raw_line(4, "2024/01/01", "300 UTC", **{AIR_TEMP: "26,0", RAIN: "---"}),
    raw_line(5, "2024/01/01", "0300", **{AIR_TEMP: "27"}),
]


def test_cleaning_audits_report_consistent_results(ask):
    assert_same_rows(
        ask(audits.silver_drop_counts, bronze_readings=LINES),
        [("station1.csv", 6, 1, 1, 3, 1)],
    )
    conflicts_df = ask(audits.duplicate_conflicts, bronze_readings=LINES)
    assert_same_rows(
        conflicts_df, [("station1.csv", NEW_YEAR, AIR_TEMP, 3, 26.0, 1, 27.0)]
    )
    profile_df = ask(audits.metric_cell_profile, bronze_readings=LINES).filter(
        "empty_cells < 6"
    )
    assert_same_rows(
        profile_df,
        [
            (2024, AIR_TEMP, 0, 0, 1, 5, 0, 20.0, 27.0),
            (2024, RAIN, 5, 1, 0, 0, 0, None, None),
        ],
    )
    reconciliation_df = ask(
        audits.layer_reconciliation,
        make_hourly_readings(AIR_TEMP, {0: 25.0, 1: 9.0}),
        bronze_readings=LINES,
    )
    assert_same_rows(reconciliation_df, [("station1.csv", 0, 1, 0, 1, 1, NEW_YEAR)])


def test_quarantine_stores_raw_values_from_latest_run_only(spark, tmp_path):
    quarantine_dir = str(tmp_path / "quarantine")
    data_dir = write_tables(tmp_path, bronze_readings=LINES)
    for _ in range(2):
        audits.rejected_row_quarantine(spark, data_dir, quarantine_dir)
    assert_same_rows(
        spark.read.parquet(quarantine_dir).select(
            "source_line", "reason", "copies", "kept_line", AIR_TEMP, RAIN
        ),
        [
            (1, "bad_time", 1, None, "20", None),
            (2, "no_measurement", 1, None, "51", None),
            (3, "duplicate", 1, 3, "26", None),
            (4, "duplicate", 1, 3, "26,0", "---"),
            (5, "duplicate", 1, 3, "27", None),
        ],
    )


def test_station_registry_upsert_is_idempotent(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        year_archives=[download(1, 2024, make_year_archive(2024))],
        stations=[station(1)],
    )
    for _ in range(2):
        registry_df = network.station_registry_upsert(
            spark, data_dir, str(tmp_path / "registry")
        )
        assert_same_rows(
            registry_df.select("station_id", "uf", "latitude"), [(1, "PB", -7.25)]
        )

"""Tests that check approximate aggregates and station network models against exact results and synthetic ground truth."""

import math
import random
from datetime import date, datetime, timedelta

import numpy as np
import pytest

from tempolake import audits, network
from tempolake.network.homogeneity import homogenize
from tempolake.operators.sql import TOWN_LABEL, unpivot_metrics
from tempolake.schema import AIR_TEMP
from tests.comparing import assert_same_rows, collect_rows
from tests.made_up import make_df, make_reading, make_silver_df, station, write_tables


def test_quantile_estimates_are_within_rank_error_bound(spark, data_dir, duck):
    exact_rows = duck.execute(
        f"""SELECT metric, coalesce(CAST(partition_year AS VARCHAR), 'ALL'), list(cell ORDER BY cell)
        FROM {unpivot_metrics("silver_readings")} WHERE isfinite(cell) GROUP BY metric, ROLLUP (partition_year)"""
    ).fetchall()
    values_by_group = {
        (metric, period): np.array(values) for metric, period, values in exact_rows
    }
    estimates = collect_rows(audits.approx_metric_quantiles(spark, data_dir))
    assert sorted(row[:3] for row in estimates) == sorted(
        (*key, pct) for key in values_by_group for pct in (1, 25, 50, 75, 99)
    )
    for metric, period, pct, count, estimate in estimates:
        group_values = values_by_group[metric, period]
        tolerance = 0.002 * count + 1
        assert count == len(group_values)
        assert (
            (group_values < estimate).sum() - tolerance
            <= pct / 100 * count
            <= (group_values <= estimate).sum() + tolerance
        )


def test_approx_station_hours_are_within_five_percent(spark, data_dir, duck):
    exact_rows = duck.execute(
        f"""SELECT {TOWN_LABEL}, coalesce(CAST(year(timestamp_local) AS VARCHAR), 'ALL'), count(*),
            count(DISTINCT (station_id, date_trunc('hour', timestamp_local)))
        FROM silver_readings WHERE municipio IS NOT NULL GROUP BY {TOWN_LABEL}, ROLLUP (year(timestamp_local))"""
    ).fetchall()
    estimates = {
        row[:3]: row[3]
        for row in collect_rows(audits.approx_station_hours(spark, data_dir))
    }
    assert estimates == pytest.approx(
        {row[:3]: row[3] for row in exact_rows}, rel=0.05, abs=2
    )


def test_network_index_matches_regularized_least_squares_solution(
    spark, data_dir, duck
):
    observations = duck.execute(
        f"""SELECT CAST(date_trunc('month', timestamp_local) AS DATE), station_id, avg({AIR_TEMP})
        FROM silver_readings WHERE isfinite({AIR_TEMP}) GROUP BY ALL HAVING count(*) >= 24"""
    ).fetchall()
    months, station_ids = (
        sorted({row[column] for row in observations}) for column in (0, 1)
    )
    equations = [
        *observations,
        *((None, station_id, 0.0) for station_id in station_ids),
    ]
    features = months + station_ids
    design_matrix = np.array(
        [[feature in row[:2] for feature in features] for row in equations], float
    )
    coefficients = np.linalg.lstsq(
        design_matrix.reshape(len(equations), len(features)),
        [row[2] for row in equations],
    )[0]
    expected = []
    for month, month_effect in zip(months, coefficients, strict=False):
        means = [
            mean for observed_month, _, mean in observations if observed_month == month
        ]
        expected.append((month, len(means), np.mean(means), month_effect))
    assert_same_rows(network.network_temperature_index(spark, data_dir), expected)


def test_homogenize_removes_injected_shifts_and_preserves_regional_signal(spark):
    rng = random.Random(4)
    start = datetime(2024, 1, 1)
    shifts = {(2, 50): 1.5, (5, 30): -2.0, (5, 90): 1.0}
    rows = []
    for day in range(130):
        regional_temp = (
            25 + 3 * math.sin(day / 20) + rng.gauss(0, 1.5) + 4 * (day >= 70)
        )
        for station_id in range(8):
            bias = sum(
                size
                for (shifted_id, start_day), size in shifts.items()
                if shifted_id == station_id and day >= start_day
            )
            air_temp = regional_temp + station_id / 2 + bias + rng.gauss(0, 0.2)
            rows += [
                make_reading(
                    start + timedelta(days=day, hours=hour),
                    station_id,
                    **{AIR_TEMP: air_temp},
                )
                for hour in range(18)
            ]
    stations_df = make_df(
        spark,
        "stations",
        [station(i, -7 + i / 10, -35.0 if i < 7 else None) for i in range(8)],
    )
    daily_rows = homogenize(make_silver_df(spark, rows), stations_df).collect()

    assert len(daily_rows) == 130 * 8
    detected_shifts = {
        (day.station_id, (day.data_local - date(2024, 1, 1)).days)
        for day in daily_rows
        if day.shift_starts
    }
    assert detected_shifts == set(shifts)
    for day in daily_rows:
        day_index = (day.data_local - date(2024, 1, 1)).days
        expected_adjustment = sum(
            size
            for (shifted_id, start_day), size in shifts.items()
            if shifted_id == day.station_id and day_index < start_day
        )
        assert day.homogenized_mean - day.day_mean == pytest.approx(
            expected_adjustment, abs=0.2
        )


def test_corrects_temporary_and_cumulative_shifts_only_at_affected_stations(
    spark, tmp_path
):
    rng = random.Random(7)
    start = datetime(2021, 1, 1)
    injected_shifts = {
        0: {400: 2.0, 520: -2.0},
        10: dict.fromkeys((275, 550, 825), 1.0),
        20: dict.fromkeys(range(39, 1060, 39), 0.9),
    }
    station_ids = [
        base_id + offset for base_id in injected_shifts for offset in range(6)
    ]
    rows = []
    for day in range(1100):
        regional_temp = 15 + 3 * math.sin(day / 58) + rng.gauss(0, 1.5)
        for station_id in station_ids:
            bias = sum(
                size
                for start_day, size in injected_shifts.get(station_id, {}).items()
                if day >= start_day
            )
            metrics = {AIR_TEMP: regional_temp + bias + rng.gauss(0, 0.1)}
            rows += [
                make_reading(
                    start + timedelta(days=day, hours=hour), station_id, **metrics
                )
                for hour in range(18)
            ]
    stations = [station(i, -7 - i // 10 * 5 + i % 10 / 20, -35.0) for i in station_ids]
    daily_df = network.homogenized_temperature(
        spark, write_tables(tmp_path, silver_readings=rows, stations=stations)
    )

    for day in daily_df.collect():
        day_index, shifts = (day.data_local - start.date()).days, injected_shifts.get(
            day.station_id, {}
        )
        assert day.shift_starts == (day_index in shifts)
        expected_adjustment = sum(
            size for start_day, size in shifts.items() if day_index < start_day
        )
        assert day.adjustment == pytest.approx(
            expected_adjustment, abs=0.2 if shifts else 0
        )

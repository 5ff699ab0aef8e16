"""Tests for model output coverage on edge-case input and holdout accuracy on the largest sample."""

from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, to_date, when

from tempolake import models
from tempolake.models import analogs, patterns
from tempolake.models.analogs import build_daily_profiles, find_analogs
from tempolake.models.anomalies import score_readings
from tempolake.models.forecasts import forecast_highs, forecast_rain
from tempolake.models.patterns import MAIN_METRICS
from tempolake.models.radiation import estimate_radiation
from tempolake.operators.sql import (
    LOCAL_DATE,
    DAILY_RAIN,
    LATEST_FILE_ROWS,
    finite_or_null,
    unpivot_metrics,
)
from tempolake.schema import (
    AIR_TEMP,
    AIR_TEMP_MAX,
    DEW_POINT,
    HUMIDITY,
    METRICS,
    RADIATION,
)
from tempolake.sources.tables import read_silver, create_local_df
from tests.comparing import assert_matches_sql, assert_same_rows, collect_rows
from tests.made_up import make_reading, make_silver_df

FULL_DAY_HIGHS_SQL = f"""SELECT station_id, {LOCAL_DATE} AS data_local, max({AIR_TEMP_MAX}) AS outcome
    FROM {LATEST_FILE_ROWS} WHERE isfinite({AIR_TEMP_MAX}) GROUP BY ALL HAVING count(*) >= 18"""
FULL_DAY_RAIN_FLAGS_SQL = f"SELECT station_id, data_local, rain >= 1 AS outcome FROM {DAILY_RAIN} WHERE readings >= 18"


@pytest.fixture(scope="module")
def large_dir(samples):
    return str(samples / "sf0.1")


def build_holdout_sql(daily_sql, previous_col, actual_col):
    return f"""WITH days AS MATERIALIZED ({daily_sql})
        SELECT b.station_id, b.data_local, a.outcome AS {previous_col}, b.outcome AS {actual_col}
        FROM days a JOIN days b ON a.station_id = b.station_id AND a.data_local + 1 = b.data_local
        WHERE b.data_local >= '2025-01-01'"""


def rmse(predicted, actual):
    return np.sqrt(np.mean((predicted - actual) ** 2))


def test_high_forecast_is_finite_for_every_holdout_day(spark, data_dir, duck):
    forecast_df = models.next_day_max_forecast(spark, data_dir)
    valid_df = forecast_df.where("abs(predicted_high) < double('inf')").drop(
        "predicted_high"
    )
    assert_matches_sql(
        valid_df,
        duck,
        build_holdout_sql(FULL_DAY_HIGHS_SQL, "previous_high", "actual_high"),
    )


def test_rain_forecast_has_valid_probability_for_every_holdout_day(
    spark, data_dir, duck
):
    valid_df = (
        models.rain_tomorrow_forecast(spark, data_dir)
        .where("probability BETWEEN 0 AND 1")
        .drop("probability")
    )
    assert_matches_sql(
        valid_df,
        duck,
        build_holdout_sql(FULL_DAY_RAIN_FLAGS_SQL, "previous_wet", "wet"),
    )


def test_high_forecast_beats_persistence_baseline(spark, large_dir):
    forecast_pdf = models.next_day_max_forecast(spark, large_dir).toPandas()
    assert rmse(forecast_pdf.predicted_high, forecast_pdf.actual_high) < 0.98 * rmse(
        forecast_pdf.previous_high, forecast_pdf.actual_high
    )


def test_rain_forecast_beats_constant_probability_baseline(spark, large_dir):
    forecast_pdf = models.rain_tomorrow_forecast(spark, large_dir).toPandas()
    assert rmse(
        forecast_pdf.probability, forecast_pdf.wet
    ) ** 2 < 0.92 * forecast_pdf.wet.var(ddof=0)


@pytest.mark.parametrize("forecast", [forecast_highs, forecast_rain])
def test_forecast_has_no_leakage_from_target_date_or_later(
    spark, made_up_dir, forecast
):
    silver_df = read_silver(spark, made_up_dir)
    target_date = date(2025, 1, 2)
    offset = when(to_date("timestamp_local") >= target_date, 3).otherwise(0)
    baseline_df, perturbed_df = (
        forecast(df).where(col("data_local") == target_date)
        for df in (
            silver_df,
            silver_df.withColumns({metric: col(metric) + offset for metric in METRICS}),
        )
    )
    expected = collect_rows(baseline_df.select("station_id", baseline_df.columns[-1]))
    assert expected
    assert_same_rows(
        perturbed_df.select("station_id", perturbed_df.columns[-1]), expected
    )


def test_models_fall_back_to_defaults_without_training_data(spark, made_up_dir):
    silver_df = read_silver(spark, made_up_dir).where("year(timestamp_local) = 2025")
    assert_same_rows(
        forecast_highs(silver_df)
        .selectExpr("predicted_high = previous_high")
        .distinct(),
        [(True,)],
    )
    assert_same_rows(
        forecast_rain(silver_df).select("probability").distinct(), [(0.5,)]
    )
    assert_same_rows(
        estimate_radiation(silver_df).select("estimated").distinct(), [(0.0,)]
    )


def test_radiation_imputation_covers_all_daytime_gaps_and_holdout_rows(
    spark, data_dir, duck
):
    estimates_df = models.radiation_imputation(spark, data_dir).where(
        "estimated >= 0 AND estimated < double('inf')"
    )
    expected_sql = f"""SELECT source_file, timestamp_local, station_id,
            if({RADIATION} >= 0, {finite_or_null(RADIATION)}, NULL) AS observed
        FROM silver_readings
        WHERE hour(timestamp_local) BETWEEN 8 AND 16 AND (observed IS NULL OR timestamp_local >= '2025-01-01')"""
    assert_matches_sql(estimates_df.drop("estimated"), duck, expected_sql)


def test_radiation_imputation_beats_hourly_mean_baseline(spark, large_dir):
    estimates_pdf = models.radiation_imputation(spark, large_dir).toPandas().dropna()
    hourly_mean = estimates_pdf.observed.groupby(
        estimates_pdf.timestamp_local.dt.hour
    ).transform("mean")
    assert rmse(estimates_pdf.estimated, estimates_pdf.observed) < 0.92 * rmse(
        hourly_mean, estimates_pdf.observed
    )


def test_fault_classifier_scores_all_holdout_and_unlabeled_inspections(
    spark, data_dir, duck
):
    scores_df = models.sensor_fault_classifier(spark, data_dir).where(
        "fault_score BETWEEN 0 AND 1"
    )
    expected_sql = f"""SELECT inspection_id, station_id, metric, count(*) AS readings, faulty
        FROM sensor_inspections JOIN {unpivot_metrics("silver_readings")} USING (station_id, metric)
        WHERE isfinite(cell) AND timestamp_local >= period_start AND timestamp_local < period_end
            AND (faulty IS NULL OR period_start >= '2025-01-01')
        GROUP BY ALL HAVING count(*) >= 6"""
    assert_matches_sql(scores_df.drop("fault_score"), duck, expected_sql)


def test_fault_classifier_ranks_faulty_sensors_above_healthy_ones(spark, large_dir):
    scores_pdf = models.sensor_fault_classifier(spark, large_dir).dropna().toPandas()
    margins = np.subtract.outer(
        *(
            scores_pdf.fault_score[scores_pdf.faulty == label].to_numpy()
            for label in (True, False)
        )
    )
    assert np.mean(margins > 0) > 0.8


def test_climate_zones_assign_stations_to_nearest_centroid(spark, data_dir, duck):
    zones_df = models.climate_zones(spark, data_dir)
    expected_sql = f"""SELECT station_id, avg({finite_or_null(AIR_TEMP)}) AS mean_temperature,
            stddev_pop({finite_or_null(AIR_TEMP)}) AS temperature_sd, avg({finite_or_null(HUMIDITY)}) AS mean_humidity
        FROM silver_readings GROUP BY ALL HAVING mean_temperature + mean_humidity IS NOT NULL"""
    assert_matches_sql(zones_df.drop("climate_zone"), duck, expected_sql)
    stations_pdf = zones_df.toPandas().set_index("station_id").sort_index()
    if len(stations_pdf) >= 4:
        labels = stations_pdf.pop("climate_zone")
        points = (stations_pdf - stations_pdf.mean()) / stations_pdf.std(ddof=0)
        squared_distances = (
            (points.to_numpy()[:, None] - points.groupby(labels).mean().to_numpy()) ** 2
        ).sum(axis=2)
        assert list(labels.unique()) == [1, 2, 3, 4]
        assert np.mean(squared_distances.argmin(axis=1) + 1 == labels) >= 0.95
        assert (
            squared_distances[np.arange(len(labels)), labels - 1].sum()
            <= 0.6 * points.size
        )


def test_components_are_the_leading_eigenvectors(spark, data_dir, duck):
    metrics_pdf = duck.execute(
        f"SELECT {', '.join(MAIN_METRICS)} FROM silver_readings"
    ).df()
    metrics_pdf = metrics_pdf.replace([np.inf, -np.inf, -9999], np.nan).dropna()
    expected = []
    if len(metrics_pdf) > 1:
        vectors, variances, _ = np.linalg.svd(metrics_pdf.corr())
        for index, vector in enumerate(vectors.T[:3]):
            loadings = zip(
                MAIN_METRICS, vector * np.sign(max(vector, key=abs)), strict=True
            )
            expected += [
                (index + 1, metric, loading, variances[index] / 6)
                for metric, loading in loadings
            ]
    assert_same_rows(models.weather_components(spark, data_dir), expected)


def test_anomaly_score_is_finite_for_every_reading_with_a_main_metric(
    spark, data_dir, duck
):
    scores_df = models.reading_anomaly_scores(spark, data_dir)
    actual_df = scores_df.selectExpr(
        "source_file",
        "timestamp_local",
        "abs(anomaly_score) < double('inf') IS TRUE AS scored",
    )
    has_valid_metric = " OR ".join(
        f"isfinite({metric}) AND {metric} <> -9999" for metric in MAIN_METRICS
    )
    expected_sql = f"SELECT source_file, timestamp_local, ({has_valid_metric}) IS TRUE AS scored FROM silver_readings"
    assert_matches_sql(actual_df, duck, expected_sql)


def test_multivariate_outlier_has_highest_anomaly_score(spark):
    rng = np.random.default_rng(6)
    days = pd.date_range("2023-01-01 12:00", periods=700).to_pydatetime()
    air_temps = rng.normal(27, 2, len(days))
    dew_points = air_temps - 6 + rng.normal(0, 0.3, len(days))
    air_temps[300], dew_points[300] = 30.5, 17.5
    rows = [
        make_reading(day, **{AIR_TEMP: a, DEW_POINT: d})
        for day, a, d in zip(days, air_temps, dew_points, strict=True)
    ]
    scores = (
        score_readings(make_silver_df(spark, rows))
        .toPandas()
        .set_index("timestamp_local")
        .anomaly_score
    )
    assert scores.idxmax() == days[300]
    assert scores.max() > 4 > scores.quantile(0.99)


def validate_and_score_analogs(profiles_df, analogs_df):
    """Validate each analog's distance, date and rank; return the fraction within 1.2x the exact k-NN distance."""
    profiles = {
        (station_id, day): np.array(profile)
        for station_id, day, profile in collect_rows(profiles_df)
    }
    matrix = np.array(list(profiles.values()))
    dates = np.array([day for _, day in profiles])
    analog_distances = {}
    for station_id, day, rank, *analog_key, distance in sorted(
        collect_rows(analogs_df)
    ):
        assert analog_key[1] != day
        assert distance == pytest.approx(
            np.linalg.norm(profiles[station_id, day] - profiles[tuple(analog_key)])
        )
        analog_distances.setdefault((station_id, day), {})[tuple(analog_key)] = distance
        assert rank == len(analog_distances[station_id, day])
    within_tolerance = []
    for key, profile in profiles.items():
        exact_distances = np.sort(
            np.linalg.norm(matrix[dates != key[1]] - profile, axis=1)
        )[:3]
        distances = list(analog_distances.get(key, {}).values())
        assert distances == sorted(distances)
        within_tolerance += [
            distance <= 1.2 * exact + 1e-9
            for distance, exact in zip(distances, exact_distances, strict=True)
        ]
    return np.mean(within_tolerance) if within_tolerance else 1.0


def test_analogs_approximate_exact_nearest_neighbors(spark, data_dir, duck):
    profiles_df = build_daily_profiles(read_silver(spark, data_dir))
    expected_sql = f"""SELECT station_id, {LOCAL_DATE} AS data_local, list({AIR_TEMP} ORDER BY timestamp_local) AS profile
        FROM {LATEST_FILE_ROWS} WHERE isfinite({AIR_TEMP}) AND timestamp_local = date_trunc('hour', timestamp_local)
        GROUP BY ALL HAVING count(*) = 24"""
    assert_matches_sql(profiles_df, duck, expected_sql)
    assert (
        validate_and_score_analogs(profiles_df, models.analog_days(spark, data_dir))
        >= 0.9
    )


def test_analog_search_stays_accurate_with_split_cells_and_duplicate_profiles(spark):
    rng = np.random.default_rng(8)
    days = pd.date_range("2024-01-01", periods=90).date
    diurnal_cycle = np.sin(np.arange(24) / 24 * 2 * np.pi)

    def make_random_profile():
        return list(
            rng.normal(25, 3)
            + rng.normal(5, 1) * diurnal_cycle
            + rng.normal(0, 0.3, 24)
        )

    rows = [
        (station_id, day, make_random_profile() if station_id % 3 else [20.0] * 24)
        for station_id in range(21)
        for day in days
    ]
    rows += [(100 + i, days[0], [45.0 + i / 100] * 24) for i in range(150)]
    profiles_df = create_local_df(
        spark, rows, "station_id long, data_local date, profile array<double>"
    )
    assert (
        validate_and_score_analogs(profiles_df, find_analogs(profiles_df, capacity=120))
        >= 0.9
    )


def test_analog_search_in_dense_network_finds_other_dates_with_bounded_work(
    spark, monkeypatch
):
    rng = np.random.default_rng(9)
    days = pd.date_range("2024-01-01", periods=20).date
    base_profiles = {day: rng.normal(25, 3) + rng.normal(0, 1, 24) for day in days}
    rows = [
        (station_id, day, list(base_profiles[day] + rng.normal(0, 0.3, 24)))
        for station_id in range(250)
        for day in days
    ]
    profiles_df = create_local_df(
        spark, rows, "station_id long, data_local date, profile array<double>"
    )
    original_search = analogs._search
    searched_row_counts = []
    monkeypatch.setattr(
        analogs,
        "_search",
        lambda df, count: searched_row_counts.append(df.count())
        or original_search(df, count),
    )
    assert (
        validate_and_score_analogs(profiles_df, find_analogs(profiles_df, capacity=100))
        >= 0.9
    )
    assert sum(searched_row_counts) < 8 * len(rows)


def test_kmeans_reinitializes_empty_cluster_at_farthest_point(spark):
    coordinates = [[0.0, 0.0]] * 50 + [[0.1, 0.0], [5.0, 0.0], [0.0, 9.0]]
    points_df = create_local_df(
        spark, enumerate(coordinates), "station_id long, point array<double>"
    )
    assert sorted(
        patterns._run_kmeans(
            points_df, [[0.0, 0.0], [0.0, 0.0], [99.0, 99.0]], 4
        ).lowest_ids
    ) == [0, 50, 51, 52]

"""Compare distributed algorithms with brute force, using low thresholds so small inputs exercise the large-input paths."""

import math
import random
from datetime import datetime, timedelta
from fractions import Fraction
from statistics import NormalDist

import numpy as np
import pytest

from tempolake import climate, quality
from tempolake.climate import sql as climate_sql
from tempolake.functions.clock import DAY
from tempolake.operators.graph import find_chain_roots, connected_components
from tempolake.operators.quantiles import exact_percentiles
from tempolake.operators.series import BUCKET_MICROS
from tempolake.operators.sql import LATEST_FILE_ROWS, to_exact_decimal
from tempolake.quality import sql as quality_sql
from tempolake.quality.clipping import clip_outliers
from tempolake.schema import AIR_TEMP, WIND_GUST, HUMIDITY, PRESSURE, RAIN, WIND_SPEED
from tempolake.sources.tables import read_silver, create_local_df
from tests.comparing import (
    assert_matches_sql,
    assert_same_rows,
    connect_duckdb,
    collect_rows,
)
from tests.made_up import make_reading, station, write_tables


def find_connected_components(edges):
    component_by_node = {}
    for a, b in edges:
        merged = component_by_node.get(a, {a}) | component_by_node.get(b, {b})
        component_by_node.update(dict.fromkeys(merged, merged))
    return {
        frozenset(component)
        for component in component_by_node.values()
        if len(component) > 1
    }


def test_connected_components_on_path_star_and_random_graphs(spark):
    rng = random.Random(3)
    edges = (
        [(node, node + 1) for node in range(300)]
        + [(-1, -leaf) for leaf in range(1, 200)]
        + [(9999, 9999)]
    )
    edges += [
        (rng.randrange(1000, 1300), rng.randrange(1000, 1300)) for _ in range(150)
    ]
    components = collect_rows(
        connected_components(create_local_df(spark, edges * 2, "a long, b long"))
    )
    actual = {
        frozenset(node for node, label in components if label == component_id)
        for _, component_id in components
    }
    assert actual == find_connected_components(edges)
    assert len(components) == len(dict(components))


def test_connected_components_ignores_self_loops_and_null_endpoints(spark):
    assert (
        collect_rows(
            connected_components(
                create_local_df(spark, [(1, 1), (2, None)], "a long, b long")
            )
        )
        == []
    )


def test_find_chain_roots_resolves_long_chains_and_returns_null_for_cycles(spark):
    chain = [(node, node + 1) for node in range(500)]
    cyclic_edges = [
        (-1, -1),
        (-2, -3),
        (-3, -2),
        *((-node, 1 - node) for node in range(4, 60)),
    ]
    roots_df = find_chain_roots(
        create_local_df(
            spark, [*chain, *cyclic_edges, (777, None)], "node long, parent long"
        )
    )
    expected_roots = [(node, 499, 499 - node) for node, _ in chain]
    assert_same_rows(
        roots_df,
        [
            *expected_roots,
            *((node, None, None) for node, _ in cyclic_edges),
            (777, 777, 0),
        ],
    )


@pytest.fixture(scope="module")
def crowded_dir(tmp_path_factory):
    """Write station clusters just under and just over 1 km apart, co-located stations, and isolated stations worldwide."""
    rng = random.Random(5)
    centres = [(-7.0, -35.0), (-7.0102, -35.0), (-7.0212, -35.0), (-7.0, -35.0107)]
    positions = [
        (lat + rng.uniform(0, 0.0015), lon + rng.uniform(0, 0.0015))
        for lat, lon in centres
        for _ in range(40)
    ]
    positions += [(12.0, 12.0)] * 80 + [
        (rng.uniform(-90, 90), rng.uniform(-180, 180)) for _ in range(40)
    ]
    ids = rng.sample(range(-500, 500), len(positions))
    stations = [
        station(station_id, *position)
        for station_id, position in zip(ids, positions, strict=True)
    ]
    return write_tables(tmp_path_factory.mktemp("crowded"), stations=stations)


def test_exact_percentiles_match_numpy(spark):
    rng = np.random.default_rng(2)
    groups = {
        "one": [4.0],
        "ties": rng.integers(-3, 3, 500) * 1.0,
        "wide": rng.standard_cauchy(3000),
    }
    df = create_local_df(
        spark,
        [(key, value) for key in groups for value in groups[key]],
        "key string, value double",
    )
    quantiles = {"least": 0.0, "p05": 0.05, "p50": 0.5, "greatest": 1.0}
    expected = [
        (key, len(values), *np.quantile(values, list(quantiles.values())))
        for key, values in groups.items()
    ]
    assert_same_rows(exact_percentiles(df, ["key"], "value", quantiles), expected)


def iter_clipped_sensors(duck):
    for metric in (PRESSURE, WIND_GUST, WIND_SPEED):
        sensor_sql = f"SELECT station_id, list({metric}) FROM silver_readings WHERE isfinite({metric}) GROUP BY ALL"
        for station_id, values in duck.execute(sensor_sql).fetchall():
            inliers, iterations = np.array(values), 0
            while (
                np.ptp(inliers) > 0
                and (
                    outlier_mask := abs(inliers - inliers.mean()) > 4 * inliers.std()
                ).any()
            ):
                inliers = inliers[~outlier_mask]
                iterations = iterations + 1
            counts = (len(inliers), len(values) - len(inliers), iterations)
            yield station_id, metric, *counts, inliers.mean(), inliers.std(), inliers.min(), inliers.max()


def test_outlier_clipping_matches_reference_implementation(spark, data_dir, duck):
    assert_same_rows(
        quality.outlier_clipping(spark, data_dir), iter_clipped_sensors(duck)
    )


def test_outlier_clipping_is_exact_when_thresholds_fall_inside_bins(spark, made_up_dir):
    assert_same_rows(
        clip_outliers(read_silver(spark, made_up_dir), fineness=1),
        iter_clipped_sensors(connect_duckdb(made_up_dir)),
    )


@pytest.fixture(scope="module")
def long_record_dir(tmp_path_factory):
    """Write one station's readings across three time bucket boundaries, with a spike, a gap and a storm on the boundaries."""
    rng = random.Random(11)
    bucket_hours = BUCKET_MICROS // DAY * 24
    bucket_start = datetime(1970, 1, 1) + timedelta(microseconds=617 * BUCKET_MICROS)
    metrics_by_offset = {
        offset: {
            AIR_TEMP: round(25 + 3 * math.sin(offset / 4), 1)
            + 9 * (offset in (-1, 2 * bucket_hours)),
            RAIN: rng.randrange(1, 90)
            / 10
            * (abs(offset - bucket_hours) < 40 or rng.random() < 0.02),
            HUMIDITY: 55.0,
            PRESSURE: 1000.0 + (offset + 3) // 7,
        }
        for offset in range(-100, 2 * bucket_hours + 100)
        if not bucket_hours - 2 <= offset <= bucket_hours + 1
    }
    silver = [
        make_reading(bucket_start + timedelta(hours=offset), **metrics)
        for offset, metrics in metrics_by_offset.items()
    ]
    return write_tables(tmp_path_factory.mktemp("long_record"), silver_readings=silver)


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        pytest.param(
            quality.stuck_sensor_runs, quality_sql.STUCK_SENSOR_RUNS, id="runs"
        ),
        pytest.param(
            quality.temperature_spikes, quality_sql.TEMPERATURE_SPIKES, id="spikes"
        ),
        pytest.param(
            quality.temperature_gap_fill, quality_sql.TEMPERATURE_GAP_FILL, id="gaps"
        ),
        pytest.param(
            climate.rain_intensity_maxima,
            climate_sql.RAIN_INTENSITY_MAXIMA,
            id="totals",
        ),
    ],
)
def test_windows_span_bucket_boundaries(spark, long_record_dir, query, statement):
    duck = connect_duckdb(long_record_dir)
    assert duck.execute(statement).fetchall()
    assert_matches_sql(query(spark, long_record_dir), duck, statement)


def test_drought_index_uses_exact_average_ranks(spark, data_dir, duck):
    monthly_totals = duck.execute(
        f"""SELECT station_id, year(timestamp_local), month(timestamp_local), sum({to_exact_decimal(RAIN)}), count(*)
        FROM {LATEST_FILE_ROWS} WHERE isfinite({RAIN}) GROUP BY ALL HAVING count(*) >= 24"""
    ).fetchall()
    daily_rain = {
        tuple(month_key): 24 * Fraction(total) / count
        for *month_key, total, count in monthly_totals
    }
    expected = []
    for (station_id, year, month), rain in daily_rain.items():
        same_month_rain = [
            other
            for key, other in daily_rain.items()
            if (key[0], key[2]) == (station_id, month)
        ]
        rank = (
            sum(other < rain for other in same_month_rain)
            + (same_month_rain.count(rain) + 1) / 2
        )
        if len(same_month_rain) >= 3:
            score = NormalDist().inv_cdf((rank - 0.44) / (len(same_month_rain) + 0.12))
            expected.append(
                (
                    station_id,
                    year,
                    month,
                    float(rain),
                    len(same_month_rain),
                    rank,
                    score,
                )
            )
    assert_same_rows(climate.drought_index(spark, data_dir), expected)

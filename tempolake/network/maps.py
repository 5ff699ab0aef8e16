"""Temperature interpolation and multi-day heavy rain tracking on a half-degree grid."""

from __future__ import annotations

import itertools
import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asin,
    ceil,
    coalesce,
    col,
    cos,
    count,
    count_distinct,
    degrees,
    explode,
    expr,
    floor,
    lit,
    min_by,
    radians,
    sequence,
)

from tempolake.functions.clock import local_date
from tempolake.functions.geo import EARTH_RADIUS_M, great_circle_m, is_placed, spot_at
from tempolake.functions.numbers import is_finite
from tempolake.operators.graph import connected_components
from tempolake.operators.series import compute_daily_means
from tempolake.schema import RAIN
from tempolake.sources.scratch import materialize
from tempolake.sources.tables import read_silver, read_stations

CELLS_PER_DEGREE = 2
GRID_RADIUS_KM = 100

# Base for encoding (day, row, column) as one node id, large enough that neighbour offsets never wrap around.
_BASE = 1024


def _compute_grid_weights(stations: DataFrame) -> DataFrame:
    """Compute each station's inverse-square distance weight for every grid point within `GRID_RADIUS_KM`."""
    angular_radius = GRID_RADIUS_KM * 1000 / EARTH_RADIUS_M
    spans = {
        "grid_y": (col("latitude"), lit(math.degrees(angular_radius))),
        "grid_x": (
            col("longitude"),
            degrees(asin(math.sin(angular_radius) / cos(radians("latitude")))),
        ),
    }
    points = stations.filter(is_placed(80, 170))
    for name, (centre, span) in spans.items():
        min_idx = floor((centre - span) * CELLS_PER_DEGREE)
        max_idx = ceil((centre + span) * CELLS_PER_DEGREE)
        points = points.withColumn(
            name, explode(sequence(min_idx.cast("int"), max_idx.cast("int")))
        )
    grid_point = spot_at(
        col("grid_y") / CELLS_PER_DEGREE, col("grid_x") / CELLS_PER_DEGREE
    )
    return (
        points.withColumns({"spot": spot_at(), "point": grid_point})
        .withColumn("km", great_circle_m("spot", "point") / 1000)
        .filter(col("km") <= GRID_RADIUS_KM)
        .selectExpr(
            "station_id", "grid_y", "grid_x", "pow(greatest(km, 1), -2) AS weight"
        )
    )


def interpolate_temperature(silver: DataFrame, stations: DataFrame) -> DataFrame:
    """Interpolate daily means onto the grid by inverse distance weighting of stations within 100 km."""
    return (
        compute_daily_means(silver)
        .join(_compute_grid_weights(stations), "station_id")
        .groupBy("data_local", "grid_y", "grid_x")
        .agg(
            count("*").alias("stations"),
            expr("sum(weight * day_mean) / sum(weight) AS temperature"),
        )
    )


def track_rain_systems(
    silver: DataFrame, stations: DataFrame, min_rain_mm: float = 5.0
) -> DataFrame:
    """Summarise each connected component of grid cells with heavy hourly rain, adjacent in space and time."""
    daily_peaks = (
        silver.filter(is_finite(RAIN) & (col(RAIN) >= min_rain_mm))
        .groupBy("station_id", local_date())
        .agg(F.max(RAIN).alias("peak"))
        .join(stations.filter(is_placed()), "station_id")
        .selectExpr(
            "station_id",
            "data_local",
            "peak",
            f"int(floor(latitude * {CELLS_PER_DEGREE})) AS y",
            f"int(floor(longitude * {CELLS_PER_DEGREE})) AS x",
        )
        .withColumn(
            "node", expr(f"(bigint(unix_date(data_local)) * {_BASE} + y) * {_BASE} + x")
        )
    )
    daily_peaks = materialize(daily_peaks, "wet-cells")
    nodes = daily_peaks.select("node").distinct()
    neighbour_offsets = [
        (day * _BASE + y) * _BASE + x
        for day, y, x in itertools.product((-1, 0, 1), repeat=3)
    ]
    edges = (
        nodes.withColumn(
            "step", explode(lit([offset for offset in neighbour_offsets if offset > 0]))
        )
        .selectExpr("node AS a", "node + step AS b")
        .join(nodes.toDF("b"), "b", "semi")
    )
    return (
        daily_peaks.join(connected_components(edges), "node", "left")
        .groupBy(coalesce("component", "node").alias("system"))
        .agg(
            F.min("data_local").alias("first_day"),
            min_by("y", "node").alias("first_y"),
            min_by("x", "node").alias("first_x"),
            F.max("data_local").alias("last_day"),
            count_distinct("node").alias("cell_days"),
            count_distinct("station_id").alias("stations"),
            F.max("peak").alias("peak_mm"),
        )
        .drop("system")
    )


def gridded_daily_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interpolate station temperatures onto a half-degree grid for daily maps."""
    return interpolate_temperature(
        read_silver(spark, data_dir), read_stations(spark, data_dir)
    )


def rain_systems(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track heavy-rain systems across space and time by merging adjacent wet grid cells."""
    return track_rain_systems(
        read_silver(spark, data_dir), read_stations(spark, data_dir)
    )

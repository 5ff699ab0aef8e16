"""Score how anomalous each reading is for its station, season and hour.

Each metric is standardized to a z-score against its baseline. The anomaly score is based on the
Mahalanobis distance of those z-scores, so unusual combinations of individually normal values also
score high, such as warm air with a low dew point when the two are positively correlated.
"""

from __future__ import annotations

import itertools
from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    cbrt,
    col,
    expr,
    greatest,
    lit,
    sqrt,
    try_divide,
    when,
)

from tempolake.functions.numbers import finite, is_valid_measurement
from tempolake.models.patterns import MAIN_METRICS
from tempolake.schema import SILVER_KEY
from tempolake.sources.scratch import materialize
from tempolake.sources.tables import read_silver, create_local_df

_BASELINE_KEY = ["station_id", "season", "hour"]
# Weight, in readings, of the station's pooled variance as a prior for each season and hour.
_PRIOR_READINGS = 3
# Instruments have a resolution of 0.1, so even a constant sensor is given this much variance.
_MIN_VARIANCE = 0.01
# Shrink correlations towards zero by this fraction to keep the matrix invertible.
_SHRINKAGE = 0.05


def _compute_baselines(rows: DataFrame, metrics: Sequence[str]) -> DataFrame:
    """Compute each metric's mean (`mean_*`) and inverse standard deviation (`unit_*`) per station, season and hour."""
    station_window = Window.partitionBy("station_id")

    def compute_inverse_stddev(name: str) -> Column:
        reading_count = col(f"count_{name}")
        sum_squares = col(f"squares_{name}")
        pooled_variance = try_divide(
            F.sum(sum_squares).over(station_window),
            F.sum(reading_count).over(station_window),
        )
        return F.pow(
            (sum_squares + _PRIOR_READINGS * pooled_variance)
            / (reading_count + _PRIOR_READINGS)
            + _MIN_VARIANCE,
            -0.5,
        )

    moments = {
        "count": "count({0})",
        "mean": "avg({0})",
        "squares": "count({0}) * var_pop({0})",
    }
    return (
        rows.groupBy(*_BASELINE_KEY)
        .agg(
            *(
                expr(f"{sql.format(name)} AS {stat}_{name}")
                for name in metrics
                for stat, sql in moments.items()
            )
        )
        .withColumns({f"unit_{name}": compute_inverse_stddev(name) for name in metrics})
        .select(
            *_BASELINE_KEY,
            *(f"{stat}_{name}" for name in metrics for stat in ("mean", "unit")),
        )
    )


def _compute_deviations(silver: DataFrame, metrics: Sequence[str]) -> DataFrame:
    """Compute each reading's z-scores, using 0 for missing metrics. Bit i of `pattern` is set if metric i is present."""
    readings = silver.select(
        *SILVER_KEY,
        "station_id",
        expr("month(timestamp_local) % 12 div 3 AS season"),
        expr("hour(timestamp_local) AS hour"),
        *(when(is_valid_measurement(name), col(name)).alias(name) for name in metrics),
    )
    bitmask_sql = " | ".join(
        f"if({name} IS NULL, 0, {1 << position})"
        for position, name in enumerate(metrics)
    )
    return readings.join(
        materialize(_compute_baselines(readings, metrics), "usual-readings"),
        _BASELINE_KEY,
    ).selectExpr(
        *SILVER_KEY,
        "station_id",
        f"{bitmask_sql} AS pattern",
        *(
            f"coalesce(({name} - mean_{name}) * unit_{name}, 0) AS {name}"
            for name in metrics
        ),
    )


def _compute_correlations(deviations: DataFrame, metrics: Sequence[str]) -> np.ndarray:
    """Estimate the network-wide correlation matrix of the z-scores. Constant metrics are treated as uncorrelated."""
    pairs = itertools.combinations_with_replacement(metrics, 2)
    sums = deviations.selectExpr(
        *(f"sum({a} * {b}) AS sum_{i}" for i, (a, b) in enumerate(pairs))
    )
    totals = sums.select(*map(finite, sums.columns)).first()
    products = np.zeros((len(metrics), len(metrics)))
    products[np.triu_indices(len(metrics))] = [total or 0.0 for total in totals]
    norms = np.sqrt(np.where(np.diag(products) > 0, np.diag(products), np.inf))
    upper_triangle = np.triu(products / np.outer(norms, norms), 1)
    return np.eye(len(metrics)) + (1 - _SHRINKAGE) * (upper_triangle + upper_triangle.T)


def _compute_weights_by_pattern(
    spark: SparkSession, correlations: np.ndarray
) -> DataFrame:
    """Compute the weight of each z-score product in the squared Mahalanobis distance, for every subset of metrics."""
    num_metrics = len(correlations)
    rows = []
    for pattern in range(1 << num_metrics):
        observed = np.ix_(
            *[[position for position in range(num_metrics) if pattern >> position & 1]]
            * 2
        )
        precision = np.zeros((num_metrics, num_metrics))
        precision[observed] = np.linalg.inv(correlations[observed])
        rows.append(
            (
                pattern,
                *(precision * (2 - np.eye(num_metrics)))[np.triu_indices(num_metrics)],
            )
        )
    columns = [
        "pattern int",
        *(f"weight_{i} double" for i in range(num_metrics * (num_metrics + 1) // 2)),
    ]
    return create_local_df(
        spark, rows, ", ".join(f"{column} NOT NULL" for column in columns)
    )


def score_readings(
    silver: DataFrame, metrics: Sequence[str] = MAIN_METRICS
) -> DataFrame:
    """Compute each reading's `anomaly_score`: about 0 if typical, above 4 if rare, null if all metrics are missing.

    The Wilson-Hilferty cube-root transform makes scores comparable regardless of `metrics_used`.
    `leading_metric` is the metric with the largest absolute z-score.
    """
    deviations = _compute_deviations(silver, metrics)
    weights = _compute_weights_by_pattern(
        silver.sparkSession, _compute_correlations(deviations, metrics)
    )
    pairs = itertools.combinations_with_replacement(metrics, 2)
    squared_distance = expr(
        " + ".join(f"weight_{i} * {a} * {b}" for i, (a, b) in enumerate(pairs))
    )
    variance = try_divide(lit(2 / 9), "metrics_used")
    score = (cbrt(try_divide(squared_distance, "metrics_used")) - 1 + variance) / sqrt(
        variance
    )
    when_clauses = " ".join(f"WHEN abs({name}) THEN '{name}'" for name in metrics)
    return (
        deviations.join(weights, "pattern")
        .withColumns(
            {
                "metrics_used": bit_count("pattern"),
                "largest": greatest(*map(F.abs, metrics)),
            }
        )
        .select(
            *SILVER_KEY,
            "station_id",
            "metrics_used",
            score.alias("anomaly_score"),
            expr(f"CASE largest WHEN 0 THEN NULL {when_clauses} END AS leading_metric"),
        )
    )


def reading_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every reading by how unusual its combination of metrics is for the station, season and hour."""
    return score_readings(read_silver(spark, data_dir))

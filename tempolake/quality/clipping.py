"""Iterative sigma clipping to derive plausible per-station limits for metrics that have no range rule."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, expr, lit, var_pop
from pyspark.sql.pandas.types import from_arrow_schema

from tempolake.functions.numbers import is_finite, value_bucket
from tempolake.schema import WIND_GUST, PRESSURE, WIND_SPEED
from tempolake.sources.scratch import materialize_and_count
from tempolake.sources.tables import read_silver

_KEY = ["station_id", "metric"]
_CLIP_STATE_SCHEMA = pa.schema(
    {
        "station_id": pa.int64(),
        "metric": pa.string(),
        "kept": pa.int64(),
        "removed": pa.int64(),
        "rounds": pa.int32(),
        "kept_mean": pa.float64(),
        "kept_sd": pa.float64(),
        "lowest": pa.float64(),
        "highest": pa.float64(),
        "is_final": pa.bool_(),
    }
)
# Keeps a value that lies exactly on the limit from being removed by a rounding error.
_TOLERANCE_FACTOR = 1 + 1e-11


def _clip_binned_values(
    values_df: DataFrame, num_stddevs: float, fineness: int
) -> DataFrame:
    """Run sigma clipping on summary statistics of narrow value bins while the bounds fall between bins.

    If a bound falls inside a bin, return the current bounds with `is_final` set to false.
    """

    def clip_group(bins: pa.Table) -> pa.Table:
        state = {name: bins[name][0].as_py() for name in (*_KEY, "rounds")}
        bin_stats = bins.select(["size", "mean", "variance", "low", "high"])
        counts, means, variances, mins, maxs = (
            column.to_numpy() for column in bin_stats.columns
        )
        total = bins["total"][0].as_py() or counts.sum()
        while True:
            group_mean = np.average(means, weights=counts)
            stddev = np.sqrt(
                np.average(variances + (means - group_mean) ** 2, weights=counts)
            ) * (mins.min() < maxs.max())
            max_deviation = (
                num_stddevs * stddev * _TOLERANCE_FACTOR if stddev > 0 else np.inf
            )
            lower_bound = max(mins.min(), group_mean - max_deviation)
            upper_bound = min(maxs.max(), group_mean + max_deviation)
            in_bounds, out_of_bounds = (mins >= lower_bound) & (maxs <= upper_bound), (
                maxs < lower_bound
            ) | (mins > upper_bound)
            state["rounds"] += not in_bounds.all()
            if in_bounds.all() or not (in_bounds | out_of_bounds).all():
                state |= {
                    "kept": counts.sum(),
                    "removed": total - counts.sum(),
                    "kept_mean": group_mean,
                    "kept_sd": stddev,
                }
                state |= {
                    "lowest": lower_bound,
                    "highest": upper_bound,
                    "is_final": in_bounds.all(),
                }
                return pa.Table.from_pylist([state], _CLIP_STATE_SCHEMA)
            counts, means, variances, mins, maxs = (
                stat[in_bounds] for stat in (counts, means, variances, mins, maxs)
            )

    return (
        values_df.groupBy(
            *_KEY, "rounds", "total", value_bucket("value", fineness).alias("band")
        )
        .agg(
            count("*").alias("size"),
            avg("value").alias("mean"),
            var_pop("value").alias("variance"),
            F.min("value").alias("low"),
            F.max("value").alias("high"),
        )
        .groupBy(*_KEY)
        .applyInArrow(clip_group, from_arrow_schema(_CLIP_STATE_SCHEMA))
    )


def clip_outliers(
    silver: DataFrame,
    metrics: Sequence[str] = (PRESSURE, WIND_GUST, WIND_SPEED),
    num_stddevs: float = 4.0,
    fineness: int = 1 << 15,
) -> DataFrame:
    """Summarize each station and metric after iteratively removing values beyond `num_stddevs` standard deviations.

    Bins are narrower than the instruments' resolution, so clipping usually converges in one pass
    over silver. Higher-resolution sensors take additional passes, which doesn't affect the result.
    """
    if num_stddevs <= 1:
        raise ValueError("Clipping at one deviation or less could remove every value")
    values_df = silver.unpivot("station_id", list(metrics), "metric", "value").where(
        is_finite("value")
    )
    remaining_df = values_df.withColumns(
        {"rounds": lit(0), "total": lit(None).cast("long")}
    )
    converged_dfs = []
    while True:
        state_df = _clip_binned_values(remaining_df, num_stddevs, fineness)
        state_df, unconverged_count = materialize_and_count(
            state_df, "clipping", ~col("is_final")
        )
        converged_dfs.append(state_df.where("is_final").drop("is_final"))
        if not unconverged_count:
            return reduce(DataFrame.union, converged_dfs)
        bounds_df = state_df.where("NOT is_final").withColumn(
            "total", expr("kept + removed")
        )
        remaining_df = values_df.join(bounds_df, _KEY).where(
            "value BETWEEN lowest AND highest"
        )


def outlier_clipping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each station's plausible pressure, gust and wind speed ranges by iterative sigma clipping."""
    return clip_outliers(read_silver(spark, data_dir))

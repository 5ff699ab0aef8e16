"""Temperature series adjusted for station openings, closures, relocations and sensor changes."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    desc,
    expr,
    greatest,
    isnotnull,
    lag,
    lead,
    least,
    lit,
    sort_array,
    struct,
    trunc,
    try_divide,
    unix_date,
    when,
)

from tempolake.functions.numbers import is_finite, sorted_array_median
from tempolake.network.neighbours import PAIR, beside_neighbours, neighbour_pairs
from tempolake.operators.joins import with_join_hint
from tempolake.operators.series import compute_daily_means
from tempolake.operators.tally import ObservedMetrics
from tempolake.schema import AIR_TEMP
from tempolake.sources.scratch import IterationCheckpoint, materialize
from tempolake.sources.tables import read_silver, read_stations, create_local_df

# The index solves one equation per month on the driver. This limit is 250 years, or a 72 MB matrix.
MAX_MONTHS = 3000


def _build_normal_equations(observations: DataFrame, months: np.ndarray) -> DataFrame:
    """Build the normal equations, with station offsets eliminated, as a flattened matrix with one row per month.

    Each row holds the coefficients, then the right-hand side, the month's observation count and their sum.
    Stations are pre-aggregated per partition, so each task emits only O(months^2) values.
    """

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        equations = np.zeros((len(months), len(months) + 3))
        for batch in batches:
            station_idx = batch["record"].value_parent_indices().to_numpy()
            records = batch["record"].flatten()
            month_idx = np.searchsorted(months, records.field("month").to_numpy())
            mask, values = np.zeros((2, batch.num_rows, len(months)))
            mask[station_idx, month_idx], values[station_idx, month_idx] = (
                1,
                records.field("mean").to_numpy(),
            )
            weights = (mask / (mask.sum(axis=1, keepdims=True) + 1)).T
            counts = mask.sum(axis=0)
            sums = values.sum(axis=0)
            rhs = sums - weights @ values.sum(axis=1)
            equations += np.column_stack(
                [np.diag(counts) - weights @ mask, rhs, counts, sums]
            )
        yield pa.record_batch(
            {"position": np.arange(equations.size), "term": equations.ravel()}
        )

    return (
        observations.groupBy("station_id")
        .agg(collect_list(struct("month", "mean")).alias("record"))
        .mapInArrow(aggregate_partition, "position long, term double")
        .groupBy("position")
        .agg(F.sum("term").alias("term"))
    )


def compute_temperature_index(silver: DataFrame, min_readings: int = 24) -> DataFrame:
    """Estimate one level per month by fitting monthly means as level plus station offset with least squares.

    An L2 penalty on the offsets makes the solution unique; the system is solved directly.
    """
    observations = (
        silver.filter(is_finite(AIR_TEMP))
        .groupBy(
            "station_id", unix_date(trunc("timestamp_local", "month")).alias("month")
        )
        .agg(avg(AIR_TEMP).alias("mean"), count("*").alias("readings"))
        .filter(col("readings") >= min_readings)
    )
    metrics = ObservedMetrics(months=collect_set("month"))
    observations = materialize(metrics.on(observations), "station-months")
    months = np.array(sorted(metrics.get("months", [])), dtype=np.int64)
    if len(months) > MAX_MONTHS:
        raise ValueError(
            f"Readings in {len(months)} months: their times can't all be right"
        )

    rows = []
    if len(months):
        terms = (
            _build_normal_equations(observations, months)
            .toArrow()
            .sort_by("position")["term"]
            .to_numpy()
        )
        equations = terms.reshape(len(months), -1)
        rhs, counts, sums = equations[:, -3:].T
        levels = np.linalg.solve(equations[:, :-3], rhs)
        rows = zip(
            months.astype("datetime64[D]").tolist(),
            counts.astype(int),
            sums / counts,
            levels,
            strict=True,
        )
    return create_local_df(
        silver.sparkSession,
        rows,
        "month_start date, stations long, plain_mean double, adjusted_mean double",
    )


@dataclass(frozen=True)
class ShiftRule:
    """Thresholds for detecting level shifts.

    A shift must be at least `least_shift` degrees, separate segments of at least `least_days`, and score at
    least `least_score`. Candidates are found by comparing the `window_days` before and after each day.
    The score is a squared t statistic; its threshold is far above the critical value because daily weather
    is autocorrelated.
    """

    least_days: int = 20
    window_days: int = 30
    least_shift: float = 0.5
    least_score: float = 40.0


def _station_window() -> WindowSpec:
    return Window.partitionBy("station_id").orderBy("data_local")


def _preceding_window(end_offset: int = 0) -> WindowSpec:
    return _station_window().rowsBetween(Window.unboundedPreceding, -end_offset)


def _following_window() -> WindowSpec:
    return (
        Window.partitionBy("station_id")
        .orderBy(desc("data_local"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def _compute_neighbour_differences(series: DataFrame, pairs: DataFrame) -> DataFrame:
    """Compute each station's daily temperature difference from its neighbours.

    Adds the count, sum and sum of squares of the differences over preceding days (`before`) and all days (`all`).
    Taking the median across neighbours makes the result robust to a shift in any one of them.
    """
    difference = col("homogenized_mean") - col("theirs")

    def compute_moments(window: WindowSpec) -> Column:
        terms = {
            "days": lit(1.0),
            "total": col("gap"),
            "squares": col("gap") * col("gap"),
        }
        return struct(
            *(
                coalesce(F.sum(term).over(window), lit(0.0)).alias(name)
                for name, term in terms.items()
            )
        )

    return (
        beside_neighbours(
            series, pairs, ["data_local"], "homogenized_mean", keep=["shift_starts"]
        )
        .repartition("station_id")
        .withColumn("gap", difference - avg(difference).over(Window.partitionBy(*PAIR)))
        .groupBy("station_id", "data_local", "shift_starts")
        .agg(
            sorted_array_median(sort_array(collect_list("gap"))).alias("gap"),
            count("*").alias("neighbours"),
        )
        .filter("neighbours >= 3")
        .withColumns(
            {
                "before": compute_moments(_preceding_window(1)),
                "all": compute_moments(Window.partitionBy("station_id")),
            }
        )
    )


def _score_shifts(
    df: DataFrame, start: Column, end: Column, rule: ShiftRule
) -> DataFrame:
    """Add the mean `shift` between the segments from `start` to each day and from there to `end`, and its `score`.

    `start` and `end` are the cumulative `before` moments of other days, or null at the series boundaries.
    The score is null unless all thresholds in `rule` are met.
    """
    df = df.withColumns({"start": start, "end": coalesce(end, "all")})
    (left_count, left_sum, left_sum_sq), (right_count, right_sum, right_sum_sq) = (
        [
            col(end_col)[name] - coalesce(col(start_col)[name], lit(0.0))
            for name in ("days", "total", "squares")
        ]
        for start_col, end_col in (("start", "before"), ("before", "end"))
    )
    left_mean = try_divide(left_sum, left_count)
    right_mean = try_divide(right_sum, right_count)
    residual_sum_sq = greatest(
        left_sum_sq - left_sum * left_mean + right_sum_sq - right_sum * right_mean,
        lit(1e-6),
    )
    shift = right_mean - left_mean
    df = df.withColumns(
        {
            "shift": shift,
            "score": shift * shift * left_count * right_count / residual_sum_sq,
        }
    )
    is_significant = (F.abs("shift") >= rule.least_shift) & (
        col("score") >= rule.least_score
    )
    return df.withColumn(
        "score",
        when(
            is_significant & (least(left_count, right_count) >= rule.least_days),
            col("score"),
        ),
    )


def _detect_shifts(series: DataFrame, pairs: DataFrame, rule: ShiftRule) -> DataFrame:
    """Return all known and newly detected change points with their residual `shift`.

    Moving windows detect any number of change points per station in one pass (Eichinger and Kirch, 2018).
    Each is then confirmed and its magnitude estimated on the full segments up to the adjacent change points.
    """
    window = _station_window()

    def score_at_offset(df: DataFrame, offset: int) -> DataFrame:
        return _score_shifts(
            df,
            lag("before", offset).over(window),
            lead("before", offset).over(window),
            rule,
        )

    priority = struct("shift_starts", "score", "data_local")
    is_local_max = priority == F.max(priority).over(
        window.rowsBetween(1 - rule.least_days, rule.least_days - 1)
    )
    candidates = score_at_offset(
        _compute_neighbour_differences(series, pairs), rule.window_days
    ).withColumn("unrivalled", is_local_max)
    confirmed = score_at_offset(
        candidates.filter("shift_starts OR unrivalled AND score IS NOT NULL"), 1
    )
    return score_at_offset(
        confirmed.filter("shift_starts OR score IS NOT NULL"), 1
    ).selectExpr("station_id", "data_local", "shift", "NOT shift_starts AS is_new")


def homogenize(
    silver: DataFrame, stations: DataFrame, rule: ShiftRule = ShiftRule()
) -> DataFrame:
    """Return each station's daily means, with earlier segments adjusted to the level of the latest one.

    Each iteration corrects all detected shifts and reruns detection, until no new shift is found.
    Termination is guaranteed because a station's shifts are at least `least_days` apart.
    """
    series_checkpoint = IterationCheckpoint("homogenized")
    shifts_checkpoint = IterationCheckpoint("shifts")
    daily_means = compute_daily_means(silver).selectExpr(
        "*", "day_mean AS homogenized_mean", "false AS shift_starts"
    )
    series, _ = series_checkpoint.advance(daily_means)
    pairs = neighbour_pairs(series, stations)
    while True:
        metrics = ObservedMetrics(new=count_if("is_new"))
        shifts, shift_count = shifts_checkpoint.advance(
            metrics.on(_detect_shifts(series, pairs, rule))
        )
        if shift_count:
            adjustment = coalesce(F.sum("shift").over(_following_window()), lit(0.0))
            updated_cols = {
                "homogenized_mean": col("homogenized_mean") + adjustment,
                "shift_starts": isnotnull("shift"),
            }
            with_shifts = series.join(
                with_join_hint(shifts, shift_count),
                ["station_id", "data_local"],
                "left",
            )
            series, _ = series_checkpoint.advance(
                with_shifts.withColumns(updated_cols).select(*series.columns)
            )
        if not metrics.get("new", 0):
            return series.withColumn("adjustment", expr("homogenized_mean - day_mean"))


def network_temperature_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate a network-wide monthly temperature series unbiased by station openings and closures."""
    return compute_temperature_index(read_silver(spark, data_dir))


def homogenized_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Use neighbours to detect and correct daily temperature shifts caused by relocations or sensor changes."""
    return homogenize(read_silver(spark, data_dir), read_stations(spark, data_dir))

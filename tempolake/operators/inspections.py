"""Explode inspection periods into days so the range join with readings becomes an equi-join."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr

from tempolake.functions.numbers import metric_index
from tempolake.schema import METRICS


def inspected_days(inspections: DataFrame, silver: DataFrame) -> DataFrame:
    """Explode valid inspections of known metrics into one row per day (`data_local`) and add `metric_no`.

    Periods are clipped to the time range of the station's readings, so a period ending in the year 9999
    only generates the days within that range.
    """
    station_ranges = silver.groupBy("station_id").agg(
        F.min("timestamp_local").alias("first_time"),
        F.max("timestamp_local").alias("last_time"),
    )
    days_sql = "sequence(date(greatest(period_start, first_time)), date(least(period_end, last_time)))"
    return (
        inspections.filter(
            expr("period_end > period_start") & col("metric").isin(*METRICS)
        )
        .join(station_ranges, "station_id")
        .filter("period_start <= last_time AND period_end > first_time")
        .select(
            *inspections.columns,
            metric_index().alias("metric_no"),
            explode(expr(days_sql)).alias("data_local"),
        )
    )

"""Monitor bronze loads for invalid timestamps and late-arriving rows.

A load is the set of a station's rows that share an `ingested_at`, and loads must arrive in that order.
Watermarks are tracked per station because Spark's watermark is global to the stream and drops late rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, greatest, lit
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from tempolake.functions.clock import HOUR, from_micros, to_micros, parse_utc, slot
from tempolake.operators.dedup import keep_first
from tempolake.sources.layers import Layer
from tempolake.sources.scratch import materialized, get_scratch_path
from tempolake.sources.tables import read_bronze
from tempolake.streaming.batches import for_each_batch
from tempolake.streaming.replay import ReplayFeed

_LOAD_KEY = ["station_id", "arrival"]
_WATERMARKS_SCHEMA = "station_id long, arrival long, utc_micros long"
_LOAD_COUNTS_SCHEMA = """station_id long, ingested_at timestamp_ntz, newest_before timestamp_ntz,
    bad_time long, late_rows long, on_time_rows long"""


def late_rows_layer(spark: SparkSession, job_dir: str) -> Layer:
    """Return the layer that stores late rows with all their columns for backfilling."""
    return Layer(spark, f"{job_dir}/late_rows", ("batch_id",))


def _load_counts_layer(spark: SparkSession, job_dir: str) -> Layer:
    return Layer(spark, f"{job_dir}/loads", ("batch_id",)).as_dealt()


def _preceding_rows_window(order_col: str, *partition_cols: str) -> WindowSpec:
    return (
        Window.partitionBy(*partition_cols)
        .orderBy(order_col)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def _loads(rows: DataFrame, watermarks: DataFrame) -> DataFrame:
    """Compute each load's row count, valid timestamp count and max event time. Watermarks act as empty loads."""
    event_times = rows.select(*watermarks.columns, lit(1).alias("is_row")).union(
        watermarks.withColumn("is_row", lit(0))
    )
    return event_times.groupBy(
        *_LOAD_KEY, slot(col("arrival"), HOUR).alias("hour")
    ).agg(
        expr("sum(is_row) AS rows_in"),
        expr("sum(nvl2(utc_micros, is_row, 0)) AS timed"),
        expr("max(utc_micros) AS newest"),
    )


def _build_load_timeline(loads: DataFrame) -> DataFrame:
    """Add `newest_before`, the max event time across the station's earlier loads.

    The running maximum is computed across arrival hours, then within each hour, to limit skew from busy stations.
    """
    prior_hours_max = F.max(F.max("newest")).over(
        _preceding_rows_window("hour", "station_id")
    )
    hourly_watermarks = loads.groupBy("station_id", "hour").agg(
        prior_hours_max.alias("before_hour")
    )
    watermark = greatest(
        "before_hour",
        F.max("newest").over(_preceding_rows_window("arrival", "station_id", "hour")),
    )
    return loads.join(hourly_watermarks, ["station_id", "hour"]).withColumn(
        "newest_before", watermark
    )


def _compute_watermarks(timeline: DataFrame) -> DataFrame:
    """Return two watermarks per station: one for its latest, possibly incomplete load and one for all earlier loads."""
    watermarks_expr = (
        "stack(2, arrival, newest, arrival - 1, newest_before) AS (arrival, utc_micros)"
    )
    return keep_first(timeline, ["station_id"], [desc("arrival")]).selectExpr(
        "station_id", watermarks_expr
    )


def _count_rows_per_load(timeline: DataFrame, late_rows: DataFrame) -> DataFrame:
    """Count the invalid-timestamp, late and on-time rows for each load in a batch."""
    late_counts = late_rows.groupBy(
        "station_id", to_micros("ingested_at").alias("arrival")
    ).count()
    return (
        timeline.filter("rows_in > 0")
        .join(late_counts, _LOAD_KEY, "left")
        .select(
            "station_id",
            from_micros(col("arrival")).alias("ingested_at"),
            from_micros(col("newest_before")).alias("newest_before"),
            expr("rows_in - timed AS bad_time"),
            expr("coalesce(count, 0) AS late_rows"),
            expr("timed - coalesce(count, 0) AS on_time_rows"),
        )
    )


def late_row_stream(
    bronze: DataFrame, job_dir: str, grace_hours: int = 24
) -> DataStreamWriter:
    """Build a stream that classifies each load's rows and writes the counts and late rows to `job_dir`.

    Watermark writes alternate between two partitions, so a retried batch reads the same initial state.
    """
    spark = bronze.sparkSession
    watermark_layer = Layer(spark, f"{job_dir}/marks", ("turn",)).as_dealt()
    late_layer = late_rows_layer(spark, job_dir)
    is_late = col("utc_micros") < col("newest_before") - grace_hours * HOUR

    def classify_batch(batch: DataFrame, batch_id: int) -> None:
        batch_id_col = lit(batch_id).cast("long").alias("batch_id")
        rows = batch.withColumns(
            {"arrival": to_micros("ingested_at"), "utc_micros": parse_utc()}
        )
        previous_watermarks = watermark_layer.read_as(
            StructType.fromDDL(_WATERMARKS_SCHEMA), [((batch_id + 1) % 2,)]
        )
        with materialized(
            _loads(rows, previous_watermarks), "loads"
        ) as loads, materialized(_build_load_timeline(loads), "loads") as timeline:
            late_layer.replace(
                rows.join(timeline, _LOAD_KEY)
                .filter(is_late)
                .select(*batch.columns, batch_id_col)
            )
            late_rows = late_layer.read_as(batch.schema, [(batch_id,)])
            _load_counts_layer(spark, job_dir).replace(
                _count_rows_per_load(timeline, late_rows).select("*", batch_id_col)
            )
            watermark_layer.replace(
                _compute_watermarks(timeline).withColumn("turn", lit(batch_id % 2))
            )

    return for_each_batch(bronze, classify_batch, f"{job_dir}/progress")


def read_load_counts(spark: SparkSession, job_dir: str) -> DataFrame:
    """Return one row per load, summing the counts of loads that span multiple batches."""
    partial_counts = _load_counts_layer(spark, job_dir).read_as(
        StructType.fromDDL(_LOAD_COUNTS_SCHEMA)
    )
    totals = (
        F.sum(name).alias(name) for name in ("bad_time", "late_rows", "on_time_rows")
    )
    return partial_counts.groupBy("station_id", "ingested_at", "newest_before").agg(
        *totals
    )


def stream_late_row_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream `bronze_readings` in arrival order and return invalid-timestamp, late and on-time counts per load."""
    job_dir = get_scratch_path(spark, "late-rows")
    feed = ReplayFeed(spark)
    feed.run(
        late_row_stream(
            feed.add_in_order(read_bronze(spark, data_dir), "ingested_at"), job_dir
        )
    )
    return read_load_counts(spark, job_dir)

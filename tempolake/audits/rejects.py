"""Audits of rows rejected during bronze-to-silver cleaning, and reconciliation of the two layers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    expr,
    get,
    lit,
    max_by,
    posexplode,
    struct,
)

from tempolake.functions.clock import utc_to_local, parse_utc
from tempolake.functions.numbers import nan_to_null
from tempolake.operators.cleaning import (
    READING_KEY,
    clean_for_merge,
    deduplicate_valid_rows,
    validate_rows_for_audit,
    validate_rows,
    with_fold,
)
from tempolake.operators.dedup import keep_first
from tempolake.operators.joins import materialize_join_side
from tempolake.schema import INSTANT_KEY, METRICS, RAW_TIME_COLUMNS
from tempolake.settings import DEFAULTS, Settings
from tempolake.sources.layers import overwrite_table
from tempolake.sources.scratch import materialize, get_scratch_path
from tempolake.sources.tables import read_bronze, read_silver

_LINE_KEY = ["source_file", "source_line"]


def count_dropped_rows(bronze: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Count each file's rows by outcome: invalid timestamp, no measurement, duplicate or loaded into silver."""
    return (
        validate_rows_for_audit(bronze, settings)
        .groupBy("source_file")
        .agg(
            expr("count(*) AS rows_in"),
            expr("count_if(defect = 'bad_time') AS bad_time"),
            expr("count_if(defect = 'no_measurement') AS no_measurement"),
            expr("count(DISTINCT if(defect IS NULL, utc_micros, NULL)) AS rows_out"),
        )
        .withColumn(
            "duplicates", expr("rows_in - bad_time - no_measurement - rows_out")
        )
        .select(
            "source_file",
            "rows_in",
            "bad_time",
            "no_measurement",
            "duplicates",
            "rows_out",
        )
    )


def get_rejected_rows(bronze: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Return each line dropped at least once, with its raw values, `reason`, dropped `copies` and `kept_line`.

    Rejections are resolved by line number; the raw values are joined back only for rejected lines.
    """
    line_counts = (
        validate_rows_for_audit(bronze, settings)
        .groupBy(*READING_KEY, "source_line", "defect")
        .count()
    )
    line_counts = materialize(line_counts, "judged-lines")
    valid = line_counts.filter("defect IS NULL")
    duplicate_keys = (
        valid.groupBy(*READING_KEY)
        .agg(F.min("source_line").alias("kept_line"), F.sum("count").alias("rivals"))
        .filter("rivals > 1")
    )
    # Force a sort-merge join: these rows compress so well in Parquet that Spark would broadcast millions of them.
    duplicates = valid.join(duplicate_keys.hint("merge"), list(READING_KEY)).selectExpr(
        *_LINE_KEY,
        "'duplicate' AS reason",
        "count - int(source_line = kept_line) AS copies",
        "kept_line",
    )
    invalid = line_counts.filter("defect IS NOT NULL").selectExpr(
        *_LINE_KEY, "defect AS reason", "count AS copies"
    )
    rejected = duplicates.filter("copies > 0").unionByName(
        invalid, allowMissingColumns=True
    )
    return keep_first(
        materialize_join_side(rejected, "rejected-lines").join(bronze, _LINE_KEY),
        _LINE_KEY,
        ["reason"],
    )


def find_conflicts(bronze: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Summarize later duplicates whose value conflicts with the retained line, per reading and metric.

    Duplicate keys are identified first so that metrics are parsed only for those rows.
    """
    timestamped = bronze.withColumn("utc_micros", parse_utc())
    duplicate_keys = timestamped.groupBy(*READING_KEY).agg(
        expr("min(source_line) < max(source_line) AS is_repeated")
    )
    duplicate_keys = materialize_join_side(
        duplicate_keys.filter("is_repeated"), "repeated-times"
    )
    candidates = validate_rows(
        timestamped.join(duplicate_keys, list(READING_KEY), "semi"), settings
    ).filter("defect IS NULL")
    candidates = candidates.select(
        *READING_KEY, "source_line", "defect", array(*METRICS).alias("values")
    )
    candidates = materialize(
        keep_first(candidates, _LINE_KEY, ["utc_micros"]), "rival-lines"
    )
    retained = deduplicate_valid_rows(candidates).selectExpr(
        *READING_KEY, "source_line AS kept_line", "`values` AS kept_values"
    )
    return (
        candidates.join(retained.hint("merge"), list(READING_KEY))
        .filter("source_line > kept_line")
        .select("*", posexplode("values").alias("metric_no", "value"))
        .withColumn("kept_value", get("kept_values", "metric_no"))
        .filter("value IS NOT NULL AND value IS DISTINCT FROM kept_value")
        .groupBy(
            "source_file",
            utc_to_local(col("utc_micros"), settings.zone).alias("timestamp_local"),
            get(lit(list(METRICS)), "metric_no").alias("metric"),
            "kept_line",
            "kept_value",
        )
        .agg(
            count("*").alias("conflicting_lines"),
            max_by("value", "source_line").alias("discarded_value"),
        )
    )


def reconcile(expected: DataFrame, stored: DataFrame) -> DataFrame:
    """Count unmatched rows on each side and compare the metrics of matched rows, per file."""
    metrics_struct = struct(*(nan_to_null(metric).alias(metric) for metric in METRICS))
    mismatch_count_sql = " + ".join(
        f"int(NOT expected.{metric} <=> stored.{metric})" for metric in METRICS
    )
    return (
        expected.select(*INSTANT_KEY, metrics_struct.alias("expected"))
        .join(
            with_fold(stored).select(*INSTANT_KEY, metrics_struct.alias("stored")),
            list(INSTANT_KEY),
            "full",
        )
        .withColumn(
            "cells",
            expr(f"if(expected IS NULL OR stored IS NULL, NULL, {mismatch_count_sql})"),
        )
        .groupBy("source_file")
        .agg(
            expr("count_if(stored IS NULL) AS only_expected"),
            expr("count_if(expected IS NULL) AS only_stored"),
            expr("count_if(cells = 0) AS equal_rows"),
            expr("count_if(cells > 0) AS differing_rows"),
            expr("coalesce(sum(cells), 0) AS differing_cells"),
            expr("min(if(cells = 0, NULL, timestamp_local)) AS first_difference"),
        )
    )


def silver_drop_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count retained and dropped bronze rows per file, broken down by drop reason."""
    return count_dropped_rows(read_bronze(spark, data_dir))


def rejected_row_quarantine(
    spark: SparkSession, data_dir: str, quarantine_dir: str | None = None
) -> DataFrame:
    """Quarantine rejected rows with all their raw values, and return each with its rejection reason."""
    rejected = get_rejected_rows(read_bronze(spark, data_dir))
    quarantined = overwrite_table(
        rejected, quarantine_dir or get_scratch_path(spark, "quarantine")
    )
    return quarantined.select(
        *_LINE_KEY, "reason", "copies", "kept_line", *RAW_TIME_COLUMNS
    )


def duplicate_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report conflicting values discarded by keep-first deduplication."""
    return find_conflicts(read_bronze(spark, data_dir))


def layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the stored silver layer with silver recomputed from bronze, per file."""
    return reconcile(
        clean_for_merge(read_bronze(spark, data_dir)), read_silver(spark, data_dir)
    )

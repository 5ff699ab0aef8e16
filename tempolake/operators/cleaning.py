"""Cleaning rules that transform raw bronze rows into silver readings.

In order: parse metrics and timestamps, set out-of-range values to null, drop rows with an invalid
timestamp or no measurements, and deduplicate by file and time, keeping the first line.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    explode,
    expr,
    isnull,
    month,
    when,
    xxhash64,
    year,
)

from tempolake.functions.clock import (
    DAY,
    from_micros,
    utc_to_local,
    is_repeated_local_time,
    local_date,
    month_index,
    parse_utc,
)
from tempolake.functions.numbers import (
    has_any_valid_metric,
    get_metric_limits,
    parse_number,
)
from tempolake.operators.columns import (
    get_existing_columns,
    rename_and_project,
    require_columns,
)
from tempolake.operators.dedup import keep_first
from tempolake.operators.layout import BalancedPartitioner
from tempolake.schema import (
    ENTRY_KEY,
    DST_FOLD,
    HEADER_COLUMNS,
    INSTANT_KEY,
    METRICS,
    SILVER_PARTITION,
    RAW_TIME_COLUMNS,
)
from tempolake.settings import DEFAULTS, RANGE_RULES, RangeRule, Settings

# Columns that define source line order. A bronze table may not have all of them.
LINE_ORDER = (*ENTRY_KEY, "source_line")
# The key uses UTC because one local hour repeats when daylight saving time ends.
READING_KEY = ("source_file", "utc_micros")

_LINEAGE_COLUMNS = ("source_file", "station_id", "municipio", *LINE_ORDER)


def select_known_columns(bronze: DataFrame) -> DataFrame:
    """Select the columns used in cleaning, by file header or column name, and cast raw values to strings."""
    raw_columns = HEADER_COLUMNS.values()
    rows = rename_and_project(
        bronze,
        {name: name for name in (*_LINEAGE_COLUMNS, *raw_columns)} | HEADER_COLUMNS,
    )
    require_columns(rows, ("source_file", *RAW_TIME_COLUMNS))
    columns_to_cast = [
        name for name, dtype in rows.dtypes if name in raw_columns and dtype != "string"
    ]
    return (
        rows.withColumns({name: col(name).cast("string") for name in columns_to_cast})
        if columns_to_cast
        else rows
    )


def with_station_ids(rows: DataFrame, station_lookup: DataFrame) -> DataFrame:
    """Set `station_id` on bronze or silver rows by looking up `source_file`. Unmatched rows get null."""
    return rows.drop("station_id").join(
        station_lookup.select("source_file", "station_id"), "source_file", "left"
    )


def parse_cells(
    bronze: DataFrame, rules: Sequence[RangeRule] = RANGE_RULES
) -> DataFrame:
    """Parse metrics into range-checked doubles and timestamps into `utc_micros`, keeping all rows."""
    parsed_metrics = {
        metric: parse_number(metric, *get_metric_limits(metric, rules))
        for metric in get_existing_columns(bronze, METRICS)
    }
    return bronze.withColumns({**parsed_metrics, "utc_micros": parse_utc()})


def has_measurement(rows: DataFrame) -> Column:
    """Return a predicate that is true for rows with at least one non-null metric."""
    return expr(
        " OR ".join(
            f"{metric} IS NOT NULL" for metric in get_existing_columns(rows, METRICS)
        )
        or "false"
    )


def _classify_defect(has_valid_metric: Column) -> Column:
    return when(isnull("utc_micros"), "bad_time").when(
        ~has_valid_metric, "no_measurement"
    )


def validate_rows(bronze: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Parse bronze rows and add `defect`: `bad_time`, `no_measurement`, or null for valid rows.

    The column is produced by `explode` to block predicate pushdown. Pushing a filter on `defect`
    below the parsing step would duplicate all 17 parsing expressions.
    """
    parsed = parse_cells(select_known_columns(bronze), settings.range_rules)
    return parsed.withColumn(
        "defect", explode(array(_classify_defect(has_measurement(parsed))))
    )


def validate_rows_for_audit(
    bronze: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Validate like `validate_rows`, but drop the metrics and parse only what is needed to determine `defect`."""
    rows = select_known_columns(bronze).withColumn("utc_micros", parse_utc())
    has_valid_metric = has_any_valid_metric(
        get_existing_columns(rows, METRICS), settings.range_rules
    )
    return rows.withColumn("defect", _classify_defect(has_valid_metric)).drop(*METRICS)


def get_line_order_columns(rows: DataFrame) -> list[str]:
    """Return the `LINE_ORDER` columns present in `rows`. `source_line` is required."""
    require_columns(rows, ["source_line"])
    return get_existing_columns(rows, LINE_ORDER)


def deduplicate_valid_rows(validated: DataFrame) -> DataFrame:
    """Keep the first valid row for each file and UTC time, in source line order."""
    return keep_first(
        validated.filter("defect IS NULL"),
        [*get_existing_columns(validated, ["lot"]), *READING_KEY],
        get_line_order_columns(validated),
    )


def validate_and_repartition(
    bronze: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Validate rows and repartition by `lot`, so `deduplicate_valid_rows` and the write share one shuffle.

    An initial scan of the time columns counts rows per month. Large months are split by a hash of file and day.
    Invalid rows are hashed by file and source line instead.
    """
    partitioner = BalancedPartitioner(
        select_known_columns(bronze), month_index(from_micros(parse_utc()))
    )
    validated = validate_rows(bronze, settings)
    file_day_hash = xxhash64("source_file", expr(f"utc_micros DIV {DAY}"))
    row_hash = when(isnull("defect"), file_day_hash).otherwise(
        xxhash64("source_file", *get_line_order_columns(validated))
    )
    partition_id = partitioner.number(
        month_index(from_micros(col("utc_micros"))), row_hash
    )
    return validated.withColumn("lot", partition_id).repartitionById(
        partitioner.count, "lot"
    )


def project_to_silver(
    rows: DataFrame, zone: str, extra_columns: Sequence[str] = ()
) -> DataFrame:
    """Project parsed rows to the silver columns. Timestamps are local, while partition columns use UTC."""
    utc = from_micros(col("utc_micros"))
    return rows.select(
        "source_file",
        utc_to_local(col("utc_micros"), zone).alias("timestamp_local"),
        *get_existing_columns(rows, ("station_id", "municipio", *METRICS)),
        year(utc).alias("partition_year"),
        month(utc).alias("partition_month"),
        is_repeated_local_time(col("utc_micros"), zone).alias(DST_FOLD),
        *extra_columns,
    )


def with_fold(silver: DataFrame) -> DataFrame:
    """Fill in `DST_FOLD` to complete `INSTANT_KEY`, defaulting to the first occurrence of a local time."""
    # Avoid a literal: Spark would remove it from the join keys and then reshuffle the other side.
    default_fold = isnull("timestamp_local")
    return silver.withColumn(
        DST_FOLD,
        col(DST_FOLD).eqNullSafe(True) if DST_FOLD in silver.columns else default_fold,
    )


def clean(bronze: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Validate and deduplicate bronze rows, then project them to the silver columns."""
    return project_to_silver(
        deduplicate_valid_rows(validate_rows(bronze, settings)), settings.zone
    )


def clean_for_merge(
    bronze: DataFrame,
    settings: Settings = DEFAULTS,
    repartition: Callable[[DataFrame], DataFrame] = lambda rows: rows,
) -> DataFrame:
    """Clean bronze rows for a merge, deduplicating on `INSTANT_KEY` and keeping the line order columns.

    Deduplication and the join then share one shuffle: on that key, or on the `lot` column that `repartition` adds.
    """
    validated = validate_rows(bronze, settings)
    order_columns = get_line_order_columns(validated)
    rows = repartition(
        project_to_silver(
            validated.filter("defect IS NULL"), settings.zone, order_columns
        )
    )
    return keep_first(
        rows, [*get_existing_columns(rows, ["lot"]), *INSTANT_KEY], order_columns
    )


def parse_silver_times(bronze: DataFrame, zone: str) -> DataFrame:
    """Return the source file, local time and silver partition of each bronze row without parsing metrics."""
    return project_to_silver(
        select_known_columns(bronze).select(
            "source_file", parse_utc().alias("utc_micros")
        ),
        zone,
    )


def get_covered_days(bronze: DataFrame, zone: str) -> DataFrame:
    """Return the distinct combinations of source file, local date and silver partition in `bronze`."""
    return (
        parse_silver_times(bronze, zone)
        .select("source_file", local_date(), *SILVER_PARTITION)
        .distinct()
    )

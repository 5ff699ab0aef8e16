"""DuckDB reference queries that the tests use to verify the layer jobs."""

from __future__ import annotations

from tempolake.operators.sql import (
    LOCAL_DATE,
    TOWN_LABEL,
    METRIC_COLUMNS,
    METRIC_NAMES,
    format_per_metric,
    to_exact_decimal,
    null_if_out_of_range,
    unpivot_metrics,
    nan_to_null,
    parse_number,
)
from tempolake.schema import (
    AIR_TEMP,
    AIR_TEMP_MAX,
    AIR_TEMP_MIN,
    GOLD,
    HUMIDITY,
    METRICS,
    RADIATION,
    RAIN,
    SILVER,
    WIND_SPEED,
)

SILVER_COLUMNS = ", ".join(SILVER.names)


def validated_rows_sql(bronze: str) -> str:
    """Build a query for all bronze rows with cleaned metrics, `utc` and local timestamps, and a nullable `defect`."""
    parsed_columns = ", ".join(
        f"{parse_number(metric)} AS {metric}" for metric in METRICS
    )
    range_checked_columns = ", ".join(
        f"{null_if_out_of_range(repr(metric), metric)} AS {metric}"
        for metric in METRICS
    )
    return rf"""
        WITH numbers AS (SELECT * REPLACE ({parsed_columns}), replace(hora_utc, ' UTC', '') AS hhmm FROM {bronze}),
        timed AS (
            SELECT * EXCLUDE (partition_year) REPLACE ({range_checked_columns}), CASE
                WHEN regexp_full_match(data_utc, '\d\d\d\d/\d\d?/\d\d?') AND length(hhmm) <= 4
                    AND regexp_full_match(lpad(hhmm, 4, '0'), '([01]\d|2[0-3])[0-5]\d')
                THEN try_strptime(data_utc || ' ' || lpad(hhmm, 4, '0'), '%Y/%m/%d %H%M') END AS utc
            FROM numbers)
        SELECT *, utc - INTERVAL 3 HOUR AS timestamp_local,
            CAST(year(utc) AS INTEGER) AS partition_year, CAST(month(utc) AS INTEGER) AS partition_month,
            CASE WHEN utc IS NULL THEN 'bad_time'
                WHEN coalesce({METRIC_COLUMNS}) IS NULL THEN 'no_measurement' END AS defect
        FROM timed"""


def cleaned_rows_sql(bronze: str, line_order: str = "source_line") -> str:
    """Build a query for the valid, deduplicated rows of `validated_rows_sql`."""
    return f"""SELECT * FROM ({validated_rows_sql(bronze)}) WHERE defect IS NULL
        QUALIFY row_number() OVER (PARTITION BY source_file, utc ORDER BY {line_order}) = 1"""


def _round_half_even_sql(value: str, digits: int, divisor: str = "1") -> str:
    """Build an expression that divides a decimal by a count and rounds half to even using integer arithmetic."""
    numerator = f"CAST(({value}) * 10000000000 AS HUGEINT)"
    denominator = f"(CAST(nullif({divisor}, 0) AS HUGEINT) * {10 ** (10 - digits)})"
    rounded = f"(2 * abs({numerator}) + {denominator}) // (2 * {denominator}) - if(2 * abs({numerator}) % (4 * {denominator}) = {denominator}, 1, 0)"
    return f"CAST(sign({numerator}) * ({rounded}) AS DECIMAL(30, 0)) * {10**-digits:.{digits}f}"


def _aggregate_sql(agg_kind: str, metric: str, digits: int) -> str:
    if agg_kind in ("max", "min"):
        return _round_half_even_sql(
            to_exact_decimal(f"{agg_kind}({nan_to_null(metric)})"), digits
        )
    total = f"if(count(*) FILTER (isinf({metric})) = 0, coalesce(sum({to_exact_decimal(metric)}), 0), NULL)"
    return _round_half_even_sql(
        total, digits, f"count({nan_to_null(metric)})" if agg_kind == "mean" else "1"
    )


def gold_sql(silver: str) -> str:
    amplitude = f"{to_exact_decimal(f'max({nan_to_null(AIR_TEMP_MAX)})')} - {to_exact_decimal(f'min({nan_to_null(AIR_TEMP_MIN)})')}"
    return f"""
        SELECT {LOCAL_DATE} AS data_local, {TOWN_LABEL} AS municipio,
            CAST({_aggregate_sql("max", AIR_TEMP_MAX, 2)} AS DECIMAL(10, 2)) AS temp_maxima_diaria_c,
            CAST({_aggregate_sql("min", AIR_TEMP_MIN, 2)} AS DECIMAL(10, 2)) AS temp_minima_diaria_c,
            CAST({_aggregate_sql("sum", RAIN, 1)} AS DECIMAL(10, 1)) AS precipitacao_total_diaria_mm,
            CAST({_aggregate_sql("mean", AIR_TEMP, 2)} AS DECIMAL(10, 2)) AS temp_media_diaria_c,
            CAST({_aggregate_sql("mean", HUMIDITY, 2)} AS DECIMAL(10, 2)) AS umidade_media_diaria_percentual,
            CAST({_aggregate_sql("sum", RADIATION, 2)} AS DECIMAL(12, 2)) AS radiacao_total_diaria_kj_m2,
            CAST({_aggregate_sql("mean", WIND_SPEED, 2)} AS DECIMAL(10, 2)) AS vento_velocidade_media_diaria_ms,
            CAST({_aggregate_sql("max", WIND_SPEED, 2)} AS DECIMAL(10, 2)) AS vento_rajada_maxima_diaria_ms,
            CAST({_round_half_even_sql(amplitude, 2)} AS DECIMAL(10, 2)) AS amplitude_termica_diaria_c,
            CAST(year(min(timestamp_local)) AS INTEGER) AS ano, CAST(month(min(timestamp_local)) AS INTEGER) AS mes
        FROM {silver} WHERE municipio IS NOT NULL GROUP BY 1, 2"""


BRONZE_TO_SILVER = (
    f"SELECT {SILVER_COLUMNS} FROM ({cleaned_rows_sql('bronze_readings')})"
)

SILVER_TO_GOLD = gold_sql("silver_readings")

GOLD_SLICE_READ = f"""
    SELECT * FROM ({SILVER_TO_GOLD})
    WHERE municipio = 'PORTO_VELUMBRA' AND data_local BETWEEN DATE '2023-12-15' AND DATE '2025-01-15'"""

_RULE_RESULTS = " ".join(
    f"WHEN agg_kind = '{agg_kind}' AND digits = {digits} THEN TRY_CAST({_aggregate_sql(agg_kind, 'cell', digits)} AS DECIMAL(20, 4))"
    for agg_kind in ("max", "min", "sum", "mean")
    for digits in range(5)
)

RULE_DRIVEN_ROLLUP = f"""
    SELECT {LOCAL_DATE} AS data_local, {TOWN_LABEL} AS municipio, output_name, CASE {_RULE_RESULTS} END AS result
    FROM {unpivot_metrics("silver_readings")} JOIN rollup_rules USING (metric)
    WHERE municipio IS NOT NULL AND agg_kind IN ('max', 'min', 'sum', 'mean') AND digits BETWEEN 0 AND 4
    GROUP BY 1, 2, output_name, agg_kind, digits"""

SILVER_PARTITION_REPLACE = f"""
    WITH fresh AS (SELECT * FROM ({BRONZE_TO_SILVER}) WHERE partition_year = 2024),
    layer AS (
        SELECT *, 'new' AS origin FROM fresh
        UNION ALL BY NAME
        SELECT *, 'old' AS origin FROM silver_readings ANTI JOIN fresh USING (partition_year, partition_month))
    SELECT partition_year, partition_month, source_file, origin, count(*) AS row_count,
        min(timestamp_local) AS first_time, max(timestamp_local) AS last_time
    FROM layer GROUP BY ALL"""

SILVER_UPSERT_FROM_BRONZE = f"""
    WITH fresh AS ({BRONZE_TO_SILVER})
    SELECT fresh.*, CASE WHEN kept.source_file IS NULL THEN 'inserted'
        WHEN fresh.station_id = kept.station_id AND fresh.municipio IS NOT DISTINCT FROM kept.municipio
            AND {format_per_metric("fresh.{0} IS NOT DISTINCT FROM kept.{0}", " AND ")} THEN 'same'
        ELSE 'updated' END AS merge_result
    FROM fresh LEFT JOIN silver_readings kept
        ON fresh.source_file = kept.source_file AND fresh.timestamp_local = kept.timestamp_local
    UNION ALL
    SELECT {SILVER_COLUMNS}, 'untouched' FROM silver_readings ANTI JOIN fresh USING (source_file, timestamp_local)"""

SILVER_INCREMENTAL_LOADS = f"""
    SELECT {SILVER_COLUMNS},
        CASE WHEN ingested_at < '2024-01-03' THEN 1 WHEN ingested_at < '2025-01-03' THEN 2 ELSE 3 END AS load_no
    FROM ({cleaned_rows_sql("bronze_readings")})"""

SILVER_APPLY_CORRECTIONS = f"""
    WITH winners AS (
        SELECT source_file, timestamp_local, metric, {null_if_out_of_range("metric", "new_value")} AS cell
        FROM reading_corrections WHERE change_kind = 'set' AND metric IN ({METRIC_NAMES})
        QUALIFY row_number() OVER (
            PARTITION BY source_file, timestamp_local, metric ORDER BY issued_at DESC, correction_id DESC) = 1),
    patches AS (
        SELECT source_file, timestamp_local, list(metric) AS written,
            {format_per_metric("max(cell) FILTER (metric = '{0}') AS new_{0}")}
        FROM winners GROUP BY ALL),
    patched AS (
        SELECT * REPLACE ({format_per_metric("if(list_contains(written, '{0}'), new_{0}, {0}) AS {0}")})
        FROM silver_readings LEFT JOIN patches USING (source_file, timestamp_local))
    SELECT {SILVER_COLUMNS}, CAST(coalesce(len(written), 0) AS INTEGER) AS corrected_cells
    FROM patched
    ANTI JOIN (FROM reading_corrections WHERE change_kind = 'withdraw') USING (source_file, timestamp_local)
    WHERE written IS NULL OR coalesce({METRIC_COLUMNS}) IS NOT NULL"""

GOLD_CHANGES_AFTER_CORRECTIONS = f"""
    WITH old_gold AS MATERIALIZED ({SILVER_TO_GOLD}),
    new_gold AS MATERIALIZED ({gold_sql(f"({SILVER_APPLY_CORRECTIONS})")})
    SELECT data_local, municipio, metric AS gold_column, CAST(was.cell AS DECIMAL(12, 2)) AS old_value,
        CAST(now.cell AS DECIMAL(12, 2)) AS new_value, now.ano IS NULL AS day_removed
    FROM {unpivot_metrics("old_gold", tuple(GOLD.names[2:-2]))} was
    LEFT JOIN {unpivot_metrics("new_gold", tuple(GOLD.names[2:-2]))} now USING (data_local, municipio, metric)
    WHERE was.cell IS DISTINCT FROM now.cell"""

_PARTIAL_EXPORT = "ends_with(source_file, '_PARCIAL.CSV')"
_GOLD_WITHOUT_PARTIAL_EXPORTS = gold_sql(
    f"(FROM silver_readings WHERE NOT {_PARTIAL_EXPORT})"
)

RETRACT_SOURCE_FILES = f"""
    WITH lost AS (
        SELECT {LOCAL_DATE} AS data_local, {TOWN_LABEL} AS municipio, count(*) AS readings
        FROM silver_readings WHERE {_PARTIAL_EXPORT} GROUP BY 1, 2)
    SELECT gold.*, coalesce(readings, 0) AS retracted_readings
    FROM ({_GOLD_WITHOUT_PARTIAL_EXPORTS}) gold LEFT JOIN lost USING (data_local, municipio)"""

"""Column names and schemas for the bronze, silver and gold layers and their supporting tables."""

from __future__ import annotations

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

RAIN = "precipitacao_total_horario_mm"
PRESSURE = "pressao_atm_estacao_horaria_mb"
PRESSURE_MAX = "pressao_atm_max_hora_ant_mb"
PRESSURE_MIN = "pressao_atm_min_hora_ant_mb"
RADIATION = "radiacao_global_kj_m2"
AIR_TEMP = "temperatura_ar_bulbo_seco_horaria_c"
DEW_POINT = "temperatura_ponto_orvalho_c"
AIR_TEMP_MAX = "temperatura_max_hora_ant_c"
AIR_TEMP_MIN = "temperatura_min_hora_ant_c"
DEW_POINT_MAX = "temperatura_orvalho_max_hora_ant_c"
DEW_POINT_MIN = "temperatura_orvalho_min_hora_ant_c"
HUMIDITY_MAX = "umidade_rel_max_hora_ant_percent"
HUMIDITY_MIN = "umidade_rel_min_hora_ant_percent"
HUMIDITY = "umidade_relativa_ar_horaria_percent"
WIND_DIRECTION = "vento_direcao_horaria_gr"
WIND_GUST = "vento_rajada_maxima_ms"
WIND_SPEED = "vento_velocidade_horaria_ms"

# Maps station file headers, in their published spelling and order, to column names.
HEADER_COLUMNS = {
    "Data": "data_utc",
    "Hora UTC": "hora_utc",
    "PRECIPITAÇÃO TOTAL, HORÁRIO (mm)": RAIN,
    "PRESSAO ATMOSFERICA AO NIVEL DA ESTACAO, HORARIA (mB)": PRESSURE,
    "PRESSÃO ATMOSFERICA MAX.NA HORA ANT. (AUT) (mB)": PRESSURE_MAX,
    "PRESSÃO ATMOSFERICA MIN. NA HORA ANT. (AUT) (mB)": PRESSURE_MIN,
    "RADIACAO GLOBAL (Kj/m²)": RADIATION,
    "TEMPERATURA DO AR - BULBO SECO, HORARIA (°C)": AIR_TEMP,
    "TEMPERATURA DO PONTO DE ORVALHO (°C)": DEW_POINT,
    "TEMPERATURA MÁXIMA NA HORA ANT. (AUT) (°C)": AIR_TEMP_MAX,
    "TEMPERATURA MÍNIMA NA HORA ANT. (AUT) (°C)": AIR_TEMP_MIN,
    "TEMPERATURA ORVALHO MAX. NA HORA ANT. (AUT) (°C)": DEW_POINT_MAX,
    "TEMPERATURA ORVALHO MIN. NA HORA ANT. (AUT) (°C)": DEW_POINT_MIN,
    "UMIDADE REL. MAX. NA HORA ANT. (AUT) (%)": HUMIDITY_MAX,
    "UMIDADE REL. MIN. NA HORA ANT. (AUT) (%)": HUMIDITY_MIN,
    "UMIDADE RELATIVA DO AR, HORARIA (%)": HUMIDITY,
    "VENTO, DIREÇÃO HORARIA (gr) (° (gr))": WIND_DIRECTION,
    "VENTO, RAJADA MAXIMA (m/s)": WIND_GUST,
    "VENTO, VELOCIDADE HORARIA (m/s)": WIND_SPEED,
}

RAW_TIME_COLUMNS = ("data_utc", "hora_utc")
METRICS = tuple(
    name for name in HEADER_COLUMNS.values() if name not in RAW_TIME_COLUMNS
)

# Data loggers write this for missing values. No range rule catches it for pressure, wind or radiation.
MISSING_VALUE_SENTINEL = -9999.0

BRONZE_PARTITION = ("partition_year",)
SILVER_PARTITION = ("partition_year", "partition_month")
GOLD_PARTITION = ("ano", "mes", "municipio")

ENTRY_KEY = ("archive_id", "entry_no")
SILVER_KEY = ("source_file", "timestamp_local")
# One local hour repeats when daylight saving time ends. The stored silver table flags the second
# occurrence in this column, so the local timestamp and the flag together identify a unique instant.
DST_FOLD = "repeated_hour"
INSTANT_KEY = (*SILVER_KEY, DST_FOLD)
GOLD_KEY = ("data_local", "municipio")


def build_nullable_schema(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


_RAW_COLUMN_TYPES = dict.fromkeys(HEADER_COLUMNS.values(), StringType())

BRONZE = build_nullable_schema(
    archive_id=LongType(),
    entry_no=IntegerType(),
    source_line=IntegerType(),
    source_file=StringType(),
    municipio=StringType(),
    **_RAW_COLUMN_TYPES,
    partition_year=IntegerType(),
)

SILVER = build_nullable_schema(
    source_file=StringType(),
    timestamp_local=TimestampNTZType(),
    station_id=LongType(),
    municipio=StringType(),
    **dict.fromkeys(METRICS, DoubleType()),
    partition_year=IntegerType(),
    partition_month=IntegerType(),
)

SILVER_LOADED = StructType([*SILVER, StructField("load_no", IntegerType())])

# The published schema of the daily mart. Dashboards depend on these names, types and order.
GOLD = build_nullable_schema(
    data_local=DateType(),
    municipio=StringType(),
    temp_maxima_diaria_c=DecimalType(10, 2),
    temp_minima_diaria_c=DecimalType(10, 2),
    precipitacao_total_diaria_mm=DecimalType(10, 1),
    temp_media_diaria_c=DecimalType(10, 2),
    umidade_media_diaria_percentual=DecimalType(10, 2),
    radiacao_total_diaria_kj_m2=DecimalType(12, 2),
    vento_velocidade_media_diaria_ms=DecimalType(10, 2),
    vento_rajada_maxima_diaria_ms=DecimalType(10, 2),
    amplitude_termica_diaria_c=DecimalType(10, 2),
    ano=IntegerType(),
    mes=IntegerType(),
)

TABLES = {
    "year_archives": build_nullable_schema(
        archive_id=LongType(),
        archive_year=IntegerType(),
        fetched_at=TimestampNTZType(),
        zip_bytes=BinaryType(),
    ),
    "bronze_readings": build_nullable_schema(
        source_file=StringType(),
        source_line=IntegerType(),
        station_id=LongType(),
        municipio=StringType(),
        **_RAW_COLUMN_TYPES,
        partition_year=IntegerType(),
        ingested_at=TimestampNTZType(),
    ),
    "silver_readings": SILVER,
    "whole_year_readings": StructType(
        [field for field in SILVER if field.name not in {*METRICS} - {RAIN, AIR_TEMP}]
    ),
    "stations": build_nullable_schema(
        station_id=LongType(),
        station_code=StringType(),
        municipio=StringType(),
        uf=StringType(),
        regiao=StringType(),
        latitude=DoubleType(),
        longitude=DoubleType(),
        altitude=DoubleType(),
        founded_on=DateType(),
        zone_name=StringType(),
        replaces_station_id=LongType(),
    ),
    "reading_corrections": build_nullable_schema(
        correction_id=LongType(),
        source_file=StringType(),
        timestamp_local=TimestampNTZType(),
        change_kind=StringType(),
        metric=StringType(),
        new_value=DoubleType(),
        issued_at=TimestampNTZType(),
    ),
    "sensor_inspections": build_nullable_schema(
        inspection_id=LongType(),
        station_id=LongType(),
        metric=StringType(),
        period_start=TimestampNTZType(),
        period_end=TimestampNTZType(),
        faulty=BooleanType(),
    ),
    "rollup_rules": build_nullable_schema(
        output_name=StringType(),
        metric=StringType(),
        agg_kind=StringType(),
        digits=IntegerType(),
    ),
    "range_rules": build_nullable_schema(
        rule_name=StringType(),
        name_fragment=StringType(),
        lowest=DoubleType(),
        highest=DoubleType(),
    ),
}

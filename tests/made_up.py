"""Builders for synthetic test data. All stations, municipalities, readings and corrupt archives are fictional."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Iterable, Sequence
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from tempolake.plans.lake import Lake
from tempolake.schema import AIR_TEMP, HEADER_COLUMNS, RAIN, TABLES

HEADER_BY_COLUMN = {column: header for header, column in HEADER_COLUMNS.items()}
SHORT_HEADER = f"Data;Hora UTC;{HEADER_BY_COLUMN[RAIN]};{HEADER_BY_COLUMN[AIR_TEMP]};"
PREAMBLE = (
    "REGIAO:;NE",
    "UF:;PB",
    "ESTACAO:;Vila Nova",
    "CODIGO (WMO):;K1",
    "LATITUDE:;-7,25",
    "LONGITUDE:;-35,5",
    "ALTITUDE:;12,5",
    "DATA DE FUNDACAO:;03/02/09",
)


def table(name: str, rows: Iterable[dict]) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(TABLES[name]))


def make_df(spark: SparkSession, name: str, rows: Iterable[dict]) -> DataFrame:
    """Create a DataFrame with the schema of the named input table. Omitted columns are null."""
    return spark.createDataFrame(table(name, rows), TABLES[name])


def make_bronze_df(spark: SparkSession, rows: Iterable[dict]) -> DataFrame:
    return make_df(spark, "bronze_readings", rows)


def make_silver_df(spark: SparkSession, rows: Iterable[dict]) -> DataFrame:
    return make_df(spark, "silver_readings", rows)


def write_tables(data_dir: Path, **rows: Iterable[dict]) -> str:
    """Write all input tables as Parquet and return the directory path. Omitted tables are written empty."""
    for name in TABLES:
        pq.write_table(table(name, rows.get(name, ())), data_dir / f"{name}.parquet")
    return str(data_dir)


def make_reading(
    local_time: datetime | str,
    station_id: int = 1,
    source_file: str | None = None,
    **columns,
) -> dict:
    """Build a silver row for the given local timestamp."""
    local_time = (
        datetime.fromisoformat(local_time)
        if isinstance(local_time, str)
        else local_time
    )
    utc_time = local_time + timedelta(hours=3)
    source_file = source_file or f"station{station_id}.csv"
    source_fields = {
        "source_file": source_file,
        "station_id": station_id,
        "municipio": "Vila Nova",
    }
    return (
        source_fields
        | {
            "timestamp_local": local_time,
            "partition_year": utc_time.year,
            "partition_month": utc_time.month,
        }
        | columns
    )


def raw_line(
    source_line: int, data_utc: str | None, hora_utc: str | None, **columns
) -> dict:
    """Build a bronze row."""
    source_fields = {
        "source_file": "station1.csv",
        "source_line": source_line,
        "station_id": 1,
        "municipio": "Vila Nova",
    }
    ingest_fields = {"partition_year": 2024, "ingested_at": datetime(2024, 6, 1)}
    return (
        source_fields
        | ingest_fields
        | {"data_utc": data_utc, "hora_utc": hora_utc}
        | columns
    )


def station(
    station_id: int,
    latitude: float | None = None,
    longitude: float | None = None,
    **columns,
) -> dict:
    position = {"latitude": latitude, "longitude": longitude}
    return (
        {"station_id": station_id, "station_code": f"K{station_id}"}
        | position
        | columns
    )


def make_correction(
    correction_id: int,
    row: dict,
    change_kind: str,
    metric=None,
    new_value=None,
    **columns,
) -> dict:
    reading_key = {
        "source_file": row["source_file"],
        "timestamp_local": row["timestamp_local"],
    }
    change = {
        "change_kind": change_kind,
        "metric": metric,
        "new_value": new_value,
        "issued_at": row["timestamp_local"],
    }
    return {"correction_id": correction_id} | reading_key | change | columns


def make_station_file(
    *lines: str,
    header: str = SHORT_HEADER,
    preamble: Sequence[str] = PREAMBLE,
    end: str = "\n",
) -> bytes:
    return end.join([*preamble, header, *lines]).encode("latin-1")


def make_zip(
    *entries: tuple[str, bytes], compression: int = zipfile.ZIP_DEFLATED
) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", compression) as archive:
        for name, content in entries:
            archive.writestr(name, content)
    return buffer.getvalue()


def make_new_year_lines(year: int, metric_values: str = "1,5;20,5") -> list[str]:
    """Return CSV lines with constant rain and temperature for the year's first six UTC hours, spanning two local dates."""
    return [f"{year}/01/01;{hour:02d}00 UTC;{metric_values};" for hour in range(6)]


def make_year_archive(year: int, metric_values: str = "1,5;20,5") -> bytes:
    return make_zip(
        (
            f"R_NE_PB_{year}.csv",
            make_station_file(*make_new_year_lines(year, metric_values)),
        )
    )


def write_landing_file(lake: Lake, name: str, content: bytes) -> None:
    Path(lake.landing).mkdir(exist_ok=True)
    Path(lake.landing, name).write_bytes(content)


def download(
    archive_id: int,
    year: int,
    content: bytes | None,
    fetched_at: datetime = datetime(2025, 1, 5),
) -> dict:
    return {
        "archive_id": archive_id,
        "archive_year": year,
        "fetched_at": fetched_at,
        "zip_bytes": content,
    }

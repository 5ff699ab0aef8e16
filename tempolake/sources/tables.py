"""Readers for the input tables, each stored as a Parquet file or directory under a common data directory."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tempolake.schema import TABLES

MAX_RULES = 10_000


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema, avoiding a schema inference job over the Parquet footers."""
    return spark.read.schema(TABLES[name]).parquet(table_path(data_dir, name))


def read_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the archives table: one row per ZIP archive download."""
    return read_table(spark, data_dir, "year_archives")


def read_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the bronze table: one row per ingested line, with values as raw strings."""
    return read_table(spark, data_dir, "bronze_readings")


def read_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the silver table: one cleaned row per source file and timestamp."""
    return read_table(spark, data_dir, "silver_readings")


def read_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the station registry: one row per station."""
    return read_table(spark, data_dir, "stations")


def read_rules(spark: SparkSession, data_dir: str, name: str) -> list[Row]:
    """Collect the rows of a configuration table. The size is limited because each row becomes part of a query plan."""
    rules = read_table(spark, data_dir, name).take(MAX_RULES + 1)
    if len(rules) > MAX_RULES:
        raise ValueError(
            f"{name} has more than {MAX_RULES} rows, too many for a configuration table"
        )
    return rules


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame as a local relation, so Spark knows its size and needs no Python worker."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )

"""Read a silver layer that another tool wrote with timezone-aware or nanosecond timestamps."""

from __future__ import annotations

from collections.abc import Collection, Iterator
from contextlib import contextmanager
from urllib.parse import unquote

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, unix_micros

from tempolake.functions.clock import from_micros, utc_to_local
from tempolake.operators.columns import require_columns
from tempolake.sources.files import Location, session_settings
from tempolake.sources.layers import Layer, Partition

_TIME_COLUMN = "timestamp_local"


@contextmanager
def on_local_clock(
    layer: Layer, zone: str, partitions: Collection[Partition] | None = None
) -> Iterator[DataFrame]:
    """Yield the layer's rows with `timestamp_local` as local time in `zone`, regardless of the stored timestamp type.

    Spark can read nanosecond timestamps only as longs with `nanosAsLong` set, so consume the rows inside the block.
    """
    with session_settings(
        layer.spark, {"spark.sql.legacy.parquet.nanosAsLong": "true"}
    ):
        df = layer.read(partitions)
        require_columns(df, [_TIME_COLUMN])
        stored_type = dict(df.dtypes)[_TIME_COLUMN]
        if stored_type == "bigint":
            stored_type = Location(
                layer.spark, unquote(layer.read().inputFiles()[0])
            ).parquet_annotation(_TIME_COLUMN)
        epoch_micros = expr(f"({_TIME_COLUMN} - pmod({_TIME_COLUMN}, 1000)) DIV 1000")
        local_time_by_type = {
            "timestamp_ntz": col(_TIME_COLUMN),
            "timestamp": utc_to_local(unix_micros(_TIME_COLUMN), zone),
            "TIMESTAMP(NANOS,false)": from_micros(epoch_micros),
            "TIMESTAMP(NANOS,true)": utc_to_local(epoch_micros, zone),
        }
        if stored_type not in local_time_by_type:
            raise TypeError(
                f"{layer.path} stores {_TIME_COLUMN} as {dict(df.dtypes)[_TIME_COLUMN]}, which is no timestamp"
            )
        yield df.withColumn(_TIME_COLUMN, local_time_by_type[stored_type])

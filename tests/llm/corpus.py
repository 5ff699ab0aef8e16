"""Helpers for building small test DataFrames for the corpus operators. All generated text is synthetic."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable, Sequence

import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tempolake.sources.tables import create_local_df

# Column names that collide with the operators' internal columns.
CLASHING_COLUMNS = (
    "row",
    "key",
    "id",
    "score",
    "kept",
    "blocks",
    "names",
    "best",
    "n_links",
    "class_id",
    "found",
    "odd.name",
)


def words(count: int, seed: object) -> list[str]:
    rng = random.Random(str(seed))
    return [
        "".join(rng.choices("bdfgklmnoprstuvé", k=rng.randint(3, 7)))
        for _ in range(count)
    ]


def generate_prose(word_count: int, seed: object) -> str:
    """Generate deterministic random text with ten words per sentence."""
    tokens = words(word_count, seed)
    return " ".join(
        " ".join(tokens[start : start + 10]).capitalize() + "."
        for start in range(0, word_count, 10)
    )


def reference_tokenize(text: str | None) -> list[str]:
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def table(
    spark,
    rows: Iterable[Sequence],
    schema: str = "doc_id long, text string",
    parts: int = 3,
) -> DataFrame:
    """Create a DataFrame with `parts` partitions, adding `CLASHING_COLUMNS` to test for name collisions."""
    df = create_local_df(spark, rows, schema)
    return df.select(
        "*", *(lit("mine").alias(name) for name in CLASHING_COLUMNS)
    ).repartition(parts)


def records(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def read_sample_records(samples, table_name: str, scale: str = "sf0.01") -> list[dict]:
    return pq.read_table(samples / scale / f"{table_name}.parquet").to_pylist()


def assert_clashing_columns_kept(df: DataFrame) -> None:
    assert {row[name] for row in records(df) for name in CLASHING_COLUMNS} == {"mine"}

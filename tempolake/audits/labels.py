"""Audit of towns split across multiple gold labels by inconsistent spelling in the source files."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    btrim,
    count_distinct,
    desc,
    first,
    lit,
    pandas_udf,
    regexp_replace,
)

from tempolake.functions.text import normalize_town_name
from tempolake.sources.tables import read_silver


def find_label_variants(silver: DataFrame) -> DataFrame:
    """Return one row per label with its normalized form (`folded`) and the most frequent label sharing that form.

    Normalization strips accents and extra underscores. Spark has no built-in Unicode decomposition,
    so a pandas UDF handles that step, once per label.
    """

    @pandas_udf("string")
    def decompose_unicode(labels: pd.Series) -> pd.Series:
        return labels.str.normalize("NFD")

    label_counts = (
        silver.where("municipio IS NOT NULL")
        .groupBy("municipio", "station_id")
        .count()
        .groupBy(normalize_town_name().alias("label"))
        .agg(
            count_distinct("municipio").alias("spellings"),
            F.sum("count").alias("readings"),
            count_distinct("station_id").alias("stations"),
        )
    )
    without_accents = regexp_replace(decompose_unicode("label"), r"\p{M}", "")
    frequency_window = Window.partitionBy("folded").orderBy(desc("readings"), "label")
    return (
        label_counts.withColumn(
            "folded", btrim(regexp_replace(without_accents, "_+", "_"), lit("_"))
        )
        .withColumn("preferred_label", first("label").over(frequency_window))
        .select(
            "label", "folded", "preferred_label", "spellings", "readings", "stations"
        )
    )


def municipality_label_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every town label with the canonical spelling that its variants should be merged into."""
    return find_label_variants(read_silver(spark, data_dir))

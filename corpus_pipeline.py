"""Five-stage pipeline from raw documents to packed training sequences, with a checkpoint after each stage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from tempolake.llm.decontamination import decontaminate
from tempolake.llm.jaccard_join import drop_near_duplicates
from tempolake.llm.line_dedup import deduplicate_blocks
from tempolake.llm.quality import filter_by_quality
from tempolake.llm.queries import pack_for_training, train_quality_model
from tempolake.llm.tables import read_corpus_table
from tempolake.sources.scratch import IterationCheckpoint


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that pass the base rules and the tree-based model trained on the quality labels."""
    return filter_by_quality(docs, train_quality_model(spark, docs, sf_dir))


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove line blocks already seen in an earlier document, and drop documents left empty."""
    return deduplicate_blocks(docs).withColumn("n_chars", length("text").cast("long"))


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each cluster of near-duplicates."""
    return drop_near_duplicates(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the text overlaps the benchmark."""
    return decontaminate(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack the documents, and return the segments of each training sequence."""
    return pack_for_training(docs)


STAGES = [
    ("quality_rules", filter_quality),
    ("line_dedup", deduplicate_lines),
    ("near_duplicates", deduplicate_documents),
    ("decontamination", remove_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, checkpointing each output as Parquet on shared storage.

    The first stage drops null and empty texts, and duplicate rows are removed by the end of the third. Texts are
    never truncated, and empty input produces empty output. All stages except the last preserve extra columns.
    """
    docs = read_corpus_table(spark, sf_dir, "documents")
    checkpoint = IterationCheckpoint("corpus")
    for _, stage in STAGES:
        docs, _ = checkpoint.advance(stage(spark, docs, sf_dir))
    return docs

"""Queries that run each operator over a full corpus table, given a Spark session and a data directory."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    array_max,
    coalesce,
    col,
    crc32,
    lit,
    sha2,
    size,
    sort_array,
)

from tempolake.llm.boosting import Forest
from tempolake.llm.decontamination import find_contamination
from tempolake.llm.jaccard_join import cluster_near_duplicates
from tempolake.llm.line_dedup import remove_repeated_blocks
from tempolake.llm.packing import pack_documents
from tempolake.llm.pii import pseudonymize_pii
from tempolake.llm.quality import fit_quality_model, score_quality
from tempolake.llm.tables import read_corpus_table
from tempolake.llm.toxicity import fit_toxicity_model, score_toxicity
from tempolake.llm.url_filter import find_abusive_domains, apply_url_rules, url_rules
from tempolake.llm.warc import read_warc, resolve_revisits, write_warc
from tempolake.sources.scratch import materialize, create_scratch_folder

URL_RULES = (
    ("allow", "org/"),
    ("block", "example.org/es/"),
    ("block", "example.org/en/1"),
    ("allow", "com/fr/"),
    ("block", "com/de/"),
)
TOKENIZER_FILE = "word_bpe_49k.json"
END_ID = 2
# Spark config key for the secret used to generate PII surrogates.
PII_SECRET_CONF_KEY = "spark.tempolake.pii.secret"


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC, with revisit records for duplicate payloads, and read back each page's metadata."""
    folder = create_scratch_folder(spark, "warc")
    write_warc(read_corpus_table(spark, data_dir, "pages"), folder.path)
    records = materialize(
        read_warc(spark, folder.path, keep_payloads=False).drop("headers", "payload"),
        "records",
    )
    folder.remove()
    resolved = resolve_revisits(records)
    return resolved.select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "status",
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's benchmark overlap, matched items and longest match length."""
    contamination = find_contamination(
        *(
            read_corpus_table(spark, data_dir, name)
            for name in ("documents", "benchmark")
        )
    )
    item_ids = array_join(sort_array(col("item_ids").cast("array<string>")), ",")
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(item_ids, 256).alias("items_sha256"),
        "contaminated",
        coalesce(array_max("matches.length"), lit(0)).alias("longest_match"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page using `URL_RULES`. If no rule matches, block domains with abusive names."""
    pages = read_corpus_table(spark, data_dir, "pages").select("page_id", "url")
    return apply_url_rules(
        pages, url_rules(spark, URL_RULES), find_abusive_domains(pages)
    ).drop("url")


def pack_for_training(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack documents into 4096-token sequences and return each chunk with a checksum of its token ids."""
    tokenizer_file = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    return pack_documents(docs, tokenizer_file, END_ID, by_word=True).select(
        "doc_id",
        "start",
        "length",
        crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document chunk in the packed sequences."""
    return pack_for_training(read_corpus_table(spark, data_dir, "documents")).drop(
        "ids"
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and edge count (Jaccard threshold 0.8 on five-word shingles)."""
    return cluster_near_duplicates(read_corpus_table(spark, data_dir, "documents"))


def pseudonymized_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text with PII replaced by surrogates."""
    replaced = pseudonymize_pii(
        read_corpus_table(spark, data_dir, "documents"),
        spark.conf.get(PII_SECRET_CONF_KEY, None),
    )
    return replaced.select(
        "doc_id", "text", size("replacements").cast("long").alias("n_replaced")
    )


def _is_held_out() -> Column:
    return crc32(col("doc_id").cast("string")) % 5 == 0


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and toxic sentence count, holding out 20% of the labels from training."""
    docs = read_corpus_table(spark, data_dir, "documents")
    labels = (
        read_corpus_table(spark, data_dir, "labels")
        .filter(~_is_held_out())
        .selectExpr("doc_id", "toxic AS label")
    )
    return score_toxicity(docs, fit_toxicity_model(docs, labels)).select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        (col("score") >= 0.5).cast("int").alias("predicted"),
        size("sentences").alias("n_offending_sentences"),
    )


def train_quality_model(spark: SparkSession, docs: DataFrame, data_dir: str) -> Forest:
    """Fit the quality model on `docs` using the corpus quality labels."""
    labels = read_corpus_table(spark, data_dir, "labels")
    return fit_quality_model(docs, labels.selectExpr("doc_id", "quality AS label"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's statistics and whether it passes the base rules and the quality model."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return score_quality(docs, train_quality_model(spark, docs, data_dir))


def line_deduplicated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text after removing blocks of lines that appear in an earlier document."""
    deduplicated = remove_repeated_blocks(
        read_corpus_table(spark, data_dir, "documents")
    )
    return deduplicated.select("doc_id", "text", "n_removed_lines")

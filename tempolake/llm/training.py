"""Size-limited sampling of labelled documents for classifier training."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, shiftrightunsigned, xxhash64

from tempolake.operators.joins import with_join_hint
from tempolake.sources.scratch import IntermediateTables


def sample_labelled_documents(
    docs: DataFrame, labels: DataFrame, max_documents: int, scratch: IntermediateTables
) -> DataFrame:
    """Return `draw, label, text` for up to `max_documents` labelled ids with the smallest id hash (`draw`).

    `labels` has `doc_id` and a `label` of 0 or 1. Other values and null ids are ignored, and multiple labels
    for one id are averaged. Duplicate ids in `docs` produce multiple rows with the same `draw`.
    """
    valid_labels = labels.filter("doc_id IS NOT NULL AND label IN (0, 1)")
    mean_labels, count = scratch.store_and_count(
        valid_labels.groupBy("doc_id").agg(avg("label").alias("label"))
    )
    hashed = mean_labels.withColumn("draw", shiftrightunsigned(xxhash64("doc_id"), 1))
    # Prefilter by hash so that only rows likely to be in the sample are sorted.
    candidates = hashed.filter(
        col("draw") / 2.0**63 <= (1.1 * max_documents + 100) / max(count, 1)
    )
    sampled_labels = with_join_hint(
        *scratch.store_and_count(candidates.orderBy("draw").limit(max_documents))
    )
    return docs.select("doc_id", "text").join(sampled_labels, "doc_id").drop("doc_id")

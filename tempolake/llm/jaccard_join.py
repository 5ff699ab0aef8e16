"""Jaccard similarity self-join of documents on word n-grams, using MinHash LSH.

1. Hash each band of each text's signature. Only these hashes are shuffled to find bucket collisions.
2. Partition the distinct texts that share buckets into blocks of bounded size, co-locating similar texts.
3. Replicate each text to the tiles (pairs of blocks) where it shares a bucket with another text. Each candidate
   pair is compared in exactly one tile, regardless of how many bands it shares or how many duplicates it has.
4. Verify each tile's pairs on the full n-gram sets with a matrix product. Candidate pairs are never materialized as rows.

For a group that spans multiple blocks, first find its core: the texts within half the threshold distance of the
group's consensus n-gram set. Jaccard distance satisfies the triangle inequality, so all core texts are linked
(meet the similarity threshold) and can be counted without pairwise comparison.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    explode,
    expr,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    octet_length,
    size,
    struct,
    xxhash64,
)
from pyspark.sql.group import GroupedData

from tempolake.llm.grams import band_hashes, compute_consensus, jaccard_matrix
from tempolake.llm.rows import nest_columns, map_texts, text_key, unnest_columns
from tempolake.operators.graph import connected_components
from tempolake.operators.joins import (
    with_join_hint,
    salt_large_groups,
    materialize_join_side,
)
from tempolake.sources.scratch import (
    IntermediateTables,
    materialize,
    materialize_and_count,
)


@dataclass(frozen=True)
class SimilarityConfig:
    """Texts are linked if their similarity is at least `threshold`. `recall` is the target recall at that threshold.

    Blocks are limited to roughly `block_texts` texts or `block_bytes` bytes, whichever is reached first.
    """

    gram_words: int = 5
    threshold: float = 0.8
    recall: float = 0.9999
    max_hashes: int = 192
    block_texts: int = 1000
    block_bytes: int = 2 << 20

    def banding(self) -> tuple[int, int]:
        """Return `(bands, rows)` that meet the target recall, maximizing rows per band to minimize false positives."""
        for rows in range(self.max_hashes, 0, -1):
            for bands in range(1, self.max_hashes // rows + 1):
                if 1 - (1 - self.threshold**rows) ** bands >= self.recall:
                    return bands, rows
        raise ValueError(
            f"{self.max_hashes} hashes can't reach a recall of {self.recall} at {self.threshold}"
        )


def _verify_candidate_pairs(
    tile: pa.Table, similarity: SimilarityConfig
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row indices and similarities of a tile's linked pairs. Two-block tiles only compare across blocks."""
    left, right = (
        np.flatnonzero(pc.equal(tile["block"], tile[side]).to_numpy())
        for side in ("low", "high")
    )
    jaccard = jaccard_matrix(
        tile["text"].combine_chunks(), similarity.gram_words, left, right
    )
    is_linked = jaccard >= similarity.threshold
    left_idx, right_idx = np.nonzero(
        np.triu(is_linked, 1) if tile["low"][0] == tile["high"][0] else is_linked
    )
    return left[left_idx], right[right_idx], jaccard[left_idx, right_idx]


def _connected_components(count: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Label each row of a tile with the smallest row index in its connected component."""
    labels = np.arange(count)
    while (labels[src] != labels[dst]).any():
        np.minimum.at(
            labels,
            np.maximum(labels[src], labels[dst]),
            np.minimum(labels[src], labels[dst]),
        )
        while (labels != labels[labels]).any():
            labels = labels[labels]
    return labels


def _summarize_tile(tile: pa.Table, similarity: SimilarityConfig) -> pa.Table:
    """For each linked text, return its number of linked documents in this tile and an edge to its component root."""
    tile = tile.sort_by("key")
    src, dst, _ = _verify_candidate_pairs(tile, similarity)
    copies = tile["copies"].to_numpy()
    link_counts = np.bincount(
        np.r_[src, dst], copies[np.r_[dst, src]], len(tile)
    ).astype(np.int64)
    linked_idx = np.flatnonzero(link_counts)
    roots = _connected_components(len(tile), src, dst)[linked_idx]
    return pa.table(
        {
            "key": tile["key"].take(linked_idx),
            "hub": tile["key"].take(roots),
            "links": link_counts[linked_idx],
        }
    )


def _find_tile_pairs(tile: pa.Table, similarity: SimilarityConfig) -> pa.Table:
    tile = tile.sort_by("first_id")
    src, dst, jaccard = _verify_candidate_pairs(tile, similarity)
    min_ids, max_ids = (
        tile["first_id"].take(op(src, dst)) for op in (np.minimum, np.maximum)
    )
    return pa.table({"doc_id": min_ids, "other_id": max_ids, "jaccard": jaccard})


def _find_block_core(block: pa.Table, similarity: SimilarityConfig) -> pa.Table:
    """Find a block's core texts. Blocks of the same near-duplicate group share a consensus, and thus a `core` id."""
    fingerprint, jaccard = compute_consensus(
        block["text"].combine_chunks(), similarity.gram_words
    )
    core_keys = block["key"].filter(jaccard > (1 + similarity.threshold) / 2)
    return pa.table(
        {"key": core_keys, "core": np.full(len(core_keys), fingerprint, np.int64)}
    )


def _compute_sketches(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    bands, rows = similarity.banding()
    sketch_fn = partial(
        band_hashes, gram_words=similarity.gram_words, bands=bands, rows=rows
    )
    buckets = map_texts(sketch_fn, "array<long>").alias("buckets")
    sketches = docs.select(
        col("doc_id").cast("long"),
        text_key(),
        octet_length("text").alias("size"),
        buckets,
    )
    return sketches.withColumn("worded", size("buckets") > 0)


def _aggregate_distinct_texts(sketches: DataFrame) -> DataFrame:
    """Return each text's row count (`copies`), minimum id (`first_id`), and whether that row has duplicates (`is_repeated`)."""
    first_doc = F.min(struct(isnull("doc_id"), "doc_id", "count"))
    return (
        sketches.filter("worded")
        .groupBy("key", "doc_id")
        .count()
        .groupBy("key")
        .agg(
            F.sum("count").alias("copies"),
            first_doc.doc_id.alias("first_id"),
            (first_doc["count"] > 1).alias("is_repeated"),
        )
    )


def _select_representative_rows(
    rows: DataFrame, representatives: DataFrame
) -> DataFrame:
    """Select one row per `key, first_id`. Including the id in the join key avoids skew from heavily duplicated texts."""
    join_keys = representatives.selectExpr("key AS first_key", "first_id")
    return rows.join(
        join_keys, expr("key = first_key AND doc_id <=> first_id"), "semi"
    ).dropDuplicates(["key"])


def _find_candidates(
    docs: DataFrame, sketches: DataFrame, work: IntermediateTables
) -> DataFrame:
    """Return texts that share an LSH bucket with another text, as `key, text, size, first_id, copies, buckets, home`."""
    rank = xxhash64("key", lit("rank"))
    bucket_members = sketches.select(
        "key", "doc_id", "size", explode("buckets").alias("bucket")
    )
    bucket_ranks = bucket_members.groupBy("bucket").agg(
        F.min(rank).alias("least"), F.max(rank).alias("most")
    )
    candidates, count = work.store_and_count(
        bucket_members.join(
            with_join_hint(
                *work.store_and_count(bucket_ranks.filter("least < most").drop("most"))
            ),
            "bucket",
        )
        .groupBy("key", "size")
        .agg(
            F.min("doc_id").alias("first_id"),
            expr("count(*) DIV size(collect_set(bucket)) AS copies"),
            collect_set("bucket").alias("buckets"),
            F.min("least").alias("mate"),
        )
    )

    # `home` is the blocking key, found by following the lowest-ranked bucket neighbor (`mate`) for two hops.
    # It only reduces the number of tiles; any assignment would find all candidate pairs.
    blocking_keys = candidates.groupBy(rank.alias("rank")).agg(
        F.min("mate").alias("home")
    )
    keyed_candidates = candidates.join(
        with_join_hint(blocking_keys, count), col("mate") == col("rank")
    )
    texts = _select_representative_rows(
        docs.select(text_key(), "doc_id", "text"), with_join_hint(candidates, count)
    )
    return work.store(
        texts.join(keyed_candidates.hint("merge"), "key").drop("doc_id", "mate", "rank")
    )


def _assign_blocks(candidates: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    min_weight = math.ceil(similarity.block_bytes / similarity.block_texts)
    weight = least(greatest("size", lit(min_weight)), lit(similarity.block_bytes))
    return salt_large_groups(candidates, "home", "key", weight, similarity.block_bytes)


def _assign_cores(
    candidates: DataFrame, similarity: SimilarityConfig, work: IntermediateTables
) -> DataFrame:
    """Give each core its own blocking key (`home`) and flag its texts as `in_core`."""
    large_groups = (
        _assign_blocks(candidates, similarity)
        .filter("parts > 1")
        .select("home", "part", "key", "text")
    )
    cores = large_groups.groupBy("home", "part").applyInArrow(
        lambda block: _find_block_core(block, similarity), "key binary, core long"
    )
    with_cores = candidates.join(
        with_join_hint(*work.store_and_count(cores)), "key", "left"
    )
    return with_cores.withColumns(
        {"home": coalesce("core", "home"), "in_core": isnotnull("core")}
    ).drop("core")


def _tiles(
    candidates: DataFrame, similarity: SimilarityConfig, work: IntermediateTables
) -> GroupedData:
    """Group texts into tiles, pairing each with all blocks of every `home` it shares a bucket with, except its own core."""
    block_assignments = work.store(_assign_blocks(candidates.drop("text"), similarity))
    bucket_members = block_assignments.withColumn("bucket", explode("buckets")).drop(
        "buckets"
    )
    bucket_groups = bucket_members.selectExpr(
        "bucket", "home AS other_home", "parts AS other_parts"
    ).distinct()
    block = xxhash64("home", "part")
    other_block = xxhash64("other_home", "other_part")
    return (
        bucket_members.join(
            with_join_hint(*work.store_and_count(bucket_groups)), "bucket"
        )
        .filter("NOT (in_core AND home = other_home)")
        .drop("bucket")
        .distinct()
        .join(candidates.select("key", "text").hint("merge"), "key")
        .withColumn("other_part", expr("explode(sequence(0, other_parts - 1))"))
        .withColumns(
            {
                "block": block,
                "low": least(block, other_block),
                "high": greatest(block, other_block),
            }
        )
        .select("key", "text", "first_id", "copies", "block", "low", "high")
        .groupBy("low", "high")
    )


def _summarize_links(
    candidates: DataFrame, similarity: SimilarityConfig, work: IntermediateTables
) -> DataFrame:
    """Apply `_summarize_tile` to every tile and union the results with summaries of the links implied by each core."""
    candidates = _assign_cores(candidates, similarity, work)
    tile_links = _tiles(candidates, similarity, work).applyInArrow(
        lambda tile: _summarize_tile(tile, similarity),
        "key binary, hub binary, links long",
    )
    core_texts = candidates.filter("in_core")
    cores = core_texts.groupBy("home").agg(
        F.min("key").alias("hub"), F.sum("copies").alias("documents")
    )
    core_links = core_texts.join(
        with_join_hint(*work.store_and_count(cores)), "home"
    ).selectExpr("key", "hub", "documents - copies")
    return work.store(tile_links.union(core_links))


def _cluster_texts(
    docs: DataFrame,
    sketches: DataFrame,
    similarity: SimilarityConfig,
    work: IntermediateTables,
) -> DataFrame:
    """Return the linked rows of `_aggregate_distinct_texts` with `n_links`, `class_id` and a representative flag, `is_first`."""
    summaries = _summarize_links(
        _find_candidates(docs, sketches, work), similarity, work
    )
    components = connected_components(
        summaries.selectExpr("key AS a", "hub AS b")
    ).toDF("key", "component")
    linked_texts = work.store(
        _aggregate_distinct_texts(sketches)
        .join(
            summaries.groupBy("key").agg(F.sum("links").alias("links")).hint("merge"),
            "key",
            "left",
        )
        .join(components.hint("merge"), "key", "left")
        .withColumn("n_links", expr("copies - 1 + coalesce(links, 0)"))
        .filter("n_links > 0")
        .selectExpr(
            "key",
            "first_id",
            "is_repeated",
            "n_links",
            "coalesce(component, key) AS component",
        )
    )
    first_text = F.min(struct(isnull("first_id"), "first_id", "key")).alias("first")
    labeled = linked_texts.join(
        with_join_hint(
            *work.store_and_count(linked_texts.groupBy("component").agg(first_text))
        ),
        "component",
    )
    return labeled.selectExpr(
        "*", "first.first_id AS class_id", "key = first.key AS is_first"
    ).drop("component", "first")


def cluster_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Cluster near-duplicate documents, returning `doc_id, class_id, n_links` for each `doc_id, text` row.

    `n_links` counts the other rows at or above the similarity threshold, and `class_id` is the minimum id in the
    row's connected component. Null texts and texts without words have no links and use their own id as `class_id`.
    Texts are never truncated. All rows are counted, including duplicates and rows with a null id. Empty input
    produces empty output, and other columns are ignored.
    """
    sketches = materialize(_compute_sketches(docs, similarity), "sketches")
    with IntermediateTables(docs.sparkSession, "jaccard") as work:
        clusters = materialize_join_side(
            _cluster_texts(docs, sketches, similarity, work), "classes"
        )
    return sketches.join(clusters, "key", "left").selectExpr(
        "doc_id",
        "coalesce(class_id, doc_id) AS class_id",
        "coalesce(n_links, 0) AS n_links",
    )


def find_similar_pairs(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return all linked pairs of distinct texts as `doc_id, other_id, jaccard`, identifying each text by its minimum id.

    Large near-duplicate groups produce a quadratic number of pairs; `cluster_near_duplicates` only counts them.
    """
    with IntermediateTables(docs.sparkSession, "jaccard") as work:
        candidates = _find_candidates(
            docs, work.store(_compute_sketches(docs, similarity)), work
        )
        pairs = _tiles(
            candidates.withColumn("in_core", lit(False)), similarity, work
        ).applyInArrow(
            lambda tile: _find_tile_pairs(tile, similarity),
            "doc_id long, other_id long, jaccard double",
        )
        return materialize(pairs, "pairs")


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep one row with the minimum id from each `cluster_near_duplicates` cluster, preserving all columns."""
    with IntermediateTables(docs.sparkSession, "jaccard") as work:
        sketches = work.store(_compute_sketches(docs, similarity))
        clusters, count = materialize_and_count(
            _cluster_texts(docs, sketches, similarity, work), "classes"
        )
    rows = nest_columns(docs, "doc_id", text_key())
    keep_condition = (
        "n_links IS NULL OR is_first AND doc_id <=> first_id AND NOT is_repeated"
    )
    unique_rows = rows.join(with_join_hint(clusters, count), "key", "left").filter(
        keep_condition
    )
    deduped_rows = _select_representative_rows(
        rows,
        materialize_join_side(
            clusters.filter("is_first AND is_repeated"), "repeated-rows"
        ),
    )
    return unnest_columns(unique_rows).union(unnest_columns(deduped_rows))

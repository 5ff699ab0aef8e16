import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tempolake.llm import jaccard_join, queries
from tempolake.llm.grams import band_hashes
from tempolake.llm.jaccard_join import (
    SimilarityConfig,
    drop_near_duplicates,
    cluster_near_duplicates,
    find_similar_pairs,
)
from tests.comparing import assert_same_rows
from tests.llm.corpus import (
    assert_clashing_columns_kept,
    reference_tokenize,
    generate_prose,
    records,
    read_sample_records,
    table,
    words,
)


def compute_exact_links(docs):
    shingles, inverted_index = {}, defaultdict(list)
    for doc_id, text in sorted(docs):
        tokens = reference_tokenize(text)
        shingles[doc_id] = {
            tuple(tokens[start : start + 5])
            for start in range(max(len(tokens) - 4, bool(tokens)))
        }
        for shingle in shingles[doc_id]:
            inverted_index[shingle].append(doc_id)
    overlaps = Counter(
        pair for doc_ids in inverted_index.values() for pair in combinations(doc_ids, 2)
    )
    similarities = (
        (a, b, overlap / (len(shingles[a]) + len(shingles[b]) - overlap))
        for (a, b), overlap in overlaps.items()
    )
    return [link for link in similarities if link[2] >= 0.8]


def compute_exact_clusters(docs):
    clusters = {doc_id: {doc_id} for doc_id, _ in docs}
    degree = Counter()
    for a, b, _ in compute_exact_links(docs):
        degree.update((a, b))
        merged = clusters[a] | clusters[b]
        clusters.update(dict.fromkeys(merged, merged))
    return [(doc_id, min(clusters[doc_id]), degree[doc_id]) for doc_id, _ in docs]


@pytest.fixture(scope="module")
def crowd():
    """Return many near-duplicates on both sides of the threshold, plus a transitive chain with dissimilar endpoints."""
    rng = random.Random(6)
    base_words = words(120, "base")
    chain_words = words(400, "chain")
    texts = [" ".join(chain_words[8 * step : 8 * step + 100]) for step in range(30)]
    for i in range(90):
        variant = list(base_words)
        for position in rng.sample(range(120), rng.randint(1, 3)):
            variant[position] = f"new{i}"
        texts.append(" ".join(variant))
    return list(zip(rng.sample(range(1000), len(texts)), texts, strict=True))


def test_band_collision_rate_meets_target_recall():
    bands, rows = SimilarityConfig().banding()
    assert 1 - (1 - 0.8**rows) ** bands >= 0.9999 > 1 - (1 - 0.8**rows) ** (bands - 1)
    docs = [words(104, seed) for seed in range(2000)]
    full, truncated = (
        band_hashes(
            pa.array([" ".join(tokens[:end]) for tokens in docs]), 5, bands, rows
        )
        for end in (104, 84)
    )
    collisions = np.array(full.to_pylist()) == np.array(truncated.to_pylist())
    assert collisions.mean() == pytest.approx(0.8**rows, rel=0.03)
    assert collisions.any(axis=1).mean() >= 0.999
    with pytest.raises(ValueError, match="recall"):
        SimilarityConfig(max_hashes=2).banding()


def test_tiled_join_returns_each_similar_pair_exactly_once(spark, crowd):
    assert_same_rows(
        find_similar_pairs(table(spark, crowd), SimilarityConfig(block_texts=12)),
        compute_exact_links(crowd),
    )


def test_clusters_are_transitive_and_link_counts_include_exact_duplicates(spark, crowd):
    docs = crowd + [(2000 + i, crowd[40][1]) for i in range(60)]
    assert_same_rows(
        cluster_near_duplicates(table(spark, docs), SimilarityConfig(block_texts=25)),
        compute_exact_clusters(docs),
    )


def test_dense_cluster_is_counted_without_all_pairs_comparison(spark, monkeypatch):
    base_words, n_docs = words(150, "template"), 6000
    docs = [
        (i, " ".join([*base_words[: i % 150], f"new{i}", *base_words[i % 150 + 1 :]]))
        for i in range(n_docs)
    ]
    original_tiles = jaccard_join._tiles
    tile_row_counts = []

    def spy_on_tiles(*args):
        grouped = original_tiles(*args)
        tile_row_counts.extend(tile["count"] for tile in grouped.count().collect())
        return grouped

    monkeypatch.setattr(jaccard_join, "_tiles", spy_on_tiles)
    clusters_df = cluster_near_duplicates(
        table(spark, docs), SimilarityConfig(block_texts=100)
    )
    assert_same_rows(clusters_df, [(i, 0, n_docs - 1) for i in range(n_docs)])
    assert sum(tile_row_counts) < 2 * n_docs


def test_edge_case_rows_and_threshold_boundary(spark):
    long_text = generate_prose(200_000, 1)
    at_threshold = words(19, "edge")
    below_threshold = words(18, "under")
    docs = [
        (1, None),
        (2, ""),
        (3, ""),
        (4, "?!"),
        (5, "Two words"),
        (6, "TWO, words."),
        (7, "two words more"),
    ]
    docs += [
        (8, long_text),
        (9, f"{long_text} end"),
        (10, " ".join(at_threshold)),
        (11, " ".join(at_threshold[:16])),
        (12, " ".join(below_threshold)),
    ]
    docs += [
        (13, " ".join(below_threshold[:15])),
        (14, "said twice"),
        (14, "said twice"),
        (None, "said twice"),
        (14, "other"),
    ]
    expected = [
        (1, 0),
        (2, 0),
        (3, 0),
        (4, 0),
        (5, 1),
        (5, 1),
        (7, 0),
        (8, 1),
        (8, 1),
        (10, 1),
        (10, 1),
        (12, 0),
    ]
    expected += [(13, 0), (14, 2), (14, 2), (14, 2), (14, 0)]
    docs_df = table(spark, docs)
    assert_same_rows(
        cluster_near_duplicates(docs_df),
        [(doc[0], *cluster) for doc, cluster in zip(docs, expected, strict=True)],
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert sorted(row["doc_id"] for row in records(deduplicated_df)) == [
        1,
        2,
        3,
        4,
        5,
        7,
        8,
        10,
        12,
        13,
        14,
        14,
    ]
    assert_clashing_columns_kept(deduplicated_df)


def test_empty_input_returns_no_clusters(spark):
    assert records(cluster_near_duplicates(table(spark, []))) == []


def test_query_matches_brute_force(spark, samples):
    docs = [
        (row["doc_id"], row["text"].lower())
        for row in read_sample_records(samples, "documents")
    ]
    assert_same_rows(
        queries.near_duplicates(spark, str(samples / "sf0.01")),
        compute_exact_clusters(docs),
    )

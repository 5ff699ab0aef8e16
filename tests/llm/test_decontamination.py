import hashlib
import random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tempolake.llm import queries
from tempolake.llm.decontamination import (
    ContaminationConfig,
    decontaminate,
    find_contamination,
    find_longest_matches,
)
from tempolake.llm.suffix_array import SuffixArray
from tests.comparing import assert_same_rows, plan_of
from tests.llm.corpus import (
    assert_clashing_columns_kept,
    reference_tokenize,
    generate_prose,
    records,
    read_sample_records,
    table,
    words,
)

ITEMS_SCHEMA = "item_id long, text string"


def find_overlaps_brute_force(docs, items, window_words=13):
    ngram_index = {}
    for item_id, text in items:
        tokens = reference_tokenize(text)
        for start in range(max(len(tokens) - window_words, 0) + bool(tokens)):
            ngram_index.setdefault(
                tuple(tokens[start : start + window_words]), set()
            ).add(item_id)
    ngram_sizes = set(map(len, ngram_index))
    for doc_id, text in docs:
        tokens = reference_tokenize(text)
        covered = set()
        matched_ids = set()
        for size in ngram_sizes:
            for start in range(len(tokens) - size + 1):
                if item_ids := ngram_index.get(tuple(tokens[start : start + size])):
                    covered.update(range(start, start + size))
                    matched_ids |= item_ids
        yield doc_id, len(tokens), len(covered), bool(covered) and 20 * len(
            covered
        ) >= len(tokens), sorted(matched_ids - {None})


def generate_repetitive_texts(count, rng):
    return [
        (i, " ".join(rng.choices(["a", "B,", "é"], k=rng.randrange(30))))
        for i in range(count)
    ]


@given(st.lists(st.integers(0, 2), min_size=3, max_size=60))
def test_suffixes_are_sorted(symbols):
    symbols = [*symbols, 3]
    assert SuffixArray(np.array(symbols)).order.tolist() == sorted(
        range(len(symbols)), key=lambda start: symbols[start:]
    )


@pytest.mark.parametrize("block_bytes", [250, 1 << 20])
def test_repetitive_texts_match_brute_force_across_shards_and_blocks(
    spark, block_bytes
):
    rng = random.Random(2)
    docs = generate_repetitive_texts(120, rng)
    items = [*generate_repetitive_texts(12, rng), (50, "é é é")]
    config = ContaminationConfig(
        window_words=7, shard_bytes=300, benchmark_block_bytes=block_bytes
    )
    result_df = find_contamination(
        table(spark, docs), table(spark, items, ITEMS_SCHEMA), config
    )
    assert_same_rows(
        result_df.drop("matches"), find_overlaps_brute_force(docs, items, 7)
    )
    for row in records(result_df):
        for start, length, item_id, item_start in map(dict.values, row["matches"]):
            item_span = reference_tokenize(dict(items)[item_id])[
                item_start : item_start + length
            ]
            assert (
                len(item_span) == length
                and reference_tokenize(docs[row["doc_id"]][1])[start : start + length]
                == item_span
            )


def test_finds_longest_match_per_item_across_shards(spark):
    rng = random.Random(3)
    docs = generate_repetitive_texts(40, rng)
    items = [*generate_repetitive_texts(10, rng), (50, "unknown")]
    expected = []
    for item_id, text in items:
        item_tokens = reference_tokenize(text)
        candidates = [
            (-length, item_start, doc_id, doc_start)
            for doc_id, doc_tokens in (
                (doc_id, reference_tokenize(text)) for doc_id, text in docs
            )
            for item_start in range(len(item_tokens))
            for doc_start in range(len(doc_tokens))
            if (
                length := [
                    *map(str.__eq__, item_tokens[item_start:], doc_tokens[doc_start:]),
                    False,
                ].index(False)
            )
        ]
        expected += [
            (item_id, -neg_length, *location)
            for neg_length, *location in sorted(candidates)[:1]
        ]
    config = ContaminationConfig(window_words=3, shard_bytes=200)
    assert_same_rows(
        find_longest_matches(
            table(spark, docs), table(spark, items, ITEMS_SCHEMA), config
        ),
        expected,
    )


def test_edge_case_rows_and_threshold_boundary(spark):
    item = " ".join(words(13, "item"))
    items = [
        (1, item),
        (1, item),
        (2, None),
        (3, " ?! "),
        (None, "Only Three_words"),
        (4, generate_prose(3000, "long")),
    ]
    docs = [
        (1, f"{item} {generate_prose(247, 1)}"),
        (2, f"{item} {generate_prose(248, 1)}"),
        (3, None),
        (4, ""),
        (None, item),
    ]
    docs += [(5, "only-three WORDS")] * 2 + [
        (6, generate_prose(300_000, 2) + generate_prose(3000, "long"))
    ]
    docs_df = table(spark, docs)
    benchmark_df = table(spark, items, ITEMS_SCHEMA)
    assert_same_rows(
        find_contamination(docs_df, benchmark_df).drop("matches"),
        find_overlaps_brute_force(docs, items),
    )
    clean_df = decontaminate(docs_df, benchmark_df)
    assert clean_df.columns == docs_df.columns
    assert sorted(row["doc_id"] for row in records(clean_df)) == [2, 3, 4, 6]
    assert_clashing_columns_kept(clean_df)


def test_empty_tables(spark):
    docs_df = table(spark, [(1, "some words")])
    items_df = table(spark, [(1, "some")], ITEMS_SCHEMA)
    assert records(find_contamination(table(spark, []), items_df)) == []
    assert_same_rows(
        find_contamination(docs_df, table(spark, [], ITEMS_SCHEMA)),
        [(1, 2, 0, False, [], [])],
    )
    assert records(find_longest_matches(docs_df, table(spark, [], ITEMS_SCHEMA))) == []


def test_query_matches_brute_force_without_shuffle(spark, samples):
    docs = [
        (row["doc_id"], row["text"])
        for row in read_sample_records(samples, "documents")
    ]
    items = [tuple(row.values()) for row in read_sample_records(samples, "benchmark")]
    result_df = queries.benchmark_contamination(spark, str(samples / "sf0.01"))
    assert (
        "Exchange" not in plan_of(result_df)
        and plan_of(result_df).count("ArrowEvalPython") == 1
    )
    assert_same_rows(
        result_df.drop("longest_match"),
        [
            (
                *counts,
                len(item_ids),
                hashlib.sha256(
                    ",".join(sorted(map(str, item_ids))).encode()
                ).hexdigest(),
                contaminated,
            )
            for *counts, contaminated, item_ids in find_overlaps_brute_force(
                docs, items
            )
        ],
    )

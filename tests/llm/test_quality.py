import random
import re
from collections import Counter

import numpy as np

from tempolake.llm import queries
from tempolake.llm.boosting import fit_forest
from tempolake.llm.quality import fit_quality_model, score_quality, filter_by_quality
from tempolake.llm.tables import read_corpus_table
from tempolake.llm.training import sample_labelled_documents
from tempolake.sources.scratch import IntermediateTables
from tests.comparing import assert_same_rows, plan_of
from tests.llm.corpus import (
    assert_clashing_columns_kept,
    generate_prose,
    records,
    read_sample_records,
    table,
)

LABELS_SCHEMA = "doc_id long, label int"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def compute_reference_counts(doc_id, text):
    words = re.findall(WORD_PATTERN, text or "")
    lines = [line for line in (text or "").split("\n") if re.search(WORD_PATTERN, line)]
    trigrams = list(zip(words, words[1:], words[2:], strict=False))
    trigram_counts = Counter(trigrams)
    n_repeated_words = len(
        {
            i + offset
            for i, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for offset in range(3)
        }
    )
    counts = (
        len(words),
        len("".join(words)),
        len(re.findall("[#*$%&|<>]", text or "")),
        len(lines) - len(set(lines)),
    )
    return (
        doc_id,
        *counts,
        n_repeated_words,
        len(words) < 50 or 100 * n_repeated_words > 50 * len(words),
    )


def test_forest_fits_data_and_enforces_monotonic_constraints():
    rng = np.random.default_rng(1)
    features = rng.random((4000, 3))
    labels = (
        np.sin(12 * features[:, 0])
        + features[:, 0]
        - 2 * features[:, 1]
        + np.sin(9 * features[:, 2])
        > 0
    ) * 1.0
    unconstrained, constrained = (
        fit_forest(features[:3000], labels[:3000], np.array(signs))
        for signs in ([0, 0, 0], [1, -1, 0])
    )
    assert (
        np.mean((unconstrained.predict(features[3000:]) >= 0.5) == labels[3000:]) > 0.9
    )

    def compute_score_deltas(forest, feature_index):
        grid = np.repeat(features[:100], 50, axis=0)
        grid[:, feature_index] = np.tile(np.linspace(0, 1, 50), 100)
        return np.diff(forest.predict(grid).reshape(100, 50))

    assert compute_score_deltas(unconstrained, 0).min() < -0.1
    assert (
        compute_score_deltas(constrained, 0).min()
        >= 0
        < compute_score_deltas(constrained, 0).max()
    )
    assert (
        compute_score_deltas(constrained, 1).max()
        <= 0
        > compute_score_deltas(constrained, 1).min()
    )


def test_edge_case_text_counts_match_python_reference(spark):
    rng = random.Random(2)
    fragments = [*"ab é😀#<\t\r\n\n\v\f\x00\x1c\xa0", " a b "]
    docs = [
        (doc_id, "".join(rng.choices(fragments, k=rng.randrange(200))))
        for doc_id in range(300)
    ]
    half_repeated = "x " * 25 + generate_prose(25, 1)
    docs += [
        (-1, None),
        (-2, ""),
        (None, half_repeated),
        (-3, f"x {half_repeated}"),
        (-4, generate_prose(49, 2)),
        (-5, generate_prose(400_000, 3)),
    ] * 2
    docs_df = table(spark, docs)
    model = fit_quality_model(docs_df, table(spark, [], LABELS_SCHEMA))
    expected = [compute_reference_counts(*doc) for doc in docs]
    assert_same_rows(
        score_quality(docs_df, model), [(*row, not row[-1], 0.5) for row in expected]
    )
    filtered_df = filter_by_quality(docs_df, model)
    assert (
        filtered_df.columns == docs_df.columns
        and plan_of(filtered_df).count("ArrowEvalPython") == 1
    )
    assert_same_rows(
        filtered_df.select("doc_id"), [row[:1] for row in expected if not row[-1]]
    )
    assert_clashing_columns_kept(filtered_df)


def test_empty_input_returns_no_scores(spark):
    model = fit_quality_model(table(spark, []), table(spark, [(1, 1)], LABELS_SCHEMA))
    assert records(score_quality(table(spark, []), model)) == []


def test_sample_respects_size_limit_and_ignores_invalid_labels(spark):
    docs_df = table(spark, [(doc_id, str(doc_id)) for doc_id in range(2000)])
    with IntermediateTables(spark, "test") as intermediates:
        dirty_labels_df = table(
            spark,
            [(1, 1), (1, 0), (2, None), (None, 1), (3, 7), (4, 1), (4, 1)],
            LABELS_SCHEMA,
        )
        assert_same_rows(
            sample_labelled_documents(
                docs_df, dirty_labels_df, 10, intermediates
            ).select("text", "label"),
            [("1", 0.5), ("4", 1.0)],
        )
        assert (
            sample_labelled_documents(
                docs_df, docs_df.selectExpr("doc_id", "1 AS label"), 300, intermediates
            ).count()
            == 300
        )


def test_predicts_held_out_labels(spark, samples):
    docs_df, labels_df = (
        read_corpus_table(spark, str(samples / "sf0.1"), name)
        for name in ("documents", "labels")
    )
    model = fit_quality_model(
        docs_df,
        labels_df.filter("doc_id % 3 > 0").selectExpr("doc_id", "quality AS label"),
    )
    held_out = records(
        score_quality(docs_df, model).join(labels_df.filter("doc_id % 3 = 0"), "doc_id")
    )
    accuracy = np.mean([(row["score"] >= 0.5) == row["quality"] for row in held_out])
    assert accuracy > 0.94 > np.mean([row["quality"] for row in held_out]) + 0.05


def test_query_counts_match_reference_for_every_document(spark, samples):
    verdicts_df = queries.quality_verdicts(spark, str(samples / "sf0.01"))
    expected = [
        compute_reference_counts(row["doc_id"], row["text"])
        for row in read_sample_records(samples, "documents")
    ]
    assert_same_rows(verdicts_df.drop("kept", "score"), expected)
    outcomes = {(row["base_failed"], row["kept"]) for row in records(verdicts_df)}
    assert outcomes == {(True, False), (False, False), (False, True)}

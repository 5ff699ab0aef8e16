import random
import shutil
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tempolake.llm import queries
from tempolake.llm.toxicity import TrainingConfig, fit_toxicity_model, score_toxicity
from tests.comparing import assert_same_rows, collect_rows
from tests.llm.corpus import generate_prose, records, read_sample_records, table, words

LABELS_SCHEMA = "doc_id long, label int"
# Made-up words that stand in for insults.
INSULTS = ("grobnik", "zwäxel", "snarfle")


@pytest.fixture(scope="module")
def training_tables(spark):
    """Return documents and labels with 4% label noise. 20% contain an insult, usually along with a benign topic word."""
    rng = random.Random(1)
    vocabulary = words(400, "vocabulary")
    docs = []
    labels = []
    for doc_id in range(1200):
        sentences = [
            " ".join(rng.choices(vocabulary, k=8)) for _ in range(rng.randint(2, 20))
        ]
        if is_toxic := doc_id % 5 == 0:
            sentences[0] += f" {rng.choice(INSULTS)}"
        if rng.random() < (0.8 if is_toxic else 0.1):
            sentences[1] += " football"
        docs.append((doc_id, ". ".join(rng.sample(sentences, len(sentences)))))
        labels.append((doc_id, int(is_toxic != (rng.random() < 0.04))))
    edge_case_docs = [(-1, None), (None, "grobnik"), docs[0]]
    edge_case_labels = [(-1, 1), (1, None), (None, 1), (5000, 1)]
    return table(spark, docs + edge_case_docs), table(
        spark, labels + edge_case_labels, LABELS_SCHEMA
    )


@pytest.fixture(scope="module")
def model(training_tables):
    return fit_toxicity_model(*training_tables)


def test_learns_sentence_toxicity_from_document_labels(spark, model):
    text = "Ça va 😀. We like football!  You ZWÄXEL of 1.5 m? Fine.\nsnarfle"
    (row,) = records(score_toxicity(table(spark, [(1, text)]), model))
    assert [sentence["text"] for sentence in row["sentences"]] == [
        "You ZWÄXEL of 1.5 m?",
        "snarfle",
    ]
    assert all(
        text.startswith(sentence["text"], sentence["start"])
        for sentence in row["sentences"]
    )
    non_toxic_prob = np.prod([1 - sentence["score"] for sentence in row["sentences"]])
    assert row["score"] == pytest.approx(
        model.ceiling - (model.ceiling - model.floor) * non_toxic_prob, abs=1e-3
    )
    assert row["score"] > 0.85


def test_scores_edge_case_rows(spark, model):
    long_text = generate_prose(400_000, 1)
    docs = [
        (1, None),
        (2, ""),
        (3, long_text),
        (4, f"{long_text} grobnik"),
        (5, "football"),
        (None, "grobnik"),
    ] * 2
    scored_df = score_toxicity(table(spark, docs), model).selectExpr(
        "doc_id", "score >= 0.5", "score BETWEEN 0 AND 1"
    )
    assert_same_rows(
        scored_df, [(doc_id, doc_id in (4, None), True) for doc_id, _ in docs]
    )
    assert records(score_toxicity(table(spark, []), model)) == []


@pytest.mark.parametrize("labels", [[], [(1, 0), (2, 0)], [(1, 1), (2, 1)]])
def test_predicts_non_toxic_with_empty_or_single_class_labels(spark, labels):
    docs_df = table(spark, [(1, "grobnik"), (2, None)])
    scored_df = score_toxicity(
        docs_df, fit_toxicity_model(docs_df, table(spark, labels, LABELS_SCHEMA))
    )
    assert [row["score"] < 0.5 for row in records(scored_df)] == [True, True]


def test_learns_with_low_max_occurrences(spark, training_tables):
    capped_model = fit_toxicity_model(
        *training_tables, TrainingConfig(max_documents=800, max_occurrences=750)
    )
    scored_df = score_toxicity(
        table(spark, enumerate([*INSULTS, "football"])), capped_model
    )
    assert_same_rows(
        scored_df.selectExpr("doc_id", "score >= 0.5"),
        [(0, True), (1, True), (2, True), (3, False)],
    )


def test_stems_generalize_to_unseen_word_forms(spark, model):
    assert (
        records(score_toxicity(table(spark, [(1, "Such grobniks")]), model))[0]["score"]
        > 0.5
    )


def test_predicts_held_out_labels(spark, samples):
    labels = {
        row["doc_id"]: row["toxic"]
        for row in read_sample_records(samples, "labels", "sf0.1")
    }
    scored_rows = records(queries.toxicity_scores(spark, str(samples / "sf0.1")))
    assert all(
        row["held_out"] == (zlib.crc32(b"%d" % row["doc_id"]) % 5 == 0)
        for row in scored_rows
    )
    held_out = [
        row for row in scored_rows if row["held_out"] and row["doc_id"] in labels
    ]
    y_pred, y_true = np.array(
        [(row["predicted"], labels[row["doc_id"]]) for row in held_out]
    ).T
    assert np.mean(y_pred == y_true) > 0.95 and y_true[y_pred == 1].mean() > 0.9


def test_held_out_labels_do_not_leak_into_scores(spark, samples, tmp_path):
    shutil.copy(samples / "sf0.01" / "documents.parquet", tmp_path)
    labels = read_sample_records(samples, "labels")
    flipped_labels = [
        row | {"toxic": row["toxic"] ^ (zlib.crc32(b"%d" % row["doc_id"]) % 5 == 0)}
        for row in labels
    ]
    schema = pq.read_schema(samples / "sf0.01" / "labels.parquet")
    pq.write_table(
        pa.Table.from_pylist(flipped_labels, schema), tmp_path / "labels.parquet"
    )
    original_scores = collect_rows(
        queries.toxicity_scores(spark, str(samples / "sf0.01"))
    )
    assert_same_rows(queries.toxicity_scores(spark, str(tmp_path)), original_scores)

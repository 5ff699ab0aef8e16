"""Document quality scoring with two heuristic rules and gradient-boosted trees over text statistics.

Words are delimited by ASCII whitespace. Scoring is a map-only operation and requires no shuffle.
"""

from __future__ import annotations

import string
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tempolake.llm.boosting import BoostingConfig, Forest, fit_forest
from tempolake.llm.rows import nest_columns, map_texts, unnest_columns
from tempolake.llm.training import sample_labelled_documents
from tempolake.llm.words import (
    WHITESPACE,
    TextBuffer,
    TokenizedTexts,
    encode,
    to_struct_array,
)
from tempolake.sources.scratch import IntermediateTables

_CHARACTER_CLASSES = {
    # UTF-8 leading bytes, excluding whitespace, so each code point in a word is counted once.
    "word_chars": bytes(
        code for code in range(256) if code >> 6 != 0b10 and code not in WHITESPACE
    ),
    "n_symbols": b"#*$%&|<>",
    "n_capitals": string.ascii_uppercase.encode(),
    "n_digits": string.digits.encode(),
    "n_punctuation": string.punctuation.encode(),
    "n_stops": b".",
    "n_commas": b",",
    "n_exclamations": b"!?",
}

# Ratio features as (numerator, denominator, monotonic constraint): 1 increasing, -1 decreasing, 0 unconstrained.
FEATURES = (
    ("n_symbols", "word_chars", -1),
    ("n_capitals", "word_chars", -1),
    ("n_digits", "word_chars", 0),
    ("n_punctuation", "word_chars", 0),
    ("word_chars", "n_words", 0),
    ("n_stops", "n_words", 0),
    ("n_commas", "n_words", 0),
    ("n_exclamations", "n_words", -1),
    ("n_short_words", "n_words", 0),
    ("n_distinct_words", "n_words", 1),
    ("n_commonest_word", "n_words", -1),
    ("n_repeat_words", "n_words", -1),
    ("n_words", "n_lines", 0),
    ("n_dup_lines", "n_lines", -1),
    ("n_ended_lines", "n_lines", 1),
    ("n_words", "n_texts", 0),
)

_REPORTED_COUNTS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)


@dataclass(frozen=True)
class QualityRules:
    min_words: int = 50
    max_repeat_percent: int = 50
    min_score: float = 0.5


def _character_counts(texts: TextBuffer) -> dict[str, np.ndarray]:
    bin_ids = np.repeat(
        256 * np.arange(len(texts)), np.diff(texts.bounds)
    ) + np.frombuffer(texts.data, np.uint8)
    histograms = np.bincount(bin_ids, minlength=256 * len(texts)).reshape(-1, 256)
    return {
        name: histograms[:, list(members)].sum(axis=1)
        for name, members in _CHARACTER_CLASSES.items()
    }


def _word_counts(texts: TextBuffer, words: TokenizedTexts) -> dict[str, np.ndarray]:
    count_by_text = partial(np.bincount, minlength=len(texts))
    text_indices = words.owners()
    word_text_ids, unique_pairs = encode(
        encode(words.values)[0] * len(texts) + text_indices
    )
    pair_text_indices = unique_pairs.to_numpy() % len(texts)
    max_word_counts = np.zeros(len(texts), np.int64)
    np.maximum.at(max_word_counts, pair_text_indices, np.bincount(word_text_ids))

    starts = np.flatnonzero(words.remaining() >= 3)
    ngram_ids = word_text_ids[starts]
    for offset in (1, 2):
        ngram_ids, _ = encode(
            ngram_ids * len(unique_pairs) + word_text_ids[starts + offset]
        )
    is_repeated = np.zeros(len(words), np.bool_)
    is_repeated[starts[np.bincount(ngram_ids)[ngram_ids] > 1, None] + np.arange(3)] = (
        True
    )
    return {
        "n_words": words.counts(),
        "n_short_words": count_by_text(text_indices[words.ends - words.starts <= 3]),
        "n_distinct_words": count_by_text(pair_text_indices),
        "n_commonest_word": max_word_counts,
        "n_repeat_words": count_by_text(text_indices[is_repeated]),
    }


def _line_counts(texts: TextBuffer, words: TokenizedTexts) -> dict[str, np.ndarray]:
    count_by_text = partial(np.bincount, minlength=len(texts))
    lines = texts.split(b"\n")
    start_word_idx, end_word_idx = (
        np.searchsorted(words.starts, offsets) for offsets in (lines.starts, lines.ends)
    )
    has_words = end_word_idx > start_word_idx
    text_indices = lines.owners()[has_words]
    _, unique_pairs = encode(
        encode(lines.values)[0][has_words] * len(texts) + text_indices
    )
    has_terminal_punct = texts.is_any_of(b'.!?"')[
        words.ends[end_word_idx[has_words] - 1] - 1
    ]
    return {
        "n_lines": count_by_text(text_indices),
        "n_dup_lines": count_by_text(text_indices)
        - count_by_text(unique_pairs.to_numpy() % len(texts)),
        "n_ended_lines": count_by_text(text_indices[has_terminal_punct]),
    }


def _compute_statistics(shard: pa.Array) -> tuple[dict[str, np.ndarray], np.ndarray]:
    """Return per-text counts keyed by name, and a feature matrix with one row per text."""
    texts = TextBuffer.of(shard)
    words = texts.split(WHITESPACE)
    counts = {
        "n_texts": 1,
        **_character_counts(texts),
        **_word_counts(texts, words),
        **_line_counts(texts, words),
    }
    return counts, np.column_stack(
        [counts[numer] / np.maximum(counts[denom], 1) for numer, denom, _ in FEATURES]
    )


def _extract_features(shard: pa.Array) -> pa.Array:
    offsets = len(FEATURES) * np.arange(len(shard) + 1, dtype=np.int32)
    return pa.ListArray.from_arrays(offsets, _compute_statistics(shard)[1].ravel())


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = 50_000,
    config: BoostingConfig = BoostingConfig(),
) -> Forest:
    """Fit boosted trees that predict each `doc_id`'s `label` (1 is good) on a sample of up to `max_documents`.

    Only the sample's features are collected to the driver, one row per id. Without labels the model accepts everything.
    """
    with IntermediateTables(docs.sparkSession, "quality-sample") as scratch:
        sample = sample_labelled_documents(docs, labels, max_documents, scratch)
        features_df = sample.select(
            "draw",
            "label",
            map_texts(_extract_features, "array<double>").alias("features"),
        )
        rows = (
            features_df.groupBy("draw", "label")
            .agg(F.min("features").alias("features"))
            .toArrow()
            .sort_by("draw")
        )
    features = (
        rows["features"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, len(FEATURES))
    )
    return fit_forest(
        features,
        rows["label"].to_numpy(),
        np.array([sign for *_, sign in FEATURES]),
        config,
    )


def _with_quality_scores(
    rows: DataFrame, model: Forest, rules: QualityRules
) -> DataFrame:
    def score_shard(shard: pa.Array) -> pa.Array:
        counts, features = _compute_statistics(shard)
        return to_struct_array(
            **{name: counts[name] for name in _REPORTED_COUNTS},
            score=model.predict(features),
        )

    metrics = map_texts(
        score_shard,
        f"struct<{''.join(f'{name}: long, ' for name in _REPORTED_COUNTS)}score: double>",
    )
    too_repetitive = 100 * col("n_repeat_words") > rules.max_repeat_percent * col(
        "n_words"
    )
    return (
        rows.withColumn("measured", metrics)
        .select(*rows.columns, "measured.*")
        .withColumn("base_failed", (col("n_words") < rules.min_words) | too_repetitive)
        .withColumn("kept", ~col("base_failed") & (col("score") >= rules.min_score))
    )


def score_quality(
    docs: DataFrame, model: Forest, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Score each `doc_id, text` row, returning its id, five counts, `base_failed`, `kept` and the model's `score`.

    The counts are `n_words`, `word_chars` (code points in words), `n_symbols`, `n_dup_lines` (non-blank lines that
    duplicate an earlier line) and `n_repeat_words` (words in a repeated trigram). A text fails the base rules if
    it is too short or repetitive, and is kept if it passes them and scores at least `min_score`.

    Null and empty texts have zero counts and fail. Texts are never truncated. Each input row produces one output row,
    including duplicates and rows with a null id. Empty input gives an empty result, and other columns are ignored.
    """
    scored = _with_quality_scores(docs.select("doc_id", "text"), model, rules)
    return scored.select("doc_id", *_REPORTED_COUNTS, "base_failed", "kept", "score")


def filter_by_quality(
    docs: DataFrame, model: Forest, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows of `docs` that `score_quality` marks as `kept`, preserving all input columns."""
    return unnest_columns(
        _with_quality_scores(nest_columns(docs, "text"), model, rules).filter("kept")
    )

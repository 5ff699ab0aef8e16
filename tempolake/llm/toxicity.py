"""Toxicity scoring with multiple-instance learning: a document is a bag of sentences, toxic if any sentence is.

Sentence probabilities come from a logistic model over term weights and are combined with noisy-OR. Training needs
only document-level labels, but the fitted weights also identify the toxic sentences.

A term is a word or the stem of a longer word, such as `idio*`, which generalizes to forms unseen in training.
Words are lowercased runs of ASCII letters, digits and non-ASCII characters. A sentence ends at a newline,
or at `.`, `!` or `?` followed by whitespace.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, log, size, when

from tempolake.llm.boosting import sigmoid
from tempolake.llm.rows import map_texts, shards
from tempolake.llm.training import sample_labelled_documents
from tempolake.llm.words import (
    NOT_ALPHANUMERIC,
    WHITESPACE,
    TextBuffer,
    TokenizedTexts,
    encode,
    group_into_lists,
    to_struct_array,
)
from tempolake.sources.scratch import IntermediateTables

# The logit of a sentence before the weights of its terms are added.
_BIAS = -7.0
# Terms below this weight are pruned, as they would slow training and inflate the scores of very long texts.
_MIN_WEIGHT = 1.0
_STEPS_PER_PRUNING = 25
_STEM_LENGTHS = (4, 6)
_TERM_COUNT_SHARD_BYTES = 2 << 20


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters and limits on the data collected to the driver.

    A term is selected if the log-likelihood ratio of its association with toxic labels reaches `min_evidence`, and
    the chance-adjusted toxic rate of documents containing it exceeds `min_share`. At most `max_documents` are
    sampled, and training uses as many whole documents as fit within a total of `max_occurrences` term occurrences.
    """

    max_documents: int = 100_000
    max_occurrences: int = 4_000_000
    max_terms: int = 20_000
    min_evidence: float = 6.0
    min_share: float = 0.02
    l2: float = 0.0003
    steps: int = 300
    learning_rate: float = 0.1


@dataclass(frozen=True)
class ToxicityModel:
    """Fitted term weights and label noise parameters.

    `floor` and `ceiling` are the probabilities of a toxic label without and with a toxic sentence, respectively.
    """

    terms: pa.Array
    weights: np.ndarray
    floor: float
    ceiling: float


def _extract_terms(words: TokenizedTexts) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Return each word's dictionary code, the term ids of each distinct word, and the term vocabulary."""
    codes, unique_words = encode(words.values)
    lowercased = pc.utf8_lower(unique_words)
    lengths = pc.utf8_length(lowercased)
    stems = (
        pc.if_else(
            pc.greater(lengths, stem_len),
            pc.utf8_replace_slice(lowercased, stem_len, 1 << 31, "*"),
            lowercased,
        )
        for stem_len in _STEM_LENGTHS
    )
    term_ids, vocabulary = encode(pa.concat_arrays([lowercased, *stems]))
    return codes, term_ids.reshape(len(_STEM_LENGTHS) + 1, -1).T, vocabulary


class _SentenceInstances:
    """The sentences of a shard that contain a model term. Other sentences can't be toxic.

    `owners` holds each sentence's text index, and `starts` and `ends` its byte offsets. `term` and `sentence` are
    parallel arrays with one entry per distinct (term, sentence) pair.
    """

    def __init__(self, texts: TextBuffer, terms: pa.Array) -> None:
        words = texts.split(NOT_ALPHANUMERIC)
        codes, vocab_ids, vocabulary = _extract_terms(words)
        term_lookup = (
            pc.index_in(vocabulary, terms.cast(vocabulary.type))
            .fill_null(-1)
            .to_numpy()[vocab_ids]
        )
        matched = np.flatnonzero((term_lookup >= 0).any(axis=1)[codes])
        is_sentence_end = texts.is_any_of(b"\n") | texts.is_any_of(b".!?") & np.roll(
            texts.is_any_of(WHITESPACE), -1
        )
        offsets = np.sort(np.r_[np.flatnonzero(is_sentence_end) + 1, texts.bounds])
        sent_ids = np.searchsorted(offsets, words.starts[matched], "right") - 1
        term_ids = term_lookup[codes[matched]]
        sent_ids, self.term = np.divmod(
            np.unique((sent_ids[:, None] * len(terms) + term_ids)[term_ids >= 0]),
            max(len(terms), 1),
        )
        sent_ids, self.sentence = np.unique(sent_ids, return_inverse=True)
        self.starts = offsets[sent_ids]
        self.ends = offsets[sent_ids + 1]
        self.owners = np.searchsorted(texts.bounds, self.starts, "right") - 1


def _noisy_or(logits: np.ndarray, bag_ids: np.ndarray, num_bags: int) -> np.ndarray:
    """Return the probability that each bag contains at least one toxic sentence."""
    return -np.expm1(
        -np.bincount(bag_ids, np.logaddexp(0, logits), num_bags).astype(float)
    )


def _count_document_frequencies(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield each term's total and toxic document frequency per shard. The empty term carries the shard totals."""
    for docs in (
        batch[shard]
        for batch in batches
        for shard in shards(batch["text"], _TERM_COUNT_SHARD_BYTES)
    ):
        words = TextBuffer.of(docs["text"]).split(NOT_ALPHANUMERIC)
        labels = docs["label"].to_numpy()
        codes, vocab_ids, vocabulary = _extract_terms(words)
        term_doc_keys = np.sort(
            vocab_ids[codes] * len(docs) + words.owners()[:, None], axis=None
        )
        term_ids, text_indices = np.divmod(
            term_doc_keys[np.diff(term_doc_keys, prepend=-1) > 0], len(docs)
        )
        doc_freq = np.bincount(term_ids)
        toxic_freq = np.bincount(term_ids, labels[text_indices]).astype(float)
        yield pa.record_batch(
            {
                "term": vocabulary.cast(pa.string()),
                "holders": doc_freq,
                "toxic": toxic_freq,
            }
        )
        yield pa.record_batch(
            {"term": [""], "holders": [len(docs)], "toxic": [labels.sum()]}
        )


def _select_terms(
    sample: DataFrame, config: TrainingConfig, scratch: IntermediateTables
) -> pa.Table:
    """Select the terms associated with toxic labels, each with its chance-adjusted toxic rate as `share`."""
    counts = sample.select("text", "label").mapInArrow(
        _count_document_frequencies, "term string, holders long, toxic double"
    )
    totals = counts.groupBy("term").agg(
        F.sum("holders").alias("holders"), F.sum("toxic").alias("toxic")
    )
    totals = scratch.store(totals.filter("toxic > 0"))
    sample_totals = totals.filter("term = ''").first()
    base_rate = (
        (sample_totals.toxic + 1) / (sample_totals.holders + 2)
        if sample_totals
        else 0.5
    )

    def partial_llr(observed: Column, expected_rate: float) -> Column:
        return when(
            observed > 0, observed * log(observed / (col("holders") * expected_rate))
        ).otherwise(0)

    scored = totals.select(
        "term",
        (
            partial_llr(totals.toxic, base_rate)
            + partial_llr(totals.holders - totals.toxic, 1 - base_rate)
        ).alias("evidence"),
        ((totals.toxic / (totals.holders + 1) - base_rate) / (1 - base_rate)).alias(
            "share"
        ),
    )
    selected = scored.filter(
        (col("share") > config.min_share) & (col("evidence") >= config.min_evidence)
    )
    return selected.orderBy(desc("evidence"), "term").limit(config.max_terms).toArrow()


def _build_bags(shard: pa.Array, terms: pa.Array) -> pa.Array:
    instances = _SentenceInstances(TextBuffer.of(shard), terms)
    occurrences = to_struct_array(
        term=instances.term.astype(np.int32),
        opens=np.diff(instances.sentence, prepend=-1) > 0,
    )
    return group_into_lists(
        occurrences, instances.owners[instances.sentence], len(shard)
    )


def _collect_bags(
    sample: DataFrame,
    terms: pa.Array,
    config: TrainingConfig,
    scratch: IntermediateTables,
) -> pa.Table:
    bag = map_texts(
        partial(_build_bags, terms=terms), "array<struct<term: int, opens: boolean>>"
    )
    bags = scratch.store(
        sample.withColumn("bag", bag)
        .groupBy("draw", "label")
        .agg(F.max("bag").alias("bag"))
    )
    sizes = bags.select("draw", size("bag").alias("size")).toArrow().sort_by("draw")
    num_bags = np.searchsorted(
        np.cumsum(sizes["size"].to_numpy(), dtype=np.int64),
        config.max_occurrences,
        "right",
    )
    hash_cutoff = sizes["draw"][num_bags - 1].as_py() if num_bags else -1
    return bags.filter(col("draw") <= hash_cutoff).toArrow().sort_by("draw")


def _fit(
    bags: pa.Table, terms: pa.Array, toxic_rates: np.ndarray, config: TrainingConfig
) -> ToxicityModel:
    """Maximize the likelihood of the document labels with Adam, initializing term weights from `toxic_rates`."""
    labels = bags["label"].to_numpy()
    bag_array = bags["bag"].combine_chunks()
    term_ids, is_sentence_start = (
        field.to_numpy(zero_copy_only=False) for field in bag_array.flatten().flatten()
    )
    sent_ids = np.cumsum(is_sentence_start) - 1
    bag_ids = bag_array.value_parent_indices().to_numpy()[is_sentence_start]

    # Parameter layout: floor logit, ceiling logit, then the term weights.
    params = np.r_[
        -3.0, 3.0, np.maximum(np.log(toxic_rates / (1 - toxic_rates)) - _BIAS, 0)
    ]
    moment1, moment2 = np.zeros((2, len(params)))
    for step in range(1, config.steps + 1):
        if step % _STEPS_PER_PRUNING == 0:
            keep_mask = params[2:][term_ids] >= _MIN_WEIGHT
            remaining_sentences, sent_ids = np.unique(
                sent_ids[keep_mask], return_inverse=True
            )
            term_ids = term_ids[keep_mask]
            bag_ids = bag_ids[remaining_sentences]
        floor, ceiling = sigmoid(params[:2])
        logits = _BIAS + np.bincount(sent_ids, params[2:][term_ids])
        toxic_prob = _noisy_or(logits, bag_ids, len(labels))
        label_prob = floor + (ceiling - floor) * toxic_prob
        grad_prob = (label_prob - labels) / (label_prob * (1 - label_prob))
        grad_logits = (grad_prob * (ceiling - floor) * (1 - toxic_prob))[
            bag_ids
        ] * sigmoid(logits)
        gradient = np.r_[
            grad_prob @ (1 - toxic_prob) * floor * (1 - floor),
            grad_prob @ toxic_prob * ceiling * (1 - ceiling),
            np.bincount(term_ids, grad_logits[sent_ids], len(terms))
            + config.l2 * params[2:],
        ]
        moment1 = 0.9 * moment1 + 0.1 * gradient
        moment2 = 0.99 * moment2 + 0.01 * gradient**2
        params -= (
            config.learning_rate
            * moment1
            / (1 - 0.9**step)
            / (np.sqrt(moment2 / (1 - 0.99**step)) + 1e-8)
        )
        params = np.r_[
            np.clip(params[:2], (-10, 1), (-1, 10)), np.maximum(params[2:], 0)
        ]
    is_used = np.bincount(term_ids, minlength=len(terms)) > 0
    return ToxicityModel(
        terms.filter(is_used), params[2:][is_used], *sigmoid(params[:2])
    )


def fit_toxicity_model(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Fit a toxicity model on a sample of labelled documents (`label` 1 is toxic), with features from `text` only.

    Terms are counted in Spark, and only occurrences of the selected terms are collected to the driver.
    With no labels or only one class, the model has no terms and flags nothing as toxic.
    """
    with IntermediateTables(docs.sparkSession, "toxicity-sample") as scratch:
        sample = sample_labelled_documents(docs, labels, config.max_documents, scratch)
        selected = _select_terms(sample, config, scratch)
        terms = selected["term"].combine_chunks()
        return _fit(
            _collect_bags(sample, terms, config, scratch),
            terms,
            selected["share"].to_numpy(),
            config,
        )


def _score_shard(
    shard: pa.Array, model: ToxicityModel, min_sentence_score: float
) -> pa.Array:
    texts = TextBuffer.of(shard)
    instances = _SentenceInstances(texts, model.terms)
    logits = _BIAS + np.bincount(instances.sentence, model.weights[instances.term])
    scores = model.floor + (model.ceiling - model.floor) * _noisy_or(
        logits, instances.owners, len(texts)
    )

    is_toxic = sigmoid(logits) >= min_sentence_score
    starts, text_indices = instances.starts[is_toxic], instances.owners[is_toxic]
    spans = [
        texts.data[start:end]
        for start, end in zip(starts, instances.ends[is_toxic], strict=True)
    ]
    starts = starts + np.array(
        [len(span) - len(span.lstrip()) for span in spans], np.int64
    )
    continuations = np.flatnonzero(np.frombuffer(texts.data, np.uint8) >> 6 == 0b10)
    start, text_start = (
        pos - np.searchsorted(continuations, pos)
        for pos in (starts, texts.bounds[text_indices])
    )
    sentence_texts = pa.array([span.strip() for span in spans], pa.string())
    sentences = to_struct_array(
        start=start - text_start, text=sentence_texts, score=sigmoid(logits[is_toxic])
    )
    return to_struct_array(
        score=scores, sentences=group_into_lists(sentences, text_indices, len(texts))
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, min_sentence_score: float = 0.25
) -> DataFrame:
    """Score each `doc_id, text` row, returning `doc_id`, a `score` between 0 and 1, and the toxic `sentences`.

    Sentences scoring at least `min_sentence_score` are listed in document order, including duplicates, with `start`
    (a zero-based code point offset), `text` and `score`. Null and empty texts score the model's floor, as do texts
    of any length with no model terms. Each input row produces one output row, including duplicates and rows with
    a null id. Empty input gives an empty result, and other columns are ignored.
    """
    scored = map_texts(
        partial(_score_shard, model=model, min_sentence_score=min_sentence_score),
        "struct<score: double, sentences: array<struct<start: long, text: string, score: double>>>",
    )
    return docs.select("doc_id", scored.alias("scored")).select("doc_id", "scored.*")

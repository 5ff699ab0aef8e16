"""Task-local word n-gram operations: MinHash band hashes and exact pairwise Jaccard similarity.

Words are lowercased runs of ASCII letters, digits and non-ASCII characters.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tempolake.llm.words import (
    NOT_ALPHANUMERIC,
    TextBuffer,
    encode,
    group_into_lists,
    lengths_to_offsets,
    concat_ranges,
)

_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)
_NGRAMS_PER_MATMUL = 2048


class _NGrams:
    """Word n-grams for a batch of texts. A text with at least one word but fewer than n yields a single n-gram."""

    def __init__(self, texts: pa.Array, gram_words: int) -> None:
        words = TextBuffer.of(pc.utf8_lower(texts)).split(NOT_ALPHANUMERIC)
        self.length = gram_words
        self.counts = np.maximum(words.counts() - gram_words + 1, words.counts() > 0)
        self._starts = concat_ranges(words.bounds[:-1], self.counts)
        self._ends = np.repeat(words.bounds[1:], self.counts)
        codes, self.vocabulary = encode(words.values)
        self._codes = np.append(codes, len(self.vocabulary))

    def word(self, position: int) -> np.ndarray:
        """Return the vocabulary index of each n-gram's word at `position`, or `len(vocabulary)` if there is none."""
        indices = self._starts + position
        return self._codes[np.where(indices < self._ends, indices, -1)]


def _mix_hash(state: np.ndarray, value: np.ndarray) -> np.ndarray:
    mixed = (state ^ value) * _GOLDEN_RATIO
    return mixed ^ (mixed >> np.uint64(32))


def _hash_ngrams(ngrams: _NGrams) -> np.ndarray:
    """Compute a 64-bit hash of each n-gram that is deterministic across tasks."""
    word_bytes = ngrams.vocabulary.cast(pa.large_binary()).to_numpy(
        zero_copy_only=False
    )
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, [*word_bytes, b""]), np.uint64
    )
    hashes = np.zeros(ngrams.counts.sum(), np.uint64)
    for position in range(ngrams.length):
        hashes = _mix_hash(hashes, word_hashes[ngrams.word(position)])
    return hashes


def _distinct_ngram_text_pairs(
    ngram_ids: np.ndarray, ngrams: _NGrams
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct (n-gram id, text index) pairs, sorted by n-gram id."""
    n_texts = len(ngrams.counts)
    pair_keys = np.sort(ngram_ids * n_texts + np.arange(n_texts).repeat(ngrams.counts))
    return np.divmod(pair_keys[np.diff(pair_keys, prepend=-1) > 0], n_texts)


def band_hashes(texts: pa.Array, gram_words: int, bands: int, rows: int) -> pa.Array:
    """Hash each band of each text's MinHash signature. Texts without words get an empty list."""
    ngrams = _NGrams(texts, gram_words)
    # Multiplying by an odd number permutes the 32-bit integers.
    multipliers = [
        np.uint32(xxhash.xxh32_intdigest(b"", seed) | 1) for seed in range(bands * rows)
    ]
    hashes = _hash_ngrams(ngrams).astype(np.uint32)
    nonempty_idx = np.flatnonzero(ngrams.counts)
    offsets = lengths_to_offsets(ngrams.counts)[nonempty_idx]
    permuted = np.empty_like(hashes)
    buckets = np.tile(
        np.arange(bands, dtype=np.uint64) << np.uint64(32), (len(nonempty_idx), 1)
    )
    for hash_idx, multiplier in enumerate(multipliers):
        min_hashes = np.minimum.reduceat(
            np.multiply(hashes, multiplier, out=permuted), offsets
        )
        buckets[:, hash_idx // rows] = _mix_hash(
            buckets[:, hash_idx // rows], min_hashes
        )
    return group_into_lists(
        pa.array(buckets.ravel().view(np.int64)), nonempty_idx.repeat(bands), len(texts)
    )


def jaccard_matrix(
    texts: pa.Array, gram_words: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Compute pairwise Jaccard similarity between the texts at `left` and `right` on their full, unhashed n-gram sets."""
    ngrams = _NGrams(texts, gram_words)
    n_texts = len(texts)
    ngram_ids = ngrams.word(0)
    for position in range(1, gram_words):
        ngram_ids, _ = encode(
            ngram_ids * (len(ngrams.vocabulary) + 1) + ngrams.word(position)
        )
    ngram_ids, text_idx = _distinct_ngram_text_pairs(ngram_ids, ngrams)
    set_sizes = np.bincount(text_idx, minlength=n_texts)

    # Only n-grams that occur in multiple texts get a column in the text-by-n-gram incidence matrix.
    is_shared = np.bincount(ngram_ids) > 1
    columns = (np.cumsum(is_shared) - 1)[ngram_ids[is_shared[ngram_ids]]]
    text_idx = text_idx[is_shared[ngram_ids]]
    intersections = np.zeros((len(left), len(right)))
    n_columns = is_shared.sum()
    for start in range(0, n_columns, _NGRAMS_PER_MATMUL):
        entries = slice(*np.searchsorted(columns, [start, start + _NGRAMS_PER_MATMUL]))
        incidence = np.zeros(
            (n_texts, min(_NGRAMS_PER_MATMUL, n_columns - start)), np.float32
        )
        incidence[text_idx[entries], columns[entries] - start] = 1
        intersections += incidence[left] @ incidence[right].T
    return intersections / (set_sizes[left, None] + set_sizes[right] - intersections)


def compute_consensus(texts: pa.Array, gram_words: int) -> tuple[int, np.ndarray]:
    """Return a fingerprint of the n-grams found in over half the texts, and each text's Jaccard similarity to that set."""
    ngrams = _NGrams(texts, gram_words)
    n_texts = len(texts)
    ngram_ids, hashes = encode(_hash_ngrams(ngrams))
    ngram_ids, text_idx = _distinct_ngram_text_pairs(ngram_ids, ngrams)
    in_consensus = 2 * np.bincount(ngram_ids) > n_texts
    set_sizes, intersections = (
        np.bincount(idx, minlength=n_texts)
        for idx in (text_idx, text_idx[in_consensus[ngram_ids]])
    )
    fingerprint = hashes.to_numpy()[in_consensus].view(np.int64).sum()
    return int(fingerprint), intersections / (
        set_sizes + in_consensus.sum() - intersections
    )

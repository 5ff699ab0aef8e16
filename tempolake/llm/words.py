"""Tokenize a shard of texts into flat arrays without allocating a Python object per token."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

WHITESPACE = b" \t\n\v\f\r"
# All ASCII characters except letters and digits.
NOT_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert consecutive segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by `starts` and `lengths`."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def encode(values: pa.Array | np.ndarray) -> tuple[np.ndarray, pa.Array]:
    """Dictionary-encode values, returning zero-based indices and the dictionary of distinct values."""
    encoded = pc.dictionary_encode(values)
    return encoded.indices.to_numpy().astype(np.int64), encoded.dictionary


def group_into_lists(
    values: pa.Array, group_ids: np.ndarray, num_groups: int
) -> pa.Array:
    """Group values into `num_groups` lists. The input must be sorted by group ID."""
    return pa.ListArray.from_arrays(
        np.searchsorted(group_ids, np.arange(num_groups + 1)).astype(np.int32), values
    )


def to_struct_array(**fields: pa.Array | np.ndarray) -> pa.Array:
    return pa.record_batch(fields).to_struct_array()


@dataclass(frozen=True)
class TextBuffer:
    """Texts stored in a contiguous UTF-8 buffer. Text i is `data[bounds[i]:bounds[i + 1]]`."""

    data: bytes
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> TextBuffer:
        """Build a buffer from an Arrow array, treating nulls as empty strings."""
        texts = texts.cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = texts.buffers()
        bounds = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
        return cls(
            data[bounds[0] : bounds[-1]].to_pybytes() if data else b"",
            bounds - bounds[0],
        )

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def ascii_lower(self) -> TextBuffer:
        return TextBuffer(self.data.lower(), self.bounds)

    def is_any_of(self, characters: bytes) -> np.ndarray:
        return np.frombuffer(
            self.data.translate(bytes(code in characters for code in range(256))),
            np.bool_,
        )

    def split(
        self, separators: bytes, split_offsets: np.ndarray | None = None
    ) -> TokenizedTexts:
        """Split each text into non-empty tokens at the ASCII `separators` and at any `split_offsets`."""
        token_mask = np.concatenate([[False], ~self.is_any_of(separators), [False]])
        token_before = token_mask[:-1]
        token_after = token_mask[1:]
        is_boundary = token_before != token_after
        is_boundary[
            self.bounds if split_offsets is None else np.r_[self.bounds, split_offsets]
        ] = True
        starts = np.flatnonzero(is_boundary & token_after)
        ends = np.flatnonzero(is_boundary & token_before)
        buffers = [
            None,
            pa.py_buffer(lengths_to_offsets(ends - starts)),
            pa.py_buffer(self.data.translate(None, separators)),
        ]
        values = pa.Array.from_buffers(pa.large_string(), len(starts), buffers)
        return TokenizedTexts(
            values, starts, ends, np.searchsorted(starts, self.bounds)
        )


@dataclass(frozen=True)
class TokenizedTexts:
    """Ordered tokens and their byte offsets. The tokens of text i are `values[bounds[i]:bounds[i + 1]]`."""

    values: pa.Array
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    def __len__(self) -> int:
        return len(self.starts)

    def counts(self) -> np.ndarray:
        """Return the number of tokens in each text."""
        return np.diff(self.bounds)

    def owners(self) -> np.ndarray:
        """Return the index of the text that contains each token."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.counts())

    def remaining(self) -> np.ndarray:
        """Return the number of tokens from each token (inclusive) to the end of its text."""
        return np.repeat(self.bounds[1:], self.counts()) - np.arange(len(self))

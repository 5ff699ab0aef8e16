"""Text encoders that produce token ids as little-endian unsigned 32-bit integers."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise
from string import ascii_letters

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from tempolake.llm.words import WHITESPACE, TextBuffer, encode

ID_TYPE = np.dtype("<u4")

_CACHE_BYTES = 48 << 20
_WORDS_PER_CALL = 1000


class Encoder:
    """Wrapper around a Hugging Face `tokenizers` tokenizer loaded from a JSON string."""

    def __init__(self, tokenizer_json: str) -> None:
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()

    def encode(self, texts: pa.Array) -> Iterator[bytes]:
        """Yield the token ids of each text without adding special tokens. Nulls are treated as empty strings."""
        return (self._ids(text or "").tobytes() for text in texts.to_pylist())

    def _ids(self, text: str) -> np.ndarray:
        return np.array(
            self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids,
            ID_TYPE,
        )


class WordEncoder(Encoder):
    """Encoder that caches token ids per distinct word, giving the same ids as `Encoder` several times faster.

    Requires a BPE tokenizer that uses an end-of-word suffix, drops whitespace and splits letters from punctuation.
    """

    def __init__(self, tokenizer_json: str) -> None:
        super().__init__(tokenizer_json)
        if not (suffix := getattr(self._tokenizer.model, "end_of_word_suffix", None)):
            raise ValueError(
                "This tokenizer doesn't mark word ends, so it can't encode word by word"
            )
        tokens = map(
            self._tokenizer.id_to_token, range(self._tokenizer.get_vocab_size())
        )
        self._ends_word = np.array([token.endswith(suffix) for token in tokens])
        self._known = pa.table(
            {
                "word": pa.array([], pa.large_string()),
                "ids": pa.array([], pa.large_binary()),
            }
        )

    def encode(self, texts: pa.Array) -> Iterator[bytes]:
        buffer = TextBuffer.of(texts)
        splits = (
            np.flatnonzero(
                buffer.is_any_of(ascii_letters.encode())[:-1]
                & buffer.is_any_of(b".,;:!?")[1:]
            )
            + 1
        )
        words = buffer.split(WHITESPACE, splits)
        codes, vocabulary = encode(words.values)
        ids = TextBuffer.of(self._ids_of(vocabulary).take(codes))
        return (
            ids.data[start:end]
            for start, end in pairwise(ids.bounds[words.bounds].tolist())
        )

    def _ids_of(self, vocabulary: pa.Array) -> pa.Array:
        hits = self._known.filter(pc.is_in(self._known["word"], vocabulary))
        misses = vocabulary.filter(
            pc.invert(pc.is_in(vocabulary, hits["word"].combine_chunks()))
        )
        misses = misses.take(pc.sort_indices(pc.utf8_is_alpha(misses)))
        batches = [
            self._encode_words(misses[i : i + _WORDS_PER_CALL])
            for i in range(0, len(misses), _WORDS_PER_CALL)
        ]
        new_entries = pa.table(
            {
                "word": misses,
                "ids": pa.chunked_array(batches, pa.large_binary()).combine_chunks(),
            }
        )
        self._known = pa.concat_tables(
            [self._known if self._known.nbytes < _CACHE_BYTES else hits, new_entries]
        )
        lookup = pa.concat_tables([hits, new_entries]).combine_chunks()
        return (
            lookup["ids"]
            .take(pc.index_in(vocabulary, lookup["word"].combine_chunks()))
            .combine_chunks()
        )

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Return the token ids of each word.

        Alphabetic words have exactly one end-of-word token to split on. Others need the slower token-to-word mapping.
        """
        word_list = words.to_numpy(zero_copy_only=False).tolist()
        offsets = ()
        if pc.all(pc.utf8_is_alpha(words)).as_py():
            ids = self._ids(" ".join(word_list))
            offsets = np.r_[0, np.flatnonzero(self._ends_word[ids]) + 1]
        if len(offsets) != len(words) + 1:
            encoding = self._tokenizer.encode(
                word_list, is_pretokenized=True, add_special_tokens=False
            )
            ids = np.array(encoding.ids, ID_TYPE)
            offsets = np.searchsorted(encoding.word_ids, range(len(words) + 1))
        buffers = [None, pa.py_buffer(ID_TYPE.itemsize * offsets), pa.py_buffer(ids)]
        return pa.Array.from_buffers(pa.large_binary(), len(words), buffers)

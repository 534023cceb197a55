"""Vectorized word splitting over the UTF-8 bytes of a batch of texts."""

from __future__ import annotations

from functools import cached_property

import numpy as np
import pyarrow as pa
from xxhash import xxh3_64_intdigest

from tillhouse.llm.arrays import (
    to_binary_column,
    from_binary_column,
    lengths_to_offsets,
    lengths_to_row_indices,
)

ASCII_LOWER_CASE = np.frombuffer(bytes(range(256)).lower(), np.uint8)


def is_whitespace(data: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes that are ASCII whitespace."""
    return (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))


class Words:
    """The whitespace-delimited words of a batch of texts, indexed consecutively. A null text has no words.

    Word ``i`` is ``data[starts[i]:ends[i]]``, and text ``t`` spans the words from ``offsets[t]`` to ``offsets[t + 1]``.
    ``translation`` is an optional byte lookup table applied before splitting.
    """

    def __init__(self, texts: pa.Array, translation: np.ndarray | None = None) -> None:
        data, self.byte_offsets = from_binary_column(texts)
        self.data = data if translation is None else translation[data]
        self._filled = ~is_whitespace(self.data)
        inside_word = np.zeros(len(data) + 1, bool)
        inside_word[1:-1] = self._filled[1:] & self._filled[:-1]
        inside_word[self.byte_offsets] = False
        self.starts = np.flatnonzero(self._filled & ~inside_word[:-1])
        self.ends = np.flatnonzero(self._filled & ~inside_word[1:]) + 1
        self.offsets = np.searchsorted(self.starts, self.byte_offsets)
        self.counts = np.diff(self.offsets)

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text that contains each word."""
        return lengths_to_row_indices(self.counts)

    def vocabulary(self) -> tuple[pa.Array, np.ndarray]:
        """Dictionary-encode the words, returning the distinct words and each word's index into them."""
        encoded = to_binary_column(
            self.data[self._filled], lengths_to_offsets(self.ends - self.starts)
        ).dictionary_encode()
        return encoded.dictionary, encoded.indices.to_numpy()

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word that is stable across batches."""
        dictionary, indices = self.vocabulary()
        distinct_words = dictionary.to_numpy(zero_copy_only=False)
        return np.fromiter(
            map(xxh3_64_intdigest, distinct_words), np.uint64, len(distinct_words)
        )[indices]

    def single_spaced(self) -> tuple[bytes, np.ndarray]:
        """Concatenate the words with one space after each, returning the bytes and the word offsets."""
        offsets = lengths_to_offsets(self.ends - self.starts + 1)
        is_word_byte = np.ones(offsets[-1], bool)
        is_word_byte[offsets[1:] - 1] = False
        normalized = np.full(offsets[-1], 0x20, np.uint8)
        normalized[is_word_byte] = self.data[self._filled]
        return normalized.tobytes(), offsets

    def within_one_text(self, window_size: int) -> np.ndarray:
        """Return a mask of the sliding windows of ``window_size`` words that lie within a single text."""
        end_text_indices = self.owners[window_size - 1 :]
        return self.owners[: len(end_text_indices)] == end_text_indices

    def per_text(self, text_indices: np.ndarray) -> np.ndarray:
        """Count the occurrences of each text in ``text_indices``."""
        return np.bincount(text_indices, minlength=len(self.counts))

"""Tokenize text with a ``tokenizers`` file, caching the token ids of each distinct segment per worker.

A BPE tokenizer first splits text into pre-tokens and never merges across them. This module splits texts at guaranteed
pre-token boundaries into roughly word-sized *segments*. Segments repeat so often that cache lookups are several times
faster than running the tokenizer over whole texts, and produce the same ids.
"""

from __future__ import annotations

import os
import string
from dataclasses import dataclass
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer

from tillhouse.llm.arrays import (
    to_binary_column,
    from_binary_column,
    lengths_to_offsets,
)
from tillhouse.llm.corpus import select_id_and_text
from tillhouse.llm.tasks import Columns, map_chunks
from tillhouse.llm.words import is_whitespace

# Token ids are serialized as byte strings of little-endian unsigned 32-bit integers.
TOKEN_ID_DTYPE = np.dtype("<u4")

# Larger than other chunk sizes, because each chunk requires a full scan of the segment cache.
ENCODING_CHUNK_BYTES = 6 * 2**20

_REMEMBERED_BYTES = 64 * 2**20
_SEGMENTS_PER_CALL = 512

_IS_LETTER = np.isin(np.arange(256), list(string.ascii_letters.encode()))
# The second-to-last UTF-8 byte of every non-ASCII whitespace character.
_MAY_PREFIX_WHITESPACE = np.isin(np.arange(256), [0x80, 0x81, 0x9A, 0xA0, 0xC2])
_PROBE_TEXT = "It's one, two.Three  spaces,\tand a line.\n\n 2024 étés  ok!\r\nend. "


@dataclass(frozen=True)
class Vocabulary:
    """A broadcast tokenizer that executors can use without access to the tokenizer file."""

    definition: Broadcast

    @classmethod
    def load(
        cls, spark: SparkSession, file: str, folder: str | None = None
    ) -> Vocabulary:
        """Load and broadcast ``file`` from ``folder``, which defaults to the ``TOKENIZER_DIR`` environment variable.

        The tokenizer must end a pre-token at every :func:`find_segment_offsets` boundary, as GPT-2 and CLIP style
        tokenizers do. Raises ``ValueError`` if segmenting a probe text changes its token ids.
        """
        definition = Path(folder or os.environ["TOKENIZER_DIR"], file).read_text(
            encoding="utf-8"
        )
        _validate_segmentation(definition)
        return cls(spark.sparkContext.broadcast(definition))

    def encode(self, texts: pa.Array) -> EncodedTexts:
        """Encode ``texts`` without adding special tokens. A null text produces no tokens."""
        return _get_encoder(self.definition.value).encode(texts)


@dataclass(frozen=True)
class EncodedTexts:
    """Token ids for a batch of texts, indexed by segment.

    Text ``t`` spans the segments from ``segments[t]`` to ``segments[t + 1]``. Segment ``s`` starts at
    ``byte_offsets[s]`` in ``data`` and at ``id_offsets[s]`` in ``ids``.
    """

    data: np.ndarray
    ids: np.ndarray
    segments: np.ndarray
    byte_offsets: np.ndarray
    id_offsets: np.ndarray

    def ended_with(self, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ids with ``end_id`` appended to each text, and the text offsets into that array."""
        offsets = self.id_offsets[self.segments]
        return np.insert(self.ids, offsets[1:], end_id), offsets + np.arange(
            len(offsets)
        )


def tokenize(documents: DataFrame, vocabulary: Vocabulary, end_id: int) -> DataFrame:
    """Return ``doc_id``, ``n_tokens`` and ``ids`` ending in ``end_id``. Null or empty texts yield only ``end_id``."""

    def encode_chunk(chunk: pa.RecordBatch) -> Columns:
        ids, offsets = vocabulary.encode(chunk["text"]).ended_with(end_id)
        return {"n_tokens": np.diff(offsets), "ids": to_binary_column(ids, offsets)}

    schema = "doc_id long, n_tokens long, ids binary"
    return map_chunks(
        select_id_and_text(documents),
        encode_chunk,
        schema,
        chunk_bytes=ENCODING_CHUNK_BYTES,
    )


def find_segment_offsets(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return byte offsets that split texts before each whitespace run and between a letter and a period or comma.

    Whether a position is a boundary depends only on the two adjacent characters.
    """
    is_boundary = np.zeros(len(data) + 1, bool)
    prev_bytes, next_bytes = data[:-1], data[1:]
    is_boundary[1:-1] = is_whitespace(next_bytes) & (prev_bytes > 0x20)
    multibyte_indices = np.flatnonzero(is_boundary[2:-1] & (prev_bytes[1:] >= 0x80))
    is_boundary[multibyte_indices + 2] = ~_MAY_PREFIX_WHITESPACE[
        data[multibyte_indices]
    ]
    before_punctuation = np.flatnonzero(
        (next_bytes == ord(".")) | (next_bytes == ord(","))
    )
    is_boundary[before_punctuation + 1] = _IS_LETTER[data[before_punctuation]]
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)


class _Encoder:
    """A tokenizer with a size-bounded cache of encoded segments."""

    def __init__(self, definition: str) -> None:
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self._segments = self._ids = pa.array([], pa.large_binary())

    def encode(self, texts: pa.Array) -> EncodedTexts:
        data, text_offsets = from_binary_column(texts)
        byte_offsets = find_segment_offsets(data, text_offsets)
        segments = to_binary_column(data, byte_offsets).dictionary_encode()
        ids, id_offsets = from_binary_column(
            self._ids_of(segments.dictionary).take(segments.indices), TOKEN_ID_DTYPE
        )
        return EncodedTexts(
            data,
            ids,
            np.searchsorted(byte_offsets, text_offsets),
            byte_offsets,
            id_offsets,
        )

    def _ids_of(self, segments: pa.Array) -> pa.Array:
        if self._segments.nbytes + self._ids.nbytes > _REMEMBERED_BYTES:
            # Evict the newer half of the cache, since frequent segments tend to be cached early.
            half = len(self._segments) // 2
            self._segments, self._ids = self._segments[:half], self._ids[:half]
        input_indices = pc.index_in(self._segments, value_set=segments)
        cache_indices = np.full(len(segments), -1)
        cache_indices[input_indices.drop_null().to_numpy()] = pc.indices_nonzero(
            input_indices.is_valid()
        ).to_numpy()
        cache_misses = np.flatnonzero(cache_indices < 0)
        if len(cache_misses):
            cache_indices[cache_misses] = len(self._segments) + np.arange(
                len(cache_misses)
            )
            uncached = segments.take(cache_misses)
            batches = [
                uncached[start : start + _SEGMENTS_PER_CALL]
                for start in range(0, len(uncached), _SEGMENTS_PER_CALL)
            ]
            self._ids = pa.concat_arrays(
                [self._ids, *map(self._run_tokenizer, batches)]
            )
            self._segments = pa.concat_arrays([self._segments, uncached])
        return self._ids.take(cache_indices)

    def _run_tokenizer(self, segments: pa.Array) -> pa.Array:
        texts = [
            segment.decode(errors="replace")
            for segment in segments.to_numpy(zero_copy_only=False)
        ]
        encoding = self.tokenizer.encode(
            texts, is_pretokenized=True, add_special_tokens=False
        )
        token_counts = np.bincount(
            np.array(encoding.word_ids, np.int64), minlength=len(texts)
        )
        return to_binary_column(
            np.array(encoding.ids, TOKEN_ID_DTYPE), lengths_to_offsets(token_counts)
        )


_get_encoder = lru_cache(maxsize=1)(_Encoder)


@lru_cache(maxsize=4)
def _validate_segmentation(definition: str) -> None:
    encoder = _Encoder(definition)
    expected_ids = encoder.tokenizer.encode(_PROBE_TEXT, add_special_tokens=False).ids
    if encoder.encode(pa.array([_PROBE_TEXT])).ids.tolist() != expected_ids:
        raise ValueError(
            "This tokenizer merges across white space or punctuation, so texts cannot be cut for it."
        )

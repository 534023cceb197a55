"""Language-independent counts and ratios that describe the shape of a text."""

from __future__ import annotations

import string
from collections.abc import Mapping
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tillhouse.llm.arrays import distinct_pairs
from tillhouse.llm.corpus import WORD_PATTERN, select_id_and_text
from tillhouse.llm.tasks import map_chunks
from tillhouse.llm.words import Words

REPEAT_WINDOW = 8

# Maps each count column to the characters it counts.
_CHARACTER_CLASSES = {
    "n_symbols": "#*$%&|<>",
    "n_capitals": string.ascii_uppercase,
    "n_digits": string.digits,
    "n_exclamations": "!?",
}

COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_different_words",
    "n_stutters",
    *_CHARACTER_CLASSES,
)


class Feature(NamedTuple):
    """A feature defined by a count column, optionally divided by the count column ``per``."""

    count: str
    per: str | None = None


FEATURES = {
    "words": Feature("n_words"),
    "word_length": Feature("word_chars", "n_words"),
    "line_length": Feature("n_words", "n_lines"),
    "variety": Feature("n_different_words", "n_words"),
    "digit_share": Feature("n_digits", "word_chars"),
    "capital_share": Feature("n_capitals", "word_chars"),
    "symbol_share": Feature("n_symbols", "word_chars"),
    "exclamation_share": Feature("n_exclamations", "word_chars"),
    "dup_line_share": Feature("n_dup_lines", "n_lines"),
    "repeat_share": Feature("n_repeat_words", "n_words"),
    "stutter_share": Feature("n_stutters", "n_words"),
}


def compute_document_statistics(documents_df: DataFrame) -> DataFrame:
    """Return ``doc_id`` and the counts from :func:`compute_text_counts` for every row."""
    schema = ", ".join(f"{name} long" for name in ("doc_id", *COUNT_COLUMNS))
    return map_chunks(
        select_id_and_text(documents_df),
        lambda chunk: compute_text_counts(chunk["text"]),
        schema,
    )


def compute_text_counts(texts: pa.Array) -> dict[str, np.ndarray]:
    """Compute the :data:`COUNT_COLUMNS` over each full text. All counts are zero for a null text.

    ``word_chars`` counts code points. Lines without words are ignored, and ``n_dup_lines`` counts duplicates of an
    earlier line. ``n_repeat_words`` counts words in an 8-gram that repeats in the text, including its first occurrence.
    ``n_stutters`` counts words equal to the preceding word.
    """
    words = Words(texts)

    def count_matching_bytes(byte_mask: np.ndarray) -> np.ndarray:
        return np.diff(np.searchsorted(np.flatnonzero(byte_mask), words.byte_offsets))

    class_lookup = np.zeros(256, np.uint8)
    for class_id, characters in enumerate(_CHARACTER_CLASSES.values(), 1):
        class_lookup[list(characters.encode())] = class_id
    byte_classes = class_lookup[words.data]

    word_ids, distinct_keys = pd.factorize(words.owners << 32 | words.vocabulary()[1])
    word_bytes = np.bincount(
        words.owners, words.ends - words.starts, len(texts)
    ).astype(np.int64)
    line_text_indices, distinct_line_text_indices = _get_line_text_indices(texts)
    return {
        "n_words": words.counts,
        "word_chars": word_bytes - count_matching_bytes(words.data & 0xC0 == 0x80),
        "n_dup_lines": words.per_text(line_text_indices)
        - words.per_text(distinct_line_text_indices),
        "n_repeat_words": words.per_text(
            words.owners[_in_repeated_window(word_ids, words.owners)]
        ),
        "n_lines": words.per_text(line_text_indices),
        "n_different_words": words.per_text(distinct_keys >> 32),
        "n_stutters": words.per_text(words.owners[1:][word_ids[1:] == word_ids[:-1]]),
        **{
            name: count_matching_bytes(byte_classes == class_id)
            for class_id, name in enumerate(_CHARACTER_CLASSES, 1)
        },
    }


def build_feature_matrix(
    counts: Mapping[str, np.ndarray] | pa.RecordBatch | pa.Table,
) -> np.ndarray:
    """Build a matrix with one row per text and one column per entry in :data:`FEATURES`."""

    def compute_feature(feature: Feature) -> np.ndarray:
        values = np.asarray(counts[feature.count], float)
        return (
            values / np.maximum(np.asarray(counts[feature.per]), 1)
            if feature.per
            else values
        )

    return np.column_stack([compute_feature(feature) for feature in FEATURES.values()])


def _get_line_text_indices(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index of each line containing a word, before and after deduplicating lines within each text."""
    lines_by_text = pc.split_pattern(texts.cast(pa.large_binary()).fill_null(b""), "\n")
    lines = lines_by_text.flatten()
    has_word = pc.match_substring_regex(lines, WORD_PATTERN.removesuffix("+"))
    text_indices = lines_by_text.value_parent_indices().filter(has_word).to_numpy()
    return (
        text_indices,
        distinct_pairs(
            text_indices, lines.dictionary_encode().indices.filter(has_word).to_numpy()
        )[0],
    )


def _in_repeated_window(ids: np.ndarray, text_indices: np.ndarray) -> np.ndarray:
    """Return a mask of the words in a repeated window, given ``ids`` shared by equal words within the same text.

    Uses prefix doubling: a window's id comes from the two shorter windows covering it. Unique windows are pruned early.
    """
    starts, width = np.arange(len(ids)), 1
    while True:
        is_repeated = np.bincount(ids)[ids] > 1
        starts = starts[is_repeated]
        ids = ids[is_repeated]
        if width == REPEAT_WINDOW:
            break
        step = min(width, REPEAT_WINDOW - width)
        id_by_position = np.full(len(text_indices) + step, -1)
        id_by_position[starts] = ids
        starts = starts[id_by_position[starts + step] >= 0]
        starts = starts[text_indices[starts] == text_indices[starts + step]]
        ids = pd.factorize(
            id_by_position[starts] * len(text_indices) + id_by_position[starts + step]
        )[0]
        width += step
    is_covered = np.zeros(len(text_indices), bool)
    for offset in range(REPEAT_WINDOW):
        is_covered[starts + offset] = True
    return is_covered

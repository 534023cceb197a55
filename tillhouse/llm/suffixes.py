"""NumPy routines for a word-level sparse suffix array: suffix selection, sorting and match extension.

A *window* is ``window_words`` consecutive words. Its *anchor* is its minimiser, the n-gram of ``anchor_words`` words
with the smallest hash. Equal windows have equal anchors at the same offset, so only suffixes that start at an anchor
are needed. A suffix's *context* is the span of the windows that selected its anchor.

Known frequent n-grams rank last (weighted minimisers; Jain et al., Bioinformatics 2020). A window that only partly
overlaps a frequent passage is therefore anchored in its own words and does not add to the skew on that passage's anchors.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd

from tillhouse.llm.arrays import (
    run_start_mask,
    distinct_pairs,
    mixed,
    lengths_to_offsets,
    reduce_sliding_windows,
    lengths_to_row_indices,
    concat_ranges,
)
from tillhouse.llm.words import Words

# Words are compared as 32-bit hashes, and only around anchors whose 64-bit hashes already match.
SYMBOL_DTYPE = np.dtype("<u4")

_POSITION_MASK = np.uint64(0xFFFFFFFF)
_SLOT_MASK = 2**22 - 1


@dataclass(frozen=True)
class Suffixes:
    """The suffixes selected from a batch of texts, in text order.

    Each context spans ``lengths`` words from batch word index ``starts``; ``leads`` is the anchor's offset within it.
    """

    owners: np.ndarray
    anchors: np.ndarray
    starts: np.ndarray
    leads: np.ndarray
    lengths: np.ndarray
    symbols: np.ndarray

    @classmethod
    def select(
        cls, words: Words, window_words: int, anchor_words: int, common: np.ndarray
    ) -> Suffixes:
        """Select a suffix at the leftmost minimiser of every window, avoiding ``common`` n-grams where possible."""
        word_hashes = words.hashes()
        ngram_hashes = reduce_sliding_windows(word_hashes, anchor_words, mixed)
        # A rare n-gram whose slot collides with a common one is also ranked last, which is harmless.
        is_common = np.zeros(_SLOT_MASK + 1, bool)
        is_common[common & _SLOT_MASK] = True
        rank_keys = ngram_hashes >> np.uint64(1) & ~_POSITION_MASK | np.arange(
            len(ngram_hashes), dtype=np.uint64
        )
        rank_keys[is_common[ngram_hashes.view(np.int64) & _SLOT_MASK]] |= np.uint64(
            1 << 63
        )
        minimisers = reduce_sliding_windows(
            rank_keys, window_words - anchor_words + 1, np.minimum
        )
        window_starts = np.flatnonzero(words.within_one_text(window_words))
        minimiser_positions = (minimisers[window_starts] & _POSITION_MASK).astype(
            np.int64
        )
        run_starts = np.flatnonzero(run_start_mask(minimiser_positions))
        starts = window_starts[run_starts]
        anchor_positions = minimiser_positions[run_starts]
        lengths = np.diff(run_starts, append=len(window_starts)) + window_words - 1
        anchors = ngram_hashes[anchor_positions].view(np.int64)
        return cls(
            words.owners[starts],
            anchors,
            starts,
            anchor_positions - starts,
            lengths,
            word_hashes.astype(SYMBOL_DTYPE),
        )

    def context_hashes(self, selection: np.ndarray, window_words: int) -> np.ndarray:
        """Compute a 64-bit hash of each selected context from its first and last windows, which together cover it."""
        starts = self.starts[selection]
        lengths = self.lengths[selection]
        first_hashes = hash_windows(self.symbols, starts, window_words)
        last_hashes = hash_windows(
            self.symbols, starts + lengths - window_words, window_words
        )
        return mixed(mixed(first_hashes, last_hashes), lengths.view(np.uint64))


def find_frequent_ngrams(
    words: Words, anchor_words: int, min_texts: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return truncated hashes and document frequencies of n-grams in at least ``min_texts`` texts of a batch."""
    is_valid = words.within_one_text(anchor_words)
    ngram_hashes = reduce_sliding_windows(words.hashes(), anchor_words, mixed)[
        is_valid
    ].view(np.int64)
    ngram_hashes, _ = distinct_pairs(
        ngram_hashes & 0x7FFFFFFF, words.owners[: len(is_valid)][is_valid]
    )
    run_starts = np.flatnonzero(run_start_mask(ngram_hashes))
    text_counts = np.diff(run_starts, append=len(ngram_hashes))
    return (
        ngram_hashes[run_starts[text_counts >= min_texts]],
        text_counts[text_counts >= min_texts],
    )


def hash_windows(
    symbols: np.ndarray, starts: np.ndarray, window_words: int
) -> np.ndarray:
    """Compute a 64-bit hash of the window at each position in ``starts``."""
    hashes = np.zeros(len(starts), np.uint64)
    for offset in range(window_words):
        hashes = mixed(hashes, symbols[starts + offset])
    return hashes


def group_equal_windows(
    groups: np.ndarray,
    anchor_offsets: np.ndarray,
    symbols: np.ndarray,
    offsets: np.ndarray,
    window_words: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each window's suffix index, its offset in the context, and an id shared by equal windows.

    Sorting each group's suffixes and comparing neighbours gives the match length to the right of the anchor.
    Repeating this on the reversed words before the anchor gives the match length to the left. Two windows are equal
    if, in both sort orders, all neighbours between their suffixes match as far as the window extends on that side.
    """
    anchor_positions = offsets[:-1] + anchor_offsets
    right_prefix_ids = _group_by_common_prefix(
        groups, symbols, anchor_positions, offsets[1:] - anchor_positions, 1
    )
    left_prefix_ids = _group_by_common_prefix(
        groups, symbols, anchor_positions - 1, anchor_offsets, -1
    )
    window_counts = np.diff(offsets) - window_words + 1
    suffix_indices = lengths_to_row_indices(window_counts)
    window_offsets = concat_ranges(0, window_counts)
    words_before = anchor_offsets[suffix_indices] - window_offsets
    left_ids = left_prefix_ids[words_before, suffix_indices]
    right_ids = right_prefix_ids[window_words - words_before, suffix_indices]
    keys = (
        left_ids.astype(np.int64) * (len(groups) + 1) + right_ids
    ) * window_words + words_before
    return suffix_indices, window_offsets, pd.factorize(keys)[0]


def merge_overlapping_spans(
    text_indices: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sort each text's spans and merge those that overlap or are adjacent."""
    start_keys = text_indices << 32 | starts
    end_keys = text_indices << 32 | ends
    start_keys.sort()
    end_keys.sort()
    is_new_span = np.ones(len(start_keys), bool)
    is_new_span[1:] = start_keys[1:] > end_keys[:-1]
    return (
        start_keys[is_new_span] >> 32,
        start_keys[is_new_span] & 0xFFFFFFFF,
        end_keys[np.roll(is_new_span, -1)] & 0xFFFFFFFF,
    )


def remove_spans(
    words: Words, text_indices: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Remove already merged word spans and their trailing whitespace, and return the texts' bytes and offsets."""
    word_starts = words.offsets[text_indices] + starts
    word_ends = words.offsets[text_indices] + ends
    byte_starts = words.starts[word_starts]
    byte_ends = np.minimum(
        np.append(words.starts, len(words.data))[word_ends],
        words.byte_offsets[text_indices + 1],
    )
    boundaries = np.concatenate(
        [[0], np.column_stack([byte_starts, byte_ends]).ravel(), [len(words.data)]]
    )
    keep_mask = np.repeat(np.arange(len(boundaries) - 1) % 2 == 0, np.diff(boundaries))
    removed_bytes = np.bincount(
        text_indices, byte_ends - byte_starts, len(words.counts)
    ).astype(np.int64)
    return words.data[keep_mask], lengths_to_offsets(
        np.diff(words.byte_offsets) - removed_bytes
    )


def _group_by_common_prefix(
    groups: np.ndarray,
    symbols: np.ndarray,
    starts: np.ndarray,
    lengths: np.ndarray,
    direction: int,
) -> np.ndarray:
    """Sort the strings read from ``starts`` in ``direction`` and assign ids by common prefix.

    In row ``depth`` of the result, strings in the same group share an id if their first ``depth`` words match.
    """
    width = int(lengths.max()) + 1
    steps = np.arange(width - 1)
    strings = np.zeros((len(groups), width), SYMBOL_DTYPE)
    strings[:, 0] = np.cumsum(run_start_mask(groups))
    strings[:, 1:] = symbols.take(starts[:, None] + direction * steps, mode="clip") * (
        steps < lengths[:, None]
    )
    order = np.argsort(strings.view(f"V{width * SYMBOL_DTYPE.itemsize}").ravel())
    strings = strings[order]
    lcp_lengths = (
        np.logical_and.accumulate(strings[1:] == strings[:-1], axis=1).sum(axis=1) - 1
    )
    prefix_ids = np.zeros((width, len(groups)), np.int32)
    prefix_ids[:, order[1:]] = np.cumsum(
        lcp_lengths < np.arange(width)[:, None], axis=1, dtype=np.int32
    )
    return prefix_ids

"""Canonical, length-limited Huffman coding of token ids, in blocks that decode independently."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

import numpy as np

from tillhouse.llm.arrays import (
    run_start_mask,
    lengths_to_offsets,
    lengths_to_row_indices,
    concat_ranges,
)

# A code must fit in the decoder's four-byte lookahead window at any bit offset.
MAX_CODE_BITS = 24


def code_lengths(counts: np.ndarray, max_bits: int) -> np.ndarray:
    """Compute optimal code lengths of at most ``max_bits`` using package-merge. Unused ids get length zero."""
    used_ids = np.flatnonzero(counts)
    if not 1 <= max_bits <= MAX_CODE_BITS or len(used_ids) > 2**max_bits:
        raise ValueError(
            f"Cannot code {len(used_ids)} ids in {max_bits} bits; at most {MAX_CODE_BITS} bits are possible."
        )
    used_ids = used_ids[np.argsort(counts[used_ids], kind="stable")]
    weights = counts[used_ids].astype(np.int64)
    levels, packages = [], weights[:0]
    for _ in range(max_bits):
        items = np.concatenate([weights, packages])
        order = np.argsort(items, kind="stable")
        levels.append(order < len(weights))
        packages = items[order][: len(items) // 2 * 2].reshape(-1, 2).sum(axis=1)
    lengths = np.zeros(len(counts), np.uint8)
    num_selected = max(2 * len(used_ids) - 2, len(used_ids))
    for is_leaf in reversed(levels):
        num_leaves = int(is_leaf[:num_selected].sum())
        lengths[used_ids[:num_leaves]] += 1
        num_selected = 2 * (num_selected - num_leaves)
    return lengths


class EncodedRows(NamedTuple):
    """Huffman-encoded rows of token ids. Each row is byte-aligned in ``data`` and has one checkpoint per block.

    A checkpoint is the block's bit offset from the start of its row.
    """

    data: np.ndarray
    byte_offsets: np.ndarray
    checkpoints: np.ndarray
    checkpoint_offsets: np.ndarray


@dataclass(frozen=True)
class HuffmanCode:
    """A canonical Huffman code with the given ``lengths``. Codes are ordered by length, then by token id."""

    lengths: np.ndarray
    block_ids: int

    def encode(self, ids: np.ndarray, offsets: np.ndarray) -> EncodedRows:
        """Encode non-empty rows of ids, most significant bit first. Every id must have a nonzero code length."""
        bit_lengths = self.lengths[ids].astype(np.int64)
        bit_lengths[offsets[1:] - 1] += -np.add.reduceat(bit_lengths, offsets[:-1]) % 8
        bit_offsets = lengths_to_offsets(bit_lengths)
        # Each code spans at most two 32-bit words, and at least one code starts in every word.
        shifted = self._left_aligned[ids] >> (bit_offsets[:-1] & 31).view(np.uint64)
        word_pairs = np.bitwise_or.reduceat(
            shifted, np.flatnonzero(run_start_mask(bit_offsets[:-1] >> 5))
        )
        words = np.append(word_pairs >> np.uint64(32), np.uint64(0))
        words[1:] |= word_pairs & np.uint64(0xFFFFFFFF)

        block_counts = -(-np.diff(offsets) // self.block_ids)
        row_starts = offsets[lengths_to_row_indices(block_counts)]
        checkpoints = (
            bit_offsets[row_starts + concat_ranges(0, block_counts) * self.block_ids]
            - bit_offsets[row_starts]
        )
        return EncodedRows(
            words.astype(">u4").view(np.uint8),
            bit_offsets[offsets] // 8,
            checkpoints,
            lengths_to_offsets(block_counts),
        )

    def decode(self, encoded: EncodedRows, counts: np.ndarray) -> np.ndarray:
        """Decode all rows into a flat array of ids. ``counts`` gives the number of ids in each row."""
        block_counts = np.diff(encoded.checkpoint_offsets)
        rows = lengths_to_row_indices(block_counts)
        block_sizes = np.minimum(
            counts[rows] - concat_ranges(0, block_counts) * self.block_ids,
            self.block_ids,
        )
        return self.decode_blocks(
            encoded.data,
            8 * encoded.byte_offsets[rows] + encoded.checkpoints,
            block_sizes,
        )

    def decode_blocks(
        self, data: np.ndarray, bit_offsets: np.ndarray, block_sizes: np.ndarray
    ) -> np.ndarray:
        """Decode ``block_sizes`` ids at each of ``bit_offsets``, vectorized across blocks with one lookup per id."""
        table, table_bits = self._table
        padded = np.concatenate([data, np.zeros(4, np.uint8)])
        lookahead = np.ndarray(len(data) + 1, ">u4", padded, strides=(1,)).astype(
            np.uint32
        )
        bit_offsets = bit_offsets.astype(np.int64)
        entries = np.empty((block_sizes.max(initial=0), len(bit_offsets)), np.uint32)
        for step_entries in entries:
            window = lookahead.take(bit_offsets >> 3, mode="clip") << (
                bit_offsets & 7
            ).astype(np.uint32)
            step_entries[:] = table[window >> np.uint32(32 - table_bits)]
            bit_offsets += step_entries & np.uint32(31)
        return entries.T[np.arange(len(entries)) < block_sizes[:, None]] >> np.uint32(5)

    @cached_property
    def _in_code_order(self) -> tuple[np.ndarray, np.ndarray]:
        ids = np.argsort(self.lengths, kind="stable")[
            np.count_nonzero(self.lengths == 0) :
        ]
        return ids, self.lengths[ids].astype(np.int64)

    @cached_property
    def _left_aligned(self) -> np.ndarray:
        """Each id's code, left-aligned in a 64-bit integer."""
        ids, lengths = self._in_code_order
        codes = np.zeros(len(self.lengths), np.uint64)
        codes[ids] = lengths_to_offsets(1 << 32 - lengths)[:-1].astype(
            np.uint64
        ) << np.uint64(32)
        return codes

    @cached_property
    def _table(self) -> tuple[np.ndarray, int]:
        """The decoding table, which maps lookahead bits to ``id << 5 | code length``, and its index width in bits."""
        ids, lengths = self._in_code_order
        table_bits = int(lengths.max(initial=1))
        table = np.repeat(
            (ids << 5 | lengths).astype(np.uint32), 1 << table_bits - lengths
        )
        return np.pad(table, (0, (1 << table_bits) - len(table))), table_bits

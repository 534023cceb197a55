"""Incremental token counts that stay exact after edits without re-encoding whole documents.

Each document stores a :class:`~tillhouse.llm.segment_tree.SegmentTree` whose leaves are short runs of whole pre-tokens.
Whether a position is a valid leaf boundary depends only on the two adjacent characters. An edit therefore affects only
the leaves from the character before it to the character after it; these are re-encoded and their ancestors updated.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass, field
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.arrays import (
    lengths_to_offsets,
    lengths_to_row_indices,
    concat_ranges,
)
from tillhouse.llm.corpus import select_id_and_text
from tillhouse.llm.segment_tree import CHARACTERS, SegmentTree
from tillhouse.llm.tasks import Columns, map_chunks
from tillhouse.llm.tokenizing import ENCODING_CHUNK_BYTES, Vocabulary

EDITS_TYPE = "array<struct<start: long, length: long, replacement: string>>"

_LEAF_SEGMENTS = 16
# Small insertions can grow a leaf up to this many characters before the tree is rebuilt.
_MAX_LEAF_SIZE = 512
_TOKEN_COUNT_SCHEMA = "doc_id long, text string, n_tokens long, tree binary"


def count(documents: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return ``doc_id``, ``text``, ``n_tokens`` and ``tree`` for every row, to store and pass to :func:`apply_edits`.

    A null or empty text has zero tokens. Duplicate rows and rows with a null id are counted like any other. Extra
    columns are ignored, and empty input produces an empty result.
    """

    def build_trees(chunk: pa.RecordBatch) -> Columns:
        trees = [
            SegmentTree.over(leaves)
            for leaves in _build_leaves(chunk["text"], vocabulary)
        ]
        return {
            "n_tokens": [tree.tokens for tree in trees],
            "tree": [tree.to_bytes() for tree in trees],
        }

    texts_df = select_id_and_text(documents).withColumn(
        "text", F.make_valid_utf8("text")
    )
    return map_chunks(
        texts_df, build_trees, _TOKEN_COUNT_SCHEMA, chunk_bytes=ENCODING_CHUNK_BYTES
    )


def apply_edits(
    counts_df: DataFrame, edits: Column, vocabulary: Vocabulary
) -> DataFrame:
    """Apply each row's ``edits`` and return the :func:`count` columns plus ``n_tokens_before`` and ``encoded_chars``.

    An edit replaces ``length`` characters from the zero-based ``start`` with ``replacement``; all positions refer to
    the original text. Edits are applied in ``start`` order, with ties in input order. Ranges are clipped to exclude
    anything out of bounds or already replaced. A null length or replacement is treated as empty, and a null edit or
    one with a null start is ignored. A null text is edited as an empty string, and stays null if it has no edits. A
    row with a null ``tree``, such as a newly added document, is fully tokenized first.
    """

    def edit_chunk(chunk: pa.RecordBatch) -> Columns:
        texts = chunk["text"].to_pylist()
        trees = _load_or_build_trees(chunk, vocabulary)
        tokens_before = [tree.tokens for tree in trees]
        regions = [
            _find_edit_regions(tree, len(text or ""), doc_edits or [])
            for tree, text, doc_edits in zip(trees, texts, chunk["edits"].to_pylist())
        ]
        rewritten = [
            [region.rewrite(text or "") for region in doc_regions]
            for text, doc_regions in zip(texts, regions)
        ]
        leaves = iter(
            _build_leaves(
                pa.array(
                    [part for parts in rewritten for part in parts], pa.large_string()
                ),
                vocabulary,
            )
        )
        trees = [
            _update_tree(tree, doc_regions, list(islice(leaves, len(doc_regions))))
            for tree, doc_regions in zip(trees, regions)
        ]
        replacements = [
            [(region.start, region.end, part) for region, part in zip(*pair)]
            for pair in zip(regions, rewritten)
        ]
        return {
            "text": [
                _apply_replacements(text or "", 0, None, spans) if spans else text
                for text, spans in zip(texts, replacements)
            ],
            "n_tokens": [tree.tokens for tree in trees],
            "tree": [tree.to_bytes() for tree in trees],
            "n_tokens_before": tokens_before,
            "encoded_chars": [sum(map(len, parts)) for parts in rewritten],
        }

    input_df = select_id_and_text(
        counts_df, "tree", edits.cast(EDITS_TYPE).alias("edits")
    )
    schema = f"{_TOKEN_COUNT_SCHEMA}, n_tokens_before long, encoded_chars long"
    return map_chunks(input_df, edit_chunk, schema, chunk_bytes=ENCODING_CHUNK_BYTES)


def apply_edit_table(
    counts_df: DataFrame, edits_df: DataFrame, vocabulary: Vocabulary
) -> DataFrame:
    """Run :func:`apply_edits` with deduplicated rows of ``doc_id``, ``start``, ``length`` and ``replacement``."""
    distinct_edits = F.sort_array(
        F.collect_set(F.struct("start", "length", "replacement"))
    ).alias("edits")
    joined_df = select_id_and_text(counts_df, "tree").join(
        edits_df.groupBy("doc_id").agg(distinct_edits), "doc_id", "left"
    )
    return apply_edits(joined_df, F.col("edits"), vocabulary)


@dataclass
class _EditRegion:
    """A run of consecutive leaves, with its character range and the replacements inside it."""

    first_leaf: int
    last_leaf: int
    start: int
    end: int
    replacements: list[tuple[int, int, str]] = field(default_factory=list)

    def rewrite(self, text: str) -> str:
        return _apply_replacements(text, self.start, self.end, self.replacements)


def _load_or_build_trees(
    chunk: pa.RecordBatch, vocabulary: Vocabulary
) -> list[SegmentTree]:
    """Deserialize each row's tree, or build one from its text if the tree is null."""
    texts_without_tree = chunk["text"].filter(chunk["tree"].is_null())
    new_trees = map(
        SegmentTree.over,
        (
            _build_leaves(texts_without_tree, vocabulary)
            if len(texts_without_tree)
            else []
        ),
    )
    return [
        next(new_trees) if blob is None else SegmentTree.from_bytes(blob)
        for blob in chunk["tree"].to_pylist()
    ]


def _find_edit_regions(
    tree: SegmentTree, text_length: int, edits: Iterable[dict | None]
) -> list[_EditRegion]:
    """Group edits into leaf regions that cover each edit plus one character on either side."""
    regions: list[_EditRegion] = []
    end = 0
    for edit in sorted(
        (edit for edit in edits if edit and edit["start"] is not None),
        key=lambda edit: edit["start"],
    ):
        start = min(max(edit["start"], end), text_length)
        end = min(max(edit["start"] + (edit["length"] or 0), start), text_length)
        first_leaf, region_start, _ = tree.locate(start - 1)
        if not regions or first_leaf > regions[-1].last_leaf:
            regions.append(
                _EditRegion(first_leaf, first_leaf, region_start, region_start)
            )
        region = regions[-1]
        region.last_leaf, _, region.end = tree.locate(end)
        region.replacements.append((start, end, edit["replacement"] or ""))
    return regions


def _apply_replacements(
    text: str, start: int, end: int | None, replacements: Iterable[tuple[int, int, str]]
) -> str:
    """Return ``text[start:end]`` after applying ``replacements``, which must be sorted by position."""
    parts = []
    for edit_start, edit_end, replacement in replacements:
        parts += text[start:edit_start], replacement
        start = edit_end
    return "".join([*parts, text[start:end]])


def _build_leaves(texts: pa.Array, vocabulary: Vocabulary) -> list[np.ndarray]:
    """Tokenize each text and return its per-leaf character and token counts."""
    encoded = vocabulary.encode(texts)
    leaf_counts = -(-np.diff(encoded.segments) // _LEAF_SEGMENTS)
    bounds = np.append(
        encoded.segments[lengths_to_row_indices(leaf_counts)]
        + concat_ranges(0, leaf_counts) * _LEAF_SEGMENTS,
        encoded.segments[-1],
    )
    byte_bounds = encoded.byte_offsets[bounds]
    character_bounds = byte_bounds - np.searchsorted(
        np.flatnonzero(encoded.data & 0xC0 == 0x80), byte_bounds
    )
    leaves = np.column_stack(
        [np.diff(character_bounds), np.diff(encoded.id_offsets[bounds])]
    )
    return np.split(leaves, lengths_to_offsets(leaf_counts)[1:])[:-1]


def _update_tree(
    tree: SegmentTree, regions: Sequence[_EditRegion], new_leaves: Sequence[np.ndarray]
) -> SegmentTree:
    """Replace each region's leaves in place, rebuilding the tree only if a large insertion overflows a leaf."""
    insert_indices, overflow = [], []
    for region, leaves in zip(regions, new_leaves):
        slots = np.zeros((region.last_leaf - region.first_leaf + 1, 2), int)
        fitting_leaves = leaves[: len(slots)]
        extra_leaves = leaves[len(slots) :]
        slots[: len(fitting_leaves)] = fitting_leaves
        if slots[-1, CHARACTERS] + extra_leaves[:, CHARACTERS].sum() <= _MAX_LEAF_SIZE:
            slots[-1] += extra_leaves.sum(axis=0)
        else:
            insert_indices += [region.last_leaf + 1] * len(extra_leaves)
            overflow.extend(extra_leaves)
        tree.replace(region.first_leaf, slots)
    if not overflow:
        return tree
    leaves = np.insert(tree.leaves, insert_indices, overflow, axis=0)
    return SegmentTree.over(leaves[leaves[:, CHARACTERS] > 0])

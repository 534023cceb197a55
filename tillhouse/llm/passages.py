"""Deduplicate passages across documents using a sparse suffix array.

1. Find the most frequent word n-grams, so that minimisers can avoid them.
2. Sample each text's suffixes at its minimisers (about one word in twenty) and count only their anchors.
3. Shuffle suffixes and their context by anchor, for anchors that occur in multiple documents.
4. Sort each group, compare adjacent suffixes and extend matches in both directions (:mod:`~tillhouse.llm.suffixes`).
5. Join the matched spans back to their documents and remove them.

To handle skew, an anchor shared by many documents is salted into multiple splits. Each split resolves its local
duplicates and emits a *claim* (a window hash) for the first local occurrence of each window. The claim with the
smallest document id keeps the window, so the result does not depend on the splitting.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.llm.arrays import (
    to_binary_column,
    from_binary_column,
    run_start_mask,
    to_list_column,
    from_list_column,
    mixed,
    lengths_to_offsets,
    lengths_to_row_indices,
    concat_ranges,
)
from tillhouse.llm.corpus import select_id_and_text, text_hash
from tillhouse.llm.suffixes import (
    SYMBOL_DTYPE,
    Suffixes,
    remove_spans,
    merge_overlapping_spans,
    find_frequent_ngrams,
    group_equal_windows,
    hash_windows,
)
from tillhouse.llm.tasks import Columns, map_chunks, map_small_groups
from tillhouse.llm.words import Words
from tillhouse.runtime import materialize_as_parquet

_SuffixSelector = Callable[[Words], Suffixes]

# An n-gram is frequent if it occurs in this many texts of one batch. This affects performance only, not results.
_MIN_TEXTS_PER_NGRAM = 3
_MAX_FREQUENT_NGRAMS = 2**17

_CONTEXT_SCHEMA = "group long, split boolean, doc_id long, text_hash long, starts array<int>, lead int, context binary"
_MATCH_SCHEMA = "doc_id long, text_hash long, start int, end int, claim long"
_CLEANED_SCHEMA = "doc_id long, text string, n_words long, n_removed_words long, spans array<struct<start: int, end: int>>"


@dataclass(frozen=True)
class PassageRemover:
    """Removes every sequence of ``min_words`` consecutive words that also occurs in a document with a smaller id.

    The first document containing a passage keeps it, and repeats within a single document are kept. Words are compared
    exactly, ignoring the whitespace between them. ``anchor_words`` and ``part_documents`` affect only performance.

    Texts that are null, are shorter than ``min_words`` or have a null id are returned unchanged. Rows with the same id
    are each cleaned, but are not deduplicated against each other. Empty input gives empty output.
    """

    min_words: int = 50
    anchor_words: int = 12
    part_documents: int = 1_000

    def __post_init__(self) -> None:
        if not 1 <= self.anchor_words <= self.min_words:
            raise ValueError("An anchor must have between one and min_words words.")

    def report(self, documents: DataFrame) -> DataFrame:
        """Return ``doc_id``, cleaned ``text``, original ``n_words``, ``n_removed_words`` and ``spans`` for each row.

        Spans are zero-based, half-open ranges of removed words. Other columns are ignored.
        """
        return self._cleaned(select_id_and_text(documents))

    def rewrite(self, documents: DataFrame) -> DataFrame:
        """Return the documents with cleaned text and all other columns, dropping those with every word removed."""
        metadata = (
            F.struct("*")
            .withField("text", F.lit(None).cast("string"))
            .alias("document")
        )
        cleaned = self._cleaned(select_id_and_text(documents, metadata))
        should_keep = (F.col("n_removed_words") == 0) | (
            F.col("n_removed_words") < F.col("n_words")
        )
        restored = F.col("document").withField("text", F.col("text")).alias("document")
        return cleaned.filter(should_keep).select(restored).select("document.*")

    def _cleaned(self, texts: DataFrame) -> DataFrame:
        select = partial(
            Suffixes.select,
            window_words=self.min_words,
            anchor_words=self.anchor_words,
            common=self._common(texts),
        )
        # Both joins below use the same rows and join key, so Spark shuffles the texts only once.
        keyed = texts.withColumn("key", F.xxhash64("doc_id", text_hash()))
        candidates = keyed.join(
            _find_shared_anchors(texts, select, self.part_documents), "key"
        ).select("*", text_hash())
        contexts = map_chunks(
            candidates, partial(self._contexts, select=select), _CONTEXT_SCHEMA
        )
        matches = map_small_groups(contexts, "group", self._matches, _MATCH_SCHEMA)

        claim = F.col("claim")
        key = F.xxhash64("doc_id", "text_hash")
        min_doc_id = F.min("doc_id").over(Window.partitionBy(F.coalesce(claim, key)))
        duplicates = matches.withColumn(
            "lost", claim.isNull() | (F.col("doc_id") > min_doc_id)
        ).filter("lost")
        spans = duplicates.groupBy(key.alias("key")).agg(
            F.collect_set(F.struct("doc_id", "start", "end")).alias("cuts")
        )
        # Also match on doc_id, since hash keys can collide across billions of documents.
        doc_spans = F.filter("cuts", lambda span: span["doc_id"] == F.col("doc_id"))
        with_spans = keyed.join(spans, "key", "left").withColumn("cuts", doc_spans)
        passthrough_fields = [
            texts.select(name).schema.toNullable().toDDL() for name in texts.columns[2:]
        ]
        return map_chunks(
            with_spans,
            _remove_passages,
            ", ".join([_CLEANED_SCHEMA, *passthrough_fields]),
        )

    def _common(self, texts: DataFrame) -> np.ndarray:
        """Return the n-grams that recur most often within batches, with counts summed across all batches."""

        def count_ngrams(chunk: pa.RecordBatch) -> Columns:
            return dict(
                zip(
                    ["run", "texts"],
                    find_frequent_ngrams(
                        Words(chunk["text"]), self.anchor_words, _MIN_TEXTS_PER_NGRAM
                    ),
                )
            )

        counts = (
            map_chunks(texts.select("text"), count_ngrams, "run long, texts long")
            .groupBy("run")
            .sum("texts")
        )
        return (
            counts.orderBy(F.desc("sum(texts)"), "run")
            .limit(_MAX_FREQUENT_NGRAMS)
            .toArrow()["run"]
            .to_numpy()
        )

    def _contexts(self, chunk: pa.RecordBatch, select: _SuffixSelector) -> Columns:
        """Extract suffix contexts at shared anchors. Duplicates within a text (e.g. periodic text) share one row."""
        words = Words(chunk["text"])
        suffixes = select(words)
        split_counts = _get_split_counts(suffixes, chunk["shared"])
        shared_indices = np.flatnonzero(split_counts)
        context_hashes = suffixes.context_hashes(shared_indices, self.min_words)
        order = np.argsort(context_hashes, kind="stable")
        sorted_indices = shared_indices[order]
        bounds = np.flatnonzero(
            run_start_mask(context_hashes[order], suffixes.owners[sorted_indices])
        )
        unique_indices = sorted_indices[bounds]
        doc_indices = suffixes.owners[unique_indices]
        lengths = suffixes.lengths[unique_indices]
        salt = chunk["key"].to_numpy()[doc_indices] % split_counts[unique_indices]
        starts = (
            suffixes.starts[sorted_indices]
            - words.offsets[suffixes.owners[sorted_indices]]
        )
        return {
            "group": mixed(
                suffixes.anchors[unique_indices].view(np.uint64), salt.view(np.uint64)
            ).view(np.int64),
            "split": split_counts[unique_indices] > 1,
            "doc_id": chunk["doc_id"].take(doc_indices),
            "text_hash": chunk["text_hash"].take(doc_indices),
            "starts": to_list_column(starts, np.append(bounds, len(sorted_indices))),
            "lead": suffixes.leads[unique_indices],
            "context": to_binary_column(
                suffixes.symbols[
                    concat_ranges(suffixes.starts[unique_indices], lengths)
                ],
                lengths_to_offsets(lengths),
            ),
        }

    def _matches(self, contexts: pa.RecordBatch) -> Columns:
        """Return spans that also occur in an earlier document of the same group, plus claims for split groups."""
        symbols, offsets = from_binary_column(contexts["context"], SYMBOL_DTYPE)
        groups = contexts["group"].to_numpy()
        leads = contexts["lead"].to_numpy()
        suffixes, shifts, classes = group_equal_windows(
            groups, leads, symbols, offsets, self.min_words
        )
        doc_ids = contexts["doc_id"].to_numpy()[suffixes]
        min_doc_ids = np.full(len(classes), np.iinfo(np.int64).max)
        np.minimum.at(min_doc_ids, classes, doc_ids)
        is_duplicate = doc_ids > min_doc_ids[classes]
        starts, start_offsets = from_list_column(contexts["starts"])

        def to_doc_spans(
            rows: np.ndarray, low: np.ndarray, high: np.ndarray
        ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
            repeats = np.diff(start_offsets)[rows]
            indices = lengths_to_row_indices(repeats)
            context_starts = starts[concat_ranges(start_offsets[rows], repeats)]
            return (
                rows[indices],
                context_starts + low[indices],
                context_starts + high[indices],
            )

        context_spans = merge_overlapping_spans(
            suffixes[is_duplicate],
            shifts[is_duplicate],
            shifts[is_duplicate] + self.min_words,
        )
        duplicate_spans = merge_overlapping_spans(*to_doc_spans(*context_spans))

        is_unresolved = ~is_duplicate & np.asarray(contexts["split"])[suffixes]
        unresolved_rows = suffixes[is_unresolved]
        shifts = shifts[is_unresolved]
        unresolved_spans = to_doc_spans(
            unresolved_rows, shifts, shifts + self.min_words
        )
        window_hashes = hash_windows(
            symbols, offsets[unresolved_rows] + shifts, self.min_words
        ).view(np.int64)
        window_hashes = pa.array(
            np.repeat(window_hashes, np.diff(start_offsets)[unresolved_rows])
        )

        rows, low, high = map(np.concatenate, zip(duplicate_spans, unresolved_spans))
        return {
            "doc_id": contexts["doc_id"].take(rows),
            "text_hash": contexts["text_hash"].take(rows),
            "start": low,
            "end": high,
            "claim": pa.concat_arrays(
                [pa.nulls(len(duplicate_spans[0]), pa.int64()), window_hashes]
            ),
        }


def _find_shared_anchors(
    texts: DataFrame, select: _SuffixSelector, docs_per_split: int
) -> DataFrame:
    """Return each text's ``key`` and the anchors ``shared`` with other texts, with each anchor's split count."""

    def extract_anchors(chunk: pa.RecordBatch) -> Columns:
        suffixes = select(Words(chunk["text"]))
        order = np.lexsort((suffixes.anchors, suffixes.owners))
        unique_indices = order[
            run_start_mask(suffixes.owners[order], suffixes.anchors[order])
        ]
        return {
            "key": chunk["key"].take(suffixes.owners[unique_indices]),
            "anchor": suffixes.anchors[unique_indices],
        }

    keyed = texts.dropna(subset="doc_id").select(
        F.xxhash64("doc_id", text_hash()).alias("key"), "text"
    )
    anchors = materialize_as_parquet(
        map_chunks(keyed, extract_anchors, "key long, anchor long"), "anchors"
    )
    anchor_counts = anchors.groupBy("anchor").count().filter(F.col("count") > 1)
    n_splits = F.ceil(F.col("count") / docs_per_split).cast("int").alias("parts")
    # Materialize both sides so each comes directly from a shuffle, which lets Spark apply its skew join optimization.
    shared = anchors.join(
        materialize_as_parquet(
            anchor_counts.select("anchor", n_splits), "shared-anchors"
        ),
        "anchor",
    )
    return shared.groupBy("key").agg(
        F.collect_set(F.struct("anchor", "parts")).alias("shared")
    )


def _get_split_counts(suffixes: Suffixes, shared_anchors: pa.Array) -> np.ndarray:
    """Return the split count for each suffix's anchor, or zero if the anchor is not in ``shared_anchors``."""
    entries = shared_anchors.flatten()
    anchors = entries.field("anchor").to_numpy()
    split_counts = entries.field("parts").to_numpy()
    order = np.argsort(anchors)
    indices = order.take(
        np.searchsorted(anchors, suffixes.anchors, sorter=order), mode="clip"
    )
    return np.where(anchors[indices] == suffixes.anchors, split_counts[indices], 0)


def _remove_passages(chunk: pa.RecordBatch) -> Columns:
    words = Words(chunk["text"])
    raw_spans = chunk["cuts"].flatten()
    doc_indices = lengths_to_row_indices(
        chunk["cuts"].value_lengths().fill_null(0).to_numpy()
    )
    doc_indices, starts, ends = merge_overlapping_spans(
        doc_indices,
        raw_spans.field("start").to_numpy(),
        raw_spans.field("end").to_numpy(),
    )
    cleaned = to_binary_column(*remove_spans(words, doc_indices, starts, ends)).view(
        pa.large_string()
    )
    spans = pa.StructArray.from_arrays([starts, ends], ["start", "end"])
    return {
        "text": pc.if_else(chunk["text"].is_valid(), cleaned, None),
        "n_words": words.counts,
        "n_removed_words": np.bincount(doc_indices, ends - starts, len(chunk)).astype(
            np.int64
        ),
        "spans": to_list_column(spans, lengths_to_offsets(words.per_text(doc_indices))),
    }

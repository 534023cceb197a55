"""Near-duplicate detection using SimHash, with Golay-code fuzzy hashing for candidate generation.

Fingerprints are deduplicated before any comparison. Distinct fingerprints are bucketed by their
:mod:`~tillhouse.llm.golay` keys, and each bucket verifies its candidate pairs and emits only a spanning forest.
Oversized buckets are split further using the pigeonhole principle, which bounds per-task work without losing matches.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tillhouse.llm import golay
from tillhouse.llm.arrays import mixed, lengths_to_row_indices, concat_ranges
from tillhouse.llm.corpus import select_id_and_text, text_hash, join_decisions
from tillhouse.llm.tasks import Columns, map_chunks, map_partitions, map_small_groups
from tillhouse.llm.words import ASCII_LOWER_CASE, Words
from tillhouse.operators.columns import union_all
from tillhouse.operators.graphs import connected_components
from tillhouse.runtime import materialize_as_parquet

HASH_SEED = 42

_BITS_OF_BYTE = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
).astype(float)
_BUCKET_ENTRY_SCHEMA = "bucket long, fingerprint long, free_bits long"


def find_near_duplicates(
    documents_df: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    max_bucket_size: int = 16_384,
) -> DataFrame:
    """Return ``doc_id``, ``text_hash``, ``fingerprint`` and ``component_id`` for every row, including duplicates.

    Fingerprints within Hamming distance ``max_distance`` are connected, and ``component_id`` is the smallest id in
    the connected component. Null and empty texts have fingerprint zero and are matched like any other text. Rows with
    a null id still connect other rows, but a component of only such rows has a null id. Other columns are ignored.
    """
    fingerprints_df = materialize_as_parquet(
        compute_fingerprints(documents_df, shingle_words), "fingerprints"
    )
    distinct_df = materialize_as_parquet(
        fingerprints_df.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")),
        "fingerprint-classes",
    )
    edges_df = build_similarity_edges(
        distinct_df.select("fingerprint"), max_distance, max_bucket_size
    )
    components_df = connected_components(edges_df, "one", "other").withColumnRenamed(
        "node", "fingerprint"
    )
    members_df = materialize_as_parquet(
        components_df.join(distinct_df, "fingerprint"), "linked-fingerprints"
    )
    min_ids_df = materialize_as_parquet(
        members_df.groupBy("component").agg(F.min("first_id").alias("leader")),
        "group-leaders",
    )
    relabelled_df = members_df.join(min_ids_df, "component").select(
        "fingerprint", F.col("leader").alias("first_id")
    )
    component_ids_df = (
        distinct_df.unionByName(relabelled_df)
        .groupBy("fingerprint")
        .agg(F.min("first_id").alias("component_id"))
    )
    return fingerprints_df.join(
        materialize_as_parquet(component_ids_df, "components"), "fingerprint"
    ).select(*fingerprints_df.columns, "component_id")


def select_representatives(documents_df: DataFrame, groups_df: DataFrame) -> DataFrame:
    """Return the full row with the smallest id in each group found by :func:`find_near_duplicates`.

    Ties are deduplicated to one row. Groups with only null ids keep one row per distinct fingerprint.
    """
    candidates_df = groups_df.filter(F.col("doc_id").eqNullSafe(F.col("component_id")))
    representatives_df = candidates_df.groupBy("doc_id", "fingerprint").agg(
        F.min("text_hash").alias("text_hash"), (F.count("*") > 1).alias("tied")
    )
    representatives_df = materialize_as_parquet(representatives_df, "representatives")
    joined_df = join_decisions(
        documents_df, representatives_df, doc_id=F.col("doc_id"), text_hash=text_hash()
    )
    result_dfs = [joined_df.filter(~F.col("tied"))]
    if not representatives_df.filter("tied").isEmpty():
        result_dfs.append(
            joined_df.filter("tied").dropDuplicates(["doc_id", "fingerprint"])
        )
    return union_all(df.select("document") for df in result_dfs).select("document.*")


def compute_fingerprints(documents_df: DataFrame, shingle_words: int = 4) -> DataFrame:
    """Return ``doc_id``, ``text_hash`` and the signed fingerprint from :func:`fingerprint_texts` for every row."""
    return map_chunks(
        select_id_and_text(documents_df, text_hash()),
        lambda chunk: {"fingerprint": fingerprint_texts(chunk["text"], shingle_words)},
        "doc_id long, text_hash long, fingerprint long",
    )


def fingerprint_texts(texts: pa.Array, shingle_words: int) -> np.ndarray:
    """Compute each text's SimHash: a bit is set if it is set in more than half of the shingles' XXH64 hashes.

    A shingle is ``shingle_words`` ASCII-lowercased words joined by spaces. A shorter text is a single shingle.
    """
    words = Words(texts, ASCII_LOWER_CASE)
    normalized_text, offsets = words.single_spaced()
    shingle_counts = np.maximum(words.counts - shingle_words + 1, words.counts > 0)
    text_indices = lengths_to_row_indices(shingle_counts)
    first_words = concat_ranges(words.offsets[:-1], shingle_counts)
    starts = offsets[first_words]
    ends = (
        offsets[
            np.minimum(first_words + shingle_words, words.offsets[text_indices + 1])
        ]
        - 1
    )
    digests = [
        xxh64_intdigest(normalized_text[start:end], HASH_SEED)
        for start, end in zip(starts.data, ends.data)
    ]
    hash_bytes = np.array(digests, "<u8").view(np.uint8).reshape(-1, 8)
    bin_offsets = text_indices << 8
    histograms = (
        np.bincount(bin_offsets | byte, minlength=len(texts) << 8)
        for byte in hash_bytes.T
    )
    bit_counts = [
        histogram.reshape(-1, 256) @ _BITS_OF_BYTE for histogram in histograms
    ]
    return (
        np.packbits(
            2 * np.hstack(bit_counts) > shingle_counts[:, None],
            axis=1,
            bitorder="little",
        )
        .view("<i8")
        .ravel()
    )


def build_similarity_edges(
    distinct_df: DataFrame, max_distance: int = 4, max_bucket_size: int = 16_384
) -> DataFrame:
    """Return edges (``one``, ``other``) that span exactly the near-duplicate components of distinct fingerprints."""
    if not 0 <= max_distance <= golay.MAX_DISTANCE or max_bucket_size < 2 ** (
        max_distance + 1
    ):
        raise ValueError(
            f"The distance must be 0 to {golay.MAX_DISTANCE}, and a bucket hold 2 ** (distance + 1)."
        )

    def assign_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            fingerprints = batch["fingerprint"].to_numpy()
            row_indices, bucket_keys = golay.fuzzy_keys(fingerprints)
            yield _BucketEntries(
                bucket_keys, fingerprints[row_indices], np.full(len(bucket_keys), -1)
            )._asdict()

    def split_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        return (
            _BucketEntries.of(batch).split(max_distance)._asdict() for batch in batches
        )

    entries_df = map_partitions(distinct_df, assign_buckets, _BUCKET_ENTRY_SCHEMA)
    bounded_dfs = []
    while True:
        oversized_df = materialize_as_parquet(
            entries_df.groupBy("bucket")
            .count()
            .filter(F.col("count") > max_bucket_size),
            "crowded-buckets",
        )
        if oversized_df.isEmpty():
            break
        bounded_dfs.append(entries_df.join(oversized_df, "bucket", "anti"))
        entries_df = materialize_as_parquet(
            map_partitions(
                entries_df.join(oversized_df, "bucket", "semi"),
                split_buckets,
                _BUCKET_ENTRY_SCHEMA,
            ),
            "split-buckets",
        )
    verify_candidates = partial(_build_spanning_forest, max_distance=max_distance)
    return map_small_groups(
        union_all([*bounded_dfs, entries_df]),
        "bucket",
        verify_candidates,
        "one long, other long",
    )


class _BucketEntries(NamedTuple):
    """Bucketed fingerprints. Members of a bucket are known to match on all bits outside its ``free_bits`` mask."""

    bucket: np.ndarray
    fingerprint: np.ndarray
    free_bits: np.ndarray

    @classmethod
    def of(cls, batch: pa.RecordBatch) -> _BucketEntries:
        return cls(*(batch[name].to_numpy() for name in cls._fields))

    def split(self, max_distance: int) -> _BucketEntries:
        """Rebucket on ``max_distance + 1`` bands of the free bits. Near duplicates share at least one band."""
        num_bands = max_distance + 1
        masks, mask_indices = np.unique(
            self.free_bits.view(np.uint64), return_inverse=True
        )
        bits_by_mask = [
            [1 << bit for bit in range(64) if mask >> bit & 1]
            for mask in masks.tolist()
        ]
        band_masks = np.array(
            [
                [sum(bits[band::num_bands]) for bits in bits_by_mask]
                for band in range(num_bands)
            ],
            np.uint64,
        )
        band_masks = band_masks[:, mask_indices]
        buckets = mixed(
            mixed(band_masks, self.bucket.view(np.uint64)),
            self.fingerprint.view(np.uint64) & band_masks,
        )
        free_bits = self.free_bits & ~band_masks.view(np.int64)
        return _BucketEntries(
            buckets.view(np.int64).ravel(),
            np.tile(self.fingerprint, num_bands),
            free_bits.ravel(),
        )


def _build_spanning_forest(buckets: pa.RecordBatch, max_distance: int) -> Columns:
    """Verify candidate pairs in complete buckets and link each fingerprint to the smallest in its component."""
    entries = _BucketEntries.of(buckets).split(max_distance)
    order = np.argsort(entries.bucket)
    bucket_keys = entries.bucket[order]
    fingerprints = entries.fingerprint[order]
    nodes, node_ids = np.unique(buckets["fingerprint"].to_numpy(), return_inverse=True)
    node_ids = node_ids[order % len(buckets)]
    roots = np.arange(len(nodes))
    indices, step = np.arange(len(bucket_keys)), 1
    while len(indices):
        indices = indices[indices + step < len(bucket_keys)]
        indices = indices[bucket_keys[indices] == bucket_keys[indices + step]]
        matches = indices[
            np.bitwise_count(
                (fingerprints[indices] ^ fingerprints[indices + step]).view(np.uint64)
            )
            <= max_distance
        ]
        _union_sets(roots, node_ids[matches], node_ids[matches + step])
        step += 1
    is_child = roots != np.arange(len(nodes))
    return {"one": nodes[is_child], "other": nodes[roots[is_child]]}


def _union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Union each pair's sets in place. On entry and exit, every node points directly to the smallest in its set."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots != roots[roots]).any():
            roots[:] = roots[roots]

"""Read and write a tokenized corpus, Huffman-coded using its own token frequencies.

```text
FOLDER/code.json    canonical code length for each token id, and the number of tokens per block
FOLDER/shards/      Parquet files in ascending doc_id order, one row per document:
                    doc_id, start (global token offset), n_tokens, checkpoints (bit offset of each block), bits
```

Parquet is only the container. It lets Spark commit the files safely on any file system, and lets readers seek directly
to a document or token offset. ``code.json`` is written last, so its presence marks the output as complete.
"""

from __future__ import annotations

import json
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.llm.arrays import (
    to_binary_column,
    from_binary_column,
    to_list_column,
    from_list_column,
    lengths_to_offsets,
    lengths_to_row_indices,
    concat_ranges,
)
from tillhouse.llm.huffman import EncodedRows, HuffmanCode, code_lengths
from tillhouse.llm.tasks import Columns, split_batches, map_chunks, map_partitions
from tillhouse.llm.tokenizing import TOKEN_ID_DTYPE, Vocabulary, tokenize
from tillhouse.runtime import materialize_as_parquet
from tillhouse.storage import read_text, write_text

_SHARD_SCHEMA = (
    "doc_id long, start long, n_tokens long, checkpoints array<long>, bits binary"
)


def write(
    documents: DataFrame,
    folder: str,
    vocabulary: Vocabulary,
    end_id: int,
    max_bits: int = 20,
    block_ids: int = 256,
    shard_ids: int = 2**24,
) -> None:
    """Tokenize each full text once, append ``end_id`` and write the Huffman-coded token ids to a new folder.

    A shard holds about ``shard_ids`` tokens, or more if the shard count would exceed the number of shuffle partitions.

    A null or empty text is stored as just ``end_id``. Rows with a null ``doc_id`` sort first. Rows with a duplicate
    ``doc_id`` are all stored, ordered by ``bits``. Extra columns are ignored. Empty input gives a readable, empty corpus.
    """
    tokens_df = materialize_as_parquet(
        tokenize(documents, vocabulary, end_id), "tokens", compression="zstd"
    )
    frequencies = _count_token_ids(tokens_df)
    code = HuffmanCode(code_lengths(frequencies, max_bits), block_ids)
    max_shards = int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    bounds = _compute_shard_bounds(
        tokens_df, min(math.ceil(frequencies.sum() / shard_ids), max_shards)
    )
    shard_offsets = _compute_shard_offsets(tokens_df, bounds)

    def compress(chunk: pa.RecordBatch) -> Columns:
        encoded = code.encode(*from_binary_column(chunk["ids"], TOKEN_ID_DTYPE))
        shard_indices = _assign_shards(chunk, bounds)
        return {
            "shard": shard_indices,
            "shard_start": shard_offsets[shard_indices],
            "checkpoints": to_list_column(
                encoded.checkpoints, encoded.checkpoint_offsets
            ),
            "bits": to_binary_column(encoded.data, encoded.byte_offsets),
        }

    # Compress before sorting so that only compressed data is shuffled.
    schema = "shard int, shard_start long, doc_id long, n_tokens long, checkpoints array<long>, bits binary"
    encoded_df = map_chunks(
        tokens_df, compress, schema, sized_by="ids"
    ).repartitionById(len(shard_offsets), F.col("shard"))
    cumulative_window = (
        Window.partitionBy("shard")
        .orderBy("doc_id", "bits")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    start = (
        F.col("shard_start")
        + F.sum("n_tokens").over(cumulative_window)
        - F.col("n_tokens")
    )
    shards_df = encoded_df.select(
        "doc_id", start.alias("start"), "n_tokens", "checkpoints", "bits"
    )
    shards_df.write.parquet(f"{folder}/shards", compression="none")
    metadata = {"block_ids": block_ids, "lengths": code.lengths.tolist()}
    write_text(documents.sparkSession, f"{folder}/code.json", json.dumps(metadata))


def read(spark: SparkSession, folder: str) -> DataFrame:
    """Read ``doc_id``, ``start``, ``n_tokens`` and the decoded ``ids`` of every stored document."""
    code = read_huffman_code(spark, folder)

    def decompress(chunk: pa.RecordBatch) -> Columns:
        token_counts = chunk["n_tokens"].to_numpy()
        encoded = EncodedRows(
            *from_binary_column(chunk["bits"]), *from_list_column(chunk["checkpoints"])
        )
        return {
            "ids": to_binary_column(
                code.decode(encoded, token_counts).astype(TOKEN_ID_DTYPE, copy=False),
                lengths_to_offsets(token_counts),
            )
        }

    return map_chunks(
        _read_shards(spark, folder),
        decompress,
        "doc_id long, start long, n_tokens long, ids binary",
        "bits",
    )


def read_range(spark: SparkSession, folder: str, start: int, end: int) -> DataFrame:
    """Read ``doc_id``, ``start`` and ``ids`` for the document slices in the global token range ``[start, end)``.

    Only the blocks that overlap the range are decoded, and only the row groups that contain them are read.
    """
    code = read_huffman_code(spark, folder)

    def decompress_range(chunk: pa.RecordBatch) -> Columns:
        doc_starts = chunk["start"].to_numpy()
        low = np.maximum(start - doc_starts, 0)
        high = np.minimum(end - doc_starts, chunk["n_tokens"].to_numpy())
        first_block, offset_in_block = np.divmod(low, code.block_ids)
        block_counts = -(-high // code.block_ids) - first_block
        rows = lengths_to_row_indices(block_counts)
        blocks = concat_ranges(first_block, block_counts)
        encoded = EncodedRows(
            *from_binary_column(chunk["bits"]), *from_list_column(chunk["checkpoints"])
        )
        bit_offsets = (
            8 * encoded.byte_offsets[rows]
            + encoded.checkpoints[encoded.checkpoint_offsets[rows] + blocks]
        )
        ids = code.decode_blocks(
            encoded.data,
            bit_offsets,
            np.minimum(high[rows] - blocks * code.block_ids, code.block_ids),
        )
        range_indices = concat_ranges(
            lengths_to_offsets(high - low + offset_in_block)[:-1] + offset_in_block,
            high - low,
        )
        return {
            "start": doc_starts + low,
            "ids": to_binary_column(
                ids[range_indices].astype(TOKEN_ID_DTYPE),
                lengths_to_offsets(high - low),
            ),
        }

    overlap_start = F.greatest("start", F.lit(start))
    overlap_end = F.least(F.col("start") + F.col("n_tokens"), F.lit(end))
    shards_df = _read_shards(spark, folder)
    first_doc_start = (
        shards_df.filter(F.col("start") <= start).agg(F.max("start")).first()[0] or 0
    )
    overlapping_df = shards_df.filter(
        F.col("start").between(first_doc_start, end - 1) & (overlap_start < overlap_end)
    )
    return map_chunks(
        overlapping_df, decompress_range, "doc_id long, start long, ids binary", "bits"
    )


def read_huffman_code(spark: SparkSession, folder: str) -> HuffmanCode:
    """Load the Huffman code used to write the corpus in ``folder``."""
    metadata = json.loads(read_text(spark, f"{folder}/code.json"))
    return HuffmanCode(np.array(metadata["lengths"], np.uint8), metadata["block_ids"])


def _read_shards(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(_SHARD_SCHEMA).parquet(f"{folder}/shards")


def _count_token_ids(tokens_df: DataFrame) -> np.ndarray:
    """Count occurrences of each token id. Tasks pre-aggregate by id, and the driver collects one row per id."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        totals = np.zeros(0, np.int64)
        for chunk in split_batches(batches, "ids"):
            counts = np.bincount(
                from_binary_column(chunk["ids"], TOKEN_ID_DTYPE)[0],
                minlength=len(totals),
            )
            totals = counts + np.pad(totals, (0, len(counts) - len(totals)))
        yield {"number": np.flatnonzero(totals), "total": totals[totals > 0]}

    return _collect_totals(
        map_partitions(
            tokens_df.select("ids"), count_partition, "number int, total long"
        )
    )


def _compute_shard_bounds(tokens_df: DataFrame, num_shards: int) -> np.ndarray:
    """Return the inclusive upper ``doc_id`` bound of each shard but the last, roughly balancing document counts."""
    if num_shards < 2:
        return np.zeros(0, np.int64)
    quantiles = F.lit(np.arange(1, num_shards) / num_shards)
    bounds = tokens_df.agg(
        F.percentile_approx("doc_id", quantiles, max(10_000, 10 * num_shards))
    ).first()[0]
    return np.unique(np.array(bounds or [], np.int64))


def _assign_shards(batch: pa.RecordBatch, bounds: np.ndarray) -> np.ndarray:
    return np.searchsorted(
        bounds, batch["doc_id"].fill_null(np.iinfo(np.int64).min).to_numpy()
    )


def _compute_shard_offsets(tokens_df: DataFrame, bounds: np.ndarray) -> np.ndarray:
    """Return the global token offset at which each shard starts."""

    def emit_shard_sizes(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        return (
            {"number": _assign_shards(batch, bounds), "total": batch["n_tokens"]}
            for batch in batches
        )

    sizes_df = map_partitions(
        tokens_df.select("doc_id", "n_tokens"),
        emit_shard_sizes,
        "number int, total long",
    )
    return lengths_to_offsets(_collect_totals(sizes_df, len(bounds) + 1))[:-1]


def _collect_totals(df: DataFrame, min_length: int = 0) -> np.ndarray:
    """Sum ``total`` by ``number`` into an array indexed by ``number``, with at least ``min_length`` elements."""
    sums = df.groupBy("number").agg(F.sum("total").alias("total")).toArrow()
    indices = sums["number"].to_numpy()
    totals = np.zeros(max(min_length, indices.max(initial=-1) + 1), np.int64)
    totals[indices] = sums["total"].to_numpy()
    return totals

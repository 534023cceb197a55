"""Bin-pack documents into fixed-capacity training sequences, splitting only documents that exceed the capacity.

Pieces are hash-partitioned into shards of bounded size. Each shard runs the grouping genetic algorithm in
:mod:`~tillhouse.llm.genetic` as an island model: islands evolve in separate tasks, and each island's best packing
migrates to the next island between epochs. The search uses only lengths; token ids are joined back at the end.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.llm.arrays import to_binary_column, lengths_to_row_indices, concat_ranges
from tillhouse.llm.corpus import select_id_and_text
from tillhouse.llm.genetic import GeneticBinPacker
from tillhouse.llm.tasks import Columns, map_chunks, map_groups
from tillhouse.llm.tokenizing import ENCODING_CHUNK_BYTES, Vocabulary
from tillhouse.runtime import materialize_as_parquet

_PACKING_SCHEMA = (
    "shard int, island int, lengths array<int>, packing array<int>, cost double"
)


@dataclass(frozen=True)
class EvolutionConfig:
    """Genetic search settings. Each shard wastes half a sequence on average, however well it is packed."""

    shard_pieces: int = 8192
    islands: int = 3
    population: int = 4
    epochs: int = 3
    generations: int = 6
    seed: int = 0


def split_into_pieces(
    documents: DataFrame, vocabulary: Vocabulary, end_id: int, capacity: int
) -> DataFrame:
    """Tokenize each document, append ``end_id`` and split the result into pieces of at most ``capacity`` tokens.

    Returns ``doc_id``, ``piece``, ``start``, ``length`` and ``ids``. A null or empty text produces one piece containing
    only ``end_id``. Duplicate rows and rows with a null id are processed normally, and other columns are ignored.
    """

    def tokenize_and_split(chunk: pa.RecordBatch) -> Columns:
        token_ids, offsets = vocabulary.encode(chunk["text"]).ended_with(end_id)
        piece_counts = -(-np.diff(offsets) // capacity)
        doc_indices = lengths_to_row_indices(piece_counts)
        piece_indices = concat_ranges(0, piece_counts)
        bounds = np.append(
            offsets[doc_indices] + piece_indices * capacity, len(token_ids)
        )
        return {
            "doc_id": chunk["doc_id"].take(doc_indices),
            "piece": piece_indices,
            "start": piece_indices * capacity,
            "length": np.diff(bounds),
            "ids": to_binary_column(token_ids, bounds),
        }

    schema = "doc_id long, piece int, start long, length long, ids binary"
    return map_chunks(
        select_id_and_text(documents),
        tokenize_and_split,
        schema,
        chunk_bytes=ENCODING_CHUNK_BYTES,
    )


def pack_pieces(
    pieces: DataFrame, capacity: int, evolution: EvolutionConfig = EvolutionConfig()
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset``, filling each sequence contiguously from zero.

    Only ``length`` is used; null counts as zero, and a value outside 0 to ``capacity`` raises ``ValueError``. Duplicate
    rows are packed separately. Other columns are preserved, but existing ``sequence_id`` and ``offset`` columns are
    replaced. The packing is deterministic for a given table and settings, and empty input gives empty output.
    """
    length = F.coalesce(F.col("length"), F.lit(0)).cast("int").alias("length")
    piece = F.struct("*").alias("piece")
    indexed = pieces.drop("sequence_id", "offset").select(
        piece, length, F.monotonically_increasing_id().alias("row")
    )
    indexed = materialize_as_parquet(indexed, "pieces")
    n_pieces, n_invalid = indexed.agg(
        F.count("*"), F.count_if(~F.col("length").between(0, capacity))
    ).first()
    if n_invalid:
        raise ValueError(f"{n_invalid} pieces have a length outside 0 to {capacity}.")

    shard = F.pmod(
        F.hash("row"), F.lit(max(1, math.ceil(n_pieces / evolution.shard_pieces)))
    ).alias("shard")
    members = F.sort_array(F.collect_list(F.struct("row", "length"))).alias("members")
    shards = indexed.groupBy(shard).agg(members)
    packings = _find_best_packings(
        shards.select("shard", F.col("members.length").alias("lengths")),
        capacity,
        evolution,
    )
    assignments = shards.join(packings, "shard").select(
        "shard", F.inline(F.arrays_zip("members", "packing"))
    )
    sequence_id = F.shiftleft(F.col("shard").cast("long"), 32) + F.col("packing")
    assignments = assignments.select("members.*", sequence_id.alias("sequence_id"))
    offset = F.sum("length").over(
        Window.partitionBy("sequence_id").orderBy("row")
    ) - F.col("length")
    packed = indexed.join(
        assignments.select("row", "sequence_id", offset.alias("offset")), "row"
    )
    return packed.select("piece.*", "sequence_id", "offset")


def build_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence: concatenated ``ids``, total ``length``, ``doc_ids`` and their start ``offsets``."""
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    return packed.groupBy("sequence_id").agg(
        F.aggregate(
            sorted_pieces["ids"], F.lit(b""), lambda acc, ids: F.concat(acc, ids)
        ).alias("ids"),
        F.sum("length").alias("length"),
        sorted_pieces["doc_id"].alias("doc_ids"),
        sorted_pieces["offset"].alias("offsets"),
    )


def _find_best_packings(
    shards: DataFrame, capacity: int, evolution: EvolutionConfig
) -> DataFrame:
    """Return the lowest-cost ``packing`` of ``lengths`` for each ``shard``, across all of its islands."""
    island_id = F.explode(F.sequence(F.lit(0), F.lit(evolution.islands - 1)))
    packings = shards.withColumn("island", island_id)
    for epoch in range(evolution.epochs):
        run_epoch = partial(
            _evolve_island, epoch=epoch, capacity=capacity, evolution=evolution
        )
        packings = map_groups(packings, ["shard", "island"], run_epoch, _PACKING_SCHEMA)
    return packings.groupBy("shard").agg(
        F.min(F.struct("cost", "packing"))["packing"].alias("packing")
    )


def _evolve_island(
    residents: pa.Table, epoch: int, capacity: int, evolution: EvolutionConfig
) -> Columns:
    """Return an island's next population, plus a copy of its best packing for the next island in the ring topology."""
    shard = residents["shard"][0].as_py()
    island_id = residents["island"][0].as_py()
    lengths = residents["lengths"].drop_null()[0].values.to_numpy()
    packer = GeneticBinPacker(
        lengths,
        capacity,
        np.random.default_rng([evolution.seed, shard, island_id, epoch]),
    )
    if epoch:
        # Row order is not guaranteed, so sort to keep task retries deterministic.
        packings = sorted(
            (packing.values.to_numpy() for packing in residents["packing"]),
            key=np.ndarray.tobytes,
        )
    else:
        packings = packer.founders(evolution.population)
    survivors = packer.evolve(packings, evolution.population, evolution.generations)
    output_packings = [*survivors, survivors[0]]
    return {
        "shard": [shard] * len(output_packings),
        "island": [island_id] * len(survivors) + [(island_id + 1) % evolution.islands],
        "lengths": [lengths] + [None] * len(survivors),
        "packing": [packing.astype(np.int32) for packing in output_packings],
        "cost": [packer.cost(packing) for packing in output_packings],
    }

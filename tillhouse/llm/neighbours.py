"""Approximate nearest neighbour search by Euclidean distance, using a vantage-point tree per shard of vectors.

Vector tables have ``vec_id`` and ``embedding`` columns; other columns are ignored. A row is skipped if its id is null
or its vector is null, empty, all zeros or contains a null or non-finite value. Vectors of different dimensions are
never compared. Duplicate rows count as separate candidates.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.llm.arrays import from_list_column
from tillhouse.llm.tasks import Columns, map_groups, map_partitions
from tillhouse.llm.vantage_tree import NearestNeighbours, VantageTree
from tillhouse.runtime import new_scratch_folder, materialize_as_parquet

EXACT = 1.0
# Gives over 90% recall on normally distributed vectors in 4 to 64 dimensions.
RELAXED = 2.0

# Approximate limit on the vector elements in a query block (32 MB).
_MAX_BLOCK_ELEMENTS = 2**22
# Query vector elements per tree traversal. Computing distances to a leaf takes this many times the leaf size.
_MAX_TRAVERSAL_ELEMENTS = 2**17
_SEARCH_RESULT_SCHEMA = "query_id long, vec_id long, score double"


def build_index(
    vectors: DataFrame, shard_size: int = 4096, leaf_size: int = 64
) -> DataFrame:
    """Build an index of all valid vectors, with one row per tree. The index can be saved and searched later."""
    if leaf_size < 2:
        raise ValueError("A leaf must hold at least two vectors.")

    def build_trees(shard: pa.Table) -> Columns:
        trees = [
            VantageTree.build(ids, points, leaf_size)
            for ids, points in _group_by_dimension(shard)
        ]
        return {
            "leaf_size": [leaf_size] * len(trees),
            "ids": [tree.ids for tree in trees],
            "points": [tree.points.ravel() for tree in trees],
            "shells": [tree.shells.tobytes() for tree in trees],
        }

    embedding_type = dict(vectors.dtypes)["embedding"]
    schema = f"leaf_size int, ids array<long>, points {embedding_type}, shells binary"
    # Hash the row values and partition id, so duplicates spread across shards and task retries assign the same shards.
    n_shards = max(1, math.ceil(vectors.count() / shard_size))
    shard = F.pmod(
        F.hash("vec_id", "embedding", F.spark_partition_id()), F.lit(n_shards)
    )
    sharded = _select_id_and_vector(vectors).withColumn("shard", shard)
    return materialize_as_parquet(
        map_groups(sharded, ["shard"], build_trees, schema), "vantage-trees"
    )


def search(
    index: DataFrame,
    queries: DataFrame,
    k: int = 10,
    relaxation: float = RELAXED,
    block_size: int = 65_536,
) -> DataFrame:
    """Return up to ``k`` nearest neighbours per query as ``query_id``, ``rank``, ``vec_id`` and distance ``score``.

    A query never matches its own id, and ties go to the smaller id. Query rows with the same id share one result list.
    A ``relaxation`` of :data:`EXACT` gives exact results. Larger values prune more, and the k-th distance found is at
    most ``relaxation`` times the true one; which neighbours are missed may then depend on which trees share a task.

    The index is scanned once per query block and never shuffled. A block has about ``block_size`` queries, or fewer
    if they would exceed 32 MB, and only one block is broadcast at a time.
    """
    if relaxation < EXACT or k < 1:
        raise ValueError("Both k and the relaxation must be at least one.")
    spark = index.sparkSession
    results_path = new_scratch_folder(spark, "neighbours")
    for block in _iter_query_blocks(queries, block_size):
        broadcast_queries = spark.sparkContext.broadcast(
            list(_group_by_dimension(block))
        )
        candidates = map_partitions(
            index,
            partial(
                _search_trees, asking=broadcast_queries, k=k, relaxation=relaxation
            ),
            _SEARCH_RESULT_SCHEMA,
        )
        _rank_top_k(candidates, k).drop("rank").write.parquet(
            results_path, mode="append"
        )
        broadcast_queries.destroy()
    return _rank_top_k(
        spark.read.schema(_SEARCH_RESULT_SCHEMA).parquet(results_path), k
    )


def recall(
    index: DataFrame, queries: DataFrame, k: int = 10, relaxation: float = RELAXED
) -> float:
    """Return recall@k for a search with ``relaxation``, or 1.0 if there are no true neighbours."""
    retrieved = (
        search(index, queries, k, relaxation)
        .select("query_id", "vec_id", F.lit(1).alias("hit"))
        .distinct()
    )
    joined = search(index, queries, k, EXACT).join(
        retrieved, ["query_id", "vec_id"], "left"
    )
    n_hits, n_expected = joined.agg(F.count("hit"), F.count("*")).first()
    return n_hits / n_expected if n_expected else 1.0


def _select_id_and_vector(vectors: DataFrame) -> DataFrame:
    return vectors.select(F.col("vec_id").cast("long"), "embedding").dropna()


def _iter_query_blocks(queries: DataFrame, block_size: int) -> Iterator[pa.Table]:
    """Yield the distinct queries in blocks. Deduplicating first keeps the hash partitioning balanced."""
    distinct_queries = materialize_as_parquet(
        _select_id_and_vector(queries).distinct(), "queries"
    )
    n_rows, n_elements = distinct_queries.agg(
        F.count("*"), F.zeroifnull(F.sum(F.size("embedding")))
    ).first()
    n_blocks = math.ceil(max(1, n_rows / block_size, n_elements / _MAX_BLOCK_ELEMENTS))
    for block in range(n_blocks):
        yield distinct_queries.filter(
            F.pmod(F.hash("vec_id", "embedding"), F.lit(n_blocks)) == block
        ).toArrow()


def _search_trees(
    index: Iterator[pa.RecordBatch], asking: Broadcast, k: int, relaxation: float
) -> Iterator[Columns]:
    """Yield each query's nearest neighbours across a partition's trees. Results from one tree help prune the next."""
    searches = []
    for ids, points in asking.value:
        step = math.ceil(_MAX_TRAVERSAL_ELEMENTS / points.shape[1])
        searches += [
            NearestNeighbours(ids[i : i + step], points[i : i + step], k)
            for i in range(0, len(ids), step)
        ]
    for tree in (tree for batch in index for tree in _deserialize_trees(batch)):
        for nearest in searches:
            if nearest.queries.shape[1] == tree.points.shape[1]:
                tree.search(nearest, relaxation)
    for nearest in searches:
        is_filled = np.isfinite(nearest.distances)
        query_ids = np.repeat(nearest.query_ids, is_filled.sum(axis=1))
        yield {
            "query_id": query_ids,
            "vec_id": nearest.ids[is_filled],
            "score": nearest.distances[is_filled],
        }


def _rank_top_k(candidates: DataFrame, k: int) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy("score", "vec_id")
    )
    return candidates.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )


def _group_by_dimension(vectors: pa.Table) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the ids and matrix of valid vectors for each embedding dimension."""
    embeddings = vectors["embedding"].combine_chunks()
    dims = embeddings.value_lengths().to_numpy()
    for dim in np.unique(dims[dims > 0]):
        dim_mask = dims == dim
        points = (
            from_list_column(embeddings.filter(dim_mask))[0]
            .astype(float)
            .reshape(-1, dim)
        )
        is_valid = np.isfinite(points).all(axis=1) & points.any(axis=1)
        if is_valid.any():
            yield vectors["vec_id"].to_numpy()[dim_mask][is_valid], points[is_valid]


def _deserialize_trees(index: pa.RecordBatch) -> Iterator[VantageTree]:
    for ids, points, shells, leaf_size in zip(
        *index.select(["ids", "points", "shells", "leaf_size"]).columns
    ):
        matrix = points.values.to_numpy().astype(float).reshape(len(ids), -1)
        bounds = np.frombuffer(shells.as_py()).reshape(-1, 2, 2)
        yield VantageTree(ids.values.to_numpy(), matrix, bounds, leaf_size.as_py())

import math

import numpy as np
import pytest

from tests.llm.support import with_conflicting_columns
from tests.support import assert_same_rows, frame
from tillhouse.llm import neighbours
from tillhouse.llm.vantage_tree import NearestNeighbours, VantageTree

VECTORS_SCHEMA = "vec_id long, embedding array<double>"


def brute_force_knn(rows, queries, k):
    results = []
    for query_id, query in queries:
        candidates = [
            (vec_id, vector)
            for vec_id, vector in rows
            if vec_id != query_id and len(vector) == len(query)
        ]
        nearest = sorted(
            (math.dist(query, vector), vec_id) for vec_id, vector in candidates
        )[:k]
        results += [
            (query_id, rank, vec_id, distance)
            for rank, (distance, vec_id) in enumerate(nearest, 1)
        ]
    return results


@pytest.mark.parametrize("leaf_size", [2, 7, 64])
@pytest.mark.parametrize("shift", [0.0, 1e7])
def test_exact_search_matches_brute_force_with_ties_and_duplicates(leaf_size, shift):
    points = np.random.default_rng(0).integers(0, 5, (400, 3)) + shift
    points[::3] = points[0]
    ids = np.random.default_rng(1).permutation(400)
    nearest = VantageTree.build(ids, points, leaf_size).search(
        NearestNeighbours(ids[:60], points[:60], 5), neighbours.EXACT
    )
    rows = list(zip(ids.tolist(), points.tolist()))
    assert nearest.ids.ravel().tolist() == [
        row[2] for row in brute_force_knn(rows, rows[:60], 5)
    ]


def test_approximate_search_examines_fewer_points_with_error_bounded_by_factor():
    points = np.random.default_rng(2).normal(size=(4000, 6))
    ids = np.arange(4000)
    tree = VantageTree.build(ids, points, 16)
    exact, approximate = (
        tree.search(NearestNeighbours(ids[:200], points[:200], 10), factor)
        for factor in (1.0, 3.0)
    )
    assert 2 * approximate.examined.mean() < exact.examined.mean() < 2500
    assert (approximate.distances[:, -1] <= 3 * exact.distances[:, -1]).all()


@pytest.mark.parametrize("dimensions", [4, 8, 64])
def test_sharing_search_radius_across_trees_maintains_90_percent_recall(dimensions):
    points = np.random.default_rng(5).normal(size=(16_000, dimensions))
    ids = np.arange(16_000)
    exact, approximate = (
        NearestNeighbours(ids[:50], points[:50], 10) for _ in range(2)
    )
    for shard in np.split(ids, 4):
        tree = VantageTree.build(shard, points[shard], 64)
        tree.search(exact, neighbours.EXACT)
        tree.search(approximate, neighbours.RELAXED)
    ground_truth = [
        np.argsort(np.linalg.norm(points - query, axis=1))[1:11].tolist()
        for query in points[:50]
    ]
    assert exact.ids.tolist() == ground_truth
    assert (
        np.mean([np.isin(*pair) for pair in zip(ground_truth, approximate.ids)]) >= 0.9
    )


def test_sharded_search_matches_brute_force_and_skips_invalid_vectors(spark):
    rng = np.random.default_rng(3)
    valid_rows = [
        (vec_id, rng.integers(1, 6, 4).astype(float).tolist()) for vec_id in range(300)
    ]
    valid_rows += [valid_rows[10], (400, [1.0, 2.0]), (401, [2.0, 2.0]), (410, [1.0])]
    invalid_vectors = [
        None,
        [],
        [0.0] * 4,
        [1.0, None, 1.0, 1.0],
        [math.nan] * 4,
        [math.inf, 1.0, 1.0, 1.0],
    ]
    rows = [
        *valid_rows,
        *((500 + 10 * i, vector) for i, vector in enumerate(invalid_vectors)),
        (None, [1.0] * 4),
    ]
    vectors_df = with_conflicting_columns(frame(spark, rows, VECTORS_SCHEMA))
    index = neighbours.build_index(vectors_df, shard_size=80, leaf_size=8)
    neighbours_df = neighbours.search(
        index, vectors_df.filter("vec_id % 10 = 0"), 4, neighbours.EXACT, block_size=15
    )
    assert_same_rows(
        neighbours_df,
        brute_force_knn(
            valid_rows, [row for row in dict(valid_rows).items() if row[0] % 10 == 0], 4
        ),
    )


def test_recall_is_measured_against_exact_search(spark):
    vectors_df = frame(
        spark,
        enumerate(np.random.default_rng(4).normal(size=(1500, 24)).tolist()),
        VECTORS_SCHEMA,
    )
    index = neighbours.build_index(vectors_df)
    queries_df = vectors_df.filter("vec_id < 40")
    assert (
        neighbours.recall(index, queries_df, relaxation=50.0)
        < 0.9
        <= neighbours.recall(index, queries_df)
    )

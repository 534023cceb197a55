"""Tests that iterative graph algorithms on edge tables match reference results."""

from itertools import pairwise
from random import Random

import numpy as np

from tests.support import assert_same_rows, frame
from tillhouse.operators.graphs import connected_components, propagate

EDGES_SCHEMA = "source int, target int, weight double"


def test_connected_components_of_path_star_and_cycle_graphs(strained):
    path_nodes = Random(1).sample(range(100, 160), 60)
    star_edges = [(250, leaf) for leaf in range(200, 230)]
    cycle_edges = [(1, 2), (2, 3), (3, 1), (2, 1), (3, 3)]
    edges_df = frame(
        strained,
        [*pairwise(path_nodes), *star_edges, *cycle_edges, (9, 9)],
        "one int, other int",
    )
    components = [path_nodes, [250, *range(200, 230)], [1, 2, 3]]
    assert_same_rows(
        connected_components(edges_df, "one", "other"),
        [(node, min(nodes)) for nodes in components for node in nodes],
    )


def test_propagate_matches_alternating_matrix_multiplication(strained):
    rng = np.random.default_rng(1)
    matrices = rng.random((2, 8, 8))
    initial_values = rng.random(8)
    expected = initial_values
    for step in range(7):
        expected = 0.25 + expected @ matrices[step % 2]

    layers = [
        frame(
            strained,
            [(*edge, weight) for edge, weight in np.ndenumerate(matrix)],
            EDGES_SCHEMA,
        )
        for matrix in matrices
    ]
    result = propagate(
        layers,
        frame(strained, enumerate(initial_values), "node int, value double"),
        steps=7,
        base=0.25,
    )
    assert_same_rows(result, enumerate(expected))

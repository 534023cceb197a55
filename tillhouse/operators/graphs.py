"""Iterative graph algorithms over edge tables.

High-degree nodes are salted, and lineage is truncated by checkpointing to the shared directory.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import cycle

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.skew import Salting
from tillhouse.runtime import checkpoint_rows

_STEPS_PER_CHECKPOINT = 5


def propagate(
    edge_layers: Sequence[DataFrame],
    initial_values: DataFrame,
    steps: int,
    base: float = 0.0,
) -> DataFrame:
    """Propagate values along edges ``steps`` times, setting each target to ``base`` plus its sources' weighted sum.

    The steps cycle through ``edge_layers``, each with ``source``, ``target`` and ``weight`` columns. ``initial_values``
    and the result have ``node`` and ``value`` columns. Nodes not reached in the last step are omitted.
    """
    checkpointed_layers = [checkpoint_rows(edges) for edges in edge_layers]
    layer_cycle = cycle(
        [(edges, Salting.measure(edges, "source")) for edges in checkpointed_layers]
    )
    new_value = (base + F.sum(F.col("weight") * F.col("value"))).alias("value")
    values = initial_values
    for step, (edges, salting) in zip(range(steps), layer_cycle):
        if step and step % _STEPS_PER_CHECKPOINT == 0:
            values = checkpoint_rows(values)
        messages = salting.join(
            edges, values.withColumnRenamed("node", "source"), "source"
        )
        values = messages.groupBy(F.col("target").alias("node")).agg(new_value)
    return values


def connected_components(links: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Label each ``node`` linked to another node with its ``component``, the minimum node ID in that component.

    The large-star and small-star steps of Kiveris et al. (SoCC 2014) turn every component into a star without
    adding edges. Long paths halve in each iteration, so they converge in a logarithmic number of iterations.
    """
    edges = checkpoint_rows(
        _to_descending_edges(
            links.select(F.greatest(src_col, dst_col), F.least(src_col, dst_col))
        )
    )
    while not _is_star_forest(edges):
        neighbours = _symmetrise_edges(edges)
        salting = Salting.measure(neighbours, "node")
        edges = checkpoint_rows(_small_star(_large_star(neighbours, salting), salting))
    roots = edges.select(F.col("neighbour").alias("node"), "neighbour").distinct()
    return edges.unionByName(roots).withColumnRenamed("neighbour", "component")


def _to_descending_edges(pairs: DataFrame) -> DataFrame:
    """Convert (larger, smaller) node pairs to distinct ``node`` -> ``neighbour`` edges, dropping self-loops."""
    return (
        pairs.toDF("node", "neighbour")
        .filter(F.col("node") != F.col("neighbour"))
        .distinct()
    )


def _symmetrise_edges(edges: DataFrame) -> DataFrame:
    return edges.union(edges.select("neighbour", "node"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    node_stats = (
        _symmetrise_edges(edges)
        .groupBy("node")
        .agg(F.count("*").alias("degree"), F.min("neighbour").alias("least"))
    )
    return node_stats.filter(
        (F.col("least") < F.col("node")) & (F.col("degree") > 1)
    ).isEmpty()


def _get_neighbourhood_min(neighbours: DataFrame) -> DataFrame:
    return neighbours.groupBy("node").agg(
        F.least(F.min("neighbour"), "node").alias("least")
    )


def _large_star(neighbours: DataFrame, salting: Salting) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    larger_neighbours = neighbours.filter(F.col("neighbour") > F.col("node"))
    return _to_descending_edges(
        salting.join(
            larger_neighbours, _get_neighbourhood_min(neighbours), "node"
        ).select("neighbour", "least")
    )


def _small_star(edges: DataFrame, salting: Salting) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    source_node = F.when(F.col("neighbour") == F.col("least"), F.col("node")).otherwise(
        F.col("neighbour")
    )
    return _to_descending_edges(
        salting.join(edges, _get_neighbourhood_min(edges), "node").select(
            source_node, "least"
        )
    )

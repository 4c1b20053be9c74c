"""Connected components of a graph whose nodes are 64-bit integers."""

import math

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placekin.joins import lookup_join
from placekin.scratch import drop_materialized, materialize

EDGES_PER_TASK = 2_000_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each non-root ``node`` in ``edges`` to its ``root``, the smallest node in its component.

    This alternates the large-star and small-star steps of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014). Neither adds edges, both only need each node's smallest neighbour,
    which is aggregated map-side, and paths shrink geometrically. Every pass is materialized.

    Args:
        edges: Rows with ``node`` and a smaller ``root``.
    """
    edges = materialize(edges.select("node", "root"), "links")
    n_tasks = max(
        edges.sparkSession.sparkContext.defaultParallelism,
        math.ceil(edges.count() / EDGES_PER_TASK),
    )
    while not _is_star_forest(edges.coalesce(n_tasks)):
        large_star_edges = materialize(
            _large_star(edges.coalesce(n_tasks)).coalesce(n_tasks), "links"
        )
        previous_edges = edges
        edges = materialize(
            _small_star(large_star_edges).distinct().coalesce(n_tasks), "links"
        )
        drop_materialized(previous_edges, large_star_edges)
    return edges.distinct()


def reduce_to_star_edges(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Reduce an in-memory edge list to one edge from each non-root node to the smallest node in its component."""
    nodes, endpoints = np.unique(np.concatenate([left, right]), return_inverse=True)
    left, right, parent = (
        endpoints[: len(left)],
        endpoints[len(left) :],
        np.arange(len(nodes)),
    )
    while (is_unmerged := left != right).any():
        left = left[is_unmerged]
        right = right[is_unmerged]
        np.minimum.at(parent, np.maximum(left, right), np.minimum(left, right))
        while (parent != (grandparent := parent[parent])).any():
            parent = grandparent
        left, right = parent[left], parent[right]
    is_child = parent != np.arange(len(nodes))
    return nodes[is_child], nodes[parent[is_child]]


def _reverse_edges(edges: DataFrame) -> DataFrame:
    return edges.select(F.col("root").alias("node"), F.col("node").alias("root"))


def _find_min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("smallest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    joined = lookup_join(_reverse_edges(edges), _find_min_neighbours(edges), ["node"])
    return joined.select(
        F.col("root").alias("node"), F.coalesce("smallest", "node").alias("root")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    source_node = F.when(F.col("root") == F.col("smallest"), F.col("node")).otherwise(
        F.col("root")
    )
    joined = lookup_join(edges, _find_min_neighbours(edges), ["node"], "inner")
    return joined.select(source_node.alias("node"), F.col("smallest").alias("root"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has exactly one neighbour."""
    neighbours = edges.union(_reverse_edges(edges)).groupBy("node")
    bounds = neighbours.agg(F.min("root").alias("low"), F.max("root").alias("high"))
    return bounds.filter(
        (F.col("low") < F.col("node")) & (F.col("low") != F.col("high"))
    ).isEmpty()

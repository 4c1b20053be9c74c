"""Minimum spanning forests and connected components."""

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placekin.functions.numbers import rounded_sort_key
from placekin.joins import lookup_join
from placekin.operators.blocks import EncodedLabels
from placekin.operators.cells import with_locale_class
from placekin.operators.groups import (
    MAX_TASK_ROWS,
    apply_per_group,
    remap_labels,
    split_by_size,
)
from placekin.operators.peers import find_mutual_peers, make_score_cost_function
from placekin.operators.similarity import canonicalize_pairs
from placekin.operators.tile import Tile
from placekin.operators.tiling import Tiles
from placekin.options import DEFAULT_SCORING, ORDER_SCALE, ScoringOptions
from placekin.schema import PAIR_KEY, PANEL_KEY, INDICATOR_LOCALE_KEY
from placekin.scratch import materialize

EDGE_COLUMNS = ["locale", "comp_locale", "weighted_distance"]


def _kruskal(
    endpoints: EncodedLabels, weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of the spanning forest's edges and the root (smallest node) of each edge's tree."""
    min_nodes, max_nodes = np.sort(endpoints.codes.reshape(2, -1), axis=0)
    parent = list(range(len(endpoints.names)))

    def find_root(node: int) -> int:
        while parent[node] != node:
            parent[node] = node = parent[parent[node]]
        return node

    order = np.lexsort((max_nodes, min_nodes, np.rint(weights * ORDER_SCALE)))
    selected = []
    for edge, u, v in zip(
        order.tolist(), min_nodes[order].tolist(), max_nodes[order].tolist()
    ):
        u, v = find_root(u), find_root(v)
        if u != v:
            parent[max(u, v)] = min(u, v)
            selected.append(edge)
            if len(selected) == len(parent) - 1:
                break
    return np.array(selected, dtype=int), np.array(
        [find_root(node) for node in min_nodes[selected]], dtype=int
    )


def _spanning_forest_local(edges: pa.Table) -> dict:
    endpoints = EncodedLabels.of(edges["locale"], edges["comp_locale"])
    selected, roots = _kruskal(endpoints, edges["weighted_distance"].to_numpy())
    return {name: edges[name].take(selected) for name in EDGE_COLUMNS} | {
        "tree_id": endpoints.names.take(roots)
    }


def _resolve_roots(pointers: DataFrame) -> DataFrame:
    """Resolve ``old`` to ``new`` chains to their roots by pointer jumping. Each input chain ends in a 2-cycle."""
    old, new = F.col("old"), F.col("new")
    jumped = remap_labels(
        pointers.withColumn("before", new), PANEL_KEY, pointers, "new"
    )
    jumped = jumped.withColumn(
        "new", F.when(new == old, F.least(old, "before")).otherwise(F.col("before"))
    )
    pointers = materialize(jumped.drop("before"), "pointers")
    while True:
        jumped = materialize(
            remap_labels(
                pointers.withColumn("before", new), PANEL_KEY, pointers, "new"
            ),
            "pointers",
        )
        pointers = jumped.drop("before")
        if jumped.filter(new != F.col("before")).isEmpty():
            return pointers


def _spanning_forest_distributed(edges: DataFrame) -> DataFrame:
    """Run Boruvka's algorithm: each round adds every tree's minimum-weight edge, at least halving the tree count."""
    edges = edges.withColumns(
        {"tree": F.col("locale"), "comp_tree": F.col("comp_locale")}
    )
    ranked_edge = F.struct(
        rounded_sort_key("weighted_distance").alias("key"),
        *EDGE_COLUMNS,
        "tree",
        "comp_tree"
    )
    forest = []
    while not edges.isEmpty():
        endpoints = edges.withColumn("old", F.explode(F.array("tree", "comp_tree")))
        min_edges = endpoints.groupBy(*PANEL_KEY, "old").agg(
            F.min(ranked_edge).alias("edge")
        )
        selected = materialize(
            min_edges.select(*PANEL_KEY, "old", "edge.*"), "lightest-edges"
        )
        other_tree = F.when(
            F.col("old") == F.col("tree"), F.col("comp_tree")
        ).otherwise(F.col("tree"))
        roots = _resolve_roots(
            selected.select(*PANEL_KEY, "old", other_tree.alias("new"))
        )
        forest_edges = reduce(
            DataFrame.unionByName,
            forest,
            selected.select(*PANEL_KEY, *EDGE_COLUMNS, "tree").distinct(),
        )
        forest = [
            materialize(remap_labels(forest_edges, PANEL_KEY, roots, "tree"), "forest")
        ]
        edges = remap_labels(edges, PANEL_KEY, roots, "tree", "comp_tree").filter(
            F.col("tree") != F.col("comp_tree")
        )
        edges = materialize(edges, "open-edges")
    tree_ids = (
        forest[0].groupBy(*PANEL_KEY, "tree").agg(F.min("locale").alias("tree_id"))
    )
    return lookup_join(forest[0], tree_ids, [*PANEL_KEY, "tree"]).drop("tree")


def minimum_spanning_forest(
    edges: DataFrame, max_edges: int = MAX_TASK_ROWS
) -> DataFrame:
    """Compute each panel's minimum spanning forest, using the smallest place code in each tree as ``tree_id``.

    Args:
        edges: Undirected edges with ``locale < comp_locale``. Score ties are broken by the two place codes.
    """
    small, large = split_by_size(
        edges.select(*PANEL_KEY, *EDGE_COLUMNS), PANEL_KEY, max_edges
    )
    schema = (
        "locale string, comp_locale string, weighted_distance double, tree_id string"
    )
    forest = apply_per_group(small, PANEL_KEY, _spanning_forest_local, schema)
    if large is not None:
        forest = forest.unionByName(_spanning_forest_distributed(large))
    return forest.select(*PAIR_KEY, "weighted_distance", "tree_id")


def build_similarity_backbone(
    tiles: Tiles,
    options: ScoringOptions = DEFAULT_SCORING,
    max_edges: int = MAX_TASK_ROWS,
) -> DataFrame:
    """Build the minimum spanning forest over all pair scores.

    The maximum-weight edge of a cycle within a tile cannot be in the global forest (the cycle property),
    so each tile emits only its local forest.
    """
    cost_fn = make_score_cost_function(options)

    def build_tile_forest(tile: Tile) -> Iterator[dict]:
        scores = cost_fn(tile)
        i, j = np.nonzero(tile.once(~np.isnan(scores)))
        members = EncodedLabels.of(tile.left_members, tile.right_members)
        endpoints = members._replace(
            codes=members.codes[np.concatenate([i, j + len(tile.left_members)])]
        )
        selected, _ = _kruskal(endpoints, scores[i, j])
        yield tile.name_pairs(i[selected], j[selected]) | {
            "weighted_distance": scores[i[selected], j[selected]]
        }

    return minimum_spanning_forest(
        canonicalize_pairs(tiles.map(build_tile_forest, "weighted_distance double")),
        max_edges,
    )


def find_peer_groups(
    places: DataFrame, peers: DataFrame, max_edges: int = MAX_TASK_ROWS
) -> DataFrame:
    """Find the connected components of the mutual-peer graph. A place with no mutual peer forms a singleton group."""
    forest = minimum_spanning_forest(
        with_locale_class(find_mutual_peers(peers)), max_edges
    )
    endpoints = F.explode(F.array("locale", "comp_locale")).alias("locale")
    labels = forest.select(
        "indicator_id", endpoints, F.col("tree_id").alias("group_id")
    )
    labels = labels.unionByName(
        places.select(*INDICATOR_LOCALE_KEY, F.col("locale").alias("group_id"))
    )
    members = materialize(
        labels.groupBy(INDICATOR_LOCALE_KEY).agg(F.min("group_id").alias("group_id")),
        "group-members",
    )
    group_sizes = members.groupBy("indicator_id", "group_id").agg(
        F.count("*").alias("group_size")
    )
    return lookup_join(members, group_sizes, ["indicator_id", "group_id"]).select(
        *INDICATOR_LOCALE_KEY, "group_id", "group_size"
    )

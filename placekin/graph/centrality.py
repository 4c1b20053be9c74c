"""PageRank on the nearest-peer graph.

When dangling nodes distribute their rank uniformly over all nodes, PageRank is proportional to the
solution of ``x = 1 + damping * (sum of incoming contributions)``. The local and distributed
implementations both iterate this simpler equation, then normalize the result to sum to 1.
"""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placekin.joins import lookup_join
from placekin.operators.cells import with_locale_class
from placekin.operators.groups import MAX_TASK_ROWS, apply_per_group, split_by_size
from placekin.options import PEER_COUNT
from placekin.schema import PANEL_KEY, INDICATOR_LOCALE_KEY
from placekin.scratch import drop_materialized, materialize

CHECKPOINT_INTERVAL = 6


def _pagerank_local(nodes: pa.Table, damping: float, n_iterations: int) -> dict:
    links = nodes["links"].combine_chunks()
    source = pc.list_parent_indices(links).to_numpy()
    target = pc.index_in(links.flatten(), nodes["locale"].combine_chunks()).to_numpy()
    link_weights = damping / links.value_lengths().to_numpy()[source]
    ranks = np.ones(len(nodes))
    for _ in range(n_iterations):
        ranks = 1.0 + np.bincount(target, ranks[source] * link_weights, len(nodes))
    in_degree = np.bincount(target, minlength=len(nodes))
    return {
        "locale": nodes["locale"],
        "in_degree": in_degree,
        "centrality": ranks / ranks.sum(),
    }


def _pagerank_distributed(
    nodes: DataFrame, damping: float, tolerance: float
) -> DataFrame:
    """Iterate until the remaining error, bounded using the change since the last checkpoint, is within tolerance."""
    contraction_factor = damping**CHECKPOINT_INTERVAL
    error_bound = (
        2
        * F.sum(F.abs(F.col("mass") - F.col("before")))
        / F.sum("mass")
        * contraction_factor
        / (1 - contraction_factor)
    )
    state = materialize(nodes.withColumn("mass", F.lit(1 / (1 - damping))), "pagerank")
    while True:
        checkpoint = state
        baseline = state.select(*nodes.columns, F.col("mass").alias("before"))
        for _ in range(CHECKPOINT_INTERVAL):
            contribution = F.try_divide(damping * F.col("mass"), F.size("links")).alias(
                "share"
            )
            outgoing = state.select(
                "indicator_id", F.explode("links").alias("locale"), contribution
            )
            incoming = outgoing.groupBy(INDICATOR_LOCALE_KEY).agg(
                (1 + F.sum("share")).alias("mass"), F.count("*").alias("in_degree")
            )
            state = baseline.join(incoming, INDICATOR_LOCALE_KEY, "left").fillna(
                {"mass": 1.0, "in_degree": 0}
            )
        state = materialize(state, "pagerank")
        drop_materialized(checkpoint)
        if (
            state.groupBy(PANEL_KEY)
            .agg(error_bound.alias("error"))
            .filter(F.col("error") > tolerance)
            .isEmpty()
        ):
            break
    totals = state.groupBy(PANEL_KEY).agg(F.sum("mass").alias("total"))
    centrality = (F.col("mass") / F.col("total")).alias("centrality")
    return lookup_join(state, totals, PANEL_KEY).select(
        *PANEL_KEY, "locale", "in_degree", centrality
    )


def compute_peer_centrality(
    places: DataFrame,
    peers: DataFrame,
    damping: float = 0.85,
    tolerance: float = 1e-11,
    max_nodes: int = MAX_TASK_ROWS // PEER_COUNT,
) -> DataFrame:
    """Compute each place's ``in_degree`` and PageRank ``centrality`` in its panel's peer graph.

    Args:
        tolerance: Maximum total (L1) error across the centralities of one panel.
    """
    n_iterations = math.ceil(math.log(tolerance / 2, damping))
    adjacency_rows = places.select(INDICATOR_LOCALE_KEY).unionByName(
        peers, allowMissingColumns=True
    )
    nodes = with_locale_class(
        adjacency_rows.groupBy(INDICATOR_LOCALE_KEY).agg(
            F.collect_list("comp_locale").alias("links")
        )
    )
    small, large = split_by_size(nodes, PANEL_KEY, max_nodes)
    schema = "locale string, in_degree bigint, centrality double"
    ranks = apply_per_group(
        small,
        PANEL_KEY,
        lambda graph: _pagerank_local(graph, damping, n_iterations),
        schema,
    )
    if large is not None:
        ranks = ranks.unionByName(_pagerank_distributed(large, damping, tolerance))
    return ranks.select(
        *INDICATOR_LOCALE_KEY, "locale_class", "in_degree", "centrality"
    )

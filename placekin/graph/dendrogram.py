"""Average-linkage hierarchical clustering for each panel.

A *link* connects two clusters, each identified by its smallest place code. It stores the sum (``total``)
and count of the scores between them, so links can be combined by addition when clusters merge.

A panel with too many links for one task is first contracted using joins. Average linkage is reducible: a
merged cluster is never closer to a third cluster than the closer of its two parts was. Some merges are
therefore safe regardless of any others, and each pass applies them in parallel: merges of untied reciprocal
nearest neighbours (Sumengen et al., 2021), and merges at the minimum linkage, where ties are common.
"""

import math
from functools import reduce
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from placekin.functions.numbers import rounded_sort_key
from placekin.graph.forest import minimum_spanning_forest
from placekin.joins import lookup_join
from placekin.operators.blocks import EncodedLabels
from placekin.operators.cells import with_locale_class
from placekin.operators.groups import (
    MAX_TASK_ROWS,
    apply_per_group,
    split_by_size,
    split_materialized_by_size,
)
from placekin.operators.neighbours import top_n_per_group
from placekin.options import ORDER_SCALE
from placekin.schema import PANEL_KEY
from placekin.scratch import drop_materialized, materialize

SIDES = ("left", "right")
MERGE_COLUMNS = ["left_cluster", "right_cluster", "linkage", "merged_size"]
MERGE_STEP_SCHEMA = "step_no int, left_cluster string, right_cluster string, linkage double, merged_size bigint"


def _average_linkage_local(links: pa.Table) -> dict:
    cluster_ids, endpoints = EncodedLabels.of(
        links["left_cluster"], links["right_cluster"]
    )
    left, right = endpoints.reshape(2, -1)
    total, n_pairs = np.zeros((2, len(cluster_ids), len(cluster_ids)))
    total[left, right] = total[right, left] = links["total"].to_numpy()
    n_pairs[left, right] = n_pairs[right, left] = links["n_pairs"].to_numpy()
    size = np.zeros(len(cluster_ids), dtype=np.int64)
    size[left], size[right] = (
        links["left_size"].to_numpy(),
        links["right_size"].to_numpy(),
    )

    def compute_linkage_levels(rows: int | slice) -> np.ndarray:
        return np.where(
            n_pairs[rows] > 0,
            np.rint(total[rows] / np.maximum(n_pairs[rows], 1) * ORDER_SCALE),
            np.inf,
        )

    # ``argmin`` returns the first minimum, so ties are broken by the smaller cluster id.
    level = compute_linkage_levels(slice(None))
    clusters = np.arange(len(cluster_ids))
    merges = []
    nearest = level.argmin(axis=1)
    while True:
        target = level[clusters, nearest].argmin()
        source = nearest[target]
        if np.isinf(level[target, source]):
            break
        size[target] += size[source]
        merges.append(
            (
                target,
                source,
                total[target, source] / n_pairs[target, source],
                size[target],
            )
        )
        for matrix in (total, n_pairs):
            matrix[target] = matrix[:, target] = matrix[target] + matrix[source]
            matrix[source] = matrix[:, source] = matrix[target, target] = 0
        level[source] = level[:, source] = np.inf
        level[target] = level[:, target] = compute_linkage_levels(target)
        target_is_nearest = np.isfinite(level[target]) & (
            level[target] <= level[clusters, nearest]
        )
        stale = (nearest == target) | (nearest == source) | target_is_nearest
        nearest[stale] = level[stale].argmin(axis=1)
        nearest[source] = source

    target, source, linkage, merged_size = map(np.array, zip(*merges))
    steps = np.arange(1, len(merges) + 1)
    return dict(
        zip(
            ["step_no", *MERGE_COLUMNS],
            [
                steps,
                cluster_ids.take(target),
                cluster_ids.take(source),
                linkage,
                merged_size,
            ],
        )
    )


def _with_linkage_levels(links: DataFrame) -> DataFrame:
    return links.withColumn("linkage", F.col("total") / F.col("n_pairs")).withColumn(
        "level", rounded_sort_key("linkage")
    )


def _find_nearest_neighbours(links: DataFrame) -> DataFrame:
    """Return each nearest-neighbour link (``choice``) and how many endpoints select it without a tie (``votes``)."""
    endpoints = _with_linkage_levels(links).withColumn(
        "merged_size", F.col("left_size") + F.col("right_size")
    )
    endpoints = endpoints.withColumn(
        "cluster", F.explode(F.array("left_cluster", "right_cluster"))
    )
    link = F.struct("level", *MERGE_COLUMNS)
    last_min_link = F.max_by(
        link, F.struct(-F.col("level"), "left_cluster", "right_cluster")
    )
    is_unique_min = (F.min(link) == last_min_link).alias("untied")
    nearest_links = endpoints.groupBy(*PANEL_KEY, "cluster").agg(
        F.min(link).alias("choice"), is_unique_min
    )
    return nearest_links.groupBy(*PANEL_KEY, "choice").agg(
        F.count_if("untied").alias("votes")
    )


def _find_min_linkage_merges(
    links: DataFrame, min_links: DataFrame, max_links: int
) -> DataFrame:
    """Return the merges at each panel's minimum linkage level, given by its ``first`` link.

    Each connected component at this level is clustered independently, starting from its smallest id. A
    component too large for one task is limited to its smallest ids, and only its first cluster's merges are kept.
    """
    component_key = [*PANEL_KEY, "tree_id"]
    max_clusters = max(2, math.isqrt(2 * max_links))
    tied_links = lookup_join(_with_linkage_levels(links), min_links, PANEL_KEY).filter(
        F.col("level") == F.col("first.level")
    )
    edge_renames = {
        "left_cluster": "locale",
        "right_cluster": "comp_locale",
        "linkage": "weighted_distance",
    }
    forest = with_locale_class(
        minimum_spanning_forest(tied_links.withColumnsRenamed(edge_renames), max_links)
    )
    members = forest.select(
        *component_key, F.explode(F.array("locale", "comp_locale")).alias("cluster")
    ).distinct()
    members = materialize(lookup_join(members, min_links, PANEL_KEY), "tied")
    selected = top_n_per_group(
        members,
        component_key,
        [F.col("cluster") != F.col("first.right_cluster"), "cluster"],
        max_clusters,
    )
    left, right = (
        selected.select(*component_key, F.col("cluster").alias(f"{side}_cluster"))
        for side in SIDES
    )
    subgraph = links.join(left, [*PANEL_KEY, "left_cluster"]).join(
        right, right.columns, "left_semi"
    )
    component_sizes = members.groupBy(*component_key, "first").count()
    merges = lookup_join(
        apply_per_group(
            subgraph, component_key, _average_linkage_local, MERGE_STEP_SCHEMA
        ),
        component_sizes,
        component_key,
    )
    is_safe = (F.col("count") <= max_clusters) | (
        F.col("left_cluster") == F.col("tree_id")
    )
    return merges.filter(
        is_safe & (rounded_sort_key("linkage") <= F.col("first.level"))
    ).select(*PANEL_KEY, "step_no", *MERGE_COLUMNS)


def _find_safe_merges(links: DataFrame, max_links: int) -> DataFrame:
    nearest_links = materialize(_find_nearest_neighbours(links), "choices")
    min_links = nearest_links.groupBy(PANEL_KEY).agg(F.min("choice").alias("first"))
    above_min_level = F.col("choice.level") > F.col("first.level")
    reciprocal = lookup_join(nearest_links, min_links, PANEL_KEY).filter(
        (F.col("votes") == 2) & above_min_level
    )
    reciprocal = reciprocal.select(
        *PANEL_KEY,
        F.lit(1).alias("step_no"),
        *(f"choice.{name}" for name in MERGE_COLUMNS),
    )
    return reciprocal.unionByName(_find_min_linkage_merges(links, min_links, max_links))


def _build_cluster_mapping(merges: DataFrame) -> DataFrame:
    """Map each ``part`` to its ``merged`` cluster. A merge target is never itself merged away in the same pass."""
    target_key = [*PANEL_KEY, "left_cluster"]
    parts = merges.select(
        *target_key, F.explode(F.array("left_cluster", "right_cluster")).alias("part")
    ).distinct()
    merged = F.struct(
        F.col("left_cluster").alias("cluster"), F.max("merged_size").alias("size")
    )
    return lookup_join(
        parts, merges.groupBy(target_key).agg(merged.alias("merged")), target_key
    ).drop("left_cluster")


def _contract(links: DataFrame, merges: DataFrame) -> DataFrame:
    cluster_mapping = _build_cluster_mapping(merges)
    for side in SIDES:
        unchanged = F.struct(
            F.col(f"{side}_cluster").alias("cluster"),
            F.col(f"{side}_size").alias("size"),
        )
        side_mapping = cluster_mapping.withColumnsRenamed(
            {"part": f"{side}_cluster", "merged": side}
        )
        links = links.join(
            side_mapping, [*PANEL_KEY, f"{side}_cluster"], "left"
        ).withColumn(side, F.coalesce(side, unchanged))
    endpoints = zip(SIDES, (F.least(*SIDES), F.greatest(*SIDES)))
    return (
        links.filter(F.col("left.cluster") != F.col("right.cluster"))
        .groupBy(
            *PANEL_KEY,
            *(
                endpoint[field].alias(f"{side}_{field}")
                for side, endpoint in endpoints
                for field in ("cluster", "size")
            ),
        )
        .agg(F.sum("total").alias("total"), F.sum("n_pairs").alias("n_pairs"))
    )


def _renumber_merges(merges: DataFrame) -> DataFrame:
    """Renumber merges to match the sequential algorithm: by ascending linkage, then by left cluster id."""
    merge_order = Window.partitionBy(PANEL_KEY).orderBy(
        rounded_sort_key("linkage"), "left_cluster", "pass_no", "step_no"
    )
    return merges.withColumn("step_no", F.row_number().over(merge_order))


def average_linkage(edges: DataFrame, max_links: int = MAX_TASK_ROWS) -> DataFrame:
    """Cluster each panel and return one row per merge, numbered by ``step_no``. Smaller cluster ids break ties.

    Args:
        edges: Pair scores with ``locale < comp_locale``. Missing pairs are excluded from the averages.
    """
    one = F.lit(1).cast("bigint")
    links = edges.withColumnsRenamed(
        {
            "locale": "left_cluster",
            "comp_locale": "right_cluster",
            "weighted_distance": "total",
        }
    ).withColumns({"n_pairs": one, "left_size": one, "right_size": one})
    small, large = split_by_size(links, PANEL_KEY, max_links)
    small_merges = apply_per_group(
        small, PANEL_KEY, _average_linkage_local, MERGE_STEP_SCHEMA
    )
    if large is None:
        return small_merges

    merge_batches, to_drop = [], []
    for pass_no in count():
        merges = materialize(_find_safe_merges(large, max_links), "merges")
        merge_batches.append(merges.withColumn("pass_no", F.lit(pass_no)))
        contracted = materialize(_contract(large, merges), "links")
        drop_materialized(*to_drop)
        (newly_small, large), to_drop = split_materialized_by_size(
            contracted, PANEL_KEY, max_links
        ), [contracted]
        if not newly_small.isEmpty():
            remaining_merges = materialize(
                apply_per_group(
                    newly_small, PANEL_KEY, _average_linkage_local, MERGE_STEP_SCHEMA
                ),
                "merges",
            )
            merge_batches.append(
                remaining_merges.withColumn("pass_no", F.lit(pass_no + 1))
            )
        if large is None:
            return small_merges.unionByName(
                _renumber_merges(reduce(DataFrame.unionByName, merge_batches)).select(
                    small_merges.columns
                )
            )

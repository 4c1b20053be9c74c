"""Community detection by greedy modularity maximization.

Places are linked to their nearest peers across all indicators and start as singleton communities.
In each iteration, every community selects the neighbour whose edge weight exceeds the expected weight by
the most standard deviations (Noack and Rotta, 2009), and many such pairs merge in parallel. The number of
communities is not fixed in advance. Every step is a join or an aggregation, regardless of graph size.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from placekin.joins import lookup_join
from placekin.operators.cells import with_locale_class
from placekin.operators.groups import remap_labels
from placekin.operators.similarity import symmetrize_pairs, drop_self_pairs
from placekin.options import PEER_COUNT
from placekin.schema import CLASS_KEY
from placekin.scratch import drop_materialized, materialize

NODE = [*CLASS_KEY, "locale"]
OTHER_NODE = [*CLASS_KEY, "comp_locale"]
COMMUNITY_KEY = [*CLASS_KEY, "community_id"]


def _find_merge_candidates(edges: DataFrame) -> DataFrame:
    """Return each community's most significant edge among those whose merge would increase modularity."""
    volumes = edges.groupBy(NODE).agg(F.sum("weight").cast("double").alias("volume"))
    comp_volumes = volumes.toDF(*OTHER_NODE, "comp_volume")
    pairs = lookup_join(
        lookup_join(drop_self_pairs(edges), volumes, NODE), comp_volumes, OTHER_NODE
    )
    expected_weight = F.col("volume") * F.col("comp_volume") / F.col("total")
    significance = (F.col("weight") - expected_weight) / F.sqrt(expected_weight)
    # The ranking is symmetric, so the best edge in a locale class is always selected by both endpoints.
    endpoints = F.least("locale", "comp_locale"), F.greatest("locale", "comp_locale")
    priority = F.struct(significance, F.xxhash64(*endpoints), *endpoints).alias("merit")
    best_edge = F.max(
        F.struct(priority, "comp_locale", "weight", "volume", "comp_volume", "total")
    ).alias("best")
    return (
        pairs.filter(F.col("weight") > expected_weight)
        .groupBy(NODE)
        .agg(best_edge)
        .select(*NODE, "best.*")
    )


def _select_merges(candidates: DataFrame) -> DataFrame:
    """Select ``old`` to ``new`` merges that are guaranteed to increase modularity when applied together.

    In a mutual pair, the community with the larger id merges into the other. A community that no other
    selected also merges, provided its target is not itself being merged away. Each target accepts merges in
    priority order, if they still increase modularity given the cumulative volume of higher-priority ones.
    """
    target_choices = candidates.select(
        *CLASS_KEY,
        F.col("locale").alias("comp_locale"),
        F.col("comp_locale").alias("answer"),
    )
    is_mutual_source = (F.col("answer") == F.col("locale")) & (
        F.col("locale") > F.col("comp_locale")
    )
    mutual_sources = (
        lookup_join(candidates, target_choices, OTHER_NODE)
        .filter(is_mutual_source)
        .drop("answer")
    )
    leaves = lookup_join(
        candidates,
        candidates.select(OTHER_NODE).distinct().toDF(*NODE),
        NODE,
        "left_anti",
    )
    sources = mutual_sources.union(
        lookup_join(
            leaves,
            mutual_sources.select(NODE).toDF(*OTHER_NODE),
            OTHER_NODE,
            "left_anti",
        )
    )
    preceding_volume = F.sum("volume").over(
        Window.partitionBy(OTHER_NODE).orderBy(F.desc("merit"))
    ) - F.col("volume")
    increases_modularity = F.col("weight") > F.col("volume") * (
        F.col("comp_volume") + preceding_volume
    ) / F.col("total")
    accepted = sources.withColumn("gains", increases_modularity).filter("gains")
    return accepted.select(*NODE, "comp_locale").toDF(*CLASS_KEY, "old", "new")


def _aggregate_parallel_edges(edges: DataFrame) -> DataFrame:
    return materialize(
        edges.groupBy(*NODE, "comp_locale", "total").agg(
            F.sum("weight").alias("weight")
        ),
        "links",
    )


def find_communities(
    places: DataFrame, overall_peers: DataFrame, n_peers: int = PEER_COUNT
) -> DataFrame:
    """Assign each place a ``community_id`` (the smallest place code in its community) and a ``community_size``.

    Stops when no merge of two communities would increase the modularity of their locale class.

    Args:
        places: The places to assign. A place without peers forms a singleton community.
        overall_peers: Ordered pairs with their ``peer_rank`` across indicators. An edge counts twice if
            both endpoints rank each other in their top ``n_peers``.
    """
    nearest_peers = with_locale_class(
        overall_peers.filter(F.col("peer_rank") <= n_peers)
    )
    symmetric_edges = materialize(
        symmetrize_pairs(
            nearest_peers.select(*NODE, "comp_locale", F.lit(1).alias("weight"))
        ),
        "links",
    )
    edges = _aggregate_parallel_edges(
        lookup_join(
            symmetric_edges,
            symmetric_edges.groupBy(CLASS_KEY).agg(F.count("*").alias("total")),
            CLASS_KEY,
        )
    )
    members = materialize(
        places.select(*NODE, F.col("locale").alias("community_id")).distinct(),
        "members",
    )
    while not (
        candidates := materialize(_find_merge_candidates(edges), "picks")
    ).isEmpty():
        merges = materialize(_select_merges(candidates), "merges")
        to_drop = edges, members, candidates, merges
        edges = _aggregate_parallel_edges(
            remap_labels(edges, CLASS_KEY, merges, "locale", "comp_locale")
        )
        members = materialize(
            remap_labels(members, CLASS_KEY, merges, "community_id"), "members"
        )
        drop_materialized(*to_drop)

    community_stats = members.groupBy(COMMUNITY_KEY).agg(
        F.min("locale").alias("first"), F.count("*").alias("community_size")
    )
    members_with_stats = lookup_join(members, community_stats, COMMUNITY_KEY)
    return members_with_stats.select(
        "locale", "locale_class", F.col("first").alias("community_id"), "community_size"
    )

"""Queries on the structure of the similarity graphs."""

from pyspark.sql import DataFrame, SparkSession

from placekin.graph import centrality, communities, dendrogram, forest, medoids
from placekin.operators.peers import find_nearest_peers, select_scored_locales
from placekin.operators.score_reports import across_indicators
from placekin.operators.similarity import (
    compare_locales,
    build_panel_tiles,
    build_score_edges,
)
from placekin.sources.tables import load_observations


def peer_groups(spark: SparkSession, data_dir: str, max_rank: int = 3) -> DataFrame:
    """Find the connected components of each indicator's mutual nearest-peer graph."""
    observations = load_observations(spark, data_dir)
    return forest.find_peer_groups(
        select_scored_locales(observations),
        find_nearest_peers(build_panel_tiles(observations), max_rank),
    )


def peer_centrality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute centrality to identify locales that are direct or indirect nearest peers of many others."""
    observations = load_observations(spark, data_dir)
    return centrality.compute_peer_centrality(
        select_scored_locales(observations),
        find_nearest_peers(build_panel_tiles(observations)),
    )


def similarity_spanning_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the minimum spanning forest of each panel for network visualisation."""
    return forest.build_similarity_backbone(
        build_panel_tiles(load_observations(spark, data_dir))
    )


def locale_dendrogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an average-linkage dendrogram of locales that can be cut at any level."""
    return dendrogram.average_linkage(
        build_score_edges(build_panel_tiles(load_observations(spark, data_dir)))
    )


def peer_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect communities of locales across all indicators, without a preset number of communities."""
    observations = load_observations(spark, data_dir)
    overall_scores = across_indicators(
        build_score_edges(build_panel_tiles(observations))
    )
    return communities.find_communities(
        select_scored_locales(observations), overall_scores
    )


def representative_locales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select five medoids per indicator and locale class, and assign each locale to one of them."""
    tiles = build_panel_tiles(load_observations(spark, data_dir))
    return medoids.select_medoids(compare_locales(tiles, ["weighted_distance"]))

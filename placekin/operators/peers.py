"""Nearest-peer search and derived outputs: mutual peers, peer list comparisons and peer documents."""

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from placekin.functions.numbers import rounded_sort_key
from placekin.operators.cells import filter_scorable, with_locale_class
from placekin.operators.measures import PairMeasures
from placekin.operators.neighbours import CostFunction, LandmarkSearch, nearest
from placekin.operators.similarity import PANEL_TILING
from placekin.operators.standardize import compute_zscores
from placekin.operators.tile import Tile
from placekin.operators.tiling import Tiles
from placekin.options import DEFAULT_SCORING, PEER_COUNT, ScoringOptions
from placekin.partitions import repartition_by_keys
from placekin.schema import PAIR_KEY, INDICATOR_LOCALE_KEY
from placekin.scratch import materialize


def select_scored_locales(
    observations: DataFrame, options: ScoringOptions = DEFAULT_SCORING
) -> DataFrame:
    """Return each scored indicator and place with its ``locale_class``, including places without peers."""
    return with_locale_class(
        filter_scorable(observations, options).select(INDICATOR_LOCALE_KEY).distinct()
    )


def make_score_cost_function(options: ScoringOptions = DEFAULT_SCORING) -> CostFunction:
    """Build a neighbour-search cost function from the similarity score."""

    def compute_scores(tile: Tile) -> np.ndarray:
        measures = PairMeasures(tile, options)
        return np.where(measures.scored, measures.weighted_distance, np.nan)

    return compute_scores


def _select_peer_columns(neighbours: DataFrame) -> DataFrame:
    return neighbours.select(
        *PAIR_KEY,
        F.col("rank").alias("peer_rank"),
        F.col("cost").alias("weighted_distance"),
    )


def find_nearest_peers(
    tiles: Tiles, count: int = PEER_COUNT, options: ScoringOptions = DEFAULT_SCORING
) -> DataFrame:
    """Find each place's ``count`` nearest peers per indicator, excluding NaN scores."""
    return _select_peer_columns(
        nearest(tiles, make_score_cost_function(options), count)
    )


def find_approximate_peers(
    observations: DataFrame,
    count: int = PEER_COUNT,
    options: ScoringOptions = DEFAULT_SCORING,
    **search_params
) -> DataFrame:
    """Approximate :func:`find_nearest_peers` without scoring every pair in a large locale class.

    Args:
        search_params: Overrides for :class:`LandmarkSearch` attributes.
    """
    search = LandmarkSearch(
        PANEL_TILING, make_score_cost_function(options), **search_params
    )
    return _select_peer_columns(
        search.nearest(compute_zscores(observations, options), count)
    )


def peer_rank() -> Column:
    """Return a window expression ranking scores as in :func:`find_nearest_peers`; null for self-pairs and NaNs."""
    is_peer = (F.col("locale") != F.col("comp_locale")) & ~F.isnan("weighted_distance")
    rank_window = Window.partitionBy(INDICATOR_LOCALE_KEY).orderBy(
        ~is_peer, rounded_sort_key("weighted_distance"), "comp_locale"
    )
    return F.when(is_peer, F.row_number().over(rank_window))


def collect_by_peer_rank(*columns: str) -> Column:
    """Aggregate a place's peers into an array of structs of ``columns``, sorted by ``peer_rank``."""
    return F.sort_array(
        F.collect_list(
            F.when(F.isnotnull("peer_rank"), F.struct("peer_rank", *columns))
        )
    )


def find_mutual_peers(peers: DataFrame) -> DataFrame:
    """Return one row per pair of mutual peers, with both ranks and the number of peers in common."""
    with_peer_lists = peers.withColumn(
        "list",
        F.collect_list("comp_locale").over(Window.partitionBy(INDICATOR_LOCALE_KEY)),
    )
    is_forward = F.col("locale") < F.col("comp_locale")
    min_locale = F.least("locale", "comp_locale")
    max_locale = F.greatest("locale", "comp_locale")
    canonical_pairs = with_peer_lists.withColumns(
        {"forward": is_forward, "locale": min_locale, "comp_locale": max_locale}
    )
    pairs = canonical_pairs.groupBy(PAIR_KEY).agg(
        F.max(F.when(F.col("forward"), F.col("peer_rank"))).alias("peer_rank"),
        F.max(F.when(~F.col("forward"), F.col("peer_rank"))).alias("reverse_rank"),
        F.min("weighted_distance").alias("weighted_distance"),
        F.size(F.array_intersect(F.min("list"), F.max("list")))
        .cast("bigint")
        .alias("n_common_peers"),
    )
    return pairs.dropna(subset=["peer_rank", "reverse_rank"])


def _join_old_and_new_ranks(old: DataFrame, new: DataFrame) -> DataFrame:
    old_ranks = materialize(
        old.select(*PAIR_KEY, F.col("peer_rank").alias("old_rank")), "old-ranks"
    )
    new_ranks = materialize(
        new.select(*PAIR_KEY, F.col("peer_rank").alias("new_rank")), "new-ranks"
    )
    n_rows = max(old_ranks.count(), new_ranks.count())
    return repartition_by_keys(old_ranks, PAIR_KEY, n_rows).join(
        repartition_by_keys(new_ranks, PAIR_KEY, n_rows), PAIR_KEY, "full"
    )


def diff_peer_lists(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the entries that ``entered``, ``left`` or ``moved`` between two sets of peer lists."""
    change_kind = (
        F.when(F.isnull("old_rank"), "entered")
        .when(F.isnull("new_rank"), "left")
        .otherwise("moved")
    )
    return (
        _join_old_and_new_ranks(old, new)
        .filter(~F.equal_null("old_rank", "new_rank"))
        .withColumn("change_kind", change_kind)
    )


def compute_peer_agreement(old: DataFrame, new: DataFrame) -> DataFrame:
    """Compute per-indicator counts of places in ``old`` and unchanged nearest peers, and the peer retention rate."""
    was_nearest = F.col("old_rank") == 1
    is_nearest = F.col("new_rank") == 1
    return (
        _join_old_and_new_ranks(old, new)
        .filter(F.isnotnull("old_rank"))
        .groupBy("indicator_id")
        .agg(
            F.count_if(was_nearest).alias("n_locales"),
            F.count_if(was_nearest & is_nearest).alias("n_same_nearest"),
            (F.count("new_rank") / F.count("*")).alias("kept_share"),
        )
    )


def build_peer_documents(
    scored_locales: DataFrame, peers: DataFrame, locale_lookup: DataFrame
) -> DataFrame:
    """Build one record per indicator and place listing its peers. Missing names fall back to the locale code."""

    def with_locale_name(df: DataFrame, code_col: str, name_col: str) -> DataFrame:
        names = locale_lookup.select(
            F.col("locale").alias(code_col), F.col("locale_name").alias(name_col)
        )
        return df.join(names, code_col, "left").withColumn(
            name_col, F.coalesce(name_col, code_col)
        )

    entries = scored_locales.select(INDICATOR_LOCALE_KEY).unionByName(
        with_locale_name(peers, "comp_locale", "name"), allowMissingColumns=True
    )
    peer_lists = entries.groupBy(INDICATOR_LOCALE_KEY).agg(
        collect_by_peer_rank("comp_locale", "name", "weighted_distance").alias("peers")
    )
    return with_locale_name(peer_lists, "locale", "locale_name").select(
        *INDICATOR_LOCALE_KEY,
        "locale_name",
        F.col("peers.comp_locale").alias("peer_locales"),
        F.col("peers.name").alias("peer_names"),
        F.col("peers.weighted_distance").alias("peer_scores"),
    )

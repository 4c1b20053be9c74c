"""Catalogue-wide place profiles, related indicators and highlights."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placekin.functions.codes import calendar_year, indicator_bucket, locale_class
from placekin.functions.numbers import rounded_sort_key
from placekin.operators.neighbours import LandmarkSearch, top_n_per_group
from placekin.operators.standardize import drop_constant_cross_sections
from placekin.operators.tile import Tile
from placekin.operators.tiling import Tiling
from placekin.options import EPSILON, PEER_COUNT
from placekin.schema import INDICATOR_LOCALE_KEY

STATE_CLASS = "US:ST"
# Number of salt buckets in the profile join, to limit skew when one place is a peer of all others.
PROFILE_SLICES = 64
INDICATOR_TILING = Tiling(
    group=["locale_class"],
    member="indicator_id",
    axes=["locale"],
    value="mean_zscore",
    max_members=2_048,
)


def place_profiles(standardised: DataFrame) -> DataFrame:
    """Compute overall and latest-year mean z-scores per place and indicator, excluding constant cross-sections."""
    yearly_totals = (
        drop_constant_cross_sections(standardised)
        .groupBy("locale", "indicator_id", calendar_year("interval_id").alias("year"))
        .agg(F.count("*").alias("cells"), F.sum("zscore").alias("total"))
    )
    return yearly_totals.groupBy("locale", "indicator_id").agg(
        locale_class("locale").alias("locale_class"),
        F.sum("cells").alias("n_cells"),
        (F.sum("total") / F.sum("cells")).alias("mean_zscore"),
        F.max("year").alias("latest_year"),
        F.max_by(F.col("total") / F.col("cells"), "year").alias("latest_zscore"),
    )


def find_related_indicators(
    profiles: DataFrame,
    place_class: str = STATE_CLASS,
    count: int = 10,
    min_places: int = 5,
    **search_params,
) -> DataFrame:
    """Find each indicator's approximate top ``count`` neighbours by cosine similarity over one class of places.

    Args:
        min_places: Indicators covering fewer places are too sparse to compare and are excluded.
        search_params: Overrides for :class:`LandmarkSearch` attributes.
    """

    def l2_normalize(vectors: np.ndarray) -> np.ndarray:
        filled = np.nan_to_num(vectors)
        norms = np.linalg.norm(filled, axis=0)
        is_valid = ((~np.isnan(vectors)).sum(axis=0) >= min_places) & (norms > EPSILON)
        return filled / np.where(is_valid, norms, np.nan)

    def negative_cosine(tile: Tile) -> np.ndarray:
        return -np.clip(l2_normalize(tile.left).T @ l2_normalize(tile.right), -1.0, 1.0)

    search = LandmarkSearch(INDICATOR_TILING, negative_cosine, **search_params)
    return search.nearest(
        profiles.filter(F.col("locale_class") == place_class), count
    ).select(
        "indicator_id",
        "comp_indicator_id",
        F.col("rank").alias("related_rank"),
        (0.0 - F.col("cost")).alias("cosine"),
    )


def find_highlights(
    profiles: DataFrame,
    overall_peers: DataFrame,
    count: int = 5,
    n_peers: int = PEER_COUNT,
) -> DataFrame:
    """Find each place's ``count`` indicators with the largest absolute ``gap`` from the mean of its overall peers.

    Args:
        profiles: The output of :func:`place_profiles`.
        overall_peers: Ordered pairs with their cross-indicator ``peer_rank``. A peer missing an indicator is
            not replaced, and an indicator missing for all peers is skipped.
    """
    peers = overall_peers.filter(F.col("peer_rank") <= n_peers).select(
        "locale",
        "comp_locale",
        F.explode(F.sequence(F.lit(0), F.lit(PROFILE_SLICES - 1))).alias("slice"),
    )
    salt = indicator_bucket(PROFILE_SLICES).alias("slice")
    peer_profiles = profiles.select(
        F.col("locale").alias("comp_locale"), salt, "indicator_id", "mean_zscore"
    )
    peer_stats = peers.join(peer_profiles, ["comp_locale", "slice"]).groupBy(
        INDICATOR_LOCALE_KEY
    )
    peer_stats = peer_stats.agg(
        F.count("*").alias("n_peers"), F.avg("mean_zscore").alias("peer_zscore")
    )
    gaps = profiles.join(peer_stats, INDICATOR_LOCALE_KEY).withColumn(
        "gap", F.col("mean_zscore") - F.col("peer_zscore")
    )
    top_gaps = top_n_per_group(
        gaps, ["locale"], [F.abs(rounded_sort_key("gap")).desc(), "indicator_id"], count
    )
    rank = F.col("rank").alias("highlight_rank")
    return top_gaps.select(
        "locale", "indicator_id", rank, "mean_zscore", "n_peers", "peer_zscore", "gap"
    )

"""Queries for pairwise comparison of locales in the same class."""

from pyspark.sql import DataFrame, SparkSession

from placekin.jobs.scoring import load_database
from placekin.operators import score_reports, similarity
from placekin.operators.cells import filter_yearly
from placekin.operators.tiling import Tiles
from placekin.options import DEFAULT_SCORING, REFERENCE_LOCALE, ScoringOptions
from placekin.schema import DISTANCES_TABLE, PAIR_KEY
from placekin.scratch import create_scratch_dir
from placekin.sinks.embedded import session_database
from placekin.sinks.exports import (
    PUBLISHED_SCORE_COLUMNS,
    export_csv,
    with_array_literals,
)
from placekin.sinks.tables import FolderTables
from placekin.sources.tables import load_observations


def _load_tiles(
    spark: SparkSession, data_dir: str, options: ScoringOptions = DEFAULT_SCORING
) -> Tiles:
    return similarity.build_panel_tiles(load_observations(spark, data_dir), options)


def locale_similarity(
    spark: SparkSession, data_dir: str, options: ScoringOptions = DEFAULT_SCORING
) -> DataFrame:
    """Score each pair of locales in the same class on each indicator; lower means more similar."""
    return similarity.compute_weighted_distances(
        _load_tiles(spark, data_dir, options), options
    )


def locale_similarity_row_weighted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute scores with each locale weighted by its cell count, as in previously published results."""
    return locale_similarity(spark, data_dir, ScoringOptions(row_weighted=True))


def similarity_skip_empty_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute scores, skipping intervals with no shared dimension instead of counting them as distance 0."""
    return locale_similarity(spark, data_dir, ScoringOptions(skip_empty_overlap=True))


def similarity_across_studies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute scores with study IDs stripped so that a series continues across studies."""
    return locale_similarity(spark, data_dir, ScoringOptions(strip_studies=True))


def similarity_to_reference(
    spark: SparkSession, data_dir: str, locale: str = REFERENCE_LOCALE
) -> DataFrame:
    """Score one locale against all locales in its class, without scoring the other pairs."""
    return similarity.compute_scores_for_locale(
        load_observations(spark, data_dir), locale
    )


def tagged_reference_scores(
    spark: SparkSession, data_dir: str, locale: str = REFERENCE_LOCALE
) -> DataFrame:
    """Return one locale's scores on the archived indicators, in the adjacency table schema."""
    return similarity.to_adjacency_layout(
        similarity_to_reference(spark, data_dir, locale), locale
    )


def similarity_csv_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export all scores as CSV in the published schema, with array columns as array literals.

    Every row repeats its full interval and dimension arrays, so the files are gzipped.
    """
    pairs = similarity.compare_locales(
        _load_tiles(spark, data_dir), similarity.SCORE_MEASURES
    )
    scores = similarity.symmetrize_pairs(with_array_literals(pairs)).select(
        PUBLISHED_SCORE_COLUMNS
    )
    return export_csv(
        scores,
        f"{output_dir or create_scratch_dir(spark, 'export')}/scores_csv",
        gzipped=True,
    )


def similarity_database_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append both result tables to the front-end database and summarise its resulting contents per indicator.

    The connection is configured by ``spark.placekin.database.url``, ``.user`` and ``.password``.
    """
    with session_database(spark) as database:
        return load_database(load_observations(spark, data_dir), database)


def distances_over_time(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append each locale pair's per-interval distances to the detail table."""
    tables = FolderTables(output_dir or create_scratch_dir(spark, "distances"))
    tables.append(
        DISTANCES_TABLE, similarity.distances_over_time(_load_tiles(spark, data_dir))
    )
    return tables.read(spark, DISTANCES_TABLE)


def correlation_by_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each locale pair's time series correlation per dimension."""
    return similarity.compute_dimension_correlations(_load_tiles(spark, data_dir))


def mean_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each locale pair's mean distance, which compares levels only."""
    return similarity.compute_mean_distances(_load_tiles(spark, data_dir))


def mean_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each locale pair's mean correlation, which compares trends only, and the resulting score weight."""
    return similarity.compute_mean_correlations(_load_tiles(spark, data_dir))


def score_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each score with its distance and correlation components to show whether level or trend drives it."""
    measure_columns = [
        "mean_distance",
        "mean_correlation",
        "adjusted_correlation",
        "weighted_distance",
    ]
    pairs = similarity.compare_locales(_load_tiles(spark, data_dir), measure_columns)
    return similarity.symmetrize_pairs(pairs.select(*PAIR_KEY, *measure_columns))


def pair_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much shared data supports each score; low overlap can produce spurious similarity."""
    return similarity.compute_pair_overlaps(_load_tiles(spark, data_dir))


def rolling_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each locale pair over a rolling window of five calendar years."""
    return similarity.compute_rolling_scores(load_observations(spark, data_dir))


def pair_convergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute yearly distance trends to show which locale pairs converge or diverge."""
    return similarity.compute_distance_trends(
        similarity.build_panel_tiles(filter_yearly(load_observations(spark, data_dir)))
    )


def rank_similar_locales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each locale's scores per indicator from farthest to nearest, the order used to read published results."""
    measure_columns = ["adjusted_correlation", "weighted_distance", "n_intervals"]
    scores = similarity.symmetrize_pairs(
        similarity.compare_locales(_load_tiles(spark, data_dir), measure_columns)
    )
    return score_reports.farthest_first(scores).select(
        *PAIR_KEY, "list_position", *measure_columns
    )


def overall_locale_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each locale pair's similarity across all indicators."""
    return score_reports.across_indicators(
        similarity.build_score_edges(_load_tiles(spark, data_dir))
    )


def locale_distinctiveness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify the most typical and most unusual locales per indicator and locale class."""
    return score_reports.distinctiveness(
        similarity.build_score_edges(_load_tiles(spark, data_dir))
    )


def approx_score_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate score quantiles per indicator and locale class, as a baseline for interpreting individual scores."""
    return score_reports.score_quantiles(
        similarity.build_score_edges(_load_tiles(spark, data_dir))
    )

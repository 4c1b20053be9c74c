"""Queries that analyse observation values over time, across locales and across indicators."""

from pyspark.sql import DataFrame, SparkSession

from placekin.models.clusters import cluster_places
from placekin.models.embedding import embed_places
from placekin.models.missing_cells import (
    MissingCellModel,
    find_missing_cells,
    is_held_out,
)
from placekin.operators import datasets, profiles, series, standing
from placekin.operators.cells import analyse_cells, build_clean_cells
from placekin.operators.score_reports import across_indicators
from placekin.operators.similarity import (
    build_score_edges,
    materialize_zscores_and_tiles,
)
from placekin.operators.standardize import (
    analyse_zscores,
    drop_constant_cross_sections,
    compute_zscores,
)
from placekin.schema import CELL_KEY, SERIES_KEY
from placekin.scratch import materialize, create_scratch_dir
from placekin.sinks.tables import FolderTables
from placekin.sources.tables import load_observations


def series_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ranges of missing years within each series."""
    return analyse_cells(load_observations(spark, data_dir), series.find_gaps)


def yearly_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the year-over-year change in each value and in the locale's position relative to other locales."""
    return analyse_zscores(
        load_observations(spark, data_dir), series.year_on_year, SERIES_KEY
    )


def series_trend_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a trend to each yearly series and forecast its next year."""
    return analyse_cells(load_observations(spark, data_dir), series.forecast_trends)


def national_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each locale's value with the national value."""
    return standing.compare_with_national(load_observations(spark, data_dir))


def parent_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll values up the locale hierarchy and return them alongside the parent's reported value."""
    return standing.roll_up_to_parents(
        build_clean_cells(load_observations(spark, data_dir))
    )


def locale_rankings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank locales by value within each locale class, indicator, interval and dimension."""
    return standing.rank_values(load_observations(spark, data_dir))


def value_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find outliers within each locale class that are extreme enough to distort the z-scores."""
    return standing.find_outliers(load_observations(spark, data_dir))


def locale_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each locale's z-scores per indicator, as features for cross-indicator comparison."""
    return analyse_zscores(load_observations(spark, data_dir), profiles.place_profiles)


def locale_highlights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five indicators on which each locale differs most from its nearest overall peers."""
    zscores, tiles = materialize_zscores_and_tiles(load_observations(spark, data_dir))
    return profiles.find_highlights(
        profiles.place_profiles(zscores), across_indicators(build_score_edges(tiles))
    )


def indicator_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate the measures of each dataset to find redundant ones that an overall score double-counts."""
    return datasets.correlate_measures(load_observations(spark, data_dir))


def approx_related_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each indicator, search the whole catalogue for those with the most similar pattern across states."""
    return profiles.find_related_indicators(locale_profiles(spark, data_dir))


def locale_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the locales of each class into five clusters based on their profiles."""
    return cluster_places(locale_profiles(spark, data_dir))


def locale_embedding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a two-dimensional embedding of the locale profiles in each class."""
    return embed_places(locale_profiles(spark, data_dir))


def missing_cell_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write predictions for missing cells and return the predictions for the holdout set."""
    cells = materialize(
        drop_constant_cross_sections(
            compute_zscores(load_observations(spark, data_dir))
        ).select(*CELL_KEY, "zscore"),
        "zscores",
    )
    model = MissingCellModel.fit(cells.filter(~is_held_out()))
    tables = FolderTables(output_dir or create_scratch_dir(spark, "predictions"))
    tables.rewrite("predictions", model.predict(find_missing_cells(cells)))
    return model.predict(cells.filter(is_held_out()))

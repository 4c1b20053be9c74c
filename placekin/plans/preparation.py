"""Data preparation queries, from raw observations to z-scores."""

from pyspark.sql import DataFrame, SparkSession

from placekin.jobs.intake import clean_archive
from placekin.jobs.metrics import load_metrics
from placekin.operators import catalog, cells, standardize, vectors
from placekin.options import ScoringOptions
from placekin.schema import METRICS_TABLE
from placekin.scratch import create_scratch_dir
from placekin.sinks.embedded import session_database
from placekin.sinks.tables import FolderTables
from placekin.sources.tables import load_observations, load_table


def clean_observations(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Deduplicate to one value per cell. Invalid rows are quarantined with a reason, or fail a ``strict`` run."""
    tables = FolderTables(output_dir or create_scratch_dir(spark, "cleaning"))
    return clean_archive(load_observations(spark, data_dir), tables, strict)


def local_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw non-national observations with their locale class."""
    return cells.with_locale_class(
        cells.drop_national(load_observations(spark, data_dir))
    )


def observation_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rejected, national, duplicate and conflicting rows per indicator."""
    return catalog.build_quality_report(load_observations(spark, data_dir))


def locale_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each locale code in use with its class, its parent and whether it is in the ``locales`` table."""
    return catalog.build_locale_directory(
        load_observations(spark, data_dir), load_table(spark, data_dir, "locales")
    )


def locale_code_repairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest corrections for misspelt locale codes, which are scored as separate locales."""
    return catalog.suggest_locale_codes(
        locale_classes(spark, data_dir), load_table(spark, data_dir, "locales")
    )


def clean_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each dimension without its study ID to show which dimensions are shared across studies."""
    return catalog.build_dimension_directory(load_observations(spark, data_dir))


def panel_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the completeness and expected detail table size per indicator and locale class."""
    return catalog.compute_panel_coverage(
        load_observations(spark, data_dir), load_table(spark, data_dir, "locales")
    )


def approx_catalog_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counts of locales, series and cells per indicator, per dataset and overall."""
    return catalog.estimate_distinct_counts(load_observations(spark, data_dir))


def cell_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean and standard deviation across locales for each indicator, interval and dimension."""
    return cells.analyse_cells(
        cells.drop_national(load_observations(spark, data_dir)),
        standardize.cross_section_stats,
    )


def cells_with_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cell with the mean and standard deviation used to standardise it."""
    return standardize.attach_stats(load_observations(spark, data_dir))


def zscore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardise each value against all locales in the same indicator, interval and dimension."""
    return standardize.compute_zscores(load_observations(spark, data_dir))


def zscore_row_weighted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute z-scores with each locale weighted by its cell count for the indicator."""
    options = ScoringOptions(row_weighted=True)
    return standardize.compute_zscores(
        load_observations(spark, data_dir), options
    ).drop("locale_class")


def zscore_metrics_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all z-scores to the four-column ``metrics`` table."""
    metrics = standardize.to_metrics_layout(zscore(spark, data_dir))
    return FolderTables(output_dir or create_scratch_dir(spark, "tables")).rewrite(
        METRICS_TABLE, metrics
    )


def metrics_database_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append all z-scores to the ``metrics`` database table and summarise its resulting contents per series.

    The connection is configured by ``spark.placekin.database.url``, ``.user`` and ``.password``.
    """
    with session_database(spark) as database:
        return load_metrics(load_observations(spark, data_dir), database)


def dimension_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a sparse vector of z-scores across dimensions for each locale and interval."""
    return standardize.analyse_zscores(
        load_observations(spark, data_dir), vectors.dimension_vectors
    )


def time_series_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a sparse time series of z-scores for each locale and dimension."""
    return standardize.analyse_zscores(
        load_observations(spark, data_dir), vectors.time_series_vectors
    )

"""Validate raw observations and deduplicate them to one value per cell."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from placekin.functions.codes import calendar_year, clean_dimension, locale_class
from placekin.functions.numbers import exact_mean, is_finite
from placekin.functions.text import all_non_empty
from placekin.operators.indicators import apply_per_subset, split_by_indicator_size
from placekin.options import DEFAULT_SCORING, NATIONAL_LOCALE, ScoringOptions
from placekin.schema import CELL_KEY

# A transformation on cells whose groups and windows never span indicators.
Analysis = Callable[[DataFrame], DataFrame]


class RejectedRowError(ValueError):
    """Raised when a row fails validation in strict mode."""


def has_required_keys() -> Column:
    """Check that the indicator, locale, interval and dimension are all non-empty."""
    return all_non_empty(*CELL_KEY)


def reject_reason() -> Column:
    """Return ``missing_key`` or ``bad_value`` for an invalid row, or null for a valid one."""
    return F.when(~has_required_keys(), "missing_key").when(
        F.isnull("value") | ~is_finite("value"), "bad_value"
    )


def with_reject_reason(observations: DataFrame) -> DataFrame:
    """Add ``reject_reason`` to typed observations."""
    return observations.withColumn("reject_reason", reject_reason())


def accepted(validated: DataFrame) -> DataFrame:
    """Return the rows without a ``reject_reason`` and drop that column."""
    return validated.filter(F.isnull("reject_reason")).drop("reject_reason")


def filter_rejected(validated: DataFrame) -> DataFrame:
    """Return the rows with a ``reject_reason``."""
    return validated.filter(F.isnotnull("reject_reason"))


def fail_on_rejects(validated: DataFrame) -> None:
    """Raise :class:`RejectedRowError` with a sample row if any row is rejected."""
    rejected_row = filter_rejected(validated).first()
    if rejected_row is not None:
        raise RejectedRowError(
            f"strict mode found a rejected row: {rejected_row.asDict()}"
        )


def filter_valid(observations: DataFrame) -> DataFrame:
    """Keep rows with all four keys and a finite value, using a filter that supports predicate pushdown."""
    return observations.filter(has_required_keys() & is_finite("value"))


def drop_national(df: DataFrame, national_locale: str = NATIONAL_LOCALE) -> DataFrame:
    """Drop national-level rows and rows with a null locale."""
    return df.filter(F.col("locale") != national_locale)


def with_locale_class(df: DataFrame) -> DataFrame:
    """Add a ``locale_class`` column derived from the locale code."""
    return df.withColumn("locale_class", locale_class("locale"))


def filter_yearly(df: DataFrame) -> DataFrame:
    """Keep rows whose interval is a single calendar year."""
    return df.filter(calendar_year("interval_id").isNotNull())


def filter_scorable(
    observations: DataFrame, options: ScoringOptions = DEFAULT_SCORING
) -> DataFrame:
    """Return the rows eligible for scoring, including duplicates."""
    if options.strip_studies:
        observations = observations.withColumn(
            "dimension_id", clean_dimension("dimension_id")
        )
    return drop_national(filter_valid(observations), options.national_locale)


def aggregate_duplicates(df: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Average valid rows into one row per cell, also computing any ``extra_aggs``."""
    return df.groupBy(CELL_KEY).agg(
        locale_class("locale").alias("locale_class"),
        exact_mean("value").alias("value"),
        *extra_aggs,
    )


def build_clean_cells(observations: DataFrame) -> DataFrame:
    """Return one row per valid cell, including national cells, with a source row count and conflict flag."""
    return aggregate_duplicates(
        filter_valid(observations),
        F.count("*").alias("n_rows"),
        (F.min("value") != F.max("value")).alias("conflicting"),
    )


def build_local_cells(
    observations: DataFrame, options: ScoringOptions = DEFAULT_SCORING
) -> DataFrame:
    """Return one row per cell eligible for scoring."""
    subsets = split_by_indicator_size(
        filter_scorable(observations, options), observations
    )
    return apply_per_subset(
        subsets, lambda subset: aggregate_duplicates(subset.partitioned())
    )


def analyse_cells(observations: DataFrame, analysis: Analysis) -> DataFrame:
    """Run ``analysis`` on valid cells, including national cells. Regular indicators are shuffled only once."""
    subsets = split_by_indicator_size(filter_valid(observations), observations)
    return apply_per_subset(
        subsets, lambda subset: analysis(aggregate_duplicates(subset.partitioned()))
    )

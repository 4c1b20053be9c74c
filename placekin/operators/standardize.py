"""Z-score standardisation across all locales in the same indicator, interval and dimension."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from placekin.operators.cells import Analysis, aggregate_duplicates, filter_scorable
from placekin.operators.indicators import (
    IndicatorSubset,
    apply_per_subset,
    split_by_indicator_size,
)
from placekin.options import DEFAULT_SCORING, ScoringOptions
from placekin.partitions import repartition_by_keys
from placekin.schema import CELL_KEY, CROSS_SECTION_KEY, INDICATOR_LOCALE_KEY


def _build_stat_aggregates(count_as: str = "n_locales") -> dict[str, Column]:
    return {
        count_as: F.count("*"),
        "mean_value": F.avg("value"),
        "stddev_value": F.stddev_samp("value"),
        "min_value": F.min("value"),
        "max_value": F.max("value"),
    }


def _clamp_mean(stats: DataFrame) -> DataFrame:
    """Clamp the mean to [min, max] so that identical values average to exactly that value."""
    return stats.withColumn(
        "mean_value", F.greatest("min_value", F.least("max_value", "mean_value"))
    )


def cross_section_stats(rows: DataFrame, count_as: str = "n_locales") -> DataFrame:
    """Compute the count, mean, sample standard deviation, min and max per indicator, interval and dimension."""
    aggregates = [
        expr.alias(name) for name, expr in _build_stat_aggregates(count_as).items()
    ]
    return _clamp_mean(rows.groupBy(CROSS_SECTION_KEY).agg(*aggregates))


def attach_stats(observations: DataFrame) -> DataFrame:
    """Return each scorable cell with the :func:`cross_section_stats` used to standardise it."""

    def attach_subset_stats(share: IndicatorSubset) -> DataFrame:
        return share.attach(
            aggregate_duplicates(share.partitioned()),
            CROSS_SECTION_KEY,
            **_build_stat_aggregates()
        )

    return _clamp_mean(
        apply_per_subset(split_scorable_by_size(observations), attach_subset_stats)
    )


def _is_constant() -> Column:
    return F.col("least") == F.col("greatest")


def _zscore(mean: Column, stddev: Column) -> Column:
    """Build the z-score column, falling back to the raw value when the cross-section has zero variance."""
    value = F.col("value")
    return (
        F.when(_is_constant(), value)
        .otherwise(F.try_divide(value - mean, stddev))
        .alias("zscore")
    )


def _compute_unweighted_zscores(cells: DataFrame, share: IndicatorSubset) -> DataFrame:
    value = F.col("value")
    with_stats = share.attach(
        cells,
        CROSS_SECTION_KEY,
        least=F.min(value),
        greatest=F.max(value),
        mean=F.avg(value),
        spread=F.stddev_samp(value),
    )
    zscore = _zscore(F.col("mean"), F.col("spread"))
    return with_stats.select(
        *CELL_KEY, "locale_class", value, zscore, _is_constant().alias("flat")
    )


def _compute_row_weighted_zscores(
    cells: DataFrame, share: IndicatorSubset
) -> DataFrame:
    """Compute z-scores with each locale weighted by its cell count in the indicator.

    Variance takes two passes, because a one-pass formula is numerically unstable for large, nearly equal values.
    """
    value = F.col("value")
    weight = F.col("weight")
    mean = F.col("total") / F.col("mass")
    weighted = share.attach(cells, INDICATOR_LOCALE_KEY, weight=F.count(value))
    sums = {"total": F.sum(weight * value), "mass": F.sum(weight)}
    with_sums = share.attach(
        weighted, CROSS_SECTION_KEY, least=F.min(value), greatest=F.max(value), **sums
    )
    with_stats = share.attach(
        with_sums, CROSS_SECTION_KEY, squares=F.sum(weight * (value - mean) ** 2)
    )
    zscore = _zscore(mean, F.sqrt(F.try_divide("squares", F.col("mass") - 1)))
    return with_stats.select(*CELL_KEY, "locale_class", value, weight, zscore)


def split_scorable_by_size(
    observations: DataFrame, options: ScoringOptions = DEFAULT_SCORING
) -> list[IndicatorSubset]:
    """Filter to scorable rows and split them into subsets by indicator size."""
    return split_by_indicator_size(filter_scorable(observations, options), observations)


def standardise(share: IndicatorSubset, options: ScoringOptions) -> DataFrame:
    """Return one row per cell with its ``zscore``.

    Unweighted output includes ``flat``, which flags constant cross-sections. Row-weighted output
    includes ``weight``, the locale's cell count.
    """
    zscore_func = (
        _compute_row_weighted_zscores
        if options.row_weighted
        else _compute_unweighted_zscores
    )
    return zscore_func(aggregate_duplicates(share.partitioned()), share)


def compute_zscores(
    observations: DataFrame, options: ScoringOptions = DEFAULT_SCORING
) -> DataFrame:
    """Clean and :func:`standardise` raw observations."""
    return apply_per_subset(
        split_scorable_by_size(observations, options),
        lambda share: standardise(share, options),
    )


def analyse_zscores(
    observations: DataFrame, analysis: Analysis, group_keys: Sequence[str] = ()
) -> DataFrame:
    """Run ``analysis`` on the output of :func:`compute_zscores`. Ordinary indicators are shuffled only once.

    Args:
        group_keys: The columns that ``analysis`` groups by. Large indicators are repartitioned on them
            so that their tasks are also sized to the data.
    """

    def analyse_subset(share: IndicatorSubset) -> DataFrame:
        cells = standardise(share, DEFAULT_SCORING)
        return analysis(
            repartition_by_keys(cells, group_keys, share.n_rows)
            if group_keys and not share.ordinary
            else cells
        )

    return apply_per_subset(split_scorable_by_size(observations), analyse_subset)


def drop_constant_cross_sections(zscores: DataFrame) -> DataFrame:
    """Drop constant cross-sections, whose ``zscore`` column holds raw values."""
    return zscores.filter(~F.col("flat"))


def to_metrics_layout(zscores: DataFrame) -> DataFrame:
    """Project z-scores to the four-column schema of the published ``metrics`` table, which has no interval."""
    return zscores.select(
        "zscore",
        F.col("locale").alias("location_ref"),
        F.col("dimension_id").alias("dimension"),
        "indicator_id",
    )

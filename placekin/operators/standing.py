"""Compare a locale's values with its locale class, its parent locale and the national values."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placekin.functions.codes import parent_locale
from placekin.functions.numbers import exact_mean, rounded_sort_key
from placekin.operators.cells import (
    drop_national,
    aggregate_duplicates,
    filter_valid,
    with_locale_class,
)
from placekin.operators.groups import MAX_TASK_ROWS
from placekin.operators.indicators import (
    IndicatorSubset,
    apply_per_subset,
    split_by_indicator_size,
)
from placekin.operators.ordering import GroupOrderStatistics
from placekin.operators.standardize import split_scorable_by_size
from placekin.options import NATIONAL_LOCALE, EPSILON
from placekin.schema import CELL_KEY, CROSS_SECTION_KEY, CLASS_CROSS_SECTION_KEY

# The median absolute deviation of a standard normal distribution.
MODIFIED_ZSCORE_FACTOR = 0.6745


def _build_class_order_statistics(
    subset: IndicatorSubset, max_rows: int
) -> GroupOrderStatistics:
    if subset.max_rows <= max_rows:
        return GroupOrderStatistics(CLASS_CROSS_SECTION_KEY, max_rows, n_bands=1)
    return GroupOrderStatistics.sized_for(
        with_locale_class(subset.rows), CLASS_CROSS_SECTION_KEY, max_rows
    )


def rank_values(observations: DataFrame, max_rows: int = MAX_TASK_ROWS) -> DataFrame:
    """Rank each cell within its locale class by descending value; ties share a rank."""

    def rank_subset(subset: IndicatorSubset) -> DataFrame:
        cells = aggregate_duplicates(subset.partitioned()).withColumn(
            "key", rounded_sort_key("value")
        )
        return _build_class_order_statistics(subset, max_rows).with_standing(
            cells, "key"
        )

    return apply_per_subset(split_scorable_by_size(observations), rank_subset).select(
        *CELL_KEY,
        "value",
        F.col("group_size").alias("n_locales"),
        (F.col("n_above") + 1).cast("int").alias("value_rank"),
        F.try_divide("n_below", F.col("group_size") - 1).alias("share_below"),
    )


def find_outliers(
    observations: DataFrame,
    threshold: float = 3.5,
    min_locales: int = 5,
    max_rows: int = MAX_TASK_ROWS,
) -> DataFrame:
    """Return cells whose absolute modified z-score (Iglewicz and Hoaglin) in their locale class exceeds ``threshold``."""
    deviation = F.col("value") - F.col("median_value")

    def with_median_and_mad(subset: IndicatorSubset) -> DataFrame:
        order_stats = _build_class_order_statistics(subset, max_rows)
        cells_with_median = order_stats.with_median(
            aggregate_duplicates(subset.partitioned()), "value", "median_value"
        )
        return order_stats.with_median(
            cells_with_median.withColumn("deviation", F.abs(deviation)),
            "deviation",
            "mad",
        )

    return (
        apply_per_subset(split_scorable_by_size(observations), with_median_and_mad)
        .filter((F.col("group_size") >= min_locales) & (F.col("mad") > EPSILON))
        .select(
            *CELL_KEY,
            "value",
            "median_value",
            "mad",
            F.try_divide(MODIFIED_ZSCORE_FACTOR * deviation, "mad").alias("robust_z"),
        )
        .filter(F.abs("robust_z") > threshold)
    )


def compare_with_national(
    observations: DataFrame, national_locale: str = NATIONAL_LOCALE
) -> DataFrame:
    """Return each local cell with its difference from, and ratio to, the national value where one exists."""
    value = F.col("value")
    national_value = F.col("national_value")
    national_agg = F.max(F.when(F.col("locale") == national_locale, value))

    def attach_national_value(subset: IndicatorSubset) -> DataFrame:
        return subset.attach(
            aggregate_duplicates(subset.partitioned()),
            CROSS_SECTION_KEY,
            national_value=national_agg,
        )

    cells = apply_per_subset(
        split_by_indicator_size(filter_valid(observations), observations),
        attach_national_value,
    )
    return drop_national(cells, national_locale).select(
        *CELL_KEY,
        value,
        national_value,
        (value - national_value).alias("difference"),
        F.when(F.abs(national_value) > EPSILON, value / national_value).alias("ratio"),
    )


def roll_up_to_parents(cells: DataFrame) -> DataFrame:
    """Aggregate each locale's direct children by locale class and left join the parent's own value."""
    group_keys = [
        "indicator_id",
        "parent_locale",
        "child_class",
        "interval_id",
        "dimension_id",
    ]
    child_stats = (
        cells.withColumns(
            {
                "parent_locale": parent_locale("locale"),
                "child_class": F.col("locale_class"),
            }
        )
        .filter(F.isnotnull("parent_locale"))
        .groupBy(group_keys)
        .agg(
            F.count("*").alias("n_children"),
            F.sum("value").alias("child_sum"),
            exact_mean("value").alias("child_mean"),
            F.min("value").alias("child_min"),
            F.max("value").alias("child_max"),
        )
    )
    parents = cells.select(
        *CROSS_SECTION_KEY,
        F.col("locale").alias("parent_locale"),
        F.col("value").alias("parent_value"),
    )
    joined = child_stats.join(parents, [*CROSS_SECTION_KEY, "parent_locale"], "left")
    return joined.select(*child_stats.columns, "parent_value")

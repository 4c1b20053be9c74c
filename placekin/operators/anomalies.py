"""Anomaly detection within a single yearly series. Years have four digits, which bounds the size of every window."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from placekin.functions.codes import calendar_year, clean_dimension, study_id
from placekin.operators.cells import filter_yearly
from placekin.options import EPSILON
from placekin.schema import CELL_KEY, INDICATOR_LOCALE_KEY, SERIES_KEY

# A series is steady if its median absolute deviation is below this fraction of its absolute median.
MAX_STEADY_SPREAD = 0.25


def find_scale_errors(
    cells: DataFrame, factor: float = 100.0, min_years: int = 5
) -> DataFrame:
    """Find values that are roughly ``factor`` times the median of a steady series, and suggest corrections.

    The usual cause is a percentage in a series of fractions. Unlike outlier detection across places, this also
    works for a place with no peers. The ratio to the median must be between ``factor / 2`` and ``factor * 2``.
    """
    value = F.col("value")
    median = F.col("series_median")
    series_window = Window.partitionBy(SERIES_KEY)
    return (
        filter_yearly(cells)
        .withColumns(
            {
                "n_years": F.count("*").over(series_window),
                "series_median": F.median(value).over(series_window),
            }
        )
        .withColumn("spread", F.median(F.abs(value - median)).over(series_window))
        .filter(
            (F.col("n_years") >= min_years)
            & (F.col("spread") < MAX_STEADY_SPREAD * F.abs(median) - EPSILON)
        )
        .filter(F.try_divide(value, median).between(factor / 2, factor * 2))
        .select(*CELL_KEY, value, median, (value / factor).alias("suggested_value"))
    )


def _find_study_transitions(cells: DataFrame) -> DataFrame:
    """Return the ``change`` between consecutive studies of each series, and its mean yearly step as ``usual_step``."""
    series_key = [*INDICATOR_LOCALE_KEY, "path"]
    dimension_cols = {
        "path": clean_dimension("dimension_id"),
        "study": study_id("dimension_id"),
    }
    yearly_cells = filter_yearly(cells).withColumns(
        dimension_cols | {"year": calendar_year("interval_id")}
    )
    study_window = Window.partitionBy(*series_key, "study").orderBy("year")
    yearly_step = F.abs(F.col("value") - F.lag("value").over(study_window)) / (
        F.col("year") - F.lag("year").over(study_window)
    )
    studies = (
        yearly_cells.filter(F.isnotnull("study"))
        .withColumn("step", yearly_step)
        .withColumn("usual_step", F.avg("step").over(Window.partitionBy(series_key)))
        .groupBy(*series_key, F.col("study").alias("new_study"))
        .agg(
            F.min("year").alias("first_year"),
            F.max("year").alias("last_year"),
            F.min("usual_step").alias("usual_step"),
            F.map_from_entries(F.collect_list(F.struct("year", "value"))).alias("new"),
        )
    )
    series_window = Window.partitionBy(series_key).orderBy(
        "first_year", "last_year", "new_study"
    )
    study_pairs = studies.withColumns(
        {
            "old_study": F.lag("new_study").over(series_window),
            "old": F.lag("new").over(series_window),
        }
    )

    old_values = F.col("old")
    new_values = F.col("new")
    first_year = F.col("first_year")
    common_year = F.array_min(
        F.array_intersect(F.map_keys(old_values), F.map_keys(new_values))
    )
    previous_year = F.array_max(
        F.filter(F.map_keys(old_values), lambda year: year < first_year)
    )
    gap_slope = (new_values[first_year] - old_values[previous_year]) / (
        first_year - previous_year
    )
    change = F.coalesce(new_values[common_year] - old_values[common_year], gap_slope)
    return study_pairs.filter(F.isnotnull("old_study")).withColumn("change", change)


def find_study_breaks(cells: DataFrame) -> DataFrame:
    """Find each transition between studies in an indicator's series, and measure the jump in value.

    The jump is the difference between the two studies in their first overlapping year or, without overlap, the
    change per year from the old study to the new study's ``first_year``. ``jump_ratio`` compares it with the mean
    absolute change per year of the same series within a study. A ratio up to about 1 indicates a continuous series;
    a much higher one means the studies measure different things and should not be combined.
    """
    transitions = _find_study_transitions(cells)
    total_step = F.sum("usual_step")
    total_jump = F.sum(F.when(F.isnotnull("usual_step"), F.abs("change")))
    return transitions.groupBy(
        "indicator_id", "old_study", "new_study", "first_year"
    ).agg(
        F.count("*").alias("n_series"),
        F.avg("change").alias("mean_change"),
        F.when(total_step > EPSILON, total_jump / total_step).alias("jump_ratio"),
    )

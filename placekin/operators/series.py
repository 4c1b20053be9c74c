"""Gaps, changes and trends in yearly time series. Four-digit years bound the size of every window partition."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from placekin.functions.codes import calendar_year
from placekin.functions.numbers import exact_mean
from placekin.operators.cells import filter_yearly
from placekin.schema import SERIES_KEY


def _filter_yearly_with_year(cells: DataFrame) -> DataFrame:
    return filter_yearly(cells).withColumn("year", calendar_year("interval_id"))


def _lag_in_series(column: Column | str) -> Column:
    return F.lag(column).over(Window.partitionBy(SERIES_KEY).orderBy("year"))


def find_gaps(cells: DataFrame) -> DataFrame:
    """Find each run of missing years within a series, with the values before and after it."""
    lagged = _filter_yearly_with_year(cells).withColumns(
        {"year_before": _lag_in_series("year"), "value_before": _lag_in_series("value")}
    )
    return lagged.select(
        *SERIES_KEY,
        (F.col("year_before") + 1).alias("gap_start"),
        (F.col("year") - 1).alias("gap_end"),
        (F.col("year") - F.col("year_before") - 1).alias("n_years"),
        "value_before",
        F.col("value").alias("value_after"),
    ).filter(F.col("n_years") > 0)


def year_on_year(standardised: DataFrame) -> DataFrame:
    """Compute the change in each value and its z-score from the previous calendar year."""
    yearly_cells = _filter_yearly_with_year(standardised).withColumn(
        "standing", F.when(~F.col("flat"), F.col("zscore"))
    )

    def lag_one_year(column: str) -> Column:
        return F.when(
            _lag_in_series("year") == F.col("year") - 1, _lag_in_series(column)
        )

    return yearly_cells.select(
        *SERIES_KEY,
        F.col("year").alias("obs_year"),
        "value",
        lag_one_year("value").alias("previous_value"),
        (F.col("value") - lag_one_year("value")).alias("value_change"),
        (F.col("standing") - lag_one_year("standing")).alias("zscore_change"),
    )


def forecast_trends(cells: DataFrame, min_years: int = 5) -> DataFrame:
    """Fit a least-squares line to each series with at least ``min_years`` values and forecast one year ahead."""
    is_constant = F.min("value") == F.max("value")
    slope = F.when(is_constant, 0.0).otherwise(F.regr_slope("value", "year"))
    next_year = F.max("year") + 1
    r_squared = F.try_divide(slope * slope * F.var_pop("year"), F.var_pop("value"))
    trends = (
        _filter_yearly_with_year(cells)
        .groupBy(SERIES_KEY)
        .agg(
            F.count("*").alias("n_years"),
            slope.alias("slope"),
            next_year.alias("forecast_year"),
            (exact_mean("value") + slope * (next_year - F.avg("year"))).alias(
                "forecast"
            ),
            F.when(~is_constant, F.least(r_squared, F.lit(1.0))).alias("r_squared"),
        )
    )
    return trends.filter(F.col("n_years") >= min_years)

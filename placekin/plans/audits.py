"""Audit queries that validate the data and scores before downstream use."""

from pyspark.sql import DataFrame, SparkSession

from placekin.operators import anomalies, evaluation
from placekin.operators.cells import analyse_cells
from placekin.operators.peers import select_scored_locales
from placekin.sources.tables import load_observations, load_table


def scale_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find values that are 100 times too large for their series and suggest the likely correct value."""
    return analyse_cells(
        load_observations(spark, data_dir), anomalies.find_scale_errors
    )


def study_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure level shifts at study boundaries to check whether studies can be scored as one series."""
    return analyse_cells(
        load_observations(spark, data_dir), anomalies.find_study_breaks
    )


def peer_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest whether peers chosen on earlier years predict a locale's latest year better than its whole class."""
    return evaluation.backtest_peers(load_observations(spark, data_dir))


def unmet_peer_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report front-end requests that cannot be served, with counts and reasons, to prioritise new data."""
    requests = load_table(spark, data_dir, "peer_requests")
    locales = load_table(spark, data_dir, "locales")
    return evaluation.find_unmet_requests(
        requests, select_scored_locales(load_observations(spark, data_dir)), locales
    )

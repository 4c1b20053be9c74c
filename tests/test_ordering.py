"""Test that ranks and medians are unchanged when a group is range-partitioned into bands."""

from placekin.operators.ordering import GroupOrderStatistics
from placekin.operators.standing import find_outliers, rank_values
from placekin.plans.statements import load_statement
from placekin.sources.tables import load_observations
from tests.comparing import assert_matches_sql, assert_same_rows


def test_banded_ranks(spark, odd_dir):
    ranks_df = rank_values(load_observations(spark, odd_dir), max_rows=4)
    assert_matches_sql(ranks_df, load_statement("locale_rankings"), odd_dir)


def test_banded_outliers(spark, odd_dir):
    outliers_df = find_outliers(load_observations(spark, odd_dir), max_rows=4)
    assert_matches_sql(outliers_df, load_statement("value_outliers"), odd_dir)


def test_rank_counts_in_group_with_many_ties(spark):
    values = [1.0] * 300 + [float(n) for n in range(-50, 50)]
    df = spark.createDataFrame(
        [("g", *row) for row in enumerate(values)], "name string, id int, value double"
    )
    order_stats = GroupOrderStatistics.sized_for(df, ["name"], max_rows=50)
    assert order_stats.n_bands == 8
    assert_same_rows(
        order_stats.with_standing(df, "value").select(
            "id", "group_size", "n_below", "n_above"
        ),
        [
            (
                row_id,
                400,
                sum(v < value for v in values),
                sum(v > value for v in values),
            )
            for row_id, value in enumerate(values)
        ],
    )

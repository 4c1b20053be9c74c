"""Test that hot keys are distributed across tasks even when broadcast joins are unavailable, as on large datasets."""

import pytest
from pyspark.sql import functions as F

from placekin.joins import lookup_join
from placekin.operators.datasets import correlate_measures
from placekin.operators.peer_values import benchmark_against_peers
from placekin.operators.similarity import compare_locales, build_panel_tiles
from placekin.plans.statements import load_statement
from placekin.session import changed_settings
from placekin.sources.tables import load_observations
from tests import samples
from tests.comparing import assert_matches_sql, assert_same_rows

LARGE_DATA_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
}


@pytest.fixture(autouse=True)
def without_broadcasts(spark):
    with changed_settings(spark, LARGE_DATA_SETTINGS):
        yield


def get_largest_task_fraction(df):
    partition_ids = df.withColumn("task", F.spark_partition_id()).toPandas().task
    return partition_ids.value_counts().max() / len(partition_ids)


def test_lookup_join_splits_hot_key_between_aggregations(spark):
    skewed_df = spark.range(30_000, numPartitions=16).selectExpr(
        "id", "if(id % 10 = 0, id % 70, -1) AS key"
    )
    joined_df = lookup_join(skewed_df, skewed_df.groupBy("key").count(), ["key"])
    assert get_largest_task_fraction(joined_df) < 0.3
    assert get_largest_task_fraction(joined_df.distinct()) < 0.3


def test_large_indicator_blocks_are_distributed_across_tasks(spark, large_above):
    large_above(1_000)
    rows = samples.make_random_panel(
        "HOT", samples.make_state_codes(10_000), dimensions=["S>a"], n_years=2
    )
    tiles = build_panel_tiles(spark.createDataFrame(rows, samples.OBSERVATION_SCHEMA))
    assert get_largest_task_fraction(tiles.blocks) < 0.5


def test_single_class_pairs_are_distributed_across_tasks_with_default_settings(spark):
    rows = samples.make_random_panel(
        "HOT", samples.make_state_codes(3_000), dimensions=["S>a"], n_years=2, fill=1
    )
    defaults = {
        "spark.sql.shuffle.partitions": "200",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
    }
    with changed_settings(
        spark, defaults | {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "64m"}
    ):
        pairs_df = compare_locales(
            build_panel_tiles(spark.createDataFrame(rows, samples.OBSERVATION_SCHEMA)),
            ["weighted_distance"],
        )
        partition_sizes = [
            n_pairs
            for _, n_pairs in pairs_df.select(F.spark_partition_id())
            .groupBy(1)
            .count()
            .collect()
        ]
    assert (
        max(partition_sizes) < sum(partition_sizes) / 4
        and sum(partition_sizes) == 3_000 * 3_001 // 2
    )


def test_benchmark_with_hot_cross_section_and_peer_is_distributed_across_tasks(spark):
    locales_df = spark.range(20_000).selectExpr(
        "'I' AS indicator_id", "string(id) AS locale", "double(id) AS value"
    )
    cells_df = locales_df.selectExpr(
        "*", "'Y1:2001' AS interval_id", "'S>a' AS dimension_id"
    )
    peers_df = locales_df.where("locale != '7'").selectExpr(
        "indicator_id", "locale", "'7' AS comp_locale", "1 AS peer_rank"
    )
    benchmark_df = benchmark_against_peers(cells_df, peers_df, cohort_places=200)
    assert get_largest_task_fraction(benchmark_df) < 0.3
    assert_same_rows(
        benchmark_df.groupBy("peer_mean").count(), [(7.0, 19_999), (None, 1)]
    )


def test_correlations_match_sql_across_multiple_slices_and_blocks(spark, tmp_path):
    rows = [
        row
        for measure in range(12)
        for row in samples.make_random_panel(
            f"WIDE:{measure}", samples.make_state_codes(6)
        )
    ]
    # With only two locales whose ranking never changes, each has a constant z-score, so its correlation is undefined.
    rows += [
        (f"STEADY:{measure}", locale, f"Y1:{year}", "S>a", level * year / (7 + measure))
        for measure in range(2)
        for locale, level in (("US:ST:MN", 1.0), ("US:MA:1", 3.1))
        for year in range(1950, 2020)
    ]
    data_dir = samples.write_tables(
        tmp_path, {"observations": [(*row, 1) for row in rows]}
    )
    correlations_df = correlate_measures(
        load_observations(spark, data_dir), slice_cells=10, block_measures=4
    )
    assert_matches_sql(
        correlations_df, load_statement("indicator_correlation"), data_dir
    )

"""Test that cleaning and standardisation scale task count, not task size, with the input."""

import re

import pytest
from pyspark.sql import functions as F

from placekin.cli import get_named_queries
from placekin.operators import indicators
from placekin.operators.standardize import compute_zscores
from placekin.partitions import ROWS_PER_TASK_SETTING
from placekin.session import changed_settings
from placekin.sources.tables import load_observations
from tests import samples
from tests.comparing import assert_matches_sql

N_INDICATORS = 96
INDICATOR_ROWS = 64
TASK_ROWS = 400
N_TASKS = N_INDICATORS * INDICATOR_ROWS / TASK_ROWS
QUERIES = [
    "locale_similarity_row_weighted",
    "zscore_row_weighted",
    "pair_convergence",
    "rolling_similarity",
    "yearly_change",
    "correlation_by_dimension",
    "distances_over_time",
    "score_components",
    "peer_backtest",
]


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    panels = (
        samples.make_random_panel(f"I:{index}", samples.make_state_codes(4), fill=1)
        for index in range(N_INDICATORS)
    )
    rows = [(*row, 1) for panel in panels for row in panel]
    return samples.write_tables(tmp_path_factory.mktemp("many"), {"observations": rows})


@pytest.fixture(autouse=True)
def small_tasks(spark):
    with changed_settings(
        spark,
        {ROWS_PER_TASK_SETTING: str(TASK_ROWS), "spark.sql.shuffle.partitions": "2"},
    ):
        yield


@pytest.fixture
def task_counts(monkeypatch):
    """Record the partition count of each shuffle by indicator that Spark cannot coalesce."""
    counts = []
    original_partitioned = indicators.IndicatorSubset.partitioned

    def record_partition_count(subset):
        df = original_partitioned(subset)
        plan_root = df._jdf.queryExecution().sparkPlan().toString().partition("\n")[0]
        counts.extend(map(int, re.findall(r"(\d+)\), REPARTITION_BY_NUM", plan_root)))
        return df

    monkeypatch.setattr(
        indicators.IndicatorSubset, "partitioned", record_partition_count
    )
    return counts


def test_zscore_partition_sizes_are_bounded(spark, data_dir):
    partition_ids = (
        compute_zscores(load_observations(spark, data_dir))
        .withColumn("task", F.spark_partition_id())
        .toPandas()
        .task
    )
    assert len(partition_ids) == N_INDICATORS * INDICATOR_ROWS
    assert partition_ids.value_counts().max() <= 2.5 * TASK_ROWS


def test_split_finds_all_large_indicators_when_pushdown_limit_is_exceeded(
    spark, large_above, monkeypatch
):
    large_above(2)
    monkeypatch.setattr(indicators, "MAX_PUSHED_KEYS", 2)
    df = spark.createDataFrame(
        [(indicator_id,) for indicator_id in "abcdef" * 3 + "yzz"],
        "indicator_id string",
    )
    regular, large = indicators.split_by_indicator_size(df, df)
    assert (regular.n_rows, regular.rows.count(), large.rows.count()) == (3, 3, 18)


def test_score_quantiles_task_count_scales_with_input(spark, data_dir, task_counts):
    quantiles = get_named_queries()["approx_score_quantiles"](spark, data_dir).collect()
    assert [row.n_pairs for row in quantiles] == [6] * 5 * N_INDICATORS
    assert max(task_counts, default=0) >= N_TASKS

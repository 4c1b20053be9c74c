"""Test the named queries against their reference SQL."""

from pathlib import Path

import pytest

from placekin.cli import get_named_queries
from placekin.plans.statements import load_statement
from tests.comparing import assert_matches_sql

QUERIES = get_named_queries()
# Queries that process each indicator independently at every step.
PER_INDICATOR_QUERIES = [
    "cell_stats",
    "cells_with_stats",
    "zscore",
    "zscore_row_weighted",
    "dimension_vectors",
    "time_series_vectors",
    "series_gaps",
    "yearly_change",
    "series_trend_forecast",
    "national_comparison",
    "locale_rankings",
    "value_outliers",
    "locale_profiles",
    "scale_errors",
    "study_breaks",
]


@pytest.mark.parametrize(
    "name",
    [
        *PER_INDICATOR_QUERIES,
        "merge_source_feeds",
        "indicator_correlation",
        "rolling_similarity",
    ],
)
def test_query_matches_sql_with_large_indicators(spark, odd_dir, large_above, name):
    large_above(30)
    assert_matches_sql(QUERIES[name](spark, odd_dir), load_statement(name), odd_dir)


@pytest.mark.parametrize("name", PER_INDICATOR_QUERIES)
def test_small_indicators_are_shuffled_once(spark, sample_dir, name):
    plan = (
        QUERIES[name](spark, sample_dir)._jdf.queryExecution().executedPlan().toString()
    )
    assert plan.count("Exchange") == 1


@pytest.mark.parametrize("name", QUERIES)
def test_empty_input_returns_no_rows_and_plan_has_no_cross_joins_or_row_udfs(
    spark, empty_dir, name
):
    result_df = QUERIES[name](spark, empty_dir)
    plan = result_df._jdf.queryExecution().sparkPlan().toString()
    assert not [
        node
        for node in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython")
        if node in plan
    ]
    assert result_df.collect() == []


def test_every_query_is_documented():
    query_docs = (Path(__file__).parent.parent / "docs" / "queries.md").read_text(
        encoding="utf-8"
    )
    assert [name for name in QUERIES if f"| `{name}` |" not in query_docs] == []

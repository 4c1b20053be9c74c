import math
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from placekin.graph.forest import build_similarity_backbone
from placekin.operators import similarity
from placekin.options import DEFAULT_SCORING, ScoringOptions
from placekin.plans.statements import load_statement
from placekin.sources.tables import load_observations
from tests import samples
from tests.comparing import assert_matches_sql, assert_same_rows, is_close

SMALL_BLOCK_TILING = replace(similarity.PANEL_TILING, max_members=3)
# Row-count thresholds: the first treats no indicator as large, the second treats the bigger ones as large.
PARAMETRIZE_SIZE_THRESHOLD = pytest.mark.parametrize("max_ordinary_rows", [100_000, 30])

# Hand-computed values: (adjusted correlation, weighted distance, interval count, dimension count).
EXPECTED_SCORES = {
    ("T:BAL", "AA", "AA"): (0.5, 0, 5, 2),
    ("T:BAL", "AA", "BB"): (1.298807, 2.690735, 5, 2),
    ("T:BAL", "AA", "CC"): (1.298807, 2.690735, 5, 2),
    ("T:BAL", "BB", "BB"): (0.5, 0, 5, 2),
    ("T:BAL", "BB", "CC"): (1.142857, 1.991949, 5, 2),
    ("T:BAL", "CC", "CC"): (0.5, 0, 5, 2),
    ("T:RAG", "AA", "AA"): (0.5, 0, 6, 1),
    ("T:RAG", "AA", "BB"): (0.990757, 0.827345, 5, 1),
    ("T:RAG", "AA", "CC"): (1, 1.010522, 4, 1),
    ("T:RAG", "AA", "DD"): (1, 0, 1, 1),
    ("T:RAG", "BB", "BB"): (0.5, 0, 5, 1),
    ("T:RAG", "BB", "CC"): (1, 1.643694, 4, 1),
    ("T:RAG", "BB", "DD"): (1, 0, 1, 1),
    ("T:RAG", "CC", "CC"): (1, 0, 4, 1),
    ("T:RAG", "CC", "DD"): (1, 0, 1, 1),
    ("T:RAG", "DD", "DD"): (1, 0, 2, 2),
    ("T:RAG", "EE", "EE"): (1, 0, 1, 1),
    ("T:RAG", "AA:CO:001", "AA:CO:001"): (1, 0, 1, 1),
    ("T:CON", "AA", "AA"): (math.nan, math.nan, 5, 1),
    ("T:CON", "AA", "BB"): (math.nan, math.nan, 5, 1),
    ("T:CON", "BB", "BB"): (math.nan, math.nan, 5, 1),
}


def score(spark, rows, **overrides):
    options = ScoringOptions(**overrides)
    observations_df = spark.createDataFrame(rows, samples.OBSERVATION_SCHEMA)
    return similarity.compute_weighted_distances(
        similarity.build_panel_tiles(observations_df, options), options
    )


def index_by_pair(scores_df):
    return {
        (
            row.indicator_id,
            row.locale.removeprefix("US:ST:"),
            row.comp_locale.removeprefix("US:ST:"),
        ): (
            row.adjusted_correlation,
            row.weighted_distance,
            len(row.compared_intervals),
            len(row.compared_dimensions),
        )
        for row in scores_df.collect()
    }


def test_scores_of_small_panels(spark):
    scores = index_by_pair(score(spark, samples.make_small_panels()))
    expected = EXPECTED_SCORES | {
        (indicator, b, a): row for (indicator, a, b), row in EXPECTED_SCORES.items()
    }
    assert scores.keys() == expected.keys()
    assert all(is_close(scores[pair], expected[pair], 1e-6) for pair in expected)


def test_row_weighted_scores_of_small_panels(spark):
    scores = index_by_pair(score(spark, samples.make_small_panels(), row_weighted=True))
    assert is_close(scores["T:BAL", "AA", "BB"], (1.298807, 3.240074, 5, 2), 1e-6)
    assert is_close(scores["T:RAG", "AA", "BB"], (1.154623, 1.239929, 5, 1), 1e-6)
    assert is_close(scores["T:RAG", "AA", "CC"], (1, 1.360676, 4, 1), 1e-6)


def test_lower_min_intervals_allows_correlation_of_shorter_series(spark):
    assert index_by_pair(score(spark, samples.make_small_panels(), min_intervals=4))[
        "T:RAG", "CC", "CC"
    ][0] == pytest.approx(0.5)


def test_scores_ignore_row_order_duplicates_and_national_rows(spark):
    rows = samples.make_random_panel("A", samples.make_state_codes(8))
    perturbed_rows = rows[::-1] + rows + samples.make_random_panel("A", ["US"])
    assert_same_rows(score(spark, perturbed_rows), score(spark, rows))


def test_row_weighted_scores_match_sql_with_large_indicators(
    spark, odd_dir, large_above
):
    large_above(0)
    options = ScoringOptions(row_weighted=True)
    tiles = similarity.build_panel_tiles(load_observations(spark, odd_dir), options)
    assert_matches_sql(
        similarity.compute_weighted_distances(tiles),
        load_statement("locale_similarity_row_weighted"),
        odd_dir,
    )


def test_rolling_scores_and_backbone_are_independent_of_block_size(spark, odd_dir):
    observations_df = load_observations(spark, odd_dir)
    rolling_scores_df = similarity.compute_rolling_scores(
        observations_df, tiling=SMALL_BLOCK_TILING
    )
    assert_matches_sql(rolling_scores_df, load_statement("rolling_similarity"), odd_dir)
    assert_same_rows(
        build_similarity_backbone(
            similarity.build_panel_tiles(observations_df, tiling=SMALL_BLOCK_TILING)
        ),
        build_similarity_backbone(similarity.build_panel_tiles(observations_df)),
    )


@PARAMETRIZE_SIZE_THRESHOLD
def test_block_size_is_bounded_with_skewed_panel_sizes(
    spark, large_above, max_ordinary_rows
):
    large_above(max_ordinary_rows)
    rows = (
        samples.make_random_panel("HOT", samples.make_state_codes(600))
        + samples.make_small_panels()
    )
    observations_df = spark.createDataFrame(rows, samples.OBSERVATION_SCHEMA)
    tiling = replace(similarity.PANEL_TILING, max_values=800)
    blocks_df = similarity.build_panel_tiles(
        observations_df, DEFAULT_SCORING, tiling
    ).blocks
    assert (
        blocks_df.agg(F.max(F.length("matrix") / 8)).first()[0] < 2 * tiling.max_values
    )
    assert blocks_df.filter("indicator_id = 'T:BAL'").count() == 1


def test_tiling_small_indicators_prunes_columns_pushes_filters_and_shuffles_once(
    spark, sample_dir
):
    query_execution = similarity.build_panel_tiles(
        load_observations(spark, sample_dir)
    ).blocks._jdf.queryExecution()
    scan_metadata = query_execution.sparkPlan().collectLeaves().head().metadata()
    assert "file_id" not in scan_metadata.apply("ReadSchema")
    assert "Not(EqualTo(locale,US))" in scan_metadata.apply("PushedFilters")
    assert query_execution.executedPlan().toString().count("Exchange") == 1

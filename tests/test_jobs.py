"""Test the jobs end to end from the CLI, comparing their output with directly computed scores."""

import os
from dataclasses import replace

import pytest

from placekin import cli
from placekin.operators.cells import RejectedRowError
from placekin.operators.indicators import MAX_PUSHED_KEYS, filter_by_indicators
from placekin.operators.similarity import compute_scores_for_locale, to_adjacency_layout
from placekin.operators.standardize import to_metrics_layout, compute_zscores
from placekin.plans import preparation
from placekin.plans.statements import load_statement
from placekin.schema import ADJACENCY_TABLE, REJECTS_TABLE
from placekin.sources.tables import load_observations
from tests import samples
from tests.comparing import assert_matches_sql, assert_same_rows

ROWS = samples.make_small_panels() + samples.make_random_panel(
    "R", samples.make_state_codes(5)
)
# Intentionally malformed input line.
BAD_LINE = "R\tUS:ST:MN\tY1:2001\tS>a\tn/a"


@pytest.fixture(scope="module")
def observations(spark):
    return spark.createDataFrame(ROWS, samples.OBSERVATION_SCHEMA)


@pytest.fixture
def config_file(tmp_path):
    samples.write_lines(
        tmp_path / "job.ini",
        ["[source]", f"path={tmp_path}/in", "[output]", f"path={tmp_path}/out"],
    )
    return str(tmp_path / "job.ini")


def test_adjacency_stores_and_exports_the_same_rows(
    spark, tmp_path, config_file, observations
):
    samples.write_lines(tmp_path / "in" / "a.csv", samples.to_csv_lines(ROWS[::2]))
    samples.write_lines(tmp_path / "in" / "b.csv", samples.to_csv_lines(ROWS[1::2]))
    cli.main(["adjacency", config_file])
    stored_df = spark.read.parquet(f"{tmp_path}/out/{ADJACENCY_TABLE}")
    assert_same_rows(
        stored_df,
        to_adjacency_layout(
            compute_scores_for_locale(observations, "US:ST:MN"), "US:ST:MN"
        ),
    )
    exported_df = spark.read.csv(f"{tmp_path}/out/output/adjacency_updated.csv").select(
        "_c1", "_c4", "_c6"
    )
    assert_same_rows(
        exported_df,
        [(locale, "{S>a,S>b}", "R|US:ST:MN") for locale in samples.make_state_codes(5)],
    )


def test_query_commands(spark, odd_dir, tmp_path, capsys):
    cli.main(["query", "cell_stats", odd_dir, str(tmp_path / "stats")])
    assert_matches_sql(
        spark.read.parquet(str(tmp_path / "stats")),
        load_statement("cell_stats"),
        odd_dir,
    )
    cli.main(["queries"])
    assert "locale_similarity " in capsys.readouterr().out


def test_indicator_filter_falls_back_to_join_above_pushdown_limit(spark, observations):
    indicator_ids = ["R", *map(str, range(MAX_PUSHED_KEYS))]
    indicators_df = spark.createDataFrame(
        [(indicator_id,) for indicator_id in indicator_ids], ["indicator_id"]
    )
    assert_same_rows(
        filter_by_indicators(observations, indicators_df),
        [row for row in ROWS if row[0] == "R"],
    )


def test_cleaned_and_rejected_row_counts_reconcile_with_input(spark, odd_dir, tmp_path):
    cleaned_df = preparation.clean_observations(spark, odd_dir, str(tmp_path))
    n_rejected = spark.read.parquet(str(tmp_path / REJECTS_TABLE)).count()
    assert (
        sum(row.n_rows for row in cleaned_df.collect()) + n_rejected
        == load_observations(spark, odd_dir).count()
    )
    with pytest.raises(RejectedRowError):
        preparation.clean_observations(spark, odd_dir, strict=True)

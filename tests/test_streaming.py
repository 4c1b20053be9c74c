"""Test streaming jobs against batch results across restarts, including a failure immediately after a write."""

import os

import pytest
from placekin.operators.similarity import compute_scores_for_locale, to_adjacency_layout
from placekin.operators.standardize import cross_section_stats
from placekin.plans import scores
from placekin.sources.tables import stream_table
from placekin.streaming.refresh import (
    ROWS_TABLE,
    SimilarityRefreshJob,
)
from tests import samples
from tests.comparing import assert_matches_sql, connect_duckdb

TABLES = samples.make_edge_case_tables()


def test_single_indicator_refresh_reads_only_its_archive_bucket(spark, tmp_path):
    rows = [
        (*row, 1)
        for indicator in "ABCDEF"
        for row in samples.make_random_panel(indicator, samples.make_state_codes(3))
    ]
    job = SimilarityRefreshJob(spark, str(tmp_path))
    samples.write_table(
        tmp_path / "landing" / "first.parquet", "observations", rows[5:]
    )
    job.run(stream_table(spark, str(tmp_path / "landing"), "observations"))

    target_bucket = (
        job.archive.appended(ROWS_TABLE).filter("indicator_id = 'A'").first().bucket
    )
    other_bucket_files = [
        file
        for file in tmp_path.glob("archive/**/bucket=*/part-*")
        if file.parent.name != f"bucket={target_bucket}"
    ]
    for file in other_bucket_files:
        file.write_text("damaged on purpose, so that reading it fails")
    samples.write_table(
        tmp_path / "landing" / "second.parquet", "observations", rows[:5]
    )
    job.run(stream_table(spark, str(tmp_path / "landing"), "observations"))
    assert other_bucket_files and dict(
        job.results.indicators().collect()
    ) == dict.fromkeys("BCDEF", 1) | {"A": 2}

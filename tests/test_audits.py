"""Test the data quality audits on synthetic panels with injected anomalies."""

import pytest

from placekin.operators.anomalies import find_scale_errors, find_study_breaks
from placekin.operators.evaluation import backtest_peers
from tests import samples
from tests.comparing import assert_same_rows


def make_series(indicator, dimension, values, first_year=2001):
    year_values = enumerate(values, start=first_year)
    return [
        (indicator, "US:ST:MN", f"Y1:{year}", dimension, float(value))
        for year, value in year_values
    ]


def test_scale_errors_are_flagged_only_in_stable_series(spark):
    rows = make_series("STEADY", "S>a", [-4, -5, -520, -5, -6])
    rows += make_series("AROUND_ZERO", "S>a", [-3, -2, 0.02, 2, 3])
    rows += make_series("ZEROS", "S>a", [0, 0, 0, 0, 100])
    rows += make_series("SHORT", "S>a", [5, 5, 500])
    scale_errors_df = find_scale_errors(
        spark.createDataFrame(rows, samples.OBSERVATION_SCHEMA)
    )
    assert_same_rows(
        scale_errors_df, [("STEADY", "US:ST:MN", "Y1:2003", "S>a", -520.0, -5.0, -5.2)]
    )


def test_study_breaks_are_measured_relative_to_within_study_changes(spark):
    rows = make_series("JUMP", "OLD>a", [1, 2, 3]) + make_series(
        "JUMP", "NEW>a", [13, 14], first_year=2004
    )
    rows += make_series("OFFSET", "OLD>a", [1, 2, 3]) + make_series(
        "OFFSET", "NEW>a", [9, 10, 11], first_year=2003
    )
    rows += make_series("LINE_OVERLAP", "OLD>a", [1, 2, 3]) + make_series(
        "LINE_OVERLAP", "NEW>a", [2, 3, 4], first_year=2002
    )
    rows += make_series("LINE_GAP", "OLD>a", [1, 2, 3]) + make_series(
        "LINE_GAP", "NEW>a", [10, 11, 12], first_year=2010
    )
    rows += make_series("LINE_GAP", "NEW>a", [20], first_year=2020)
    rows += make_series("BRIEF", "OLD>a", [1]) + make_series(
        "BRIEF", "NEW>a", [0], first_year=2002
    )
    rows += make_series("NO_STUDY", "a", [1]) + make_series(
        "NO_STUDY", "NEW>a", [0], first_year=2002
    )
    expected = [
        ("JUMP", "OLD", "NEW", 2004, 1, 10.0, 10.0),
        ("OFFSET", "OLD", "NEW", 2003, 1, 6.0, 6.0),
        ("LINE_OVERLAP", "OLD", "NEW", 2002, 1, 0.0, 0.0),
        ("LINE_GAP", "OLD", "NEW", 2010, 1, 1.0, 1.0),
        ("BRIEF", "OLD", "NEW", 2002, 1, -1.0, None),
    ]
    assert_same_rows(
        find_study_breaks(spark.createDataFrame(rows, samples.OBSERVATION_SCHEMA)),
        expected,
    )


def test_peer_backtest_shows_skill_on_signal_but_not_on_noise(spark):
    rows = samples.make_random_panel(
        "PATTERN", samples.make_state_codes(200), noise=0.2
    )
    rows += samples.make_random_panel(
        "NOISE", samples.make_state_codes(200), noise=1_000
    )
    rows += samples.make_random_panel("ALL_PEERS", samples.make_state_codes(11), fill=1)
    skill_scores = dict(
        backtest_peers(spark.createDataFrame(rows, samples.OBSERVATION_SCHEMA))[
            "indicator_id", "skill"
        ].collect()
    )
    assert skill_scores["PATTERN"] > 0.6
    assert skill_scores["NOISE"] == pytest.approx(-0.05, abs=0.1)
    assert skill_scores["ALL_PEERS"] is None

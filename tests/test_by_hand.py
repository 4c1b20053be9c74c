"""Small cases with hand-computed results, to catch bugs shared by a query and its reference SQL."""

from datetime import datetime

from placekin.operators import catalog, evaluation, peers, profiles
from placekin.operators.similarity import compute_distance_trends, build_panel_tiles
from placekin.schema import PAIR_KEY, INDICATOR_LOCALE_KEY
from placekin.sources.tables import SCHEMAS
from tests import samples
from tests.comparing import assert_same_rows


def test_peer_agreement(spark):
    def make_peers_df(**peers_by_locale):
        rows = [
            ("I", locale, peer, rank)
            for locale, ranked_peers in peers_by_locale.items()
            for rank, peer in enumerate(ranked_peers, 1)
        ]
        return spark.createDataFrame(rows, [*PAIR_KEY, "peer_rank"])

    assert_same_rows(
        peers.compute_peer_agreement(
            make_peers_df(A="BC", B="AC"), make_peers_df(A="BD", B="CA", C="A")
        ),
        [("I", 2, 1, 0.75)],
    )


def test_locale_code_suggestions(spark):
    expected = {
        " us:st:yc": "US:ST:YC",
        "US::YC": "US:ST:YC",
        "USA": "US",
        "US::AB": None,
        "US:ST": None,
        "MX": None,
    }
    registry_df = spark.createDataFrame(
        [(code,) for code in ("US", "US:ST:YC", "US:ST:AB", "US:MA:AB")], ["locale"]
    )
    usage_rows = [(code, code == "US", 1, 1) for code in ("US", *expected)]
    directory_df = spark.createDataFrame(
        usage_rows, ["locale", "registered", "n_rows", "n_indicators"]
    )
    assert (
        dict(
            catalog.suggest_locale_codes(directory_df, registry_df)
            .select("locale", "suggested_locale")
            .collect()
        )
        == expected
    )


def test_unmet_requests(spark):
    request_keys = [
        ("I", "A"),
        ("I", "B"),
        ("I", "B"),
        ("I", "US"),
        ("I", "typo"),
        ("J", "A"),
        (None, "A"),
    ]
    rows = [(i, datetime(2024, 3, i), *key, 5) for i, key in enumerate(request_keys, 1)]
    requests_df = spark.createDataFrame(rows * 2, SCHEMAS["peer_requests"])
    registry_df = spark.createDataFrame([("A",), ("B",), ("US",)], ["locale"])
    assert_same_rows(
        evaluation.find_unmet_requests(
            requests_df,
            spark.createDataFrame([("I", "A")], INDICATOR_LOCALE_KEY),
            registry_df,
        ),
        [
            ("I", "B", 2, datetime(2024, 3, 3), "not_reported"),
            ("I", "US", 1, datetime(2024, 3, 4), "national"),
            ("I", "typo", 1, datetime(2024, 3, 5), "unknown_place"),
            ("J", "A", 1, datetime(2024, 3, 6), "unscored_indicator"),
        ],
    )


def test_distance_trends(spark):
    # The values 10, 20 and 30 have z-scores -1, 0 and 1, so the yearly distances between A and B are 2, 2, 1, 1 and 1.
    series_by_locale = {
        "A": [10, 10, 10, 10, 10],
        "B": [30, 30, 20, 20, 20],
        "C": [20, 20, 30, 30, 30],
    }
    rows = [
        ("I", f"US:ST:{locale}", f"Y1:{year}", "a", float(value))
        for locale, series in series_by_locale.items()
        for year, value in zip((2001, 2002, 2003, 2004, 2010), series)
    ]
    trends_df = compute_distance_trends(
        build_panel_tiles(spark.createDataFrame(rows, samples.OBSERVATION_SCHEMA))
    )
    expected = [("I", "US:ST:A", "US:ST:B", 5, 2001, 2010, 2.0, 1.0, -0.1)]
    assert_same_rows(trends_df.filter("comp_locale = 'US:ST:B'"), expected)


def test_highlights(spark):
    profile_rows = [
        ("A", "I", 1.0),
        ("B", "I", 0.0),
        ("C", "I", 1.0),
        ("A", "J", 0.0),
        ("B", "J", 2.0),
        ("A", "K", 9.0),
    ]
    peers_df = spark.createDataFrame(
        [("A", "B", 1), ("A", "C", 2), ("B", "A", 11)], [*PAIR_KEY[1:], "peer_rank"]
    )
    highlights_df = profiles.find_highlights(
        spark.createDataFrame(profile_rows, ["locale", "indicator_id", "mean_zscore"]),
        peers_df,
    )
    assert_same_rows(
        highlights_df,
        [("A", "J", 1, 0.0, 1, 2.0, -2.0), ("A", "I", 2, 1.0, 2, 0.5, 0.5)],
    )

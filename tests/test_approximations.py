"""Test the approximate operators against exact results."""

import math

import numpy as np
import pyarrow as pa
import pytest

from placekin.operators.neighbours import LandmarkSearch
from placekin.operators.peers import find_approximate_peers, find_nearest_peers
from placekin.operators.profiles import find_related_indicators
from placekin.operators.similarity import build_panel_tiles
from placekin.operators.tiling import Tiling
from placekin.plans import analytics, preparation, scores
from placekin.plans.statements import expand_includes
from tests import samples
from tests.comparing import assert_matches_sql, connect_duckdb

EXACT_RELATED_INDICATORS_SQL = expand_includes("""
WITH entries AS (
    SELECT indicator_id, locale, mean_zscore / sqrt(sum(mean_zscore * mean_zscore) OVER own) AS weight
    FROM {{locale_profiles}}
    WHERE locale_class = 'US:ST'
    WINDOW own AS (PARTITION BY indicator_id)
    QUALIFY count(*) OVER own >= 5 AND sum(mean_zscore * mean_zscore) OVER own > 1e-18
), cosines AS (
    SELECT a.indicator_id, b.indicator_id AS comp_indicator_id,
        sum(CASE WHEN a.locale = b.locale THEN a.weight * b.weight ELSE 0 END) AS cosine
    FROM entries a JOIN entries b ON a.indicator_id <> b.indicator_id
    GROUP BY ALL
)
SELECT indicator_id, comp_indicator_id,
    row_number() OVER (PARTITION BY indicator_id ORDER BY round(cosine, 9) DESC, comp_indicator_id) AS related_rank,
    cosine
FROM cosines
QUALIFY related_rank <= 10
""")


@pytest.mark.parametrize("data", ["sample_dir", "odd_dir"])
def test_related_indicators_are_exact_for_small_catalogs(spark, request, data):
    data_dir = request.getfixturevalue(data)
    assert_matches_sql(
        analytics.approx_related_indicators(spark, data_dir),
        EXACT_RELATED_INDICATORS_SQL,
        data_dir,
    )


def test_landmark_search_peer_recall_on_structured_and_noisy_data(spark):
    rows = samples.make_random_panel(
        "PATTERN", samples.make_state_codes(1500), fill=0.95, noise=0.2
    )
    rows += (
        samples.make_random_panel(
            "NOISE", samples.make_state_codes(900), fill=0.5, noise=100
        )
        + samples.make_small_panels()
    )
    observations_df = spark.createDataFrame(rows, samples.OBSERVATION_SCHEMA)
    exact = find_nearest_peers(build_panel_tiles(observations_df), count=400).toPandas()
    approx = find_approximate_peers(observations_df).toPandas()

    joined = approx.merge(
        exact,
        on=["indicator_id", "locale", "comp_locale"],
        how="left",
        suffixes=("", "_true"),
    )
    assert np.allclose(joined.weighted_distance, joined.weighted_distance_true)
    assert (
        approx.groupby(["indicator_id", "locale"])
        .peer_rank.agg(lambda r: sorted(r) == [*range(1, len(r) + 1)])
        .all()
    )
    hits = joined[joined.peer_rank_true <= 10].groupby("indicator_id").size()
    recall = hits / exact[exact.peer_rank <= 10].groupby("indicator_id").size()
    assert recall.pop("PATTERN") >= 0.9 and recall.pop("NOISE") >= 0.9
    assert (recall == 1).all()


def test_landmark_search_related_indicator_recall(spark):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(1200, 4)) @ rng.normal(size=(4, 12)) + rng.normal(
        scale=0.2, size=(1200, 12)
    )
    rows = [
        ("US:ST", str(indicator), str(state), float(value))
        for (indicator, state), value in np.ndenumerate(vectors)
    ]
    profiles_df = spark.createDataFrame(
        rows, ["locale_class", "indicator_id", "locale", "mean_zscore"]
    )
    approx = find_related_indicators(profiles_df, ball_factor=2).toPandas()

    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    cosines = unit_vectors @ unit_vectors.T - 3 * np.eye(len(vectors))
    query_ids = approx.indicator_id.astype(int)
    neighbour_ids = approx.comp_indicator_id.astype(int)
    assert np.allclose(approx.cosine, cosines[query_ids, neighbour_ids])
    assert (
        0.9
        <= (approx.cosine >= np.sort(cosines)[query_ids, -10] - 1e-9).sum()
        / (10 * len(vectors))
        < 1
    )


def test_related_indicator_recall_on_large_random_catalog(spark):
    vectors = np.random.default_rng(2).normal(size=(10_000, 51))
    indicator, state = np.indices(vectors.shape).reshape(2, -1).astype(str)
    profiles = pa.table(
        {"indicator_id": indicator, "locale": state, "mean_zscore": vectors.ravel()}
    )
    approx = find_related_indicators(
        spark.createDataFrame(profiles).selectExpr("'US:ST' AS locale_class", "*")
    ).toPandas()

    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    # Each indicator is most similar to itself, so its 10th nearest neighbour is at index -11.
    top10_cutoffs = np.concatenate(
        [
            np.sort(chunk @ unit_vectors.T)[:, -11].copy()
            for chunk in np.split(unit_vectors, 10)
        ]
    )
    query_ids = approx.indicator_id.astype(int)
    neighbour_ids = approx.comp_indicator_id.astype(int)
    assert (
        len({*zip(query_ids, neighbour_ids)}) == len(approx) == 10 * len(vectors)
        and (query_ids != neighbour_ids).all()
    )
    assert np.allclose(
        approx.cosine,
        (unit_vectors[query_ids] * unit_vectors[neighbour_ids]).sum(axis=1),
    )
    assert (approx.cosine >= top10_cutoffs[query_ids] - 1e-9).mean() >= 0.93


def test_scored_pair_count_grows_subquadratically(spark):
    def count_scored_pairs(n_members):
        pair_count = spark.sparkContext.accumulator(0)

        def compute_distances(tile):
            pair_count.add(math.prod(tile.shape))
            return np.linalg.norm(
                tile.left[:, :, None] - tile.right[:, None, :], axis=0
            )

        cells_df = spark.range(3 * n_members).selectExpr(
            "'G' AS kind",
            "string(id div 3) AS name",
            "string(id % 3) AS axis",
            "xxhash64(id) / pow(2, 63) AS value",
        )
        search = LandmarkSearch(
            Tiling(["kind"], "name", ["axis"], "value"), compute_distances
        )
        assert search.nearest(cells_df, 10).count() == 10 * n_members
        return pair_count.value

    assert count_scored_pairs(4_000) < 8**1.6 * count_scored_pairs(500)


@pytest.mark.parametrize("data", ["sample_dir", "odd_dir"])
def test_catalog_counts_are_within_five_percent(spark, request, data):
    data_dir = request.getfixturevalue(data)
    sql = """SELECT kind, id, count(*), count(DISTINCT locale), count(DISTINCT (indicator_id, locale, dimension_id)),
            count(DISTINCT (indicator_id, locale, dimension_id, interval_id))
        FROM (
            SELECT *, unnest(['indicator', 'dataset', 'all']) AS kind,
                unnest([indicator_id, split_part(indicator_id, ':', 1), 'all']) AS id
            FROM {{usable_rows}}
        )
        GROUP BY ALL"""
    exact_counts = {
        row[:3]: row[3:]
        for row in connect_duckdb(data_dir).sql(expand_includes(sql)).fetchall()
    }
    estimates = {
        row[:3]: row[3:]
        for row in preparation.approx_catalog_counts(spark, data_dir).collect()
    }
    assert estimates == {
        scope: pytest.approx(counts, rel=0.05) for scope, counts in exact_counts.items()
    }

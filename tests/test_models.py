"""Test the trained models against NumPy references and held-out data."""

import hashlib
from itertools import product

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from placekin.models.clusters import cluster_places
from placekin.models.embedding import embed_places
from placekin.models.features import ProfileMatrix, build_profile_entries
from placekin.models.missing_cells import MissingCellModel
from placekin.plans import analytics
from placekin.plans.statements import load_statement
from placekin.schema import CELL_KEY, INDICATOR_LOCALE_KEY
from placekin.scratch import materialize
from tests.comparing import assert_same_rows, connect_duckdb


@pytest.fixture(scope="module")
def planted():
    """Return synthetic profiles for classes with five clear clusters, no clusters, or fewer than five distinct profiles."""
    rng = np.random.default_rng(3)

    def make_clustered_matrix(n_locales, n_features):
        centroids = rng.normal(scale=4, size=(5, n_features)) * (
            rng.random((5, n_features)) < 0.7
        )
        matrix = centroids[np.arange(n_locales) % 5]
        return matrix + rng.normal(scale=0.2, size=matrix.shape) * (matrix != 0)

    matrices = {
        "WIDE": make_clustered_matrix(12, 400),
        "TALL": make_clustered_matrix(90, 14),
        "COPIES": np.repeat(rng.normal(size=(2, 14)), [70, 1], axis=0),
        "LONE": np.ones((1, 3)),
        "FORMLESS": np.repeat(rng.normal(size=(12, 3)), 2, axis=0),
        "NOISE": rng.normal(size=(120, 80)),
    }
    rows = [
        (f"{locale_class}:{locale_index:03}", f"I{feature_index}", locale_class, value)
        for locale_class, matrix in matrices.items()
        for (locale_index, feature_index), value in np.ndenumerate(matrix)
        if value != 0
    ]
    return pd.DataFrame(
        rows, columns=["locale", "indicator_id", "locale_class", "mean_zscore"]
    )


def iter_class_matrices_and_results(profiles, result):
    result = result.toPandas().set_index("locale", verify_integrity=True)
    assert set(result.index) == set(profiles.locale)
    for _, entries in profiles.groupby("locale_class"):
        matrix = entries.pivot(
            index="locale", columns="indicator_id", values="mean_zscore"
        ).fillna(0)
        yield matrix, result.loc[matrix.index]


def assert_stable_clusters(profiles, clusters_df):
    for matrix, assignments in iter_class_matrices_and_results(profiles, clusters_df):
        centroids = matrix.groupby(assignments.cluster_id).mean()
        assert len(centroids) == min(5, len((matrix.round(9) + 0.0).drop_duplicates()))
        assert all(
            cluster_id == members.index.min()
            for cluster_id, members in assignments.groupby("cluster_id")
        )
        centroid_distances = np.linalg.norm(
            matrix.values - centroids.loc[assignments.cluster_id].values, axis=1
        )
        assert np.allclose(
            assignments.centre_distance, centroid_distances, rtol=1e-9, atol=1e-9
        )
        min_squared_distances = (
            ((matrix.values[:, None] - centroids.values) ** 2).sum(axis=2).min(axis=1)
        )
        assert (
            min_squared_distances.sum() >= 0.99 * (centroid_distances**2).sum() - 1e-12
        )


def assert_principal_axes(profiles, embedding_df):
    for matrix, embedding in iter_class_matrices_and_results(profiles, embedding_df):
        centred = matrix.values - matrix.values.mean(axis=0)
        variances = np.append(np.linalg.eigvalsh(centred @ centred.T)[::-1], 0)
        for axis, variance in zip("xy", np.where(variances >= 1e-9, variances, 0)):
            assert np.allclose(
                centred @ centred.T @ embedding[axis],
                variance * embedding[axis],
                atol=1e-6 * (1 + variance),
            )
            assert (embedding[axis] ** 2).sum() == pytest.approx(variance, abs=1e-9)
            assert np.allclose(
                embedding[f"{axis}_share"], variance and variance / variances.sum()
            )
        assert embedding.x @ embedding.y == pytest.approx(0, abs=1e-6)


def compute_optimal_clustering_cost(matrix, n_clusters=5):
    """Return the minimum within-cluster sum of squares, using dynamic programming over all row subsets."""
    subsets = range(1, 1 << len(matrix))
    subset_rows = (
        matrix[[row for row in range(len(matrix)) if subset >> row & 1]]
        for subset in subsets
    )
    best_costs = cluster_costs = np.array(
        [0, *(((rows - rows.mean(axis=0)) ** 2).sum() for rows in subset_rows)]
    )
    masks = np.arange(len(cluster_costs))
    for _ in range(n_clusters - 1):
        best_costs = np.array(
            [
                (cluster_costs[masks & subset] + best_costs[subset & ~masks]).min()
                for subset in range(len(cluster_costs))
            ]
        )
    return best_costs[-1]


def test_profile_matrix_is_tiled_by_both_locale_and_indicator(spark, planted):
    entries_df = build_profile_entries(spark.createDataFrame(planted)).withColumn(
        "weight", F.lit(1)
    )
    tiles = ProfileMatrix.of(entries_df).tiles.where("locale_class = 'NOISE'").collect()
    assert all(
        len(set(tile.locale_index)) < 0.7 * 120
        and len(set(tile.feature_index)) < 0.7 * 80
        for tile in tiles
    )
    assert sum(len(tile.value) for tile in tiles) == 120 * 80


def test_clustering_recovers_true_clusters_and_is_near_optimal(spark, planted):
    clusters_df = materialize(
        cluster_places(spark.createDataFrame(planted)), "clusters"
    )
    assert_stable_clusters(planted, clusters_df)
    for row in clusters_df.where("locale_class IN ('WIDE', 'TALL')").collect():
        assert int(row.cluster_id[-3:]) == int(row.locale[-3:]) % 5
    unstructured_case = planted.query("locale_class == 'FORMLESS'"), clusters_df.where(
        "locale_class = 'FORMLESS'"
    )
    ((matrix, assignments),) = iter_class_matrices_and_results(*unstructured_case)
    assert (
        assignments.centre_distance**2
    ).sum() <= 1.5 * 2 * compute_optimal_clustering_cost(
        matrix.drop_duplicates().values
    )


def test_embedding_finds_the_principal_axes(spark, planted):
    assert_principal_axes(planted, embed_places(spark.createDataFrame(planted)))


def test_embedding_does_not_collect_rows_to_driver(spark, planted, monkeypatch):
    profiles = planted.query("locale_class in ('TALL', 'WIDE')")
    profiles_df = spark.createDataFrame(profiles)
    with monkeypatch.context() as patch:
        for action in ("collect", "toArrow", "toPandas", "toLocalIterator"):
            patch.setattr(
                type(profiles_df), action, lambda *_: pytest.fail("rows were collected")
            )
        embedding_df = embed_places(profiles_df)
    assert_principal_axes(profiles, embedding_df)


def test_embedding_raises_when_not_converged(spark, planted):
    with pytest.raises(RuntimeError, match="still moved"):
        embed_places(spark.createDataFrame(planted), max_iterations=1)


@pytest.mark.parametrize("data", ["sample_dir", "odd_dir"])
def test_cluster_and_embedding_queries(spark, request, data):
    data_dir = request.getfixturevalue(data)
    profiles = connect_duckdb(data_dir).sql(load_statement("locale_profiles")).df()
    assert_stable_clusters(profiles, analytics.locale_clusters(spark, data_dir))
    assert_principal_axes(profiles, analytics.locale_embedding(spark, data_dir))


def test_missing_cell_model_beats_baseline_and_imputes_all_missing_cells(
    spark, sample_dir, tmp_path
):
    cells = (
        connect_duckdb(sample_dir).sql(load_statement("zscore")).df().query("not flat")
    )
    is_holdout = (
        cells[CELL_KEY]
        .agg("\t".join, axis=1)
        .map(lambda key: hashlib.md5(key.encode()).hexdigest()[0] == "0")
    )
    baselines = (
        cells[~is_holdout]
        .groupby(INDICATOR_LOCALE_KEY)
        .zscore.mean()
        .rename("baseline")
    )
    expected = (
        cells[is_holdout]
        .join(baselines, on=INDICATOR_LOCALE_KEY)
        .fillna({"baseline": 0.0})[[*CELL_KEY, "zscore", "baseline"]]
    )

    holdout_df = analytics.missing_cell_model(spark, sample_dir, str(tmp_path))
    assert_same_rows(holdout_df.drop("predicted"), expected.values.tolist())
    rmse_df = holdout_df.agg(
        *(
            F.sqrt(F.avg((F.col(column) - F.col("zscore")) ** 2))
            for column in ("predicted", "baseline")
        )
    )
    model_rmse, baseline_rmse = rmse_df.first()
    assert model_rmse < 0.9 * baseline_rmse

    all_cell_keys = {
        (indicator, locale, *cross_section)
        for indicator, group in cells.groupby("indicator_id")
        for locale, cross_section in product(
            set(group.locale), set(zip(group.interval_id, group.dimension_id))
        )
    }
    predictions_df = spark.read.parquet(str(tmp_path / "predictions"))
    assert_same_rows(
        predictions_df.select(CELL_KEY),
        all_cell_keys - set(map(tuple, cells[CELL_KEY].values)),
    )
    assert np.isfinite(predictions_df.toPandas().predicted).all()


def test_missing_cell_model_predicts_for_unseen_keys(spark):
    training_df = spark.createDataFrame(
        [("I", "A", "Y1:2001", "a", 2.0)], [*CELL_KEY, "zscore"]
    )
    unseen_df = spark.createDataFrame(
        [("I", "A", "Y1:2002", "b"), ("I", "B", "Y1:2001", "a"), ("J", "A", "x", "y")],
        CELL_KEY,
    )
    predictions_df = (
        MissingCellModel.fit(training_df)
        .predict(unseen_df)
        .select(*INDICATOR_LOCALE_KEY, "baseline", "predicted")
    )
    assert_same_rows(
        predictions_df,
        [("I", "A", 2.0, 1.0), ("I", "B", 0.0, 0.0), ("J", "A", 0.0, 0.0)],
    )

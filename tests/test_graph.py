"""Test the single-task and join-based graph algorithms against brute-force references."""

import math
import random
from collections import Counter, defaultdict
from itertools import combinations, product
from statistics import fmean
from unittest.mock import patch

import numpy as np
import pytest

from placekin.graph import dendrogram
from placekin.graph.centrality import compute_peer_centrality
from placekin.graph.communities import find_communities
from placekin.graph.dendrogram import average_linkage
from placekin.graph.forest import minimum_spanning_forest
from placekin.graph.medoids import select_medoids
from placekin.plans.statements import expand_includes
from placekin.scratch import materialize
from tests import samples
from tests.comparing import assert_same_rows, connect_duckdb

EDGE_SCHEMA = "indicator_id string, locale_class string, locale string, comp_locale string, weighted_distance double"
LOCALE_SCHEMA = "indicator_id string, locale_class string, locale string"


def make_random_edges(indicator, n_locales, density, weight_fn):
    rng = random.Random(indicator)
    pairs = combinations(sorted(samples.make_state_codes(n_locales)), 2)
    return [
        (indicator, "US:ST", a, b, float(weight_fn(rng)))
        for a, b in pairs
        if rng.random() < density
    ]


def make_mixed_graphs():
    """Return edges for four graphs covering distinct weights, tied weights, multiple components and a single edge."""
    return [
        *make_random_edges("DISTINCT", 22, 0.9, lambda rng: rng.random()),
        *make_random_edges("TIED", 14, 0.5, lambda rng: rng.randrange(4)),
        *make_random_edges("SPARSE", 50, 0.035, lambda rng: rng.randrange(12)),
        *make_random_edges("TINY", 2, 1, lambda rng: 0),
    ]


def group_by_panel(rows):
    panels = defaultdict(list)
    for row in rows:
        panels[row[:2]].append(row[2:])
    return panels


def query_scored_pairs(data_dir, condition):
    sql = "SELECT indicator_id, locale_class, locale, comp_locale, weighted_distance FROM {{locale_similarity}}"
    return (
        connect_duckdb(data_dir)
        .sql(
            expand_includes(
                sql + " JOIN {{locale_classes}} USING (locale) WHERE " + condition
            )
        )
        .fetchall()
    )


def query_scored_edges(data_dir):
    return query_scored_pairs(
        data_dir, "locale < comp_locale AND NOT isnan(weighted_distance)"
    )


def reference_spanning_forest(edges):
    for (indicator, _), panel in group_by_panel(edges).items():
        roots, forest_edges = {
            locale: locale for edge in panel for locale in edge[:2]
        }, []
        for a, b, weight in sorted(
            panel, key=lambda edge: (round(edge[2], 9), *edge[:2])
        ):
            min_root, max_root = sorted((roots[a], roots[b]))
            if min_root != max_root:
                roots = {
                    locale: min_root if root == max_root else root
                    for locale, root in roots.items()
                }
                forest_edges.append((a, b, weight))
        yield from (
            (indicator, a, b, weight, roots[a]) for a, b, weight in forest_edges
        )


def reference_dendrogram(edges):
    for key, panel in group_by_panel(edges).items():
        cluster_ids = {locale: locale for edge in panel for locale in edge[:2]}
        for step in range(1, len(cluster_ids)):
            link_weights = defaultdict(list)
            for a, b, weight in panel:
                if cluster_ids[a] != cluster_ids[b]:
                    link_weights[
                        tuple(sorted((cluster_ids[a], cluster_ids[b])))
                    ].append(weight)
            if link_weights:
                left, right = min(
                    link_weights,
                    key=lambda pair: (round(fmean(link_weights[pair]), 9), pair),
                )
                cluster_ids = {
                    locale: left if cluster_id == right else cluster_id
                    for locale, cluster_id in cluster_ids.items()
                }
                yield *key, step, left, right, fmean(
                    link_weights[left, right]
                ), Counter(cluster_ids.values())[left]


def reference_pagerank(locales, links, damping):
    for (indicator, locale_class), panel in group_by_panel(locales).items():
        nodes = [node for (node,) in panel]
        adjacency = np.array(
            [[(indicator, a, b) in links for b in nodes] for a in nodes], dtype=float
        )
        out_weights = np.where(adjacency.any(axis=1, keepdims=True), adjacency, 1.0)
        coefficients = (
            np.eye(len(nodes))
            - damping * (out_weights / out_weights.sum(axis=1, keepdims=True)).T
        )
        ranks = np.linalg.solve(
            coefficients, np.full(len(nodes), (1 - damping) / len(nodes))
        )
        yield from (
            (indicator, node, locale_class, int(in_degree), float(rank))
            for node, in_degree, rank in zip(nodes, adjacency.sum(0), ranks)
        )


def assert_swap_optimal(assignments_df, scores):
    assignments = group_by_panel(
        (row[0], row[2], row[1], *row[3:]) for row in assignments_df.collect()
    )
    assert assignments.keys() == group_by_panel(scores).keys()
    for key, panel in group_by_panel(scores).items():
        locales = {a for a, _, _ in panel}
        distances = {
            frozenset((a, b)): weight
            for a, b, weight in panel
            if not math.isnan(weight)
        }
        penalty = 1 + max(distances.values(), default=0)
        costs = {
            (a, b): 0 if a == b else distances.get(frozenset((a, b)), penalty)
            for a, b in product(locales, locales)
        }
        medoids = {medoid for _, medoid, _ in assignments[key]}
        assert len(medoids) == min(5, len(locales))
        assert sorted(locale for locale, _, _ in assignments[key]) == sorted(locales)
        for locale, medoid, cost in assignments[key]:
            assert cost == pytest.approx(costs[locale, medoid], abs=1e-9)
            assert cost == pytest.approx(
                min(costs[locale, candidate] for candidate in medoids), abs=1e-9
            )
            assert medoid == locale or locale not in medoids
        total_cost = sum(cost for _, _, cost in assignments[key])
        for old_medoid, new_medoid in product(medoids, locales - medoids):
            swapped_medoids = medoids - {old_medoid} | {new_medoid}
            assert (
                sum(
                    min(costs[locale, candidate] for candidate in swapped_medoids)
                    for locale in locales
                )
                >= 0.99 * total_cost - 1e-9
            )


@pytest.mark.parametrize("max_edges", [10_000, 5])
def test_spanning_forest(spark, max_edges):
    chain = [
        ("CHAIN", "US:ST", f"US:ST:{n:03}", f"US:ST:{n + 1:03}", float(-n))
        for n in range(40)
    ]
    edges = make_mixed_graphs() + chain
    assert_same_rows(
        minimum_spanning_forest(spark.createDataFrame(edges, EDGE_SCHEMA), max_edges),
        reference_spanning_forest(edges),
    )


@pytest.mark.parametrize("max_links", [10_000, 15])
def test_average_linkage(spark, max_links):
    edges = make_mixed_graphs()
    edges += [
        edge
        for seed in range(30)
        for edge in make_random_edges(
            f"T{seed}", 16, 0.25, lambda rng: rng.randrange(8)
        )
    ]
    assert_same_rows(
        average_linkage(spark.createDataFrame(edges, EDGE_SCHEMA), max_links),
        reference_dendrogram(edges),
    )


def test_large_panel_with_tied_weights_contracts_in_few_passes(spark):
    locales = sorted(samples.make_state_codes(60))
    edges = [
        (
            f"FLAG{n_values}",
            "US:ST",
            locales[a],
            locales[b],
            float(a % n_values != b % n_values),
        )
        for n_values in (1, 2, 15)
        for a, b in combinations(range(len(locales)), 2)
    ]
    with patch.object(
        dendrogram, "_contract", wraps=dendrogram._contract
    ) as contract_spy:
        assert_same_rows(
            average_linkage(spark.createDataFrame(edges, EDGE_SCHEMA), max_links=200),
            reference_dendrogram(edges),
        )
    assert contract_spy.call_count <= 3


def test_medoids(spark):
    edges = make_mixed_graphs() + make_random_edges(
        "UNDEFINED", 7, 1, lambda rng: math.nan
    )
    scores = edges + list(
        {
            (*edge[:2], locale, locale, math.nan)
            for edge in edges
            for locale in edge[2:4]
        }
    )
    scores_df = spark.createDataFrame(scores, EDGE_SCHEMA)
    single_task_df, join_based_df = (
        materialize(select_medoids(scores_df, max_scores=n), "chosen")
        for n in (10_000, 5)
    )
    assert_swap_optimal(single_task_df, scores)
    assert_same_rows(join_based_df, single_task_df)


@pytest.mark.parametrize("max_nodes", [10_000, 5])
def test_pagerank(spark, max_nodes):
    edges = make_random_edges("A", 20, 0.2, lambda rng: rng.random())
    links = {
        ("A", a, b) if weight < 0.6 else ("A", b, a) for _, _, a, b, weight in edges
    }
    locales = [("A", "US:ST", locale) for locale in samples.make_state_codes(22)] + [
        ("ALONE", "US:ST", "US:ST:MN")
    ]
    peers_df = spark.createDataFrame(
        list(links), ["indicator_id", "locale", "comp_locale"]
    )
    ranks_df = compute_peer_centrality(
        spark.createDataFrame(locales, LOCALE_SCHEMA),
        peers_df,
        damping=0.3,
        max_nodes=max_nodes,
    )
    assert_same_rows(ranks_df, reference_pagerank(locales, links, damping=0.3))


def test_detects_planted_communities(spark):
    groups = [
        [f"US:ST:{group}{member:02}" for member in range(size)]
        for group, size in enumerate((12, 9, 7, 6))
    ]
    links = [(a, b, 1) for group in groups for a, b in product(group, group) if a != b]
    links += [(groups[index - 1][0], group[1], 2) for index, group in enumerate(groups)]
    links += [(a, b, 11) for a, b in product(groups[0], groups[1])]
    groups.append(["US:ST:ALONE"])
    locales_df = spark.createDataFrame(
        [("A", "US:ST", locale) for group in groups for locale in group], LOCALE_SCHEMA
    )
    overall_peers_df = spark.createDataFrame(
        links, ["locale", "comp_locale", "peer_rank"]
    )
    expected = [
        (locale, "US:ST", group[0], len(group)) for group in groups for locale in group
    ]
    assert_same_rows(find_communities(locales_df, overall_peers_df), expected)


@pytest.fixture(params=["sample_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)

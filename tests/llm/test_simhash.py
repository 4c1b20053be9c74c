"""Test SimHash fingerprints, vantage-point trees and connected components against brute-force references."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from placekin.llm.components import connected_components, reduce_to_star_edges
from placekin.llm.frames import read_table
from placekin.llm.queries import simhash_groups
from placekin.llm.simhash import (
    drop_near_duplicates,
    compute_fingerprints,
    build_hamming_edges,
    find_near_duplicate_groups,
)
from placekin.llm.vantage import ShardTree, find_pairs_within_radius, hamming_distance
from tests.comparing import assert_same_rows
from tests.llm.corpora import (
    apply_random_edits,
    make_df,
    generate_text,
    make_rows_with_duplicates,
    with_clashing_columns,
    split_words,
)


def fingerprint(text):
    words = [word.encode().lower() for word in split_words(text)]
    shingles = (
        [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))]
        if words
        else []
    )
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * np.count_nonzero(hashes & np.uint64(1 << bit)) > len(hashes)
    )


def reference_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for left, right in (
        edge for edge in edges if components[edge[0]] is not components[edge[1]]
    ):
        components[left] |= components[right]
        components.update(dict.fromkeys(components[right], components[left]))
    return components


def brute_force_simhash_clusters(rows, radius):
    fingerprints = [(doc_id, fingerprint(text)) for doc_id, text in rows]
    nodes = {node for _, node in fingerprints}
    components = reference_connected_components(
        nodes,
        ((a, b) for a, b in combinations(nodes, 2) if (a ^ b).bit_count() <= radius),
    )
    for doc_id, node in fingerprints:
        member_ids = [
            other_id
            for other_id, other_node in fingerprints
            if other_node in components[node] and other_id is not None
        ]
        yield doc_id, f"{node:016x}", min(member_ids, default=None)


def make_clustered_points(seed):
    """Generate random 64-bit points with a few close neighbours each, plus one dense cluster."""
    rng = np.random.default_rng(seed)
    centres = rng.integers(-(2**63), 2**63 - 1, 1_000)
    neighbours = [
        centres ^ np.bitwise_xor.reduce(1 << rng.integers(0, 64, (n, len(centres))))
        for n in (1, 2, 3)
    ]
    return np.unique(
        np.concatenate(
            [centres, *neighbours, centres[0] ^ rng.integers(0, 1 << 13, 1_200)]
        )
    )


def brute_force_close_pairs(points, radius):
    left, right = np.nonzero(
        np.triu(hamming_distance(points[:, None], points) <= radius, 1)
    )
    return set(zip(points[left].tolist(), points[right].tolist()))


def test_fingerprints_match_reference():
    texts = [
        None,
        "",
        " \n",
        "One",
        "A É b",
        "a b c d",
        "a\tb\xa0c  d\ne",
        generate_text(random.Random(0), 200_000),
    ]
    assert compute_fingerprints(pa.array(texts)).view(np.uint64).tolist() == list(
        map(fingerprint, texts)
    )


@pytest.mark.parametrize("radius", [1, 2, 3])
def test_sharded_radius_search_matches_brute_force(radius):
    points = make_clustered_points(radius)
    shards = dict(ShardTree.fit(points[::20], radius, 60).route(points))
    actual = {
        pair
        for shard in shards.values()
        for pairs in find_pairs_within_radius(shard, radius)
        for pair in zip(*pairs)
    }
    assert actual == brute_force_close_pairs(points, radius)
    assert len(shards) > 4 and max(map(len, shards.values())) < 0.5 * len(points)


def test_hamming_edges_preserve_connectivity_in_unsplittable_cluster(spark):
    points = make_clustered_points(0)
    edges = build_hamming_edges(
        make_df(spark, [(point,) for point in points.tolist()], "node long"), 2, 250
    ).toArrow()
    components = reference_connected_components(
        points.tolist(), brute_force_close_pairs(points, 2)
    )
    actual = dict(
        zip(*reduce_to_star_edges(edges["node"].to_numpy(), edges["root"].to_numpy()))
    )
    assert actual == {
        node: min(members)
        for node, members in components.items()
        if node != min(members)
    }


def test_connected_components_handles_long_chain_star_and_duplicate_edges(spark):
    chain = random.Random(0).sample(range(-30, 30), 60)
    edges = [
        *zip(chain, chain[1:]),
        *((500, leaf) for leaf in range(100, 200)),
        (701, 700),
        (701, 700),
    ]
    actual_df = connected_components(
        make_df(
            spark, [(max(edge), min(edge)) for edge in edges], "node long, root long"
        )
    )
    components = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    assert_same_rows(
        actual_df,
        [
            (node, min(members))
            for node, members in components.items()
            if node != min(members)
        ],
    )


def make_edge_case_rows():
    rng = random.Random(0)
    original = generate_text(rng, 1_500)
    return make_rows_with_duplicates(0) + [
        (1_000 + n, apply_random_edits(rng, original, n % 5)) for n in range(60)
    ]


def test_groups_match_brute_force_on_edge_cases(spark):
    actual_df = find_near_duplicate_groups(
        with_clashing_columns(make_df(spark, make_edge_case_rows())), shard_points=20
    )
    assert_same_rows(actual_df, brute_force_simhash_clusters(make_edge_case_rows(), 2))


def test_drop_near_duplicates_keeps_one_row_per_group(spark):
    docs_df = with_clashing_columns(make_df(spark, make_edge_case_rows()))
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    group_ids = {
        group_id
        for _, _, group_id in brute_force_simhash_clusters(make_edge_case_rows(), 2)
    }
    assert Counter(row.doc_id for row in deduped_df.collect()) == Counter(group_ids)


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicate_groups(make_df(spark, [])).collect() == []


def test_query_matches_brute_force(spark, sample_dir):
    rows = read_table(spark, sample_dir, "documents").select("doc_id", "text").collect()
    assert_same_rows(
        simhash_groups(spark, sample_dir), brute_force_simhash_clusters(rows, 2)
    )

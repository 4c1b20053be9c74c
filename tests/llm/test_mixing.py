"""Test source mixing: per-source targets, upsampling and curriculum order."""

import random
from collections import Counter
from itertools import accumulate, cycle

import pytest

from placekin.llm.mixing import (
    build_curriculum,
    assign_schedules_round_robin,
    compute_water_filling_level,
)
from placekin.llm.queries import source_mix
from placekin.session import changed_settings
from tests.llm.corpora import make_df, with_clashing_columns, split_words, write_table

SOURCE_TEXT_SCHEMA = "doc_id long, text string, source string"


def compute_redistributed_targets(sizes):
    weights, capped_targets = (
        dict(zip(sorted(sizes, key=lambda s: (s is None, s)), cycle([5, 2, 1]))),
        {},
    )
    while True:
        remaining_budget, uncapped_weight = sum(sizes.values()) - sum(
            capped_targets.values()
        ), sum(weights[s] for s in sizes.keys() - capped_targets)
        targets = {
            source: remaining_budget * weights[source] / uncapped_weight
            for source in sizes.keys() - capped_targets
        }
        if not (
            newly_capped := {
                source: 3 * sizes[source]
                for source in targets
                if targets[source] > 3 * sizes[source]
            }
        ):
            return targets | capped_targets
        capped_targets |= newly_capped


def make_balanced_rows(n_rows):
    rng = random.Random(0)
    return [(n, "w " * rng.randint(1, 9), "ab"[n % 2]) for n in range(n_rows)]


def make_schedule_df(spark, **weights):
    return make_df(spark, list(weights.items()), "source string, weights array<double>")


def test_redistributes_excess_until_no_source_exceeds_cap(spark):
    sources = make_df(
        spark, [(5, 10), (2, 50), (1, 99), (0, 99)], "weight double, cap long"
    )
    assert compute_water_filling_level(sources, 100) == 40
    assert compute_water_filling_level(sources, 1_000) >= 99


def test_curriculum_order_follows_schedule_integrals(spark):
    docs = make_df(spark, make_balanced_rows(2_000), SOURCE_TEXT_SCHEMA)
    curriculum = build_curriculum(
        docs, make_schedule_df(spark, a=[4, 0, 0], b=[0, 4, 4]), bucket_rows=50
    ).collect()
    total_words = sum(row.size for row in curriculum)
    running_totals_a = accumulate(row.size * (row.source == "a") for row in curriculum)
    for row, cumulative_words, cumulative_words_a in zip(
        curriculum, accumulate(row.size for row in curriculum), running_totals_a
    ):
        progress = min(cumulative_words / total_words, 0.5)
        assert row.position == pytest.approx(cumulative_words, abs=20)
        assert cumulative_words_a == pytest.approx(
            total_words * (progress - progress**2), abs=20
        )
    epochs_b = [row.epoch for row in curriculum if row.source == "b"]
    assert epochs_b == sorted(epochs_b) and epochs_b[-1] == 1


def test_order_is_independent_of_bucket_size_partitioning_and_extra_columns(spark):
    docs = make_df(spark, make_balanced_rows(300), SOURCE_TEXT_SCHEMA)
    schedules = make_schedule_df(spark, a=[3, 1], b=[1])
    baseline_df = build_curriculum(docs, schedules)
    variant_df = build_curriculum(
        with_clashing_columns(docs.repartition(7), "epoch"), schedules, bucket_rows=4
    )
    assert (
        variant_df.select(baseline_df.columns).collect()
        == baseline_df.collect()
        != build_curriculum(docs, schedules, seed=1).collect()
    )


@pytest.mark.parametrize(
    "schedules", [{"a": [1, 2], "b": [1, 2, 3]}, {"a": [-1]}, {"a": []}]
)
def test_rejects_invalid_schedules(spark, schedules):
    with pytest.raises(ValueError):
        build_curriculum(
            make_df(spark, make_balanced_rows(4), SOURCE_TEXT_SCHEMA),
            make_schedule_df(spark, **schedules),
        )


def test_sources_are_ordered_by_code_point_with_null_last(spark):
    sources = ["", "B", "a", "src10", "src2", "\uffff", "😀", None]
    docs = make_df(
        spark, [(1, "", source) for source in sources[::-1] * 2], SOURCE_TEXT_SCHEMA
    )
    with changed_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        assignments = assign_schedules_round_robin(docs, [[0], [1], [2]]).collect()
    assert dict(assignments) == {
        source: [index % 3] for index, source in enumerate(sources)
    }


def test_query_meets_targets_on_edge_cases(spark, tmp_path):
    rng = random.Random(1)
    rows = [
        (
            n,
            "w\n" * rng.randint(0, 900),
            rng.choice(["hot"] * 4 + ["B", "c", "é", None]),
        )
        for n in range(900)
    ]
    rows += [
        (None, "a b", "Tiny"),
        (901, None, "void"),
        (902, "w " * 200_000, "hot"),
        *[(903, "a\xa0b c", "")] * 30,
    ]
    data_dir = write_table(tmp_path, "documents", rows, SOURCE_TEXT_SCHEMA)
    actual = source_mix(spark, data_dir).collect()
    assert Counter((row.doc_id, row.size) for row in actual) == Counter(
        (doc_id, len(split_words(text))) for doc_id, text, _ in rows
    )
    assert all(row.taken in (0, row.size, 2 * row.size, 3 * row.size) for row in actual)
    assert all((row.position is None) == (row.taken == 0) for row in actual)
    sizes = {
        source: sum(row.size for row in actual if row.source == source)
        for _, _, source in rows
    }
    for source, target in compute_redistributed_targets(sizes).items():
        source_rows = [row for row in actual if row.source == source]
        assert all(
            row.source_size == sizes[source] and row.target == pytest.approx(target)
            for row in source_rows
        )
        assert (
            abs(sum(row.taken for row in source_rows) - target)
            <= max(row.size for row in source_rows) / 2
        )
    assert source_mix(spark, data_dir).collect() == actual


@pytest.mark.parametrize("rows", [[], [(1, None, None)]])
def test_samples_nothing_from_table_without_words(spark, tmp_path, rows):
    actual = source_mix(
        spark, write_table(tmp_path, "documents", rows, SOURCE_TEXT_SCHEMA)
    ).collect()
    assert actual == [(1, 0, 0, 0.0, 0, None, None)] * len(rows)

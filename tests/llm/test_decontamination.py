"""Test spaced-seed decontamination against a brute-force comparison of every alignment."""

import math
import random
from itertools import combinations

import pytest
import regex

from placekin.llm.decontamination import OverlapRule, find_overlaps, flag_contaminated
from placekin.llm.frames import read_table
from placekin.llm.queries import benchmark_contamination
from tests.comparing import assert_same_rows
from tests.llm.corpora import (
    BENCHMARK_SCHEMA,
    apply_random_edits,
    make_df,
    get_physical_plan,
    generate_text,
    with_clashing_columns,
)

BENCHMARK_ITEM_WORDS = [f"w{n}" for n in range(30)]


def reference_tokenize(text):
    return regex.findall(r"[\p{L}\p{M}\p{N}]+", (text or "").lower())


def has_overlap(doc_tokens, item_tokens):
    matches_by_offset = {}
    min_matches = (
        len(item_tokens)
        if len(item_tokens) < 8
        else min(13, math.ceil(13 / 16 * len(item_tokens)))
    )
    for i, doc_token in enumerate(doc_tokens):
        for j in (
            (j for j, item_token in enumerate(item_tokens) if item_token == doc_token)
            if doc_token in item_tokens
            else ()
        ):
            matches_by_offset.setdefault(i - j, []).append(i)
    return any(
        end - start < 16
        for positions in matches_by_offset.values()
        for start, end in zip(positions, positions[min_matches - 1 :])
    )


def brute_force_contamination(rows, benchmark):
    items = [(item_id, reference_tokenize(text)) for item_id, text in benchmark]
    for doc_id, doc_tokens in (
        (doc_id, reference_tokenize(text)) for doc_id, text in rows
    ):
        matched_ids = {
            item_id
            for item_id, item_tokens in items
            if has_overlap(doc_tokens, item_tokens)
        }
        yield doc_id, bool(matched_ids), sorted(matched_ids - {None})


@pytest.mark.parametrize("broadcast_seeds", [10_000, 0])
def test_matches_brute_force_on_edge_cases(spark, broadcast_seeds):
    rng = random.Random(0)
    items = [
        (n, generate_text(rng, length, "de"))
        for n, length in enumerate([7, 8, 12, 13, 15, 16, 22, 40])
    ]
    items += [(None, generate_text(rng, 20)), (20, "la " * 20)]
    quotes = (
        apply_random_edits(rng, text, rng.randint(0, len(text.split()) // 3))
        for _, text in items * 12
    )
    rows = [
        (
            n // 2,
            f"{generate_text(rng, n % 3)} {quote.title()}! {generate_text(rng, n % 5)}",
        )
        for n, quote in enumerate(quotes)
    ]
    rows += [
        (None, items[4][1]),
        (None, None),
        (900, ""),
        *[(901, items[7][1][60:])] * 2,
        (902, "la, " * 300),
    ]
    items += [(21, None), (22, ""), items[5]]
    docs, benchmark = (
        with_clashing_columns(df)
        for df in (make_df(spark, rows), make_df(spark, items, BENCHMARK_SCHEMA))
    )
    flagged_df = flag_contaminated(docs, benchmark, broadcast_seeds=broadcast_seeds)
    assert flagged_df.columns == [
        *docs.columns,
        "contaminated",
        "item_ids",
        "n_matches",
    ]
    actual = map(
        tuple, flagged_df.select("doc_id", "contaminated", "item_ids").collect()
    )
    assert sorted(actual, key=repr) == sorted(
        brute_force_contamination(rows, items), key=repr
    )


def test_detects_overlap_for_every_placement_of_three_substitutions(spark):
    placements = combinations(range(16), 3)
    cases = [
        " ".join(
            "x" if i in edit_positions else BENCHMARK_ITEM_WORDS[5 + i]
            for i in range(16)
        )
        for edit_positions in placements
    ]
    overlaps = find_overlaps(
        make_df(spark, list(enumerate(cases))),
        make_df(spark, [(7, " ".join(BENCHMARK_ITEM_WORDS))], BENCHMARK_SCHEMA),
    )
    assert sorted(overlaps.select("doc_id", "n_matches").collect()) == [
        (n, 13) for n in range(len(cases))
    ]
    assert not regex.search(
        "Python|Pandas|Arrow|Cartesian|NestedLoop", get_physical_plan(overlaps)
    )


def test_short_items_match_only_within_substitution_limit(spark, caplog):
    items, cases = [(0, "?!")], []
    for length, max_edits in enumerate([0] * 7 + [1] * 3 + [2] * 5, 1):
        item_tokens = [f"n{length}w{n}" for n in range(length)]
        items.append((length, " ".join(item_tokens)))
        for edit_positions in [
            *combinations(range(length), max_edits),
            *combinations(range(length), max_edits + 1),
        ]:
            text = " ".join(
                "x" if i in edit_positions else token
                for i, token in enumerate(item_tokens)
            )
            cases.append(
                (
                    f"so {text} then",
                    [length] if len(edit_positions) == max_edits else [],
                )
            )
    docs = make_df(spark, [(n, text) for n, (text, _) in enumerate(cases)])
    flagged_df = flag_contaminated(docs, make_df(spark, items, BENCHMARK_SCHEMA))
    assert [(row.text, row.item_ids) for row in sorted(flagged_df.collect())] == cases
    assert (
        "1 benchmark items have no letter" in caplog.text
        and "7 benchmark items have under 8" in caplog.text
    )


def test_detects_embedded_items_in_scripts_without_spaces(spark):
    # These are synthetic benchmark questions.
    items = [
        (1, "世界上最高的山峰叫什么名字"),
        (2, "いちばんたかいやまはどれ"),
        (3, "ภูเขาลูกไหนสูงที่สุด"),
    ]
    texts = [
        "请问世界上最大的山峰叫什么名字呢",
        "ではいちばんたかいやまはどれですか",
        "ถามว่าภูเขาลูกไหนสูงที่สุดครับ",
        "世界上最长的河流在哪里",
    ]
    flagged_df = flag_contaminated(
        make_df(spark, list(enumerate(texts))), make_df(spark, items, BENCHMARK_SCHEMA)
    )
    assert [row.item_ids for row in sorted(flagged_df.collect())] == [[1], [2], [3], []]


def test_locates_overlap_at_end_of_long_text(spark):
    text = " ".join(
        [
            generate_text(random.Random(0), 300_000),
            *BENCHMARK_ITEM_WORDS[:10],
            "x",
            *BENCHMARK_ITEM_WORDS[11:],
        ]
    )
    overlaps = find_overlaps(
        make_df(spark, [(1, text)]),
        make_df(spark, [(7, " ".join(BENCHMARK_ITEM_WORDS))], BENCHMARK_SCHEMA),
    )
    assert overlaps.select(
        "item_id", "start_token", "end_token", "n_matches"
    ).collect() == [(7, 300_000, 300_030, 29)]


def test_rejects_masks_that_could_miss_an_overlap():
    with pytest.raises(ValueError, match="would miss"):
        OverlapRule(masks=["111111"])


def test_empty_tables(spark):
    docs = make_df(spark, [(1, " ".join(BENCHMARK_ITEM_WORDS))])
    benchmark = make_df(spark, [(7, " ".join(BENCHMARK_ITEM_WORDS))], BENCHMARK_SCHEMA)
    assert flag_contaminated(docs.limit(0), benchmark).collect() == []
    assert flag_contaminated(docs, benchmark.limit(0)).drop("text").collect() == [
        (1, False, [], 0)
    ]


def test_query_matches_brute_force(spark, sample_dir):
    rows = read_table(spark, sample_dir, "documents").select("doc_id", "text").collect()
    expected = list(
        brute_force_contamination(
            rows, read_table(spark, sample_dir, "benchmark").collect()
        )
    )
    assert any(contaminated for _, contaminated, _ in expected)
    assert_same_rows(
        benchmark_contamination(spark, sample_dir).select(
            "doc_id", "contaminated", "item_ids"
        ),
        expected,
    )

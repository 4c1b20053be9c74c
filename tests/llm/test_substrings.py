"""Test seed-and-extend passage deduplication against brute-force n-gram counting."""

import random
from collections import Counter

import pytest

from placekin.llm.queries import passage_dedup
from placekin.llm.statements import PASSAGE_DEDUP_SQL
from placekin.llm.substrings import remove_repeated_passages
from tests.comparing import assert_same_rows
from tests.llm.corpora import (
    assert_matches_sql,
    make_df,
    generate_text,
    make_rows_with_duplicates,
    with_clashing_columns,
    split_words,
)


def brute_force_substring_dedup(rows, length):
    docs = [(doc_id, split_words(text)) for doc_id, text in rows]
    ngram_counts = Counter(
        tuple(words[i : i + length])
        for _, words in docs
        for i in range(len(words) - length + 1)
    )
    for doc_id, words in docs:
        starts = [
            i
            for i in range(len(words) - length + 1)
            if ngram_counts[tuple(words[i : i + length])] > 1
        ]
        removed = {start + offset for start in starts for offset in range(length)}
        yield doc_id, " ".join(
            word for i, word in enumerate(words) if i not in removed
        ), len(words), len(removed)


@pytest.mark.parametrize(
    "length, anchor, shard_bytes", [(35, None, 4_000), (9, 2, 1 << 20), (6, 6, 10_000)]
)
def test_matches_brute_force_on_edge_cases(spark, length, anchor, shard_bytes):
    rows = make_rows_with_duplicates(length)
    deduped_df = remove_repeated_passages(
        with_clashing_columns(make_df(spark, rows)), length, anchor, shard_bytes
    )
    assert_same_rows(
        deduped_df.drop("removed"), brute_force_substring_dedup(rows, length)
    )


def test_reports_maximal_repeats_at_end_of_long_document(spark):
    rng = random.Random(0)
    passage = generate_text(rng, 35)
    short_passage = generate_text(rng, 34)
    rows = [
        (1, f"{short_passage} {generate_text(rng, 400_000)} {passage}"),
        (2, f"1 {passage} 2 {short_passage} 3"),
    ]
    actual = {
        row.doc_id: row.removed
        for row in remove_repeated_passages(make_df(spark, rows)).collect()
    }
    assert actual == {1: [(400_034, 400_069)], 2: [(1, 36)]}


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(make_df(spark, [])).collect() == []


def test_query_matches_reference_sql(spark, sample_dir):
    assert_matches_sql(
        passage_dedup(spark, sample_dir), PASSAGE_DEDUP_SQL, sample_dir, "documents"
    )

"""Test prefix-doubling deduplication against a brute-force index of all byte windows."""

import hashlib
import math
import random
import re

import pyarrow as pa
import pytest

from placekin.llm import doubling
from placekin.llm.frames import read_table
from placekin.llm.queries import byte_dedup
from placekin.llm.shards import Shards
from placekin.llm.suffixes import remove_repeated_bytes
from tests.comparing import assert_same_rows
from tests.llm.corpora import (
    make_df,
    generate_text,
    make_rows_with_duplicates,
    with_clashing_columns,
)


def find_first_window_occurrences(docs, length):
    first_doc_by_window = {}
    for doc_id, data in sorted(docs, reverse=True):
        first_doc_by_window.update(
            (data[i : i + length], doc_id) for i in range(len(data) - length + 1)
        )
    return [
        [
            first_doc_by_window[data[i : i + length]]
            for i in range(len(data) - length + 1)
        ]
        for _, data in docs
    ]


def brute_force_suffix_dedup(rows, length):
    docs = [
        (math.inf if doc_id is None else doc_id, (text or "").encode())
        for doc_id, text in rows
    ]
    for (doc_id, _), (sort_key, data), first_keys in zip(
        rows, docs, find_first_window_occurrences(docs, length)
    ):
        mask = bytearray(len(data))
        for start in (
            start for start, first_key in enumerate(first_keys) if first_key < sort_key
        ):
            mask[start : start + length] = b"\1" * length
        spans = [
            {"start": match.start(), "end": match.end()}
            for match in re.finditer(b"\1+", mask)
        ]
        yield doc_id, bytes(
            byte for byte, is_removed in zip(data, mask) if not is_removed
        ), len(data), sum(mask), spans


@pytest.mark.parametrize(
    "length, shard_bytes", [(50, 4_000), (9, 1 << 20), (32, 20_000)]
)
def test_matches_brute_force_on_edge_cases(spark, length, shard_bytes):
    rows = make_rows_with_duplicates(length)
    deduped_df = remove_repeated_bytes(
        with_clashing_columns(make_df(spark, rows)), length, shard_bytes
    )
    assert_same_rows(deduped_df, brute_force_suffix_dedup(rows, length))


def test_prefix_doubling_finds_earliest_document_for_each_window(spark):
    docs = [
        (index // 2, (text or "").encode())
        for index, (_, text) in enumerate(make_rows_with_duplicates(1))
    ]
    docs_df = make_df(
        spark,
        [(key, *doc) for key, doc in enumerate(docs)],
        "key long, holder long, text binary",
    )
    actual = sorted(
        doubling.find_earliest_occurrences(
            Shards.of(docs_df, 5_000), 70, "long"
        ).collect()
    )
    assert [row.earliest for row in actual] == find_first_window_occurrences(docs, 70)


def test_doubling_offsets_grow_until_target_length():
    first = doubling.Doubling(doubling.INITIAL_PREFIX_LENGTH, 50)
    steps = [first, first.following, first.following.following]
    assert [(step.offset, step.is_last) for step in steps] == [
        (8, False),
        (16, False),
        (18, True),
    ]


def test_rebatching_keeps_equal_rank_pairs_together(monkeypatch):
    monkeypatch.setattr(doubling, "RERANK_ROWS", 2)
    batches = [
        pa.record_batch({"rank": ranks, "next_rank": [0, 0]})
        for ranks in ([1, 2], [2, 2], [2, 3])
    ]
    batch_ranks = [
        batch["rank"].to_pylist() for batch in doubling._rebatch_by_group(iter(batches))
    ]
    assert list(filter(None, batch_ranks)) == [[1], [2, 2, 2, 2], [3]]


def test_finds_repeats_at_end_of_long_text_without_crossing_document_boundaries(spark):
    digits = "".join(random.Random(0).choices("0123456789", k=100))
    long_text = generate_text(random.Random(0), 400_000)
    rows = [
        (1, digits[:50]),
        (2, digits[50:75]),
        (3, digits[75:]),
        (4, long_text + digits),
    ]
    actual = {
        row.doc_id: row.removed
        for row in remove_repeated_bytes(make_df(spark, rows)).collect()
    }
    assert actual == {1: [], 2: [], 3: [], 4: [(len(long_text), len(long_text) + 50)]}


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_bytes(make_df(spark, [])).collect() == []


def test_query_matches_brute_force(spark, sample_dir):
    rows = read_table(spark, sample_dir, "documents").select("doc_id", "text").collect()
    expected = [
        (
            doc_id,
            n_bytes,
            n_removed,
            len(spans),
            hashlib.sha256(deduped_bytes).hexdigest(),
        )
        for doc_id, deduped_bytes, n_bytes, n_removed, spans in brute_force_suffix_dedup(
            rows, 50
        )
    ]
    assert_same_rows(byte_dedup(spark, sample_dir), expected)

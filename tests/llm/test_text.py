"""Test task-local tokenization, hashing and winnowing against pure-Python references."""

import numpy as np
import pyarrow as pa
import regex
from hypothesis import given, settings
from hypothesis import strategies as st

from placekin.llm.spans import spans_to_mask, spans_by_document
from placekin.llm.text import (
    Terms,
    Words,
    to_bytes_and_offsets,
    slice_by_size,
    sizes_to_offsets,
    concat_ranges,
)
from placekin.llm.winnowing import CHUNK_SIZE, Anchors, hash_spans
from tests.llm.corpora import split_words

no_deadline = settings(deadline=None, database=None)
text_lists = st.lists(
    st.none() | st.text("aB1 .\t\n\x0b\x1c\xa0É\0", max_size=30), max_size=6
)


@no_deadline
@given(text_lists)
def test_words_are_split_on_ascii_whitespace_only(texts):
    words = Words.of(pa.array(["skipped", *texts], pa.string())[1:])
    assert list(words.phrases(words.first[:-1], words.first[1:])) == [
        " ".join(split_words(text)).encode() for text in texts
    ]


@no_deadline
@given(text_lists)
def test_terms_are_lowercase_alphanumeric_tokens(texts):
    terms = Terms.of(pa.array(texts, pa.string()), r"[^\p{L}\p{N}]+")
    actual = [
        terms.vocabulary.take(terms.ids[a:b]).to_pylist()
        for a, b in zip(terms.first, terms.first[1:])
    ]
    assert actual == [
        regex.findall(r"[\p{L}\p{N}]+", (text or "").lower()) for text in texts
    ]


@no_deadline
@given(st.lists(st.integers(0, 40), max_size=20), st.integers(1, 50))
def test_slices_cover_every_row_exactly_once(sizes, limit):
    rows = list(range(len(sizes)))
    assert [
        row
        for row_slice in slice_by_size(sizes_to_offsets(np.array(sizes, int)), limit)
        for row in rows[row_slice]
    ] == rows


@no_deadline
@given(st.lists(st.text("a\0", min_size=1, max_size=120), min_size=1))
def test_span_hashes_are_equal_iff_spans_are_equal(spans):
    spans = spans * 2
    data, offsets = to_bytes_and_offsets(pa.array(spans))
    hashes = hash_spans(data, offsets[:-1], offsets[1:]).tolist()
    assert len(set(zip(spans, hashes))) == len(set(spans)) == len(set(hashes))


def test_equal_windows_have_equal_anchors_at_equal_offsets():
    data = np.random.default_rng(0).integers(0, 2, 3 * CHUNK_SIZE).astype(np.uint8)
    offsets = np.array([0, 0, 5, 19, CHUNK_SIZE, CHUNK_SIZE + 14, len(data)])
    window_size = 14
    anchors = Anchors.of(data, offsets, window_size, 9)
    starts = concat_ranges(anchors.first_window, anchors.n_windows)
    assert starts.tolist() == [
        start
        for a, b in zip(offsets, offsets[1:])
        for start in range(a, b - window_size + 1)
    ]
    window_anchors = zip(
        np.repeat(anchors.hash, anchors.n_windows),
        np.repeat(anchors.position, anchors.n_windows) - starts,
    )
    windows = [data[start : start + window_size].tobytes() for start in starts]
    assert len(set(zip(windows, window_anchors))) == len(set(windows))
    assert len(anchors.hash) < 0.4 * len(starts)


def test_spans_merge_within_but_not_across_documents():
    mask = spans_to_mask(np.array([1, 2, 4, 8]), np.array([3, 4, 7, 9]), 10)
    spans = spans_by_document(mask, np.array([0, 5, 5, 10])).to_pylist()
    assert [[tuple(span.values()) for span in doc_spans] for doc_spans in spans] == [
        [(1, 5)],
        [],
        [(0, 2), (3, 4)],
    ]

"""Vectorized tokenization of Arrow text arrays within a task, without creating a Python object per word."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACE_BYTE = 0x20
# Bytes of text that a task processes at once. Temporary arrays take tens of times as much memory.
SLICE_BYTES = 2 << 20


def to_bytes_and_offsets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of ``texts`` and their start offsets, ending with the total length."""
    if texts.type != pa.large_binary() or texts.null_count:
        texts = texts.cast(pa.large_binary()).fill_null(b"")
    if len(texts) == 0:
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array without copying the bytes. Inverse of :func:`to_bytes_and_offsets`."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(np.ascontiguousarray(data)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert segment sizes to start offsets, ending with the total size."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``start, ..., start + size - 1``."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask marking the first row and each row that differs from the previous one in any column."""
    is_run_start = np.ones(len(columns[0]), bool)
    is_run_start[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return is_run_start


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the rows of ``values`` between consecutive offsets. Empty segments sum to zero."""
    sums = np.zeros((len(offsets) - 1, *values.shape[1:]), values.dtype)
    non_empty = np.flatnonzero(np.diff(offsets))
    sums[non_empty] = np.add.reduceat(values, offsets[non_empty], axis=0)
    return sums


def slice_by_size(offsets: np.ndarray, target_size: int) -> Iterator[slice]:
    """Split rows into balanced slices of up to roughly ``target_size``. Oversized rows are never split."""
    n_slices = max(1, -(-int(offsets[-1]) // target_size))
    split_points = np.searchsorted(
        offsets, np.arange(1, n_slices) * (offsets[-1] / n_slices)
    )
    return (
        slice(*bounds)
        for bounds in pairwise(np.unique([0, *split_points, len(offsets) - 1]).tolist())
    )


def extract_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """Return the bytes of each span, copied in chunks because the index array is eight times the data size."""
    offsets = sizes_to_offsets(ends - starts)
    chunks = (
        data[concat_ranges(starts[rows], ends[rows] - starts[rows])]
        for rows in slice_by_size(offsets, SLICE_BYTES // 8)
    )
    return to_binary_array(np.concatenate([data[:0], *chunks]), offsets)


def rebatch_by_text_size(
    batches: Iterable[pa.RecordBatch], target_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches so that each ``text`` column holds up to roughly ``target_bytes`` bytes."""
    for batch in batches:
        yield from (
            batch[rows]
            for rows in slice_by_size(
                to_bytes_and_offsets(batch["text"])[1], target_bytes
            )
        )


@dataclass(frozen=True)
class Words:
    """The unnormalized words of a batch of texts, each followed by a single space.

    Attributes:
        data: Concatenated bytes of all words and their trailing spaces.
        starts: Start offset of each word in ``data``, ending with the total length.
        first: Index of each text's first word, ending with the total word count.
    """

    data: np.ndarray
    starts: np.ndarray
    first: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Self:
        """Tokenize on ASCII whitespace: spaces, tabs and line breaks."""
        data, offsets = to_bytes_and_offsets(texts)
        data = np.insert(data, offsets[1:], SPACE_BYTE)
        is_whitespace = (data == SPACE_BYTE) | ((data >= 0x09) & (data <= 0x0D))
        is_word_end = is_whitespace.copy()
        is_word_end[:1] = False
        is_word_end[1:] &= ~is_whitespace[:-1]
        ends = np.flatnonzero(is_word_end)
        data[ends] = SPACE_BYTE
        data = data[is_word_end | ~is_whitespace]
        starts = np.concatenate([[0], np.flatnonzero(data == SPACE_BYTE) + 1])
        return cls(
            data, starts, np.searchsorted(ends, offsets + np.arange(len(offsets)))
        )

    def __len__(self) -> int:
        return len(self.starts) - 1

    def phrases(
        self, start_indices: np.ndarray, end_indices: np.ndarray
    ) -> Iterator[bytes]:
        """Yield the space-joined words in each end-exclusive range of word indices."""
        byte_starts = self.starts[start_indices]
        byte_ends = np.maximum(self.starts[end_indices] - 1, byte_starts)
        data = self.data.tobytes()
        return (
            data[start:end]
            for start, end in zip(memoryview(byte_starts), memoryview(byte_ends))
        )


@dataclass(frozen=True)
class Terms:
    """The lowercased, dictionary-encoded terms of a batch of texts.

    Attributes:
        vocabulary: The distinct terms.
        ids: Vocabulary index of every term in the texts, in order.
        first: Start offset of each text in ``ids``, ending with the total term count.
    """

    vocabulary: pa.Array
    ids: np.ndarray
    first: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, separator: str) -> Self:
        """Tokenize on whitespace and the ``separator`` regex, which runs only once per distinct word."""
        words = pc.ascii_split_whitespace(texts.fill_null(""))
        word_offsets = sizes_to_offsets(pc.list_value_length(words).to_numpy())
        words = words.flatten().dictionary_encode()
        tokens = pc.split_pattern_regex(pc.utf8_lower(words.dictionary), separator)
        non_empty = pc.not_equal(tokens.flatten(), "")
        terms = tokens.flatten().filter(non_empty).dictionary_encode()
        n_terms = np.bincount(
            pc.list_parent_indices(tokens).filter(non_empty).to_numpy(),
            minlength=len(tokens),
        )
        term_offsets = sizes_to_offsets(n_terms)
        term_ids = terms.indices.to_numpy()
        word_ids = words.indices.to_numpy()

        ids = [np.empty(0, np.int32)]
        lengths = [np.empty(0, np.int64)]
        for rows in slice_by_size(word_offsets, SLICE_BYTES // 8):
            bounds = word_offsets[rows.start : rows.stop + 1]
            chunk_word_ids = word_ids[bounds[0] : bounds[-1]]
            term_counts = n_terms[chunk_word_ids]
            ids.append(
                term_ids[concat_ranges(term_offsets[chunk_word_ids], term_counts)]
            )
            lengths.append(segment_sums(term_counts, bounds - bounds[0]))
        return cls(
            terms.dictionary,
            np.concatenate(ids),
            sizes_to_offsets(np.concatenate(lengths)),
        )

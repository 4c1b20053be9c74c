"""Utilities for half-open word or byte spans over concatenated documents."""

import numpy as np
import pyarrow as pa

from placekin.llm.text import sizes_to_offsets

SPANS_SCHEMA = "array<struct<start: bigint, end: bigint>>"


def spans_to_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a boolean mask of length ``size`` marking the positions covered by any span."""
    deltas = np.zeros(size + 1, np.int32)
    np.add.at(deltas, starts, np.int32(1))
    np.add.at(deltas, ends, np.int32(-1))
    return np.cumsum(deltas[:-1], dtype=np.int32) > 0


def find_maximal_runs(
    mask: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and ends of the runs of true values in ``mask``, splitting runs at ``offsets``."""
    continues_run = np.zeros(len(mask) + 1, bool)
    continues_run[1:-1] = mask[1:] & mask[:-1]
    continues_run[offsets] = False
    return (
        np.flatnonzero(mask & ~continues_run[:-1]),
        np.flatnonzero(mask & ~continues_run[1:]) + 1,
    )


def spans_by_document(mask: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Group the spans from :func:`find_maximal_runs` by document, relative to each document's start."""
    starts, ends = find_maximal_runs(mask, offsets)
    doc_indices = np.searchsorted(offsets, starts, side="right") - 1
    spans = pa.StructArray.from_arrays(
        [starts - offsets[doc_indices], ends - offsets[doc_indices]], ["start", "end"]
    )
    return pa.ListArray.from_arrays(
        sizes_to_offsets(np.bincount(doc_indices, minlength=len(offsets) - 1)).astype(
            np.int32
        ),
        spans,
    )

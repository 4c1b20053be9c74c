"""Hash n-grams and use winnowing to select anchors that identical passages are guaranteed to share."""

from dataclasses import dataclass
from typing import Self

import numpy as np
import xxhash

from placekin.llm.text import run_start_mask

# Odd multipliers from the golden ratio and from SplitMix64.
GOLDEN = np.uint64(0x9E3779B97F4A7C15)
SCRAMBLE = np.uint64(0xBF58476D1CE4E5B9)
HALF = np.uint64(32)
LOW_HALF = np.uint64(0xFFFFFFFF)
# Spans up to this size use a vectorized hash, eight bytes at a time. Longer spans are hashed individually.
MAX_FOLD_HASH_BYTES = 96
# Process windows in chunks small enough for their arrays to fit in the CPU cache.
CHUNK_SIZE = 12_000


def mix64(values: np.ndarray) -> np.ndarray:
    """Mix unsigned 64-bit values bijectively, so that every input bit affects every output bit."""
    values = (values ^ (values >> HALF)) * GOLDEN
    values = (values ^ (values >> np.uint64(29))) * SCRAMBLE
    return values ^ (values >> HALF)


def sliding_uint64(data: np.ndarray, byte_order: str = "<") -> np.ndarray:
    """Read the eight bytes starting at each position as a uint64, zero-padding past the end."""
    return np.ndarray(
        len(data),
        f"{byte_order}u8",
        np.concatenate([data, np.zeros(8, np.uint8)]),
        strides=(1,),
    )


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a well-mixed 64-bit hash of each span's bytes. Spans must be sorted and non-empty."""
    hashes = np.empty(len(starts), np.uint64)
    for chunk in (
        slice(offset, offset + CHUNK_SIZE)
        for offset in range(0, len(starts), CHUNK_SIZE)
    ):
        start, end = starts[chunk][0], ends[chunk][-1]
        hashes[chunk] = _fold_hash(
            sliding_uint64(data[start:end]).copy(),
            starts[chunk] - start,
            ends[chunk] - start,
        )
    for span in np.flatnonzero(ends - starts > MAX_FOLD_HASH_BYTES):
        hashes[span] = xxhash.xxh3_64_intdigest(data[starts[span] : ends[span]])
    return hashes


def _fold_hash(
    uint64_words: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Hash each span's size and first eight bytes, then fold in the remaining bytes from the end backwards."""
    sizes = ends - starts
    unused_bits = (64 - 8 * np.minimum(sizes, 8)).astype(np.uint64)
    hashes = mix64(mix64(uint64_words[starts] << unused_bits) + sizes.astype(np.uint64))
    for bytes_hashed in range(8, min(sizes.max(), MAX_FOLD_HASH_BYTES), 8):
        active_spans = (
            slice(None)
            if bytes_hashed < sizes.min()
            else np.flatnonzero(sizes > bytes_hashed)
        )
        hashes[active_spans] = mix64(
            hashes[active_spans] + uint64_words[ends[active_spans] - bytes_hashed]
        )
    return hashes


def hash_ngrams(symbols: np.ndarray, ngram_size: int) -> np.ndarray:
    """Compute a fast hash of every n-gram of ``ngram_size`` symbols, which are bytes or 64-bit values."""
    current_size = 1
    if symbols.dtype == np.uint8 and ngram_size >= 8:
        symbols = sliding_uint64(symbols)[:-7]
        current_size = 8
    hashes = symbols.astype(np.uint64)
    while current_size < ngram_size:
        step = min(current_size, ngram_size - current_size)
        combined = hashes[:-step] * GOLDEN
        combined ^= combined >> HALF
        combined += hashes[step:]
        combined *= SCRAMBLE
        hashes = combined
        current_size = current_size + step
    return hashes


@dataclass(frozen=True)
class Anchors:
    """The winnowed anchors of a batch of documents (Schleimer, Wilkerson and Aiken, 2003).

    A window's anchor is its n-gram with the minimum hash, with ties going to the leftmost. This depends
    only on the window's content, so identical windows have identical anchors at the same offset, and a
    window whose anchor occurs once cannot have a duplicate. Adjacent windows usually share an anchor.

    Attributes:
        hash: Hash of each anchor.
        position: Start position of each anchor.
        first_window, n_windows: Start and count of the consecutive windows that selected each anchor.
    """

    hash: np.ndarray
    position: np.ndarray
    first_window: np.ndarray
    n_windows: np.ndarray

    @classmethod
    def of(
        cls,
        symbols: np.ndarray,
        offsets: np.ndarray,
        window_size: int,
        anchor_size: int,
    ) -> Self:
        """Select an anchor for every window contained in a single document. Documents start at ``offsets``."""
        valid_windows = np.zeros(len(symbols) + 1, np.int8)
        eligible_docs = np.flatnonzero(np.diff(offsets) >= window_size)
        valid_windows[offsets[eligible_docs]] += 1
        valid_windows[offsets[eligible_docs + 1] - window_size + 1] -= 1
        valid_windows = np.cumsum(valid_windows, dtype=np.int8).view(bool)

        chunks = [(np.empty(0, np.int64),) * 3]
        prev_position = -1
        for start in range(0, len(symbols) - window_size + 1, CHUNK_SIZE):
            hashes = hash_ngrams(
                symbols[start : start + CHUNK_SIZE + window_size - 1], anchor_size
            )
            min_positions = (
                _sliding_argmin(hashes, window_size - anchor_size + 1) + start
            )
            min_positions[~valid_windows[start : start + len(min_positions)]] = -1
            is_run_start = run_start_mask(min_positions)
            is_run_start[0], prev_position = (
                min_positions[0] != prev_position,
                min_positions[-1],
            )
            run_starts = np.flatnonzero(is_run_start)
            positions = min_positions[run_starts]
            chunks.append(
                (
                    hashes.view(np.int64)[np.maximum(positions - start, 0)],
                    positions,
                    run_starts + start,
                )
            )
        hashes, positions, run_starts = map(np.concatenate, zip(*chunks))
        return cls(
            hashes,
            positions,
            run_starts,
            np.diff(run_starts, append=len(symbols) - window_size + 1),
        )[positions >= 0]

    def __getitem__(self, rows: np.ndarray | slice) -> Self:
        return type(self)(
            self.hash[rows],
            self.position[rows],
            self.first_window[rows],
            self.n_windows[rows],
        )


def _sliding_argmin(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Return the index of the minimum hash in each sliding window, comparing the upper 32 bits after mixing."""
    keys = ((hashes * GOLDEN) & ~LOW_HALF) | np.arange(len(hashes), dtype=np.uint64)
    current_size = 1
    while current_size < window_size:
        step = min(current_size, window_size - current_size)
        keys = np.minimum(keys[:-step], keys[step:])
        current_size = current_size + step
    return (keys & LOW_HALF).view(np.int64)

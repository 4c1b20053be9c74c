"""Pairwise distance, correlation and overlap between the locales in a tile.

Sums over the values that two locales have in common are matrix products of zero-filled values and
0/1 masks. Subtracting these sums can cause catastrophic cancellation; affected pairs are recomputed directly.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from placekin.operators.tile import VALUES_PER_CHUNK, Tile
from placekin.options import EPSILON, ScoringOptions

# A difference smaller than this fraction of its operands has lost too much precision.
CANCELLATION_THRESHOLD = 1e-3


def _sum_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return left.swapaxes(-1, -2).astype(float, copy=False) @ right.astype(
        float, copy=False
    )


def _zero_fill_with_mask(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    present = ~np.isnan(values)
    return np.where(present, values, 0.0), present.astype(float)


def _iter_vector_pair_batches(
    mask: np.ndarray, left: np.ndarray, right: np.ndarray
) -> Iterator[tuple]:
    """Yield batches of indices where ``mask`` is true, with the corresponding left and right vectors."""
    flat_indices = np.flatnonzero(mask)
    batch_size = max(1, VALUES_PER_CHUNK // left.shape[1])
    for start in range(0, len(flat_indices), batch_size):
        label, i, j = np.unravel_index(
            flat_indices[start : start + batch_size], mask.shape
        )
        yield (label, i, j), left[label, :, i], right[label, :, j]


def count_common_values(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Count the rows where both values are present, for each column pair in two stacks of matrices."""
    return _sum_products(~np.isnan(left), ~np.isnan(right))


def euclidean(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute the Euclidean distance over common values for each column pair in two stacks of matrices."""
    (x, has_x), (y, has_y) = _zero_fill_with_mask(left), _zero_fill_with_mask(right)
    squared_norms = _sum_products(x * x, has_y) + _sum_products(has_x, y * y)
    squared_distances = squared_norms - 2 * _sum_products(x, y)
    for indices, a, b in _iter_vector_pair_batches(
        ~(squared_distances >= CANCELLATION_THRESHOLD * squared_norms), left, right
    ):
        squared_distances[indices] = np.nansum((a - b) ** 2, axis=1)
    return np.sqrt(squared_distances)


def _center_values(values: np.ndarray) -> np.ndarray:
    """Subtract the mean along axis 1, preserving NaNs. Constant vectors become exactly 0."""
    shifted = values - np.fmax.reduce(values, axis=1, keepdims=True)
    filled, present = _zero_fill_with_mask(shifted)
    return shifted - filled.sum(axis=1, keepdims=True) / np.maximum(
        present.sum(axis=1, keepdims=True), 1
    )


def _scatter_by_row(a: np.ndarray, b: np.ndarray) -> list[np.ndarray]:
    """Compute row-wise centered sums of squares and cross products over common values."""
    a, b = _center_values(np.where(np.isnan(b), np.nan, a)), _center_values(
        np.where(np.isnan(a), np.nan, b)
    )
    return [np.nansum(terms, axis=1) for terms in (a * a, b * b, a * b)]


def _pearson_by_row(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    aa, bb, ab = _scatter_by_row(a, b)
    has_variance = np.minimum(aa, bb) > EPSILON**2 * (
        (~np.isnan(a + b)).sum(axis=1) - 1
    )
    return ab / np.sqrt(np.where(has_variance, aa * bb, np.nan))


def pearson(left: np.ndarray, right: np.ndarray, min_count: int) -> np.ndarray:
    """Compute Pearson's r over common values for each column pair in two stacks of matrices.

    The result is 0 for pairs with fewer than ``min_count`` common values, otherwise NaN if either side is
    constant. This is the hot path of scoring, so the arrays are updated in place.
    """
    if left.shape[1] < min_count:
        return np.zeros((len(left), left.shape[2], right.shape[2]))
    (x, has_x), (y, has_y) = _zero_fill_with_mask(
        _center_values(left)
    ), _zero_fill_with_mask(_center_values(right))
    count = _sum_products(has_x, has_y)
    x_sum = _sum_products(x, has_y)
    y_sum = _sum_products(has_x, y)
    r = _sum_products(x, y)
    r *= count
    r -= x_sum * y_sum
    variance_floor = (2 * EPSILON * left.shape[1]) ** 2
    is_stable = np.ones(r.shape, dtype=bool)
    for total, factors in ((x_sum, (x * x, has_y)), (y_sum, (has_x, y * y))):
        scaled_variance = _sum_products(*factors)
        scaled_variance *= count
        total *= total
        scaled_variance -= total
        total *= CANCELLATION_THRESHOLD
        is_stable &= (scaled_variance > total) & (scaled_variance > variance_floor)
        r /= np.sqrt(
            np.maximum(scaled_variance, variance_floor, out=scaled_variance),
            out=scaled_variance,
        )
    below_min_count = count < min_count
    for indices, a, b in _iter_vector_pair_batches(
        ~(below_min_count | is_stable), left, right
    ):
        r[indices] = _pearson_by_row(a, b)
    r[below_min_count] = 0.0
    return np.clip(r, -1.0, 1.0, out=r)


class PairMoments(NamedTuple):
    """Means and centered sums of squares and cross products over the ``n`` common values of two columns."""

    n: np.ndarray
    x_mean: np.ndarray
    y_mean: np.ndarray
    xx: np.ndarray
    yy: np.ndarray
    xy: np.ndarray


def compute_co_moments(left: np.ndarray, right: np.ndarray) -> PairMoments:
    """Compute moments for each column pair of two matrices. Results can be merged across batches of rows."""
    (x, has_x), (y, has_y) = _zero_fill_with_mask(left), _zero_fill_with_mask(right)
    n = _sum_products(has_x, has_y)
    x_mean = _sum_products(x, has_y) / np.maximum(n, 1)
    y_mean = _sum_products(has_x, y) / np.maximum(n, 1)
    x_sum_sq = _sum_products(x * x, has_y)
    y_sum_sq = _sum_products(has_x, y * y)
    xx = x_sum_sq - n * x_mean**2
    yy = y_sum_sq - n * y_mean**2
    xy = _sum_products(x, y) - n * x_mean * y_mean
    is_unstable = (xx < CANCELLATION_THRESHOLD * x_sum_sq) | (
        yy < CANCELLATION_THRESHOLD * y_sum_sq
    )
    for (_, i, j), a, b in _iter_vector_pair_batches(
        is_unstable[None], left[None], right[None]
    ):
        xx[i, j], yy[i, j], xy[i, j] = _scatter_by_row(a, b)
    return PairMoments(n, x_mean, y_mean, xx, yy, xy)


@dataclass
class PairMeasures:
    """Lazily computed metric matrices for all pairs in a tile."""

    tile: Tile
    options: ScoringOptions

    @cached_property
    def _has_interval(self) -> tuple[np.ndarray, np.ndarray]:
        return self.tile.has_label("interval_id")

    @cached_property
    def _has_dimension(self) -> tuple[np.ndarray, np.ndarray]:
        return self.tile.has_label("dimension_id")

    def _labels_with_common_values(self, axis: str, min_count: int) -> np.ndarray:
        return sum(
            (count_common_values(a, b) >= min_count).sum(axis=0)
            for _, a, b in self.tile.stacks(axis)
        )

    @cached_property
    def n_intervals(self) -> np.ndarray:
        return _sum_products(*self._has_interval).astype(np.int64)

    @cached_property
    def n_dimensions(self) -> np.ndarray:
        return _sum_products(*self._has_dimension).astype(np.int64)

    @cached_property
    def n_cells(self) -> np.ndarray:
        return count_common_values(self.tile.left, self.tile.right).astype(np.int64)

    @cached_property
    def n_empty_intervals(self) -> np.ndarray:
        return self.n_intervals - self._labels_with_common_values("interval_id", 1)

    @cached_property
    def n_short_dimensions(self) -> np.ndarray:
        return self.n_dimensions - self._labels_with_common_values(
            "dimension_id", self.options.min_intervals
        )

    @cached_property
    def cell_share(self) -> np.ndarray:
        n_left, n_right = (
            (~np.isnan(side)).sum(axis=0) for side in (self.tile.left, self.tile.right)
        )
        return self.n_cells / (n_left[:, None] + n_right - self.n_cells)

    @cached_property
    def _n_compared_intervals(self) -> np.ndarray:
        return (
            self.n_intervals - self.n_empty_intervals
            if self.options.skip_empty_overlap
            else self.n_intervals
        )

    @cached_property
    def scored(self) -> np.ndarray:
        return (self._n_compared_intervals > 0) & (self.n_dimensions > 0)

    @cached_property
    def mean_distance(self) -> np.ndarray:
        total = sum(
            euclidean(a, b).sum(axis=0) for _, a, b in self.tile.stacks("interval_id")
        )
        return total / np.maximum(self._n_compared_intervals, 1)

    @cached_property
    def _distance_range(self) -> tuple[np.ndarray, np.ndarray]:
        min_distance = np.full(self.tile.shape, np.inf)
        max_distance = np.zeros(self.tile.shape)
        has_left, has_right = self._has_interval
        for labels, a, b in self.tile.stacks("interval_id"):
            distances = euclidean(a, b)
            overlap_mask = has_left[labels, :, None] & has_right[labels, None, :]
            min_distance = np.minimum(
                min_distance, np.where(overlap_mask, distances, np.inf).min(axis=0)
            )
            max_distance = np.maximum(max_distance, distances.max(axis=0))
        return min_distance, max_distance

    @property
    def min_distance(self) -> np.ndarray:
        return self._distance_range[0]

    @property
    def max_distance(self) -> np.ndarray:
        return self._distance_range[1]

    @cached_property
    def mean_correlation(self) -> np.ndarray:
        stacks = self.tile.stacks("dimension_id")
        total = sum(
            pearson(a, b, self.options.min_intervals).sum(axis=0) for _, a, b in stacks
        )
        return total / np.maximum(self.n_dimensions, 1)

    @cached_property
    def adjusted_correlation(self) -> np.ndarray:
        """Distance multiplier, from 0.5 for perfectly correlated locales to 1.5 for perfectly anticorrelated ones."""
        return 1 - self.mean_correlation / 2

    @cached_property
    def weighted_distance(self) -> np.ndarray:
        return self.adjusted_correlation * self.mean_distance

    def compared_intervals(self, left: np.ndarray, right: np.ndarray) -> pa.Array:
        """List the intervals used in the mean distance for each pair at the given indices."""
        if not self.options.skip_empty_overlap:
            return self._label_lists(
                "interval_id",
                self._has_interval[0][:, left] & self._has_interval[1][:, right],
            )
        overlap_mask = ~(
            np.isnan(self.tile.left)[:, left] | np.isnan(self.tile.right)[:, right]
        )
        return self._label_lists(
            "interval_id", self.tile.any_by_label("interval_id", overlap_mask)
        )

    def compared_dimensions(self, left: np.ndarray, right: np.ndarray) -> pa.Array:
        """List the dimensions used in the mean correlation for each pair at the given indices."""
        return self._label_lists(
            "dimension_id",
            self._has_dimension[0][:, left] & self._has_dimension[1][:, right],
        )

    def _label_lists(self, axis: str, mask: np.ndarray) -> pa.Array:
        offsets = np.concatenate([[0], mask.sum(axis=0).cumsum()])
        return pa.ListArray.from_arrays(
            offsets, self.tile.axes[axis].names.take(np.nonzero(mask.T)[1])
        )

"""Vantage-point trees over 64-bit fingerprints, for finding all pairs within a Hamming radius.

Each node partitions its points by distance to a vantage point. By the triangle inequality, the distances
of two points within ``radius`` of each other differ by at most ``radius``. The outer branch takes the
points beyond a boundary and the inner branch takes those up to ``radius`` past it, so every matching
pair is contained in at least one branch and no cross-branch comparisons are needed.
"""

from collections.abc import Iterator
from dataclasses import dataclass, field
from typing import NamedTuple, Self

import numpy as np

FINGERPRINT_BITS = 64
VANTAGE_TRIALS = 8
# Approximate cap on the number of a node's points used to evaluate candidate vantage points.
TRIAL_SAMPLE_SIZE = 1024
# A split must reduce the comparisons to at most this fraction to justify the overlap between its branches.
MAX_SPLIT_COST_RATIO = 0.92
LEAF_SIZE = 256


def hamming_distance(left: np.ndarray, right: np.ndarray | int) -> np.ndarray:
    """Count the bits that differ between signed 64-bit fingerprints."""
    return np.bitwise_count((left ^ right).view(np.uint64))


class Split(NamedTuple):
    """A vantage point and the distance threshold above which points go to the outer branch."""

    vantage: int
    boundary: int

    def branches(
        self, points: np.ndarray, radius: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Split the points into inner and outer branches that overlap by ``radius``."""
        distances = hamming_distance(points, self.vantage)
        return (
            points[distances <= self.boundary + radius],
            points[distances > self.boundary],
        )


def find_best_split(
    points: np.ndarray, radius: int, rng: np.random.Generator
) -> Split | None:
    """Sample vantage points and return the split needing the fewest comparisons, or None if all are too costly."""
    candidates = points[rng.integers(len(points), size=VANTAGE_TRIALS)]
    sample = points[:: max(1, len(points) // TRIAL_SAMPLE_SIZE)]
    bins = (
        hamming_distance(sample[None, :], candidates[:, None])
        + (FINGERPRINT_BITS + 1) * np.arange(VANTAGE_TRIALS)[:, None]
    )
    counts = np.bincount(
        bins.ravel(), minlength=VANTAGE_TRIALS * (FINGERPRINT_BITS + 1)
    ).reshape(VANTAGE_TRIALS, -1)
    cdf = counts.cumsum(axis=1) / len(sample)
    cost = cdf[:, radius:] ** 2 + (1 - cdf[:, : FINGERPRINT_BITS + 1 - radius]) ** 2
    trial, boundary = divmod(int(cost.argmin()), cost.shape[1])
    return (
        Split(int(candidates[trial]), boundary)
        if cost[trial, boundary] <= MAX_SPLIT_COST_RATIO
        else None
    )


@dataclass
class ShardTree:
    """The top levels of a vantage-point tree. Each leaf is a shard searched by a task.

    Attributes:
        radius: The search radius, which is also the overlap between neighbouring shards.
        splits: Maps each internal node to its split and the id of the first of its two children.
    """

    radius: int
    splits: dict[int, tuple[Split, int]] = field(default_factory=dict)

    @classmethod
    def fit(cls, sample: np.ndarray, radius: int, leaf_size: int) -> Self:
        """Build a tree targeting at most ``leaf_size`` sample points per leaf. Results are exact for any tree."""
        tree = cls(radius)
        rng = np.random.default_rng(0)
        stack = [(0, sample)]
        while stack:
            node, points = stack.pop()
            if len(points) > leaf_size and (
                split := find_best_split(points, radius, rng)
            ):
                first_child = 2 * len(tree.splits) + 1
                tree.splits[node] = split, first_child
                stack.extend(enumerate(split.branches(points, radius), first_child))
        return tree

    def route(self, points: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """Assign points to shards, yielding the id and points of each non-empty shard."""
        stack = [(0, points)]
        while stack:
            node, points = stack.pop()
            if len(points) and node in self.splits:
                split, first_child = self.splits[node]
                stack.extend(
                    enumerate(split.branches(points, self.radius), first_child)
                )
            elif len(points):
                yield node, points


def find_pairs_within_radius(
    points: np.ndarray, radius: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of pairs of distinct points within ``radius``. Pairs are repeated where branches overlap."""
    rng, stack = np.random.default_rng(0), [points]
    while stack:
        points = stack.pop()
        if len(points) > LEAF_SIZE and (split := find_best_split(points, radius, rng)):
            stack.extend(split.branches(points, radius))
            continue
        batch_size = max(1, LEAF_SIZE**2 // max(len(points), 1))
        for start in range(0, len(points), batch_size):
            remaining = points[start:]
            rows, columns = np.divmod(
                np.flatnonzero(
                    hamming_distance(remaining[:batch_size, None], remaining) <= radius
                ),
                len(remaining),
            )
            if (upper_triangle := rows < columns).any():
                yield remaining[rows[upper_triangle]], remaining[
                    columns[upper_triangle]
                ]

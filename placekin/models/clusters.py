"""K-means clustering of place profiles within each class.

Multiple initializations run in parallel on the tiled matrix. Each is seeded by k-means++ from all places
and refined with Lloyd's algorithm until the best initialization of every class has converged. Centroid
distances come from products with the cluster membership matrix, so no task has to hold a full centroid.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placekin.functions.numbers import rounded_sort_key
from placekin.joins import lookup_join
from placekin.models.features import (
    MEMBER_KEY,
    Arrays,
    ProfileMatrix,
    BlockAggregates,
    build_profile_entries,
    deterministic_uniform,
)
from placekin.options import EPSILON
from placekin.schema import CLASS_KEY
from placekin.scratch import materialize

CLUSTER_KEY = [*CLASS_KEY, "label"]
N_INIT = 32
# An initialization has converged when reassigning places would reduce its cost by less than this fraction.
MIN_COST_REDUCTION = 0.005


def _summarize_clusters(name: str, arrays: Arrays) -> BlockAggregates:
    """Compute the total weight and the squared norm of the weighted row sum for each column of ``vectors``."""
    return BlockAggregates(
        np.append(
            arrays["vectors"].sum(axis=0),
            (arrays["vectors"] * arrays["product"]).sum(axis=0),
        )
    )


def _squared_distances(arrays: Arrays, cluster_stats: BlockAggregates) -> np.ndarray:
    """Return the squared distance from each place to each centroid, or infinity for an empty cluster."""
    weights, squared_norms = np.split(cluster_stats.sums, 2)
    sizes = np.where(weights > 0, weights, np.nan)
    sq_distances = (
        arrays["norm"][:, None]
        + squared_norms / sizes**2
        - 2 * arrays["product"] / sizes
    )
    # Round to float32 so that Spark's summation order does not affect tie-breaking.
    return np.where(
        weights > 0, np.maximum(sq_distances, 0).astype(np.float32), np.inf
    ).astype(float)


@dataclass(frozen=True)
class _SeedingStep:
    """The k-means++ step after ``n_seeds`` seeds are chosen. ``groups`` holds the aggregates of the latest seeds."""

    n_seeds: int
    groups: dict[str, BlockAggregates]

    def assign(self, name: str, arrays: Arrays) -> Arrays:
        """Return the nearest seed and squared distance per place and initialization. Only seeds have distance 0."""
        if self.n_seeds == 0:
            shape = len(arrays["norm"]), N_INIT
            return {"labels": np.zeros(shape, int), "nearest": np.full(shape, np.inf)}
        clipped_distances = np.maximum(
            _squared_distances(arrays, self.groups[name]), EPSILON**2
        )
        sq_distances = np.where(arrays["vectors"] > 0, 0.0, clipped_distances)
        labels = np.where(
            sq_distances < arrays["nearest"], self.n_seeds - 1, arrays["labels"]
        )
        return {
            "labels": labels,
            "nearest": np.minimum(sq_distances, arrays["nearest"]),
        }

    def bid(self, name: str, arrays: Arrays) -> BlockAggregates:
        """Return the maximum sampling key for each initialization."""
        return BlockAggregates(maxima=self._bids(name, arrays).max(axis=0))

    def choose(
        self, max_keys: dict[str, BlockAggregates], name: str, arrays: Arrays
    ) -> Arrays:
        """Select the places with the maximum sampling key as the next seeds, or none if the class has no places left."""
        sampling_keys = self._bids(name, arrays)
        return self.assign(name, arrays) | {
            "vectors": 1.0 * (sampling_keys > (1 - EPSILON) * max_keys[name].maxima)
        }

    def _bids(self, name: str, arrays: Arrays) -> np.ndarray:
        """Draw sampling keys whose probability of being the maximum is proportional to weight times squared distance."""
        sq_distances = self.assign(name, arrays)["nearest"] if self.n_seeds else 1.0
        return (
            arrays["weight"][:, None]
            * sq_distances
            / -np.log(deterministic_uniform(arrays, N_INIT, self.n_seeds))
        )


@dataclass(frozen=True)
class _LloydStep:
    """One iteration of Lloyd's algorithm. ``groups`` holds the cluster aggregates for the current labels."""

    count: int
    groups: dict[str, BlockAggregates]

    def judge(self, name: str, arrays: Arrays) -> BlockAggregates:
        """Compute each initialization's cost before and after reassignment, and each cluster's best member score."""
        assigned_distances, distances, scores = self._options(name, arrays)
        costs = arrays["weight"] @ np.hstack(
            [assigned_distances, distances.min(axis=2)]
        )
        return BlockAggregates(costs, scores.max(axis=0).ravel())

    def assign(
        self, metrics: dict[str, BlockAggregates], name: str, arrays: Arrays
    ) -> Arrays:
        """Assign places to their nearest centroid. Each cluster keeps its best-scoring member to stay non-empty."""
        _, distances, scores = self._options(name, arrays)
        is_pinned = np.isfinite(scores) & (
            scores == metrics[name].maxima.reshape(N_INIT, -1)
        )
        return {
            "labels": np.where(
                is_pinned.any(axis=2), arrays["labels"], distances.argmin(axis=2)
            )
        }

    def _options(
        self, name: str, arrays: Arrays
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        distances = _squared_distances(arrays, self.groups[name]).reshape(
            -1, N_INIT, self.count
        )
        is_member = arrays["labels"][:, :, None] == np.arange(self.count)
        assigned_distances = distances[is_member].reshape(-1, N_INIT)
        return (
            assigned_distances,
            distances,
            np.where(
                is_member,
                (distances.min(axis=2) - assigned_distances)[:, :, None],
                -np.inf,
            ),
        )


def _with_memberships(
    assign: Callable[[str, Arrays], Arrays], count: int, name: str, arrays: Arrays
) -> Arrays:
    labels = assign(name, arrays)["labels"]
    is_member = (labels[:, :, None] == np.arange(count)).reshape(len(labels), -1)
    return {
        "labels": labels,
        "vectors": is_member * arrays["weight"][:, None].astype(float),
    }


def _select_best_init(verdict: BlockAggregates) -> int:
    return int(verdict.sums[:N_INIT].astype(np.float32).argmin())


def _has_converged(verdict: BlockAggregates) -> bool:
    cost, next_cost = verdict.sums.reshape(2, N_INIT)[:, _select_best_init(verdict)]
    return next_cost >= (1 - MIN_COST_REDUCTION) * cost - EPSILON


def _fit_cluster_labels(
    matrix: ProfileMatrix, count: int, max_iterations: int
) -> DataFrame:
    seeding = _SeedingStep(0, {})
    while seeding.n_seeds < count:
        matrix = matrix.multiply(partial(seeding.choose, matrix.summarise(seeding.bid)))
        seeding = _SeedingStep(
            seeding.n_seeds + 1, matrix.summarise(_summarize_clusters)
        )
        if not any(seed_stats.sums.any() for seed_stats in seeding.groups.values()):
            break

    assign = seeding.assign
    for _ in range(max_iterations):
        matrix = matrix.multiply(partial(_with_memberships, assign, count))
        lloyd = _LloydStep(count, matrix.summarise(_summarize_clusters))
        metrics = matrix.summarise(lloyd.judge)
        if all(map(_has_converged, metrics.values())):
            break
        assign = partial(lloyd.assign, metrics)
    else:
        raise RuntimeError(
            f"the clusters of a class still moved after {max_iterations} iterations"
        )

    def get_best_labels(name: str, arrays: Arrays) -> dict:
        return {
            "example": arrays["locale"].tolist(),
            "label": arrays["labels"][:, _select_best_init(metrics[name])],
        }

    return matrix.per_place(get_best_labels, "example string, label long")


def _with_centre_distances(entries: DataFrame, assignments: DataFrame) -> DataFrame:
    """Assign cluster IDs and compute centroid distances element-wise, which stays accurate near a centroid."""
    sizes = assignments.groupBy(CLUSTER_KEY).agg(
        F.count("*").alias("size"), F.min("locale").alias("cluster_id")
    )
    labelled = lookup_join(
        entries, lookup_join(assignments, sizes, CLUSTER_KEY), MEMBER_KEY
    )
    means = labelled.groupBy(*CLUSTER_KEY, "feature").agg(
        (F.sum("value") / F.min("size")).alias("mean")
    )
    mean = F.col("mean")
    is_nonzero = F.abs("mean") > EPSILON**1.5
    centroid_stats = means.groupBy(CLUSTER_KEY).agg(
        F.sum(mean**2).alias("length"), F.count_if(is_nonzero).alias("support")
    )
    observed_stats = (
        lookup_join(labelled, means, [*CLUSTER_KEY, "feature"])
        .groupBy("locale", *CLUSTER_KEY, "cluster_id")
        .agg(
            F.sum((F.col("value") - mean) ** 2).alias("squared"),
            F.sum(mean**2).alias("met_length"),
            F.count_if(is_nonzero).alias("met_support"),
        )
    )
    # Missing features count as 0, so each adds the square of the centroid's value to the squared distance.
    missing_sq_distance = F.when(
        F.col("met_support") < F.col("support"), F.col("length") - F.col("met_length")
    )
    distance = F.sqrt(
        F.col("squared") + F.greatest(missing_sq_distance, F.lit(0.0))
    ).alias("centre_distance")
    return lookup_join(observed_stats, centroid_stats, CLUSTER_KEY).select(
        "locale", "locale_class", "cluster_id", distance
    )


def cluster_places(
    profiles: DataFrame, count: int = 5, max_iterations: int = 300
) -> DataFrame:
    """Split each class into ``count`` clusters, capped at its number of distinct profiles.

    ``cluster_id`` is the cluster's smallest locale code, and ``centre_distance`` is a place's distance to the centroid.

    Raises:
        RuntimeError: If any class has not converged after ``max_iterations``.
    """
    entries = build_profile_entries(profiles)
    profile_key = [*CLASS_KEY, "fingerprint"]
    fingerprint = F.bit_xor(
        F.when(
            rounded_sort_key("value") != 0,
            F.xxhash64("feature", rounded_sort_key("value")),
        ).otherwise(0)
    )
    places = entries.groupBy(MEMBER_KEY).agg(fingerprint.alias("fingerprint"))
    profile_counts = places.groupBy(profile_key).agg(
        F.min("locale").alias("example"), F.count("*").alias("weight")
    )
    places = materialize(lookup_join(places, profile_counts, profile_key), "places")

    deduplicated = lookup_join(
        entries, places.filter(F.col("locale") == F.col("example")), MEMBER_KEY, "inner"
    )
    labels = _fit_cluster_labels(
        ProfileMatrix.of(materialize(deduplicated, "features")), count, max_iterations
    )
    assignments = materialize(
        lookup_join(places, labels, [*CLASS_KEY, "example"]).select(
            "locale", *CLUSTER_KEY
        ),
        "clusters",
    )
    return _with_centre_distances(entries, assignments)

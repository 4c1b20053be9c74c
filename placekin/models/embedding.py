"""2D embedding of the places in each class, using the first two principal components of their profiles.

The components are computed by subspace iteration on the tiled matrix. Centring is applied to the vectors
rather than the matrix to keep the matrix sparse.
"""

from typing import NamedTuple, Self

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placekin.joins import lookup_join
from placekin.models.features import (
    Arrays,
    IterationResult,
    ProfileMatrix,
    build_profile_entries,
    deterministic_uniform,
)
from placekin.options import EPSILON
from placekin.schema import CLASS_KEY
from placekin.scratch import drop_materialized

AXES = ("x", "y")
# Oversampling the subspace makes the first two components converge much faster.
SUBSPACE_DIM = 64
# Convergence threshold for an axis's residual, relative to the variance along the first axis.
TOLERANCE = 1e-8


def _whitening_matrix(scatter: np.ndarray) -> np.ndarray:
    """Return the transform that orthonormalizes vectors with this scatter matrix and zeroes linearly dependent ones."""
    norms = np.sqrt(np.maximum(np.diag(scatter), 0))
    scale = 1 / np.where(norms > 1e-12 * norms.max(), norms, np.inf)
    eigenvalues, eigenvectors = np.linalg.eigh(scatter * np.outer(scale, scale))
    return (
        scale[:, None]
        * eigenvectors
        / np.sqrt(np.where(eigenvalues > 1e-13, eigenvalues, np.inf))
    )


class _RitzEstimate(NamedTuple):
    """Rayleigh-Ritz estimate of one class's principal axes within the current subspace.

    Attributes:
        mean, product_mean: Column means used to centre the vectors and their products.
        axes, variances: The axes as linear combinations of the vectors, and their variances in descending order.
        next_basis: Coefficients that combine the products into an orthonormal basis.
    """

    mean: np.ndarray
    product_mean: np.ndarray
    axes: np.ndarray
    variances: np.ndarray
    next_basis: np.ndarray

    @classmethod
    def of(cls, moments: np.ndarray) -> Self:
        means = moments[0, 1:] / moments[0, 0]
        scatter = moments[1:, 1:] - moments[0, 0] * np.outer(means, means)
        # A direction with near-zero variance after centring is constant across places.
        has_variance = np.diag(scatter) > 1e-12 * np.diag(moments)[1:]
        (vector_scatter, cross_scatter), (_, product_scatter) = (
            np.hsplit(half, 2)
            for half in np.vsplit(scatter * np.outer(has_variance, has_variance), 2)
        )
        basis = _whitening_matrix(vector_scatter)
        variances, eigenvectors = np.linalg.eigh(
            basis.T @ (cross_scatter + cross_scatter.T) @ basis / 2
        )
        axes = basis @ eigenvectors[:, ::-1]
        next_basis = axes @ _whitening_matrix(axes.T @ product_scatter @ axes)
        return cls(*np.split(means, 2), axes, variances[::-1], next_basis)

    @classmethod
    def among(cls, arrays: Arrays) -> Self:
        return cls(*(arrays[name] for name in cls._fields))


def _check_convergence(sums: np.ndarray) -> IterationResult:
    """Return the next estimate and whether the first two axes of the previous estimate have converged."""
    residual = np.sqrt(sums[0])
    estimate = _RitzEstimate.of(sums[1:].reshape(2 * SUBSPACE_DIM + 1, -1))
    return (
        estimate._asdict(),
        residual <= TOLERANCE * (estimate.variances[0] + EPSILON) + EPSILON**1.5,
    )


def _init_subspace(name: str, arrays: Arrays) -> Arrays:
    return {
        "vectors": deterministic_uniform(arrays, SUBSPACE_DIM) - 0.5,
        "residual": np.array([np.inf]),
    }


def _iterate_subspace(name: str, arrays: Arrays) -> Arrays:
    estimate = _RitzEstimate.among(arrays)
    top_axes = slice(len(AXES))
    vectors = arrays["vectors"] - estimate.mean
    products = arrays["product"] - estimate.product_mean
    residual = (
        products @ estimate.axes[:, top_axes]
        - vectors @ estimate.axes[:, top_axes] * estimate.variances[top_axes]
    )
    return {"vectors": products @ estimate.next_basis, "residual": residual}


def _compute_moments(arrays: Arrays) -> np.ndarray:
    columns = np.column_stack(
        [np.ones(len(arrays["vectors"])), arrays["vectors"], arrays["product"]]
    )
    return np.append((arrays["residual"] ** 2).sum(), columns.T @ columns)


def _compute_coordinates(name: str, arrays: Arrays) -> dict:
    estimate = _RitzEstimate.among(arrays)
    columns = {"locale": arrays["locale"].tolist()}
    for axis, coefficients, variance in zip(AXES, estimate.axes.T, estimate.variances):
        variance = variance if variance >= EPSILON else 0.0
        columns[axis] = (arrays["vectors"] - estimate.mean) @ coefficients * np.sqrt(
            variance
        ) + 0.0
        columns[f"{axis}_variance"] = np.full(len(columns[axis]), variance)
    return columns


def _compute_total_variance(entries: DataFrame) -> DataFrame:
    """Compute each class's total sum of squared distances from its places to their mean."""
    sizes = entries.groupBy(CLASS_KEY).agg(F.count_distinct("locale").alias("size"))
    feature_stats = entries.groupBy(*CLASS_KEY, "feature").agg(
        F.count("*").alias("filled"),
        F.avg("value").alias("mean"),
        F.var_pop("value").alias("variance"),
    )
    implicit_zero_correction = F.col("mean") ** 2 * (
        1 - F.col("filled") / F.col("size")
    )
    sum_of_squares = F.sum(
        F.col("filled") * (F.col("variance") + implicit_zero_correction)
    )
    return (
        lookup_join(feature_stats, sizes, CLASS_KEY)
        .groupBy(CLASS_KEY)
        .agg(sum_of_squares.alias("total"))
    )


def embed_places(profiles: DataFrame, max_iterations: int = 1_000) -> DataFrame:
    """Return each place's ``x`` and ``y`` on its class's principal axes, and each axis's explained variance ratio.

    Raises:
        RuntimeError: If the axes of any class have not converged after ``max_iterations``.
    """
    entries = build_profile_entries(profiles)
    matrix = ProfileMatrix.of(entries.withColumn("weight", F.lit(1)))
    estimates = None
    for _ in range(max_iterations):
        matrix = matrix.multiply(
            _init_subspace if estimates is None else _iterate_subspace, estimates
        )
        if estimates is not None:
            drop_materialized(estimates)
        estimates = matrix.pool(_compute_moments, _check_convergence)
        if estimates.filter(~F.col("settled")).isEmpty():
            break
    else:
        raise RuntimeError(
            f"the principal axes of a class still moved after {max_iterations} iterations"
        )

    schema = "locale string, x double, x_variance double, y double, y_variance double"
    coordinates = lookup_join(
        matrix.per_place(_compute_coordinates, schema, estimates),
        _compute_total_variance(entries),
        CLASS_KEY,
    )
    variance_ratios = (
        F.coalesce(F.try_divide(f"{axis}_variance", "total"), F.lit(0.0)).alias(
            f"{axis}_share"
        )
        for axis in AXES
    )
    return coordinates.select("locale", "locale_class", *AXES, *variance_ratios)

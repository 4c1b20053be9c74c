"""Test the vectorized distance and correlation measures against exact rational arithmetic."""

import math
from fractions import Fraction

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays

from placekin.operators.measures import compute_co_moments, euclidean, pearson
from tests.comparing import is_close

# Missing values, typical z-scores, and large or nearly equal values that cause catastrophic cancellation in sums of squares.
VALUES = st.one_of(
    st.sampled_from(
        [
            math.nan,
            0.0,
            2**-0.5,
            2**-0.5 + 1e-16,
            1.5,
            1.5 + 1e-7,
            8206500.1,
            8206500.2,
            -1e12,
        ]
    ),
    st.integers(-3000, 3000).map(lambda n: n / 1000),
)
STACKS = arrays(float, (2, 8, 4), elements=VALUES)


def exact_pairs(stack):
    for matrix_index, i, j in np.ndindex(len(stack), stack.shape[2], stack.shape[2]):
        pairs = zip(stack[matrix_index, :, i], stack[matrix_index, :, j])
        yield (matrix_index, i, j), [
            (Fraction(x), Fraction(y)) for x, y in pairs if not math.isnan(x + y)
        ]


def exact_scatter(pairs):
    x, y = (
        [value - sum(vector) / len(vector) for value in vector]
        for vector in zip(*pairs)
    )
    return [
        sum(a * b for a, b in zip(*vectors)) for vectors in ((x, x), (y, y), (x, y))
    ]


def exact_correlation(pairs):
    if len(pairs) < 5:
        return 0.0
    xx, yy, xy = exact_scatter(pairs)
    return (
        math.nan if min(xx, yy) / (len(pairs) - 1) <= 1e-18 else xy / math.sqrt(xx * yy)
    )


@given(STACKS)
@settings(deadline=None, database=None, derandomize=True, max_examples=300)
def test_euclidean_matches_exact_arithmetic(stack):
    distances = euclidean(stack, stack)
    for index, pairs in exact_pairs(stack):
        assert is_close(
            distances[index], math.sqrt(sum((x - y) ** 2 for x, y in pairs)), 1e-11
        )


@given(STACKS)
@settings(deadline=None, database=None, derandomize=True, max_examples=300)
def test_pearson_matches_exact_arithmetic(stack):
    correlations = pearson(stack, stack, min_count=5)
    for index, pairs in exact_pairs(stack):
        assert is_close(correlations[index], exact_correlation(pairs), 1e-11)
    assert not (np.abs(correlations) > 1).any()


@given(STACKS)
@settings(deadline=None, database=None, derandomize=True, max_examples=300)
def test_co_moments_match_exact_arithmetic(stack):
    moments = compute_co_moments(stack[0], stack[0])
    for (_, i, j), pairs in exact_pairs(stack[:1]):
        assert moments.n[i, j] == len(pairs)
        if pairs:
            xx, yy, xy = map(float, exact_scatter(pairs))
            assert [moments.xx[i, j], moments.yy[i, j]] == pytest.approx(
                [xx, yy], rel=1e-11, abs=0
            )
            assert moments.xy[i, j] == pytest.approx(
                xy, rel=0, abs=1e-11 * math.sqrt(xx * yy)
            )

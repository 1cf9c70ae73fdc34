"""Tests that per-task nearest-neighbour search stays exact when single precision cannot distinguish candidates."""

import numpy as np
import pytest

from doorpulse.operators.detectors.search import Searcher
from tests import brute_force

RNG = np.random.default_rng(0)
POINT_CLOUD = RNG.normal(size=(700, 6))

REFERENCE_VECTOR_CASES = {
    "a cloud": POINT_CLOUD,
    "fewer than k": POINT_CLOUD[:4],
    "a single row": POINT_CLOUD[:1],
    "one more than the strips": POINT_CLOUD[:257],
    "far from the origin": POINT_CLOUD + 1e9,
    "near copies beside a far row": np.vstack(
        [1e-7 * POINT_CLOUD, np.full((1, 6), 50.0)]
    ),
    "too small for single precision": 1e-30 * POINT_CLOUD,
    "too large for single precision": 1e30 * POINT_CLOUD,
    "ties on a grid": RNG.integers(3, size=(700, 6)).astype(float),
    "all equal": np.ones((300, 6)),
}


@pytest.mark.parametrize("name", REFERENCE_VECTOR_CASES)
def test_search_matches_brute_force(name):
    ref_vectors = REFERENCE_VECTOR_CASES[name]
    queries = np.vstack(
        [ref_vectors[:600], 3 * ref_vectors[:20], 1e6 * ref_vectors[:5]]
    )
    distances = brute_force.distances(queries, ref_vectors)
    expected = np.argsort(distances, axis=1, kind="stable")[:, :9]

    actual = Searcher(ref_vectors, 9).search(queries)
    np.testing.assert_array_equal(actual.positions.reshape(expected.shape), expected)
    np.testing.assert_allclose(
        actual.distances,
        np.take_along_axis(distances, expected, axis=1).ravel(),
        rtol=1e-12,
    )


@pytest.mark.parametrize("radius", [0.0, 1.0, 2.0])
def test_radius_search_includes_boundary_points(radius):
    ref_vectors = REFERENCE_VECTOR_CASES["ties on a grid"]
    queries = np.vstack([ref_vectors[:50], ref_vectors[:200] + 100])
    distances = brute_force.distances(queries, ref_vectors)
    expected = [
        [i for i in np.argsort(row, kind="stable")[:9] if row[i] <= radius]
        for row in distances
    ]

    actual = Searcher(ref_vectors, 9).search(queries, np.full(len(queries), radius))
    assert [
        indices.tolist()
        for indices in np.split(actual.positions, np.cumsum(actual.counts)[:-1])
    ] == expected

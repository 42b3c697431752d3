"""Test that grid-based bin lookup matches a binary search over the cut points."""

import numpy as np
import pytest

from courtline.ml.trees import make_bin_lookup


@pytest.mark.parametrize(
    "cuts",
    [
        [],
        [2.0],
        [0.0, 5e-324],
        [-np.inf, 0.0, 1.0],
        [0.1, 0.2, 1e300],
        np.linspace(-3, 3, 63) ** 3,
    ],
)
def test_bin_lookup_matches_searchsorted(cuts):
    cuts = np.array(cuts, float)
    adjacent_values = [np.nextafter(cuts, direction) for direction in (-np.inf, np.inf)]
    random_values = np.random.default_rng(1).normal(scale=10, size=5000)
    values = np.concatenate(
        [cuts, *adjacent_values, random_values, [np.nan, np.inf, -np.inf, -0.0]]
    )
    np.testing.assert_array_equal(
        make_bin_lookup(cuts)(values), np.searchsorted(cuts, values)
    )

"""Tests for feature binning in tree models."""

from unittest.mock import patch

import numpy as np

from fairday.models import tree_statistics


def test_bin_inputs_matches_searchsorted_without_calling_it():
    inputs = np.tile(
        [-np.inf, -1.0, 0.0, 0.5, 1.0, 126.0, 300.0, np.inf, np.nan], (3, 1)
    )
    bin_edges = [[], [0.0, 1.0], list(range(127))]
    expected = [
        np.searchsorted(edges, values).tolist()
        for edges, values in zip(bin_edges, inputs, strict=True)
    ]
    with patch.object(np, "searchsorted", side_effect=AssertionError):
        assert tree_statistics.bin_inputs(inputs, bin_edges).tolist() == expected

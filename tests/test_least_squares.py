"""Tests for spline regression on large tables."""

from datetime import date
from unittest.mock import patch

import pytest
from pyspark.sql import functions as F
from rows import make_daily_series

from fairday.models import spline_fits, splines


def test_fit_ridge_expands_basis_in_batches_and_uses_all_rows(make):
    days = make(
        "daily_weather",
        make_daily_series("Ashby", date(2015, 1, 1), [10] * 2499 + [20]),
    ).coalesce(1)
    expand_basis = splines.design()

    def expand_with_batch_limit(inputs):
        if inputs.shape[1] > 1000:
            raise MemoryError
        return expand_basis(inputs)

    with patch.object(splines, "design", return_value=expand_with_batch_limit):
        (coefficients,) = spline_fits.weights_and_intercepts(
            spline_fits.fit_ridge(days, 2 * F.col("temperature"), 1e-6)
        )
    prediction_range = (
        splines.with_spline_values(days, {"answer": coefficients})
        .agg(F.min("answer"), F.max("answer"))
        .first()
    )
    assert tuple(prediction_range) == pytest.approx((20, 40), abs=1e-3)

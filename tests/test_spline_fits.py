"""Tests for the number of passes the spline classifier makes over a large table."""

from unittest.mock import patch

from fairday.config import CATEGORIES
from fairday.models import classifier, spline_fits


def test_fit_softmax_converges_within_two_full_passes(training_days):
    with patch.object(
        spline_fits, "array_sum", wraps=spline_fits.array_sum
    ) as array_sum_spy:
        spline_fits.fit_softmax(
            training_days, classifier._target_column(), len(CATEGORIES)
        )
    assert 1 <= array_sum_spy.call_count <= 2
    assert array_sum_spy.call_args.args[0].count() == training_days.count()

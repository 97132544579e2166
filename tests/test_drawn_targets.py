"""Tests for the synthetic targets that training generates for unlabelled data."""

from datetime import date
from unittest.mock import patch

from rows import make_daily_series

from fairday.jobs import training
from fairday.models import learning
from fairday.operators import labels


def test_large_table_targets_are_generated_once_and_materialized(make):
    source_df = make(
        "daily_weather", make_daily_series("Ashby", date(2020, 1, 1), range(30))
    )
    unlabelled_df = source_df.drop("label", "comfort_score")
    with patch.object(learning, "LARGE_ROWS", 0):
        labelled_df = training._ensure_labels(unlabelled_df)
        assert (
            labelled_df.inputFiles() and training._ensure_labels(source_df) is source_df
        )
    assert sorted(labelled_df.collect()) == sorted(
        labels.with_targets(unlabelled_df).collect()
    )

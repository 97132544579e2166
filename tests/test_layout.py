"""Tests for which files a large table is read from during model training."""

from unittest.mock import patch

from fairday.config import DAY_KEY
from fairday.models import learning
from fairday.session import stored


def test_large_table_with_enough_partitions_is_not_copied(spark, training_days):
    repartitioned_df = training_days.repartition(
        spark.sparkContext.defaultParallelism, *DAY_KEY
    )
    with stored(repartitioned_df) as days, patch.object(learning, "LARGE_ROWS", 0):
        train_df = learning.prepare_training_data(days)
        assert sorted(train_df.inputFiles()) == sorted(days.inputFiles())
        assert train_df.select("part").distinct().count() == learning.NUM_PARTS

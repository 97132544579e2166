"""Tests for the cost of fitting the serving models on a large table."""

from unittest.mock import patch

import numpy as np
import pytest
from pyspark import cloudpickle
from pyspark.sql import functions as F

from fairday.models import k_means, spline_fits, splines


@pytest.fixture(scope="module")
def random_days(spark):
    """Synthetic data with rain values on the spline knots, out-of-range temperatures and constant wind speed."""
    return spark.range(20_000, numPartitions=2).selectExpr(
        "round(rand(1) * 60 - 15, 1) AS temperature",
        "id % 11 * 10 AS rain_probability",
        "3.3D AS wind_speed",
        "int(rand(2) * 100) AS humidity",
        "rand(3) * 100 AS comfort_score",
    )


def test_fit_ridge_computes_full_gram_matrix_from_region_aggregates(random_days):
    target = F.col("comfort_score")
    with patch.object(
        spline_fits, "array_sum", wraps=spline_fits.array_sum
    ) as array_sum_spy:
        spline_fits.fit_ridge(random_days, target, 1e-6)
    assert array_sum_spy.call_args.args[0].count() < 5000
    *inputs, scores = (
        splines.select_inputs_and_target(random_days, target).toPandas().to_numpy().T
    )
    columns = np.vstack([splines.design()(np.array(inputs)), scores])
    assert np.allclose(
        spline_fits.array_sum(*array_sum_spy.call_args.args),
        columns @ columns.T,
        rtol=1e-10,
    )


def test_fit_ridge_task_deserializes_without_importing_package(random_days):
    with patch.object(
        spline_fits, "array_sum", wraps=spline_fits.array_sum
    ) as array_sum_spy:
        spline_fits.fit_ridge(random_days, F.col("comfort_score"), 1e-6)
    pickled_task = cloudpickle.dumps(array_sum_spy.call_args.args[1])
    with patch.dict(
        "sys.modules",
        dict.fromkeys(["fairday", splines.__name__, spline_fits.__name__]),
    ):
        assert callable(cloudpickle.loads(pickled_task))


def test_cell_aggregation_uses_at_most_one_task_per_core_despite_more_shuffle_partitions(
    spark,
):
    session = spark.newSession()
    num_cores = spark.sparkContext.defaultParallelism
    session.conf.set("spark.sql.shuffle.partitions", 4 * num_cores)
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    points_df = session.range(20_000, numPartitions=2).selectExpr(
        "randn(1) AS x", "randn(2) AS y"
    )
    with k_means.cells_of(points_df) as cells:
        num_blocks, num_rows = cells.combine(lambda block: [1, block[0].sum()])
    assert num_blocks <= num_cores and num_rows == 20_000

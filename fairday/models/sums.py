"""Aggregate a fixed-size array of statistics over all rows of a DataFrame."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def as_one_array(rows: DataFrame) -> DataFrame:
    """Pack numeric columns into one array column, which transfers to Python much faster than separate columns."""
    names = [f"_{i}" for i in range(len(rows.columns))]
    return rows.toDF(*names).selectExpr(
        f"array({', '.join(f'double({name})' for name in names)}) AS numbers"
    )


def array_sum(
    rows: DataFrame, statistics: Callable[[np.ndarray], np.ndarray]
) -> np.ndarray:
    """Sum ``statistics(matrix)`` over the batches of a numeric DataFrame.

    Each partition emits one partial sum and Spark aggregates them, so only the total is collected to the driver.
    """
    zero = statistics(np.empty((0, len(rows.columns))))

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matrices = (
            np.asarray(batch[0].flatten()).reshape(len(batch), -1)
            for batch in filter(len, batches)
        )
        total = sum(map(statistics, matrices), zero)
        yield pa.record_batch(
            {"position": np.arange(total.size), "value": total.ravel().astype(float)}
        )

    totals = sum_by_position(
        as_one_array(rows).mapInArrow(sum_partition, "position bigint, value double")
    )
    return totals.reshape(zero.shape) if totals.size else zero


def sum_by_position(partials_df: DataFrame) -> np.ndarray:
    """Sum ``value`` by ``position`` and collect the totals as a flat array in position order."""
    totals_df = partials_df.groupBy("position").agg(F.sum("value").alias("value"))
    return totals_df.toArrow().sort_by("position")["value"].to_numpy()

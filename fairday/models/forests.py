"""Random forests on the four weather measures, for large tables.

A forest only sees binned features, so rows with the same four bins are indistinguishable. Spark aggregates the
rows into the cells of that grid, and MLlib trains the trees on the weighted cells. Predictions are precomputed
once per cell, and rows are scored with a join. The grid size is bounded by the bin count, regardless of the data.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.ml import Estimator, Model
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fairday.config import MEASURES
from fairday.functions.numeric import sum_columns
from fairday.models import trees
from fairday.models.learning import (
    FOREST_BINS,
    to_feature_vector,
    subforest_id,
    subforest_settings,
)
from fairday.models.store import Member
from fairday.operators.reshape import (
    with_pushdown_barrier,
    summarise,
    with_expensive_columns,
)
from fairday.session import run_concurrently, store
from fairday.sources.files import Folder

# Trees bootstrap training instances. With fewer cells than this, each cell's weight is split over several instances.
_MIN_CASES = 20_000
_CASES_PER_TASK = 100_000
_MAX_CONCURRENT_SUBFORESTS = 5


@dataclass(frozen=True)
class GridForest(Member):
    """A forest as a lookup table: bin edges per measure, and the prediction or class probabilities per grid cell."""

    borders: Sequence[Sequence[float]]
    answers: DataFrame

    def transform(self, rows: DataFrame) -> DataFrame:
        joined_df = with_expensive_columns(rows, _cell=_cell(self.borders)).join(
            F.broadcast(self.answers), "_cell"
        )
        output_columns = self.answers.columns[1:]
        if len(output_columns) == 1:
            return joined_df.select(
                *rows.columns, F.col(output_columns[0]).alias("prediction")
            )
        return joined_df.select(
            *rows.columns,
            array_to_vector(F.array(*output_columns)).alias("probability"),
        )

    def save(self, folder: Folder) -> None:
        self.answers.write.parquet(f"{folder.path}/answers")
        folder.write_json("borders.json", self.borders)

    @classmethod
    def load(cls, folder: Folder) -> "GridForest":
        return cls(
            folder.read_json("borders.json"),
            folder.spark.read.parquet(f"{folder.path}/answers"),
        )


def _strides(bin_edges: Sequence[Sequence[float]]) -> list[int]:
    """Return each measure's stride in the flattened cell index, followed by the total number of cells."""
    return np.cumprod([1, *(len(edges) + 1 for edges in bin_edges)]).tolist()


def _cell(bin_edges: Sequence[Sequence[float]]) -> Column:
    def binary_search_sql(
        measure: str, edges: Sequence[float], stride: int, first_bin: int = 0
    ) -> str:
        if not edges:
            return str(first_bin * stride)
        middle = len(edges) // 2
        left_sql = binary_search_sql(measure, edges[:middle], stride, first_bin)
        right_sql = binary_search_sql(
            measure, edges[middle + 1 :], stride, first_bin + middle + 1
        )
        return f"if({measure} <= {edges[middle]!r}D, {left_sql}, {right_sql})"

    return F.expr(
        " + ".join(map(binary_search_sql, MEASURES, bin_edges, _strides(bin_edges)))
    )


def _binned_features(bin_edges: Sequence[Sequence[float]]) -> Column:
    strides = _strides(bin_edges)
    bins = (
        F.expr(f"double(_cell % {outer} div {inner})")
        for inner, outer in zip(strides, strides[1:])
    )
    return to_feature_vector(F.array(*bins), len(MEASURES))


def grow(
    kind: type[Estimator], rows: DataFrame, size: int, depth: int, **more: object
) -> list[GridForest]:
    """Fit ``size`` trees to the ``target`` of prepared training rows, split into subforests as for small tables."""
    spark = rows.sparkSession
    target_metadata = rows.schema["target"].metadata
    num_classes = target_metadata.get("ml_attr", {}).get("num_vals")
    bin_edges = trees.compute_bin_edges(rows, rows.count(), MEASURES, FOREST_BINS)
    binned_df = with_expensive_columns(
        rows.select(*MEASURES, "target", subforest_id(size).alias("grove")),
        _cell=_cell(bin_edges),
    )
    group_keys = [
        "grove",
        "_cell",
        *([F.col("target").alias("class")] if num_classes else []),
    ]
    cells_df = store(
        summarise(binned_df, group_keys, days=F.count("*"), target=F.avg("target"))
    )
    subforests = sorted(
        summarise(cells_df, ["grove"], cells=F.count("*"), days=F.sum("days")).collect()
    )

    def fit_subforest(
        index: int, cell_count: int, row_count: int, tree_count: int
    ) -> Model:
        num_copies = F.least("days", F.lit(math.ceil(_MIN_CASES / cell_count))).cast(
            "int"
        )
        subset_df = cells_df.filter(F.col("grove") == index).repartition(
            math.ceil(cell_count / _CASES_PER_TASK), "_cell"
        )
        train_df = subset_df.sortWithinPartitions("_cell", "target").select(
            _binned_features(bin_edges),
            F.col("target").alias("target", metadata=target_metadata),
            F.explode(F.array_repeat(F.col("days") / num_copies, num_copies)).alias(
                "days"
            ),
        )
        settings = subforest_settings(index, depth) | more
        min_leaf_fraction = min(settings["minInstancesPerNode"] / row_count, 0.49)
        settings |= {
            "weightCol": "days",
            "minInstancesPerNode": 1,
            "minWeightFractionPerNode": min_leaf_fraction,
        }
        return kind(**settings, numTrees=tree_count).fit(train_df)

    tree_counts = map(len, np.array_split(range(size), len(subforests)))
    fit_jobs = (
        partial(fit_subforest, *stats, tree_count)
        for stats, tree_count in zip(subforests, tree_counts, strict=True)
    )
    grid_df = (
        spark.range(_strides(bin_edges)[-1])
        .toDF("_cell")
        .select("_cell", _binned_features(bin_edges))
    )
    prediction = (
        vector_to_array("probability") if num_classes else F.array("prediction")
    )
    for index, model in enumerate(
        run_concurrently(spark, fit_jobs, _MAX_CONCURRENT_SUBFORESTS)
    ):
        grid_df = model.transform(grid_df).select(
            *grid_df.columns, prediction.alias(f"grove_{index}")
        )
    totals = (
        sum_columns(F.col(name)[i] for name in grid_df.columns[2:])
        for i in range(num_classes or 1)
    )
    means = (
        (total / len(subforests)).alias(f"_answer_{i}")
        for i, total in enumerate(totals)
    )
    return [
        GridForest(
            bin_edges,
            store(
                with_pushdown_barrier(grid_df.drop("features")).select("_cell", *means)
            ),
        )
    ]

"""Training data preparation for MLlib, and fitting helpers shared by the supervised models."""

import math
from collections.abc import Sequence
from functools import partial

import numpy as np
from pyspark.ml import Estimator, Model
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fairday.config import DAY_KEY, MEASURES, SEED
from fairday.functions import draws
from fairday.models import splines
from fairday.session import (
    MAX_CONCURRENT_JOBS,
    run_concurrently,
    materialize,
    ensure_min_partitions,
    store,
)

BOOSTING = "boosting"
FOREST = "forest"
SPLINE = "spline"

# Boosting stops at the first round that reduces the validation loss by less than this fraction.
MIN_IMPROVEMENT = 1e-3

# Each row is assigned to a random part. A forest trains some trees on each, and boosting validates on the first.
NUM_PARTS = 10
_TREES_PER_SUBFOREST = 30
FOREST_BINS = 32

# Adjacent rows in this order follow the same paths through a tree, which improves CPU cache locality.
_LOCALITY_SORT_COLUMNS = ("rain_probability", "temperature", "wind_speed")

# MLlib launches a job per iteration, so keep tasks large.
_ROWS_PER_TASK = 100_000

# Every MLlib fit caches its own deserialised copy of the rows. Tables above this size are fitted from aggregates.
LARGE_ROWS = 500_000
_MAX_CONCURRENT_LARGE_FITS = 2


def is_large_count(rows: int) -> bool:
    return rows > LARGE_ROWS


def is_large(days: DataFrame) -> bool:
    """Return whether the row count exceeds ``LARGE_ROWS``. Prepared training data uses its source table's count."""
    metadata = days.schema["part"].metadata if "part" in days.columns else {}
    return is_large_count(metadata.get("rows") or days.count())


def inherit_size_class(sample_df: DataFrame, days: DataFrame) -> DataFrame:
    """Copy the size metadata so that a sample counts as large if ``days`` does. Both must be prepared training data."""
    return sample_df.withMetadata("part", days.schema["part"].metadata)


def max_concurrent_fits(days: DataFrame) -> int:
    """Return the concurrency limit. Small fits mostly wait on jobs; large ones saturate the cluster and use memory."""
    return _MAX_CONCURRENT_LARGE_FITS if is_large(days) else MAX_CONCURRENT_JOBS


def materialise_result(result_df: DataFrame, days: DataFrame) -> DataFrame:
    """Materialise a result whose size scales with ``days``, using the storage that suits the row count."""
    return store(result_df) if is_large(days) else materialize(result_df)


def prepare_training_data(
    days: DataFrame, order: Sequence[str] = _LOCALITY_SORT_COLUMNS
) -> DataFrame:
    """Add the ``part`` column. Small tables are materialised in a fixed order, which MLlib's sampling depends on.

    Large tables are read in place, unless they have so few partitions that most cores would be idle.
    """
    row_count = days.count()
    if not row_count:
        raise ValueError("There are no days to learn from")
    random_key = draws.random_key("layout", SEED, *DAY_KEY)
    assigned_df = days.withColumn(
        "part", F.pmod(random_key, F.lit(NUM_PARTS))
    ).withMetadata("part", {"rows": row_count})
    if is_large(assigned_df):
        too_few_partitions = (
            2 * days.rdd.getNumPartitions()
            < days.sparkSession.sparkContext.defaultParallelism
        )
        return (
            store(ensure_min_partitions(assigned_df, *DAY_KEY))
            if too_few_partitions
            else assigned_df
        )
    return materialize(
        assigned_df.repartition(
            math.ceil(row_count / _ROWS_PER_TASK), random_key
        ).sortWithinPartitions(*order, random_key)
    )


def to_feature_vector(values: Column, size: int) -> Column:
    """Convert an array of doubles to an MLlib feature vector. Declaring its size saves one job per fit."""
    return array_to_vector(values).alias(
        "features", metadata={"ml_attr": {"num_attrs": size}}
    )


def with_features(days: DataFrame, family: str) -> DataFrame:
    """Add the model family's feature vector: hinge terms for splines, otherwise the four raw measures."""
    if family == SPLINE:
        return splines.with_hinges(days, "_hinges").select(
            *days.columns, to_feature_vector(F.col("_hinges"), splines.NUM_TERMS)
        )
    return days.select(
        "*",
        to_feature_vector(
            F.array(*(F.col(m).cast("double") for m in MEASURES)), len(MEASURES)
        ),
    )


def tree_settings(depth: int, leaf_days: int, bins: int = 128) -> dict:
    return {
        "labelCol": "target",
        "maxDepth": depth,
        "minInstancesPerNode": leaf_days,
        "maxBins": bins,
        "seed": SEED,
    }


def subforest_id(trees: int) -> Column:
    return F.col("part") % int(np.clip(trees // _TREES_PER_SUBFOREST, 1, NUM_PARTS))


def subforest_settings(number: int, depth: int) -> dict:
    return tree_settings(depth, leaf_days=5, bins=FOREST_BINS) | {
        "seed": SEED + number,
        "maxMemoryInMB": 64,
    }


def grow_forest(
    kind: type[Estimator], rows: DataFrame, trees: int, depth: int, **more: object
) -> list[Model]:
    """Fit a forest as subforests that split the trees and the rows between them. Their predictions must be averaged.

    Every row is used, but each tree bootstraps only its subforest's rows. MLlib passes every row through every
    tree even when it was not sampled, so ten subforests cost a tenth of a single fit with equivalent subsampling.
    """
    subforest_col = subforest_id(trees)
    subforest_ids = sorted(
        row[0] for row in rows.select(subforest_col).distinct().collect()
    )
    num_partitions = math.ceil(rows.rdd.getNumPartitions() / NUM_PARTS)

    def fit_subforest(number: int, size: int) -> Model:
        settings = subforest_settings(number, depth) | more
        return kind(**settings, numTrees=size).fit(
            rows.filter(subforest_col == number).coalesce(num_partitions)
        )

    tree_counts = map(len, np.array_split(range(trees), len(subforest_ids)))
    return run_concurrently(
        rows.sparkSession,
        (
            partial(fit_subforest, *args)
            for args in zip(subforest_ids, tree_counts, strict=True)
        ),
    )


def in_first_part() -> Column:
    return F.col("part") == 0


def fit_with_early_stopping(
    kind: type[Estimator],
    rows: DataFrame,
    is_validation: Column | None = None,
    **settings: object,
) -> Model:
    """Boost until the loss on the ``is_validation`` rows (by default the first part) stops improving.

    If a tiny dataset falls entirely on one side of the split, its rows are used for both training and validation.
    """
    flagged_df = rows.withColumn(
        "validation", in_first_part() if is_validation is None else is_validation
    )
    if flagged_df.select("validation").distinct().count() < 2:
        flagged_df = rows.withColumn("validation", F.explode(F.lit([False, True])))
    return kind(
        **settings, validationIndicatorCol="validation", validationTol=MIN_IMPROVEMENT
    ).fit(flagged_df)

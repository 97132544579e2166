"""Weather types: named clusters of days with similar weather."""

from collections import Counter, defaultdict
from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import ClassVar

import numpy as np
from numpy.typing import ArrayLike
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from fairday.config import CATEGORIES, DAY_KEY, MEASURES
from fairday.functions.numeric import lookup
from fairday.functions.rules import describe_weather
from fairday.models.clustering import (
    KMEANS_SETTINGS,
    Clustering,
    Scaling,
    KMeansSettings,
    get_chosen_candidate,
)
from fairday.operators.ordering import top
from fairday.operators.reshape import with_pushdown_barrier, summarise
from fairday.session import run_concurrently
from fairday.sources.files import Folder
from fairday.sources.tables import create_small_dataframe

EXAMPLE_DAYS = 3
_EXAMPLE_BUCKETS = 16


def _squared_distance(centre: Sequence[float]) -> Column:
    return F.expr(
        " + ".join(
            f"pow(z_{m} - ({value!r}D), 2)"
            for m, value in zip(MEASURES, centre, strict=True)
        )
    )


@dataclass(frozen=True)
class WeatherTypes:
    """K-means model that assigns each day to the nearest cluster centre. Centres are in standardised units."""

    NAME: ClassVar = "weather-type-clustering"
    TASK: ClassVar = "clustering"
    FEATURES: ClassVar = MEASURES

    scaling: Scaling
    centres: np.ndarray
    names: Sequence[str]

    @classmethod
    def named(
        cls, spark: SparkSession, scaling: Scaling, centres: ArrayLike
    ) -> "WeatherTypes":
        unnamed = cls(scaling, np.array(centres), [])
        return replace(
            unnamed, names=[row.type_name for row in unnamed.table(spark).collect()]
        )

    def table(self, spark: SparkSession) -> DataFrame:
        """Return each cluster centre in the original units, with the type name derived from it."""
        centres = self.centres * self.scaling.std + self.scaling.mean
        rows = [
            {"weather_type": i, **dict(zip(MEASURES, centre, strict=True))}
            for i, centre in enumerate(centres)
        ]
        schema = ", ".join(
            ["weather_type int", *(f"{measure} double" for measure in MEASURES)]
        )
        return create_small_dataframe(spark, rows, schema).withColumn(
            "type_name", describe_weather()
        )

    def assign(self, days: DataFrame) -> DataFrame:
        """Add the nearest ``weather_type``, its ``weather_type_name`` and the ``distance`` to its centre."""
        sq_distances = {
            f"_square_{i}": _squared_distance(centre)
            for i, centre in enumerate(self.centres.tolist())
        }
        distances_df = days.select("*", *self.scaling.standardised()).withColumns(
            sq_distances
        )
        min_sq_distance = F.array_min(F.array(*sq_distances))
        cluster_id = (
            F.array_position(F.array(*sq_distances), min_sq_distance) - 1
        ).cast("int")
        return distances_df.select(
            *days.columns,
            cluster_id.alias("weather_type"),
            F.get(F.lit(list(self.names)), cluster_id).alias("weather_type_name"),
            F.sqrt(min_sq_distance).alias("distance"),
        )

    def save(self, folder: Folder) -> dict:
        return {
            "mean": self.scaling.mean,
            "std": self.scaling.std,
            "centres": self.centres.tolist(),
            "names": self.names,
        }

    @classmethod
    def load(cls, folder: Folder, state: dict) -> "WeatherTypes":
        return cls(
            Scaling(state["mean"], state["std"]),
            np.array(state["centres"]),
            state["names"],
        )


def fit_best(days: DataFrame, search: KMeansSettings = KMEANS_SETTINGS) -> WeatherTypes:
    """Fit weather types, choosing the number of clusters with the highest silhouette score."""
    clustering = Clustering(days, search)
    best = get_chosen_candidate(clustering.choices(indices=False))
    return WeatherTypes.named(days.sparkSession, clustering.scaling, best["centres"])


def _is_example_candidate(bucket_stats: Sequence[Row]) -> Column:
    """Build a pre-filter for the days nearest to each cluster centre.

    Each bucket contains a day at its minimum distance (``least``), so a cluster's k-th smallest bucket minimum
    is an upper bound on the distance of its k nearest days.
    """
    minima = defaultdict(list)
    for bucket in bucket_stats:
        if bucket.least is not None:
            minima[bucket.weather_type].append(bucket.least)
    bounds = {
        i: float(np.sort(dists)[EXAMPLE_DAYS - 1])
        for i, dists in minima.items()
        if len(dists) >= EXAMPLE_DAYS
    }
    return F.coalesce(
        F.col("distance") <= lookup(F.col("weather_type"), bounds), F.lit(True)
    )


def build_type_profiles(
    types: WeatherTypes, training: DataFrame, holdout: DataFrame
) -> list[dict]:
    """Return each type's centre, size, example days, ``category`` distribution and share of the holdout days."""
    spark = training.sparkSession
    assigned_df = with_pushdown_barrier(
        types.assign(training).select(*DAY_KEY, "category", "weather_type", "distance")
    )
    bucket = F.pmod(F.xxhash64(*DAY_KEY), F.lit(_EXAMPLE_BUCKETS))
    bucket_stats, holdout_counts = run_concurrently(
        spark,
        [
            summarise(
                assigned_df,
                ["weather_type", "category", bucket],
                days=F.count("*"),
                least=F.min("distance"),
            ).collect,
            types.assign(holdout).groupBy("weather_type").count().collect,
        ],
    )
    nearest_df = top(
        assigned_df.filter(_is_example_candidate(bucket_stats)),
        ["weather_type"],
        ["distance", *DAY_KEY],
        EXAMPLE_DAYS,
    )
    examples = nearest_df.select(
        "weather_type", "rank_no", F.concat_ws(" ", *DAY_KEY).alias("day")
    ).collect()
    train_counts = Counter()
    holdout_counts = dict(holdout_counts)
    for row in bucket_stats:
        train_counts[row.weather_type, row.category] += row.days
    profiles = []
    for centre in types.table(spark).collect():
        cluster_id = centre.weather_type
        category_counts = {
            category: train_counts.get((cluster_id, category), 0)
            for category in CATEGORIES
        }
        size = sum(category_counts.values())
        profiles.append(
            {
                **centre.asDict(),
                "day_count": size,
                "share": size / sum(train_counts.values()),
                "examples": [
                    row.day
                    for row in sorted(examples)
                    if row.weather_type == cluster_id
                ],
                "category_shares": {
                    category: days / max(size, 1)
                    for category, days in category_counts.items()
                },
                "holdout_share": (
                    holdout_counts.get(cluster_id, 0) / sum(holdout_counts.values())
                    if holdout_counts
                    else None
                ),
            }
        )
    return profiles

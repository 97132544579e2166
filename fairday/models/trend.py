"""Linear component of the forecaster.

Fits a ridge regression of each measure's change on the features, plus a per-city offset. The sufficient
statistics are additive, so the same two passes fit all four measures on several subsets of the samples.
The offsets stay in a DataFrame, so in-memory state does not grow with the number of cities.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property, partial

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fairday.config import MEASURES
from fairday.functions.numeric import sum_columns
from fairday.models.sums import array_sum
from fairday.operators.features import measure_columns
from fairday.operators.reshape import named, summarise, with_expensive_columns
from fairday.session import broadcast_if_small, run_concurrently, materialize
from fairday.sources.files import Folder

# Each city's offset is shrunk towards zero as if it had this many extra samples with zero residual.
CITY_SHRINKAGE = 20.0
RIDGE = 1.0

OFFSET_COLUMNS = measure_columns("offset")
_OFFSET_SCHEMA = ", ".join(
    ["city string", *(f"{name} double" for name in OFFSET_COLUMNS)]
)
_OFFSET_ROW_BYTES = 64


def _weighted_sum(weights: np.ndarray, terms: Sequence[str]) -> Column:
    return F.expr(
        " + ".join(
            f"({weight!r}D) * {term}"
            for weight, term in zip(weights.tolist(), terms, strict=True)
        )
    )


@dataclass(frozen=True)
class Trend:
    """Linear model with per-city offsets. ``weights`` holds each measure's intercept, then its ``inputs`` coefficients.

    ``samples`` is the training sample count, and is only set on a freshly fitted model.
    """

    inputs: Sequence[str]
    weights: np.ndarray
    offsets: DataFrame
    samples: int | None = None

    @cached_property
    def _offsets_to_join(self) -> DataFrame:
        """Broadcast the offsets if small. Otherwise Spark shuffles the wide samples before it knows the table size."""
        return broadcast_if_small(
            self.offsets, F.octet_length("city") + _OFFSET_ROW_BYTES
        )

    def with_offsets(self, df: DataFrame) -> DataFrame:
        """Left-join the per-city offsets, defaulting to zero for unseen cities."""
        return df.join(self._offsets_to_join, "city", "left").fillna(
            0.0, list(OFFSET_COLUMNS)
        )

    def predict(self, df: DataFrame) -> DataFrame:
        """Add the ``<measure>_trend`` columns. Requires the feature and offset columns."""
        for measure, weights in zip(MEASURES, self.weights, strict=True):
            change = _weighted_sum(weights, ["1", *self.inputs]) + F.col(
                f"{measure}_offset"
            )
            df = with_expensive_columns(
                df, **{f"{measure}_trend": F.col(f"{measure}_today") + change}
            )
        return df

    def save(self, folder: Folder) -> dict:
        self.offsets.write.parquet(f"{folder.path}/city_offsets")
        return {"inputs": self.inputs, "weights": self.weights.tolist()}

    @classmethod
    def load(cls, folder: Folder, state: dict) -> "Trend":
        offsets_df = folder.spark.read.schema(_OFFSET_SCHEMA).parquet(
            f"{folder.path}/city_offsets"
        )
        return cls(state["inputs"], np.array(state["weights"]), offsets_df)


def moment_columns(features: Sequence[str]) -> list[str]:
    """Return the columns whose sums and cross-products are the model's sufficient statistics."""
    return ["one", *features, *measure_columns("change")]


def fit_trends(
    samples_df: DataFrame, features: Sequence[str], filters: Sequence[Column]
) -> list[Trend]:
    """Fit one trend per filter, on the subset of samples that match it."""
    columns = moment_columns(features)
    bits = [1 << i for i in range(len(filters))]
    design = samples_df.withColumns(
        {
            "one": F.lit(1.0),
            "selected": sum_columns(
                condition.cast("int") * bit
                for condition, bit in zip(filters, bits, strict=True)
            ),
            **{
                f"{measure}_change": F.col(f"{measure}_next")
                - F.col(f"{measure}_today")
                for measure in MEASURES
            },
        }
    )
    moments, city_sums_df = run_concurrently(
        samples_df.sparkSession,
        [
            partial(_gram_matrices, design, columns, bits),
            partial(_city_sums, design, columns, bits),
        ],
    )
    return trends_from_sums(features, moments, city_sums_df)


def trends_from_sums(
    features: Sequence[str], moments: np.ndarray, city_sums_df: DataFrame
) -> list[Trend]:
    """Solve for one trend per subset, using its Gram matrix and the city sums where ``selected`` equals its bit."""
    terms = ["one", *features]
    columns = moment_columns(features)
    bits = [1 << i for i in range(len(moments))]
    scaled = {
        name: F.col(name) / F.sqrt(F.col("one") + CITY_SHRINKAGE) for name in columns
    }
    offset_moments = _gram_matrices(city_sums_df.withColumns(scaled), columns, bits)
    trends, size = [], len(terms)
    # Subtracting the offsets' contribution leaves the normal equations for the shared weights only.
    for bit, count, gram in zip(
        bits, moments[:, 0, 0], moments - offset_moments, strict=True
    ):
        weights = np.linalg.lstsq(
            gram[:size, :size] + RIDGE * np.eye(size), gram[:size, size:]
        )[0].T
        residuals = (
            F.col(f"{m}_change") - _weighted_sum(w, terms)
            for m, w in zip(MEASURES, weights, strict=True)
        )
        offsets = {
            name: resid / (F.col("one") + CITY_SHRINKAGE)
            for name, resid in zip(OFFSET_COLUMNS, residuals)
        }
        offsets_df = city_sums_df.filter(F.col("selected") == bit).select(
            "city", *named(offsets)
        )
        trends.append(Trend(features, weights, offsets_df, int(count)))
    return trends


def _gram_matrices(
    design: DataFrame, columns: Sequence[str], bits: Sequence[int]
) -> np.ndarray:
    """Compute the Gram matrix of ``columns`` for each subset."""

    def compute_batch_grams(batch: np.ndarray) -> np.ndarray:
        subsets = (batch[batch[:, 0].astype(int) & bit > 0, 1:] for bit in bits)
        return np.array([subset.T @ subset for subset in subsets])

    return array_sum(design.select("selected", *columns), compute_batch_grams)


def _city_sums(
    design: DataFrame, columns: Sequence[str], bits: Sequence[int]
) -> DataFrame:
    """Sum ``columns`` by city and subset."""
    sums = {name: F.sum(name) for name in columns}
    subset_bit = F.explode(
        F.filter(F.lit(bits), lambda bit: bit.bitwiseAND(F.col("selected")) > 0)
    )
    partial_sums_df = summarise(design, ["city", "selected"], **sums).withColumn(
        "selected", subset_bit
    )
    return materialize(summarise(partial_sums_df, ["city", "selected"], **sums))

"""Detect drift from the training weather data and decide whether the models need retraining."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fairday.config import CATEGORIES, MEASURES
from fairday.functions.dates import utc_month
from fairday.functions.numeric import sum_columns, lookup
from fairday.functions.statistics import divergence_term
from fairday.operators.distributions import (
    SIDES,
    MIN_SHARE,
    merge_value_counts,
    compare_exact,
    compare_approx,
    value_counts,
)
from fairday.operators.reshape import Keys, explode_variants, named, summarise
from fairday.session import materialize

# The recommended action for each status, in order of increasing severity.
ACTIONS = {"OK": "none", "WATCH": "observe", "ALERT": "retrain"}


@dataclass(frozen=True)
class DriftThresholds:
    """Effect-size thresholds for drift. P-values are not used, as any difference is significant with enough rows."""

    psi_watch: float = 0.10
    psi_alert: float = 0.25
    ks_alert: float = 0.20
    bins: int = 10
    min_rows: int = 30

    def status(self, psi: Column, ks: Column | float = 0.0) -> Column:
        is_alert = (psi >= self.psi_alert) | (F.lit(ks) >= self.ks_alert)
        return (
            F.when(is_alert, "ALERT")
            .when(psi >= self.psi_watch, "WATCH")
            .otherwise("OK")
        )


THRESHOLDS = DriftThresholds()


def compare(
    counts: DataFrame, keys: Keys = (), limits: DriftThresholds = THRESHOLDS
) -> DataFrame:
    """Compute exact drift statistics and the ``status`` per key and measure from value counts."""
    return compare_exact(counts, keys, limits.bins).withColumn(
        "status", limits.status(F.col("psi"), F.col("ks"))
    )


def with_overall_status(
    report: DataFrame, other_statuses: Sequence[str] = ()
) -> DataFrame:
    """Add the most severe status and its ``action`` to a report with one row per measure or category."""
    collected_df = report.agg(F.collect_list(F.struct(*report.columns)).alias("rows"))
    statuses = F.concat("rows.status", F.array(*map(F.lit, other_statuses)))
    worst_status = F.try_element_at(
        F.array_intersect(F.lit(list(ACTIONS)), statuses), F.lit(-1)
    )
    status_df = collected_df.select(
        F.inline("rows"), worst_status.alias("overall_status")
    )
    return status_df.withColumn("action", lookup(F.col("overall_status"), ACTIONS))


def union_reference_and_current(reference: DataFrame, current: DataFrame) -> DataFrame:
    """Union the measures of the reference and current days, adding an ``is_reference`` flag."""
    tagged_reference = reference.select(*MEASURES, F.lit(True).alias("is_reference"))
    return tagged_reference.unionByName(
        current.select(*MEASURES, F.lit(False).alias("is_reference"))
    )


def input_drift(
    reference: DataFrame, current: DataFrame, limits: DriftThresholds = THRESHOLDS
) -> DataFrame:
    """Compute drift between the reference and current days for each measure."""
    return compare(
        value_counts(
            union_reference_and_current(reference, current), F.col("is_reference")
        ),
        limits=limits,
    )


def city_drift(
    days: DataFrame, is_reference: Column, limits: DriftThresholds = THRESHOLDS
) -> DataFrame:
    """Compute drift for each city that has enough reference and current rows."""
    report = compare(value_counts(days, is_reference, ["city"]), ["city"], limits)
    return report.filter(F.least("reference_rows", "current_rows") >= limits.min_rows)


def monthly_drift(
    reference: DataFrame, inputs: DataFrame, limits: DriftThresholds = THRESHOLDS
) -> DataFrame:
    """Compare each UTC month of logged inputs with the reference.

    ``retrain`` is set on an ALERT, or on a WATCH that directly follows a WATCH or ALERT month.
    """
    month_key = ["month_start"]
    monthly_inputs = inputs.withColumn(
        "month_start", utc_month(F.col("logged_at"))
    ).dropna(subset=month_key)
    current_counts = materialize(value_counts(monthly_inputs, F.lit(False), month_key))
    eligible_months = summarise(
        current_counts, [*month_key, "measure"], rows=F.sum("current")
    ).filter(F.col("rows") >= limits.min_rows)
    # Replicate only the reference's value counts for each month, not its raw rows.
    reference_counts = value_counts(reference, F.lit(True)).join(
        eligible_months.drop("rows"), "measure"
    )
    report = compare(
        merge_value_counts(reference_counts, current_counts, month_key),
        month_key,
        limits,
    )
    previous = F.lag(F.struct("month_start", "status")).over(
        Window.partitionBy("measure").orderBy(month_key)
    )
    previous_month_drifted = (
        previous["month_start"] == F.add_months("month_start", -1)
    ) & (previous["status"] != "OK")
    should_retrain = (F.col("status") == "ALERT") | (
        (F.col("status") == "WATCH") & previous_month_drifted
    )
    return report.withColumn("retrain", F.coalesce(should_retrain, F.lit(False)))


def category_drift(
    scored_df: DataFrame, is_reference: Column, limits: DriftThresholds = THRESHOLDS
) -> DataFrame:
    """Measure drift in the ``category`` distribution as a symmetric Kullback-Leibler divergence.

    An optional ``count`` column weights each row by the number of days it represents.
    """

    def count_days(condition: Column) -> Column:
        return F.sum(
            F.when(
                condition, F.col("count") if "count" in scored_df.columns else 1
            ).otherwise(0)
        )

    aggs = {}
    for side, side_filter in zip(SIDES, (is_reference, ~is_reference), strict=True):
        aggs[f"{side}_rows"] = count_days(side_filter)
        for category in CATEGORIES:
            share = F.try_divide(
                count_days(side_filter & (F.col("category") == category)),
                count_days(side_filter),
            )
            aggs[f"{side}_{category}"] = F.bround(share, 4)
    shares = scored_df.agg(*named(aggs)).filter(
        F.least("reference_rows", "current_rows") > 0
    )
    divergence = sum_columns(
        divergence_term(*(F.col(f"{side}_{category}") + MIN_SHARE for side in SIDES))
        for category in CATEGORIES
    )
    report_rows = (
        {
            "category": F.lit(category),
            **{f"{side}_rows": F.col(f"{side}_rows") for side in SIDES},
            **{f"{side}_share": F.col(f"{side}_{category}") for side in SIDES},
            "divergence": divergence,
        }
        for category in CATEGORIES
    )
    report = explode_variants(shares, [], report_rows)
    return report.withColumn("status", limits.status(F.col("divergence")))


def approx_drift(
    df: DataFrame,
    is_reference: Column,
    columns: Sequence[str],
    limits: DriftThresholds = THRESHOLDS,
) -> DataFrame:
    """Compute approximate drift statistics and the ``status`` for the given numeric columns."""
    report = compare_approx(df, is_reference, columns, limits.bins).withColumnRenamed(
        "edges", "deciles"
    )
    return report.withColumn("status", limits.status(F.col("psi"), F.col("ks")))

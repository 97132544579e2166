"""Classifier evaluation metrics, computed from a ``label`` column and three class probability columns.

Each metric is a single aggregation into a few counters per key, so key skew adds no extra cost.
An optional ``weight`` column gives the number of identical samples that each row represents.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fairday.config import CATEGORIES, PROBABILITY_COLUMNS
from fairday.functions.numeric import (
    sum_columns,
    all_not_null,
    first_match,
    argmax_name,
    lookup,
    ratio_or_zero,
)
from fairday.functions.statistics import sign_test_p_value
from fairday.operators.reshape import Keys, explode_variants, named, summarise
from fairday.operators.slices import SLICE_KEY, rank_slices, summarise_slices

CALIBRATION_BINS = 10
SIGNIFICANCE_LEVEL = 0.05
MIN_PROBABILITY = 2.0**-52


def _probabilities() -> dict[str, Column]:
    return {
        category: F.col(name)
        for category, name in zip(CATEGORIES, PROBABILITY_COLUMNS, strict=True)
    }


def most_probable_category() -> Column:
    return argmax_name(_probabilities())


def select_evaluable_rows(df: DataFrame) -> DataFrame:
    """Keep rows with a known label and no null probabilities, and add ``predicted``, ``confidence`` and ``weight``."""
    valid_df = df.filter(
        F.col("label").isin(*CATEGORIES) & all_not_null(PROBABILITY_COLUMNS)
    )
    weight = F.col("weight") if "weight" in df.columns else F.lit(1)
    return valid_df.withColumns(
        {
            "predicted": most_probable_category(),
            "confidence": F.greatest(*PROBABILITY_COLUMNS),
            "weight": weight,
        }
    )


def _weighted_count(condition: Column) -> Column:
    return F.sum(F.when(condition, F.col("weight")).otherwise(0))


def _is_correct() -> Column:
    return F.col("predicted") == F.col("label")


def confusion_aggregates() -> dict[str, Column]:
    """Return aggregates for the sample count and each category's support, predicted count and true positives."""
    counts = {"n": F.sum("weight")}
    for category in CATEGORIES:
        is_true = F.col("label") == category
        is_predicted = F.col("predicted") == category
        counts[f"true_{category}"] = _weighted_count(is_true)
        counts[f"predicted_{category}"] = _weighted_count(is_predicted)
        counts[f"hits_{category}"] = _weighted_count(is_true & is_predicted)
    return counts


def _f1(category: str) -> Column:
    return ratio_or_zero(
        2 * F.col(f"hits_{category}"),
        F.col(f"true_{category}") + F.col(f"predicted_{category}"),
    )


def scores() -> dict[str, Column]:
    """Compute accuracy and macro F1 from the confusion counts, ignoring categories that never occur."""
    num_classes = sum_columns(
        (F.col(f"true_{c}") + F.col(f"predicted_{c}") > 0).cast("int")
        for c in CATEGORIES
    )
    return {
        "accuracy": sum_columns(F.col(f"hits_{category}") for category in CATEGORIES)
        / F.col("n"),
        "macro_f1": sum_columns(_f1(category) for category in CATEGORIES) / num_classes,
    }


def summary(df: DataFrame, keys: Keys) -> DataFrame:
    """Compute accuracy, macro F1 and log loss per key."""
    true_class_prob = F.greatest(
        lookup(F.col("label"), _probabilities()), F.lit(MIN_PROBABILITY)
    )
    totals_df = summarise(
        select_evaluable_rows(df),
        keys,
        loss=F.sum(-F.log(true_class_prob) * F.col("weight")),
        **confusion_aggregates(),
    )
    return totals_df.select(
        *keys, "n", *named(scores()), (F.col("loss") / F.col("n")).alias("log_loss")
    )


def confusion_matrix(df: DataFrame, keys: Keys) -> DataFrame:
    """Count every pair of true and predicted category, including pairs that never occur."""
    pairs = {
        f"{label}_as_{predicted}": (label, predicted)
        for label in CATEGORIES
        for predicted in CATEGORIES
    }
    counts = {
        cell: _weighted_count(
            (F.col("label") == label) & (F.col("predicted") == predicted)
        )
        for cell, (label, predicted) in pairs.items()
    }
    cells = (
        {"label": F.lit(label), "predicted": F.lit(predicted), "n": F.col(cell)}
        for cell, (label, predicted) in pairs.items()
    )
    return explode_variants(
        summarise(select_evaluable_rows(df), keys, **counts), keys, cells
    )


def per_class_metrics(df: DataFrame, keys: Keys) -> DataFrame:
    """Compute precision, recall and F1 per category, plus their macro and support-weighted averages."""
    classes = [
        {
            "class_name": F.lit(category),
            "support": F.col(f"true_{category}"),
            "precision_score": ratio_or_zero(
                F.col(f"hits_{category}"), F.col(f"predicted_{category}")
            ),
            "recall_score": ratio_or_zero(
                F.col(f"hits_{category}"), F.col(f"true_{category}")
            ),
            "f1_score": _f1(category),
        }
        for category in CATEGORIES
    ]
    macro = {"class_name": F.lit("macro"), "support": F.col("n")}
    weighted = {"class_name": F.lit("weighted"), "support": F.col("n")}
    for metric in ("precision_score", "recall_score", "f1_score"):
        macro[metric] = sum_columns(row[metric] for row in classes) / len(classes)
        weighted[metric] = sum_columns(
            row[metric] * row["support"] for row in classes
        ) / F.col("n")
    return explode_variants(
        summarise(select_evaluable_rows(df), keys, **confusion_aggregates()),
        keys,
        [*classes, macro, weighted],
    )


def reliability(
    df: DataFrame, keys: Keys, num_bins: int = CALIBRATION_BINS
) -> DataFrame:
    """Compare mean confidence with observed accuracy per bin, and add the expected calibration error (ECE)."""
    bin_no = first_match(
        (F.col("confidence") <= upper / num_bins, upper)
        for upper in range(num_bins + 1)
    )
    bins_df = summarise(
        select_evaluable_rows(df),
        [*keys, bin_no.alias("bin_no")],
        n=F.sum("weight"),
        mean_confidence=F.sum(F.col("confidence") * F.col("weight")) / F.sum("weight"),
        accuracy=_weighted_count(_is_correct()) / F.sum("weight"),
    ).withColumn("gap", F.col("accuracy") - F.col("mean_confidence"))
    is_valid_bin = F.col("bin_no") > 0
    window = Window.partitionBy(*keys)
    ece = F.sum(F.when(is_valid_bin, F.col("n") * F.abs("gap"))).over(window) / F.sum(
        "n"
    ).over(window)
    return bins_df.withColumn("ece", ece).filter(is_valid_bin)


def mcnemar(df: DataFrame, keys: Keys) -> DataFrame:
    """Run exact McNemar tests against ``rival_category`` and against the majority-class baseline."""
    rival_correct = F.col("rival_category") == F.col("label")
    counts_df = summarise(
        select_evaluable_rows(df),
        keys,
        rival_n=_weighted_count(F.col("rival_category").isNotNull()),
        beats_rival=_weighted_count(_is_correct() & ~rival_correct),
        loses_to_rival=_weighted_count(~_is_correct() & rival_correct),
        **confusion_aggregates(),
    ).withColumn(
        "commonest",
        argmax_name({category: F.col(f"true_{category}") for category in CATEGORIES}),
    )
    both_correct = lookup(
        F.col("commonest"),
        {category: F.col(f"hits_{category}") for category in CATEGORIES},
    )
    comparisons = [
        {
            "opponent": F.lit("rival"),
            "n": F.col("rival_n"),
            "only_model": F.col("beats_rival"),
            "only_opponent": F.col("loses_to_rival"),
        },
        {
            "opponent": F.lit("baseline"),
            "n": F.col("n"),
            "only_model": sum_columns(
                F.col(f"hits_{category}") for category in CATEGORIES
            )
            - both_correct,
            "only_opponent": F.greatest(
                *(f"true_{category}" for category in CATEGORIES)
            )
            - both_correct,
        },
    ]
    p_value = sign_test_p_value(F.col("only_model"), F.col("only_opponent"))
    results_df = explode_variants(counts_df, keys, comparisons).withColumn(
        "p_value", p_value
    )
    return results_df.withColumn("significant", F.col("p_value") < SIGNIFICANCE_LEVEL)


def slices(df: DataFrame, keys: Keys) -> DataFrame:
    """Compute accuracy and macro F1 per city and per season, ranked by ascending accuracy."""
    metrics_df = summarise_slices(
        select_evaluable_rows(df), keys, **confusion_aggregates()
    ).select(*keys, *SLICE_KEY, "n", *named(scores()))
    return rank_slices(metrics_df, keys, F.asc("accuracy"))

"""Sample training targets from the weather rules and compute the best achievable model performance."""

from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fairday.config import CATEGORIES, DAY_KEY, PROBABILITY_COLUMNS, SCORE_RANGE, SEED
from fairday.functions import draws
from fairday.functions.numeric import sum_columns, clip, first_match, argmax_name, share
from fairday.functions.rules import (
    ACTIVITY_RULE,
    COMFORT_RULE,
    ActivityRule,
    ComfortRule,
    indices,
    total,
)
from fairday.functions.statistics import mae, r_squared, rmse
from fairday.operators.reshape import Keys, explode_variants, summarise

# A day is good if it scores at least GOOD_SCORE and poor if it scores below POOR_SCORE.
GOOD_SCORE = 80
POOR_SCORE = 40


def with_activity_probabilities(
    days: DataFrame, rule: ActivityRule = ACTIVITY_RULE
) -> DataFrame:
    """Add each category's rule score, its softmax probability, and the highest-scoring ``rule_category``."""
    scored_df = days.withColumns(indices()).withColumns(
        {f"score_{c}": total(rule.scores[c]) for c in CATEGORIES}
    )
    scores = {category: F.col(f"score_{category}") for category in CATEGORIES}
    max_score = F.greatest(*scores.values())
    weights = [F.exp((score - max_score) / rule.softness) for score in scores.values()]
    probabilities = {
        name: weight / sum_columns(weights)
        for name, weight in zip(PROBABILITY_COLUMNS, weights, strict=True)
    }
    return scored_df.withColumns(
        {**probabilities, "rule_category": argmax_name(scores)}
    )


def with_drawn_label(
    days: DataFrame, seed: int = SEED, rule: ActivityRule = ACTIVITY_RULE
) -> DataFrame:
    """Add a ``drawn_label`` sampled from the rule's probabilities, independently of other rows."""
    draw = draws.uniform("label", seed, *DAY_KEY)
    cumulative_probs = list(accumulate(F.col(name) for name in PROBABILITY_COLUMNS))
    label = first_match(
        zip(
            (
                draw * cumulative_probs[-1] <= threshold
                for threshold in cumulative_probs
            ),
            CATEGORIES,
            strict=True,
        )
    )
    return with_activity_probabilities(days, rule).withColumn("drawn_label", label)


def with_rule_score(days: DataFrame, rule: ComfortRule = COMFORT_RULE) -> DataFrame:
    """Add ``penalty`` and ``rule_score``: the maximum score minus the penalty, clipped to the score range."""
    penalty_df = days.withColumns(indices()).withColumn(
        "penalty", total(rule.penalties)
    )
    return penalty_df.withColumn(
        "rule_score", clip(SCORE_RANGE[1] - F.col("penalty"), SCORE_RANGE)
    )


def with_drawn_score(
    days: DataFrame, seed: int = SEED, rule: ComfortRule = COMFORT_RULE
) -> DataFrame:
    """Add Gaussian ``noise`` that models personal preference, and the resulting ``drawn_score``."""
    noisy_df = with_rule_score(days, rule).withColumn(
        "noise", rule.taste_std * draws.normal("taste", seed, *DAY_KEY)
    )
    return noisy_df.withColumn(
        "drawn_score", clip(F.col("rule_score") + F.col("noise"), SCORE_RANGE)
    )


def with_targets(days: DataFrame, seed: int = SEED) -> DataFrame:
    """Sample the ``label`` and ``comfort_score`` columns if they are missing from the dataset."""
    if "label" not in days.columns:
        days = with_drawn_label(days, seed).select(
            *days.columns, F.col("drawn_label").alias("label")
        )
    if "comfort_score" not in days.columns:
        days = with_drawn_score(days, seed).select(
            *days.columns, F.col("drawn_score").alias("comfort_score")
        )
    return days


def label_balance(days: DataFrame, keys: Keys) -> DataFrame:
    """Compute observed and expected class shares, and the Bayes accuracy (always predicting the likeliest label)."""
    totals = summarise(
        with_activity_probabilities(days),
        keys,
        days=F.count("*"),
        bayes_accuracy=F.avg(F.greatest(*PROBABILITY_COLUMNS)),
        **{category: F.count_if(F.col("label") == category) for category in CATEGORIES},
        **{name: F.avg(name) for name in PROBABILITY_COLUMNS},
    )
    report_rows = (
        {
            "category": F.lit(category),
            "n": F.col(category),
            "share": F.try_divide(category, "days"),
            "expected_share": F.col(probability_col),
            "bayes_accuracy": F.col("bayes_accuracy"),
        }
        for category, probability_col in zip(
            CATEGORIES, PROBABILITY_COLUMNS, strict=True
        )
    )
    return explode_variants(totals, keys, report_rows)


def noise_floor(days: DataFrame, keys: Keys) -> DataFrame:
    """Summarise the comfort score distribution and its irreducible error (that of the noise-free rule)."""
    score = F.col("comfort_score")
    error = F.col("rule_score") - score
    return summarise(
        with_rule_score(days),
        keys,
        n=F.count("*"),
        score_mean=F.avg(score),
        score_std=F.stddev_samp(score),
        share_good=share(score >= GOOD_SCORE),
        share_poor=share(score < POOR_SCORE),
        mae=mae(error),
        rmse=rmse(error),
        r2=r_squared(error, score),
    )

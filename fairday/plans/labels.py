"""Queries for rule-based training targets and the train/test split."""

from pyspark.sql import DataFrame, SparkSession

from fairday.config import CALENDAR, CATEGORIES, DAY_KEY, PROBABILITY_COLUMNS
from fairday.operators import labels, splits
from fairday.sources.tables import read_table


def _days(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "daily_weather").withColumn(
        "dataset", CALENDAR.dataset()
    )


def activity_probabilities(spark: SparkSession, folder: str) -> DataFrame:
    """Compute rule-based suitability scores and probabilities for each day and activity category."""
    score_columns = (f"score_{category}" for category in CATEGORIES)
    return labels.with_activity_probabilities(_days(spark, folder)).select(
        *DAY_KEY,
        "felt_temperature",
        "discomfort_index",
        *score_columns,
        *PROBABILITY_COLUMNS,
        "rule_category",
    )


def draw_activity_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Sample a reproducible label for each day from the rule-based probabilities."""
    return labels.with_drawn_label(_days(spark, folder)).select(
        *DAY_KEY, *PROBABILITY_COLUMNS, "drawn_label"
    )


def label_balance_and_ceiling(spark: SparkSession, folder: str) -> DataFrame:
    """Report each dataset's class distribution and the upper bound on expected classifier accuracy."""
    return labels.label_balance(_days(spark, folder), ["dataset"])


def comfort_rule_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each day's comfort from 0 to 100, with penalties for cold, heat, rain, wind and mugginess."""
    return labels.with_rule_score(_days(spark, folder)).select(
        *DAY_KEY, "penalty", "rule_score"
    )


def draw_comfort_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Sample a reproducible comfort target for each day: the rule score plus noise modelling personal preference."""
    return labels.with_drawn_score(_days(spark, folder)).select(
        *DAY_KEY, "rule_score", "noise", "drawn_score"
    )


def comfort_noise_floor(spark: SparkSession, folder: str) -> DataFrame:
    """Report the spread and irreducible error of each dataset's comfort targets."""
    return labels.noise_floor(_days(spark, folder), ["dataset"])


def stratified_split_folds(spark: SparkSession, folder: str) -> DataFrame:
    """Reserve 20% of the training days for testing and split the rest into five folds, stratified by label."""
    days = _days(spark, folder).filter(CALENDAR.is_training()).select(*DAY_KEY, "label")
    return splits.stratified_split(days, ["label"])

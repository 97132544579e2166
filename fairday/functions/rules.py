"""Heuristic rules that score daily weather for comfort and activity suitability.

Each rule is a sum of terms over the four measures and the two indices from :func:`indices`. Training
labels are sampled from these rules, so changing a weight requires retraining the models.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from fairday.functions.numeric import sum_columns, first_match


@dataclass(frozen=True)
class ConstantTerm:
    points: float

    def value(self) -> Column:
        return F.lit(self.points)


@dataclass(frozen=True)
class LinearTerm:
    """A term that multiplies a column by ``weight``."""

    column: str
    weight: float

    def value(self) -> Column:
        return self.weight * F.col(self.column)


@dataclass(frozen=True)
class AboveThresholdTerm:
    """A term that adds ``weight`` per unit above ``threshold``."""

    column: str
    threshold: float
    weight: float

    def value(self) -> Column:
        return self.weight * _clip_at_zero(F.col(self.column) - self.threshold)


@dataclass(frozen=True)
class BelowThresholdTerm:
    """A term that adds ``weight`` per unit below ``threshold``."""

    column: str
    threshold: float
    weight: float

    def value(self) -> Column:
        return self.weight * _clip_at_zero(self.threshold - F.col(self.column))


@dataclass(frozen=True)
class GaussianTerm:
    """A Gaussian term centred on ``best``, with peak ``height`` and standard deviation ``width``."""

    column: str
    best: float
    width: float
    height: float

    def value(self) -> Column:
        offset = F.col(self.column) - self.best
        return self.height * F.exp(-(offset * offset) / (2 * self.width**2))


Term = (
    ConstantTerm | LinearTerm | AboveThresholdTerm | BelowThresholdTerm | GaussianTerm
)


@dataclass(frozen=True)
class ActivityRule:
    """Scoring terms per category, and the softmax temperature for converting scores to probabilities."""

    scores: Mapping[str, Sequence[Term]]
    softness: float


@dataclass(frozen=True)
class ComfortRule:
    """Penalties subtracted from the maximum score, and the standard deviation of personal preference noise."""

    penalties: Sequence[Term]
    taste_std: float


# Thresholds and weights of the labelling rule.
ACTIVITY_RULE = ActivityRule(
    scores={
        "indoor": (
            ConstantTerm(0.35),
            LinearTerm("rain_probability", 0.04),
            AboveThresholdTerm("wind_speed", 4.0, 0.22),
        ),
        "outdoor": (
            GaussianTerm("temperature", best=22.0, width=8.5, height=3.6),
            LinearTerm("rain_probability", -0.048),
            LinearTerm("wind_speed", -0.2),
            AboveThresholdTerm("humidity", 70.0, -0.02),
        ),
        "relax": (
            ConstantTerm(0.8),
            AboveThresholdTerm("humidity", 72.0, 0.05),
            BelowThresholdTerm("felt_temperature", 13.0, 0.15),
            AboveThresholdTerm("temperature", 27.0, 0.16),
            AboveThresholdTerm("discomfort_index", 76.0, 0.025),
            LinearTerm("rain_probability", -0.008),
        ),
    },
    softness=0.6,
)

# Penalty thresholds and weights for cold, heat, rain, wind and the discomfort index.
COMFORT_RULE = ComfortRule(
    penalties=(
        BelowThresholdTerm("felt_temperature", 22.0, 1.8),
        AboveThresholdTerm("temperature", 26.0, 2.4),
        LinearTerm("rain_probability", 0.45),
        AboveThresholdTerm("wind_speed", 3.0, 1.6),
        AboveThresholdTerm("discomfort_index", 75.0, 1.2),
    ),
    taste_std=6.0,
)


def _clip_at_zero(value: Column) -> Column:
    return F.when(value < 0, 0.0).otherwise(value)


def total(terms: Sequence[Term]) -> Column:
    """Sum the terms; return null if any input column is null."""
    return sum_columns(term.value() for term in terms)


def indices() -> dict[str, Column]:
    """Return expressions for wind chill temperature and the temperature-humidity discomfort index."""
    temperature = F.col("temperature")
    return {
        "felt_temperature": temperature - 1.5 * F.sqrt("wind_speed"),
        "discomfort_index": 0.81 * temperature
        + 0.01 * F.col("humidity") * (0.99 * temperature - 14.3)
        + 46.3,
    }


def recommendation_reason() -> Column:
    """Return the reason code shown with a row's ``category``, based on its measures."""
    is_indoor, is_outdoor, is_relax = (
        F.col("category") == name for name in ("indoor", "outdoor", "relax")
    )
    return first_match(
        [
            (is_outdoor, "dry_and_mild"),
            (is_indoor & (F.col("rain_probability") >= 50), "rain_likely"),
            (is_indoor & (F.col("wind_speed") >= 10), "strong_wind"),
            (is_indoor, "unpleasant_outside"),
            (is_relax & (F.col("humidity") >= 80), "humid"),
            (is_relax & (F.col("temperature") < 10), "cold"),
            (is_relax, "take_it_easy"),
        ]
    )


# Labels keyed by exclusive upper bound (temperature) and inclusive lower bound (rain probability).
_TEMPERATURE_LABELS_BY_UPPER_BOUND = {8: "cold", 16: "chilly", 26: "mild", 29: "hot"}
_SKY_LABELS_BY_LOWER_BOUND = {60: "rainy", 25: "showery", 12: "cloudy"}


def describe_weather() -> Column:
    """Return a human-readable summary of a row's measures, such as ``mild, clear, dry``."""
    temperature = F.col("temperature")
    rain = F.col("rain_probability")
    humidity = F.col("humidity")
    return F.concat_ws(
        ", ",
        first_match(
            (
                (temperature < bound, label)
                for bound, label in _TEMPERATURE_LABELS_BY_UPPER_BOUND.items()
            ),
            "very hot",
        ),
        first_match(
            (
                (rain >= bound, label)
                for bound, label in _SKY_LABELS_BY_LOWER_BOUND.items()
            ),
            "clear",
        ),
        F.when(humidity >= 78, "humid").when(humidity <= 55, "dry"),
        F.when(F.col("wind_speed") >= 6, "windy"),
    )

"""Constants and date ranges shared by dataset building, training, scoring and monitoring."""

from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

Bounds = tuple[float, float]

# Saved models depend on this feature order.
MEASURES = ("temperature", "rain_probability", "wind_speed", "humidity")

# Ties are broken in favour of the category listed first.
CATEGORIES = ("indoor", "outdoor", "relax")
PROBABILITY_COLUMNS = tuple(f"proba_{category}" for category in CATEGORIES)

# Valid ranges for daytime observations; out-of-range values are data errors.
PHYSICAL_RANGES: dict[str, Bounds] = {
    "temperature": (-40.0, 50.0),
    "rain_probability": (0.0, 100.0),
    "wind_speed": (0.0, 60.0),
    "humidity": (0.0, 100.0),
}

# Request and forecast values are clipped to these ranges.
INPUT_RANGES: dict[str, Bounds] = {
    "temperature": (-10.0, 40.0),
    "rain_probability": (0.0, 100.0),
    "wind_speed": (0.0, 20.0),
    "humidity": (0.0, 100.0),
}

SCORE_RANGE: Bounds = (0.0, 100.0)
DAY_KEY = ("city", "obs_date")
SEED = 42

TRAINING = "training"
HOLDOUT = "holdout"


@dataclass(frozen=True)
class Period:
    """A named date range with inclusive bounds."""

    name: str
    start: date
    end: date

    @property
    def days(self) -> int:
        return (self.end - self.start).days + 1

    def contains(self, date_col: str = "obs_date") -> Column:
        return F.col(date_col).between(self.start, self.end)


@dataclass(frozen=True)
class Calendar:
    """Date ranges for a run's training, holdout and forecast input data."""

    run_date: date = date(2025, 9, 30)
    history_start: date = date(2019, 1, 1)
    holdout_start: date = date(2025, 1, 1)
    publication_lag_days: int = 7
    recent_days: int = 10
    backtest_years: tuple[int, ...] = (2021, 2022, 2023, 2024)

    @property
    def training(self) -> Period:
        return Period(
            TRAINING, self.history_start, self.holdout_start - timedelta(days=1)
        )

    @property
    def holdout(self) -> Period:
        """The holdout period, which ends before the run date to allow for the archive's publication lag."""
        return Period(
            HOLDOUT,
            self.holdout_start,
            self.run_date - timedelta(days=self.publication_lag_days),
        )

    @property
    def history(self) -> Period:
        return Period("history", self.history_start, self.holdout.end)

    @property
    def recent(self) -> Period:
        return Period(
            "recent", self.run_date - timedelta(days=self.recent_days), self.run_date
        )

    def is_training(self, date_col: str = "obs_date") -> Column:
        return F.col(date_col) < self.holdout_start

    def is_holdout(self, date_col: str = "obs_date") -> Column:
        return F.col(date_col) >= self.holdout_start

    def dataset(self, date_col: str = "obs_date") -> Column:
        return F.when(self.is_training(date_col), TRAINING).otherwise(HOLDOUT)


CALENDAR = Calendar()

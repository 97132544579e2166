"""Build features and targets for next-day forecasting.

Training and inference share the same feature functions. Lags and leads are row-based, so missing
dates are skipped rather than imputed. A city has at most one row per date, so its window partition
is bounded by the date range regardless of table size.
"""

from collections.abc import Iterable, Mapping
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fairday.config import CALENDAR, DAY_KEY, MEASURES, Calendar
from fairday.functions.dates import encode_day_of_year
from fairday.operators.buckets import apply_to_groups
from fairday.operators.ordering import top
from fairday.operators.reshape import Keys, explode_variants, named, summarise

SEASON_COLUMNS = ("season_sin", "season_cos")
SERIES = "_series"
_DAY_FIELDS = ("date", *MEASURES)


def measure_columns(*suffixes: str) -> tuple[str, ...]:
    return tuple(f"{measure}_{suffix}" for measure in MEASURES for suffix in suffixes)


TARGET_COLUMNS = measure_columns("next")
_FUTURE_COLUMNS = {*TARGET_COLUMNS, "target_date", "bridges_gap", "following"}


class LeakageError(ValueError):
    """Raised when a feature would use data from after the forecast origin."""


@dataclass(frozen=True)
class ForecastSpec:
    """Forecast configuration: lags and rolling mean window size (both in rows), and quantile levels."""

    lags: tuple[int, ...] = (1, 2)
    window: int = 3
    levels: tuple[float, ...] = (0.1, 0.5, 0.9)

    def __post_init__(self) -> None:
        if min((*self.lags, self.window)) < 1:
            raise LeakageError(
                f"Lags and the window must be positive, not {self.lags} and {self.window}"
            )
        if len(self.levels) < 2 or not all(
            low < high for low, high in zip((0, *self.levels), (*self.levels, 1))
        ):
            raise ValueError(
                f"At least two quantile levels must rise between 0 and 1, unlike {self.levels}"
            )

    @property
    def reach(self) -> int:
        """The lookback: the number of preceding rows needed to build a day's features."""
        return max(*self.lags, self.window - 1, 1)

    @property
    def history(self) -> tuple[str, ...]:
        """Column suffixes for the current day and its lookback rows, latest first."""
        return ("today", *(f"lag{lag}" for lag in range(1, self.reach + 1)))

    @property
    def suffixes(self) -> tuple[str, ...]:
        return (
            "today",
            *(f"lag{lag}" for lag in sorted(set(self.lags))),
            f"mean{self.window}",
            "diff",
        )

    @property
    def input_columns(self) -> tuple[str, ...]:
        return (*measure_columns(*self.suffixes), *SEASON_COLUMNS)

    @property
    def quantiles(self) -> dict[str, float]:
        """Quantile levels keyed by column name, such as ``q10``."""
        return {f"q{100 * level:g}".replace(".", "_"): level for level in self.levels}


SPEC = ForecastSpec()


def require_no_leakage(feature_cols: Iterable[str]) -> None:
    leaked_cols = sorted(_FUTURE_COLUMNS.intersection(feature_cols))
    if leaked_cols:
        raise LeakageError(f"These inputs hold future values: {', '.join(leaked_cols)}")


def with_inputs(histories: DataFrame, spec: ForecastSpec = SPEC) -> DataFrame:
    """Add rolling mean, difference and seasonal features. Requires ``obs_date`` and the history columns."""
    feature_cols = encode_day_of_year(F.col("obs_date"))
    for measure in MEASURES:
        history_cols = [f"{measure}_{suffix}" for suffix in spec.history]
        feature_cols[f"{measure}_mean{spec.window}"] = F.expr(
            f"({' + '.join(history_cols[: spec.window])}) / {spec.window}"
        )
        feature_cols[f"{measure}_diff"] = F.expr(
            f"{history_cols[0]} - {history_cols[1]}"
        )
    return histories.withColumns(feature_cols)


def _day_struct() -> Column:
    return F.struct(
        F.col("obs_date").alias("date"),
        *(F.col(m).cast("double").alias(m) for m in MEASURES),
    )


def city_series(days: DataFrame) -> DataFrame:
    """Collect each city's days into a date-sorted array, so histories and samples can be built without a shuffle."""
    flat_df = days.select("city", _day_struct().alias("day")).select("city", "day.*")

    def collect_series(table: pa.Table) -> pa.Table:
        by_city = table.sort_by("date", null_placement="at_start").group_by(
            "city", use_threads=False
        )
        aggregated = by_city.aggregate([(field, "list") for field in _DAY_FIELDS])
        return aggregated.rename_columns(
            {f"{field}_list": field for field in _DAY_FIELDS}
        )

    schema = flat_df.select(
        "city", *(F.array(field).alias(field) for field in _DAY_FIELDS)
    ).schema.toNullable()
    series = apply_to_groups(flat_df, days.count(), "city", collect_series, schema)
    return series.select("city", F.arrays_zip(*_DAY_FIELDS).alias(SERIES))


def _with_lagged_structs(
    days: DataFrame, offsets: Mapping[str, int], passthrough_cols: Keys
) -> DataFrame:
    """Return each day's key, ``passthrough_cols``, and one day struct per suffix, lagged by its row offset."""
    if SERIES not in days.columns:
        city_window = Window.partitionBy("city").orderBy("obs_date")
        lagged_cols = {
            suffix: F.lag(_day_struct(), offset).over(city_window)
            for suffix, offset in offsets.items()
        }
        return days.select(*DAY_KEY, *passthrough_cols, *named(lagged_cols))

    exploded_df = days.select("*", F.posexplode(SERIES).alias("_place", "_day"))
    lagged_cols = {
        suffix: F.get(SERIES, F.col("_place") - offset)
        for suffix, offset in offsets.items()
    }
    return explode_variants(
        exploded_df,
        passthrough_cols,
        [{"city": F.col("city"), "obs_date": F.col("_day.date"), **lagged_cols}],
    )


def with_lags_and_leads(
    days: DataFrame,
    input_offsets: Mapping[str, int],
    target_offsets: Mapping[str, int],
    passthrough_cols: Keys = (),
) -> DataFrame:
    """Build ``<measure>_<suffix>`` and ``date_<suffix>`` columns for each row offset (negative for a lead).

    Lagged values keep their source date for validation. The job fails if an input is dated after ``obs_date``
    or a target is not, which happens when an offset has the wrong sign or a day is duplicated.
    """
    offsets = {**input_offsets, **target_offsets}
    lagged_df = _with_lagged_structs(days, offsets, passthrough_cols)

    def raise_row_error(message: str) -> Column:
        return F.raise_error(F.concat_ws(" ", F.lit(message), *DAY_KEY))

    is_valid = F.lit(True)
    for suffix in input_offsets:
        is_future_input = F.col(suffix)["date"] > F.col("obs_date")
        is_valid = F.when(
            is_future_input, raise_row_error(f"The input {suffix} lies in the future:")
        ).otherwise(is_valid)
    for suffix in target_offsets:
        is_invalid_target = F.col(suffix)["date"] <= F.col("obs_date")
        is_valid = F.when(
            is_invalid_target, raise_row_error("The target is not after the inputs:")
        ).otherwise(is_valid)
    select_exprs = (
        f"{suffix}.{field} AS {field}_{suffix}"
        for field in _DAY_FIELDS
        for suffix in offsets
    )
    return lagged_df.filter(is_valid).selectExpr(
        *DAY_KEY, *passthrough_cols, *select_exprs
    )


def _history_offsets(spec: ForecastSpec) -> dict[str, int]:
    return {suffix: offset for offset, suffix in enumerate(spec.history)}


def build_histories(
    days: DataFrame, spec: ForecastSpec = SPEC, days_ahead: int = 0
) -> DataFrame:
    """Build the history columns for every day that has enough preceding rows to forecast from.

    If ``days_ahead`` is set, the ``following`` array holds the city's rows dated up to that many days later.
    """
    passthrough_cols = ["following"] if days_ahead else []
    if days_ahead:
        window_sql = f"PARTITION BY city ORDER BY obs_date RANGE BETWEEN 1 FOLLOWING AND {days_ahead:d} FOLLOWING"
        days = days.withColumn("_day", _day_struct()).withColumn(
            "following", F.expr(f"collect_list(_day) OVER ({window_sql})")
        )
    histories = with_lags_and_leads(
        days, _history_offsets(spec), {}, passthrough_cols
    ).filter(F.isnotnull(f"date_{spec.history[-1]}"))
    return histories.select(
        *DAY_KEY, *measure_columns(*spec.history), *passthrough_cols
    )


def samples(
    days: DataFrame,
    calendar: Calendar = CALENDAR,
    bridge_gaps: bool = True,
    spec: ForecastSpec = SPEC,
    reach: int = 0,
) -> DataFrame:
    """Build supervised samples of features and next-row targets, excluding any that cross the training split.

    ``reach`` extends the lookback beyond what the spec needs, so that several specs can use the same samples.
    """
    require_no_leakage(spec.input_columns)
    reach = max(reach, spec.reach)
    lagged_df = with_lags_and_leads(
        days, _history_offsets(spec) | {f"lag{reach}": reach}, {"next": -1}
    )
    first_date_col = f"date_lag{reach}"
    valid_df = lagged_df.filter(
        calendar.is_training(first_date_col) == calendar.is_training("date_next")
    )
    samples_df = with_inputs(valid_df, spec).select(
        *DAY_KEY,
        calendar.dataset().alias("dataset"),
        *measure_columns(*spec.suffixes, "next"),
        *SEASON_COLUMNS,
        *named(
            {
                "target_date": F.col("date_next"),
                "bridges_gap": F.datediff("date_next", first_date_col) != reach + 1,
            }
        ),
    )
    return samples_df if bridge_gaps else samples_df.filter(~F.col("bridges_gap"))


def get_latest_days(days: DataFrame, spec: ForecastSpec = SPEC) -> DataFrame:
    """Return the rows needed for each city's next forecast, ranked by ``recency`` (1 is the latest)."""
    return top(days, ["city"], [F.desc("obs_date")], len(spec.history), "recency")


def build_latest_history(
    newest: DataFrame, spec: ForecastSpec = SPEC, /, **extra_aggs: Column
) -> DataFrame:
    """Pivot the result of :func:`get_latest_days` to one row per city. History columns are null unless ``ready``."""
    has_full_history = F.count("*") == len(spec.history)
    history_aggs = {
        f"{measure}_{suffix}": F.when(
            has_full_history,
            F.expr(f"double(max(if(recency = {recency}, {measure}, null)))"),
        )
        for measure in MEASURES
        for recency, suffix in enumerate(spec.history, start=1)
    }
    return summarise(
        newest,
        ["city"],
        obs_date=F.max("obs_date"),
        ready=has_full_history,
        **history_aggs,
        **extra_aggs,
    )


def latest_inputs(days: DataFrame, spec: ForecastSpec = SPEC) -> DataFrame:
    """Build features to forecast the day after the latest observation, for each city with enough history."""
    features = with_inputs(
        build_latest_history(get_latest_days(days, spec), spec).filter("ready"), spec
    )
    return features.select(
        *DAY_KEY, F.date_add("obs_date", 1).alias("target_date"), *spec.input_columns
    )

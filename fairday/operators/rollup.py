"""Roll up raw hourly readings to one row per city and day."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fairday.config import DAY_KEY, MEASURES, PHYSICAL_RANGES, Period
from fairday.functions.numeric import all_of, all_not_null, first_match
from fairday.operators.reshape import with_pushdown_barrier, keep_last, named
from fairday.session import materialize

FETCHED_DAY_KEY = ("fetch_id", *DAY_KEY)
DAY_SCHEMA = "city string, obs_date date, temperature double, rain_probability int, wind_speed double, humidity int"

# Readings to average, mapped to the decimal places of their daily means.
_DECIMALS = {"temperature": 1, "wind_speed": 1, "humidity": 0}


@dataclass(frozen=True)
class Daytime:
    """The daytime window in local hours, and the minimum precipitation for an hour to count as rainy."""

    first_hour: int = 9
    last_hour: int = 18
    rain_mm: float = 0.1

    @property
    def hours(self) -> range:
        return range(self.first_hour, self.last_hour + 1)

    def slots(self, reading: str) -> list[str]:
        return [f"{reading}_{hour}" for hour in self.hours]

    def covers(self, time_col: str = "obs_time") -> Column:
        return F.hour(time_col).between(self.first_hour, self.last_hour)


DAYTIME = Daytime()


def filter_to_period(hourly: DataFrame, period: Period) -> DataFrame:
    """Filter readings to ``period`` with a predicate that can be pushed down to the scan."""
    start = F.lit(period.start)
    end = F.date_add(F.lit(period.end), 1)
    obs_time = F.col("obs_time")
    return hourly.filter(
        (obs_time >= start.cast("timestamp_ntz"))
        & (obs_time < end.cast("timestamp_ntz"))
    )


def pivot_hours(hourly: DataFrame, daytime: Daytime = DAYTIME) -> DataFrame:
    """Pivot to one row per fetched day, with a column per daytime reading and bitmasks of seen and rainy hours.

    Duplicate rows map to the same hourly slot, so a single aggregation both deduplicates and
    pivots the data, with most of the work done before the shuffle.
    """
    with_hours = hourly.withColumns(
        {
            "obs_date": F.col("obs_time").cast("date"),
            "hour": F.hour("obs_time"),
            "hour_bit": F.when(
                daytime.covers(), F.expr("shiftleft(1, hour(obs_time))")
            ).otherwise(0),
        }
    )
    rainy_bit = F.when(
        F.col("precipitation") >= daytime.rain_mm, F.col("hour_bit")
    ).otherwise(0)
    readings = [
        F.expr(f"max(if(hour = {hour}, {reading}, null)) AS {reading}_{hour}")
        for reading in _DECIMALS
        for hour in daytime.hours
    ]
    return with_hours.groupBy(*FETCHED_DAY_KEY).agg(
        F.bit_or("hour_bit").alias("seen_hours"),
        F.bit_or(rainy_bit).alias("rainy_hours"),
        *readings,
    )


def merge_hour_slots(slots: DataFrame, daytime: Daytime = DAYTIME) -> DataFrame:
    """Merge partial :func:`pivot_hours` rows for the same fetched day."""
    readings = [
        F.expr(f"max({slot}) AS {slot}")
        for reading in _DECIMALS
        for slot in daytime.slots(reading)
    ]
    bitmasks = [F.bit_or(name).alias(name) for name in ("seen_hours", "rainy_hours")]
    return slots.groupBy(*FETCHED_DAY_KEY).agg(*bitmasks, *readings)


def has_all_hours(daytime: Daytime = DAYTIME) -> Column:
    return F.bit_count("seen_hours") == len(daytime.hours)


def _count_non_null(slots: list[str]) -> Column:
    return F.expr(" + ".join(f"int({slot} IS NOT NULL)" for slot in slots))


def _exact_mean(slots: list[str], decimals: int) -> Column:
    """Compute the decimal mean, rounded half to even. Summing whole millionths avoids floating-point error."""
    scaled_sum = F.expr(
        " + ".join(f"coalesce(rint({slot} * 1e6), 0)" for slot in slots)
    )
    return (
        F.rint(
            F.try_divide(scaled_sum, _count_non_null(slots) * 10.0 ** (6 - decimals))
        )
        / 10**decimals
        + 0.0
    )


def validate_days(slots: DataFrame, daytime: Daytime = DAYTIME) -> DataFrame:
    """Compute the four measures of each fetched day and a rejection ``reason``, which is null for valid days."""
    means = {
        reading: _exact_mean(daytime.slots(reading), decimals)
        for reading, decimals in _DECIMALS.items()
    }
    days = slots.select(
        *FETCHED_DAY_KEY,
        F.bit_count("seen_hours").alias("hours_present"),
        (
            F.bit_count("seen_hours") - _count_non_null(daytime.slots("temperature"))
        ).alias("null_temperatures"),
        F.rint(F.bit_count("rainy_hours") * 100 / len(daytime.hours)).alias(
            "rain_probability"
        ),
        *named(means),
    )
    in_range = all_of(
        F.col(measure).between(*bounds) for measure, bounds in PHYSICAL_RANGES.items()
    )
    reason = first_match(
        [
            (F.col("hours_present") != len(daytime.hours), "wrong_hour_count"),
            (F.col("null_temperatures") > 0, "missing_temperature"),
            (~all_not_null(MEASURES), "missing_measure"),
            (~in_range, "out_of_range"),
        ]
    )
    return with_pushdown_barrier(days).withColumn("reason", reason)


def aggregate_fetched_days(hourly: DataFrame, daytime: Daytime = DAYTIME) -> DataFrame:
    return validate_days(pivot_hours(hourly, daytime), daytime)


def flag_unlisted(fetched_days: DataFrame, cities: DataFrame) -> DataFrame:
    """Set ``reason`` to ``unknown_city`` for days whose city is not in ``cities``."""
    known_cities = cities.select("city", F.lit(True).alias("listed"))
    reason = F.when(F.col("listed"), F.col("reason")).otherwise("unknown_city")
    return (
        fetched_days.join(known_cities, "city", "left")
        .withColumn("reason", reason)
        .select(fetched_days.columns)
    )


def valid_days(fetched_days: DataFrame) -> DataFrame:
    """Return the days that passed validation, cast to the column types of the stored dataset."""
    int_cols = {
        measure: F.col(measure).try_cast("int")
        for measure in ("rain_probability", "humidity")
    }
    return (
        fetched_days.filter(F.col("reason").isNull())
        .withColumns(int_cols)
        .select(*DAY_KEY, "fetch_id", *MEASURES)
    )


def newest_fetch(days: DataFrame) -> DataFrame:
    """Keep the row from the latest fetch per city and date. Values from different fetches are never mixed."""
    return keep_last(days, DAY_KEY, ["fetch_id"])


def latest_listed_days(fetched_days: DataFrame, cities: DataFrame) -> DataFrame:
    """Return the latest valid record per date for each city in ``cities``.

    The join runs last, after repeated fetches of a city have been deduplicated to one row per date.
    """
    return (
        newest_fetch(valid_days(fetched_days))
        .join(cities, "city", "left_semi")
        .drop("fetch_id")
    )


def daily_rollup(
    hourly: DataFrame, cities: DataFrame, period: Period, daytime: Daytime = DAYTIME
) -> DataFrame:
    """Build the daily dataset for ``period`` directly from the hourly readings."""
    return latest_listed_days(
        aggregate_fetched_days(
            filter_to_period(hourly, period).filter(daytime.covers()), daytime
        ),
        cities,
    )


def rejected_days(fetched_days: DataFrame) -> DataFrame:
    """Return the days that failed validation; ``covered`` flags those with a valid record in another fetch."""
    fetched_days = materialize(fetched_days.drop(*MEASURES))
    valid_keys = (
        fetched_days.filter(F.col("reason").isNull())
        .select(*DAY_KEY, F.lit(True).alias("covered"))
        .distinct()
    )
    rejected = fetched_days.filter(F.col("reason").isNotNull())
    return rejected.join(valid_keys, list(DAY_KEY), "left").select(
        *FETCHED_DAY_KEY,
        "reason",
        "hours_present",
        "null_temperatures",
        F.col("covered").isNotNull().alias("covered"),
    )

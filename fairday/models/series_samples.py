"""Forecaster training samples for large tables, built inside the tasks that aggregate them.

A sample has about six times as many values as its source row, and transferring them from the JVM to Python costs
more than the arithmetic on them. The city series are therefore sent as they are and expanded within each task.
"""

from collections.abc import Callable, Sequence
from datetime import date
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fairday.config import Calendar
from fairday.functions.dates import encode_day_of_year
from fairday.models import series_statistics as kernel
from fairday.models.blocks import MatrixSource
from fairday.models.sums import sum_by_position
from fairday.models.trend import OFFSET_COLUMNS, Trend, moment_columns, trends_from_sums
from fairday.operators.features import SEASON_COLUMNS, SERIES, ForecastSpec
from fairday.operators.reshape import named
from fairday.session import materialize

_LEAP_YEAR_START = date(2024, 1, 1)


class SeriesSamples:
    """The same samples that :func:`features.samples` builds from city series. ``is_held_out`` takes a sample's date."""

    def __init__(
        self,
        series_df: DataFrame,
        calendar: Calendar,
        spec: ForecastSpec,
        is_held_out: Callable[[Column], Column],
    ):
        days = F.col(SERIES)
        self._rows = series_df.select(
            "city",
            days.alias("days"),
            F.transform(days["date"], is_held_out).alias("held_back"),
        )
        self._inputs = spec.input_columns
        season_encoding = encode_day_of_year(
            F.date_add(F.lit(_LEAP_YEAR_START), F.col("id").cast("int"))
        )
        seasons_df = (
            series_df.sparkSession.range(366, numPartitions=1)
            .withColumns(season_encoding)
            .select(*SEASON_COLUMNS)
        )
        lags = sorted(set(spec.lags))
        seasons = np.vstack(seasons_df.toArrow().columns)
        self._recipe = kernel.SampleSpec(
            lags,
            spec.window,
            spec.reach,
            np.datetime64(calendar.holdout_start),
            seasons,
        )

    def fit_trends(self) -> list[Trend]:
        """Fit two trends in a single pass: one excluding the held-out samples and one on all samples."""
        columns = moment_columns(self._inputs)
        schema = "city string, sums array<array<double>>, products array<double>"
        partials_df = materialize(
            self._rows.mapInArrow(
                partial(kernel.trend_sums, recipe=self._recipe), schema
            )
        )
        products = sum_by_position(
            partials_df.select(F.posexplode("products").alias("position", "value"))
        )
        sums = {name: F.col("own")[index] for index, name in enumerate(columns)}
        exploded_df = partials_df.select(
            "city", F.posexplode("sums").alias("number", "own")
        )
        city_sums_df = exploded_df.select(
            "city", F.expr("shiftleft(1, number) AS selected"), *named(sums)
        ).filter("one > 0")
        return trends_from_sums(
            self._inputs, products.reshape(-1, len(columns), len(columns)), city_sums_df
        )

    def for_boosting(self, trend: Trend, units: Sequence[float]) -> MatrixSource:
        """Return the training data for boosting on the ``trend`` residuals, scaled by each measure's unit."""
        series_df = trend.with_offsets(self._rows).select(
            "days", "held_back", F.array(*OFFSET_COLUMNS).alias("offsets")
        )
        expand = partial(
            kernel.boosting_numbers,
            recipe=self._recipe,
            weights=trend.weights,
            units=np.array(units),
        )
        return MatrixSource(series_df, expand)

"""Summary statistics for the weather measures."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fairday.config import MEASURES, Bounds
from fairday.operators.reshape import Keys, named, explode_measures, summarise

_STATISTICS = {
    "n": F.count,
    "min_value": F.min,
    "max_value": F.max,
    "mean_value": F.avg,
    "std_value": F.stddev_samp,
}


def _aggregates() -> dict[str, Column]:
    return {
        f"{measure}_{name}": agg_fn(F.col(measure).cast("double"))
        for measure in MEASURES
        for name, agg_fn in _STATISTICS.items()
    }


def _unpivot_measures(wide_df: DataFrame, keys: Keys) -> DataFrame:
    long_df = explode_measures(
        wide_df,
        keys,
        lambda measure: {name: F.col(f"{measure}_{name}") for name in _STATISTICS},
    )
    return long_df.filter(F.col("n") > 0)


def measure_statistics(df: DataFrame, keys: Keys) -> DataFrame:
    """Compute summary statistics per key and measure, omitting those with only null values."""
    return _unpivot_measures(summarise(df, keys, **_aggregates()), keys)


def climate_profile(days: DataFrame) -> DataFrame:
    """Compute per-city and overall (city ``*``) statistics in a single scan."""
    scope = F.when(F.grouping("city") == 1, "all").otherwise("city")
    wide_df = days.rollup("city").agg(scope.alias("scope"), *named(_aggregates()))
    return _unpivot_measures(wide_df.fillna({"city": "*"}), ["scope", "city"])


def measure_ranges(days: DataFrame) -> dict[str, Bounds]:
    """Return each measure's minimum and maximum, beyond which a model extrapolates."""
    min_max = days.agg(
        *(
            F.array(F.min(measure), F.max(measure)).cast("array<double>")
            for measure in MEASURES
        )
    )
    ranges = zip(MEASURES, min_max.first(), strict=True)
    return {measure: (low, high) for measure, (low, high) in ranges if low is not None}

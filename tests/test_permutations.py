"""Tests for permuting columns by cyclic shift within hash buckets."""

from datetime import date

from pyspark.sql import Window
from pyspark.sql import functions as F
from rows import make_daily_series

from fairday.config import DAY_KEY, SEED
from fairday.functions import draws
from fairday.operators.splits import with_permuted_columns


def test_permutation_shifts_values_within_buckets_and_drops_unused_columns(make):
    daily_df = make(
        "daily_weather", make_daily_series("Ashby", date(2020, 1, 1), range(90))
    )
    permuted_df = with_permuted_columns(
        daily_df, ["temperature"], repeats=3, rings=40, keep=["label"]
    )
    assert permuted_df.columns == ["temperature", "label", "repeat", "donor"]
    random_key = draws.random_key("permutation", SEED, "repeat", *DAY_KEY)
    values = F.struct("temperature")
    window = Window.partitionBy("repeat", F.pmod(random_key, F.lit(40))).orderBy(
        random_key
    )
    donor = F.coalesce(F.lead(values).over(window), F.first(values).over(window))
    expected_df = daily_df.withColumn("repeat", F.explode(F.lit([1, 2, 3]))).select(
        "temperature", "label", "repeat", donor
    )
    assert sorted(permuted_df.collect()) == sorted(expected_df.collect())

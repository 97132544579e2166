"""Tests for dataset content hashing."""

from datetime import date
from functools import reduce
from hashlib import sha256
from operator import xor

from pyspark.sql import functions as F
from rows import make_daily_series

from fairday.config import DAY_KEY, MEASURES
from fairday.operators import validation


def test_row_hash_sum_is_exact_without_per_row_decimal_cast(make):
    days = make(
        "daily_weather", make_daily_series("Ashby", date(2023, 1, 1), [1, 7, 4] * 70)
    ).select(*DAY_KEY, *MEASURES)
    validated_df = validation.with_validation_errors(days)
    xor_hashes, sum_hashes = zip(
        *validated_df.select(
            F.xxhash64(*days.columns), F.xxhash64(F.lit("sum"), *days.columns)
        ).collect()
    )
    profile_df = validation.profile_datasets(validated_df, [])
    assert (
        profile_df.first().content_hash
        == sha256(
            f"210:{reduce(xor, xor_hashes)}:{sum(sum_hashes)}".encode()
        ).hexdigest()
    )
    assert (
        "sum(cast(xxhash64"
        not in profile_df._jdf.queryExecution().optimizedPlan().toString()
    )

"""Compare the range-bucketed ordering operators with standard window functions on data with a skewed key."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from rows import collect_sorted_tuples

from fairday.operators import ordering


def value_ordered_window():
    return Window.partitionBy("key").orderBy("value", "id")


@pytest.fixture(scope="module")
def rows(spark):
    skewed_key = F.when(F.col("id") % 4 > 0, 0).otherwise(F.col("id") % 37)
    return spark.range(3000).select(
        "id", skewed_key.alias("key"), F.pmod(F.hash("id"), F.lit(50)).alias("value")
    )


def test_with_row_number_matches_window_row_number(rows):
    actual = ordering.with_row_number(rows, ["key"], ["value", "id"], "number")
    assert collect_sorted_tuples(actual, "id", "number") == collect_sorted_tuples(
        rows.withColumn("n", F.row_number().over(value_ordered_window())), "id", "n"
    )
    assert ordering.with_row_number(rows.limit(0), ["key"], ["id"], "number").isEmpty()


@pytest.mark.parametrize("sliced", [True, False])
def test_with_running_totals_matches_window_sum(rows, sliced):
    bucket = F.floor(F.col("value") / 7) if sliced else None
    actual = ordering.with_running_totals(
        rows, ["key"], bucket, ["value", "id"], {"x": F.col("id")}
    )
    expected = rows.withColumns(
        {
            "a": F.sum("id").over(value_ordered_window()),
            "b": F.sum("id").over(Window.partitionBy("key")),
        }
    )
    assert collect_sorted_tuples(
        actual, "id", "x_so_far", "x_total"
    ) == collect_sorted_tuples(expected, "id", "a", "b")


def test_with_previous_matches_window_lag(rows):
    actual = ordering.with_previous(
        rows, ["key"], F.floor(F.col("id") / 100), "id", F.col("value"), "previous"
    )
    expected = rows.withColumn(
        "previous", F.lag("value").over(Window.partitionBy("key").orderBy("id"))
    )
    assert collect_sorted_tuples(actual, "id", "previous") == collect_sorted_tuples(
        expected, "id", "previous"
    )

"""Completeness checks, gap detection and backfill planning for the stored history.

Each city has at most one row per date, so per-city window partitions are bounded by the date range.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fairday.config import DAY_KEY, MEASURES, Period
from fairday.functions.numeric import sum_columns, first_match
from fairday.operators.reshape import explode_variants, named, summarise

# Minimum percentage of a period's days that a city needs for the period to count as complete.
MIN_COVERAGE_PERCENT = 95


def _is_complete(stored_days: Column, period: Period) -> Column:
    return stored_days * 100 >= MIN_COVERAGE_PERCENT * period.days


def _city_date_window() -> Window:
    return Window.partitionBy("city").orderBy("obs_date")


def complete_cities(days_df: DataFrame, period: Period) -> DataFrame:
    counts_df = days_df.filter(period.contains()).groupBy("city").count()
    return counts_df.filter(_is_complete(F.col("count"), period)).select("city")


def upsert_fetched(stored_df: DataFrame, fetched_df: DataFrame) -> DataFrame:
    """Upsert fetched days into the stored history, recording each row's ``origin``."""
    old_df = stored_df.select(*DAY_KEY, F.struct(*MEASURES).alias("old"))
    new_df = fetched_df.select(*DAY_KEY, F.struct(*MEASURES).alias("new"))
    origin = (
        F.when(F.col("new").isNull(), "stored")
        .when(F.col("old").isNull(), "added")
        .otherwise("replaced")
    )
    merged_df = old_df.join(new_df, list(DAY_KEY), "full").withColumns(
        {"day": F.coalesce("new", "old"), "origin": origin}
    )
    return merged_df.select(*DAY_KEY, "day.*", "origin")


def gap_report(
    days_df: DataFrame, cities_df: DataFrame, training_period: Period
) -> DataFrame:
    """Report coverage and gap statistics for each listed or stored city."""
    gaps_df = days_df.withColumn(
        "gap",
        F.datediff("obs_date", F.lag("obs_date").over(_city_date_window())).cast(
            "bigint"
        )
        - 1,
    )
    counts = {
        "stored_days": F.count("*"),
        "missing_days": F.sum("gap"),
        "longest_gap": F.max("gap"),
        "training_days": F.count_if(training_period.contains()),
    }
    stats_df = summarise(
        gaps_df,
        ["city"],
        first_date=F.min("obs_date"),
        last_date=F.max("obs_date"),
        **counts,
    )
    report_df = cities_df.select("city", F.lit(True).alias("listed")).join(
        stats_df, "city", "full"
    )
    report_df = report_df.fillna({"listed": False, **dict.fromkeys(counts, 0)})
    return report_df.withColumn(
        "done", _is_complete(F.col("training_days"), training_period)
    )


def missing_ranges(
    days_df: DataFrame, cities_df: DataFrame, period: Period
) -> DataFrame:
    """Find each listed city's missing date ranges without generating a row per missing date."""
    listed_df = cities_df.select("city")
    stored_df = (
        days_df.filter(period.contains())
        .select(*DAY_KEY)
        .join(listed_df, "city", "left_semi")
    )
    sentinels = [F.date_sub(F.lit(period.start), 1), F.date_add(F.lit(period.end), 1)]
    padded_df = stored_df.unionByName(
        explode_variants(listed_df, ["city"], ({"obs_date": day} for day in sentinels))
    )
    gaps_df = padded_df.select(
        "city",
        F.date_add(F.lag("obs_date").over(_city_date_window()), 1).alias("gap_start"),
        F.date_sub("obs_date", 1).alias("gap_end"),
    )
    leading = F.col("gap_start") == period.start
    trailing = F.col("gap_end") == period.end
    gap_kind = first_match(
        [(leading & trailing, "all"), (leading, "leading"), (trailing, "trailing")],
        "inner",
    )
    ranges_df = gaps_df.withColumns(
        {"gap_days": F.datediff("gap_end", "gap_start") + 1, "gap_kind": gap_kind}
    )
    return ranges_df.filter(F.col("gap_days") > 0)


def _calendar_years(period: Period) -> list[Period]:
    return [
        Period(
            f"{period.name}_{year}",
            max(period.start, date(year, 1, 1)),
            min(period.end, date(year, 12, 31)),
        )
        for year in range(period.start.year, period.end.year + 1)
    ]


def pending_chunks(
    days_df: DataFrame, cities_df: DataFrame, periods: Sequence[Period]
) -> DataFrame:
    """Return one archive request per calendar year of each listed city's incomplete periods."""
    chunks = {period: _calendar_years(period) for period in periods}
    counts = {
        year.name: F.count_if(year.contains())
        for years in chunks.values()
        for year in years
    }
    coverage_df = cities_df.join(
        days_df.groupBy("city").agg(*named(counts)), "city", "left"
    ).fillna(0, list(counts))
    requests = (
        {
            "dataset": F.lit(period.name),
            "chunk_start": F.lit(year.start),
            "chunk_end": F.lit(year.end),
            "stored_days": F.col(year.name),
            "done": _is_complete(
                sum_columns(F.col(chunk.name) for chunk in years), period
            ),
        }
        for period, years in chunks.items()
        for year in years
    )
    pending_df = explode_variants(
        coverage_df, ["city", "latitude", "longitude"], requests
    ).filter(~F.col("done"))
    return pending_df.select(
        "city",
        "dataset",
        "chunk_start",
        "chunk_end",
        "latitude",
        "longitude",
        "stored_days",
    )

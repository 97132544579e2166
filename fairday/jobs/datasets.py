"""Build daily datasets from hourly readings and resume interrupted builds."""

import logging
from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fairday.config import CALENDAR, DAY_KEY, MEASURES, Period
from fairday.operators import coverage, rollup
from fairday.operators.validation import InvalidDatasetError, require_valid
from fairday.session import run_concurrently, materialize
from fairday.sources.commits import Table
from fairday.sources.tables import create_small_dataframe

log = logging.getLogger(__name__)


def build_datasets(
    hourly_df: DataFrame,
    cities_df: DataFrame,
    output_dir: str,
    periods: Sequence[Period] = (CALENDAR.training, CALENDAR.holdout),
    force: bool = False,
) -> DataFrame:
    """Write one CSV dataset per period under ``output_dir`` and return their union.

    Existing datasets are reused unless ``force`` is set. Invalid daily records and records for unknown
    cities go to ``<period>_quarantine``. No dataset is written unless all of them pass validation.
    Rebuilding an existing dataset with no valid records raises ``InvalidDatasetError``.
    """
    tables = {
        period: Table(hourly_df.sparkSession, f"{output_dir}/{period.name}", "csv")
        for period in periods
    }
    tables_to_build = {
        period: table for period, table in tables.items() if force or not table.exists()
    }
    if tables_to_build:
        _write_datasets(hourly_df, cities_df, tables_to_build)
    empty_df = create_small_dataframe(hourly_df.sparkSession, [], rollup.DAY_SCHEMA)
    dataset_dfs = (
        _from_file_schema(table.read(like=empty_df)).select(
            *DAY_KEY, F.lit(period.name).alias("dataset"), *MEASURES
        )
        for period, table in tables.items()
    )
    return reduce(DataFrame.unionByName, dataset_dfs)


def _to_file_schema(daily_df: DataFrame) -> DataFrame:
    """Rename ``obs_date`` to ``date`` so that built datasets can be ingested like any delivered file."""
    return daily_df.withColumnRenamed("obs_date", "date")


def _from_file_schema(daily_df: DataFrame) -> DataFrame:
    return daily_df.withColumnRenamed("date", "obs_date")


def _write_datasets(
    hourly_df: DataFrame, cities_df: DataFrame, tables: dict[Period, Table]
) -> None:
    spark = hourly_df.sparkSession
    build_period = Period(
        "due",
        min(period.start for period in tables),
        max(period.end for period in tables),
    )
    fetched_df = materialize(
        rollup.aggregate_fetched_days(rollup.filter_to_period(hourly_df, build_period))
    )
    daily_df = materialize(rollup.latest_listed_days(fetched_df, cities_df))
    rejected_df = rollup.flag_unlisted(fetched_df, cities_df).filter(
        F.col("reason").isNotNull()
    )
    checks = (
        partial(
            require_valid,
            daily_df.filter(period.contains()),
            period.name,
            allow_empty=True,
        )
        for period in tables
    )
    writes = []
    for (period, table), fingerprint in zip(
        tables.items(), run_concurrently(spark, checks), strict=True
    ):
        writes.append(
            partial(
                Table(spark, f"{table.path}_quarantine").replace,
                rejected_df.filter(period.contains()),
            )
        )
        if fingerprint.row_count:
            dataset_df = daily_df.filter(period.contains()).sortWithinPartitions(
                *DAY_KEY
            )
            writes.append(partial(table.replace, _to_file_schema(dataset_df)))
        elif table.exists():
            raise InvalidDatasetError(
                f"No usable day falls in the {period.name} period, so it cannot be rebuilt"
            )
        else:
            log.warning(
                "No usable day falls in the %s period, so that dataset is not written",
                period.name,
            )
    run_concurrently(spark, writes)


def resume_build(
    existing_df: DataFrame | None,
    hourly_df: DataFrame,
    cities_df: DataFrame,
    output_dir: str,
    period: Period = CALENDAR.training,
) -> DataFrame:
    """Upsert daily records for incomplete cities into a period's dataset and return it with an ``origin`` column.

    Start from ``existing_df`` if given, otherwise from the dataset under ``output_dir``. The merged result has
    the same layout as a full build and replaces the dataset under ``output_dir`` only after passing validation.
    """
    spark = hourly_df.sparkSession
    table = Table(spark, f"{output_dir}/{period.name}", "csv")
    daily_df = (
        _from_file_schema(table.read()) if existing_df is None else existing_df
    ).filter(period.contains())
    pending_cities_df = cities_df.join(
        coverage.complete_cities(daily_df, period), "city", "left_anti"
    )
    merged_df = materialize(
        coverage.upsert_fetched(
            daily_df, rollup.daily_rollup(hourly_df, pending_cities_df, period)
        )
    )
    table.replace(
        _to_file_schema(merged_df.drop("origin")),
        check=lambda staged_df: require_valid(
            _from_file_schema(staged_df), period.name, allow_empty=True
        ),
    )
    missing_cities_df = cities_df.join(
        merged_df.select("city").distinct(), "city", "left_anti"
    )
    Table(spark, f"{table.path}_cities_without_rows").replace(missing_cities_df)
    return merged_df

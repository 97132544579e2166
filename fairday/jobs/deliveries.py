"""Ingest externally delivered CSV datasets: validate them, load whole files, or upsert their rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fairday.config import DAY_KEY, MEASURES
from fairday.operators.dataset_files import upsert_delivered, parse_lines
from fairday.operators.validation import (
    first_validation_error,
    profile_datasets,
    is_valid_dataset,
)
from fairday.session import cached, run_concurrently
from fairday.sources.commits import Table


def _get_validation_results(parsed_df: DataFrame) -> DataFrame:
    return profile_datasets(parsed_df, ["file_id"]).select(
        "file_id", is_valid_dataset().alias("passed"), "row_count", "findings"
    )


def validate_files(lines_df: DataFrame, output_dir: str) -> DataFrame:
    """Write a JSON report with each file's validation status and findings, and return the findings."""
    report_table = Table(
        lines_df.sparkSession, f"{output_dir}/validation_report", "json"
    )
    report_table.replace(_get_validation_results(parse_lines(lines_df)))
    return report_table.read().select("file_id", F.inline("findings"))


def load_files(lines_df: DataFrame, output_dir: str) -> DataFrame:
    """Append the files that pass validation to a typed table and return its contents.

    A file with any validation error is rejected entirely and recorded in ``rejected_files``.
    Previously processed files are skipped.
    """
    loaded_table, rejected_table = (
        Table(lines_df.sparkSession, f"{output_dir}/{name}")
        for name in ("loaded_days", "rejected_files")
    )
    with cached(parse_lines(loaded_table.unseen(lines_df, "file_id"))) as parsed_df:
        rejected_table.append_unseen(
            _get_validation_results(parsed_df).filter(~F.col("passed")), "file_id"
        )
        accepted_df = rejected_table.unseen(parsed_df.filter("is_row"), "file_id")
        loaded_table.append(accepted_df.select("file_id", *DAY_KEY, *MEASURES))
    return loaded_table.read()


def upsert_files(
    lines_df: DataFrame, existing_df: DataFrame, output_dir: str
) -> DataFrame:
    """Upsert valid rows into the daily table under ``output_dir``, seeded from ``existing_df`` on the first run."""
    spark = lines_df.sparkSession
    daily_table = Table(spark, f"{output_dir}/days")
    quarantine_table = Table(spark, f"{output_dir}/rejected_rows")
    parsed_df = parse_lines(lines_df).filter("is_row")
    with cached(
        parsed_df.select(
            "file_id",
            "line_no",
            *DAY_KEY,
            *MEASURES,
            first_validation_error().alias("reason"),
        )
    ) as validated_df:
        is_valid = F.col("reason").isNull()
        merged_df = upsert_delivered(
            daily_table.read() if daily_table.exists() else existing_df,
            validated_df.filter(is_valid),
        )
        run_concurrently(
            spark,
            [
                lambda: daily_table.replace(merged_df),
                lambda: quarantine_table.append_unseen(
                    validated_df.filter(~is_valid), "file_id"
                ),
            ],
        )
    return daily_table.read()

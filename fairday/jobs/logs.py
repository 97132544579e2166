"""Jobs that ingest raw logs into tables."""

from pyspark.sql import DataFrame

from fairday.operators import access_log, prediction_log
from fairday.session import cached, run_concurrently
from fairday.sources.commits import Table


def ingest_prediction_log(lines: DataFrame, output_dir: str) -> DataFrame:
    """Append new entries to the typed log table and return it. Malformed lines are quarantined in ``broken_lines``."""
    spark = lines.sparkSession
    entries = Table(spark, f"{output_dir}/log_entries")
    quarantine = Table(spark, f"{output_dir}/broken_lines")
    new_lines = quarantine.unseen(entries.unseen(lines, "line_id"), "line_id")
    with cached(prediction_log.parse(new_lines)) as parsed:
        valid_entries = parsed.filter("is_entry").select(*prediction_log.ENTRY_COLUMNS)
        run_concurrently(
            spark,
            [
                lambda: entries.append(valid_entries),
                lambda: quarantine.append(prediction_log.malformed_lines(parsed)),
            ],
        )
    return entries.read()


def export_failed_calls(log: DataFrame, output_dir: str) -> DataFrame:
    """Write the failed calls from the access log as JSON Lines and return them."""
    failures = Table(log.sparkSession, f"{output_dir}/failed_calls", "json")
    failures.replace(access_log.failed_calls(log))
    return failures.read()

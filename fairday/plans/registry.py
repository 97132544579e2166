"""Model registry queries and reports."""

from pyspark.sql import DataFrame, SparkSession

from fairday.jobs.registry import Registry
from fairday.operators import registry
from fairday.session import new_run_folder
from fairday.sources.tables import read_table


def registry_record_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Record the training runs in a new registry, which assigns version numbers per model."""
    model_registry = Registry(spark, new_run_folder(spark, "models"))
    model_registry.record(read_table(spark, folder, "model_runs"))
    return model_registry.listing()


def registry_latest_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest version and artifact location of each model, including trials."""
    runs_df = read_table(spark, folder, "model_runs").select(
        "model_name", "run_id", "artifact", "created_at"
    )
    return registry.latest_runs(runs_df)


def registry_headline_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Return the headline metrics for the latest version of each main model."""
    return registry.headline_metrics(read_table(spark, folder, "model_runs"))


def registry_metric_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return each metric by model version, with its previous value and whether the dataset changed."""
    return registry.metric_history(read_table(spark, folder, "model_runs"))

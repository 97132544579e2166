"""Versions and metrics of training runs. Runs are ordered by ``run_id`` because of clock skew."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fairday.functions.members import as_number, as_object
from fairday.functions.numeric import lookup
from fairday.operators.json_lines import with_json_object
from fairday.operators.ordering import with_row_number, with_previous
from fairday.operators.reshape import record, summarise
from fairday.session import materialize

# The metrics reported for each main model.
HEADLINE_METRICS = {
    "category-classifier": ["test_accuracy", "holdout_accuracy"],
    "next-day-forecast": ["walk_forward_temperature_mae"],
    "comfort-regressor": ["test_mae", "noise_floor_mae"],
    "weather-type-clustering": ["n_clusters", "silhouette"],
}

# The metric used to evaluate a new run of each model.
PRIMARY_METRICS = {
    "category-classifier": "test_accuracy",
    "next-day-forecast": "walk_forward_temperature_mae",
    "comfort-regressor": "test_mae",
    "weather-type-clustering": "silhouette",
}

_VERSIONS_PER_SLICE = 10_000


def version_name(version_no: Column) -> Column:
    return F.concat(F.lit("v"), version_no.cast("string"))


def _latest_versions(registry: DataFrame) -> DataFrame:
    return summarise(registry, ["model_name"], last_version_no=F.max("version_no"))


def with_versions(runs: DataFrame, registry: DataFrame | None = None) -> DataFrame:
    """Add each run's ``version_no``, continuing from the model's latest version in ``registry``."""
    versioned = with_row_number(runs, ["model_name"], ["run_id"], "version_no")
    if registry is None:
        return versioned
    joined = versioned.join(_latest_versions(registry), "model_name", "left")
    return joined.select(
        *runs.columns,
        (F.col("version_no") + F.zeroifnull("last_version_no")).alias("version_no"),
    )


def listing(registry: DataFrame) -> DataFrame:
    """List all registered runs with their version and a per-model ``is_latest`` flag."""
    latest = _latest_versions(registry).withColumn(
        "version_no", F.col("last_version_no")
    )
    return registry.join(latest, ["model_name", "version_no"], "left").select(
        "run_id",
        "model_name",
        version_name(F.col("version_no")).alias("version"),
        F.col("last_version_no").isNotNull().alias("is_latest"),
        "artifact",
        "created_at",
        "git_sha",
        F.col("dataset.sha256").alias("data_sha256"),
        F.col("dataset.row_count").alias("data_rows"),
        "metrics",
    )


def latest_runs(runs: DataFrame) -> DataFrame:
    """Return the latest run of each model, with its ``version``."""
    latest_run = F.max_by(
        F.struct(*(name for name in runs.columns if name != "model_name")), "run_id"
    )
    latest = summarise(
        runs, ["model_name"], version=version_name(F.count("*")), last=latest_run
    )
    return latest.select("model_name", "version", "last.*")


def headline_metrics(runs: DataFrame) -> DataFrame:
    """Return the headline metrics for the latest version of each main model."""
    main_runs = runs.filter(F.col("model_name").isin(*HEADLINE_METRICS)).select(
        "model_name",
        "run_id",
        "created_at",
        F.col("dataset.sha256").alias("data_sha256"),
        "metrics",
    )
    latest = with_json_object(latest_runs(main_runs), "metrics", "document")
    exploded = latest.withColumn(
        "metric", F.explode(lookup(F.col("model_name"), HEADLINE_METRICS))
    )
    value = as_number(F.try_element_at(as_object(F.col("document")), "metric")).alias(
        "metric_value"
    )
    metrics = exploded.select(
        "model_name", "metric", value, "version", "run_id", "created_at", "data_sha256"
    )
    return metrics.filter(F.col("metric_value").isNotNull())


def _flatten_metrics(fields: Column) -> Column:
    """Flatten an object's numeric fields up to one level of nesting, naming nested ones ``outer.inner``."""

    def flatten_field(outer: Column) -> Column:
        def to_nested_metric(inner: Column) -> Column:
            return record(
                metric=F.concat_ws(".", outer["key"], inner["key"]),
                metric_value=as_number(inner["value"]),
            )

        top_level_metric = F.array(
            record(metric=outer["key"], metric_value=as_number(outer["value"]))
        )
        return F.coalesce(
            F.transform(F.map_entries(as_object(outer["value"])), to_nested_metric),
            top_level_metric,
        )

    return F.filter(
        F.flatten(F.transform(F.map_entries(fields), flatten_field)),
        lambda m: m["metric_value"].isNotNull(),
    )


def metric_history(runs: DataFrame) -> DataFrame:
    """Return each run's numeric metrics, each with its previous recorded value for the same model."""
    versioned = with_versions(
        runs.select("run_id", "model_name", "dataset.sha256", "metrics")
    )
    parsed = with_json_object(versioned, "metrics", "document")
    flattened = parsed.withColumn(
        "flat", _flatten_metrics(as_object(F.col("document")))
    )
    # A dotted key can collide with a flattened nested key; as with duplicate JSON keys, keep the last.
    reversed_names = F.reverse(F.col("flat.metric"))
    deduplicated = F.filter(
        "flat",
        lambda m, i: F.array_position(reversed_names, m["metric"])
        == F.array_size("flat") - i,
    )
    metrics = materialize(
        flattened.select(
            "run_id", "model_name", "version_no", "sha256", F.inline(deduplicated)
        )
    )
    version_slice = F.floor(F.col("version_no") / _VERSIONS_PER_SLICE)
    history = with_previous(
        metrics,
        ["model_name", "metric"],
        version_slice,
        "version_no",
        F.struct("metric_value", "sha256"),
        "previous",
    )
    return history.select(
        "run_id",
        "metric",
        "model_name",
        "version_no",
        "metric_value",
        F.col("previous.metric_value").alias("previous_value"),
        (F.col("sha256") != F.col("previous.sha256")).alias("data_changed"),
    )

"""Schemas and readers for the input tables."""

from collections.abc import Mapping, Sequence
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fairday.session import allow_duplicate_json_keys, ensure_min_partitions

SCHEMAS = {
    "cities": "city string, list_no bigint, latitude double, longitude double",
    "hourly_weather": """
        fetch_id bigint, fetched_at timestamp, city string, obs_time timestamp_ntz,
        temperature double, humidity double, wind_speed double, precipitation double""",
    "daily_weather": """
        city string, obs_date date, temperature double, rain_probability int, wind_speed double,
        humidity int, label string, comfort_score double""",
    "dataset_lines": "file_id bigint, line_no bigint, line string",
    "evaluation_rows": """
        row_id bigint, model_version string, city string, obs_date date, label string,
        proba_indoor double, proba_outdoor double, proba_relax double, rival_category string,
        comfort_score double, predicted_score double,
        forecasts array<struct<measure: string, actual: double, q10: double, q50: double, q90: double>>""",
    "model_runs": """
        run_id bigint, model_name string, artifact string, task string, created_at timestamp,
        git_sha string, git_dirty boolean,
        dataset struct<path: string, sha256: string, row_count: bigint, city_count: bigint,
                       date_from: string, date_to: string>,
        params string, metrics string""",
    "predict_requests": "request_id bigint, received_at timestamp, path string, body string",
    "prediction_log": "line_id bigint, line string",
    "access_log": """
        request_id string, logged_at timestamp, method string, path string, status int,
        duration_ms double, remote_addr string""",
    "places": """
        place_id bigint, provider string, kind string, name string, display_name string,
        latitude double, longitude double, rating double, rating_count int,
        address struct<province: string, state: string, city: string, town: string,
                       village: string, county: string>""",
    "plan_requests": """
        request_id bigint, received_at timestamp, category string, area string, latitude double,
        longitude double, start_time string, end_time string, radius_km double, wishes string""",
    "shared_plans": "line_id bigint, line string",
}

# Raw text compresses so well that a single split can be expensive to parse. Repartitioning on these keys balances it.
_RAW_TEXT_TABLE_KEYS = {
    "dataset_lines": "line_no",
    "predict_requests": "request_id",
    "prediction_log": "line_id",
}
_JSON_TABLES = ("model_runs", "predict_requests", "prediction_log", "shared_plans")


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``folder/name.parquet`` with its declared schema."""
    if name in _JSON_TABLES:
        allow_duplicate_json_keys(spark)
    df = spark.read.schema(SCHEMAS[name]).parquet(table_path(folder, name))
    return (
        ensure_min_partitions(df, _RAW_TEXT_TABLE_KEYS[name])
        if name in _RAW_TEXT_TABLE_KEYS
        else df
    )


def read_tables(spark: SparkSession, folder: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, folder, name) for name in names]


def create_small_dataframe(
    spark: SparkSession, rows: Sequence[Mapping[str, Any]], schema: str
) -> DataFrame:
    """Create a DataFrame from a few rows, such as one per model, using Arrow so that no Python worker is needed."""
    spark_schema = StructType.fromDDL(schema)
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), to_arrow_schema(spark_schema)), spark_schema
    )

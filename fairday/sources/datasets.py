"""Readers for daily datasets stored as committed tables, CSV or Parquet."""

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fairday.config import MEASURES
from fairday.operators.validation import require_valid
from fairday.sources.commits import Table

_TARGET_TYPES = {"label": "string", "comfort_score": "double"}


def read_dataset(spark: SparkSession, path: str, validate: bool = True) -> DataFrame:
    """Read a committed table, a ``.csv`` file with a header, or Parquet, in the standard column order.

    The date column may be named ``date`` or ``obs_date``. Existing labels and scores are preserved.
    """
    table = Table(spark, path)
    if table.exists():
        daily_df = table.read()
    elif path.endswith(".csv"):
        daily_df = spark.read.csv(path, header=True, escape='"')
    else:
        daily_df = spark.read.parquet(path)
    daily_df = daily_df.withColumnRenamed("date", "obs_date")
    if validate:
        require_valid(daily_df, path)
    column_types = {
        "city": "string",
        "obs_date": "date",
        **dict.fromkeys(MEASURES, "double"),
    }
    column_types |= {
        name: dtype for name, dtype in _TARGET_TYPES.items() if name in daily_df.columns
    }
    return daily_df.select(
        *(
            F.col(name).try_cast(dtype).alias(name)
            for name, dtype in column_types.items()
        )
    )


def read_datasets(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Read and union multiple datasets, such as the training and holdout sets."""
    return reduce(DataFrame.unionByName, map(partial(read_dataset, spark), paths))

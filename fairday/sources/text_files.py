"""Readers that load raw CSV and JSON Lines files as the input tables that jobs expect."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fairday.functions.numeric import all_not_null
from fairday.functions.text import is_blank
from fairday.operators.ordering import with_row_number
from fairday.session import allow_duplicate_json_keys, materialize
from fairday.sources.commits import Table
from fairday.sources.tables import SCHEMAS

_BYTE_ORDER_MARK = "\\A\ufeff"
_PATH_HASH_MODULUS = 2**31
_REQUIRED_ACCESS_FIELDS = ("request_id", "logged_at", "method", "path", "status")


def _read_lines_with_position(
    spark: SparkSession, paths: str | Sequence[str]
) -> DataFrame:
    """Read lines with their source ``file``. Sorting by ``split`` and ``position`` restores each file's line order."""
    raw_df = spark.read.text(paths if isinstance(paths, str) else list(paths))
    return materialize(
        raw_df.select(
            F.col("_metadata.file_path").alias("file"),
            F.col("_metadata.file_modification_time").alias("modified"),
            F.col("_metadata.file_block_start").alias("split"),
            F.monotonically_increasing_id().alias("position"),
            F.regexp_replace("value", _BYTE_ORDER_MARK, "").alias("line"),
        )
    )


def read_dataset_files(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Read CSV files as raw lines with the columns ``file``, ``file_id``, ``line_no`` and ``line``.

    ``file_id`` combines the file's modification time in seconds with a hash of its path, so newer
    files have higher IDs and a file's ID does not depend on which other files are read.
    """
    file_id = F.unix_seconds("modified") * _PATH_HASH_MODULUS + F.pmod(
        F.xxhash64("file"), F.lit(_PATH_HASH_MODULUS)
    )
    lines_df = _read_lines_with_position(spark, paths).withColumn("file_id", file_id)
    if (
        not lines_df.groupBy("file_id")
        .agg(F.count_distinct("file").alias("files"))
        .filter(F.col("files") > 1)
        .isEmpty()
    ):
        raise ValueError(
            "Two files got the same id; change the modification time of one"
        )
    return with_row_number(
        lines_df, ["file_id"], ["split", "position"], "line_no"
    ).select("file", "file_id", "line_no", "line")


def read_log_files(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Read the files of one JSON Lines log in path order, with the columns ``line_id`` and ``line``.

    IDs are assigned sequentially from the first line of the first file. Always pass every file of
    the log, so that IDs stay stable as new lines are appended.
    """
    allow_duplicate_json_keys(spark)
    lines_df = with_row_number(
        _read_lines_with_position(spark, paths),
        [],
        ["file", "split", "position"],
        "line_id",
    )
    return lines_df.select("line_id", "line")


def read_access_log_files(
    spark: SparkSession, paths: str | Sequence[str], quarantine_path: str
) -> DataFrame:
    """Read a JSON Lines access log with the ``access_log`` schema.

    Blank lines are skipped. Malformed or incomplete records go to the table at ``quarantine_path``, with their
    ``missing`` fields. ``timestamp``, the field name web servers use, is accepted as a fallback for ``logged_at``.
    """
    raw_df = spark.read.text(paths if isinstance(paths, str) else list(paths)).filter(
        ~is_blank(F.col("value"))
    )
    parsed_fields = F.inline(
        F.array(F.from_json("value", f"{SCHEMAS['access_log']}, timestamp timestamp"))
    )
    lines_df = raw_df.select(
        F.col("_metadata.file_path").alias("file"),
        F.col("value").alias("line"),
        parsed_fields,
    )
    lines_df = lines_df.withColumn("logged_at", F.coalesce("logged_at", "timestamp"))
    missing_fields = F.array_compact(
        F.array(*(F.when(F.isnull(field), field) for field in _REQUIRED_ACCESS_FIELDS))
    )
    is_complete = all_not_null(_REQUIRED_ACCESS_FIELDS)
    Table(spark, quarantine_path).replace(
        lines_df.filter(~is_complete).select(
            "file", "line", missing_fields.alias("missing")
        )
    )
    return lines_df.filter(is_complete).drop("file", "line", "timestamp")

"""Parse, hash and upsert CSV datasets ingested as numbered lines."""

import hashlib
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fairday.config import DAY_KEY, MEASURES
from fairday.functions.text import (
    split_csv_line,
    csv_unquote,
    non_empty,
    parse_date,
    parse_decimal,
)
from fairday.operators.reshape import (
    keep_last,
    named,
    summarise,
    with_expensive_columns,
)
from fairday.operators.validation import (
    REQUIRED_COLUMNS,
    profile_datasets,
    with_range_errors,
)

# Salt the header join by stripe (a block of lines) so that a large file does not skew the join key.
_STRIPE_LINES = 4096
_MAX_STRIPES = 4096

_CHUNK_LINES = 1024


def _stripe_id() -> Column:
    return F.pmod(F.floor(F.col("line_no") / _STRIPE_LINES), F.lit(_MAX_STRIPES)).alias(
        "stripe"
    )


def _has_text() -> Column:
    return F.trim("line") != ""


def _headers(lines: DataFrame) -> DataFrame:
    """Return the header line number and required column positions (``places``) per file and stripe."""
    first_lines = summarise(
        lines.filter(_has_text()),
        ["file_id", _stripe_id()],
        line_no=F.min("line_no"),
        line=F.min_by("line", "line_no"),
    )
    # Each window partition holds one row per stripe, regardless of file size.
    file_window = Window.partitionBy("file_id")
    headers = first_lines.withColumns(
        {
            "header_no": F.min("line_no").over(file_window),
            "header": F.min_by("line", "line_no").over(file_window),
        }
    )
    header_names = F.transform(split_csv_line(F.col("header")), csv_unquote)
    positions = F.transform(
        F.lit(list(REQUIRED_COLUMNS)),
        lambda name: F.array_position(header_names, name) - 1,
    )
    return headers.select(
        "file_id", "stripe", "header_no", positions.cast("array<int>").alias("places")
    )


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse each line into typed values and validation errors. ``is_row`` is false for headers and blank lines."""
    joined_df = lines.select("*", _stripe_id()).join(
        _headers(lines), ["file_id", "stripe"], "left"
    )
    is_row = _has_text() & (F.col("line_no") > F.col("header_no"))
    split_df = joined_df.withColumns(
        {"is_row": is_row, "fields": F.when(is_row, split_csv_line(F.col("line")))}
    )
    quoted_df = split_df.withColumns(
        {
            f"{column}_text": F.get("fields", F.col("places")[i])
            for i, column in enumerate(REQUIRED_COLUMNS)
        }
    )
    text_cols = {column: F.col(f"{column}_text") for column in REQUIRED_COLUMNS}
    unquoted_df = quoted_df.withColumns(
        {
            f"{column}_text": non_empty(csv_unquote(field))
            for column, field in text_cols.items()
        }
    )
    typed_df = with_expensive_columns(
        unquoted_df,
        city=text_cols["city"],
        obs_date=parse_date(text_cols["date"]),
        **{measure: parse_decimal(text_cols[measure]) for measure in MEASURES},
    )
    error_cols = {}
    for i, (column, name) in enumerate(
        zip(REQUIRED_COLUMNS, (*DAY_KEY, *MEASURES), strict=True)
    ):
        error_cols[f"{column}_fault"] = (
            F.when(F.col(name).isNotNull() | ~F.col("is_row"), None)
            .when(F.col("places")[i] < 0, "missing_column")
            .when(text_cols[column].isNull(), "missing_value")
            .otherwise("bad_date" if column == "date" else "not_number")
        )
    return with_range_errors(
        typed_df.select(
            "file_id", "line_no", "is_row", *DAY_KEY, *MEASURES, *named(error_cols)
        )
    )


def file_hashes(lines: DataFrame) -> DataFrame:
    """Compute the SHA-256 hash and size in bytes of each file.

    SHA-256 is sequential, so each file must be hashed by a single task. Lines are sorted and
    concatenated into chunks in parallel, and the chunks are then streamed into the hash in order.
    """

    def hash_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        for file_id, chunks in groupby(rows, itemgetter("file_id")):
            digest, size = hashlib.sha256(), 0
            for chunk in chunks:
                digest.update(chunk["bytes"])
                size += len(chunk["bytes"])
            yield pa.record_batch(
                {
                    "file_id": [file_id],
                    "sha256": [digest.hexdigest()],
                    "size_bytes": [size],
                }
            )

    sorted_lines = F.sort_array(F.collect_list(F.struct("line_no", "line")))["line"]
    chunk_text = F.concat(F.array_join(sorted_lines, "\n"), F.lit("\n"))
    chunk_no = F.floor(F.col("line_no") / _CHUNK_LINES).alias("chunk_no")
    chunks = summarise(lines, ["file_id", chunk_no], bytes=chunk_text.cast("binary"))
    sorted_chunks = chunks.repartition("file_id").sortWithinPartitions(
        "file_id", "chunk_no"
    )
    return sorted_chunks.mapInArrow(
        hash_files, "file_id bigint, sha256 string, size_bytes bigint"
    )


def fingerprint_files(lines: DataFrame) -> DataFrame:
    """Return the hash, size, row and city counts and date range of every file, including invalid ones."""
    headers = summarise(
        _headers(lines), ["file_id"], has_city=F.max(F.col("places")[0] >= 0)
    )
    profiles = profile_datasets(parse_lines(lines), ["file_id"], faults={})
    city_count = F.when(F.col("has_city"), F.col("city_count"))
    files = (
        file_hashes(lines).join(profiles, "file_id").join(headers, "file_id", "left")
    )
    return files.select(
        "file_id",
        "sha256",
        "size_bytes",
        "row_count",
        city_count.alias("city_count"),
        "date_from",
        "date_to",
    )


def upsert_delivered(existing_df: DataFrame, updates_df: DataFrame) -> DataFrame:
    """Upsert validated rows into the stored days, keeping the last line of the latest file for each key."""
    lineage_cols = ["file_id", "line_no"]
    columns = [
        *DAY_KEY,
        *(F.col(measure).cast("double") for measure in MEASURES),
        *lineage_cols,
    ]
    existing_df = existing_df.withColumns(
        {
            name: F.lit(None).cast("bigint")
            for name in lineage_cols
            if name not in existing_df.columns
        }
    )
    existing_df, has_source_file = (
        existing_df.select(columns),
        F.col("file_id").isNotNull(),
    )
    latest_df = keep_last(
        updates_df.select(columns).unionByName(existing_df.filter(has_source_file)),
        DAY_KEY,
        lineage_cols,
    )
    return existing_df.join(latest_df, list(DAY_KEY), "left_anti").unionByName(
        latest_df
    )

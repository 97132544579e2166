"""Validate prediction requests and log the responses."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fairday.config import INPUT_RANGES, MEASURES, Bounds
from fairday.functions.members import (
    as_array,
    as_number,
    as_object,
    as_string,
    get_variant_field,
)
from fairday.functions.numeric import all_of, clip, first_match
from fairday.functions.text import parse_decimal
from fairday.operators.json_lines import with_json_object
from fairday.operators.prediction_log import log_line
from fairday.operators.reshape import record, with_expensive_columns

BATCH_PATH = "/api/predict/batch"
MAX_BATCH_DAYS = 100


def _parse_weather(day: Column) -> Column:
    """Parse a day's measures from JSON numbers or numeric strings. Return null if ``day`` is null."""
    values = {
        name: F.coalesce(as_number(day[name]), parse_decimal(as_string(day[name])))
        for name in MEASURES
    }
    return F.when(day.isNotNull(), record(**values))


def _measures_where(predicate: Callable[[str], Column]) -> Column:
    return F.array_compact(
        F.array(*(F.when(predicate(measure), measure) for measure in MEASURES))
    )


def clean_requests(
    requests: DataFrame, training_ranges: Mapping[str, Bounds]
) -> DataFrame:
    """Return one row per accepted day, and one per rejected request with ``day_index`` -1 and an ``error``.

    Out-of-range inputs are clipped and listed in ``clipped``, since a prediction with a warning is
    more useful than a rejection. ``outside_training`` lists measures outside the training range.
    """
    body = F.col("document")
    raw_days = F.when(
        F.col("path") == BATCH_PATH, as_array(get_variant_field(body, "days"))
    ).otherwise(F.array(body))
    day_objects = F.transform(raw_days, as_object)
    parsed = with_expensive_columns(
        with_json_object(requests, "body", "document"),
        days=F.transform(day_objects, _parse_weather),
    )
    days = F.col("days")
    is_valid_list = F.array_size(days).between(1, MAX_BATCH_DAYS) & F.forall(
        days, F.isnotnull
    )
    error = first_match(
        [
            (body.isNull(), "bad_body"),
            (days.isNull() | ~is_valid_list, "bad_days"),
            (
                ~F.forall(
                    days,
                    lambda day: all_of(
                        day[measure].isNotNull() for measure in MEASURES
                    ),
                ),
                "bad_value",
            ),
        ]
    )
    is_valid = F.col("error").isNull()
    exploded = parsed.withColumn("error", error).select(
        "request_id",
        "received_at",
        "path",
        "error",
        F.when(is_valid, F.array_size(days)).alias("day_count"),
        F.posexplode_outer(F.when(is_valid, days)).alias("day_index", "sent"),
    )
    inputs = F.col("sent")
    clipped = exploded.fillna({"day_index": -1}).withColumns(
        {m: clip(inputs[m], INPUT_RANGES[m]) for m in MEASURES}
    )

    def is_outside_training_range(measure: str) -> Column:
        return ~F.col(measure).between(
            *training_ranges.get(measure, INPUT_RANGES[measure])
        )

    warnings = {
        "clipped": F.when(
            is_valid, _measures_where(lambda measure: F.col(measure) != inputs[measure])
        ),
        "outside_training": F.when(
            is_valid, _measures_where(is_outside_training_range)
        ),
    }
    return clipped.withColumns(warnings)


def log_records(predictions: DataFrame) -> DataFrame:
    """Build one log ``line`` per served request. Single days log their original input; batches only their size."""
    received_at = F.col("received_at")
    request_id = F.col("request_id")
    single_line = log_line(
        received_at,
        "predict",
        request_id=request_id,
        input=F.col("sent"),
        category=F.col("category"),
        confidence=F.col("confidence"),
    )
    batch_line = log_line(
        received_at, "predict_batch", request_id=request_id, count=F.col("day_count")
    )
    line = F.when(F.col("path") == BATCH_PATH, batch_line).otherwise(single_line)
    return predictions.filter(F.col("day_index") == 0).select(line.alias("line"))

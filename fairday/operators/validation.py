"""Validate and fingerprint daily datasets from typed tables or CSV text.

Rows are first annotated with a ``<column>_fault`` error code for each required column. :func:`profile_datasets`
then scans them once, and both findings and fingerprints are derived from its result.
"""

import logging
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fairday.config import (
    CATEGORIES,
    DAY_KEY,
    MEASURES,
    PHYSICAL_RANGES,
    SCORE_RANGE,
    Bounds,
)
from fairday.operators.reshape import Keys, summarise

log = logging.getLogger(__name__)

# Possible error codes for each required column, keyed by its name in the source file.
FIELD_ERROR_CODES = {
    "city": ("missing_column", "missing_value"),
    "date": ("missing_column", "missing_value", "bad_date"),
    **{
        measure: (
            "missing_column",
            "missing_value",
            "not_number",
            "below_minimum",
            "above_maximum",
        )
        for measure in MEASURES
    },
}
REQUIRED_COLUMNS = tuple(FIELD_ERROR_CODES)
# Training targets are optional, but are validated and hashed when present.
TARGET_ERROR_CODES = {
    "label": ("missing_value", "unknown_category"),
    "comfort_score": ("missing_value", "not_number", "below_minimum", "above_maximum"),
}
WARNING_CODES = ("date_gap",)


class InvalidDatasetError(ValueError):
    """Raised when a dataset fails validation and must not be published or used for training."""


@dataclass(frozen=True)
class Fingerprint:
    """A dataset's identifying metadata, with each measure's range and mean. The hash ignores row order."""

    sha256: str
    row_count: int
    city_count: int
    date_from: date
    date_to: date
    ranges: dict[str, Bounds]
    means: dict[str, float]
    path: str | None = None


def range_error(column: str) -> Column:
    low, high = {**PHYSICAL_RANGES, "comfort_score": SCORE_RANGE}[column]
    return F.when(F.col(column) < low, "below_minimum").when(
        F.col(column) > high, "above_maximum"
    )


def _get_target_error_codes(annotated: DataFrame) -> dict[str, Sequence[str]]:
    return {
        column: codes
        for column, codes in TARGET_ERROR_CODES.items()
        if f"{column}_fault" in annotated.columns
    }


def with_validation_errors(days: DataFrame) -> DataFrame:
    """Cast ``city``, ``obs_date``, the measures and any targets, and add ``<column>_fault`` error codes.

    The input columns may be of any type.
    """
    column_specs = {
        "city": ("city", "string", None),
        "date": ("obs_date", "date", "bad_date"),
    }
    column_specs |= {measure: (measure, "double", "not_number") for measure in MEASURES}
    target_specs = {
        "label": ("label", "string", None),
        "comfort_score": ("comfort_score", "double", "not_number"),
    }
    column_specs |= {
        name: spec for name, spec in target_specs.items() if name in days.columns
    }
    columns = {}
    for column, (name, dtype, cast_error) in column_specs.items():
        raw_value = F.col(name) if name in days.columns else F.lit(None)
        value = (
            F.nanvl(raw_value.try_cast(dtype), F.lit(None))
            if dtype == "double"
            else raw_value.try_cast(dtype)
        )
        missing_error = "missing_value" if name in days.columns else "missing_column"
        columns[name] = value
        columns[f"{column}_fault"] = F.when(raw_value.isNull(), missing_error).when(
            value.isNull(), cast_error
        )
    annotated = with_range_errors(
        days.withColumns(columns).withColumn("is_row", F.lit(True))
    )
    target_errors = {
        "label": F.when(~F.col("label").isin(*CATEGORIES), "unknown_category"),
        "comfort_score": range_error("comfort_score"),
    }
    return annotated.withColumns(
        {
            f"{t}_fault": F.coalesce(f"{t}_fault", target_errors[t])
            for t in _get_target_error_codes(annotated)
        }
    )


def with_range_errors(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {f"{m}_fault": F.coalesce(f"{m}_fault", range_error(m)) for m in MEASURES}
    )


def first_validation_error(columns: Iterable[str] = REQUIRED_COLUMNS) -> Column:
    """Return an annotated row's first error as ``column: error_code``, or null if the row is valid."""
    return F.coalesce(
        *(F.concat(F.lit(f"{column}: "), f"{column}_fault") for column in columns)
    )


def profile_datasets(
    annotated: DataFrame, keys: Keys, faults: Mapping[str, Sequence[str]] | None = None
) -> DataFrame:
    """Return one row per dataset with its size, coverage, content hash and validation ``findings``.

    Dates are aggregated into 64-day bitmaps. Bit counts then distinguish duplicate keys from date gaps,
    with a shuffle up to 64 times smaller than shuffling the keys themselves. ``faults`` lists the
    error codes to count in each ``<column>_fault``, by default all. The hash covers the row count, and the
    XOR and the sum of two hashes of each row's key, measures and targets.
    """
    faults = faults or FIELD_ERROR_CODES | _get_target_error_codes(annotated)
    hash_columns = [*DAY_KEY, *MEASURES, *_get_target_error_codes(annotated)]
    # Sum the 32-bit halves of each hash as longs, which is much faster than per-row decimal arithmetic.
    row_hash = F.xxhash64(F.lit("sum"), *hash_columns)
    hash_halves = F.shiftright("_hash", 32), F.col("_hash").bitwiseAND(2**32 - 1)
    high_sum, low_sum = (F.sum(half).cast("decimal(20,0)") for half in hash_halves)
    sums = {f"{measure}_sum": F.sum(measure) for measure in MEASURES}
    sums["content_sum"] = high_sum * F.lit(2**32).cast("decimal(10,0)") + low_sum
    counters = {
        f"{column}_{code}": (column, code)
        for column in faults
        for code in faults[column]
    }
    epoch_day = F.unix_date("obs_date")
    min_max_specs = {
        f"{measure}_{agg}": (agg, measure)
        for measure in MEASURES
        for agg in ("min", "max")
    }
    block_stats = summarise(
        annotated.withColumn("_hash", row_hash),
        [*keys, "city", F.shiftright(epoch_day, 6).alias("block")],
        row_count=F.count_if("is_row"),
        keyed_rows=F.count_if(F.col("city").isNotNull() & epoch_day.isNotNull()),
        dates=F.bit_count(F.bit_or(F.expr("shiftleft(1L, unix_date(obs_date) & 63)"))),
        date_from=F.min("obs_date"),
        date_to=F.max("obs_date"),
        content=F.bit_xor(F.xxhash64(*hash_columns)),
        **sums,
        **{
            name: F.expr(f"{agg}({measure})")
            for name, (agg, measure) in min_max_specs.items()
        },
        **{
            name: F.expr(f"count_if({column}_fault = '{code}')")
            for name, (column, code) in counters.items()
        },
    )
    rollup_aggs = {name: F.sum(name) for name in ("row_count", *sums, *counters)}
    rollup_aggs |= {
        "date_from": F.min("date_from"),
        "date_to": F.max("date_to"),
        "content": F.bit_xor("content"),
    }
    rollup_aggs |= {
        name: F.expr(f"{agg}({name})") for name, (agg, _) in min_max_specs.items()
    }
    city_stats = summarise(
        block_stats,
        [*keys, "city"],
        keyed_rows=F.sum("keyed_rows"),
        dates=F.sum("dates"),
        **rollup_aggs,
    )
    has_city = F.col("city").isNotNull()
    dataset_stats = summarise(
        city_stats,
        keys,
        city_count=F.count("city"),
        duplicate_key=F.sum(F.when(has_city, F.col("keyed_rows") - F.col("dates"))),
        date_gap=F.count_if(
            has_city & (F.datediff("date_to", "date_from") >= F.col("dates"))
        ),
        **rollup_aggs,
    )
    return dataset_stats.select(
        *keys,
        F.sha2(F.concat_ws(":", "row_count", "content", "content_sum"), 256).alias(
            "content_hash"
        ),
        F.coalesce("row_count", F.lit(0)).alias("row_count"),
        "city_count",
        "date_from",
        "date_to",
        *min_max_specs,
        *(
            F.try_divide(f"{measure}_sum", "row_count").alias(f"{measure}_mean")
            for measure in MEASURES
        ),
        _build_findings(counters).alias("findings"),
    )


def _build_findings(counters: dict[str, tuple[str, str]]) -> Column:
    def build_finding_sql(code: str, column: str, count_expr: str) -> str:
        severity = "warning" if code in WARNING_CODES else "error"
        return f"struct('{code}' AS finding, '{column}' AS column_name, '{severity}' AS severity, {count_expr} AS n)"

    finding_exprs = [
        build_finding_sql(
            code,
            column,
            f"least({counter}, 1L)" if code == "missing_column" else counter,
        )
        for counter, (column, code) in counters.items()
    ]
    finding_exprs += [
        build_finding_sql(code, "*", code) for code in ("duplicate_key", "date_gap")
    ]
    findings = F.filter(
        F.expr(f"array({', '.join(finding_exprs)})"), lambda entry: entry["n"] > 0
    )
    return F.when(F.col("row_count") > 0, findings).otherwise(
        F.array(F.expr(build_finding_sql("empty_file", "*", "1L")))
    )


def is_valid_dataset() -> Column:
    """Return whether a profiled dataset has no errors. Warnings are allowed."""
    return ~F.exists("findings", lambda entry: entry["severity"] == "error")


def require_valid(days: DataFrame, name: str, allow_empty: bool = False) -> Fingerprint:
    """Validate a typed dataset and return its fingerprint. Errors raise; warnings are logged."""
    annotated = with_validation_errors(days)
    # Most datasets are valid, so compute per-column error counts only if the first pass finds a field error.
    first_error = first_validation_error(
        [*REQUIRED_COLUMNS, *_get_target_error_codes(annotated)]
    )
    flagged = annotated.withColumn(
        "any_fault", F.when(first_error.isNotNull(), "field")
    )
    profile = profile_datasets(flagged, [], {"any": ["field"]}).first()
    if any(entry.finding == "field" for entry in profile.findings):
        profile = profile_datasets(annotated, []).first()
    messages = {"error": [], "warning": []}
    for entry in profile.findings:
        if not (allow_empty and entry.finding == "empty_file"):
            messages[entry.severity].append(
                f"{entry.finding} in {entry.column_name} ({entry.n})"
            )
    if messages["error"]:
        raise InvalidDatasetError(
            f"The {name} dataset is invalid: {', '.join(messages['error'])}"
        )
    if messages["warning"]:
        log.warning(
            "The %s dataset has warnings: %s", name, ", ".join(messages["warning"])
        )
    ranges = {
        measure: (profile[f"{measure}_min"], profile[f"{measure}_max"])
        for measure in MEASURES
    }
    means = {measure: profile[f"{measure}_mean"] for measure in MEASURES}
    return Fingerprint(
        profile.content_hash,
        profile.row_count,
        profile.city_count,
        profile.date_from,
        profile.date_to,
        ranges,
        means,
    )

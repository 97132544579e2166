"""Strict parsers for text fields. Malformed input returns null instead of failing the job."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from fairday.functions.numeric import finite_or_null

_DECIMAL = r"\A *+[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)? *+\z"
_DAY = r"(?!0000)\d{4}-\d\d-\d\d"
_INSTANT = rf"\A{_DAY}T\d\d:\d\d(?::\d\d(?:\.\d+)?)?(?:Z|[+-]\d\d(?::?\d\d)?)\z"
_OUTER_SPACE = r"(?U)\A\s++|(?<!\s)\s++\z"

# Possessive quantifiers prevent a regex stack overflow on long quoted fields.
_QUOTED = r'"((?:[^"]++|"")*+)"?'
_CSV_FIELD = rf",((?:{_QUOTED})?[^,]*+)"


def non_empty(text: Column) -> Column:
    return F.nullif(text, F.lit(""))


def trim_white_space(text: Column) -> Column:
    """Trim leading and trailing Unicode whitespace, including the ideographic space."""
    return F.regexp_replace(text, _OUTER_SPACE, "")


def is_blank(text: Column) -> Column:
    return text.isNull() | ~text.rlike(r"(?U)\S")


def parse_decimal(text: Column) -> Column:
    """Parse a finite ASCII decimal. A plain cast would also accept ``NaN``, ``1d`` and hex floats."""
    return F.when(text.rlike(_DECIMAL), finite_or_null(text.try_cast("double")))


def parse_date(text: Column) -> Column:
    """Parse a valid calendar date in YYYY-MM-DD format."""
    return F.when(text.rlike(rf"\A{_DAY}\z"), text.try_cast("date"))


def parse_instant(text: Column) -> Column:
    """Parse an ISO 8601 timestamp. The UTC offset is required, so the session time zone has no effect."""
    with_seconds = F.when(text.substr(17, 1) == ":", text).otherwise(
        F.overlay(text, F.lit(":00"), 17, 0)
    )
    return F.when(text.rlike(_INSTANT), with_seconds.try_cast("timestamp_ltz"))


def split_csv_line(line: Column) -> Column:
    """Split a CSV line into any number of fields, preserving their quotes."""
    quote_aware_fields = F.regexp_extract_all(
        F.concat(F.lit(","), line), F.lit(_CSV_FIELD), 1
    )
    return F.when(line.contains('"'), quote_aware_fields).otherwise(F.split(line, ","))


def csv_unquote(field: Column) -> Column:
    unquoted = F.replace(
        F.regexp_replace(field, rf"\A{_QUOTED}", "$1"), F.lit('""'), F.lit('"')
    )
    return F.when(field.startswith('"'), unquoted).otherwise(field)

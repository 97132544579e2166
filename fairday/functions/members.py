"""Typed accessors for parsed JSON (variant) fields, without type coercion."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from fairday.functions.numeric import finite_or_null


def get_variant_field(value: Column, name: str) -> Column:
    return F.try_variant_get(value, f"$.{name}", "variant")


def as_string(value: Column) -> Column:
    """Extract a JSON string. Casting via binary rejects other types, whereas any variant casts to string."""
    return value.try_cast("binary").cast("string")


def as_number(value: Column) -> Column:
    """Extract a finite JSON number; return null for quoted numbers and booleans."""
    return F.when(
        ~F.schema_of_variant(value).isin("STRING", "BOOLEAN"),
        finite_or_null(value.try_cast("double")),
    )


def as_integer(value: Column) -> Column:
    return F.when(F.schema_of_variant(value) == "BIGINT", value.try_cast("bigint"))


def as_object(value: Column) -> Column:
    return F.try_variant_get(value, "$", "map<string,variant>")


def as_array(value: Column) -> Column:
    return F.try_variant_get(value, "$", "array<variant>")

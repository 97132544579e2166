"""Helpers for arithmetic and conditional column expressions."""

import operator
from collections.abc import Iterable, Mapping
from functools import reduce
from typing import Any

import numpy as np
from numpy.typing import ArrayLike
from pyspark.sql import Column
from pyspark.sql import functions as F

from fairday.config import Bounds


def sum_columns(columns: Iterable[Column]) -> Column:
    return reduce(operator.add, columns)


def double_array_literal(values: ArrayLike) -> Column:
    """Build a flat array literal of doubles with a single JVM call instead of one per element."""
    return F.expr(
        f"array({', '.join(f'{value!r}D' for value in np.ravel(values).tolist())})"
    )


def all_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.and_, conditions)


def all_not_null(column_names: Iterable[str]) -> Column:
    return all_of(F.col(name).isNotNull() for name in column_names)


def first_match(cases: Iterable[tuple[Column, Any]], default: Any = None) -> Column:
    """Build a CASE WHEN expression that returns the value of the first matching ``(condition, value)`` pair."""
    case_expr = None
    for condition, value in cases:
        case_expr = (
            F.when(condition, value)
            if case_expr is None
            else case_expr.when(condition, value)
        )
    return F.lit(default) if case_expr is None else case_expr.otherwise(default)


def lookup(key: Column, mapping: Mapping[Any, Any], default: Any = None) -> Column:
    """Look up ``key`` in a small constant mapping."""
    return first_match(
        ((key == name, F.lit(value)) for name, value in mapping.items()), default
    )


def argmax_name(columns_by_name: Mapping[Any, Column]) -> Column:
    """Return the name of the column with the highest value, choosing the first in case of a tie."""
    max_value = F.greatest(*columns_by_name.values())
    return first_match(
        (value == max_value, name) for name, value in columns_by_name.items()
    )


def clip(value: Column, bounds: Bounds | tuple[Column, Column]) -> Column:
    """Clip ``value`` to ``bounds``. Unlike plain ``least`` and ``greatest``, this preserves nulls."""
    low, high = bounds
    return F.when(
        value.isNotNull(), F.least(F.greatest(value, F.lit(low)), F.lit(high))
    )


def finite_or_null(value: Column) -> Column:
    """Replace infinite and NaN values with null."""
    return F.when(F.abs(value) < float("inf"), value)


def round_double(value: Column, decimals: int) -> Column:
    """Round a double without converting to decimal. Adding zero normalizes -0.0 to 0.0."""
    scale = 10.0**decimals
    return F.rint(value * scale) / scale + 0.0


def share(condition: Column) -> Column:
    """Return an aggregate expression for the fraction of rows where ``condition`` is true."""
    return F.avg(condition.cast("double"))


def ratio_or_zero(numerator: Column, denominator: Column) -> Column:
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))

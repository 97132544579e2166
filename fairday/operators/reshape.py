"""Shared helpers for reshaping and aggregating DataFrames."""

from collections.abc import Callable, Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fairday.config import MEASURES

Keys = Sequence[str]


def named(columns: Mapping[str, Column]) -> list[Column]:
    return [column.alias(name) for name, column in columns.items()]


def record(**fields: Column) -> Column:
    return F.struct(*named(fields))


def summarise(
    rows: DataFrame, keys: Sequence[str | Column], /, **aggregates: Column
) -> DataFrame:
    """Group by ``keys`` and compute one named aggregate per keyword argument."""
    return rows.groupBy(*keys).agg(*named(aggregates))


def explode_variants(
    rows: DataFrame,
    id_cols: Sequence[str | Column],
    variants: Iterable[Mapping[str, Column]],
) -> DataFrame:
    """Explode each input row into one row per column set in ``variants``."""
    return rows.select(
        *id_cols, F.inline(F.array(*(record(**variant) for variant in variants)))
    )


def explode_measures(
    rows: DataFrame,
    id_cols: Sequence[str | Column],
    columns: Callable[[str], Mapping[str, Column]],
) -> DataFrame:
    """Explode each input row into one row per ``measure``, with the columns from ``columns(measure)``."""
    return explode_variants(
        rows,
        id_cols,
        ({"measure": F.lit(measure), **columns(measure)} for measure in MEASURES),
    )


def with_expensive_columns(rows: DataFrame, /, **columns: Column) -> DataFrame:
    """Add columns that must be evaluated only once per row.

    Predicate pushdown inlines a projected expression into a filter once per reference. Using a
    generator prevents this, as filters are not pushed below the generator that produces their input.
    A generator also gets its own method in the generated code, which keeps large expressions within
    the JVM's method size limit for compilation.
    """
    return explode_variants(rows, ["*"], [columns])


def with_pushdown_barrier(rows: DataFrame) -> DataFrame:
    """Return the same rows with predicate pushdown blocked for all columns; see :func:`with_expensive_columns`."""
    return rows.select(F.inline(F.array(F.struct("*"))))


def keep_last(rows: DataFrame, keys: Keys, order: Keys) -> DataFrame:
    """Deduplicate to the last row per key by ``order``. Partial aggregation reduces hot keys before the shuffle."""
    value_cols = [name for name in rows.columns if name not in keys]
    if len(order) == 1:
        return summarise(
            rows, keys, **{name: F.max_by(name, order[0]) for name in value_cols}
        ).select(rows.columns)
    deduplicated = summarise(
        rows, keys, winner=F.max_by(F.struct(*value_cols), F.struct(*order))
    )
    return deduplicated.select(*keys, "winner.*").select(rows.columns)

"""Skew-resistant ranking, running totals and lag for groups of any size.

A window function processes each group in a single task. These operators split a group into ordered
slices, process the slices in parallel, and apply the group-level window to one summary row per slice.
Keys must not be null.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fairday.operators.reshape import Keys, named, summarise
from fairday.session import materialize

Order = Sequence[str | Column]


def top(
    rows: DataFrame, keys: Keys, order: Order, limit: int, name: str = "rank_no"
) -> DataFrame:
    """Return the top ``limit`` rows per key, ranked from 1. Spark applies the group limit before the shuffle."""
    ranked = rows.withColumn(
        name, F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    )
    return ranked.filter(F.col(name) <= limit)


def with_row_number(rows: DataFrame, keys: Keys, order: Order, name: str) -> DataFrame:
    """Add a 1-based row number per key using a single range-partitioned sort."""
    ordered = rows.repartitionByRange(*keys, *order).sortWithinPartitions(*keys, *order)
    # Range boundaries are sampled, so materialize to give both branches the same partitioning.
    indexed = materialize(
        ordered.withColumns(
            {
                "_slice": F.spark_partition_id(),
                "_place": F.monotonically_increasing_id(),
            }
        )
    )
    slice_stats = summarise(
        indexed, [*keys, "_slice"], size=F.count("*"), last=F.max("_place")
    )
    cumulative_count = F.sum("size").over(Window.partitionBy(*keys).orderBy("_slice"))
    offsets = slice_stats.select(
        *keys, "_slice", (cumulative_count - F.col("last")).alias("_shift")
    )
    row_number = F.col("_place") + F.col("_shift")
    return indexed.join(offsets, [*keys, "_slice"]).select(
        *rows.columns, row_number.alias(name)
    )


def with_running_totals(
    rows: DataFrame,
    keys: Keys,
    slice_expr: Column | None,
    order: Order,
    amounts: Mapping[str, Column],
) -> DataFrame:
    """Add an inclusive running total ``<name>_so_far`` and a per-key ``<name>_total`` for each amount.

    ``slice_expr`` must be non-decreasing in ``order`` and should give a bounded number of slices per key.
    It may be None if every group is known to fit in a single task.
    """
    key_window = Window.partitionBy(*keys)
    if slice_expr is None:
        frames = {"so_far": 0, "total": Window.unboundedFollowing}
        frames = {
            suffix: key_window.orderBy(*order).rowsBetween(
                Window.unboundedPreceding, end
            )
            for suffix, end in frames.items()
        }
        return rows.withColumns(
            {
                f"{name}_{suffix}": F.sum(amount).over(frames[suffix])
                for name, amount in amounts.items()
                for suffix in frames
            }
        )
    sliced = rows.withColumn("_slice", slice_expr)
    slice_window = (
        Window.partitionBy(*keys, "_slice")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    offset_cols, output_cols = {}, {}
    for name, amount in amounts.items():
        offset_cols[f"_{name}_before"] = F.sum(name).over(
            key_window.orderBy("_slice")
        ) - F.col(name)
        offset_cols[f"{name}_total"] = F.sum(name).over(key_window)
        output_cols[f"{name}_so_far"] = F.col(f"_{name}_before") + F.sum(amount).over(
            slice_window
        )
        output_cols[f"{name}_total"] = F.col(f"{name}_total")
    slice_totals = summarise(
        sliced,
        [*keys, "_slice"],
        **{name: F.sum(amount) for name, amount in amounts.items()},
    )
    offsets = slice_totals.select(*keys, "_slice", *named(offset_cols))
    return sliced.join(offsets, [*keys, "_slice"]).select(
        *rows.columns, *named(output_cols)
    )


def with_previous(
    rows: DataFrame,
    keys: Keys,
    slice_expr: Column,
    order: str,
    value: Column,
    name: str,
) -> DataFrame:
    """Lag ``value``, which must be non-null, by one row per key. See :func:`with_running_totals` for ``slice_expr``."""
    sliced = rows.withColumns({"_slice": slice_expr, "_value": value})
    last_values = summarise(sliced, [*keys, "_slice"], last=F.max_by("_value", order))
    previous_slice_value = F.lag("last").over(
        Window.partitionBy(*keys).orderBy("_slice")
    )
    boundaries = last_values.select(
        *keys, "_slice", previous_slice_value.alias("_carry")
    )
    local_lag = F.lag("_value").over(Window.partitionBy(*keys, "_slice").orderBy(order))
    return sliced.join(boundaries, [*keys, "_slice"]).select(
        *rows.columns, F.coalesce(local_lag, "_carry").alias(name)
    )

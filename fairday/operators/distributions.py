"""Compare two distributions by population stability index (PSI) and Kolmogorov-Smirnov distance (KS).

Exact statistics are computed from value counts, which take one scan over both samples. When the
cardinality is too high for that, quantile sketches give close approximations.
"""

import math
from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fairday.config import MEASURES
from fairday.functions.numeric import clip, double_array_literal
from fairday.functions.statistics import divergence_term, ks_p_value
from fairday.operators.ordering import with_running_totals
from fairday.operators.reshape import Keys, explode_variants, summarise
from fairday.session import materialize

SIDES = ("reference", "current")
MIN_SHARE = 1e-6
VALUES_PER_TASK = 1_000_000

# A sketch of this size has a normalised rank error of about 0.0002.
_SKETCH_SIZE = 16_384
_NUM_QUANTILES = 1000


def value_counts(rows: DataFrame, is_reference: Column, keys: Keys = ()) -> DataFrame:
    """Count the ``reference`` and ``current`` rows per key, measure and value."""
    values = F.posexplode(F.array(*MEASURES).cast("array<double>")).alias(
        "measure_no", "value"
    )
    unpivoted_df = rows.select(
        *keys, is_reference.alias("is_reference"), values
    ).filter(F.col("value").isNotNull())
    count_aggs = {
        "reference": F.count_if("is_reference"),
        "current": F.count_if(~F.col("is_reference")),
    }
    counts = summarise(unpivoted_df, [*keys, "measure_no", "value"], **count_aggs)
    return counts.select(
        *keys,
        F.get(F.lit(list(MEASURES)), "measure_no").alias("measure"),
        "value",
        *SIDES,
    )


def merge_value_counts(
    first: DataFrame, second: DataFrame, keys: Keys = ()
) -> DataFrame:
    """Merge two results of :func:`value_counts` by summing their counts."""
    return summarise(
        first.unionByName(second),
        [*keys, "measure", "value"],
        **{s: F.sum(s) for s in SIDES},
    )


def _reference_quantile(edge_index: int, bins: int) -> Column:
    """Build an aggregate for the linearly interpolated reference quantile at ``edge_index / bins``."""
    position = f"(reference_total - 1) * {edge_index}"
    lower, upper = (
        F.expr(
            f"min(if(reference_so_far > ({position} + {offset}) div {bins}, value, null))"
        )
        for offset in (0, bins - 1)
    )
    fraction = F.expr(f"max({position} % {bins})") / bins
    return lower + (upper - lower) * fraction


def _psi(cuts: Column) -> Column:
    """Compute PSI from an ascending array of bin edges, each with both samples' row counts below it."""
    zero_counts = F.struct(*(F.lit(0).cast("bigint").alias(side) for side in SIDES))
    total_counts = F.struct(*(F.col(f"{side}_rows").alias(side) for side in SIDES))
    cumulative = F.transform(cuts, lambda cut: cut.dropFields("edge"))

    def psi_term(start: Column, end: Column) -> Column:
        shares = ((end[side] - start[side]) / F.col(f"{side}_rows") for side in SIDES)
        return divergence_term(
            *(F.greatest(share, F.lit(MIN_SHARE)) for share in shares)
        )

    terms = F.zip_with(
        F.concat(F.array(zero_counts), cumulative),
        F.concat(cumulative, F.array(total_counts)),
        psi_term,
    )
    return F.aggregate(terms, F.lit(0.0), lambda acc, value: acc + value)


def _counts_below_edges(value: str, edges: Sequence[str]) -> Column:
    """Build an aggregate that counts each sample's rows with ``value`` below each distinct bin edge."""
    cuts = []
    for edge in edges:
        counts_sql = ", ".join(
            f"sum(if({value} < {edge}, {side}, 0)) AS {side}" for side in SIDES
        )
        cuts.append(f"struct(max({edge}) AS edge, {counts_sql})")
    return F.array_distinct(F.expr(f"array({', '.join(cuts)})"))


def _ks_and_bin_edges(cumulative_df: DataFrame, group: Keys, bins: int) -> DataFrame:
    """Compute KS and the reference range and bin edges from cumulative counts, for groups with both samples."""
    reference_total, current_total = (
        F.col(f"{side}_total").cast("double") for side in SIDES
    )
    # Divide whole numbers only once, so that a distance of exactly 1/5 compares equal to 0.2.
    cdf_diff = F.abs(
        F.col("reference_so_far") * current_total
        - F.col("current_so_far") * reference_total
    ) / (reference_total * current_total)
    reference_value = F.when(F.col("reference") > 0, F.col("value"))
    return summarise(
        cumulative_df.filter((reference_total > 0) & (current_total > 0)),
        group,
        ks=F.max(cdf_diff),
        lowest=F.min(reference_value),
        highest=F.max(reference_value),
        edges=F.array(
            *(_reference_quantile(edge_index, bins) for edge_index in range(1, bins))
        ),
    )


def compare_exact(counts: DataFrame, keys: Keys, bins: int) -> DataFrame:
    """Compute PSI, KS and means for each key and measure with both reference and current rows in ``counts``.

    If there are too many distinct values for one task, cumulative counts are computed in range buckets.
    """
    group = [*keys, "measure"]
    counts = materialize(counts)
    bucket = F.floor(clip(F.col("value"), (-1000.0, 1000.0)) * 100)
    fits_one_task = (
        counts.groupBy(group).count().filter(F.col("count") > VALUES_PER_TASK).isEmpty()
    )
    cumulative_df = with_running_totals(
        counts,
        group,
        None if fits_one_task else bucket,
        ["value"],
        {side: F.col(side) for side in SIDES},
    )
    binned_df = summarise(
        counts.join(_ks_and_bin_edges(cumulative_df, group, bins), group),
        group,
        cuts=_counts_below_edges("value", [f"edges[{i}]" for i in range(bins - 1)]),
        **{name: F.max(name) for name in ("ks", "lowest", "highest")},
        **{f"{side}_rows": F.sum(side) for side in SIDES},
        **{
            f"{side}_mean": F.sum(F.col("value") * F.col(side)) / F.sum(side)
            for side in SIDES
        },
    )
    interior_cuts = F.filter(
        "cuts",
        lambda cut: (cut["edge"] > F.col("lowest")) & (cut["edge"] < F.col("highest")),
    )
    return binned_df.select(
        *group,
        "reference_rows",
        "current_rows",
        _psi(interior_cuts).alias("psi"),
        "ks",
        ks_p_value(F.col("ks"), F.col("reference_rows"), F.col("current_rows")).alias(
            "ks_p_value"
        ),
        "reference_mean",
        "current_mean",
        (F.col("current_mean") - F.col("reference_mean")).alias("shift"),
    )


def _approx_quantiles(
    rows: DataFrame, is_reference: Column, columns: Sequence[str]
) -> np.ndarray:
    """Estimate evenly spaced quantiles per column and sample, returning zeros for an empty sample."""
    levels = double_array_literal(np.arange(1, _NUM_QUANTILES + 1) / _NUM_QUANTILES)

    def build_sketch(column: str) -> Column:
        return F.kll_sketch_agg_double(column, _SKETCH_SIZE).alias(column)

    def estimate_quantiles(column: str) -> Column:
        merged = F.kll_merge_agg_double(column, _SKETCH_SIZE)
        return F.when(
            F.kll_sketch_get_n_double(merged) > 0,
            F.kll_sketch_get_quantile_double(merged, levels),
        )

    # Each of the n tasks emits its own sketches. A two-level tree aggregation merges only about sqrt(n) at a time.
    merge_group = F.spark_partition_id() % max(
        1, math.isqrt(rows.rdd.getNumPartitions())
    )
    tagged_df = rows.select(
        *columns, (~is_reference).cast("int").alias("side"), merge_group.alias("lane")
    )
    partial_sketches = tagged_df.groupBy("side", "lane").agg(
        *map(build_sketch, columns)
    )
    quantiles = np.zeros((len(columns), len(SIDES), _NUM_QUANTILES))
    for side, *results in (
        partial_sketches.groupBy("side")
        .agg(*map(estimate_quantiles, columns))
        .collect()
    ):
        quantiles[:, side] = [values or np.zeros(_NUM_QUANTILES) for values in results]
    return quantiles


def _ks_statistic(reference: np.ndarray, current: np.ndarray) -> float:
    points = np.concatenate([reference, current])
    rank_diffs = np.searchsorted(reference, points, side="right") - np.searchsorted(
        current, points, side="right"
    )
    return int(np.abs(rank_diffs).max()) / _NUM_QUANTILES


def compare_approx(
    rows: DataFrame, is_reference: Column, columns: Sequence[str], bins: int
) -> DataFrame:
    """Estimate PSI and KS for each column in fixed memory per task, regardless of cardinality.

    The first scan sketches 1,000 quantiles of each sample, which give the bin ``edges`` and KS
    to within about 0.002. The second scan counts the rows in each bin exactly.
    """
    aggs, report_rows = {}, []
    for name, (reference, current) in zip(
        columns, _approx_quantiles(rows, is_reference, columns), strict=True
    ):
        edges = reference[np.arange(1, bins) * _NUM_QUANTILES // bins - 1].tolist()
        column_aggs = {
            f"{side}_rows": F.expr(f"sum(if({name} IS NULL, 0, {side}))")
            for side in SIDES
        }
        column_aggs["cuts"] = _counts_below_edges(
            name, [f"{edge!r}D" for edge in edges]
        )
        aggs |= {f"{name}_{field}": agg for field, agg in column_aggs.items()}
        literals = {
            "measure": F.lit(name),
            "edges": double_array_literal(edges),
            "ks": F.lit(_ks_statistic(reference, current)),
        }
        report_rows.append(
            literals | {field: F.col(f"{name}_{field}") for field in column_aggs}
        )
    tagged_df = rows.withColumns(
        {"reference": is_reference.cast("int"), "current": (~is_reference).cast("int")}
    )
    report = explode_variants(summarise(tagged_df, [], **aggs), [], report_rows).filter(
        F.least("reference_rows", "current_rows") > 0
    )
    return report.select(
        "measure",
        "reference_rows",
        "current_rows",
        "edges",
        _psi(F.col("cuts")).alias("psi"),
        "ks",
    )

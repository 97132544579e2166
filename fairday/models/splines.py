"""Linear splines of daily weather, fitted with hinge terms and evaluated with a per-segment lookup."""

from collections.abc import Callable, Mapping

import numpy as np
from numpy.typing import ArrayLike
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fairday.config import INPUT_RANGES, MEASURES
from fairday.functions.numeric import sum_columns, clip, double_array_literal
from fairday.functions.rules import indices
from fairday.operators.reshape import record, with_expensive_columns

# Knots are evenly spaced over the range of each measure and of the two standard thermal comfort indices.
_RANGES = {
    **INPUT_RANGES,
    "discomfort_index": (40.0, 90.0),
    "felt_temperature": (-10.0, 40.0),
}
_SEGMENTS = 10
_KNOTS = {
    name: np.linspace(*bounds, _SEGMENTS + 1)[1:-1].tolist()
    for name, bounds in _RANGES.items()
}

NUM_TERMS = len(_RANGES) * _SEGMENTS


def _with_inputs(days: DataFrame) -> DataFrame:
    inputs = {
        measure: F.col(measure).cast("double") for measure in MEASURES
    } | indices()
    # Logged requests are scored as received, and a negative wind speed makes the felt temperature NaN.
    inputs["felt_temperature"] = F.nanvl(
        inputs["felt_temperature"], inputs["temperature"]
    )
    return with_expensive_columns(days, _inputs=record(**inputs))


def with_hinges(days: DataFrame, output_col: str) -> DataFrame:
    """Add an array of ``NUM_TERMS`` values: each input, followed by ``max(input - knot, 0)`` for each of its knots."""
    df = _with_inputs(days)
    for name, knots in _KNOTS.items():
        hinges_sql = ", ".join(
            f"greatest(_inputs.{name} - ({knot!r}D), 0D)" for knot in knots
        )
        df = with_expensive_columns(
            df, **{f"_{name}_hinges": F.expr(f"array(_inputs.{name}, {hinges_sql})")}
        )
    return df.select(
        *days.columns,
        F.concat(*(f"_{name}_hinges" for name in _KNOTS)).alias(output_col),
    )


def select_inputs_and_target(days: DataFrame, target: Column) -> DataFrame:
    """Select the spline inputs, followed by the target."""
    return _with_inputs(days).select(*(f"_inputs.{name}" for name in _KNOTS), target)


def design() -> Callable[[np.ndarray], np.ndarray]:
    """Return an executor-side function that builds the design matrix from an array with one row per input.

    The matrix has a row of ones, followed by one row per term of :func:`with_hinges`.
    """
    knots = np.array(list(_KNOTS.values()))

    def build_design_matrix(inputs: np.ndarray) -> np.ndarray:
        terms = np.empty((1 + NUM_TERMS, inputs.shape[1]))
        terms[0] = 1.0
        for input_terms, values, input_knots in zip(
            np.split(terms[1:], len(knots)), inputs, knots, strict=True
        ):
            input_terms[0] = values
            np.maximum(
                np.subtract(values, input_knots[:, None], out=input_terms[1:]),
                0.0,
                out=input_terms[1:],
            )
        return terms

    return build_design_matrix


def _segment_index(name: str, value: Column) -> Column:
    """Return the index of the segment containing ``value``, which is the number of knots at or below it."""
    low, high = _RANGES[name]
    position = (value - low) / (high - low) * _SEGMENTS
    return clip(position, (0, _SEGMENTS - 1)).cast("int")


def region() -> Column:
    """Return a region ID that encodes the segment of every input, for rows of :func:`select_inputs_and_target`."""
    return sum_columns(
        _segment_index(name, F.col(name)) * _SEGMENTS**index
        for index, name in enumerate(_KNOTS)
    )


def term_slopes() -> Callable[[np.ndarray], np.ndarray]:
    """Return an executor-side function giving the slope (0 or 1) per :func:`region`, :func:`design` row and input."""
    input_indices, first_active_segments = np.divmod(np.arange(NUM_TERMS), _SEGMENTS)

    def compute_slopes(regions: np.ndarray) -> np.ndarray:
        segments = regions.astype(int)[:, None] // _SEGMENTS**input_indices % _SEGMENTS
        slopes = np.zeros((len(regions), 1 + NUM_TERMS, len(_KNOTS)))
        slopes[:, 1 + np.arange(NUM_TERMS), input_indices] = (
            segments >= first_active_segments
        )
        return slopes

    return compute_slopes


def _piecewise_linear(name: str, weights: np.ndarray) -> Column:
    """Evaluate the weighted sum of one input's hinge terms, which is linear within each segment."""
    slopes = np.cumsum(weights)
    intercepts = -np.cumsum(weights * [0.0, *_KNOTS[name]])
    segment = F.col(f"_segments.{name}")
    return F.get(double_array_literal(intercepts), segment) + F.get(
        double_array_literal(slopes), segment
    ) * F.col(f"_inputs.{name}")


def with_spline_values(
    days: DataFrame, spline_params: Mapping[str, tuple[ArrayLike, float]]
) -> DataFrame:
    """Add a column for each spline, evaluated from its term weights and intercept."""
    segments = {
        name: _segment_index(name, F.col(f"_inputs.{name}")) for name in _RANGES
    }
    df = with_expensive_columns(_with_inputs(days), _segments=record(**segments))
    for output_col, (weights, intercept) in spline_params.items():
        contributions = map(
            _piecewise_linear, _RANGES, np.reshape(weights, (len(_RANGES), _SEGMENTS))
        )
        df = with_expensive_columns(
            df, **{output_col: sum_columns(contributions) + float(intercept)}
        )
    return df.drop("_inputs", "_segments")

"""Executor-side functions that process partitions of city series to fit the forecaster."""

import sys
from collections.abc import Iterator, Sequence
from functools import reduce
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Approximate chunk size, chosen so that a chunk's samples fit in the CPU cache.
_DAYS_PER_CHUNK = 4000


class SampleSpec(NamedTuple):
    """Parameters for building samples. ``seasons`` has one column per day of the year."""

    lags: Sequence[int]
    window: int
    reach: int
    holdout_start: np.datetime64
    seasons: np.ndarray


class Samples(NamedTuple):
    """Arrays with one column per sample. ``owners`` holds each sample's row index in ``cities``."""

    cities: pa.RecordBatch
    owners: np.ndarray
    held_back: np.ndarray
    inputs: np.ndarray
    today: np.ndarray
    targets: np.ndarray


def _build_samples(cities: pa.RecordBatch, recipe: SampleSpec) -> Samples:
    dates, *measures = (
        field.to_numpy(zero_copy_only=False)
        for field in cities["days"].flatten().flatten()
    )
    values = np.array(measures)
    city_ids = np.repeat(np.arange(len(cities)), cities["days"].value_lengths())
    is_held_out = cities["held_back"].flatten().to_numpy(zero_copy_only=False)
    # A sample's earliest row and its target must belong to the same city and the same dataset split.
    group_ids = 2 * city_ids + (dates >= recipe.holdout_start)
    span = recipe.reach + 1
    indices = recipe.reach + np.flatnonzero(
        (group_ids[:-span] == group_ids[span:]) & ~np.isnat(dates[:-span])
    )
    targets, *history = (values.take(indices - lag, axis=1) for lag in range(-1, span))
    rolling_mean = reduce(np.add, history[: recipe.window]) / recipe.window
    by_measure = np.stack(
        [
            history[0],
            *(history[lag] for lag in recipe.lags),
            rolling_mean,
            history[0] - history[1],
        ],
        axis=1,
    )
    day_of_year = (dates[indices] - dates[indices].astype("datetime64[Y]")).astype(int)
    inputs = np.vstack([*by_measure, recipe.seasons.take(day_of_year, axis=1)])
    return Samples(
        cities, city_ids[indices], is_held_out[indices], inputs, history[0], targets
    )


def _iter_sample_chunks(batch: pa.RecordBatch, recipe: SampleSpec) -> Iterator[Samples]:
    chunk_ids = np.cumsum(batch["days"].value_lengths()) // _DAYS_PER_CHUNK
    for start, end in pairwise(
        [*np.flatnonzero(np.diff(chunk_ids, prepend=-1)), len(batch)]
    ):
        yield _build_samples(batch.slice(start, end - start), recipe)


def trend_sums(
    batches: Iterator[pa.RecordBatch], recipe: SampleSpec
) -> Iterator[pa.RecordBatch]:
    """Yield sufficient statistics for the constant term, the inputs and the next-day changes.

    Each batch has a row of ``sums`` per city and a final row with the summed cross ``products``.
    Both are computed twice: first excluding the held-out samples, then including them.
    """
    for batch in filter(len, batches):
        sums, products = [], 0.0
        for chunk in _iter_sample_chunks(batch, recipe):
            matrix = np.vstack(
                [np.ones(len(chunk.owners)), chunk.inputs, chunk.targets - chunk.today]
            )
            splits = [
                (matrix.compress(mask, axis=1), chunk.owners[mask])
                for mask in (~chunk.held_back, chunk.held_back)
            ]
            products += np.cumsum([subset @ subset.T for subset, _ in splits], axis=0)
            city_sums = [
                [np.bincount(city_ids, values, len(chunk.cities)) for values in subset]
                for subset, city_ids in splits
            ]
            sums += (
                np.cumsum(city_sums, axis=0, dtype=float).transpose(2, 0, 1).tolist()
            )
        yield pa.record_batch(
            {
                "city": pa.concat_arrays(
                    [batch["city"], pa.nulls(1, batch["city"].type)]
                ),
                "sums": [*sums, None],
                "products": [None] * len(batch) + [products.ravel().tolist()],
            }
        )


def boosting_numbers(
    batch: pa.RecordBatch, recipe: SampleSpec, weights: np.ndarray, units: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield matrices with one column per sample: held-out flag, inputs, trend forecasts, offsets, scaled residuals."""
    for chunk in _iter_sample_chunks(batch, recipe):
        city_offsets = np.asarray(chunk.cities["offsets"].flatten()).reshape(
            len(chunk.cities), -1
        )
        offsets = city_offsets.T.take(chunk.owners, axis=1)
        trend = chunk.today + (weights[:, :1] + weights[:, 1:] @ chunk.inputs + offsets)
        yield np.vstack(
            [
                chunk.held_back,
                chunk.inputs,
                trend,
                offsets,
                (chunk.targets - trend) / units[:, None],
            ]
        )


# Pickle these functions by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

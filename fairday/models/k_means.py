"""K-means for large tables, with all initialisations iterated together.

Spark aggregates the points into the cells of a fine grid. Cheap iterations on the cells bring the centres close
to convergence. Iterations on the full data follow, and only these determine convergence and the final inertia.
"""

from collections.abc import Callable, Iterator, Sequence
from contextlib import ExitStack, contextmanager
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fairday.config import SEED
from fairday.functions import draws
from fairday.functions.numeric import sum_columns
from fairday.models import cluster_statistics as kernel
from fairday.models.blocks import Blocks
from fairday.models.sums import array_sum
from fairday.operators.reshape import named, summarise
from fairday.session import limit_partitions_to_cores

# Cells per standard deviation. A finer grid is used when outliers compress the other points into too few cells.
_GRID_RESOLUTIONS = (8, 128, 2**20)
_MIN_CELLS = 1000
# How far the centres may move, in standard deviations, before the full data is scanned again.
_LEEWAY = 0.05


@contextmanager
def cells_of(points: DataFrame) -> Iterator[Blocks]:
    """Yield each non-empty cell's sum of :func:`kernel.augment_points` on standardised points, then a random number."""
    aggs = {"days": F.count("*"), **{name: F.sum(name) for name in points.columns}}
    aggs["squares"] = F.sum(
        sum_columns(F.col(name) * F.col(name) for name in points.columns)
    )
    for resolution in _GRID_RESOLUTIONS:
        cell_keys = {
            f"{name}_cell": F.floor(F.col(name) * resolution) for name in points.columns
        }
        cells_df = summarise(points, named(cell_keys), **aggs).select(
            *aggs, draws.uniform("centres", SEED, *cell_keys)
        )
        with Blocks(limit_partitions_to_cores(cells_df)) as blocks:
            if (
                resolution == _GRID_RESOLUTIONS[-1]
                or blocks.combine(lambda block: [block.shape[1]])[0] >= _MIN_CELLS
            ):
                yield blocks
                return


def init_centres(cells: Blocks, starts: Sequence[tuple[int, int]]) -> list[np.ndarray]:
    """Sample k-means++ centres per ``(k, seed)``, weighting cells by point count; fewer than k if cells run out."""
    centres_by_seed: dict[int, list[np.ndarray]] = {seed: [] for _, seed in starts}

    def sample_candidates(block: np.ndarray) -> list[np.ndarray]:
        means = kernel.augment_points(block[1:-2] / block[0])
        return [
            kernel.sample_next_centre(means, block[0], block[-1], centres, seed)
            for seed, centres in centres_by_seed.items()
        ]

    for _ in range(max(k for k, _ in starts)):
        best_candidates = cells.combine(
            sample_candidates, lambda left, right: max(left, right, key=tuple)
        )
        for centres, candidate in zip(
            centres_by_seed.values(), best_candidates, strict=True
        ):
            if candidate[0] > 0:
                centres.append(candidate[1:])
    return [np.array(centres_by_seed[seed][:k]) for k, seed in starts]


def _cell_sums(cells: Blocks, solutions: Sequence[np.ndarray]) -> list[np.ndarray]:
    def sum_block(block: np.ndarray) -> list[np.ndarray]:
        means = kernel.augment_points(block[1:-2] / block[0])
        return [
            kernel.sum_by_nearest_centre(means, centres, block[:-1])
            for centres in solutions
        ]

    return cells.combine(sum_block)


def day_sums(points: DataFrame, solutions: Sequence[np.ndarray]) -> list[np.ndarray]:
    """Compute :func:`kernel.sum_by_nearest_centre` for every solution in a single pass over all points."""

    def sum_batch(batch: np.ndarray) -> np.ndarray:
        augmented = kernel.augment_points(batch.T.copy())
        return np.vstack(
            [
                kernel.sum_by_nearest_centre(augmented, centres, augmented)
                for centres in solutions
            ]
        )

    return split_by_solution(array_sum(points, sum_batch), solutions)


@contextmanager
def day_sums_by_step(points: DataFrame) -> Iterator[Callable[[list], list]]:
    """Yield an incremental :func:`day_sums`. After small centre updates, it only reassigns points near a boundary."""
    cached_solutions, blocks = [], None

    def find_cached_solution(centres: np.ndarray) -> int | None:
        candidates = (
            (i, cached)
            for i, cached in enumerate(cached_solutions)
            if cached.shape == centres.shape
        )
        return next(
            (
                i
                for i, cached in candidates
                if np.linalg.norm(centres - cached, axis=1).max() < _LEEWAY
            ),
            None,
        )

    def compute_sums(solutions: list[np.ndarray]) -> list[np.ndarray]:
        nonlocal cached_solutions, blocks
        cache_indices = list(map(find_cached_solution, solutions))
        if None in cache_indices:
            stack.close()
            cached_solutions, cache_indices = solutions, range(len(solutions))
            split = partial(
                kernel.split_at_borders, solutions=solutions, leeway=_LEEWAY
            )
            blocks = stack.enter_context(Blocks(points, split))

        def sum_block(block: tuple) -> list[np.ndarray]:
            interior_sums = block[0]
            boundary = kernel.augment_points(block[1])
            return [
                interior_sums[i]
                + kernel.sum_by_nearest_centre(boundary, centres, boundary)
                for i, centres in zip(cache_indices, solutions, strict=True)
            ]

        return blocks.combine(sum_block)

    with ExitStack() as stack:
        yield compute_sums


def split_by_solution(
    stacked: np.ndarray, solutions: Sequence[np.ndarray]
) -> list[np.ndarray]:
    return np.split(stacked, np.cumsum([len(centres) for centres in solutions])[:-1])


def run_until_converged(
    points: DataFrame,
    cells: Blocks,
    solutions: Sequence[np.ndarray],
    tolerance: float,
    max_iterations: int,
) -> tuple[list[np.ndarray], list[float]]:
    """Iterate each solution until an update on all points moves no centre by more than ``tolerance``.

    Return the solutions and their inertia before that final update.
    """
    warm_starts, _ = _run_lloyd_iterations(
        partial(_cell_sums, cells), solutions, tolerance / 2, max_iterations
    )
    if tolerance > _LEEWAY / 2:
        return _run_lloyd_iterations(
            partial(day_sums, points), warm_starts, tolerance, max_iterations
        )
    with day_sums_by_step(points) as compute_sums:
        return _run_lloyd_iterations(
            compute_sums, warm_starts, tolerance, max_iterations
        )


def _run_lloyd_iterations(
    compute_sums: Callable[[list], list],
    solutions: Sequence[np.ndarray],
    tolerance: float,
    max_iterations: int,
) -> tuple[list[np.ndarray], list[float]]:
    solutions, inertias, active = (
        list(solutions),
        [0.0] * len(solutions),
        list(range(len(solutions))),
    )
    for _ in range(max_iterations):
        for index, sums in zip(
            list(active),
            compute_sums([solutions[index] for index in active]),
            strict=True,
        ):
            centres = solutions[index]
            new_centres = solutions[index].copy()
            new_centres[sums[:, 0] > 0] = kernel.cluster_means(sums)
            solutions[index], inertias[index] = new_centres, kernel.within_cluster_sse(
                sums, centres
            )
            if np.linalg.norm(new_centres - centres, axis=1).max() <= tolerance:
                active.remove(index)
        if not active:
            break
    return solutions, inertias

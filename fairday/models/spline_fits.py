"""Spline fitting for large tables, with the losses and penalties of MLlib's linear and logistic regression.

MLlib needs a vector of all hinge terms for every row. Here at most the six inputs leave the JVM, and each task
expands them one batch at a time.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np
from pyspark.ml import Model
from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fairday.config import INPUT_RANGES
from fairday.models import splines
from fairday.models.blocks import Blocks
from fairday.models.store import Member
from fairday.models.sums import array_sum
from fairday.operators.reshape import summarise
from fairday.session import limit_partitions_to_cores

# Chosen so that a chunk's spline terms fit in the CPU cache.
_DAYS_PER_CHUNK = 1000
_MAX_PASSES = 100
# Newton's method takes its final step once the predicted decrease in mean loss is below this.
_CONVERGENCE_TOLERANCE = 1e-5
# Number of bins per measure in the grid used to warm-start Newton's method.
_GRID_STEPS = 30

# One pass over the data: sums a function over batches that have a row for each input, the target and the weight.
_Pass = Callable[[Callable[[np.ndarray], np.ndarray]], np.ndarray]


@dataclass(frozen=True)
class Splines(Member):
    """Fitted splines, each stored as its intercept followed by its term weights."""

    weights: Sequence[Sequence[float]]


def weights_and_intercepts(model: Model | Splines) -> list[tuple[np.ndarray, float]]:
    if isinstance(model, Splines):
        return [(np.array(weights), intercept) for intercept, *weights in model.weights]
    if isinstance(model, LogisticRegressionModel):
        return list(
            zip(
                model.coefficientMatrix.toArray(),
                model.interceptVector.toArray(),
                strict=True,
            )
        )
    return [(model.coefficients.toArray(), model.intercept)]


def _standardisation_matrix(means: np.ndarray, mean_squares: np.ndarray) -> np.ndarray:
    """Build the matrix that centres and scales the non-constant terms. Both arguments start with the intercept term."""
    variances = mean_squares - means**2
    has_variance = variances > 1e-10 * mean_squares
    centring = np.eye(len(means))
    centring[1:, 0] = -means[1:]
    return np.vstack(
        [centring[0], centring[has_variance] / np.sqrt(variances[has_variance, None])]
    )


def _gram_matrix(days: DataFrame, target: Column) -> np.ndarray:
    """Compute the Gram matrix of the intercept term, the spline terms and the target over all rows.

    Within a region every term is linear in its input, so Spark only aggregates the cross products of the inputs
    per region. Those of the terms are derived from each region's means and scatter matrix.
    """
    inputs_df = splines.select_inputs_and_target(
        days, target.cast("double").alias("target")
    ).fillna(np.nan)
    # Shift by an actual row so that a constant input gets no spurious variance from rounding errors.
    origin = np.array(inputs_df.first())
    values = [
        F.lit(1.0),
        *(
            F.col(name) - offset
            for name, offset in zip(inputs_df.columns, origin.tolist(), strict=True)
        ),
    ]
    left, right = np.triu_indices(len(values))
    aggs = {
        f"product_{a}_{b}": F.sum(values[a] * values[b])
        for a, b in zip(left, right, strict=True)
    }
    design = splines.design()
    term_slopes = splines.term_slopes()
    size = 2 + splines.NUM_TERMS

    def sum_chunk(regions: np.ndarray) -> np.ndarray:
        sums = np.empty((len(regions), 1 + len(origin), 1 + len(origin)))
        sums[:, left, right] = sums[:, right, left] = regions[:, 1:]
        counts = sums[:, 0, 0]
        shifted_means = sums[:, 0, 1:] / sums[:, 0, :1]
        means = (origin + shifted_means).T
        scatter = sums[:, 1:, 1:] - sums[:, 1:, :1] * shifted_means[:, None]
        term_means = np.vstack([design(means[:-1]), means[-1]])
        slopes = np.pad(term_slopes(regions[:, 0]), ((0, 0), (0, 1), (0, 1)))
        slopes[:, -1, -1] = 1.0
        return (term_means * counts) @ term_means.T + np.tensordot(
            slopes @ scatter, slopes, ((0, 2), (0, 2))
        )

    def sum_batch(batch: np.ndarray) -> np.ndarray:
        chunks = (
            batch[offset : offset + _DAYS_PER_CHUNK]
            for offset in range(0, len(batch), _DAYS_PER_CHUNK)
        )
        return sum(map(sum_chunk, chunks), np.zeros((size, size)))

    return array_sum(
        summarise(inputs_df, [splines.region().alias("region")], **aggs), sum_batch
    )


def fit_ridge(days: DataFrame, target: Column, penalty: float) -> Splines:
    """Fit a ridge regression on the standardised terms in a single pass."""
    gram = _gram_matrix(days, target)
    moments = gram / gram[0, 0]
    scale = _standardisation_matrix(moments[0, :-1], np.diag(moments)[:-1])
    target_std = np.sqrt(max(moments[-1, -1] - moments[0, -1] ** 2, 1e-12))
    ridge = np.diag([0.0] + [penalty / target_std] * (len(scale) - 1))
    weights = np.linalg.solve(
        scale @ moments[:-1, :-1] @ scale.T + ridge, scale @ moments[:-1, -1]
    )
    return Splines([(weights @ scale).tolist()])


def fit_softmax(days: DataFrame, target: Column, classes: int) -> Splines:
    """Fit a multinomial logistic regression with a unit L2 penalty on the standardised terms, by Newton's method.

    The loss is convex, so the initial weights only affect how many iterations it takes to reach the full-data
    optimum. The solver is warm-started from a fit to the means of grid cells. So few iterations remain that the
    data is rescanned for each one instead of being cached.
    """
    inputs_df = splines.select_inputs_and_target(days, target.alias("target"))
    cell_keys = (
        F.floor((F.col(m) - low) / (high - low) * _GRID_STEPS)
        for m, (low, high) in INPUT_RANGES.items()
    )
    cells_df = summarise(
        inputs_df,
        [*cell_keys, "target"],
        days=F.count("*"),
        **{name: F.avg(name) for name in inputs_df.columns[:-1]},
    )

    def run_full_pass(sum_batch: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
        return array_sum(
            inputs_df,
            lambda batch: sum_batch(np.vstack([batch.T, np.ones(len(batch))])),
        )

    with Blocks(
        limit_partitions_to_cores(cells_df.select(*inputs_df.columns, "days"))
    ) as blocks:
        zero_weights = np.zeros((classes, 1 + splines.NUM_TERMS))
        warm_start = _solve_newton(
            lambda sum_batch: blocks.combine(lambda block: [sum_batch(block)])[0],
            zero_weights,
        )
    return Splines(_solve_newton(run_full_pass, warm_start).tolist())


def _solve_newton(run_pass: _Pass, start: np.ndarray) -> np.ndarray:
    """Minimise the penalised log loss and return the weights of each class."""
    num_classes = len(start)
    loss, gradient, hessian, totals = _log_loss(run_pass, start)
    count = totals[0, 0]
    scale = _standardisation_matrix(*totals / totals[0, 0])
    block_scale = np.kron(np.eye(num_classes), scale)
    penalty_mask = np.tile(np.arange(len(scale)) > 0, num_classes).astype(float)
    weights = np.linalg.lstsq(block_scale.T, start.ravel())[0]
    step, best_loss = np.zeros(len(weights)), np.inf
    for _ in range(_MAX_PASSES):
        candidate = weights + step
        loss += penalty_mask @ candidate**2 / 2
        if loss > best_loss:
            step = step / 2
        else:
            weights = candidate
            best_loss = loss
            gradient = block_scale @ gradient + penalty_mask * candidate
            step = -np.linalg.lstsq(
                block_scale @ hessian @ block_scale.T + np.diag(penalty_mask),
                gradient,
                rcond=1e-12,
            )[0]
            if -step @ gradient / 2 < _CONVERGENCE_TOLERANCE * count:
                break
        loss, gradient, hessian, _ = _log_loss(
            run_pass, ((weights + step) @ block_scale).reshape(num_classes, -1)
        )
    return ((weights + step) @ block_scale).reshape(num_classes, -1)


def _log_loss(
    run_pass: _Pass, weights: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray, np.ndarray]:
    """Return the total log loss at ``weights``, its gradient and Hessian, and each term's sum and sum of squares."""
    design = splines.design()
    classes = np.arange(len(weights))
    size = weights.shape[1]
    pairs = list(combinations(classes, 2))
    end_offsets = np.cumsum([1, weights.size, 2 * size, len(pairs) * size**2])

    def sum_chunk(chunk: np.ndarray) -> np.ndarray:
        terms = design(chunk[:-2])
        one_hot = classes[:, None] == chunk[-2]
        counts = chunk[-1]
        logits = weights @ terms
        logits -= logits.max(axis=0)
        exp_logits = np.exp(logits)
        probabilities = exp_logits / exp_logits.sum(axis=0)
        scaled = (
            terms * np.sqrt(probabilities[a] * probabilities[b] * counts)
            for a, b in pairs
        )
        loss = (
            np.log(exp_logits.sum(axis=0)) - (logits * one_hot).sum(axis=0)
        ) @ counts
        gradient = ((probabilities - one_hot) * counts) @ terms.T
        totals = (terms @ counts, terms**2 @ counts)
        return np.concatenate(
            [loss, gradient, *totals, *(matrix @ matrix.T for matrix in scaled)],
            axis=None,
        )

    def sum_batch(batch: np.ndarray) -> np.ndarray:
        offsets = range(0, batch.shape[1], _DAYS_PER_CHUNK)
        chunks = (
            batch[:, offset : offset + _DAYS_PER_CHUNK].copy() for offset in offsets
        )
        return sum(map(sum_chunk, chunks), np.zeros(end_offsets[-1]))

    (loss,), gradient, totals, products = np.split(
        run_pass(sum_batch), end_offsets[:-1]
    )
    contrasts, products = (
        (classes == a) * 1.0 - (classes == b) for a, b in pairs
    ), products.reshape(-1, size, size)
    hessian = sum(
        np.kron(np.outer(signs, signs), product)
        for signs, product in zip(contrasts, products, strict=True)
    )
    return loss, gradient, hessian, totals.reshape(2, size)

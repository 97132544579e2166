"""Regression trees and gradient boosting for large datasets, following MLlib's parameters and semantics.

MLlib keeps a copy of every feature vector for each target. Here all targets share one binned copy with one byte
per feature, and a single pass over it grows every target's tree by one level.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import count

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fairday.config import DAY_KEY, SEED
from fairday.functions import draws
from fairday.models import tree_statistics as kernel
from fairday.models.blocks import Blocks, MatrixSource
from fairday.models.learning import MIN_IMPROVEMENT
from fairday.models.store import Member
from fairday.models.tree_statistics import BinnedTree
from fairday.operators.reshape import with_expensive_columns

# A leaf value, or [feature, threshold, left child, right child]. Values <= threshold go left.
Node = float | list

# Loss type -> (loss, negative gradient), both as functions of the residuals.
_LOSSES = {
    "squared": (np.square, partial(np.multiply, 2.0)),
    "absolute": (np.abs, np.sign),
}
_BIN_SAMPLE_ROWS = 10_000
_BLOCK_ROWS = 80_000
_ROUNDS_PER_UPDATE = 16
_MAX_COMPILED_SPLITS = 300
_TREES_PER_SUM = 20


@dataclass(frozen=True)
class Trees(Member):
    """Tree ensemble that writes the sum of its trees' predictions to the ``output`` column."""

    roots: Sequence[Node]
    output: str = "prediction"

    def transform(self, df: DataFrame) -> DataFrame:
        terms = [_tree_to_sql(root) for root in self.roots]
        sums = (
            " + ".join(terms[start : start + _TREES_PER_SUM])
            for start in range(0, len(terms), _TREES_PER_SUM)
        )
        total_sql = " + ".join(f"({partial_sum})" for partial_sum in sums)
        if total_sql.count("if(") > _MAX_COMPILED_SPLITS:
            # The generated code would exceed the JVM method size limit. Wrapping it in a lambda bypasses codegen.
            total_sql = f"transform(array(0), unused -> {total_sql})[0]"
        return with_expensive_columns(df, **{self.output: F.expr(total_sql)})

    def numbering(self, output: str) -> "Trees":
        """Return a model with the same splits that outputs leaf indices, numbered from left to right."""
        leaf_ids = count()

        def index_leaves(node: Node) -> Node:
            return (
                [*node[:2], *map(index_leaves, node[2:])]
                if isinstance(node, list)
                else float(next(leaf_ids))
            )

        return Trees([index_leaves(root) for root in self.roots], output)


def _tree_to_sql(node: Node) -> str:
    if not isinstance(node, list):
        return f"({node!r}D)"
    feature, threshold, left, right = node
    return (
        f"if({feature} <= {threshold!r}D, {_tree_to_sql(left)}, {_tree_to_sql(right)})"
    )


def compute_bin_edges(
    df: DataFrame,
    num_rows: int,
    features: Sequence[str],
    max_bins: int,
    weight_col: str | None = None,
) -> list[list[float]]:
    """Compute approximately equal-weight bin edges per feature, using the same sample size as MLlib."""
    sample_df = df.filter(
        draws.uniform("borders", SEED, *DAY_KEY) * num_rows
        < max(max_bins**2, _BIN_SAMPLE_ROWS)
    )
    *columns, weights = np.vstack(
        sample_df.selectExpr(*features, weight_col or "1").toArrow().columns,
        dtype=float,
    )
    return [_column_bin_edges(column, weights, max_bins) for column in columns]


def _column_bin_edges(
    column: np.ndarray, weights: np.ndarray, max_bins: int
) -> list[float]:
    values, inverse = np.unique(column, return_inverse=True)
    midpoints = ((values[:-1] + values[1:]) / 2).tolist()
    if len(midpoints) < max_bins:
        return midpoints
    cum_weights = np.bincount(inverse, weights).cumsum().tolist()
    edges = []
    for midpoint, weight_before, weight_after in zip(
        midpoints, cum_weights, cum_weights[1:]
    ):
        if (weight_before + weight_after) / 2 > (len(edges) + 1) * cum_weights[
            -1
        ] / max_bins:
            edges.append(midpoint)
    return edges


def _split_nodes(tree: BinnedTree, histogram: np.ndarray, params: Mapping) -> int:
    """Split each frontier node in place to maximise variance reduction, and return the number of nodes added."""
    splits, values = tree
    left = histogram.cumsum(axis=-1)
    right = left[..., -1:] - left
    is_valid = np.minimum(left[0], right[0]) >= params["minInstancesPerNode"]
    is_valid &= np.minimum(left[1], right[1]) >= params["minWeightPerNode"]
    means = [
        np.divide(child[2], child[1], out=np.zeros(is_valid.shape), where=is_valid)
        for child in (left, right)
    ]
    is_valid &= ~np.isclose(*means, rtol=1e-9, atol=0)
    gains = is_valid * (means[0] - means[1]) ** 2 * left[1] * right[1]
    initial_node_count = len(values)
    for slot, node_gains in enumerate(gains):
        feature_idx, split_bin = map(
            int, np.unravel_index(node_gains.argmax(), node_gains.shape)
        )
        if node_gains[feature_idx, split_bin] > 0:
            splits.append(
                (initial_node_count - len(gains) + slot, feature_idx, split_bin)
            )
            values.extend(float(child[slot, feature_idx, split_bin]) for child in means)
    return len(values) - initial_node_count


def _grow_trees(
    blocks: Blocks,
    prior_trees: Mapping[int, list[BinnedTree]],
    label_fns: Sequence,
    params: Sequence[Mapping],
) -> dict[int, BinnedTree]:
    """Fit one tree per target index to the residuals of its ``prior_trees``, transformed by ``label_fns``."""
    trees = {i: ([], [0.0]) for i in prior_trees}
    frontier_sizes, num_bins, split_params = (
        dict.fromkeys(prior_trees, 1),
        params[0]["maxBins"],
        {},
    )

    def compute_histograms(block: list) -> list[np.ndarray]:
        bins, targets, weights = block[0]
        labels = {
            i: label_fns[i](kernel.residuals(bins, targets[i], prior_trees[i]))
            for i in frontier_sizes
        }
        return [
            kernel.histogram(bins, labels[i], weights, trees[i], n, num_bins)
            for i, n in frontier_sizes.items()
        ]

    depth = 0
    while frontier_sizes:
        for i, histogram in zip(
            list(frontier_sizes), blocks.combine(compute_histograms), strict=True
        ):
            tree_params = params[i]
            if depth == 0:
                _, weight, label_sum = histogram[:, 0, 0].sum(axis=1).tolist()
                trees[i][1][0] = label_sum / weight
                split_params[i] = {
                    **tree_params,
                    "minWeightPerNode": weight
                    * tree_params.get("minWeightFractionPerNode", 0.0),
                }
            frontier_sizes[i] = (
                _split_nodes(trees[i], histogram, split_params[i])
                if tree_params["maxDepth"]
                else 0
            )
        depth += 1
        frontier_sizes = {
            i: n
            for i, n in frontier_sizes.items()
            if n and depth < params[i]["maxDepth"]
        }
    return trees


def _validation_losses(
    blocks: Blocks, trees: Mapping[int, list[BinnedTree]], loss_fns: Sequence
) -> dict[int, float]:
    def sum_losses(block: list) -> list[float]:
        bins, targets, weights = block[1]
        weights = np.ones(bins.shape[1]) if weights is None else weights
        return [
            weights.sum(),
            *(
                weights @ loss_fns[i](kernel.residuals(bins, targets[i], trees[i]))
                for i in trees
            ),
        ]

    total_weight, *loss_sums = blocks.combine(sum_losses)
    return {
        i: loss_sum / total_weight if total_weight else 0.0
        for i, loss_sum in zip(trees, loss_sums, strict=True)
    }


def _update_residuals(blocks: Blocks, trees: Mapping[int, list[BinnedTree]]) -> None:
    """Replace the targets with their residuals, so the cost of a pass does not grow with every boosting round."""

    def subtract_predictions(
        bins: np.ndarray, targets: np.ndarray, weights: np.ndarray | None
    ) -> tuple:
        residuals = [
            kernel.residuals(bins, target, trees.get(i, []))
            for i, target in enumerate(targets)
        ]
        return bins, np.array(residuals), weights

    blocks.update(lambda block: [subtract_predictions(*subset) for subset in block])


def _boost(blocks: Blocks, params: Sequence[Mapping]) -> list[list[BinnedTree]]:
    """Fit an initial tree to each target, then run gradient boosting with early stopping on the validation loss."""
    loss_fns, gradient_fns = zip(
        *(_LOSSES[p.get("lossType", "squared")] for p in params), strict=True
    )
    initial_trees = _grow_trees(
        blocks, {i: [] for i in range(len(params))}, [np.asarray] * len(params), params
    )
    ensembles = [[tree] for tree in initial_trees.values()]
    recent_trees = {
        i: [tree]
        for i, tree in initial_trees.items()
        if params[i].get("maxIter", 1) > 1
    }
    best_losses = (
        _validation_losses(blocks, recent_trees, loss_fns) if recent_trees else {}
    )
    while recent_trees:
        if any(len(trees) >= _ROUNDS_PER_UPDATE for trees in recent_trees.values()):
            _update_residuals(blocks, recent_trees)
            recent_trees = {i: [] for i in recent_trees}
        for i, (splits, values) in _grow_trees(
            blocks, recent_trees, gradient_fns, params
        ).items():
            recent_trees[i].append(
                (splits, [value * params[i]["stepSize"] for value in values])
            )
        for i, loss in _validation_losses(blocks, recent_trees, loss_fns).items():
            improved = best_losses[i] - loss >= MIN_IMPROVEMENT * max(loss, 0.01)
            if improved:
                ensembles[i].append(recent_trees[i][-1])
                best_losses[i] = loss
            if not improved or len(ensembles[i]) == params[i]["maxIter"]:
                del recent_trees[i]
    return ensembles


def fit(
    df: DataFrame,
    train_size: int,
    features: Sequence[str],
    target_specs: Sequence[tuple[Column, Mapping]],
    is_validation: Column | None = None,
    matrix_source: MatrixSource | None = None,
) -> list[Trees]:
    """Fit one model per (target, MLlib params) pair: a single tree, or a boosted ensemble if ``maxIter`` is set.

    Rows matching ``is_validation`` are used only for early stopping. ``train_size`` is the number of remaining rows,
    which callers can count without computing the targets. ``maxBins`` and ``weightCol`` come from the first pair.
    ``matrix_source`` is an optional cheaper source of the same rows: validation flag, features, targets and any weight.
    """
    targets, params = zip(*target_specs, strict=True)
    weight_col = params[0].get("weightCol")
    split_indices = np.cumsum([1, len(features), len(targets)])
    is_validation = F.lit(False) if is_validation is None else is_validation
    bin_edges = compute_bin_edges(
        df.filter(~is_validation),
        train_size,
        features,
        params[0]["maxBins"],
        weight_col,
    )

    def bin_and_split(matrix: np.ndarray) -> list[tuple]:
        (validation_flags,), feature_values, labels, weights = np.split(
            matrix, split_indices
        )
        bins = kernel.bin_inputs(feature_values, bin_edges)
        return [
            (
                bins.compress(mask, axis=1),
                labels.compress(mask, axis=1),
                weights[0, mask] if weight_col else None,
            )
            for mask in (validation_flags == 0, validation_flags == 1)
        ]

    def to_nested_tree(tree: BinnedTree) -> Node:
        nodes = list(tree[1])
        for i, (parent, feature_idx, split_bin) in reversed(list(enumerate(tree[0]))):
            nodes[parent] = [
                features[feature_idx],
                bin_edges[feature_idx][split_bin],
                *nodes[2 * i + 1 : 2 * i + 3],
            ]
        return nodes[0]

    numeric_df = df.select(
        is_validation,
        *map(F.expr, features),
        *targets,
        *([weight_col] if weight_col else []),
    )
    with Blocks(matrix_source or numeric_df, bin_and_split, _BLOCK_ROWS) as blocks:
        fitted = zip(_boost(blocks, params), params, strict=True)
    return [
        Trees([to_nested_tree(t) for t in trees], p.get("predictionCol", "prediction"))
        for trees, p in fitted
    ]

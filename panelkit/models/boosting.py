"""Gradient-boosted trees with squared error loss and patience-based early stopping.

MLlib's ``GBTRegressor`` stops at the first tree that fails to lower the validation error, which is often the
second. Here each round fits one tree to the current residuals, using all rows and predictors, and adds it scaled by the
learning rate. Each tree level takes one pass over the blocks from ``models.histograms``. The root pass also subtracts
the previous tree from the residuals and computes the training and validation errors. The previous tree's histograms
usually predict the root split, so the same pass speculatively builds the expected child's histogram. A wrong guess
costs the pass it would have saved, but does not affect the trees.
Splits are chosen where the histograms are aggregated, so the driver receives only splits, never histograms.
"""

import logging
import math
from collections.abc import Mapping, Sequence
from contextlib import closing
from dataclasses import dataclass
from functools import partial
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col

from panelkit.errors import InvalidArgumentError, UnusableDataError
from panelkit.models.batches import to_matrix
from panelkit.models.histograms import (
    HeldRows,
    Resolution,
    SpreadRows,
    bin_edges,
    binned_blocks,
    errors_and_root,
    less_tree,
    node_histograms,
)
from panelkit.models.trees import leaf_outputs
from panelkit.storage.folders import Folder

log = logging.getLogger(__name__)

TREES_FILE = "trees.json"
# Use as many cores as can get this many rows each. The session config can override it; the trees are unaffected.
ROWS_SETTING = "spark.panelkit.boosting.minRowsPerTask"
MIN_ROWS_PER_TASK = 8_000
# Use more tasks than cores if a block would otherwise exceed this size.
MAX_BYTES_PER_TASK = 32 << 20

# Predictor index, bin threshold, gain, and each child's totals (real: residual sum, imaginary: row count).
Split = tuple[int, int, float, tuple[complex, complex]]


@dataclass(frozen=True)
class Boosting:
    """Boosting hyperparameters. Training stops once ``patience`` consecutive trees fail to improve validation error.

    Thresholds are chosen from the edges of ``bins`` quantile bins per predictor. Training uses no random sampling.
    """

    max_trees: int = 500
    learning_rate: float = 0.05
    depth: int = 6
    min_leaf_rows: int = 20
    l2_penalty: float = 0.1
    patience: int = 50
    bins: int = 64


class Trees(NamedTuple):
    """One row per tree, laid out as in ``models.trees``. ``outputs`` and ``rows`` (training row counts) are per leaf."""

    slots: np.ndarray
    cuts: np.ndarray
    gains: np.ndarray
    outputs: np.ndarray
    rows: np.ndarray


class _TreeGrowthState(NamedTuple):
    """A tree grown as deep as its histograms allow, with the training and validation RMSE before it is added.

    ``uncounted`` lists the nodes that still need histograms. Once it is empty the tree is complete: ``tree`` then holds
    every ``Trees`` field instead of just ``slots`` and ``cuts``, and ``guess`` predicts the next tree's root split.
    """

    errors: list[float]
    splits: dict[int, Split | None]
    uncounted: np.ndarray
    tree: tuple[np.ndarray, ...]
    guess: tuple[int, int, int] | None


@dataclass(frozen=True)
class BoostedTrees:
    """A fitted ensemble truncated at the best round, with the training and validation RMSE of every round run."""

    prediction_column: str
    intercept: float
    trees: Trees
    curve: Sequence[Sequence[float]]

    def transform(self, rows: DataFrame) -> DataFrame:
        """Add the prediction for the array column ``inputs``."""
        return rows.withColumn(self.prediction_column, self.prediction(col("inputs")))

    def prediction(self, inputs: Column) -> Column:
        """Return the prediction column for an array column of standardised inputs."""
        intercept, (slots, thresholds, _, outputs, _) = self.intercept, self.trees

        @arrow_udf("double")
        def predict(batch: pa.Array) -> pa.Array:
            return pa.array(
                intercept
                + leaf_outputs(to_matrix(batch), slots, thresholds, outputs).sum(axis=1)
            )

        return predict(inputs)

    def gain_shares(self, predictors: int) -> list[float]:
        """Return feature importances as each predictor's fraction of the total gain, or all zeros if there is none."""
        gains = np.bincount(
            self.trees.slots.ravel(), self.trees.gains.ravel(), predictors
        )
        return (gains / (gains.sum() or 1)).tolist()

    def to_document(self) -> dict[str, Any]:
        """Convert the model to a JSON-serialisable dict."""
        return {
            **vars(self),
            "trees": {
                name: values.tolist() for name, values in self.trees._asdict().items()
            },
        }

    @classmethod
    def from_document(cls, document: dict[str, Any]) -> "BoostedTrees":
        """Rebuild a model from the output of ``to_document``."""
        return cls(
            **document
            | {
                "trees": Trees(
                    **{
                        name: np.array(values)
                        for name, values in document["trees"].items()
                    }
                )
            }
        )

    def save(self, path: str) -> None:
        """Write the model to a new folder, as MLlib's models do."""
        Folder(SparkSession.active(), path).write_json(TREES_FILE, self.to_document())

    @classmethod
    def load(cls, path: str) -> "BoostedTrees":
        """Read a model written by ``save``."""
        return cls.from_document(
            Folder(SparkSession.active(), path).read_json(TREES_FILE)
        )


def fit_boosted_trees(
    matrix: DataFrame, prediction_column: str, settings: Boosting = Boosting()
) -> BoostedTrees:
    """Fit ``actual`` from the array column ``inputs``. Rows marked ``is_validation`` are used only for early stopping."""
    if not 2 <= settings.bins <= 256:
        raise InvalidArgumentError("A predictor must have from 2 to 256 bins.")
    mean = "avg(actual) FILTER (WHERE NOT is_validation)"
    spread = f"var_pop(actual) + pow(avg(actual) - {mean}, 2)"
    # Cast to single precision to drop the last digits of these statistics, which vary with summation order.
    num_rows, num_validation_rows, intercept, baseline_mse = matrix.selectExpr(
        "count(*)", "count_if(is_validation)", f"float({mean})", f"float({spread})"
    ).first()
    if not 0 < num_validation_rows < num_rows:
        raise UnusableDataError("Boosting takes both fitting and validation rows.")
    edges = bin_edges(matrix.filter("NOT is_validation"), settings.bins)
    resolution = Resolution.exact_for(settings.bins, num_rows, baseline_mse)
    num_tasks = boosting_task_count(matrix.sparkSession, num_rows, len(edges))
    blocks = binned_blocks(matrix, edges, intercept, num_tasks)
    if num_tasks > 1:
        with closing(SpreadRows(blocks)) as spread:
            tree_fields, curve = _boost(spread, settings, resolution)
    else:
        # A single task needs no cross-task aggregation, so it runs all rounds without launching a job per pass.
        ((tree_fields, curve),) = (
            blocks.values()
            .map(lambda block: _boost(HeldRows(*block), settings, resolution))
            .collect()
        )
    trees = Trees(*tree_fields)
    log.info(
        "Boosting kept %d of %d trees, grown on %d rows in %d tasks",
        len(trees.rows),
        len(curve),
        num_rows,
        num_tasks,
    )
    return BoostedTrees(
        prediction_column,
        intercept,
        trees._replace(cuts=edges[trees.slots, trees.cuts]),
        curve,
    )


def boosting_task_count(spark: SparkSession, rows: int, predictors: int) -> int:
    """Return the number of tasks to partition the rows across for training."""
    min_rows = int(spark.conf.get(ROWS_SETTING, str(MIN_ROWS_PER_TASK)))
    usable_cores = min(spark.sparkContext.defaultParallelism, rows // min_rows)
    return max(usable_cores, math.ceil(rows * predictors / MAX_BYTES_PER_TASK))


def early_stopping_round(errors: Sequence[float], patience: int) -> int:
    """Return the earliest round (1-based) with the lowest error, stopping after ``patience`` rounds without improvement."""
    best_round = 1
    for round_number, error in enumerate(errors, start=1):
        if round_number <= best_round + patience and error < errors[best_round - 1]:
            best_round = round_number
    return best_round


def _boost(
    rows: HeldRows | SpreadRows, settings: Boosting, resolution: Resolution
) -> tuple[list[np.ndarray], list[list[float]]]:
    """Return the ``Trees`` fields up to the best round, with bin indices as thresholds, and both RMSEs per round."""
    root_pass = partial(errors_and_root, tuple(resolution))
    node_pass = partial(node_histograms, tuple(resolution))
    trees, curve, best_round, grow = [], [], 1, partial(_grow_tree, settings, None)
    state = _TreeGrowthState(*rows.total(partial(root_pass, None), partial(grow, {})))
    while len(curve) < min(best_round + settings.patience, settings.max_trees):
        while len(state.uncounted):
            level_pass = partial(node_pass, *state.tree[:2], state.uncounted)
            state = _TreeGrowthState(
                *rows.total(level_pass, partial(grow, state.splits))
            )
        tree = Trees(*state.tree)
        grow = partial(_grow_tree, settings, state.guess)
        update_residuals = partial(less_tree, tree.slots, tree.cuts, tree.outputs)
        state = _TreeGrowthState(
            *rows.advance(
                update_residuals, (partial(root_pass, state.guess), partial(grow, {}))
            )
        )
        trees.append(tree)
        curve.append(state.errors)
        best_round = early_stopping_round(
            [validation_rmse for _, validation_rmse in curve], settings.patience
        )
    return [np.stack(field) for field in zip(*trees[:best_round])], curve


def _smaller_child(root: np.ndarray, settings: Boosting) -> tuple[int, int, int] | None:
    """Return the root split's predictor, bin and smaller child node, or ``None`` if no child histogram is needed."""
    if settings.depth < 2 or not (split := _best_split(root, settings)):
        return None
    slot, threshold, _, (left, right) = split
    return int(slot), int(threshold), 2 + int(right.imag < left.imag)


def _grow_tree(
    settings: Boosting,
    guess: tuple[int, int, int] | None,
    known: Mapping[int, Split | None],
    passes: list[np.ndarray],
) -> tuple:
    """Grow a tree level by level as far as the histograms in ``passes`` allow, and return ``_TreeGrowthState`` fields.

    A histogram is built only for the smaller sibling, and only if either sibling can be split. The other is derived by
    subtracting it from the parent's. Splits already ``known`` from an earlier call are reused.
    """
    (squared_errors, root_pass_hists), level_hists, splits = (
        np.split(passes[0], [2]),
        iter(passes[1:]),
        dict(known),
    )
    errors, (root, *guessed_child) = np.sqrt(
        squared_errors.real / squared_errors.imag
    ).tolist(), np.split(root_pass_hists, 2 if guess else 1)
    size = 1 << settings.depth
    slots = np.zeros(size, np.intp)
    thresholds = np.full(size, settings.bins - 1, np.uint8)
    gains = np.zeros(size)
    nodes = np.ones(1, np.intp)
    hists = root.reshape(1, -1, settings.bins)
    leaves = hists[:, 0].sum(axis=1)
    next_root_estimate = hists[0].copy()
    for level in range(settings.depth):
        # An unsplit node keeps its threshold at the last bin, which sends every row left.
        children = np.column_stack([leaves, np.zeros_like(leaves)])
        for node, hist in zip(nodes.tolist(), hists):
            if node not in splits:
                splits[node] = _best_split(hist, settings)
            if split := splits[node]:
                (
                    slots[node],
                    thresholds[node],
                    gains[node],
                    children[node - len(leaves)],
                ) = split
        child_sizes = children[nodes - len(leaves)].imag
        leaves = children.ravel()
        can_grow = (
            (gains[nodes] > 0)
            & (child_sizes.max(axis=1) >= 2 * settings.min_leaf_rows)
            & (level + 1 < settings.depth)
        )
        for node, hist in zip(nodes[~can_grow], hists[~can_grow]):
            next_root_estimate.real -= settings.learning_rate * _estimate_fitted_sums(
                hist, slots[node], int(thresholds[node])
            )
        nodes = (2 * nodes + child_sizes.argmin(axis=1))[can_grow]
        hists = hists[can_grow]
        if len(nodes):
            child_hists = (
                guessed_child[0]
                if (slots[1], thresholds[1], *nodes) == guess
                else next(level_hists, None)
            )
            if child_hists is None:
                return errors, splits, nodes, (slots, thresholds), None
            child_hists = child_hists.reshape(hists.shape)
            nodes = np.concatenate([nodes, nodes ^ 1])
            hists = np.concatenate([child_hists, hists - child_hists])
    outputs = (
        settings.learning_rate
        * leaves.real
        / np.maximum(leaves.imag + settings.l2_penalty, 1)
    )
    return (
        errors,
        {},
        nodes,
        (slots, thresholds, gains, outputs, leaves.imag),
        _smaller_child(next_root_estimate, settings),
    )


def _estimate_fitted_sums(hist: np.ndarray, slot: int, threshold: int) -> np.ndarray:
    """Estimate the per-bin sum of a node's leaf predictions. Only the split predictor's bins distinguish the two leaves."""
    fitted = hist.imag * (hist[slot].real.sum() / hist[slot].imag.sum())
    for side in (slice(threshold + 1), slice(threshold + 1, None)):
        leaf = hist[slot, side]
        fitted[slot, side] = leaf.imag * (leaf.real.sum() / max(leaf.imag.sum(), 1))
    return fitted


def _best_split(hist: np.ndarray, settings: Boosting) -> Split | None:
    """Return a node's best split, or ``None`` if no valid split has positive gain."""

    def leaf_score(totals: np.ndarray) -> np.ndarray:
        return totals.real**2 / np.maximum(totals.imag + settings.l2_penalty, 1)

    parent_total = hist[0].sum()
    if parent_total.imag < 2 * settings.min_leaf_rows:
        return None
    left_totals = hist.cumsum(axis=1).ravel()
    right_totals = parent_total - left_totals
    is_valid = np.minimum(left_totals.imag, right_totals.imag) >= settings.min_leaf_rows
    gains = is_valid * (
        leaf_score(left_totals) + leaf_score(right_totals) - leaf_score(parent_total)
    )
    best_index = int(gains.argmax())
    children = left_totals.item(best_index), right_totals.item(best_index)
    return (
        (*divmod(best_index, settings.bins), gains.item(best_index), children)
        if gains[best_index] > 0
        else None
    )

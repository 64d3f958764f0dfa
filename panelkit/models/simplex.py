"""Least-squares blending of a few base learners, with non-negative weights that sum to 1."""

from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from panelkit.models.batches import to_column, to_matrix

# Ridge term that keeps the system solvable for identical or collinear learners, at a negligible cost in error.
_RIDGE = 1e-12


def best_convex_blend(error_products_col: str, num_learners: int) -> Column:
    """Return a struct column with the optimal blend ``weights`` and their ``rmse``.

    ``error_products_col`` names an array column with the mean error product for each pair of learners, in the
    order of ``itertools.combinations_with_replacement``.
    """

    @arrow_udf("weights array<double>, rmse double")
    def solve(products: pa.Array) -> pa.Array:
        row_idx, col_idx = np.triu_indices(num_learners)
        moments = np.empty((len(products), num_learners, num_learners))
        moments[:, row_idx, col_idx] = moments[:, col_idx, row_idx] = to_matrix(
            products
        )
        weights, mse = _best_weights(moments)
        return pa.StructArray.from_arrays(
            [to_column(weights), pa.array(np.sqrt(mse))], ["weights", "rmse"]
        )

    return solve(error_products_col)


def _best_weights(moments: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Solve a batch of blending problems exactly by enumerating all learner subsets. NaN marks a missing learner.

    On the subset with non-zero weights, the optimum is proportional to the inverse moment matrix times a ones vector.
    """
    batch_size, num_learners, _ = moments.shape
    best_weights = np.zeros((batch_size, num_learners))
    best_mse = np.full(batch_size, np.inf)
    subsets = (
        list(subset)
        for size in range(1, num_learners + 1)
        for subset in combinations(range(num_learners), size)
    )
    for subset in subsets:
        subset_moments = moments[:, subset][:, :, subset]
        (solvable_idx,) = np.nonzero(np.isfinite(subset_moments).all(axis=(1, 2)))
        subset_moments = subset_moments[solvable_idx]
        scale = np.sqrt(np.einsum("pii->pi", subset_moments))[:, :, None]
        scale[scale == 0] = 1
        system = subset_moments / scale / scale.transpose(0, 2, 1) + _RIDGE * np.eye(
            len(subset)
        )
        weights = np.maximum(np.linalg.solve(system, 1 / scale) / scale, 0)[:, :, 0]
        weights /= weights.sum(axis=1, keepdims=True)
        mse = np.maximum(np.einsum("pi,pij,pj->p", weights, subset_moments, weights), 0)
        is_better = mse < best_mse[solvable_idx]
        improved_idx = solvable_idx[is_better]
        best_mse[improved_idx], best_weights[improved_idx] = mse[is_better], 0
        best_weights[np.ix_(improved_idx, subset)] = weights[is_better]
    return best_weights, best_mse

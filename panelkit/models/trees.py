"""Vectorised evaluation of complete binary trees, shared by the isolation forest and the boosted trees.

Each tree is a row in two matrices. Node 1 is the root, and node ``n`` has the children ``2n`` and ``2n + 1``. An
input row goes right if its feature at ``split_features[tree, n]`` exceeds ``thresholds[tree, n]``.
"""

import numpy as np

from panelkit.models.batches import row_blocks

_CELLS_PER_BLOCK = 16_384


def traverse_trees(
    inputs: np.ndarray, split_features: np.ndarray, thresholds: np.ndarray, depth: int
) -> np.ndarray:
    """Return the node reached at ``depth`` for each input row and tree, as a zero-based index within that level."""
    num_trees, nodes_per_tree = split_features.shape
    tree_offsets = np.arange(num_trees) * nodes_per_tree
    block_results = []
    for block in row_blocks(inputs, _CELLS_PER_BLOCK // num_trees + 1):
        row_offsets = np.arange(len(block))[:, None] * block.shape[1]
        nodes = np.ones((len(block), num_trees), dtype=np.intp)
        for _ in range(depth):
            flat_idx = tree_offsets + nodes
            nodes += nodes + (
                block.take(row_offsets + split_features.take(flat_idx))
                > thresholds.take(flat_idx)
            )
        block_results.append(nodes - (1 << depth))
    return np.concatenate(block_results)


def leaf_outputs(
    inputs: np.ndarray,
    split_features: np.ndarray,
    thresholds: np.ndarray,
    leaf_values: np.ndarray,
) -> np.ndarray:
    """Return the entry of ``leaf_values[tree]`` for the leaf that each input row reaches in each tree."""
    num_trees, num_leaves = leaf_values.shape
    return leaf_values.take(
        np.arange(num_trees) * num_leaves
        + traverse_trees(
            inputs, split_features, thresholds, num_leaves.bit_length() - 1
        )
    )

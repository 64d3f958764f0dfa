"""Conversions between Arrow columns of equal-length arrays and NumPy matrices."""

import numpy as np
import pyarrow as pa


def to_matrix(column: pa.Array) -> np.ndarray:
    """Convert a non-empty array column to a matrix with one row per array."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def to_column(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an array column with one array per row."""
    num_rows, num_cols = matrix.shape
    return pa.ListArray.from_arrays(
        np.arange(num_rows + 1, dtype=np.int32) * num_cols, matrix.ravel()
    )


def row_blocks(matrix: np.ndarray, block_size: int) -> list[np.ndarray]:
    """Split a matrix into blocks of at most ``block_size`` rows, to keep intermediate arrays in the CPU cache."""
    return np.split(matrix, range(block_size, len(matrix), block_size))


def reuse_freed_memory() -> None:
    """Raise glibc's trim threshold so that memory freed by one batch is reused for the next.

    glibc returns free memory to the OS once it exceeds twice the largest block freed so far, counting blocks up to
    32 MB. Faulting those pages back in takes longer than the computation itself. This has no effect on other allocators.
    """
    np.empty(31 << 20, np.uint8)

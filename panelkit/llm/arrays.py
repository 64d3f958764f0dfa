"""NumPy helpers for hashing and for ragged arrays, stored as a flat array plus segment offsets."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# The odd multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash uint64 values with the SplitMix64 finalizer. Distinct inputs never collide."""
    mixed = values ^ (values >> np.uint64(30))
    mixed *= MIX_MULTIPLIERS[0]
    mixed ^= mixed >> np.uint64(27)
    mixed *= MIX_MULTIPLIERS[1]
    mixed ^= mixed >> np.uint64(31)
    return mixed


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert segment sizes to start offsets, followed by the total size."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=offsets[1:])
    return offsets


def segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + size)`` for each start and size."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def reduce_segments(
    ufunc: np.ufunc, values: np.ndarray, offsets: np.ndarray, fill_value: float = 0
) -> np.ndarray:
    """Reduce each segment along the first axis, using ``fill_value`` for empty segments."""
    non_empty = np.diff(offsets) > 0
    result = np.full((len(non_empty), *values.shape[1:]), fill_value, values.dtype)
    result[non_empty] = ufunc.reduceat(values, offsets[:-1][non_empty])
    return result


def run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the offsets of runs of consecutive rows that are equal in all columns."""
    is_boundary = np.ones(len(columns[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(is_boundary)


def chunk_segments(offsets: np.ndarray, max_size: int) -> Iterator[tuple[int, int]]:
    """Yield ranges of whole segments with at most ``max_size`` elements. An oversized segment gets its own range."""
    start = 0
    while start < len(offsets) - 1:
        end = max(
            start + 1,
            int(np.searchsorted(offsets, int(offsets[start]) + max_size, "right")) - 1,
        )
        yield start, end
        start = end


def load_uint64_windows(data: np.ndarray) -> np.ndarray:
    """Read a zero-padded, little-endian uint64 at every byte offset, including ``len(data)``."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))


def sum_by_key(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct keys and the total count for each."""
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    offsets = run_offsets(keys)
    return keys[offsets[:-1]], reduce_segments(np.add, counts[order], offsets)


def dense_ids(values: np.ndarray | pa.Array) -> np.ndarray:
    """Dictionary-encode values as zero-based ids, in order of first appearance."""
    return pa.array(values).dictionary_encode().indices.to_numpy()


def to_list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.Array:
    """Build an Arrow list array with one list per segment."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def from_list_array(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the offsets and flattened values of an Arrow list array. Null lists are treated as empty."""
    return sizes_to_offsets(
        column.value_lengths().fill_null(0).to_numpy()
    ), column.flatten().to_numpy(zero_copy_only=False)


def to_structs(**fields: np.ndarray | pa.Array) -> pa.Array:
    """Build an Arrow struct array from the given fields."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


class SortedHashIndex:
    """Index over sorted, uniformly distributed hashes. Lookups pick a bucket by the top bits, then probe linearly."""

    def __init__(self, hashes: np.ndarray):
        prefix_bits = len(hashes).bit_length() + 1
        self.size = len(hashes)
        self.hashes = np.append(hashes, ~np.uint64(0))
        self.shift = np.uint64(64 - prefix_bits)
        self.starts = np.zeros(2**prefix_bits + 1, np.int32)
        np.add.at(self.starts, (hashes >> self.shift).view(np.int64) + 1, np.int32(1))
        np.cumsum(self.starts, out=self.starts)

    def find(self, query_hashes: np.ndarray) -> np.ndarray:
        """Return the index of the first occurrence of each query hash, or -1 if it is not found."""
        indices = self.starts[(query_hashes >> self.shift).view(np.int64)].astype(
            np.int64
        )
        candidates = self.hashes[indices]
        pending = np.flatnonzero(candidates < query_hashes)
        while len(pending):
            indices[pending] += 1
            candidates[pending] = self.hashes[indices[pending]]
            pending = pending[candidates[pending] < query_hashes[pending]]
        indices[(candidates != query_hashes) | (indices == self.size)] = -1
        return indices

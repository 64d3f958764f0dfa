"""Executor-side routines for a chosen-path similarity join (Christiani, Pagh and Sivertsen, 2018).

Each set is represented by its minimum-hash token under each of a fixed number of MinHash functions. A bucket is keyed
by a path: the tokens shared by all its sets. To split a bucket, the path's hash samples a few of those functions, and
each set is assigned to one child per sampled token. A pair at the threshold then shares one child in expectation.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from panelkit.llm.arrays import (
    GOLDEN_GAMMA,
    mix64,
    sizes_to_offsets,
    segment_ids,
    chunk_segments,
    concat_ranges,
    reduce_segments,
    run_offsets,
)
from panelkit.llm.text import split_on_whitespace, word_ngram_hashes

SIGNATURE_SIZE = 128
# Arrays that are scanned repeatedly are processed in blocks of about this many elements.
CACHED_CELLS = 1 << 16
MAX_MATRIX_CELLS = 1 << 22


def shingle_sets(texts: pa.Array, shingle_size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct hashes of each text's shingles of ``shingle_size`` lowercased words, and per-text offsets.

    A shorter text, including an empty one, yields a single shingle containing all its words.
    """
    words = split_on_whitespace(pc.utf8_lower(texts))
    lengths = np.diff(words.offsets)
    padded_offsets = sizes_to_offsets(np.maximum(lengths, shingle_size))
    padded = np.zeros(padded_offsets[-1], np.uint64)
    padded[concat_ranges(padded_offsets[:-1], lengths)] = words.hashes()
    offsets = sizes_to_offsets(np.diff(padded_offsets) - shingle_size + 1)
    shingles = word_ngram_hashes(padded, shingle_size)[
        concat_ranges(padded_offsets[:-1], np.diff(offsets))
    ]
    for text_shingles in np.split(shingles, offsets[1:-1]):
        text_shingles.sort()
    distinct_offsets = run_offsets(shingles, segment_ids(offsets))
    return shingles[distinct_offsets[:-1]], np.searchsorted(distinct_offsets, offsets)


def hash_sets(shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash of each set."""
    return mix64(reduce_segments(np.add, shingles, offsets)).view(np.int64)


def minhash_signatures(
    shingles: np.ndarray, offsets: np.ndarray, seed: int
) -> np.ndarray:
    """Return a 16-bit fingerprint of the minimum-hash token for each set and MinHash function."""
    multipliers = np.random.default_rng(seed).integers(
        0, 2**32, SIGNATURE_SIZE, np.uint32
    ) | np.uint32(1)
    min_hashes = np.empty((SIGNATURE_SIZE, len(offsets) - 1), np.uint64)
    for start, end in chunk_segments(offsets, CACHED_CELLS):
        tokens = shingles[offsets[start] : offsets[end]].astype(np.uint32)
        set_starts = offsets[start:end] - offsets[start]
        for hash_index, multiplier in enumerate(multipliers):
            min_hashes[hash_index, start:end] = np.minimum.reduceat(
                tokens * multiplier, set_starts
            )
    return np.ascontiguousarray(mix64(min_hashes).T.astype(np.uint16))


def one_bit_sketches(signatures: np.ndarray) -> np.ndarray:
    """Pack one bit per MinHash function into 64-bit integers. Sets with similarity J differ in (1 - J) / 2 of the bits."""
    return np.packbits(signatures & 1, axis=1).view(np.int64)


def split_buckets(
    signatures: np.ndarray,
    set_ids: np.ndarray,
    paths: np.ndarray,
    levels: int,
    threshold: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Split buckets ``levels`` times. Each bucket assignment pairs a row index into ``signatures`` with a path."""
    for _ in range(levels):
        child_counts = (1 / threshold + (paths >> np.uint64(40)) / 2**24).astype(
            np.int64
        )
        draws = mix64(
            np.repeat(paths, child_counts)
            + concat_ranges(1, child_counts).view(np.uint64) * GOLDEN_GAMMA
        )
        set_ids = np.repeat(set_ids, child_counts)
        paths = mix64(
            draws + signatures[set_ids, draws.view(np.int64) % SIGNATURE_SIZE]
        )
    return set_ids, paths


def plan_runs(threshold: float, depth: int, recall: float) -> tuple[int, int]:
    """Return the number of runs and maximum sketch Hamming distance needed to reach ``recall`` at the threshold.

    A pair's shared paths form a branching process. Its probability of surviving ``depth`` levels is computed for each
    possible number of matching MinHash values. The sketch filter gets 10% of the false-negative budget.
    """
    counts = np.arange(SIGNATURE_SIZE + 1)
    coefficients = np.array(
        [math.comb(SIGNATURE_SIZE, count) for count in counts], float
    )

    def binomial_pmf(prob: float) -> np.ndarray:
        return coefficients * prob**counts * (1 - prob) ** (SIGNATURE_SIZE - counts)

    extra_child_prob, min_children = math.modf(1 / threshold)
    survival_prob = np.ones(len(counts))
    for _ in range(depth):
        extinction_prob = 1 - survival_prob * counts / SIGNATURE_SIZE
        survival_prob = 1 - extinction_prob**min_children * (
            1 - extra_child_prob + extra_child_prob * extinction_prob
        )
    miss_rates = (1 - survival_prob) ** np.arange(1_000)[:, None] @ binomial_pmf(
        threshold
    )
    if miss_rates[-1] > 0.9 * (1 - recall):
        raise ValueError(
            f"A recall of {recall} is out of reach at a threshold of {threshold}."
        )
    max_distance = np.searchsorted(
        np.cumsum(binomial_pmf((1 - threshold) / 2)), 1 - 0.1 * (1 - recall)
    )
    return int(np.argmax(miss_rates <= 0.9 * (1 - recall))), int(max_distance)


def rebatch_by_group(
    batches: Iterator[pa.RecordBatch], key: str
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Rebatch input sorted by ``key`` so that no group spans batches. Yield each batch with its group offsets."""
    pending = None
    for batch in batches:
        batch = batch if pending is None else pa.concat_batches([pending, batch])
        offsets = run_offsets(batch[key].to_numpy())[:-1]
        pending = batch[offsets[-1] :]
        if len(offsets) > 1:
            yield batch[: offsets[-1]], offsets
    if pending is not None:
        yield pending, np.array([0, len(pending)])


def tile_pair_mask(sides: np.ndarray) -> np.ndarray:
    """Return a mask of a tile's pairs: those between sides -1 and 1, or all but self-pairs if it has only side 0."""
    mask = sides[:, None] == -sides
    np.fill_diagonal(mask, False)
    return mask


def jaccard_matrix(shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Compute exact pairwise Jaccard similarities from incidence matrix products. Only off-diagonal entries are valid."""
    order = np.argsort(shingles)
    doc_freqs = np.diff(run_offsets(shingles[order]))
    set_ids = segment_ids(offsets)[order[np.repeat(doc_freqs > 1, doc_freqs)]]
    token_offsets = sizes_to_offsets(doc_freqs[doc_freqs > 1])
    tokens = segment_ids(token_offsets)
    sizes = np.diff(offsets)
    intersections = np.zeros((len(sizes), len(sizes)))
    block_size = 1 + MAX_MATRIX_CELLS // len(sizes)
    for start in range(0, len(token_offsets) - 1, block_size):
        end = min(start + block_size, len(token_offsets) - 1)
        cells = slice(token_offsets[start], token_offsets[end])
        incidence = np.zeros((end - start, len(sizes)), np.float32)
        incidence[tokens[cells] - start, set_ids[cells]] = 1
        intersections += incidence.T @ incidence
    return intersections / (sizes[:, None] + sizes - intersections)


def local_component_roots(adjacency: np.ndarray) -> np.ndarray:
    """Return the smallest node index in each node's connected component, given a symmetric adjacency matrix."""
    roots = np.arange(len(adjacency), dtype=np.int32)
    while True:
        new_roots = np.where(adjacency, roots, roots[:, None]).min(1)
        if np.array_equal(new_roots, roots):
            return roots
        roots = new_roots[new_roots]

"""Grammar compression of word id sequences, and detection of periodic runs from the grammar's rules.

Re-Pair (Larsson and Moffat, 2000) repeatedly replaces the most frequent pair of symbols with a new symbol. A run lies
entirely within its lowest common ancestor in the derivation tree and crosses the boundary between that node's children.
Each rule's boundary is therefore searched only once, following Main and Lorentz (1984), however often the rule is used.
"""

from typing import NamedTuple

import numpy as np

from panelkit.llm.arrays import (
    dense_ids,
    sizes_to_offsets,
    chunk_segments,
    concat_ranges,
    run_offsets,
)

# Approximate number of candidate periods checked per block.
BLOCK_PERIODS = 1 << 19


class Derivation(NamedTuple):
    """Internal nodes of derivation trees. A node's rule expands to the words ``start:middle`` and ``middle:end``."""

    rule: np.ndarray
    start: np.ndarray
    middle: np.ndarray
    end: np.ndarray

    def take(self, indexer: np.ndarray | slice) -> "Derivation":
        """Select nodes by index array, boolean mask or slice."""
        return Derivation(*(column[indexer] for column in self))


def re_pair(words: np.ndarray, offsets: np.ndarray) -> Derivation:
    """Compress each sequence delimited by ``offsets`` to a single symbol, using one shared grammar.

    Each round replaces every pair that is more frequent than all pairs overlapping it. No replacement can make a
    competing pair overtake it, so the grammar is the same as when replacing one pair at a time. Once no pair repeats,
    the remaining symbols are merged pairwise into a balanced tree.
    """
    symbols = words.astype(np.int64)
    bounds = np.arange(len(words) + 1)
    is_boundary = np.zeros(len(bounds), bool)
    is_boundary[offsets] = True
    nodes = [np.zeros((4, 0), np.int64)]
    next_symbol = symbols.max(initial=0) + 1
    compressing = True
    while len(positions := np.flatnonzero(~is_boundary[bounds[1:-1]])):
        pairs = dense_ids(symbols[positions] << 32 | symbols[positions + 1])
        sequence_ids = positions - np.arange(len(positions))
        compressing = (
            compressing
            and (to_replace := _select_pairs_to_replace(pairs, sequence_ids)).any()
        )
        if not compressing:
            to_replace = _alternate_indices(run_offsets(sequence_ids))
        positions = positions[to_replace]
        rules = next_symbol + dense_ids(pairs[to_replace])
        nodes.append(
            np.stack(
                [rules, bounds[positions], bounds[positions + 1], bounds[positions + 2]]
            )
        )
        symbols[positions], next_symbol = rules, rules.max() + 1
        symbols = np.delete(symbols, positions + 1)
        bounds = np.delete(bounds, positions + 1)
    return Derivation(*np.hstack(nodes))


def maximal_runs(words: np.ndarray, offsets: np.ndarray, min_length: int) -> np.ndarray:
    """Find runs of at least ``min_length`` words and two periods, as columns of (start, end, smallest period).

    ``words`` must be dense ids starting at 0. Runs never cross a sequence boundary.
    """
    nodes = re_pair(words, offsets)
    nodes = nodes.take(nodes.end - nodes.start >= min_length)
    nodes = nodes.take(np.argsort(nodes.rule))
    rule_offsets = run_offsets(nodes.rule)
    representatives = nodes.take(rule_offsets[:-1])
    rule, start, end, period = _find_crossing_runs(
        representatives, _LongestCommonExtensions(words), min_length
    )

    counts = np.diff(rule_offsets)[rule]
    shifts = nodes.start[concat_ranges(rule_offsets[rule], counts)] - np.repeat(
        representatives.start[rule], counts
    )
    start, end, period = np.repeat([start, end, period], counts, axis=1)
    return _deduplicate_runs(
        np.stack([start + shifts, end + shifts, period]), len(words)
    )


class _LongestCommonExtensions:
    """Answers exact longest common extension queries, using an id for every substring of power-of-two length."""

    def __init__(self, words: np.ndarray):
        self.names = [ids := words]
        while len(ids) > (half := 1 << len(self.names) - 1) and ids.max() + 1 < len(
            ids
        ):
            self.names.append(
                ids := dense_ids(ids[:-half].astype(np.int64) << 32 | ids[half:])
            )

    def agreeing(
        self, left: np.ndarray, right: np.ndarray, limits: np.ndarray, backwards: bool
    ) -> np.ndarray:
        """Count the matching words from each pair of positions (or before them if ``backwards``), up to ``limits``."""
        lengths = np.zeros(len(left), np.int64)
        for level, ids in reversed(list(enumerate(self.names))):
            size = 1 << level
            eligible = np.flatnonzero(lengths + size <= limits)
            shifts = -lengths[eligible] - size if backwards else lengths[eligible]
            lengths[
                eligible[ids[left[eligible] + shifts] == ids[right[eligible] + shifts]]
            ] += size
        return lengths


def _alternate_indices(offsets: np.ndarray) -> np.ndarray:
    """Return a mask selecting every other element of each segment, starting with the first."""
    return concat_ranges(0, np.diff(offsets)) & 1 == 0


def _select_pairs_to_replace(pairs: np.ndarray, sequence_ids: np.ndarray) -> np.ndarray:
    """Return a mask of the occurrences to replace. Adjacent pairs in a sequence overlap; count ties break randomly."""
    non_overlapping = _alternate_indices(run_offsets(pairs, sequence_ids))
    counts = np.bincount(pairs[non_overlapping])
    priorities = (
        counts * len(counts) + np.random.default_rng(0).permutation(len(counts))
    )[pairs]
    conflicts = np.flatnonzero(
        (sequence_ids[1:] == sequence_ids[:-1]) & (pairs[1:] != pairs[:-1])
    )
    lower_priority = conflicts + (priorities[conflicts] > priorities[conflicts + 1])
    to_replace = counts > 1
    to_replace[pairs[lower_priority]] = False
    return non_overlapping & to_replace[pairs]


def _find_crossing_runs(
    rules: Derivation, extensions: _LongestCommonExtensions, min_length: int
) -> np.ndarray:
    """Find the runs within each node that cross its ``middle``, as columns of (node index, start, end, period).

    Such a run has a full period on one side of the middle. So the forward and backward common extensions of the
    middle and a position one period away add up to at least one period.
    """
    words = extensions.names[0]
    results = [np.zeros((4, 0), np.int64)]
    max_period = (rules.end - rules.start) // 2
    low = np.maximum(rules.start, rules.middle - max_period)
    high = np.minimum(rules.end, rules.middle + max_period)
    counts = high - low + 1
    for first, last in chunk_segments(sizes_to_offsets(counts), BLOCK_PERIODS):
        rule = np.repeat(np.arange(first, last), counts[first:last])
        middle = rules.middle[rule]
        other = concat_ranges(low[first:last], counts[first:last])
        look_back = other > middle
        crosses = (words[middle - look_back] == words[other - look_back]) & (
            other != middle
        )
        rule = rule[crosses]
        left = np.minimum(middle, other)[crosses]
        right = np.maximum(middle, other)[crosses]
        start = left - extensions.agreeing(
            left, right, left - rules.start[rule], backwards=True
        )
        end = right + extensions.agreeing(
            left, right, rules.end[rule] - right, backwards=False
        )
        runs = np.stack([rule, start, end, right - left])[
            :, end - start >= np.maximum(2 * (right - left), min_length)
        ]
        # Multiples of a run's period produce the same span, so keep only the smallest period.
        runs = runs[:, np.lexsort(runs[::-1])]
        results.append(runs[:, run_offsets(*runs[:3])[:-1]])
    return np.hstack(results)


def _deduplicate_runs(runs: np.ndarray, words: int) -> np.ndarray:
    """Drop partial runs that were truncated at the boundaries of smaller rules, then sort by start and period."""
    start, end, period = runs
    order = np.lexsort((-end, start, period))
    running_max_end = np.maximum.accumulate((period * (words + 1) + end)[order])
    maximal = order[run_offsets(running_max_end)[:-1]]
    return runs[:, maximal[np.lexsort((period[maximal], start[maximal]))]]

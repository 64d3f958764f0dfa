"""Approximate passage search in texts, within a maximum word-level edit distance.

The CGK embedding (Chakraborty, Goldenberg and Koucky, 2016) is a random walk over a sequence: each step emits the
current word and advances if a random bit, derived from the word and the step, is set. Two walks misaligned by an edit
realign by chance and then stay aligned, so a small edit distance becomes a small Hamming distance. Hash tables keyed
by a few sampled steps generate candidates, which are verified with the exact edit distance of the whole passage.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from panelkit.llm.arrays import (
    GOLDEN_GAMMA,
    dense_ids,
    mix64,
    sizes_to_offsets,
    segment_ids,
    chunk_segments,
    concat_ranges,
    run_offsets,
)
from panelkit.llm.text import word_ngram_hashes

STEPS_PER_KEY = 3
# Gaps between a key's sampled steps. Nearby steps tend to be aligned together, so far fewer tables are needed.
STEP_GAPS = range(2, 6)
TABLES_PER_WALK = 8
MAX_WALKS = 256
RECALL_TRIALS = 2_000
# Longer passages are indexed as equal chunks. If a passage matches, some chunk matches within its share of the budget.
MAX_WINDOW_WORDS = 100
# Passages share a window length if the ratio of the longest to the shortest is at most this.
CLASS_RATIO = 1.25
# Passages in buckets above this size usually share a template, so they are looked up by their rarest n-grams instead.
CROWDED_BUCKET = 8
RUN_SIZES = (3, 2, 1)
# Each extra indexed n-gram is one more that a match must contain. The ratio caps its frequency relative to the others.
SPARE_RUNS, SPARE_RUN_RATIO = 2, 8
# A passage id and a candidate start are packed into one integer: the id above the low 32 bits, start + bias in them.
START_BIAS = 1 << 31
# The n-gram filter has 32-bit cells: at least this many, and at least one per passage word.
MIN_FILTER_CELLS = 1 << 17
# Approximate number of elements in the largest array processed at once.
BLOCK_CELLS = 1 << 21
# Approximate number of elements in arrays that are scanned repeatedly, so that they stay in the CPU cache.
CACHED_CELLS = 1 << 19
# The low bits of a table entry hold the value, and the remaining bits hold the high bits of its key.
NUMBER_MASK = np.uint64((1 << 24) - 1)


@dataclass(frozen=True)
class Walks:
    """Independent CGK embeddings of fixed-width windows: a multiplier per step and walk, and sampled steps per table."""

    coins: np.ndarray
    samples: np.ndarray

    @classmethod
    def draw(
        cls, width: int, num_walks: int, num_tables: int, rng: np.random.Generator
    ) -> "Walks":
        """Sample random walks. A walk advances every other step on average, so ``2 * width`` steps cover a window."""
        multipliers = rng.integers(
            0, 2**32, (2 * width, num_walks, 1), np.uint32
        ) | np.uint32(1)
        gaps = rng.choice(STEP_GAPS, (STEPS_PER_KEY, num_walks, num_tables))
        gaps[0] = rng.integers(0, np.maximum(2 * width - gaps[1:].sum(axis=0), 1))
        return cls(multipliers, gaps.cumsum(axis=0) % (2 * width))

    def keys(self, windows: np.ndarray) -> np.ndarray:
        """Hash windows, given as rows of word hashes, into one row of keys per table."""
        num_windows, width = windows.shape
        num_steps, num_walks, _ = self.coins.shape
        symbols = np.pad(windows.astype(np.uint32), ((0, 0), (0, 1))).ravel()
        positions = np.tile(np.arange(num_windows) * (width + 1), (num_walks, 1))
        embeddings = np.empty((num_steps, num_walks, num_windows), np.uint32)
        for step in range(self.samples.max() + 1):
            embeddings[step] = symbols[positions]
            # A walk never advances past the zero padding at the end of its window.
            positions += embeddings[step] * self.coins[step] >> np.uint32(31)
        keys = np.arange(self.samples[0].size, dtype=np.uint64).reshape(
            num_walks, -1, 1
        )
        for sampled_steps in self.samples:
            keys = (
                keys * GOLDEN_GAMMA
                + embeddings[sampled_steps, np.arange(num_walks)[:, None]]
            )
        return mix64(keys).reshape(self.samples[0].size, num_windows)

    def blocks(self, num_windows: int) -> list[slice]:
        """Return slices that split the windows into blocks small enough for ``keys``."""
        block_size = 1 + BLOCK_CELLS // max(self.coins.size, self.samples.size)
        return [
            slice(start, start + block_size)
            for start in range(0, num_windows, block_size)
        ]


class HashBuckets:
    """A multimap from well-mixed 64-bit keys to integers, using eight bytes per entry."""

    def __init__(self, keys: np.ndarray, numbers: np.ndarray):
        self.entries = np.sort(
            (keys & ~NUMBER_MASK | numbers.astype(np.uint64)).ravel()
        )

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start index and size of each key's bucket."""
        starts = np.searchsorted(self.entries, keys & ~NUMBER_MASK)
        return (
            starts,
            np.searchsorted(self.entries, keys | NUMBER_MASK, "right") - starts,
        )

    def numbers(self, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Return the concatenated values of the given buckets."""
        return (self.entries[concat_ranges(starts, sizes)] & NUMBER_MASK).view(np.int64)

    def crowded_numbers(self) -> np.ndarray:
        """Return the values in buckets that are too large to scan."""
        bucket_offsets = run_offsets(self.entries & ~NUMBER_MASK)
        sizes = np.diff(bucket_offsets)
        return self.numbers(bucket_offsets[:-1], sizes * (sizes > CROWDED_BUCKET))


class LengthClass:
    """Hash tables for passages, or passage chunks, of similar length. The window width is the shortest length."""

    def __init__(
        self,
        number: int,
        words: np.ndarray,
        chunks: np.ndarray,
        recall: float,
        seed: int,
    ):
        passages, starts, lengths, budgets = chunks
        self.mark = np.uint32(1 << number % 32)
        self.width = lengths.min()
        self.reach = (lengths + budgets).max()
        self.slack = _window_margin(budgets.max())
        self.walks = calibrate_walks(int(self.width), int(budgets.max()), recall, seed)
        windows = (
            words[starts[block, None] + np.arange(self.width)]
            for block in self.walks.blocks(len(starts))
        )
        self.buckets = HashBuckets(
            np.hstack(list(map(self.walks.keys, windows))), passages
        )
        # An edit changes at most n n-grams, which gives a lower bound on the n-grams a match shares with its passage.
        min_shared = [
            (size, (lengths - size + 1 - size * budgets).min()) for size in RUN_SIZES
        ]
        self.min_grams = [(size, count) for size, count in min_shared if count > 0][:2]

    def collisions(
        self, words: np.ndarray, offsets: np.ndarray, known: dict[int, np.ndarray]
    ) -> Iterator[tuple]:
        """Yield blocks of (text, window start, bucket start, bucket size) for the windows that hit a bucket."""
        texts, starts = self._possible_windows(offsets, known)
        for block in self.walks.blocks(len(starts)):
            text = texts[block]
            positions = starts[block, None] + np.arange(self.width)
            in_bounds = (positions >= offsets[text, None]) & (
                positions < offsets[text + 1, None]
            )
            keys = self.walks.keys(
                np.where(in_bounds, words.take(positions, mode="clip"), GOLDEN_GAMMA)
            )
            bucket_starts, bucket_sizes = self.buckets.find(keys.ravel())
            hits = np.flatnonzero(bucket_sizes)
            yield text[hits % len(text)], positions[hits % len(text), 0], bucket_starts[
                hits
            ], bucket_sizes[hits]

    def _possible_windows(
        self, offsets: np.ndarray, known: dict[int, np.ndarray]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return text ids and window starts around positions with enough known n-grams. No match starts elsewhere."""
        num_words, starts = offsets[-1], None
        for size, min_count in self.min_grams:
            prefix_sums = np.cumsum(
                np.pad(known[size] & self.mark != 0, (1, self.reach + size)),
                dtype=np.int32,
            )
            if starts is None:
                starts = np.flatnonzero(
                    prefix_sums[self.reach :][:num_words] - prefix_sums[:num_words]
                    >= min_count
                )
            ends = np.minimum(
                starts + self.reach, offsets[np.searchsorted(offsets, starts, "right")]
            )
            starts = starts[
                prefix_sums[np.maximum(ends - size + 1, starts)] - prefix_sums[starts]
                >= min_count
            ]
            if not len(starts):
                break
        texts = np.searchsorted(offsets, starts, "right") - 1
        runs = run_offsets(texts, starts - np.arange(len(starts)))
        sizes = np.diff(runs) + 2 * self.slack
        return np.repeat(texts[runs[:-1]], sizes), concat_ranges(
            starts[runs[:-1]] - self.slack, sizes
        )


class RareNgramIndex:
    """An inverted index from the ``keys`` of non-overlapping n-grams to their ``passage`` and position (``place``).

    An edit changes at most one n-gram and shifts later ones by at most one word. A match with an edit budget of k
    therefore lacks at most k of its passage's n-grams, and the start positions the rest imply differ by at most k.
    """

    def __init__(
        self,
        keys: np.ndarray,
        passage: np.ndarray,
        place: np.ndarray,
        budgets: np.ndarray,
    ):
        self.buckets = HashBuckets(keys, np.arange(len(keys)))
        self.origins = (passage << 32) + START_BIAS - place
        self.budgets = budgets
        self.needed = np.bincount(passage, minlength=len(budgets)) - budgets
        self.overlap = (place + budgets[passage]).max(initial=0)

    def starts(
        self, runs: np.ndarray, positions: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield blocks of (passage, candidate start) for passages with enough n-gram hits at the sorted positions.

        Each start is the lowest one its n-grams imply, rounded down by up to the budget to deduplicate nearby starts.
        """
        bucket_starts, bucket_sizes = self.buckets.find(runs[positions])
        for low, high in chunk_segments(sizes_to_offsets(bucket_sizes), CACHED_CELLS):
            block = slice(low, high + self.overlap)
            origins = self.origins[
                self.buckets.numbers(bucket_starts[block], bucket_sizes[block])
            ]
            hits = np.sort(origins + np.repeat(positions[block], bucket_sizes[block]))
            last = np.arange(len(hits)) + self.needed[hits >> 32] - 1
            hits = hits[
                (last < len(hits))
                & (hits.take(last, mode="clip") - hits <= self.budgets[hits >> 32])
            ]
            hits -= hits % (self.budgets[hits >> 32] + 1)
            passage, start = np.divmod(hits[run_offsets(hits)[:-1]], 1 << 32)
            yield passage, start - START_BIAS


class PassageIndex:
    """A search index over non-empty passages of word hashes, each with its own edit budget."""

    def __init__(
        self,
        words: np.ndarray,
        offsets: np.ndarray,
        budgets: np.ndarray,
        recall: float,
        seed: int,
    ):
        self.words = words
        self.offsets = offsets
        self.lengths = np.diff(offsets)
        self.budgets = budgets
        self.filter = np.zeros(
            max(MIN_FILTER_CELLS, 1 << len(words).bit_length()), np.uint32
        )
        self.classes = []
        self.surroundings = []
        in_large_bucket = np.zeros(len(budgets), bool)
        ngrams = _ngram_hashes_by_size(words)
        for class_id, chunks in enumerate(_group_by_length(self._pieces())):
            self.classes.append(
                length_class := LengthClass(class_id, words, chunks, recall, seed)
            )
            in_large_bucket[length_class.buckets.crowded_numbers()] = True
            self.surroundings.append(
                self._extent(*chunks[:2, in_large_bucket[chunks[0]]])
                + length_class.slack
            )
            for size, _ in length_class.min_grams:
                cells, shifts = self._filter_places(
                    ngrams[size][concat_ranges(chunks[1], chunks[2] - size + 1)]
                )
                np.bitwise_or.at(
                    self.filter,
                    cells,
                    length_class.mark << shifts | length_class.mark >> (-shifts & 31),
                )
        self.rare_runs = RareNgramIndex(
            *self._rarest_runs(ngrams, np.flatnonzero(in_large_bucket)), budgets
        )

    def search(self, words: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the matches in texts of word hashes as sorted columns of (text, passage, minimum edit distance)."""
        matches = {}
        for text, passage, start, end in self._plausible(
            words, self._regions(words, offsets)
        ):
            passage_words = self.words[
                self.offsets[passage] : self.offsets[passage + 1]
            ]
            if best := matches.get((text, passage), self.budgets[passage] + 1):
                if (
                    distance := substring_distance(
                        passage_words.tolist(), words[start:end].tolist()
                    )
                ) < best:
                    matches[text, passage] = distance
        return (
            np.array([(*match, matches[match]) for match in sorted(matches)], np.int64)
            .reshape(-1, 3)
            .T
        )

    def _pieces(self) -> np.ndarray:
        """Split passages into chunks to index, as columns of (passage, start offset, length, share of the budget)."""
        counts = -(-self.lengths // MAX_WINDOW_WORDS)
        passage = segment_ids(sizes_to_offsets(counts))
        chunk_index = concat_ranges(0, counts)
        passage_lengths = self.lengths[passage]
        start, end = (
            passage_lengths * (chunk_index + step) // counts[passage] for step in (0, 1)
        )
        budgets = self.budgets[passage] * (end - start) // passage_lengths
        return np.stack([passage, self.offsets[passage] + start, end - start, budgets])

    def _extent(self, passage: np.ndarray, first: np.ndarray) -> np.ndarray:
        """Return how far a match of any of these chunks' passages can extend before and after the chunk's start."""
        extents = np.stack(
            [first - self.offsets[passage], self.offsets[passage + 1] - first]
        )
        return (extents + self.budgets[passage] * (extents > 0)).max(axis=1, initial=0)

    def _filter_places(self, ngrams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each n-gram's filter cell and bit rotation. Rotating the class masks uses all bits evenly."""
        return (
            ngrams.view(np.int64) >> 5 & len(self.filter) - 1,
            ngrams.astype(np.uint32) & 31,
        )

    def _marks(self, ngrams: np.ndarray) -> np.ndarray:
        """Return a bitmask of the length classes that may contain each n-gram."""
        cells, shifts = self._filter_places(ngrams)
        rotated = self.filter[cells]
        return rotated >> shifts | rotated << (-shifts & 31)

    def _rarest_runs(
        self, ngrams: dict[int, np.ndarray], passages: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the keys, passage ids and positions of each passage's rarest non-overlapping n-grams.

        Each passage uses a single n-gram size and gets more n-grams than its edit budget could change.
        """
        options = []
        costs = np.full((len(ngrams), len(self.lengths)), np.inf)
        for cost, (size, hashes) in zip(costs, ngrams.items()):
            eligible = passages[self.lengths[passages] // size > self.budgets[passages]]
            counts = self.lengths[eligible] // size
            ngram_ids = dense_ids(hashes)
            passage = np.repeat(eligible, counts)
            rank = concat_ranges(0, counts)
            positions = self.offsets[passage] + size * rank
            extra_rank = rank - self.budgets[passage]
            frequencies = np.bincount(ngram_ids)[ngram_ids[positions]]
            positions, frequencies = np.stack([positions, frequencies])[
                :, np.lexsort((frequencies, passage))
            ]
            cost[eligible] = np.bincount(passage, frequencies * (extra_rank <= 0))[
                eligible
            ]
            keep = np.flatnonzero(
                (extra_rank <= SPARE_RUNS)
                & (frequencies <= SPARE_RUN_RATIO * cost[passage])
            )
            options.append(
                (
                    hashes[positions[keep]],
                    passage[keep],
                    positions[keep],
                    np.full(len(keep), len(options)),
                )
            )
        keys, passage, positions, option = map(np.concatenate, zip(*options))
        is_best = option == costs.argmin(axis=0)[passage]
        return (
            keys[is_best],
            passage[is_best],
            (positions - self.offsets[passage])[is_best],
        )

    def _candidates(
        self, words: np.ndarray, offsets: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield blocks of (text, position, passage) where the passage may match near the position."""
        ngrams = _ngram_hashes_by_size(words)
        coverage_deltas = np.zeros(len(words) + 1, np.int64)
        known = {
            size: self._marks(ngrams[size])
            for size in {size for c in self.classes for size, _ in c.min_grams}
        }
        for length_class, (before, after) in zip(self.classes, self.surroundings):
            for text, start, bucket_starts, sizes in length_class.collisions(
                words, offsets, known
            ):
                oversized = sizes > CROWDED_BUCKET
                for shift, delta in ((-before, 1), (after, -1)):
                    np.add.at(
                        coverage_deltas,
                        np.clip(start[oversized] + shift, 0, len(words)),
                        delta,
                    )
                sizes[oversized] = 0
                yield np.repeat(text, sizes), np.repeat(
                    start, sizes
                ), length_class.buckets.numbers(bucket_starts, sizes)

        positions = np.flatnonzero(np.cumsum(coverage_deltas))
        for hashes in ngrams.values():
            for candidates in self.rare_runs.starts(
                hashes, positions[positions < len(hashes)]
            ):
                passage, start = self._aligning(words, *candidates)
                bounds = np.clip(
                    start + np.outer([-1, 2], self.budgets[passage]), 0, len(words) - 1
                )
                first, last = np.searchsorted(offsets, bounds, "right")
                num_texts = last - first + 1
                yield concat_ranges(first - 1, num_texts), np.repeat(
                    start, num_texts
                ), np.repeat(passage, num_texts)

    def _aligning(
        self, words: np.ndarray, passage: np.ndarray, start: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Keep the ``RareNgramIndex`` candidates that align within their edit budget, ignoring text boundaries."""
        distances = np.zeros(len(passage), np.int64)
        lengths = self.lengths[passage]
        for length in np.unique(lengths):
            same_length = np.flatnonzero(lengths == length)
            budget = self.budgets[passage[same_length]].max()
            span = np.arange(length)[:, None]
            window = np.arange(-budget, length + 2 * budget)[:, None]
            for block in np.array_split(
                same_length, 1 + len(same_length) * len(window) // CACHED_CELLS
            ):
                pair = self.words[span + self.offsets[passage[block]]], words.take(
                    window + start[block], mode="clip"
                )
                distances[block] = banded_distances(
                    *(side.astype(np.uint32) for side in pair)
                )
        within_budget = distances <= self.budgets[passage]
        return passage[within_budget], start[within_budget]

    def _regions(self, words: np.ndarray, offsets: np.ndarray) -> Iterator[np.ndarray]:
        """Yield candidate regions as columns of (text, passage, start, end). Nearby positions share a region."""
        for text, position, passage in self._candidates(words, offsets):
            span = self.lengths[passage] + 2 * self.budgets[passage]
            bin_start = (
                offsets[text] + np.maximum(position - offsets[text], 0) // span * span
            )
            start = np.maximum(bin_start - span, offsets[text])
            end = np.minimum(bin_start + 2 * span, offsets[text + 1])
            regions = np.stack([text, passage, start, end])[
                :, np.lexsort((bin_start, passage, text))
            ]
            yield regions[:, run_offsets(*regions)[:-1]]

    def _plausible(
        self, words: np.ndarray, blocks: Iterator[np.ndarray]
    ) -> Iterator[list[int]]:
        """Yield the regions where the number of missing passage words is within the edit budget."""
        for regions in filter(np.size, blocks):
            _, passage, start, end = regions
            coverage = np.cumsum(
                np.bincount(start, minlength=len(words) + 1)
                - np.bincount(end, None, len(words) + 1)
            )
            positions = np.flatnonzero(coverage)
            occurrences = np.append(
                np.sort(_word_position_keys(words[positions], positions)), ~np.uint64(0)
            )
            bounds = sizes_to_offsets(self.lengths[passage])
            for low, high in chunk_segments(bounds, BLOCK_CELLS):
                region = low + segment_ids(bounds[low : high + 1])
                block_passages = passage[low:high]
                passage_words = self.words[
                    concat_ranges(
                        self.offsets[block_passages], self.lengths[block_passages]
                    )
                ]
                next_hits = occurrences[
                    np.searchsorted(
                        occurrences, _word_position_keys(passage_words, start[region])
                    )
                ]
                num_missing = np.bincount(
                    region - low,
                    next_hits >= _word_position_keys(passage_words, end[region]),
                )
                yield from regions[
                    :, low + np.flatnonzero(num_missing <= self.budgets[block_passages])
                ].T.tolist()


def calibrate_walks(width: int, num_edits: int, recall: float, seed: int) -> Walks:
    """Add embeddings until copies with ``num_edits`` random edits collide with their original at the target ``recall``.

    The miss rate is limited to half the allowed rate, leaving a margin for the simulation's sampling error.
    """
    rng = np.random.default_rng([seed, width, num_edits])
    if not num_edits:
        return Walks.draw(width, 1, 1, rng)
    margin = _window_margin(num_edits)
    originals = rng.integers(
        1, 2**32, (RECALL_TRIALS, width + num_edits + 2 * margin), np.uint32
    )
    edited = originals
    columns = np.arange(originals.shape[1])
    rows = np.arange(RECALL_TRIALS)[:, None]
    for _ in range(num_edits):
        # A shift of -1 inserts a word, 0 replaces one and 1 deletes one.
        position = margin + rng.integers(0, width, rows.shape)
        shift = rng.integers(-1, 2, rows.shape)
        shifted = edited[
            rows, np.clip(columns + shift * (columns >= position), 0, columns[-1])
        ]
        edited = np.where(
            (columns == position) & (shift < 1),
            rng.integers(1, 2**32, rows.shape, np.uint32),
            shifted,
        )

    pool = Walks.draw(width, MAX_WALKS, TABLES_PER_WALK, rng)
    missed = rows.ravel()
    for num_walks in range(1, MAX_WALKS + 1):
        walk = Walks(
            pool.coins[:, num_walks - 1 : num_walks],
            pool.samples[:, num_walks - 1 : num_walks],
        )
        original_keys = walk.keys(originals[missed, margin : margin + width])
        for start in range(2 * margin + 1):
            unmatched = (
                walk.keys(edited[missed, start : start + width]) != original_keys
            ).all(axis=0)
            missed = missed[unmatched]
            original_keys = original_keys[:, unmatched]
        if 2 * len(missed) <= (1 - recall) * RECALL_TRIALS:
            return Walks(
                pool.coins[:, :num_walks].copy(), pool.samples[:, :num_walks].copy()
            )
    raise ValueError(
        f"A recall of {recall} is out of reach for {num_edits} edits in {width} words."
    )


def substring_distance(passage: list[int], text: list[int]) -> int:
    """Return the minimum edit distance between a passage and any substring of a text.

    Each column of the edit distance matrix is stored as two bit vectors of positive and negative deltas (Myers, 1999).
    """
    match_masks = dict.fromkeys(text, 0)
    for position, word in enumerate(passage):
        if word in match_masks:
            match_masks[word] |= 1 << position
    high_bit = 1 << len(passage) - 1
    mask = (1 << len(passage)) - 1
    vert_pos = mask
    vert_neg = 0
    distance = len(passage)
    min_distance = len(passage)
    for matches in map(match_masks.get, text):
        diag_zero = ((matches & vert_pos) + vert_pos ^ vert_pos) | matches | vert_neg
        horiz_pos = vert_neg | ~(diag_zero | vert_pos)
        horiz_neg = vert_pos & diag_zero
        distance += bool(horiz_pos & high_bit) - bool(horiz_neg & high_bit)
        min_distance = min(min_distance, distance)
        vert_pos = (horiz_neg << 1 | ~(diag_zero | horiz_pos << 1)) & mask
        vert_neg = horiz_pos << 1 & diag_zero & mask
    return min_distance


def banded_distances(passages: np.ndarray, windows: np.ndarray) -> np.ndarray:
    """Return, per column, the minimum edit distance from a passage to a substring of a longer window (Ukkonen, 1985).

    Only alignments within the band count: no passage word shifts backward, or forward by more than the length gap.
    """
    band_width = len(windows) - len(passages) + 1
    costs = np.zeros(
        (band_width, passages.shape[1]), np.min_scalar_type(len(windows) + band_width)
    )
    for row, word in enumerate(passages):
        deletion_costs = costs[1:] + 1
        costs += windows[row : row + band_width] != word
        np.minimum(costs[:-1], deletion_costs, out=costs[:-1])
        for insertions in (
            1 << power for power in range((band_width - 1).bit_length())
        ):
            np.minimum(
                costs[insertions:],
                costs[:-insertions] + insertions,
                out=costs[insertions:],
            )
    return costs.min(axis=0)


def _ngram_hashes_by_size(words: np.ndarray) -> dict[int, np.ndarray]:
    return {size: word_ngram_hashes(words, size) for size in RUN_SIZES}


def _window_margin(num_edits: int) -> int:
    """Return how many extra window starts to try on each side of a candidate, as insertions and deletions shift it."""
    return math.ceil(2 * math.sqrt(num_edits))


def _group_by_length(chunks: np.ndarray) -> Iterator[np.ndarray]:
    """Group chunks by similar length. Chunks with no edit budget need only one table, so they are grouped separately."""
    for remaining in (chunks[:, chunks[3] == 0], chunks[:, chunks[3] > 0]):
        while remaining.size:
            in_group = remaining[2] <= CLASS_RATIO * remaining[2].min()
            yield remaining[:, in_group]
            remaining = remaining[:, ~in_group]


def _word_position_keys(words: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Pack words and positions into integer keys that sort by word, then by position."""
    return words << np.uint64(32) | positions.view(np.uint64)

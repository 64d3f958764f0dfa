"""Detect and collapse periodic repetition in text, as found in spam and looping model output.

A run is a maximal span in which words one period apart are identical, and whose length is at least twice its smallest
period. Periods may have any length. Each task compresses the word ids of its texts into a grammar and derives the runs
from the grammar's rules. The result is exact and requires no shuffle.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from panelkit.llm.arrays import (
    dense_ids,
    sizes_to_offsets,
    segment_ids,
    concat_ranges,
    to_list_array,
    to_structs,
)
from panelkit.llm.frames import require, with_struct_fields
from panelkit.llm.grammar import maximal_runs
from panelkit.llm.text import (
    Words,
    from_bytes,
    split_on_whitespace,
    apply_text_udf,
    word_ngram_hashes,
)

MIN_RUN_WORDS = 12
RESULT_SCHEMA = (
    "runs ARRAY<STRUCT<start: BIGINT, length: BIGINT, period: BIGINT>>,"
    " n_words BIGINT, n_dropped BIGINT, collapsed STRING"
)


def collapse_runs(docs: DataFrame, min_length: int = MIN_RUN_WORDS) -> DataFrame:
    """Add the ``runs`` of at least ``min_length`` words in each row's full ``text``, along with the collapsed text.

    Words are split on ASCII whitespace, compared exactly and indexed from 0. Each run has a ``start``, ``length`` and
    ``period``. Runs may overlap or nest, and are sorted by start, then period. ``collapsed`` drops each run's words
    after its first period and joins the rest with single spaces; ``n_dropped`` of the ``n_words`` are removed.
    Null, empty or blank text has no runs and collapses to an empty string.
    Duplicate rows are preserved, existing columns with these names are replaced, and empty input yields empty output.
    """
    require(min_length >= 2, "min_length must be at least 2.")
    return with_struct_fields(
        docs,
        apply_text_udf(partial(describe_runs, min_length=min_length), RESULT_SCHEMA),
    )


def describe_runs(texts: pa.Array, min_length: int) -> pa.Array:
    """Return a struct matching ``RESULT_SCHEMA`` for each text."""
    words = split_on_whitespace(texts)
    # Words alternate with their trailing separators in this array, which avoids copying either.
    spans = from_bytes(
        words.data,
        np.append(np.column_stack([words.starts, words.ends]), len(words.data)),
    )
    candidate_starts, candidate_sizes = _find_repetitive_spans(words, min_length)
    word_indices = concat_ranges(candidate_starts, candidate_sizes)
    start, end, period = maximal_runs(
        dense_ids(spans.take(2 * word_indices)),
        sizes_to_offsets(candidate_sizes),
        min_length,
    )
    start, length = word_indices[start], end - start

    coverage_deltas = np.zeros(len(words.starts) + 1, np.int32)
    np.add.at(coverage_deltas, start + period, 1)
    np.add.at(coverage_deltas, start + length, -1)
    kept_indices = np.flatnonzero(np.cumsum(coverage_deltas[:-1]) == 0)
    kept_offsets = np.searchsorted(kept_indices, words.offsets)
    run_offsets = np.searchsorted(start, words.offsets)
    runs = to_structs(
        start=start - words.offsets[segment_ids(run_offsets)],
        length=length,
        period=period,
    )
    return to_structs(
        runs=to_list_array(run_offsets, runs),
        n_words=np.diff(words.offsets),
        n_dropped=np.diff(words.offsets - kept_offsets),
        collapsed=pc.binary_join(
            to_list_array(kept_offsets, spans.take(2 * kept_indices)), b" "
        ).view(pa.string()),
    )


def _find_repetitive_spans(
    words: Words, min_length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and word count of each candidate span to compress. This prefilter never misses a run.

    Every bigram in a run occurs again in the same text, except at the midpoint of a run of exactly two periods.
    """
    bigram_ids = dense_ids(
        word_ngram_hashes(words.hashes(), 2)
        + segment_ids(words.offsets)[:-1].view(np.uint64)
    )
    is_text_boundary = np.zeros(len(words.starts) + 1, bool)
    is_text_boundary[words.offsets] = True
    is_span_boundary = is_text_boundary.copy()
    is_span_boundary[1:-1] |= np.bincount(bigram_ids)[bigram_ids] == 1
    bounds = np.flatnonzero(is_span_boundary)
    meets_half_length = 2 * np.diff(bounds) >= min_length
    bounds = np.delete(
        bounds,
        1
        + np.flatnonzero(
            meets_half_length[:-1]
            & meets_half_length[1:]
            & ~is_text_boundary[bounds[1:-1]]
        ),
    )
    meets_min_length = np.diff(bounds) >= min_length
    return bounds[:-1][meets_min_length], np.diff(bounds)[meets_min_length]

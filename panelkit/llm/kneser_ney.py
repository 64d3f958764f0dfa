"""Train an interpolated n-gram model with modified Kneser-Ney smoothing (Chen and Goodman, 1998) on Spark.

The model operates on UTF-8 bytes, so it needs no tokenizer and has no out-of-vocabulary words in any language. Each
n-gram is packed into a little-endian integer whose most significant byte encodes the order and the entry type.

Spark also interpolates across orders, once per distinct n-gram in a corpus. The resulting table grows with the corpus,
so it is sent to tasks in size-bounded tiers of sorted hash arrays. The most frequent tier resolves most positions in a
text, and later tiers process only unresolved n-grams. The rarest n-grams are resolved by a join to keep scores exact.
"""

import math
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, expr, floor, lit, log2

from panelkit.llm.arrays import (
    SortedHashIndex,
    from_list_array,
    load_uint64_windows,
    mix64,
    sizes_to_offsets,
    concat_ranges,
    reduce_segments,
    run_offsets,
    to_list_array,
)
from panelkit.llm.counting import count_keys
from panelkit.llm.frames import require
from panelkit.llm.text import batch_texts_by_bytes, to_bytes, sanitize_text
from panelkit.operators.joins import look_up
from panelkit.operators.sampling import uniform_hash
from panelkit.storage.scratch import materialize

# Sentinel bytes that never occur in valid UTF-8.
BEGIN, END = 0xFF, 0xFE
TAG_SHIFT, CONTEXT_TAG = 56, 8
# Fallback discounts for counts of 1, 2 and 3+, used when a corpus is too small or regular to estimate them.
DEFAULT_DISCOUNTS = (0.5, 1.0, 1.5)


def count_ngrams(docs: DataFrame, order: int) -> DataFrame:
    """Return the ``count`` of each ``gram`` of the given order across all full texts. Null text is treated as empty."""
    require(1 <= order <= 7, "The order must be between 1 and 7.")
    texts = docs.select(sanitize_text().alias("text"))
    counts = count_keys(
        texts,
        lambda batch: (
            extract_ngrams(chunk, order)[0]
            for chunk in batch_texts_by_bytes(batch["text"])
        ),
    )
    return materialize(counts.withColumnRenamed("key", "gram"))


def estimate_model(ngram_counts: DataFrame, order: int) -> DataFrame:
    """Estimate the model from the output of ``count_ngrams`` and return its entries as ``key`` and ``value``.

    An n-gram entry holds its discounted probability given its context. A context entry holds the backoff weight for
    the next lower order. No pruning is applied.
    """
    counts = materialize(_adjusted_counts(ngram_counts, order))
    low_count_rows = (
        counts.filter("count <= 4")
        .groupBy("n", col("count").alias("times"))
        .count()
        .collect()
    )
    count_of_counts = {
        (n, count): num_ngrams for n, count, num_ngrams in low_count_rows
    }
    discounts = [
        estimate_discounts(
            [count_of_counts.get((n, count), 0) for count in (1, 2, 3, 4)]
        )
        for n in range(1, order + 1)
    ]
    discount = lit([float(value) for row in discounts for value in row])[
        expr("3 * n + least(count, 3) - 4")
    ]

    # A context is followed by at most 256 distinct bytes, so these window partitions are small.
    context_window = Window.partitionBy("n", "context")
    total = F.sum("count").over(context_window)
    probabilities = counts.withColumn(
        "context", expr("gram & (shiftleft(1L, 8 * n - 8) - 1)")
    ).withColumns(
        {
            "own": (col("count") - discount) / total,
            "left": F.sum(discount).over(context_window) / total,
            "leads": col("gram") == F.min("gram").over(context_window),
        }
    )
    ngram_entry = (
        f"(gram + shiftleft(BIGINT(n), {TAG_SHIFT}) AS key, FLOAT(own) AS value)"
    )
    context_entry = f"(context + shiftleft(BIGINT(n + {CONTEXT_TAG}), {TAG_SHIFT}) AS key, FLOAT(`left`) AS value)"
    return materialize(
        probabilities.selectExpr(
            f"inline(slice(array({ngram_entry}, {context_entry}), 1, 1 + INT(leads)))"
        )
    )


def estimate_discounts(count_of_counts: list[int]) -> tuple[float, ...]:
    """Estimate the three discounts for one order from the number of n-grams with counts 1 to 4."""
    if not all(count_of_counts):
        return DEFAULT_DISCOUNTS
    ratio = count_of_counts[0] / (count_of_counts[0] + 2 * count_of_counts[1])
    discounts = tuple(
        k - (k + 1) * ratio * count_of_counts[k] / count_of_counts[k - 1]
        for k in (1, 2, 3)
    )
    return discounts if min(discounts) > 0 else DEFAULT_DISCOUNTS


def extract_ngrams(texts: pa.Array, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the n-grams ending at each byte and at the end marker of each text, along with per-text offsets."""
    data, offsets = to_bytes(texts)
    markers = np.array([END] + [BEGIN] * (order - 1), np.uint8)
    padded = np.insert(data, np.repeat(offsets, order), np.tile(markers, len(offsets)))[
        1:
    ]
    ngrams = load_uint64_windows(padded)[: len(data) + order * len(texts)] & np.uint64(
        2 ** (8 * order) - 1
    )
    cross_text_indices = concat_ranges(
        offsets[1:] + order * np.arange(len(texts)) + 1, np.full(len(texts), order - 1)
    )
    return np.delete(ngrams, cross_text_indices), sizes_to_offsets(np.diff(offsets) + 1)


def interpolate(ngrams: DataFrame, model: DataFrame, order: int) -> DataFrame:
    """Add the ``log_probability`` of the last byte of each distinct highest-order ``gram``, including unseen ones."""
    keys, probability = [], f"{1 / 256}D"
    for n in range(1, order + 1):
        suffix = f"shiftright(gram, {8 * (order - n)})"
        context = f"({suffix} & {2 ** (8 * n - 8) - 1})"
        keys += [
            f"{suffix} + {n << TAG_SHIFT}",
            f"{context} + {n + CONTEXT_TAG << TAG_SHIFT}",
        ]
        discounted, backoff = (
            f"max(value) FILTER (WHERE shiftright(key, {TAG_SHIFT}) = {tag})"
            for tag in (n, n + CONTEXT_TAG)
        )
        probability = (
            f"coalesce({discounted}, 0D) + coalesce({backoff}, 1D) * ({probability})"
        )
    entries = look_up(
        ngrams.withColumn("key", explode(array(*map(expr, keys)))),
        model,
        ["key"],
        ["gram"],
    )
    return materialize(
        entries.groupBy(*ngrams.columns).agg(
            expr(f"ln({probability}) AS log_probability")
        )
    )


def frequency_tiers(
    interpolated: DataFrame, tier_size: int, join_fraction: float, most: int
) -> list[DataFrame]:
    """Split n-grams by descending ``count`` into between 1 and ``most`` tiers of at most ``tier_size`` rows.

    Within that limit, tiers are added until the remaining n-grams cover at most ``join_fraction`` of all positions.
    """
    ranked = interpolated.withColumn("rank", floor(8 * log2("count")))
    buckets = sorted(
        ranked.groupBy("rank").agg(F.count("*"), F.sum("count")).collect(), reverse=True
    )
    uncovered = (1 - join_fraction) * sum(
        num_positions for *_, num_positions in buckets
    )
    required_ngrams = 0.0
    for _, num_ngrams, num_positions in buckets:
        required_ngrams += num_ngrams * min(max(uncovered / num_positions, 0), 1)
        uncovered -= num_positions

    # N-grams are placed by hash within a frequency bucket, so tier sizes vary. Leave headroom below the size limit.
    target_size = max(tier_size - 4 * math.sqrt(tier_size), 1)
    starts = accumulate((num_ngrams for _, num_ngrams, _ in buckets), initial=0)
    hash_expr = uniform_hash(["gram"], seed=0)
    cases = " ".join(
        f"WHEN {rank} THEN {start} + {num_ngrams} * lot"
        for (rank, num_ngrams, _), start in zip(buckets, starts)
    )
    approx_index = expr(f"CASE rank {cases} END") if buckets else lit(0)
    tiered = ranked.withColumn("lot", expr(hash_expr)).withColumn(
        "tier", floor(approx_index / target_size)
    )
    num_tiers = (
        min(max(math.ceil(required_ngrams / target_size), 1), most) if tier_size else 1
    )
    return [
        tiered.filter(col("tier") == tier).limit(tier_size) for tier in range(num_tiers)
    ]


def hash_arrays(tier: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Collect a tier as sorted n-gram hashes and their log-probabilities."""
    ngrams, log_probs = (
        column.to_numpy()
        for column in tier.select("gram", "log_probability").toArrow().columns
    )
    hashes = mix64(ngrams.view(np.uint64))
    sort_indices = np.argsort(hashes)
    return hashes[sort_indices], log_probs[sort_indices]


class NgramScorer:
    """Computes partial text scores from one tier, as returned by ``hash_arrays``.

    A partial score holds the distinct unresolved n-grams (``pending``), their occurrence counts in the text
    (``times``), and the total ``log_probability`` of the resolved n-grams.
    """

    def __init__(self, hashes: np.ndarray, log_probs: np.ndarray):
        self.index = SortedHashIndex(hashes)
        self.logs = np.append(log_probs, np.nan)

    def score(self, texts: pa.Array, order: int) -> dict[str, np.ndarray | pa.Array]:
        """Return the number of ``positions`` and the partial score for each text."""
        ngrams, offsets = extract_ngrams(texts, order)
        encoded = pa.array(ngrams).dictionary_encode()
        log_probs = self.logs[
            self.index.find(mix64(encoded.dictionary.to_numpy()))
        ].take(encoded.indices.to_numpy())
        pending = np.flatnonzero(np.isnan(log_probs))
        log_probs[pending] = 0
        text_ids = np.searchsorted(offsets, pending, "right") - 1
        sorted_ngrams = ngrams[pending[np.lexsort((ngrams[pending], text_ids))]]
        runs = run_offsets(text_ids, sorted_ngrams)
        pending_offsets = np.searchsorted(text_ids[runs[:-1]], np.arange(len(offsets)))
        return {
            "positions": np.diff(offsets),
            "pending": to_list_array(
                pending_offsets, sorted_ngrams[runs[:-1]].view(np.int64)
            ),
            "times": to_list_array(pending_offsets, np.diff(runs).astype(np.int32)),
            "log_probability": np.add.reduceat(log_probs, offsets[:-1]),
        }

    def advance(self, scores: pa.RecordBatch) -> dict[str, np.ndarray | pa.Array]:
        """Return updated partial scores after resolving the pending n-grams found in this tier."""
        (offsets, ngrams), (_, counts) = from_list_array(
            scores["pending"]
        ), from_list_array(scores["times"])
        log_probs = counts * self.logs[self.index.find(mix64(ngrams.view(np.uint64)))]
        pending = np.flatnonzero(np.isnan(log_probs))
        log_probs[pending] = 0
        pending_offsets = np.searchsorted(pending, offsets)
        return {
            "pending": to_list_array(pending_offsets, ngrams[pending]),
            "times": to_list_array(pending_offsets, counts[pending]),
            "log_probability": scores["log_probability"].to_numpy()
            + reduce_segments(np.add, log_probs, offsets),
        }


def _adjusted_counts(ngram_counts: DataFrame, order: int) -> DataFrame:
    """Return a ``count`` per ``gram`` and order ``n``. Lower orders use continuation counts (distinct preceding bytes)."""
    lower_orders = ngram_counts.select(
        "gram", explode(lit(list(range(1, order))).cast("array<int>")).alias("n")
    )
    extended = lower_orders.selectExpr(
        "n", f"shiftright(gram, 8 * ({order} - n - 1)) AS longer"
    ).distinct()
    continuations = extended.groupBy("n", expr("shiftright(longer, 8) AS gram")).count()
    return continuations.unionByName(ngram_counts.withColumn("n", lit(order)))

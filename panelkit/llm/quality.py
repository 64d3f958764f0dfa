"""Quality filtering for documents that are too short, too repetitive, or perplexity outliers for their language.

A single n-gram model is fitted on the whole corpus. Garbled text has unusually high perplexity and templated text
unusually low, so each language gets lower and upper bounds around its typical perplexity.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    exp,
    expr,
    lit,
    monotonically_increasing_id,
)

from panelkit.llm.arrays import GOLDEN_GAMMA, segment_ids, chunk_segments
from panelkit.llm.frames import require
from panelkit.llm.kneser_ney import (
    NgramScorer,
    count_ngrams,
    estimate_model,
    frequency_tiers,
    hash_arrays,
    interpolate,
)
from panelkit.llm.text import (
    SLICE_BYTES,
    Words,
    hash_spans,
    split_on_whitespace,
    to_bytes,
    sanitize_text,
    word_ngram_hashes,
)
from panelkit.operators.joins import look_up
from panelkit.storage.scratch import materialize, materialize_steps

SYMBOLS = b"#*$%&|<>"
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


@dataclass(frozen=True)
class QualityRules:
    """Thresholds and tuning options for quality filtering.

    A document needs at least ``min_words`` words, with at most ``max_repeat_percent`` of them in repeated trigrams.
    A language's bounds extend ``lower_reach`` and ``upper_reach`` interquartile ranges beyond the log perplexity
    quartiles of its documents that pass those checks. A null language, or one with fewer than ``min_documents`` such
    documents, falls back to the corpus-wide bounds.

    The broadcast settings only affect performance. At most ``broadcast_grams`` n-grams (16 bytes each) are broadcast
    at a time, in up to ``max_tiers`` tiers, until the fraction of bytes left to score by join is at most
    ``joined_share``.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    order: int = 5
    lower_reach: float = 2.0
    upper_reach: float = 2.0
    min_documents: int = 20
    broadcast_grams: int = 1_000_000
    max_tiers: int = 32
    joined_share: float = 0.01


def evaluate_quality(
    docs: DataFrame,
    rules: QualityRules = QualityRules(),
    model: DataFrame | None = None,
) -> DataFrame:
    """Apply the quality rules to rows of ``doc_id``, ``lang`` and ``text``. By default ``model`` is fitted on them.

    Returns ``doc_id``, ``lang``, the columns from ``measure``, the inclusive bounds ``min_perplexity`` and
    ``max_perplexity``, ``base_failed`` and ``kept``. Null text is treated as empty and fails the word count check.
    Duplicate rows are each counted and each get a result. Other columns are ignored, and empty input produces
    empty output.
    """
    require(
        min(rules.lower_reach, rules.upper_reach) >= 0,
        "A band cannot have a negative reach.",
    )
    failed_expr = f"n_words < {rules.min_words} OR 100 * n_repeat_words > {rules.max_repeat_percent} * n_words"
    metrics = materialize(measure(docs, rules, model)).withColumn(
        "base_failed", expr(failed_expr)
    )

    # Rounding leaves a few thousand distinct values, which bounds the aggregation state of the exact percentile.
    quartiles = expr(
        "percentile(round(ln(perplexity), 3), array(0.25, 0.75)) AS quartiles"
    )
    valid_docs = metrics.filter("NOT base_failed")
    (global_quartiles,) = valid_docs.agg(quartiles).first()
    lang_stats = valid_docs.groupBy("lang").agg(
        quartiles, count("*").alias("documents")
    )
    lang_quartiles = lang_stats.filter(col("documents") >= rules.min_documents).drop(
        "documents"
    )

    effective_quartiles = coalesce(
        "quartiles", lit(global_quartiles).cast("array<double>")
    )
    q1 = effective_quartiles[0] - 0.0005
    q3 = effective_quartiles[1] + 0.0005
    bounds = {
        "min_perplexity": exp(q1 - rules.lower_reach * (q3 - q1)),
        "max_perplexity": exp(q3 + rules.upper_reach * (q3 - q1)),
    }
    with_bounds = look_up(
        metrics, lang_quartiles, ["lang"], ["doc_id", "perplexity"]
    ).withColumns(bounds)
    is_kept = expr(
        "NOT base_failed AND perplexity BETWEEN min_perplexity AND max_perplexity"
    )
    return with_bounds.select(*metrics.columns, *bounds, is_kept.alias("kept"))


def measure(
    docs: DataFrame, rules: QualityRules, model: DataFrame | None = None
) -> DataFrame:
    """Return each row's ``doc_id``, ``lang``, per-byte ``perplexity`` and count metrics over its full text.

    Words are split on ASCII whitespace. ``n_words`` counts words, ``word_chars`` their code points, ``n_symbols``
    markup characters, ``n_dup_lines`` non-blank lines that duplicate an earlier line, and ``n_repeat_words`` the
    words in trigrams that occur more than once in the text.
    """
    rows = docs.select("doc_id", "lang", sanitize_text().alias("text"))
    order = rules.order
    counts = count_ngrams(docs, order)
    interpolated = interpolate(
        counts, estimate_model(counts, order) if model is None else model, order
    )
    top_tier, *tiers = frequency_tiers(
        interpolated, rules.broadcast_grams, rules.joined_share, rules.max_tiers
    )
    steps = [
        partial(_compute_text_metrics, top_tier, order),
        *(partial(_apply_score_tier, tier) for tier in tiers),
    ]
    metrics = materialize_steps(rows, steps)

    # The remaining n-grams are rarer than all the broadcast ones, so there are no hot keys to skew the join.
    pending = metrics.selectExpr(
        "row", "inline(arrays_zip(pending, times)) AS (gram, times)"
    )
    tail_scores = (
        pending.join(interpolated, "gram")
        .groupBy("row")
        .agg(expr("sum(times * log_probability) AS rest"))
    )
    perplexity = "round(exp(-(log_probability + coalesce(rest, 0)) / positions), 6) AS perplexity"
    return metrics.join(tail_scores, "row", "left").selectExpr(
        "doc_id", "lang", *COUNTS, perplexity
    )


def _compute_text_metrics(tier: DataFrame, order: int, rows: DataFrame) -> DataFrame:
    """Replace each text with its count metrics and partial score from the first tier, and add a ``row`` ID."""
    broadcast_tier = rows.sparkSession.sparkContext.broadcast(hash_arrays(tier))

    def compute_metrics(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = NgramScorer(*broadcast_tier.value)
        for batch in batches:
            for start, end in chunk_segments(to_bytes(batch["text"])[1], SLICE_BYTES):
                ids, langs, texts = batch[start:end].columns
                yield pa.record_batch(
                    {"doc_id": ids, "lang": langs}
                    | text_counts(texts)
                    | scorer.score(texts, order)
                )

    fields = [
        rows.drop("text").schema.toDDL(),
        *(f"{name} BIGINT" for name in (*COUNTS, "positions")),
    ]
    schema = ", ".join(
        [*fields, "pending ARRAY<BIGINT>", "times ARRAY<INT>", "log_probability DOUBLE"]
    )
    return rows.mapInArrow(compute_metrics, schema).withColumn(
        "row", monotonically_increasing_id()
    )


def _apply_score_tier(tier: DataFrame, measured: DataFrame) -> DataFrame:
    """Update the partial scores with the n-grams of one more tier."""
    broadcast_tier = measured.sparkSession.sparkContext.broadcast(hash_arrays(tier))

    def update_scores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = NgramScorer(*broadcast_tier.value)
        for batch in batches:
            yield pa.record_batch(
                dict(zip(batch.column_names, batch.columns)) | scorer.advance(batch)
            )

    return measured.mapInArrow(update_scores, measured.schema)


def text_counts(texts: pa.Array) -> dict[str, np.ndarray]:
    """Compute the metrics listed in ``COUNTS`` for each text."""
    words = split_on_whitespace(texts)
    is_symbol = np.frombuffer(
        words.data.tobytes().translate(bytes(byte in SYMBOLS for byte in range(256))),
        bool,
    )
    word_bytes = np.bincount(
        segment_ids(words.offsets), words.ends - words.starts, len(texts)
    ).astype(np.int64)
    return {
        "n_words": np.diff(words.offsets),
        "word_chars": word_bytes
        - np.diff(words.origins)
        + pc.utf8_length(texts).to_numpy(),
        "n_symbols": np.diff(np.searchsorted(np.flatnonzero(is_symbol), words.origins)),
        "n_dup_lines": _count_duplicate_lines(words),
        "n_repeat_words": _count_repeated_words(words),
    }


def _count_duplicate_lines(words: Words) -> np.ndarray:
    newlines = np.flatnonzero(words.data == ord("\n"))
    starts = np.sort(np.concatenate([words.origins[:-1], newlines + 1]))
    ends = np.sort(np.concatenate([words.origins[1:], newlines]))
    has_words = np.searchsorted(words.starts, ends) > np.searchsorted(
        words.starts, starts
    )
    starts, ends = starts[has_words], ends[has_words]
    doc_idx = np.searchsorted(words.origins, starts, "right") - 1
    _, first = np.unique(
        hash_spans(words.data, starts, ends) ^ doc_idx.view(np.uint64) * GOLDEN_GAMMA,
        return_index=True,
    )
    return np.bincount(np.delete(doc_idx, first), minlength=len(words.origins) - 1)


def _count_repeated_words(words: Words) -> np.ndarray:
    doc_idx = segment_ids(words.offsets)
    starts = np.flatnonzero(doc_idx[:-2] == doc_idx[2:])
    trigram_hashes = word_ngram_hashes(words.hashes(), 3)[starts] + doc_idx[
        starts
    ].view(np.uint64)
    trigram_ids = pa.array(trigram_hashes).dictionary_encode().indices.to_numpy()
    is_repeated = np.zeros(len(doc_idx), bool)
    is_repeated[
        starts[np.bincount(trigram_ids)[trigram_ids] > 1] + np.arange(3)[:, None]
    ] = True
    return np.bincount(doc_idx[is_repeated], minlength=len(words.offsets) - 1)

"""Word-level language identification with a linear-chain conditional random field (CRF).

A word's features are its prefixes, suffixes, character n-grams, and the set of languages whose lexicon contains it.
Learned transitions disambiguate words from context, segmenting mixed-language texts into runs. Spark builds the
lexicons from all labelled documents; the weights are fitted on a bounded sample, spliced into code-switched text.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, broadcast, col, expr, lit

from panelkit.llm.arrays import (
    SortedHashIndex,
    mix64,
    sizes_to_offsets,
    segment_ids,
    chunk_segments,
    concat_ranges,
    reduce_segments,
    run_offsets,
    sum_by_key,
    to_list_array,
    to_structs,
)
from panelkit.llm.chain import forward_backward
from panelkit.llm.counting import count_keys
from panelkit.llm.frames import require, with_struct_fields
from panelkit.llm.samples import MAX_LABELS, Sample, draw_stratified_sample
from panelkit.llm.text import (
    SLICE_BYTES,
    Words,
    folded_words,
    hash_spans,
    apply_text_udf,
    to_bytes,
    sanitize_text,
)
from panelkit.storage.scratch import materialize

UNDETERMINED = "und"
AFFIX_BYTES = (2, 4)
NGRAM_BYTES = (3,)
FEATURE_BITS = 17
# A lexicon key is a word hash with the language index stored in these bits.
LANGUAGE_MASK = np.uint64(MAX_LABELS - 1)
RESULT_SCHEMA = "struct<lang_pred: string, lang_score: double, lang_runs: array<struct<lang: string, start: int, end: int>>>"


@dataclass(frozen=True)
class TrainingConfig:
    """Sampling limits and hyperparameters for training.

    The weights are trained on at most ``documents_per_language`` documents per language and ``sample_bytes`` of text
    in total, split into runs averaging ``mean_run`` words. A language's lexicon contains the words with a relative
    frequency of at least ``lexicon_share`` across all its text, which caps its size at ``1 / lexicon_share``.
    """

    documents_per_language: int = 500
    sample_bytes: int = 6 << 20
    lexicon_share: float = 2e-5
    mean_run: int = 24
    steps: int = 80
    runs_per_step: int = 256
    rate: float = 0.2
    seed: int = 42


@dataclass(frozen=True)
class LanguageModel:
    """A fitted CRF. ``memberships`` holds a hash of each lexicon word's language set, then 0 for unknown words."""

    languages: list[str]
    lexicon: SortedHashIndex
    memberships: np.ndarray
    weights: np.ndarray
    transitions: np.ndarray

    def features(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Return the active feature indices (columns of ``weights``) and their per-word offsets."""
        fixed_features = [
            self.memberships[self.lexicon.find(words.hashes() | LANGUAGE_MASK)]
        ]
        for size in AFFIX_BYTES:
            fixed_features.append(
                hash_spans(
                    words.data,
                    words.starts,
                    np.minimum(words.starts + size, words.ends),
                )
            )
            fixed_features.append(
                hash_spans(
                    words.data, np.maximum(words.ends - size, words.starts), words.ends
                )
            )
        ngrams, ngram_offsets = words.character_grams(NGRAM_BYTES)
        offsets = sizes_to_offsets(np.diff(ngram_offsets) + len(fixed_features))
        hashes = np.empty(offsets[-1], np.uint64)
        hashes[
            concat_ranges(offsets[:-1] + len(fixed_features), np.diff(ngram_offsets))
        ] = ngrams
        for feature_type, values in enumerate(fixed_features):
            hashes[offsets[:-1] + feature_type] = mix64(
                values + np.uint64(feature_type)
            )
        return (hashes >> np.uint64(64 - FEATURE_BITS)).view(np.int64), offsets

    def word_scores(self, features: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the emission score for each language and word."""
        return np.stack(
            [
                np.add.reduceat(weights.take(features), offsets[:-1])
                for weights in self.weights
            ]
        )

    def identify(self, texts: pa.Array) -> pa.Array:
        """Return the predicted language, its score and the language runs for each text."""
        words = folded_words(texts, numbers=False)
        unique_words, inverse_indices = words.distinct()
        scores = self.word_scores(*self.features(unique_words)).take(
            inverse_indices, axis=1
        )
        marginals, _ = forward_backward(scores, words.offsets, self.transitions)

        totals = np.stack(
            [
                reduce_segments(np.add, row.astype(float), words.offsets)
                for row in marginals
            ]
        )
        word_counts = np.diff(words.offsets)
        identifiable = (
            np.asarray(pc.match_substring_regex(texts, r"\pL"))
            & (word_counts > 0)
            & bool(self.languages)
        )
        names = pa.array([*self.languages, UNDETERMINED])
        return to_structs(
            lang_pred=names.take(
                np.where(identifiable, totals.argmax(0), len(self.languages))
            ),
            lang_score=(
                identifiable * totals.max(0) / np.maximum(word_counts, 1)
            ).round(5),
            lang_runs=_build_language_runs(words, marginals.argmax(0), names),
        )


def fit_language_model(
    docs: DataFrame, config: TrainingConfig = TrainingConfig()
) -> LanguageModel:
    """Fit the model on rows with a ``doc_id`` and a ``lang``. If there are none, it always predicts ``und``."""
    require(
        0 < config.lexicon_share <= 1, "lexicon_share must be above 0 and at most 1."
    )
    labelled = docs.select("doc_id", col("lang").cast("string").alias("label"), "text")
    sample = draw_stratified_sample(
        docs, labelled, config.documents_per_language, config.sample_bytes, config.seed
    )
    keys = (
        _lexicon_keys(labelled, sample.names, config.lexicon_share)
        if sample.names
        else np.zeros(0, np.uint64)
    )
    lexicon, memberships = sum_by_key(
        keys | LANGUAGE_MASK, mix64(~(keys & LANGUAGE_MASK))
    )
    num_labels = max(len(sample.names), 1)
    model = LanguageModel(
        sample.names,
        SortedHashIndex(lexicon),
        np.append(memberships, np.uint64(0)),
        np.zeros((num_labels, 2**FEATURE_BITS), np.float32),
        np.zeros((num_labels, num_labels), np.float32),
    )
    _fit_weights(model, sample, config)
    return model


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add three language prediction columns to each row, based only on its full ``text``.

    ``lang_pred`` is the language with the highest expected word count, with ties broken by name, and ``lang_score`` is
    its expected fraction of words. They are ``und`` and 0 if the text is null or has no letters. ``lang_runs`` lists
    each run of same-language words with its start and end offsets in code points.
    Duplicate rows are preserved, existing columns with these names are replaced, and empty input yields empty output.
    """
    # Memory usage scales with the number of words times the number of languages.
    slice_bytes = 8 * SLICE_BYTES // max(len(model.languages), 4)
    return with_struct_fields(
        docs, apply_text_udf(model.identify, RESULT_SCHEMA, slice_bytes)
    )


def _lexicon_keys(
    labelled: DataFrame, languages: list[str], min_frequency: float
) -> np.ndarray:
    def extract_keys(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        language_ids = batch["language"].to_numpy().astype(np.uint64)
        for start, end in chunk_segments(to_bytes(batch["text"])[1], 2 * SLICE_BYTES):
            words = folded_words(batch["text"][start:end], numbers=False)
            yield words.hashes() & ~LANGUAGE_MASK | np.repeat(
                language_ids[start:end], np.diff(words.offsets)
            )

    language_id = array_position(lit(languages), col("label")) - 1
    texts = labelled.select(
        language_id.alias("language"), sanitize_text().alias("text")
    ).filter("language >= 0")
    counts = materialize(count_keys(texts, extract_keys)).withColumn(
        "language", expr(f"key & {LANGUAGE_MASK}")
    )
    totals = counts.groupBy("language").agg(F.sum("count").alias("total"))
    frequent = counts.join(broadcast(totals), "language").filter(
        f"count >= greatest(2, total * {min_frequency})"
    )
    return frequent.select("key").toArrow()["key"].to_numpy().view(np.uint64)


def _fit_weights(model: LanguageModel, sample: Sample, config: TrainingConfig) -> None:
    """Update the model in place with AdaGrad to maximize the conditional likelihood of spliced word runs."""
    words = folded_words(sample.texts, numbers=False)
    nonempty_text_ids = np.flatnonzero(np.diff(words.offsets))
    unique_words, inverse_indices = words.distinct()
    features, offsets = model.features(unique_words)
    rng = np.random.default_rng(config.seed)
    weight_grad_sq = np.ones_like(model.weights)
    transition_grad_sq = np.ones_like(model.transitions)
    for _ in range(config.steps if len(nonempty_text_ids) else 0):
        text_ids = rng.choice(nonempty_text_ids, config.runs_per_step)
        starts = rng.integers(words.offsets[text_ids], words.offsets[text_ids + 1])
        lengths = np.minimum(
            rng.geometric(1 / config.mean_run, len(text_ids)),
            words.offsets[text_ids + 1] - starts,
        )
        word_ids = inverse_indices[concat_ranges(starts, lengths)]
        targets = np.eye(len(model.weights), dtype=np.float32)[
            :, np.repeat(sample.labels[text_ids], lengths)
        ]

        sizes = offsets[word_ids + 1] - offsets[word_ids]
        active_features = features[concat_ranges(offsets[word_ids], sizes)]
        scores = model.word_scores(active_features, sizes_to_offsets(sizes))
        marginals, expected_transitions = forward_backward(
            scores, np.array([0, len(word_ids)]), model.transitions
        )
        weight_grad = [
            np.bincount(active_features, np.repeat(errors, sizes), 2**FEATURE_BITS)
            for errors in targets - marginals
        ]
        # A word's score sums many weights, so transitions need a higher learning rate to change at a similar scale.
        for params, grad_sq, gradient, learning_rate in (
            (model.weights, weight_grad_sq, np.float32(weight_grad), config.rate),
            (
                model.transitions,
                transition_grad_sq,
                targets[:, :-1] @ targets[:, 1:].T - expected_transitions,
                8 * config.rate,
            ),
        ):
            grad_sq += gradient**2
            params += learning_rate * gradient / np.sqrt(grad_sq)


def _build_language_runs(words: Words, labels: np.ndarray, names: pa.Array) -> pa.Array:
    text_ids = segment_ids(words.offsets)
    runs = run_offsets(text_ids, labels)
    continuation_offsets = np.flatnonzero(words.data >> 6 == 2)
    byte_offsets = np.stack(
        [
            words.origins[text_ids[runs[:-1]]],
            words.starts[runs[:-1]],
            words.ends[runs[1:] - 1],
        ]
    )
    text_start, start, end = (
        byte_offsets - np.searchsorted(continuation_offsets, byte_offsets)
    ).astype(np.int32)
    records = to_structs(
        lang=names.take(labels[runs[:-1]]),
        start=start - text_start,
        end=end - text_start,
    )
    return to_list_array(np.searchsorted(runs, words.offsets), records)

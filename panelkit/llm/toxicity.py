"""Score toxicity with a recurrent network over overlapping windows of words.

Each word is represented by its embedding concatenated with the max-pooled embeddings of its character n-grams, so
unseen forms of a known stem still contribute. A document's score is the maximum over its windows, which keeps a long
text from diluting one abusive passage. The network is trained on a bounded sample; scoring covers every word and is
map-only.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from panelkit.llm.arrays import (
    SortedHashIndex,
    mix64,
    sizes_to_offsets,
    segment_ids,
    concat_ranges,
    reduce_segments,
    sum_by_key,
)
from panelkit.llm.frames import require
from panelkit.llm.recurrent import (
    Adam,
    Weights,
    init_weights,
    logits,
    logits_and_gradients,
    sigmoid,
)
from panelkit.llm.samples import Sample, draw_stratified_sample
from panelkit.llm.text import Words, folded_words, batch_texts_by_bytes, apply_text_udf

NGRAM_BYTES = (4, 7)
# Words and n-grams seen less often than this in the sample share the out-of-vocabulary embedding.
MIN_COUNT = 3
# Windows per forward pass, sized to keep the hidden states in the CPU cache.
WINDOWS_PER_BLOCK = 768
# The sample is tokenized in batches and counted in partitions, so training needs little memory beyond the sample itself.
SAMPLE_SLICE_BYTES, SAMPLE_PARTS = 1 << 17, 16


@dataclass(frozen=True)
class Training:
    """Network architecture and training hyperparameters.

    Training uses at most ``documents_per_label`` whole documents per label and ``sample_bytes`` of text in total.
    The loss assumes that a fraction ``label_noise`` of the labels is wrong, so the model need not memorise those texts.
    """

    documents_per_label: int = 1_500
    sample_bytes: int = 8 << 20
    window: int = 48
    stride: int = 36
    embedding: int = 8
    hidden: int = 12
    steps: int = 150
    documents_per_step: int = 32
    rate: float = 0.005
    embedding_rate: float = 0.1
    label_noise: float = 0.03
    seed: int = 42


@dataclass(frozen=True)
class Embedding:
    """Embedding table keyed by hash. The last vector is shared by all out-of-vocabulary hashes."""

    known: SortedHashIndex
    vectors: np.ndarray


@dataclass(frozen=True)
class Spellings:
    """Row indices into the word and n-gram embedding tables for a sequence of words."""

    words: np.ndarray
    grams: np.ndarray
    offsets: np.ndarray

    def take(self, indices: np.ndarray) -> "Spellings":
        """Select the words at the given indices."""
        sizes = self.offsets[indices + 1] - self.offsets[indices]
        return Spellings(
            self.words[indices],
            self.grams[concat_ranges(self.offsets[indices], sizes)],
            sizes_to_offsets(sizes),
        )


@dataclass(frozen=True)
class ToxicityModel:
    """A trained recurrent toxicity classifier."""

    words: Embedding
    grams: Embedding
    weights: Weights
    window: int
    stride: int

    def score(self, texts: pa.Array) -> pa.Array:
        """Return the probability that each text is toxic, or 0 for a text without words."""
        words = folded_words(texts)
        distinct_words, word_ids = words.distinct()
        windows, offsets = self.windows(word_ids, words.offsets)
        log_odds = self.window_logits(self.vectors(self.spell(distinct_words)), windows)
        return pa.array(
            sigmoid(
                reduce_segments(np.maximum, log_odds, offsets, -np.inf).astype(float)
            ).round(6)
        )

    def spell(self, words: Words) -> Spellings:
        """Look up each word's indices in the word and n-gram embedding tables."""
        ngrams, offsets = words.character_grams(NGRAM_BYTES)
        return Spellings(
            self.words.known.find(words.hashes()),
            self.grams.known.find(ngrams),
            offsets,
        )

    def vectors(self, encoded_words: Spellings) -> np.ndarray:
        """Return the input vector for each word, followed by a zero vector for padding."""
        embedding_dim = self.words.vectors.shape[1]
        vectors = np.zeros(
            (len(encoded_words.words) + 1, 2 * embedding_dim), np.float32
        )
        vectors[:-1, :embedding_dim] = self.words.vectors.take(
            encoded_words.words, axis=0
        )
        vectors[:-1, embedding_dim:] = _max_pool(self.grams.vectors, encoded_words)
        return vectors

    def windows(
        self, word_ids: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return sliding windows as columns of word IDs padded with -1, and the offsets of each text's windows."""
        sizes = np.diff(offsets)
        counts = (sizes > 0) + (
            np.maximum(sizes - self.window, 0) + self.stride - 1
        ) // self.stride
        starts = np.repeat(offsets[:-1], counts) + self.stride * concat_ranges(
            0, counts
        )
        positions = starts + np.arange(self.window)[:, None]
        in_bounds = positions < np.repeat(offsets[1:], counts)
        return np.where(
            in_bounds, word_ids.take(positions, mode="clip"), -1
        ), sizes_to_offsets(counts)

    def window_logits(self, vectors: np.ndarray, windows: np.ndarray) -> np.ndarray:
        """Compute the log-odds of each window."""
        log_odds = np.empty(windows.shape[1], np.float32)
        for start in range(0, len(log_odds), WINDOWS_PER_BLOCK):
            block = windows[:, start : start + WINDOWS_PER_BLOCK]
            log_odds[start : start + WINDOWS_PER_BLOCK] = logits(
                self.weights, vectors.take(block, axis=0).mT, block >= 0
            )
        return log_odds


@dataclass(frozen=True)
class ConstantModel:
    """Fallback model that predicts the toxic base rate, used when either label has no texts with words."""

    share: float

    def score(self, texts: pa.Array) -> pa.Array:
        """Return the same score for every text."""
        return pa.array(np.full(len(texts), self.share))


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, config: Training = Training()
) -> ToxicityModel | ConstantModel:
    """Train the network on ``docs`` joined on ``doc_id`` to ``labels``, whose ``toxic`` column is 0 or 1.

    Null labels and labels without a matching document are ignored. A document with conflicting labels counts as toxic.
    """
    require(
        0 < config.stride <= config.window,
        "The stride must be between 1 and the window's length.",
    )
    doc_labels = labels.groupBy("doc_id").agg(
        (F.max(col("toxic").cast("int")) > 0).alias("label")
    )
    matched_labels = doc_labels.join(docs.select("doc_id").distinct(), "doc_id")
    sample = draw_stratified_sample(
        docs,
        matched_labels,
        config.documents_per_label,
        config.sample_bytes,
        config.seed,
    )
    return fit_sample(sample, config)


def score_toxicity(docs: DataFrame, model: ToxicityModel | ConstantModel) -> DataFrame:
    """Add a ``toxicity`` column with the probability, from 0 to 1, that each row's full ``text`` is toxic.

    Null texts and texts without words score 0, unless the model is constant.
    Duplicate rows are preserved, an existing column of the same name is replaced, and empty input gives empty output.
    """
    return docs.withColumn("toxicity", apply_text_udf(model.score, "double"))


def fit_sample(sample: Sample, config: Training) -> ToxicityModel | ConstantModel:
    """Train the network on an in-memory sample whose label names are False and True."""
    vocabulary, word_ids, offsets = _build_vocabulary(sample.texts)
    pa.default_memory_pool().release_unused()
    indices_by_label = [
        np.flatnonzero((sample.labels == label) & (np.diff(offsets) > 0))
        for label in (0, 1)
    ]
    if not all(map(len, indices_by_label)):
        return ConstantModel(
            float(np.dot(sample.names, sample.totals) / max(sample.totals.sum(), 1))
        )

    rng = np.random.default_rng(config.seed)
    model = _initial_model(
        vocabulary, _label_counts(word_ids, offsets, sample.labels), config, rng
    )
    optimiser = Adam(model.weights)
    for step in range(config.steps):
        batch = np.concatenate(
            [
                rng.choice(indices, config.documents_per_step // 2)
                for indices in indices_by_label
            ]
        )
        sizes = np.diff(offsets)[batch]
        vocab_ids, batch_word_ids = np.unique(
            word_ids[concat_ranges(offsets[batch], sizes)], return_inverse=True
        )
        windows = model.windows(batch_word_ids, sizes_to_offsets(sizes))
        encoded_words = model.spell(folded_words(vocabulary.take(vocab_ids)))
        gradients = _train_step(
            model, encoded_words, *windows, sample.labels[batch], config
        )
        optimiser.step(gradients, config.rate * (1 - step / config.steps))
    # Batches were class-balanced, so correct the bias to restore the true class prior.
    model.weights["bias"] += np.log(sample.totals[1] / sample.totals[0])
    return model


def _max_pool(embeddings: np.ndarray, encoded_words: Spellings) -> np.ndarray:
    """Max-pool each word's n-gram vectors. Words with the same n-gram count are processed together."""
    sizes = np.diff(encoded_words.offsets)
    pooled = np.empty((len(sizes), embeddings.shape[1]), embeddings.dtype)
    for size in np.flatnonzero(np.bincount(sizes)):
        bucket = np.flatnonzero(sizes == size)
        pooled[bucket] = embeddings.take(
            encoded_words.grams[
                encoded_words.offsets[bucket] + np.arange(size)[:, None]
            ],
            axis=0,
        ).max(0)
    return pooled


def _build_vocabulary(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the vocabulary, the vocabulary index of every word, and the word offsets of each text."""
    strings = [pa.array([], pa.string())]
    sizes = [np.zeros(0, int)]
    for words in map(folded_words, batch_texts_by_bytes(texts, SAMPLE_SLICE_BYTES)):
        strings.append(words.strings())
        sizes.append(np.diff(words.offsets))
    encoded = pa.chunked_array(strings).dictionary_encode().combine_chunks()
    return (
        encoded.dictionary,
        encoded.indices.to_numpy(),
        sizes_to_offsets(np.concatenate(sizes)),
    )


def _label_counts(
    word_ids: np.ndarray, offsets: np.ndarray, labels: np.ndarray
) -> np.ndarray:
    """Return each word's document frequency per label. Trigrams are deduplicated, so copied text counts only once."""
    padded = np.pad(word_ids, 1).view(np.uint32)
    is_first_occurrence = np.zeros(len(word_ids), bool)
    for partition in range(SAMPLE_PARTS):
        positions = np.flatnonzero(word_ids % SAMPLE_PARTS == partition)
        trigram_hashes = (
            mix64(mix64(padded[positions].astype(np.uint64)) + padded[positions + 1])
            + padded[positions + 2]
        )
        is_first_occurrence[
            positions[np.unique(trigram_hashes, return_index=True)[1]]
        ] = True
    counts = np.zeros((word_ids.max() + 1, 2), np.int32)
    for text_slice, label in zip(map(slice, offsets, offsets[1:]), labels):
        counts[
            np.unique(word_ids[text_slice][is_first_occurrence[text_slice]]), label
        ] += 1
    return counts


def _ngram_counts(
    vocabulary: pa.Array, word_counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted n-gram hashes and, for each, the summed counts of the words that contain it."""
    hashes = np.zeros(0, np.uint64)
    ngram_counts = word_counts[:0]
    for batch in batch_texts_by_bytes(vocabulary, SAMPLE_SLICE_BYTES):
        ngrams, offsets = folded_words(batch).character_grams(NGRAM_BYTES)
        hashes, ngram_counts = sum_by_key(
            np.append(hashes, ngrams),
            np.vstack([ngram_counts, word_counts[segment_ids(offsets)]]),
        )
        word_counts = word_counts[len(batch) :]
    return hashes, ngram_counts


def _initial_model(
    vocabulary: pa.Array,
    word_counts: np.ndarray,
    config: Training,
    rng: np.random.Generator,
) -> ToxicityModel:
    """Initialise the network as a count-based classifier, so that a few dozen toxic examples are enough.

    The first dimension of each embedding is a lower confidence bound on the feature's toxic to non-toxic log frequency
    ratio, clipped at 0. One hidden unit per direction passes it to the attention and output layers.
    """

    def init_embedding(hashes: np.ndarray, counts: np.ndarray) -> Embedding:
        is_frequent = counts.sum(1) >= MIN_COUNT
        smoothed = counts[is_frequent] + 0.5
        totals = counts.sum(0) + 0.5
        log_ratio = np.log(smoothed[:, 1] / totals[1]) - np.log(
            smoothed[:, 0] / totals[0]
        )
        vectors = rng.normal(0, 0.02, (is_frequent.sum() + 1, config.embedding)).astype(
            np.float32
        )
        vectors[:-1, 0] = np.maximum(log_ratio - 2 * np.sqrt((1 / smoothed).sum(1)), 0)
        return Embedding(SortedHashIndex(hashes[is_frequent]), vectors)

    weights = init_weights(2 * config.embedding, config.hidden, rng)
    weights["input"][:, -config.hidden, :: config.embedding] = 0.5
    weights["attention"][:: config.hidden] = weights["output"][:: config.hidden] = 4
    weights["bias"] -= 2
    word_embedding = init_embedding(
        *sum_by_key(folded_words(vocabulary).hashes(), word_counts)
    )
    return ToxicityModel(
        word_embedding,
        init_embedding(*_ngram_counts(vocabulary, word_counts)),
        weights,
        config.window,
        config.stride,
    )


def _train_step(
    model: ToxicityModel,
    encoded_words: Spellings,
    windows: np.ndarray,
    offsets: np.ndarray,
    labels: np.ndarray,
    config: Training,
) -> Weights:
    """Update the embeddings on the log loss of each text's highest-scoring window, and return the network gradients."""
    vectors = model.vectors(encoded_words)
    top_windows = windows[
        :,
        np.lexsort((model.window_logits(vectors, windows), segment_ids(offsets)))[
            offsets[1:] - 1
        ],
    ]
    signs = np.float32(2 * labels - 1)
    noise = config.label_noise
    learning_rate = config.embedding_rate

    def loss_gradient(log_odds: np.ndarray) -> np.ndarray:
        label_prob = sigmoid(signs * log_odds)
        return (
            -signs
            * label_prob
            * (1 - label_prob)
            / (label_prob + noise / (1 - 2 * noise) + 1e-9)
            / len(signs)
        )

    _, gradients, input_grads = logits_and_gradients(
        model.weights, vectors[top_windows].mT, top_windows >= 0, loss_gradient
    )
    word_ids = top_windows[top_windows >= 0]
    word_grads, pooled_grads = np.split(input_grads.mT[top_windows >= 0], 2, axis=1)
    window_words = encoded_words.take(word_ids)
    ngram_to_word = segment_ids(window_words.offsets)
    is_maximum = (
        model.grams.vectors[window_words.grams]
        == np.split(vectors, 2, axis=1)[1][word_ids[ngram_to_word]]
    )
    np.subtract.at(model.words.vectors, window_words.words, learning_rate * word_grads)
    np.subtract.at(
        model.grams.vectors,
        window_words.grams,
        learning_rate * pooled_grads[ngram_to_word] * is_maximum,
    )
    return gradients

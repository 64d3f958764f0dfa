"""Test the recurrent network's gradients and toxicity scores on held-out documents. Toxic terms are made-up words."""

import numpy as np
import pyarrow as pa
import pytest

from panelkit.llm import queries, recurrent
from panelkit.llm.samples import draw_stratified_sample, assign_fold
from panelkit.llm.text import folded_words
from panelkit.llm.toxicity import Training, fit_toxicity, score_toxicity
from tests.llm.corpus import (
    BLANK_TEXTS,
    EDGE_CASE_TEXTS,
    documents,
    read_input_as_pandas,
    collect_sorted_by_doc_id,
    random_text,
)

FAST_TRAINING = Training(steps=40)


@pytest.fixture(scope="module")
def labelled(spark):
    labels = [int(n % 4 == 0) for n in range(200)]
    texts = [
        f"{random_text(n, 60)} {f'grobnik{random_text(-n, 1)}' * is_toxic} {random_text(n + 999, 30)}"
        for n, is_toxic in enumerate(labels)
    ]
    return documents(spark, texts, toxic=labels)


@pytest.fixture(scope="module")
def model(labelled):
    return fit_toxicity(labelled, labelled, FAST_TRAINING)


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(3)
    weights = {
        name: rng.normal(size=value.shape)
        for name, value in recurrent.init_weights(4, 3, rng).items()
    }
    inputs = rng.normal(size=(6, 4, 5))
    mask = np.arange(6)[:, None] <= np.arange(5)
    logit_gradients = rng.normal(size=5)
    _, weight_gradients, input_gradients = recurrent.logits_and_gradients(
        weights, inputs, mask, lambda _: logit_gradients
    )
    values = weights | {"inputs": inputs}
    for name, gradient in (weight_gradients | {"inputs": input_gradients}).items():
        delta = rng.normal(scale=1e-6, size=gradient.shape)
        perturbed = [values | {name: values[name] + sign * delta} for sign in (1, -1)]
        loss_plus, loss_minus = (
            logit_gradients @ recurrent.logits(params, params["inputs"], mask)
            for params in perturbed
        )
        assert (loss_plus - loss_minus) / 2 == pytest.approx(
            (gradient * delta).sum(), rel=1e-5
        )


def reference_score(model, text):
    """Score a text with a textbook bidirectional GRU forward pass, one word and one window at a time."""

    def sigmoid(x):
        return 1 / (1 + np.exp(-x))

    def embed_word(word):
        encoded = model.spell(folded_words(pa.array([word])))
        return np.concatenate(
            [
                model.words.vectors[encoded.words[0]],
                model.grams.vectors[encoded.grams].max(axis=0),
            ]
        )

    def run_gru(sequence, direction):
        input_weights, recurrent_weights, bias = (
            model.weights[name][direction]
            for name in ("input", "recurrent", "gate_bias")
        )
        state = np.zeros(recurrent_weights.shape[1])
        for embedding in sequence:
            input_proj = np.split(input_weights @ embedding + bias[:, 0], 3)
            hidden_proj = np.split(recurrent_weights @ state, 3)
            update_gate = sigmoid(input_proj[0] + hidden_proj[0])
            reset_gate = sigmoid(input_proj[1] + hidden_proj[1])
            yield (
                state := update_gate * state
                + (1 - update_gate)
                * np.tanh(input_proj[2] + reset_gate * hidden_proj[2])
            )

    embeddings = list(map(embed_word, text.split()))
    logits = []
    for start in range(
        0, max(len(embeddings) - model.window, 0) + model.stride, model.stride
    ):
        window = embeddings[start : start + model.window]
        padded = window + [0 * window[0]] * (model.window - len(window))
        hidden_states = np.hstack(
            [list(run_gru(padded, 0)), list(run_gru(padded[::-1], 1))[::-1]]
        )[: len(window)]
        pooled = np.average(
            hidden_states,
            axis=0,
            weights=np.exp(hidden_states @ model.weights["attention"]),
        )
        logits.append(pooled @ model.weights["output"] + model.weights["bias"][0])
    return sigmoid(max(logits))


def test_scores_match_reference_forward_pass(spark, model):
    texts = [
        random_text(word_count, word_count)
        for word_count in (1, 2, 36, 47, 48, 49, 84, 85, 500)
    ]
    texts += [f"{text} grobnik" for text in texts] + [
        f"grobnikus {text}" for text in texts
    ]
    scores = [
        row.toxicity
        for row in collect_sorted_by_doc_id(
            score_toxicity(documents(spark, texts), model)
        )
    ]
    np.testing.assert_allclose(
        scores, [reference_score(model, text) for text in texts], atol=1e-5
    )


def test_detects_unseen_toxic_variant_anywhere_in_long_text(model):
    words = random_text(5000, 3000).split()
    positions = [0, 35, 36, 47, 48, 1500, 2999, 3000]
    toxic_texts = [
        " ".join([*words[:position], "GROBNIKOVICH!", *words[position:]])
        for position in positions
    ]
    clean_score, *toxic_scores = model.score(
        pa.array([" ".join(words), *toxic_texts])
    ).to_pylist()
    assert clean_score < 0.5 < min(toxic_scores)


def test_handles_edge_case_rows(spark, model):
    doc_ids = [*range(len(EDGE_CASE_TEXTS)), None, None]
    rows = collect_sorted_by_doc_id(
        score_toxicity(
            documents(
                spark, [*EDGE_CASE_TEXTS, "x", "x"], doc_id=doc_ids, toxicity=doc_ids
            ),
            model,
        )
    )
    scores = [row.toxicity for row in rows]
    assert (
        scores[: len(BLANK_TEXTS)] == [0, 0, 0]
        and max(scores) < 0.5
        and scores[-1] == scores[-2] > 0
    )
    assert score_toxicity(documents(spark, []), model).collect() == []


def test_fit_ignores_row_order_duplicates_and_invalid_labels(spark, labelled, model):
    invalid_labels_df = documents(
        spark, [None] * 3, doc_id=[None, 1, 9999], toxic=[1, None, 1]
    )
    refit_model = fit_toxicity(
        labelled.union(labelled).repartition(7),
        labelled.union(labelled).union(invalid_labels_df),
        FAST_TRAINING,
    )
    for name, weights in model.weights.items():
        np.testing.assert_array_equal(refit_model.weights[name], weights)


@pytest.mark.parametrize(
    ("labels", "score"), [("false", 0), ("toxic = 0", 0), ("toxic = 1", 1)]
)
def test_score_is_constant_with_fewer_than_two_classes(labelled, labels, score):
    assert fit_toxicity(labelled, labelled.where(labels)).score(
        pa.array(["a", ""])
    ).to_pylist() == [score, score]


def test_stratified_sample_respects_size_limits(labelled):
    labels_df = labelled.selectExpr("doc_id", "toxic AS label")
    assert np.bincount(
        draw_stratified_sample(labelled, labels_df, 60, 10**9, seed=1).labels
    ).tolist() == [60, 50]
    assert (
        4000
        < sum(
            map(
                len,
                draw_stratified_sample(
                    labelled, labels_df, 60, 6000, seed=1
                ).texts.to_pylist(),
            )
        )
        <= 6000
    )


def test_query_ranks_held_out_documents_without_label_leakage(
    spark, sample_dir, tmp_path
):
    scores_pdf = queries.toxicity_scores(spark, sample_dir).toPandas()
    held_out_pdf = scores_pdf[scores_pdf.held_out].merge(
        read_input_as_pandas(sample_dir, "labels")
    )
    toxic_scores, clean_scores = (
        held_out_pdf.score[held_out_pdf.toxic == label].to_numpy() for label in (1, 0)
    )
    assert (toxic_scores[:, None] > clean_scores).mean() > 0.95 and (
        held_out_pdf.predicted == held_out_pdf.toxic
    ).mean() > 0.95

    read_input_as_pandas(sample_dir).to_parquet(tmp_path / "documents.parquet")
    labels_df = queries.read_corpus_table(spark, sample_dir, "labels").withColumn(
        "fold", assign_fold()
    )
    labels_df.selectExpr(
        "doc_id", "if(fold = 0, 1 - toxic, toxic) AS toxic"
    ).write.parquet(f"{tmp_path}/labels.parquet")
    assert queries.toxicity_scores(spark, str(tmp_path)).toPandas().equals(scores_pdf)

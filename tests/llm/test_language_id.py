"""Tests for forward-backward inference and for language identification on synthetic and held-out documents."""

from dataclasses import replace
from itertools import product

import numpy as np
import pytest

from panelkit.llm import chain, queries
from panelkit.llm.language_id import (
    TrainingConfig,
    fit_language_model,
    identify_languages,
)
from tests.llm.corpus import (
    BLANK_TEXTS,
    EDGE_CASE_TEXTS,
    documents,
    read_input_as_pandas,
    collect_sorted_by_doc_id,
    random_text,
)

ALPHABETS = {"north": "abcdeéf", "south": "стуфхцч"}


def make_language_text(language, seed, num_words):
    """Generate text in a synthetic language. The word "zz" appears in both languages."""
    return f"{random_text(seed, num_words, ALPHABETS[language])} zz {random_text(seed + 500, num_words, ALPHABETS[language])}"


@pytest.fixture(scope="module")
def model(spark):
    languages = [*ALPHABETS] * 30
    texts = [
        make_language_text(language, seed, 20)
        for seed, language in enumerate(languages)
    ]
    docs = documents(
        spark, [*texts, None, "unlabelled"], lang=[*languages, "north", None]
    )
    return fit_language_model(docs, TrainingConfig(steps=30))


@pytest.mark.parametrize("lane_length", [1, 3, 96])
def test_forward_backward_matches_brute_force_enumeration(monkeypatch, lane_length):
    monkeypatch.setattr(chain, "LANE_LENGTH", lane_length)
    rng = np.random.default_rng(4)
    scores = rng.normal(size=(3, 13))
    transitions = 2 * rng.normal(size=(3, 3))
    offsets = np.array([0, 7, 7, 8, 13])
    marginals = np.zeros((3, 13))
    transition_counts = np.zeros((3, 3))
    for positions in filter(len, map(np.arange, offsets, offsets[1:])):
        paths = np.array(list(product(range(3), repeat=len(positions))))
        weights = np.exp(
            scores[paths, positions].sum(1)
            + transitions[paths[:, :-1], paths[:, 1:]].sum(1)
        )[:, None]
        np.add.at(marginals, (paths, positions), weights / weights.sum())
        np.add.at(
            transition_counts, (paths[:, :-1], paths[:, 1:]), weights / weights.sum()
        )
    for actual, expected in zip(
        chain.forward_backward(scores, offsets, transitions),
        (marginals, transition_counts),
    ):
        np.testing.assert_allclose(actual, expected, atol=1e-5)


def test_segments_mixed_language_text_and_labels_shared_word_by_context(spark, model):
    sizes = [("south", 3), ("north", 9), ("south", 2)]
    segments = [
        (language, make_language_text(language, 900 + size, size))
        for language, size in sizes
    ]
    text = " — ".join(segment for _, segment in segments)
    (row,) = (
        identify_languages(documents(spark, ["été", text]), model)
        .where("doc_id = 1")
        .collect()
    )
    assert [(run.lang, text[run.start : run.end]) for run in row.lang_runs] == segments
    assert (row.lang_pred, row.lang_score) == (
        "north",
        pytest.approx(19 / 31, abs=0.02),
    )
    assert (
        model.transitions.diagonal().min()
        > np.fliplr(model.transitions).diagonal().max()
    )


def test_language_ties_are_broken_alphabetically(spark, model):
    uniform_model = replace(
        model, weights=0 * model.weights, transitions=0 * model.transitions
    )
    row = identify_languages(
        documents(spark, [make_language_text("south", 1, 5)]), uniform_model
    ).first()
    assert (row.lang_pred, row.lang_score, [run.lang for run in row.lang_runs]) == (
        "north",
        0.5,
        ["north"],
    )


def test_handles_edge_case_rows(spark, model):
    non_alpha_texts = [*BLANK_TEXTS, "12 + 3 😀", "\u0301"]
    texts = [*non_alpha_texts, *EDGE_CASE_TEXTS[len(BLANK_TEXTS) :], "фу", "фу"]
    ids = [*range(len(texts) - 2), None, None]
    rows = collect_sorted_by_doc_id(
        identify_languages(documents(spark, texts, doc_id=ids, lang_pred=ids), model)
    )
    assert {
        (row.lang_pred, row.lang_score) for row in rows[: len(non_alpha_texts)]
    } == {("und", 0)}
    assert all(
        row.lang_pred in ALPHABETS and 0.5 <= row.lang_score <= 1
        for row in rows[len(non_alpha_texts) :]
    )
    assert identify_languages(documents(spark, []), model).collect() == []


def test_predicts_undetermined_without_training_labels(spark):
    docs = documents(spark, ["some words"]).selectExpr("*", "string(NULL) AS lang")
    assert identify_languages(docs, fit_language_model(docs)).first().lang_pred == "und"


def test_query_is_accurate_on_held_out_documents_without_label_leakage(
    spark, sample_dir, tmp_path
):
    predictions = queries.document_languages(spark, sample_dir).toPandas()
    rows = predictions.merge(read_input_as_pandas(sample_dir), validate="1:1")
    assert (
        0.1 < rows.held_out.mean() < 0.3
        and (rows.lang == rows.lang_pred)[rows.held_out].mean() > 0.98
    )

    relabelled = rows[["doc_id", "text"]].assign(
        lang=rows.lang.mask(rows.held_out, "other"), source="elsewhere"
    )
    relabelled.to_parquet(tmp_path / "documents.parquet")
    assert (
        queries.document_languages(spark, str(tmp_path)).toPandas().equals(predictions)
    )

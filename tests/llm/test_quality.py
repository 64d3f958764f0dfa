"""Tests for perplexity bounds, and for the n-gram model and text counts against Python reference implementations."""

import math
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from panelkit.llm import kneser_ney, quality, queries
from panelkit.llm.quality import QualityRules, evaluate_quality, measure, text_counts
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    read_input_as_pandas,
    collect_sorted_by_doc_id,
    random_concatenations,
    random_text,
)


def plain_counts(text):
    words = re.findall(r"[^ \t-\r]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^ \t-\r]", line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    num_symbols = len(re.findall("[#*$%&|<>]", text))
    return (
        len(words),
        len("".join(words)),
        num_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def extract_ngrams(text, order):
    padded = b"\xff" * (order - 1) + text.encode() + b"\xfe"
    return [padded[start : start + order] for start in range(len(padded) - order + 1)]


def reference_kneser_ney(counts):
    """Build a modified Kneser-Ney probability function from n-gram counts of a single order."""
    n = Counter(counts.values())
    discounts = [0, 0.5, 1, 1.5]
    if all(n[k] for k in (1, 2, 3, 4)):
        estimated = [
            k - (k + 1) * n[1] / (n[1] + 2 * n[2]) * n[k + 1] / n[k] for k in (1, 2, 3)
        ]
        discounts = [0, *estimated] if min(estimated) > 0 else discounts
    lower_order_prob = (
        reference_kneser_ney(Counter(ngram[1:] for ngram in counts))
        if len(min(counts)) > 1
        else lambda _: 1 / 256
    )
    counts_by_context = defaultdict(list)
    for ngram, count in counts.items():
        counts_by_context[ngram[:-1]].append(count)

    def probability(ngram):
        if not (context_counts := counts_by_context[ngram[:-1]]):
            return lower_order_prob(ngram[1:])
        discounted_mass = sum(discounts[min(count, 3)] for count in context_counts)
        return (
            counts[ngram]
            - discounts[min(counts[ngram], 3)]
            + discounted_mass * lower_order_prob(ngram[1:])
        ) / sum(context_counts)

    return probability


@pytest.mark.parametrize(
    ("order", "broadcast_grams"), [(1, 10**6), (5, 10**6), (5, 2000), (7, 0)]
)
def test_perplexities_match_reference_kneser_ney(
    spark, tiny_dir, order, broadcast_grams
):
    texts = read_input_as_pandas(tiny_dir).text.tolist()
    counts_df = kneser_ney.count_ngrams(documents(spark, texts[:12]), order)
    model = kneser_ney.estimate_model(counts_df, order)
    probability = reference_kneser_ney(
        Counter(ngram for text in texts[:12] for ngram in extract_ngrams(text, order))
    )
    eval_texts = [*texts[10:14], "", "漢字 never seen"]
    rules = QualityRules(order=order, broadcast_grams=broadcast_grams, max_tiers=3)
    rows = collect_sorted_by_doc_id(
        measure(documents(spark, eval_texts, lang=eval_texts), rules, model)
    )
    expected = [
        math.exp(
            -np.log(
                [probability(ngram) for ngram in extract_ngrams(text, order)]
            ).mean()
        )
        for text in eval_texts
    ]
    assert [row.perplexity for row in rows] == pytest.approx(expected, rel=1e-5)
    (tier,) = kneser_ney.frequency_tiers(
        kneser_ney.interpolate(counts_df, model, order), broadcast_grams, 0, most=1
    )
    assert len(kneser_ney.hash_arrays(tier)[0]) <= broadcast_grams

    context = int.from_bytes(extract_ngrams(texts[0], order)[20][:-1], "little")
    continuations_df = spark.range(256).selectExpr(
        f"{context} + shiftleft(id, {8 * order - 8}) AS gram"
    )
    log_probs_df = kneser_ney.interpolate(continuations_df, model, order)
    assert log_probs_df.selectExpr("sum(exp(log_probability))").first()[
        0
    ] == pytest.approx(1, abs=1e-5)


def test_frequency_tiers_are_added_until_target_coverage_is_reached(spark):
    counts_df = spark.range(1, 20_001).selectExpr(
        "id AS gram", "1 + 1000000 DIV id AS count"
    )
    tiers = [
        dict(tier.select("gram", "count").collect())
        for tier in kneser_ney.frequency_tiers(counts_df, 3_000, 0.1, 9)
    ]
    coverage = [
        sum(tier.values()) / sum(1 + 10**6 // ngram for ngram in range(1, 20_001))
        for tier in tiers
    ]
    assert sum(coverage[:-1]) < 0.9 <= sum(coverage) and coverage == sorted(
        coverage, reverse=True
    )
    assert max(map(len, tiers)) <= 3_000 and len(set().union(*tiers)) == sum(
        map(len, tiers)
    )


def test_perplexity_bounds_are_inclusive(spark, monkeypatch):
    def evaluate_perplexities(*perplexities):
        rows = [
            (doc_id, "en", 60, 0, value)
            for doc_id, value in enumerate([*perplexities, *[3.0] * 30, *[4.0] * 30])
        ]
        metrics_df = spark.createDataFrame(
            rows, ["doc_id", "lang", "n_words", "n_repeat_words", "perplexity"]
        )
        monkeypatch.setattr(quality, "measure", lambda *_: metrics_df)
        return collect_sorted_by_doc_id(evaluate_quality(metrics_df))[
            : len(perplexities)
        ]

    (row,) = evaluate_perplexities(3.5)
    low, high = row.min_perplexity, row.max_perplexity
    assert [
        row.kept for row in evaluate_perplexities(low - 1e-12, low, high, high + 1e-12)
    ] == [False, True, True, False]


def test_text_counts_match_python_reference():
    texts = random_concatenations(
        ["a ", "a ", "b\n", "b\n", "\n", " ", "\r", "é😀", "\u00a0", "#", "<|"],
        5000,
        most=25,
    )
    assert list(zip(*text_counts(pa.array(texts)).values())) == list(
        map(plain_counts, texts)
    )


def test_perplexity_bounds_are_computed_per_language(spark):
    narrow_texts = [random_text(n, 200, "abcd") for n in range(40)]
    wide_texts = [random_text(n, 200, "klmnopq") for n in range(40)]
    garbled = random_text(99, 200, "klmnopq")
    templated = " ".join("z" * size for size in range(30, 90))
    texts = [*narrow_texts, *wide_texts, garbled, templated, garbled, garbled]
    languages = [*["narrow"] * 40, *["wide"] * 40, "narrow", "wide", "wide", None]
    rules = QualityRules(order=3, lower_reach=3, upper_reach=3)
    rows = collect_sorted_by_doc_id(
        evaluate_quality(documents(spark, texts, lang=languages), rules)
    )
    assert [row.kept for row in rows] == [*[True] * 80, False, False, True, True]
    assert (
        rows[80].perplexity > rows[80].max_perplexity
        and rows[81].perplexity < rows[81].min_perplexity
    )


def test_handles_edge_case_rows(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        random_text(1, 49),
        random_text(1, 50),
        random_text(1, 50),
    ]
    ids = [*range(len(texts) - 2), None, None]
    docs = documents(
        spark, texts, doc_id=ids, lang=["en"] * len(texts), kept=ids, perplexity=ids
    )
    rows = collect_sorted_by_doc_id(evaluate_quality(docs))
    assert [row[2:7] for row in rows] == [plain_counts(text or "") for text in texts]
    assert [(row.base_failed, row.kept) for row in rows] == [(True, False)] * (
        len(texts) - 2
    ) + [(False, True)] * 2
    assert evaluate_quality(docs.limit(0)).collect() == []


def test_query_keeps_good_documents_and_rejects_more_bad_ones_than_base_rules(
    spark, sample_dir
):
    rows = (
        queries.quality_verdicts(spark, sample_dir)
        .toPandas()
        .merge(read_input_as_pandas(sample_dir), validate="1:1")
    )
    assert list(rows.iloc[:, 1:6].itertuples(index=False)) == list(
        map(plain_counts, rows.text)
    )
    retention_rates = (
        rows[~rows.base_failed]
        .merge(read_input_as_pandas(sample_dir, "labels"))
        .groupby("quality")
        .kept.mean()
    )
    assert retention_rates[1] > 0.97 and retention_rates[0] < 0.7

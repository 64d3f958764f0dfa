"""Tests for PII detection: base rules, checked against Python regexes, and pattern bootstrapping.

All addresses, numbers and identifiers in this module are synthetic test data.
"""

import hashlib
import re
from collections import Counter, defaultdict

import pytest

from panelkit.llm import queries
from panelkit.llm.personal_data import BootstrapConfig, find_personal_data
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    read_input_as_pandas,
    collect_sorted_by_doc_id,
    random_concatenations,
    listed,
    random_text,
)


def extract_digits(value):
    return [int(digit) for digit in re.findall("[0-9]", value)]


def is_card(value):
    luhn_terms = [
        sum(divmod(digit * (1 + pos % 2), 10))
        for pos, digit in enumerate(reversed(extract_digits(value)))
    ]
    return 12 <= len(luhn_terms) <= 19 and sum(luhn_terms) % 10 == 0


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 9 <= len(extract_digits(value)) <= 15,
    ),
}


def base_spans(text):
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def reference_bootstrap(texts):
    """Return trusted patterns and known identifiers, assuming at most one space-delimited identifier per text."""
    cooccurrences, phrase_counts, mention_counts = (
        defaultdict(Counter),
        Counter(),
        Counter(),
    )
    for text in map(str.lower, texts):
        words = re.findall("[a-z]+", text)
        phrase_counts.update([*words, *map(" ".join, zip(words, words[1:]))])
        if match := re.search(r"\S*[0-9@_]\S*", text):
            mention_counts[match[0]] += 1
            left_context, right_context = (
                re.findall("[a-z]+", side) for side in text.split(match[0])
            )
            for size in (1, 2):
                cooccurrences[" ".join([*left_context[-size:], "_"])][match[0]] += 1
                cooccurrences[" ".join(["_", *right_context[:size]])][match[0]] += 1
    cooccurrences = {
        pattern: counts
        for pattern, counts in cooccurrences.items()
        if 5 * counts.total() >= phrase_counts[pattern.strip("_ ")]
    }
    seeds = {identifier: 1 for identifier in mention_counts if base_spans(identifier)}
    known_identifiers, trusted_patterns, prev_patterns = seeds, {}, None
    while trusted_patterns != prev_patterns:
        supported = {
            pattern: counts
            for pattern, counts in cooccurrences.items()
            if len(counts.keys() & known_identifiers) >= 3
        }
        means = {
            pattern: sum(known_identifiers.get(identifier, 0) for identifier in counts)
            / (len(counts) + 1)
            for pattern, counts in supported.items()
        }
        prev_patterns = trusted_patterns
        trusted_patterns = {
            pattern: round(mean, 2) for pattern, mean in means.items() if mean >= 0.495
        }
        error_probs = defaultdict(lambda: 1)
        for pattern, confidence in trusted_patterns.items():
            for identifier in (
                identifier
                for identifier, count in cooccurrences[pattern].items()
                if 5 * count >= mention_counts[identifier]
            ):
                error_probs[identifier] *= 1 - confidence
        known_identifiers = {
            identifier: 0.95 * (1 - error_prob)
            for identifier, error_prob in error_probs.items()
        } | seeds
    return trusted_patterns, known_identifiers


def extract_contextual_identifiers(result, texts):
    rows = collect_sorted_by_doc_id(result.documents)
    return {
        text[s.start : s.end]
        for row, text in zip(rows, texts)
        for s in row.spans
        if s.kind == "contextual"
    }


def test_base_spans_match_reference_regexes(spark):
    fragments = [
        "a",
        "@",
        "b.c",
        "x@y.z",
        "_",
        "1.2",
        ".",
        ".255",
        ".256",
        "0",
        "0000",
        "4242",
        "+1",
        *" -()😀",
    ]
    texts = random_concatenations(fragments, 8000, most=20)
    expected = list(map(base_spans, texts))
    rows = collect_sorted_by_doc_id(
        find_personal_data(
            documents(spark, texts), settings=BootstrapConfig(rounds=1)
        ).documents
    )
    assert [list(map(tuple, row.base_spans)) for row in rows] == expected
    assert {kind for spans in expected for kind, _, _ in spans} == set(REFERENCE_RULES)


def test_handles_edge_case_rows_and_long_repetitive_text(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "1 " * 100_000,
        "7" * 200_000 + "@",
        "a@b" + ".c" * 50_000,
        "1.2.3.4, " * 20_000,
    ]
    ids = [*range(len(texts)), None, None]
    docs = documents(spark, [*texts, "x@y.z", "x@y.z"], doc_id=ids, row=ids, spans=ids)
    span_counts = [
        len(row.spans)
        for row in collect_sorted_by_doc_id(find_personal_data(docs).documents)
    ]
    assert span_counts == [*[0] * len(EDGE_CASE_TEXTS), 0, 0, 1, 20_000, 1, 1]
    assert find_personal_data(documents(spark, [])).documents.collect() == []


@pytest.fixture(scope="module")
def letters():
    """Return texts that need more than one bootstrapping round.

    Seed emails yield the "reach me" pattern, which matches the handles. The "account" pattern can only be
    learned from those handles, and it matches one more identifier.
    """
    mentions = [
        *(f"reach me: person{n}@example.com" for n in range(12)),
        *(
            f"{context} handle_{n}"
            for n in range(7)
            for context in ("Reach me", "account")
        ),
        "account ZX-4471-09",
        "said handle_0",
        *(f"the person{n}@example.com" for n in range(12)),
        "the GPL-3.0",
        *(f"version 10.{n}.1" for n in range(9)),
        "the end " * 80,
    ]
    return [
        f"{random_text(n, 5)} {mention} {random_text(-n - 99, 5)}"
        for n, mention in enumerate(mentions)
    ]


@pytest.mark.parametrize(("rounds", "further"), [(1, set()), (None, {"ZX-4471-09"})])
def test_each_bootstrap_round_expands_one_hop_from_seeds(
    spark, letters, rounds, further, caplog
):
    result = find_personal_data(
        documents(spark, letters), settings=BootstrapConfig(rounds=rounds)
    )
    assert (
        extract_contextual_identifiers(result, letters)
        == {f"handle_{n}" for n in range(7)} | further
    )
    patterns = {row.pattern: row.confidence for row in result.patterns.collect()}
    assert set(patterns) == {"me _", "reach me _", *(["account _"] if further else [])}
    assert rounds is None or patterns["me _"] == pytest.approx(12 / 20)
    assert ("still rising" in caplog.text) == (rounds is not None)
    if rounds is None:
        expected_patterns, expected_identifiers = reference_bootstrap(letters)
        assert patterns == expected_patterns and dict(
            result.identifiers.collect()
        ) == pytest.approx(expected_identifiers)


def test_short_and_common_strings_match_only_next_to_trusted_pattern(spark):
    context = "contact" * 9
    texts = [f"{context} person{n}@example.com" for n in range(12)]
    texts += [
        f"{context} 10000 people",
        f"{context} ab12",
        f"{context} covid-19",
        f"{context} 555-0100-42",
    ]
    texts += [
        "we sold 10000 units of ab12",
        "covid-19 and " * 9,
        "or 555-0100-42",
        f"x{context[1:]} zz-99-zz",
    ]
    rows = collect_sorted_by_doc_id(
        find_personal_data(documents(spark, texts)).documents
    )[12:]
    actual = [
        [text[span.start : span.end] for span in row.spans]
        for row, text in zip(rows, texts[12:])
    ]
    assert actual == [
        ["10000"],
        ["ab12"],
        ["covid-19"],
        ["555-0100-42"],
        [],
        [],
        ["555-0100-42"],
        [],
    ]


def test_custom_seeds_bootstrap_new_patterns(spark):
    texts = [f"{random_text(n, 3)} badge B-100{n}" for n in range(4)]
    seeds_df = spark.createDataFrame(
        [("B-1000",), ("b-1001",), ("B-1002",), (None,)], "identifier STRING"
    )
    assert "B-1003" in extract_contextual_identifiers(
        find_personal_data(
            documents(spark, texts), seeds_df, BootstrapConfig(rounds=1)
        ),
        texts,
    )


def test_query_reports_every_document(spark, sample_dir):
    expected = list(
        map(base_spans, read_input_as_pandas(sample_dir).sort_values("doc_id").text)
    )
    rows = collect_sorted_by_doc_id(queries.personal_data_spans(spark, sample_dir))
    assert [row.base_sha256 for row in rows] == [
        hashlib.sha256(listed(spans).encode()).hexdigest() for spans in expected
    ]
    assert [sum(row[1:5]) for row in rows] == list(map(len, expected))
    assert [bool(row.spans) for row in rows] == list(map(bool, expected))

"""Tests for benchmark decontamination, using exact edit distance as the reference."""

import random
import re
from unittest import mock

import numpy as np
import pytest

from panelkit.llm import decontamination, edit_index, queries
from panelkit.llm.arrays import mix64, sizes_to_offsets
from panelkit.llm.decontamination import find_leaks
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    read_input_as_pandas,
    collect_sorted_by_doc_id,
    random_text,
)
from tests.support import get_physical_plan


def plain_distance(passage, text):
    costs = [0] * (len(text) + 1)
    for row, word in enumerate(passage, start=1):
        prev_costs, costs = costs, [row]
        for column, text_word in enumerate(text):
            costs.append(
                min(
                    prev_costs[column] + (word != text_word),
                    prev_costs[column + 1] + 1,
                    costs[-1] + 1,
                )
            )
    return min(costs)


def make_benchmark_df(spark, items):
    return spark.createDataFrame(items, "item_id BIGINT, text STRING")


def flatten_sequences(sequences):
    return mix64(np.uint64(np.concatenate(sequences))), sizes_to_offsets(
        list(map(len, sequences))
    )


def build_passage_index(passages):
    words, offsets = flatten_sequences(passages)
    return edit_index.PassageIndex(
        words, offsets, np.diff(offsets) // 5, recall=0.99, seed=1
    )


def extract_tuple_lists(rows, column="leaks"):
    return [list(map(tuple, row[column])) for row in rows]


def test_bit_parallel_distance_matches_dynamic_programming():
    rng = random.Random(2)
    for _ in range(500):
        passage, text = (
            rng.choices(range(4), k=rng.randrange(min_length, 90))
            for min_length in (1, 0)
        )
        assert edit_index.substring_distance(passage, text) == plain_distance(
            passage, text
        )


def test_search_returns_exact_distances_and_meets_target_recall():
    rng = random.Random(8)

    def sample_words(count):
        return [int(rng.paretovariate(0.3)) % 10**6 + 1 for _ in range(count)]

    passages = [sample_words(size) for size in (5, 12, 14, 15, 30, 36, 60)]
    texts = []
    for passage in passages * 60:
        edited = list(passage)
        for _ in range(
            rng.choice([0, len(passage) // 5, len(passage) // 5, len(passage) // 3])
        ):
            pos, (removed, added) = rng.randrange(len(edited)), rng.choice(
                [(1, 0), (0, 1), (1, 1)]
            )
            edited[pos : pos + removed] = sample_words(added)
        texts.append(
            sample_words(rng.randrange(3) * 7)
            + edited
            + sample_words(rng.randrange(3) * 7)
        )
    distances = (
        (t, p, plain_distance(passage, text))
        for t, text in enumerate(texts)
        for p, passage in enumerate(passages)
    )
    expected = {
        (t, p): distance
        for t, p, distance in distances
        if distance <= len(passages[p]) // 5
    }

    actual = {
        (t, p): distance
        for t, p, distance in build_passage_index(passages)
        .search(*flatten_sequences(texts))
        .T.tolist()
    }
    assert (
        actual.items() <= expected.items() and len(actual) >= 0.99 * len(expected) > 300
    )
    assert all(pair in actual for pair, distance in expected.items() if distance == 0)


def test_same_relative_edit_threshold_applies_to_all_item_lengths(spark):
    rng = random.Random(5)
    items = [
        random_text(size, size).split() for size in (9, 25, 99, 100, 101, 160, 201, 330)
    ]
    texts = []
    for item_id, item in list(enumerate(items)) * 24:
        edited, max_edits = list(item), len(item) // 5
        for _ in range(
            rng.choice([0, max_edits, max_edits, max_edits + 3, 2 * max_edits])
        ):
            pos, (removed, added) = rng.randrange(len(edited)), rng.choice(
                [(1, 0), (0, 1), (1, 1)]
            )
            edited[pos : pos + removed] = ["other"] * added
        prefix_len = len(edited) - (
            rng.choice([0, max_edits, max_edits + 1, len(item) // 2])
            if edited == item
            else 0
        )
        texts.append(
            (
                item_id,
                ["before"] * rng.randrange(9)
                + edited[:prefix_len]
                + ["after"] * rng.randrange(9),
            )
        )
    distances = (
        (doc_id, item_id, plain_distance(items[item_id], text))
        for doc_id, (item_id, text) in enumerate(texts)
    )
    expected = {
        (doc_id, item_id, distance)
        for doc_id, item_id, distance in distances
        if distance <= len(items[item_id]) // 5
    }

    docs = documents(spark, [" ".join(text) for _, text in texts])
    rows = find_leaks(
        docs, make_benchmark_df(spark, list(enumerate(map(" ".join, items))))
    ).collect()
    actual = {
        (row.doc_id, leak.item_id, leak.distance) for row in rows for leak in row.leaks
    }
    assert (
        actual <= expected
        and len(texts) - 40 > len(actual) >= 0.99 * len(expected) > 90
    )
    assert not any(row.partial_leaks for row in rows)


@pytest.mark.parametrize("part_bytes", [decontamination.PART_BYTES, 1_500])
def test_finds_items_despite_case_punctuation_edits_and_truncation(
    spark, monkeypatch, part_bytes
):
    monkeypatch.setattr(decontamination, "PART_BYTES", part_bytes)
    monkeypatch.setattr(
        decontamination,
        "materialize",
        materialize_spy := mock.Mock(wraps=decontamination.materialize),
    )
    words = random_text(1, 20).split()
    lines = [
        random_text(2, 9),
        random_text(3, 30),
        random_text(4, 4),
        random_text(6, 9),
    ]
    items = [
        (1, " ".join(words)),
        (1, " ".join(words)),
        (2, "\n".join(lines)),
        (3, None),
        (4, "?!"),
        (None, "solo"),
    ]
    cases = {
        f"{random_text(5, 30_000)} {', '.join(words).upper()}": ([(1, 20, 0)], []),
        " ".join([*words[:5], "other", *words[6:12], *words[13:], *lines]): (
            [(1, 20, 2), (2, 52, 0)],
            [],
        ),
        f"{lines[0]}\n{lines[2]}": ([], [(2, 9)]),
        f"{lines[3]} {lines[0]} {lines[0]}": ([], [(2, 18)]),
        " ".join(words[:10]): ([], []),
        " ".join(words[10:]): ([], []),
        lines[2]: ([], []),
        "a Solo act": ([(None, 1, 0)], []),
    }
    result_df = find_leaks(
        documents(spark, list(cases)).coalesce(1), make_benchmark_df(spark, items)
    )
    rows = collect_sorted_by_doc_id(result_df)
    assert list(
        zip(extract_tuple_lists(rows), extract_tuple_lists(rows, "partial_leaks"))
    ) == list(cases.values())
    assert result_df.columns == ["doc_id", "text", "leaks", "partial_leaks"]
    assert all(
        "item_id" in df.columns
        for (df,), _ in materialize_spy.call_args_list
        if "text" in df.columns
    )


def test_line_shared_across_items_is_not_flagged(spark):
    instruction = "Choose the best answer to the following question"
    items = [
        (
            item_id,
            f"{instruction}\n{random_text(item_id, 12)}\n{random_text(1_000 + item_id, 7)}",
        )
        for item_id in range(1, 501)
    ]
    docs = documents(
        spark, [instruction, f"{instruction}: {random_text(7, 12)}", items[8][1]]
    )
    rows = collect_sorted_by_doc_id(find_leaks(docs, make_benchmark_df(spark, items)))
    assert (extract_tuple_lists(rows), extract_tuple_lists(rows, "partial_leaks")) == (
        [[], [], [(9, 27, 0)]],
        [[], [(7, 12)], []],
    )


@pytest.mark.parametrize(("shared", "own"), [(30, 9), (150, 60)])
def test_shared_template_does_not_make_every_item_a_candidate(shared, own):
    template = list(range(shared))
    passages = [
        template + list(range(1_000 + i * own, 1_000 + (i + 1) * own))
        for i in range(2_000)
    ]
    index = build_passage_index(passages)
    texts = flatten_sequences([template * 3, passages[77][:-4], passages[5][:-4] * 2])
    assert index.search(*texts).T.tolist() == [[1, 77, 4], [2, 5, 4]]
    assert (
        len(
            {
                int(passage_id)
                for *_, passage_ids in index._candidates(*texts)
                for passage_id in passage_ids
            }
        )
        < 200
    )


def test_banded_distance_is_exact_when_band_covers_all_alignments():
    rng = np.random.default_rng(4)
    for passage_len, text_len in [(1, 0), (7, 3), (20, 30), (70, 80)]:
        passages = rng.integers(0, 3, (passage_len, 30))
        texts = rng.integers(0, 3, (text_len, 30))
        padded = np.pad(texts, ((passage_len, passage_len), (0, 0)), constant_values=-1)
        expected = list(map(plain_distance, passages.T.tolist(), texts.T.tolist()))
        assert edit_index.banded_distances(passages, padded).tolist() == expected


@pytest.mark.parametrize("cached_cells", [edit_index.CACHED_CELLS, 2_000])
@pytest.mark.parametrize(
    ("before", "own", "behind"), [(30, 12, 0), (0, 12, 30), (9, 5, 8), (0, 34, 110)]
)
def test_distinguishes_templated_items_that_differ_only_in_common_words(
    monkeypatch, cached_cells, before, own, behind
):
    rng = random.Random(own + before)
    distance_fn = edit_index.substring_distance

    def sample_common_words(count):
        return rng.choices(
            range(1, 201), [1 / (rank + 3) for rank in range(200)], k=count
        )

    prefix = sample_common_words(before)
    suffix = sample_common_words(behind)
    passages = [
        prefix + sample_common_words(own + rng.randrange(3)) + suffix for _ in range(60)
    ]
    texts = []
    for passage in passages:
        edited = (
            list(passage)
            if rng.random() < 0.8
            else prefix + sample_common_words(own) + suffix
        )
        for _ in range(rng.choice([0, len(passage) // 5, len(passage) // 4])):
            pos, (removed, added) = rng.randrange(len(edited)), rng.choice(
                [(1, 0), (0, 1), (1, 1)]
            )
            edited[pos : pos + removed] = sample_common_words(added)
        texts.append(
            sample_common_words(rng.randrange(2) * 9)
            + edited
            + sample_common_words(rng.randrange(2) * 9)
        )
    distances = (
        (t, p, distance_fn(passage, text))
        for t, text in enumerate(texts)
        for p, passage in enumerate(passages)
    )
    expected = [
        [t, p, edits] for t, p, edits in distances if edits <= len(passages[p]) // 5
    ]

    monkeypatch.setattr(edit_index, "CACHED_CELLS", cached_cells)
    monkeypatch.setattr(edit_index, "CROWDED_BUCKET", 0)
    monkeypatch.setattr(
        edit_index, "substring_distance", distance_spy := mock.Mock(wraps=distance_fn)
    )
    assert (
        build_passage_index(passages).search(*flatten_sequences(texts)).T.tolist()
        == expected
        and len(expected) > 25
    )
    assert len({str(call) for call in distance_spy.call_args_list}) < 4 * len(expected)


def test_very_long_item_is_matched_over_its_full_length(spark):
    words = random_text(1, 20_000).split()
    edited = " ".join(
        "other" if pos % 6 == 3 else word for pos, word in enumerate(words)
    )
    docs = documents(
        spark,
        [
            edited,
            " ".join(words[7_000:7_100]),
            " ".join(words[:15_999]),
            random_text(2, 500),
        ],
    )
    assert extract_tuple_lists(
        collect_sorted_by_doc_id(
            find_leaks(docs, make_benchmark_df(spark, [(9, " ".join(words))]))
        )
    ) == [
        [(9, 20_000, 3_333)],
        *[[]] * 3,
    ]


def test_handles_edge_case_rows(spark):
    item = random_text(1, 15)
    ids = [*range(len(EDGE_CASE_TEXTS)), None, None]
    docs = documents(
        spark,
        [*EDGE_CASE_TEXTS, item, item],
        doc_id=ids,
        leaks=ids,
        partial_leaks=ids,
        lines=ids,
        one=ids,
    )
    benchmark_df = make_benchmark_df(spark, [(1, item)])
    assert [
        len(row.leaks)
        for row in collect_sorted_by_doc_id(find_leaks(docs, benchmark_df))
    ] == [*[0] * len(EDGE_CASE_TEXTS), 1, 1]
    assert not any(
        row.leaks for row in find_leaks(docs, benchmark_df.limit(0)).collect()
    )
    assert find_leaks(docs.limit(0), benchmark_df).collect() == []


def test_query_flags_exactly_the_documents_containing_an_item(spark, sample_dir):
    def normalize(text):
        return " ".join(re.findall(r"[^\W_]+", text.lower()))

    items = list(map(normalize, read_input_as_pandas(sample_dir, "benchmark").text))
    docs = read_input_as_pandas(sample_dir).sort_values("doc_id")
    expected = [
        any(item in text for item in items) for text in map(normalize, docs.text)
    ]
    result_df = queries.benchmark_leaks(spark, sample_dir)
    assert [
        row.contaminated for row in collect_sorted_by_doc_id(result_df)
    ] == expected and any(expected)
    assert "Exchange" not in get_physical_plan(result_df)

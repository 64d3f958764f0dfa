"""Tests for line deduplication, using SQL and Python reference implementations and handwritten examples."""

from collections import defaultdict

import duckdb
import pyarrow as pa
import pytest

from panelkit.llm import queries, queries_sql
from panelkit.llm.line_dedup import drop_common_lines, build_keep_bitmaps
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    read_input_as_pandas,
    collect_sorted_by_doc_id,
    random_concatenations,
)
from tests.support import assert_same_rows, get_physical_plan


def test_query_matches_sql_and_uses_no_python_udfs(spark, sample_dir):
    result_df = queries.common_line_removal(spark, sample_dir)
    with duckdb.connect() as connection:
        connection.register("documents", read_input_as_pandas(sample_dir))
        expected = pa.table(connection.sql(queries_sql.COMMON_LINE_REMOVAL))
    plan = get_physical_plan(result_df)
    assert "rangepartitioning" in plan and "Python" not in plan and "Arrow" not in plan
    assert_same_rows(result_df.toArrow(), expected)
    assert sum(expected["n_dropped"].to_pylist()) > 0


@pytest.mark.parametrize(
    ("min_documents", "keep_first"), [(1, True), (3, False), (10, False), (10, True)]
)
def test_kept_lines_match_python_reference(spark, min_documents, keep_first):
    texts = random_concatenations(
        ["\n", "\n", "a", "A", "b", "É", "é", " ", "\r", "\x0b", "\x1c", "\u00a0"],
        150,
        most=600,
    )
    doc_ids_by_line = defaultdict(set)
    first_occurrences = {}
    for doc_id, text in enumerate(texts):
        for pos, line in enumerate(text.encode().split(b"\n")):
            doc_ids_by_line[line.strip().lower()].add(doc_id)
            first_occurrences.setdefault(line.strip().lower(), (doc_id, pos))

    def should_keep(line, occurrence):
        key = line.encode().strip().lower()
        return (
            not key
            or len(doc_ids_by_line[key]) < min_documents
            or (keep_first and first_occurrences[key] == occurrence)
        )

    for row in collect_sorted_by_doc_id(
        drop_common_lines(
            documents(spark, texts).repartition(5), min_documents, keep_first
        )
    ):
        lines = texts.pop(0).split("\n")
        kept_lines = [
            line
            for pos, line in enumerate(lines)
            if should_keep(line, (row.doc_id, pos))
        ]
        assert row[1:] == (
            "\n".join(kept_lines),
            len(lines),
            len(lines) - len(kept_lines),
        )
    assert not texts


def test_lines_are_ascii_normalized_and_counted_once_per_document(spark):
    texts = ["Menu\nÉté\n\nown\nown\nown", " menu\r\nété\n\nCafé X"]
    texts += ["MENU\t\nété\n \ncafé x", "\u00a0menu\nCAFé X"]
    rows = collect_sorted_by_doc_id(
        drop_common_lines(documents(spark, texts), min_documents=3)
    )
    assert [row[1:] for row in rows] == [
        ("Été\n\nown\nown\nown", 6, 1),
        ("été\n", 4, 2),
        ("été\n ", 4, 2),
        ("\u00a0menu", 2, 1),
    ]


def test_keep_first_preserves_first_occurrence(spark):
    docs = documents(spark, ["b\na", "x\na\na", "a\nb"], doc_id=[7, 3, 5])
    assert [
        row.text
        for row in collect_sorted_by_doc_id(drop_common_lines(docs, 2, keep_first=True))
    ] == ["x\na", "b", ""]


def test_bitmap_words_with_no_dropped_lines_are_omitted(spark):
    lines = [f"line {i}" for i in range(20_000)]
    lines[63] = lines[19_968] = "shared"
    docs = documents(spark, ["\n".join(lines), "shared", "alone"])
    assert [
        row.keep for row in collect_sorted_by_doc_id(build_keep_bitmaps(docs, 2))
    ] == [{0: 2**63 - 1, 312: -2}, {0: -2}]
    assert collect_sorted_by_doc_id(drop_common_lines(docs, 2))[0].text.split("\n") == [
        line for line in lines if line != "shared"
    ]


def test_handles_edge_case_rows(spark):
    texts = [*EDGE_CASE_TEXTS, "copy", "copy", "gone\n1", "gone\n2"]
    ids = [*range(len(EDGE_CASE_TEXTS)), 50, 50, None, None]
    docs = documents(
        spark, texts, doc_id=ids, keep=ids, text_hash=ids, n_lines=ids, line=ids
    )
    rows = collect_sorted_by_doc_id(drop_common_lines(docs, min_documents=2))
    assert [row.text for row in rows[:-2]] == [text or "" for text in texts[:-2]]
    assert {row.text for row in rows[-2:]} == {"1", "2"}
    assert [row.n_lines for row in rows[:3]] == [1, 1, 2] and [
        row.keep for row in rows
    ] == ids
    assert drop_common_lines(documents(spark, [])).collect() == []

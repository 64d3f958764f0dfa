"""Test token counts against the tokenizers and sentencepiece libraries."""

import string

import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from panelkit.errors import InvalidArgumentError
from panelkit.llm import queries, token_counts
from panelkit.llm.merge_rules import SPACE_MARK, load_merge_rules
from panelkit.llm.token_counts import TokenCounter, count_tokens
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    read_input_as_pandas,
    collect_sorted_by_doc_id,
    random_concatenations,
    random_text,
)
from tests.support import get_physical_plan

SENTENCEPIECE_MODEL = "piece_bpe_32k.model"


def reference_token_counts(path, texts):
    filled_texts = [text or "" for text in texts]
    if path.endswith(".model"):
        return list(
            map(len, SentencePieceProcessor(model_file=path).encode(filled_texts))
        )
    return list(
        map(
            len,
            Tokenizer.from_file(path).encode_batch(
                filled_texts, add_special_tokens=False
            ),
        )
    )


@pytest.fixture(scope="module", params=[queries.TOKENIZER_FILE, SENTENCEPIECE_MODEL])
def path(request):
    return queries.tokenizer_path(request.param)


@pytest.fixture(scope="module")
def rules(path):
    return load_merge_rules(path)


@pytest.fixture(scope="module")
def library_counts(path):
    return lambda texts: reference_token_counts(path, texts)


def compute_token_counts(counter, texts):
    return counter.sizes(pa.array(texts)).field("n_tokens").to_pylist()


def test_counts_match_library_on_special_characters_and_tokens(rules, library_counts):
    fragments = [
        *"''stdm  \n\t\u00a0\u2003\x1c\x85\0a1é!😀\u0301²",
        "re",
        "ve",
        "ll",
        "S",
        "<|endoftext|>",
        "<|",
        "aaa",
    ]
    fragments += [SPACE_MARK, "<s>", "<0x0A>", "\ufffd", "\U0001f9ff"]
    texts = [*random_concatenations(fragments, 20_000), string.printable]
    assert compute_token_counts(TokenCounter(rules), texts) == library_counts(texts)


def test_overlapping_pairs_of_equal_rank_merge_left_to_right(rules, library_counts):
    letters = ["a", "a" * 131, "o" * 30, "t", "he", "in", "é"]
    punctuation = ["-", "-" * 57, "=" * 64, ".", "_" * 9]
    spaces = [" ", " " * 7, " " * 16, "t"]
    texts = [
        text
        for fragments in (letters, punctuation, "0019", spaces)
        for text in random_concatenations(fragments, 60, most=100)
    ]
    assert compute_token_counts(TokenCounter(rules), texts) == library_counts(texts)


def test_word_cache_is_bounded_and_does_not_affect_counts(
    rules, library_counts, monkeypatch
):
    monkeypatch.setattr(token_counts, "REMEMBERED_WORDS", 50)
    counter = TokenCounter(rules)
    texts = [random_text(seed, 80) + " " + "z" * 99 for seed in (1, 2, 1)]
    assert [
        compute_token_counts(counter, [text])[0] for text in texts
    ] == library_counts(texts)
    assert (
        len(counter.remembered) <= 50
        and max(map(len, counter.remembered)) <= token_counts.REMEMBERED_BYTES
    )


def test_text_at_token_limit_is_not_flagged(spark, rules):
    docs_df = documents(
        spark, [" ".join(["the"] * word_count) for word_count in (2, 3, 4)]
    )
    assert [
        row.over_limit
        for row in collect_sorted_by_doc_id(count_tokens(docs_df, rules, limit=3))
    ] == [False, False, True]
    with pytest.raises(InvalidArgumentError):
        count_tokens(docs_df, rules, limit=-1)


def test_handles_edge_case_rows(spark, rules, library_counts):
    texts = [*EDGE_CASE_TEXTS, "twice", "twice"]
    docs_df = documents(
        spark,
        texts,
        doc_id=[*range(len(EDGE_CASE_TEXTS)), None, None],
        n_tokens=texts,
        over_limit=texts,
    )
    rows = collect_sorted_by_doc_id(count_tokens(docs_df, rules))
    assert [(row.text, row.n_bytes, row.n_tokens, row.over_limit) for row in rows] == [
        (text, len((text or "").encode()), count, count > 1024)
        for text, count in zip(texts, library_counts(texts))
    ]
    assert [
        row.n_tokens
        for row in count_tokens(documents(spark, [None, ""]), rules).collect()
    ] == [0, 0]
    assert count_tokens(documents(spark, []), rules).collect() == []


def test_counts_match_library_on_input_documents(rules, library_counts, tiny_dir):
    texts = read_input_as_pandas(tiny_dir).text.tolist()
    assert compute_token_counts(TokenCounter(rules), texts) == library_counts(texts)


def test_rejects_model_that_normalizes_text(monkeypatch):
    monkeypatch.setattr(
        SentencePieceProcessor, "normalize", lambda _, text: text.lower()
    )
    with pytest.raises(InvalidArgumentError, match="leaves its texts as they are"):
        load_merge_rules(queries.tokenizer_path(SENTENCEPIECE_MODEL))


def test_query_counts_tokens_for_every_document_without_shuffle(spark, sample_dir):
    result_df = queries.document_token_counts(spark, sample_dir)
    docs_pdf = read_input_as_pandas(sample_dir).sort_values("doc_id")
    assert list(map(tuple, collect_sorted_by_doc_id(result_df))) == [
        (doc_id, len(text.encode()), count, count > 1024)
        for doc_id, text, count in zip(
            docs_pdf.doc_id,
            docs_pdf.text,
            reference_token_counts(queries.tokenizer_path(), docs_pdf.text),
        )
    ]
    assert get_physical_plan(result_df).count(
        "ArrowEvalPython"
    ) == 1 and "Exchange" not in get_physical_plan(result_df)

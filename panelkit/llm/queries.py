"""Queries that run each corpus operator on a full table from an input directory.

When an operator returns texts, IDs or spans, the query reports their counts and SHA-256 digests, which keeps
results cheap to store and compare.
"""

import hashlib
import os
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, sha2, size

from panelkit.llm import (
    bpe,
    decontamination,
    html_extraction,
    jaccard_join,
    language_id,
    line_dedup,
    personal_data,
    quality,
    secret_scan,
    token_counts,
    toxicity,
)
from panelkit.llm.arrays import from_list_array, to_structs
from panelkit.llm.merge_rules import load_merge_rules
from panelkit.llm.samples import assign_fold
from panelkit.llm.spans import Rule
from panelkit.llm.text import to_bytes
from panelkit.sources.inputs import get_table_location

TOKENIZER_FILE = "byte_bpe_50k.json"
# A single file in this size range has one row group, so without repartitioning only one core would process it.
REPARTITION_FILE_BYTES = range(2 << 20, 128 << 20)


def read_corpus_table(
    spark: SparkSession, data_dir: str, table_name: str = "documents"
) -> DataFrame:
    """Read all columns of the ``documents``, ``labels``, ``benchmark`` or ``pages`` table."""
    location = get_table_location(spark, data_dir, table_name)
    df = spark.read.parquet(location.path)
    if location.file_size() in REPARTITION_FILE_BYTES:
        return df.repartition(spark.sparkContext.defaultParallelism)
    return df


def tokenizer_path(filename: str = TOKENIZER_FILE, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], filename)


def default_vocabulary(folder: str | None = None) -> bpe.Vocabulary:
    """Load the byte-level BPE vocabulary from the tokenizer directory."""
    return bpe.load_vocabulary(tokenizer_path(folder=folder))


def fit_default_toxicity(
    spark: SparkSession, data_dir: str
) -> toxicity.ToxicityModel | toxicity.ConstantModel:
    """Fit a toxicity model on the documents in ``data_dir``, excluding labels in the holdout fold."""
    train_labels = read_corpus_table(spark, data_dir, "labels").filter(
        assign_fold() != 0
    )
    return toxicity.fit_toxicity(read_corpus_table(spark, data_dir), train_labels)


def page_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's extracted article and the path where it was found."""
    articles = html_extraction.extract_articles(
        read_corpus_table(spark, data_dir, "pages")
    )
    return articles.select("page_id", "url", "text", "n_chars", "path")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score, predicted label and holdout flag."""
    scored = toxicity.score_toxicity(
        read_corpus_table(spark, data_dir), fit_default_toxicity(spark, data_dir)
    )
    predicted = expr("INT(toxicity >= 0.5) AS predicted")
    return scored.select(
        "doc_id", _is_held_out(), col("toxicity").alias("score"), predicted
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's cluster of exact and near duplicates, and its number of linked documents."""
    documents = jaccard_join.link_documents(
        read_corpus_table(spark, data_dir)
    ).documents
    return documents.select("doc_id", "class_id", "n_links")


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the credential spans in each document."""
    return _build_span_report(
        secret_scan.find_secrets(read_corpus_table(spark, data_dir)), secret_scan.RULES
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the personal data spans in each document."""
    result = personal_data.find_personal_data(read_corpus_table(spark, data_dir))
    return _build_span_report(result.documents, personal_data.RULES)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report benchmark contamination per document: full matches, their minimum distance, and partial matches."""
    docs = read_corpus_table(spark, data_dir)
    benchmark = read_corpus_table(spark, data_dir, "benchmark")
    return decontamination.find_leaks(docs, benchmark).selectExpr(
        "doc_id",
        "size(leaks) > 0 AS contaminated",
        "BIGINT(size(leaks)) AS n_items",
        "array_join(CAST(leaks.item_id AS ARRAY<STRING>), ',') AS items",
        "array_min(leaks.distance) AS min_distance",
        "array_join(CAST(partial_leaks.item_id AS ARRAY<STRING>), ',') AS partial_items",
    )


def common_line_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop lines that occur in ten or more documents, and report line counts and a digest of the remaining text."""
    cleaned = line_dedup.drop_common_lines(read_corpus_table(spark, data_dir))
    return cleaned.select(
        "doc_id", "n_lines", "n_dropped", sha2("text", 256).alias("kept_sha256")
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, its language's perplexity bounds, and whether it passes the filter."""
    evaluated = quality.evaluate_quality(read_corpus_table(spark, data_dir))
    perplexity_cols = ("perplexity", "min_perplexity", "max_perplexity")
    return evaluated.select(
        "doc_id", *quality.COUNTS, "base_failed", "kept", *perplexity_cols
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's primary language, number of monolingual segments and holdout flag."""
    docs = read_corpus_table(spark, data_dir)
    predictions = language_id.identify_languages(
        docs, language_id.fit_language_model(docs.filter(assign_fold() != 0))
    )
    return predictions.select(
        "doc_id",
        _is_held_out(),
        "lang_pred",
        col("lang_score").alias("score"),
        size("lang_runs").alias("n_runs"),
    )


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and the digests of its token IDs and decoded text."""
    docs = read_corpus_table(spark, data_dir)
    schema = "n_tokens BIGINT, ids_sha256 STRING, decoded_sha256 STRING"
    digests = bpe.encode_and_decode(
        docs, default_vocabulary(), _round_trip_digests, schema
    )
    return digests.select("doc_id", "n_tokens", "ids_sha256", "decoded_sha256")


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds a 1,024-token context window."""
    counts = token_counts.count_tokens(
        read_corpus_table(spark, data_dir), load_merge_rules(tokenizer_path())
    )
    return counts.select("doc_id", "n_bytes", "n_tokens", "over_limit")


def _is_held_out() -> Column:
    return assign_fold().eqNullSafe(0).alias("held_out")


def _build_span_report(detections: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    def format_spans(spans: str) -> Column:
        return expr(
            f"array_join(transform({spans}, one -> concat_ws(':', one.kind, one.start, one.end)), ',')"
        )

    counts = [
        expr(
            f"BIGINT(size(filter(base_spans, one -> one.kind = '{rule.kind}'))) AS n_{rule.kind}"
        )
        for rule in rules
    ]
    digest = sha2(format_spans("base_spans"), 256)
    return detections.select(
        "doc_id",
        *counts,
        digest.alias("base_sha256"),
        format_spans("spans").alias("spans"),
    )


def _round_trip_digests(token_ids: pa.Array, decoded: pa.Array) -> pa.Array:
    def hash_segments(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
        return pa.array(
            [
                hashlib.sha256(part).hexdigest()
                for part in np.split(values, offsets[1:-1])
            ],
            pa.string(),
        )

    offsets, ids = from_list_array(token_ids)
    id_digests = hash_segments(ids.astype("<u4"), offsets)
    text_digests = hash_segments(*to_bytes(decoded))
    return to_structs(
        n_tokens=np.diff(offsets), ids_sha256=id_digests, decoded_sha256=text_digests
    )

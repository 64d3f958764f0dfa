"""From raw documents to token ids: drop toxic documents, common lines, near duplicates and benchmark leaks.

Every stage takes the Spark session, the previous stage's output, and the input data directory. All stages except the
last preserve their input columns, regardless of column names. Null text is treated as empty, no stage requires unique
or non-null ids, and empty input produces empty output.
"""

import argparse
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, length, size, struct

from panelkit.llm import bpe, decontamination, jaccard_join, line_dedup, toxicity
from panelkit.llm.queries import (
    default_vocabulary,
    fit_default_toxicity,
    read_corpus_table,
)
from panelkit.session import build_session
from panelkit.storage.scratch import materialize_steps


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents with a toxicity score of 0.5 or higher. Duplicate rows are all kept or all dropped."""
    scored_df = toxicity.score_toxicity(
        _pack_rows(docs), fit_default_toxicity(spark, data_dir)
    )
    return scored_df.filter("toxicity < 0.5").select("document.*")


def drop_common_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Remove lines that appear in ten or more documents and update ``n_chars``. No rows are dropped.

    Each line's first occurrence, by ``doc_id`` and position, is kept so that a text with ten copies is not lost.
    """
    cleaned_df = line_dedup.drop_common_lines(_pack_rows(docs), keep_first=True)
    document = col("document").withField("text", col("text"))
    if "n_chars" in docs.columns:
        document = document.withField(
            "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
        )
    return cleaned_df.withColumn("document", document).select("document.*")


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop exact and near duplicates, keeping the row with the lowest id per group. Ties are broken by hash."""
    return jaccard_join.drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item, or a long line that is unique to one item.

    The line check catches fragments of widely quoted items that remain after line deduplication. Duplicate rows are
    all kept or all dropped.
    """
    checked_df = decontamination.find_leaks(
        _pack_rows(docs), read_corpus_table(spark, data_dir, "benchmark")
    )
    return checked_df.filter("size(leaks) + size(partial_leaks) = 0").select(
        "document.*"
    )


def tokenize(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace ``text`` with ``token_ids``, ``n_tokens`` and ``round_trip`` (whether the ids decode back to the text).

    Input columns with these three names are overwritten and all others are preserved. Duplicate rows are kept.
    """
    decoded_df = bpe.encode_and_decode(_pack_rows(docs), default_vocabulary())
    document = (
        col("document")
        .withField("token_ids", col("token_ids"))
        .withField("n_tokens", size("token_ids").cast("long"))
        .withField("round_trip", expr("decoded = coalesce(text, '')"))
    )
    return decoded_df.withColumn("document", document).select("document.*").drop("text")


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_common_lines),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("bpe", tokenize),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table. Intermediate results are written to Parquet and released after use."""
    steps = [partial(stage, spark, data_dir=data_dir) for _, stage in STAGES]
    return materialize_steps(read_corpus_table(spark, data_dir), steps)


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data", help="folder with the tables documents, labels and benchmark"
    )
    parser.add_argument("output", help="new folder for the token ids, as Parquet")
    args = parser.parse_args()
    run(build_session("corpus pipeline"), args.data).write.parquet(args.output)


def _pack_rows(docs: DataFrame) -> DataFrame:
    """Pack all columns into a ``document`` struct so that an operator's output columns cannot overwrite them."""
    return docs.select("doc_id", "text", struct("*").alias("document"))


if __name__ == "__main__":
    main()

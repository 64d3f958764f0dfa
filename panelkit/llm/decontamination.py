"""Detect benchmark contamination in documents, including lightly edited copies.

The benchmark index is broadcast, so documents are searched without a shuffle. An index too large to broadcast
is split into shards. Each shard takes one pass over the documents and materializes only its matches.
"""

from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    explode_outer,
    expr,
    sort_array,
    xxhash64,
)

from panelkit.llm.arrays import (
    mix64,
    concat_ranges,
    reduce_segments,
    to_list_array,
    to_structs,
)
from panelkit.llm.edit_index import PassageIndex
from panelkit.llm.frames import (
    let,
    bloom_semi_join,
    require,
    temp_column_name,
    bloom_anti_join,
    with_struct_fields,
)
from panelkit.llm.text import folded_words, apply_text_udf, sanitize_text
from panelkit.operators.ordering import with_running_totals
from panelkit.storage.scratch import materialize

# Size of the index shard broadcast in each pass: roughly 60,000 benchmark items of 40 words.
PART_BYTES = 64 << 20
INDEX_BYTES_PER_ITEM = 300
INDEX_BYTES_PER_WORD = 18


@dataclass(frozen=True)
class MatchConfig:
    """Matching criteria for leak detection.

    Words are lowercased runs of letters and numbers. An item of any length is a full leak if its word-level edit distance
    to some span of the document is at most ``edit_share`` times the item's word count. Exact copies are always
    detected. Copies with the maximum number of random edits are detected with probability at least ``recall``.

    An item is a partial leak if the document contains an exact copy of one of its lines of at least ``min_line_words``
    words. Lines shared by items with different texts, such as instructions, do not identify an item and are ignored.
    """

    edit_share: float = 0.2
    min_line_words: int = 8
    recall: float = 0.99
    seed: int = 42


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Add ``leaks`` and ``partial_leaks``, listing the benchmark items in each row's full ``text`` in ``item_id`` order.

    Each leak has the ``item_id``, its word count (``words``), and its minimum edit ``distance`` anywhere in the text.
    Each partial leak has the ``item_id`` of an item with no full match, and the total ``words`` in its matched lines.
    Documents and items with null text or no words never match. Duplicate items count once. Items with the same words
    but different ids are all reported as full leaks, but only the smallest id is reported as a partial leak.
    Duplicate rows are preserved, existing output columns are replaced, and empty input yields empty output.
    """
    require(
        0 <= config.edit_share < 0.5, "edit_share must be at least 0 and below 0.5."
    )
    require(0 < config.recall < 1, "recall must lie between 0 and 1.")
    require(config.min_line_words >= 1, "min_line_words must be at least 1.")
    shards = _partition_passages(materialize(_build_passages(benchmark, config)))
    match_column = temp_column_name()
    if len(shards) == 1:
        searched_df = docs.withColumn(match_column, _match_passages(shards[0], config))
    else:
        searched_df = _search_in_passes(docs, shards, config, match_column)

    full_leaks = f"transform(filter({match_column}, one -> one.whole), one -> (one.item_id, one.words, one.distance))"
    line_matches = f"filter({match_column}, one -> NOT exists({match_column}, other -> other.whole AND other.item_id <=> one.item_id))"
    total_words = "aggregate(lines, 0, (total, line) -> total + IF(line.item_id <=> item, line.words, 0))"
    partial_leaks = f"transform(array_distinct(lines.item_id), item -> (item AS item_id, {total_words} AS words))"
    leak_columns = {
        "leaks": sort_array(expr(full_leaks)),
        "partial_leaks": sort_array(expr(let("lines", line_matches, partial_leaks))),
    }
    return searched_df.withColumns(leak_columns).drop(match_column)


def _build_passages(benchmark: DataFrame, config: MatchConfig) -> DataFrame:
    """Return the ``item_id``, ``text`` and ``words`` of each search passage: ``whole`` items and lines unique to them."""
    fingerprint = apply_text_udf(_fingerprint_texts, "words BIGINT, wording BIGINT")
    texts_df = with_struct_fields(
        benchmark.select("item_id", sanitize_text().alias("text")), fingerprint
    )
    items_df = materialize(texts_df.filter("words > 0").distinct())
    exploded_df = items_df.selectExpr(
        "item_id", "wording AS item", r"explode(split(text, '\n')) AS text"
    )
    lines_df = (
        with_struct_fields(exploded_df, fingerprint)
        .filter(col("words") >= config.min_line_words)
        .groupBy("wording", "words")
        .agg(
            *(F.min(name).alias(name) for name in ("item_id", "text", "item")),
            F.max("item").alias("other"),
        )
        .filter("item = other AND item != wording")
    )
    columns = ["item_id", "text", "words", "wording"]
    distinct_items_df = items_df.dropDuplicates(["item_id", "wording"])
    return distinct_items_df.selectExpr(*columns, "true AS whole").union(
        lines_df.selectExpr(*columns, "false")
    )


def _fingerprint_texts(texts: pa.Array) -> pa.Array:
    """Return each text's word count and an order-sensitive hash of its words."""
    words = folded_words(texts)
    counts = np.diff(words.offsets)
    positional_hashes = mix64(words.hashes() + concat_ranges(0, counts).view(np.uint64))
    return to_structs(
        words=counts,
        wording=reduce_segments(np.add, positional_hashes, words.offsets).view(
            np.int64
        ),
    )


def _partition_passages(passages: DataFrame) -> list[DataFrame]:
    """Split the passages into shards whose index size exceeds ``PART_BYTES`` by at most one passage."""
    size_expr = f"{INDEX_BYTES_PER_ITEM} * INT(whole) + greatest({INDEX_BYTES_PER_WORD} * words, octet_length(text))"
    if (passages.selectExpr(f"sum({size_expr})").first()[0] or 0) <= PART_BYTES:
        return [passages]
    cumulative_df = with_running_totals(
        passages, ["wording", "item_id", "whole"], {"part": size_expr}
    )
    sharded_df = materialize(
        cumulative_df.withColumn("part", expr(f"part DIV {PART_BYTES}"))
    )
    return [
        sharded_df.filter(col("part") == shard_id)
        for (shard_id,) in sharded_df.select("part").distinct().collect()
    ]


def _match_passages(passages: DataFrame, config: MatchConfig) -> Column:
    """Return an array column of the passages found in each row's text."""
    lookup_df = passages.selectExpr(
        "(item_id, wording, whole, INT(words) AS words) AS about", "text"
    )
    metadata, texts = (
        column.combine_chunks() for column in lookup_df.toArrow().columns
    )
    index = _build_index(
        texts, metadata.field("whole").to_numpy(zero_copy_only=False), config
    )

    def search(documents: pa.Array) -> pa.Array:
        words = folded_words(documents)
        doc_indices, passage_indices, distances = index.search(
            words.hashes(), words.offsets
        )
        fields = dict(
            zip(metadata.type.names, metadata.take(passage_indices).flatten()),
            distance=distances.astype(np.int32),
        )
        return to_list_array(
            np.searchsorted(doc_indices, np.arange(len(documents) + 1)),
            to_structs(**fields),
        )

    fields = [f"{name}: {dtype}" for name, dtype in lookup_df.select("about.*").dtypes]
    return apply_text_udf(search, f"array<struct<{', '.join(fields)}, distance: int>>")


def _build_index(
    texts: pa.Array, is_full_item: np.ndarray, config: MatchConfig
) -> PassageIndex:
    words = folded_words(texts)
    max_edits = (
        np.floor(config.edit_share * np.diff(words.offsets) + 1e-9).astype(np.int64)
        * is_full_item
    )
    return PassageIndex(
        words.hashes(), words.offsets, max_edits, config.recall, config.seed
    )


def _search_in_passes(
    docs: DataFrame, shards: list[DataFrame], config: MatchConfig, match_column: str
) -> DataFrame:
    """Add the matches from all shards. The join shuffles only matching rows and a few Bloom filter false positives."""
    join_key = temp_column_name()
    keyed_df = docs.withColumn(join_key, xxhash64("doc_id", "text"))
    shard_matches = (
        keyed_df.select(
            join_key, explode_outer(_match_passages(shard, config)).alias(match_column)
        ).dropna()
        for shard in shards
    )
    matches_df = reduce(DataFrame.union, map(materialize, shard_matches))
    grouped_df = materialize(
        matches_df.groupBy(join_key).agg(collect_set(match_column).alias(match_column))
    )
    joined_df = bloom_semi_join(keyed_df, grouped_df, join_key).join(
        grouped_df, join_key, "left"
    )
    result_df = bloom_anti_join(keyed_df, grouped_df, join_key).unionByName(
        joined_df, allowMissingColumns=True
    )
    return result_df.withColumn(match_column, coalesce(match_column, array())).drop(
        join_key
    )

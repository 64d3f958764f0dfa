"""Remove boilerplate lines shared by many documents, such as menus and licence notices. Runs entirely in the JVM.

Texts are split on line feeds; null or empty text counts as one empty line. Lines are compared after trimming ASCII
whitespace and lowercasing A-Z. Blank lines are always kept. A document is identified by its ``doc_id`` (which may be
null) and its text, so duplicate rows count as one document and get the same result.
"""

import string

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    btrim,
    col,
    collect_list,
    count,
    explode,
    expr,
    lag,
    length,
    lit,
    lower,
    octet_length,
    pmod,
    posexplode_outer,
    struct,
    translate,
    when,
    xxhash64,
)

from panelkit.llm.frames import let, require, temp_column_name, with_struct_fields
from panelkit.session import get_shuffle_partitions
from panelkit.storage.scratch import materialize

LINES_EXPR = r"split(coalesce(STRING(text), ''), '\n', -1)"
DOCUMENT_KEY = ("doc_id", "text_hash")
LINE_HASH_COLUMNS = ("high", "low")


def build_keep_bitmaps(
    docs: DataFrame, min_documents: int = 10, keep_first: bool = False
) -> DataFrame:
    """Build bitmaps of the lines to keep. Lines found in at least ``min_documents`` documents are dropped from all.

    With ``keep_first``, the first occurrence by ``doc_id`` and position is kept. The result has ``doc_id``,
    ``text_hash`` and ``keep`` for each document with dropped lines. ``keep`` maps ``w`` to a 64-bit word whose bit
    ``b`` is set if line ``64 * w + b`` is kept. The bitmap is sparse: words with all bits set are omitted.
    """
    require(min_documents >= 1, "min_documents must be at least 1.")
    # Range partitioning reads its input twice, so materialize to avoid rehashing the texts.
    lines = materialize(_hash_lines(docs))
    lines_to_drop = lines.join(
        _find_common_lines(lines, min_documents), [*LINE_HASH_COLUMNS, "stripe"]
    )
    if keep_first:
        lines_to_drop = lines_to_drop.filter(
            struct(*DOCUMENT_KEY, "position") != col("first")
        )
    bitmap_words = lines_to_drop.groupBy(
        *DOCUMENT_KEY, expr("shiftright(position, 6) AS word")
    ).agg(expr("~bit_or(shiftleft(1L, position & 63)) AS bits"))
    return bitmap_words.groupBy(*DOCUMENT_KEY).agg(
        expr("map_from_entries(sort_array(collect_list((word, bits)))) AS keep")
    )


def apply_bitmaps(docs: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """Filter each row's ``text`` to the kept lines, and add ``n_lines`` (before filtering) and ``n_dropped``."""
    doc_id = temp_column_name()
    text_hash = temp_column_name()
    keep = temp_column_name()
    join_condition = col("doc_id").eqNullSafe(col(doc_id)) & (
        xxhash64("text") == col(text_hash)
    )
    joined = docs.join(
        bitmaps.select(*DOCUMENT_KEY, "keep").toDF(doc_id, text_hash, keep),
        join_condition,
        "left",
    )

    lines, bitmap, kept_lines, index = (temp_column_name() for _ in range(4))
    dense_bitmap_expr = f"transform(sequence(0, shiftright(size({lines}), 6)), {index} -> coalesce({keep}[{index}], -1L))"
    filter_expr = f"filter({lines}, (line, {index}) -> getbit({bitmap}[shiftright({index}, 6)], {index} & 63) = 1)"
    struct_expr = (
        rf"named_struct('text', array_join({kept_lines}, '\n'), 'n_lines', BIGINT(size({lines})),"
        f" 'n_dropped', BIGINT(size({lines}) - size({kept_lines})))"
    )
    result_expr = let(
        lines,
        LINES_EXPR,
        let(kept_lines, let(bitmap, dense_bitmap_expr, filter_expr), struct_expr),
    )
    return with_struct_fields(joined, expr(result_expr)).drop(doc_id, text_hash, keep)


def drop_common_lines(
    docs: DataFrame, min_documents: int = 10, keep_first: bool = False
) -> DataFrame:
    """Drop common lines from a corpus by building and applying its keep bitmaps.

    Other columns pass through, except that ``n_lines`` and ``n_dropped`` are replaced. Empty input yields empty output.
    """
    return apply_bitmaps(docs, build_keep_bitmaps(docs, min_documents, keep_first))


def _hash_lines(docs: DataFrame) -> DataFrame:
    """Compute a 128-bit hash per non-blank line. ``stripe`` is a per-document salt that reduces skew on common lines."""
    num_stripes = 4 * get_shuffle_partitions(docs.sparkSession)
    lines = docs.select(
        "doc_id", xxhash64("text").alias("text_hash"), expr(LINES_EXPR).alias("lines")
    ).select(*DOCUMENT_KEY, posexplode_outer("lines").alias("position", "line"))
    stripped = lines.withColumn("line", btrim("line", lit(string.whitespace))).filter(
        "line != ''"
    )
    # lower is several times faster than translate, but it also lowercases non-ASCII letters.
    key = when(octet_length("line") == length("line"), lower("line")).otherwise(
        translate("line", string.ascii_uppercase, string.ascii_lowercase)
    )
    return stripped.withColumn("key", key).select(
        xxhash64("key").alias("high"),
        xxhash64(lit(1), "key").alias("low"),
        pmod(F.hash(*DOCUMENT_KEY), lit(num_stripes)).alias("stripe"),
        *DOCUMENT_KEY,
        "position",
    )


def _find_common_lines(lines: DataFrame, min_documents: int) -> DataFrame:
    """Return line hashes found in at least ``min_documents`` documents, per stripe, with their first occurrence."""
    line_window = Window.partitionBy(*LINE_HASH_COLUMNS, "stripe").orderBy(
        *DOCUMENT_KEY, "position"
    )
    document_key = struct(*DOCUMENT_KEY)
    first_in_document = (
        lines.repartitionByRange(*LINE_HASH_COLUMNS, "stripe")
        .sortWithinPartitions(*LINE_HASH_COLUMNS, "stripe", *DOCUMENT_KEY, "position")
        .withColumn(
            "repeats", lag(document_key).over(line_window).eqNullSafe(document_key)
        )
        .filter("NOT repeats")
    )
    stripe_counts = first_in_document.groupBy(*LINE_HASH_COLUMNS, "stripe").agg(
        count("*").alias("documents"),
        F.min(struct(*DOCUMENT_KEY, "position")).alias("first"),
    )
    totals = stripe_counts.groupBy(*LINE_HASH_COLUMNS).agg(
        F.sum("documents").alias("documents"),
        F.min("first").alias("first"),
        collect_list("stripe").alias("stripes"),
    )
    common_lines = totals.filter(col("documents") >= min_documents)
    return common_lines.select(
        *LINE_HASH_COLUMNS, explode("stripes").alias("stripe"), "first"
    )

"""Compute each id's position within its group using rank queries on compressed bitmaps instead of a sort.

Tasks set one bit per id in 64-bit words, and Spark merges the words into pages of 4,096 ids. A page stores only its
non-empty words, a mask identifying them, and a rank directory of cumulative popcounts. Higher-level directories,
nested as deep as the id range requires, provide each page's offset. Computing a position therefore takes two
popcounts and one directory lookup, and no shuffle key covers more than one page or one directory.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from panelkit.functions.frames import with_columns, to_aliased_columns
from panelkit.llm.frames import let
from panelkit.llm.spans import prefix_sums
from panelkit.operators.joins import look_up
from panelkit.operators.ordering import with_row_index
from panelkit.storage.scratch import materialize

PAGE_BITS = 12
# A directory over pages, or over other directories, has at most 2**DIRECTORY_BITS entries.
DIRECTORY_BITS = 16


@dataclass(frozen=True)
class RankResult:
    """Ranked ``rows`` with a zero-based ``position`` and group size ``width``. ``widest`` is the largest group size."""

    rows: DataFrame
    widest: int


def rank_ids(
    df: DataFrame, group_column: str, id_column: str, ties: Sequence[str]
) -> RankResult:
    """Rank the rows in each group by ascending integer id, nulls first. ``group_column`` must not contain nulls.

    A bitmap cannot represent duplicates, so only the rows in words with duplicate ids fall back to sorting by id and
    then by the ``ties`` columns, which must break every tie. ``df`` is read multiple times, so materialize it first.
    """
    min_id, max_id = (
        bound or 0 for bound in df.agg(F.min(id_column), F.max(id_column)).first()
    )
    null_page = (min_id >> PAGE_BITS) - 1
    id_expr = f"BIGINT({id_column})"
    address_exprs = {
        "_page": f"coalesce(shiftright({id_expr}, {PAGE_BITS}) - {null_page}L, 0)",
        "_word": f"INT(coalesce(shiftright({id_expr}, 6) & 63, 0))",
        "_bit": f"INT(coalesce({id_expr} & 63, 0))",
    }
    addressed_df = with_columns(df, address_exprs)
    page_bits = ((max_id >> PAGE_BITS) - null_page).bit_length()
    pages_df = materialize(
        _with_offsets(
            _build_bitmap_pages(addressed_df, group_column), group_column, page_bits
        )
    )
    max_width, has_ties = pages_df.selectExpr(
        "coalesce(max(width), 0)", "bool_or(array_contains(_words.tied, true))"
    ).first()

    word_index = _count_bits_below("_filled", "_word")
    rank_exprs = {
        "_word_start": f"_before + _directory[{word_index}]",
        "_in_word": _count_bits_below(f"_words[{word_index}].bits", "_bit"),
        "_tied": f"_words[{word_index}].tied",
    }
    joined_df = look_up(addressed_df, pages_df, [group_column, "_page"], ties).select(
        *df.columns, "width", *to_aliased_columns(rank_exprs)
    )
    ranked_df = joined_df.filter("NOT _tied")
    if has_ties:
        ranked_df = ranked_df.unionByName(
            _break_ties(
                materialize(joined_df.filter("_tied")), group_column, [id_column, *ties]
            )
        )
    return RankResult(
        ranked_df.selectExpr(
            *df.columns, "_word_start + _in_word AS position", "width"
        ),
        max_width,
    )


def _count_bits_below(bitmap: str, bit_index: str) -> str:
    return f"bit_count({bitmap} & ~shiftleft(-1L, {bit_index}))"


def _build_bitmap_pages(addressed_df: DataFrame, group_column: str) -> DataFrame:
    """Build one row per page with its ``_words``, ``_filled`` mask, ``_directory`` of word offsets, and ``_size``."""
    word_aggs = {"bits": "bit_or(shiftleft(1L, _bit))", "size": "count(*)"}
    page_aggs = {
        "_filled": "bit_or(shiftleft(1L, _word))",
        "_size": "sum(size)",
        "_words": "collect_list((_word, (bits, size, size > bit_count(bits) AS tied)))",
    }
    words_df = addressed_df.groupBy(group_column, "_page", "_word").agg(
        *to_aliased_columns(word_aggs)
    )
    sorted_words = let(
        "found",
        "map_from_entries(_words)",
        "array_compact(transform(sequence(0, 63), word -> found[word]))",
    )
    pages_df = with_columns(
        words_df.groupBy(group_column, "_page").agg(*to_aliased_columns(page_aggs)),
        {"_words": sorted_words},
    )
    return with_columns(
        pages_df, {"_directory": f"array_prepend({prefix_sums('_words.size')}, 0L)"}
    )


def _with_offsets(pages_df: DataFrame, group_column: str, page_bits: int) -> DataFrame:
    """Add each page's row offset within its group (``_before``) and the group's total row count (``width``)."""

    def offset_expr(partition_by: str) -> str:
        return f"sum(_size) OVER (PARTITION BY {partition_by} ORDER BY _page) - _size"

    if page_bits <= DIRECTORY_BITS:
        return with_columns(
            pages_df,
            {
                "_before": offset_expr(group_column),
                "width": f"sum(_size) OVER (PARTITION BY {group_column})",
            },
        )
    children_df = materialize(
        with_columns(pages_df, {"_parent": f"shiftright(_page, {DIRECTORY_BITS})"})
    )
    sizes_df = children_df.groupBy(group_column, col("_parent").alias("_page")).agg(
        F.sum("_size").alias("_size")
    )
    parents_df = _with_offsets(sizes_df, group_column, page_bits - DIRECTORY_BITS)
    joined_df = children_df.join(
        parents_df.selectExpr(group_column, "_page AS _parent", "_before", "width"),
        [group_column, "_parent"],
    )
    return with_columns(
        joined_df, {"_before": f"_before + {offset_expr(f'{group_column}, _parent')}"}
    )


def _break_ties(
    tied_df: DataFrame, group_column: str, order_by: Sequence[str]
) -> DataFrame:
    """Set ``_in_word`` from a range-partitioned row index, which also spreads a skewed id across partitions."""
    word_keys = [group_column, "_word_start"]
    indexed_df = materialize(
        with_row_index(tied_df, [group_column, *order_by], "_index")
    )
    first_index_df = indexed_df.groupBy(*word_keys).agg(F.min("_index").alias("_first"))
    return with_columns(
        look_up(indexed_df, first_index_df, word_keys, ["_index"]),
        {"_in_word": "_index - _first"},
    ).drop("_index", "_first")

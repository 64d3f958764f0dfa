"""DataFrame and SQL helpers shared by the corpus operators."""

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, expr

from panelkit.errors import InvalidArgumentError

# A Bloom filter has at most this many pages of 64 words (8 MB in total), regardless of the number of keys.
FILTER_PAGES = 1 << 14


def require(condition: bool, message: str) -> None:
    """Validate an argument before any job runs, raising ``InvalidArgumentError`` if ``condition`` is false."""
    if not condition:
        raise InvalidArgumentError(message)


def temp_column_name() -> str:
    """Return a temporary column name that won't collide with any input column."""
    return f"_{uuid.uuid4().hex}"


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add the fields of a struct as top-level columns, replacing existing columns of the same name."""
    name = temp_column_name()
    nested = df.withColumn(name, struct_col)
    return nested.withColumns(
        {field: nested[name][field] for field in nested.schema[name].dataType.names}
    ).drop(name)


def let(name: str, value: str, body: str) -> str:
    """Build SQL that binds ``value`` to ``name`` in ``body``, so Spark doesn't re-evaluate it on every lambda call."""
    return f"transform(array({value}), {name} -> {body})[0]"


def partition_by_tile(
    df: DataFrame,
    group_cols: list[str],
    columns: list[str],
    num_partitions: int | None = None,
) -> DataFrame:
    """Repartition rows by ``tile``, the unordered pair of a row's ``own`` and ``other`` blocks.

    Each row gets a ``side`` of -1, 0 or 1, and each tile is sorted by the first of ``columns``. Hash partitioning can
    give some tasks several tiles and others none. If blocks are numbered from 0, pass ``num_partitions`` to assign
    tiles round-robin instead.
    """
    low = "BIGINT(least(own, other))"
    high = "BIGINT(greatest(own, other))"
    group_sql = ", ".join(group_cols)
    sequential_id = (
        f"shiftright(xxhash64({group_sql}), 1) + {high} * ({high} + 1) DIV 2 + {low}"
    )
    tile_id = (
        sequential_id
        if num_partitions
        else f"xxhash64({', '.join([*group_cols, low, high])})"
    )
    tiled = df.selectExpr(
        f"{tile_id} AS tile", "INT(own > other) - INT(own < other) AS side", *columns
    )
    partitioned = (
        tiled.repartitionById(
            num_partitions, expr(f"INT(pmod(tile, {num_partitions}))")
        )
        if num_partitions
        else tiled.repartition("tile")
    )
    return partitioned.sortWithinPartitions("tile", columns[0])


def bloom_semi_join(df: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """Prefilter ``df`` for a join, keeping all rows whose 64-bit hash ``key`` is in ``keys`` and a few false positives.

    The keys are broadcast as a Bloom filter of bounded size. Too many keys only raise the false positive rate.
    """
    return _filter_by_keys(df, keys, key, "left_semi")


def bloom_anti_join(df: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """Return the rows that ``bloom_semi_join`` drops. They have no match, so they can bypass the join."""
    return _filter_by_keys(df, keys, key, "left_anti")


def _filter_by_keys(df: DataFrame, keys: DataFrame, key: str, how: str) -> DataFrame:
    page_col = temp_column_name()
    words_col = temp_column_name()
    page_index = expr(f"shiftright({key}, 12) & {FILTER_PAGES - 1}")
    word_index = f"INT(shiftright({key}, 6) & 63)"
    bit_index = f"INT({key} & 63)"
    sparse_pages = (
        keys.groupBy(page_index.alias(page_col), expr(f"{word_index} AS word"))
        .agg(expr(f"bit_or(shiftleft(1L, {bit_index})) AS bits"))
        .groupBy(page_col)
        .agg(expr("collect_list((word, bits)) AS entries"))
    )
    dense_page = let(
        "found",
        "map_from_entries(entries)",
        "transform(sequence(0, 63), word -> coalesce(found[word], 0L))",
    )
    is_set = (page_index == col(page_col)) & expr(
        f"getbit({words_col}[{word_index}], {bit_index}) = 1"
    )
    return df.join(
        broadcast(sparse_pages.selectExpr(page_col, f"{dense_page} AS {words_col}")),
        is_set,
        how,
    )

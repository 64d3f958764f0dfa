"""Global row indexes and running totals, without shuffling the table into a single partition.

Rows are range-partitioned on sampled sort keys. Each range is numbered by its own window and offset by the size of
the preceding ranges. The range bounds are literals in the query plan, so a recomputed task gives the same indexes.
Sort columns must uniquely identify a row. The DataFrame is scanned more than once, so it should be materialized.
"""

from collections.abc import Mapping, Sequence
from itertools import accumulate, pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    expr,
    from_json,
    lit,
    struct,
    to_json,
    try_element_at,
    when,
)
from pyspark.sql.types import ArrayType

from panelkit.errors import InvalidArgumentError
from panelkit.functions.frames import with_columns, to_aliased_columns
from panelkit.functions.numbers import array_of
from panelkit.operators.sampling import sample_rows
from panelkit.session import compute_num_tasks

MIN_ROWS_PER_RANGE = 5_000
MAX_RANGES = 50_000
SAMPLED_KEYS_PER_RANGE = 40

# A slice that ends within this many rows is served by a top-k scan.
SHALLOW_SLICE_ROWS = 10_000

# Prefix sums for each running total: its value before each range, followed by the grand total.
_Offsets = Mapping[str, Sequence[int]]


def with_running_totals(
    frame: DataFrame, order: Sequence[str], exprs: Mapping[str, str]
) -> DataFrame:
    """Add a running total of each named integer expression in sort order, excluding the current row."""
    return _add_running_totals(
        *_assign_ranges(frame, order, exprs, frame.count()), order, exprs
    )


def with_row_index(
    frame: DataFrame, order: Sequence[str], name: str, start: int = 0
) -> DataFrame:
    """Add a consecutive row index in sort order, beginning at ``start``."""
    return with_columns(
        with_running_totals(frame, order, {name: "1"}), {name: f"{name} + {start}"}
    )


def slice_rows(
    frame: DataFrame,
    order: Sequence[str],
    skip: int,
    limit: int,
    rows: int | None = None,
) -> DataFrame:
    """Return the ``limit`` rows at offset ``skip`` in the sort order, sorting only the ranges that contain them.

    Pass the row count as ``rows`` to avoid an extra ``count()``.
    """
    if skip < 0 or limit < 0:
        raise InvalidArgumentError("Skip and limit must not be negative.")
    if skip + limit <= SHALLOW_SLICE_ROWS:
        return frame.orderBy(*order).offset(skip).limit(limit)
    exprs = {"_index": "1"}
    ranged_df, offsets = _assign_ranges(
        frame, order, exprs, frame.count() if rows is None else rows
    )
    spans = enumerate(pairwise(offsets["_index"]))
    overlapping_ranges = [
        range_id
        for range_id, (start, end) in spans
        if start < skip + limit and end > skip
    ]
    indexed_df = _add_running_totals(
        ranged_df.filter(col("_range").isin(overlapping_ranges)), offsets, order, exprs
    )
    return indexed_df.filter(f"_index >= {skip} AND _index < {skip + limit}").drop(
        "_index"
    )


def _assign_ranges(
    frame: DataFrame, order: Sequence[str], exprs: Mapping[str, str], rows: int
) -> tuple[DataFrame, _Offsets]:
    """Add each row's ``_range`` ID and compute the per-range offsets for each expression."""
    bounds = _sample_range_bounds(frame.select(*order), rows)
    ranged_df = frame.withColumn("_range", _range_number(frame, order, bounds))
    sums_df = ranged_df.groupBy("_range").agg(
        *to_aliased_columns({name: f"sum({sql})" for name, sql in exprs.items()})
    )
    totals = {row["_range"]: row for row in sums_df.collect()}
    offsets = {
        name: [
            0,
            *accumulate(
                totals[range_id][name] if range_id in totals else 0
                for range_id in range(len(bounds) + 1)
            ),
        ]
        for name in exprs
    }
    return ranged_df, offsets


def _sample_range_bounds(keys_df: DataFrame, rows: int) -> list[str]:
    """Return ascending boundary keys, as JSON, that split the rows about evenly into at least two ranges."""
    num_ranges = max(
        2,
        min(
            MAX_RANGES,
            compute_num_tasks(keys_df.sparkSession, rows, MIN_ROWS_PER_RANGE),
        ),
    )
    sample_df = sample_rows(
        keys_df,
        keys_df.columns,
        num_ranges * SAMPLED_KEYS_PER_RANGE,
        seed=0,
        population=rows,
    )
    sorted_keys = (
        sample_df.orderBy(*keys_df.columns).select(to_json(struct("*"))).collect()
    )
    return [
        key for (key,) in sorted_keys[SAMPLED_KEYS_PER_RANGE::SAMPLED_KEYS_PER_RANGE]
    ]


def _range_number(
    frame: DataFrame, order: Sequence[str], cuts: Sequence[str]
) -> Column:
    """Return the number of range bounds at or below each row's sort key, using binary search on a literal array."""
    bounds = from_json(
        lit(f"[{','.join(cuts)}]"), ArrayType(frame.select(*order).schema)
    )
    strides = expr(
        array_of(str(1 << bit) for bit in reversed(range(len(cuts).bit_length() or 1)))
    )
    sort_key = struct(*order)

    def advance_search(idx: Column, stride: Column) -> Column:
        next_idx = idx + stride
        return when(try_element_at(bounds, next_idx) <= sort_key, next_idx).otherwise(
            idx
        )

    return aggregate(strides, lit(0), advance_search)


def _add_running_totals(
    ranged_df: DataFrame,
    offsets: _Offsets,
    order: Sequence[str],
    exprs: Mapping[str, str],
) -> DataFrame:
    window = (
        f"(PARTITION BY _range ORDER BY {', '.join(order)} ROWS UNBOUNDED PRECEDING)"
    )
    total_exprs = {
        name: f"{array_of(f'{offset}L' for offset in offsets[name])}[_range] + sum({sql}) OVER {window} - ({sql})"
        for name, sql in exprs.items()
    }
    # Use one partition per range. Hash partitioning would put several ranges in some partitions and leave others empty.
    num_ranges = max(map(len, offsets.values())) - 1
    return with_columns(
        ranged_df.repartitionById(num_ranges, "_range"), total_exprs
    ).drop("_range")

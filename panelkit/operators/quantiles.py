"""Exact quantiles of many columns at once, for tables of any size.

Spark's built-in ``median`` and ``percentile`` collect every distinct value of a column in one task. Here each pass
builds a histogram with a bounded number of ordered buckets, and the next pass refines only the bucket that contains
the target rank. This takes two passes for up to tens of millions of rows, and usually three for larger tables.
"""

import math
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

from pyspark.sql import DataFrame, Row

from panelkit.functions.frames import with_columns, to_aliased_columns
from panelkit.functions.numbers import array_of, is_finite, literal

# The relative rank error of an approximate quantile is at most 1 / SKETCH_ACCURACY.
SKETCH_ACCURACY = 1000

# A bucket with up to this many values is ranked exactly; a larger one is split into equal-width sub-buckets.
MAX_VALUES_RANKED = 1_000_000
PARTS_PER_BUCKET = 100_000

# The first pass uses log-scale buckets 2% wide. 150,000 of them cover all doubles, so the range need not be known.
_MAGNITUDE = "if(value = 0, 0, floor(signum(value) * 50 * (ln(abs(value)) + 750)))"


@dataclass(frozen=True)
class ColumnStats:
    """The count, minimum, maximum and one quantile of a column's finite values."""

    count: int = 0
    minimum: float | None = None
    quantile: float | None = None
    maximum: float | None = None


class _QuantileSearch(NamedTuple):
    """A bucket's bounds and size, and the target position within it, which may lie between two ranks."""

    minimum: float
    maximum: float
    size: int
    position: float


def unpivot_finite_values(frame: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Unpivot to one row per finite ``value``, with ``slot`` as the index of its source column in ``columns``."""
    return frame.selectExpr(f"posexplode({array_of(columns)}) AS (slot, value)").filter(
        is_finite("value")
    )


def approximate_medians(frame: DataFrame, columns: Sequence[str]) -> dict[str, float]:
    """Estimate the median of each column that has finite values, in one pass with a rank error of at most 0.1%."""
    agg_exprs = {"median": f"approx_percentile(value, 0.5, {SKETCH_ACCURACY})"}
    rows = (
        unpivot_finite_values(frame, columns)
        .groupBy("slot")
        .agg(*to_aliased_columns(agg_exprs))
        .collect()
    )
    return {columns[row.slot]: row.median for row in rows}


def exact_quantiles(
    frame: DataFrame, columns: Sequence[str], probability: float = 0.5
) -> dict[str, ColumnStats]:
    """Compute each column's statistics, including its linearly interpolated quantile (the median by default)."""
    column_stats = dict.fromkeys(columns, ColumnStats())
    if not columns:
        return column_stats
    target_buckets = _find_buckets(
        unpivot_finite_values(frame, columns),
        columns,
        _MAGNITUDE,
        f"{literal(probability)} * (total - 1)",
    )
    for name, (bucket, *_) in target_buckets.items():
        column_stats[name] = ColumnStats(
            bucket.total, minimum=bucket.lowest, maximum=bucket.highest
        )
    while target_buckets:
        searches = {}
        for name, buckets in target_buckets.items():
            first, last = buckets[0], buckets[-1]
            rank, fraction = divmod(first.position, 1)
            lower = _value_at_rank(first, rank)
            upper = _value_at_rank(last, math.ceil(first.position))
            if lower is None or upper is None:
                searches[name] = _QuantileSearch(
                    first.minimum,
                    first.maximum,
                    first.size,
                    first.position - first.first_rank,
                )
            else:
                interpolated = lower * (1 - fraction) + upper * fraction
                column_stats[name] = replace(
                    column_stats[name], quantile=min(max(interpolated, lower), upper)
                )
        target_buckets = _refine_buckets(frame, searches) if searches else {}
    return column_stats


def _refine_buckets(
    frame: DataFrame, searches: Mapping[str, _QuantileSearch]
) -> dict[str, list[Row]]:
    low, high, size, position = (
        f"{array_of(map(literal, field))}[slot]" for field in zip(*searches.values())
    )
    sub_bucket = f"floor((value - {low}) / ({high} - {low}) * {PARTS_PER_BUCKET})"
    in_bucket_df = unpivot_finite_values(frame, list(searches)).filter(
        f"value >= {low} AND value <= {high}"
    )
    return _find_buckets(
        in_bucket_df,
        list(searches),
        f"if({size} <= {MAX_VALUES_RANKED}, value, {sub_bucket})",
        position,
    )


def _find_buckets(
    cells: DataFrame, columns: Sequence[str], bucket: str, position: str
) -> dict[str, list[Row]]:
    """Build a histogram by ``bucket`` and collect each column's one or two buckets around ``position``, in order."""
    agg_exprs = {"size": "count(*)", "minimum": "min(value)", "maximum": "max(value)"}
    window_exprs = {
        "first_rank": "sum(size) OVER (PARTITION BY slot ORDER BY bucket) - size",
        "total": "sum(size) OVER (PARTITION BY slot)",
        "lowest": "min(minimum) OVER (PARTITION BY slot)",
        "highest": "max(maximum) OVER (PARTITION BY slot)",
    }
    histogram_df = with_columns(
        cells.groupBy("slot", *to_aliased_columns({"bucket": bucket})).agg(
            *to_aliased_columns(agg_exprs)
        ),
        window_exprs,
    )
    target_df = with_columns(histogram_df, {"position": position}).filter(
        "position > first_rank - 1 AND position < first_rank + size"
    )
    target_buckets = defaultdict(list)
    for row in sorted(target_df.collect()):
        target_buckets[columns[row.slot]].append(row)
    return target_buckets


def _value_at_rank(bucket: Row, rank: float) -> float | None:
    """Return the value at ``rank`` if the bucket's bounds determine it, otherwise ``None``."""
    if rank == bucket.first_rank or bucket.minimum == bucket.maximum:
        return bucket.minimum
    return bucket.maximum if rank == bucket.first_rank + bucket.size - 1 else None

"""Interpolation, lags and rolling statistics for series of any length.

A window partitioned by series would send a whole series to one task. Instead, rows get a global index and are split
into equal chunks, each containing many short series or a segment of a long one. Windows stay within a chunk and need
little from outside it: copies of the few preceding rows and, for a series that crosses a chunk boundary, its start
index and its nearest observation on either side, however many chunks away that is.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from panelkit.errors import InvalidArgumentError
from panelkit.functions.frames import with_columns, to_aliased_columns
from panelkit.operators.ordering import with_row_index
from panelkit.session import compute_num_tasks
from panelkit.storage.scratch import materialize

MIN_ROWS_PER_CHUNK = 5_000
# At most two series cross a chunk's boundaries, each with seven numbers of state, so the broadcast stays within 10 MB.
MAX_CHUNKS = 50_000


def with_history(df: DataFrame, steps: int) -> DataFrame:
    """Add a per-series ``row_index``, an interpolated ``value``, and features from the previous ``steps`` rows.

    ``df`` should be materialized, with one row per ``series`` and ``time`` and a finite or null ``observed``. Nulls
    are linearly interpolated by row position; leading and trailing nulls take the nearest observation.
    ``lag1``, ``lag2``, etc. hold the lagged values and ``value_change`` the difference from ``lag1``. Given at least
    two lags, ``roll<steps>_mean`` and ``roll<steps>_std`` hold their mean and sample standard deviation.
    """
    if steps < 1:
        raise InvalidArgumentError("A history must look at least one step back.")
    indexed_df = materialize(with_row_index(df, ["series", "time"], "place"))
    num_rows = indexed_df.count()
    chunk_size = max(
        steps,
        math.ceil(
            num_rows
            / min(
                MAX_CHUNKS,
                compute_num_tasks(df.sparkSession, num_rows, MIN_ROWS_PER_CHUNK),
            )
        ),
    )
    num_chunks = max(1, math.ceil(num_rows / chunk_size))
    chunk_exprs = {
        "observation": "if(observed IS NULL, NULL, (place, observed))",
        "own_chunk": f"int(place DIV {chunk_size})",
        "last_chunk": f"int(least((place + {steps}) DIV {chunk_size}, {num_chunks - 1}))",
    }
    chunked_df = with_columns(
        with_columns(indexed_df, chunk_exprs),
        {"chunk": "explode(sequence(own_chunk, last_chunk))"},
    )

    # Use a running window frame in both directions: Spark would rescan an UNBOUNDED FOLLOWING frame for every row.
    last_non_null = "last(observation, true)"
    backfilled_df = with_columns(
        chunked_df.repartitionById(num_chunks, "chunk"),
        {"after": f"{last_non_null} {_chunk_window('DESC')}"},
    )
    neighbours_df = with_columns(
        backfilled_df,
        {
            "before": f"{last_non_null} {_chunk_window()}",
            "first_place": f"first(place) {_chunk_window()}",
        },
    )
    joined_df = neighbours_df.join(
        broadcast(_chunk_boundary_state(chunked_df, chunk_size)),
        ["chunk", "first_place"],
        "left",
    )
    resolved_df = with_columns(
        joined_df,
        {side: f"coalesce({side}, far_{side})" for side in ("before", "after")},
    )
    numerator = "(after.observed - before.observed) * (place - before.place)"
    interpolated = (
        f"before.observed + try_divide({numerator}, after.place - before.place)"
    )
    filled_df = with_columns(
        resolved_df,
        {
            "value": f"coalesce(observed, {interpolated}, before.observed, after.observed)"
        },
    )

    rolling_window = _chunk_window(
        frame=f"ROWS BETWEEN {steps} PRECEDING AND 1 PRECEDING"
    )
    feature_exprs = {
        **{
            f"lag{step}": f"lag(value, {step}) {_chunk_window(frame='')}"
            for step in range(1, steps + 1)
        },
        f"roll{steps}_mean": f"if(count(value) {rolling_window} < 2, NULL, avg(value) {rolling_window})",
        f"roll{steps}_std": f"stddev_samp(value) {rolling_window}",
    }
    row_index = "place - coalesce(series_start, first_place) AS row_index"
    deduped_df = with_columns(filled_df, feature_exprs).filter("chunk = own_chunk")
    return deduped_df.selectExpr(
        "series",
        "time",
        row_index,
        "observed",
        "value",
        *feature_exprs,
        "value - lag1 AS value_change",
    )


def _chunk_window(
    direction: str = "ASC", frame: str = "ROWS UNBOUNDED PRECEDING"
) -> str:
    return f"OVER (PARTITION BY chunk, series ORDER BY place {direction} {frame})"


def _chunk_boundary_state(chunked_df: DataFrame, size: int) -> DataFrame:
    """Return cross-chunk state for the series at each chunk's boundaries, keyed by ``chunk`` and ``first_place``."""

    def build_cross_chunk_window(direction: str) -> str:
        return f"OVER (PARTITION BY series ORDER BY chunk {direction} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"

    agg_exprs = {
        "first_place": "min(place)",
        "at_an_end": f"bool_or(chunk = own_chunk AND place % {size} IN (0, {size - 1}))",
        "earliest": "min(observation) FILTER (WHERE chunk = own_chunk)",
        "latest": "max(observation) FILTER (WHERE chunk = last_chunk)",
    }
    state_exprs = {
        "series_start": f"min(first_place) {build_cross_chunk_window('ASC')}",
        "far_before": f"max(latest) {build_cross_chunk_window('ASC')}",
        "far_after": f"min(earliest) {build_cross_chunk_window('DESC')}",
    }
    segments_df = (
        chunked_df.groupBy("series", "chunk")
        .agg(*to_aliased_columns(agg_exprs))
        .filter("at_an_end")
    )
    return with_columns(segments_df, state_exprs).select(
        "chunk", "first_place", *state_exprs
    )

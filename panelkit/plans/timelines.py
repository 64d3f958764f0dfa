"""Build features for time series that are indexed by date or timestamp and may not fit on a single machine."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from panelkit.errors import InvalidArgumentError
from panelkit.functions.frames import with_columns, to_aliased_columns, quoted
from panelkit.functions.numbers import finite_or_null
from panelkit.operators.calendars import TIME_TYPES, Calendar, with_missing_steps
from panelkit.operators.long_series import with_history
from panelkit.sources.columns import require_columns
from panelkit.sources.inputs import read_all_columns
from panelkit.storage.folders import Folder
from panelkit.storage.scratch import materialize, passing_scratch
from panelkit.storage.tables import StoredTable


def build_series_features(
    source: Folder,
    output: Folder,
    series: Sequence[str],
    time: str,
    value: str,
    steps: int = 3,
    every: int | None = None,
) -> DataFrame:
    """Fill gaps in time series, compute lags, rolling statistics and changes, and write the result.

    Lags and gaps are measured in rows or, if ``every`` is set, in calendar steps of that many seconds, days or units.
    """
    return store_series_features(
        read_all_columns(source), output, series, time, value, steps, every
    )


@passing_scratch()
def store_series_features(
    rows: DataFrame,
    output: Folder,
    series: Sequence[str],
    time: str,
    value: str,
    steps: int = 3,
    every: int | None = None,
) -> DataFrame:
    """Write and return one row per series and distinct time, with the columns of ``long_series.with_history``.

    The ``series`` columns form the series key. ``time`` holds dates, timestamps, integers or ISO strings, which are
    parsed as timestamps. Rows with a null key column or time are dropped. ``observed`` is the mean of the finite values
    at each time, including duplicates. It is partially aggregated before the shuffle, so many rows can share a time.

    If ``every`` is set, times are bucketed into ``Calendar`` steps of that length and reported as the start of the
    step. Steps missing from a series are added as rows with a null ``observed``.
    """
    require_columns(rows, [*series, time, value])
    ((_, time_type),) = rows.select(quoted(time)).dtypes
    if not series or time_type not in (*TIME_TYPES, "string"):
        raise InvalidArgumentError(
            f"Name at least one series column, and a time column of {', '.join(TIME_TYPES)}."
        )
    time_expr = (
        f"try_cast({quoted(time)} AS TIMESTAMP)"
        if time_type == "string"
        else quoted(time)
    )
    key_exprs = {f"part{index}": quoted(name) for index, name in enumerate(series)}
    valid_rows = rows.filter(
        " AND ".join(f"{expr} IS NOT NULL" for expr in (*key_exprs.values(), time_expr))
    )
    value_expr = finite_or_null(f"try_cast({quoted(value)} AS DOUBLE)")
    calendar = (
        None
        if every is None
        else Calendar("timestamp" if time_type == "string" else time_type, every)
    )
    bucket_expr = calendar.step_of(time_expr) if calendar else time_expr
    samples = valid_rows.select(
        *to_aliased_columns({**key_exprs, "time": bucket_expr, "number": value_expr})
    )
    means = samples.groupBy(*key_exprs, "time").agg(
        *to_aliased_columns({"observed": "avg(number)"})
    )
    points = materialize(
        means.selectExpr(
            f"struct({', '.join(key_exprs)}) AS series", "time", "observed"
        )
    )
    features = _build_history_features(points, steps, calendar).selectExpr(
        "series.*", "* EXCEPT (series)"
    )
    output_cols = [*series, time, *features.columns[len(series) + 1 :]]
    if len({name.lower() for name in output_cols}) < len(output_cols):
        raise InvalidArgumentError(
            f"The result would have a column twice: {', '.join(output_cols)}."
        )
    return StoredTable(output).replace(features.toDF(*output_cols))


def _build_history_features(
    points: DataFrame, steps: int, calendar: Calendar | None
) -> DataFrame:
    if calendar is None:
        return with_history(points, steps)
    return with_columns(
        with_history(materialize(with_missing_steps(points)), steps),
        {"time": calendar.start_of("time")},
    )

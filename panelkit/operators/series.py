"""Window operators over each entity's yearly series.

An entity has at most one row per ``year``, so a series stays short however large the panel grows. All
operators partition only by the entity, so chaining them requires a single shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from panelkit.functions.frames import with_columns


def interpolate(
    df: DataFrame, entity: str, columns: Sequence[str], by_calendar: bool = False
) -> DataFrame:
    """Linearly interpolate nulls within each series. Leading and trailing nulls take the nearest value.

    Rows are treated as equally spaced unless ``by_calendar`` is set, which measures distance in years.
    """
    indexed_df = with_columns(
        df,
        {
            "_step": (
                "bigint(year)"
                if by_calendar
                else f"row_number() {_year_window(entity)}"
            )
        },
    )
    # Use a running window frame in both directions: Spark would rescan an UNBOUNDED FOLLOWING frame for every row.
    neighbour_exprs = {}
    for side, direction in (("before", "ASC"), ("after", "DESC")):
        running_window = f"OVER (PARTITION BY {entity} ORDER BY _step {direction} ROWS UNBOUNDED PRECEDING)"
        for name in columns:
            neighbour_exprs[f"_{name}_{side}"] = f"last({name}, true) {running_window}"
            neighbour_exprs[f"_{name}_step_{side}"] = (
                f"last(if({name} IS NULL, NULL, _step), true) {running_window}"
            )

    def build_fill_expr(name: str) -> str:
        before = f"_{name}_before"
        after = f"_{name}_after"
        start = f"_{name}_step_before"
        end = f"_{name}_step_after"
        interpolated = f"{before} + try_divide(({after} - {before}) * (_step - {start}), {end} - {start})"
        return f"coalesce({name}, {interpolated}, {before}, {after})"

    return with_columns(indexed_df, neighbour_exprs).selectExpr(
        *(
            f"{build_fill_expr(name)} AS {name}" if name in columns else name
            for name in df.columns
        )
    )


def add_missing_years(df: DataFrame, entity: str, columns: Sequence[str]) -> DataFrame:
    """Insert a row of nulls, flagged as ``added``, for each year missing within a series."""
    spans_df = with_columns(
        df, {"_until": f"coalesce(lead(year) {_year_window(entity)} - 1, year)"}
    )
    years_df = spans_df.selectExpr("*", "explode(sequence(year, _until)) AS _year")
    flagged_df = with_columns(years_df, {"added": "_year != year"})
    return flagged_df.selectExpr(
        entity,
        "_year AS year",
        "added",
        *(f"if(added, NULL, {name}) AS {name}" for name in columns),
    )


def earlier_value(
    column: str, entity: str, steps: int, by_calendar: bool = False
) -> str:
    """Return SQL for the column lagged by ``steps``.

    A step is one row of the series. With ``by_calendar`` it is one year, and a missing year gives null.
    """
    if by_calendar:
        return f"first({column}) {_trailing_window(entity, steps, steps, by_calendar)}"
    return f"lag({column}, {steps}) {_year_window(entity)}"


def trailing_mean(
    column: str, entity: str, steps: int, by_calendar: bool = False
) -> str:
    """Return SQL for the rolling mean over the previous ``steps``, null with fewer than two values."""
    mean = f"avg({column}) {_trailing_window(entity, steps, 1, by_calendar)}"
    return f"if({trailing_deviation(column, entity, steps, by_calendar)} IS NULL, NULL, {mean})"


def trailing_deviation(
    column: str, entity: str, steps: int, by_calendar: bool = False
) -> str:
    """Return SQL for the sample standard deviation over the previous ``steps``, null with fewer than two values."""
    return f"stddev_samp({column}) {_trailing_window(entity, steps, 1, by_calendar)}"


def _trailing_window(entity: str, max_lag: int, min_lag: int, by_calendar: bool) -> str:
    frame_type = "RANGE" if by_calendar else "ROWS"
    return _year_window(
        entity, f"{frame_type} BETWEEN {max_lag} PRECEDING AND {min_lag} PRECEDING"
    )


def _year_window(entity: str, frame: str = "") -> str:
    return f"OVER (PARTITION BY {entity} ORDER BY bigint(year) {frame})"

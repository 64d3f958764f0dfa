"""DuckDB reference SQL for the event time series queries."""

_UTC_DAY = "make_timestamp(epoch_us(ts))::DATE"
_DENSE_DAILY_POINTS = """(
                SELECT user_id, event_type, min(day) + unnest(generate_series(0, max(day) - min(day)))::INT AS day
                FROM points GROUP BY user_id, event_type
            ) LEFT JOIN points USING (user_id, event_type, day)"""


def _series_features(
    series_keys: str, time_column: str, time_expr: str, points_sql: str = "points"
) -> str:
    window_spec = f"PARTITION BY {series_keys} ORDER BY {time_column}"
    return f"""
        WITH points AS (
            SELECT {series_keys}, {time_expr} AS {time_column}, avg(value) FILTER (isfinite(value)) AS observed
            FROM events GROUP BY ALL
        ),
        numbered AS (
            SELECT *, row_number() OVER ({window_spec}) - 1 AS row_index
            FROM {points_sql} WHERE COLUMNS(* EXCLUDE (observed)) IS NOT NULL
        ),
        neighboured AS (
            SELECT *,
                arg_max(observed, row_index) OVER earlier AS a,
                arg_min(observed, row_index) OVER later AS b,
                max(row_index) FILTER (observed IS NOT NULL) OVER earlier AS p,
                min(row_index) FILTER (observed IS NOT NULL) OVER later AS q
            FROM numbered WINDOW earlier AS ({window_spec}), later AS ({window_spec} DESC)
        ),
        filled AS (
            SELECT *, coalesce(observed, a + (b - a) * (row_index - p) / nullif(q - p, 0), a, b) AS value
            FROM neighboured
        )
        SELECT {series_keys}, {time_column}, row_index, observed, value,
            lag(value, 1) OVER series AS lag1, lag(value, 2) OVER series AS lag2, lag(value, 3) OVER series AS lag3,
            CASE WHEN lag2 IS NOT NULL THEN list_avg([lag1, lag2, lag3]) END AS roll3_mean,
            list_stddev_samp([lag1, lag2, lag3]) AS roll3_std,
            value - lag1 AS value_change
        FROM filled WINDOW series AS ({window_spec})"""


INSTANT_FEATURES = _series_features(
    "event_type", "ts", "make_timestamptz(epoch_us(ts))"
)
DAILY_FEATURES = _series_features("user_id, event_type", "day", _UTC_DAY)
CALENDAR_DAY_FEATURES = _series_features(
    "user_id, event_type", "day", _UTC_DAY, _DENSE_DAILY_POINTS
)

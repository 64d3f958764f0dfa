"""DuckDB reference SQL for the feature engineering, split and standardisation queries."""

from panelkit.domain import BASE_INDICATORS
from panelkit.plans.features import PANEL_PREDICTORS
from panelkit.queries.common_sql import (
    format_each,
    finite_columns,
    unpivot_sql,
    pivot_sql,
)

_CLEAN = f"(SELECT country, year, {finite_columns(['esg_score', *BASE_INDICATORS])} FROM country_panel)"
_ROLLING = """
    CASE WHEN count({0}) OVER last_three >= 2 THEN avg({0}) OVER last_three END AS {0}_roll3_mean,
    stddev_samp({0}) OVER last_three AS {0}_roll3_std"""
_ROW_LAGS = format_each("lag({{0}}, {0}) OVER series AS {{0}}_lag{0}", (1, 2, 3))
_YEAR_LAGS = format_each("max({{0}}) OVER back{0} AS {{0}}_lag{0}", (1, 2, 3))

_UNFILLED = f"""
    history AS (
        SELECT *, {format_each(_ROW_LAGS + "," + _ROLLING, BASE_INDICATORS)},
            lag(esg_score, 1) OVER series AS esg_lag1, lag(esg_score, 2) OVER series AS esg_lag2,
            esg_score - lag(esg_score, 1) OVER series AS esg_yoy_change
        FROM {_CLEAN}
        WINDOW series AS (PARTITION BY country ORDER BY year),
            last_three AS (PARTITION BY country ORDER BY year ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING)
    ),
    unfilled AS MATERIALIZED (
        SELECT * FROM history
        WHERE esg_score + esg_lag1 + esg_lag2 IS NOT NULL AND list_count([{", ".join(PANEL_PREDICTORS)}]) >= 0.7 * 69
    )"""

FEATURE_PANEL = f"""
    WITH {_UNFILLED}
    SELECT country, year, esg_score, {format_each("coalesce({0}, median({0}) OVER ()) AS {0}", PANEL_PREDICTORS)}
    FROM unfilled"""

FEATURE_CENSUS = f"""
    WITH {_UNFILLED}, cells AS ({unpivot_sql("unfilled", "year", PANEL_PREDICTORS)})
    SELECT name AS feature,
        CASE
            WHEN contains(name, '_lag') THEN 'lag' WHEN contains(name, '_roll') THEN 'rolling'
            WHEN name = 'esg_yoy_change' THEN 'change' ELSE 'base'
        END AS family,
        (count(*) OVER (PARTITION BY family))::INT AS family_size,
        count(year) AS kept_rows, count(year) - count(value) AS missing, median(value) AS fill_value
    FROM (SELECT unnest({list(PANEL_PREDICTORS)}) AS name) LEFT JOIN cells USING (name)
    GROUP BY name"""

CALENDAR_FEATURES = f"""
    SELECT country, year, {format_each(_YEAR_LAGS + "," + _ROLLING, BASE_INDICATORS)},
        max(esg_score) OVER back1 AS esg_lag1, max(esg_score) OVER back2 AS esg_lag2
    FROM {_CLEAN}
    WINDOW series AS (PARTITION BY country ORDER BY year::BIGINT),
        {format_each("back{0} AS (series RANGE BETWEEN {0} PRECEDING AND {0} PRECEDING)", (1, 2, 3))},
        last_three AS (series RANGE BETWEEN 3 PRECEDING AND 1 PRECEDING)"""


def _with_split(relation: str) -> str:
    return f"""
        SELECT *, 100 * esg_score AS target,
            CASE WHEN year > 2018 THEN 'test' WHEN row_index < floor(0.9 * n) THEN 'fit' ELSE 'validation' END AS split
        FROM (
            SELECT *, count(*) FILTER (year <= 2018) OVER () AS n,
                CASE WHEN year <= 2018 THEN row_number() OVER (PARTITION BY year <= 2018 ORDER BY country, year) - 1 END
                    AS row_index
            FROM {relation} WHERE esg_score IS NOT NULL
        )"""


SPLIT_ROWS = (
    f"SELECT country, year, split, row_index, target FROM ({_with_split(_CLEAN)})"
)

_INPUTS = (*BASE_INDICATORS, "regulatory_quality")

STANDARDIZED_ROWS = f"""
    WITH dense AS (
        SELECT *, (rule_of_law + control_of_corruption) / 2 AS regulatory_quality FROM {_CLEAN}
        WHERE list_count([{", ".join(_INPUTS)}]) >= 9
    ),
    kept AS MATERIALIZED ({_with_split("dense")}),
    cells AS (
        SELECT * REPLACE (coalesce(value, median(value) OVER (PARTITION BY name)) AS value)
        FROM ({unpivot_sql("kept", "country, year, split, target", _INPUTS)})
    ),
    moments AS (
        SELECT name, avg(value) AS mean,
            CASE WHEN min(value) = max(value) THEN 1 ELSE stddev_pop(value) END AS deviation
        FROM cells WHERE split = 'fit' GROUP BY name
    )
    SELECT country, year, split, target, {pivot_sql(_INPUTS, "(value - mean) / deviation")}
    FROM cells LEFT JOIN moments USING (name) GROUP BY ALL"""

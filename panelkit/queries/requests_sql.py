"""DuckDB reference SQL for the scoring request queries."""

from panelkit.domain import (
    BASE_INDICATORS,
    MEASURE_ALIASES,
    REQUEST_FIELDS,
    REQUEST_RANGES,
)
from panelkit.queries.common_sql import format_each, finite_columns, unpivot_sql

_REQUESTS = "(SELECT DISTINCT ON (request_id) * FROM score_requests)"
_PREDICTOR_REQUEST_FIELDS = {
    name: MEASURE_ALIASES.get(name, name)
    for name in (*BASE_INDICATORS, "regulatory_quality")
}
_LIMITS = ", ".join(
    f"('{name}', {low}::DOUBLE, {high}::DOUBLE)"
    for name, (low, high) in REQUEST_RANGES.items()
)

FIELDS_WITH_LIMITS = f"""
    limits(name, min_allowed, max_allowed) AS (VALUES {_LIMITS}),
    fields AS (
        SELECT *, value < min_allowed OR value > max_allowed AS offends
        FROM limits LEFT JOIN ({unpivot_sql(_REQUESTS, "request_id, received_at", REQUEST_RANGES)}) USING (name)
    )"""

TILES_AND_INSIGHTS = f"""
    SELECT request_id,
        50 + 5 * (rule_of_law + control_of_corruption + political_stability) AS governance_score,
        (100 - least(pm25_level, 100) + renewable_energy_pct) / 2 AS environmental_score,
        50 * (least(life_expectancy / 90, 1) + least(health_expenditure / 20, 1)) AS social_score,
        CASE WHEN life_expectancy >= 72 THEN 'above' ELSE 'below' END AS life_insight,
        CASE WHEN pm25_level < 25 THEN 'healthy' ELSE 'concerning' END AS air_insight,
        CASE WHEN government_effectiveness >= 0 THEN 'above' ELSE 'below' END AS governance_insight
    FROM (SELECT request_id, {finite_columns(REQUEST_FIELDS, "0")} FROM {_REQUESTS})"""

RESOLVED_PREDICTORS = f"""
    SELECT request_id, {", ".join(f"coalesce({field}, 0) AS {name}" for name, field in _PREDICTOR_REQUEST_FIELDS.items())},
        0::DOUBLE AS esg_lag1, 0::DOUBLE AS esg_lag2,
        2 + {format_each("({0} IS NULL)::INT", _PREDICTOR_REQUEST_FIELDS.values(), " + ")} AS defaulted
    FROM (SELECT request_id, {finite_columns(REQUEST_FIELDS)} FROM {_REQUESTS})"""

RANGE_VIOLATIONS = f"""
    WITH {FIELDS_WITH_LIMITS}
    SELECT name AS field, min_allowed, max_allowed, count(request_id) - count(value) AS missing,
        count(*) FILTER (value < min_allowed) AS too_low, count(*) FILTER (value > max_allowed) AS too_high,
        count(*) FILTER (NOT offends) AS in_range,
        (SELECT count(DISTINCT request_id) FROM fields WHERE offends) AS invalid_requests
    FROM fields GROUP BY name, min_allowed, max_allowed"""

"""DuckDB reference SQL for the shock and policy study queries."""

from panelkit.domain import SHOCK_FEATURES
from panelkit.queries.common_sql import format_each, finite_columns

_LEVERS = [f"{name}_lag1" for name in SHOCK_FEATURES]
_INTERVENTIONS = f"""
    SELECT * FROM study_cases WHERE list_contains({_LEVERS}, feature) AND isfinite(delta) AND isfinite(weight)"""
_LAG_AND_CHANGE = (
    "lag({0}) OVER series AS {0}_lag1, {0} - lag({0}) OVER series AS {0}_yoy_shock"
)

# Expands each row into one row per scenario and adds the scenario columns.
_UNNEST_SCENARIOS = f"""
    unnest((
        SELECT list(scenario)
        FROM (SELECT min(case_id) AS scenario_id, feature, delta, weight FROM ({_INTERVENTIONS}) GROUP BY ALL) scenario
    ), recursive := true)"""

_LEVER = f"[{', '.join(_LEVERS)}][list_position({_LEVERS}, feature)]"
_EFFECTS = f"""
    100 * {_LEVER} AS feature_before, 100 * least(1, greatest(0, {_LEVER} + delta)) AS feature_after,
    100 * esg_score_proxy AS score_before, 100 * least(1, greatest(0, esg_score_proxy + delta * weight)) AS score_after,
    100 * delta * weight AS lift"""

OBSERVATIONS = f"""
    SELECT * FROM (
        SELECT *, {format_each(_LAG_AND_CHANGE, SHOCK_FEATURES)},
            lag(esg_score_proxy) OVER series AS esg_lag1
        FROM (SELECT country, year, {finite_columns([*SHOCK_FEATURES, "esg_score_proxy"])} FROM shock_panel)
        WINDOW series AS (PARTITION BY country ORDER BY year)
    ) WHERE COLUMNS(*) IS NOT NULL"""

COUNTERFACTUAL_CASES = f"""
    WITH observations AS MATERIALIZED ({OBSERVATIONS}),
    based AS (
        SELECT case_id, feature, delta, weight, o.year IS NULL AS used_fallback,
            CASE WHEN used_fallback THEN (SELECT max(struct_pack(country, year)) FROM observations)
                ELSE struct_pack(o.country, o.year) END AS baseline
        FROM ({_INTERVENTIONS}) LEFT JOIN observations o USING (country, year)
    )
    SELECT case_id, country AS baseline_country, year AS baseline_year, used_fallback, {_EFFECTS}
    FROM based JOIN observations ON country = baseline.country AND year = baseline.year"""

SCENARIO_SWEEP = f"""
    SELECT scenario_id, country, year, {_EFFECTS} FROM (SELECT *, {_UNNEST_SCENARIOS} FROM ({OBSERVATIONS}))"""

MOMENTUM_PATHS = f"""
    WITH RECURSIVE steps AS MATERIALIZED (
        SELECT *, {_UNNEST_SCENARIOS}
        FROM (
            SELECT country, year, esg_score_proxy AS s, row_number() OVER (PARTITION BY country ORDER BY year) AS step
            FROM shock_panel WHERE isfinite(esg_score_proxy)
        )
    ),
    path AS (
        SELECT scenario_id, country, year, step, s, least(1, greatest(0, s + delta * weight)) AS new_score
        FROM steps WHERE step = 1
        UNION ALL
        SELECT n.scenario_id, n.country, n.year, n.step, n.s,
            least(1, greatest(0, n.s + delta * weight + 0.4 * (p.new_score - p.s)))
        FROM path p JOIN steps n ON n.scenario_id = p.scenario_id AND n.country = p.country AND n.step = p.step + 1
    )
    SELECT scenario_id, country, year, 100 * s AS score_before, 100 * new_score AS score_after FROM path"""

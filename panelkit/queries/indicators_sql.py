"""DuckDB reference SQL for the queries on indicator extracts and readings."""

from panelkit.domain import INDICATORS, STUDY_YEARS
from panelkit.queries.common_sql import (
    category_of,
    format_each,
    interpolate_sql,
    pivot_sql,
)

_YEAR_CELL = (
    "SELECT extract_id, indicator_code, economy, {0} AS year, yr{0} AS value FROM indicator_extracts"
    " WHERE economy IS NOT NULL AND isfinite(yr{0})"
)
_FETCHED_CELLS = format_each(_YEAR_CELL, STUDY_YEARS, " UNION ALL ")

_EXTRACT_CELLS = f"""
    SELECT economy, indicator_code, name, year, arg_max(value, extract_id) AS value, max(extract_id) AS extract_id
    FROM ({_FETCHED_CELLS}) JOIN indicator_registry ON code = indicator_code
    GROUP BY ALL"""

WINNING_READINGS = """
    SELECT economy, indicator_code, name, year, value, reading_id, published_at
    FROM indicator_readings JOIN indicator_registry ON code = indicator_code
    WHERE economy IS NOT NULL AND year BETWEEN 2000 AND 2023 AND isfinite(value)
    QUALIFY row_number() OVER (PARTITION BY economy, name, year ORDER BY published_at DESC, reading_id DESC) = 1"""

_REVISED_CELLS = f"""
    SELECT economy, indicator_code, name, year, coalesce(r.value, x.value) AS value, x.value AS extract_value,
        reading_id
    FROM ({_EXTRACT_CELLS}) x FULL JOIN ({WINNING_READINGS}) r USING (economy, indicator_code, name, year)"""

PILLAR_MEANS = ", ".join(
    f"coalesce(avg(scaled) FILTER (pillar = '{p}'), 0.5) AS {p.lower()}_score"
    for p in "ESG"
)


def scaled_cells(relation: str) -> str:
    """Return SQL that adds the registry ``pillar`` and a min-max ``scaled`` value from 0 (worst) to 1 (best)."""
    return f"""
        SELECT *, CASE WHEN invert THEN 1 - unit ELSE unit END AS scaled
        FROM (
            SELECT *, CASE
                WHEN value IS NULL THEN NULL
                WHEN max(value) OVER whole - min(value) OVER whole < 1e-9 THEN 0.5
                ELSE (value - min(value) OVER whole) / (max(value) OVER whole - min(value) OVER whole)
            END AS unit
            FROM {relation} JOIN indicator_registry USING (name)
            WINDOW whole AS (PARTITION BY name)
        )"""


def _scored_panel(cells_sql: str) -> str:
    return f"""
        WITH cells AS ({cells_sql}),
        steps AS (
            SELECT *, row_number() OVER (PARTITION BY economy ORDER BY year) AS step
            FROM (SELECT DISTINCT economy, year FROM cells)
        ),
        grid AS (
            SELECT economy, year, step, name, value
            FROM (SELECT *, unnest((SELECT list(DISTINCT name) FROM cells)) AS name FROM steps)
            LEFT JOIN cells USING (economy, year, name)
        ),
        kept AS (
            SELECT * FROM ({interpolate_sql("grid", "economy", "step")})
            WINDOW own_row AS (PARTITION BY economy, year)
            QUALIFY 10 * count(filled) OVER own_row >= 6 * count(*) OVER own_row
        ),
        complete AS (
            SELECT economy, year, name, coalesce(filled, median(filled) OVER (PARTITION BY name)) AS value FROM kept
        )
        SELECT *, (e_score + s_score + g_score) / 3 AS esg_score
        FROM (
            SELECT economy, year, {pivot_sql(INDICATORS)}, {PILLAR_MEANS}
            FROM ({scaled_cells("complete")}) GROUP BY economy, year
        )"""


COUNTRY_PANEL = f"""
    SELECT economy, coalesce(name, economy) AS country, panel.* EXCLUDE (economy)
    FROM ({_scored_panel(_EXTRACT_CELLS)}) panel LEFT JOIN economies ON code = economy"""

LONG_EXTRACTS = f"SELECT economy, name AS indicator, year, value, extract_id FROM ({_EXTRACT_CELLS})"

SOURCE_STATUS = f"""
    WITH fetched AS (SELECT indicator_code, count(*) AS extract_rows FROM indicator_extracts GROUP BY ALL),
    reported AS (
        SELECT indicator_code, count(DISTINCT (economy, year)) AS cells, count(DISTINCT economy) AS economies,
            min(year) AS first_year, max(year) AS last_year
        FROM ({_FETCHED_CELLS}) GROUP BY ALL
    )
    SELECT coalesce(code, indicator_code) AS indicator_code, name AS indicator, pillar, invert,
        coalesce(extract_rows, 0) AS extract_rows, coalesce(cells, 0) AS cells, coalesce(economies, 0) AS economies,
        first_year, last_year,
        CASE WHEN code IS NULL THEN 'unregistered' WHEN cells > 0 THEN 'loaded' ELSE 'skipped' END AS status
    FROM fetched LEFT JOIN reported USING (indicator_code) FULL JOIN indicator_registry ON code = indicator_code"""

COVERAGE = f"""
    WITH shares AS (
        SELECT name AS indicator, year::INT AS year, count(economy) AS reporting,
            (SELECT count(DISTINCT economy) FROM indicator_extracts JOIN indicator_registry ON code = indicator_code)
                AS economies
        FROM (SELECT name, unnest(range(2000, 2024)) AS year FROM indicator_registry)
        LEFT JOIN ({_EXTRACT_CELLS}) USING (name, year)
        GROUP BY name, year
    )
    SELECT *, coalesce(reporting / nullif(economies, 0), 0) AS coverage FROM shares"""

READINGS_PANEL = f"""
    SELECT economy, coalesce(name, economy) AS country, panel.* EXCLUDE (economy)
    FROM (SELECT economy, year, {pivot_sql(INDICATORS)} FROM ({WINNING_READINGS}) GROUP BY ALL) panel
    LEFT JOIN economies ON code = economy"""

CURRENT_CELLS = f"""
    SELECT economy, indicator_code, year, value, extract_value, reading_id, CASE
        WHEN reading_id IS NULL THEN 'kept'
        WHEN extract_value IS NULL THEN 'inserted'
        WHEN value = extract_value THEN 'confirmed'
        ELSE 'revised'
    END AS outcome
    FROM ({_REVISED_CELLS})"""

REVISION_IMPACT = f"""
    SELECT economy, year, 100 * a.esg_score AS score_before, 100 * b.esg_score AS score_after,
        {category_of("score_before")} AS category_before, {category_of("score_after")} AS category_after
    FROM ({_scored_panel(_EXTRACT_CELLS)}) a FULL JOIN ({_scored_panel(_REVISED_CELLS)}) b USING (economy, year)"""

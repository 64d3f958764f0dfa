"""DuckDB reference SQL for the queries on the input country panel."""

from panelkit.domain import INDICATORS
from panelkit.queries.common_sql import (
    category_of,
    format_each,
    finite_columns,
    interpolate_sql,
    unpivot_sql,
    pivot_sql,
)
from panelkit.queries.indicators_sql import PILLAR_MEANS, scaled_cells

_CELLS = f"cells AS ({unpivot_sql('country_panel', 'country, year', INDICATORS)})"

PROFILE = f"""
    SELECT count(*) AS row_count, count(DISTINCT country) AS countries, min(year) AS first_year, max(year) AS last_year,
        min(esg_score) AS min_score, max(esg_score) AS max_score, count(*) - count(esg_score) AS unlabelled_rows,
        count(*) FILTER ({format_each("{0} IS NOT NULL", INDICATORS, " AND ")}) AS complete_rows,
        count(*) FILTER (year <= 2018) AS train_rows, count(*) FILTER (year > 2018) AS test_rows
    FROM (SELECT country, year, {finite_columns([*INDICATORS, "esg_score"])} FROM country_panel)"""

INDICATOR_STATISTICS = f"""
    WITH {_CELLS}
    SELECT name AS indicator, count(value) AS present, count(country) - count(value) AS missing,
        min(value) AS min_value, median(value) AS median_value, max(value) AS max_value, avg(value) AS mean_value,
        stddev_pop(value) AS std_value
    FROM (SELECT unnest({list(INDICATORS)}) AS name) LEFT JOIN cells USING (name)
    GROUP BY name"""

INTERPOLATED_BY_ROW = f"""
    WITH {_CELLS},
    steps AS (SELECT *, row_number() OVER (PARTITION BY country, name ORDER BY year) AS step FROM cells)
    SELECT country, year, {pivot_sql(INDICATORS, "filled")}, (count(filled) - count(value))::INT AS filled
    FROM ({interpolate_sql("steps", "country", "step")}) GROUP BY country, year"""

INTERPOLATED_BY_YEAR = f"""
    WITH years AS (
        SELECT country, unnest(range(min(year), max(year) + 1))::INT AS year
        FROM country_panel WHERE year BETWEEN 2000 AND 2023 GROUP BY country
    ),
    unbroken AS (SELECT *, p.year IS NULL AS added FROM years LEFT JOIN country_panel p USING (country, year)),
    cells AS ({unpivot_sql("unbroken", "country, year, added", INDICATORS)})
    SELECT country, year, added, {pivot_sql(INDICATORS, "filled")}
    FROM ({interpolate_sql("cells", "country", "year")}) GROUP BY ALL"""

DENSE_IMPUTED_ROWS = f"""
    WITH {_CELLS},
    kept AS (SELECT * FROM cells QUALIFY count(value) OVER (PARTITION BY country, year) >= 8)
    SELECT country, year, {pivot_sql(INDICATORS, "filled")}, (12 - count(value))::INT AS missing_before
    FROM (SELECT *, coalesce(value, median(value) OVER (PARTITION BY name)) AS filled FROM kept)
    GROUP BY country, year"""

SCALED_INDICATORS = f"""
    WITH {_CELLS}
    SELECT country, year, {pivot_sql(INDICATORS, "scaled")} FROM ({scaled_cells("cells")}) GROUP BY ALL"""

COMPOSITE_SCORES = f"""
    WITH {_CELLS},
    complete AS (SELECT * REPLACE (coalesce(value, median(value) OVER (PARTITION BY name)) AS value) FROM cells)
    SELECT *, (e_score + s_score + g_score) / 3 AS composite, {category_of("100 * composite")} AS performance_category
    FROM (SELECT country, year, {PILLAR_MEANS} FROM ({scaled_cells("complete")}) GROUP BY ALL)"""

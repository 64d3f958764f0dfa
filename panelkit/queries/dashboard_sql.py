"""DuckDB reference SQL for the dashboard queries."""

from panelkit.domain import MEASURES
from panelkit.queries.common_sql import category_of, finite_columns

_NUMERIC_COLUMNS = (*MEASURES, "esg_score")

CLEAN_RECORDS = f"SELECT id, country, year, {finite_columns(_NUMERIC_COLUMNS)}, is_anomaly FROM esg_records"

RECORDS_WITH_PILLARS = f"""
    SELECT *,
        (100 - least(pm25_level, 100) + least(renewable_energy_pct, 100)) / 2 AS environmental,
        50 * (least(life_expectancy / 90, 1) + least(health_expenditure / 20, 1)) AS social,
        least(100, greatest(0,
            50 + 5 * (government_effectiveness + rule_of_law + political_stability + control_of_corruption)
        )) AS governance
    FROM (SELECT id, country, year, is_anomaly, {finite_columns(_NUMERIC_COLUMNS, "0")} FROM esg_records)"""

CATEGORY_COUNTS = """
    count(*) FILTER (esg_score >= 75) AS good, count(*) FILTER (esg_score >= 50 AND esg_score < 75) AS moderate,
    count(*) FILTER (esg_score < 50) AS poor"""

OVERVIEW = f"""
    SELECT count(*) AS records, count(*) FILTER (is_anomaly) AS anomalies,
        coalesce(100 * avg(is_anomaly::INT), 0) AS anomaly_pct, coalesce(avg(esg_score), 0) AS avg_esg,
        coalesce(avg(environmental), 0) AS avg_environmental, coalesce(avg(social), 0) AS avg_social,
        coalesce(avg(governance), 0) AS avg_governance
    FROM ({RECORDS_WITH_PILLARS})"""

CATEGORY_DISTRIBUTION = f"""
    SELECT performance_category, count(id) AS records,
        coalesce(floor(100 * count(id) / nullif((SELECT count(*) FROM esg_records), 0) + 0.5), 0)::INT AS pct
    FROM (SELECT unnest(['Good', 'Moderate', 'Poor']) AS performance_category)
    LEFT JOIN ({CLEAN_RECORDS}) ON performance_category = {category_of("esg_score")}
    GROUP BY performance_category"""

SCORE_SERIES = f"""
    SELECT id, coalesce(country, 'null') || ' ' || coalesce(year::VARCHAR, 'null') AS label,
        coalesce(nullif(left(country, 1), ''), '?') AS initial, ((47 * id::HUGEINT % 360 + 360) % 360)::INT AS hue,
        esg_score, environmental, social, governance, lower({category_of("esg_score")}) AS badge
    FROM ({RECORDS_WITH_PILLARS})"""

RADAR_PROFILES = f"""
    SELECT country, unnest(['Environmental', 'Social', 'Governance', 'Health', 'Air']) AS axis, id,
        unnest([environmental, social, governance, 100 * health_expenditure, 100 * (1 - aqi_value)]) AS value
    FROM ({RECORDS_WITH_PILLARS})
    WHERE id IN (SELECT min(id) FROM esg_records WHERE country IS NOT NULL GROUP BY country)"""

TOP_COUNTRIES = f"""
    WITH first_records AS (
        SELECT * FROM esg_records WHERE country IS NOT NULL AND year IS NOT NULL AND isfinite(esg_score)
        QUALIFY id = min(id) OVER (PARTITION BY country, year)
    )
    SELECT year, (row_number() OVER (PARTITION BY year ORDER BY esg_score DESC, id))::INT AS place, id, country,
        esg_score, {category_of("esg_score")} AS performance_category
    FROM first_records QUALIFY place <= 5"""

PAGES_AND_SLOTS = """
    SELECT id, i // 100 AS page, (i % 100)::INT AS slot, j // 100 AS anomaly_page, (j % 100)::INT AS anomaly_slot
    FROM (
        SELECT id, row_number() OVER (ORDER BY id) - 1 AS i,
            CASE WHEN is_anomaly THEN row_number() OVER (PARTITION BY is_anomaly ORDER BY id) - 1 END AS j
        FROM esg_records
    )"""

FIRST_RECORD_PAGE = f"""
    SELECT *, {category_of("esg_score")} AS performance_category FROM ({CLEAN_RECORDS}) ORDER BY id LIMIT 100"""

FIRST_ANOMALY_PAGE = f"""
    SELECT *, {category_of("esg_score")} AS performance_category
    FROM ({CLEAN_RECORDS}) WHERE is_anomaly ORDER BY id LIMIT 100"""

SEARCH_MATCHES = f"""
    SELECT id, country, year, esg_score, count(*) OVER () AS matches, row_number() OVER (ORDER BY id) <= 20 AS shown
    FROM ({RECORDS_WITH_PILLARS}) WHERE contains(lower(country), 'île')"""

ANNUAL_SUMMARY = f"""
    WITH years AS (
        SELECT year, count(*) AS records, count(DISTINCT country) AS countries,
            count(*) FILTER (is_anomaly) AS anomalies, {CATEGORY_COUNTS}, avg(esg_score) AS avg_score
        FROM ({CLEAN_RECORDS}) WHERE year IS NOT NULL GROUP BY year
    )
    SELECT own.*, own.avg_score - earlier.avg_score AS score_change
    FROM years own LEFT JOIN years earlier ON earlier.year = own.year::BIGINT - 1"""

COUNTRY_PROFILES = f"""
    WITH totals AS (
        SELECT country, count(*) AS records, count(*) FILTER (is_anomaly) AS anomalies, min(year) AS first_year,
            max(year) AS last_year, avg(esg_score) AS avg_score
        FROM ({CLEAN_RECORDS}) WHERE country IS NOT NULL GROUP BY country
    ),
    latest AS (
        SELECT country, year AS latest_scored_year, esg_score AS latest_score
        FROM esg_records WHERE year IS NOT NULL AND isfinite(esg_score)
        QUALIFY row_number() OVER (PARTITION BY country ORDER BY year DESC, id) = 1
    )
    SELECT *, {category_of("latest_score")} AS performance_category FROM totals LEFT JOIN latest USING (country)"""

PERFORMANCE_TRENDS = f"""
    WITH firsts AS (
        SELECT min(id) AS id FROM esg_records
        WHERE country IS NOT NULL AND year IS NOT NULL AND isfinite(esg_score) GROUP BY country, year
    ), points AS (
        SELECT country, year, unnest(['esg_score', 'environmental', 'social', 'governance']) AS series,
            unnest([esg_score, environmental, social, governance]) AS value
        FROM ({RECORDS_WITH_PILLARS}) SEMI JOIN firsts USING (id)
    )
    SELECT country, series, count(*) AS years, min(year) AS first_year, max(year) AS last_year,
        arg_min(value, year) AS first_value, arg_max(value, year) AS last_value, avg(value) AS mean_value,
        covar_pop(value, year) / nullif(var_pop(year), 0) AS slope
    FROM points GROUP BY country, series"""

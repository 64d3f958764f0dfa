"""DuckDB reference SQL for the submission and export queries.

DuckDB accepts trailing commas and ``NaN`` as valid JSON, so these statements are too lenient for such payloads.
"""

from panelkit.domain import MEASURES
from panelkit.queries.common_sql import DECIMAL_TEXT, category_of, pivot_sql
from panelkit.queries.dashboard_sql import CLEAN_RECORDS

_VALIDATED_SUBMISSIONS = f"""
    sent AS (
        SELECT submission_id, count(*) AS deliveries, any_value(account_role) AS account_role,
            any_value(CASE WHEN json_valid(body) AND regexp_matches(body, '^\\s*\\{{') THEN body END) AS object
        FROM record_submissions GROUP BY submission_id
    ),
    members AS (
        SELECT submission_id, m.key AS name, m.type AS kind, m.value ->> '$' AS text,
            CASE WHEN regexp_full_match(text, {DECIMAL_TEXT}) AND isfinite(try_cast(text AS DOUBLE))
                THEN try_cast(text AS DOUBLE) END AS number
        FROM sent JOIN LATERAL json_each(object) m ON true
        QUALIFY m.id = max(m.id) OVER (PARTITION BY submission_id, m.key)
    ),
    typed AS (
        SELECT submission_id, max(text) FILTER (name = 'country' AND kind = 'VARCHAR') AS country,
            max(try_cast(number AS INT)) FILTER (name = 'year' AND number = floor(number)) AS year,
            {pivot_sql(MEASURES, "number")},
            min(name) FILTER (name IN {MEASURES} AND kind != 'NULL' AND number IS NULL) AS offender
        FROM members GROUP BY submission_id
    ),
    checked AS (
        SELECT *, CASE
            WHEN account_role IS DISTINCT FROM 'Admin' THEN 'forbidden'
            WHEN object IS NULL THEN 'bad_json'
            WHEN country IS NULL THEN 'bad_country'
            WHEN year IS NULL THEN 'bad_year'
            WHEN offender IS NOT NULL THEN 'bad_measure'
            ELSE 'accepted'
        END AS verdict
        FROM sent LEFT JOIN typed USING (submission_id)
    )"""

SUBMISSION_VERDICTS = f"""
    WITH {_VALIDATED_SUBMISSIONS}
    SELECT submission_id, deliveries, verdict, CASE WHEN verdict = 'bad_measure' THEN offender END AS bad_field
    FROM checked"""

APPENDED_RECORDS = f"""
    WITH {_VALIDATED_SUBMISSIONS}
    SELECT submission_id,
        (SELECT coalesce(max(id), 0) FROM esg_records) + row_number() OVER (ORDER BY submission_id) AS id,
        country, year, {", ".join(MEASURES)}, NULL::DOUBLE AS esg_score, false AS is_anomaly,
        NULL::VARCHAR AS performance_category
    FROM checked WHERE verdict = 'accepted'"""

EXPORTED_RECORDS = CLEAN_RECORDS

# Exclude id because the ids of submitted records depend on the order of the concurrent writes.
CASE_COUNTRY_RECORDS = f"""
    SELECT * EXCLUDE (id)
    FROM (
        SELECT 'loaded' AS origin, id AS origin_id, *, {category_of("esg_score")} AS performance_category
        FROM ({CLEAN_RECORDS})
        UNION ALL SELECT 'submitted', * FROM ({APPENDED_RECORDS})
    )
    WHERE country IN (SELECT country FROM study_cases)"""

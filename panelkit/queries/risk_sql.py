"""DuckDB reference SQL for the risk page queries."""

from panelkit.domain import MEASURES
from panelkit.queries.common_sql import unpivot_sql
from panelkit.queries.dashboard_sql import CLEAN_RECORDS, RECORDS_WITH_PILLARS

RISK_TIERS = """
    WITH counts AS (
        SELECT count(*) AS n, count(*) FILTER (is_anomaly) AS high, round(0.08 * count(*))::BIGINT AS medium
        FROM esg_records
    )
    SELECT tier, greatest(size, 0) AS records, coalesce(round(1000 * size / nullif(n, 0)) / 10, 0) AS pct,
        n AS monitored
    FROM (
        SELECT n, unnest(['High', 'Medium', 'Low']) AS tier, unnest([high, medium, n - high - medium]) AS size
        FROM counts
    )"""

SEVERITY_LIST = f"""
    SELECT id, row_number() OVER (ORDER BY id) - 1 AS list_index, concat(country, ' (', year, ')') AS label, pm25_level,
        government_effectiveness, environmental AS environmental_score,
        CASE WHEN 10 * list_index < 3 * count(*) OVER () THEN 'Critical' ELSE 'High' END AS severity,
        CASE WHEN list_index <= 1 THEN 'Critical' WHEN list_index <= 5 THEN 'High' END AS feed_severity
    FROM ({RECORDS_WITH_PILLARS}) WHERE is_anomaly"""

PERIOD_COMPARISON = f"""
    WITH first_records AS (SELECT * FROM ({CLEAN_RECORDS}) QUALIFY id = min(id) OVER (PARTITION BY country, year))
    SELECT country, a.esg_score AS score_2018, b.esg_score AS score_2020, a.esg_score - b.esg_score AS score_drop,
        a.so2 AS so2_2018, b.so2 AS so2_2020, a.pm25_level AS pm25_2018, b.pm25_level AS pm25_2020,
        a.gdp_per_capita AS gdp_2018, b.gdp_per_capita AS gdp_2020, b.is_anomaly AS flagged_2020
    FROM first_records a JOIN first_records b USING (country) WHERE a.year = 2018 AND b.year = 2020"""

WORST_FLAGGED_DROP = f"""
    SELECT * EXCLUDE (flagged_2020) FROM ({PERIOD_COMPARISON})
    WHERE flagged_2020 AND score_drop > 0 ORDER BY score_drop DESC, country LIMIT 1"""

FLAG_LIFT = """
    SELECT count(*) AS flagged, count(*) FILTER (year = 2020) AS flagged_event,
        count(*) FILTER (year < 2020) AS flagged_before, flagged_before / 20 AS baseline,
        coalesce(flagged_event / nullif(baseline, 0), 0) AS lift
    FROM esg_records WHERE is_anomaly"""

CASE_CHECKS = """
    SELECT case_id, count(id) AS records, min(id) AS record_id,
        CASE WHEN count(id) = 0 THEN 'absent' WHEN arg_min(is_anomaly, id) THEN 'caught' ELSE 'missed' END AS status
    FROM study_cases LEFT JOIN esg_records USING (country, year) GROUP BY case_id"""

RISK_ASSESSMENT = f"""
    WITH cells AS (
        FROM ({unpivot_sql("esg_records", "id, country, year, is_anomaly", MEASURES)}) WHERE value IS NOT NULL
    ), compared AS (
        SELECT own.id, own.name, own.country, own.year, own.value, count(peer.id) AS peers,
            median(peer.value) AS peer_median,
            count(*) FILTER (peer.value < own.value) + count(*) FILTER (peer.value <= own.value) AS doubled
        FROM cells own LEFT JOIN (FROM cells WHERE NOT is_anomaly) peer USING (year, name)
        WHERE own.is_anomaly GROUP BY ALL
    ), earlier AS (
        SELECT own.id, own.name, past.year AS previous_year, past.value AS previous_value
        FROM cells own JOIN cells past USING (country, name)
        WHERE own.is_anomaly AND past.year < own.year
        QUALIFY row_number() OVER (PARTITION BY own.id, own.name ORDER BY past.year DESC, past.id) = 1
    )
    SELECT id, name AS measure, country, year, value, peers, peer_median, doubled / nullif(2 * peers, 0) AS peer_share,
        peers > 0 AND row_number() OVER (
            PARTITION BY id ORDER BY abs(doubled - peers) / nullif(peers, 0) DESC NULLS LAST, name
        ) = 1 AS most_unusual,
        previous_year, previous_value
    FROM compared LEFT JOIN earlier USING (id, name)"""

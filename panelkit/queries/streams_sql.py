"""DuckDB reference SQL for the final output tables of the streaming jobs."""

from panelkit.domain import SHOCK_FEATURES
from panelkit.queries.common_sql import format_each, finite_columns
from panelkit.queries.dashboard_sql import CATEGORY_COUNTS, CLEAN_RECORDS
from panelkit.queries.indicators_sql import WINNING_READINGS
from panelkit.queries.requests_sql import FIELDS_WITH_LIMITS

LATEST_READINGS = f"SELECT economy, name AS indicator, year, value, reading_id, published_at FROM ({WINNING_READINGS})"

DAILY_VIOLATIONS = f"""
    WITH {FIELDS_WITH_LIMITS}
    SELECT make_timestamp(epoch_us(received_at))::DATE AS received_on, count(DISTINCT request_id) AS requests,
        count(DISTINCT request_id) FILTER (offends) AS invalid,
        count(DISTINCT request_id) FILTER (value IS NULL) AS incomplete
    FROM fields WHERE request_id IS NOT NULL GROUP BY received_on"""

COUNTRY_TOTALS = f"""
    SELECT coalesce(country, '') AS country, count(*) AS records, count(*) FILTER (is_anomaly) AS anomalies,
        {CATEGORY_COUNTS}, count(*) - count(esg_score) AS unscored, avg(coalesce(esg_score, 0)) AS avg_esg
    FROM ({CLEAN_RECORDS}) GROUP BY 1"""

SHOCK_CHANGES = f"""
    SELECT country, year, lag(year) OVER series AS previous_year,
        {format_each("{0} - lag({0}) OVER series AS {0}_yoy_shock", SHOCK_FEATURES)},
        esg_score_proxy - lag(esg_score_proxy) OVER series AS score_change
    FROM (SELECT country, year, {finite_columns([*SHOCK_FEATURES, "esg_score_proxy"])} FROM shock_panel)
    WINDOW series AS (PARTITION BY country ORDER BY year)
    QUALIFY previous_year IS NOT NULL"""

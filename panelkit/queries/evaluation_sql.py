"""DuckDB reference SQL for the holdout evaluation queries."""

from panelkit.queries.common_sql import format_each, finite_columns
from panelkit.sources.schemas import LEARNERS

_WEIGHTED = f"""
    clean AS (SELECT run_id, country, year, {finite_columns(["actual", *LEARNERS])} FROM holdout_predictions),
    fitted AS (
        SELECT run_id, least(greatest(sum((p1 - p2) * (actual - p2)) / sum((p1 - p2) ^ 2), 0), 1) AS best
        FROM clean WHERE actual IS NOT NULL GROUP BY run_id HAVING sum((p1 - p2) ^ 2) > 0
    ),
    weighted AS (SELECT clean.*, coalesce(best, 0.5) AS weight FROM clean LEFT JOIN fitted USING (run_id))"""

_ERROR_METRICS = """
    count(*) AS test_rows, sqrt(avg((predicted - actual) ^ 2)) AS rmse, avg(abs(predicted - actual)) AS mae,
    CASE
        WHEN count(*) = 1 THEN NULL
        WHEN min(actual) = max(actual) THEN (rmse < 1e-9)::DOUBLE
        ELSE 1 - rmse ^ 2 / var_pop(actual)
    END AS r2"""

BLENDED_PREDICTIONS = f"""
    WITH {_WEIGHTED}
    SELECT run_id, country, year, weight, weight * p1 + (1 - weight) * p2 AS blended FROM weighted"""

MODEL_COMPARISON = f"""
    WITH {_WEIGHTED}
    SELECT run_id, model, {_ERROR_METRICS}, coalesce(r2 >= 0.91, false) AS highlight
    FROM (
        {format_each("SELECT run_id, '{0}' AS model, actual, {0} AS predicted FROM weighted", LEARNERS, " UNION ALL ")}
        UNION ALL SELECT run_id, 'hybrid', actual, weight * p1 + (1 - weight) * p2 FROM weighted
    )
    WHERE actual IS NOT NULL AND predicted IS NOT NULL GROUP BY run_id, model"""

BLEND_ABLATION = f"""
    WITH {_WEIGHTED},
    configs AS (
        SELECT run_id, actual, p1, p2, unnest(['p1_only', 'p2_only', 'uniform', 'optimal']) AS config,
            unnest([1, 0, 0.5, weight]) AS weight
        FROM weighted WHERE actual IS NOT NULL AND p1 IS NOT NULL AND p2 IS NOT NULL
    )
    SELECT run_id, config, weight, printf('%.3f / %.3f', weight, 1 - weight) AS label, {_ERROR_METRICS}
    FROM (SELECT *, weight * p1 + (1 - weight) * p2 AS predicted FROM configs)
    GROUP BY run_id, config, weight"""

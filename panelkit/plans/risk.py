"""Serving table views for the risk page: tiers, flagged records, score drops and anomaly lift."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

from panelkit.domain import EVENT_YEAR, LAST_TRAINING_YEAR, MEASURES
from panelkit.functions.frames import (
    explode_rows,
    with_columns,
    create_local_dataframe,
    to_aliased_columns,
    zero_unless_finite,
)
from panelkit.functions.numbers import finite_or_null, ratio_or_zero, rounded_ratio
from panelkit.functions.scores import RECORD_PILLARS
from panelkit.operators.joins import look_up
from panelkit.operators.ordering import with_row_index
from panelkit.storage.folders import Folder
from panelkit.storage.versions import publish

log = logging.getLogger(__name__)

CASE_FILE = "case.json"
BASELINE_PERIODS = 20
MEDIUM_RISK_PCT = 8
CRITICAL_PCT = 30
ALERT_FEED_LENGTH = 6
CRITICAL_ALERTS = 2

# Measures reported for both compared years, as output prefix -> source column.
COMPARED_MEASURES = {
    "score": "esg_score",
    "so2": "so2",
    "pm25": "pm25_level",
    "gdp": "gdp_per_capita",
}


def tiers(records: DataFrame) -> DataFrame:
    """Count records per risk tier: flagged records are high, a fixed percentage is medium and the rest are low."""
    count_aggs = {
        "monitored": "count(*)",
        "high": "count_if(is_anomaly)",
        "medium": rounded_ratio(f"{MEDIUM_RISK_PCT} * count(*)", "100"),
    }
    tier_sizes = {
        "High": "high",
        "Medium": "medium",
        "Low": "monitored - high - medium",
    }
    tier_rows = records.agg(*to_aliased_columns(count_aggs)).select(
        "monitored",
        explode_rows(
            {"tier": f"'{tier}'", "size": size} for tier, size in tier_sizes.items()
        ),
    )
    per_mille = rounded_ratio("1000 * size", "monitored")
    return tier_rows.selectExpr(
        "tier", "greatest(size, 0) AS records", f"{per_mille} / 10 AS pct", "monitored"
    )


def severity_list(records: DataFrame) -> DataFrame:
    """Return each flagged record with its key measures and a severity based on its rank by id."""
    flagged = records.filter("is_anomaly")
    display_exprs = {
        "label": "concat(coalesce(country, ''), ' (', coalesce(string(year), ''), ')')",
        "pm25_level": "pm25_level",
        "government_effectiveness": "government_effectiveness",
        "environmental_score": RECORD_PILLARS["environmental"],
    }
    severity_exprs = {
        "severity": f"if(100 * list_index < {CRITICAL_PCT * flagged.count()}, 'Critical', 'High')",
        "feed_severity": (
            f"CASE WHEN list_index < {CRITICAL_ALERTS} THEN 'Critical'"
            f" WHEN list_index < {ALERT_FEED_LENGTH} THEN 'High' END"
        ),
    }
    indexed = with_row_index(
        zero_unless_finite(flagged, MEASURES).select(
            "id", *to_aliased_columns(display_exprs)
        ),
        ["id"],
        "list_index",
    )
    return indexed.select(
        "id", "list_index", *display_exprs, *to_aliased_columns(severity_exprs)
    )


def compare_years(
    records: DataFrame, before: int = LAST_TRAINING_YEAR, after: int = EVENT_YEAR
) -> DataFrame:
    """Compare each country's first record (lowest id) in year ``before`` with its first record in year ``after``.

    A single aggregation selects both records, so partial aggregation reduces skewed countries before the shuffle.
    """

    def first_value_sql(year: int, expr: str) -> str:
        return f"min_by({expr}, if(year = {year}, id, NULL))"

    first_value_aggs = {
        f"{name}_{year}": first_value_sql(year, finite_or_null(column))
        for name, column in COMPARED_MEASURES.items()
        for year in (before, after)
    }
    first_value_aggs[f"flagged_{after}"] = first_value_sql(after, "is_anomaly")
    candidates = records.filter(f"country IS NOT NULL AND year IN ({before}, {after})")
    countries = candidates.groupBy("country").agg(
        *to_aliased_columns({**first_value_aggs, "has_both": "min(year) != max(year)"})
    )
    before_score_col, after_score_col, *other_cols = first_value_aggs
    score_drop_expr = f"{before_score_col} - {after_score_col} AS score_drop"
    return countries.filter("has_both").selectExpr(
        "country", before_score_col, after_score_col, score_drop_expr, *other_cols
    )


def worst_flagged_drop(
    records: DataFrame,
    output: Folder,
    before: int = LAST_TRAINING_YEAR,
    after: int = EVENT_YEAR,
) -> DataFrame:
    """Publish the case document from stored scores and flags, without running a model."""
    flag_col = f"flagged_{after}"
    return publish_worst_drop(
        compare_years(records, before, after).filter(flag_col).drop(flag_col),
        ["country"],
        output,
    )


def publish_worst_drop(
    flagged: DataFrame, tie_break_cols: Sequence[str], output: Folder
) -> DataFrame:
    """Publish the row with the largest positive ``score_drop`` as a JSON document, then read it back and return it.

    If no row qualifies, publish an empty version, which supersedes any previously published case.
    """
    case = (
        flagged.filter("score_drop > 0")
        .orderBy(desc("score_drop"), *tie_break_cols)
        .first()
    )
    with publish(output) as folder:
        if case is not None:
            folder.write_json(CASE_FILE, case.asDict())
    if case is None:
        log.info("No flagged country's score fell, so there is no case document")
        return create_local_dataframe(output.spark, [], flagged.schema)
    log.info("Case: the score of %s fell by %.1f points", case.country, case.score_drop)
    return output.spark.read.json(
        (folder / CASE_FILE).path, flagged.schema, mode="FAILFAST"
    )


def flag_lift(
    records: DataFrame,
    event_year: int = EVENT_YEAR,
    baseline_periods: int = BASELINE_PERIODS,
) -> DataFrame:
    """Return one row comparing the event year's anomaly count with the yearly average before it."""
    return records.agg(
        *to_aliased_columns(lift_aggregates(event_year, baseline_periods))
    )


def lift_aggregates(event_year: int, baseline_periods: int) -> dict[str, str]:
    """Build the aggregate expressions for ``flag_lift`` over the ``year`` and ``is_anomaly`` columns."""
    event_count = f"count_if(is_anomaly AND year = {event_year})"
    pre_event_count = f"count_if(is_anomaly AND year < {event_year})"
    baseline = ratio_or_zero(pre_event_count, str(baseline_periods))
    return {
        "flagged": "count_if(is_anomaly)",
        "flagged_event": event_count,
        "flagged_before": pre_event_count,
        "baseline": baseline,
        "lift": ratio_or_zero(event_count, baseline),
    }


def check_cases(cases: DataFrame, records: DataFrame) -> DataFrame:
    """Check whether each study case's country-year is in the serving table and whether its first record is flagged."""
    country_year_aggs = {
        "records": "count(*)",
        "record_id": "min(id)",
        "is_anomaly": "min_by(is_anomaly, id)",
    }
    country_years = records.groupBy("country", "year").agg(
        *to_aliased_columns(country_year_aggs)
    )
    return with_case_status(cases, country_years).selectExpr(
        "case_id", "coalesce(records, 0) AS records", "record_id", "status"
    )


def with_case_status(cases: DataFrame, flags: DataFrame) -> DataFrame:
    """Join cases to one flag per country and year; ``status`` is ``caught``, ``missed`` or ``absent``."""
    joined = look_up(
        cases.select("case_id", "country", "year"),
        flags,
        on=["country", "year"],
        spread_by=["case_id"],
    )
    status = "CASE WHEN is_anomaly THEN 'caught' WHEN NOT is_anomaly THEN 'missed' ELSE 'absent' END"
    return with_columns(joined, {"status": status})

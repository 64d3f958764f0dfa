"""Unsupervised detection of structural shocks in the shock panel, based on levels and year-on-year changes."""

import logging

from pyspark.sql import DataFrame

from panelkit.domain import EVENT_YEAR, SHOCK_FEATURES
from panelkit.functions.frames import with_columns, to_aliased_columns
from panelkit.functions.numbers import is_finite, ratio_or_zero
from panelkit.models.isolation import fit_isolation_forest
from panelkit.operators.series import earlier_value
from panelkit.plans.risk import BASELINE_PERIODS, lift_aggregates, with_case_status
from panelkit.sources.inputs import read_location
from panelkit.sources.schemas import (
    INPUT_SCHEMAS,
    LAGGED_SHOCK_PANEL_SCHEMA,
    SHOCK_HISTORY_COLUMNS,
)
from panelkit.storage.folders import Folder
from panelkit.storage.tables import StoredTable, replace_csv

log = logging.getLogger(__name__)

SHOCK_PCT = 3

# Exclude the current year's score so that shocks are detected from their causes rather than their effect.
SHOCK_INPUTS = (*SHOCK_FEATURES, *SHOCK_HISTORY_COLUMNS)


def observations(shock_panel: DataFrame) -> DataFrame:
    """Add each feature's lag and change, keeping only complete rows whose previous row is also complete."""
    is_complete = " AND ".join(
        is_finite(name) for name in (*SHOCK_FEATURES, "esg_score_proxy")
    )
    lag_sources = {f"{name}_lag1": name for name in SHOCK_FEATURES}
    lag_sources |= {"esg_lag1": "esg_score_proxy", "was_complete": "is_complete"}
    lag_exprs = {
        lag_col: earlier_value(source_col, "country", 1)
        for lag_col, source_col in lag_sources.items()
    }
    lagged = with_columns(
        with_columns(shock_panel, {"is_complete": is_complete}), lag_exprs
    )
    yoy_exprs = {
        f"{name}_yoy_shock": f"{name} - {name}_lag1" for name in SHOCK_FEATURES
    }
    return with_columns(
        lagged.filter("is_complete AND was_complete"), yoy_exprs
    ).selectExpr(*LAGGED_SHOCK_PANEL_SCHEMA.names)


def build_lagged_shock_panel(shock_panel: Folder, output: Folder) -> DataFrame:
    """Publish the shock panel's observations as CSV for the shock and policy studies."""
    return replace_csv(
        observations(read_location(shock_panel, INPUT_SCHEMAS["shock_panel"])), output
    )


def score_shocks(lagged: DataFrame) -> DataFrame:
    """Fit an isolation forest on the stored observations, score them and flag outliers as ``is_anomaly``."""
    _, flags = fit_isolation_forest(
        lagged, ["country", "year"], SHOCK_INPUTS, SHOCK_PCT
    )
    return flags


def shock_study(
    lagged_panel: Folder,
    cases: Folder,
    output: Folder,
    event_year: int = EVENT_YEAR,
    baseline_periods: int = BASELINE_PERIODS,
) -> DataFrame:
    """Detect shocks, write each study case's detection status to ``cases``, then write and return ``summary``."""
    flags = score_shocks(read_location(lagged_panel, LAGGED_SHOCK_PANEL_SCHEMA))
    statuses = with_case_status(
        read_location(cases, INPUT_SCHEMAS["study_cases"]), flags
    )
    case_results = StoredTable(output / "cases").replace(
        statuses.select("case_id", "country", "year", "status")
    )
    status_counts = dict(case_results.groupBy("status").count().collect())
    caught, missed, absent = (
        status_counts.get(status, 0) for status in ("caught", "missed", "absent")
    )
    log.info("Study cases: %d caught, %d missed, %d absent", caught, missed, absent)
    lift_aggs = lift_aggregates(event_year, baseline_periods)
    summary_aggs = {
        "observations": "count(*)",
        "shocks": lift_aggs["flagged"],
        "shock_pct": ratio_or_zero(f"100 * {lift_aggs['flagged']}", "count(*)"),
        f"shocks_{event_year}": lift_aggs["flagged_event"],
        "shocks_before": lift_aggs["flagged_before"],
        "baseline": lift_aggs["baseline"],
        "lift": lift_aggs["lift"],
        "cases": f"{caught + missed + absent}L",
        "cases_present": f"{caught + missed}L",
        "cases_flagged": f"{caught}L",
    }
    return StoredTable(output / "summary").replace(
        flags.agg(*to_aliased_columns(summary_aggs))
    )

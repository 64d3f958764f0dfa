"""Profiling, imputation and scaling for the input country panel."""

import logging

from pyspark.sql import DataFrame

from panelkit.domain import (
    FIRST_YEAR,
    INDICATORS,
    IS_TEST_YEAR,
    IS_TRAINING_YEAR,
    LAST_YEAR,
)
from panelkit.functions.frames import (
    explode_rows,
    with_columns,
    to_aliased_columns,
    null_unless_finite,
)
from panelkit.functions.numbers import finite_or_null, literal, null_count
from panelkit.operators.imputation import (
    drop_sparse_rows,
    fill_nulls,
    fill_with_medians,
)
from panelkit.operators.quantiles import approximate_medians, exact_quantiles
from panelkit.operators.scaling import column_ranges, min_max_scale
from panelkit.operators.series import add_missing_years, interpolate
from panelkit.plans.composite import MAX_MISSING_INDICATORS_PCT
from panelkit.sources.registry import Registry

log = logging.getLogger(__name__)

_MISSING_COUNT = null_count(INDICATORS)


def profile(panel: DataFrame) -> DataFrame:
    """Return a one-row summary of the panel's size, year and score ranges, completeness and train/test counts."""
    agg_exprs = {
        "row_count": "count(*)",
        "countries": "count(DISTINCT country)",
        "first_year": "min(year)",
        "last_year": "max(year)",
        "min_score": "min(esg_score)",
        "max_score": "max(esg_score)",
        "unlabelled_rows": "count_if(esg_score IS NULL)",
        "complete_rows": f"count_if({_MISSING_COUNT} = 0)",
        "train_rows": f"count_if({IS_TRAINING_YEAR})",
        "test_rows": f"count_if({IS_TEST_YEAR})",
    }
    return null_unless_finite(panel, [*INDICATORS, "esg_score"]).agg(
        *to_aliased_columns(agg_exprs)
    )


def indicator_statistics(panel: DataFrame) -> DataFrame:
    """Return one row per indicator with its exact counts, min, max, median, mean and population standard deviation."""
    column_stats = exact_quantiles(panel, INDICATORS)
    moments = {
        name: f"struct(avg({name}) AS mean, stddev_pop({name}) AS deviation)"
        for name in INDICATORS
    }
    totals = _select_indicators(panel).agg(
        *to_aliased_columns({"all_rows": "count(*)", **moments})
    )
    return totals.select(
        explode_rows(
            {
                "indicator": f"'{name}'",
                "present": f"{stats.count}L",
                "missing": f"all_rows - {stats.count}",
                "min_value": literal(stats.minimum),
                "median_value": literal(stats.quantile),
                "max_value": literal(stats.maximum),
                "mean_value": f"{name}.mean",
                "std_value": f"{name}.deviation",
            }
            for name, stats in column_stats.items()
        )
    )


def interpolate_by_row(panel: DataFrame) -> DataFrame:
    """Interpolate each country's series by row position; ``filled`` counts the imputed values in each row."""
    interpolated = interpolate(
        with_columns(_select_indicators(panel), {"filled": _MISSING_COUNT}),
        "country",
        INDICATORS,
    )
    return interpolated.selectExpr(
        "country", "year", *INDICATORS, f"filled - {_MISSING_COUNT} AS filled"
    )


def interpolate_by_year(panel: DataFrame) -> DataFrame:
    """Add rows for the study years missing within each country's series, then interpolate by calendar year."""
    study_period_rows = _select_indicators(panel).filter(
        f"year BETWEEN {FIRST_YEAR} AND {LAST_YEAR}"
    )
    return interpolate(
        add_missing_years(study_period_rows, "country", INDICATORS),
        "country",
        INDICATORS,
        by_calendar=True,
    )


def drop_sparse_and_impute(panel: DataFrame) -> DataFrame:
    """Drop sparse rows, then impute missing values with the exact medians of the remaining rows."""
    retained = drop_sparse_rows(
        _select_indicators(panel), INDICATORS, MAX_MISSING_INDICATORS_PCT
    )
    retained_count = retained.count()
    log.info(
        "Kept %d rows and dropped %d sparse ones",
        retained_count,
        panel.count() - retained_count,
    )
    imputed, _ = fill_with_medians(
        with_columns(retained, {"missing_before": _MISSING_COUNT}), INDICATORS
    )
    return imputed


def impute_approximately(panel: DataFrame) -> DataFrame:
    """Impute missing values with single-pass approximate medians, using only training years to avoid data leakage."""
    medians = approximate_medians(panel.filter(IS_TRAINING_YEAR), INDICATORS)
    return fill_nulls(
        with_columns(_select_indicators(panel), {"missing_before": _MISSING_COUNT}),
        medians,
    )


def scale_indicators(panel: DataFrame, registry: Registry) -> DataFrame:
    """Min-max scale every indicator to [0, 1], inverting where needed so that higher is better."""
    rows = _select_indicators(panel)
    inverted = {entry.name for entry in registry if entry.invert}
    ranges = column_ranges(rows, INDICATORS)
    return with_columns(
        rows,
        {
            name: min_max_scale(name, ranges[name], name in inverted)
            for name in INDICATORS
        },
    )


def _select_indicators(panel: DataFrame) -> DataFrame:
    return panel.select(
        "country",
        "year",
        *to_aliased_columns({name: finite_or_null(name) for name in INDICATORS}),
    )

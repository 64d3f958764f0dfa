"""Build the feature panel: indicators, their lags and rolling statistics, and lagged scores per country-year.

Indicators and predictors are selected by exclusion. A custom numeric column in the country panel gets lag and
rolling features like any other indicator, and one added to the feature panel is used as a predictor in training.
"""

import logging
from collections import Counter
from collections.abc import Sequence

from pyspark.sql import DataFrame

from panelkit.domain import (
    BASE_INDICATORS,
    IS_TEST_YEAR,
    IS_TRAINING_YEAR,
    PILLAR_SCORES,
    RESERVED_COLUMNS,
)
from panelkit.functions.frames import explode_rows, with_columns, null_unless_finite
from panelkit.functions.numbers import finite_or_null, literal
from panelkit.functions.scores import REGULATORY_QUALITY
from panelkit.operators.imputation import (
    columns_with_missing_values,
    drop_sparse_rows,
    fill_with_medians,
)
from panelkit.operators.quantiles import exact_quantiles
from panelkit.operators.series import earlier_value, trailing_deviation, trailing_mean
from panelkit.sources.columns import Candidates, conform_columns
from panelkit.sources.inputs import read_all_columns
from panelkit.sources.schemas import (
    BUILT_PANEL_SCHEMA,
    DOUBLE,
    INT,
    STRING,
    double_fields,
    build_schema,
)
from panelkit.storage.folders import Folder
from panelkit.storage.layouts import Layout
from panelkit.storage.scratch import materialize
from panelkit.storage.tables import StoredTable

log = logging.getLogger(__name__)

MAX_MISSING_PREDICTORS_PCT = 30
SCORE_LAGS = {"esg_lag1": 1, "esg_lag2": 2}

# Features derived from each indicator: column suffix -> (window expression builder, lookback periods).
INDICATOR_HISTORY = {
    "lag1": (earlier_value, 1),
    "lag2": (earlier_value, 2),
    "lag3": (earlier_value, 3),
    "roll3_mean": (trailing_mean, 3),
    "roll3_std": (trailing_deviation, 3),
}

# Target leakage: adding this to ``esg_lag1`` reconstructs the target, so true forecasts must exclude it.
LEAKING_PREDICTOR = "esg_yoy_change"


def history_columns(indicators: Sequence[str]) -> list[str]:
    """Return the column names of the indicators' lag and rolling features, followed by the score lags."""
    return [
        *(f"{name}_{suffix}" for name in indicators for suffix in INDICATOR_HISTORY),
        *SCORE_LAGS,
    ]


PANEL_PREDICTORS = (
    *BASE_INDICATORS,
    *history_columns(BASE_INDICATORS),
    LEAKING_PREDICTOR,
)
FEATURE_PANEL = build_schema(
    country=STRING,
    economy=STRING,
    year=INT,
    esg_score=DOUBLE,
    **double_fields(PANEL_PREDICTORS),
)
NON_PREDICTOR_COLUMNS = (
    "country",
    "economy",
    "year",
    "esg_score",
    *PILLAR_SCORES.values(),
    *RESERVED_COLUMNS,
)

YEARLY_LAYOUT = Layout(partition_by=["year"], cluster_by=["country"])


def row_key(panel: DataFrame) -> list[str]:
    """Return the columns that identify and sort rows. In panels built from extracts, economy disambiguates names."""
    return [name for name in ("country", "economy", "year") if name in panel.columns]


def predictor_names(features: DataFrame) -> list[str]:
    """Return numeric columns not in ``NON_PREDICTOR_COLUMNS``: standard ones in canonical order, then custom ones."""
    standard_order = {
        name: index
        for index, name in enumerate((*PANEL_PREDICTORS, "regulatory_quality"))
    }
    return sorted(
        Candidates.of(features, NON_PREDICTOR_COLUMNS).numeric,
        key=lambda name: standard_order.get(name, len(standard_order)),
    )


def build_feature_panel(
    panel: Folder,
    output: Folder,
    run_id: str = "",
    excluded: Sequence[str] = (),
    by_year: bool = False,
) -> DataFrame:
    """Build and store the feature panel from a supplied or built country panel, ignoring ``excluded`` columns.

    Partitioning with ``by_year`` costs an extra shuffle, but lets jobs that filter by year or country skip other data.
    """
    table = StoredTable(output, layout=YEARLY_LAYOUT if by_year else None)
    features = table.replace(feature_panel(_read_panel(panel).drop(*excluded)), run_id)
    split_counts = features.selectExpr(
        f"count_if({IS_TRAINING_YEAR})", f"count_if({IS_TEST_YEAR})"
    )
    predictors = predictor_names(features)
    log.info(
        "Feature panel: %d predictors, %d training and %d test rows",
        len(predictors),
        *split_counts.first(),
    )
    return features


def read_feature_panel(location: Folder) -> DataFrame:
    """Read a stored feature panel with whichever predictors it has, adding a null ``esg_score`` if absent."""
    stored = read_all_columns(location, FEATURE_PANEL).drop(*PILLAR_SCORES.values())
    features = conform_columns(stored, FEATURE_PANEL, RESERVED_COLUMNS.__contains__)
    score_expr = (
        finite_or_null("esg_score")
        if "esg_score" in features.columns
        else literal(None)
    )
    return with_columns(features, {"esg_score": score_expr})


def feature_panel(panel: DataFrame) -> DataFrame:
    """Build median-imputed features for rows with a score, both score lags and few missing values."""
    raw_features = materialize(_unfilled_features(panel))
    imputed, _ = fill_with_medians(raw_features, predictor_names(raw_features))
    return imputed


def calendar_features(panel: DataFrame) -> DataFrame:
    """Compute lag and rolling features by calendar year, so a missing year yields nulls instead of shifting lags."""
    panel = _rename_conflicting_indicators(panel)
    history = _with_history(panel, by_calendar=True)
    return history.selectExpr(
        *row_key(panel), *history_columns(_base_indicators(panel))
    )


def build_next_year_features(panel: DataFrame) -> DataFrame:
    """Build calendar-based lag and rolling features for the year after each scored row, with its score if known."""
    panel = _rename_conflicting_indicators(panel)
    entity = _entity_column(panel)
    indicators = _base_indicators(panel)
    has_next_year = f"lead(year) OVER (PARTITION BY {entity} ORDER BY bigint(year)) <=> try_add(year, 1)"
    expanded = with_columns(panel, {"_followed": has_next_year}).selectExpr(
        "*", "explode(sequence(0, int(NOT _followed))) AS _ahead"
    )
    masked_values = {
        name: f"if(_ahead = 0, {name}, NULL)" for name in ("esg_score", *indicators)
    }
    history = _with_history(
        with_columns(expanded, {"year": "year + _ahead", **masked_values}),
        by_calendar=True,
    )
    return history.filter("esg_lag1 IS NOT NULL").selectExpr(
        *row_key(panel), "esg_score", *history_columns(indicators)
    )


def census(panel: DataFrame) -> DataFrame:
    """Return one row per predictor with its feature family, missing value count and imputation value."""
    raw_features = materialize(_unfilled_features(panel))
    column_stats = exact_quantiles(raw_features, predictor_names(raw_features))
    family_sizes = Counter(map(_predictor_family, column_stats))
    return raw_features.selectExpr("count(*) AS kept").select(
        explode_rows(
            {
                "feature": f"'{name}'",
                "family": f"'{_predictor_family(name)}'",
                "family_size": str(family_sizes[_predictor_family(name)]),
                "kept_rows": "kept",
                "missing": f"kept - {stats.count}L",
                "fill_value": literal(stats.quantile),
            }
            for name, stats in column_stats.items()
        )
    )


def derived_predictors(columns: Sequence[str]) -> dict[str, str]:
    """Return SQL expressions, keyed by name, for the predictors that can be derived from these columns."""
    has_source_columns = {name.lower() for name in columns} >= {
        "rule_of_law",
        "control_of_corruption",
    }
    return {"regulatory_quality": REGULATORY_QUALITY} if has_source_columns else {}


def with_regulatory_quality(features: DataFrame) -> DataFrame:
    """Add the derived predictor ``regulatory_quality`` if both of its source columns are present."""
    return with_columns(features, derived_predictors(features.columns))


def impute_predictors(
    features: DataFrame, predictors: Sequence[str], wanted: str = "true"
) -> DataFrame:
    """Return rows matching ``wanted``, with absent predictor columns set to 0 and missing values median-imputed.

    Medians are computed over all rows. Non-matching rows are read only for that, and only in the columns to impute.
    """
    existing_columns = set(features.columns)
    aligned = with_columns(
        features, {name: "0D" for name in predictors if name not in existing_columns}
    )
    columns_to_impute = columns_with_missing_values(aligned.filter(wanted), predictors)
    imputed, _ = fill_with_medians(
        null_unless_finite(aligned, columns_to_impute), columns_to_impute
    )
    return imputed.filter(wanted)


def _read_panel(location: Folder) -> DataFrame:
    panel = read_all_columns(location, BUILT_PANEL_SCHEMA)
    indicators = [name for name in BASE_INDICATORS if name in panel.columns]
    if "economy" not in panel.columns or not indicators:
        return panel
    # In a panel built from extracts, an indicator with no values means that its source was skipped.
    counts = panel.selectExpr(
        *(f"count({finite_or_null(name)})" for name in indicators)
    ).first()
    return panel.drop(*(name for name, count in zip(indicators, counts) if not count))


def _rename_conflicting_indicators(panel: DataFrame) -> DataFrame:
    """Rename custom indicators whose names could collide with derived or internal columns."""
    suffixes = tuple(f"_{suffix}" for suffix in INDICATOR_HISTORY)
    reserved = ("esg", LEAKING_PREDICTOR, *RESERVED_COLUMNS)
    return conform_columns(
        panel,
        BUILT_PANEL_SCHEMA,
        lambda name: name in reserved or name.endswith(suffixes),
    )


def _base_indicators(panel: DataFrame) -> list[str]:
    standard_columns = [name for name in BASE_INDICATORS if name in panel.columns]
    custom_columns = Candidates.of(panel, BUILT_PANEL_SCHEMA.names).numeric
    return [
        *standard_columns,
        *(name for name in custom_columns if not name.startswith("_")),
    ]


def _entity_column(panel: DataFrame) -> str:
    return "economy" if "economy" in panel.columns else "country"


def _with_history(panel: DataFrame, by_calendar: bool) -> DataFrame:
    indicators = _base_indicators(panel)
    numeric_columns = ["esg_score", *indicators]
    entity = _entity_column(panel)
    history_exprs = {
        name: earlier_value("esg_score", entity, periods, by_calendar)
        for name, periods in SCORE_LAGS.items()
    }
    for name in indicators:
        for suffix, (window_fn, periods) in INDICATOR_HISTORY.items():
            history_exprs[f"{name}_{suffix}"] = window_fn(
                name, entity, periods, by_calendar
            )
    return with_columns(
        null_unless_finite(
            panel.selectExpr(*row_key(panel), *numeric_columns), numeric_columns
        ),
        history_exprs,
    )


def _unfilled_features(panel: DataFrame) -> DataFrame:
    panel = _rename_conflicting_indicators(panel)
    features = with_columns(
        _with_history(panel, by_calendar=False),
        {LEAKING_PREDICTOR: "esg_score - esg_lag1"},
    )
    predictors = predictor_names(features)
    retained = drop_sparse_rows(
        features.dropna(subset=["esg_score", *SCORE_LAGS]),
        predictors,
        MAX_MISSING_PREDICTORS_PCT,
    )
    return retained.selectExpr(*row_key(panel), "esg_score", *predictors)


def _predictor_family(predictor: str) -> str:
    if "_lag" in predictor:
        return "lag"
    if "_roll" in predictor:
        return "rolling"
    return "change" if predictor == LEAKING_PREDICTOR else "base"

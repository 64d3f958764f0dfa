"""One-year-ahead score forecasts for every country, using only data from earlier years."""

from pyspark.sql import DataFrame

from panelkit.domain import IS_TEST_YEAR, IS_TRAINING_YEAR
from panelkit.functions.frames import with_columns, to_aliased_columns
from panelkit.functions.numbers import clip
from panelkit.functions.scores import categorize_score
from panelkit.models.regressors import fit_regressors, lasso
from panelkit.plans.features import build_next_year_features, predictor_names, row_key
from panelkit.plans.forecasts import PREVIOUS_SCORE
from panelkit.plans.splits import TARGET
from panelkit.sources.inputs import read_all_columns
from panelkit.sources.schemas import BUILT_PANEL_SCHEMA
from panelkit.storage.folders import Folder
from panelkit.storage.scratch import materialize
from panelkit.storage.tables import StoredTable


def publish_outlook(panel: Folder, output: Folder) -> DataFrame:
    """Forecast the year after each scored row, from the test years on, and store the forecasts with their category.

    A lasso model is fitted on the training years. To avoid data leakage, features use only earlier years, and missing
    values are imputed with the previous score or the training mean. If there are no training rows, the forecast
    falls back to the previous score.
    """
    features = build_next_year_features(read_all_columns(panel, BUILT_PANEL_SCHEMA))
    score_exprs = {
        "actual": TARGET,
        "previous": PREVIOUS_SCORE,
        "esg_lag2": "coalesce(esg_lag2, esg_lag1)",
    }
    rows = materialize(with_columns(features, score_exprs))
    key_columns = row_key(rows)
    train_rows = rows.filter(f"{IS_TRAINING_YEAR} AND actual IS NOT NULL")
    if train_rows.isEmpty():
        forecasts = with_columns(rows.filter(IS_TEST_YEAR), {"raw": "previous"})
    else:
        regressors = fit_regressors(
            with_columns(train_rows, {"split": "'fit'"}),
            key_columns,
            predictor_names(rows),
            {"raw": lasso},
        )
        forecasts = regressors.predict(rows.filter(IS_TEST_YEAR))
    outlook = forecasts.select(
        *key_columns,
        "previous",
        "actual",
        *to_aliased_columns({"predicted": clip("nanvl(raw, previous)", 0, 100)}),
    )
    return StoredTable(output).replace(
        with_columns(outlook, {"performance_category": categorize_score("predicted")})
    )

"""Split labelled rows into fit, validation and test sets.

Years after the training cutoff form the test set. Earlier rows are ordered by country and year: the first 90% form
the fit set and the last 10% the validation set, so validation mostly covers countries unseen during fitting.
"""

import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit, struct, when

from panelkit.domain import BASE_INDICATORS, IS_TEST_YEAR, IS_TRAINING_YEAR, SEED
from panelkit.functions.frames import (
    with_columns,
    to_aliased_columns,
    null_unless_finite,
)
from panelkit.functions.numbers import is_finite
from panelkit.operators.imputation import drop_sparse_rows, fill_with_medians
from panelkit.operators.ordering import slice_rows, with_row_index
from panelkit.operators.sampling import sample_rows
from panelkit.operators.scaling import Standardization
from panelkit.plans.features import (
    MAX_MISSING_PREDICTORS_PCT,
    row_key,
    with_regulatory_quality,
)
from panelkit.storage.folders import Folder
from panelkit.storage.versions import publish

log = logging.getLogger(__name__)

TARGET = "100 * esg_score"
STANDARDIZATION_FILE = "standardization.json"


def with_split(df: DataFrame) -> DataFrame:
    """Add the ``split`` column. Only the boundary key is looked up, which avoids shuffling the full rows."""
    key_cols = row_key(df)
    training_keys = df.filter(IS_TRAINING_YEAR).select(*key_cols)
    training_count = training_keys.count()
    boundary_rows = slice_rows(
        training_keys,
        key_cols,
        skip=_fit_row_count(training_count),
        limit=1,
        rows=training_count,
    ).collect()
    if not boundary_rows:
        return with_columns(df, {"split": "'test'"})
    boundary_key = struct(
        *(lit(boundary_rows[0][name]).alias(name) for name in key_cols)
    )
    split = (
        when(expr(IS_TEST_YEAR), "test")
        .when(struct(*key_cols) < boundary_key, "fit")
        .otherwise("validation")
    )
    return df.withColumn("split", split)


def prepare_model_rows(features: DataFrame) -> DataFrame:
    """Prepare the feature panel for modelling by adding ``regulatory_quality`` and the target ``actual`` (0-100)."""
    return with_columns(with_regulatory_quality(features), {"actual": TARGET})


def assign_splits(panel: DataFrame) -> DataFrame:
    """Return each labelled row's ``split``, ``target`` and, for training years, ``row_index`` by country and year."""
    labelled = _filter_labelled(panel).selectExpr(
        "country", "year", f"{TARGET} AS target"
    )
    training_count, test_count = labelled.selectExpr(
        f"count_if({IS_TRAINING_YEAR})", f"count_if({IS_TEST_YEAR})"
    ).first()
    fit_count = _fit_row_count(training_count)
    log.info(
        "Split: %d fitting, %d validation and %d test rows",
        fit_count,
        training_count - fit_count,
        test_count,
    )
    indexed = with_row_index(
        labelled.filter(IS_TRAINING_YEAR), ["country", "year"], "row_index"
    )
    split = f"CASE WHEN row_index IS NULL THEN 'test' WHEN row_index < {fit_count} THEN 'fit' ELSE 'validation' END"
    return indexed.unionByName(
        labelled.filter(IS_TEST_YEAR), allowMissingColumns=True
    ).selectExpr("country", "year", f"{split} AS split", "row_index", "target")


def sample_fitting_rows(
    panel: DataFrame, size: int = 1000, seed: int = SEED
) -> DataFrame:
    """Return a reproducible uniform sample of the fit set, for models that only support small inputs."""
    fit_rows = (
        with_split(_filter_labelled(panel))
        .filter("split = 'fit'")
        .select("country", "year", "esg_score")
    )
    return sample_rows(fit_rows, ["country", "year"], size, seed)


def standardize(panel: DataFrame, output: Folder) -> DataFrame:
    """Drop sparse rows, split, impute and standardize the base indicators, and save the statistics for scoring."""
    feature_cols = [*BASE_INDICATORS, "regulatory_quality"]
    labelled = with_regulatory_quality(
        null_unless_finite(_filter_labelled(panel), BASE_INDICATORS)
    )
    imputed, _ = fill_with_medians(
        with_split(
            drop_sparse_rows(labelled, feature_cols, MAX_MISSING_PREDICTORS_PCT)
        ),
        feature_cols,
    )
    scaler = Standardization.fit(imputed.filter("split = 'fit'"), feature_cols)
    with publish(output) as folder:
        folder.write_json(STANDARDIZATION_FILE, vars(scaler))
    return imputed.select(
        "country",
        "year",
        "split",
        *to_aliased_columns({"target": TARGET, **scaler.expressions()}),
    )


def _filter_labelled(panel: DataFrame) -> DataFrame:
    return panel.filter(is_finite("esg_score"))


def _fit_row_count(training_count: int) -> int:
    return training_count * 9 // 10

"""Queries for the shock and policy studies."""

from pyspark.sql import DataFrame, SparkSession

from panelkit.plans import policy, shocks
from panelkit.sources.inputs import read_table, get_table_location
from panelkit.storage.scratch import materialize, create_scratch_folder
from panelkit.storage.tables import StoredTable


def build_lagged_shock_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the shock panel's complete rows with each feature's lag and first difference."""
    return shocks.build_lagged_shock_panel(
        get_table_location(spark, data_dir, "shock_panel"), create_scratch_folder(spark)
    )


def shock_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each observation's anomaly score and flag the most anomalous 3% as shocks."""
    lagged_df = materialize(
        shocks.observations(read_table(spark, data_dir, "shock_panel"))
    )
    return shocks.score_shocks(lagged_df).withColumnRenamed("is_anomaly", "is_shock")


def shock_study_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the shock rate, the 2020 lift and the number of study cases detected."""
    work_dir = create_scratch_folder(spark)
    StoredTable(work_dir / "lagged").replace(
        shocks.observations(read_table(spark, data_dir, "shock_panel"))
    )
    return shocks.shock_study(
        work_dir / "lagged",
        get_table_location(spark, data_dir, "study_cases"),
        work_dir / "study",
    )


def counterfactual_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each study case's feature value and score before and after its intervention."""
    return policy.counterfactual_cases(
        get_table_location(spark, data_dir, "shock_panel"),
        get_table_location(spark, data_dir, "study_cases"),
    )


def what_if_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply each distinct intervention to every observation."""
    return policy.sweep(
        read_table(spark, data_dir, "shock_panel"),
        read_table(spark, data_dir, "study_cases"),
    )


def policy_momentum_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate each distinct intervention over each country's time series."""
    return policy.momentum_paths(
        read_table(spark, data_dir, "shock_panel"),
        read_table(spark, data_dir, "study_cases"),
    )


def fit_policy_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit least-squares weights for the features and the lagged score."""
    return policy.fit_policy_weights(read_table(spark, data_dir, "shock_panel"))


def learned_what_if(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the effect of a 15-point increase in renewable energy using a trained forecaster."""
    return policy.learned_what_if(read_table(spark, data_dir, "shock_panel"))

"""Queries that prepare the country panel for training: feature engineering, splits and standardisation."""

from pyspark.sql import DataFrame, SparkSession

from panelkit.plans import features, splits
from panelkit.sources.inputs import read_table, get_table_location
from panelkit.storage.scratch import create_scratch_folder


def build_feature_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the feature panel: one row per usable country-year with 69 imputed features."""
    return features.build_feature_panel(
        get_table_location(spark, data_dir, "country_panel"),
        create_scratch_folder(spark),
    )


def feature_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each feature's family, missing value count and imputation value."""
    return features.census(read_table(spark, data_dir, "country_panel"))


def calendar_lag_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute lag and rolling features for every panel row using only prior calendar years."""
    return features.calendar_features(read_table(spark, data_dir, "country_panel"))


def split_panel_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each labelled row to the fit, validation or test split."""
    return splits.assign_splits(read_table(spark, data_dir, "country_panel"))


def standardize_training_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardise the base indicators using statistics from the fit split only."""
    return splits.standardize(
        read_table(spark, data_dir, "country_panel"), create_scratch_folder(spark)
    )


def sample_training_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a reproducible uniform sample of at most 1,000 rows from the fit split."""
    return splits.sample_fitting_rows(read_table(spark, data_dir, "country_panel"))

"""Queries that profile, impute, scale and score the input country panel."""

from pyspark.sql import DataFrame, SparkSession

from panelkit.plans import cleaning, composite
from panelkit.sources.inputs import read_table
from panelkit.sources.registry import read_registry


def profile_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a single-row summary of the panel's row counts, value ranges and completeness."""
    return cleaning.profile(read_table(spark, data_dir, "country_panel"))


def indicator_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact summary statistics for each indicator over the whole panel."""
    return cleaning.indicator_statistics(read_table(spark, data_dir, "country_panel"))


def interpolate_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interpolate missing values within each country by row position."""
    return cleaning.interpolate_by_row(read_table(spark, data_dir, "country_panel"))


def interpolate_calendar_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add rows for missing years and interpolate missing values by calendar year."""
    return cleaning.interpolate_by_year(read_table(spark, data_dir, "country_panel"))


def drop_sparse_and_impute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop sparse rows and impute the remaining missing values with exact medians."""
    return cleaning.drop_sparse_and_impute(read_table(spark, data_dir, "country_panel"))


def approx_median_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing values with approximate medians from the training years."""
    return cleaning.impute_approximately(read_table(spark, data_dir, "country_panel"))


def scale_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Min-max scale the indicators to [0, 1], inverting where needed so that higher is better."""
    return cleaning.scale_indicators(
        read_table(spark, data_dir, "country_panel"), read_registry(spark, data_dir)
    )


def composite_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the pillar scores, composite score and performance category for each row."""
    return composite.composite_scores(
        read_table(spark, data_dir, "country_panel"), read_registry(spark, data_dir)
    )

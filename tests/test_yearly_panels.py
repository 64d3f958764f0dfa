"""Partitioning the feature panel by year preserves its rows and lets jobs read only the years they need."""

from panelkit.plans.features import (
    build_feature_panel,
    impute_predictors,
    read_feature_panel,
)
from panelkit.sources.inputs import get_table_location


def test_imputation_with_year_filter_uses_median_of_all_years(spark):
    df = spark.createDataFrame(
        [(2017, 5.0), (2019, 9.0), (2020, 1.0), (2020, None)], "year INT, x DOUBLE"
    )
    imputed_df = impute_predictors(df, ["x", "absent"], wanted="year = 2020")
    assert sorted(map(tuple, imputed_df.collect())) == [(2020, 1, 0), (2020, 5, 0)]


def test_empty_partitioned_panel_preserves_columns(spark, work, empty_dir):
    built_df = build_feature_panel(
        get_table_location(spark, empty_dir, "country_panel"), work, by_year=True
    )
    stored_df = read_feature_panel(work)
    assert set(stored_df.columns) == set(built_df.columns) and stored_df.count() == 0

"""Tests for building the panel from extracts, incremental cell updates, and approximate feed and panel statistics."""

import logging

import numpy as np
import pandas as pd
import pytest

from panelkit.domain import INDICATORS
from panelkit.errors import UnusableDataError
from panelkit.plans.readings import CellTable
from panelkit.queries import features, indicators, indicators_sql, panel
from panelkit.sources.inputs import read_table
from panelkit.sources.registry import load_registry, read_registry
from tests.awkward_tables import REGISTRY
from tests.support import assert_same_rows, make_input_df, run_sql


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def assert_approx_median(estimate, values):
    assert values.min() <= estimate <= values.max()
    assert max((values < estimate).mean(), (values > estimate).mean()) <= 0.51


def test_load_registry_rejects_duplicate_columns(spark):
    with pytest.raises(UnusableDataError, match="distinct panel indicators"):
        load_registry(
            make_input_df(
                spark,
                "indicator_registry",
                [*REGISTRY, {**REGISTRY[0], "code": "AGAIN"}],
            )
        )


def test_cell_updates_are_idempotent_and_order_independent(
    spark, work, awkward_dir, stop_while_publishing
):
    table = CellTable(work)
    registry = read_registry(spark, awkward_dir)
    readings_df = read_table(spark, awkward_dir, "indicator_readings")
    early_df, late_df = (
        readings_df.where(f"published_at {op} '2024-03-03'") for op in ("<", ">=")
    )
    table.add_readings(late_df, registry)
    table.add_extracts(read_table(spark, awkward_dir, "indicator_extracts"), registry)
    table.compact()
    stop_while_publishing(work)
    with pytest.raises(OSError, match="stopped"):
        table.add_readings(early_df, registry)
    table.add_readings(early_df, registry)
    table.add_readings(early_df, registry)
    assert_same_rows(
        table.read().toArrow(), run_sql(indicators_sql.CURRENT_CELLS, awkward_dir)
    )


def test_approx_reading_medians_have_rank_error_within_one_percent(spark, data_dir):
    readings = pd.read_parquet(
        f"{data_dir}/indicator_readings.parquet"
    ).drop_duplicates("reading_id")
    groups = (
        readings[np.isfinite(readings.value)].groupby(["indicator_code", "year"]).value
    )
    result = indicators.approx_reading_medians(spark, data_dir).collect()
    assert len(result) == groups.ngroups
    for row in result:
        values = groups.get_group((row.indicator_code, row.year))
        assert (row.readings, row.min_value, row.max_value) == (
            len(values),
            values.min(),
            values.max(),
        )
        assert_approx_median(row.approx_median, values)


def test_feed_profile_distinct_counts_are_within_five_percent(spark, data_dir):
    groups = pd.read_parquet(f"{data_dir}/indicator_readings.parquet").groupby(
        "indicator_code"
    )
    result = indicators.approx_feed_profile(spark, data_dir).collect()
    assert len(result) == groups.ngroups
    for row in result:
        readings = groups.get_group(row.indicator_code)
        years = readings.year.dropna().tolist()
        assert row[1:4] == (
            len(readings),
            min(years, default=None),
            max(years, default=None),
        )
        for estimate, columns in zip(
            row[4:], (["reading_id"], ["economy"], ["economy", "year"])
        ):
            exact = len(readings[columns].dropna().drop_duplicates())
            assert estimate == pytest.approx(exact, rel=0.05)


def test_approx_imputation_fills_only_missing_values_with_training_medians(
    spark, data_dir
):
    key = ["country", "year"]
    original = (
        pd.read_parquet(f"{data_dir}/country_panel.parquet")
        .set_index(key)
        .sort_index()[list(INDICATORS)]
    )
    original = original.where(np.isfinite(original))
    result = (
        panel.approx_median_imputation(spark, data_dir)
        .toPandas()
        .set_index(key)
        .sort_index()
    )
    assert result.missing_before.tolist() == original.isna().sum(axis=1).tolist()
    for name in INDICATORS:
        is_missing = original[name].isna()
        training_values = original.query("year <= 2018")[name].dropna()
        assert (
            result[name][~is_missing].tolist() == original[name][~is_missing].tolist()
        )
        (fill_value,) = result[name][is_missing].unique()
        if training_values.empty:
            assert pd.isna(fill_value)
        else:
            assert fill_value in set(training_values)
            assert_approx_median(fill_value, training_values)


def test_training_sample_is_representative_of_fit_split(spark, data_dir):
    rows = pd.read_parquet(
        f"{data_dir}/country_panel.parquet", columns=["country", "year", "esg_score"]
    )
    rows = rows[np.isfinite(rows.esg_score) & (rows.year <= 2018)].sort_values(
        ["country", "year"]
    )
    population = rows.head(len(rows) * 9 // 10)
    sample = features.sample_training_rows(spark, data_dir).toPandas()
    assert (
        len(sample)
        == len(sample.drop_duplicates().merge(population))
        == min(1000, len(population))
    )
    for name in ("year", "esg_score"):
        assert abs(sample[name].mean() - population[name].mean()) <= 0.15 * population[
            name
        ].std(ddof=0)

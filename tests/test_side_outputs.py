"""Tests for the side outputs and log messages that jobs write in addition to their return values."""

import logging

import pytest
from panelkit.functions.frames import to_aliased_columns
from panelkit.operators.scaling import Standardization
from panelkit.plans import splits, submissions
from panelkit.queries import features, indicators, panel
from panelkit.sources.inputs import read_table
from panelkit.storage.tables import StoredTable
from panelkit.storage.versions import get_current_folder
from tests.support import assert_same_rows


def test_rejected_submissions_are_stored_with_their_body(spark, work, awkward_dir):
    submissions_df = read_table(spark, awkward_dir, "record_submissions")
    rejected_df = (
        submissions.validate_submissions(submissions_df, work)
        .where("verdict != 'accepted'")
        .drop("deliveries")
    )
    expected_df = rejected_df.join(
        submissions_df.select("submission_id", "body").distinct(), "submission_id"
    )
    assert_same_rows(StoredTable(work).read().toArrow(), expected_df.toArrow())


def test_saved_standardization_reproduces_feature_matrix(spark, work, tiny_dir):
    df = read_table(spark, tiny_dir, "country_panel")
    matrix_df = splits.standardize(df, work).select("country", "year", "gdp_per_capita")
    scaler = Standardization(
        **get_current_folder(work, "statistics").read_json(splits.STANDARDIZATION_FILE)
    )
    recomputed_df = df.select(
        "country",
        "year",
        *to_aliased_columns({"again": scaler.expressions()["gdp_per_capita"]}),
    )
    comparison = matrix_df.join(recomputed_df.dropna(), ["country", "year"]).toPandas()
    assert len(comparison) > 100 and comparison.again.equals(comparison.gdp_per_capita)


@pytest.mark.parametrize(
    ("query", "report"),
    [
        (
            indicators.indicator_source_status,
            lambda pdf: "Indicator renewable_energy_pct (IND.1'X) has no values",
        ),
        (panel.drop_sparse_and_impute, lambda pdf: f"Kept {len(pdf)} rows"),
        (
            features.split_panel_rows,
            lambda pdf: f"Split: {(pdf.split == 'fit').sum()} fitting",
        ),
    ],
)
def test_job_logs_expected_message(spark, awkward_dir, caplog, query, report):
    with caplog.at_level(logging.INFO, "panelkit"):
        assert report(query(spark, awkward_dir).toPandas()) in caplog.text

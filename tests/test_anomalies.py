"""Test the isolation forest and the panel, case and shock studies built on it."""

import math

import numpy as np
import pandas as pd
import pytest
from panelkit.plans import risk, shocks
from panelkit.plans.features import build_feature_panel
from panelkit.queries import shocks as shock_queries
from panelkit.sources.inputs import read_table, get_table_location
from panelkit.storage.tables import StoredTable
from panelkit.storage.versions import get_current_folder

SCHEMA = "id INT, x DOUBLE, y DOUBLE, flat DOUBLE"
PREDICTORS = ["x", "y", "flat"]


@pytest.fixture(scope="module")
def cloud():
    """Return normally distributed points with one injected outlier (id -1) and one duplicated point."""
    points = np.random.default_rng(8).normal(size=(998, 2)).tolist()
    return [
        (-1, 9.0, -9.0, 1.0),
        *((row_id, *point, 1.0) for row_id, point in enumerate([*points, points[0]])),
    ]


def test_stale_case_file_is_unpublished_when_no_case_is_found(spark, work, sample_dir):
    records_df = read_table(spark, sample_dir, "esg_records")
    assert risk.worst_flagged_drop(records_df, work).count() == 1
    assert (
        risk.worst_flagged_drop(records_df.where("NOT is_anomaly"), work).count() == 0
    )
    assert get_current_folder(work, "case").names() == []
    assert risk.worst_flagged_drop(records_df, work).count() == 1
    assert get_current_folder(work, "case").names() == [risk.CASE_FILE]


def test_shock_study_from_csv_detects_event_year_and_evaluates_every_case(
    spark, work, sample_dir
):
    scores_pdf = shock_queries.shock_anomaly_scores(spark, sample_dir).toPandas()
    assert scores_pdf.groupby("year").anomaly_score.mean().idxmax() == 2020
    shocks_pdf = scores_pdf[scores_pdf.is_shock]
    assert abs(len(shocks_pdf) - 0.03 * len(scores_pdf)) <= 1

    shocks.build_lagged_shock_panel(
        get_table_location(spark, sample_dir, "shock_panel"), work / "lagged"
    )
    summary = shocks.shock_study(
        work / "lagged", get_table_location(spark, sample_dir, "study_cases"), work
    ).first()
    assert summary == shock_queries.shock_study_report(spark, sample_dir).first()
    assert (summary.observations, summary.shocks) == (len(scores_pdf), len(shocks_pdf))
    assert (
        1.5
        < summary.lift
        == pytest.approx(
            20 * (shocks_pdf.year == 2020).sum() / (shocks_pdf.year < 2020).sum()
        )
    )

    cases_pdf = (
        pd.read_parquet(f"{sample_dir}/study_cases.parquet")
        .merge(scores_pdf, how="left")
        .set_index("case_id")
    )
    expected = cases_pdf.is_shock.map({True: "caught", False: "missed"}).fillna(
        "absent"
    )
    assert (
        dict(StoredTable(work / "cases").read().select("case_id", "status").collect())
        == expected.to_dict()
    )
    assert summary[-3:] == (
        len(cases_pdf),
        (expected != "absent").sum(),
        (expected == "caught").sum(),
    )


def test_shock_study_returns_zeros_for_empty_input(spark, empty_dir):
    assert set(shock_queries.shock_study_report(spark, empty_dir).first()) == {0}

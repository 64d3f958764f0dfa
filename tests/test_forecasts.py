"""Test forecast accuracy on held-out years and compare linear fits against NumPy."""

from dataclasses import replace

import numpy as np
import pandas as pd
import pytest

from panelkit.domain import SHOCK_FEATURES
from panelkit.plans import outlook, policy
from panelkit.plans.features import (
    calendar_features,
    feature_panel,
    build_next_year_features,
)
from panelkit.queries import evaluation as evaluation_queries
from panelkit.queries import learning, shocks, shocks_sql
from panelkit.sources.inputs import read_table
from panelkit.sources.schemas import LEARNERS
from tests.support import assert_same_rows, make_input_df, r_squared, run_sql


@pytest.fixture(scope="module")
def features(spark, sample_dir):
    return feature_panel(read_table(spark, sample_dir, "country_panel"))


def test_early_stopping_curve_ends_fifty_rounds_after_best(spark, tiny_dir):
    curve_pdf = (
        learning.boosting_stop_curve(spark, tiny_dir)
        .toPandas()
        .set_index("boost_round")
        .sort_index()
    )
    (best_round,) = curve_pdf.index[curve_pdf.is_best]
    assert (
        best_round == curve_pdf.validation_rmse.idxmin()
        and curve_pdf.fit_rmse.is_monotonic_decreasing
    )
    assert curve_pdf.index.tolist() == list(range(1, min(best_round + 50, 500) + 1))


def test_calendar_features_do_not_leak_current_or_future_years(spark, awkward_dir):
    panel_df = read_table(spark, awkward_dir, "country_panel")
    modified_df = panel_df.selectExpr(
        "country",
        "year",
        *(f"if(year < 2015, {c}, 7D) AS {c}" for c in panel_df.columns[2:]),
    )
    assert_same_rows(
        *(
            calendar_features(df).where("year <= 2015").toArrow()
            for df in (panel_df, modified_df)
        )
    )


def test_next_year_features_match_calendar_features_including_missing_years(
    spark, awkward_dir
):
    panel_df = read_table(spark, awkward_dir, "country_panel")
    keys_df = (
        panel_df.where("abs(esg_score) < double('inf')")
        .selectExpr("country", "try_add(year, 1) AS year")
        .dropna()
    )
    expected_df = calendar_features(
        panel_df.join(keys_df, keys_df.columns, "full")
    ).join(keys_df, keys_df.columns)
    assert_same_rows(
        build_next_year_features(panel_df).drop("esg_score").toArrow(),
        expected_df.toArrow(),
    )


def test_outlook_is_accurate_without_forecast_year_leakage(spark, work, sample_dir):
    outlook_df = learning.next_year_outlook(spark, sample_dir)
    outlook_pdf = outlook_df.toPandas()
    assert (outlook_pdf.year.min(), outlook_pdf.year.max()) == (
        2019,
        2024,
    ) and outlook_pdf.predicted.between(0, 100).all()
    assert r_squared(outlook_pdf.dropna(), "predicted") > max(
        0.8, r_squared(outlook_pdf.dropna(), "previous")
    )

    panel_df = read_table(spark, sample_dir, "country_panel")
    modified_df = panel_df.selectExpr(
        "country",
        "year",
        *(f"if(year < 2021, {c}, 0.1D) AS {c}" for c in panel_df.columns[2:]),
    )
    modified_df.write.parquet((work / "panel").path)
    modified_outlook_pdf = (
        outlook.publish_outlook(work / "panel", work / "outlook")
        .where("year <= 2021")
        .toPandas()
    )
    joined_pdf = outlook_pdf.merge(modified_outlook_pdf, on=["country", "year"])
    assert len(joined_pdf) == (outlook_pdf.year <= 2021).sum()
    np.testing.assert_allclose(
        joined_pdf.predicted_x, joined_pdf.predicted_y, atol=0.02
    )


def test_outlook_falls_back_to_last_score_without_training_years(spark, work):
    panel_df = make_input_df(
        spark, "country_panel", [{"country": "Alba", "year": 2022, "esg_score": 0.75}]
    )
    panel_df.write.parquet((work / "panel").path)
    assert tuple(outlook.publish_outlook(work / "panel", work / "out").first()) == (
        "Alba",
        2023,
        75,
        None,
        75,
        "Good",
    )


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])
def test_full_blend_satisfies_optimality_conditions(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    blends = {
        row.run_id: row
        for row in evaluation_queries.five_model_blend(spark, data_dir).collect()
    }
    predictions_pdf = pd.read_parquet(
        f"{data_dir}/holdout_predictions.parquet"
    ).replace([np.inf, -np.inf], np.nan)
    for run_id, run_pdf in predictions_pdf.groupby("run_id"):
        available_learners = [name for name in LEARNERS if run_pdf[name].notna().any()]
        errors = (
            run_pdf[available_learners].sub(run_pdf.actual, axis=0).dropna().to_numpy()
        )
        if not available_learners or len(errors) < 6:
            assert run_id not in blends
            continue
        blend = blends[run_id]
        weights = np.array(
            [blend[name.replace("p", "w")] for name in available_learners]
        )
        assert weights.min() >= 0 and weights.sum() == pytest.approx(1) == sum(
            blend[2:7]
        )
        blend_errors = errors @ weights
        assert (blend.test_rows, blend.rmse) == (
            len(errors),
            pytest.approx(np.sqrt(np.mean(blend_errors**2)), abs=1e-7),
        )
        assert blend.best_single_rmse == pytest.approx(
            np.sqrt(np.mean(errors**2, axis=0)).min()
        )
        # Moving weight towards any one learner must not lower the error.
        assert (errors.T @ blend_errors >= blend_errors @ blend_errors - 1e-6).all()


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])
def test_policy_weights_match_least_squares_solution(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    observations_pdf = (
        run_sql(shocks_sql.OBSERVATIONS, data_dir).to_pandas().assign(intercept=1.0)
    )
    weights_pdf = shocks.fit_policy_weights(spark, data_dir).toPandas()
    solution, (squared_error,), *_ = np.linalg.lstsq(
        observations_pdf[weights_pdf.term], observations_pdf.esg_score_proxy
    )
    np.testing.assert_allclose(weights_pdf.coefficient, solution, atol=1e-9)
    np.testing.assert_allclose(
        weights_pdf.rmse, np.sqrt(squared_error / len(observations_pdf))
    )
    assert weights_pdf.observations.tolist() == [len(observations_pdf)] * 14


@pytest.mark.parametrize("years", [1, 2, 5, 60])
def test_policy_weights_handle_few_rows_and_collinear_features(spark, years):
    rng = np.random.default_rng(years)
    panel_pdf = pd.DataFrame(
        rng.random((years, 13)), columns=[*SHOCK_FEATURES, "esg_score_proxy"]
    )
    panel_pdf = panel_pdf.assign(
        country="Alba",
        year=range(years),
        rule_of_law=panel_pdf.poverty_ratio,
        education_index=0.3,
    )
    weights_pdf = policy.fit_policy_weights(
        make_input_df(spark, "shock_panel", panel_pdf.to_dict("records"))
    ).toPandas()
    observations_pdf = panel_pdf.assign(
        intercept=1.0, esg_lag1=panel_pdf.esg_score_proxy.shift()
    ).dropna()
    assert len(weights_pdf) == (14 if len(observations_pdf) else 0)
    if len(observations_pdf):
        design_matrix = observations_pdf[weights_pdf.term].to_numpy()
        expected_predictions = (
            design_matrix
            @ np.linalg.lstsq(design_matrix, observations_pdf.esg_score_proxy)[0]
        )
        np.testing.assert_allclose(
            design_matrix @ weights_pdf.coefficient, expected_predictions, atol=1e-6
        )


def test_learned_what_if_is_accurate_and_predicts_positive_lift_for_renewables(
    spark, sample_dir
):
    result_pdf = shocks.learned_what_if(spark, sample_dir).toPandas()
    assert r_squared(result_pdf, "score_before") > 0.9 and result_pdf.lift.mean() > 0
    np.testing.assert_allclose(
        result_pdf.feature_after, (result_pdf.feature_before + 0.15).clip(0, 1)
    )
    assert (
        policy.learned_what_if(read_table(spark, sample_dir, "shock_panel"), delta=0)
        .where("lift != 0")
        .isEmpty()
    )

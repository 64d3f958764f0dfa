"""Tests on small inputs with hand-calculated expected results."""

import pandas as pd
import pytest

from panelkit.domain import SHOCK_FEATURES
from panelkit.plans import assessment, dashboard, policy, risk
from panelkit.plans.features import build_feature_panel, predictor_names
from panelkit.sources.inputs import read_table
from tests.support import assert_same_rows, make_input_df

FORM_DEFAULTS = {
    "life_expectancy": 72,
    "health_expenditure": 6.5,
    "unemployment_rate": 5.2,
    "pm25_level": 18,
    "renewable_energy_pct": 30,
    "forest_area_pct": 25,
    "gdp_per_capita": 12000,
    "government_effectiveness": 0.2,
    "rule_of_law": 0.1,
    "regulatory_quality": 0.15,
    "political_stability": -0.1,
    "control_of_corruption": 0.05,
}


def records(spark, columns, rows):
    """Build a DataFrame of serving records with sequential IDs and `is_anomaly` defaulting to False."""
    row_dicts = [
        {"id": row_id, "is_anomaly": False, **dict(zip(columns, row))}
        for row_id, row in enumerate(rows)
    ]
    return make_input_df(spark, "esg_records", row_dicts)


def test_worst_flagged_drop_requires_anomaly_flag_and_both_years(spark, work):
    before = [("A", 2018, 80, False), ("B", 2018, 60, False), ("C", 2018, 70, False)]
    after = [
        ("A", 2020, 70, True),
        ("B", 2020, 30, False),
        ("C", 2020, 65, True),
        ("D", 2020, 10, True),
    ]
    df = records(spark, ["country", "year", "esg_score", "is_anomaly"], before + after)
    (worst_drop,) = risk.worst_flagged_drop(df, work).collect()
    assert (worst_drop.country, worst_drop.score_drop) == ("A", 10)
    assert risk.worst_flagged_drop(df.where("country IN ('B', 'D')"), work).isEmpty()


def test_lift_over_twenty_baseline_years(spark):
    df = records(
        spark,
        ["year", "is_anomaly"],
        [(2010, True)] * 40 + [(2020, True)] * 10 + [(2020, False)],
    )
    assert risk.flag_lift(df).select("baseline", "lift").first() == (2, 5)
    assert risk.flag_lift(df.where("year = 2020")).first().lift == 0


def test_clipped_intervention_preserves_nominal_lift(spark):
    panel = [
        {
            "country": country,
            "year": year,
            **dict.fromkeys(SHOCK_FEATURES, 0.9),
            "esg_score_proxy": score,
        }
        for country, score in (("A", 0.5), ("B", 0.99))
        for year in (2000, 2001)
    ]
    case = {
        "case_id": 1,
        "feature": "renewable_energy_share_lag1",
        "delta": 0.15,
        "weight": 0.15,
    }
    sweep_df = policy.sweep(
        make_input_df(spark, "shock_panel", panel),
        make_input_df(spark, "study_cases", [case]),
    )
    first, second = sorted(
        sweep_df.select("country", "feature_after", "lift", "score_after").collect()
    )
    assert first == pytest.approx(("A", 100, 2.25, 52.25)) and second == pytest.approx(
        ("B", 100, 2.25, 100)
    )


@pytest.mark.parametrize(
    ("flagged", "others", "expected"),
    [
        (100, 100, [(100, 50), (16, 8), (84, 42)]),
        (10, 0, [(10, 100), (1, 10), (0, -10)]),
    ],
)
def test_risk_tiers(spark, flagged, others, expected):
    tiers = risk.tiers(
        records(spark, ["is_anomaly"], [(True,)] * flagged + [(False,)] * others)
    ).collect()
    assert {row.tier: (row.records, row.pct) for row in tiers} == dict(
        zip(["High", "Medium", "Low"], expected)
    )


def test_trends_use_first_record_per_year_and_elapsed_years(spark, work):
    rows = [
        ("A", 2000, 10),
        ("A", 2000, 99),
        ("A", 2001, 12),
        ("A", 2005, 20),
        ("A", 2006, None),
        ("a", 2000, 5),
    ]
    trends = dashboard.performance_trends(
        records(spark, ["country", "year", "esg_score"], rows), work
    ).collect()
    actual = {row[:2]: row[2:] for row in trends}
    assert len(actual) == 8 and actual["A", "esg_score"] == pytest.approx(
        (3, 2000, 2005, 10, 20, 14, 2)
    )
    assert (
        actual["A", "governance"][-2:] == (50, 0)
        and actual["a", "esg_score"][-1] is None
    )


def test_risk_assessment_compares_against_peers_and_history(spark, work):
    peer_rows = [
        ("P", 2020, False, so2, no2) for so2, no2 in ((1, 1), (2, 2), (2, 3), (7, None))
    ]
    target_rows = [
        ("A", 2020, True, 2, 9),
        ("A", 2015, True, 4, None),
        ("A", 2015, False, 5, None),
        ("A", None, True, 1, None),
    ]
    tied_rows = [(None, 2020, True, 0, 9)]
    df = records(
        spark,
        ["country", "year", "is_anomaly", "so2", "no2"],
        peer_rows + target_rows + tied_rows,
    )
    assert {
        row[:2]: row[5:] for row in assessment.assess_risks(df, work).collect()
    } == {
        (4, "so2"): (4, 2, 0.5, False, 2015, 4),
        (4, "no2"): (3, 2, 1, True, None, None),
        (5, "so2"): (1, 5, 0, True, None, None),
        (7, "so2"): (0, None, None, False, None, None),
        (8, "so2"): (4, 2, 0, False, None, None),
        (8, "no2"): (3, 2, 1, True, None, None),
    }


def test_sparse_economy_panel_keeps_all_predictors_regardless_of_row_order(
    spark, work, tiny_dir
):
    panel = (
        read_table(spark, tiny_dir, "country_panel")
        .selectExpr("*", "country AS economy")
        .toPandas()
    )
    feature_dfs = []
    for name, mask_fn in (
        ("sparse_first", pd.DataFrame.notna),
        ("full_first", pd.DataFrame.isna),
    ):
        panel.iloc[mask_fn(panel).sum(axis=1).argsort()].to_parquet(
            (work / f"{name}.parquet").path, index=False
        )
        feature_dfs.append(build_feature_panel(work / f"{name}.parquet", work / name))
    assert len(predictor_names(feature_dfs[0])) == 69
    assert_same_rows(*(df.toArrow() for df in feature_dfs))

"""Tests that user-added panel columns are automatically used as predictors."""

import numpy as np
import pandas as pd
import pytest
from panelkit.errors import UnusableDataError
from panelkit.plans import features
from panelkit.plans.own_predictors import train_on_own_predictors
from panelkit.queries import learning
from panelkit.sources.inputs import read_table, get_table_location
from panelkit.storage.tables import StoredTable

LEAKY_FEATURE_SQL = (
    "if(isnan(esg_score), NULL, esg_score) + pmod(hash(country, year), 100) / 1e4"
)


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir", "empty_dir"])
def test_feature_reports_match_pandas_for_both_panels(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    reports = learning.train_on_own_predictors(spark, data_dir).toPandas()
    for name, label in learning.PANEL_LABELS.items():
        panel = pd.read_parquet(f"{data_dir}/{name}.parquet").replace(
            [np.inf, -np.inf], np.nan
        )
        if "control_of_corruption" in panel:
            panel["regulatory_quality"] = (
                panel.rule_of_law + panel.control_of_corruption
            ) / 2
        inputs = panel[panel[label].notna()].drop(columns=["country", "year", label])
        inputs = inputs[inputs.isna().mean(axis=1) <= 0.3]
        test_count = (panel.year[inputs.index] > 2018).sum()

        report = reports[reports.panel == name].set_index("feature")
        assert report.missing.to_dict() == inputs.isna().sum().to_dict()
        assert report.fill_value.to_dict() == pytest.approx(
            inputs.median().fillna(0).to_dict()
        )
        assert set(zip(report.fit_rows, report.test_rows)) == {
            ((len(inputs) - test_count) * 9 // 10, test_count)
        }
        if tables == "empty_dir":
            assert (
                report[["mean_abs_contribution", "gain_share", "place", "r2"]]
                .isna()
                .all(axis=None)
            )
            continue
        ranked = report.sort_values(
            ["mean_abs_contribution", "feature"], ascending=[False, True]
        )
        assert ranked.place.tolist() == list(
            range(1, len(report) + 1)
        ) and report.gain_share.sum() == pytest.approx(1)
        assert report.r2.nunique() == 1 and (
            tables != "sample_dir" or report.r2.min() >= 0.8
        )


@pytest.mark.parametrize(
    ("label", "excluded", "fills"),
    [
        (
            "rating",
            [],
            {"rule_of_law": 1, "control_of_corruption": 2, "regulatory_quality": 1.5},
        ),
        ("rating", ["regulatory_quality", "rule_of_law"], {"control_of_corruption": 2}),
        (
            "rule_of_law",
            ["rating"],
            {"control_of_corruption": 2, "regulatory_quality": 9},
        ),
    ],
)
def test_regulatory_quality_is_derived_unless_it_leaks_the_label(
    spark, work, label, excluded, fills
):
    columns = [
        "country",
        "year",
        "rating",
        "rule_of_law",
        "control_of_corruption",
        "regulatory_quality",
    ]
    StoredTable(work / "panel").replace(
        spark.createDataFrame([("A", 2020, 3, 1, 2, 9)], columns)
    )
    report_df = train_on_own_predictors(work / "panel", work / "model", label, excluded)
    assert {row.feature: row.fill_value for row in report_df.collect()} == fills


def test_rejects_unknown_label_or_excluded_column(spark, work, tiny_dir):
    with pytest.raises(UnusableDataError, match="lacks the columns rating, gini"):
        train_on_own_predictors(
            get_table_location(spark, tiny_dir, "country_panel"),
            work,
            "rating",
            ["gini"],
        )


def test_custom_indicator_names_do_not_collide_with_derived_columns_or_sql_keywords(
    spark,
):
    names = ["co", "co_lag1", "CO lag1", "esg", "select", "2nd", "Рота"]
    rows = [
        ("A", 2000 + step, 0.5, *(10 * i + step for i in range(len(names))))
        for step in range(2)
    ]
    df = features.calendar_features(
        spark.createDataFrame(rows, ["country", "year", "esg_score", *names])
    )
    safe_names = [
        "co",
        "co_lag1_own",
        "co_lag1_own_own",
        "esg_own",
        "select_own",
        "x2nd",
        "x_own",
    ]
    assert list(
        df.where("year = 2001").select(*(f"{name}_lag1" for name in safe_names)).first()
    ) == [*range(0, 70, 10)]

"""Queries that train models on the country panel and run inference."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from panelkit.plans import (
    anomalies,
    forecasts,
    insights,
    outlook,
    own_predictors,
    pipelines,
    refresh,
    serving,
    training,
)
from panelkit.plans.features import (
    build_feature_panel,
    feature_panel,
    read_feature_panel,
)
from panelkit.session import run_concurrently
from panelkit.sources.inputs import read_table, get_table_location
from panelkit.sources.schemas import RECORD_COLUMNS
from panelkit.storage.folders import Folder
from panelkit.storage.scratch import create_scratch_folder

PANEL_LABELS = {"country_panel": "esg_score", "shock_panel": "esg_score_proxy"}


def train_score_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train five learners and their blend, and return the test metrics saved with the models."""
    return training.train_score_models(
        _stored_features(spark, data_dir), create_scratch_folder(spark)
    )


def train_on_own_predictors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a model on the numeric columns of each panel (country and shock) and return feature contributions."""

    def train_on_panel(table_name: str, label_col: str) -> DataFrame:
        location = get_table_location(spark, data_dir, table_name)
        contributions_df = own_predictors.train_on_own_predictors(
            location, create_scratch_folder(spark), label_col
        )
        return contributions_df.selectExpr(f"'{table_name}' AS panel", "*")

    return reduce(
        DataFrame.union,
        run_concurrently(
            spark, [partial(train_on_panel, *entry) for entry in PANEL_LABELS.items()]
        ),
    )


def pipeline_panel_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the models, export them as a Spark ML pipeline and use it to score the feature panel."""
    features_dir = _stored_features(spark, data_dir)
    work_dir = create_scratch_folder(spark)
    training.train_for_scoring(read_feature_panel(features_dir), work_dir / "models")
    pipelines.export_pipeline(work_dir / "models", work_dir / "pipeline")
    return pipelines.apply_pipeline(features_dir, work_dir / "pipeline").select(
        "country",
        "year",
        "p1",
        "p2",
        "predicted_esg_score",
        "performance_category",
        "anomaly_score",
        "is_anomaly",
    )


def model_insights_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the models and return the saved metrics, ablation and importances with their highlights and markers."""
    models_dir = create_scratch_folder(spark)
    training.train_score_models(_stored_features(spark, data_dir), models_dir)
    return insights.model_insights(models_dir)


def next_year_outlook(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each country's score and category one year ahead, including the year after the data ends."""
    return outlook.publish_outlook(
        get_table_location(spark, data_dir, "country_panel"),
        create_scratch_folder(spark),
    )


def load_scored_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the models, load the scored feature panel into the serving table and return its records."""
    features_dir = _stored_features(spark, data_dir)
    work_dir = create_scratch_folder(spark)
    training.train_for_loading(read_feature_panel(features_dir), work_dir / "models")
    return serving.load_scored_table(
        features_dir, work_dir / "models", work_dir / "records"
    ).select(*RECORD_COLUMNS)


def refresh_from_extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full batch pipeline and return the serving table's keys, scores and anomaly flags."""
    records_df = refresh.refresh_from_extracts(
        extracts=get_table_location(spark, data_dir, "indicator_extracts"),
        registry=get_table_location(spark, data_dir, "indicator_registry"),
        economies=get_table_location(spark, data_dir, "economies"),
        output=create_scratch_folder(spark),
    )
    return records_df.select(
        "id",
        "economy",
        "country",
        "year",
        "esg_score",
        "is_anomaly",
        "performance_category",
    )


def boosted_score_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the boosted tree model's predictions for the test years."""
    return forecasts.boosted_forecast(
        _build_features(spark, data_dir), create_scratch_folder(spark)
    )


def blended_score_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return holdout predictions for two learners and their blend, with the weight fitted on the validation split."""
    return forecasts.blended_forecast(
        _build_features(spark, data_dir), create_scratch_folder(spark)
    )


def neural_baseline_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three neural baselines' predictions for the test years."""
    return forecasts.neural_forecasts(
        _build_features(spark, data_dir), create_scratch_folder(spark)
    )


def forecaster_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return leakage-free test metrics for all learners, the neural networks and a persistence baseline."""
    return forecasts.compare_forecasters(_build_features(spark, data_dir))


def boosting_stop_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return training and validation error per boosting iteration, with the best early stopping point."""
    return forecasts.stop_curve(_build_features(spark, data_dir))


def rolling_origin_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return error metrics for each test year, refitting the model on all prior years."""
    return forecasts.backtest(_build_features(spark, data_dir))


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the boosted tree model's features by mean absolute Shapley value."""
    return forecasts.forecast_importances(
        _build_features(spark, data_dir), create_scratch_folder(spark)
    )


def explain_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return feature contributions for each test-year prediction of the boosted tree model."""
    features_df = _build_features(spark, data_dir)
    model_dir = create_scratch_folder(spark)
    forecasts.train_boosted(features_df, model_dir)
    return forecasts.explain_forecast(features_df, model_dir)


def panel_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each country-year's anomaly score and flag from an isolation forest fitted on the training years."""
    return anomalies.score_panel(
        _build_features(spark, data_dir), create_scratch_folder(spark)
    )


def risk_case_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each country's 2018 to 2020 score drop and 2020 anomaly flag, marking the largest flagged drop."""
    features_dir = _stored_features(spark, data_dir)
    work_dir = create_scratch_folder(spark)
    anomalies.score_panel(read_feature_panel(features_dir), work_dir / "forest")
    return anomalies.risk_case_study(
        features_dir, work_dir / "forest", work_dir / "case"
    )


def train_and_publish_models(spark: SparkSession, data_dir: str) -> Folder:
    """Train and publish the scoring models for the country panel in ``data_dir``, and return their folder."""
    models_dir = create_scratch_folder(spark)
    training.train_for_scoring(_build_features(spark, data_dir), models_dir)
    return models_dir


def _build_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return feature_panel(read_table(spark, data_dir, "country_panel"))


def _stored_features(spark: SparkSession, data_dir: str) -> Folder:
    features_dir = create_scratch_folder(spark)
    build_feature_panel(
        get_table_location(spark, data_dir, "country_panel"), features_dir
    )
    return features_dir

"""Queries that compare and blend holdout predictions across training runs."""

from pyspark.sql import DataFrame, SparkSession

from panelkit.plans import evaluation
from panelkit.sources.inputs import read_table
from panelkit.storage.scratch import create_scratch_folder


def holdout_model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return error metrics for each run's five learners and its optimal blend."""
    metrics_dir = create_scratch_folder(spark)
    evaluation.compare_runs(
        read_table(spark, data_dir, "holdout_predictions"), metrics_dir
    )
    return evaluation.serve_run_metrics(metrics_dir)


def blend_holdout_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Blend the predictions of the first two learners using each run's optimal weight."""
    return evaluation.blend_runs(
        read_table(spark, data_dir, "holdout_predictions"), create_scratch_folder(spark)
    )


def blend_ablation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-run error metrics for each of the first two learners and their uniform and optimal blends."""
    return evaluation.ablate_runs(
        read_table(spark, data_dir, "holdout_predictions"), create_scratch_folder(spark)
    )


def five_model_blend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the optimal convex combination of all learners for each run."""
    return evaluation.blend_all_learners(
        read_table(spark, data_dir, "holdout_predictions")
    )

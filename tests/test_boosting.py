"""Test boosted trees and their Shapley values against brute-force references on a small synthetic regression dataset."""

import math
import pickle
from dataclasses import replace

import numpy as np
import pandas as pd
import pytest

from panelkit.errors import UnusableDataError
from panelkit.models import boosting
from panelkit.models.boosting import (
    BoostedTrees,
    Boosting,
    early_stopping_round,
    fit_boosted_trees,
)

SETTINGS = Boosting(max_trees=40, learning_rate=0.2, depth=4)


@pytest.fixture(scope="module")
def problem():
    """Generate regression data with low-cardinality features, an interaction, an extreme outlier and a constant column."""
    rng = np.random.default_rng(6)
    features = np.column_stack([rng.integers(0, 8, (1500, 4)), np.ones(1500)])
    target = (
        5 * (features[:, 0] > 3) * features[:, 1]
        + 2 * features[:, 2]
        + rng.normal(size=1500)
    )
    features[0, 3] = 1e300
    return features, target, np.arange(1500) >= 1300


@pytest.fixture(scope="module")
def matrix(spark, problem):
    features, target, is_validation = problem
    columns = {
        "inputs": features.tolist(),
        "actual": target,
        "is_validation": is_validation,
        "row_hash": range(len(target)),
    }
    return spark.createDataFrame(pd.DataFrame(columns)).repartition(5).checkpoint()


@pytest.fixture(scope="module")
def model(matrix):
    return fit_boosted_trees(matrix, "predicted", SETTINGS)


def find_leaf_index(model, tree, row):
    node, n_leaves = 1, model.trees.outputs.shape[1]
    while node < n_leaves:
        node = 2 * node + (
            row[model.trees.slots[tree, node]] > model.trees.cuts[tree, node]
        )
    return node - n_leaves


def conditional_expectation(
    model, tree, row, known_features, node=1, start=0, end=1 << SETTINGS.depth
):
    """Return a tree's expected output given ``known_features``, weighting other splits by training row count."""
    if end - start == 1:
        return model.trees.outputs[tree, start]
    middle = (start + end) // 2
    leaf_sizes = model.trees.rows[tree]
    feature_index = model.trees.slots[tree, node]
    right_fraction = leaf_sizes[middle:end].sum() / leaf_sizes[start:end].sum()
    right_weight = (
        row[feature_index] > model.trees.cuts[tree, node]
        if feature_index in known_features
        else right_fraction
    )
    branches = [
        (1 - float(right_weight), 2 * node, start, middle),
        (float(right_weight), 2 * node + 1, middle, end),
    ]
    return sum(
        weight * conditional_expectation(model, tree, row, known_features, *branch)
        for weight, *branch in branches
        if weight
    )


def test_learning_curve_and_leaf_sizes_match_tree_by_tree_evaluation(
    problem, matrix, model
):
    features, target, is_validation = problem
    residuals = target - model.intercept
    for tree, leaf_values in enumerate(model.trees.outputs):
        leaf_indices = np.array([find_leaf_index(model, tree, row) for row in features])
        residuals = residuals - leaf_values[leaf_indices]
        expected_rmse = [
            math.sqrt(np.mean(residuals[mask] ** 2))
            for mask in (~is_validation, is_validation)
        ]
        assert model.curve[tree] == pytest.approx(expected_rmse)
        leaf_sizes = np.bincount(
            leaf_indices[~is_validation], minlength=len(leaf_values)
        )
        assert leaf_sizes.tolist() == model.trees.rows[tree].tolist()
        assert leaf_sizes[leaf_sizes > 0].min() >= SETTINGS.min_leaf_rows
    predictions = model.transform(matrix).orderBy("row_hash").toPandas().predicted
    np.testing.assert_allclose(predictions, target - residuals)
    assert residuals[is_validation].var() < 0.05 * target.var()


def reference_tree_predictions(features, residuals, is_train, depth, settings):
    """Fit a tree on the training rows by exhaustive split search and return predictions for all rows."""

    def score_node(mask):
        return residuals[mask].sum() ** 2 / (mask.sum() + settings.l2_penalty)

    splits = (
        [column > threshold for column in features.T for threshold in np.unique(column)]
        if depth
        else []
    )
    splits = [
        right
        for right in splits
        if min((is_train & right).sum(), (is_train & ~right).sum())
        >= settings.min_leaf_rows
    ]
    gains = [
        score_node(is_train & right)
        + score_node(is_train & ~right)
        - score_node(is_train)
        for right in splits
    ]
    predictions = np.full(
        len(features),
        residuals[is_train].sum() / (is_train.sum() + settings.l2_penalty),
    )
    if max(gains, default=0) > 0:
        for child_mask in (splits[np.argmax(gains)], ~splits[np.argmax(gains)]):
            predictions[child_mask] = reference_tree_predictions(
                features[child_mask],
                residuals[child_mask],
                is_train[child_mask],
                depth - 1,
                settings,
            )
    return predictions


@pytest.mark.parametrize("tasks", [1, 3])
def test_every_round_matches_reference_boosting_with_many_features(
    spark, monkeypatch, tasks
):
    monkeypatch.setattr(boosting, "MAX_BYTES_PER_TASK", 600 * 30 // tasks)
    rng = np.random.default_rng(7)
    features = rng.integers(0, 6, (600, 30)).astype(float)
    target = (
        features @ rng.normal(size=30)
        + 4 * (features[:, 29] > 2) * features[:, 17]
        + rng.normal(size=600)
    )
    is_train = np.arange(600) < 500
    settings = Boosting(max_trees=25, depth=3)
    df = spark.createDataFrame(
        pd.DataFrame(
            {"inputs": features.tolist(), "actual": target, "is_validation": ~is_train}
        )
    )
    residuals, expected_curve = target - target[is_train].mean(), []
    for _ in range(settings.max_trees):
        residuals = residuals - 0.05 * reference_tree_predictions(
            features, residuals, is_train, settings.depth, settings
        )
        expected_curve.append(
            [np.sqrt(np.mean(residuals[mask] ** 2)) for mask in (is_train, ~is_train)]
        )
    np.testing.assert_allclose(
        fit_boosted_trees(df, "predicted", settings).curve, expected_curve, rtol=1e-6
    )


def test_driver_result_size_is_independent_of_task_count(spark, matrix, monkeypatch):
    run_job = spark.sparkContext.runJob
    result_sizes = []

    def run_job_and_record_size(*args):
        results = run_job(*args)
        result_sizes[-1].append(len(pickle.dumps(results)))
        return results

    monkeypatch.setattr(spark.sparkContext, "runJob", run_job_and_record_size)
    for n_tasks in (2, 6):
        result_sizes.append([])
        monkeypatch.setattr(boosting, "MAX_BYTES_PER_TASK", 1500 * 5 // n_tasks)
        fit_boosted_trees(matrix, "predicted", replace(SETTINGS, max_trees=2))
    two_task_sizes, six_task_sizes = result_sizes
    node_histogram_bytes = 5 * SETTINGS.bins * 8
    assert (
        two_task_sizes == six_task_sizes and max(six_task_sizes) < node_histogram_bytes
    )


def test_task_count_scales_with_cores_then_data_size(spark):
    cores = spark.sparkContext.defaultParallelism
    assert [
        boosting.boosting_task_count(spark, n_rows, 70)
        for n_rows in (100, 25_000, 10**9)
    ] == [1, min(3, cores), 2087]
    spark.conf.set(boosting.ROWS_SETTING, "100000")
    try:
        assert boosting.boosting_task_count(spark, 25_000, 70) == 1
    finally:
        spark.conf.unset(boosting.ROWS_SETTING)


@pytest.mark.parametrize("scale", [2.0**-30, 2.0**30])
def test_splits_are_invariant_to_target_scale(matrix, model, scale):
    scaled_model = fit_boosted_trees(
        matrix.withColumn("actual", matrix.actual * scale), "predicted", SETTINGS
    )
    np.testing.assert_array_equal(scaled_model.trees.cuts, model.trees.cuts)
    np.testing.assert_array_equal(
        scaled_model.trees.outputs, model.trees.outputs * scale
    )


def test_first_split_minimizes_squared_error(problem, model):
    features, target = (array[~problem[2]] for array in problem[:2])

    def compute_split_error(right):
        return sum(mask.sum() * target[mask].var() for mask in (right, ~right))

    min_error = min(
        compute_split_error(features[:, feature_index] > threshold)
        for feature_index in range(4)
        for threshold in range(7)
    )
    assert compute_split_error(
        features[:, model.trees.slots[0, 1]] > model.trees.cuts[0, 1]
    ) == pytest.approx(min_error)


def test_model_round_trips_and_is_independent_of_partitioning(matrix, model, tmp_path):
    fit_boosted_trees(matrix.repartition(2, "actual"), "predicted", SETTINGS).save(
        str(tmp_path)
    )
    loaded_model = BoostedTrees.load(str(tmp_path))
    assert loaded_model.intercept == model.intercept
    for original, loaded in zip(model.trees, loaded_model.trees):
        np.testing.assert_array_equal(original, loaded)


def test_constant_target_triggers_early_stopping(matrix):
    constant_model = fit_boosted_trees(
        matrix.selectExpr("* EXCEPT (actual)", "3D AS actual"),
        "p",
        replace(SETTINGS, patience=5),
    )
    assert (
        len(constant_model.trees.rows),
        constant_model.curve,
        constant_model.gain_shares(5),
    ) == (1, [[0, 0]] * 6, [0] * 5)


def test_boosting_requires_validation_rows(matrix):
    with pytest.raises(UnusableDataError):
        fit_boosted_trees(matrix.where("NOT is_validation"), "predicted")


@pytest.mark.parametrize(
    ("errors", "best"),
    [([3, 2, 2, 2, 1], 2), ([3, 2, 2, 1, 1], 4), ([1, 2, 3, 0], 1), ([3, 2, 1], 3)],
)
def test_early_stopping_ignores_improvement_after_patience_is_exhausted(errors, best):
    assert early_stopping_round(errors, patience=2) == best

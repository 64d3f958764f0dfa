"""Regressors for score forecasting, trained concurrently on a shared standardised feature matrix."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial
from typing import Any

from pyspark.ml import Estimator, Model, PipelineModel, Transformer
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import (
    DecisionTreeRegressionModel,
    DecisionTreeRegressor,
    FMRegressor,
    GeneralizedLinearRegression,
    LinearRegression,
    LinearRegressionModel,
    RandomForestRegressionModel,
    RandomForestRegressor,
)
from pyspark.sql import DataFrame

from panelkit.domain import SEED
from panelkit.errors import UnusableDataError
from panelkit.functions.frames import with_columns, to_aliased_columns
from panelkit.functions.numbers import clip, literal
from panelkit.models.boosting import BoostedTrees, fit_boosted_trees
from panelkit.models.stages import BoostedTreesModel, DerivedColumns, InputScaler
from panelkit.operators.scaling import Standardization
from panelkit.session import compute_deterministic_num_tasks, run_concurrently
from panelkit.storage.folders import Folder
from panelkit.storage.scratch import checkpoint_dataframe

# Takes a feature matrix and a prediction column name, and returns a fitted model.
Learner = Callable[[DataFrame, str], Model | BoostedTrees]

MANIFEST_FILE = "regressors.json"

_MLLIB_MODELS = (
    DecisionTreeRegressionModel,
    LinearRegressionModel,
    PipelineModel,
    RandomForestRegressionModel,
)
_MODEL_TYPES = {
    model_type.__name__: model_type for model_type in (BoostedTrees, *_MLLIB_MODELS)
}


def _from_mllib(estimator_cls: type[Estimator], **params: Any) -> Learner:
    def fit(matrix: DataFrame, prediction_column: str) -> Model:
        train_df = matrix.filter("NOT is_validation").withColumn(
            "features", array_to_vector("inputs")
        )
        return estimator_cls(
            labelCol="actual", predictionCol=prediction_column, **params
        ).fit(train_df)

    return fit


def _with_deterministic_layout(learner: Learner) -> Learner:
    """Repartition and sort a learner's input by row hash for reproducibility, as MLlib's trees sample by row position."""

    def fit(matrix: DataFrame, prediction_column: str) -> Model:
        num_partitions = compute_deterministic_num_tasks(matrix.count())
        return learner(
            matrix.repartition(num_partitions, "row_hash").sortWithinPartitions(
                "row_hash"
            ),
            prediction_column,
        )

    return fit


def _fit_rescaled(
    learner: Learner,
    matrix: DataFrame,
    prediction_column: str,
    offset: float,
    scale: float,
) -> Model:
    """Fit on ``(actual - offset) / scale`` and return a pipeline that predicts on the original scale."""
    offset_sql = literal(offset)
    scale_sql = literal(scale)
    model = learner(
        with_columns(matrix, {"actual": f"(actual - {offset_sql}) / {scale_sql}"}),
        prediction_column,
    )
    inverse_transform = DerivedColumns(
        expressions={
            prediction_column: f"{offset_sql} + {scale_sql} * {prediction_column}"
        }
    )
    return PipelineModel([model, inverse_transform])


def fractional_logit(matrix: DataFrame, prediction_column: str) -> Model:
    """Fit a generalised linear model to the score as a fraction of 100, so predictions always lie between 0 and 100.

    Training uses iteratively reweighted least squares, where each pass returns one small matrix per task.
    """
    learner = _from_mllib(
        GeneralizedLinearRegression, family="binomial", link="logit", regParam=1e-3
    )
    return _fit_rescaled(
        learner,
        with_columns(matrix, {"actual": clip("actual", 0, 100)}),
        prediction_column,
        0,
        100,
    )


def factorization_machine(matrix: DataFrame, prediction_column: str) -> Model:
    """Fit a linear model with pairwise interactions, using four latent factors per predictor (Rendle, 2010).

    Training is full-batch. The target is standardised, so that one step size suits any scale.
    """
    learner = _from_mllib(
        FMRegressor, factorSize=4, stepSize=0.03, maxIter=120, regParam=0.01, seed=SEED
    )
    target_scaling = Standardization.fit(
        matrix.filter("NOT is_validation"), ["actual"], steady=True
    )
    return _fit_rescaled(
        _with_deterministic_layout(learner),
        matrix,
        prediction_column,
        *target_scaling.means,
        *target_scaling.deviations,
    )


boosted_trees: Learner = fit_boosted_trees
# Bagged trees never predict outside the range of the training targets, even for outlier inputs.
random_forest = _with_deterministic_layout(
    _from_mllib(
        RandomForestRegressor, numTrees=20, maxDepth=7, minInstancesPerNode=5, seed=SEED
    )
)
single_tree = _with_deterministic_layout(
    _from_mllib(DecisionTreeRegressor, maxDepth=8, minInstancesPerNode=20, seed=SEED)
)
# Lags and their rolling means are collinear, so light regularisation stabilises the fit.
ridge = _from_mllib(LinearRegression, regParam=0.01, solver="normal")
lasso = _from_mllib(
    LinearRegression, regParam=0.1, elasticNetParam=1.0, solver="normal"
)
# The tolerance only matters for collinear inputs, where MLlib falls back to an iterative solver.
least_squares = _from_mllib(LinearRegression, solver="normal", tol=1e-14, maxIter=1000)


@dataclass(frozen=True)
class Regressors:
    """Fitted models keyed by name, with their shared predictors and standardisation."""

    scaling: Standardization
    models: Mapping[str, Model | BoostedTrees]

    @property
    def predictors(self) -> Sequence[str]:
        """The input columns required by ``predict``."""
        return self.scaling.names

    def predict(self, df: DataFrame) -> DataFrame:
        """Add ``inputs`` and one prediction column per model, named after the model."""
        return apply_models(
            with_columns(df, {"inputs": self.scaling.as_array()}), *self.models.values()
        )

    def only(self, *names: str) -> "Regressors":
        """Return a copy containing only the named models."""
        return replace(self, models={name: self.models[name] for name in names})

    def stages(self) -> list[Transformer]:
        """Return Spark ML pipeline stages: a scaler that outputs ``features``, followed by the models."""
        statistics = {
            "means": self.scaling.means,
            "deviations": self.scaling.deviations,
            "fills": {},
        }
        stages = [
            InputScaler(inputCols=self.predictors, outputCol="features", **statistics)
        ]
        for name, model in self.models.items():
            is_boosted = isinstance(model, BoostedTrees)
            stages.append(
                BoostedTreesModel(trees=model.to_document(), predictionCol=name)
                if is_boosted
                else model
            )
        return stages

    def save(self, folder: Folder) -> None:
        """Write the predictor names, the standardisation and one subfolder per model."""
        run_concurrently(
            folder.spark,
            [
                partial(model.save, (folder / name).path)
                for name, model in self.models.items()
            ],
        )
        model_types = {
            name: type(model).__name__ for name, model in self.models.items()
        }
        folder.write_json(
            MANIFEST_FILE, {"scaling": vars(self.scaling), "models": model_types}
        )

    @classmethod
    def load(cls, folder: Folder, *names: str) -> "Regressors":
        """Load the named models from a model folder, or all models if no names are given."""
        manifest = folder.read_json(MANIFEST_FILE)
        model_types = {
            name: _MODEL_TYPES[manifest["models"][name]]
            for name in names or manifest["models"]
        }
        models = run_concurrently(
            folder.spark,
            [
                partial(model_type.load, (folder / name).path)
                for name, model_type in model_types.items()
            ],
        )
        return cls(
            Standardization(**manifest["scaling"]), dict(zip(model_types, models))
        )


def apply_models(matrix: DataFrame, *models: Model | BoostedTrees) -> DataFrame:
    """Add each model's prediction for the array column ``inputs``."""
    df = matrix.withColumn("features", array_to_vector("inputs"))
    for model in models:
        df = model.transform(df)
    return df.drop("features")


def fit_regressors(
    df: DataFrame,
    key_columns: Sequence[str],
    predictors: Sequence[str],
    learners: Mapping[str, Learner],
) -> Regressors:
    """Fit each learner to ``actual`` on the rows whose ``split`` is ``fit``.

    The standardisation is fitted on the same rows. ``validation`` rows are used only for early stopping in boosting,
    and all other rows are ignored.
    """
    scaling = Standardization.fit(df.filter("split = 'fit'"), predictors, steady=True)
    if all(mean is None for mean in scaling.means):
        raise UnusableDataError("There are no rows with predictors to fit a model on.")
    columns = {
        "inputs": scaling.as_array(),
        "is_validation": "split = 'validation'",
        "row_hash": f"xxhash64({', '.join(key_columns)})",
    }
    matrix = checkpoint_dataframe(
        df.filter("split IN ('fit', 'validation')").select(
            "actual", *to_aliased_columns(columns)
        )
    )
    models = run_concurrently(
        df.sparkSession,
        [partial(learner, matrix, name) for name, learner in learners.items()],
    )
    return Regressors(scaling, dict(zip(learners, models)))

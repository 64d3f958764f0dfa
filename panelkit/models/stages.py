"""Spark ML pipeline stages for the fitted models.

A ``PipelineModel`` of these stages uses Spark's native persistence, can include MLlib stages, and transforms both
batch and streaming DataFrames. Each stage stores its fitted state in JSON-serialisable params, so nothing is pickled.
"""

from typing import Any

from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.param import Param, Params
from pyspark.ml.param.shared import (
    HasFeaturesCol,
    HasInputCols,
    HasOutputCol,
    HasPredictionCol,
)
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame

from panelkit.errors import NotStoredError
from panelkit.functions.frames import with_columns, quoted
from panelkit.functions.numbers import finite_or_null, literal
from panelkit.models.boosting import BoostedTrees
from panelkit.models.isolation import IsolationForest
from panelkit.operators.scaling import Standardization
from panelkit.storage.folders import Folder
from panelkit.storage.versions import get_current_folder

PIPELINE_FOLDER = "pipeline"


class _Stage(Transformer, DefaultParamsReadable, DefaultParamsWritable):
    def __init__(self, **params: Any) -> None:
        super().__init__()
        self._set(**params)


class DerivedColumns(_Stage):
    """Adds columns from SQL expressions. Unlike ``SQLTransformer``, it replaces existing columns of the same name."""

    expressions = Param(
        Params._dummy(), "expressions", "the SQL of each column, by name"
    )

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return with_columns(dataset, self.getOrDefault(self.expressions))


class InputScaler(_Stage, HasInputCols, HasOutputCol):
    """Standardises numeric columns of any name into a vector. Missing values with no fill value are mean-imputed."""

    means = Param(Params._dummy(), "means", "each input's mean")
    deviations = Param(
        Params._dummy(), "deviations", "each input's population deviation"
    )
    fills = Param(
        Params._dummy(),
        "fills",
        "what an input's nulls and non-finite values become, by name",
    )

    def _transform(self, dataset: DataFrame) -> DataFrame:
        input_exprs = {name: f"double({quoted(name)})" for name in self.getInputCols()}
        for name, fill_value in self.getOrDefault(self.fills).items():
            input_exprs[name] = (
                f"coalesce({finite_or_null(input_exprs[name])}, {literal(fill_value)})"
            )
        scaler = Standardization(
            list(input_exprs.values()),
            *map(self.getOrDefault, (self.means, self.deviations)),
        )
        scaled_df = with_columns(dataset, {self.getOutputCol(): scaler.as_array()})
        return scaled_df.withColumn(
            self.getOutputCol(), array_to_vector(scaled_df[self.getOutputCol()])
        )


class BoostedTreesModel(_Stage, HasFeaturesCol, HasPredictionCol):
    """Adds the boosted trees' prediction for each feature vector."""

    trees = Param(
        Params._dummy(),
        "trees",
        "the fitted model, as BoostedTrees.to_document gives it",
    )

    def _transform(self, dataset: DataFrame) -> DataFrame:
        trees = BoostedTrees.from_document(self.getOrDefault(self.trees))
        features = vector_to_array(dataset[self.getFeaturesCol()])
        return dataset.withColumn(self.getPredictionCol(), trees.prediction(features))


class IsolationForestModel(_Stage):
    """Adds ``anomaly_score``, ``threshold`` and ``is_anomaly``, using the columns that the forest was fitted on."""

    forest = Param(
        Params._dummy(), "forest", "the fields of the fitted IsolationForest"
    )

    def _transform(self, dataset: DataFrame) -> DataFrame:
        forest = IsolationForest(**self.getOrDefault(self.forest))
        return forest.flag(forest.score(dataset))


def load_pipeline(model_folder: Folder) -> PipelineModel:
    """Load the latest published pipeline from ``model_folder``."""
    pipeline_folder = get_current_folder(model_folder, "model") / PIPELINE_FOLDER
    if not pipeline_folder.exists():
        raise NotStoredError(
            f"What is stored at {model_folder.path} holds no pipeline."
        )
    return PipelineModel.load(pipeline_folder.path)
